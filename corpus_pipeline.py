"""Five-stage pipeline that turns raw documents into a training mix. Part of ``wakeline.llm``.

Each stage consumes the full output of the previous stage and reads any other tables it needs from ``sf_dir``.
Extra columns pass through unchanged regardless of their names, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from wakeline.llm import decontamination, mixing, pii, simhash, toxicity
from wakeline.llm.queries import STANDARD_MIX, read_table
from wakeline.runtime.scratch import materialize, tidy_steps
from wakeline.runtime.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Null and empty texts are kept.

    Each row is classified independently on its full text, so null ids and duplicate rows get no special handling.
    """
    grades = toxicity.grades_from_flags(read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, grades))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash cluster to a single row, keeping the smallest id (nulls last).

    Exact duplicate rows are also removed. All texts with no words form one cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a ``benchmark`` item, or a shorter item in full.

    Each row is checked independently on its full text, regardless of its id. Null and empty texts are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars`` (null for null text). No rows are dropped."""
    return pii.redact_pii(docs, pii.fit_pii(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, with an ``epoch`` column that replaces any existing one.

    Null counts as its own source, texts with no words are dropped, and duplicate rows are sampled equally often.
    """
    packed_df = docs.select(
        "doc_id", "text", "source", struct("*").dropFields("epoch").alias("row")
    )
    return mixing.repeat_documents(mixing.plan_mix(packed_df, **STANDARD_MIX)).select(
        "row.*", "epoch"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Turn the documents in one folder into a training mix in another."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the mix as Parquet"
    )
    args = parser.parse_args()
    spark = build_session("wakeline-corpus")
    with tidy_steps(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
