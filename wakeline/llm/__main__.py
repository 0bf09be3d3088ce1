"""CLI for the corpus queries: ``python -m wakeline.llm NAME --data FOLDER [--output FOLDER]``."""

import argparse
from collections.abc import Sequence

from wakeline.llm import queries
from wakeline.runtime.scratch import tidy_steps
from wakeline.runtime.session import build_session

_QUERIES = (
    queries.repeated_words,
    queries.toxicity_grades,
    queries.personal_data,
    queries.warc_revisits,
    queries.license_notices,
    queries.benchmark_overlap,
    queries.source_mix,
    queries.repeated_bytes,
    queries.simhash_groups,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and write its result or show the first rows."""
    parser = argparse.ArgumentParser(
        "python -m wakeline.llm", description="Corpus operators on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("--data", required=True, help="folder of the tables")
        subparser.add_argument(
            "--output", help="new folder for the whole result as Parquet"
        )
    args = parser.parse_args(argv)

    spark = build_session(f"wakeline-{args.query.__name__}")
    with tidy_steps(spark):
        result_df = args.query(spark, args.data)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=40)


if __name__ == "__main__":
    main()
