"""End-to-end pipeline tests on a corpus with a test case for each stage. All texts and addresses are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.building import append_parquet_file
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_random_words, with_conflicting_columns
from wakeline.llm.queries import read_table
from wakeline.runtime.scratch import materialize

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def write_tables(folder, **tables):
    for name, schema in SCHEMAS.items():
        append_parquet_file(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    rng = random.Random(17)
    vocabulary = generate_random_words(rng, 500)

    def make_text(n_words=80):
        return " ".join(rng.choices(vocabulary, k=n_words))

    long_text = make_text(150_000)
    benchmark_text = make_text(14)
    texts = {
        doc_id: make_text() + " scallywag" * 3 * (doc_id % 4 == 0)
        for doc_id in range(100)
    }
    texts |= {
        101: long_text,
        102: long_text + " more",
        103: texts[1].replace("a", "A").replace(" ", "\n"),
    }
    texts |= {
        104: f"{make_text()} ({benchmark_text})!",
        105: f"{make_text()} kim@post.example.org",
        106: None,
        107: "",
        None: make_text(),
    }
    sources = ["a", "b", None]
    rows = [
        (doc_id, text, None, rng.choice(sources), None if text is None else len(text))
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, doc_id % 8 // 4, int(doc_id % 4 == 0)) for doc_id in range(80)
    ] + [(None, None, None)]
    folder = write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=rows + rows[:3],
        labels=labels,
        benchmark=[(1, benchmark_text), (2, None)],
    )
    results = {
        "input": with_conflicting_columns(read_table(spark, folder, "documents"))
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, [*results.values()][-1], folder))
    return results


def test_each_stage_removes_only_expected_documents(stages):
    id_counts = [
        Counter(row.doc_id for row in df.select("doc_id").collect())
        for df in stages.values()
    ]
    removed_ids = [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:5])
    ]
    assert removed_ids == [[0, *range(0, 100, 4)], [1, 2, 102, 103, 107], [104], []]


def test_only_pii_is_modified_and_schema_is_preserved(stages):
    before, after = (
        {row.doc_id: row for row in stages[name].collect()} for name in ("input", "pii")
    )
    redacted = after.pop(105)
    assert redacted.text == before[105].text.replace("kim@post.example.org", "<EMAIL>")
    assert redacted.n_chars == len(redacted.text)
    assert all(row == before[doc_id] for doc_id, row in after.items())
    assert [df.drop("epoch").dtypes for df in stages.values()] == [
        stages["input"].dtypes
    ] * 6


def test_source_mixing_repeats_documents_up_to_two_epochs(stages):
    mixed_df = stages["source_mixing"]
    assert {row.epoch for row in mixed_df.select("epoch").collect()} == {1, 2}
    assert_same_rows(
        mixed_df.filter("epoch = 1").drop("epoch").collect(),
        stages["pii"].filter("text != ''").collect(),
    )


def test_empty_tables(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert (mixed_df.columns, mixed_df.count()) == (
        ["doc_id", "text", "lang", "source", "n_chars", "epoch"],
        0,
    )
