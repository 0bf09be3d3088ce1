"""Test corpus queries on the sample tables against SQL or pure-Python reference implementations."""

import hashlib
import re
from collections import defaultdict

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import tokenize_whitespace
from tests.llm.test_pii import BASELINE_DETECTORS
from tests.llm.test_simhash import brute_force_components, reference_simhash
from wakeline.llm import queries
from wakeline.llm.__main__ import main


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    "name",
    [
        "repeated_words",
        "warc_revisits",
        "benchmark_overlap",
        "repeated_bytes",
        "nearest_vectors",
    ],
)
def test_query_matches_reference_sql(spark, folder, name):
    assert assert_matches_sql(
        getattr(queries, name)(spark, folder),
        getattr(queries, f"{name.upper()}_SQL"),
        folder,
    )


def test_license_notices_preserve_key_phrases_and_add_labels(spark, folder):
    notices_df = queries.license_notices(spark, folder)
    assert_matches_sql(
        notices_df.drop("labels", "score"), queries.KEY_PHRASE_PLACES_SQL, folder
    )
    labeled_rows = notices_df.filter("labels != ''").collect()
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        and 0 < row.score <= 1
        for row in labeled_rows
    )
    assert any(row.labels != row.base_labels for row in labeled_rows)


def test_personal_data_digests(spark, folder, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text)
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        ]
        serialized_spans = ",".join(sum(spans, []))
        expected.append(
            (
                doc_id,
                *map(len, spans),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.personal_data(spark, folder).collect(), expected)


def test_simhash_groups(spark, folder, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = brute_force_components(set(fingerprints.values()), 4)
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fp]
            ),
        )
        for doc_id, fp in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, folder).collect(), expected)


def test_source_mix_is_within_half_a_document_of_each_target(spark, folder, texts):
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, folder).collect():
        assert (
            row.size == len(tokenize_whitespace(texts[row.doc_id]))
            and row.taken <= 2 * row.size
        )
        rows_by_source[row.source, row.source_size, row.target].append(row)
    normalized_targets = set()
    for source_index, ((_, size, target), rows) in enumerate(
        sorted(rows_by_source.items())
    ):
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        normalized_targets |= (
            {round(target / (5, 2, 1)[source_index % 3], 6)}
            if target < 2 * size
            else set()
        )
    assert len(normalized_targets) == 1
    assert sum(target for *_, target in rows_by_source) == pytest.approx(
        1.5 * sum(size for _, size, _ in rows_by_source)
    )


def test_toxicity_grades_cover_every_document(spark, folder, texts):
    rows = queries.toxicity_grades(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert {row.toxic for row in rows} == {False, True} and all(
        row.p_toxic <= row.severity <= 2 for row in rows
    )


def test_cli_writes_complete_result(spark, folder, texts, tmp_path):
    main(["license_notices", f"--data={folder}", f"--output={tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(texts)
