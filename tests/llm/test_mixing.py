"""Tests for source mixing against hand-computed targets and a reference that sorts each source by sampling hash."""

import random
from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.comparing import assert_same_rows
from tests.llm.corpora import with_conflicting_columns
from wakeline.llm.mixing import cycled_weights, mix_manifest, plan_mix, repeat_documents

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    sizes = {"a": 10, "b": 40, None: 150, "unlisted": 0, "unwanted": 100}
    docs = spark.createDataFrame(
        [(1, "w " * size, source) for source, size in sizes.items()],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    weights = [
        ("a", 5.0),
        ("b", 1.0),
        ("b", 1.0),
        (None, 1.0),
        ("unwanted", float("nan")),
        ("absent", 9.0),
    ]
    # Of the 300-word budget, a would get 187.5 but is capped at 20. Then b would get 186.7 but is capped at 80.
    planned = plan_mix(
        docs,
        spark.createDataFrame(weights, WEIGHTS_SCHEMA),
        budget_share=1,
        max_epochs=2,
    ).collect()
    assert {row.source: (row.target, row.taken) for row in planned} == {
        "a": (20, 20),
        "b": (80, 80),
        None: (200, 150),
        "unlisted": (0, 0),
        "unwanted": (0, 0),
    }


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_partial_epoch_samples_prefix_of_seeded_hash_order(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(3)
    sources = ["hot"] * 6 + ["b", "c", "é", "", None]
    rows = [
        (doc_id, "w\n" * int(rng.paretovariate(1.5) * 9), rng.choice(sources))
        for doc_id in range(1500)
    ]
    rows += [*rows[:9], (None, "no id", "b"), (-1, None, "b"), (-2, " ", "empty")]
    docs = spark.createDataFrame(rows, SOURCE_DOCUMENTS_SCHEMA)
    weights = partial(cycled_weights, cycle=(1, 1.5))
    planned = plan_mix(docs, weights, 1.2, 2.5, seed=7).withColumn(
        "lot", xxhash64(lit(7), "doc_id", "text")
    )
    planned = planned.collect()

    by_source = defaultdict(lambda: defaultdict(list))
    for row in sorted(planned, key=lambda row: row.lot):
        by_source[row.source, row.source_size, row.target][row.lot].append(row)
    assert len(planned) == len(rows)
    assert sum(target for *_, target in by_source) == pytest.approx(
        1.2 * sum(row.size for row in planned)
    )
    for (_, source_size, target), rows_by_hash in by_source.items():
        epochs, remaining = divmod(target, source_size or 1)
        for group in rows_by_hash.values():
            size = sum(row.size for row in group)
            assert {row.copies for row in group} == {
                epochs + (remaining >= size / 2) if size else 0
            }
            remaining -= size
    repartitioned_result = plan_mix(
        docs.repartition(5), weights, 1.2, 2.5, seed=7
    ).collect()
    assert_same_rows(repartitioned_result, [row[:-1] for row in planned])
    manifest = mix_manifest(
        with_conflicting_columns(docs), weights, 1.2, 2.5, seed=7
    ).collect()
    assert_same_rows(manifest, [(row.doc_id, *row[2:-1]) for row in planned])


def test_budget_exceeding_all_caps_uses_max_epochs(spark):
    input_rows = [(1, "w " * 500_000, "a"), (2, "", "a"), (3, "w", "b")]
    docs = with_conflicting_columns(
        spark.createDataFrame(input_rows, SOURCE_DOCUMENTS_SCHEMA)
    )
    mix = repeat_documents(
        plan_mix(
            docs, partial(cycled_weights, cycle=(1,)), budget_share=9, max_epochs=2
        )
    )
    rows = mix.select("doc_id", "epoch", "size", "key.kept").collect()
    assert sorted(rows) == [
        (1, 1, 500_000, "key"),
        (1, 2, 500_000, "key"),
        (3, 1, 1, "key"),
        (3, 2, 1, "key"),
    ]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = spark.createDataFrame(
        [(name,) for name in (None, "🚢", "￮", "b", "B")], "source string"
    )
    assert dict(cycled_weights(sources, (5, 2, 1)).collect()) == {
        "B": 5,
        "b": 2,
        "￮": 1,
        "🚢": 5,
        None: 2,
    }


def test_weight_cycle_continues_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    weights = cycled_weights(
        session.range(1000).selectExpr("concat('host-', id) AS source"), (5, 2, 1)
    )
    names = sorted(f"host-{host_id}" for host_id in range(1000))
    assert len(weights.inputFiles()) > 1
    assert dict(weights.collect()) == {
        name: (5, 2, 1)[index % 3] for index, name in enumerate(names)
    }


def test_empty_input(spark):
    assert (
        plan_mix(
            spark.createDataFrame([], SOURCE_DOCUMENTS_SCHEMA),
            partial(cycled_weights, cycle=(1,)),
        ).collect()
        == []
    )
