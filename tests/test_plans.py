"""Test the physical plan properties that determine whether a query scales on a cluster."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, xxhash64

from wakeline.operators.joins import lookup_join
from wakeline.queries import audits, dark, movement, tankers
from wakeline.runtime.scratch import materialize


@pytest.fixture
def final_plan(data_root, capsys):
    """Provide a function that runs a query on a small sample and returns its final adaptive (AQE) plan."""

    def explain(query, session):
        result = query(session, str(data_root / "sf0.001"))
        result.collect()
        result.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return explain


def extract_shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"[^d]Exchange hashpartitioning\((.*?)\)", plan)
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, final_plan):
    plan = final_plan(tankers.tanker_set, spark)
    assert "GreaterThanOrEqual(ship_type,80)" in plan
    assert "ReadSchema: struct<mmsi:bigint,ship_type:int>" in plan


def test_frame_json_is_parsed_once_with_pruned_schema(spark, final_plan):
    plan = final_plan(audits.quarantine_reasons, spark)
    assert plan.count("from_json") == 1
    assert "ShipStaticData" not in plan


def test_tanker_list_is_broadcast_only_within_threshold(spark, cramped, final_plan):
    assert "SortMergeJoin" not in final_plan(tankers.tanker_label, spark)
    assert "SortMergeJoin" in final_plan(tankers.tanker_label, cramped)


@pytest.mark.parametrize(
    "query", [dark.reporting_gaps, dark.normal_cadence, movement.port_calls]
)
def test_only_skewed_days_are_shuffled_by_second(spark, cramped, final_plan, query):
    assert not any(
        {"event_time", "second"} & {*keys}
        for keys in extract_shuffle_keys(final_plan(query, spark))
    )
    assert any(
        {"event_time", "second"} & {*keys}
        for keys in extract_shuffle_keys(final_plan(query, cramped))
    )


@pytest.mark.parametrize(
    ("keys", "is_broadcast"), [(900_000, True), (1_100_000, False)]
)
def test_medium_lookup_broadcast_depends_on_row_count(
    spark, capsys, keys, is_broadcast
):
    lookup = spark.range(keys).select(xxhash64("id").alias("k"), col("id").alias("v"))
    lookup_join(spark.range(10).select(col("id").alias("k")), lookup, ["k"]).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_lookup_over_row_limit_is_not_broadcast_even_if_small_on_disk(spark, capsys):
    keys = materialize(
        spark.range(1_100_000).selectExpr("id div 1000 AS a", "id % 1000 AS b")
    )
    assert (
        sum(Path(urlparse(file).path).stat().st_size for file in keys.inputFiles())
        < 2**20
    )
    lookup_join(keys.limit(10), keys, ["a", "b"], "left_anti").explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
