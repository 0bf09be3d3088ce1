"""Tests for positions table compaction and jobs that overwrite entire tables."""

from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, concat, hour, lit

from tests.building import (
    DEFAULT_MMSI,
    time_at,
    frames,
    lookups,
    make_position_json,
    positions,
    report,
    values,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from wakeline.functions.clock import HOUR
from wakeline.plans import compaction, gold, maintenance
from wakeline.queries.silver import POSITION_DAYS_SQL, positions_compaction
from wakeline.sources.capture import Capture


def test_compacted_table_daily_stats_match_sql(spark, data_root):
    daily_stats_df = positions_compaction(spark, str(data_root / "sf0.001"))
    assert_matches_sql(
        daily_stats_df.select(daily_stats_df.columns[:6]),
        POSITION_DAYS_SQL,
        data_root / "sf0.001",
    )
    assert daily_stats_df.filter("files_before < loads OR files_after != 1").isEmpty()


def test_compaction_splits_large_partitions_into_sorted_files_and_is_incremental(
    cramped, data_root
):
    capture = Capture(cramped, str(data_root / "sf0.01"))
    target_bytes = 40_000
    history = capture.empty_history()
    source_df = capture.positions().filter("dayofmonth(event_time) >= 8")
    history.create_from(source_df, concat(lit("load-"), hour("bronze_ingest_ts") % 4))
    for day_stats in compaction.compact_positions(history, target_bytes).collect():
        assert 1 < day_stats.files_after <= 1 + 2 * day_stats.bytes_after / target_bytes
    assert_same_rows(history.read().collect(), source_df.collect())
    files = set(history.read().inputFiles())
    for file in files:
        keys = pq.ParquetFile(Path(urlparse(file).path)).read(["mmsi", "event_time"])
        assert keys == keys.sort_by(
            [("mmsi", "ascending"), ("event_time", "ascending")]
        )

    compaction.compact_positions(history, target_bytes)
    assert set(history.read().inputFiles()) == files
    history.append(positions(cramped, [report(DEFAULT_MMSI, 0)]))
    compaction.compact_positions(history, target_bytes)
    assert set(history.read().inputFiles()) & files == {
        file for file in files if f"date={time_at(days=1).date()}" in file
    }
    assert history.read().count() == source_df.count() + 1


def test_compaction_keeps_original_files_on_data_mismatch(spark, data_root):
    history = Capture(spark, str(data_root)).empty_history()
    history.append(positions(spark, [report(DEFAULT_MMSI, 0, sog=1.0, cog=None)]))
    column_swap_patch = patch.object(
        compaction,
        "_in_files",
        lambda df, _: df.withColumns({"sog": df.cog, "cog": df.sog}),
    )
    with column_swap_patch, pytest.raises(compaction.CompactionError):
        compaction.compact_positions(history)
    assert values(history.read(), "sog", "cog") == [(1.0, None)]


def test_task_failure_in_backfill_or_gold_rebuild_preserves_existing_rows(lake):
    countries = lookups(lake.spark).countries
    lake.bronze.append(
        frames(
            lake.spark,
            [
                make_position_json(DEFAULT_MMSI, 0),
                make_position_json(DEFAULT_MMSI, HOUR),
            ],
        )
    )
    maintenance.backfill_positions(lake, countries)
    gold.rebuild_gold(lake, countries)
    summary_before = gold.summarize_gold(lake).first()

    failing_predicate = assert_true(col("kafka_offset") < 0).isNull()
    with patch.object(
        lake.bronze, "read", return_value=lake.bronze.read().filter(failing_predicate)
    ):
        with pytest.raises(PySparkException):
            maintenance.backfill_positions(lake, countries)
    with pytest.raises(PySparkException):
        empty_reports_df = positions(lake.spark, [])
        failing_profiles_df = lake.positions.read().filter(failing_predicate)
        gold.publish(
            gold.stage_gold(
                lake,
                empty_reports_df,
                failing_profiles_df.withColumn("ship_type", lit(80)),
                countries,
            )
        )
    assert values(lake.positions.read(), "event_time") == [time_at(0), time_at(HOUR)]
    assert (
        gold.summarize_gold(lake).first()
        == summary_before
        == (1, 1, HOUR, 1800, 2, 0, 0)
    )
