"""Test tables, lookup files, the Kafka adapter and the shared scratch directory."""

import json
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.building import time_at, create_dataframe, values
from tests.faults import Crash, crash_after_first_call
from wakeline.runtime.concurrency import run_concurrently
from wakeline.runtime.files import Location
from wakeline.runtime.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    tidy_steps,
)
from wakeline.sources.kafka import KafkaLog, as_log_records
from wakeline.sources.lookups import read_aliases, read_countries
from wakeline.sources.schemas import LOG_RECORDS
from wakeline.sources.tables import AppendTable, KeyedTable, SnapshotTable

TIMESTAMPED_SCHEMA = "k int, time timestamp_ntz"


def folder_of(rows):
    return Path(urlparse(rows.inputFiles()[0]).path).parent


def test_snapshot_overwrite_replaces_rows_and_schema(spark, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path / "table"))
    assert not snapshot.exists()
    snapshot.overwrite(spark.range(5))
    snapshot.overwrite(create_dataframe(spark, "name string", [("new",)]))
    assert snapshot.exists()
    assert [row.asDict() for row in snapshot.read().collect()] == [{"name": "new"}]


def test_snapshot_overwrite_is_atomic_and_isolates_readers(spark, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path / "table"), "orc")
    first_version = snapshot.overwrite(spark.range(2))
    with pytest.raises(PySparkException):
        snapshot.overwrite(
            spark.range(100).filter(assert_true(col("id") < 99).isNull())
        )
    staged = snapshot.stage(spark.range(3), threshold=7)
    assert values(SnapshotTable(spark, snapshot.path).read(), "id") == [0, 1]
    snapshot.publish(staged)
    assert (
        snapshot.read().count(),
        first_version.count(),
        snapshot.current().description["threshold"],
    ) == (3, 2, 7)


def test_failed_or_interrupted_overwrite_does_not_lose_or_duplicate_rows(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path / "table"), "id bigint", ["id"])
    table.append(spark.range(1))
    table.append(spark.range(1, 2))
    with pytest.raises(PySparkException):
        table.overwrite(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    assert values(table.read(), "id") == [0, 1]
    with patch.object(
        Location,
        "move_to",
        autospec=True,
        side_effect=crash_after_first_call(Location.move_to),
    ), pytest.raises(Crash):
        table.overwrite(spark.range(1, 4))
    assert (
        values(table.read(), "id")
        == values(spark.read.parquet(table.path), "id")
        == [1, 2, 3]
    )


def test_commit_writes_one_file_per_small_partition_and_is_named_after_latest_date(
    spark, tmp_path
):
    table = AppendTable(
        spark,
        str(tmp_path / "table"),
        TIMESTAMPED_SCHEMA,
        ["k", "time"],
        dated_by="time",
    )
    written = table.append(
        create_dataframe(
            spark, TIMESTAMPED_SCHEMA, [(k, time_at(days=k % 3)) for k in range(60)]
        ).repartition(8),
        "first",
    )
    table.append(
        create_dataframe(spark, TIMESTAMPED_SCHEMA, [(0, time_at(days=-5))]), "late"
    )
    assert len(written.inputFiles()) == 3
    assert table.commits() == ["first.2025-03-10", "late.2025-03-03"]
    latest_partition = table.read_last_day(table.commits())
    assert latest_partition.count() == 20 and not any(
        "late" in file for file in latest_partition.inputFiles()
    )


def test_failed_append_leaves_table_unchanged(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "id bigint", ["id"])
    assert values(table.read(), "id") == []
    table.append(spark.range(2))
    with pytest.raises(PySparkException):
        table.append(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    with pytest.raises(KeyError), table.appending(spark.range(100)):
        raise KeyError
    assert values(table.read(), "id") == [0, 1]
    assert values(spark.read.parquet(table.path), "id") == [0, 1]


def test_date_partitioned_table_finds_missing_rows_with_partition_pruning(
    spark, tmp_path
):
    table = AppendTable(
        spark,
        str(tmp_path / "table"),
        TIMESTAMPED_SCHEMA,
        ["k", "time"],
        dated_by="time",
    )
    table.append(
        create_dataframe(
            spark,
            TIMESTAMPED_SCHEMA,
            [
                (1, time_at(days=-1)),
                (1, time_at(5)),
                (1, time_at(5)),
                (1, time_at(days=1)),
            ],
        )
    )
    for old_file in Path(table.path).glob(
        f"*/event_date={time_at(days=-1).date()}/*.parquet"
    ):
        old_file.write_text("corrupted for the test, so that reading it would fail")
    incoming = materialize(
        create_dataframe(
            spark,
            TIMESTAMPED_SCHEMA,
            [(1, time_at(5)), (2, time_at(5)), (1, time_at(6)), (3, time_at(days=-9))],
        )
    )
    assert values(table.lacking(incoming), "k", "time") == [
        (1, time_at(6)),
        (2, time_at(5)),
        (3, time_at(days=-9)),
    ]
    assert values(table.read_days_of(incoming), "time") == [time_at(5), time_at(5)]
    assert values(table.read_since_start_of(incoming.filter("k = 2")), "time") == [
        time_at(5),
        time_at(5),
        time_at(days=1),
    ]


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "table"), "k int, v int", ["k"], snapshot_every=3
    )
    expected = {}
    for step in range(7):
        previous_expected = dict(expected)
        previous_version = table.read()
        value = step if step % 2 else None
        changes = [(step % 4, value, False), ((step + 1) % 4, None, True)]
        table.upsert(
            create_dataframe(spark, "k int, v int, withdrawn boolean", changes)
        )
        expected[step % 4] = value
        expected.pop((step + 1) % 4, None)
        assert values(table.read(), "k", "v") == sorted(expected.items())
        assert dict(previous_version.collect()) == previous_expected


def test_json_lookups_ignore_comment_key(spark, tmp_path):
    path = tmp_path / "list.json"
    path.write_text(
        json.dumps({"_comment": "kept by hand", "244": "Lowland"}, indent=2)
    )
    assert values(read_countries(spark, str(path)), "mid", "flag_country") == [
        ("244", "Lowland")
    ]
    assert values(read_aliases(spark, str(path)), "dest_clean", "destination") == [
        ("244", "Lowland")
    ]


def test_kafka_reads_from_earliest_and_tolerates_expired_offsets():
    options = KafkaLog("broker.example:9092", "frames").read_options()
    expected = {
        "subscribe": "frames",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "includeHeaders": "true",
    }
    assert options.items() >= expected.items()
    assert "kafka.security.protocol" not in options


def test_kafka_password_is_escaped_and_hidden_from_repr():
    # These are dummy credentials.
    log = KafkaLog("broker.example:9093", "frames", "reader", 'made"up\\')
    options = log.connection_options()
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.jaas.config"].endswith(
        ' required username="reader" password="made\\"up\\\\";'
    )
    assert "made" not in repr(log)


def test_kafka_rows_convert_to_log_records_in_utc(spark):
    kafka_rows = spark.sql(
        """SELECT binary('7') AS key, binary('{}') AS value, 'frames' AS topic, 1 AS partition, 2L AS offset,
                  TIMESTAMP '2025-03-09 02:30:00Z' AS timestamp, 0 AS timestampType,
                  array(named_struct('key', 'ingest_ts', 'value', binary('now'))) AS headers"""
    )
    records = as_log_records(kafka_rows)
    assert records.dtypes == create_dataframe(spark, LOG_RECORDS, []).dtypes
    assert records.first() == (
        b"7",
        b"{}",
        "frames",
        1,
        2,
        datetime(2025, 3, 9, 2, 30),
        [("ingest_ts", b"now")],
    )


def test_write_text_overwrites_entire_file(spark, tmp_path):
    text_file = Location(spark, str(tmp_path)) / "note.txt"
    text_file.write_text("a longer first text")
    text_file.write_text("é")
    assert text_file.read_text() == "é"
    assert Location(spark, str(tmp_path)).names() == ["note.txt"]


def test_materialize_uses_checkpoint_dir_and_cleanup_is_scoped_to_block(spark):
    outer_dir = folder_of(materialize(spark.range(3)))
    with tidy_steps(spark):
        inner_dfs = [
            materialize(spark.range(3)),
            *run_concurrently(spark, lambda: materialize(spark.range(3))),
        ]
        inner_dirs = list(map(folder_of, inner_dfs))
    assert outer_dir.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
    assert [directory.exists() for directory in (outer_dir, *inner_dirs)] == [
        True,
        False,
        False,
    ]


def test_local_mode_without_checkpoint_dir_uses_private_scratch_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.delattr(type(spark.sparkContext), "setCheckpointDir")
    assert Path(urlparse(scratch_path(spark, "step")).path).parents[1].is_dir()


def test_cluster_without_checkpoint_dir_raises_error(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(spark, "step")
