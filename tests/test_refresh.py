"""Test the lake end to end through the CLI, along with the underlying batch jobs."""

import json
from pathlib import Path

import pytest

from tests.building import (
    DEFAULT_MMSI,
    time_at,
    frame,
    frames,
    append_parquet_file,
    lookups,
    make_position_json,
    positions,
    make_profile_json,
    record,
    report,
    create_dataframe,
    values,
)
from tests.comparing import assert_matches_sql, run_sql
from tests.faults import crashing_after
from wakeline.cli import main
from wakeline.functions.clock import HOUR
from wakeline.plans import gold, maintenance
from wakeline.plans.export import export_metrics
from wakeline.plans.publish import publish_to_folder
from wakeline.queries import audits
from wakeline.queries.catalog import all_queries
from wakeline.queries.lake import METRICS_HEADLINE_SQL
from wakeline.sources import schemas
from wakeline.sources.capture import Capture
from wakeline.sources.lake import Lake

OVERSPEED_MMSI = 563000002


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner for a lake with both lookup files. It returns the exit status and the output or error."""
    (tmp_path / "countries.json").write_text('{"244": "Lowland"}')
    (tmp_path / "aliases.json").write_text('{"NL RTM": "ROTTERDAM"}')
    (tmp_path / "log").mkdir()
    path_options = [
        f"--lake={tmp_path}/lake",
        f"--countries={tmp_path}/countries.json",
        f"--aliases={tmp_path}/aliases.json",
    ]

    def run_command(*args):
        status = main([*args, *path_options])
        captured = capsys.readouterr()
        return status, captured.err if status else json.loads(captured.out)

    return run_command


def read_metrics(tmp_path):
    return json.loads((tmp_path / "lake" / "metrics.json").read_text())


def test_interrupted_refresh_completes_on_next_run(run, tmp_path):
    tanker_payloads = [
        make_position_json(DEFAULT_MMSI, second, 51.0, 3.0, 0.2)
        for second in (0, 0, 600, 1200, 1800, 2 * HOUR)
    ]
    other_payloads = [
        make_position_json(OVERSPEED_MMSI, 0, sog=44.44),
        make_position_json(OVERSPEED_MMSI, 1, 0, 0),
        "?",
    ]
    profile_payload = make_profile_json(
        DEFAULT_MMSI, 0, Name="TEST TANKER", Type=80, Destination="nl-rtm"
    )
    append_parquet_file(
        tmp_path / "log",
        schemas.LOG_RECORDS,
        map(record, [*tanker_payloads, *other_payloads, profile_payload]),
    )

    with crashing_after(gold, "write_dark_events"):
        status, error = run("refresh", f"--log={tmp_path}/log")
    assert status == 1 and "stage gold_dark_events failed" in error
    assert not (tmp_path / "lake" / "metrics.json").exists()
    assert not (tmp_path / "lake" / "gold" / "tanker_flow").exists()

    status, stages = run("refresh", f"--log={tmp_path}/log")
    assert status == 0
    assert list(stages)[::2] == ["bronze_ingest", "gold_dark_events", "metrics_export"]
    assert stages["silver_refine"]["duplicate_groups"] == 0
    assert stages["gold_tanker_indicators"]["floating_storage_candidates"] == 1

    metrics = read_metrics(tmp_path)
    assert list(metrics["layers"].values()) == [10, 6, 1, 1, 1]
    assert metrics["quarantine_rate"] == 0.1429
    assert metrics["quarantine_reasons"] == [{"reason_code": "NULL_ISLAND", "count": 1}]
    assert metrics["dark_events"] == {
        "count": 1,
        "vessels": 1,
        "avg_confidence": 1.0,
        "max_gap_minutes": 90.0,
    }
    assert metrics["top_dark_events"][0]["dark_start"] == "2025-03-08 00:30"
    assert [hour["tanker_share"] for hour in metrics["commodity"]["flow"]] == [1.0, 0.5]
    assert [vessel["name"] for vessel in metrics["vessel_positions"]] == [
        "TEST TANKER",
        "",
    ]
    assert [flag["flag_country"] for flag in metrics["top_flags"]] == [
        "Lowland",
        "Unknown",
    ]
    assert metrics["top_destinations"][0]["destination"] == "ROTTERDAM"
    assert metrics["regions"][0]["reading"] == "Congested / anchorage"
    assert list(metrics["product_locations"][0]["regions"]) == metrics["region_order"]
    assert metrics["anomalies"]["overspeed_sample"][0]["sog"] == 44.4
    assert metrics["freshness"]["latest_event_time"] == "2025-03-08T02:00:00Z"
    assert all(metrics["freshness"].values())
    assert len(metrics) == 17

    status, headline = run("report", "--gap-threshold=500", "--storage-points=6")
    assert (
        status,
        headline["gold_dark_events"],
        headline["floating_storage_candidates"],
    ) == (0, 4, 0)
    assert read_metrics(tmp_path)["dark_events"]["count"] == 4


def test_empty_log_directory_produces_empty_metrics(run, tmp_path):
    assert run("refresh", f"--log={tmp_path}/log")[0] == 0
    metrics = read_metrics(tmp_path)
    assert set(metrics["layers"].values()) == {0}
    assert (metrics["quarantine_rate"], metrics["vessel_positions"]) == (0, [])


def test_duplicate_bronze_record_fails_refresh(run, spark, tmp_path):
    bronze_frames = frames(spark, ["?"])
    Lake(spark, str(tmp_path / "lake")).bronze.append(
        bronze_frames.union(bronze_frames)
    )
    status, error = run("refresh", f"--log={tmp_path}/log")
    assert status == 1 and "stage bronze_ingest failed" in error


def test_cli_commands_run_on_existing_bronze_data(run, spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.bronze.append(
        frames(
            spark,
            [
                make_position_json(DEFAULT_MMSI, HOUR),
                make_profile_json(DEFAULT_MMSI, 0, Type=80),
            ],
        )
    )
    assert run("rebuild")[1]["positions"] == 1

    lake.bronze.append(frames(spark, [make_position_json(DEFAULT_MMSI, 0)]))
    assert (
        main(
            [
                "merge-late",
                f"--lake={lake.root}",
                f"--countries={tmp_path}/countries.json",
            ]
        )
        == 0
    )
    assert values(lake.positions.read(), "event_time") == [time_at(0), time_at(HOUR)]

    assert main(["monitor", "fleet_state", f"--lake={lake.root}"]) == 0
    assert values(lake.fleet_state.read(), "event_time", "ship_type") == [
        (time_at(HOUR), 80)
    ]

    assert main(["publish", f"--lake={lake.root}", f"--log={tmp_path}/replayed"]) == 0
    assert (
        values(spark.read.parquet(f"{tmp_path}/replayed"), "msg_key")
        == [str(DEFAULT_MMSI).encode()] * 3
    )

    assert main(["compact", f"--lake={lake.root}"]) == 0
    assert len(lake.positions.read().inputFiles()) == 1


def test_refresh_ingests_published_log_and_reports_dropped_late_records(
    run, spark, tmp_path
):
    messages = [
        (
            make_position_json(DEFAULT_MMSI, 3650 * 24 * HOUR),
            "2025-03-08T00:00:01+00:00",
        ),
        ("?", None),
        ("é", "no time"),
    ]
    bronze_frames = create_dataframe(
        spark,
        schemas.BRONZE_FRAMES,
        [frame(payload, edge_ingest_ts=ingest_ts) for payload, ingest_ts in messages],
    )
    publish_to_folder(bronze_frames, f"{tmp_path}/log/replayed")
    with crashing_after(gold, "write_dark_events"):
        assert run("refresh", f"--log={tmp_path}/log")[0] == 1
    lake = Lake(spark, str(tmp_path / "lake"))
    assert values(lake.bronze.read(), "raw_payload", "edge_ingest_ts") == sorted(
        messages
    )

    append_parquet_file(
        tmp_path / "log",
        schemas.LOG_RECORDS,
        [record(make_position_json(DEFAULT_MMSI, second)) for second in range(50)],
    )
    _, stages = run(
        "refresh",
        f"--log={tmp_path}/log",
        "--lateness=1 hour 30 minutes",
        "--gap-threshold=900",
    )
    cutoff = time_at(days=3650, hours=-1.5)
    assert (
        stages["silver_refine"]["dropped_late"],
        stages["silver_refine"]["cutoff"],
    ) == (50, str(cutoff))
    assert stages["gold_dark_events"]["gap_threshold_s"] == 900
    assert lake.refreshes.read().collect() == [
        (1, 53, cutoff, 50, 1, 0, 0, 0, 2, 0, 900)
    ]


def test_invalid_options_return_descriptive_errors(run):
    assert run("report", "--gap-threshold=0") == (
        1,
        "error: the gap threshold must be at least 1 second\n",
    )
    assert run("refresh", "--kafka-servers=broker.example:9092") == (
        1,
        "error: --kafka-servers needs --kafka-topic\n",
    )
    assert run("report", "--gold-format=papyrus") == (
        1,
        "error: the table format 'papyrus' is not installed\n",
    )


def test_queries_are_listed_and_run_by_name(spark, data_root, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    assert (
        main(
            [
                "query",
                "layer_freshness",
                f"--data={data_root}/sf0.001",
                f"--output={tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_exported_metrics_match_report_queries(spark, hostile_capture, tmp_path):
    capture = Capture(spark, hostile_capture)
    lake = capture.lake_over_frames()
    maintenance.rebuild_silver(lake, capture.lookups())
    gold.rebuild_gold(lake, capture.countries())
    headline = export_metrics(lake, capture.lookups())
    metrics = json.loads(headline.first().document)
    assert_matches_sql(headline.drop("document"), METRICS_HEADLINE_SQL, hostile_capture)

    lake.positions.read().write.parquet(f"{tmp_path}/position_history.parquet")
    lake.ship_static.read().drop("destination").write.parquet(
        f"{tmp_path}/static_history.parquet"
    )
    for name in (
        "bronze_frames.parquet",
        "mid_countries.parquet",
        "destination_aliases.parquet",
    ):
        (tmp_path / name).symlink_to(Path(hostile_capture, name))
    entries_by_query = {
        "live_map_positions": metrics["vessel_positions"],
        "region_congestion": metrics["regions"],
        "flow_recent": metrics["commodity"]["flow"],
        "floating_storage_top": metrics["commodity"]["floating_storage_top"],
        **{name: entries for name, entries in metrics.items() if name in all_queries()},
    }
    assert len(entries_by_query) == 10
    for name, entries in entries_by_query.items():
        ranked = sorted(run_sql(all_queries()[name].sql, tmp_path)[1])
        assert (
            [tuple(entry.values()) for entry in entries]
            == [row[1:] for row in ranked]
            != []
        ), name


def test_commodity_metrics_are_empty_until_tanker_tables_are_built(lake):
    gold.write_dark_events(lake, lake.positions.read(), lookups(lake.spark).countries)
    headline = export_metrics(lake, lookups(lake.spark)).first()
    assert headline.document == Path(lake.metrics_path).read_text()
    assert json.loads(headline.document)["commodity"] == {}
    assert (headline.bronze, headline.distinct_tankers) == (0, 0)


def test_missing_bronze_table_is_treated_as_empty(spark, tmp_path):
    append_parquet_file(
        tmp_path / "position_history.parquet",
        schemas.POSITION_HISTORY,
        [report(DEFAULT_MMSI, 0)],
    )
    append_parquet_file(tmp_path / "static_history.parquet", schemas.STATIC_HISTORY, [])
    layers = values(audits.layer_freshness(spark, str(tmp_path)), "layer", "row_count")
    assert layers == [
        ("bronze_frames", 0),
        ("position_history", 1),
        ("static_history", 0),
    ]


def test_backfill_overwrites_table_and_prefers_valid_frames(lake):
    lake.bronze.append(
        frames(
            lake.spark,
            [make_position_json(DEFAULT_MMSI, 0, sog=sog) for sog in (-1, None, 2)],
        )
    )
    for _ in range(2):
        backfilled = maintenance.backfill_positions(lake, lookups(lake.spark).countries)
        assert values(backfilled, "mid", "sog") == [("244", None)]
    assert lake.bronze.read().count() == 3


def test_vessel_state_upsert_applies_only_newer_reports(lake):
    def upsert(*reports):
        state = maintenance.upsert_vessel_state(
            lake.vessel_state, positions(lake.spark, reports)
        )
        return values(state, "mmsi", "event_time", "sog", "action")

    upsert(report(1, 10), report(2, 10))
    batch = [
        report(1, 11, sog=None),
        report(2, 10, sog=9.0),
        report(2, 9),
        report(3, 0),
    ]
    assert upsert(*batch) == [
        (1, time_at(11), None, "updated"),
        (2, time_at(10), 5.0, "unchanged"),
        (3, time_at(0), 5.0, "inserted"),
    ]
    assert {row[-1] for row in upsert(*batch)} == {"unchanged"}
