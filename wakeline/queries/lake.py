"""Queries that run end-to-end lake jobs: refreshes and their audit ledger, gold tables and the metrics export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.analytics.audits import find_duplicate_offsets
from wakeline.operators.picking import union_by_name
from wakeline.plans import gold
from wakeline.plans.export import export_metrics
from wakeline.plans.maintenance import merge_reports, rebuild_silver
from wakeline.plans.refresh import Refresh
from wakeline.plans.watchlist import write_watchlist
from wakeline.queries import dark, identity, movement, sql, tankers
from wakeline.settings import DEFAULT_DARK_RULE, DEFAULT_LATENESS, DarkRule
from wakeline.sources.capture import Capture
from wakeline.sources.tables import DEFAULT_FORMAT


def metrics_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from bronze in batch, and export metrics for every layer as the dashboard's JSON.

    Returns one row of summary metrics, with the contents of the metrics file in ``document``.
    """
    capture = Capture(spark, data_dir)
    lake = capture.lake_over_frames()
    lookups = capture.lookups()
    rebuild_silver(lake, lookups)
    gold.rebuild_gold(lake, lookups.countries)
    return export_metrics(lake, lookups)


# Covers all ``metrics_export`` columns except ``document``, which contains the run timestamp.
METRICS_HEADLINE_SQL = f"""
WITH {sql.FRAMES}, {sql.gaps("valid")}, {sql.tanker_list(sql.PROFILE_FRAMES)}, {sql.STORAGE},
sizes AS (
    SELECT (SELECT count(*) FROM frames) AS bronze,
           (SELECT count(*) FROM reports) AS silver_positions,
           (SELECT count(reason_code) FROM checked) AS silver_quarantine,
           (SELECT count(*) FROM {sql.PROFILE_FRAMES}) AS silver_ship_static,
           (SELECT count(*) FROM dark) AS gold_dark_events)
SELECT *, coalesce({sql.ratio("silver_quarantine", "silver_positions + silver_quarantine", 4)}, 0) AS quarantine_rate,
       (SELECT count(*) FROM storage) AS distinct_tankers,
       (SELECT count(*) FROM storage WHERE is_floating_storage) AS floating_storage_candidates,
       (SELECT max(event_time) FROM reports) AS latest_event_time
FROM sizes
"""


def lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from log ingestion to metrics export in a new lake, and return output row counts.

    This is the job run by ``wakeline refresh``. Returns one row per output table or file.
    """
    capture = Capture(spark, data_dir)
    refresh = Refresh(capture.empty_lake(), capture.log_stream(), capture.lookups())
    refresh.run()
    return refresh.output_counts()


LAKE_REFRESH_SQL = f"""
WITH {sql.frames(sql.LOG_AS_FRAMES)}, {sql.gaps("valid")}, {sql.tanker_list(sql.PROFILE_FRAMES)}, {sql.STORAGE}
SELECT 1 AS stage_order, 'bronze_ingest' AS stage, 'bronze' AS output_name, count(*) AS row_count FROM frames
UNION ALL SELECT 2, 'silver_refine', 'positions', count(*) FROM reports
UNION ALL SELECT 2, 'silver_refine', 'quarantine', count(reason_code) FROM checked
UNION ALL SELECT 2, 'silver_refine', 'ship_static', count(*) FROM {sql.PROFILE_FRAMES}
UNION ALL SELECT 3, 'gold_dark_events', 'dark_events', count(*) FROM dark
UNION ALL SELECT 4, 'gold_tanker_indicators', 'tanker_flow', count(*) FROM ({sql.hourly_flow("reports")})
UNION ALL SELECT 4, 'gold_tanker_indicators', 'floating_storage', count(*) FROM storage
UNION ALL SELECT 5, 'metrics_export', 'metrics', 1
"""


def refresh_ledger(
    spark: SparkSession,
    data_dir: str,
    lateness: str = DEFAULT_LATENESS,
    rule: DarkRule = DEFAULT_DARK_RULE,
) -> DataFrame:
    """Refresh a lake three times and return the audit ledger of each run's frame counts by outcome.

    The first run processes the stored frames, the second adds the log records, and the third has no new data.
    The six counts from ``dropped_late`` to ``ignored`` sum to each run's ``frames``.
    """
    capture = Capture(spark, data_dir)
    lake = capture.empty_lake()
    duplicate_count = find_duplicate_offsets(
        lake.bronze.append(capture.frames())
    ).count()
    for log_stream in (None, capture.log_stream(), capture.log_stream()):
        Refresh(
            lake,
            log_stream,
            capture.lookups(),
            lateness,
            rule,
            known_duplicate_offsets=duplicate_count,
        ).run()
    return lake.refreshes.read()


_RUNS = """(
    SELECT raw_payload, kafka_partition, kafka_offset, 1 AS run FROM bronze_frames
    UNION ALL SELECT decode(msg_value), kafka_partition, kafka_offset, 2
    FROM log_records ANTI JOIN bronze_frames USING (kafka_partition, kafka_offset))"""

REFRESH_LEDGER_SQL = f"""
WITH {sql.frames(_RUNS)},
judged AS (
    SELECT *, coalesce(run = 2 AND event_time <= max(event_time) FILTER (run = 1) OVER () - INTERVAL 2 HOUR, false)
              AS is_late FROM valid),
stored AS (SELECT mmsi, event_time, min(run) AS run FROM judged WHERE NOT is_late GROUP BY ALL),
runs AS (SELECT unnest([1, 2, 3]) AS run_no),
silences AS (
    SELECT run_no AS run FROM runs JOIN stored ON stored.run <= run_no
    QUALIFY {sql.seconds_between("lag(event_time) OVER (PARTITION BY run_no, mmsi ORDER BY event_time)", "event_time")} > 1800),
counted AS (
    SELECT run_no, (SELECT count(*) FROM frames WHERE run = run_no) AS frames,
           (SELECT max(event_time) - INTERVAL 2 HOUR FROM stored WHERE run < run_no) AS cutoff,
           (SELECT count(*) FROM judged WHERE run = run_no AND is_late) AS dropped_late,
           (SELECT count(*) FROM stored WHERE run = run_no) AS positions_added,
           (SELECT count(*) FROM judged WHERE run = run_no AND NOT is_late) AS punctual,
           (SELECT count(reason_code) FROM checked WHERE run = run_no) AS quarantined,
           (SELECT count(*) FROM {sql.PROFILE_FRAMES} WHERE run = run_no) AS profiles,
           (SELECT count(*) FROM silences WHERE run = run_no) AS dark_events
    FROM runs)
SELECT run_no, frames, cutoff, dropped_late, positions_added, punctual - positions_added AS duplicates, quarantined,
       profiles, frames - dropped_late - punctual - quarantined - profiles AS ignored, dark_events,
       1800::DOUBLE AS gap_threshold_s
FROM counted
"""


def gold_publish(
    spark: SparkSession, data_dir: str, table_format: str = DEFAULT_FORMAT
) -> DataFrame:
    """Republish the gold tables after a new load, summarizing them before staging, once staged and after publishing.

    The initial tables are built from history, and the new versions also include bronze reports. Returns one row
    per phase. Readers still see the complete previous versions while the new ones are staged.
    """
    capture = Capture(spark, data_dir)
    lake = capture.empty_lake(table_format)
    history = capture.empty_history()

    def stage_tables() -> gold.StagedVersions:
        return gold.stage_gold(
            lake, history.read(), capture.profiles(), capture.countries()
        )

    def summarize_phase(phase: str) -> DataFrame:
        return gold.summarize_gold(lake).select(lit(phase).alias("phase"), "*")

    history.append(capture.positions())
    gold.publish(stage_tables())
    before_summary = summarize_phase("before")

    merge_reports(history, capture.frames())
    staged_versions = stage_tables()
    staged_summary = summarize_phase("staged")
    gold.publish(staged_versions)
    return union_by_name(before_summary, staged_summary, summarize_phase("after"))


def _gold_overview_sql(source: str) -> str:
    return f"""(
    WITH {sql.gaps(source)}, {sql.TANKERS}, {sql.STORAGE}
    SELECT count(*) AS dark_events, count(DISTINCT mmsi) AS vessels_affected,
           coalesce(sum(gap_seconds), 0)::BIGINT AS dark_seconds, 1800::DOUBLE AS gap_threshold_s,
           (SELECT count(*) FROM ({sql.hourly_flow("reports")})) AS flow_hours,
           (SELECT count(*) FROM storage) AS tankers_with_positions,
           (SELECT count(*) FROM storage WHERE is_floating_storage) AS floating_storage_candidates
    FROM dark)"""


GOLD_PUBLISH_SQL = f"""
WITH {sql.FRAMES},
merged AS (FROM position_history UNION ALL BY NAME FROM valid ANTI JOIN position_history USING (mmsi, event_time))
SELECT unnest(['before', 'staged']) AS phase, * FROM {_gold_overview_sql("position_history")}
UNION ALL SELECT 'after', * FROM {_gold_overview_sql("merged")}
"""


def gold_vessel_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dark events, port calls and loitering to gold, and aggregate vessel risk indicators into a watchlist.

    Returns one row per vessel with a position. ``signals`` is the number of indicator types triggered.
    """
    capture = Capture(spark, data_dir)
    inputs = (
        capture.positions(),
        capture.profiles(),
        capture.port_zones(),
        capture.countries(),
    )
    return write_watchlist(capture.empty_lake(), *inputs).drop("gold_computed_ts")


def _vessel_aggregate_sql(
    subquery: str, agg_expr: str = "count(*)", match: str = "f.mmsi = v.mmsi"
) -> str:
    return f"(SELECT coalesce({agg_expr}, 0)::BIGINT FROM ({subquery}) f WHERE {match})"


GOLD_VESSEL_WATCHLIST_SQL = f"""
WITH {sql.TANKERS},
signs AS (
    SELECT mmsi, {sql.flag_country()} AS flag_country, mmsi IN (FROM tanker_list) AS is_tanker,
           {_vessel_aggregate_sql(dark.GOLD_DARK_EVENTS_SQL)} AS dark_events,
           {_vessel_aggregate_sql(dark.GOLD_DARK_EVENTS_SQL, "sum(gap_seconds)")} AS dark_seconds,
           {_vessel_aggregate_sql(movement.PORT_CALLS_SQL)} AS port_calls,
           {_vessel_aggregate_sql(movement.LOITERING_EPISODES_SQL)} AS loitering_episodes,
           {_vessel_aggregate_sql(movement.POSITION_JUMPS_SQL)} AS position_jumps,
           {_vessel_aggregate_sql(dark.DARK_DRAUGHT_CHANGES_SQL)} AS dark_draught_changes,
           {_vessel_aggregate_sql(tankers.TANKER_ENCOUNTERS_SQL, match="v.mmsi IN (mmsi_a, mmsi_b)")} AS encounter_partners,
           {_vessel_aggregate_sql(identity.VESSEL_IDENTITY_GROUPS_SQL, "max(group_size) - 1")} AS linked_identities,
           {_vessel_aggregate_sql(tankers.GOLD_FLOATING_STORAGE_SQL, "count_if(f.is_floating_storage)")} > 0
               AS is_floating_storage
    FROM (SELECT DISTINCT mmsi FROM position_history) v)
SELECT *, (sign(dark_events) + sign(loitering_episodes) + sign(position_jumps) + sign(dark_draught_changes)
           + sign(encounter_partners) + sign(linked_identities) + is_floating_storage::INT)::INT AS signals
FROM signs
"""
