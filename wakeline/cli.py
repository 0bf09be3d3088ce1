"""Command-line interface for scheduled refreshes, continuous streams, maintenance and built-in queries."""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics.frames import get_valid_reports
from wakeline.plans import maintenance, publish
from wakeline.plans.compaction import DEFAULT_FILE_BYTES, compact_positions
from wakeline.plans.export import export_metrics
from wakeline.plans.gold import rebuild_gold
from wakeline.plans.refresh import Refresh, StageError
from wakeline.plans.watchlist import write_watchlist
from wakeline.queries.catalog import all_queries
from wakeline.runtime.scratch import tidy_steps
from wakeline.runtime.session import build_session
from wakeline.settings import (
    DEFAULT_DARK_RULE,
    DEFAULT_LATENESS,
    DEFAULT_STORAGE_RULE,
    DarkRule,
    StorageRule,
)
from wakeline.sources.kafka import KafkaLog
from wakeline.sources.lake import Lake
from wakeline.sources.lookups import Lookups, read_aliases, read_countries
from wakeline.sources.schemas import PORT_ZONES
from wakeline.sources.tables import DEFAULT_FORMAT, stream_log
from wakeline.streaming import bronze, monitors, silver
from wakeline.streaming.runner import await_streams

PASSWORD_ENV_VAR = "WAKELINE_KAFKA_PASSWORD"

_MONITORS: dict[str, Callable[[Lake, str | None], monitors.Monitor]] = {
    "dark_alerts": lambda lake, interval: monitors.dark_alerts(
        get_valid_reports(lake.bronze.stream()), lake, every=interval
    ),
    "region_crossings": lambda lake, interval: monitors.region_crossings(
        get_valid_reports(lake.bronze.stream()), lake, interval
    ),
    "tanker_flow": lambda lake, interval: monitors.tanker_flow(
        lake.bronze.stream(), lake.ship_static.read(), lake, interval
    ),
    "feed_quality": lambda lake, interval: monitors.feed_quality(
        lake.bronze.stream(), lake, interval
    ),
    "fleet_state": lambda lake, interval: monitors.fleet_state(
        lake.bronze.stream(), lake, interval
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list(options.name)
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    spark = build_session(f"wakeline-{options.command}", dict(options.conf))
    try:
        with tidy_steps(spark):
            options.run(spark, options)
    except (StageError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _list(chosen: str | None) -> None:
    """List the ready-made queries, or describe one."""
    queries = all_queries()
    overview = "\n".join(f"{name:28}{query.purpose}" for name, query in queries.items())
    print(inspect.getdoc(queries[chosen].run) if chosen else overview)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drain the log and bring every table and the metrics file up to date."""
    lake = _create_gold_lake(spark, options)
    log = _read_log_stream(spark, options)
    lookups = _load_lookups(spark, options)
    _print_summary(
        Refresh(
            lake,
            log,
            lookups,
            options.lateness,
            *_build_rules(options),
            options.known_duplicate_offsets,
        ).run()
    )


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep bronze and silver current from the log, until stopped."""
    lake = Lake(spark, options.lake)
    lookups = _load_lookups(spark, options)
    ingest = bronze.start_ingest(_read_log_stream(spark, options), lake, options.every)
    await_streams(
        ingest, silver.start_all(lake, lookups, options.lateness, options.every)
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute gold and the metrics file from silver as it stands."""
    lake = _create_gold_lake(spark, options)
    lookups = _load_lookups(spark, options)
    rebuild_gold(lake, lookups.countries, *_build_rules(options))
    _print_summary(export_metrics(lake, lookups).drop("document").first().asDict())


def _watchlist(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute the behaviour tables in gold and the watchlist from silver as it stands."""
    lake = _create_gold_lake(spark, options)
    zones = spark.read.schema(PORT_ZONES).parquet(options.zones)
    countries = read_countries(spark, options.countries)
    vessels = write_watchlist(
        lake,
        lake.positions.read(),
        lake.ship_static.read(),
        zones,
        countries,
        *_build_rules(options),
    )
    _print_summary(
        {
            "vessels": vessels.count(),
            "with_signals": vessels.filter("signals > 0").count(),
        }
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the small files of the positions table into a few ordered ones for each day."""
    daily_stats = compact_positions(
        Lake(spark, options.lake).positions, options.file_bytes
    )
    count_columns = ("row_count", "files_before", "files_after")
    _print_summary(
        daily_stats.groupBy()
        .sum(*count_columns)
        .toDF(*count_columns)
        .fillna(0)
        .first()
        .asDict()
    )


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute the silver tables from all of bronze."""
    lake = Lake(spark, options.lake)
    maintenance.rebuild_silver(lake, _load_lookups(spark, options))
    _print_summary(silver.summarize(lake).first().asDict())


def _merge_late(spark: SparkSession, options: argparse.Namespace) -> None:
    """Insert the reports in bronze that came too late for the position stream."""
    lake = Lake(spark, options.lake)
    inserted = maintenance.merge_reports(
        lake.positions, lake.bronze.read(), read_countries(spark, options.countries)
    )
    _print_summary({"inserted": inserted.count()})


def _monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep one of the live tables current from bronze."""
    table = _MONITORS[options.name](Lake(spark, options.lake), options.every).drained()
    _print_summary({"rows": table.count()})


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replay bronze's frames to a log, keyed by vessel."""
    frames = Lake(spark, options.lake).bronze.read()
    if options.log:
        publish.publish_to_folder(frames, options.log, options.partitions)
    else:
        publish.publish_to_kafka(frames, _create_kafka_log(options))


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a capture."""
    result = all_queries()[options.name].run(spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wakeline", description="Ship-position lakehouse and analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in (*option_groups, _add_conf_arg):
            add_options(subparser)
        return subparser

    refresh_parser = add_command(
        "refresh",
        _refresh,
        _add_lake_arg,
        _add_log_args,
        _add_lookup_args,
        _add_lateness_arg,
        _add_rule_args,
    )
    refresh_parser.add_argument(
        "--known-duplicate-offsets",
        type=int,
        default=0,
        help="log positions that bronze is known to hold twice",
    )
    follow_parser = add_command(
        "follow",
        _follow,
        _add_lake_arg,
        _add_log_args,
        _add_lookup_args,
        _add_lateness_arg,
    )
    follow_parser.add_argument(
        "--every",
        default="5 minutes",
        help="interval between micro-batches (%(default)s)",
    )
    add_command("report", _report, _add_lake_arg, _add_lookup_args, _add_rule_args)
    watchlist_parser = add_command(
        "watchlist", _watchlist, _add_lake_arg, _add_countries_arg, _add_rule_args
    )
    watchlist_parser.add_argument(
        "--zones", required=True, help="port areas as boxes, as Parquet"
    )
    compact_parser = add_command("compact", _compact, _add_lake_arg)
    compact_parser.add_argument(
        "--file-bytes",
        type=int,
        default=DEFAULT_FILE_BYTES,
        help="target file size (%(default)s)",
    )
    add_command("rebuild", _rebuild, _add_lake_arg, _add_lookup_args)
    add_command("merge-late", _merge_late, _add_lake_arg, _add_countries_arg)

    monitor_parser = add_command("monitor", _monitor, _add_lake_arg)
    monitor_parser.add_argument("name", choices=_MONITORS)
    monitor_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of draining",
    )

    publish_parser = add_command("publish", _publish, _add_lake_arg, _add_log_args)
    publish_parser.add_argument(
        "--partitions",
        type=int,
        default=publish.DEFAULT_PARTITIONS,
        help="for --log (%(default)s)",
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    query_parser.add_argument("--data", required=True, help="folder of the capture")
    query_parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; else the first rows are shown",
    )

    list_parser = subparsers.add_parser(
        "list", help=_list.__doc__, description=_list.__doc__
    )
    list_parser.add_argument("name", nargs="?", choices=all_queries(), metavar="NAME")
    return parser


def _add_conf_arg(parser: argparse.ArgumentParser) -> None:
    def setting(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="Spark setting",
    )


def _add_lake_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--lake", required=True, help="folder of the lake")


def _add_countries_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--countries",
        required=True,
        help="flag state by MID, as Parquet or a .json object",
    )


def _add_lookup_args(parser: argparse.ArgumentParser) -> None:
    _add_countries_arg(parser)
    parser.add_argument(
        "--aliases",
        required=True,
        help="port by cleaned destination, as Parquet or a .json object",
    )


def _add_lateness_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--lateness",
        default=DEFAULT_LATENESS,
        help="how late a report may be (%(default)s)",
    )


def _add_log_args(parser: argparse.ArgumentParser) -> None:
    log_group = parser.add_mutually_exclusive_group(required=True)
    log_group.add_argument("--log", help="log records as Parquet")
    log_group.add_argument(
        "--kafka-servers", help="HOST:PORT of a Kafka-compatible log"
    )
    parser.add_argument("--kafka-topic")
    parser.add_argument(
        "--kafka-username",
        help=f"use TLS and SASL PLAIN, with the password in ${PASSWORD_ENV_VAR}",
    )


def _add_rule_args(parser: argparse.ArgumentParser) -> None:
    rule_options = {
        "--gap-threshold": (
            DEFAULT_DARK_RULE.gap_threshold_seconds,
            "seconds of silence above which a vessel is dark",
        ),
        "--cadence-multiplier": (
            DEFAULT_DARK_RULE.cadence_multiplier,
            "usual intervals that give full confidence",
        ),
        "--storage-radius": (
            DEFAULT_STORAGE_RULE.radius_nm,
            "widest spread of a storing tanker, in nautical miles",
        ),
        "--storage-span": (
            DEFAULT_STORAGE_RULE.min_span_hours,
            "its shortest stay, in hours",
        ),
        "--storage-speed": (
            DEFAULT_STORAGE_RULE.max_avg_sog,
            "its highest mean speed, in knots",
        ),
        "--storage-points": (DEFAULT_STORAGE_RULE.min_points, "its fewest reports"),
    }
    for flag, (default, help_text) in rule_options.items():
        parser.add_argument(
            flag,
            type=type(default),
            default=default,
            metavar="N",
            help=f"{help_text} (%(default)s)",
        )
    parser.add_argument(
        "--estimate-cadence",
        action="store_true",
        help="take an approximate lower median as cadence",
    )
    parser.add_argument(
        "--gold-format",
        default=DEFAULT_FORMAT,
        help="an installed Spark data source (%(default)s)",
    )


def _create_gold_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake(spark, options.lake, gold_format=options.gold_format)


def _build_rules(options: argparse.Namespace) -> tuple[DarkRule, StorageRule]:
    return (
        DarkRule(
            options.gap_threshold, options.cadence_multiplier, options.estimate_cadence
        ),
        StorageRule(
            options.storage_radius,
            options.storage_span,
            options.storage_speed,
            options.storage_points,
        ),
    )


def _load_lookups(spark: SparkSession, options: argparse.Namespace) -> Lookups:
    return Lookups(
        read_countries(spark, options.countries), read_aliases(spark, options.aliases)
    )


def _read_log_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (
        stream_log(spark, options.log)
        if options.log
        else _create_kafka_log(options).stream(spark)
    )


def _create_kafka_log(options: argparse.Namespace) -> KafkaLog:
    password = os.environ.get(PASSWORD_ENV_VAR, "")
    if not options.kafka_topic:
        raise ValueError("--kafka-servers needs --kafka-topic")
    if options.kafka_username and not password:
        raise ValueError(f"--kafka-username needs the password in ${PASSWORD_ENV_VAR}")
    return KafkaLog(
        options.kafka_servers, options.kafka_topic, options.kafka_username, password
    )


def _print_summary(summary: dict) -> None:
    print(json.dumps(summary, indent=2, default=str))
