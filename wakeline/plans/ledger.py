"""Audit ledger of refresh runs: frame counts by outcome, dropped late reports and the settings used."""

from collections.abc import Mapping

from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wakeline.sources.lake import Lake
from wakeline.streaming import silver

_COUNT_COLUMNS = ("frames", *silver.OUTCOMES)


def count_unrecorded_frames(lake: Lake) -> dict[str, int]:
    """Count frames read by silver but not yet in the ledger, by outcome, including those from interrupted runs."""
    stream_id, counts = silver.totals(lake)
    if run_commits := [
        name for name in lake.refreshes.commits() if name.endswith(stream_id)
    ]:
        counts.subtract(
            lake.refreshes.scan(run_commits)
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
            .first()
            .asDict()
        )
    return {name: counts[name] for name in _COUNT_COLUMNS}


def record_run(lake: Lake, metrics: Mapping[str, object]) -> None:
    """Append a ledger row built from the stage summaries. The commit name identifies the stream it covers."""
    run_no = len(lake.refreshes.commits()) + 1
    string_values = {
        name: None if value is None else str(value)
        for name, value in {**metrics, "run_no": run_no}.items()
    }
    schema = StructType.fromDDL(lake.refreshes.schema)
    run_df = lake.spark.sql("SELECT 1").select(
        *(lit(string_values[f.name]).cast(f.dataType).alias(f.name) for f in schema)
    )
    lake.refreshes.append(run_df, f"{run_no:010d}-{silver.totals(lake)[0]}")
