"""The scheduled refresh pipeline, which runs each stage in order from log ingestion to metrics export."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wakeline.analytics.dark import materialize_report_slots
from wakeline.operators.picking import union_by_name
from wakeline.plans import gold, ledger
from wakeline.plans.export import export_metrics, read_metrics
from wakeline.plans.summaries import log_and_validate_summary
from wakeline.settings import (
    DEFAULT_DARK_RULE,
    DEFAULT_LATENESS,
    DEFAULT_STORAGE_RULE,
    DarkRule,
    StorageRule,
)
from wakeline.sources.lake import Lake
from wakeline.sources.lookups import Lookups
from wakeline.streaming import bronze, silver
from wakeline.streaming.runner import await_streams


class StageError(RuntimeError):
    """Raised when a refresh stage fails. Downstream stages are not run."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


class _Stage(NamedTuple):
    name: str
    run: Callable[[], DataFrame]
    outputs: Mapping[str, Callable[[], DataFrame]]
    known_duplicates: int = 0


@dataclass(frozen=True)
class Refresh:
    """Refresh a lake from a stream of ``log`` records, or from existing bronze data if ``log`` is None.

    Streams resume from their checkpoints and everything else is recomputed, so an interrupted refresh
    can be completed by rerunning it. ``known_duplicate_offsets`` is the number of duplicated offsets
    to tolerate in an inherited bronze table that already contained duplicates.
    """

    lake: Lake
    log: DataFrame | None
    lookups: Lookups
    lateness: str = DEFAULT_LATENESS
    dark_rule: DarkRule = DEFAULT_DARK_RULE
    storage_rule: StorageRule = DEFAULT_STORAGE_RULE
    known_duplicate_offsets: int = 0

    def run(self) -> dict[str, dict]:
        """Run the stages in order and return their summaries. Raises ``StageError`` on the first failure.

        A successful run appends a row to the lake's ``refreshes`` ledger.
        """
        summaries = {}
        for stage in self._stages():
            try:
                summaries[stage.name] = log_and_validate_summary(
                    stage.name, stage.run(), stage.known_duplicates
                )
            except Exception as error:
                raise StageError(stage.name, error) from error
        ledger.record_run(
            self.lake, summaries["silver_refine"] | summaries["gold_dark_events"]
        )
        return summaries

    def output_counts(self) -> DataFrame:
        """Return the current row count of each stage output."""
        counts = (
            read().agg(
                lit(stage_order), lit(stage.name), lit(output_name), F.count("*")
            )
            for stage_order, stage in enumerate(self._stages(), start=1)
            for output_name, read in stage.outputs.items()
        )
        return union_by_name(
            *(
                count_df.toDF("stage_order", "stage", "output_name", "row_count")
                for count_df in counts
            )
        )

    def _stages(self) -> list[_Stage]:
        lake = self.lake
        silver_tables = {
            "positions": lake.positions.read,
            "quarantine": lake.quarantine.read,
            "ship_static": lake.ship_static.read,
        }
        tanker_tables = {
            "tanker_flow": lake.tanker_flow.read,
            "floating_storage": lake.floating_storage.read,
        }
        # Both gold stages share the slots. Compute them lazily because silver must finish first.
        get_slots = cache(
            lambda: materialize_report_slots(lake.positions.read(), self.dark_rule)
        )
        return [
            _Stage(
                "bronze_ingest",
                self._ingest,
                {"bronze": lake.bronze.read},
                self.known_duplicate_offsets,
            ),
            _Stage("silver_refine", self._refine, silver_tables),
            _Stage(
                "gold_dark_events",
                lambda: self._find_dark_events(get_slots()),
                {"dark_events": lake.dark_events.read},
            ),
            _Stage(
                "gold_tanker_indicators",
                lambda: self._measure_tankers(get_slots()),
                tanker_tables,
            ),
            _Stage(
                "metrics_export", self._export, {"metrics": lambda: read_metrics(lake)}
            ),
        ]

    def _ingest(self) -> DataFrame:
        if self.log is not None:
            await_streams(bronze.start_ingest(self.log, self.lake))
        return bronze.summarize(self.lake)

    def _refine(self) -> DataFrame:
        cutoff = lit(silver.cutoff(self.lake.positions, self.lateness)).cast(
            "timestamp_ntz"
        )
        await_streams(silver.start_all(self.lake, self.lookups, self.lateness))
        frame_counts = {
            name: lit(count)
            for name, count in ledger.count_unrecorded_frames(self.lake).items()
        }
        return silver.summarize(self.lake).withColumns(
            {"cutoff": cutoff, **frame_counts}
        )

    def _find_dark_events(self, slots: DataFrame) -> DataFrame:
        gold.write_dark_events(
            self.lake,
            self.lake.positions.read(),
            self.lookups.countries,
            self.dark_rule,
            slots,
        )
        return gold.summarize_dark_events(self.lake)

    def _measure_tankers(self, slots: DataFrame) -> DataFrame:
        inputs = (
            self.lake.positions.read(),
            self.lake.ship_static.read(),
            self.lookups.countries,
        )
        return gold.write_tanker_indicators(
            self.lake, *inputs, self.storage_rule, slots
        )

    def _export(self) -> DataFrame:
        return export_metrics(self.lake, self.lookups).drop("document")
