"""Helpers for starting and awaiting streaming queries, with exactly-once table writes."""

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wakeline.runtime.files import Location
from wakeline.runtime.scratch import materialize, tidy_steps
from wakeline.sources.tables import AppendTable

BatchWriter = Callable[[DataFrame, int], object]

_POLL_SECONDS = 1


def start(
    stream: DataFrame,
    checkpoint: str,
    write_batch: BatchWriter,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` for each micro-batch.

    ``every`` is the trigger interval, such as "1 minute". If omitted, the query processes all available data and stops.
    """

    def write_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with tidy_steps(batch.sparkSession):
            write_batch(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(write_with_cleanup).trigger(**trigger).start()


class BatchCommit:
    """An idempotent append of one micro-batch to one table.

    The commit name combines the checkpoint's writer ID and the batch ID. Each table therefore tracks its own
    progress, and a replayed batch skips the tables it has already committed to.
    """

    def __init__(self, table: AppendTable, checkpoint: str, batch_id: int) -> None:
        self.earlier = table.commits()
        self._table = table
        self._checkpoint = Location(table.spark, checkpoint)
        self._batch_id = batch_id
        self._writer = get_writer_id(table.spark, checkpoint)
        self._name = f"{self._writer}-{batch_id:010d}"

    def append(self, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Append the result of ``build_df`` unless this batch is already committed, and return the commit's rows."""
        existing_commits = [
            name for name in self.earlier if name.startswith(self._name)
        ]
        return (
            self._table.scan(existing_commits)
            if existing_commits
            else self._table.append(build_df(), self._name)
        )

    def append_unseen(self, df: DataFrame) -> DataFrame:
        """Append rows not already stored by another writer, such as a backfill or a stream whose checkpoint was lost."""

        def get_new_rows() -> DataFrame:
            other_commits = self._not_yet_passed(
                [name for name in self.earlier if not name.startswith(self._writer)]
            )
            return (
                self._table.lacking(materialize(df), other_commits)
                if other_commits
                else df
            )

        return self.append(get_new_rows)

    def _not_yet_passed(self, other_commits: list[str]) -> list[str]:
        """Return other writers' commits while they may overlap this batch, or an empty list once the stream is past them.

        Each batch consumes all available input, so the batch after the one that first sees a commit ends past its data.
        """
        if not other_commits:
            return []
        state_file = (
            self._checkpoint / f"others-{self._table.path.rpartition('/')[2]}.json"
        )
        digest = hashlib.sha256(" ".join(other_commits).encode()).hexdigest()
        state = state_file.read_json()
        if state.get("digest") != digest:
            state_file.write_json(state := {"digest": digest, "batch": self._batch_id})
        return other_commits if self._batch_id <= state["batch"] + 1 else []


def start_appending(
    stream: DataFrame, table: AppendTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append a stateless stream to a table, writing each row exactly once."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        BatchCommit(table, checkpoint, batch_id).append_unseen(batch)

    table.create()
    return start(stream, checkpoint, write_batch, every)


def idempotent_batch_writer(apply_update: Callable[[DataFrame], object]) -> BatchWriter:
    """Wrap an idempotent update as a ``BatchWriter``. The batch ID is ignored because replays are safe."""
    return lambda batch, _: apply_update(batch)


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


def get_writer_id(spark: SparkSession, checkpoint: str) -> str:
    """Get or create the writer ID. It is stored in the checkpoint, so it resets exactly when batch IDs do."""
    id_file = Location(spark, f"{checkpoint}/writer")
    if not id_file.exists():
        id_file.write_text(f"stream-{uuid.uuid4().hex}")
    return id_file.read_text()
