"""Table abstractions for three write modes: full overwrite, append and upsert by key.

Writes are staged in a hidden directory and then renamed into place, so a failed job never exposes partial
output. Like Spark's streaming checkpoints, this requires a file system with atomic renames and a single writer
per table at a time. Writes never delete data: replaced files remain until an operator removes them.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, concat_ws, lit
from pyspark.sql.types import StructType

from wakeline.functions.clock import to_event_date
from wakeline.operators.joins import lookup_join
from wakeline.operators.picking import highest_per_key
from wakeline.runtime.files import Location
from wakeline.runtime.scratch import materialize
from wakeline.sources.schemas import LOG_RECORDS

COMMIT_COLUMN = "commit"
DATE = "event_date"
DEFAULT_FORMAT = "parquet"
_VERSION_COLUMN = "version"
_SENTINEL_DATE = "0000-00-00"
_TOMBSTONE_COLUMN = "withdrawn"


def stream_parquet(
    spark: SparkSession, path: str, schema: str, may_expire: bool = False
) -> DataFrame:
    """Stream a Parquet file, or all files arriving under a directory. All pending files form one micro-batch.

    If ``may_expire`` is set, files deleted before they are read are skipped instead of failing the stream.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, ignoreMissingFiles=may_expire
    )
    if Location(spark, path).is_file():
        # The file source rejects a single file path, but accepts a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def stream_log(spark: SparkSession, path: str) -> DataFrame:
    """Stream a Parquet-backed message log from its earliest record, skipping expired files."""
    return stream_parquet(spark, path, LOG_RECORDS, may_expire=True)


class SnapshotVersion:
    """One version of a ``SnapshotTable``, with its metadata: format, schema and run settings."""

    def __init__(
        self, spark: SparkSession, folder: Location, description: dict | None = None
    ) -> None:
        self.folder = folder
        self.description = description or (folder / "_version.json").read_json()
        self._spark = spark

    def read(self) -> DataFrame:
        """Read this version using its recorded format and schema."""
        schema = StructType.fromJson(self.description["schema"])
        return self._spark.read.load(
            self.folder.path, self.description["format"], schema
        )


class SnapshotTable:
    """A versioned table that every run fully overwrites. The schema may change between runs.

    Each run adds a ``version=<number>`` directory, and the highest version is current. Readers therefore never
    see a missing or partially written table, and in-flight reads of an older version can finish.
    """

    def __init__(
        self, spark: SparkSession, path: str, table_format: str = DEFAULT_FORMAT
    ) -> None:
        if table_format != DEFAULT_FORMAT:
            _require_format(spark, table_format)
        self.spark = spark
        self.path = path
        self._format = table_format

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._numbers())

    def current(self) -> SnapshotVersion:
        """Return the latest published version."""
        if not (versions := self._numbers()):
            raise FileNotFoundError(f"no run has written {self.path}")
        return SnapshotVersion(
            self.spark,
            Location(self.spark, f"{self.path}/{_VERSION_COLUMN}={versions[-1]}"),
        )

    def read(self) -> DataFrame:
        """Read the latest published version."""
        return self.current().read()

    def stage(self, df: DataFrame, **settings: object) -> SnapshotVersion:
        """Write a staged version, which is not visible to readers until it is published."""
        staging_dir = _staging_folder(self.spark, self.path)
        df.write.save(staging_dir.path, self._format)
        metadata = {"format": self._format, "schema": df.schema.jsonValue(), **settings}
        (staging_dir / "_version.json").write_json(metadata)
        return SnapshotVersion(self.spark, staging_dir, metadata)

    def publish(self, staged: SnapshotVersion) -> DataFrame:
        """Make a staged version current with an atomic rename, and return its rows."""
        next_version = max(map(int, self._numbers()), default=0) + 1
        target = Location(
            self.spark, f"{self.path}/{_VERSION_COLUMN}={next_version:010d}"
        )
        staged.folder.publish_as(target)
        return SnapshotVersion(self.spark, target, staged.description).read()

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self.publish(self.stage(df))

    def _numbers(self) -> list[str]:
        return _list_partition_values(Location(self.spark, self.path), _VERSION_COLUMN)


class AppendTable:
    """A table that streaming and batch jobs append to in atomic commits.

    ``key`` identifies a row; its last column increases as data arrives, such as an offset or a timestamp.
    If ``dated_by`` is set, files are partitioned by the date of that timestamp column, and commit names end in
    ``.<max date>``, so reads of recent rows can skip older commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        dated_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._dated_by = dated_by
        self._partitions = [DATE] if dated_by else []

    @property
    def columns(self) -> list[str]:
        """The column names of the declared schema."""
        return StructType.fromDDL(self.schema).names

    def commits(self) -> list[str]:
        """Return the sorted commit names."""
        self._finish_replacing()
        return _list_partition_values(Location(self.spark, self.path), COMMIT_COLUMN)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        return self.scan().drop(COMMIT_COLUMN, DATE)

    def read_last_day(self, commits: Sequence[str]) -> DataFrame:
        """Read the latest date partition across ``commits``."""
        return self.read_from_day(
            max(map(_parse_commit_max_date, commits), default=""), commits
        )

    def read_from_day(self, start_date: str, commits: Sequence[str]) -> DataFrame:
        """Read rows in ``commits`` on or after an ISO date. Commits that end earlier are pruned before file listing."""
        recent_df = self.scan(
            [
                name
                for name in commits
                if start_date <= (_parse_commit_max_date(name) or start_date)
            ]
        )
        return recent_df.filter(col(DATE).cast("string") >= start_date).drop(
            COMMIT_COLUMN, DATE
        )

    def read_days_of(
        self, df: DataFrame, commits: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the stored rows for the dates present in ``df``, pruning all other date partitions."""
        # The set stays small: one entry per date, regardless of row count.
        dates = df.agg(collect_set(to_event_date(self._dated_by))).scalar()
        return (
            self.scan(commits)
            .filter(array_contains(dates, col(DATE)))
            .drop(COMMIT_COLUMN, DATE)
        )

    def read_since_start_of(
        self, df: DataFrame, commits: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the stored rows at or after the minimum offset or timestamp in ``df``. The scan skips older data."""
        sequence_col = self.key[-1]
        stored_df = self.scan(commits).filter(
            col(sequence_col) >= df.agg(F.min(sequence_col)).scalar()
        )
        if self._dated_by:
            stored_df = stored_df.filter(
                col(DATE) >= df.agg(F.min(to_event_date(self._dated_by))).scalar()
            )
        return stored_df.drop(COMMIT_COLUMN, DATE)

    def scan(self, commits: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``commits``, including the partition columns."""
        schema = f"{self.schema}, {COMMIT_COLUMN} string" + (
            f", {DATE} date" if self._dated_by else ""
        )
        reader = self.spark.read.schema(schema)
        if commits:
            return reader.option("basePath", self.path).parquet(
                *map(self._commit_path, commits)
            )
        if commits is None and Location(self.spark, self.path).exists():
            self._finish_replacing()
            return reader.parquet(self.path)
        return self.spark.createDataFrame([], schema).limit(0)

    def stream(self) -> DataFrame:
        """Read existing and newly appended rows as a stream."""
        return stream_parquet(self.spark, self.path, self.schema)

    def create(self) -> None:
        """Create the table directory so that it can be streamed before its first commit."""
        Location(self.spark, self.path).make_folder()

    def lacking(self, df: DataFrame, commits: Sequence[str] | None = None) -> DataFrame:
        """Anti-join ``df`` against the stored keys. ``df`` is evaluated several times and should be cheap to read."""
        stored_df = (
            self.read_days_of(df, commits)
            if self._dated_by
            else self.read_since_start_of(df, commits)
        )
        return lookup_join(
            df, stored_df.select(*self.key).distinct(), self.key, "left_anti"
        )

    def append(self, df: DataFrame, commit: str | None = None) -> DataFrame:
        """Append ``df`` as a single commit and return the written rows."""
        commit = commit or _new_commit_name()
        return self._read_folder(self._publish(self._stage(df), commit))

    @contextmanager
    def appending(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage ``df``, yield the staged rows, and commit them only if the ``with`` block succeeds."""
        staging_dir = self._stage(df)
        yield self._read_folder(staging_dir)
        self._publish(staging_dir, _new_commit_name())

    def create_from(self, df: DataFrame, commit: Column) -> None:
        """Create a date-partitioned table with one commit per value of ``commit``. The table must not exist yet."""
        tagged_df = df.select(
            *self.columns,
            commit.alias("name"),
            to_event_date(self._dated_by).alias(DATE),
        )
        commits_df = tagged_df.groupBy("name").agg(
            concat_ws(".", "name", F.max(DATE)).alias(COMMIT_COLUMN)
        )
        output_df = (
            lookup_join(tagged_df, commits_df, ["name"])
            .drop("name")
            .hint("rebalance", COMMIT_COLUMN, DATE)
        )
        output_df.write.partitionBy(COMMIT_COLUMN, DATE).parquet(self.path)

    @contextmanager
    def replacing(
        self,
        df: DataFrame,
        commit_prefix: str = "batch",
        folders: Sequence[str] | None = None,
    ) -> Iterator[DataFrame]:
        """Like ``appending``, but replace all existing rows, or only those in the given ``folders``.

        Replaced directories are moved to ``_retired``. If the job fails during these moves, they are completed on the
        next table access. If ``df`` already has ``event_date``, its partitioning and sort order are preserved on write.
        """
        folders = (
            [f"{COMMIT_COLUMN}={commit}" for commit in self.commits()]
            if folders is None
            else list(folders)
        )
        staging_dir = self._stage(df)
        yield self._read_folder(staging_dir)
        commit = self._full_name(staging_dir, _new_commit_name(commit_prefix))
        (staging_dir / "_replaces.json").write_json(
            {"commit": commit, "folders": folders}
        )
        staging_dir.publish_as(Location(self.spark, f"{self.path}/_incoming"))
        self._finish_replacing()

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` as a single commit. If the write fails, the existing rows are kept."""
        with self.replacing(df):
            pass

    def _finish_replacing(self) -> None:
        incoming_dir = Location(self.spark, f"{self.path}/_incoming")
        if (
            manifest := incoming_dir.exists()
            and (incoming_dir / "_replaces.json").read_json()
        ):
            root = Location(self.spark, self.path)
            for folder in manifest["folders"]:
                (root / folder).move_to(
                    root / f"_retired/{manifest['commit']}/{folder}"
                )
            incoming_dir.move_to(
                Location(self.spark, self._commit_path(manifest["commit"]))
            )

    def _commit_path(self, commit: str) -> str:
        return f"{self.path}/{COMMIT_COLUMN}={commit}"

    def _stage(self, df: DataFrame) -> Location:
        if self._dated_by and DATE not in df.columns:
            # Rebalance to avoid writing one small file per task per date. Spark splits oversized partitions.
            df = df.select(
                *self.columns, to_event_date(self._dated_by).alias(DATE)
            ).hint("rebalance", DATE)
        staging_dir = _staging_folder(self.spark, self.path)
        df.select(*self.columns, *self._partitions).write.partitionBy(
            self._partitions
        ).parquet(staging_dir.path)
        return staging_dir

    def _full_name(self, staging_dir: Location, commit: str) -> str:
        return (
            f"{commit}.{max(_list_partition_values(staging_dir, DATE), default=_SENTINEL_DATE)}"
            if self._dated_by
            else commit
        )

    def _publish(self, staging_dir: Location, commit: str) -> Location:
        target = Location(
            self.spark, self._commit_path(self._full_name(staging_dir, commit))
        )
        staging_dir.publish_as(target)
        return target

    def _read_folder(self, folder: Location) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(folder.path)
        )


class KeyedTable:
    """A merge-on-read table with one current row per key, where an upsert writes only the changed rows.

    Reads return the latest version of each key. Every ``snapshot_every``-th commit is a full snapshot,
    so a read never merges more commits than that. Do not change this interval for an existing table.
    If ``key`` is omitted, all columns form the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        snapshot_every: int = 24,
    ) -> None:
        key = key or StructType.fromDDL(schema).names
        self._versions = AppendTable(
            spark, path, f"{schema}, {_TOMBSTONE_COLUMN} boolean", key
        )
        self._snapshot_every = snapshot_every

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return bool(self._versions.commits())

    def read(self) -> DataFrame:
        """Read the current rows. Later upserts are not visible in the returned DataFrame."""
        commits = self._commits_since_snapshot()
        versions_df = self._versions.scan(commits)
        return (self._current(versions_df) if len(commits) > 1 else versions_df).drop(
            COMMIT_COLUMN, _TOMBSTONE_COLUMN
        )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Atomically upsert ``df``, which must have at most one row per key, and return the applied changes.

        A row with ``withdrawn`` set to true is a tombstone that deletes its key.
        """
        commits = self._commits_since_snapshot()
        commit_number = int(commits[-1]) + 1 if commits else 0
        commit = f"{commit_number:010d}"
        if _TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if not commits:
            return self._versions.append(df.filter(~col(_TOMBSTONE_COLUMN)), commit)
        if commit_number % self._snapshot_every:
            return self._versions.append(df, commit)
        changes_df = materialize(df.select(*self._versions.columns))
        versions_df = changes_df.withColumn(COMMIT_COLUMN, lit(commit)).unionByName(
            self._versions.scan(commits)
        )
        self._versions.append(self._current(versions_df), commit)
        return changes_df

    def _commits_since_snapshot(self) -> list[str]:
        commits = self._versions.commits()
        return (
            commits[-(int(commits[-1]) % self._snapshot_every + 1) :] if commits else []
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        key = self._versions.key
        columns = self._versions.columns
        latest_df = highest_per_key(
            versions_df,
            key,
            [COMMIT_COLUMN],
            [name for name in columns if name not in key],
        )
        return latest_df.filter(~col(_TOMBSTONE_COLUMN)).select(*columns)


def _new_commit_name(prefix: str = "batch") -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def _parse_commit_max_date(commit: str) -> str:
    """Return the date suffix of a commit name, or an empty string if it has none."""
    return commit.partition(".")[2]


def _staging_folder(spark: SparkSession, table_path: str) -> Location:
    return Location(spark, f"{table_path}/_staging/{uuid.uuid4().hex}")


def _list_partition_values(folder: Location, column: str) -> list[str]:
    return [
        name.removeprefix(f"{column}=")
        for name in folder.names()
        if name.startswith(f"{column}=")
    ]


def _require_format(spark: SparkSession, table_format: str) -> None:
    data_source = spark._jvm.org.apache.spark.sql.execution.datasources.DataSource
    try:
        data_source.lookupDataSource(
            table_format, spark._jsparkSession.sessionState().conf()
        )
    except (AnalysisException, Py4JJavaError) as error:
        raise ValueError(
            f"the table format {table_format!r} is not installed"
        ) from error
