"""Deduplicated web archives: each payload is stored once, and later captures of it are revisit records.

Originals are selected and revisits resolved by grouping headers on the payload digest. All file I/O goes through
Spark, so it works on any file system and a failed task leaves no partial files.
"""

import gzip
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.llm.rows import id_sort_key, batched_text_udf
from wakeline.llm.warc_records import Record, Visit, format_record, parse_archive
from wakeline.operators.joins import lookup_join
from wakeline.runtime.concurrency import run_concurrently
from wakeline.runtime.files import Location
from wakeline.runtime.scratch import materialize

_NON_STRING_TYPES = {
    "page_id": pa.int64(),
    "http_head": pa.binary(),
    "payload_bytes": pa.int64(),
    "payload": pa.binary(),
}
_RECORD_SCHEMA = pa.schema(
    [
        (name, _NON_STRING_TYPES.get(name, pa.string()))
        for name in ("archive", *Record._fields)
    ]
)
_BATCH_BYTES = 4 << 20
_GZIP_LEVEL = 3
_MAX_CONCURRENT_RENAMES = 16


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_payload_bytes: int = 0,
    records_per_file: int = 20_000,
) -> None:
    """Write one record per page, each a separate gzip member, to ``.warc.gz`` files in a new ``output_dir``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Among pages with identical payloads
    of at least ``min_payload_bytes``, the one with the smallest id is written as a response and the rest as revisits.

    Null html becomes an empty payload. Null ids sort last, and null ids and URLs are omitted from the
    header. Spaces and control characters in a URL are percent-encoded. Rows that tie for the smallest id are all
    responses, so duplicate rows produce duplicate records. Empty input produces a directory with no records.

    The directory is published only when complete. A failed run leaves a staging directory and is safe to retry.
    """
    captures = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        lit(f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        lit(None).cast("binary").alias("http_head"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    _write_captures(captures, output_dir, min_payload_bytes, records_per_file)


def read_archives(
    spark: SparkSession, *input_dirs: str, payloads: bool = True
) -> DataFrame:
    """Read every ``Record`` from the ``.warc`` and ``.warc.gz`` files in ``input_dirs``, with its ``archive`` path.

    If ``payloads`` is false, ``payload`` is null, but sizes and digests still come from the stored bytes.
    Each task holds one file in memory at a time. A corrupt file fails the job with an error that names it.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(list(input_dirs))
    )
    return files.select("path", "content").mapInArrow(
        partial(_parse_archives, payloads), from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the response and revisit records, filling in each revisit's payload and size from its original.

    The original is the response with the same digest and the smallest page id, with ties broken by earliest date.
    ``refers_to`` is its page id. Unmatched revisits are kept, with a null payload and size.
    """
    is_revisit = col("record_type") == "revisit"
    records = materialize(
        records.select(*_RECORD_SCHEMA.names).where(
            col("record_type").isin("response", "revisit")
        )
    )
    revisit_digests = materialize(
        records.where(is_revisit).select("payload_digest").distinct()
    )
    sort_key = struct(id_sort_key("page_id"), "date", "record_id")
    originals = (
        lookup_join(
            records.where(~is_revisit), revisit_digests, ["payload_digest"], "left_semi"
        )
        .groupBy("payload_digest")
        .agg(
            min_by(struct("page_id", "payload_bytes", "payload"), sort_key).alias(
                "original"
            )
        )
    )
    payload_cols = {
        name: when(is_revisit, col(f"original.{name}")).otherwise(col(name))
        for name in ("payload_bytes", "payload")
    }
    resolved = lookup_join(
        records, materialize(originals), ["payload_digest"]
    ).withColumns(payload_cols)
    return resolved.select(
        *_RECORD_SCHEMA.names,
        when(is_revisit, col("original.page_id")).alias("refers_to"),
    )


def merge_archives(
    records: DataFrame,
    output_dir: str,
    min_payload_bytes: int = 0,
    records_per_file: int = 20_000,
) -> None:
    """Rewrite the responses and revisits of several crawls, deduplicating payloads across all of them.

    Each record keeps its URL, date and HTTP headers but gets new WARC headers. ``records`` must have been read with
    payloads, and must include the original of every revisit.
    """
    resolved = resolve_revisits(records)
    if (
        unresolved := resolved.where(col("payload").isNull())
        .select("record_id")
        .first()
    ):
        raise ValueError(f"no archive holds the payload of {unresolved.record_id}")
    _write_captures(
        resolved.select(*Visit._fields, "http_head", "payload"),
        output_dir,
        min_payload_bytes,
        records_per_file,
    )


def _write_captures(
    captures: DataFrame, output_dir: str, min_payload_bytes: int, records_per_file: int
) -> None:
    spark = captures.sparkSession
    target = Location(spark, output_dir)
    if target.exists():
        raise FileExistsError(output_dir)
    # Deduplicate on SHA-256, because pages can be crafted to collide under the format's SHA-1.
    captures = captures.select(
        unhex(sha2("payload", 256)).alias("digest"),
        struct(id_sort_key("page_id").alias("id"), "date").alias("seniority"),
        struct(*Visit._fields).alias("visit"),
        "http_head",
        "payload",
    )
    originals = (
        captures.where(length("payload") >= min_payload_bytes)
        .groupBy("digest")
        .agg(
            F.min(struct("seniority", "visit")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    original = when(col("original.seniority") < col("seniority"), col("original.visit"))
    member = batched_text_udf(_members, pa.binary())(
        "payload", "http_head", "visit", original
    )
    members = lookup_join(captures, materialize(originals), ["digest"]).select(
        member.cast("string")
    )
    staging_dir = Location(spark, f"{target.path.rstrip('/')}.draft-{uuid.uuid4().hex}")
    members.write.option("maxRecordsPerFile", records_per_file).text(
        staging_dir.path, compression="none", lineSep="\0"
    )
    _rename_part_files(spark, staging_dir)
    staging_dir.publish_as(target)


def _rename_part_files(spark: SparkSession, directory: Location) -> None:
    """Rename ``.txt`` part files to ``.warc.gz`` concurrently, since each rename blocks on the file system."""
    part_files = [name for name in directory.names() if name.endswith(".txt")]

    def rename_batch(offset: int) -> None:
        for name in part_files[offset::_MAX_CONCURRENT_RENAMES]:
            (directory / name).publish_as(
                directory / f"{name.removesuffix('.txt')}.warc.gz"
            )

    run_concurrently(
        spark,
        *(partial(rename_batch, offset) for offset in range(_MAX_CONCURRENT_RENAMES)),
    )


def _members(*columns: pa.Array) -> pa.Array:
    """Encode each record as a gzip member, omitting the final zero byte, which the writer adds as its line separator."""
    members = []
    for payload, http_head, visit, original in zip(
        *(column.to_pylist() for column in columns)
    ):
        record = format_record(
            Visit(**visit), payload, http_head, original and Visit(**original)
        )
        member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
        # A member ends with the high byte of its uncompressed size. From 16 MiB up, an empty member supplies the zero.
        members.append(
            (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
        )
    return pa.array(members, pa.binary())


def _parse_archives(
    payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                yield from _record_batches(
                    path, parse_archive(content.as_py()), payloads
                )
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


def _record_batches(
    path: str, records: Iterable[Record], payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for record in records:
        rows.append((path, *(record if payloads else record._replace(payload=None))))
        buffered_bytes += record.payload_bytes + len(record.http_head or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_RECORD_SCHEMA))
            )
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_RECORD_SCHEMA)))
