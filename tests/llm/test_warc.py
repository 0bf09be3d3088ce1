"""Round-trip tests for WARC archives. All pages and the corrupt archive are synthetic."""

import base64
import gzip
import hashlib

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import id_order, with_conflicting_columns
from wakeline.llm.warc import (
    merge_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from wakeline.runtime.files import Location

PAGES_SCHEMA = "page_id long, url string, html string"
ROWS = [
    (5, "http://a.example/5", "<p>größe 🚢</p>"),
    (2, "http://a.example/2", "<p>größe 🚢</p>"),
    (2, "http://a.example/2", "<p>größe 🚢</p>"),
    (None, "http://a.example/none", "<p>größe 🚢</p>"),
    (3, None, None),
    (4, "", ""),
    (
        6,
        "http://a.example/x y\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n\x00",
    ),
    *((page_id, f"http://b.example/{page_id}", "hot") for page_id in range(100, 160)),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_expected_records(rows, min_payload_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            (
                other_id
                for other_id, _, other_html in rows
                if (other_html or "") == (html or "")
            ),
            key=id_order,
        )
        is_revisit = canonical_id != page_id and len(payload) >= min_payload_bytes
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        yield page_id, payload, len(payload), digest(payload), *type_and_reference


def collect_warc_records(spark, *folders):
    records_df = resolve_revisits(read_archives(spark, *map(str, folders)))
    return records_df.select(
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ).collect()


@pytest.mark.parametrize(
    ("session", "min_payload_bytes"), [("spark", 0), ("cramped", 3)]
)
def test_round_trip(request, tmp_path, session, min_payload_bytes):
    spark = request.getfixturevalue(session)
    folder = tmp_path / "archives"
    write_archives(
        with_conflicting_columns(spark.createDataFrame(ROWS, PAGES_SCHEMA)),
        str(folder),
        min_payload_bytes,
        5,
    )
    assert_same_rows(
        collect_warc_records(spark, folder),
        build_expected_records(ROWS, min_payload_bytes),
    )

    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in folder.glob("*.warc.gz")
    )
    assert (
        archive_bytes.count(b"\r\n\r\nhot\r\n\r\n") == 1
        and b"\nWARC-Type: forged" not in archive_bytes
    )
    records = read_archives(spark, str(folder)).collect()
    response_digests = {
        record.record_id: record.payload_digest
        for record in records
        if record.record_type == "response"
    }
    assert all(
        response_digests[r.refers_to_record] == r.payload_digest
        for r in records
        if r.record_type == "revisit"
    )


def test_record_larger_than_16_mib(spark, tmp_path):
    pages_df = spark.sql(
        "SELECT id AS page_id, 'u' AS url, repeat('ahoy', 4300000 * int(id < 2)) AS html FROM range(3)"
    )
    write_archives(pages_df.coalesce(1), str(tmp_path / "out"))
    records_df = resolve_revisits(
        read_archives(spark, str(tmp_path / "out"), payloads=False)
    )
    rows = records_df.select("page_id", "payload_bytes", "refers_to").collect()
    assert sorted(rows) == [(0, 17_200_000, None), (1, 17_200_000, 0), (2, 0, None)]


def test_merge_deduplicates_across_crawls(spark, tmp_path):
    crawls = {
        "a": [(7, "u7", "x"), (8, "u8", "x"), (9, "u9", "y")],
        "b": [(1, "u1", "x"), (10, "u10", "y")],
    }
    for name, rows in crawls.items():
        write_archives(spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path / name))
    merge_archives(
        read_archives(spark, str(tmp_path / "a"), str(tmp_path / "b")),
        str(tmp_path / "merged"),
    )
    assert_same_rows(
        collect_warc_records(spark, tmp_path / "merged"),
        build_expected_records(crawls["a"] + crawls["b"]),
    )


def test_uncompressed_third_party_archive_with_orphaned_revisit(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <a>\r\nWARC-Payload-Digest:\r\n sha1:abc\r\n"
        b"WARC-Page-ID: no-number\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    assert collect_warc_records(spark, tmp_path) == [
        (None, None, None, "ABC", "revisit", None)
    ]
    with pytest.raises(ValueError, match="<a>"):
        merge_archives(read_archives(spark, str(tmp_path)), str(tmp_path / "merged"))


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 20\r\n\r\nshort")
    with pytest.raises(Exception, match="cut.warc is damaged"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "out"))
    assert collect_warc_records(spark, tmp_path / "out") == []


def test_failed_write_leaves_no_partial_output_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    pages_df = spark.range(0, 6, 1, 2).selectExpr(
        "id AS page_id", "'http://example.org' AS url", "string(id % 2) AS html"
    )
    folder = tmp_path / "crawl"
    original_publish_as = Location.publish_as

    def fail_on_one_file(source, target):
        if "part-00001" in source.path:
            raise OSError("the file system went away")
        original_publish_as(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(Location, "publish_as", fail_on_one_file)
        write_archives(pages_df, str(folder))
    assert not folder.exists()

    write_archives(pages_df, f"{folder}/")
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(folder))
    assert sorted(
        row.page_id for row in read_archives(spark, str(folder)).collect()
    ) == list(range(6))
