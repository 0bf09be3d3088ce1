"""Queries that run the corpus operators with production settings on the tables in a data directory.

Each query returns a compact summary of its operator's output, such as counts and checksums instead of full text.
Where the result can be expressed in SQL, a simple DuckDB reference query follows it, and the tests compare the two.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from wakeline.llm import (
    decontamination,
    licenses,
    mixing,
    pii,
    simhash,
    substring_dedup,
    suffix_dedup,
    top_k,
    toxicity,
    warc,
)
from wakeline.llm.rows import ensure_parallelism
from wakeline.runtime.scratch import scratch_path

# Budget of 150% of the total word count, capped at two epochs, with source weights cycling through 5, 2 and 1.
STANDARD_MIX = {
    "weights": partial(mixing.cycled_weights, cycle=(5, 2, 1)),
    "budget_share": 1.5,
    "max_epochs": 2,
}

_ALPHANUMERIC_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or directory ``<table>.parquet`` from ``data_dir``, repartitioning if parallelism is too low."""
    return ensure_parallelism(
        spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 20-word window that also occurs earlier in the corpus, and summarize the result per document."""
    deduped = substring_dedup.remove_repeated_words(
        read_table(spark, data_dir, "documents"), window=20
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_WORDS_SQL = r"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead = 20 AS is_whole
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
judged AS (
    SELECT *, is_whole AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS is_later
    FROM windows),
covered AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a severity model on the labelled documents and score every document with its expected severity."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    model = toxicity.fit_toxicity(docs, toxicity.grades_from_flags(labels))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "toxic", "p_toxic", "severity", "grade"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document: well-formed addresses and numbers, plus spans found by weak supervision."""
    docs = read_table(spark, data_dir, "documents")
    detections = pii.find_pii(docs, pii.fit_pii(docs)).withColumn(
        "base", F.filter("spans", lambda span: span.is_base)
    )

    def count_by_kind(kind: str) -> Column:
        return _array_size(F.filter("base", lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    def format_spans(column: str) -> Column:
        return array_join(
            transform(
                column, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *map(count_by_kind, ("email", "ip", "card", "phone")),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, read them back and resolve the revisit records."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_payload_bytes=0
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WARC_REVISITS_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM pages),
records AS (SELECT *, nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i : i + 4])::INT + 1]
                        FOR i IN range(1, 160, 5)], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM records
"""


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions, using exact and fuzzy matching."""
    key_phrases = [notice.phrase for notice in licenses.KEY_PHRASES]
    exact_matches = F.filter(
        "notices",
        lambda notice: (notice.max_edits == 0) & notice.phrase.isin(key_phrases),
    )
    scanned = licenses.scan_licenses(
        read_table(spark, data_dir, "documents")
    ).withColumn("base", exact_matches)
    return scanned.select(
        "doc_id",
        "n_words",
        _array_size("base").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        _format_labels("base.label").alias("base_labels"),
        _format_labels("notices.label").alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


# Covers only the ``license_notices`` columns that do not depend on fuzzy matching.
KEY_PHRASE_PLACES_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
phrases(phrase, label) AS (
    VALUES (['cc', 'by'], 'cc-by'), (['general', 'public', 'license'], 'gpl'),
           (['all', 'rights', 'reserved'], 'reserved')),
places AS (
    SELECT doc_id, label, unnest([i FOR i IN range(len(words)) IF words[i + 1 : i + len(phrase)] = phrase]) AS place
    FROM docs JOIN phrases ON list_contains(words, phrase[1]))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-word window from a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, unnest([words[i + 1 : i + 10] FOR i IN range(greatest(len(words) - 9, 1))]) AS content
    FROM items WHERE len(words) > 0),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next
    FROM words),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(content))) AS place
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(content)) FROM windows)) AS width FROM ahead)
    JOIN windows ON next[: width] = content)
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    manifest = mixing.mix_manifest(
        read_table(spark, data_dir, "documents"), **STANDARD_MIX
    )
    return manifest.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring also found in a document with a smaller id, and summarize each result."""
    deduped = suffix_dedup.remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=50
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_BYTES_SQL = """
WITH docs AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
suffixes AS (
    SELECT doc_id, place, bytes[place + 1 : place + 50] AS content
    FROM (SELECT *, unnest(range(octet_length(bytes))) AS place FROM docs)),
judged AS (
    SELECT *, octet_length(content) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS is_later
    FROM suffixes),
covered AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed FROM judged),
marked AS (
    SELECT *, is_removed > lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (is_removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(content[1 : 1]), '' ORDER BY place) FILTER (NOT is_removed), '')))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the SimHash of their 4-word shingles, linking fingerprints within Hamming distance 4."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 vectors by inner product for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k.search_top_k(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5, scale=256
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS terms FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.terms, v.terms)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")


def _format_labels(labels: str) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
