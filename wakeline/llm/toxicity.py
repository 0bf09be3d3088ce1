"""Toxicity severity grading with cumulative-link ordinal regression on hashed words and word stems."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, explode, lit, sqrt, when, xxhash64

from wakeline.llm.arrays import read_uint64_windows, mix_bits
from wakeline.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from wakeline.llm.rows import unique_column_name, batched_text_udf, with_fields
from wakeline.llm.words import ALPHANUMERIC, Words
from wakeline.operators.joins import lookup_join
from wakeline.operators.picking import highest_per_key
from wakeline.runtime.scratch import materialize

_TERM_BITS = 40
_STEM_BYTES = (4, 6)
# A term that occurs once in a text of this many words has a feature value of 1.
_TYPICAL_WORD_COUNT = 100
_MAX_DENSITY = 8
_SEVERITY_TYPE = pa.struct(
    [
        ("severity", pa.float64()),
        ("grade", pa.int32()),
        ("p_toxic", pa.float64()),
        ("toxic", pa.bool_()),
    ]
)


class ToxicityModel(NamedTuple):
    """The sorted hashes of the selected ``terms``, the observed ``grades``, and the fitted ordinal regression."""

    terms: np.ndarray
    grades: np.ndarray
    regression: OrdinalModel


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Convert binary labels to grades: 0 if not ``toxic``, 2 if toxic with ``quality`` 0, and 1 if otherwise toxic."""
    grade = when(col("toxic") == 0, 0).when(
        col("toxic") > 0, when(col("quality") == 0, 2).otherwise(1)
    )
    return labels.select("doc_id", grade.alias("grade"))


def fit_toxicity(
    docs: DataFrame,
    grades: DataFrame,
    max_training_rows: int = 20_000,
    max_terms: int = 2_048,
    l1: float = 0.1,
    l2: float = 0.02,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on documents labeled with a ``grade``: 0 for clean, and higher integers for more severe.

    Training uses a seeded sample of at most ``max_training_rows`` documents and the ``max_terms`` terms most
    associated with high grades. Their product bounds the entries collected to the driver, regardless of corpus size.

    Labels with a null id, or a null or negative grade, are ignored. Rows are deduplicated by id, keeping the highest
    grade and one text, and likewise by exact text. Grades need not be consecutive. With only one grade the
    model always predicts it, and with none it predicts 0. Other columns are ignored.
    """
    sample = materialize(_sample_training_rows(docs, grades, max_training_rows, seed))
    terms = _select_predictive_terms(sample, max_terms)
    entry_type = pa.struct([("column", pa.int32()), ("value", pa.float32())])
    entries = batched_text_udf(
        partial(_feature_lists, terms, entry_type), pa.list_(entry_type)
    )("text")
    table = (
        sample.select("doc_id", "grade", entries.alias("entries"))
        .toArrow()
        .sort_by("doc_id")
    )

    columns, values = (
        field.to_numpy() for field in pc.list_flatten(table["entries"]).flatten()
    )
    features = SparseRows(
        pc.list_parent_indices(table["entries"]).to_numpy(),
        columns.astype(np.int64),
        values,
    )
    unique_grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    weights, thresholds = fit_ordinal(
        features, levels, np.ones(len(levels)), len(terms), l1, l2
    )
    regression = OrdinalModel(weights[weights != 0], thresholds)
    return ToxicityModel(
        terms[weights != 0],
        unique_grades if len(unique_grades) else np.zeros(1, np.int32),
        regression,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the expected ``severity``, median ``grade``, ``p_toxic`` (probability of grade > 0) and ``toxic`` flag.

    A document is toxic if ``p_toxic`` exceeds ``threshold``. Existing columns with these names are replaced. Each row
    is scored independently on its full text, regardless of id, without a shuffle. Text that is null or has no
    words is clean, with severity 0. Empty input returns no rows.
    """
    return with_fields(
        docs,
        batched_text_udf(partial(_score, model, threshold), _SEVERITY_TYPE)("text"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags, leaving the input columns unchanged."""
    score_col = unique_column_name(docs, "rating")
    scored = docs.withColumn(
        score_col,
        batched_text_udf(partial(_score, model, threshold), _SEVERITY_TYPE)("text"),
    )
    return scored.filter(~col(score_col).toxic).drop(score_col)


def _sample_training_rows(
    docs: DataFrame, grades: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    grades = (
        grades.filter(col("grade") >= 0)
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    matched_grades = grades.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_grades = materialize(
        matched_grades.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    texts = lookup_join(texts, sampled_grades, ["doc_id"], "inner")
    deduped_by_id = highest_per_key(
        texts, ["doc_id", "grade"], ["text_hash"], ["text_hash", "text"]
    )
    return highest_per_key(
        deduped_by_id, ["text_hash"], ["grade", "doc_id"], ["grade", "doc_id", "text"]
    )


def _select_predictive_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most associated with grades above the minimum, ranked by z-score."""
    is_above_min = (col("grade") > (sample.agg(F.min("grade")).first()[0] or 0)).cast(
        "int"
    )
    base_rate = sample.agg(avg(is_above_min)).first()[0] or 0
    doc_terms = sample.select(
        "grade",
        batched_text_udf(_term_lists, pa.list_(pa.int64()))("text").alias("terms"),
    )
    association = (avg(is_above_min) - base_rate) * sqrt(F.count("*"))
    terms = doc_terms.select("grade", explode("terms").alias("term")).groupBy("term")
    terms = terms.agg(association.alias("trend"), F.count("*").alias("n_docs")).filter(
        "trend > 0 AND n_docs > 1"
    )
    return np.sort(
        terms.orderBy(desc("trend"), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _term_counts(words: Words, vocabulary: np.ndarray | None = None) -> SparseRows:
    """Count each hashed word and stem per text, optionally restricted to ``vocabulary``."""
    prefixes = read_uint64_windows(words.normal)[words.starts[:-1]]
    lengths = np.diff(words.starts) - 1
    text_idx = np.arange(len(words.counts)).repeat(words.counts)
    stems = [
        mix_bits(prefixes[lengths >= size] >> np.uint64(64 - 8 * size))
        for size in _STEM_BYTES
    ]
    terms = (
        np.concatenate([words.hashes(), *stems]) >> np.uint64(64 - _TERM_BITS)
    ).view(np.int64)
    pairs = (
        np.concatenate([text_idx, *(text_idx[lengths >= size] for size in _STEM_BYTES)])
        << _TERM_BITS
        | terms
    )
    if vocabulary is not None:
        pairs = pairs[
            pc.is_in(terms, pa.array(vocabulary)).to_numpy(zero_copy_only=False)
        ]
    pairs, counts = np.unique(pairs, return_counts=True)
    return SparseRows(pairs >> _TERM_BITS, pairs & (1 << _TERM_BITS) - 1, counts)


def _extract_features(words: Words, terms: np.ndarray) -> SparseRows:
    """Compute capped term densities, so that neither a long clean text nor one repeated word inflates the score."""
    row, term, count = _term_counts(words, terms)
    density = (
        2 * _TYPICAL_WORD_COUNT * count / (_TYPICAL_WORD_COUNT + words.counts[row])
    )
    return SparseRows(
        row, np.searchsorted(terms, term), np.minimum(density, _MAX_DENSITY)
    )


def _by_text(row: np.ndarray, n_texts: int, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(row, np.arange(n_texts + 1)), values
    )


def _term_lists(texts: pa.Array) -> pa.Array:
    row, term, _ = _term_counts(Words(texts, ALPHANUMERIC))
    return _by_text(row, len(texts), term)


def _feature_lists(terms: np.ndarray, entry: pa.DataType, texts: pa.Array) -> pa.Array:
    row, column, value = _extract_features(Words(texts, ALPHANUMERIC), terms)
    entries = pa.StructArray.from_arrays(
        [column.astype(np.int32), value.astype(np.float32)], type=entry
    )
    return _by_text(row, len(texts), entries)


def _score(model: ToxicityModel, threshold: float, texts: pa.Array) -> pa.Array:
    words = Words(texts, ALPHANUMERIC)
    exceedance = model.regression.exceedance(
        _extract_features(words, model.terms), len(texts)
    )
    p_at_least = (
        np.column_stack([np.ones(len(texts)), exceedance]) * (words.counts > 0)[:, None]
    )
    grade_steps = np.diff(model.grades, prepend=0)
    p_toxic = p_at_least[:, model.grades > 0].max(axis=1, initial=0.0)
    fields = [
        (p_at_least * grade_steps).sum(axis=1),
        ((p_at_least > 0.5) @ grade_steps).astype(np.int32),
        p_toxic,
        p_toxic > threshold,
    ]
    return pa.StructArray.from_arrays(fields, type=_SEVERITY_TYPE)
