"""Mix sources to target weights using capped water-filling, then full epochs plus a seeded fractional sample."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    regexp_count,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from wakeline.llm.rows import unique_column_name, with_fields
from wakeline.operators.joins import lookup_join
from wakeline.runtime.scratch import materialize

Weights = DataFrame | Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to repeat each document so that every ``source`` reaches its target weight.

    ``weights`` is a DataFrame of ``source`` and ``weight``, or a function that adds ``weight`` to a DataFrame of
    sources. The budget is ``budget_share`` times the total word count. Each source is capped at ``max_epochs``,
    and its excess is redistributed to the others by weight; budget that no source can absorb is left unused.

    Each document is included once per full epoch of its source. For the fractional epoch, documents are sampled in
    a seeded order until the target is met, to within half a document. Adds or replaces the columns ``size``
    (words), ``source_size``, ``target`` (per source), ``copies`` and ``taken`` (words). Results are independent
    of row order and partitioning.

    A null source is treated as its own source. Sources without a positive, finite weight get no budget, and
    multiple weights for a source are summed. Null and empty texts have size 0 and are never selected. Rows with
    the same id and text all count and are sampled together; ids may be null. Empty input returns an empty DataFrame.
    """
    plans = _build_source_plans(
        _materialize_sampling_keys(docs, seed), weights, budget_share, max_epochs
    )
    return _with_copies(docs, _word_count(), _sampling_key(seed), plans)


def mix_manifest(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return exactly the same plan as ``plan_mix``, keeping only ``doc_id`` and ``source`` from the input columns.

    Texts are scanned once, whereas ``plan_mix`` rereads them. Use this to review a mix, or to feed a loader
    that fetches documents by id.
    """
    keyed_docs = _materialize_sampling_keys(docs, seed)
    plans = _build_source_plans(keyed_docs, weights, budget_share, max_epochs)
    return _with_copies(keyed_docs, col("size"), col("lot"), plans).drop("lot")


def repeat_documents(planned: DataFrame) -> DataFrame:
    """Explode each document from ``plan_mix`` into ``copies`` rows, numbered by a 1-based ``epoch``."""
    selected = planned.filter(col("copies") > 0).drop("epoch")
    return selected.withColumn(
        "epoch", explode(sequence(lit(1).cast("long"), "copies"))
    )


def cycled_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by name with nulls last.

    Source cardinality can be as high as the number of web hosts, so sources are ranked within range partitions
    and only the per-partition counts are collected.
    """
    by_name = asc_nulls_last("source")
    partitioned = materialize(
        sources.repartitionByRange(by_name).select(
            "source", spark_partition_id().alias("range")
        )
    )
    counts = dict(partitioned.groupBy("range").count().collect())
    offsets = list(
        accumulate(
            (
                counts.get(partition_id, 0)
                for partition_id in range(max(counts, default=0))
            ),
            initial=0,
        )
    )
    rank = get(lit(offsets), "range") + row_number().over(
        Window.partitionBy("range").orderBy(by_name)
    )
    weight = get(
        lit([float(weight) for weight in cycle]), ((rank - 1) % len(cycle)).cast("int")
    )
    return partitioned.select("source", weight.alias("weight"))


def _word_count() -> Column:
    return coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that orders documents when sampling a fractional epoch."""
    return xxhash64(lit(seed), "doc_id", "text")


def _materialize_sampling_keys(docs: DataFrame, seed: int) -> DataFrame:
    return materialize(
        docs.select(
            "doc_id",
            "source",
            _word_count().alias("size"),
            _sampling_key(seed).alias("lot"),
        )
    )


def _build_source_plans(
    keyed_docs: DataFrame, weights: Weights, budget_share: float, max_epochs: float
) -> DataFrame:
    """Return each source's join ``key`` and ``plan``: size, target, full epochs and inclusive sampling cutoff."""
    if not (budget_share >= 0 and max_epochs >= 0):
        raise ValueError("the budget and the number of epochs cannot be negative")
    sources = materialize(
        keyed_docs.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("n_docs")
        )
    )
    weights = (
        weights if isinstance(weights, DataFrame) else weights(sources.select("source"))
    )
    targets = _allocate_budget(
        materialize(_join_weights(sources, weights)), budget_share, max_epochs
    )
    plans = targets.join(_find_sampling_cutoffs(keyed_docs, targets), "key", "left")
    return materialize(
        plans.select(
            "key", struct("source_size", "target", "epochs", "last_lot").alias("plan")
        )
    )


def _with_copies(
    docs: DataFrame, size: Column, sampling_key: Column, plans: DataFrame
) -> DataFrame:
    key_col, plan_col, size_col = (
        unique_column_name(docs, name) for name in ("key", "plan", "words")
    )
    planned = lookup_join(
        docs.withColumns({key_col: _source_key(), size_col: size}),
        plans.toDF(key_col, plan_col),
        [key_col],
    )
    is_sampled = coalesce(sampling_key <= col(f"{plan_col}.last_lot"), lit(False))
    copies = when(
        col(size_col) > 0, col(f"{plan_col}.epochs") + is_sampled.cast("long")
    ).otherwise(0)
    fields = struct(
        col(size_col).alias("size"),
        f"{plan_col}.source_size",
        f"{plan_col}.target",
        copies.alias("copies"),
        (copies * col(size_col)).alias("taken"),
    )
    return with_fields(planned, fields).drop(key_col, plan_col, size_col)


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), "source"), lit(""))


def _join_weights(sources: DataFrame, weights: DataFrame) -> DataFrame:
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    totals = valid_weights.groupBy(_source_key().alias("key")).agg(
        F.sum(weight).alias("weight")
    )
    return (
        sources.select(_source_key().alias("key"), "source_size", "n_docs")
        .join(totals, "key", "left")
        .fillna(0.0)
    )


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` and full ``epochs``. The water-filling level is in words per unit of weight."""
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        remaining = F.sum(size) * float(budget_share) - F.sum(
            when(is_capped, size).otherwise(0)
        ) * float(max_epochs)
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = least(weight * level, cap)
    return sources.withColumns(
        {"target": target, "epochs": floor(target / greatest(size, lit(1)))}
    )


def _find_sampling_cutoffs(keyed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``last_lot``, the inclusive sampling key cutoff for each source's fractional epoch.

    To avoid sorting an entire source, sizes are aggregated into about ``sqrt(n_docs)`` sampling key ranges. Only
    the range where the running total reaches the target is then examined key by key.
    """
    remainder = col("target") - col("epochs") * col("source_size")
    low_bits = 63 - floor(log2("n_docs") / 2).cast("int")
    quotas = targets.select(
        "key", remainder.alias("remainder"), low_bits.alias("low_bits")
    ).filter("remainder > 0")
    keyed_docs = lookup_join(
        keyed_docs.select(_source_key().alias("key"), "size", "lot"),
        quotas,
        ["key"],
        "inner",
    )
    keyed_docs = keyed_docs.withColumn(
        "range", call_function("shiftright", col("lot"), col("low_bits"))
    )

    def compute_remaining_quota(df: DataFrame, order_col: str) -> DataFrame:
        totals = df.groupBy("key", "remainder", order_col).agg(
            F.sum("size").alias("size")
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("key").orderBy(order_col)
        ) - col("size")
        return totals.withColumn("missing", col("remainder") - preceding_size)

    cutoff_ranges = compute_remaining_quota(keyed_docs, "range").filter(
        "missing > 0 AND missing <= size"
    )
    cutoff_ranges = materialize(
        cutoff_ranges.select("key", "range", col("missing").alias("remainder"))
    )
    candidates = compute_remaining_quota(
        lookup_join(
            keyed_docs.drop("remainder"), cutoff_ranges, ["key", "range"], "inner"
        ),
        "lot",
    )
    cutoff = F.max(when(col("missing") * 2 >= col("size"), col("lot")))
    return candidates.groupBy("key").agg(
        coalesce(cutoff, try_subtract(F.min("lot"), lit(1))).alias("last_lot")
    )
