"""Weakly supervised PII detection using only built-in DataFrame functions, so no Python runs on the executors.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. Spark counts the vote
combinations over the whole corpus. From those counts, expectation-maximisation estimates each labeler's reliability
per rule. The resulting soft labels train a logistic span classifier, which is applied as a column expression.
"""

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    exp,
    explode_outer,
    flatten,
    format_string,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wakeline.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from wakeline.llm.pii_labelers import HINTS, KINDS, LABELERS, RULES, Rule
from wakeline.llm.spans import find_matches, let, replace_spans
from wakeline.llm.weak_supervision import LabelModel, fit_label_model
from wakeline.runtime.scratch import materialize

_CONTEXT_LENGTH = 48
_HASH_BUCKETS = 64
# Classifier features in addition to the votes, each hashed into buckets: the span's shape and the preceding word.
_FEATURE_EXTRACTORS: tuple[Callable[[Column], Column], ...] = (
    lambda span: regexp_replace(
        regexp_replace(span.value, r"\p{L}+", "a"), "[0-9]", "9"
    ),
    lambda span: lower(regexp_extract(span.before, r"(\p{L}++)\P{L}*+\z", 1)),
)
_VOTE_FEATURES = 3 * len(LABELERS)
_RULE_FEATURES = _VOTE_FEATURES + _HASH_BUCKETS * len(_FEATURE_EXTRACTORS)


class PiiModel(NamedTuple):
    """Per-rule label models (``reliabilities``) and the span classifier trained on their soft labels."""

    reliabilities: list[LabelModel]
    classifier: OrdinalModel


def fit_pii(
    docs: DataFrame, max_training_rows: int = 50_000, seed: int = 0
) -> PiiModel:
    """Fit a PII model on the unlabeled candidate spans in all texts. With no candidates, the model adds no spans.

    Label models are fitted on all spans by collecting one count per rule and vote combination, a few thousand rows
    at most. The classifier is trained on a seeded sample of up to ``max_training_rows`` distinct feature rows.
    """
    spans = docs.select(explode_outer(_candidates()).alias("span"))
    span_counts = materialize(
        spans.groupBy("span.rule", "span.votes", "span.traits").count()
    ).filter("rule IS NOT NULL")

    rule_ids, votes, _, counts = _collect_arrays(
        span_counts.groupBy("rule", "votes").agg(array(), F.sum("count")), n_traits=0
    )
    label_models = [
        fit_label_model(
            votes[rule_ids == rule_id],
            counts[rule_ids == rule_id],
            _prior_label_model(rule),
        )
        for rule_id, rule in enumerate(RULES)
    ]
    sample = span_counts.orderBy(xxhash64(lit(seed), "rule", "votes", "traits")).limit(
        max_training_rows
    )
    return PiiModel(
        label_models,
        _fit_classifier(
            label_models, *_collect_arrays(sample, len(_FEATURE_EXTRACTORS))
        ),
    )


def find_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.5) -> DataFrame:
    """Add a ``spans`` column with the PII detected in each text, sorted by ``KINDS`` order and then by start.

    Well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers are always included
    and flagged ``is_base``. Other candidates need a ``score`` above ``threshold``. Each span also has its ``kind``,
    and its ``start`` and exclusive ``end`` in code points and in bytes. Spans from different rules may overlap.

    Any existing ``spans`` column is replaced. Null and empty texts have no spans. Each row is scanned independently
    and in full, regardless of its id. No shuffle is required. Empty input returns an empty DataFrame.
    """
    return docs.drop("spans").withColumn("spans", _detect_spans(model, threshold))


def redact_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.5) -> DataFrame:
    """Replace the spans detected by ``find_pii`` with tags such as ``<EMAIL>``. Other text and nulls are preserved."""
    text = col("text")
    redacted = replace_spans(
        text,
        _detect_spans(model, threshold),
        lambda span: format_string("<%S>", span.kind),
    )
    return docs.withColumn("text", redacted)


@cache
def _candidates() -> Column:
    """Return the candidate spans in ``text`` with their votes. Cached, as building it takes thousands of JVM calls."""
    text = col("text")

    def build_candidate(rule_id: int, span: Column) -> Column:
        return struct(
            lit(rule_id).alias("rule"),
            span.dropFields("value", "before", "after").alias("place"),
            array(*(labeler.vote(RULES[rule_id], span) for labeler in LABELERS)).alias(
                "votes"
            ),
            array(
                *(
                    pmod(F.hash(extractor(span)), lit(_HASH_BUCKETS))
                    for extractor in _FEATURE_EXTRACTORS
                )
            ).alias("traits"),
        )

    def apply_rule(rule_id: int, hints: Column) -> Column:
        rule = RULES[rule_id]
        candidates = transform(
            find_matches(text, rule.pattern, _CONTEXT_LENGTH),
            lambda span: build_candidate(rule_id, span),
        )
        return when(hints[rule.hint], candidates) if rule.hint else candidates

    return let(
        struct(*(predicate(text).alias(name) for name, predicate in HINTS.items())),
        lambda hints: flatten(
            array_compact(
                array(*(apply_rule(rule_id, hints) for rule_id in range(len(RULES))))
            )
        ),
    )


def _detect_spans(model: PiiModel, threshold: float) -> Column:
    weights = split(
        lit(",".join(map(repr, model.classifier.weights.tolist()))), ","
    ).cast("array<double>")
    intercept = lit(-float(model.classifier.thresholds[0]))

    def score_span(span: Column) -> Column:
        features = concat(
            transform(span.votes, lambda vote, i: 3 * i + vote + 1),
            transform(
                span.traits,
                lambda bucket, i: _VOTE_FEATURES + _HASH_BUCKETS * i + bucket,
            ),
        )
        logit = aggregate(
            features,
            intercept,
            lambda acc, i: acc + weights[span.rule * _RULE_FEATURES + i],
        )
        is_well_formed = (
            span.votes[[labeler.name for labeler in LABELERS].index("format")] == 1
        )
        return struct(
            lit([KINDS.index(rule.kind) for rule in RULES])[span.rule].alias(
                "kind_order"
            ),
            lit([rule.kind for rule in RULES])[span.rule].alias("kind"),
            *(
                span.place[name].alias(name)
                for name in ("start", "end", "byte_start", "byte_end")
            ),
            (lit([rule.is_base for rule in RULES])[span.rule] & is_well_formed).alias(
                "is_base"
            ),
            (1 / (1 + exp(-logit))).alias("score"),
        )

    accepted = F.filter(
        transform(_candidates(), score_span),
        lambda span: span.is_base | (span.score > threshold),
    )
    return transform(sort_array(accepted), lambda span: span.dropFields("kind_order"))


def _prior_label_model(rule: Rule) -> LabelModel:
    return LabelModel(
        rule.prior,
        *np.array(
            [(labeler.sensitivity, labeler.specificity) for labeler in LABELERS]
        ).T,
    )


def _collect_arrays(
    span_counts: DataFrame, n_traits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Collect a bounded DataFrame as arrays of rule ids, votes, hashed features and counts, in deterministic order."""
    rows = sorted(
        (rule_id, *votes, *buckets, count)
        for rule_id, votes, buckets, count in span_counts.collect()
    )
    table = np.array(rows, np.int64).reshape(-1, len(LABELERS) + n_traits + 2)
    return table[:, 0], *np.split(table[:, 1:-1], [len(LABELERS)], axis=1), table[:, -1]


def _fit_classifier(
    label_models: list[LabelModel],
    rule_ids: np.ndarray,
    votes: np.ndarray,
    buckets: np.ndarray,
    counts: np.ndarray,
) -> OrdinalModel:
    """Fit logistic regression on soft labels, using each row as both a weighted negative and positive example."""
    n_features = len(RULES) * _RULE_FEATURES
    if not len(rule_ids):
        return OrdinalModel(np.zeros(n_features), np.array([np.inf]))
    soft_labels = np.array([rule.prior for rule in RULES])[rule_ids]
    for rule_id, label_model in enumerate(label_models):
        has_votes = (rule_ids == rule_id) & votes.any(axis=1)
        soft_labels[has_votes] = label_model.posterior(votes[has_votes])

    vote_features = 3 * np.arange(len(LABELERS)) + votes + 1
    hashed_features = (
        _VOTE_FEATURES + _HASH_BUCKETS * np.arange(len(_FEATURE_EXTRACTORS)) + buckets
    )
    columns = np.tile(
        np.hstack([vote_features, hashed_features])
        + rule_ids[:, None] * _RULE_FEATURES,
        (2, 1),
    )
    features = SparseRows(
        np.arange(len(columns)).repeat(columns.shape[1]),
        columns.ravel(),
        np.ones(columns.size),
    )
    sample_weight = np.append(counts * (1 - soft_labels), counts * soft_labels)
    weights, (threshold,) = fit_ordinal(
        features,
        np.arange(2).repeat(len(rule_ids)),
        sample_weight,
        n_features,
        l1=0.0,
        l2=0.05,
    )

    # Make the classifier reject all candidates from rules with no training examples.
    weights.reshape(len(RULES), -1)[~np.isin(np.arange(len(RULES)), rule_ids)] = -np.inf
    return OrdinalModel(weights, np.array([threshold]))
