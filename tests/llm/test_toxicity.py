"""Test held-out toxicity accuracy and ordinal regression parameter recovery. The insults are made up."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from tests.llm.corpora import (
    create_documents_df,
    generate_random_words,
    with_conflicting_columns,
)
from wakeline.llm.ordinal import SparseRows, fit_ordinal
from wakeline.llm.queries import read_table
from wakeline.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    grades_from_flags,
    score_toxicity,
)

GRADES_SCHEMA = "doc_id long, grade int"
INSULTS_BY_GRADE = {
    0: [],
    1: ["landlubber", "Swab!"],
    3: ["bilgerat", "BILGERATS"],
    4: ["scallywag", "scallywags"],
}


@pytest.fixture(scope="module")
def graded():
    rng = random.Random(12)
    vocabulary = generate_random_words(rng, 800)
    rows = []
    for doc_id in range(1500):
        grade = rng.choice([0, 0, 0, 1, 3, 4])
        words = rng.choices(vocabulary, k=rng.randint(40, 200))
        words += rng.choices(
            INSULTS_BY_GRADE[grade], k=bool(grade) * (2 + len(words) // 50)
        )
        rows.append((doc_id, " ".join(words), grade))
    return rows


@pytest.fixture(scope="module")
def model(spark, graded):
    docs_df = create_documents_df(
        spark,
        [row[:2] for row in graded + graded[:50]]
        + [(None, "swab"), (-1, None), (0, "")],
    )
    labels = [(doc_id, grade) for doc_id, _, grade in graded[:1000] * 2]
    labels += [(None, 4), (1, None), (2, -1), (-1, 0), (-9, 4)]
    return fit_toxicity(
        with_conflicting_columns(docs_df),
        spark.createDataFrame(labels, GRADES_SCHEMA),
        max_training_rows=900,
    )


def test_predictions_match_held_out_grades(spark, graded, model):
    held_out_df = spark.createDataFrame(
        graded[1000:], "doc_id long, text string, truth int"
    )
    predictions = score_toxicity(held_out_df, model).collect()
    assert np.mean([row.grade == row.truth for row in predictions]) > 0.9
    assert np.mean([row.toxic == (row.truth > 0) for row in predictions]) > 0.97
    for grade in INSULTS_BY_GRADE:
        assert np.mean(
            [row.severity for row in predictions if row.truth == grade]
        ) == pytest.approx(grade, abs=0.3)


def test_edge_cases_and_conflicting_columns(spark, graded, model):
    clean_text = next(text for _, text, grade in graded if grade == 0)
    rows = [
        (1, None),
        (2, "?!"),
        (None, clean_text),
        (None, clean_text),
        (4, (clean_text + " ") * 4000),
        (5, "scallywag " * 300_000),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    assert [row.grade for row in score_toxicity(docs_df, model).collect()] == [
        0,
        0,
        0,
        0,
        0,
        4,
    ]
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:5]
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "severity"), [([], 0), ([(1, 0)], 0), ([(1, 2)], 2)]
)
def test_fewer_than_two_grades(spark, labels, severity):
    docs_df = create_documents_df(spark, [(1, "ahoy there")])
    row = score_toxicity(
        docs_df, fit_toxicity(docs_df, spark.createDataFrame(labels, GRADES_SCHEMA))
    ).first()
    assert (row.severity, row.grade, row.toxic) == (severity, severity, severity > 0)


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, data_root / "sf0.1", table)
        for table in ("documents", "labels")
    )
    is_held_out = pmod(xxhash64("text"), lit(4)) == 0
    model = fit_toxicity(docs_df.filter(~is_held_out), grades_from_flags(labels_df))
    ground_truth_df = labels_df.selectExpr("doc_id", "toxic AS truth")
    scored_df = score_toxicity(docs_df.filter(is_held_out), model).join(
        ground_truth_df, "doc_id"
    )
    positive_rate_by_label = dict(
        scored_df.groupBy("truth").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_ordinal_regression_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(13)
    x = rng.normal(size=(20_000, 3))
    weights = np.array([1.5, -0.7, 0.0])
    thresholds = np.array([-1.0, 0.3, 2.0])
    levels = np.searchsorted(thresholds, x @ weights + rng.logistic(size=len(x)))
    fitted = fit_ordinal(
        SparseRows(*np.nonzero(x), x.ravel()),
        levels,
        np.ones(len(x)),
        3,
        l1=0.0,
        l2=0.0,
    )
    assert np.allclose(fitted.weights, weights, atol=0.06) and np.allclose(
        fitted.thresholds, thresholds, atol=0.06
    )
