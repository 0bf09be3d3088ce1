"""Test PII detection and redaction against Python regex matches and synthetic labeled spans.

All names, addresses, numbers and passwords here are made up for the tests.
"""

import random
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wakeline.llm.pii import find_pii, fit_pii, redact_pii
from wakeline.llm.weak_supervision import LabelModel, fit_label_model


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
# (PII kind, template) pairs. Braces mark the PII span, if any. Each # is replaced with a random digit.
PII_TEMPLATES = [
    ("email", "write to {kim##@post.example.org} soon"),
    ("email", "or {kim## [at] post [dot] org} then"),
    ("ip", "login from {8#.1#.2#.1##}."),
    ("phone", "call {+44 2# #### ####} now"),
    ("phone", "my phone is {2##-555-####}, yes"),
    ("phone", "at {(2##) 555-####} daily"),
    ("national_id", "SSN: {2##-##-####}"),
    ("birth_date", "was born on {1#/0#/19##} in a port"),
    ("address", "she lives at {## Harbour View Road} still"),
    ("password", "set password={k#x#m#q#} there"),
    ("name", "Dear {Quillon Vantree}, hello"),
    ("name", "and {Maria Vantree} said so"),
    (None, "see order 3##-4##-#### there"),
    (None, "version 10.0.19###.1### is out"),
    (None, "printed on 1#/0#/20## here"),
    (None, "the General Public License applies"),
    (None, "past Gull Rock we went"),
    (None, "password=<yours> goes here"),
    (None, "up +1#.# points"),
]


@pytest.fixture(scope="module")
def planted():
    rng, rows = random.Random(14), []
    for kind, template in PII_TEMPLATES * 30:
        text = (
            generate_text(rng, 5).lower()
            + "\n"
            + re.sub("#", lambda _: str(rng.randint(1, 9)), template)
        )
        spans = [(kind, text.index("{"), text.index("}") - 1)] if kind else []
        rows.append((re.sub("[{}]", "", text), spans))
    return rows


@pytest.fixture(scope="module")
def model(spark, planted):
    return fit_pii(
        create_documents_df(
            spark, [(None, text) for text, _ in planted[: len(planted) // 2]]
        )
    )


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(15)
    parts = [
        "a@b.c",
        "@",
        "_",
        "x",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "\n",
        "é",
        "🚢",
        "0",
        "25",
        "256",
    ]
    parts += [
        "007",
        "1.2.",
        "+4 ",
        "4111 1111-1111 1111",
        "4222222222222",
        "123456",
        "9.8.7.6",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    detected_kinds = set()
    for row in find_pii(
        create_documents_df(spark, list(enumerate(texts))), model
    ).collect():
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
            for match in re.finditer(pattern, row.text or "")
            if is_valid(match[0])
        ]
        assert [span[:3] for span in row.spans if span.is_base] == expected, row.text
        detected_kinds.update(kind for kind, *_ in expected)
    assert detected_kinds == BASELINE_DETECTORS.keys()


def test_detects_held_out_spans_and_ignores_hard_negatives(spark, planted, model):
    held_out = planted[len(planted) // 2 :]
    detected_df = find_pii(
        create_documents_df(spark, [(1, text) for text, _ in held_out]), model
    )
    mismatches = [
        row
        for row, (_, spans) in zip(detected_df.collect(), held_out)
        if [span[:3] for span in row.spans] != spans
    ]
    assert len(mismatches) <= 0.02 * len(held_out), mismatches
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        detected_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_redaction_handles_overlaps_long_texts_and_conflicting_columns(spark, model):
    clean_texts = [
        None,
        "",
        "a" * 400_000 + "@",
        "1 " * 200_000,
        "7" * 300_000 + ".1",
        "+1" + " " * 200_000,
    ]
    redactions = {
        "é🚢 a@b.cc, +1 4222222222222 or 1.2.3.4@x.yz!": "é🚢 <EMAIL>, <PHONE> or <EMAIL>!",
        "a@b" + ".c" * 100_000: "<EMAIL>",
        "é 9.8.7.6\n" * 8_000: "é <IP>\n" * 8_000,
    }
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(None, text) for text in [*clean_texts, *redactions]]
        )
    )
    redacted_df = redact_pii(docs_df, model)
    assert redacted_df.dtypes == docs_df.dtypes
    assert [row.text for row in redacted_df.collect()] == [
        *clean_texts,
        *redactions.values(),
    ]


def test_redacts_pii_adjacent_to_other_numbers(spark, planted):
    expected = {
        "de +1 (843) 555-7672 108.51.216.133 et": "de <PHONE> <IP> et",
        "try +44 20 7946 0958. 20251 came": "try <PHONE>. 20251 came",
        "with 4539 1488 0343 6467 12/27 paid": "with <CARD> 12/27 paid",
        "with 3782 822463 10005 09/28 paid": "with <CARD> 09/28 paid",
        "so 9.8.7.6 5425233430109903 then": "so <IP> <CARD> then",
        "so +1 (826) 555-4081 4539 1488 0343 6467 then": "so <PHONE> <CARD> then",
        "in 2001 2002 2003 2004 2005 2006 it rose": "in 2001 2002 2003 2004 2005 2006 it rose",
        "by +1.25 3.75 4.125 6.375 7.25 points": "by +1.25 3.75 4.125 6.375 7.25 points",
    }
    model = fit_pii(
        create_documents_df(
            spark,
            [(None, text) for text in [*expected, *(text for text, _ in planted)]],
        )
    )
    redacted_df = redact_pii(
        create_documents_df(spark, list(enumerate(expected))), model
    )
    assert [row.text for row in redacted_df.collect()] == list(expected.values())


def test_model_fit_on_empty_corpus_detects_only_base_spans(spark):
    untrained_model = fit_pii(create_documents_df(spark, []))
    spans = (
        find_pii(
            create_documents_df(spark, [(1, "Dear Maria Vantree, a@b.org")]),
            untrained_model,
        )
        .first()
        .spans
    )
    assert [span.kind for span in spans] == ["email"]


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(16)
    accuracies = np.array([0.95, 0.85, 0.75, 0.5, 0.9])
    y_true = np.where(rng.random(30_000) < 0.3, 1, -1)[:, None]
    votes = np.where(rng.random((30_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((30_000, 5)) < 0.8
    )
    uniform_model = LabelModel(0.5, np.full(5, 0.75), np.full(5, 0.75))
    model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), uniform_model
    )
    assert np.allclose(model.specificity, accuracies, atol=0.05)
    error_rates = [
        np.mean((candidate.posterior(votes) > 0.5) != (y_true[:, 0] > 0))
        for candidate in (model, uniform_model)
    ]
    assert error_rates[0] < 0.7 * error_rates[1]
