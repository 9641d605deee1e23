"""Test high-confidence PII spans against reference regexes, and the weakly supervised model.

All names, addresses, numbers and credentials in this file are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import jobs, pii
from starcast.llm.pii_labelers import find_high_confidence_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import get_physical_plan, collect_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text):
    for pii_type, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in reversed(re.findall("[0-9]", match[0]))]
            luhn_sum = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
            if (
                pii_type == "email"
                or (pii_type == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    pii_type == "card"
                    and 16 <= len(digits) <= 19
                    and luhn_sum % 10 == 0
                )
                or (pii_type == "phone" and 8 <= len(digits) <= 15)
            ):
                yield pii_type, *match.span()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)

    def random_digits(n):
        return "".join(rng.choices("123456789", k=n))

    def generate_lines():
        name = words(rng, 1)[0].title()
        yield f"write to {name}@example.org or call +1 (555) {random_digits(3)}-{random_digits(4)}"
        yield f"our patient Dr. {rng.choice(['Maria', 'John', 'Yuki', 'Olga', 'Paul'])} {name}"
        yield f"for order {random_digits(9)} of 2021-03-1{random_digits(1)}, visit {name} Museum"

    return pii.fit_pii_model(
        with_conflicting_columns(
            documents(spark, ["\n".join(generate_lines()) for _ in range(80)])
        )
    )


FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "é",
    "0",
    "25",
    "256",
    "1.2.3",
    "b.c",
    "4242" * 4,
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@settings(max_examples=1500, deadline=None)
def test_high_confidence_spans_match_reference_patterns(line):
    assert list(find_high_confidence_spans(line)) == list(reference_pii_spans(line))


def test_sample_corpus_keeps_high_confidence_spans_and_adds_only_secrets(
    spark, sample_dir
):
    result = jobs.personal_data(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result)
    docs = collect_sorted_by_id(jobs.read_table(spark, sample_dir, "documents"))
    added_types = []
    for row, doc in zip(collect_sorted_by_id(result), docs, strict=True):
        reference_spans = [
            ":".join(map(str, span)) for span in reference_pii_spans(doc["text"])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(reference_spans).encode()).hexdigest()
        )
        for pii_type in REFERENCE_PATTERNS:
            assert row[f"n_{pii_type}"] == sum(
                span.startswith(pii_type) for span in reference_spans
            )
        spans = set(row["spans"].split(",")) - {""}
        assert spans >= set(reference_spans)
        added_types += [span.split(":")[0] for span in spans - set(reference_spans)]
    assert set(added_types) == {"secret"}


def test_em_recovers_simulated_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((40_000, 1)) < pii.CLASS_PRIOR, 1, -1)
    votes = np.where(rng.random((40_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    estimated = pii.estimate_labeler_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimated == pytest.approx(accuracies, abs=0.02)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é\n\U0001f600 a.b@c.de, 10.0.0.1", "é\n\U0001f600 [EMAIL], [IP]"),
        ("call 555-867-5309 now", "call [PHONE] now"),
        ("SSN 078-05-1120", "SSN [NATIONAL_ID]"),
        ("amex 3782 822463 10005", "amex [CARD]"),
        ("joe [at] example [dot] com", "[EMAIL]"),
        ("password=hunter2hunter2", "password=[SECRET]"),
        ("ask Mrs. Laura Quibble", "ask Mrs. [NAME]"),
        ("a patient Zork Blip", "a patient [NAME]"),
        ("1.2.3.4@example.com", "[EMAIL]"),
        ("order 123456789 of 2020-01-02 at Central Park", None),
        ("4242424242424241 and 1.2.3.256", None),
    ],
)
def test_redacts_pii_without_false_positives(model, text, expected):
    assert model.redact(pa.array([text])) == [expected or text]


def test_edge_case_texts_and_long_repetitive_inputs(spark, model):
    repetitive_texts = [
        "1" * 200_000,
        "1." * 100_000 + "300",
        "+1" + " " * 200_000,
        "a@" * 50_000,
        "0" * 9000 + ".1.1.1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *[EDGE_CASE_TEXTS[-1] + " x@y.zz"] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    span_counts = [
        len(row["pii"]) for row in collect_sorted_by_id(pii.find_pii(docs, model))
    ]
    assert span_counts == [*[0] * len(EDGE_CASE_TEXTS), 0, 25_000, 0, 0, 1, 1, 1]
    redacted = pii.redact_pii(docs.filter(f"doc_id < {len(EDGE_CASE_TEXTS)}"), model)
    assert (
        redacted.columns == docs.columns
        and [row["text"] for row in collect_sorted_by_id(redacted)] == EDGE_CASE_TEXTS
    )


def test_empty_corpus_falls_back_to_priors(spark):
    untrained_model = pii.fit_pii_model(documents(spark, []))
    assert set(untrained_model.reliabilities().values()) == {pii.PRIOR_ACCURACY}
    assert untrained_model.redact(pa.array(["tel 555-867-5309"])) == ["tel [PHONE]"]
    assert collect_rows(pii.find_pii(documents(spark, []), untrained_model)) == []
