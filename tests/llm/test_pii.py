"""All addresses, numbers and keys in these tests are synthetic."""

import hashlib
import random
import re

import pytest

from rotorwatch.llm import queries
from rotorwatch.llm.pii import find_pii_spans, redact
from rotorwatch.llm.pii_starter import starter_span_model, generate_synthetic_texts
from tests.llm.support import documents, preserves_conflicting_columns, prose


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}

FRAGMENTS = [
    "a",
    "b.c",
    "@",
    "a@b.c",
    "_",
    ".",
    "-",
    " ",
    "+",
    "+1",
    "(",
    "1",
    "25",
    "256",
    "0",
    "007",
    "1.2.3",
]
FRAGMENTS += ["4111 1111 1111 1111", "4111111111111111", "555-0100", "😀", "é", "\n"]


def reference_pii_spans(text):
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return starter_span_model(spark)


def test_validated_spans_match_regex_reference(spark, model):
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 40))
        for seed in range(1000)
    ]
    rows = list(enumerate([*texts, " ".join(texts)]))
    spans_df = find_pii_spans(documents(spark, rows), model)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        spans_df._jdf.queryExecution().executedPlan().toString(),
    )
    for row in spans_df.collect():
        assert sorted(span[:3] for span in row.pii_spans if span.proven) == sorted(
            reference_pii_spans(row.text)
        ), row.text


def test_recall_precision_and_calibration_on_held_out_sentences(spark, model):
    rows = find_pii_spans(
        generate_synthetic_texts(spark, 1500, first=10**6), model
    ).collect()
    true_positives = sum(bool(row.spans) and bool(row.pii_spans) for row in rows)
    assert true_positives >= 0.95 * sum(bool(row.spans) for row in rows)
    assert true_positives >= 0.95 * sum(bool(row.pii_spans) for row in rows)
    predictions = [
        (span.probability, bool(row.spans))
        for row in rows
        for span in row.pii_spans
        if not span.proven
    ]
    assert sum(probability for probability, _ in predictions) == pytest.approx(
        sum(label for _, label in predictions), rel=0.05
    )


def test_redaction_uses_format_and_context(spark, model):
    key = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"
    cases = {
        "write to jo@mail.example.com, or 😀 10.0.0.1!": "write to [EMAIL], or 😀 [IP]!",
        "an müller.7@mail.example.com bitte": "an [MAILBOX] bitte",
        "ask jo [at] example [dot] com today": "ask [MAILBOX] today",
        "+1 (017) 555-7713 or call (415) 555-0100 now": "[PHONE] or call [TELEPHONE] now",
        "paid 4111 1111 1111 1111 and 4111111111111112 too": "paid [CARD] and [ACCOUNT] too",
        "two 7536784127813051 4845168114407328 here": "two [ACCOUNT] [ACCOUNT] here",
        f'my token = "{key}" here': 'my token = "[SECRET]" here',
        "SSN 123-45-6789.": "SSN [IDENTITY].",
    }
    non_pii_texts = [f"see commit {key} here", "your order 4111111111111112 is out"]
    non_pii_texts += ["on 2024-03-11, 12.50 for 1914-1918", "Version 2.0."]
    cases |= {text: text for text in non_pii_texts}
    actual = redact(documents(spark, list(enumerate(cases))), model).collect()
    assert [row.text for row in actual] == list(cases.values())


def test_handles_edge_case_rows(spark, model):
    non_pii_texts = [
        None,
        "",
        prose(1, 20_000),
        "a" * 200_000 + "@",
        "7" * 200_000,
        "1 " * 50_000,
        "1." * 3 + "9" * 30,
    ]
    rows = [
        (None, text)
        for text in [*non_pii_texts, "a@b.c", "a@b.c", "x@" + "y." * 50_000 + "z"]
    ]
    actual = redact(documents(spark, rows), model).collect()
    assert [row.text for row in actual] == [
        *non_pii_texts,
        "[EMAIL]",
        "[EMAIL]",
        "[EMAIL]",
    ]
    assert preserves_conflicting_columns(actual)
    assert find_pii_spans(documents(spark, []), model).collect() == []


def test_query_counts_and_hashes_validated_spans(
    spark, sample_tables, sample_documents
):
    actual = {
        row.doc_id: row for row in queries.personal_data(spark, sample_tables).collect()
    }
    assert len(actual) == len(sample_documents)
    for doc_id, text in sample_documents:
        spans = reference_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        assert actual[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert actual[doc_id].spans.startswith(serialized_spans)
        assert bool(actual[doc_id].spans) == bool(
            spans or re.search("[0-9a-f]{16}", text) and re.search("[0-9]{2}", text)
        )
