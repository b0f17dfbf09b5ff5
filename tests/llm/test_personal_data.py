"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import re
from random import Random

from feedwarden.llm import queries
from feedwarden.llm.personal_data import find_personal_data
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_sorted_by_id,
    make_documents,
    add_conflicting_columns,
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_conclusive_spans_match_reference_regexes(spark, tables, sample_documents):
    rng = Random(0)
    fragments = [
        *"a_@.+- (0159é\n\U0001f600",
        "a@b.c",
        "1.2.",
        "256",
        "0007",
        "4111 1111 ",
        "+49 301",
    ]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    adjacent_cases = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "9" * 30 + ".1.1.1.1",
        "0" * 30 + "1.1.1.1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *adjacent_cases,
        *(row["text"] for row in sample_documents),
    ]
    rows = collect_sorted_by_id(
        queries.personal_data_spans(
            spark, tables(documents=make_documents(spark, texts))
        )
    )
    for text, row in zip(texts, rows, strict=True):
        expected_spans = ",".join(find_reference_spans(text or ""))
        assert row["spans"].startswith(expected_spans), text
        assert (
            row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        ), text
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            expected_spans.count(f"{kind}:") for kind in REFERENCE_DETECTORS
        ]
    assert all(
        sum(row[f"n_{kind}"] for row in rows) > 5 for kind in REFERENCE_DETECTORS
    )


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    expected = {
        "4111-1111-1111-1111": [("card", 0.7)],
        "4111-1111-1111-1112": [],
        "my Visa is 4111111111111111": [("card", 1.0)],
        "4111111111111111 is the order": [("card", 0.4)],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.8)],
        "bank BE68 5390 0754 7034 NOW": [("iban", 1.0)],
        "GB83 WEST 1234 5698 7654 32": [],
        "123-45-6789": [("ssn", 0.5)],
        "serial 123-45-6789": [],
        "SSN 666-45-6789": [],
        "(202) 555-0143": [],
        "Call (202) 555-0143": [("national_phone", 0.6)],
        "Call +1 (202) 555-0143": [("phone", 0.9)],
    }
    for row in collect_sorted_by_id(
        find_personal_data(make_documents(spark, expected))
    ):
        spans, text = row["personal_data"], row["text"]
        assert [(span["kind"], span["score"]) for span in spans] == expected[text], text
        assert all(text[span["start"] : span["end"]] == span["value"] for span in spans)


def test_handles_long_runs_many_matches_and_edge_cases(spark):
    long_runs = ["a" * 500_000, "1" * 500_000, "1 " * 250_000, "+1" + " " * 500_000]
    texts = [*long_runs, "x@" + "b." * 200_000, "é a@b.c" * 30_000, "a@b.c", "a@b.c"]
    docs = make_documents(spark, texts, [0, 1, 2, 3, 4, 5, None, None])
    rows = collect_sorted_by_id(
        find_personal_data(
            add_conflicting_columns(docs, "personal_data", "value", "start")
        )
    )
    assert [len(row["personal_data"]) for row in rows] == [0, 0, 0, 0, 1, 30_000, 1, 1]
    assert [span["start"] for span in rows[5]["personal_data"]] == list(
        range(2, 210_000, 7)
    )
    assert_passed_through(rows, "value", "start")
    assert find_personal_data(make_documents(spark, [])).collect() == []
