"""Test span redaction against a pure-Python reference implementation."""

from random import Random

from feedwarden.llm.personal_data import find_personal_data
from feedwarden.llm.secret_scan import find_secrets, train_randomness_model
from feedwarden.llm.spans import redact
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_sorted_by_id,
    make_documents,
    add_conflicting_columns,
)

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], -span[2], span[0])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def test_redacts_nested_adjacent_and_duplicate_spans_across_text_lengths(spark):
    rng, rows = Random(0), []
    for doc_id, size in enumerate(
        [1, 2, 5, 30, 1023, 1024, 1025, 2048, 5000, 200_000] * 2
    ):
        text = "".join(rng.choices("ab \né\U0001f600", k=size))
        starts = rng.choices(range(size), k=2 + size // rng.choice([40, 1500]))
        spans = [
            (rng.choice("xyz"), start, min(size, start + rng.randint(1, 60)))
            for start in starts
        ]
        rows.append((doc_id, text, spans, spans[:1] if doc_id % 2 else None))
    annotated_df = spark.createDataFrame(
        rows, f"doc_id long, text string, one {SPANS_SCHEMA}, other {SPANS_SCHEMA}"
    )
    expected = [
        {"doc_id": doc_id, "text": mask_spans(text, spans)}
        for doc_id, text, spans, _ in rows
    ]
    assert collect_sorted_by_id(redact(annotated_df, "one", "other")) == expected


def test_redacts_personal_data_and_secrets_together(spark):
    # The email address, card number and password are synthetic.
    text = "\U0001f600 ann@example.org paid by 4111 1111 1111 1111, password = made-up-for-tests"
    docs = add_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, text]), "start", "kind"
    )
    model = train_randomness_model(
        spark.createDataFrame([], "sample string, is_random boolean")
    )
    annotated_df = find_secrets(find_personal_data(docs), model)
    rows = collect_sorted_by_id(redact(annotated_df, "personal_data", "secrets"))
    expected = [*EDGE_CASE_TEXTS, "\U0001f600 [EMAIL] paid by [CARD], [ASSIGN]"]
    assert [row["text"] for row in rows] == expected
    assert list(rows[0]) == docs.columns
    assert_passed_through(rows, "start", "kind")
    assert (
        redact(find_personal_data(make_documents(spark, [])), "personal_data").collect()
        == []
    )
