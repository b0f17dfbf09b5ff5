"""Tests for secret scanning. All keys and passwords are synthetic and grant no access."""

import hashlib
import re
import string
from random import Random

import pytest

from feedwarden.llm import queries
from feedwarden.llm.secret_scan import (
    find_secrets,
    generate_training_samples,
    train_randomness_model,
)
from feedwarden.sources.tables import load_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_sorted_by_id,
    make_documents,
    add_conflicting_columns,
)

# Secret kind -> (regex, capture group to measure, minimum length of that group).
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
IDENTIFIERS = """
    getUserAccountBalance MAXIMUM_RETRY_INTERVAL internationalization shopping-cart-checkout
    usr/share/documentation NullPointerException calculate_monthly_payment annual_report_2024
""".split()


def find_reference_spans(text: str) -> list[str]:
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(spans)]


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return train_randomness_model(
        generate_training_samples(load_table(spark, small_dir, "documents"))
    )


def detect_random_secrets(spark, model, candidates: list[str]) -> list[str]:
    (row,) = collect_sorted_by_id(
        find_secrets(make_documents(spark, [" é ".join(candidates)]), model)
    )
    assert all(
        row["text"][secret["start"] : secret["end"]] == secret["value"]
        for secret in row["secrets"]
    )
    return [secret["value"] for secret in row["secrets"] if secret["kind"] == "random"]


def test_pattern_spans_match_reference_regexes(spark, tables, sample_documents):
    rng = Random(0)
    fragments = [
        *" =:\"'é\U0001f600\n",
        "Token=",
        "API_KEY",
        "toKen=",
        "AKIA",
        "A1B2C3D",
        "0123abcd",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, [1] * 10 + [3] * 4, k=30)) for _ in range(600)
    ]
    texts = [*EDGE_CASE_TEXTS, *fuzz_texts, *(row["text"] for row in sample_documents)]
    rows = collect_sorted_by_id(
        queries.secret_spans(spark, tables(documents=make_documents(spark, texts)))
    )
    for text, row in zip(texts, rows, strict=True):
        expected = ",".join(find_reference_spans(text or ""))
        assert (
            ",".join(span for span in row["spans"].split(",") if "random" not in span)
            == expected
        )
        assert row["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            expected.count(f"{kind}:") for kind in REFERENCE_PATTERNS
        ]
    assert all(sum(row[f"n_{kind}"] for row in rows) > 5 for kind in REFERENCE_PATTERNS)


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = Random(1)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    )
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    detected = detect_random_secrets(spark, model, keys + IDENTIFIERS)
    assert set(detected) <= set(keys) and len(detected) >= 0.95 * len(keys)


def test_model_learns_randomness_from_training_labels(spark):
    samples = [
        ("xy" * 50, True),
        ("xz" * 50, False),
        (None, True),
        ("xz" * 900, None),
        ("é", True),
    ]
    model = train_randomness_model(
        spark.createDataFrame(samples, ["sample", "is_random"])
    )
    assert detect_random_secrets(spark, model, ["xy" * 10, "xz" * 10]) == ["xy" * 10]


def test_handles_long_texts_many_matches_and_edge_case_rows(spark, model):
    texts = [
        "ab" * 200_000,
        "token" + " " * 400_000,
        "token=abcdefghijkl\n" * 10_000,
        "",
        "",
    ]
    docs_df = add_conflicting_columns(
        make_documents(spark, texts, [0, 1, 2, None, None]), "secrets", "kind", "value"
    )
    rows = collect_sorted_by_id(find_secrets(docs_df, model))
    pattern_matches = [
        [secret for secret in row["secrets"] if secret["kind"] != "random"]
        for row in rows
    ]
    assert [len(spans) for spans in pattern_matches] == [1, 0, 10_000, 0, 0]
    assert_passed_through(rows, "kind", "value")


def test_empty_input_returns_no_rows(spark, tables):
    assert (
        queries.secret_spans(
            spark, tables(documents=make_documents(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.secret_spans, queries.personal_data_spans],
)
def test_scan_plans_have_no_python_udfs_or_shuffles(spark, small_dir, capsys, query):
    query(spark, small_dir).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
