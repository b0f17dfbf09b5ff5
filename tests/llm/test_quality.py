"""Test quality metrics against a pure-Python reference and each line rule against examples."""

import re
from collections import Counter
from random import Random

import pyarrow.parquet as pq

from feedwarden.llm import queries
from feedwarden.llm.quality import assess_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_sorted_by_id,
    make_documents,
    generate_prose,
    add_conflicting_columns,
)

# Synthetic web page lines, mapped to the rule each one fails (None if it passes).
LINE_CASES = {
    "A plain sentence stays.": None,
    'They asked, "Does this stay?"': None,
    "这是一个句子。": None,
    generate_prose(1, 60): None,
    generate_prose(2, 60) + " It is licensed under a privacy policy | of sorts.": None,
    "": None,
    "just a fragment": "punctuation",
    "BUY!! NOW!! or never.": "punctuation",
    "Home | About us | Contact.": "navigation",
    "News > World > Weather": "navigation",
    "Read more...": "navigation",
    "Some Shop. All Rights Reserved.": "boilerplate",
}


def compute_expected_metrics(text: str | None) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(5)
    }
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_metrics_match_reference_on_edge_case_and_random_texts(spark):
    rng = Random(0)
    fragments = ["a ", "b ", "A ", "#<", "\n", "\r\n", "\x0b", "\xa0", "\U0001f600 "]
    random_texts = [
        "".join(rng.choices(fragments, [9, 9, *[1] * 7], k=size)) for size in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 6,
        "ho " * 100_000,
        generate_prose(1, 100_000),
        "same",
        "same",
    ]
    ids = [*range(len(texts) - 3), None, 999, 999]
    docs = add_conflicting_columns(
        make_documents(spark, texts, ids), "words", "line", "KEPT", "n_words"
    )
    rows = collect_sorted_by_id(assess_quality(docs))
    assert len(rows) == len(texts) and "KEPT" not in rows[0]
    for row in rows:
        assert row | compute_expected_metrics(row["text"]) == row
        assert not (row["base_failed"] and row["kept"])
    assert_passed_through(rows, "words", "line")
    assert assess_quality(make_documents(spark, [])).collect() == []


def test_each_rule_removes_matching_lines(spark):
    (row,) = collect_sorted_by_id(
        assess_quality(make_documents(spark, ["\n".join(LINE_CASES)]))
    )
    expected_failures = {
        line_no: rule for line_no, rule in enumerate(LINE_CASES.values()) if rule
    }
    assert {
        removed["line_no"]: removed["rule"] for removed in row["removed_lines"]
    } == expected_failures
    assert row["clean_text"] == "\n".join(
        line for line, rule in LINE_CASES.items() if not rule
    )
    assert row["kept"]


def test_rules_apply_to_long_lines(spark):
    # Synthetic cookie notice and keyword lists.
    notice = (
        "We use cookies to tailor the content and the adverts that you see, to offer social media "
        "features and to measure our traffic. You can change your mind at any time in the settings "
        "at the foot of each page of this site."
    )
    paragraph = " ".join(generate_prose(seed, 20) for seed in range(30))
    rules_by_line = {
        notice: ["boilerplate"],
        generate_prose(1, 60).rstrip("."): ["punctuation"],
        generate_prose(4, 400): ["punctuation"],
        paragraph: [],
        f"{paragraph} They read the privacy policy.": [],
    }
    rows = collect_sorted_by_id(assess_quality(make_documents(spark, rules_by_line)))
    assert [
        [removed["rule"] for removed in row["removed_lines"]] for row in rows
    ] == list(rules_by_line.values())
    assert [row["kept"] for row in rows] == [
        not rules for rules in rules_by_line.values()
    ]


def test_rejects_document_only_when_removed_fraction_exceeds_threshold(spark):
    valid_line = "a b c d e f g h i j " + "k" * 49 + "."
    rows = collect_sorted_by_id(
        assess_quality(
            make_documents(spark, [f"{valid_line}\n{'x' * n}" for n in (30, 31)])
        )
    )
    assert [(row["lost_share"], row["kept"]) for row in rows] == [
        (0.3, True),
        (31 / 101, False),
    ]


def test_quality_predictions_match_labels(spark, medium_dir):
    predictions = queries.quality_verdicts(spark, medium_dir).toArrow()
    labelled_rows = (
        pq.read_table(f"{medium_dir}/labels.parquet")
        .join(predictions, "doc_id")
        .to_pylist()
    )
    is_correct = [
        row["kept"] == bool(row["quality"])
        for row in labelled_rows
        if not row["base_failed"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
