"""Test detection and removal of lines that match a recurring template."""

from collections import Counter, defaultdict
from random import Random

import pytest

from feedwarden.llm import queries, similar_lines
from feedwarden.llm.line_templates import describe_templates, drop_template_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_sorted_by_id,
    make_documents,
    generate_prose,
    add_conflicting_columns,
    words,
)

NAMES = ["ana"] * 6 + ["bo", "cy"]
LONG_LINE = generate_prose(77, 20_000)

# Case name -> (lines to insert, one per document; whether they should be dropped).
CASES = {
    "exact": (["We value your privacy"] * 5, True),
    "one document short": (["Seen in four documents only"] * 4, False),
    "numbers": ([f"Page {n} of {n * 7}" for n in range(5)], True),
    "leading number": ([f"{n}:15 session opened for guest" for n in range(5)], True),
    "common and rare values": (
        [f"Posted by {name} in the forum" for name in NAMES],
        True,
    ),
    "spacing": ([f"Thanks for{' ' * n}reading\r" for n in range(1, 6)], True),
    "long": ([f"{LONG_LINE} {name}" for name in NAMES[3:]], True),
    "same opening only": (
        [" ".join(["It", "was", *words(n, 6)]) for n in range(8)],
        False,
    ),
    "other leading word": (
        [f"{word} wrote this in the forum" for word in words(9, 8)],
        False,
    ),
    "other length": (["Share this " + "now " * n for n in range(1, 7)], False),
    "figures": ([f"{n} {n + 1} {n * n} kg" for n in range(8)], False),
    "too short": (["The end"] * 8, False),
}


@pytest.fixture(scope="module")
def cleaned(spark):
    case_lines = [(case, line) for case, (lines, _) in CASES.items() for line in lines]
    texts = [
        f"{generate_prose(n, 12)}\n{line}\n\n{generate_prose(n + 500, 9)}"
        for n, (_, line) in enumerate(case_lines)
    ]
    docs = make_documents(
        spark, texts, case=[case for case, _ in case_lines], original=texts
    )
    return drop_template_lines(docs)


def test_drops_only_recurring_template_lines(cleaned):
    for row in collect_sorted_by_id(cleaned):
        first, line, *rest = row["original"].split("\n")
        should_drop = CASES[row["case"]][1]
        assert row["text"] == (
            "\n".join([first, *rest]) if should_drop else row["original"]
        ), row["case"]
        assert [
            (dropped["line_no"], dropped["line"]) for dropped in row["dropped_lines"]
        ] == [(1, line)] * should_drop


def test_templates_use_wildcards_for_variable_fields(cleaned):
    assert dict(
        describe_templates(cleaned).select("template", "documents").collect()
    ) == {
        "We value your privacy": 5,
        "Page <*> of <*>": 5,
        "<*> session opened for guest": 5,
        "Posted by <*> in the forum": 8,
        "Thanks for reading": 5,
        f"{LONG_LINE} <*>": 5,
    }


def test_handles_edge_case_rows(spark):
    banner = "Accept all the cookies"
    unchanged_texts = [
        *EDGE_CASE_TEXTS,
        *["Copied as a whole"] * 9,
        "Said again and again\n" * 9,
    ]
    texts = [*unchanged_texts, banner, *(f"{banner}\n{n}" for n in (1, 1, 2, 3, 4))]
    ids = [*range(len(unchanged_texts) + 1), 98, 98, 99, 99, None]
    internal_columns = ("doc", "drops", "row_key", "text_key", "line_no")
    docs = add_conflicting_columns(
        make_documents(spark, texts, ids), *internal_columns, "dropped_lines"
    )
    rows = collect_sorted_by_id(drop_template_lines(docs))
    assert [row["text"] for row in rows[:-5]] == [*unchanged_texts, ""]
    assert sorted(row["text"] for row in rows[-5:]) == ["1", "1", "2", "3", "4"]
    assert_passed_through(rows, *internal_columns)


def test_keep_originals_preserves_lines_of_first_near_duplicate(spark):
    near_duplicates = [
        f"{generate_prose(1, 30)} {name}\n{generate_prose(2, 30)}"
        for name in words(3, 6)
    ]
    banner_texts = [f"Accept all the cookies\n{name}" for name in words(4, 5)]
    rows = collect_sorted_by_id(
        drop_template_lines(
            make_documents(spark, banner_texts + near_duplicates), keep_originals=True
        )
    )
    assert [row["text"] for row in rows] == [
        *words(4, 5),
        near_duplicates[0],
        *[""] * 5,
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_corpus_without_lines_is_unchanged(spark, texts):
    assert [
        row["text"]
        for row in collect_sorted_by_id(
            drop_template_lines(make_documents(spark, texts))
        )
    ] == texts


def test_sample_drops_recurring_lines_and_keeps_low_support_lines(
    spark, small_dir, sample_documents
):
    buckets = defaultdict(list)
    for row in sample_documents:
        for line in map(str.split, row["text"].split("\n")):
            buckets[len(line), *line[:2]].append((line, row["text"]))

    def count_support(line: list[str], min_similarity: float) -> int:
        candidates = buckets[len(line), *line[:2]]
        min_matches = min_similarity * len(line)
        return len(
            {
                text
                for candidate, text in candidates
                if sum(map(str.__eq__, line, candidate)) >= min_matches
            }
        )

    rows = collect_sorted_by_id(queries.texts_without_templates(spark, small_dir))
    assert sum(row["n_dropped_lines"] for row in rows) > 10
    for before, after in zip(sample_documents, rows, strict=True):
        for line_no, line in enumerate(map(str.split, before["text"].split("\n"))):
            if str(line_no) in after["dropped_line_nos"].split(","):
                assert count_support(line, 0.7) >= 5
            else:
                assert len(line) < 3 or count_support(line, 1) < 5


def test_drops_short_lines_unless_they_may_recur_by_chance(spark):
    # Synthetic boilerplate: (lines, line number to insert at, whether they should be dropped).
    cases = [
        (["Advertisement"] * 20, 3, True),
        ([f"Page {n}" for n in range(20)], 3, True),
        (["Read more"] * 10, 6, True),
        (["https://example.org/newsletter"] * 5, 3, True),
        (["本网站的所有内容未经许可不得转载"] * 5, 3, True),
        (["And."] * 9, 3, False),
        (["And."] * 10, 0, False),
    ]
    injected_lines = [
        (line, line_no, should_drop)
        for lines, line_no, should_drop in cases
        for line in lines
    ]
    doc_lines = [[generate_prose(6 * n + k, 5) for k in range(6)] for n in range(2000)]
    expected = [[] for _ in doc_lines]
    for doc_index, (line, line_no, should_drop) in enumerate(injected_lines):
        doc_lines[doc_index].insert(line_no, line)
        expected[doc_index] = [line] * should_drop
    rows = collect_sorted_by_id(
        drop_template_lines(make_documents(spark, map("\n".join, doc_lines)))
    )
    assert [
        [dropped["line"] for dropped in row["dropped_lines"]] for row in rows
    ] == expected


@pytest.mark.parametrize("tile_bytes", [similar_lines.TILE_BYTES, 4000])
def test_near_duplicate_line_removal_matches_brute_force(
    spark, monkeypatch, tile_bytes
):
    monkeypatch.setattr(similar_lines, "TILE_BYTES", tile_bytes)
    # Synthetic clusters of near-duplicate lines, each edited at random positions.
    rng, texts = Random(0), []
    for cluster_id, (n_copies, n_edits) in enumerate(
        [(40, 3), (7, 4), (4, 1), (30, 11), (30, 20)]
    ):
        for _ in range(n_copies):
            line = ["It", "was", *words(cluster_id, 58)]
            for position in rng.sample(range(2, 60), n_edits):
                line[position] = "".join(rng.choices("uvwxyz", k=8))
            texts.append(" ".join(line))
    texts += texts[47:51]
    counts = Counter(field for text in texts for field in enumerate(text.split()))
    frequent_fields = {
        text: {field for field in enumerate(text.split()) if counts[field] >= 5}
        for text in texts
    }
    should_drop = [
        sum(
            len(frequent_fields[text] & other) >= 42
            for other in frequent_fields.values()
        )
        >= 5
        for text in texts
    ]
    assert (
        all(should_drop[:47])
        and not any(should_drop[47:51])
        and 0 < sum(should_drop[51:81]) < 30
    )

    rows = collect_sorted_by_id(drop_template_lines(make_documents(spark, texts)))
    assert [row["text"] == "" for row in rows] == should_drop
    rows = collect_sorted_by_id(
        drop_template_lines(make_documents(spark, texts[:47]), keep_originals=True)
    )
    assert [row["text"] for row in rows if row["text"]] == [texts[0], texts[40]]


def test_drops_timestamp_and_log_lines_by_format_and_keeps_tables(spark):
    # Synthetic timestamps, log entries and measurements.
    timestamps = [f"Updated 2024-05-{n:02} {n}:30" for n in range(8, 13)]
    logs = [
        f"2024-05-{n:02} 12:00:{n:02} login from 10.0.0.{n * n}" for n in range(8, 13)
    ]
    other_format = ["Updated 1/5/2024 12:30"]
    tables = [f"2024-05-0{n} {n}.5 -{n}%\n{n} {n + 1} 1,00{n} kg" for n in range(1, 9)]
    rows = collect_sorted_by_id(
        drop_template_lines(
            make_documents(spark, timestamps + logs + other_format + tables)
        )
    )
    assert [row["text"] for row in rows] == [""] * 10 + other_format + tables
