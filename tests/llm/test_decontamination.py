"""Test automaton-based contamination detection against a brute-force n-gram search."""

import hashlib
import re
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest

from feedwarden.llm import queries
from feedwarden.llm.decontamination import find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_sorted_by_id,
    make_documents,
    generate_prose,
    add_conflicting_columns,
)


def split(text: str | None) -> tuple[str, ...]:
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def compute_expected_contamination(
    texts: list, items: list[tuple], window_size: int = 13
):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + window_size], set()).add(
                item_id
            )
    lengths = set(map(len, item_ids_by_ngram))
    for words in map(split, texts):
        spans = [
            (pos, pos + length)
            for length in lengths
            for pos in range(len(words) - length + 1)
        ]
        matches = [
            (start, end)
            for start, end in spans
            if words[start:end] in item_ids_by_ngram
        ]
        n_hit = len({pos for span in matches for pos in range(*span)})
        ids = {
            matched_id
            for start, end in matches
            for matched_id in item_ids_by_ngram[words[start:end]]
        } - {None}
        yield {
            "n_words": len(words),
            "n_hit": n_hit,
            "contaminated": 0 < 20 * n_hit >= len(words),
        }, ids


def make_benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@pytest.mark.parametrize("automaton_bytes", [10_000, 60])
def test_matches_brute_force_with_single_and_multiple_automata(spark, automaton_bytes):
    rng = Random(0)

    def generate_random_text(size: int) -> str:
        return "".join(rng.choices(["a ", "A,", "b\n", "b_", "é", "É ", "1 "], k=size))

    items = [(n, generate_random_text(n)) for n in range(4, 12)] + [
        (20, None),
        (21, "?!"),
        (None, "1 1"),
    ]
    items += [(22, "x"), (22, "x"), (23, "X")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(size % 30) for size in range(200)),
        generate_random_text(50_000),
        "x",
        "x",
    ]
    docs = make_documents(spark, texts, [*range(len(texts) - 2), None, None])
    docs = add_conflicting_columns(
        docs, "item_id", "volume", "item_ids", "passages", "n_hit"
    )
    result_df = find_contamination(
        docs, make_benchmark(spark, items), ("text",), 5, 5, automaton_bytes
    )
    rows = collect_sorted_by_id(result_df)
    for row, (counts, ids) in zip(
        rows, compute_expected_contamination(texts, items, 5), strict=True
    ):
        assert row | counts | {"item_ids": sorted(ids)} == row
    assert_passed_through(rows, "item_id", "volume")


@pytest.mark.parametrize("size", [1, 8, 13])
def test_item_excerpts_match_brute_force_at_any_block_offset(spark, size):
    sources = [
        split(generate_prose(count, count)) for count in (6, 7, 12, 13, 14, 20, 30)
    ]
    items = [(item_id, " ".join(source)) for item_id, source in enumerate(sources)]
    source_spans = (
        (source, span)
        for source in sources
        for span in combinations(range(len(source) + 1), 2)
    )
    excerpts = [" ".join(source[slice(*span)]) for source, span in source_spans]
    texts = excerpts + [
        f"{generate_prose(1, 15)} {excerpt} {generate_prose(2, 15)}"
        for excerpt in excerpts
    ]
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items), window_words=size
    )
    for row, (counts, ids) in zip(
        collect_sorted_by_id(result_df),
        compute_expected_contamination(texts, items, size),
        strict=True,
    ):
        assert row | counts | {"item_ids": sorted(ids)} == row


def test_passage_offsets_refer_to_original_text(spark):
    # Synthetic question and answer.
    item = (1, "Which café serves tea?", "the blue one")
    benchmark_df = spark.createDataFrame(
        [item], "item_id long, question string, answer string"
    )
    text = "\U0001f600 So: WHICH   café,\nserves (tea)? Perhaps The blue-one."
    texts = [
        text,
        *(f"{generate_prose(1, size)} the blue one" for size in (57, 58)),
        "the blue",
        "one",
    ]
    rows = collect_sorted_by_id(
        find_contamination(
            make_documents(spark, texts), benchmark_df, ("question", "answer")
        )
    )
    matched_texts = [
        text[passage["start"] : passage["end"]] for passage in rows[0]["passages"]
    ]
    assert matched_texts == ["WHICH   café,\nserves (tea", "The blue-one"]
    assert [row["contaminated"] for row in rows] == [True, True, False, False, False]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    (row,) = collect_sorted_by_id(
        find_contamination(
            make_documents(spark, ["two words"]), make_benchmark(spark, [])
        )
    )
    assert (row["n_words"], row["n_hit"], row["contaminated"]) == (2, 0, False)
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_sample_overlap_matches_brute_force(spark, small_dir, sample_documents):
    items = list(
        zip(*pq.read_table(f"{small_dir}/benchmark.parquet").to_pydict().values())
    )
    expected = compute_expected_contamination(
        [row["text"] for row in sample_documents], items
    )
    rows = collect_sorted_by_id(queries.benchmark_overlap(spark, small_dir))
    for row, (counts, ids) in zip(rows, expected, strict=True):
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        assert row | counts | {"n_items": len(ids), "items_sha256": digest} == row
    assert any(row["contaminated"] for row in rows)
