"""Test the hashed, sharded n-gram model against a dictionary-based Kneser-Ney reference."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import pytest

from feedwarden.llm import look_ups, parcels, queries
from feedwarden.llm.ngram_model import (
    load_ngram_model,
    score_documents,
    train_ngram_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_sorted_by_id,
    make_documents,
    add_conflicting_columns,
)


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceNgramModel:
    def __init__(self, texts: list, order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {}
        self.total = Counter()
        self.spare = defaultdict(float)
        for length, counts in self.counts.items():
            n, discounts = Counter(counts.values()), [0]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                discounts = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
            self.discounts[length] = [
                0,
                *(discounts if min(discounts) > 0 else (0.5, 1, 1.5)),
            ]
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.spare[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def grams(self, text: str | None) -> list[tuple]:
        padded = ["begin"] * (self.order - 1) + tokens(text)
        return list(zip(*(padded[start:] for start in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        total = self.total[ngram[:-1]]
        return (
            (discounted_count + self.spare[ngram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def generate_skewed_text(seed: int, size: int) -> str:
    rng = Random(seed)
    return " ".join(
        f"{rng.choice('wW')}{int(rng.paretovariate(0.7))}" for _ in range(size)
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceNgramModel(
        [generate_skewed_text(seed, 200) for seed in range(9)], 3
    )
    vocabulary = [word for (word,) in model.counts[1]] + ["unknown"]
    for context in (
        ("begin", "begin"),
        (b"w1", b"w2"),
        (b"never", b"w1"),
        (b"w1", b"never"),
    ):
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 4])
def test_reloaded_sharded_model_matches_reference_on_edge_cases(
    spark, tmp_path, monkeypatch, order
):
    monkeypatch.setattr(parcels, "SHARD_TEXT_BYTES", 30_000)
    train_texts = [
        *EDGE_CASE_TEXTS,
        generate_skewed_text(0, 60_000),
        *[generate_skewed_text(1, 40)] * 7,
        "É é",
    ]
    texts = [*train_texts, generate_skewed_text(2, 500), "wholly new words"]
    train_ngram_model(
        make_documents(spark, train_texts, [None] * len(train_texts)),
        str(tmp_path),
        order,
    )
    model = load_ngram_model(spark, str(tmp_path))
    reference = ReferenceNgramModel(train_texts, order)
    rows = collect_sorted_by_id(
        score_documents(
            add_conflicting_columns(make_documents(spark, texts), "score", "address"),
            model,
        )
    )
    assert model.shards > 5
    expected_scores = [reference.score(text) for text in texts]
    assert [row["score"] for row in rows] == pytest.approx(expected_scores, rel=1e-9)
    assert rows[-1]["perplexity"] == pytest.approx(10 ** (-rows[-1]["score"] / 4))
    assert_passed_through(rows, "address")


def test_model_too_large_to_memory_map_gives_same_scores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parcels, "SHARD_TEXT_BYTES", 30_000)
    monkeypatch.setattr(look_ups, "CHUNK_BYTES", 900)
    train_texts = [
        *EDGE_CASE_TEXTS,
        generate_skewed_text(0, 60_000),
        *[generate_skewed_text(1, 40)] * 7,
    ]
    texts = [*train_texts, generate_skewed_text(2, 500), "wholly new words"]
    model = train_ngram_model(
        make_documents(spark, train_texts), str(tmp_path), mapped_ngrams=0
    )
    docs = add_conflicting_columns(
        make_documents(spark, texts), "score", "digest", "doc"
    )
    rows = collect_sorted_by_id(score_documents(docs, model, mapped_ngrams=0))
    reference = ReferenceNgramModel(train_texts, 3)
    assert model.ngrams == sum(map(len, reference.counts.values()))
    expected_scores = [reference.score(text) for text in texts]
    assert [row["score"] for row in rows] == pytest.approx(expected_scores, rel=1e-9)
    for row, mapped_row in zip(
        rows, collect_sorted_by_id(score_documents(docs, model)), strict=True
    ):
        assert list(row) == list(mapped_row)
        for name, value in mapped_row.items():
            assert row[name] == value or row[name] == pytest.approx(value, rel=1e-12)
    assert (
        score_documents(make_documents(spark, []), model, mapped_ngrams=0).collect()
        == []
    )


def test_sample_scores_match_reference(spark, small_dir, sample_documents):
    held_out = [
        zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1 for row in sample_documents
    ]
    train_texts = [
        row["text"]
        for row, is_held_out in zip(sample_documents, held_out)
        if not is_held_out
    ]
    reference = ReferenceNgramModel(train_texts, 3)
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    rows = collect_sorted_by_id(queries.model_scores(spark, small_dir))
    assert [row["held_out"] for row in rows] == held_out
    for document, row in zip(sample_documents, rows):
        token_counts = [counts[token] for token in tokens(document["text"])]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row["train_tokens"] == counts.total()
        assert row["score"] == pytest.approx(
            reference.score(document["text"]), rel=1e-9
        )
        unigram_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        assert row["base_score"] == pytest.approx(unigram_score, rel=1e-9)


def test_model_trained_on_empty_corpus_scores_zero(spark, tmp_path):
    model = train_ngram_model(make_documents(spark, []), str(tmp_path), order=2)
    (row,) = collect_sorted_by_id(
        score_documents(make_documents(spark, ["any words"]), model)
    )
    assert (row["n_tokens"], row["n_known"], row["score"], row["unigram_score"]) == (
        3,
        0,
        0,
        0,
    )
    assert score_documents(make_documents(spark, []), model).collect() == []
