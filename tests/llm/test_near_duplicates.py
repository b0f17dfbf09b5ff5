"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from feedwarden.llm import queries
from feedwarden.llm.arrays import mix64
from feedwarden.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from feedwarden.llm.weighted_sets import SimilarityConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_sorted_by_id,
    make_documents,
    generate_prose,
    add_conflicting_columns,
    words,
)


def shingles(text: str | None) -> Counter:
    tokens = (text or "").encode().lower().split()
    return Counter(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    )


def cluster_by_brute_force(texts: list) -> list[int]:
    shingle_counts = list(map(shingles, texts))
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    prior = 1 + len(texts) / 100
    idf = {
        shingle: 1 + math.log((len(texts) + prior) / (n + prior))
        for shingle, n in doc_freq.items()
    }
    total_weights = [
        sum(count * idf[shingle] for shingle, count in counts.items())
        for counts in shingle_counts
    ]
    class_ids = list(range(len(texts)))
    for a, b in combinations(class_ids, 2):
        shared_shingles = shingle_counts[a].keys() & shingle_counts[b].keys()
        intersection_weight = sum(
            min(shingle_counts[a][shingle], shingle_counts[b][shingle]) * idf[shingle]
            for shingle in shared_shingles
        )
        is_similar = shared_shingles and intersection_weight >= 0.8 * (
            total_weights[a] + total_weights[b] - intersection_weight
        )
        if is_similar or (texts[a] or "") == (texts[b] or ""):
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


def apply_random_edits(text: list[str], n_edits: int, rng: Random) -> list[str]:
    positions = rng.sample(range(len(text)), n_edits)
    return [
        f"{word}{rng.random()}" if i in positions else word
        for i, word in enumerate(text)
    ]


def make_near_duplicate_texts() -> list[str]:
    """Generate variants near the similarity threshold, chained edits and texts sharing a passage."""
    rng = Random(0)
    variants = [apply_random_edits(words(1, 200), i % 7, rng) for i in range(90)]
    chain = [words(2, 150)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], rng.choice([1, 2, 2, 3, 5]), rng))
    shared_prefix_texts = [words(3, 80) + words(seed, 40) for seed in range(10, 30)]
    texts = [" ".join(text) for text in variants + chain + shared_prefix_texts]
    rng.shuffle(texts)
    return texts


def test_minhash_collision_rate_approximates_weighted_jaccard():
    sampler = SimilarityConfig(bands=1000)
    keys = mix64(np.arange(300))
    left, right = np.random.default_rng(0).uniform(1, 9, (2, 300))
    collision_rate = (
        sampler.samples(keys[:280], left[:280]) == sampler.samples(keys, right)
    ).mean()
    left[280:] = 0
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert collision_rate == pytest.approx(similarity, abs=0.025)


@pytest.mark.parametrize("tile_bytes", [1 << 20, 20_000])
def test_clusters_match_brute_force_regardless_of_tile_size(spark, tile_bytes):
    long_text = generate_prose(5, 30_000)
    different_suffix_text = long_text[: len(long_text) // 2] + generate_prose(6, 15_000)
    edge_cases = [*EDGE_CASE_TEXTS, "Few  words", "few words", "few words more"]
    texts = [
        *make_near_duplicate_texts(),
        *edge_cases,
        long_text,
        long_text + " x",
        different_suffix_text,
    ]
    expected = cluster_by_brute_force(texts)
    rows = collect_sorted_by_id(
        cluster_near_duplicates(make_documents(spark, texts), tile_bytes=tile_bytes)
    )
    assert [row["class_id"] for row in rows] == expected
    assert [row["class_size"] for row in rows] == [
        expected.count(class_id) for class_id in expected
    ]
    assert 40 < len(set(expected)) < 120


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    first = generate_prose(1, 200)
    second = generate_prose(2, 200)
    texts = [first + " x", first, first, first, second, second, None, ""]
    docs = make_documents(spark, texts, [7, 3, 3, None, None, None, 8, 9])
    internal_columns = ("doc", "keeper", "fingerprint", "class_id", "node")
    docs = add_conflicting_columns(docs, *internal_columns)
    deduplicated_df = drop_near_duplicates(docs)
    rows = collect_sorted_by_id(deduplicated_df)
    assert [(row["doc_id"], row["text"]) for row in rows] == [
        (3, first),
        (8, None),
        (None, second),
    ]
    assert deduplicated_df.columns == docs.columns
    assert_passed_through(rows, *internal_columns)


def test_sample_clusters_match_brute_force(spark, small_dir, sample_documents):
    rows = collect_sorted_by_id(queries.duplicate_classes(spark, small_dir))
    expected = cluster_by_brute_force([row["text"] for row in sample_documents])
    assert [row["class_id"] for row in rows] == [
        sample_documents[i]["doc_id"] for i in expected
    ]
    assert sum(row["kept"] for row in rows) == len(set(expected)) < len(rows)
