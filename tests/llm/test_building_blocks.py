"""Tests for word hashing, shuffle blocks and corpus-wide frequencies."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwarden.llm.arrays import interpolation_search, mix64
from feedwarden.llm.batches import slice_by_size
from feedwarden.llm.frequencies import map_frequent_keys
from feedwarden.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    SHARDS_PER_TASK,
    ShuffleRouter,
    serialize_records,
    deserialize_records,
)
from feedwarden.llm.weighted_sets import SimilarityConfig
from feedwarden.llm.words import Words
from feedwarden.sources.tables import empty_table
from tests.llm.corpora import make_documents

property_settings = settings(deadline=None, database=None)


@property_settings
@given(st.lists(st.text("ab \n\x00é", max_size=60), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = [text.encode().split() for text in texts]
    words = Words([text.encode() for text in texts])
    expected = [word for tokens in tokenized for word in tokens]
    assert [
        words.data[start:end] for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(tokens) for tokens in tokenized]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@property_settings
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_record_serialization_round_trips(keys):
    columns = [np.array(sorted(keys), "u8"), np.arange(len(keys), dtype="f4") / 3]
    assert all(
        map(
            np.array_equal,
            deserialize_records(serialize_records(columns), ["f4"]),
            columns,
        )
    )


@property_settings
@given(
    st.sets(st.integers(0, 2**64 - 1), min_size=1),
    st.integers(0, 3000),
    st.integers(0, 300),
)
def test_interpolation_search_finds_all_hashes_despite_skew(
    hashes, num_uniform, num_clustered
):
    parts = [
        np.array(list(hashes), "u8"),
        mix64(np.arange(num_uniform)),
        np.arange(num_clustered, dtype="u8"),
    ]
    sorted_hashes = np.unique(np.concatenate(parts))
    keys = np.concatenate([sorted_hashes, sorted_hashes + 1, mix64(sorted_hashes)])
    assert np.array_equal(
        sorted_hashes[interpolation_search(sorted_hashes, keys)] == keys,
        np.isin(keys, sorted_hashes),
    )


def test_slice_by_size_covers_all_items_without_splitting_them():
    assert list(slice_by_size(np.array([4, 4, 30, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert list(slice_by_size(np.array([], int), 10)) == []


def test_shuffle_blocks_per_sender_are_bounded_by_fan_out():
    keys = np.sort(mix64(np.arange(50_000)))
    assert len(ShuffleRouter((), shards=10**7, fan_out=64).send([keys], sender=5)) <= 64


def test_partition_count_scales_with_shards_beyond_session_default(spark, configured):
    configured({"spark.sql.adaptive.enabled": "false"})
    router = ShuffleRouter((), 50 * SHARDS_PER_TASK)
    shuffled = router.deliver(
        empty_table(spark, SHUFFLE_BLOCK_SCHEMA),
        lambda _, blocks: blocks,
        SHUFFLE_BLOCK_SCHEMA,
    )
    assert shuffled.rdd.getNumPartitions() == 50


@pytest.mark.parametrize("shards, fan_out", [(1, 64), (7, 2)])
def test_frequencies_are_exact_with_single_and_multi_stage_shuffles(
    spark, shards, fan_out
):
    rng = Random(1)
    texts = [
        [f"w{int(rng.paretovariate(0.4))}" for _ in range(size)] for size in range(60)
    ]

    def build_output(matches):
        ids = matches.rows["doc_id"].take(matches.bag)
        return {
            "doc_id": ids,
            "repeats": matches.repeats,
            "frequency": matches.frequency,
        }

    actual = map_frequent_keys(
        make_documents(spark, map(" ".join, texts)),
        SimilarityConfig(shingle_words=1).shingles,
        build_output,
        "doc_id long, repeats long, frequency long",
        min_frequency=3,
        shards=shards,
        fan_out=fan_out,
    )
    doc_frequency = Counter(word for text in texts for word in set(text))
    assert sorted(actual.collect()) == sorted(
        (doc_id, term_frequency, doc_frequency[word])
        for doc_id, text in enumerate(texts)
        for word, term_frequency in Counter(text).items()
        if doc_frequency[word] >= 3
    )
