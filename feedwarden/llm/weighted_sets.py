"""TF-IDF weighted shingle sets and their weighted MinHash signatures.

A shingle that occurs in only one document can contribute to a union but never to an intersection.
All such shingles of a text are therefore collapsed into one weight, without affecting similarity.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from feedwarden.llm.arrays import (
    GOLDEN_RATIO_64,
    combine_hashes,
    mix64,
    offsets,
    segment_ids,
    concat_ranges,
)
from feedwarden.llm.frequencies import KeyBags, FrequentKeys
from feedwarden.llm.words import Words, to_utf8_bytes

# Storage layout of a set's shared shingles. Entries are sorted by key.
ENTRY_DTYPE = np.dtype([("key", "<u8"), ("weight", "<f4")])
WEIGHTED_SETS_SCHEMA = (
    "fingerprint binary, entries binary, total double, centrality double"
)

# Weights are float32; the tolerance keeps rounding from rejecting a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6
_SAMPLING_BATCH_SIZE = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    A shingle is `shingle_words` consecutive words, with A-Z lowercased, or all words of a shorter
    text. Its weight is its count in the text times `1 + ln((N + s) / (df + s))`, where `df` is its
    document frequency, `N` is the document count and `s` is `1 + smoothing * N`. At any corpus
    size, this down-weights shingles common across the corpus without penalizing duplicated texts.

    A pair is a candidate if all `band_samples` samples match in any of the `bands` bands. With the
    defaults, the false negative rate is 1 in 20,000 at similarity 0.8 and 1 in 2,000,000 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    smoothing: float = 0.01
    bands: int = 25
    band_samples: int = 5
    seed: int = 0

    def reached(self, intersection, union):
        """Return whether weighted Jaccard similarity `intersection / union` meets the threshold."""
        return intersection >= (self.threshold - _ROUNDING_TOLERANCE) * union

    def shingles(self, batch: pa.RecordBatch) -> KeyBags:
        """Return one bag of hashed shingles per text."""
        words = Words(to_utf8_bytes(batch["text"]), lower=True)
        # Zero-pad each text so that short texts still produce a full shingle.
        bounds = offsets(words.counts + self.shingle_words)
        hashes = np.zeros(bounds[-1], np.uint64)
        hashes[concat_ranges(bounds[:-1], words.counts)] = words.hashes()
        keys = hashes
        for shift in range(1, self.shingle_words):
            keys = keys[:-1] * GOLDEN_RATIO_64 + hashes[shift:]
        sizes = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        rows = batch.drop_columns("text").append_column("shingles", pa.array(sizes))
        return KeyBags(
            rows, segment_ids(sizes), mix64(keys[concat_ranges(bounds[:-1], sizes)])
        )

    def weigh(self, document_count: int, shared: FrequentKeys) -> dict:
        """Build weighted sets for the texts with enough shared weight to have a near duplicate.

        The result follows `WEIGHTED_SETS_SCHEMA`. Within a cluster, `centrality` is highest for
        the text that the others were derived from.
        """
        prior = 1 + self.smoothing * document_count

        def idf(frequency):
            return 1 + np.log((document_count + prior) / (frequency + prior))

        def sum_by_text(values):
            return np.bincount(shared.bag, values, len(shared.rows))

        entries = np.empty(len(shared.keys), ENTRY_DTYPE)
        entries["key"], entries["weight"] = shared.keys, shared.repeats * idf(
            shared.frequency
        )
        counts = shared.rows["shingles"].to_numpy()
        shared_weight = sum_by_text(entries["weight"])
        total_weight = shared_weight + (counts - sum_by_text(shared.repeats)) * idf(1)
        eligible = np.flatnonzero(
            (counts > 0) & self.reached(shared_weight, total_weight)
        )
        bounds = list(pairwise(offsets(sum_by_text(None))))
        return {
            "fingerprint": shared.rows["fingerprint"].take(eligible),
            "entries": [entries[slice(*bounds[i])].tobytes() for i in eligible],
            "total": total_weight[eligible],
            "centrality": sum_by_text(np.log(shared.frequency))[eligible]
            / counts[eligible],
        }

    def samples(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute a MinHash signature using improved consistent weighted sampling (Ioffe, 2010).

        Each sample is the hash of its (k, t) pair. Two sets agree on a sample with probability
        equal to their weighted Jaccard similarity. Random values are derived by hashing the key
        and sample index, so no lookup table is needed.
        """
        sample_idx = np.arange(self.bands * self.band_samples)
        salts = mix64(sample_idx + (self.seed << 32))[:, None]
        min_log_a = np.full(len(sample_idx), np.inf)
        signature = np.zeros(len(sample_idx), np.uint64)
        for start in range(0, len(keys), _SAMPLING_BATCH_SIZE):
            batch = slice(start, start + _SAMPLING_BATCH_SIZE)
            bits = mix64(keys[batch] ^ salts)
            bits16 = bits.view(np.uint16)
            r, c = (
                -np.log(
                    _to_uniform(bits16[:, i::4]) * _to_uniform(bits16[:, i + 1 :: 4])
                )
                for i in (0, 2)
            )
            beta = _to_uniform((bits * GOLDEN_RATIO_64 >> 48).astype(np.uint16))
            t = np.floor(np.log(weights[batch], dtype=np.float32) / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)
            best = log_a.argmin(axis=1)
            improved = log_a[sample_idx, best] < min_log_a
            min_log_a[improved] = log_a[sample_idx, best][improved]
            signature[improved] = combine_hashes(
                keys[batch][best], t[sample_idx, best].astype(np.int64)
            )[improved]
        return signature

    def buckets(self, entries: bytes, total: float, fingerprint: bytes) -> np.ndarray:
        """Return one LSH bucket hash per band of a set's signature."""
        shared = np.frombuffer(entries, ENTRY_DTYPE)
        keys, weights = shared["key"], shared["weight"]
        # Every shingle has a weight of at least 1, so a smaller remainder is rounding error.
        if (unique_weight := total - weights.sum(dtype=np.float64)) > 0.5:
            keys = np.append(keys, np.frombuffer(fingerprint, "<u8", 1))
            weights = np.append(weights, unique_weight)
        buckets = mix64(np.arange(self.bands))
        for samples in self.samples(keys, weights).reshape(
            self.band_samples, self.bands
        ):
            buckets = combine_hashes(buckets, samples)
        return buckets.view(np.int64)


def _to_uniform(bits16: np.ndarray) -> np.ndarray:
    return (bits16.astype(np.float32) + 0.5) * 2.0**-16


def weighted_intersection(left: bytes, right: bytes) -> float:
    """Sum the minimum weight of each shingle present in both serialized sets."""
    left_set = np.frombuffer(left, ENTRY_DTYPE)
    right_set = np.frombuffer(right, ENTRY_DTYPE)
    aligned = right_set.take(
        np.searchsorted(right_set["key"], left_set["key"]), mode="clip"
    )
    min_weights = np.minimum(left_set["weight"], aligned["weight"])
    return min_weights[left_set["key"] == aligned["key"]].sum(dtype=np.float64)
