"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Texts and benchmark items are normalized the same way: A-Z is lowercased, and every run of
non-alphanumeric ASCII characters becomes one space. The automaton stores short items whole and
splits the rest into half-window blocks, so it holds each word of the benchmark only once.
Every window contains a block, so a single pass over a text finds all candidate positions. The
few windows around each position are then verified by digest. The corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from hashlib import blake2b

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    lit,
    pmod,
    transform,
    xxhash64,
)

from feedwarden.llm.arrays import offsets, segment_ids, concat_ranges
from feedwarden.llm.batches import apply_text_udf
from feedwarden.llm.frames import (
    materialize_with_cleanup,
    text_or_empty,
    total,
    with_struct_fields,
)
from feedwarden.llm.words import (
    ALPHANUMERIC,
    Words,
    byte_to_char_offsets,
    to_utf8_bytes,
)

_PASSAGES_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)


def _normalize(words: Words) -> tuple[str, np.ndarray]:
    """Return the words with a space around each (one character per byte) and the space offsets."""
    keep_mask = words.inside.copy()
    keep_mask[words.ends] = keep_mask[0] = True
    translation = bytes(
        byte if is_word else ord(" ") for byte, is_word in enumerate(ALPHANUMERIC)
    )
    normalized = np.frombuffer(words.data.translate(translation), np.uint8)[keep_mask]
    return normalized.tobytes().decode("latin-1"), offsets(
        words.ends - words.starts + 1
    )


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _build_passages(
    words: Words, row: int, text: bytes, hits: list[tuple[int, int]]
) -> list[dict]:
    """Merge one text's matched word ranges and add their character offsets in the original text."""
    char_offsets = byte_to_char_offsets(text)
    text_start = words.text_starts[row]
    starts = words.starts[words.first[row] :]
    ends = words.ends[words.first[row] :]
    return [
        {
            "first_word": first,
            "end_word": end,
            "start": char_offsets[starts[first] - text_start],
            "end": char_offsets[ends[end - 1] - text_start],
        }
        for first, end in _merge_intervals(hits)
    ]


def _extract_phrases(
    normalized: str, starts: np.ndarray, ends: np.ndarray
) -> Iterable[str]:
    """Yield the substrings of `normalized` between pairs of spaces, including both spaces."""
    return (normalized[start : end + 1] for start, end in zip(starts, ends))


def _hash_phrases(phrases: Iterable[str]) -> np.ndarray:
    return np.fromiter(
        (blake2b(p.encode(), digest_size=16).digest() for p in phrases), "S16"
    )


class _ContaminationScanner:
    """Scans for benchmark items and merges matches into the existing `item_ids` and `passages`."""

    def __init__(self, items: Sequence[tuple], window_words: int):
        self.window_words = window_words
        self.block_words = (window_words + 1) // 2
        self.item_ids = [item_id for item_id, _ in items]
        words = Words([text for _, text in items], ALPHANUMERIC, lower=True)
        normalized, spaces = _normalize(words)

        def extract_ngrams(size: int, stride: int) -> tuple[np.ndarray, Iterable[str]]:
            """Return item indices and `size`-grams every `stride` words; short items stay whole."""
            sizes = np.where(words.counts < window_words, words.counts, size)
            counts = ((words.counts - sizes) // stride + 1) * (sizes > 0)
            item_idx = segment_ids(counts)
            first = words.first[item_idx] + stride * concat_ranges(
                np.zeros_like(counts), counts
            )
            return item_idx, _extract_phrases(
                normalized, spaces[first], spaces[first + sizes[item_idx]]
            )

        item_indices, windows = extract_ngrams(window_words, 1)
        digests = _hash_phrases(windows)
        order = np.argsort(digests)
        self.digests = digests[order]
        self.holders = item_indices[order]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for block in extract_ngrams(self.block_words, self.block_words)[1]:
            self.automaton.add_word(block, block.count(" ") - 1)
        self.automaton.make_automaton()

    def _candidates(
        self, normalized: str, spaces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ranges of automaton matches and of the windows around matched blocks."""
        matches = self.automaton.iter(normalized) if len(self.digests) else ()
        last_space, size = np.fromiter(matches, np.dtype((np.int64, 2))).T
        end = np.searchsorted(spaces, last_space)
        first = end - size
        window_starts = np.unique(
            first[size == self.block_words, None] - np.arange(self.block_words)
        )
        window_starts = window_starts[
            (window_starts >= 0) & (window_starts + self.window_words < len(spaces))
        ]
        return np.append(first, window_starts), np.append(
            end, window_starts + self.window_words
        )

    def _occurrences(self, words: Words) -> Iterable[tuple[int, ...]]:
        """Return the row, word range and `holders` range of each verified match within one text."""
        normalized, spaces = _normalize(words)
        first, end = self._candidates(normalized, spaces)
        digests = _hash_phrases(
            _extract_phrases(normalized, spaces[first], spaces[end])
        )
        low, high = (
            np.searchsorted(self.digests, digests, side) for side in ("left", "right")
        )
        row = np.searchsorted(words.first, end) - 1
        first, end = first - words.first[row], end - words.first[row]
        is_match = (low < high) & (first >= 0)
        return zip(
            *(column[is_match].tolist() for column in (row, first, end, low, high))
        )

    def __call__(self, chunk: pa.RecordBatch) -> dict:
        texts = to_utf8_bytes(chunk["text"])
        words = Words(texts, ALPHANUMERIC, lower=True)
        hits = defaultdict(list)
        digest_ranges = defaultdict(set)
        for row, first, end, low, high in self._occurrences(words):
            hits[row].append((first, end))
            digest_ranges[row].add((low, high))
        item_ids = chunk["item_ids"].to_pylist()
        passages = chunk["passages"].to_pylist()
        for row, new_hits in hits.items():
            previous_hits = [(p["first_word"], p["end_word"]) for p in passages[row]]
            passages[row] = _build_passages(
                words, row, texts[row], previous_hits + new_hits
            )
            item_indices = {
                i
                for low, high in digest_ranges[row]
                for i in self.holders[low:high].tolist()
            }
            matched_ids = {self.item_ids[i] for i in item_indices} - {None}
            item_ids[row] = sorted(matched_ids.union(item_ids[row]))
        return {"n_words": words.counts, "item_ids": item_ids, "passages": passages}


def _get_cached_scanner(shared: Broadcast, window_words: int) -> _ContaminationScanner:
    """Return the scanner, caching it in the broadcast value, which workers reuse across tasks."""
    cache = shared.value
    if "scanner" not in cache:
        cache["scanner"] = _ContaminationScanner(cache["items"], window_words)
    return cache["scanner"]


def _shard_benchmark(
    benchmark: DataFrame, fields: Sequence[str], shard_bytes: int
) -> DataFrame:
    """Deduplicate the item texts and assign each to a shard (`volume`), one per automaton."""
    texts = array(*(text_or_empty(name).cast("binary") for name in fields))
    items = benchmark.select("item_id", explode(texts).alias("text")).distinct()
    item_bytes = length("text") + 1
    num_shards = (items.agg(F.sum(item_bytes)).first()[0] or 0) // shard_bytes + 1
    return items.withColumn(
        "volume", pmod(xxhash64("item_id", "text"), lit(num_shards))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 13,
    min_hit_percent: int = 5,
    automaton_bytes: int = 5 << 20,
) -> DataFrame:
    """Flag the passages of each text that match the `fields` of `benchmark`.

    A window is `window_words` consecutive words of one field, such as a question or an answer, or
    the whole field if it is shorter. Adds these columns, replacing any with the same names:

    - `n_words`: the number of words in the text.
    - `item_ids`: the sorted `item_id` values of the items with a window in the text.
    - `passages`: the spans covered by matching windows, as word offsets (`first_word`,
      `end_word`) and code point offsets in the original text (`start`, `end`).
    - `n_hit`: the number of words in those passages.
    - `contaminated`: whether `n_hit` is positive and at least `min_hit_percent`% of `n_words`.

    An automaton uses about 50 bytes of memory per byte of benchmark text. A benchmark larger than
    `automaton_bytes` is therefore broadcast in shards of about that size, with one pass over the
    corpus per shard. Sharding does not affect the result.

    Null and empty texts have no words, in both the corpus and the benchmark. Items with a null ID
    contribute passages but are omitted from `item_ids`, and duplicate items are listed once.
    Texts are never truncated, and each row is scanned independently, regardless of its `doc_id`
    or any duplicates. An empty benchmark flags nothing, and empty input gives empty output.
    """
    items = _shard_benchmark(benchmark, fields, automaton_bytes)
    ids_type = f"array<{items.schema['item_id'].dataType.simpleString()}>"
    schema = f"n_words long, item_ids {ids_type}, passages {_PASSAGES_SCHEMA}"
    match_cols = {
        "item_ids": array().cast(ids_type),
        "passages": array().cast(_PASSAGES_SCHEMA),
    }
    for shard in range((items.agg(F.max("volume")).first()[0] or 0) + 1):
        if shard:
            docs, match_cols = materialize_with_cleanup(docs), {
                name: col(name) for name in match_cols
            }
        rows = items.where(col("volume") == shard).collect()
        payload = {"items": [(row["item_id"], bytes(row["text"])) for row in rows]}
        get_scanner = partial(
            _get_cached_scanner,
            docs.sparkSession.sparkContext.broadcast(payload),
            window_words,
        )
        docs = with_struct_fields(
            docs, apply_text_udf(get_scanner, schema, **match_cols)
        )
    n_hit = total(transform("passages", lambda p: p["end_word"] - p["first_word"]))
    contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    return docs.withColumns({"n_hit": n_hit, "contaminated": contaminated})
