"""Language identification with a byte-level bidirectional recurrent network.

The network classifies every byte of a text, and a document's probabilities are the mean over its
bytes. Texts are split into consecutive windows so that windows from many texts, or from one very
long text, can be scored in the same batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from feedwarden.llm import gru
from feedwarden.llm.arrays import offsets, segment_ids, concat_ranges, find_run_starts
from feedwarden.llm.batches import apply_text_udf
from feedwarden.llm.frames import (
    materialize_with_cleanup,
    text_or_empty,
    with_struct_fields,
)
from feedwarden.llm.words import byte_to_char_offsets, to_utf8_bytes

UNDETERMINED = "und"
WINDOW_BYTES = 64

_EXCERPT_CHARS = 512
_RANDOM_DRAW_BOUND = 1 << 62
_TRAINING_BATCH_SIZE = 64
# Windows per batch, sized so that one time step's arrays fit in the CPU cache.
_SCORING_BATCH_SIZE = 512


def has_letter() -> Column:
    """Return whether `text` contains a letter in any script."""
    return text_or_empty().rlike(r"\p{L}")


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    indices = starts[:, None] + np.arange(WINDOW_BYTES)
    return np.where(
        indices < ends[:, None], data.take(indices, mode="clip"), np.int16(gru.PAD)
    )


def _concat_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), offsets(
        [len(text) for text in texts]
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language of each class, in alphabetical order."""

    languages: tuple[str, ...]
    network: gru.GruWeights

    def _read(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Score all windows in order, yielding text indices and probabilities for each batch."""
        data, bounds = _concat_texts(texts)
        counts = -(-np.diff(bounds) // WINDOW_BYTES)
        text_idx = segment_ids(counts)
        starts = bounds[text_idx] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(counts), counts
        )
        for batch_start in range(0, len(text_idx), _SCORING_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _SCORING_BATCH_SIZE)
            windows = _extract_windows(data, starts[batch], bounds[text_idx[batch] + 1])
            yield text_idx[batch], gru.predict_proba(self.network, windows)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Return mean-pooled language probabilities for each text. Texts must be non-empty."""
        sums = np.zeros((len(texts), len(self.languages)))
        for text_idx, probs in self._read(texts):
            np.add.at(sums, text_idx, probs.sum(axis=0).T)
        return sums / sums.sum(axis=1, keepdims=True)

    def labels(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the most probable class for every byte of each text. Texts must be non-empty."""
        predictions = [
            probs.argmax(axis=1).T[probs.any(axis=1).T]
            for _, probs in self._read(texts)
        ]
        return np.split(
            np.concatenate(predictions), np.cumsum([len(text) for text in texts[:-1]])
        )


def _training_batches(
    excerpts: list[bytes], classes: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random labeled windows, some truncated or spliced with another excerpt."""
    data, bounds = _concat_texts(excerpts)
    while True:
        sample_idx = rng.integers(len(excerpts), size=_TRAINING_BATCH_SIZE)
        begin = bounds[sample_idx]
        end = bounds[sample_idx + 1]
        starts = rng.integers(
            begin, np.maximum(begin, end - WINDOW_BYTES), endpoint=True
        )
        sizes, splice_points = rng.integers(8, 6 * WINDOW_BYTES, (2, len(sample_idx)))
        windows = _extract_windows(data, starts, np.minimum(end, starts + sizes))
        splice_mask = (np.arange(WINDOW_BYTES) >= splice_points[:, None]) & (
            windows != gru.PAD
        )
        labels = np.where(
            splice_mask, classes[sample_idx[::-1], None], classes[sample_idx, None]
        )
        yield np.where(splice_mask, windows[::-1], windows), labels


def _sample_excerpts(docs: DataFrame, per_language: int, seed: int) -> DataFrame:
    """Rank documents by hash within each `lang` and take an `excerpt` from each of the lowest."""
    text = text_or_empty()
    doc_hash = pmod(xxhash64("doc_id", "text", lit(seed)), _RANDOM_DRAW_BOUND)
    start = (doc_hash % greatest(length(text) - _EXCERPT_CHARS + 1, lit(1))).cast("int")
    excerpt = substring(text, start + 1, _EXCERPT_CHARS).cast("binary")
    labeled_df = docs.where(col("lang").isNotNull() & has_letter()).select(
        col("lang").cast("string"), doc_hash.alias("draw"), excerpt.alias("excerpt")
    )
    # Downsample each language to about twice the target to bound its window partition despite skew.
    return (
        labeled_df.join(
            materialize_with_cleanup(labeled_df.groupBy("lang").count()), "lang"
        )
        .where(col("draw") / _RANDOM_DRAW_BOUND * col("count") < 2 * per_language + 50)
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(col("rank") <= per_language)
    )


def train_language_identifier(
    docs: DataFrame,
    per_language: int = 1000,
    max_excerpts: int = 100_000,
    units: int = 16,
    steps: int = 250,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a language identifier on `docs` to predict `lang` from `text`.

    Training uses a bounded sample: one 512-character excerpt from each of up to `per_language`
    documents per language, capped at `max_excerpts` in total. Documents and excerpts are sampled
    by hash, so the result does not depend on partitioning. Rows with a null language or no
    letters are ignored; if no rows remain, the identifier has no languages.
    """
    sample = (
        _sample_excerpts(docs, per_language, seed)
        .orderBy("rank", "lang")
        .limit(max_excerpts)
        .collect()
    )
    languages, classes = np.unique([row["lang"] for row in sample], return_inverse=True)
    rng = np.random.default_rng(seed)
    network = gru.init_weights(len(languages), units, rng)
    if sample:
        batches = _training_batches(
            [bytes(row["excerpt"]) for row in sample], classes, rng
        )
        gru.train(network, batches, steps, rate=0.03)
    return LanguageIdentifier(tuple(languages.tolist()), network)


def _select_identifiable_texts(
    chunk: pa.RecordBatch, identifier: LanguageIdentifier
) -> tuple[list, list]:
    """Return the indices and texts of the rows that can be assigned a language."""
    rows = np.flatnonzero(
        chunk["has_letter"].to_numpy(False) & bool(identifier.languages)
    )
    return rows.tolist(), to_utf8_bytes(chunk["text"].take(rows))


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add each text's most probable language as `lang_pred` and its probability as `score`.

    Predictions depend only on `text`, which is never truncated, so duplicate rows get the same
    result and other columns may be null. Ties are broken alphabetically. Texts that are null or
    contain no letters get `und` with score 0, as do all texts if the identifier has no languages.
    Empty input gives empty output. Existing `lang_pred` and `score` columns are replaced.
    """

    def predict_chunk(chunk: pa.RecordBatch) -> dict:
        languages = np.full(len(chunk), UNDETERMINED, object)
        scores = np.zeros(len(chunk))
        rows, texts = _select_identifiable_texts(chunk, identifier)
        if rows:
            probs = identifier.pooled(texts)
            languages[rows] = np.array(identifier.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[rows] = probs.max(axis=1)
        return {"lang_pred": languages, "score": scores}

    schema = "lang_pred string, score double"
    return with_struct_fields(
        docs, apply_text_udf(lambda: predict_chunk, schema, has_letter=has_letter())
    )


def segment_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add `segments`: character spans with the same predicted language (`lang`, `start`, `end`).

    Segments cover the whole text. The array is empty where `identify_languages` returns `und`.
    """

    def build_segments(text: bytes, labels: np.ndarray) -> list[dict]:
        labels = labels[np.flatnonzero(np.diff(byte_to_char_offsets(text)))]
        starts = find_run_starts(labels)
        return [
            {"lang": identifier.languages[labels[start]], "start": start, "end": end}
            for start, end in zip(starts, [*starts[1:], len(labels)])
        ]

    def segment_chunk(chunk: pa.RecordBatch) -> dict:
        rows, texts = _select_identifiable_texts(chunk, identifier)
        segments_by_row = (
            dict(zip(rows, map(build_segments, texts, identifier.labels(texts))))
            if rows
            else {}
        )
        return {"segments": [segments_by_row.get(row, []) for row in range(len(chunk))]}

    schema = "segments array<struct<lang: string, start: long, end: long>>"
    return with_struct_fields(
        docs, apply_text_udf(lambda: segment_chunk, schema, has_letter=has_letter())
    )
