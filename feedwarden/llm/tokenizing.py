"""Batch tokenization using a `tokenizers` JSON file."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedwarden.llm.arrays import offsets, concat_ranges
from feedwarden.llm.batches import slice_by_size

# Tokenizer and end-of-document token id used by the reports and the pipeline.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# The tokenizer uses a few hundred bytes per token and is fastest when they fit in the CPU cache.
_BYTES_PER_CALL = 2 << 10
_REMEMBERED_BYTES = 48 << 20
_PUNCTUATION = ".,!?;:#$%&*"
_PUNCTUATED_WORD_PATTERN = (
    f"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[{_PUNCTUATION}]*)$"
)
_PROBE_TEXT = f" It's  12\tTESTS,\r\n\nof (white) space. Über{_PUNCTUATION} "


def default_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path to `TOKENIZER_FILE` in `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder:
    """Encodes texts as token ids without adding special tokens.

    If the tokenizer ignores whitespace and case, and splits words from trailing punctuation, a
    text can be encoded by concatenating the ids of those parts. Each distinct part is then
    tokenized once and cached, which saves most of the work. A probe text determines whether this
    fast path applies.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()
        added = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added])
        self.by_word = self._encode_by_word(pa.array([probe]))[0].tolist() == self._ids(
            probe
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.sizes = np.empty(0, "<u4"), np.empty(0, np.int64)

    def _learn(self, alpha_words: pa.Array, other_words: pa.Array) -> None:
        """Tokenize and cache new words. `alpha_words` (a-z only) go directly to the model."""
        ids = []
        sizes = []
        tokenize = self.tokenizer.model.tokenize
        for word in alpha_words.to_pylist():
            tokens = tokenize(word)
            ids += [token.id for token in tokens]
            sizes.append(len(tokens))
        for batch in slice_by_size(
            pc.binary_length(other_words).to_numpy() + 1, _BYTES_PER_CALL
        ):
            words = other_words[batch].to_pylist()
            encoded = self.tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            sizes += np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(words)
            ).tolist()
        self.words = pa.concat_arrays([self.words, alpha_words, other_words])
        self.ids = np.append(self.ids, np.array(ids, "<u4"))
        self.sizes = np.append(self.sizes, np.array(sizes, np.int64))

    def _entries(self, unique_words: pa.Array) -> np.ndarray:
        """Return the cache index of each of `unique_words`, adding any that are missing."""
        if self.words.nbytes + self.ids.nbytes + self.sizes.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # Build the lookup from the input words, the smaller set, and probe it with the cached ones.
        input_idx = pc.index_in(self.words, unique_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(unique_words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        is_alpha = pc.ascii_is_alpha(unique_words).to_numpy(zero_copy_only=False)
        alpha, other = (
            np.flatnonzero((cache_idx < 0) & mask) for mask in (is_alpha, ~is_alpha)
        )
        cache_idx[np.append(alpha, other)] = len(self.words) + np.arange(
            len(alpha) + len(other)
        )
        self._learn(unique_words.take(alpha), unique_words.take(other))
        return cache_idx

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        words = word_lists.flatten().dictionary_encode()
        letters, punct = pc.extract_regex(
            words.dictionary, _PUNCTUATED_WORD_PATTERN
        ).flatten()
        part_arrays = [
            pc.coalesce(pc.ascii_lower(letters), words.dictionary),
            punct.fill_null(""),
        ]
        parts = pa.concat_arrays(part_arrays).dictionary_encode()
        cache_idx = (
            self._entries(parts.dictionary)[parts.indices.to_numpy()].reshape(2, -1).T
        )
        sizes = self.sizes[cache_idx]
        ids = self.ids[
            concat_ranges(offsets(self.sizes)[cache_idx].ravel(), sizes.ravel())
        ]
        word_idx = words.indices.to_numpy()
        sizes = sizes.sum(axis=1)
        starts = offsets(sizes)[word_idx]
        sizes = sizes[word_idx]
        return (
            ids[concat_ranges(starts, sizes)],
            offsets(sizes)[word_lists.offsets.to_numpy()],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the `len(texts) + 1` offsets delimiting the texts."""
        if self.by_word:
            return self._encode_by_word(texts)
        ids_per_text = [np.array(self._ids(text), "<u4") for text in texts.to_pylist()]
        return np.concatenate(ids_per_text), offsets([len(ids) for ids in ids_per_text])
