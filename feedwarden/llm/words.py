"""Vectorized word splitting and hashing over UTF-8 bytes."""

import numpy as np
import pyarrow as pa

from feedwarden.llm.arrays import (
    combine_hashes,
    mix64,
    offsets,
    segment_ids,
    concat_ranges,
)

# Lookup tables marking which bytes are part of a word. Non-ASCII bytes always are.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def byte_to_char_offsets(text: bytes) -> np.ndarray:
    """Map each byte offset up to `len(text)` to the number of characters that start before it."""
    return offsets(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)


class Words:
    """Word boundaries for `texts`, which are concatenated in `data`, each preceded by a newline.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at `text_starts[t]` and contains
    `counts[t]` words, starting at word index `first[t]`.
    """

    def __init__(
        self, texts: list[bytes], word_bytes: bytes = NOT_SPACE, lower: bool = False
    ):
        # Trailing padding keeps an 8-byte read from the start of any word in bounds.
        data = b"\n".join([b"", *texts, b" " * 8])
        self.data = data.lower() if lower else data
        self.inside = np.frombuffer(self.data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(self.inside[1:] != self.inside[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = offsets([len(text) + 1 for text in texts]) + 1
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_block(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                blocks[start] << (64 - 8 * np.minimum(remaining, 8)).astype(np.uint64)
            )

        lengths = self.ends - self.starts
        hashes = hash_block(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        idx = long_idx[segment_ids(tail_counts)]
        offset = 8 * concat_ranges(np.ones_like(long_idx), tail_counts)
        tail_hashes = combine_hashes(
            hash_block(self.starts[idx] + offset, lengths[idx] - offset), offset
        )
        hashes[long_idx] += np.add.reduceat(tail_hashes, offsets(tail_counts)[:-1])
        return combine_hashes(hashes, lengths)
