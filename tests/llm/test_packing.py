"""Test that sequence packing preserves the tokenizer's token IDs exactly."""

import os
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedwarden.llm import queries, tokenizing
from feedwarden.llm.packing import TOKEN_ID_DTYPE, assemble_sequences, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizing.default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def pack(docs, sequence_length: int):
    return pack_documents(docs, tokenizing.default_tokenizer_path(), 1, sequence_length)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_word_cache_does_not_change_token_ids(monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 20_000)
    path = Path(os.environ["TOKENIZER_DIR"], f"{name}.json")
    encoder = tokenizing.Encoder(path.read_text("utf-8"))
    tokenizer = Tokenizer.from_file(str(path))
    assert encoder.by_word == by_word
    rng = Random(0)
    fragments = [
        *"aeΣİß1.' \t\n\x0b\x1c\x85\xa0́ \U0001f600",
        "'ll",
        "<|endoftext|>",
        "the",
    ]
    fragments += [*"  Éÿ×,!$", "<|ENDOFTEXT|>", "The"]
    for _ in range(20):
        texts = ["".join(rng.choices(fragments, k=size)) for size in range(60)]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            encoding.ids for encoding in expected
        ]


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlap(
    spark, small_dir, sample_documents, ids_of
):
    pieces = (
        queries.packed_pieces(spark, small_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    expected = {row["doc_id"]: ids_of(row["text"]) for row in sample_documents}
    position, packed_counts = 0, defaultdict(int)
    for piece in pieces:
        ids = expected[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert 0 < piece.length <= 2048 - piece.offset
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        piece_token_ids = np.array(ids[piece.start : piece.start + piece.length], "<u4")
        assert piece.ids_crc32 == zlib.crc32(piece_token_ids.tobytes())
        position += piece.length
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}


def test_edge_case_rows_pack_into_contiguous_token_stream(spark, ids_of):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 30_000), "twice", "twice", "no id"]
    docs = make_documents(spark, texts, [*range(len(texts) - 3), 99, 99, None])
    pieces_df = pack(
        add_conflicting_columns(docs, "ids", "part", "start", "offset", "position"), 100
    )
    sequences = assemble_sequences(pieces_df, 7, 100).orderBy("sequence_id").collect()
    stream = [token for text in texts for token in ids_of(text)]
    assert (len(stream) % 100).bit_count() > 1
    packed = np.frombuffer(
        b"".join(row.ids for row in sequences), TOKEN_ID_DTYPE
    ).tolist()
    assert packed == stream + [7] * (-len(stream) % 100)
    assert [boundary.doc_id for row in sequences for boundary in row.boundaries][
        -3:
    ] == [99, 99, None]


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    sequences_df = assemble_sequences(pack(make_documents(spark, [""] * 12), 8), 0, 8)
    assert sorted(len(row.ids) // 4 for row in sequences_df.collect()) == [4, 8]


def test_tokens_are_not_shuffled_with_auto_broadcast_disabled(
    spark, configured, capsys
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pack(make_documents(spark, ["some words"]), 8).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_empty_corpus_produces_no_pieces(spark):
    assert pack(make_documents(spark, []), 8).collect() == []
