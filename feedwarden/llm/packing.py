"""Pack documents into fixed-length training sequences by concatenating and splitting them.

The first pass tokenizes each partition and records each document's offset within it. Prefix sums
of the partition token counts give each partition's global offset, and the second pass splits the
documents at sequence boundaries. Neither pass shuffles text or tokens.
"""

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    make_valid_utf8,
    repeat,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from feedwarden.llm.arrays import offsets
from feedwarden.llm.batches import arrow_schema, rechunk_batches
from feedwarden.llm.frames import materialize_with_cleanup, text_or_empty
from feedwarden.llm.tokenizing import Encoder

SEQUENCE_TOKENS = 2048
# Token IDs are stored contiguously as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_TOKENIZED_SCHEMA = (
    "doc_id long, ids binary, doc_tokens long, part int, tokens_before long"
)
# Offsets for this many partitions (500 TB at the typical size) take about 100 MB to broadcast.
_MAX_BROADCAST_PARTITIONS = 4_000_000


def _tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    definition = Path(tokenizer_file).read_text("utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    schema = arrow_schema(_TOKENIZED_SCHEMA)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        worker_cache = tokenizer_broadcast.value
        tokens_before = 0
        for chunk in rechunk_batches(batches):
            if "encoder" not in worker_cache:
                worker_cache["encoder"] = Encoder(worker_cache["definition"])
            ids, bounds = worker_cache["encoder"].encode(chunk["text"])
            ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(
                len(bounds)
            )
            columns = {
                "doc_id": chunk["doc_id"],
                "ids": [ids[start:end].tobytes() for start, end in pairwise(bounds)],
                "doc_tokens": np.diff(bounds),
                "part": np.full(len(chunk), TaskContext.get().partitionId()),
                "tokens_before": tokens_before + bounds[:-1],
            }
            yield pa.RecordBatch.from_pydict(columns, schema)
            tokens_before += len(ids)

    text = make_valid_utf8(text_or_empty()).alias("text")
    return docs.select(col("doc_id").cast("long"), text).mapInArrow(
        tokenize_partition, _TOKENIZED_SCHEMA
    )


def _compute_partition_offsets(tokenized_df: DataFrame) -> DataFrame:
    """Compute each partition's global token offset, collecting one count per partition."""
    totals = (
        tokenized_df.groupBy("part").agg(F.sum("doc_tokens").alias("tokens")).toArrow()
    )
    totals = totals.sort_by("part")
    starts = {
        "part": totals["part"],
        "part_start": offsets(totals["tokens"].to_numpy())[:-1],
    }
    offsets_df = tokenized_df.sparkSession.createDataFrame(pa.table(starts))
    return (
        broadcast(offsets_df)
        if len(totals) <= _MAX_BROADCAST_PARTITIONS
        else offsets_df
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each and split them into fixed-length sequences.

    Returns one boundary record per document piece: `doc_id`, `start` (token offset within the
    document), `length`, `doc_tokens`, `sequence_id`, `offset` (within the sequence) and `ids`
    (bytes of `TOKEN_ID_DTYPE`). Partition and row order are preserved, and only the last sequence
    can be short. The tokenized corpus is materialized before tokens are counted, so executor loss
    cannot shift any offset.

    Null or empty text produces only `end_id`, and long text spans as many sequences as needed.
    Every row is packed, including duplicates, and a null `doc_id` stays null. Empty input returns
    no pieces. All other input columns are ignored, regardless of name.
    """
    tokenized_df = materialize_with_cleanup(_tokenize(docs, tokenizer_file, end_id))
    positioned_df = tokenized_df.join(
        _compute_partition_offsets(tokenized_df), "part"
    ).selectExpr(
        "doc_id", "ids", "doc_tokens", "part_start + tokens_before AS position"
    )
    first_seq = f"position div {sequence_tokens}"
    last_seq = f"(position + doc_tokens - 1) div {sequence_tokens}"
    pieces_df = positioned_df.selectExpr(
        "*", f"explode(sequence({first_seq}, {last_seq})) AS sequence_id"
    )
    relative_seq_start = col("sequence_id") * sequence_tokens - col("position")
    start = greatest(relative_seq_start, lit(0))
    length = least(relative_seq_start + sequence_tokens, "doc_tokens") - start
    id_bytes = TOKEN_ID_DTYPE.itemsize
    ids = substring(
        "ids", (start * id_bytes + 1).cast("int"), (length * id_bytes).cast("int")
    )
    return pieces_df.select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (start - relative_seq_start).alias("offset"),
        ids.alias("ids"),
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int = 0, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Aggregate `pack_documents` output per sequence: `n_tokens`, ordered `ids` and `boundaries`.

    A short sequence is padded with `pad_id` unless its length is a power of two. Each group has
    at most `sequence_tokens` pieces.
    """
    piece = struct("offset", "doc_id", "start", "length", "ids")
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_tokens - col("n_tokens")
    )
    padding = repeat(
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length.cast("int")
    )
    ids = aggregate("pieces", lit(b""), lambda acc, x: concat(acc, x["ids"]))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        concat(ids, unhex(padding)).alias("ids"),
        transform("pieces", lambda x: x.dropFields("ids")).alias("boundaries"),
    )
