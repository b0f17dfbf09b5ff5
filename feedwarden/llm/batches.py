"""Run NumPy code over text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwarden.llm.frames import text_or_empty

CHUNK_BYTES = 4 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 64


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema. Must be called on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each smaller than `limit` excluding its last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with roughly `target_bytes` of `text`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        yield from (
            batch[row_slice] for row_slice in slice_by_size(sizes, target_bytes)
        )


def apply_text_udf(
    batch_fn_factory: Callable[[], Callable[[pa.RecordBatch], dict]],
    ddl: str,
    **inputs: Column
) -> Column:
    """Apply an Arrow UDF to `text`, returning a struct column with schema `ddl`.

    `batch_fn_factory` is called once per task. The function it returns receives chunks of `text`
    (never null) and `inputs`, and returns one column per struct field.
    """
    schema = arrow_schema(ddl)

    def run(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = batch_fn_factory()
        for chunk in rechunk_batches(map(pa.RecordBatch.from_struct_array, structs)):
            yield pa.RecordBatch.from_pydict(batch_fn(chunk), schema).to_struct_array()

    input_cols = (
        column.alias(name)
        for name, column in ({"text": text_or_empty()} | inputs).items()
    )
    return arrow_udf(run, StructType.fromDDL(ddl))(struct(*input_cols))
