"""Distribute per-file operations (read, copy, move) across the cluster."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from feedwarden.session import get_io_task_count

_BATCH_BYTES = 32 << 20


def map_files(
    files_df: DataFrame,
    partition_cols: Sequence[str],
    func: Callable[[dict], dict],
    added_ddl: str,
) -> DataFrame:
    """Apply `func` to each row and merge the dict it returns into that row.

    The dict may set existing columns and those declared in `added_ddl`. Spark may run a task more
    than once, so `func` must be idempotent.
    """
    types = {
        field.name: field.dataType
        for field in (*files_df.schema, *StructType.fromDDL(added_ddl))
    }
    schema = StructType([StructField(*field) for field in types.items()])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for row_number, row in enumerate(batch.to_pylist(), start=1):
                buffer.append(row | func(row))
                buffered_bytes += sum(
                    len(value)
                    for value in buffer[-1].values()
                    if isinstance(value, bytes)
                )
                if buffered_bytes >= _BATCH_BYTES or row_number == len(batch):
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0

    return files_df.repartition(
        get_io_task_count(files_df.sparkSession), *partition_cols
    ).mapInArrow(process_batches, schema)
