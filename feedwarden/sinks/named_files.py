"""Write and copy many text files with exact names, using the tasks of a single Spark job.

Consumers expect `{name}_clean.csv` with its own header, even when it has no rows. A partitioned
write supports none of that, and commits its directories sequentially from a single process.

Each output is a single complete, ordered file regardless of size. Outputs too large to sort in one
task go through a distributed sort first, so the writer task only copies the bytes.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    from_json,
    lit,
    sha2,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwarden.errors import PublishError
from feedwarden.functions.csv import to_csv_record
from feedwarden.operators.columns import escape_formulas
from feedwarden.operators.file_tasks import map_files
from feedwarden.operators.groups import join_groups
from feedwarden.scratch import materialize, create_scratch_folder
from feedwarden.session import get_io_task_count
from feedwarden.sources.folder import Folder, resolve_folder
from feedwarden.sources.listing import list_files

ROWS_PER_TASK = 500_000

# Creating a file takes about as long as writing this many rows.
_FILE_CREATION_COST_ROWS = 200
# The keys for this many outputs take a few megabytes, small enough for Spark to broadcast.
_FEW_OUTPUTS = 50_000
_BLOCK_BYTES = 16 << 20
_LINE_BYTES = r"binary(line || '\n') AS line"
_RECEIPT_SCHEMA = "name string, row_count bigint"


def _get_lines_buffer(lines: pa.Array) -> pa.Buffer:
    """Return the bytes of all `lines`, which Arrow already stores contiguously."""
    lines = lines.cast(pa.large_binary())
    _, offsets, data = lines.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [lines.offset, lines.offset + len(lines)]
    ]
    return data[start:end]


def _read_presorted_lines(location: str) -> Iterator[pa.Array]:
    """Yield the lines `_presort` wrote for one output. Part files are numbered in sort order."""
    folder = Folder(location)
    part_names = (
        entry.name for entry in folder.entries() if entry.name.startswith("part-")
    )
    for name in sorted(
        part_names, key=lambda part: (int(part.split("-")[1]), len(part), part)
    ):
        yield from (
            batch["line"] for batch in pq.ParquetFile(folder.map(name)).iter_batches()
        )


def _write_framed_files(
    folder: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Stream lines to files, each delimited by start and end marker rows that carry its `name`.

    The start marker holds the header. In Python, a task kill can look like a normal end of input.
    Committing only at the end marker prevents a killed task from overwriting another attempt's
    complete file with a partial one.
    """
    stream = None
    with ExitStack() as stack:
        for batch in batches:
            is_marker, start = batch["name"].is_valid(), 0
            markers = zip(
                np.flatnonzero(is_marker), batch.filter(is_marker).to_pylist()
            )
            for index, marker in [*markers, (len(batch), None)]:
                if index > start:
                    stream.write(_get_lines_buffer(batch["line"][start:index]))
                    row_count += index - start
                start = index + 1
                if marker and stream is None:
                    stream, row_count = (
                        stack.enter_context(folder.create(marker["name"])),
                        0,
                    )
                    stream.write(marker["line"])
                elif marker:
                    for lines in (
                        _read_presorted_lines(marker["presorted"])
                        if marker["presorted"]
                        else ()
                    ):
                        stream.write(_get_lines_buffer(lines))
                        row_count += len(lines)
                    stack.close()
                    stream = None
                    yield {"name": marker["name"], "row_count": row_count}
        if stream is not None:
            raise PublishError("the lines of an output broke off")


def _partition_by_output(
    outputs: DataFrame, body: DataFrame | None, key: str, cost_in_rows: int
) -> DataFrame:
    """Colocate each output (`name`, `header`, `presorted`) with its lines in one partition."""
    rows = outputs.selectExpr(
        *dict.fromkeys([key, "name", "presorted"]),
        "NULL AS position",
        "stack(2, 0, header, 2, '') AS (section, line)",
    )
    if body is not None:
        lines = body.selectExpr(key, "position", "1 AS section", "line")
        rows = rows.unionByName(lines, allowMissingColumns=True)
    num_partitions = max(
        get_io_task_count(outputs.sparkSession), cost_in_rows // ROWS_PER_TASK + 1
    )
    # Partition by the struct that `join_groups` uses as its join key, to avoid a second shuffle.
    return rows.repartition(num_partitions, struct(key))


def _write_files(rows: DataFrame, key: str, location: str) -> DataFrame:
    """Write output files from `rows`, which must already be partitioned by `key`."""
    folder = resolve_folder(rows.sparkSession, location)
    receipt_schema = to_arrow_schema(StructType.fromDDL(_RECEIPT_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist(
            list(_write_framed_files(folder, batches)), receipt_schema
        )

    return materialize(
        rows.sortWithinPartitions(key, "section", "position")
        .selectExpr("name", "presorted", _LINE_BYTES)
        .mapInArrow(write_partition, _RECEIPT_SCHEMA)
    )


def _presort(body: DataFrame, num_partitions: int) -> Column:
    """Write each output as sorted part files; return a column mapping `name` to their directory."""
    spark = body.sparkSession
    output_id = sha2("name", 256)
    location = create_scratch_folder(spark, "sorted-lines")
    (
        body.select(output_id.alias("output"), "position", F.expr(_LINE_BYTES))
        .repartitionByRange(num_partitions, "output", "position")
        .sortWithinPartitions("output", "position")
        .write.mode("append")
        .partitionBy("output")
        .parquet(location)
    )
    return concat(lit(f"{resolve_folder(spark, location).uri}/output="), output_id)


def _drop_oversized_groups(
    lines: DataFrame, exempt_keys: DataFrame, key: str
) -> DataFrame:
    """Drop groups with more than `ROWS_PER_TASK` lines, unless their key is in `exempt_keys`."""
    oversized_keys = (
        lines.groupBy(key).count().where(col("count") > ROWS_PER_TASK).select(key)
    )
    keys_to_drop = materialize(
        join_groups(oversized_keys, exempt_keys, [key], "left_anti")
    )
    return (
        lines
        if keys_to_drop.isEmpty()
        else join_groups(lines, keys_to_drop, [key], "left_anti")
    )


def write_outputs(
    outputs: DataFrame, lines: DataFrame, key: str, location: str
) -> DataFrame:
    """Write one file per row of `outputs`, overwriting any existing file with the same name.

    `outputs` has `key`, `name`, `header` and the expected `row_count`. `lines` has `key`, `line`
    and the sort column `position`; lines with no matching output are skipped. Returns one receipt
    row per file, with its `name` and the `row_count` written.
    """
    is_large = col("row_count") > ROWS_PER_TASK
    size_exprs = (
        col("row_count") + _FILE_CREATION_COST_ROWS,
        when(is_large, col("row_count")),
    )
    totals = (zeroifnull(F.sum(expr)) for expr in size_exprs)
    output_count, cost_in_rows, large_row_count = outputs.agg(
        count("*"), *totals
    ).first()

    presorted = lit(None).cast("string")
    if large_row_count:
        large_outputs = materialize(outputs.where(is_large).select(key, "name"))
        parts_dir = _presort(
            join_groups(lines, large_outputs, [key]),
            large_row_count // ROWS_PER_TASK + 1,
        )
        presorted = when(is_large, parts_dir)
    outputs = outputs.withColumn("presorted", presorted)

    small_output_keys = outputs.where(~is_large).select(key)
    if output_count <= _FEW_OUTPUTS:
        rows = _partition_by_output(
            outputs, join_groups(lines, small_output_keys, [key]), key, cost_in_rows
        )
    else:
        # Joining first would shuffle every line twice, so filter after repartitioning instead.
        # The task count scales with `cost_in_rows`, so each task looks up a few thousand keys.
        partitioned = _partition_by_output(
            outputs,
            _drop_oversized_groups(lines, small_output_keys, key),
            key,
            cost_in_rows,
        )
        key_lookup = small_output_keys.withColumn("is_wanted", lit(True)).hint(
            "shuffle_hash"
        )
        rows = join_groups(partitioned, key_lookup, [key], "left").where(
            "section <> 1 OR is_wanted"
        )
    return _write_files(rows, key, location)


def write_csv_outputs(
    outputs: DataFrame,
    rows: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str],
    location: str,
) -> DataFrame:
    """Write CSV files with a shared schema via `write_outputs`, escaping spreadsheet formulas."""
    lines = escape_formulas(rows, columns).select(
        key, col(order).alias("position"), to_csv_record(*columns).alias("line")
    )
    return write_outputs(
        outputs.withColumn("header", lit(",".join(columns))), lines, key, location
    )


def write_json_documents(
    df: DataFrame, name: Column, columns: Sequence[str], location: str
) -> DataFrame:
    """Write `columns` as one JSON file per row of a materialized table and return the receipts."""
    document = to_json(
        struct(*columns), {"pretty": "true", "ignoreNullFields": "false"}
    )
    outputs = df.select(name, document, lit(None).cast("string"))
    cost_in_rows = df.count() * _FILE_CREATION_COST_ROWS
    rows = _partition_by_output(
        outputs.toDF("name", "header", "presorted"), None, "name", cost_in_rows
    )
    return _write_files(rows, "name", location).withColumn(
        "row_count", lit(1).cast("long")
    )


def _list_outputs(spark: SparkSession, folder: Folder, suffix: str) -> DataFrame:
    return list_files(spark, folder).where(col("file_path").endswith(suffix))


def _parse_csv_file(
    folder: Folder, file: dict, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    block_size = min(file["size_bytes"] + 1, _BLOCK_BYTES)
    read_options = csv.ReadOptions(
        column_names=schema.names, skip_rows=1, block_size=block_size, use_threads=False
    )
    parse_options = csv.ParseOptions(newlines_in_values=True)
    convert_options = csv.ConvertOptions(
        column_types=schema, null_values=[""], strings_can_be_null=True
    )
    with folder.open(file["file_path"]) as stream:
        yield from csv.open_csv(stream, read_options, parse_options, convert_options)


def read_csv_outputs(
    spark: SparkSession, location: str, suffix: str, schema: str
) -> DataFrame:
    """Read every CSV output in `location` whose name ends in `suffix`.

    Executors list and parse the files. Spark's built-in reader would hold all paths on the driver.
    """
    folder = resolve_folder(spark, location)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            yield from _parse_csv_file(folder, file, arrow_schema)

    files = _list_outputs(spark, folder, suffix).where("size_bytes > 0")
    return files.repartition(get_io_task_count(spark), "file_path").mapInArrow(
        read_partition, schema
    )


def read_json_documents(
    spark: SparkSession, location: str, suffix: str, schema: str
) -> DataFrame:
    """Read one row per JSON file in `location` whose name ends in `suffix`."""
    folder = resolve_folder(spark, location)

    def read_file(file: dict) -> dict:
        return {"json": folder.map(file["file_path"]).to_pybytes()}

    files = map_files(
        _list_outputs(spark, folder, suffix), ["file_path"], read_file, "json string"
    )
    return files.select(from_json("json", schema).alias("document")).select(
        "document.*"
    )


def copy_files(files: DataFrame, location: str) -> DataFrame:
    """Copy files to `location`, overwriting existing ones, and report each failure.

    `files` has `source_folder` (a `Folder.uri`), `name` and `target_name`. Returns `files` with an
    `error` column, which is null where the copy succeeded.
    """
    target = resolve_folder(files.sparkSession, location)
    source_folders: dict[str, Folder] = {}

    def copy_file(file: dict) -> dict:
        source = source_folders.setdefault(
            file["source_folder"], Folder(file["source_folder"])
        )
        try:
            source.copy(file["name"], target, file["target_name"])
        except (OSError, ValueError) as error:
            return {"error": f"{type(error).__name__}: {error}"}
        return {}

    return materialize(map_files(files, ["target_name"], copy_file, "error string"))
