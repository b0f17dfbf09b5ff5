"""Parse delivered files into admission records, mapping columns by each file's header."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    count,
    exists,
    expr,
    get,
    isnull,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from feedwarden.functions import csv
from feedwarden.functions.paths import is_top_level_csv
from feedwarden.functions.text import snake_case
from feedwarden.operators.columns import evaluate_once
from feedwarden.operators.rules import first_matching_name
from feedwarden.plans.admissions.records import DERIVED_COLUMNS, FIELDS
from feedwarden.scratch import materialize
from feedwarden.sinks.reports import append_report
from feedwarden.sources.landing import MAX_FILE_BYTES

MAX_COLUMNS = 200

VERDICT_COLUMNS = ("status", "column_count", "record_count", "missing_names")

_BYTE_ORDER_MARK = r"\A\x{FEFF}"

# Columns computed by the job take precedence over input columns with these names.
_RESERVED_COLUMNS = (*FIELDS, *DERIVED_COLUMNS, "failed_rules")


def _parse_file_bytes(files: DataFrame, max_bytes: int) -> DataFrame:
    """Replace `file_bytes` with `records` and `header`, with any failure reason in `unreadable`."""
    rejection_reason = coalesce(
        when(~is_top_level_csv("file_path"), "ignored"),
        "problem",
        first_matching_name(
            {"empty": "size_bytes = 0", "too_large": col("size_bytes") > max_bytes}
        ),
    )
    text = regexp_replace(
        expr("try_validate_utf8(string(file_bytes))"), _BYTE_ORDER_MARK, ""
    )
    is_malformed = (
        isnull("records")
        | csv.has_unclosed_quote(expr("try_element_at(records, -1)"))
        | exists("records", lambda record: csv.count_fields(record) > size("header"))
    )
    return (
        files.withColumn("unreadable", rejection_reason)
        .withColumn("records", when(isnull("unreadable"), csv.split_records(text)))
        .withColumn("header", coalesce(csv.split_fields(get("records", 0)), array()))
        .withColumn(
            "unreadable", coalesce("unreadable", when(is_malformed, "malformed"))
        )
        .drop("file_bytes")
    )


def inspect_files(
    files: DataFrame, max_bytes: int = MAX_FILE_BYTES, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Validate each file, adding its `status` ('ok' or the first rejection reason) and details."""
    validation_status = first_matching_name(
        {
            "no_rows": "size(records) < 2",
            "duplicate_columns": "size(array_distinct(column_names)) < size(header)",
            "too_many_columns": size("header") > max_columns,
            "missing_columns": "size(missing) > 0",
        },
        default="ok",
    )
    inspected_files = (
        _parse_file_bytes(files, max_bytes)
        .withColumn("column_names", transform("header", snake_case))
        .withColumn("missing", array_except(lit(sorted(FIELDS)), "column_names"))
        .withColumn("status", coalesce("unreadable", validation_status))
        .selectExpr(
            "* EXCEPT (unreadable, missing)",
            "if(unreadable IS NULL, size(header), NULL) AS column_count",
            "if(unreadable IS NULL, greatest(size(records) - 1L, 0), NULL) AS record_count",
            "if(status = 'missing_columns', array_join(missing, ','), NULL) AS missing_names",
        )
    )
    return evaluate_once(inspected_files)


def list_headers(inspected_files: DataFrame) -> DataFrame:
    """Return one row per header field of each readable file, with its normalized column name."""
    column_name_window = Window.partitionBy("file_path", "column_name")
    return (
        inspected_files.where("column_count IS NOT NULL")
        .selectExpr(
            "*", "posexplode(arrays_zip(header, column_names)) AS (position, field)"
        )
        .selectExpr(
            "file_path",
            "position + 1 AS field_no",
            "field.header AS raw_name",
            "field.column_names AS column_name",
            f"column_name IN {FIELDS} AS is_required",
        )
        .withColumn("collides", count("*").over(column_name_window) > 1)
    )


@dataclass(frozen=True)
class ReadResult:
    """The materialized output of `bind_records`.

    A file's extra columns are preserved as CSV text in `extra_header` and `extra_fields`.
    """

    rows: DataFrame

    @property
    def files(self) -> DataFrame:
        """One row per file, with its validation result."""
        return self.rows.where("record_no = 0").select("file.*")

    @property
    def records(self) -> DataFrame:
        """The records from files with status 'ok'."""
        return self.rows.where("record_no > 0").drop("file")

    def report_rejected(self, error_dir: str) -> None:
        """Append the validation results of rejected CSV files to `{error_dir}/rejected_files`."""
        rejected_files = self.files.where("status NOT IN ('ok', 'ignored')")
        report = rejected_files.select(
            "file_path", "size_bytes", "sha256", *VERDICT_COLUMNS
        )
        append_report(report, f"{error_dir}/rejected_files")


def _extras_as_csv(array_column: str) -> Column:
    def format_field(position: Column) -> Column:
        text = coalesce(get(array_column, position), lit(""))
        return concat(lit(","), csv.quote_field(csv.escape_formula(text)))

    return array_join(transform("extra_positions", format_field), "")


def bind_records(inspected_files: DataFrame, key: str = "file_path") -> DataFrame:
    """Map the records of all accepted files to the twelve schema fields, without a shuffle.

    Each record has its file's `key` and a `record_no`. Every file also gets a row 0 with its
    validation result in `file`, so one pass over the bytes yields both the file and record tables.
    """
    metadata_columns = inspected_files.drop("records", "header", "column_names").columns
    position_expr = "int(array_position(column_names, name)) - 1"
    mapped_files = inspected_files.selectExpr(
        "*",
        f"transform(array{FIELDS}, name -> {position_expr}) AS positions",
        f"""if(status = 'ok', transform(array_except(column_names, array{_RESERVED_COLUMNS}),
                                        name -> {position_expr}), NULL) AS extra_positions""",
    ).withColumn("extra_header", _extras_as_csv("column_names"))
    return (
        mapped_files.select(
            key,
            "positions",
            "extra_positions",
            struct(*metadata_columns, "extra_header").alias("file"),
            expr(
                "posexplode(if(status = 'ok', records, array(''))) AS (record_no, record)"
            ),
        )
        .withColumn("fields", csv.split_fields(col("record")))
        .withColumn("extra_fields", _extras_as_csv("fields"))
        .withColumn(
            "known", expr("transform(positions, it -> nullif(get(fields, it), ''))")
        )
        .selectExpr(
            key,
            "if(record_no = 0, file, NULL) AS file",
            "bigint(record_no) AS record_no",
            *(f"known[{index}] AS {field}" for index, field in enumerate(FIELDS)),
            "size(array_remove(fields, '')) - size(array_compact(known)) AS extra_values",
            "extra_fields",
        )
    )


def read_files(inspected_files: DataFrame) -> ReadResult:
    """Materialize the validation results and records of inspected files."""
    return ReadResult(materialize(bind_records(inspected_files)))
