"""Row builders with valid defaults that tests override. All people, trips and files are synthetic."""

import json
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

TIMESTAMP_TYPE = pa.timestamp("us")

TRIP_SPEC = {
    "trip_id": (pa.int64(), 0),
    "source_file": (pa.string(), "yellow_tripdata_2025-03.parquet"),
    "vendorid": (pa.int32(), 1),
    "tpep_pickup_datetime": (TIMESTAMP_TYPE, datetime(2025, 3, 5, 10, 0)),
    "tpep_dropoff_datetime": (TIMESTAMP_TYPE, datetime(2025, 3, 5, 10, 30)),
    "passenger_count": (pa.int64(), 1),
    "trip_distance": (pa.float64(), 5.0),
    "ratecodeid": (pa.int64(), 1),
    "store_and_fwd_flag": (pa.string(), "N"),
    "pulocationid": (pa.int32(), 7),
    "dolocationid": (pa.int32(), 9),
    "payment_type": (pa.int64(), 1),
    "fare_amount": (pa.float64(), 21.0),
    "extra": (pa.float64(), 0.0),
    "tip_amount": (pa.float64(), 4.0),
    "tolls_amount": (pa.float64(), 0.0),
    "total_amount": (pa.float64(), 25.0),
    "congestion_surcharge": (pa.float64(), 0.0),
    "airport_fee": (pa.float64(), 0.0),
    "cbd_congestion_fee": (pa.float64(), 0.0),
}
ADMISSION_FIELDS = {
    "patient_id": "P0001",
    "name": "Tova Quillfeather",
    "age": "40",
    "gender": "F",
    "admission_date": "2025-03-01",
    "discharge_date": "2025-03-04",
    "diagnosis": "Mirror fever",
    "ward": "North",
    "doctor_id": "DR001",
    "cost_eur": "900",
    "insurance": "Plan A",
    "readmission": "false",
}
ADMISSION_RECORD_SPEC = {
    "record_id": (pa.int64(), 0),
    "delivery_id": (pa.int64(), 1),
    "site_id": (pa.int64(), 1),
    "source_file": (pa.string(), "march.csv"),
    "received_at": (TIMESTAMP_TYPE, datetime(2025, 3, 9, 2, 30)),
    **{name: (pa.string(), value) for name, value in ADMISSION_FIELDS.items()},
}
LANDING_FILE_SPEC = {
    "file_path": (pa.string(), "march.csv"),
    "modified_at": (TIMESTAMP_TYPE, datetime(2025, 3, 9, 2, 30)),
    "file_bytes": (pa.binary(), b""),
}
FILE_EVENT_SPEC = {
    "event_id": (pa.int64(), 0),
    "seen_at": (TIMESTAMP_TYPE, datetime(2025, 3, 9, 2, 30)),
    "event_type": (pa.string(), "modified"),
    "src_path": (pa.string(), "march.csv"),
    "dest_path": (pa.string(), None),
    "is_directory": (pa.bool_(), False),
    "size_bytes": (pa.int64(), 10),
    "modified_at": (TIMESTAMP_TYPE, datetime(2025, 3, 1)),
    "sha256": (pa.string(), "aa"),
}
RUN_STATE_SPEC = {
    "state_id": (pa.int64(), 0),
    "run_id": (pa.int64(), 1),
    "saved_at": (TIMESTAMP_TYPE, datetime(2025, 3, 9, 2, 30)),
    "state_json": (pa.string(), None),
}
STAGED_STAY_SPEC = {
    "staged_id": (pa.int64(), 0),
    "run_id": (pa.int64(), 1),
    **{name: (pa.string(), value) for name, value in ADMISSION_FIELDS.items()},
    "age": (pa.float64(), 40.0),
    "cost_eur": (pa.float64(), 900.0),
    "readmission": (pa.string(), "False"),
    "length_of_stay_days": (pa.int64(), 3),
    "age_group": (pa.string(), "adult"),
    "cost_per_day": (pa.float64(), 300.0),
}
_COUNTER_COLUMNS = ("total_rows", "valid_rows", "duplicates_removed")
STAGED_RUN_SPEC = {
    "run_id": (pa.int64(), 0),
    "source_file": (pa.string(), "march.csv"),
    "column_names": (pa.list_(pa.string()), list(STAGED_STAY_SPEC)[2:]),
    "metrics": (pa.struct((name, pa.int64()) for name in _COUNTER_COLUMNS), None),
}


def table(spec: dict, overrides: list[dict]) -> pa.Table:
    """Build an Arrow table from the defaults in `spec`, with one row per dict in `overrides`.

    If the first column defaults to 0, it is treated as an ID and auto-increments from 1.
    """
    defaults = {name: value for name, (_, value) in spec.items()}
    first_column = next(iter(spec))
    rows = [
        defaults
        | ({first_column: row_id} if defaults[first_column] == 0 else {})
        | override
        for row_id, override in enumerate(overrides, start=1)
    ]
    return pa.Table.from_pylist(
        rows, pa.schema((name, column_spec[0]) for name, column_spec in spec.items())
    )


def arrow_to_df(spark: SparkSession, arrow_table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, mapping naive timestamps to TIMESTAMP_NTZ."""
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def create_df(spark: SparkSession, spec: dict, *overrides: dict) -> DataFrame:
    """Build rows with `table` and return them as a DataFrame."""
    return arrow_to_df(spark, table(spec, list(overrides)))


def build_csv_bytes(
    *overrides: dict, header: str = ",".join(ADMISSION_FIELDS), end: str = "\n"
) -> bytes:
    """Build the contents of an admissions CSV file. Values are written as is, without quoting."""
    records = (
        ",".join((ADMISSION_FIELDS | override).values()) for override in overrides
    )
    return end.join([header, *records, ""]).encode()


def state_json(status: str, **snapshot) -> str:
    """Serialize a run's status and source snapshot as JSON."""
    return json.dumps({"status": status, "source_snapshot": snapshot}, indent=2)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as scalars, or several as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [row[0] for row in rows]
