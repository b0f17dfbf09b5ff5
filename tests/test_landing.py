"""Test parsing and cleaning of landing files, using Python's CSV reader as the reference."""

import json
from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

from feedwarden.definitions import load_sql_definition
from feedwarden.functions.times import utc_now
from feedwarden.plans.landing.cleaning import (
    process_pending_files,
    clean_files,
    clean_landing_folder,
)
from feedwarden.plans.landing.reading import (
    VERDICT_COLUMNS,
    inspect_files,
    list_headers,
    read_files,
)
from feedwarden.plans.runs.ledger import RunLedger
from feedwarden.sources.landing import add_content_metadata
from tests import by_hand
from tests.comparing import assert_rows, run_sql
from tests.rows import (
    ADMISSION_FIELDS,
    LANDING_FILE_SPEC,
    ADMISSION_RECORD_SPEC,
    build_csv_bytes,
    create_df,
    table,
    values,
)

HEADER = ",".join(ADMISSION_FIELDS)

# Synthetic test files, most of them intentionally malformed.
EDGE_CASE_FILES = {
    "crlf.CSV": b"\xef\xbb\xbf\r\n"
    + build_csv_bytes({}, {"name": '"a\r\n\r\nb"'}, end="\r\n\r\n"),
    "_quotes.csv": build_csv_bytes(
        {"name": '5" \\ tall', "ward": '"say ""hi"", twice"', "age": '""'}
    ),
    "short.csv": build_csv_bytes({}) + b'P0002,Short\n \n""',
    "lone cr.csv": build_csv_bytes({}, {"name": '"a\rb" c"d'}, end="\r"),
    "long.csv": build_csv_bytes({"readmission": "false,"}),
    "unclosed.csv": build_csv_bytes({}, {"name": '"never closed'}),
    "unclosed header.csv": b'"a,b\n1,2\n',
    "latin.csv": build_csv_bytes({"name": "Zo\xeb"}).decode().encode("latin-1"),
    "swapped.csv": build_csv_bytes({}, header=HEADER.replace("name,age", " AGE?,Name")),
    "colliding.csv": build_csv_bytes({}, header=HEADER + ",Patient-ID,,?"),
    "semicolons.csv": build_csv_bytes({}).replace(b",", b";"),
    "widest.csv": build_csv_bytes(
        {"readmission": "true,,x"},
        header=HEADER + "".join(f",c{n}" for n in range(188)),
    ),
    "too wide.csv": build_csv_bytes(
        {}, header=HEADER + "".join(f",c{n}" for n in range(189))
    ),
    "header only.csv": build_csv_bytes(),
    "blank.csv": b"\xef\xbb\xbf\n\n",
    "empty.csv": b"",
    "in/folder.csv": build_csv_bytes({}),
    ".csv": build_csv_bytes({}),
}


def generate_fuzzed_csv(rng: Random) -> bytes:
    """Return a valid header followed by random text, delimiters, quotes and line endings."""
    tokens = rng.choices(
        ["a", " ", "\\", ",", ',"', '"', '""', "\n", "\r\n", "\r"], k=25
    )
    return build_csv_bytes() + "".join(tokens).encode()


@pytest.fixture(scope="module")
def delivered(medium_dir) -> list[dict]:
    contents = EDGE_CASE_FILES | {
        f"noise{seed}.csv": generate_fuzzed_csv(Random(seed)) for seed in range(300)
    }
    edge_cases = [
        {"file_path": path, "file_bytes": content} for path, content in contents.items()
    ]
    return pq.read_table(f"{medium_dir}/landing_files.parquet").to_pylist() + edge_cases


@pytest.fixture(scope="module")
def files(spark, delivered, tmp_path_factory):
    path = tmp_path_factory.mktemp("landing") / "files.parquet"
    pq.write_table(table(LANDING_FILE_SPEC, delivered), path)
    return add_content_metadata(spark.read.parquet(str(path)))


def test_file_validation_matches_reference(files, delivered):
    expected = []
    for file in delivered:
        status, header, records = by_hand.read_file(
            file["file_path"], file["file_bytes"]
        )
        result = {"file_path": file["file_path"], "status": status}
        if header is not None:
            result |= {"column_count": len(header), "record_count": len(records)}
        if status == "missing_columns":
            missing = set(ADMISSION_FIELDS) - set(map(by_hand.column_name, header))
            result["missing_names"] = ",".join(sorted(missing))
        expected.append(result)
    assert len({result["status"] for result in expected}) == 8
    assert_rows(inspect_files(files).select("file_path", *VERDICT_COLUMNS), expected)


def test_parsed_headers_match_reference(files, delivered):
    expected = []
    for file in delivered:
        header = by_hand.read_file(file["file_path"], file["file_bytes"])[1] or []
        names = [by_hand.column_name(raw_name) for raw_name in header]
        expected += [
            {"file_path": file["file_path"], "field_no": field_no, "raw_name": raw_name}
            | {"column_name": name, "is_required": name in ADMISSION_FIELDS}
            | {"collides": names.count(name) > 1}
            for field_no, (raw_name, name) in enumerate(zip(header, names), start=1)
        ]
    assert_rows(list_headers(inspect_files(files)), expected)


def test_parsed_records_match_reference(files, delivered):
    records = read_files(inspect_files(files)).records.drop("extra_fields")
    assert_rows(records, by_hand.parse_landing_records(delivered))


def test_cleaned_files_match_clean_records_sql(files, delivered, tmp_path):
    records = by_hand.parse_landing_records(delivered)
    paths = [file["file_path"] for file in delivered]
    admissions = table(
        ADMISSION_RECORD_SPEC,
        [row | {"delivery_id": paths.index(row["file_path"])} for row in records],
    )
    expected = run_sql(
        load_sql_definition("clean_records"), admissions=admissions
    ).to_pylist()
    published_df = clean_files(
        files, f"{tmp_path}/output", f"{tmp_path}/error"
    ).published
    assert_rows(published_df, [records[row["record_id"] - 1] | row for row in expected])

    written = [
        by_hand.read_file(path.name, path.read_bytes())
        for path in tmp_path.glob("output/*.csv")
    ]
    names = [record[1] for _, _, file_records in written for record in file_records]
    assert sorted(names) == sorted(row["name"] for row in expected)


def test_clean_landing_folder_writes_named_output_files(spark, tmp_path):
    input_files = {
        "a b:%.csv": build_csv_bytes(
            {"readmission": 'TRUE,"=1,2",old'},
            {"age": "old", "readmission": "true,x"},
            header=HEADER + ",Clerk Note,Age Group",
        ),
        "a b:%.CSV": build_csv_bytes({}),
        "failed.csv": build_csv_bytes({"age": "old"}),
        "large.csv": build_csv_bytes(*[{}] * 20),
        "empty.csv": b"",
        "notes.txt": b"",
    }
    (tmp_path / "landing").mkdir()
    for name, content in input_files.items():
        (tmp_path / "landing" / name).write_bytes(content)
    folders = (
        str(tmp_path / subdir) for subdir in ("landing", "output", "error", "mirror")
    )
    outcomes = clean_landing_folder(spark, *folders, max_bytes=1000).outcomes

    assert values(outcomes, "file_path", "failure", "output_rows", "invalid_rows") == [
        ("a b:%.CSV", None, 1, 0),
        ("a b:%.csv", None, 1, 1),
        ("empty.csv", "empty", 0, None),
        ("failed.csv", "no_rows", 0, 1),
        ("large.csv", "too_large", 0, None),
    ]
    header, row = (tmp_path / "output/a b:%_clean.csv").read_text().splitlines()
    assert header == HEADER + ",clerk_note,length_of_stay_days,age_group,cost_per_day"
    assert row.endswith(',true,"\'=1,2",3,adult,300.0')
    assert (tmp_path / "error/a b:%_invalid.csv").read_text().endswith(",true,x,age\n")
    assert (
        json.loads((tmp_path / "mirror/a b:%_summary.json").read_text())["total_rows"]
        == 2
    )
    assert len(list(tmp_path.glob("mirror/*"))) == 6
    rejected_df = spark.read.parquet(f"{tmp_path}/error/rejected_files")
    assert values(rejected_df, "status") == ["empty", "too_large"]


def test_process_pending_files_skips_unstable_and_completed_files(spark, tmp_path):
    ledger = RunLedger(spark, f"{tmp_path}/ledger")

    def process_files(**contents: bytes) -> list:
        stable_files = [
            {"file_path": f"{name}.csv", "file_bytes": data}
            for name, data in contents.items()
        ]
        uploading_file = {
            "file_bytes": b"patient",
            "modified_at": utc_now() + timedelta(hours=1),
        }
        files_df = add_content_metadata(
            create_df(spark, LANDING_FILE_SPEC, *stable_files, uploading_file)
        )
        outcomes = process_pending_files(
            files_df, ledger, f"{tmp_path}/output", f"{tmp_path}/error"
        )
        return values(outcomes, "file_path", "verdict", "failure", "output_rows")

    assert process_files(
        a=build_csv_bytes({}), b=build_csv_bytes({}), c=build_csv_bytes()
    ) == [
        ("a.csv", "new", None, 1),
        ("b.csv", "new", None, 1),
        ("c.csv", "new", "no_rows", 0),
    ]
    assert process_files(
        a=build_csv_bytes({}),
        b=build_csv_bytes({}, {"patient_id": "P0002"}),
        c=build_csv_bytes(),
    ) == [
        ("b.csv", "changed", None, 2),
        ("c.csv", "unfinished", "no_rows", 0),
    ]
