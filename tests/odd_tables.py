"""Small tables crowded with edge values, ties and repeats. All content is made up for the tests."""

import hashlib
import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests import rows

# This wall-clock time does not exist in the time zone of the test session.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -21.0,
    -0.0,
    0.0,
    1.99,
    2.0,
    10.0,
    20.0,
    50.0,
    2e9,
]
_NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "NaN",
    "12d",
    "1,5",
    "0x1F",
    "+4",
    ".5",
    "6.",
    "1e1",
    "1e999",
    "-0",
    "-3",
    "\xa07\t",
    "18",
    "18.5",
    "120",
    "121",
    "2.03",
    "\u0663",
    "4\n",
]
_TIMESTAMP_STRINGS = [
    None,
    "",
    "N/A",
    "2025-02-30",
    "2025-3-1",
    "03/01/2025",
    "1677-12-31",
    "2262-01-01",
    "2025-03-01 24:00:00",
    "2025-03-01 10:00",
    " 2025-03-02\u3000",
    "2025-03-02T00:00:00",
]
_TEXT_VALUES = [
    None,
    "",
    "\u2003",
    "NA",
    " NA",
    "None",
    "=1+1",
    " @home",
    "-",
    'say "hi", twice',
    "a\\",
    "two\r\nlines\nmore",
    "#1",
    "Zo\xeb \U0001f600",
    "north",
    "'quoted",
    "long " * 900,
]


def _format_trip_filename(period: str) -> str:
    return f"yellow_tripdata_{period}.parquet"


def _sample_edge_values(random: Random, rate: float, **choices: list) -> dict:
    return {
        name: random.choice(it)
        for name, it in choices.items()
        if random.random() < rate
    }


def _assign_sparse_ids(random: Random, changes: list[dict], column: str) -> list[dict]:
    """Rising ids that lie far apart and start below zero."""
    ids = sorted(random.sample(range(-(10**5), 10**6), len(changes)))
    return [change | {column: number} for change, number in zip(changes, ids)]


def _generate_trip(random: Random, source_file: str, with_errors: bool) -> dict:
    pickup = DST_GAP_TIMESTAMP + timedelta(
        days=random.choice([0, 0, 1, 28, 29, -400]), hours=random.choice([0, 15])
    )
    length = timedelta(seconds=random.choice([-60, 0, 0.5, 600, 600, 600, 900, 900]))
    usable = [it for it in _AMOUNTS if it is not None and not math.isnan(it)]
    trip = {
        "source_file": source_file,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + length,
        "fare_amount": random.choice([21.0, 21.0, 22.5, -21.0]),
    }
    trip |= _sample_edge_values(
        random,
        0.06,
        vendorid=[None, 2],
        passenger_count=[None, -1, 9, 10],
        ratecodeid=[None, 99],
        store_and_fwd_flag=[None, "", " y\xa0", "yes"],
        payment_type=[0, 7],
        pulocationid=[1, 265],
        trip_distance=[it for it in usable if it >= 0],
        fare_amount=usable,
        total_amount=usable,
        tip_amount=_AMOUNTS,
        airport_fee=_AMOUNTS,
    )
    return trip | _sample_edge_values(
        random,
        0.05 * with_errors,
        tpep_pickup_datetime=[None],
        tpep_dropoff_datetime=[None],
        trip_distance=_AMOUNTS,
        pulocationid=[None, 0, 266],
        dolocationid=[None, -1, 999],
        payment_type=[None],
        fare_amount=_AMOUNTS,
        total_amount=_AMOUNTS,
    )


def generate_trips(random: Random, has_errors: dict[str, bool]) -> pa.Table:
    changes = [
        _generate_trip(random, *random.choice(list(has_errors.items())))
        for _ in range(600)
    ]
    return rows.table(rows.TRIP_SPEC, _assign_sparse_ids(random, changes, "trip_id"))


def generate_string_trips(random: Random) -> pa.Table:
    shape = {
        name: (pa.string(), str(value)) for name, (_, value) in rows.TRIP_SPEC.items()
    }
    texts = {
        name: _TIMESTAMP_STRINGS if "datetime" in name else _NUMERIC_STRINGS
        for name in list(shape)[2:]
    }
    changes = [
        _sample_edge_values(random, 0.3, **texts)
        | {"source_file": _format_trip_filename("2024-11")}
        for _ in range(150)
    ]
    return rows.table(shape | {"trip_id": rows.TRIP_SPEC["trip_id"]}, changes)


def trip_files() -> pa.Table:
    sound = {
        name: "timestamp_ntz" if "datetime" in name else "double"
        for name in rows.TRIP_SPEC
    }
    without = {
        name: kind
        for name, kind in sound.items()
        if name not in ("airport_fee", "ratecodeid")
    }
    footers = {
        _format_trip_filename("2024-10"): None,
        _format_trip_filename("2024-11"): [(name, "string") for name in sound],
        _format_trip_filename("2025-01"): [
            (name.replace("pu", "PU").replace("fare", "x"), it)
            for name, it in sound.items()
        ],
        _format_trip_filename("2025-02"): [("payment_type", None), *sound.items()],
        _format_trip_filename("2025-03"): [
            ("fare_amount", "decimal(9,2)"),
            *without.items(),
            ("fare_amount", "string"),
        ],
        _format_trip_filename("2025-08"): list(sound.items()),
        _format_trip_filename("2025-13"): list(sound.items()),
    }
    entry = pa.struct([("column_name", pa.string()), ("column_type", pa.string())])
    return pa.table(
        {
            "source_file": list(footers),
            "modified_at": pa.array(
                [DST_GAP_TIMESTAMP] * len(footers), rows.TIMESTAMP_TYPE
            ),
            "footer": pa.array(list(footers.values()), pa.list_(entry)),
        }
    )


def audit_rules() -> pa.Table:
    shape = {
        "rule_id": (pa.int64(), 0),
        "column_name": (pa.string(), "tip_amount"),
        "min_value": (pa.float64(), None),
        "max_value": (pa.float64(), None),
        "allowed_values": (pa.list_(pa.float64()), None),
        "severity": (pa.string(), "warning"),
    }
    return rows.table(
        shape,
        [
            {},
            {"min_value": 0.0, "max_value": 10.0, "allowed_values": [4.0, 4.0, None]},
            {"min_value": math.nan, "max_value": math.nan},
            {"min_value": -math.inf, "max_value": math.inf},
            {"allowed_values": []},
            {"allowed_values": [None]},
            {"allowed_values": [float(number) for number in range(20)]},
            {"column_name": "trip_id", "min_value": 0.0, "severity": "error"},
            {"column_name": "TIP_AMOUNT", "min_value": 0.0},
            {"column_name": "store_and_fwd_flag", "min_value": 0.0},
            {"column_name": "it's `unknown`"},
        ],
    )


def generate_admissions(random: Random) -> pa.Table:
    names = [
        "a.csv",
        "a.CSV",
        "in/a.csv",
        "_b.csv",
        ".c",
        "",
        "d e:%41*.v2.csv",
        "\xe9" * 90 + ".csv",
    ]
    failures = {
        1: {
            "admission_date": "2025-03-01 23:00:00",
            "discharge_date": "2025-03-02 01:00:00",
        },
        2: {"discharge_date": "2026-03-02"},
        3: {
            "admission_date": "2025-03-01 08:00:00",
            "discharge_date": "2025-03-04 09:00:00",
        },
        4: {"discharge_date": "2026-03-01", "cost_eur": "1e18"},
    }
    changes = []
    for delivery_id in range(-2, 30):
        records = []
        for _ in range(random.choice([1, 5, 40])):
            admitted = DST_GAP_TIMESTAMP.date() + timedelta(
                days=random.choice([0, 0, 1, 3, 33, 34])
            )
            records.append(
                {
                    "patient_id": f"P000{random.randrange(10)}",
                    "name": random.choice(["zo\xeb ", "ZO\xcb "])
                    + str(random.randrange(400)),
                    "admission_date": str(admitted),
                    "discharge_date": str(
                        admitted + timedelta(days=random.choice([0, 1, 3]))
                    ),
                }
                | _sample_edge_values(
                    random,
                    0.05,
                    patient_id=[
                        "p0001",
                        "P001",
                        "P\u0661\u0662\u0663\u0664",
                        " P0001\n",
                        None,
                    ],
                    name=_TEXT_VALUES,
                    age=_NUMERIC_STRINGS,
                    gender=[" male", "Female", "m", "x", "\xe9", "+f", None],
                    admission_date=_TIMESTAMP_STRINGS,
                    discharge_date=_TIMESTAMP_STRINGS,
                    diagnosis=_TEXT_VALUES,
                    ward=_TEXT_VALUES,
                    doctor_id=["DR1", "dr001", "DR002", None],
                    cost_eur=_NUMERIC_STRINGS,
                    insurance=_TEXT_VALUES,
                    readmission=[" TRUE", "true", "yes", "1", None],
                )
            )
        records += [{}, failures.get(delivery_id, {})]
        delivery = {
            "delivery_id": delivery_id,
            "site_id": random.randrange(3),
            "source_file": random.choice(names),
            "received_at": DST_GAP_TIMESTAMP
            + timedelta(hours=random.choice([0, 0, 0.25, 21.5, 200])),
        }
        nothing_valid = {"age": "old"} if delivery_id == 0 else {}
        changes += [record | delivery | nothing_valid for record in records]
    return rows.table(
        rows.ADMISSION_RECORD_SPEC, _assign_sparse_ids(random, changes, "record_id")
    )


def landing_files(random: Random) -> pa.Table:
    sound = rows.build_csv_bytes({})
    names = [
        "a.csv",
        "a.CSV",
        "b.csv",
        "c.csv",
        "d.csv",
        "_e.csv",
        ".csv",
        "f.",
        "in/g.csv",
        "h",
    ]
    changes = [
        {
            "file_path": name,
            "modified_at": DST_GAP_TIMESTAMP
            - timedelta(seconds=random.choice([0, 14.999999, 15, 3600])),
            "file_bytes": random.choice([sound, sound, sound + b"\n", b""]),
        }
        for name in names
    ]
    return rows.table(rows.LANDING_FILE_SPEC, changes)


def file_events(random: Random) -> pa.Table:
    changes, seen_at = [], DST_GAP_TIMESTAMP
    for number in range(400):
        gaps = [0, 1, 2, 2, 5, 10, 10, 15, 30 if number < 280 else 200_000]
        seen_at += timedelta(seconds=random.choice(gaps))
        fresh = [
            None,
            seen_at,
            seen_at - timedelta(seconds=10),
            seen_at + timedelta(hours=2),
        ]
        changes.append(
            {"seen_at": seen_at}
            | _sample_edge_values(
                random,
                0.08,
                event_type=["created", "moved", "closed", "Moved"],
                is_directory=[True],
                src_path=["a.csv", "a.CSV", ".csv", "in/a.csv", "a.tmp"],
                modified_at=fresh,
                size_bytes=[None],
                sha256=[None, "bb"],
            )
            | _sample_edge_values(
                random, 0.7, dest_path=["march.csv", "archive/march.csv"]
            )
        )
    random.shuffle(changes)
    changes = _assign_sparse_ids(random, changes, "event_id")
    return rows.table(rows.FILE_EVENT_SPEC, changes + random.sample(changes, 40))


def run_states(random: Random, files: pa.Table) -> pa.Table:
    corrupt = [
        None,
        "",
        "{}",
        "[]",
        '"picked"',
        '{"status": "Picked"}',
        '{"status": ["picked"]}',
        '{"status": "picked"} {}',
        '{"status": "picked"}, {}',
        "{'status': 'picked'}",
        '[{"status": "picked"}]',
        rows.state_json("succeeded", path="a.csv")[:-1],
    ]
    changes = []
    for _ in range(150):
        file = random.choice(files.to_pylist())
        micros = (file["modified_at"] - datetime(1970, 1, 1)) // timedelta(
            microseconds=1
        )
        snapshot = random.choice(
            [
                {"path": "march.csv", "sha256": "aa"},
                {
                    "path": file["file_path"],
                    "size_bytes": len(file["file_bytes"]),
                    "modified_at_ns": micros * 1000 + 999,
                    "sha256": hashlib.sha256(file["file_bytes"]).hexdigest(),
                },
            ]
        ) | _sample_edge_values(
            random,
            0.3,
            path=[7, None],
            size_bytes=["7", 7.5],
            modified_at_ns=[True, 1],
            sha256=[{}, "bb"],
        )
        document = {
            "status": random.choice(["picked", "succeeded"]),
            "source_snapshot": random.choice([snapshot] * 9 + ["lost"]),
            "archived_source_file": random.choice(["archive/a.csv", 3]),
        }
        changes.append(
            {
                "run_id": random.randrange(60),
                "saved_at": DST_GAP_TIMESTAMP
                + timedelta(minutes=random.choice([0, 0, 30, 30.01, 100, 130])),
                "state_json": (
                    random.choice(corrupt)
                    if random.random() < 0.25
                    else json.dumps(document)
                ),
            }
        )
    changes = _assign_sparse_ids(random, changes, "state_id")
    return rows.table(rows.RUN_STATE_SPEC, changes + random.sample(changes, 20))


def generate_staging_tables(random: Random) -> tuple[pa.Table, pa.Table]:
    stay = rows.STAGED_STAY_SPEC
    run = rows.STAGED_RUN_SPEC
    runs, stays = [], [{"run_id": 999}]
    for run_id in range(1, 120):
        size = random.choice([0, 1, 2, 4])
        claims = [None, (9, None, 0), (9, size + 1, 0)]
        runs.append(
            {"metrics": (9, size + 1, 1)}
            | _sample_edge_values(
                random, 0.08, metrics=claims, column_names=[[], [None]]
            )
        )
        stays += [
            {"run_id": run_id, "patient_id": f"P000{number}"}
            | _sample_edge_values(random, 0.3, name=_TEXT_VALUES)
            | _sample_edge_values(
                random,
                0.04,
                patient_id=[None, "P0000"],
                admission_date=_TIMESTAMP_STRINGS,
                cost_eur=_AMOUNTS,
                length_of_stay_days=[None, -1, 0, 366],
                age_group=[None, "Adult"],
                cost_per_day=[*_AMOUNTS, 300.01, 300.02],
                readmission=[None, "true", "True"],
            )
            for number in range(size)
        ]
    return rows.table(run, runs), rows.table(stay, stays)


def write_input_tables(folder: Path, seed: int) -> None:
    """Write every table that the jobs read, with its rows in random order."""
    random = Random(seed)
    originals = {
        _format_trip_filename(f"2025-{month:02d}"): month in (2, 5)
        for month in (1, 2, 3, 4, 5, 7, 13)
    }
    originals |= {"": True, "in/x y=z_2025.csv": True, "long" * 80: True}
    reissues = {
        _format_trip_filename(f"2025-{month:02d}"): month == 4
        for month in (3, 4, 5, 6, 13)
    }
    files = landing_files(random)
    tables = {
        "trips": generate_trips(random, originals),
        "trips_reissued": generate_trips(random, reissues),
        "trips_text": generate_string_trips(random),
        "trip_files": trip_files(),
        "audit_rules": audit_rules(),
        "admissions": generate_admissions(random),
        "landing_files": files,
        "file_events": file_events(random),
        "run_states": run_states(random, files),
        **dict(zip(("staged_runs", "staged_stays"), generate_staging_tables(random))),
    }
    for name, table in tables.items():
        shuffled = table.take(random.sample(range(len(table)), len(table)))
        # Statistics leave NaN out, which misleads readers that prune by them.
        pq.write_table(shuffled, folder / f"{name}.parquet", write_statistics=False)
