"""Test edge cases of column expressions against manually computed expected values."""

import math
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from feedwarden.functions import csv, numbers, paths, text, times
from tests.rows import arrow_to_df

CASES = {
    text.strip: {"\t\xa0a b\u3000\n": "a b", " ": "", "\u200ba": "\u200ba", None: None},
    text.upper_code: {"fe male": "FE MALE", "\xe9\xdf": "\xc9SS"},
    text.snake_case: {
        " Cost (EUR) ": "cost_eur",
        "N\xf6tes": "n_tes",
        "\u212a\u0130LO": "ki_lo",
    },
    numbers.parse_number: {"+4": 4, ".5": 0.5, "6.": 6, "-1E1": -10}
    | dict.fromkeys(
        ["", ".", "NaN", "Infinity", "12d", "1,5", "0x1F", "1e999", "1\n", "\u0663"]
    ),
    numbers.nan_to_null: {math.nan: None, math.inf: math.inf, 1.0: 1.0},
    numbers.round_cents: {0.125: 0.12, 0.375: 0.38, 2.03 / 2: 1.01},
    times.parse_time: {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "1678-01-01": datetime(1678, 1, 1),
        "2261-12-31 23:59:59": datetime(2261, 12, 31, 23, 59, 59),
    }
    | dict.fromkeys(
        ["2025-02-29", "2025-1-1", "1677-12-31", "2262-01-01", "2025-01-01 00:00:60"]
    ),
    times.from_epoch_nanos: {
        1741487400_000_001_999: datetime(2025, 3, 9, 2, 30, 0, 1),
        -1: datetime(1969, 12, 31, 23, 59, 59, 999999),
    },
    times.epoch_micros: {datetime(2025, 3, 9, 2, 30, 0, 1): 1741487400_000_001},
    paths.extension: {
        "a.b/c.tar.GZ": ".GZ",
        "a.b/c": "",
        "in/.csv": "",
        "a.": "",
        "..a": ".a",
    },
    paths.stem: {"a.b/c.v2.csv": "c.v2", ".csv": ".csv", "a.": "a."},
    paths.is_top_level_csv: {
        "a.CsV": True,
        ".csv": False,
        "in/a.csv": False,
        "a.csv\n": False,
    },
    csv.escape_formula: {
        "=A1": "'=A1",
        "\xa0+1": "'\xa0+1",
        "a=b": "a=b",
        "a\n-b": "a\n-b",
    },
    csv.split_records: {
        'a\r\n\r\n"b\r\nc",d\n\ne\rf': ["a", '"b\r\nc",d', "e", "f"],
        "\n": [],
    },
    csv.split_fields: {
        'a"b,"c,""d""",,""': ['a"b', 'c,"d"', "", ""],
        "a\\,": ["a\\", ""],
    },
    csv.count_fields: {"a,,": 3, '"a,b"': 1},
    csv.has_unclosed_quote: {'a,"b""': True, 'a,"b"""': False, 'a,b"': False},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_edge_cases(spark, function):
    input_df = arrow_to_df(spark, pa.table({"value": list(CASES[function])}))
    results = input_df.select(function(col("value")).alias("result")).toArrow()
    assert results["result"].to_pylist() == list(CASES[function].values())


def test_field_with_many_escaped_quotes_parses_without_stack_overflow(spark):
    record = concat(lit('"'), repeat(lit('x""'), 1_000_000), lit('",y'))
    fields = csv.split_fields(csv.split_records(record)[0])
    assert [len(field) for field in spark.range(1).select(fields).first()[0]] == [
        2_000_000,
        1,
    ]
