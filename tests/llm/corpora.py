"""Small test corpora with synthetic words and languages."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "ka ri to mu sa ne ko ta mi ra".split(),
    "bb": "sch ung ver ein öl keit tz ge ber ch".split(),
    "cc": "да ни ко ст ве ра мо ли чи жу".split(),
}

# Inputs every operator must handle: null, empty, whitespace, no letters, non-BMP and combining characters.
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "\n\n", "7", "x", "\U0001f600 é  İ \x00   z"]


def words(seed: int, count: int, language: str = "aa") -> list[str]:
    rng, syllables = Random(seed), SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def generate_prose(seed: int, count: int, language: str = "aa") -> str:
    return " ".join(words(seed, count, language)).capitalize() + "."


def make_documents(
    spark: SparkSession, texts: Iterable, ids: list | None = None, **extra_columns
) -> DataFrame:
    """Create a documents DataFrame with optional extra string columns. `ids` defaults to 0, 1, ..."""
    texts = list(texts)
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        **{
            name: pa.array(values, pa.string())
            for name, values in {"text": texts, **extra_columns}.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def add_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal or output names, and one that needs quoting."""
    return docs.withColumns({name: lit("mine") for name in (*names, "a.`b` c")})


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect the rows sorted by `doc_id`, nulls last."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def assert_passed_through(rows: list[dict], *names: str) -> None:
    assert {row[name] for row in rows for name in (*names, "a.`b` c")} == {"mine"}
