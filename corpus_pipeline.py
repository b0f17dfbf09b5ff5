"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and consumes
the full output of the previous stage. All stages but the last preserve their input columns,
regardless of name. Texts are never truncated, rows with a null `doc_id` get no special handling,
duplicate rows are kept until near-duplicate removal, and every stage accepts an empty DataFrame.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct

from feedwarden.llm.decontamination import find_contamination
from feedwarden.llm.frames import load_or_compute
from feedwarden.llm.language_id import (
    has_letter,
    identify_languages,
    train_language_identifier,
)
from feedwarden.llm.line_templates import drop_template_lines
from feedwarden.llm.near_duplicates import drop_near_duplicates
from feedwarden.llm.packing import pack_documents
from feedwarden.llm.tokenizing import END_ID, default_tokenizer_path
from feedwarden.operators.columns import evaluate_once, quoted
from feedwarden.scratch import create_scratch_folder, transient_scratch
from feedwarden.session import build_session
from feedwarden.sources.tables import load_table

MIN_LANGUAGE_SCORE = 0.5


def _filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Apply `operator` and filter on `condition`, protecting input columns from name collisions."""
    passthrough_cols = [name for name in docs.columns if name != "text"]
    wrapped_df = docs.select(
        "doc_id", "text", struct(*map(quoted, passthrough_cols)).alias("others")
    )
    filtered_df = (
        evaluate_once(operator(wrapped_df)).where(condition).select("text", "others.*")
    )
    return filtered_df.select(*map(quoted, docs.columns))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages found in the `lang` column.

    Texts that are null or contain no letters are dropped. A document's own `lang` label may be null
    or wrong. If no document is labelled, no model can be trained and any text with a letter is kept.
    """
    identifier = train_language_identifier(docs)
    if not identifier.languages:
        return docs.where(has_letter())
    is_confident = col("score") >= MIN_LANGUAGE_SCORE
    return _filter_by_operator(
        docs, lambda df: identify_languages(df, identifier), is_confident
    )


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that match recurring templates, and drop documents left blank as a result.

    The original of a heavily duplicated text keeps its lines. `n_chars` is recomputed from the
    cleaned text. Null and empty texts pass through unchanged.
    """
    has_content = (size("dropped_lines") == 0) | col("text").rlike(r"\S")
    cleaned_df = _filter_by_operator(
        docs, partial(drop_template_lines, keep_originals=True), has_content
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest `doc_id` per group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the `benchmark` table.

    Null and empty texts have no overlap and are kept.
    """
    benchmark_df = load_table(spark, sf_dir, "benchmark")
    return _filter_by_operator(
        docs, lambda df: find_contamination(df, benchmark_df), ~col("contaminated")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of the packed sequences with their token ids; see `pack_documents`."""
    segments_df = pack_documents(docs, default_tokenizer_path(), END_ID)
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_recurring_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run_stages(spark: SparkSession, sf_dir: str, location: str) -> dict[str, DataFrame]:
    """Checkpoint each stage's output to `{location}/{name}` and return the outputs by stage name.

    Rerunning with the same `location` resumes after the last completed stage, so different input
    needs a different `location`. A stage's intermediate tables are deleted as soon as it
    completes.
    """
    docs = load_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        with transient_scratch(spark):
            docs = load_or_compute(
                spark, f"{location}/{name}", partial(stage, spark, docs, sf_dir)
            )
        results[name] = docs
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table, checkpointing between stages."""
    *_, segments_df = run_stages(
        spark, sf_dir, create_scratch_folder(spark, "corpus")
    ).values()
    return segments_df


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="for each stage's result"
    )
    args = parser.parse_args(argv)
    results = run_stages(build_session("feedwarden corpus"), args.input, args.output)
    for name, result_df in results.items():
        print(f"{name}: {result_df.count()}")


if __name__ == "__main__":
    main()
