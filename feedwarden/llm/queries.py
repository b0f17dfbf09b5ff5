"""Run each corpus operator on a directory's full `documents`, `benchmark` or `pages` table.

The queries report counts, offsets and digests rather than raw text, token IDs or secrets.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size, sort_array

from feedwarden.llm.decontamination import find_contamination
from feedwarden.llm.frames import materialize_with_cleanup
from feedwarden.llm.language_id import identify_languages, train_language_identifier
from feedwarden.llm.line_templates import drop_template_lines
from feedwarden.llm.near_duplicates import cluster_near_duplicates
from feedwarden.llm.ngram_model import score_documents, train_ngram_model
from feedwarden.llm.packing import pack_documents
from feedwarden.llm.personal_data import RECOGNIZERS, find_personal_data
from feedwarden.llm.quality import assess_quality
from feedwarden.llm.secret_scan import (
    PATTERNS,
    find_secrets,
    generate_training_samples,
    train_randomness_model,
)
from feedwarden.llm.spans import format_spans, filter_by_kind
from feedwarden.llm.tokenizing import END_ID, default_tokenizer_path
from feedwarden.llm.web_archives import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from feedwarden.scratch import create_scratch_folder
from feedwarden.sources.tables import load_table

FOLDS = 5


def _in_fold(fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def _build_span_report(
    scanned_df: DataFrame, spans: Column, kinds: list[str]
) -> DataFrame:
    return scanned_df.select(
        "doc_id",
        *(
            size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(spans, *kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    pieces_df = pack_documents(
        load_table(spark, data_dir, "documents"), default_tokenizer_path(), END_ID
    )
    crc = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def texts_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with recurring template lines removed, plus the dropped line numbers."""
    return drop_template_lines(load_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "text",
        "CAST(size(dropped_lines) AS long) AS n_dropped_lines",
        "array_join(CAST(dropped_lines.line_no AS array<string>), ',') AS dropped_line_nos",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal statistics and `kept` flag."""
    return assess_quality(load_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "CAST(size(removed_lines) AS long) AS n_removed_lines",
        "lost_share",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a network trained with one of five folds held out."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(0)
    predictions_df = identify_languages(
        docs, train_language_identifier(docs.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans; counts and digest cover only known secret formats."""
    docs = load_table(spark, data_dir, "documents")
    scanned_df = find_secrets(
        docs, train_randomness_model(generate_training_samples(docs))
    )
    return _build_span_report(scanned_df, col("secrets"), list(PATTERNS))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using a trigram model trained with one of five folds held out."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(1)
    model = train_ngram_model(
        docs.where(~held_out), create_scratch_folder(spark, "ngrams")
    )
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans; counts and digest cover only the `conclusive` kinds."""
    scanned_df = find_personal_data(load_table(spark, data_dir, "documents"))
    kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.conclusive]
    return _build_span_report(scanned_df, col("personal_data"), kinds)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and the number of matched items."""
    docs, benchmark_df = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive pages, deduplicate payloads into revisit records and read back each page's record."""
    crawl = write_archives(
        load_table(spark, data_dir, "pages"), create_scratch_folder(spark, "crawl")
    )
    deduplicated = deduplicate_archives(crawl, create_scratch_folder(spark, "archives"))
    records_df = resolve_revisits(materialize_with_cleanup(read_archives(deduplicated)))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the cluster representative."""
    clusters_df = cluster_near_duplicates(load_table(spark, data_dir, "documents"))
    return clusters_df.selectExpr("doc_id", "class_id", "doc_id <=> class_id AS kept")
