"""Remove boilerplate lines whose template recurs across documents.

Lines are parsed like log messages, with the fixed-depth tree of He et al., "Drain" (2017): the
first level branches on the word count and the next ones on the leading words, and words containing
a digit are treated as variables up front. Within a leaf, Drain compares each line with the
templates of earlier lines. This implementation uses frequency voting instead, so no leaf has to fit
in a single task and line order does not matter: a line's constants are the words that most lines
in the leaf have at the same position, and the rest are variable fields. Lines edited at different
positions may get different templates, so lines left without a recurring template are then
compared with the other lines in their leaf.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    every,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    some,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from feedwarden.llm.arrays import (
    combine_hashes,
    mix64,
    offsets,
    segment_ids,
    concat_ranges,
)
from feedwarden.llm.frames import (
    corpus_bytes,
    let,
    materialize_with_cleanup,
    text_or_empty,
    total,
)
from feedwarden.llm.frequencies import KeyBags, FrequentKeys, map_frequent_keys
from feedwarden.llm.parcels import estimate_shard_count
from feedwarden.llm.similar_lines import find_similar_variants
from feedwarden.llm.words import Words, to_utf8_bytes
from feedwarden.operators.groups import join_groups

WILDCARD = "<*>"
# Recurring lines totaling at least this many characters are copied content, not boilerplate.
MIN_ORIGINAL_CHARS = 300
# A header or footer is in the first or last MARGIN_LINES lines in MARGIN_PERCENT of its texts.
MARGIN_LINES, MARGIN_PERCENT = 2, 90
# A single number with an optional sign or unit. Excludes dates, times, addresses and identifiers.
AMOUNT_PATTERN = r"^[^A-Za-z\d]*(\d[\d,]*(\.\d+)?|\d[\d.]*,\d+)([eE][-+]?\d+)?\D*$"


def _hash_word_shapes(
    words: Words, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words at `indices` with each digit run replaced by 0, and flag the amounts."""
    spans = zip(words.starts[indices].tolist(), words.ends[indices].tolist())
    numeric_words = pa.array(
        [words.data[start:end] for start, end in spans], pa.large_binary()
    )
    shapes = pc.replace_substring_regex(numeric_words, r"\d+", "0")
    is_amount = pc.match_substring_regex(shapes, AMOUNT_PATTERN).to_numpy(
        zero_copy_only=False
    )
    return Words(to_utf8_bytes(shapes)).hashes(), is_amount


@dataclass(frozen=True)
class TemplateTree:
    """Configurable parser that extracts line templates.

    Lines with the same template have the same word count, the same `leading_words`, and matching
    words in at least `constant_percent` of positions. A line under both `short_words` words and
    `short_bytes` bytes is short: it gets a template like any other, but may recur by chance.

    In a mostly numeric line, such as a timestamp or log entry, numeric words with the same shape
    are treated as equal. If at least half of its words are amounts, the line is a table row. The
    numbers are then its content and are compared verbatim.
    """

    leading_words: int = 2
    constant_percent: int = 70
    short_words: int = 3
    short_bytes: int = 24

    def fields(self, chunk: pa.RecordBatch) -> KeyBags:
        """Build one bag per line, with a key per word that hashes its leaf, position and value."""
        words = Words(to_utf8_bytes(chunk["text"]))
        data = np.frombuffer(words.data, np.uint8)
        line_starts = np.flatnonzero(data == ord("\n")) + 1
        first_word = np.searchsorted(words.starts, line_starts)
        line_idx = np.flatnonzero(np.diff(first_word))
        word_counts = np.diff(first_word)[line_idx]
        word_idx = concat_ranges(first_word[line_idx], word_counts)
        bag_ids = segment_ids(word_counts)
        bag_starts = offsets(word_counts)[:-1]

        has_digit = np.zeros(len(words.starts), bool)
        digit_positions = np.flatnonzero((data >= ord("0")) & (data <= ord("9")))
        has_digit[np.searchsorted(words.ends, digit_positions, side="right")] = True
        values = words.hashes()[word_idx]
        is_numeric = has_digit[word_idx]
        is_prose = (
            2 * np.add.reduceat(is_numeric, bag_starts, dtype=np.int64) <= word_counts
        )
        values[is_numeric & is_prose[bag_ids]] = 0
        numeric_idx = np.flatnonzero(is_numeric & ~is_prose[bag_ids])
        shapes, is_amount = _hash_word_shapes(words, word_idx[numeric_idx])
        is_table = (
            2 * np.bincount(bag_ids[numeric_idx[is_amount]], minlength=len(word_counts))
            >= word_counts
        )
        values[numeric_idx] = np.where(
            is_table[bag_ids[numeric_idx]], values[numeric_idx], shapes
        )

        leaf = mix64(word_counts)
        for level in range(self.leading_words):
            leaf = combine_hashes(
                leaf, values[bag_starts + np.minimum(level, word_counts - 1)]
            )
        keys = combine_hashes(
            combine_hashes(
                leaf[bag_ids], np.arange(len(word_idx)) - bag_starts[bag_ids]
            ),
            values,
        )

        first_line = np.searchsorted(line_starts, words.text_starts)
        text_idx = np.searchsorted(first_line, line_idx, side="right") - 1
        lines_above = np.arange(len(line_idx)) - np.searchsorted(text_idx, text_idx)
        lines_below = np.bincount(text_idx)[text_idx] - lines_above - 1
        line_bytes = (
            words.ends[first_word[line_idx] + word_counts - 1]
            - words.starts[first_word[line_idx]]
        )
        line_metadata = {
            "leaf": leaf.view(np.int64),
            "words": word_counts,
            "line_no": line_idx - first_line[text_idx],
            "short": (word_counts < self.short_words) & (line_bytes < self.short_bytes),
            "in_margin": np.minimum(lines_above, lines_below) < MARGIN_LINES,
        }
        rows = chunk.drop_columns("text").take(text_idx)
        for name, column in line_metadata.items():
            rows = rows.append_column(name, pa.array(column))
        return KeyBags(rows, bag_ids, keys)

    def templates(self, frequent: FrequentKeys) -> dict:
        """Return the lines with enough frequent fields, each with the hash of its constants.

        `fields` holds the keys of all of a line's frequent fields, and `variant` is their hash.
        """
        required_counts = -(
            -frequent.rows["words"].to_numpy() * self.constant_percent // 100
        )
        field_counts = np.bincount(frequent.bag, minlength=len(frequent.rows))
        has_template = field_counts >= required_counts
        field_mask = has_template[frequent.bag]
        keys = frequent.keys[field_mask][
            np.lexsort((-frequent.frequency[field_mask], frequent.bag[field_mask]))
        ]
        constants = keys[
            concat_ranges(
                offsets(field_counts[has_template])[:-1], required_counts[has_template]
            )
        ]
        hashes = np.add.reduceat(constants, offsets(required_counts[has_template])[:-1])
        lines = frequent.rows.filter(has_template)
        bounds = offsets(field_counts[has_template])
        packed_keys = keys.tobytes()
        return dict(
            zip(lines.column_names, lines.columns),
            template_id=hashes.view(np.int64),
            needed=required_counts[has_template],
            variant=np.add.reduceat(keys, bounds[:-1]).view(np.int64),
            fields=[
                packed_keys[start:stop]
                for start, stop in pairwise((8 * bounds).tolist())
            ],
        )


def _find_recurring_templates(
    lines: DataFrame, min_documents: int, short_line_threshold: float
) -> DataFrame:
    """Find frequent templates. Short ones must reach `short_line_threshold` or be headers/footers."""
    doc_count = col("documents")
    is_header_or_footer = 100 * col("margins") >= MARGIN_PERCENT * doc_count
    is_short_boilerplate = (doc_count >= 2 * min_documents) & (
        is_header_or_footer | (doc_count >= short_line_threshold)
    )
    return (
        lines.groupBy("template_id", "text_key")
        .agg(every("short").alias("short"), some("in_margin").alias("in_margin"))
        .groupBy("template_id")
        .agg(
            count("*").alias("documents"),
            every("short").alias("short"),
            count_if("in_margin").alias("margins"),
        )
        .where(
            when(col("short"), is_short_boilerplate).otherwise(
                doc_count >= min_documents
            )
        )
        .select("template_id")
    )


def _find_recurring_lines(
    texts: DataFrame, tree: TemplateTree, min_documents: int, short_line_share: float
) -> DataFrame:
    """Return the sorted lines to drop for each (`row_key`, `text_key`) that has any."""
    lines = materialize_with_cleanup(
        map_frequent_keys(
            texts,
            tree.fields,
            tree.templates,
            "doc_id long, row_key long, text_key long, line_no int, template_id long, "
            "short boolean, in_margin boolean, leaf long, needed int, variant long, fields binary",
            min_frequency=min_documents,
            shards=estimate_shard_count(corpus_bytes(texts)),
        )
    )
    short_line_threshold = (
        short_line_share * texts.select("text_key").distinct().count()
    )
    recurring_templates = materialize_with_cleanup(
        _find_recurring_templates(lines, min_documents, short_line_threshold)
    )
    similar_variants = materialize_with_cleanup(
        find_similar_variants(
            lines.where(~col("short")), recurring_templates, min_documents
        )
    )
    line_key_cols = ("doc_id", "row_key", "text_key", "line_no")
    template_matches = join_groups(
        lines.select(*line_key_cols, "template_id"),
        recurring_templates,
        ["template_id"],
    )
    variant_matches = join_groups(
        lines.select(*line_key_cols, "variant"), similar_variants, ["variant"]
    )
    matches = template_matches.unionByName(variant_matches.drop("variant"))
    template_stats = matches.groupBy("template_id").agg(
        count_distinct("text_key").alias("documents"),
        F.min("doc_id").alias("first_doc_id"),
    )
    drop_entry = struct("line_no", "template_id", "documents", "first_doc_id")
    drops = sort_array(collect_set(drop_entry))
    dropped_lines = join_groups(matches, template_stats, ["template_id"])
    return materialize_with_cleanup(
        dropped_lines.groupBy("row_key", "text_key").agg(drops.alias("drops"))
    )


def _exempt_original_lines(
    dropped_lines: Column, doc_id: Column, text: Column
) -> Column:
    """Exclude lines first seen in this document from `dropped_lines` if they make up most of it."""

    def is_first_seen_here(entry: Column) -> Column:
        return entry["first_doc_id"].eqNullSafe(doc_id)

    original_chars = total(
        transform(
            F.filter(dropped_lines, is_first_seen_here),
            lambda entry: length(entry["line"]),
        )
    )
    is_original = original_chars >= greatest(length(text) / 2, lit(MIN_ORIGINAL_CHARS))
    return when(
        is_original, F.filter(dropped_lines, lambda entry: ~is_first_seen_here(entry))
    ).otherwise(dropped_lines)


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = 5,
    tree: TemplateTree = TemplateTree(),
    keep_originals: bool = False,
    short_line_share: float = 0.01,
) -> DataFrame:
    """Remove from `text` every line whose template occurs in at least `min_documents` texts.

    Adds `dropped_lines`: each removed `line` with its zero-based `line_no`, and its template's
    `template_id`, number of `documents` and `first_doc_id`. All other lines keep their content and
    order. Identical texts and duplicate rows count once, so a document is not emptied just because
    it has exact copies; all copies lose the same lines. Ties in word frequency are broken by
    hash.

    Short lines such as "Yes." also recur by chance. They need twice `min_documents` texts, and
    must either occur in `short_line_share` of all texts or almost always be a header or footer.

    The lines of a text with many *near* duplicates also recur, which would empty every copy. With
    `keep_originals`, the document with the lowest `doc_id` keeps such lines if they make up at
    least half of its text and total at least `MIN_ORIGINAL_CHARS`.

    Every row is returned, regardless of `doc_id`. Null and empty texts are unchanged, and a text
    that loses every line becomes empty. Texts and lines are never truncated. Empty input produces
    empty output. An existing `dropped_lines` column is replaced.
    """
    docs = docs.drop("dropped_lines")
    join_keys = (
        xxhash64("doc_id", "text").alias("row_key"),
        xxhash64("text").alias("text_key"),
    )
    texts = docs.select(
        *join_keys, col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    drops = _find_recurring_lines(texts, tree, min_documents, short_line_share)
    joined = docs.select(*join_keys, struct("*").alias("doc")).join(
        drops, drops.columns[:2], "left"
    )
    text = col("doc.text").cast("string")

    def get_dropped_lines(lines: Column) -> Column:
        matches = transform(
            "drops", lambda entry: entry.withField("line", lines[entry["line_no"]])
        )
        if keep_originals:
            return let(
                matches,
                lambda entries: _exempt_original_lines(
                    entries, col("doc.doc_id"), text
                ),
            )
        return matches

    def build_cleaned_text(lines: Column) -> Column:
        line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), "dropped_lines.line_no"
        )
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    is_unchanged = col("drops").isNull()
    lines = split(text, "\n")
    dropped_lines = when(is_unchanged, array()).otherwise(let(lines, get_dropped_lines))
    cleaned_text = when(is_unchanged, text).otherwise(let(lines, build_cleaned_text))
    return (
        joined.withColumn("dropped_lines", dropped_lines)
        .withColumn("doc", col("doc").withField("text", cleaned_text))
        .select("doc.*", "dropped_lines")
    )


def describe_templates(cleaned_docs: DataFrame) -> DataFrame:
    """Summarize what `drop_template_lines` removed as `template_id`, `documents` and `template`.

    `template` is a readable string with `<*>` wherever the template's lines differ.
    """
    lines = cleaned_docs.select(inline("dropped_lines")).drop("line_no").distinct()
    words = posexplode(regexp_extract_all("line", lit(r"\S+"), 0)).alias(
        "place", "word"
    )
    field = when(F.min("word") == F.max("word"), F.min("word")).otherwise(WILDCARD)
    ordered_fields = sort_array(collect_list(struct("place", "field")))["field"]
    return (
        lines.select("template_id", "documents", words)
        .groupBy("template_id", "documents", "place")
        .agg(field.alias("field"))
        .groupBy("template_id", "documents")
        .agg(array_join(ordered_fields, " ").alias("template"))
    )
