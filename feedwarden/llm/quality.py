"""Line-level quality filtering using only built-in functions and no shuffle.

Rules are evaluated per line, failing lines are removed, and a document is rejected if too much of
its text is removed. The approach follows Raffel et al. (2020) and Penedo et al. (2023).
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    exists,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from feedwarden.llm.frames import let, text_or_empty, total, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 5

# Sentence terminators in Latin, Chinese and Japanese, Arabic and Indic scripts.
SENTENCE_END_PATTERN = "[.!?…。！？؟।]"
# Sentence boundaries. Only Chinese and Japanese terminators need no trailing whitespace.
SENTENCE_BREAK_PATTERN = rf"{SENTENCE_END_PATTERN}\s|[。！？]"
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR_PATTERN = r"[|»›•·]|\s[>/]\s"
# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal notices, consent banners and placeholders.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "©",
)
# Boilerplate thresholds: max characters per phrase, or min percent of a line in matching sentences.
CHARS_PER_PHRASE, NOTICE_PERCENT = 200, 33
# A line with more words per sentence terminator than this is treated as a list, not prose.
MAX_SENTENCE_WORDS = 150


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def badly_punctuated(line: Column, words: Column) -> Column:
    """Flag lines with too few sentence terminators, or at least one symbol run per three words."""
    lacks_terminators = words > MAX_SENTENCE_WORDS * _count_matches(
        line, SENTENCE_END_PATTERN
    )
    return lacks_terminators | (
        3 * _count_matches(line, r"[!?#*$%&<>=~^]{2,}") >= words
    )


def navigation(line: Column, words: Column) -> Column:
    """Flag standalone link labels and delimited menus averaging at most three words per entry."""
    is_label = line.rlike(rf"(?iU)^\W*+(?:{'|'.join(NAVIGATION_LABELS)})\W*+$")
    return is_label | let(
        _count_matches(line, MENU_SEPARATOR_PATTERN),
        lambda n: (n > 0) & (words <= 4 * n + 3),
    )


def boilerplate(line: Column, _words: Column) -> Column:
    """Flag boilerplate notices of any length, but not prose with an incidental phrase match."""
    pattern = f"(?i){'|'.join(BOILERPLATE_PHRASES)}"
    length = F.length(line).cast("long")
    matched_sentences = F.filter(
        split(line, SENTENCE_BREAK_PATTERN), lambda sentence: sentence.rlike(pattern)
    )
    matched_chars = total(
        transform(matched_sentences, lambda sentence: F.length(sentence))
    )
    is_dense = CHARS_PER_PHRASE * _count_matches(line, pattern) >= length
    # Most lines contain no phrase, and a substring search rules them out faster than the regex.
    phrases = lit(list(BOILERPLATE_PHRASES))
    has_phrase = let(
        F.lower(line), lambda lower: exists(phrases, lambda x: lower.contains(x))
    )
    return has_phrase & (is_dense | (100 * matched_chars >= NOTICE_PERCENT * length))


# A rule takes a line and its word count, and returns true if the line fails.
LineRule = Callable[[Column, Column], Column]
LINE_RULES: Mapping[str, LineRule] = {
    "boilerplate": boilerplate,
    "navigation": navigation,
    "punctuation": badly_punctuated,
}


def _apply_line_rules(text: Column, rules: Mapping[str, LineRule]) -> Column:
    """Return each `line` with its `line_no`, word count (`words`) and first failed `rule`."""

    def evaluate_line(line: Column, line_no: Column, words: Column) -> Column:
        failed_rule = when(words == 0, lit(None).cast("string"))
        for name, predicate in rules.items():
            failed_rule = failed_rule.when(predicate(line, words), name)
        fields = {"line_no": line_no, "line": line, "words": words, "rule": failed_rule}
        return struct(*(value.alias(name) for name, value in fields.items()))

    return transform(
        split(text, "\n"),
        lambda line, line_no: let(
            _count_matches(line, WORD_PATTERN),
            lambda words: evaluate_line(line, line_no, words),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of `REPEAT_WINDOW_WORDS` words."""
    ngram_count = size(words) - REPEAT_WINDOW_WORDS + 1
    starts = sequence(lit(0), ngram_count - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW_WORDS)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                *(get(sorted_ngrams, index + step)["words"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(
                start - get(duplicate_starts, index - 1), lit(REPEAT_WINDOW_WORDS)
            )

        return total(transform(duplicate_starts, count_new_words))

    # Fast path: in most texts all n-gram hashes are distinct, so sorting the n-grams is skipped.
    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    all_distinct = (ngram_count < 2) | (size(array_distinct(hashes)) == ngram_count)
    exact_count = let(
        let(sort_array(transform(starts, build_ngram_struct)), find_duplicate_starts),
        count_covered_words,
    )
    return when(all_distinct, 0).otherwise(exact_count)


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.3,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Clean each text line by line and flag whether the document passes the quality checks.

    Adds these metrics for the original text: `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier one), `n_repeat_words`, and
    `base_failed` (too few words or too many repeated ones). Cleaning adds `clean_text`,
    `removed_lines` (zero-based `line_no` and `rule`) and `lost_share`, the fraction of characters
    in non-blank lines that were removed. `kept` is true if the base and `lost_share` checks pass.

    Null text is treated as empty: it has no words, a zero `lost_share` and is not kept. Blank
    lines are preserved, text is never truncated, and a document exactly at a threshold is kept.
    Each row is evaluated independently, regardless of `doc_id` or duplicates. Empty input returns
    no rows. Existing columns with the names above are overwritten.
    """
    text = text_or_empty()

    def count_chars(lines: Column) -> Column:
        return total(transform(lines, lambda x: F.length(x["line"])))

    def compute_metrics(words: Column, lines: Column) -> Column:
        non_blank = F.filter(lines, lambda x: x["words"] > 0)
        removed = F.filter(lines, lambda x: x["rule"].isNotNull())
        passed = F.filter(lines, lambda x: x["rule"].isNull())
        lost_share = try_divide(count_chars(removed), count_chars(non_blank))
        duplicate_count = size(non_blank) - size(array_distinct(non_blank["line"]))
        return struct(
            size(words).cast("long").alias("n_words"),
            F.length(array_join(words, "")).cast("long").alias("word_chars"),
            _count_matches(text, SYMBOL_PATTERN).alias("n_symbols"),
            duplicate_count.cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
            array_join(passed["line"], "\n").alias("clean_text"),
            transform(removed, lambda x: x.dropFields("line", "words")).alias(
                "removed_lines"
            ),
            coalesce(lost_share, lit(0.0)).alias("lost_share"),
        )

    def apply_thresholds(doc_metrics: Column) -> Column:
        is_repetitive = (
            100 * doc_metrics["n_repeat_words"]
            > max_repeat_percent * doc_metrics["n_words"]
        )
        base_failed = (doc_metrics["n_words"] < min_words) | is_repetitive
        passes_checks = ~base_failed & (doc_metrics["lost_share"] <= max_lost_share)
        return doc_metrics.withField("base_failed", base_failed).withField(
            "kept", passes_checks
        )

    metrics = let(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: let(
            _apply_line_rules(text, rules), lambda lines: compute_metrics(words, lines)
        ),
    )
    return with_struct_fields(docs, let(metrics, apply_thresholds))
