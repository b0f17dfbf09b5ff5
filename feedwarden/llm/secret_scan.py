"""Detect keys, tokens and passwords using only built-in functions.

Three regexes match known secret formats. Any other long run of key characters is scored by two
first-order Markov models, one for random strings and one for ordinary identifiers, and is
reported if it is much more likely under the first.
"""

import json
import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    from_json,
    greatest,
    length,
    lit,
    overlay,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha1,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from feedwarden.llm.frames import let, text_or_empty, total, with_struct_fields
from feedwarden.llm.spans import find_matches

ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]++)"""
MIN_ASSIGNED_CHARS = 12
PATTERNS = {
    "assign": ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{14,}+",
    "hex": "[0-9a-f]{16,}+",
}
RANDOM_KIND = "random"

# The model alphabet, grouped into classes that provide a backoff for unseen transitions.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
KEY_CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"
_CLASS_WEIGHT = 0.2
_ASCII_SIZE = 128

# Common words in source code identifiers, which a prose corpus may lack.
CODE_WORDS = """
    abstract account action adapter add address application array async attribute auth base
    buffer build button cache callback check child class click client column command component
    config connection content context controller count create current customer data database
    default delete description directory display document element error event exception factory
    field file filter find format function get group handler header helper http image index info
    input instance interface item java json key label layout length library list listener load
    local manager map max message method model module name network node number object option
    output package parameter parse path pointer process project property provider proxy public
    query queue read request resource response result row schema server service session set size
    source src start state status stream string system table task test text thread time type
    update user util valid value version view window worker write
""".split()


def _encode_transitions(value: Column) -> Column:
    """Encode each pair of adjacent characters in an ASCII string as a single integer."""
    return let(
        transform(split(value, ""), lambda character: F.ascii(character)),
        lambda codes: transform(
            F.slice(codes, 2, size(codes)),
            lambda code, index: codes[index] * _ASCII_SIZE + code,
        ),
    )


def _log_probabilities(counts: Counter) -> dict[int, float]:
    """Compute log2 transition probabilities, interpolated with character-class priors."""

    def count_transitions(from_chars: str, to_chars: str) -> int:
        return sum(
            counts[ord(a) * _ASCII_SIZE + ord(b)] for a in from_chars for b in to_chars
        )

    alphabet = "".join(CHARACTER_CLASSES)
    log_probs = {}
    for from_chars in CHARACTER_CLASSES:
        class_total = count_transitions(from_chars, alphabet) + len(alphabet)
        for to_chars in CHARACTER_CLASSES:
            prior = (
                count_transitions(from_chars, to_chars) / len(to_chars) + 1
            ) / class_total
            for a in from_chars:
                char_total = count_transitions(a, alphabet)
                for b in to_chars:
                    pair_prob = (count_transitions(a, b) + prior) / (char_total + 1)
                    interpolated_prob = (
                        1 - _CLASS_WEIGHT
                    ) * pair_prob + _CLASS_WEIGHT * prior
                    log_probs[ord(a) * _ASCII_SIZE + ord(b)] = math.log2(
                        interpolated_prob
                    )
    return log_probs


@dataclass(frozen=True)
class RandomnessModel:
    """Log2-likelihood ratios (random string vs. identifier) for each ASCII character pair."""

    log_ratios: tuple[float, ...]

    def evidence(self, value: Column) -> Column:
        """Return an ASCII string's log-likelihood ratio in bits; positive suggests it is random."""
        # Use one literal that Spark parses at planning time instead of an expression per entry.
        lookup = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return total(
            transform(_encode_transitions(value), lambda pair: lookup[pair]), "double"
        )


def train_randomness_model(samples_df: DataFrame) -> RandomnessModel:
    """Fit both Markov models to `samples_df`, with columns `sample` (string) and `is_random` (bool).

    Only the two transition count tables are collected to the driver. Rows containing nulls and
    non-key characters are ignored. With no samples, the models are identical and detect nothing.
    """
    runs = regexp_extract_all("sample", lit(f"{KEY_CHARACTER_PATTERN}+"), 0)
    pairs_df = (
        samples_df.where(col("is_random").isNotNull())
        .select("is_random", explode(runs).alias("run"))
        .select("is_random", explode(_encode_transitions(col("run"))).alias("pair"))
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, pair, count in (
        pairs_df.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][pair] = count
    random_logp = _log_probabilities(counts[True])
    identifier_logp = _log_probabilities(counts[False])
    ratios = (
        random_logp.get(pair, 0) - identifier_logp.get(pair, 0)
        for pair in range(_ASCII_SIZE**2)
    )
    return RandomnessModel(tuple(round(ratio, 4) for ratio in ratios))


def _ascii_lower(value: Column) -> Column:
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)


def _ascii_upper(value: Column) -> Column:
    return translate(value, string.ascii_lowercase, string.ascii_uppercase)


def generate_training_samples(
    docs: DataFrame, num_docs: int = 500, words_per_doc: int = 40
) -> DataFrame:
    """Generate synthetic training samples for an unlabeled corpus.

    Samples `num_docs` documents by hash and takes `words_per_doc` words from each. These words and
    `CODE_WORDS` are used to build identifiers in common naming styles. Each identifier is paired
    with a random string: a hash digest in a common key encoding.
    """
    words = regexp_extract_all("text", lit("[A-Za-z]{2,24}"), 0)
    # Downsample to about twice the target size to limit the rows that tasks send to the sort.
    is_sampled = pmod("draw", lit(docs.count() + 1)) < 2 * num_docs + 50
    sampled_df = (
        docs.select(
            text_or_empty().alias("text"), xxhash64("doc_id", "text").alias("draw")
        )
        .where(is_sampled)
        .orderBy("draw")
        .limit(num_docs)
        .select("draw", F.slice(words, 1, words_per_doc).alias("words"))
        .select("draw", "words", posexplode("words"))
    )

    def pick_by_hash(options: Column, salt: str) -> Column:
        return options[
            pmod(xxhash64("draw", "pos", lit(salt)), size(options)).cast("int")
        ]

    code_words = split(lit(" ".join(CODE_WORDS)), " ")
    vocabulary = when(col("pos") % 2 == 0, code_words).otherwise(col("words"))
    word_columns = {
        name: _ascii_lower(pick_by_hash(vocabulary, name))
        for name in ("first", "second", "third")
    }
    parts = [col(name) for name in word_columns]
    capitalized = [
        overlay(part, _ascii_upper(substring(part, 1, 1)), 1) for part in parts
    ]
    identifiers = array(
        concat(*parts),
        concat(*capitalized),
        concat(parts[0], *capitalized[1:]),
        _ascii_upper(concat(*parts)),
        _ascii_upper(concat_ws("_", *parts)),
        concat_ws("_", *parts[:2], pmod("draw", lit(3000))),
        *(concat_ws(separator, *parts) for separator in "_-/"),
    )
    digest = sha1(concat_ws(" ", "draw", "pos"))
    encoded = base64(unhex(digest))
    alphanumeric = translate(encoded, "+/=", "")
    keys = array(
        digest,
        _ascii_upper(digest),
        encoded,
        translate(encoded, "+/", "-_"),
        alphanumeric,
        _ascii_upper(alphanumeric),
        _ascii_lower(alphanumeric),
    )
    samples_by_label = create_map(
        lit(False),
        pick_by_hash(identifiers, "style"),
        lit(True),
        pick_by_hash(keys, "style"),
    )
    return sampled_df.withColumns(word_columns).select(
        explode(samples_by_label).alias("is_random", "sample")
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_chars: int = 16,
    min_bits: float = 16.0,
    min_bits_per_char: float = 0.5,
) -> DataFrame:
    """Add `secrets`: spans with `start`, `end`, `kind`, `value` and `bits`, sorted by `start`.

    The kinds are `assign` (a full assignment to a name such as `password`), `access` (a cloud
    access key ID), `hex`, and `random` (a run of at least `min_chars` key characters whose
    log-likelihood ratio `bits` meets both thresholds). Spans of different kinds may overlap, and
    ties on `start` are broken in the order listed above.

    Null or empty text has no spans. Text is never truncated, and each row is scanned
    independently, regardless of `doc_id` or duplicates. Empty input returns no rows. An existing
    `secrets` column is overwritten.
    """
    patterns = PATTERNS | {
        RANDOM_KIND: f"{KEY_CHARACTER_PATTERN}{{{min_chars},}}+={{0,2}}"
    }

    def find_candidates(kind: str) -> Column:
        def build_span(match: Column) -> Column:
            bits = (
                model.evidence(match["value"])
                if kind == RANDOM_KIND
                else lit(None).cast("double")
            )
            return struct(
                match["start"].alias("start"),
                lit(list(patterns).index(kind)).alias("rank"),
                match["end"].alias("end"),
                lit(kind).alias("kind"),
                match["value"].alias("value"),
                bits.alias("bits"),
            )

        return transform(find_matches(text_or_empty(), patterns[kind]), build_span)

    def is_secret(span: Column) -> Column:
        assigned_value = regexp_extract(span["value"], ASSIGNMENT_PATTERN, 1)
        threshold = greatest(
            lit(min_bits), min_bits_per_char * (span["end"] - span["start"])
        )
        return (
            when(span["kind"] == "assign", length(assigned_value) >= MIN_ASSIGNED_CHARS)
            .when(span["kind"] == RANDOM_KIND, span["bits"] >= threshold)
            .otherwise(True)
        )

    sorted_spans = sort_array(
        F.filter(concat(*map(find_candidates, patterns)), is_secret)
    )
    secrets = transform(sorted_spans, lambda span: span.dropFields("rank"))
    return with_struct_fields(docs, struct(secrets.alias("secrets")))
