"""Detect personal data (PII) using only built-in functions and no shuffle.

A regex finds candidate spans, a checksum or range check validates them, and context words raise or
lower their scores. The patterns use possessive quantifiers and lookbehinds so that a long run of
letters or digits is scanned once and cannot overflow the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from feedwarden.llm.frames import text_or_empty, total, with_struct_fields
from feedwarden.llm.spans import find_matches

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
# Context words suggesting that a nearby number is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "dummy",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "sku",
    "version",
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Check that `value` has 13 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    digits = _extract_digits(value)
    checksum = total(transform(split(reverse(digits), ""), weight_digit))
    return F.length(digits).between(13, 19) & (checksum % 10 == 0)


def passes_mod97(value: Column) -> Column:
    """Check that an IBAN, with its first four characters moved last, is 1 mod 97 (ISO 13616)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_issued_ssn(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000")


# Single Euro Payments Area (SEPA) country codes, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE VA",
    23: "GI",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}


def _iban_pattern() -> str:
    """Build an IBAN regex that stops at a country's known length even if capital letters follow."""
    country_patterns = [
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ]
    fallback = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"
    return f"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{'|'.join(country_patterns)}|{fallback})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    A match of `pattern` that passes `confirm` gets the base `score`, which is boosted if a context
    word from `cues` is nearby. A `conclusive` kind is reported regardless of its score.
    """

    kind: str
    pattern: str
    score: float
    cues: Sequence[str]
    confirm: Callable[[Column], Column] = isnotnull
    conclusive: bool = False


_PHONE_CONTEXT_WORDS = ("call", "fax", "mobile", "phone", "tel", "telephone")
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        cues=("contact", "email", "mail", "mailto", "write"),
        conclusive=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.6,
        cues=("address", "client", "host", "ip", "server"),
        confirm=_is_ip_address,
        conclusive=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        score=0.7,
        cues=("amex", "card", "credit", "debit", "mastercard", "visa"),
        confirm=passes_luhn,
        conclusive=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.6,
        cues=_PHONE_CONTEXT_WORDS,
        confirm=lambda value: F.length(_extract_digits(value)).between(9, 15),
        conclusive=True,
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        score=0.8,
        cues=("account", "bank", "iban", "transfer"),
        confirm=passes_mod97,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.5,
        cues=("social security", "ssn", "taxpayer"),
        confirm=_is_issued_ssn,
    ),
    Recognizer(
        "national_phone",
        r"(?=[(2-9])(?<![\w+])(?<![0-9][ .-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        score=0.3,
        cues=_PHONE_CONTEXT_WORDS,
    ),
)


def _find_spans(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    def score_match(match: Column) -> Column:
        def has_context(words: Sequence[str]) -> Column:
            context = concat_ws(" ", match["before"], match["after"])
            return context.rlike(rf"(?i)\b(?:{'|'.join(words) or '(?!)'})\b").cast(
                "int"
            )

        score = recognizer.score + CONTEXT_WEIGHT * (
            has_context(recognizer.cues) - has_context(NEGATIVE_CONTEXT_WORDS)
        )
        return struct(
            lit(recognizer.kind).alias("kind"),
            *(match[name].alias(name) for name in ("start", "end", "value")),
            F.round(greatest(least(score, lit(1.0)), lit(0.0)), 6).alias("score"),
        )

    candidates = find_matches(text, recognizer.pattern, CONTEXT_CHARS)
    spans = transform(
        F.filter(candidates, lambda x: recognizer.confirm(x["value"])), score_match
    )
    return (
        spans
        if recognizer.conclusive
        else F.filter(spans, lambda x: x["score"] >= min_score)
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `personal_data`: spans with `kind`, `start`, `end`, `value` and `score` (0 to 1).

    Spans are ordered by position in `recognizers`, then by start offset. Spans of one kind are the
    leftmost non-overlapping matches; a match that fails validation is not retried at a shorter
    length. Spans of different kinds may overlap, and `min_score` is inclusive.

    Null or empty text has no spans. Text is never truncated, and each row is scanned
    independently, regardless of `doc_id` or duplicates. Empty input returns no rows. An existing
    `personal_data` column is overwritten.
    """
    spans = concat(
        *(
            _find_spans(text_or_empty(), recognizer, min_score)
            for recognizer in recognizers
        )
    )
    return with_struct_fields(docs, struct(spans.alias("personal_data")))
