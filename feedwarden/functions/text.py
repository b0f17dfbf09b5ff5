"""Trimming, case folding and column-name normalisation."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    translate,
    upper,
    when,
)

# The characters with the Unicode White_Space property, in code point order.
_ASCII_WHITE_SPACE = "\t\n\v\f\r "
_WHITE_SPACE = _ASCII_WHITE_SPACE + (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase


def _is_ascii(text: Column | str) -> Column:
    return octet_length(text) == length(text)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's `trim` removes only plain spaces."""
    # Trim cost grows with the size of the character set, so use the smaller set for ASCII text.
    return btrim(
        text, when(_is_ascii(text), _ASCII_WHITE_SPACE).otherwise(_WHITE_SPACE)
    )


def upper_code(code: Column | str) -> Column:
    """Uppercase a short code. An ASCII fast path saves seconds of loading Unicode case tables."""
    return when(_is_ascii(code), translate(code, _LOWER, _UPPER)).otherwise(upper(code))


def lower_code(code: Column | str) -> Column:
    """Lowercase a short code, with the same ASCII fast path as `upper_code`."""
    return when(_is_ascii(code), translate(code, _UPPER, _LOWER)).otherwise(lower(code))


def snake_case(name: Column | str) -> Column:
    """Convert a header name to snake_case: ' Cost (EUR) ' becomes 'cost_eur'."""
    # Only two non-ASCII letters lowercase to ASCII, so no Unicode case tables are needed.
    replaced = replace(
        name, lit("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"), lit("i_")
    )
    lowered = translate(replaced, _UPPER + "\N{KELVIN SIGN}", _LOWER + "k")
    return btrim(regexp_replace(lowered, "[^a-z0-9]+", "_"), lit("_"))
