"""RFC 4180 CSV column expressions, for files whose schema is known only from their own header.

Spark's CSV source applies one schema to every file by position, cannot distinguish an unclosed
quote from a long value, and cannot number the records within a file.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    to_csv,
    transform,
    when,
)

# Options that make `to_csv` preserve every character of a value.
_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# All quantifiers are possessive, so matching is linear and long fields cannot overflow the stack.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"[^,\r\n]*+"
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED}'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_QUOTE = rf'\A(?:{_FIELD},)*+"{_INSIDE_QUOTES}\z'

# Leading characters that make a spreadsheet treat a cell as a formula, even after whitespace.
_FORMULA_PREFIX = r"(?U)\A\s*+[=+\-@]"


def split_records(text: Column) -> Column:
    """Split CSV text into records on unquoted LF or CR, skipping empty lines."""
    return array_remove(regexp_extract_all(text, lit(_RECORD), 0), "")


def has_unclosed_quote(record: Column) -> Column:
    """Check whether `record` ends inside a quoted field (only possible for the last record)."""
    return record.rlike(_UNCLOSED_QUOTE)


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'
    unescaped = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, quoted_pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _split_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)


def count_fields(record: Column) -> Column:
    """Count the fields in `record`."""
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    return when(record.contains('"'), size(_split_raw_fields(record))).otherwise(
        comma_count + 1
    )


def split_fields(record: Column) -> Column:
    """Split `record` into fields and unquote them."""
    unquoted = transform(_split_raw_fields(record), _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def quote_field(text: Column) -> Column:
    """Format `text` as a CSV field, quoting and escaping it if needed."""
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def to_csv_record(*columns: Column | str) -> Column:
    """Serialize `columns` as one CSV record, without a line terminator."""
    return to_csv(struct(*columns), _CSV_OPTIONS)


def is_formula(text: Column) -> Column:
    """Check whether a spreadsheet would evaluate `text` as a formula."""
    return text.rlike(_FORMULA_PREFIX)


def escape_formula(text: Column) -> Column:
    """Prefix formula-like `text` with an apostrophe to prevent CSV injection."""
    return when(is_formula(text), concat(lit("'"), text)).otherwise(text)
