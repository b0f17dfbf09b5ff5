"""Column expressions for slash-separated file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    rlike,
    sha2,
    substring,
    substring_index,
    url_encode,
)

# Matches from the last dot onward, unless that dot is the name's first or last character.
_EXTENSION = r"(?<!\A)\.[^.]++\z"

# File name length limit on most file systems.
MAX_NAME_BYTES = 255

# Leaves room for a hash digest and a suffix within MAX_NAME_BYTES.
_MAX_READABLE_LENGTH = 160


def file_name(path: Column | str) -> Column:
    """Return the part of `path` after the last slash."""
    return substring_index(path, "/", -1)


def extension(path: Column | str) -> Column:
    """Return the last extension with its dot and original case, or an empty string if none."""
    return regexp_extract(file_name(path), _EXTENSION, 0)


def stem(path: Column | str) -> Column:
    """Return the file name without its last extension."""
    return regexp_replace(file_name(path), _EXTENSION, "")


def is_top_level_csv(path: Column | str) -> Column:
    """Check whether `path` is a .csv file (case-insensitive) outside any subfolder."""
    return rlike(path, lit(r"(?i)\A[^/]+\.csv\z"))


def to_safe_file_name(text: Column | str) -> Column:
    """Encode `text` as a valid, non-hidden, collision-free file name; safe names are unchanged."""
    # Readers skip names that start with a dot or an underscore.
    encoded_name = regexp_replace(url_encode(text), r"\A(?![A-Za-z0-9])", "~")
    hashed_name = concat_ws(
        "~", substring(encoded_name, 1, _MAX_READABLE_LENGTH), sha2(text, 256)
    )
    safe_pattern = rf"\A[A-Za-z0-9][\w.-]{{0,{_MAX_READABLE_LENGTH}}}\z"
    return coalesce(regexp_substr(text, lit(safe_pattern)), hashed_name)
