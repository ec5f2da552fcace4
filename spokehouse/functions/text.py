"""Text cleaning and normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"

_TRAILING_ASTERISKS = r"(?<!\*)\*++\z"


def trim_spaces(text: Column) -> Column:
    """Strip space separators from both ends.

    Trimming a set of characters is several times slower than trimming plain spaces, so it is only used
    for the few values that are not pure ASCII.
    """
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.trim(text)).otherwise(
        F.btrim(text, F.lit(SPACE_SEPARATORS))
    )


def blank_to_null(text: Column) -> Column:
    """Trim the text and return null if the result is empty."""
    return F.nullif(trim_spaces(text), F.lit(""))


def normalize_name(name: Column) -> Column:
    """Normalize a station name for comparison: strip trailing asterisks, trim and lowercase."""
    return F.lower(trim_spaces(F.regexp_replace(name, _TRAILING_ASTERISKS, "")))


def composite_key(*columns: str) -> Column:
    """Concatenate columns with ``|``. Any null part makes the key null, so not-null checks catch it."""
    parts = [
        part
        for column in columns
        for part in (F.lit("|"), F.col(column).cast("string"))
    ]
    return F.concat(*parts[1:])
