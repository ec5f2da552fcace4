"""Lenient parsers that return null for invalid input instead of failing the job.

Spark's casts are both too permissive (``2025`` as a timestamp, ``1.5d`` as a number) and too strict
(``2025/03/04``), so each cast is guarded by a regex that defines the accepted formats.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)\d{4}(?:-\d\d?-|/\d\d?/)\d\d?"
_TIME = r"[ T]\d\d?:\d\d?(?::\d\d?(?:\.\d+)?)?"
_ZONE = r"Z|[+-]\d\d(?::?\d\d)?"
_TIMESTAMP_PATTERN = rf"\A\s*({_DATE}(?:{_TIME}|(?=\s*\z)))(?:{_ZONE})?\s*\z"
_STANDARD_TIMESTAMP_PATTERN = r"\A[12]\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?\z"

_NUMBER_PATTERN = r"\A\s*+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity))|(?i:nan))\s*+\z"

# Accepted boolean strings, in lowercase.
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")


def parse_time(text: Column) -> Column:
    """Parse a year-first date with an optional time as ``timestamp_ntz``. Any time zone suffix is ignored."""
    normalized = F.replace(
        F.regexp_extract(text, _TIMESTAMP_PATTERN, 1), F.lit("/"), F.lit("-")
    )
    return (
        F.when(text.rlike(_STANDARD_TIMESTAMP_PATTERN), text)
        .otherwise(normalized)
        .try_cast("timestamp_ntz")
    )


def parse_double(text: Column) -> Column:
    """Parse a decimal number with an optional exponent, NaN or infinity."""
    # Most values skip the regex: if the digits start with 1-9 and the text ends in a digit, only decimals can be cast.
    ends_in_digit = F.substring(text.cast("binary"), -1, 1).between(b"0", b"9")
    can_skip_regex = (
        text.between("1", "9~") | text.between("-1", "-9~")
    ) & ends_in_digit
    return F.when(can_skip_regex | text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a number as a 32-bit integer, rounding half away from zero."""
    return F.round(parse_double(text)).try_cast("int")


def parse_boolean(text: Column) -> Column:
    """Parse common boolean strings, ignoring case."""
    lowercased = F.lower(text)
    return F.when(lowercased.isin(*TRUE_VALUES), True).when(
        lowercased.isin(*FALSE_VALUES), False
    )
