"""Strict parsing of exported strings into typed values.

A plain cast is too lenient for ingestion: it trims whitespace and accepts ``1d`` as a double and ``2025`` as a
timestamp. Here, strings must match a regex for the target type before being cast, and otherwise become null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric patterns only need to restrict the character set, because the cast rejects malformed sequences.
_INTEGER = "[0-9+-]++"
_FLOATING = "[0-9.eE+-]++|-?Infinity|-?inf|NaN|nan"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

CSV_TIME = _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}"
ISO_TIME = _DATE + r"T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?"
ORDINARY_TIME = (
    _DATE + r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6}0{0,3})?)?)?"
)

_TYPE_PATTERNS = {
    "boolean": "(?i:true|false)",
    "tinyint": _INTEGER,
    "smallint": _INTEGER,
    "int": _INTEGER,
    "bigint": _INTEGER,
    "float": _FLOATING,
    "double": _FLOATING,
    "date": _DATE,
    "timestamp_ntz": CSV_TIME,
}


def parse_as(text: Column, type_name: str, pattern: str | None = None) -> Column:
    """Parse a string as the given Spark type, returning null for malformed or out-of-range values."""
    pattern = pattern or _TYPE_PATTERNS.get(type_name)
    value = text.try_cast(type_name)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), value) if pattern else value
