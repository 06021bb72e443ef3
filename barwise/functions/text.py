"""Text cleaning and parsing of measures delivered as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of any Unicode white space (tabs, newlines, no-break
# spaces, ideographic spaces...). (?U) turns Java's \s into the Unicode
# White_Space property; plain F.trim only removes ASCII spaces.
_EDGE_WS = r"(?U)^\s+|\s+$"

# A plain decimal number: optional sign, digits with at most one point, optional
# exponent. 'NaN', 'N/A', '-', '1,234.5' and 'Infinity' are not plain decimals.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner characters are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WS, "")


def _blank_or_nan(trimmed: Column) -> Column:
    return trimmed.isNull() | (trimmed == "") | (trimmed == "NaN")


def is_readable_measure(col: Column | str) -> Column:
    """True when a text measure is null, empty, 'NaN' or a plain decimal after trimming."""
    t = strip_ws(col)
    return _blank_or_nan(t) | t.rlike(PLAIN_DECIMAL)


def parse_measure(col: Column | str) -> Column:
    """The double value of a text measure: null, empty and 'NaN' read as 0.

    Unreadable text gives null; callers check ``is_readable_measure`` first.
    """
    t = strip_ws(col)
    return (
        F.when(_blank_or_nan(t), F.lit(0.0))
        .when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )
