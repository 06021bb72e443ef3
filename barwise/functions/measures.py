"""The six bar measures and how missing values become zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price columns of a bar, then volume: the stored measure set.
PRICES = ["open", "high", "low", "close", "adj_close"]
MEASURES = PRICES + ["volume"]


def is_missing(col: Column | str) -> Column:
    """Null or NaN; infinities are values."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.isnan(c)


def zero_if_missing(col: Column | str) -> Column:
    """The double value, or 0 when it is null or NaN (infinities are kept)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_missing(c), F.lit(0.0)).otherwise(c.cast("double"))


def truncate_volume(col: Column | str) -> Column:
    """A volume as a whole number, truncated toward zero (10.9 gives 10).

    Null or NaN give 0; a value outside the bigint range gives null instead of
    failing the job under ANSI mode.
    """
    return zero_if_missing(col).try_cast("bigint")
