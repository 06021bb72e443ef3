"""Column expressions shared by the operators: text cleaning, measure parsing and dates."""

from barwise.functions.dates import (
    backfill_bounds,
    daily_bounds,
    leading_date,
    next_weekday,
    ntz_literal,
    utc_date,
    wall_date,
)
from barwise.functions.measures import (
    MEASURES,
    PRICES,
    is_missing,
    truncate_volume,
    zero_if_missing,
)
from barwise.functions.text import PLAIN_DECIMAL, is_readable_measure, parse_measure, strip_ws

__all__ = [
    "MEASURES",
    "PLAIN_DECIMAL",
    "PRICES",
    "backfill_bounds",
    "daily_bounds",
    "is_missing",
    "is_readable_measure",
    "leading_date",
    "next_weekday",
    "ntz_literal",
    "parse_measure",
    "strip_ws",
    "truncate_volume",
    "utc_date",
    "wall_date",
    "zero_if_missing",
]
