"""The symbol universe and the ticker registry.

Symbols are case-sensitive strings ('abcde' and 'ABCDE' are different
tickers). The universe is the cleaned symbol list; registering it never
changes an existing ticker, and new tickers get ids above every existing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions import strip_ws
from barwise.schemas import TICKERS, conform


def clean_universe(ticker_list: DataFrame) -> DataFrame:
    """Trimmed, non-blank symbols, case kept, one row per symbol at its first position.

    Words such as 'True' or 'None' (unquoted YAML values) are ordinary symbols.
    Columns: symbol, position.
    """
    return (
        ticker_list.select(strip_ws("symbol").alias("symbol"), F.col("position").cast("bigint"))
        .where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
        .groupBy("symbol")
        .agg(F.min("position").alias("position"))
    )


def assign_ticker_ids(universe: DataFrame, tickers: DataFrame) -> DataFrame:
    """New universe symbols with surrogate ids: symbol, position, ticker_id.

    An id is ``max(existing id) + 1 + (position - first new position)``: above
    every existing id, unique because positions are, increasing with position,
    and computed row by row from two scalar subqueries, so no global sort or
    single-task window is needed. Existing ids never move.
    """
    new = universe.join(tickers.select("symbol"), "symbol", "left_anti")
    max_id = F.coalesce(tickers.agg(F.max("ticker_id")).scalar(), F.lit(0))
    first_pos = new.agg(F.min("position")).scalar()
    return new.select(
        "symbol",
        "position",
        (max_id + 1 + F.col("position") - first_pos).cast("bigint").alias("ticker_id"),
    )


def register_tickers(universe: DataFrame, tickers: DataFrame) -> DataFrame:
    """The ticker table after adding unseen universe symbols.

    Existing rows are returned unchanged; new rows carry only the symbol, with
    null name, exchange and currency. A rerun adds nothing.
    """
    new = assign_ticker_ids(universe, tickers).select(
        "ticker_id",
        "symbol",
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("exchange"),
        F.lit(None).cast("string").alias("currency"),
    )
    return conform(tickers, TICKERS).unionByName(new)


def resolve_ticker_ids(universe: DataFrame, tickers: DataFrame, strict: bool = False) -> DataFrame:
    """The ticker id of every universe symbol by exact match, null when unregistered.

    With ``strict`` the query fails naming an unresolved symbol.
    """
    out = universe.join(tickers.select("symbol", "ticker_id"), "symbol", "left")
    tid = F.col("ticker_id")
    if strict:
        tid = F.when(
            tid.isNull(), F.raise_error(F.concat(F.lit("unresolved symbol: "), F.col("symbol")))
        ).otherwise(tid)
    return out.select("symbol", tid.cast("bigint").alias("ticker_id"))


def _ids_with_bars(bars: DataFrame) -> DataFrame:
    # A distinct on one column aggregates map-side before the shuffle.
    return bars.select("ticker_id").where(F.col("ticker_id").isNotNull()).distinct()


def tickers_with_bars(tickers: DataFrame, bars: DataFrame) -> DataFrame:
    """Every registered ticker with has_bars = it has at least one stored bar."""
    has = _ids_with_bars(bars).withColumn("has_bars", F.lit(True))
    return tickers.join(has, "ticker_id", "left").select(
        "ticker_id", "symbol", F.coalesce("has_bars", F.lit(False)).alias("has_bars")
    )


def tickers_to_backfill(universe: DataFrame, tickers: DataFrame, bars: DataFrame) -> DataFrame:
    """Universe symbols without any stored bar: unregistered (null id) or registered without bars.

    A single stored bar, however old, blocks the backfill for good.
    """
    resolved = universe.join(tickers.select("symbol", "ticker_id"), "symbol", "left")
    return resolved.join(_ids_with_bars(bars), "ticker_id", "left_anti").select(
        "symbol", F.col("ticker_id").cast("bigint")
    )


def symbol_registry_diff(universe: DataFrame, tickers: DataFrame) -> DataFrame:
    """Symbols to register, registered symbols no longer listed, and case twins.

    case_twin is true when another symbol of either source equals this one after
    upper-casing but differs exactly. Only rows where the two sources disagree,
    or with a twin, are returned.
    """
    u = universe.select("symbol").distinct().withColumn("in_universe", F.lit(True))
    t = tickers.select("symbol", "ticker_id").withColumn("in_tickers", F.lit(True))
    both = u.join(t, "symbol", "full_outer").select(
        "symbol",
        F.coalesce("in_universe", F.lit(False)).alias("in_universe"),
        F.coalesce("in_tickers", F.lit(False)).alias("in_tickers"),
        F.col("ticker_id").cast("bigint"),
    )
    folded = (
        both.groupBy(F.upper("symbol").alias("folded"))
        .agg(F.count_distinct("symbol").alias("spellings"))
        .where(F.col("spellings") > 1)
        .select("folded", F.lit(True).alias("case_twin"))
    )
    out = both.join(folded, F.upper(both["symbol"]) == folded["folded"], "left").select(
        "symbol", "in_universe", "in_tickers", "ticker_id",
        F.coalesce("case_twin", F.lit(False)).alias("case_twin"),
    )
    return out.where((F.col("in_universe") != F.col("in_tickers")) | F.col("case_twin"))


def removed_tickers(universe: DataFrame, tickers: DataFrame) -> DataFrame:
    """Registered tickers whose symbol equals no universe symbol exactly: ticker_id."""
    return tickers.join(universe.select("symbol"), "symbol", "left_anti").select("ticker_id")


def without_tickers(facts: DataFrame, removed: DataFrame) -> DataFrame:
    """Fact rows whose ticker_id is not removed; rows of unknown tickers stay."""
    return facts.join(removed, "ticker_id", "left_anti")
