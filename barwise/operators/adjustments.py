"""Adjusted closes restated after dividends and splits.

A vendor lowers the adjusted closes of all earlier bars on each ex-date, but delivers
only the last few of them again. The factor of an event is read off those: within one
delivery day, the bar before the ex-date is adjusted by it and the ex-date's own bar
isn't. An announced event that moved no price, such as a split that was withdrawn,
has a factor of 1 and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions import is_missing, utc_date, wall_date

LEAST_STEP = 1e-5  # relative; delivered prices are rounded


def _usable(name: str) -> Column:
    return ~is_missing(name) & (F.col(name) > 0) & (F.col(name) < float("inf"))


def delivered_adjustments(feed: DataFrame) -> DataFrame:
    """The last usable adjusted close of each bar and UTC delivery day: symbol, dt, day, close, adj_close."""
    usable = feed.where(_usable("close") & _usable("adj_close"))
    keyed = usable.select("symbol", wall_date("bar_date").alias("dt"), utc_date("fetched_at").alias("day"), "fetched_at", F.struct("close", "adj_close").alias("values"))
    return keyed.groupBy("symbol", "dt", "day").agg(F.max_by("values", "fetched_at").alias("values")).select("symbol", "dt", "day", "values.*")


def adjustment_factors(feed: DataFrame) -> DataFrame:
    """``factor`` by which each event (symbol, ex_date) lowers the adjusted closes before it, from its latest delivery."""
    action = lambda name: ~is_missing(name) & (F.col(name) != 0)
    events = feed.where(action("dividends") | action("stock_splits")).select("symbol", wall_date("bar_date").alias("ex_date")).distinct()
    rows = delivered_adjustments(feed.join(events.select("symbol").distinct(), "symbol", "left_semi"))
    ratio = F.col("adj_close") / F.col("close")
    before = F.lag(ratio).over(Window.partitionBy("symbol", "day").orderBy("dt"))
    steps = rows.select("symbol", F.col("dt").alias("ex_date"), "day", (before / ratio).alias("step")).where("step IS NOT NULL")
    found = steps.join(events, ["symbol", "ex_date"]).groupBy("symbol", "ex_date").agg(F.max_by("step", "day").alias("factor"))
    return found.where(F.abs(F.col("factor") - 1) > LEAST_STEP)


def restated_bars(bars: DataFrame, tickers: DataFrame, feed: DataFrame, factors: DataFrame, applied: DataFrame) -> DataFrame:
    """Stored bars whose adjusted close changes: ticker_id, symbol, dt and the new ``adj_close``.

    A bar that was delivered as it is stored takes its last delivered adjusted close
    and, on top, the factors of events after that delivery. All other bars, mostly
    those too old to be delivered again, have missed every event since their date:
    they take the factors that ``applied`` (ticker_id, ex_date, factor) doesn't list
    for their ticker yet. Only tickers with a factor are looked at.
    """
    events = factors.join(tickers.select("symbol", "ticker_id"), "symbol").join(
        applied.select("ticker_id", "ex_date", F.col("factor").alias("done")), ["ticker_id", "ex_date"], "left"
    )
    event = F.struct("ex_date", "factor", (F.col("factor") / F.coalesce("done", F.lit(1.0))).alias("left"))
    events = events.groupBy("ticker_id", "symbol").agg(F.collect_list(event).alias("events"))  # a few a year
    latest = delivered_adjustments(feed.join(events.select("symbol"), "symbol", "left_semi"))
    latest = latest.groupBy("symbol", "dt").agg(F.max_by(F.struct("day", "close", "adj_close"), "day").alias("last"))
    rows = bars.select("ticker_id", "dt", "close", "adj_close").join(events, "ticker_id").join(latest, ["symbol", "dt"], "left")

    def carried(part: str, since: Column) -> Column:
        later = F.filter("events", lambda e: (e["ex_date"] > F.col("dt")) & (e["ex_date"] > since))
        return F.aggregate(later, F.lit(1.0), lambda product, e: product * e[part])

    delivered = F.col("last.close") == F.col("close")
    restated = F.when(delivered, F.col("last.adj_close") * carried("factor", F.col("last.day"))).otherwise(F.col("adj_close") * carried("left", F.col("dt")))
    changed = rows.select("ticker_id", "symbol", "dt", F.col("adj_close").alias("before"), restated.alias("adj_close"))
    return changed.where("adj_close IS NOT NULL AND NOT adj_close <=> before").drop("before")
