"""Integrity checks and coverage reports over the stored tables.

Parquet enforces neither keys, NOT NULL nor foreign keys, so these checks
return the offending rows or counts instead of rejecting writes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions import PRICES, wall_date
from barwise.schemas import STORED


def duplicate_keys(df: DataFrame, check_name: str, key_cols: list) -> DataFrame:
    """Key values held by two or more rows: check_name, key_text, copies.

    A key containing a null never conflicts. Rows are grouped on the typed key
    columns (a partial aggregation); the key text (values joined by '|', dates
    as yyyy-mm-dd) is built only for the duplicated keys.
    """
    names = [f"_k{i}" for i in range(len(key_cols))]
    not_null = reduce(lambda a, b: a & b, [c.isNotNull() for c in key_cols])
    keyed = df.where(not_null).select([c.alias(n) for c, n in zip(key_cols, names)])
    return (
        keyed.groupBy(*names)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(
            F.lit(check_name).alias("check_name"),
            F.concat_ws("|", *[F.col(n).cast("string") for n in names]).alias("key_text"),
            "copies",
        )
    )


def find_duplicate_keys(
    tickers: DataFrame,
    bars: DataFrame,
    training: DataFrame,
    predictions: DataFrame,
    feed: DataFrame,
) -> DataFrame:
    """Every primary and natural key of the stored tables and the vendor feed."""
    c = F.col
    checks = [
        (tickers, "tickers.ticker_id", [c("ticker_id")]),
        (tickers, "tickers.symbol", [c("symbol")]),
        (bars, "ohlcv_daily.id", [c("id")]),
        (bars, "ohlcv_daily.ticker_id_dt", [c("ticker_id"), c("dt")]),
        (training, "training_dataset.id", [c("id")]),
        (training, "training_dataset.ticker_id_asof_date", [c("ticker_id"), c("asof_date")]),
        (predictions, "predictions_daily.id", [c("id")]),
        (
            predictions,
            "predictions_daily.ticker_id_target_date_model_name",
            [c("ticker_id"), c("target_date"), c("model_name")],
        ),
        (feed, "bar_feed.symbol_date", [c("symbol"), wall_date("bar_date")]),
    ]
    parts = [duplicate_keys(df, name, cols) for df, name, cols in checks]
    return reduce(DataFrame.unionByName, parts)


def find_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per required column of each stored table with its null count.

    One aggregation per table, all required columns counted in the same pass.
    """
    parts = []
    for name in ("tickers", "ohlcv_daily", "training_dataset", "predictions_daily"):
        spec = STORED[name]
        counts = tables[name].agg(
            *[F.count_if(F.col(col).isNull()).alias(col) for col in spec.required]
        )
        stack = ", ".join(f"'{col}', `{col}`" for col in spec.required)
        parts.append(
            counts.selectExpr(f"stack({len(spec.required)}, {stack}) as (column_name, null_rows)")
            .select(F.lit(name).alias("table_name"), "column_name", F.col("null_rows").cast("bigint"))
        )
    return reduce(DataFrame.unionByName, parts)


def find_orphans(tickers: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose ticker_id matches no ticker (a null ticker_id included)."""
    known = tickers.select("ticker_id").distinct()
    parts = [
        df.join(known, "ticker_id", "left_anti").select(
            F.lit(name).alias("table_name"), F.col("id").cast("bigint"), F.col("ticker_id").cast("bigint")
        )
        for name, df in facts.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def bar_quality_report(bars: DataFrame) -> DataFrame:
    """Suspicious bars per ticker_id: zero prices, nulls, all-zero and inverted bars."""
    prices = [F.col(p) for p in PRICES]
    any_zero = reduce(lambda a, b: a | b, [F.coalesce(p == 0, F.lit(False)) for p in prices])
    any_null = reduce(lambda a, b: a | b, [p.isNull() for p in prices + [F.col("volume")]])
    all_zero = reduce(lambda a, b: a & b, [F.coalesce(p == 0, F.lit(False)) for p in prices + [F.col("volume")]])
    inverted = F.coalesce(F.col("high") < F.col("low"), F.lit(False))
    return bars.groupBy("ticker_id").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(any_zero).alias("zero_price_bars"),
        F.count_if(any_null).alias("null_bars"),
        F.count_if(all_zero).alias("all_zero_bars"),
        F.count_if(inverted).alias("inverted_bars"),
    )


def ticker_coverage(tickers: DataFrame, bars: DataFrame) -> DataFrame:
    """Per ticker: bars, first/last date, zero-close bars and market dates it misses.

    Market dates are the distinct dates of all bars. missing_dates = market
    dates in [first_dt, last_dt] minus the ticker's own bars there (all of
    which lie in that range). The count of market dates up to a date is a
    running count over the distinct dates; it is joined to each ticker's two
    end dates, so no ticker x date grid is built.
    """
    per_ticker = bars.groupBy("ticker_id").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_distinct("dt").alias("own_dates"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count_if(F.col("close") == 0).alias("zero_close_bars"),
    )
    # One row per market date: a few thousand rows per decade, however many tickers.
    dates = bars.select("dt").distinct()
    ranked = dates.select("dt", F.row_number().over(Window.orderBy("dt")).alias("rank"))
    first_rank = ranked.select(F.col("dt").alias("first_dt"), F.col("rank").alias("first_rank"))
    last_rank = ranked.select(F.col("dt").alias("last_dt"), F.col("rank").alias("last_rank"))
    covered = per_ticker.join(first_rank, "first_dt", "left").join(last_rank, "last_dt", "left")
    out = tickers.select("ticker_id", "symbol").join(covered, "ticker_id", "left")
    missing = F.coalesce(F.col("last_rank") - F.col("first_rank") + 1 - F.col("own_dates"), F.lit(0))
    return out.select(
        F.col("ticker_id").cast("bigint"),
        "symbol",
        F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
        "first_dt",
        "last_dt",
        F.coalesce("zero_close_bars", F.lit(0)).cast("bigint").alias("zero_close_bars"),
        missing.cast("bigint").alias("missing_dates"),
    )


def thin_coverage_dates(bars: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Market dates on which fewer than ``min_share`` of the trading tickers have a bar.

    expected(d) = tickers whose [first, last] stored dates enclose d, computed
    as a running sum of +1 at first dates and -1 after last dates over the
    distinct dates, so no ticker x date grid is built.
    """
    spans = bars.groupBy("ticker_id").agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    present = bars.groupBy("dt").agg(F.count_distinct("ticker_id").alias("present"))
    starts = spans.groupBy(F.col("first_dt").alias("dt")).agg(F.count(F.lit(1)).alias("starts"))
    ends = spans.groupBy(F.col("last_dt").alias("dt")).agg(F.count(F.lit(1)).alias("ends"))
    events = present.join(starts, "dt", "left").join(ends, "dt", "left").fillna(0, ["starts", "ends"])
    running = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Tickers ending on d still trade on d: subtract ends of earlier dates only.
    expected = F.sum("starts").over(running) - (F.sum("ends").over(running) - F.col("ends"))
    return (
        events.select("dt", expected.cast("bigint").alias("expected"), F.col("present").cast("bigint"))
        .where(F.col("present") < F.lit(min_share) * F.col("expected"))
    )


def stale_symbols(
    universe: DataFrame,
    tickers: DataFrame,
    bars: DataFrame,
    feed: DataFrame,
    as_of,
    max_age_days: int = 5,
) -> DataFrame:
    """Universe symbols whose newest stored or delivered bar is older than ``max_age_days``."""
    stored = (
        bars.groupBy("ticker_id").agg(F.max("dt").alias("last_stored_dt"))
        .join(tickers.select("ticker_id", "symbol"), "ticker_id", "inner")
        .select("symbol", "last_stored_dt")
    )
    delivered = feed.groupBy("symbol").agg(F.max(wall_date("bar_date")).alias("last_delivered_dt"))
    newest = F.greatest("last_stored_dt", "last_delivered_dt")
    age = F.datediff(F.lit(as_of), newest)
    return (
        universe.select("symbol")
        .join(stored, "symbol", "left")
        .join(delivered, "symbol", "left")
        .select("symbol", "last_stored_dt", "last_delivered_dt", age.cast("int").alias("age_days"))
        .where(F.col("age_days").isNull() | (F.col("age_days") > max_age_days))
    )


def approx_volume_quantiles(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ticker: n and the 0.5, 0.9 and 0.99 volume quantiles from a mergeable sketch.

    ``percentile_approx`` returns values of the data with rank error at most
    n / accuracy, and its sketches merge map-side.
    """
    q = F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy)
    return (
        bars.where(F.col("volume").isNotNull())
        .groupBy("ticker_id")
        .agg(F.count("volume").alias("n"), q.alias("q"))
        .select(
            F.col("ticker_id").cast("bigint"),
            "n",
            F.col("q")[0].cast("bigint").alias("q50"),
            F.col("q")[1].cast("bigint").alias("q90"),
            F.col("q")[2].cast("bigint").alias("q99"),
        )
    )
