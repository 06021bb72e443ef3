"""Rolling price and volume features with a next-bar label.

Per ticker in date order, offsets count bars, not days (Friday's label is
Monday's price). Only adj_close and volume feed the features:

* lag_close_1: previous bar's adj_close
* ma_5, ma_20: mean adj_close over the current and up to 4 / 19 previous bars
* std_20: sample standard deviation of adj_close over the 20-bar frame
* ma_gap: ma_5 - ma_20
* lag_vol_1: previous bar's volume as double
* vol_z20: z-score of volume in its own 20-bar frame, null when the frame's
  deviation is 0 or null
* y_price_next: next bar's adj_close (the label)

All window columns share one partitioning and order, so Catalyst plans a single
exchange on ticker_id, one sort and one Window node. A ticker's history holds
one row per trading day, so window partitions stay small however many tickers
there are; parallelism comes from the number of tickers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.schemas import FEATURES


def _by_ticker():
    return Window.partitionBy("ticker_id").orderBy("dt")


def _last(n: int):
    """The frame of the current bar and up to n - 1 previous bars of its ticker."""
    return _by_ticker().rowsBetween(-(n - 1), Window.currentRow)


def rolling_features(bars: DataFrame) -> DataFrame:
    """Every bar with its seven features and label: ticker_id, dt, features, y_price_next."""
    px, vol = F.col("adj_close"), F.col("volume").cast("double")
    by_ticker, last_5, last_20 = _by_ticker(), _last(5), _last(20)
    ma_5 = F.avg(px).over(last_5)
    ma_20 = F.avg(px).over(last_20)
    vol_sd = F.stddev_samp(vol).over(last_20)
    vol_z = F.try_divide(vol - F.avg(vol).over(last_20), F.nullif(vol_sd, F.lit(0.0)))
    return bars.select(
        F.col("ticker_id").cast("bigint").alias("ticker_id"),
        "dt",
        F.lag(px, 1).over(by_ticker).alias("lag_close_1"),
        ma_5.alias("ma_5"),
        ma_20.alias("ma_20"),
        (ma_5 - ma_20).alias("ma_gap"),
        F.stddev_samp(px).over(last_20).alias("std_20"),
        F.lag(vol, 1).over(by_ticker).alias("lag_vol_1"),
        vol_z.alias("vol_z20"),
        F.lead(px, 1).over(by_ticker).alias("y_price_next"),
    )


def features_daily(bars: DataFrame) -> DataFrame:
    """The seven features for every bar, the newest included, without a label."""
    return rolling_features(bars).select("ticker_id", "dt", *FEATURES)


def trainable_rows(bars: DataFrame, min_periods: int = 1) -> DataFrame:
    """Training rows: bars with a label, a previous price and ma_20, dt as asof_date.

    There is no 20-bar warm-up by default (a partial frame still has a mean), so
    a ticker with n bars gives max(n - 2, 0) rows. ``min_periods=20`` keeps
    only rows whose 20-bar frame is full. NaN is a value, not a null.
    """
    feats = rolling_features(bars)
    if min_periods > 1:
        feats = feats.withColumn(
            "_frame", F.count(F.lit(1)).over(_last(20))
        ).where(F.col("_frame") >= min_periods)
    return feats.where(
        F.col("y_price_next").isNotNull() & F.col("lag_close_1").isNotNull() & F.col("ma_20").isNotNull()
    ).select("ticker_id", F.col("dt").alias("asof_date"), *FEATURES, "y_price_next")


def daily_returns(bars: DataFrame) -> DataFrame:
    """Per ticker in date order: simple returns of close and adj_close and the gap in days.

    A return is null for a ticker's first bar and when the previous price is
    null or 0 (a zero-filled gap). gap_days counts calendar days since the
    previous stored bar, exposing missed loads.
    """
    w = _by_ticker()

    def ret(c):
        prev = F.lag(c, 1).over(w)
        return F.try_divide(F.col(c), F.nullif(prev, F.lit(0.0))) - F.lit(1.0)

    return bars.select(
        F.col("ticker_id").cast("bigint").alias("ticker_id"),
        "dt",
        ret("close").alias("close_return"),
        ret("adj_close").alias("adj_return"),
        F.datediff("dt", F.lag("dt", 1).over(w)).alias("gap_days"),
    )
