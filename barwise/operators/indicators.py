"""Momentum indicators of stored bars: exponential averages, their convergence and relative strength.

Each smoothed value depends on the one before it, however old, which no window
function expresses. A ticker's bars, one row per trading day, are therefore
smoothed in date order by one task; tickers are spread over all tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "ticker_id long, dt date, ema_12 double, ema_26 double, macd double, macd_signal double, rsi_14 double"


def smoothed(values: pd.Series, weight: float) -> pd.Series:
    """Starts at the first value, then moves towards each further one by ``weight`` of the distance."""
    return values.ewm(alpha=weight, adjust=False).mean()


def ticker_indicators(bars: pd.DataFrame) -> pd.DataFrame:
    """The indicators of one ticker's prices (``ticker_id``, ``dt``, ``price``), in date order."""
    bars = bars.sort_values("dt", ignore_index=True)
    fast, slow = smoothed(bars["price"], 2 / 13), smoothed(bars["price"], 2 / 27)
    change = bars["price"].diff().iloc[1:]  # the first price has no change
    gain, loss = smoothed(change.clip(lower=0), 1 / 14), smoothed(-change.clip(upper=0), 1 / 14)
    return bars[["ticker_id", "dt"]].assign(
        ema_12=fast, ema_26=slow, macd=fast - slow, macd_signal=smoothed(fast - slow, 2 / 10), rsi_14=100 * gain / (gain + loss)
    )


def technical_indicators(bars: DataFrame) -> DataFrame:
    """One row per stored bar with an adjusted close; other bars are skipped, zeros count.

    ``rsi_14`` is null for a ticker's first price and as long as its price never moved.
    """
    prices = bars.where("adj_close IS NOT NULL AND NOT isnan(adj_close)").select("ticker_id", "dt", F.col("adj_close").alias("price"))
    return prices.groupBy("ticker_id").applyInPandas(ticker_indicators, SCHEMA)
