"""barwise: a PySpark engine for a daily market-bar store.

It normalises vendor OHLCV deliveries, keeps the ticker and bar tables current
through backfills and batch or streaming upserts, checks their integrity,
derives rolling price and volume features with a next-bar label, and trains,
compares and evaluates next-close regression models.

Every operator works on all tickers at once as DataFrame / Spark SQL plans;
dates, timestamps and seeds are parameters, never the wall clock.
"""

__version__ = "0.1.0"
