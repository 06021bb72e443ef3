"""Training rows from bars as they were known when each of them arrived.

Vendors correct bars for days and restate prices after dividends. Features built
from the corrected values would teach a model what nobody knew at the time. Here
each bar is seen with the deliveries up to the day on which it first arrived: it
looks back over the bars that existed by then, each with its latest value of then.

Deliveries are first reduced to the last one of each bar and day, before any
exchange, so a symbol polled all day long weighs no more than the others. What is
left of a ticker, one row for each bar and delivery day, is then followed in order
of arrival by one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions import utc_date, wall_date, zero_if_missing
from barwise.schemas import FEATURES

FRAME = 20  # bars that a feature looks at, the current one included


def daily_versions(feed: DataFrame, tickers: DataFrame) -> DataFrame:
    """The price and volume each bar had at the end of every UTC day with a delivery: ticker_id, dt, day, price, volume."""
    values = F.struct(zero_if_missing("adj_close").alias("price"), zero_if_missing("volume").alias("volume"))
    keyed = feed.select("symbol", wall_date("bar_date").alias("dt"), utc_date("fetched_at").alias("day"), "fetched_at", values.alias("values"))
    last = keyed.groupBy("symbol", "dt", "day").agg(F.max_by("values", "fetched_at").alias("values"))
    return last.join(tickers.select("symbol", "ticker_id"), "symbol").select(F.col("ticker_id").cast("long"), "dt", "day", "values.price", "values.volume")


def rows_as_known(dates: np.ndarray, days: np.ndarray, price: np.ndarray, volume: np.ndarray) -> dict[str, np.ndarray]:
    """Training rows of one ticker from its versions, sorted by day: each bar's features on its first day, and the next bar's first price."""
    bars, bar = np.unique(dates, return_inverse=True)
    known = np.zeros((2, len(bars)))
    exists, found = np.zeros(len(bars), bool), np.full((len(FEATURES), len(bars)), np.nan)
    first_price, first_day, complete = np.zeros(len(bars)), np.zeros(len(bars), days.dtype), np.zeros(len(bars), bool)
    edges = np.flatnonzero(np.append(True, days[1:] != days[:-1]))
    for start, stop in zip(edges, np.append(edges[1:], len(days))):
        today = bar[start:stop]
        known[:, today] = price[start:stop], np.trunc(volume[start:stop])
        new = np.sort(today[~exists[today]])
        exists[today] = True
        if not len(new):
            continue
        first_price[new], first_day[new] = known[0, new], days[start]
        there = np.flatnonzero(exists)
        place = np.searchsorted(there, new)
        padded = np.concatenate((np.full((2, FRAME - 1), np.nan), known[:, there]), axis=1)
        frames = sliding_window_view(padded, FRAME, axis=1)[:, place]  # of each new bar, itself last
        count = np.minimum(place + 1, FRAME)
        mean = np.nansum(frames, axis=2) / count
        apart = np.nansum((frames - mean[..., None]) ** 2, axis=2)
        spread = np.where(count > 1, np.sqrt(apart / np.maximum(count - 1, 1)), np.nan)
        ma_5 = np.nansum(frames[0, :, -5:], axis=1) / np.minimum(count, 5)
        z = np.divide(frames[1, :, -1] - mean[1], spread[1], out=np.full(len(new), np.nan), where=spread[1] > 0)
        found[:, new] = frames[0, :, -2], ma_5, mean[0], ma_5 - mean[0], spread[0], frames[1, :, -2], z
        complete[new] = place > 0
    kept = np.flatnonzero(complete[:-1])
    features = {name: found[i, kept] for i, name in enumerate(FEATURES)}
    known_from = {"arrived": first_day[kept], "labelled": np.maximum(first_day[kept], first_day[kept + 1])}
    return {"asof_date": bars[kept], **features, "y_price_next": first_price[kept + 1], **known_from}


def point_in_time_rows(feed: DataFrame, tickers: DataFrame, with_days: bool = False) -> DataFrame:
    """One training row per delivered bar of a known symbol that has a previous bar and a next one.

    Features are those of stored bars, over what was delivered by the end of the
    UTC day on which the bar first arrived; a bar that came later doesn't exist
    yet. The label is the next bar's price on that bar's own first day. Missing
    measures count as 0, volumes are cut to whole numbers. ``with_days`` adds the day
    on which the bar ``arrived`` and that from which the row was ``labelled``.
    """

    def follow(versions: pa.Table) -> pa.Table:
        versions = versions.sort_by([("day", "ascending"), ("dt", "ascending")])
        dates, days = (versions[name].cast(pa.int32()).to_numpy() for name in ("dt", "day"))
        rows = rows_as_known(dates, days, versions["price"].to_numpy(), versions["volume"].to_numpy())
        ticker = pa.array([versions["ticker_id"][0].as_py()] * len(rows["asof_date"]), pa.int64())
        dated = lambda name: pa.array(rows[name], pa.int32()).cast(pa.date32())
        columns = [dated(name) if kind == "date" else pa.array(rows[name], from_pandas=True) for name, kind in kinds.items()]
        return pa.table([ticker, *columns], names=["ticker_id", *kinds])

    kinds = {"asof_date": "date", **dict.fromkeys((*FEATURES, "y_price_next"), "double")}
    if with_days:
        kinds |= {"arrived": "date", "labelled": "date"}
    schema = ", ".join(["ticker_id long", *(f"{name} {kind}" for name, kind in kinds.items())])
    return daily_versions(feed, tickers).groupBy("ticker_id").applyInArrow(follow, schema)
