import datetime as dt
import math

import numpy as np
import pytest
from barwise.operators.point_in_time import point_in_time_rows
from barwise.schemas import BAR_FEED
from tests.helpers import assert_same_rows

DAY = dt.datetime(2025, 3, 3)


def delivery(symbol, bar, fetched, price, volume=1.0):
    """A delivery made up for the test: bar and fetch time as days after the first one."""
    at = (DAY + dt.timedelta(days=fetched)).replace(tzinfo=dt.timezone.utc)
    return (symbol, DAY + dt.timedelta(days=bar), None, None, None, None, price, volume, 0.0, 0.0, at, "made-up")


def by_hand(rows):
    """Looks every bar's frame up anew in all deliveries."""
    bars = sorted({r[1] for r in rows})
    known = lambda bar, day: max(((r[10], r[6], r[7]) for r in rows if r[1] == bar and r[10].date() <= day), default=None)
    first = {bar: min(r[10] for r in rows if r[1] == bar).date() for bar in bars}
    found = []
    for bar, following in zip(bars, bars[1:]):
        frame = [v for b in bars if b <= bar and (v := known(b, first[bar]))][-20:]
        price, volume = [v[1] or 0.0 for v in frame], [float(int(v[2] or 0)) for v in frame]
        if len(frame) > 1:
            mean, usual = sum(price) / len(price), sum(volume) / len(volume)
            std, spread = (math.sqrt(sum((x - m) ** 2 for x in xs) / (len(xs) - 1)) for xs, m in ((price, mean), (volume, usual)))
            ma_5 = sum(price[-5:]) / len(price[-5:])
            z = (volume[-1] - usual) / spread if spread else None
            found.append((1, bar.date(), price[-2], ma_5, mean, ma_5 - mean, std, volume[-2], z, known(following, first[following])[1]))
    return found


def test_later_corrections_stay_out(spark):
    rows = [delivery("A", bar, bar + 0.5, 10.0 + bar % 7, 100.0 + bar * bar % 11) for bar in range(40) if bar not in (7, 30)]
    rows += [delivery("A", 7, 20.2, 99.0), delivery("A", 30, 30.9, 5.0), delivery("A", 30, 30.1, 77.0)]  # late; revised within the day
    rows += [delivery("A", bar, bar + 3.5, 50.0 + bar, 7.9) for bar in range(0, 40, 3)]
    rows += [delivery("B", 0, 0, 1.0), delivery("a", 1, 1, 1.0), delivery("C", 0, 0, 1.0)]
    tickers = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "ticker_id long, symbol string")
    found = [tuple(r) for r in point_in_time_rows(spark.createDataFrame(rows, BAR_FEED), tickers).collect()]
    assert_same_rows(found, by_hand([r for r in rows if r[0] == "A"]))
    more = [delivery("A", 5, 60, 1e6), delivery("A", 80, 81, 3.0)]
    after = point_in_time_rows(spark.createDataFrame(rows + more, BAR_FEED), tickers).collect()
    assert {tuple(r) for r in after} >= set(found)


@pytest.mark.parametrize("rows", [[], [delivery("A", 0, 0, None, None)]])
def test_too_few_bars(spark, rows):
    tickers = spark.createDataFrame([(1, "A")], "ticker_id long, symbol string")
    assert point_in_time_rows(spark.createDataFrame(rows, BAR_FEED), tickers).count() == 0
