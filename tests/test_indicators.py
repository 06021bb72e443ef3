import datetime as dt
import math

from barwise.operators.indicators import technical_indicators
from tests.helpers import assert_same_rows

DAY = dt.date(2025, 1, 1)


def step_by_step(prices):
    fast = slow = prices[0]
    signal, gain, loss, rows = 0.0, None, None, []
    for i, price in enumerate(prices):
        fast, slow = fast + 2 / 13 * (price - fast), slow + 2 / 27 * (price - slow)
        signal += 2 / 10 * (fast - slow - signal)
        if i:
            up, down = max(price - prices[i - 1], 0), max(prices[i - 1] - price, 0)
            gain, loss = (up, down) if i == 1 else (gain + (up - gain) / 14, loss + (down - loss) / 14)
        rows.append((fast, slow, fast - slow, signal, 100 * gain / (gain + loss) if i and gain + loss else None))
    return rows


def test_indicators_follow_every_price(spark):
    wave = [50 + 10 * math.sin(i / 3) + i % 5 for i in range(300)]
    histories = {1: wave, 2: [7.0] * 4 + [0.0, 8.0], 3: [5.0]}
    bars = [(t, DAY + dt.timedelta(days=2 * i), p) for t, prices in histories.items() for i, p in enumerate(prices)]
    skipped = [(1, DAY + dt.timedelta(days=5), None), (2, DAY + dt.timedelta(days=3), math.nan), (4, DAY, None)]
    found = technical_indicators(spark.createDataFrame(bars[::-1] + skipped, "ticker_id long, dt date, adj_close double")).collect()
    expected = [row for prices in histories.values() for row in step_by_step(prices)]
    assert_same_rows([tuple(r) for r in found], [(t, day, *row) for (t, day, _), row in zip(bars, expected)])
    assert technical_indicators(spark.createDataFrame([], "ticker_id long, dt date, adj_close double")).count() == 0
