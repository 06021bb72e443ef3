import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise.operators.features import trainable_rows
from barwise.plans.common import midnight_utc
from barwise.plans.training import restate_adjusted_history, restate_history
from barwise.schemas import BAR_FEED, OHLCV_DAILY, TRAINING_DATASET
from barwise.sources import Warehouse
from tests.helpers import assert_same_rows

DAY = dt.date(2025, 1, 1)
EVENTS = {40: 0.9, 44: 0.8}  # made up for the test: factors by day; the split of day 20 was withdrawn


def adjusted(bar, known):
    """A bar's adjusted close once the events up to a day have happened."""
    value = 100.0 + bar
    for day, factor in EVENTS.items():
        value *= factor if bar < day <= known else 1.0
    return value


@pytest.fixture
def store(spark):
    """Fifty bars stored the day after each, of which every day's delivery repeats the last five from day 15 on."""
    at = lambda bar: dt.datetime.combine(DAY + dt.timedelta(days=bar), dt.time())
    bars = [(i * 50 + bar + 1, i, DAY + dt.timedelta(days=bar), *[100.0 + bar] * 4, adjusted(bar, bar + 1), 10 + bar % 3, "yfinance") for i in (1, 2) for bar in range(50)]
    feed = [
        ("A", at(bar), *[100.0 + bar] * 4, adjusted(bar, day), 1.0, 5.0 if bar in EVENTS else 0.0, 2.0 if bar == 20 and day == 21 else 0.0, at(day).replace(tzinfo=dt.timezone.utc), "made-up")
        for day in range(15, 47) for bar in range(day - 5, day + 1)
    ]
    wh = Warehouse.scratch(spark, "restate")
    wh.create("tickers", spark.createDataFrame([(1, "A", None, None, None), (2, "B", None, None, None)], wh_schema()))
    wh.create("ohlcv_daily", spark.createDataFrame(bars, OHLCV_DAILY))
    wh.create("training_dataset", spark.createDataFrame([], TRAINING_DATASET))
    return wh, spark.createDataFrame(feed, BAR_FEED)


def wh_schema():
    return "ticker_id long, symbol string, name string, exchange string, currency string"


def closes(wh, ticker):
    return [r.adj_close for r in wh.read("ohlcv_daily").where(F.col("ticker_id") == ticker).orderBy("dt").collect()]


def test_adjustments_reach_bars_that_are_not_delivered_again(store):
    wh, feed = store
    other = closes(wh, 2)
    report = restate_history(wh, feed, midnight_utc(DAY)).collect()
    assert [(r.symbol, r.events, r.training_rows) for r in report] == [("A", 2, 48)]
    assert closes(wh, 1) == pytest.approx([adjusted(bar, 50) for bar in range(50)]) and closes(wh, 2) == other
    training = wh.read("training_dataset").drop("id", "created_at").collect()
    assert_same_rows([tuple(r) for r in training], [tuple(r) for r in trainable_rows(wh.read("ohlcv_daily").where("ticker_id = 1")).collect()])
    after = closes(wh, 1)
    assert restate_history(wh, feed, midnight_utc(DAY)).count() == 0 and closes(wh, 1) == after


def test_a_stop_between_the_tables_leaves_both_as_they_were(store, monkeypatch):
    wh, feed = store
    before, save = closes(wh, 1), wh._save

    def stop(content, *parts):
        if parts[0] in ("training_dataset", "_commits"):
            raise OSError("stopped for the test")
        return save(content, *parts)

    monkeypatch.setattr(wh, "_save", stop)
    with pytest.raises(OSError):
        restate_history(wh, feed, midnight_utc(DAY))
    assert closes(wh, 1) == before and wh.read("training_dataset").count() == 0
    monkeypatch.undo()
    assert restate_history(wh, feed, midnight_utc(DAY)).count() == 1
    assert closes(wh, 1) == pytest.approx([adjusted(bar, 50) for bar in range(50)]) and wh.read("training_dataset").count() == 48


def test_given_tables(spark, small_dir):
    rows = restate_adjusted_history(spark, small_dir).collect()
    assert all(r.restated > 0 and r.events > 0 for r in rows)
