import datetime as dt
import os

import pytest

from barwise.plans import ingest
from barwise.plans.common import given, warehouse_from
from barwise.schemas import STORED
from barwise.sources import Warehouse, warehouse
from tests.helpers import assert_same_rows

FROM, TO = dt.date(2025, 12, 22), dt.date(2026, 1, 1)


def files_under(root, folder):
    root = root.removeprefix("file:")
    return {os.path.join(at, f) for at, _, names in os.walk(f"{root}/{folder}") for f in names if f.endswith(".parquet")}


def load(spark, folder, wh, keep=3):
    return ingest.load_days(wh, given(spark, folder, "ticker_list"), given(spark, folder, "bar_feed"), FROM, TO, keep)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_only_needed_files_stay_and_versions_keep_their_rows(spark, small_dir):
    every, few = (warehouse_from(spark, small_dir, ["tickers", "ohlcv_daily"], "versions") for _ in range(2))
    all_versions, left = load(spark, small_dir, every, keep=99), load(spark, small_dir, few, keep=2)
    assert len(all_versions) > 4 and all_versions[0] is None and left == dict(list(all_versions.items())[-2:])
    for version in left:
        assert_same_rows(rows_of(few.read("ohlcv_daily", version=version)), rows_of(every.read("ohlcv_daily", version=version)))
    needed = {f.removeprefix("file://").removeprefix("file:") for v in left for f in few.read("ohlcv_daily", version=v).inputFiles()}
    assert files_under(few.root, "ohlcv_daily") == {f for f in needed if few.root.removeprefix("file:") in f}
    assert not files_under(few.root, "_staging")
    at_once = ingest.daily_upsert_range(spark, small_dir, FROM, TO)
    assert_same_rows(rows_of(ingest.bars_with_symbols(few)), rows_of(at_once))


def test_a_stopped_load_leaves_no_files_of_its_own(spark, small_dir, monkeypatch):
    wh = warehouse_from(spark, small_dir, ["tickers", "ohlcv_daily"], "versions")
    record, calls = wh._record, []

    def stop_at_the_third(name, *args, **named):
        calls.append(name)
        if calls.count("ohlcv_daily") == 3:
            raise RuntimeError("stopped before the commit")
        record(name, *args, **named)

    monkeypatch.setattr(wh, "_record", stop_at_the_third)
    with pytest.raises(RuntimeError, match="stopped"):
        load(spark, small_dir, wh, keep=1)
    assert list(wh.versions("ohlcv_daily")) == [0, 2]
    assert len({os.path.dirname(os.path.dirname(f)) for f in files_under(wh.root, "ohlcv_daily")}) == 1
    assert not files_under(wh.root, "_staging")
    assert wh.read("ohlcv_daily").count() >= given(spark, small_dir, "ohlcv_daily").count()


def test_a_load_writes_its_days_only_and_a_later_year_replaces_them(spark, small_dir):
    wh = warehouse_from(spark, small_dir, ["tickers", "ohlcv_daily"], "versions")
    days = [dt.date.fromisoformat(ds) - dt.timedelta(days=1) for ds in load(spark, small_dir, wh, keep=99).values() if ds]
    after = wh.read("ohlcv_daily")
    written = spark.read.parquet(*(f"file://{f}" for f in files_under(wh.root, "ohlcv_daily")))
    assert len(days) > 3 and written.count() == after.where(after.dt.isin(days)).count() < after.count()
    rows = rows_of(after)
    wh.replace_years("ohlcv_daily", wh.read("ohlcv_daily", years=[2025]), [2025])
    assert_same_rows(rows_of(wh.read("ohlcv_daily")), rows)
    load(spark, small_dir, wh, keep=1)
    assert_same_rows(rows_of(wh.read("ohlcv_daily")), rows)


def test_expiry_needs_a_version_to_keep(spark, small_dir):
    with pytest.raises(ValueError):
        warehouse_from(spark, small_dir, ["ohlcv_daily"], "versions").expire("ohlcv_daily", 0)


def bar(ticker_id, day, close, id=None):
    return (id, ticker_id, dt.date.fromisoformat(day), close, close, close, close, close, 1, "made up")


def bars(spark, *rows):
    return spark.createDataFrame(list(rows), STORED["ohlcv_daily"].schema)


@pytest.mark.parametrize("few_bytes", [0, 1 << 20])
def test_added_rows_replace_stored_ones_and_keep_their_ids(spark, monkeypatch, few_bytes):
    monkeypatch.setattr(warehouse, "FEW_BYTES", few_bytes)
    wh = Warehouse.scratch(spark, "added")
    wh.create("ohlcv_daily", bars(spark, bar(1, "2023-05-02", 1.0, 11), bar(1, "2024-05-02", 2.0, 12), bar(2, "2024-05-02", 3.0, 13)))
    assert wh.add("ohlcv_daily", bars(spark, bar(1, "2024-05-02", 4.0, 90), bar(3, "2025-05-02", 5.0, 91))) == {2024: 1, 2025: 1}
    assert wh.add("ohlcv_daily", bars(spark, bar(1, "2024-05-02", 6.0, 92), bar(3, "2024-05-03", 7.0, 93))) == {2024: 2}
    assert wh.add("ohlcv_daily", bars(spark)) == {}
    old, new = bar(1, "2023-05-02", 1.0, 11), bar(3, "2025-05-02", 5.0, 91)
    both = [bar(1, "2024-05-02", 6.0, 12), bar(2, "2024-05-02", 3.0, 13), bar(3, "2024-05-03", 7.0, 93)]
    assert_same_rows(rows_of(wh.read("ohlcv_daily")), [old, *both, new])
    assert_same_rows(rows_of(wh.read("ohlcv_daily", years=[2024])), both)
    assert_same_rows(rows_of(wh.read("ohlcv_daily", from_year=2025)), [new])
    wh.expire("ohlcv_daily", keep=1)
    assert_same_rows(rows_of(wh.read("ohlcv_daily")), [old, *both, new])
    day = dt.date(2024, 5, 2)
    wh.replace_days("ohlcv_daily", bars(spark, bar(1, "2024-05-02", 8.0, 12)), {day: "2024-05-03"}, keep=1)
    assert_same_rows(rows_of(wh.read("ohlcv_daily")), [old, bar(1, "2024-05-02", 8.0, 12), both[2], new])


def test_small_batches_write_their_own_rows_until_a_year_has_many(spark):
    wh = Warehouse.scratch(spark, "added")
    wh.create("ohlcv_daily", bars(spark, *[bar(ticker, "2024-05-02", 1.0, ticker) for ticker in range(1, 41)]))
    written = []
    for close in (2.0, 3.0, 4.0):
        before = files_under(wh.root, "ohlcv_daily")
        ingest.add_bars(wh, bars(spark, bar(1, "2024-05-02", close)), most=3)
        written.append(spark.read.parquet(*(f"file://{f}" for f in files_under(wh.root, "ohlcv_daily") - before)).count())
    assert written == [1, 1, 41]
    assert_same_rows(rows_of(wh.read("ohlcv_daily").where("ticker_id = 1")), [bar(1, "2024-05-02", 4.0, 1)])
    assert wh.add("ohlcv_daily", bars(spark, bar(1, "2024-05-02", 5.0, 1))) == {2024: 1}
