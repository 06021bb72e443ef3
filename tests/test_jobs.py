"""Jobs on a warehouse: reruns change nothing, only touched partitions are rewritten."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise.operators import universe as uni
from barwise.plans import evaluation, ingest, maintenance, training
from barwise.plans.common import given, midnight_utc, warehouse_from
from barwise.sources import Warehouse


def snapshot(wh, name):
    return sorted(map(tuple, wh.read(name).collect()), key=str)


@pytest.fixture()
def wh(spark, small_dir):
    return warehouse_from(spark, small_dir, ["tickers", "ohlcv_daily", "training_dataset", "predictions_daily"], "test")


def test_backfill_twice_changes_nothing(spark, small_dir, wh):
    as_of = ingest.default_as_of(spark, small_dir)
    lists, feed = given(spark, small_dir, "ticker_list"), given(spark, small_dir, "bar_feed")
    first = ingest.backfill(wh, lists, feed, as_of)
    bars, tickers = snapshot(wh, "ohlcv_daily"), snapshot(wh, "tickers")
    second = ingest.backfill(wh, lists, feed, as_of)
    assert snapshot(wh, "ohlcv_daily") == bars and snapshot(wh, "tickers") == tickers
    assert first.rows_attempted > 0 and second.rows_attempted == 0
    statuses = {r["status"] for r in second.report.collect()}
    assert "loaded" not in statuses


def test_daily_upsert_twice_changes_nothing_and_keeps_ids(spark, small_dir, wh):
    ds = ingest.default_ds(spark, small_dir)
    before = {(r["ticker_id"], r["dt"]): r["id"] for r in wh.read("ohlcv_daily").collect()}
    lists, feed = given(spark, small_dir, "ticker_list"), given(spark, small_dir, "bar_feed")
    ingest.daily_upsert(wh, lists, feed, ds)
    once = snapshot(wh, "ohlcv_daily")
    ingest.daily_upsert(wh, lists, feed, ds)
    assert snapshot(wh, "ohlcv_daily") == once
    after = {(r["ticker_id"], r["dt"]): r["id"] for r in wh.read("ohlcv_daily").collect()}
    assert all(after[k] == v for k, v in before.items())
    assert len(set(after.values())) == len(after)


def test_daily_upsert_writes_only_the_touched_year(spark, small_dir, wh):
    ingest.daily_upsert(wh, given(spark, small_dir, "ticker_list"), given(spark, small_dir, "bar_feed"), dt.date(2025, 10, 31))
    files = wh.read("ohlcv_daily").inputFiles()
    assert {f.split("year=")[1][:4] for f in files if wh.root in f} == {"2025"}
    assert any(small_dir in f for f in files)


def test_a_write_that_was_cut_short_changes_nothing(spark, small_dir, wh, monkeypatch):
    before = snapshot(wh, "ohlcv_daily")

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    load = lambda: ingest.daily_upsert(wh, given(spark, small_dir, "ticker_list"), given(spark, small_dir, "bar_feed"), dt.date(2025, 11, 4))
    with monkeypatch.context() as patched:
        patched.setattr(wh, "_record", stop)
        with pytest.raises(KeyboardInterrupt):
            load()
    assert snapshot(wh, "ohlcv_daily") == before
    load()
    assert len(snapshot(wh, "ohlcv_daily")) > len(before)


def test_run_log_keeps_the_rows_of_every_call(spark, small_dir):
    store = Warehouse.scratch(spark, "log-test")
    rows = [evaluation.run_log(spark, small_dir, store).collect() for _ in range(2)]
    log = store.report_log("run_log").collect()
    assert len(log) == 2 * len(rows[0]) and {r["run_id"] for r in log} == {r["run_id"] for r in rows[0]}


def test_empty_batch_writes_nothing(spark, small_dir, wh):
    bars = snapshot(wh, "ohlcv_daily")
    result = ingest.daily_upsert(
        wh, given(spark, small_dir, "ticker_list"), given(spark, small_dir, "bar_feed"), dt.date(2001, 1, 1)
    )
    assert not result.wrote and snapshot(wh, "ohlcv_daily") == bars


def test_training_rebuild_keeps_created_at_and_is_idempotent(spark, small_dir, wh):
    stored = {(r["ticker_id"], r["asof_date"]): (r["id"], r["created_at"]) for r in wh.read("training_dataset").collect()}
    ts = midnight_utc(dt.date(2030, 1, 1))
    training.rebuild_training(wh, ts)
    once = snapshot(wh, "training_dataset")
    for r in wh.read("training_dataset").collect():
        key = (r["ticker_id"], r["asof_date"])
        if key in stored:
            assert (r["id"], r["created_at"]) == stored[key]
        else:
            assert r["created_at"].year == 2030
    training.rebuild_training(wh, ts)
    assert snapshot(wh, "training_dataset") == once


def test_incremental_refresh_touches_only_changed_tickers(spark, small_dir, wh):
    ds = dt.date(2025, 10, 31)
    before = {(r["ticker_id"], r["asof_date"]): tuple(r) for r in wh.read("training_dataset").collect()}
    result = ingest.daily_upsert(wh, given(spark, small_dir, "ticker_list"), given(spark, small_dir, "bar_feed"), ds)
    changed = {r["ticker_id"] for r in result.batch.collect()}
    rows = training.refresh_training(wh, result.batch.select("ticker_id"), midnight_utc(ds))
    assert {r["ticker_id"] for r in rows.collect()} <= changed
    after = {(r["ticker_id"], r["asof_date"]): tuple(r) for r in wh.read("training_dataset").collect()}
    for key, row in before.items():
        if key[0] not in changed:
            assert after[key] == row
    # Refreshed rows equal a full rebuild's values for the same keys.
    full = {
        (r["ticker_id"], r["asof_date"]): r
        for r in training._trainable_rows(wh.read("ohlcv_daily")).collect()
    }
    for r in rows.collect():
        f = full[(r["ticker_id"], r["asof_date"])]
        assert r["y_price_next"] == pytest.approx(f["y_price_next"]) and (r["ma_20"] == pytest.approx(f["ma_20"]))


def test_delete_tickers_empties_every_table_of_removed_ids(spark, small_dir, wh):
    universe = uni.clean_universe(given(spark, small_dir, "ticker_list"))
    removed = {r["ticker_id"] for r in uni.removed_tickers(universe, wh.read("tickers")).collect()}
    report = {r["table_name"]: r for r in maintenance.remove_delisted(wh, universe).collect()}
    for name in ["ohlcv_daily", "training_dataset", "predictions_daily"]:
        assert wh.read(name).where(F.col("ticker_id").isin(list(removed))).count() == 0 if removed else True
        assert report[name]["rows_after"] == wh.read(name).count()


def test_create_tables_keeps_existing_rows(spark, small_dir):
    wh = Warehouse.scratch(spark, "create-test")
    assert not wh.exists("tickers")
    assert maintenance.create_missing_tables(wh) == ["tickers", "ohlcv_daily", "training_dataset", "predictions_daily"]
    assert maintenance.create_missing_tables(wh) == []
    seeded = warehouse_from(spark, small_dir, ["tickers"], "create-seeded")
    n = seeded.read("tickers").count()
    maintenance.create_missing_tables(seeded)
    assert seeded.read("tickers").count() == n and seeded.read("ohlcv_daily").count() == 0
