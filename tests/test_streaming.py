"""Streaming results do not depend on batch boundaries or restarts."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from barwise.plans.common import given, reference_sql, warehouse_from
from barwise.plans.ingest import bars_with_symbols
from barwise.sources import Warehouse
from barwise.streaming.bars import latest_bar_stream, load_count_stream, upsert_bar_stream
from tests.helpers import assert_same_rows

PARTS = 3


def land(spark, small_dir, name, root, order_col, newest_first=False):
    """The table's rows written as PARTS files by time, oldest first unless ``newest_first``."""
    df = given(spark, small_dir, name)
    micros = F.unix_micros(order_col)
    lo, hi = df.agg(F.min(micros), F.max(micros)).first()
    step = (hi - lo) // PARTS + 1
    paths = []
    for i in (reversed(range(PARTS)) if newest_first else range(PARTS)):
        path = f"{root}/part={i}"
        df.where((micros >= lo + i * step) & (micros < lo + (i + 1) * step)).coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def sql(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["ticker_list", "tickers", "ohlcv_daily", "bar_feed", "bar_text_feed"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return lambda name: con.sql(reference_sql(name)).fetchall()


def test_bar_upserts_write_delivered_bars_only(spark, small_dir):
    wh = warehouse_from(spark, small_dir, ["tickers", "ohlcv_daily"], "stream-test")
    land(spark, small_dir, "bar_feed", f"{wh.root}/_landing", "fetched_at")
    upsert_bar_stream(wh, given(spark, small_dir, "ticker_list"), f"{wh.root}/_landing/part=*/*.parquet", f"{wh.root}/_checkpoints/bars", max_files=1)
    written = spark.read.parquet(f"{wh.root}/ohlcv_daily/data-*/year=*").join(wh.read("tickers"), "ticker_id").select("symbol", "dt")
    delivered = given(spark, small_dir, "bar_feed").select("symbol", F.to_date("bar_date").alias("dt"))
    assert written.count() > 0 and written.join(delivered, ["symbol", "dt"], "left_anti").isEmpty()


def test_latest_bars_and_counts_in_small_batches(spark, small_dir, sql):
    wh = Warehouse.scratch(spark, "stream-small")
    land(spark, small_dir, "bar_feed", f"{wh.root}/_landing", "fetched_at")
    src = f"{wh.root}/_landing/part=*/*.parquet"
    latest = latest_bar_stream(wh, src, f"{wh.root}/_checkpoints/latest", max_files=1)
    assert_same_rows([tuple(r) for r in latest.collect()], sql("stream_latest_bars"))
    counts = load_count_stream(wh, src, f"{wh.root}/_checkpoints/counts", max_files=1)
    assert_same_rows([tuple(r) for r in counts.collect()], sql("stream_load_counts"))


def test_latest_bars_survive_a_stopped_write(spark, small_dir, sql, monkeypatch):
    wh = Warehouse.scratch(spark, "stream-stopped")
    land(spark, small_dir, "bar_feed", f"{wh.root}/_landing", "fetched_at")
    run = lambda: latest_bar_stream(wh, f"{wh.root}/_landing/part=*/*.parquet", f"{wh.root}/_checkpoints/latest", max_files=1)
    write, written = wh._write, []

    def stop_in_third_batch(spec, df):
        written.append(write(spec, df))
        if len(written) == 4:  # the first creates the table
            raise OSError("stopped for the test")
        return written[-1]

    with monkeypatch.context() as patched:
        patched.setattr(wh, "_write", stop_in_third_batch)
        with pytest.raises(Exception, match="stopped for the test"):
            run()
    assert_same_rows([tuple(r) for r in run().collect()], sql("stream_latest_bars"))


def test_unstorable_volumes_don_t_depend_on_how_batches_are_cut(spark, small_dir, tmp_path):
    # Made up for the test: the second bar's latest delivery has an infinite volume.
    at = lambda day, hour: (dt.datetime(2025, 12, day), dt.datetime(2025, 12, day, hour, tzinfo=dt.timezone.utc))
    found = []
    for name, cuts in (("one", [[0, 1, 2]]), ("two", [[0, 1], [2]])):
        rows = [("NEWSYM", *at(1, 9), 5.0), ("NEWSYM", *at(2, 9), 7.0), ("NEWSYM", *at(2, 12), float("inf"))]
        wh = warehouse_from(spark, small_dir, ["tickers", "ohlcv_daily"], f"unstorable-{name}")
        listed = spark.createDataFrame([(1, "NEWSYM")], "position bigint, symbol string")
        for i, cut in enumerate(cuts):
            feed = spark.createDataFrame([rows[r] for r in cut], "symbol string, bar_date timestamp_ntz, fetched_at timestamp, volume double")
            given_feed = spark.read.parquet(f"{small_dir}/bar_feed.parquet").limit(0)
            given_feed.unionByName(feed, allowMissingColumns=True).coalesce(1).write.parquet(str(tmp_path / name / f"part={i}"))
            upsert_bar_stream(wh, listed, str(tmp_path / name / "part=*/*.parquet"), str(tmp_path / f"{name}-checkpoint"))
        found.append(sorted((r["dt"], r["volume"]) for r in bars_with_symbols(wh).where("symbol = 'NEWSYM'").collect()))
        assert wh.report_log("unstorable_deliveries").count() == 1
    assert found == [[(dt.date(2025, 12, 1), 5), (dt.date(2025, 12, 2), 7)]] * 2
