"""Plan shapes that matter at scale: skew handling, pushdown and pruning."""

import datetime as dt
import re

from pyspark.sql import functions as F

from barwise.operators import universe as uni
from barwise.operators.deliveries import in_date_window, pick_delivery
from barwise.sources import read_table
from tests.helpers import physical_plan


def skewed_feed(spark, tmp_path):
    """A made-up feed where one symbol delivers 60% of all rows."""
    rows = []
    for i in range(3000):
        sym = "HOT" if i % 5 < 3 else f"S{i % 40}"
        rows.append((sym, dt.datetime(2025, 1, 1 + i % 28), float(i), dt.datetime(2025, 2, 1) + dt.timedelta(seconds=i)))
    df = spark.createDataFrame(rows, "symbol string, bar_date timestamp_ntz, close double, fetched_at timestamp")
    for m in ["open", "high", "low", "adj_close", "volume"]:
        df = df.withColumn(m, F.col("close"))
    path = str(tmp_path / "feed")
    df.write.parquet(path)
    return spark.read.parquet(path)


def test_the_feed_is_reduced_before_any_shuffle_and_dimensions_are_broadcast(spark, tmp_path):
    feed = skewed_feed(spark, tmp_path)
    spark.createDataFrame([(1, "HOT"), (2, "S1")], "position bigint, symbol string").write.parquet(str(tmp_path / "list"))
    universe = uni.clean_universe(spark.read.parquet(str(tmp_path / "list")))
    window = in_date_window(feed, dt.date(2025, 1, 1), dt.date(2025, 1, 28))
    plan = physical_plan(pick_delivery(window.join(universe.select("symbol"), "symbol", "left_semi")))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    # The feed is never exchanged on symbol alone: the only such exchange is the
    # small universe's own distinct, and the feed's exchange on (symbol, dt)
    # follows a partial max_by computed on each map task.
    symbol_only = [l for l in plan.splitlines() if re.search(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", l)]
    assert len(symbol_only) <= 1
    assert re.search(r"Exchange hashpartitioning\(symbol#\d+, dt#\d+", plan)
    assert "partial_max_by" in plan


def test_date_windows_reach_the_scan(spark, small_dir):
    feed = read_table(spark, small_dir, "bar_feed")
    plan = physical_plan(in_date_window(feed, dt.date(2025, 11, 3), dt.date(2025, 11, 3)), "formatted")
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(bar_date,2025-11-03T00:00\).*LessThan\(bar_date,2025-11-04T00:00\)", plan)


def test_feature_scan_reads_four_columns(spark, small_dir):
    from barwise.operators.features import trainable_rows

    plan = physical_plan(trainable_rows(read_table(spark, small_dir, "ohlcv_daily")), "formatted")
    assert "ReadSchema: struct<ticker_id:bigint,dt:date,adj_close:double,volume:bigint>" in plan


def test_warehouse_reads_prune_year_partitions(spark, small_dir):
    from barwise.plans.common import warehouse_from

    wh = warehouse_from(spark, small_dir, ["ohlcv_daily"], "prune-test")
    wh.replace("ohlcv_daily", wh.read("ohlcv_daily"))
    files = wh.read("ohlcv_daily", years=[2025]).inputFiles()
    assert files and all("year=2025" in f for f in files)
