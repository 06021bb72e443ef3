"""Queries without exact SQL, checked against brute force on the small tables."""

import datetime as dt
import math

import duckdb
import numpy as np
import pytest

from barwise.plans import checks
from barwise.plans.common import reference_sql


def con_for(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["ohlcv_daily", "bar_feed", "training_dataset", "tickers", "predictions_daily"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_volume_quantiles_are_within_the_rank_error(spark, small_dir):
    con = con_for(small_dir)
    got = {r["ticker_id"]: r for r in checks.approx_volume_quantiles(spark, small_dir).collect()}
    vols = {}
    for tid, v in con.sql("SELECT ticker_id, volume FROM ohlcv_daily WHERE volume IS NOT NULL").fetchall():
        vols.setdefault(tid, []).append(v)
    assert set(got) == set(vols)
    for tid, values in vols.items():
        values.sort()
        n = len(values)
        assert got[tid]["n"] == n
        for q, col in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            est = got[tid][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, f"{est} is not a volume of ticker {tid}"
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1
