import datetime as dt
import math

from tests.helpers import physical_plan

import pytest

from barwise.operators.features import features_daily, rolling_features, trainable_rows

D = dt.date


def bars(spark, rows):
    """rows: (ticker_id, dt, adj_close, volume); close is deliberately different from adj_close."""
    return spark.createDataFrame(
        [(t, d, a + 1000.0 if a is not None else None, a, v) for t, d, a, v in rows],
        "ticker_id bigint, dt date, close double, adj_close double, volume bigint",
    )


WEEKEND = [
    (1, D(2024, 1, 2), 10.0, 100), (1, D(2024, 1, 3), 12.0, 100), (1, D(2024, 1, 4), 11.0, 100),
    (1, D(2024, 1, 5), 15.0, 400), (1, D(2024, 1, 8), 14.0, 200), (1, D(2024, 1, 9), 18.0, 300),
    (1, D(2024, 1, 10), 16.0, 100),
]
# asof, lag_close_1, ma_5, ma_20, ma_gap, std_20, lag_vol_1, vol_z20, y_price_next
WEEKEND_EXPECTED = [
    (D(2024, 1, 3), 10, 11, 11, 0, 1.414214, 100, None, 11),
    (D(2024, 1, 4), 12, 11, 11, 0, 1.0, 100, None, 15),
    (D(2024, 1, 5), 11, 12, 12, 0, 2.160247, 100, 1.5, 14),
    (D(2024, 1, 8), 15, 12.4, 12.4, 0, 2.073644, 400, 0.153393, 18),
    (D(2024, 1, 9), 14, 14, 13.333333, 0.666667, 2.943920, 200, 0.790569, 16),
]


def _check(row, expected):
    for got, want in zip(row, expected):
        if want is None:
            assert got is None
        elif isinstance(want, (int, float)) and not isinstance(want, bool):
            assert got == pytest.approx(want, abs=1e-6)
        else:
            assert got == want


def test_seven_bars_across_a_weekend(spark):
    got = trainable_rows(bars(spark, WEEKEND)).orderBy("asof_date").collect()
    assert len(got) == 5
    for row, want in zip(got, WEEKEND_EXPECTED):
        _check(tuple(row)[1:], want)


def test_ramp_full_frames_and_min_periods(spark):
    ramp = [(2, D(2024, 1, 1) + dt.timedelta(days=i), float(i), 100 * i) for i in range(1, 26)]
    df = bars(spark, ramp)
    rows = {r["asof_date"]: r for r in trainable_rows(df).collect()}
    assert len(rows) == 23
    assert trainable_rows(df, min_periods=20).count() == 5
    for i in range(20, 25):
        r = rows[D(2024, 1, 1) + dt.timedelta(days=i)]
        assert r["ma_5"] == pytest.approx(i - 2)
        assert r["ma_20"] == pytest.approx(i - 9.5)
        assert r["ma_gap"] == pytest.approx(7.5)
        assert r["std_20"] == pytest.approx(5.916080, abs=1e-6)
        assert r["vol_z20"] == pytest.approx(1.605793, abs=1e-6)
        assert r["y_price_next"] == pytest.approx(i + 1)


@pytest.mark.parametrize("n,expected", [(0, 0), (1, 0), (2, 0), (3, 1), (7, 5)])
def test_row_count_is_n_minus_two(spark, n, expected):
    rows = [(3, D(2024, 2, 1) + dt.timedelta(days=i), 10.0 + i, 100 + i) for i in range(n)]
    df = bars(spark, rows) if rows else spark.createDataFrame([], "ticker_id bigint, dt date, close double, adj_close double, volume bigint")
    assert trainable_rows(df).count() == expected


def test_stored_null_price_is_skipped_by_means(spark):
    rows = [(4, D(2024, 3, 1), 10.0, 1), (4, D(2024, 3, 2), None, 2), (4, D(2024, 3, 3), 12.0, 3)]
    got = trainable_rows(bars(spark, rows)).collect()
    # Only the middle bar has both a previous price (10) and a label (12).
    assert len(got) == 1
    r = got[0]
    assert r["ma_5"] == pytest.approx(10.0) and r["std_20"] is None and r["y_price_next"] == 12.0


def test_zero_filled_price_enters_the_means(spark):
    rows = [(5, D(2024, 3, 1), 10.0, 1), (5, D(2024, 3, 2), 0.0, 2), (5, D(2024, 3, 3), 12.0, 3)]
    r = trainable_rows(bars(spark, rows)).collect()[0]
    assert r["ma_5"] == pytest.approx(5.0) and r["std_20"] == pytest.approx(7.071068, abs=1e-6)


def test_constant_volume_gives_null_z_score_and_keeps_the_row(spark):
    rows = [(6, D(2024, 4, 1) + dt.timedelta(days=i), 10.0 + i, 500) for i in range(6)]
    got = trainable_rows(bars(spark, rows)).collect()
    assert len(got) == 4 and all(r["vol_z20"] is None for r in got)


def test_tickers_are_independent_and_order_free(spark):
    ramp = [(2, D(2024, 1, 1) + dt.timedelta(days=i), float(i), 100 * i) for i in range(1, 26)]
    both = bars(spark, list(reversed(WEEKEND + ramp))).repartition(3)
    alone = trainable_rows(bars(spark, WEEKEND)).unionByName(trainable_rows(bars(spark, ramp)))
    assert sorted(map(tuple, trainable_rows(both).collect())) == sorted(map(tuple, alone.collect()))


def test_a_later_bar_changes_no_earlier_feature(spark):
    base = features_daily(bars(spark, WEEKEND[:-1])).collect()
    more = {r["dt"]: r for r in features_daily(bars(spark, WEEKEND)).collect()}
    for r in base:
        assert tuple(r) == tuple(more[r["dt"]])


def test_features_daily_keeps_the_newest_bar(spark):
    got = features_daily(bars(spark, WEEKEND)).collect()
    assert len(got) == 7 and max(r["dt"] for r in got) == D(2024, 1, 10)
    assert not math.isnan(max(r["ma_5"] for r in got))


def test_feature_plan_has_one_exchange_and_no_python(spark):
    plan = physical_plan(rolling_features(bars(spark, WEEKEND)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Window [") == 1
    assert "Python" not in plan
