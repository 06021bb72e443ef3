"""Property tests: random histories against a brute-force feature definition."""

import datetime as dt
import statistics

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barwise.operators.features import trainable_rows
from barwise.operators.merge import ticker_date_id, upsert
from barwise.schemas import OHLCV_DAILY

START = dt.date(2024, 1, 1)

prices = st.one_of(st.none(), st.just(0.0), st.floats(min_value=1, max_value=500, allow_nan=False))
volumes = st.one_of(st.just(1000), st.integers(min_value=0, max_value=10**7))
histories = st.dictionaries(
    keys=st.integers(min_value=1, max_value=3),
    values=st.lists(st.tuples(st.integers(min_value=1, max_value=4), prices, volumes), min_size=0, max_size=30),
    max_size=3,
)


def brute_force(history):
    """The feature definitions written out row by row for one ticker's bars in date order."""
    out = []
    n = len(history)
    for i, (d, px, vol) in enumerate(history):
        prev = history[i - 1] if i > 0 else None
        nxt = history[i + 1] if i + 1 < n else None
        frame5 = [p for _, p, _ in history[max(0, i - 4): i + 1] if p is not None]
        frame20 = history[max(0, i - 19): i + 1]
        px20 = [p for _, p, _ in frame20 if p is not None]
        vol20 = [float(v) for _, _, v in frame20]
        lag, label = (prev[1] if prev else None), (nxt[1] if nxt else None)
        ma20 = statistics.fmean(px20) if px20 else None
        if lag is None or label is None or ma20 is None:
            continue
        ma5 = statistics.fmean(frame5) if frame5 else None
        sd = statistics.stdev(vol20) if len(vol20) > 1 else None
        z = (vol - statistics.fmean(vol20)) / sd if sd else None
        out.append({
            "asof_date": d, "lag_close_1": lag, "ma_5": ma5, "ma_20": ma20,
            "ma_gap": None if ma5 is None else ma5 - ma20,
            "std_20": statistics.stdev(px20) if len(px20) > 1 else None,
            "lag_vol_1": float(prev[2]), "vol_z20": z, "y_price_next": label,
        })
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(histories)
def test_features_match_the_definition(spark, hist):
    rows, expected = [], {}
    for tid, steps in hist.items():
        day, bars = START, []
        for gap, px, vol in steps:
            day = day + dt.timedelta(days=gap)
            bars.append((day, px, vol))
            rows.append((tid, day, px, vol))
        for r in brute_force(bars):
            expected[(tid, r["asof_date"])] = r
    df = spark.createDataFrame(rows, "ticker_id bigint, dt date, adj_close double, volume bigint").repartition(3)
    got = {(r["ticker_id"], r["asof_date"]): r for r in trainable_rows(df).collect()}
    assert set(got) == set(expected)
    for key, want in expected.items():
        for col, value in want.items():
            if col != "asof_date":
                assert close(got[key][col], value), (key, col, got[key][col], value)


keys = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 9)), min_size=1, max_size=12, unique=True)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys, keys, st.floats(min_value=1, max_value=100, allow_nan=False))
def test_upserts_are_idempotent_and_keep_ids(spark, stored_keys, batch_keys, price):
    def frame(ks, value, with_id):
        rows = [(i + 1, t, START + dt.timedelta(days=d), value) for i, (t, d) in enumerate(ks)]
        df = spark.createDataFrame(rows, "id bigint, ticker_id bigint, dt date, close double").select(
            "id", "ticker_id", "dt",
            *[F.col("close").alias(c) for c in ["open", "high", "low", "close", "adj_close"]],
            F.lit(1).cast("bigint").alias("volume"), F.lit("s").alias("source"),
        )
        return df if with_id else df.drop("id")

    stored = frame(stored_keys, 1.0, True)
    batch = frame(batch_keys, price, False)
    values = ["open", "high", "low", "close", "adj_close", "volume", "source"]
    once = upsert(stored, batch, ["ticker_id", "dt"], values, OHLCV_DAILY, ticker_date_id())
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = upsert(once, batch, ["ticker_id", "dt"], values, OHLCV_DAILY, ticker_date_id())
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    ids = {(r["ticker_id"], r["dt"]): r["id"] for r in once.collect()}
    assert len(set(ids.values())) == len(ids) == len(set(stored_keys) | set(batch_keys))
    for i, (t, d) in enumerate(stored_keys):
        assert ids[(t, START + dt.timedelta(days=d))] == i + 1


PLAIN = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
# Characters of made-up measure text: digits, signs, points, exponents, separators,
# letters of junk values and several kinds of Unicode white space.
ALPHABET = "0123456789+-.eE,NaN/x \t\n\u00a0\u3000\u2003"
measure_texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=8))


def python_measure(text):
    """The readable rule and value written out in Python."""
    import re

    if text is None:
        return True, 0.0
    trimmed = text.strip(" \t\n\r\x0b\x0c\u00a0\u3000\u2003")
    if trimmed in ("", "NaN"):
        return True, 0.0
    if re.fullmatch(PLAIN, trimmed):
        return True, float(trimmed)
    return False, None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(measure_texts, min_size=1, max_size=40))
def test_measure_parsing_matches_the_rule(spark, texts):
    from barwise.functions import is_readable_measure, parse_measure

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", is_readable_measure("t").alias("ok"), parse_measure("t").alias("v")).collect()
    for row in got:
        ok, value = python_measure(row["t"])
        assert row["ok"] == ok, row
        if ok:
            assert row["v"] == pytest.approx(value), row
        else:
            assert row["v"] is None, row


# Made-up symbol-list entries: letters of both cases, suffix characters and white space.
symbol_texts = st.one_of(st.none(), st.text(alphabet="aAbBqQ.-1 \t\n ", max_size=6))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(symbol_texts, min_size=0, max_size=30))
def test_universe_matches_python_cleaning(spark, entries):
    from barwise.operators.universe import clean_universe

    df = spark.createDataFrame([(i, s) for i, s in enumerate(entries)], "position bigint, symbol string")
    want = {}
    for i, s in enumerate(entries):
        if s is None:
            continue
        t = s.strip(" \t\n ")
        if t and t not in want:
            want[t] = i
    assert {r["symbol"]: r["position"] for r in clean_universe(df).collect()} == want


date_texts = st.one_of(
    st.none(),
    st.builds(
        lambda y, m, d, tail, pad: f"{pad}{y:04d}-{m:02d}-{d:02d}{tail}{pad}",
        st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32),
        st.sampled_from(["", " 00:00:00", " 00:00:00+09:00", "T00:00:00-05:00", "x"]),
        st.sampled_from(["", " ", "\t"]),
    ),
    st.text(alphabet="0123456789-/ :T", max_size=12),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(date_texts, min_size=1, max_size=30))
def test_leading_dates_match_python(spark, texts):
    import re

    from barwise.functions import leading_date

    def python_date(text):
        if text is None:
            return None
        m = re.match(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text.strip(" \t\n"))
        if not m:
            return None
        try:
            return dt.date(int(m[1]), int(m[2]), int(m[3]))
        except ValueError:
            return None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", leading_date("t").alias("d")).collect():
        assert row["d"] == python_date(row["t"]), row
