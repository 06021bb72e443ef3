import datetime as dt

from pyspark.sql import functions as F

from barwise.operators import universe as uni
from barwise.operators.merge import dedupe_by, insert_absent, ticker_date_id, upsert, upsert_few
from barwise.schemas import OHLCV_DAILY, TRAINING_DATASET
from tests.helpers import assert_same_rows

D = dt.date
VALUES = ["open", "high", "low", "close", "adj_close", "volume", "source"]


def stored(spark):
    return spark.createDataFrame(
        [(10, 1, D(2024, 1, 1), 10.0, 100, "yfinance"), (11, 1, D(2024, 1, 2), 11.0, 100, "yfinance")],
        "id bigint, ticker_id bigint, dt date, close double, volume bigint, source string",
    ).select("id", "ticker_id", "dt", *[F.col("close").alias(p) for p in ["open", "high", "low", "close", "adj_close"]], "volume", "source")


def batch(spark, rows=None):
    rows = rows or [(1, D(2024, 1, 2), 99.0, 1), (1, D(2024, 1, 3), 12.0, 2)]
    return spark.createDataFrame(rows, "ticker_id bigint, dt date, close double, seq int").select(
        "ticker_id", "dt", *[F.col("close").alias(p) for p in ["open", "high", "low", "close", "adj_close"]],
        F.lit(5).cast("bigint").alias("volume"), F.lit("other").alias("source"), "seq",
    )


def closes(df):
    return [r["close"] for r in df.orderBy("dt").collect()]


def test_insert_keeps_stored_rows(spark):
    old = stored(spark)
    got = insert_absent(old, batch(spark).drop("seq"), ["ticker_id", "dt"], OHLCV_DAILY, ticker_date_id())
    assert closes(got) == [10.0, 11.0, 12.0]


def test_upsert_replaces_measures_and_keeps_ids(spark):
    old = stored(spark)
    got = upsert(old, batch(spark).drop("seq"), ["ticker_id", "dt"], VALUES, OHLCV_DAILY, ticker_date_id())
    rows = {r["dt"]: r for r in got.collect()}
    assert closes(got) == [10.0, 99.0, 12.0]
    assert rows[D(2024, 1, 2)]["id"] == 11 and rows[D(2024, 1, 2)]["source"] == "other"
    assert rows[D(2024, 1, 3)]["id"] > 11


def test_merges_are_idempotent(spark):
    old = stored(spark)
    b = batch(spark).drop("seq")
    first = upsert(old, b, ["ticker_id", "dt"], VALUES, OHLCV_DAILY, ticker_date_id())
    first = spark.createDataFrame(first.collect(), first.schema)
    second = upsert(first, b, ["ticker_id", "dt"], VALUES, OHLCV_DAILY, ticker_date_id())
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    ins = insert_absent(first, b, ["ticker_id", "dt"], OHLCV_DAILY, ticker_date_id())
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, ins.collect()))


def test_repeated_keys_resolve_by_order(spark):
    b = batch(spark, [(1, D(2024, 1, 3), 12.0, 1), (1, D(2024, 1, 3), 13.0, 2)])
    assert dedupe_by(b, ["ticker_id", "dt"], "seq", keep="first").collect()[0]["close"] == 12.0
    assert dedupe_by(b, ["ticker_id", "dt"], "seq", keep="last").collect()[0]["close"] == 13.0


def test_incoming_null_overwrites_and_created_at_stays(spark):
    old = spark.createDataFrame(
        [(1, 1, D(2024, 1, 5), 1.5, dt.datetime(2024, 1, 6, tzinfo=dt.timezone.utc))],
        "id bigint, ticker_id bigint, asof_date date, vol_z20 double, created_at timestamp",
    )
    for f in ["lag_close_1", "ma_5", "ma_20", "ma_gap", "std_20", "lag_vol_1", "y_price_next"]:
        old = old.withColumn(f, F.lit(1.0))
    new = old.drop("id", "created_at").withColumn("vol_z20", F.lit(None).cast("double"))
    values = ["lag_close_1", "ma_5", "ma_20", "ma_gap", "std_20", "lag_vol_1", "vol_z20", "y_price_next"]
    got = upsert(old, new, ["ticker_id", "asof_date"], values, TRAINING_DATASET, F.lit(99).cast("bigint"),
                 defaults={"created_at": F.current_timestamp()}).collect()[0]
    assert got["vol_z20"] is None and got["id"] == 1
    assert got["created_at"].replace(tzinfo=None) == dt.datetime(2024, 1, 6)


def test_registration_keeps_existing_ids_and_details(spark):
    tickers = spark.createDataFrame([(5, "MSFT", "Micro", None, None)], "ticker_id bigint, symbol string, name string, exchange string, currency string")
    universe = uni.clean_universe(spark.createDataFrame([(3, "MSFT"), (7, "AAA"), (9, "msft")], "position bigint, symbol string"))
    got = {r["symbol"]: r for r in uni.register_tickers(universe, tickers).collect()}
    assert got["MSFT"]["ticker_id"] == 5 and got["MSFT"]["name"] == "Micro"
    assert 5 < got["AAA"]["ticker_id"] < got["msft"]["ticker_id"]
    again = uni.register_tickers(universe, uni.register_tickers(universe, tickers))
    assert again.count() == 3


def test_resolve_strict_names_the_unresolved_symbol(spark):
    import pytest

    tickers = spark.createDataFrame([(5, "MSFT")], "ticker_id bigint, symbol string")
    universe = uni.clean_universe(spark.createDataFrame([(1, "MSFT"), (2, "ZZZ")], "position bigint, symbol string"))
    assert {r["symbol"]: r["ticker_id"] for r in uni.resolve_ticker_ids(universe, tickers).collect()} == {"MSFT": 5, "ZZZ": None}
    with pytest.raises(Exception, match="ZZZ"):
        uni.resolve_ticker_ids(universe, tickers, strict=True).collect()


def test_repeats_without_an_order_fail(spark):
    import pytest

    b = batch(spark, [(1, D(2024, 1, 3), 12.0, 1), (1, D(2024, 1, 3), 13.0, 2)]).drop("seq")
    with pytest.raises(Exception, match="repeated key"):
        dedupe_by(b, ["ticker_id", "dt"], None).collect()
    single = batch(spark, [(1, D(2024, 1, 3), 12.0, 1), (1, D(2024, 1, 4), 13.0, 2)]).drop("seq")
    assert dedupe_by(single, ["ticker_id", "dt"], None).count() == 2


def test_small_batches_merge_like_large_ones(spark):
    rows = batch(spark, [(1, D(2024, 1, 2), None, 1), (1, D(2024, 1, 3), 12.0, 2), (None, D(2024, 1, 2), 5.0, 3)]).drop("seq")
    args = (["ticker_id", "dt"], VALUES, OHLCV_DAILY, ticker_date_id())
    assert_same_rows([tuple(r) for r in upsert_few(stored(spark), rows, *args).collect()], [tuple(r) for r in upsert(stored(spark), rows, *args).collect()])
