import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise.functions import backfill_bounds, daily_bounds, leading_date
from barwise.operators import normalize as nrm
from barwise.operators import universe as uni
from barwise.plans.ingest import as_stored_bars, quarantine_failed

D = dt.date


def universe_of(spark, symbols):
    rows = [(i, s) for i, s in enumerate(symbols)]
    return uni.clean_universe(spark.createDataFrame(rows, "position bigint, symbol string"))


def test_symbols_are_trimmed_not_upper_cased(spark):
    got = universe_of(spark, [" AAPL\t", "", "  ", "nvda", None, "AAPL", " MSFT　\n", "True", "None"])
    assert sorted(map(tuple, got.collect())) == [("AAPL", 0), ("MSFT", 6), ("None", 8), ("True", 7), ("nvda", 3)]


def test_empty_universe_gives_no_rows(spark):
    assert universe_of(spark, ["", " ", None]).count() == 0


def vendor_frame(spark, layout="flat"):
    # Made-up vendor bars for the test.
    rows = [("AAPL", dt.datetime(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 1.4, 10.9), ("AAPL", dt.datetime(2024, 1, 3), None, 2.0, 0.5, float("nan"), 1.4, 7.0)]
    flat = spark.createDataFrame(
        rows, "symbol string, Date timestamp_ntz, Open double, High double, Low double, Close double, `Adj Close` double, Volume double"
    ).withColumn("fetched_at", F.lit(dt.datetime(2024, 1, 4)).cast("timestamp"))
    if layout == "flat":
        return flat
    measures = ["Open", "High", "Low", "Close", "Adj Close", "Volume"]
    return flat.select(
        "symbol", "Date", *[F.struct(F.col(f"`{m}`").alias("AAPL"), F.lit(-1.0).alias("MSFT")).alias(m) for m in measures], "fetched_at"
    )


def test_two_level_columns_give_the_flat_bars(spark):
    flat = nrm.normalize_vendor_bars(vendor_frame(spark, "flat")).collect()
    nested = nrm.normalize_vendor_bars(vendor_frame(spark, "two_level")).collect()
    assert sorted(map(tuple, flat)) == sorted(map(tuple, nested))


def test_missing_measures_become_zero_and_dates_are_wall_clock(spark):
    got = nrm.normalize_vendor_bars(vendor_frame(spark)).orderBy("dt").collect()
    assert [r["dt"] for r in got] == [D(2024, 1, 2), D(2024, 1, 3)]
    assert got[1]["open"] == 0.0 and got[1]["close"] == 0.0 and got[0]["volume"] == 10.9


def test_first_of_repeated_columns_wins(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "Close double, c2 double").toDF("Close", "Close")
    assert nrm.drop_duplicate_columns(df).collect()[0]["Close"] == 1.0


def test_absent_adj_close_is_zero_and_extra_columns_drop(spark):
    df = vendor_frame(spark).drop("Adj Close").withColumn("Dividends", F.lit(0.5))
    got = nrm.normalize_vendor_bars(df)
    assert "Dividends" not in got.columns and {r["adj_close"] for r in got.collect()} == {0.0}


def test_rename_is_exact(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0)], "Open double, `adj close` double, AdjClose double")
    assert nrm.rename_vendor_columns(df).columns == ["open", "adj close", "AdjClose"]


def test_volume_truncates_toward_zero(spark):
    df = spark.createDataFrame([("A", 1, D(2024, 1, 2), 10.9), ("A", 1, D(2024, 1, 3), -3.7)], "symbol string, ticker_id bigint, dt date, volume double")
    for p in ["open", "high", "low", "close", "adj_close"]:
        df = df.withColumn(p, F.lit(1.0))
    got = {r["dt"]: r["volume"] for r in as_stored_bars(df, "other").collect()}
    assert got == {D(2024, 1, 2): 10, D(2024, 1, 3): -3}


def test_unconvertible_volume_holds_back_its_symbol(spark):
    df = spark.createDataFrame(
        [("A", 1, D(2024, 1, 2), 1e30), ("B", 2, D(2024, 1, 2), 5.0)], "symbol string, ticker_id bigint, dt date, volume double"
    )
    for p in ["open", "high", "low", "close", "adj_close"]:
        df = df.withColumn(p, F.lit(1.0))
    rows, held = quarantine_failed(as_stored_bars(df, "yfinance"))
    assert [r["symbol"] for r in rows.collect()] == ["B"] and [r["symbol"] for r in held.collect()] == ["A"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-02 00:00:00+09:00", D(2024, 1, 2)),
        ("2024-01-02T00:00:00-05:00", D(2024, 1, 2)),
        (" 2024-01-02 ", D(2024, 1, 2)),
        ("2024-02-30", None),
        ("02/01/2024", None),
        (None, None),
    ],
)
def test_leading_date_ignores_time_and_zone(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(leading_date("t")).collect()[0][0] == expected


def test_windows_are_365_day_years_and_exclude_the_run_date():
    assert backfill_bounds(D(2025, 9, 6), 3) == (D(2022, 9, 7), D(2025, 9, 6))
    assert daily_bounds(D(2024, 3, 1)) == (D(2024, 2, 29), D(2024, 2, 29))


def text_lines(spark):
    # Made-up text deliveries, including junk values, for the test.
    rows = [
        (" AAA ", "2024-01-02", "1.5", " 2 ", "", "NaN", "1e2", "0.221e6", 1),
        ("AAA", "2024-01-03 00:00:00+09:00", "1", "2", "3", "4", "5", "10.9", 2),
        ("BBB", "2024-01-02", "N/A", "2", "3", "4", "5", "6", 3),
        ("BBB", "2024-01-03", "1", "1,234.50", "3", "4", "5", "6", 4),
        ("", "2024-01-02", "1", "2", "3", "4", "5", "6", 5),
        ("CCC", "junk", "1", "2", "3", "4", "5", "6", 6),
    ]
    return spark.createDataFrame(
        rows, "ticker string, trade_date string, open string, high string, low string, close string, adj_close string, volume string, t int"
    ).select("*", F.timestamp_seconds(F.col("t")).alias("received_at"), F.lit("f.csv").alias("file_name")).drop("t")


def test_symbol_list_file_keeps_file_order(spark, tmp_path):
    from barwise.sources import read_symbol_list

    path = tmp_path / "tickers.yaml"
    path.write_text("tickers:\n  - AAPL\n  - 'NVDA'\n  # a comment\n  -  msft \n\n  - ON\n")
    got = uni.clean_universe(read_symbol_list(spark, str(path))).orderBy("position").collect()
    assert [r["symbol"] for r in got] == ["AAPL", "NVDA", "msft", "ON"]


def test_jdbc_reads_split_on_the_partition_column():
    from barwise.sources.jdbc import read_options, write_options

    opts = read_options("jdbc:postgresql://db/bars", "ohlcv_daily", {"user": "u"}, "ticker_id", (1, 1000), 8)
    assert opts["partitionColumn"] == "ticker_id" and opts["numPartitions"] == "8"
    assert (opts["lowerBound"], opts["upperBound"]) == ("1", "1001") and opts["user"] == "u"
    assert "partitionColumn" not in read_options("jdbc:x", "tickers")
    assert write_options("jdbc:x", "tickers", batch_size=1000)["batchsize"] == "1000"


def test_cluster_settings_scale_with_the_input():
    from barwise.session import cluster_settings

    big = cluster_settings(100 * 1024**4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert cluster_settings(1024, 16)["spark.sql.shuffle.partitions"] == "32"


def test_csv_deliveries_normalise_like_parquet(spark, tmp_path):
    from pyspark.sql import types as T

    from barwise.sources.vendor import read_landed

    # Made-up vendor CSV file of one symbol for the test.
    (tmp_path / "AAPL_2024-01-03.csv").write_text(
        "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02 00:00:00+09:00,1.0,2.0,0.5,1.5,1.4,10.9\n2024-01-03,,2.0,0.5,NaN,1.4,7\n"
    )
    schema = T.StructType(
        [T.StructField("Date", T.StringType())]
        + [T.StructField(c, T.DoubleType()) for c in ["Open", "High", "Low", "Close", "Adj Close", "Volume"]]
    )
    raw = read_landed(spark, str(tmp_path / "*.csv"), "csv", schema, symbol_from_path=r"/([^/_]+)_[^/]*\.csv$")
    bars = nrm.normalize_vendor_bars(raw.withColumn("fetched_at", F.current_timestamp())).orderBy("dt").collect()
    assert [(r["symbol"], r["dt"], r["open"], r["close"], r["volume"]) for r in bars] == [
        ("AAPL", D(2024, 1, 2), 1.0, 1.5, 10.9),
        ("AAPL", D(2024, 1, 3), 0.0, 0.0, 7.0),
    ]
