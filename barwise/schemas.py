"""Schemas, keys and defaults of the four stored tables.

All ids are bigint, dates are date, measures double, volume bigint and audit
times timestamp. A declared key is enforced by the merges and checked by
``operators.quality``; Parquet itself enforces neither keys nor NOT NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = ["lag_close_1", "ma_5", "ma_20", "ma_gap", "std_20", "lag_vol_1", "vol_z20"]

_L, _S, _D, _F, _TS = T.LongType(), T.StringType(), T.DateType(), T.DoubleType(), T.TimestampType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


TICKERS = _struct(
    ("ticker_id", _L), ("symbol", _S), ("name", _S), ("exchange", _S), ("currency", _S)
)
OHLCV_DAILY = _struct(
    ("id", _L), ("ticker_id", _L), ("dt", _D),
    ("open", _F), ("high", _F), ("low", _F), ("close", _F), ("adj_close", _F),
    ("volume", _L), ("source", _S),
)
TRAINING_DATASET = _struct(
    ("id", _L), ("ticker_id", _L), ("asof_date", _D),
    *[(f, _F) for f in FEATURES],
    ("y_price_next", _F), ("created_at", _TS),
)
PREDICTIONS_DAILY = _struct(
    ("id", _L), ("ticker_id", _L), ("dt", _D), ("target_date", _D), ("y_pred", _F),
    ("model_name", _S), ("run_id", _S), ("created_at", _TS),
)
MODEL_TERMS = _struct(
    ("id", _L), ("run_id", _S), ("model_name", _S), ("cutoff", _D), ("tree", _L), ("node", _L), ("term", _S), ("value", _F),
)
LATEST_BARS = _struct(
    ("symbol", _S), ("dt", _D), *[(m, _F) for m in ("open", "high", "low", "close", "adj_close", "volume")], ("fetched_at", _TS),
)
PRICE_ADJUSTMENTS = _struct(("ticker_id", _L), ("ex_date", _D), ("factor", _F))
FEATURES_DAILY = _struct(
    ("ticker_id", _L), ("dt", _D), *[(f, _F) for f in FEATURES],
)

# The two vendor feeds as landed: numeric bars and text lines.
BAR_FEED = T.StructType(
    [
        T.StructField("symbol", _S),
        T.StructField("bar_date", T.TimestampNTZType()),
        *[T.StructField(m, _F) for m in ("open", "high", "low", "close", "adj_close", "volume")],
        T.StructField("dividends", _F),
        T.StructField("stock_splits", _F),
        T.StructField("fetched_at", _TS),
        T.StructField("source_file", _S),
    ]
)
BAR_TEXT_FEED = T.StructType(
    [
        *[T.StructField(c, _S) for c in ("ticker", "trade_date", "open", "high", "low", "close", "adj_close", "volume")],
        T.StructField("received_at", _TS),
        T.StructField("file_name", _S),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its schema, keys, required columns and file layout."""

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    required: tuple[str, ...]
    # Column whose calendar year partitions the files; None keeps one folder.
    year_of: str | None = None
    # Columns filled when a batch omits them (None: filled with the run time).
    defaults: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


STORED = {
    "tickers": TableSpec("tickers", TICKERS, ("symbol",), ("ticker_id", "symbol")),
    "ohlcv_daily": TableSpec(
        "ohlcv_daily", OHLCV_DAILY, ("ticker_id", "dt"), ("id", "ticker_id", "dt"),
        year_of="dt", defaults={"source": "yfinance"},
    ),
    "training_dataset": TableSpec(
        "training_dataset", TRAINING_DATASET, ("ticker_id", "asof_date"),
        ("id", "ticker_id", "asof_date", "y_price_next"),
        year_of="asof_date", defaults={"created_at": None},
    ),
    "predictions_daily": TableSpec(
        "predictions_daily", PREDICTIONS_DAILY, ("ticker_id", "target_date", "model_name"),
        ("id", "ticker_id", "dt", "target_date", "y_pred"),
        year_of="target_date", defaults={"created_at": None},
    ),
    "latest_bars": TableSpec("latest_bars", LATEST_BARS, ("symbol",), ("symbol", "dt", "fetched_at")),
    "price_adjustments": TableSpec("price_adjustments", PRICE_ADJUSTMENTS, ("ticker_id", "ex_date"), tuple(PRICE_ADJUSTMENTS.fieldNames())),
    "model_terms": TableSpec("model_terms", MODEL_TERMS, ("run_id", "tree", "node"), tuple(MODEL_TERMS.fieldNames())),
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def apply_defaults(batch: DataFrame, table: str, run_ts: Column | None = None) -> DataFrame:
    """Fill the columns a batch omits with the table's defaults.

    Only absent columns are filled: an explicit NULL in a present column stays
    NULL, as a database column default would behave. ``run_ts`` stamps omitted
    audit times (default: the current timestamp).
    """
    spec = STORED[table]
    out = batch
    for name, value in spec.defaults.items():
        if name in batch.columns:
            continue
        if value is None:
            fill = run_ts if run_ts is not None else F.current_timestamp()
        else:
            fill = F.lit(value)
        out = out.withColumn(name, fill.cast(spec.schema[name].dataType))
    return out
