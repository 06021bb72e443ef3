"""Evaluating stored predictions and watching the model inputs.

A prediction for (ticker_id, target_date) is evaluated against the stored bar
of that ticker on that date; its adj_close is the truth, as it is the label
the models learn. Predictions whose target has no bar yet are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.schemas import FEATURES


def _with_truth(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    truth = bars.select("ticker_id", F.col("dt").alias("target_date"), F.col("adj_close").alias("true_close"))
    return predictions.join(truth, ["ticker_id", "target_date"], "inner")


def _evaluated(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    return _with_truth(predictions, bars).where(F.col("true_close").isNotNull()).withColumn(
        "error", F.col("y_pred") - F.col("true_close")
    )


def _error_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg(F.abs("error")).alias("mae"),
    ]


def prediction_view(predictions: DataFrame, tickers: DataFrame) -> DataFrame:
    """Predictions of known tickers as a dashboard table: id, date, ticker, pred_close, model, run_id."""
    return predictions.join(tickers.select("ticker_id", "symbol"), "ticker_id", "inner").select(
        "id",
        F.col("target_date").alias("date"),
        F.col("symbol").alias("ticker"),
        F.col("y_pred").alias("pred_close"),
        F.col("model_name").alias("model"),
        "run_id",
    )


def evaluate_predictions(predictions: DataFrame, bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Each prediction with a bar on its target date, with the actual close and absolute error."""
    paired = _with_truth(predictions, bars).join(
        tickers.select("ticker_id", F.col("symbol").alias("ticker")), "ticker_id", "left"
    )
    return paired.select(
        "id",
        F.col("ticker_id").cast("bigint"),
        "ticker",
        F.col("target_date").alias("date"),
        F.col("model_name").alias("model"),
        F.col("y_pred").alias("pred_close"),
        "true_close",
        F.abs(F.col("y_pred") - F.col("true_close")).alias("abs_error"),
    )


def model_error_by_ticker(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Error per ticker and model (a null model forms its own group), with MAPE."""
    ape = F.when(F.col("true_close") != 0, F.abs("error") / F.abs("true_close"))
    return _evaluated(predictions, bars).groupBy("ticker_id", "model_name").agg(
        *_error_aggs(), F.avg(ape).alias("mape")
    )


def select_best_model(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Named models ranked by RMSE; best = lowest RMSE, ties to the first name.

    One row per model, so the final ranking runs over a handful of rows.
    """
    scored = (
        _evaluated(predictions.where(F.col("model_name").isNotNull()), bars)
        .groupBy("model_name")
        .agg(*_error_aggs())
    )
    best = scored.orderBy("rmse", "model_name").limit(1).select("model_name", F.lit(True).alias("best"))
    return scored.join(best, "model_name", "left").select(
        "model_name", "n", "rmse", "mae", F.coalesce("best", F.lit(False)).alias("best")
    )


def run_log(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per (run_id, model_name): predictions, evaluated n, RMSE, MAE, target span."""
    truth = bars.select(
        "ticker_id", F.col("dt").alias("target_date"), F.col("adj_close").alias("true_close")
    ).where(F.col("true_close").isNotNull())
    paired = predictions.join(truth, ["ticker_id", "target_date"], "left").withColumn(
        "error", F.col("y_pred") - F.col("true_close")
    )
    return paired.groupBy("run_id", "model_name").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count("error").alias("n"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg(F.abs("error")).alias("mae"),
        F.min("target_date").alias("first_target"),
        F.max("target_date").alias("last_target"),
    )


def baseline_scores(training: DataFrame) -> DataFrame:
    """RMSE and MAE of two naive predictors of y_price_next: lag_close_1 and ma_5.

    Both are scored in one pass; a predictor's null or NaN rows are skipped.
    """
    aggs = []
    for p in ("lag_close_1", "ma_5"):
        ok = F.col(p).isNotNull() & ~F.isnan(p)
        err = F.when(ok, F.col(p) - F.col("y_price_next"))
        aggs += [
            F.count(err).alias(f"{p}__n"),
            F.sqrt(F.avg(err * err)).alias(f"{p}__rmse"),
            F.avg(F.abs(err)).alias(f"{p}__mae"),
        ]
    wide = training.agg(*aggs)
    return wide.selectExpr(
        "stack(2, 'lag_close_1', `lag_close_1__n`, `lag_close_1__rmse`, `lag_close_1__mae`,"
        " 'ma_5', `ma_5__n`, `ma_5__rmse`, `ma_5__mae`) as (predictor, n, rmse, mae)"
    )


__all__ = [
    "baseline_scores",
    "feature_drift",
    "evaluate_predictions",
    "model_error_by_ticker",
    "prediction_view",
    "run_log",
    "select_best_model",
]


def feature_drift(training: DataFrame) -> DataFrame:
    """Per ISO week (its Monday) and feature: rows, non-null values, mean and sample deviation.

    The seven feature columns are unpivoted with ``stack`` and aggregated in
    one partial aggregation; NaN values are left out like nulls. A week whose
    mean moves away from the training window shows where a pooled model's
    inputs drift.
    """
    stack = ", ".join(f"'{f}', `{f}`" for f in FEATURES)
    long = training.select(
        F.date_trunc("week", F.col("asof_date")).cast("date").alias("week"),
        F.expr(f"stack({len(FEATURES)}, {stack}) as (feature, value)"),
    )
    value = F.when(~F.isnan("value"), F.col("value"))
    return long.groupBy("week", "feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
    )
