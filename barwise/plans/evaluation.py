"""Runs of the prediction evaluation over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import evaluation as ev
from barwise.plans.common import given
from barwise.sources import Warehouse


def prediction_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions of known tickers as the dashboard table of predicted closes."""
    return ev.prediction_view(given(spark, tables_dir, "predictions_daily"), given(spark, tables_dir, "tickers"))


def evaluate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions paired with actual closes; written as the evaluation table and read back."""
    table = ev.evaluate_predictions(
        given(spark, tables_dir, "predictions_daily"),
        given(spark, tables_dir, "ohlcv_daily"),
        given(spark, tables_dir, "tickers"),
    )
    return Warehouse.scratch(spark, "evaluation").write_report("prediction_evaluation", table)


def model_error_by_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction error per ticker and model."""
    return ev.model_error_by_ticker(given(spark, tables_dir, "predictions_daily"), given(spark, tables_dir, "ohlcv_daily"))


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named models ranked by RMSE against actual closes; the lowest is best."""
    return ev.select_best_model(given(spark, tables_dir, "predictions_daily"), given(spark, tables_dir, "ohlcv_daily"))


def run_log(spark: SparkSession, tables_dir: str, store: Warehouse | None = None) -> DataFrame:
    """Experiment metrics per prediction run, appended to the run log of ``store`` (a new one if none is given).

    ``store.report_log("run_log")`` has the rows of all calls.
    """
    rows = ev.run_log(given(spark, tables_dir, "predictions_daily"), given(spark, tables_dir, "ohlcv_daily"))
    return (store or Warehouse.scratch(spark, "run-log")).write_report("run_log", rows)


def baseline_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and MAE of the previous-close and five-bar-mean predictors."""
    return ev.baseline_scores(given(spark, tables_dir, "training_dataset"))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly mean and spread of each training feature."""
    return ev.feature_drift(given(spark, tables_dir, "training_dataset"))
