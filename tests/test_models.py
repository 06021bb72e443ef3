import datetime as dt
import math

import numpy as np
import pytest

from barwise.operators import evaluation as ev
from barwise.schemas import FEATURES

D = dt.date


def numpy_ridge(pdf, alpha):
    """Brute force: the textbook closed form with an unpenalised intercept."""
    x = pdf[FEATURES].astype(float).fillna(0.0).to_numpy()
    y = pdf["y_price_next"].to_numpy(dtype=float)
    xa = np.hstack([np.ones((len(x), 1)), x])
    pen = alpha * np.eye(xa.shape[1])
    pen[0, 0] = 0.0
    beta = np.linalg.solve(xa.T @ xa + pen, xa.T @ y)
    return beta, xa, y


def objective(beta, xa, y, alpha):
    return float(((y - xa @ beta) ** 2).sum() + alpha * (beta[1:] ** 2).sum())


def test_rmse_decides_the_best_model(spark):
    bars = spark.createDataFrame([(1, D(2024, 1, 2), 10.0), (1, D(2024, 1, 3), 20.0)], "ticker_id bigint, dt date, adj_close double")
    preds = spark.createDataFrame(
        [(1, 1, D(2024, 1, 2), 11.0, "a"), (2, 1, D(2024, 1, 3), 19.0, "a"),
         (3, 1, D(2024, 1, 2), 10.0, "b"), (4, 1, D(2024, 1, 3), 21.8, "b"),
         (5, 1, D(2024, 1, 4), 30.0, "a")],
        "id bigint, ticker_id bigint, target_date date, y_pred double, model_name string",
    )
    got = {r["model_name"]: r for r in ev.select_best_model(preds, bars).collect()}
    assert got["a"]["best"] and not got["b"]["best"]
    assert got["a"]["rmse"] == pytest.approx(1.0) and got["b"]["rmse"] == pytest.approx(1.272792, abs=1e-6)
    assert got["b"]["mae"] < got["a"]["mae"] and got["a"]["n"] == 2
