"""Model families on invented, separable-by-noise data with known structure."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from courtside.operators import splits as sp
from courtside.schemas import FEATURES


def mirrored_rows(spark, n_games=150, seed=3):
    """Invented games: the winner's feature differences carry a signal plus noise."""
    rng = np.random.RandomState(seed)
    rows = []
    for g in range(n_games):
        x = rng.normal(size=len(FEATURES))
        x[0] = x[0] * 0.5 - 1.5
        x[2] = x[2] + 1.5
        flip = rng.rand() < 0.15
        d = -x if flip else x
        for result, sign in ((1, 1.0), (0, -1.0)):
            rows.append((2000 + g % 20, g, 10_000 + g, result, *[float(sign * v) for v in d]))
    schema = "Season int, WTeamID bigint, LTeamID bigint, result int, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


def numpy_logistic(x, y, C):
    """Exact optimum of C * sum(logloss) + 0.5 * |w|^2 (intercept unpenalised) by Newton steps."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1]) / C
    reg[-1, -1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + reg @ w
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(hess, grad)
    return w


def gini(y):
    return len(y) * (y.mean() * (1 - y.mean())) if len(y) else 0.0


def test_splits_keep_games_together(spark):
    rows = mirrored_rows(spark, 400)
    for df in (sp.random_game_split(rows), sp.stratified_split(rows), sp.game_folds(rows).withColumnRenamed("fold", "split")):
        per_game = df.groupBy("Season", "WTeamID", "LTeamID").agg(F.count_distinct("split").alias("k"))
        assert per_game.where(F.col("k") > 1).count() == 0
    share = sp.random_game_split(rows).where(F.col("split") == "test").count() / rows.count()
    assert abs(share - 0.2) < 0.01 + 2 / np.sqrt(400)
    again = sp.random_game_split(rows.repartition(7)).where(F.col("split") == "test").count()
    assert again / rows.count() == share
