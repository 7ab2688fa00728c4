"""Feature elimination on invented games, against separate fits of every candidate."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_models import mirrored_rows, numpy_logistic

from courtside.operators.elimination import eliminate
from courtside.schemas import FEATURES


def loss(rows, kept, learn_through, test_through):
    """Log loss on the seasons after ``learn_through`` of a model of those before."""
    learn, held = rows[rows.Season <= learn_through], rows[(rows.Season > learn_through) & (rows.Season <= test_through)]
    mean, std = learn[kept].mean(), learn[kept].std(ddof=0)
    w = numpy_logistic(((learn[kept] - mean) / std).to_numpy(), learn.result.to_numpy(), 1.0)
    p = 1 / (1 + np.exp(-(((held[kept] - mean) / std).to_numpy() @ w[:-1] + w[-1])))
    return -np.log(np.where(held.result == 1, p, 1 - p)).mean()


def test_each_step_is_the_best_of_separate_fits(spark):
    games = mirrored_rows(spark, 400).cache()
    rows = games.toPandas()
    steps = eliminate(games).orderBy("step").collect()
    assert [len(s.features) for s in steps] == list(range(len(FEATURES), 0, -1))
    assert steps[0].dropped is None
    before = list(FEATURES)
    for s in steps:
        if s.step:
            assert [f for f in before if f != s.dropped] == s.features
            best = min(loss(rows, [f for f in before if f != gone], 2010, 2014) for gone in before)
            assert s.valid_log_loss == pytest.approx(best, abs=1e-6)
        assert s.valid_log_loss == pytest.approx(loss(rows, s.features, 2010, 2014), abs=1e-6)
        assert s.test_log_loss == pytest.approx(loss(rows, s.features, 2014, 2100), abs=1e-6)
        before = s.features
    assert [s.step for s in steps if s.best] == [min(steps, key=lambda s: s.valid_log_loss).step]

    turned = games.withColumn("result", F.when(F.col("Season") > 2014, 1 - F.col("result")).otherwise(F.col("result")))
    again = eliminate(turned).orderBy("step").collect()
    assert [(s.dropped, s.best) for s in again] == [(s.dropped, s.best) for s in steps]
    assert again[0].test_log_loss > steps[0].test_log_loss
