"""A search in shared passes must find what separate fits find."""

import pytest
from pyspark.sql import functions as F
from test_models import mirrored_rows

from courtside.operators import tuning as tn
from courtside.operators.splits import game_folds

SMALL = {
    "logistic": [{"C": 0.01}, {"C": 100.0}],
    "rbf_svm": [{"C": C, "gamma": g, "components": 24} for C in (0.1, 1000.0) for g in (0.001, 0.1)],
    "decision_tree": [{"depth": d, "criterion": c, "leaf_frac": 0.1, "split_frac": s} for d, c, s in ((2, "gini", 0.2), (4, "gini", 0.4), (3, "entropy", 0.3))],
    "random_forest": [{"trees": t, "depth": d, "criterion": "gini", "min_leaf": 4, "min_split": 2} for t, d in ((3, 2), (8, 3))],
    "gradient_boosting": [{"trees": t, "depth": 2, "loss": loss} for t, loss in ((3, "deviance"), (6, "deviance"), (4, "exponential"))],
    "newton_boosting": [{"rounds": 4, "depth": 3, "colsample": 0.5}],
}


def test_search_equals_separate_fits(spark):
    rows = mirrored_rows(spark, 120)
    got = {(r.family, r.params): r for r in tn.grid_search(spark, rows, SMALL, folds=3).collect()}
    assert len(got) == sum(map(len, SMALL.values()))
    folded = game_folds(rows, 3).cache()
    for family, points in SMALL.items():
        best = max((r for r in got.values() if r.family == family), key=lambda r: r.mean_neg_log_loss)
        assert best.best and sum(r.best for r in got.values() if r.family == family) == 1
        for p in points:
            alone = [-tn.fold_log_loss(family, folded, k, {**p, "calibration_folds": 3} if family == "rbf_svm" else p) for k in range(3)]
            # solvers stop within a tolerance, trees are the same to the last digit or so
            assert got[family, tn.params_text(p)].mean_neg_log_loss == pytest.approx(sum(alone) / 3, abs=1e-4 if family in ("logistic", "rbf_svm") else 1e-9)
