import itertools
import math
import random

import pytest


def scored(spark, labels, ps, season=2019):
    rows = [(season, y, p, int(p > 0.5)) for y, p in zip(labels, ps)]
    return spark.createDataFrame(rows, "Season int, label int, p double, prediction int")


def brute_auc(labels, ps):
    pos = [p for y, p in zip(labels, ps) if y == 1]
    neg = [p for y, p in zip(labels, ps) if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def brute_reliability(labels, ps, preds, bins):
    table = {k: [] for k in range(bins)}
    for y, p, yhat in zip(labels, ps, preds):
        if p is None:
            continue
        table[min(int(math.floor(p * bins)), bins - 1)].append((y, p, yhat))
    out = {}
    for k, rows in table.items():
        n = len(rows)
        mean_p = sum(r[1] for r in rows) / n if n else None
        observed = sum(r[0] for r in rows) / n if n else None
        out[k] = (n, mean_p, observed, sum(1 for r in rows if r[0] != r[2]))
    return out


def test_calibration_query_matches_its_scored_rows(spark, small_dir):
    from courtside.plans import modeling
    rows = modeling.held_out_scores(spark, small_dir, "logistic", {"C": 1.0}).collect()
    labels = [r.label for r in rows]
    ps = [r.p for r in rows]
    preds = [r.prediction for r in rows]
    got = {r.bucket: r for r in modeling.upset_probability_calibration(spark, small_dir).collect()}
    expected = brute_reliability(labels, ps, preds, 10)
    assert sum(r.n for r in got.values()) == len(rows)
    for k, (n, mean_p, observed, upsets) in expected.items():
        assert (got[k].n, got[k].upsets) == (n, upsets)
        if n:
            assert got[k].mean_p == pytest.approx(mean_p, abs=1e-9)
            assert got[k].observed == pytest.approx(observed, abs=1e-9)
