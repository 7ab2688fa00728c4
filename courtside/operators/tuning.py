"""Grid search with game-grouped folds, nested cross-validation and the leaderboard.

The fits of a search overlap, so they are not made one by one. All folds and points share each
pass over the rows (:mod:`courtside.operators.trees`, :mod:`courtside.operators.margins`). One
large forest serves all smaller ones, a deep tree all shallower ones and all greater split
minimums, and a long boosting run all shorter ones.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import replace
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.operators import evaluation as ev
from courtside.operators import margins, trees
from courtside.operators import models as md
from courtside.operators.blocks import Block, Blocks, all_but_each, make_blocks
from courtside.operators.splits import game_folds
from courtside.schemas import FEATURES


def _grid(**axes) -> list[dict[str, Any]]:
    names = sorted(axes)
    return [dict(zip(names, values)) for values in itertools.product(*[axes[n] for n in names])]


def _decades(lo: int, hi: int) -> list[float]:
    return [float(10.0 ** e) for e in range(lo, hi + 1)]


FULL_GRIDS: dict[str, list[dict[str, Any]]] = {
    "logistic": _grid(C=_decades(-5, 3)),
    "rbf_svm": _grid(C=_decades(-3, 3), gamma=_decades(-4, -1)),
    "newton_boosting": _grid(rate=[0.1, 0.3], depth=[2, 4, 8, 12], min_child_weight=[2.0, 4.0, 8.0],
                             colsample=[0.25, 0.5, 0.75]),
    "decision_tree": _grid(depth=[3, 4, 5], criterion=["gini", "entropy"],
                           leaf_frac=[0.1, 0.2, 0.3, 0.4, 0.5], split_frac=[0.1, 0.2, 0.3, 0.4, 0.5]),
    "random_forest": _grid(trees=[16, 32, 64, 128], depth=[1, 2, 3, 4], criterion=["gini", "entropy"],
                           min_leaf=[2, 4, 8, 16], min_split=[2, 3]),
    "gradient_boosting": _grid(rate=[0.01, 0.1], loss=["deviance", "exponential"], depth=[3]),
}
"""The search grids of each family."""

def params_text(params: dict[str, Any]) -> str:
    """name=value pairs sorted by name, e.g. 'C=0.1,gamma=0.001'."""
    return ",".join(f"{k}={params[k]}" for k in sorted(params))


def fold_log_loss(family: str, rows: DataFrame, fold: int, params: dict) -> float:
    """Fit on every fold but ``fold`` and return the log loss on ``fold``."""
    fitted = md.fit(family, rows.where(F.col("fold") != fold).drop("fold"), params)
    scored = md.scored_rows(fitted, rows.where(F.col("fold") == fold).drop("fold"))
    return float(scored.agg(F.avg(ev.log_loss_term())).collect()[0][0])


def grid_search(spark: SparkSession, rows: DataFrame, grids: dict[str, list[dict]], folds: int = 10, seed: int = 42) -> DataFrame:
    """One row per (family, params): mean over folds of minus log loss, and the best flag."""
    if "label" not in rows.columns:
        rows = rows.withColumn("label", F.col("result"))
    folded = game_folds(rows, folds, seed).persist()
    points = [(family, {**md.DEFAULTS[family], **p}) for family, grid in grids.items() for p in grid]
    names = [(family, params_text(p)) for family, grid in grids.items() for p in grid]
    blocks = make_blocks(all_but_each(folded, "fold"))
    losses: dict[tuple[int, int], float] = {}
    by_family = lambda *families: [(i, f, p) for i, (f, p) in enumerate(points) if f in families]
    if grown := by_family("decision_tree", "random_forest", "gradient_boosting", "newton_boosting"):
        losses |= _losses(blocks, _search_trees(blocks, grown))
    if linear := by_family("logistic"):
        losses |= _losses(blocks, _search_logistic(blocks, linear))
    if machines := by_family("rbf_svm"):
        losses |= _losses(blocks, _search_machines(folded, machines, folds, list(blocks.rows)))
    blocks.release()
    folded.unpersist()
    out = [(family, text, -float(np.mean([losses[s, i] for s in sorted(blocks.rows)]))) for i, (family, text) in enumerate(names)]
    return mark_best(spark.createDataFrame(out, "family string, params string, mean_neg_log_loss double"))


def _losses(blocks: Blocks, chances) -> dict[tuple[int, int], float]:
    """Log loss of each point on each subset's held-out rows; ``chances(block)`` yields points and their probabilities."""
    def add(block: Block) -> Iterator[tuple]:
        held = replace(block, x=block.x[~block.learn], binned=block.binned[~block.learn])
        y = block.y[~block.learn] == 1
        for i, p in chances(held):
            yield (block.subset, i), np.array([-np.log(np.clip(np.where(y, p, 1 - p), ev.EPS, 1 - ev.EPS)).sum(), len(y)])

    totals = blocks.rdd.flatMap(add).reduceByKey(np.add).collectAsMap()
    return {key: loss / n for key, (loss, n) in totals.items()}


def _search_trees(blocks: Blocks, points: list[tuple]):
    """Grows each set of trees that differs in more than its limits once, and serves every point from it."""
    widest: dict[trees.Plan, trees.Plan] = {}
    served: dict[int, list[tuple]] = {}
    for subset, n in blocks.rows.items():
        for i, family, p in points:
            plan = md.tree_plan(family, p, subset, n)
            alone = plan.loss != "share"  # a boosted tree's depth changes all trees after it
            kind = replace(plan, trees=0, depth=plan.depth if alone else 0, least_split=plan.least_split if alone else 0)
            known = widest.get(kind, plan)
            widest[kind] = replace(plan, trees=max(plan.trees, known.trees), depth=max(plan.depth, known.depth), least_split=min(plan.least_split, known.least_split))
            served.setdefault(subset, []).append((i, kind, plan))
    grown = dict(zip(widest, trees.grow(blocks, list(widest.values()))))
    sent = blocks.rdd.context.broadcast({s: ([(i, kind, plan) for i, kind, plan in own], {kind: grown[kind] for _, kind, _ in own}) for s, own in served.items()})

    def chances(block: Block) -> Iterator[tuple]:
        own, forests = sent.value[block.subset]
        variants: dict[tuple, list] = {}
        for i, kind, plan in own:
            variants.setdefault((kind, plan.depth, plan.least_split), []).append((plan.trees, i))
        for (kind, depth, least), wanted in variants.items():
            total = np.zeros(len(block.binned))
            for count, tree in enumerate(forests[kind], 1):
                total = total + trees.values(tree if kind.loss != "share" else trees.pruned(tree, depth, least), block.binned)
                for size, i in wanted:
                    if size == count:
                        yield i, trees.chance(kind.loss, total, count)

    return chances


def _search_logistic(blocks: Blocks, points: list[tuple]):
    keys = [(s, i) for s in blocks.rows for i, _, _ in points]
    weights = dict(zip(keys, margins.solve(blocks, [margins.Problem(s, p["C"], False) for s in blocks.rows for _, _, p in points], len(FEATURES), lambda _, x: x)))

    def chances(block: Block) -> Iterator[tuple]:
        for i, _, _ in points:
            w = weights[block.subset, i]
            yield i, 1 / (1 + np.exp(-(block.x @ w[:-1] + w[-1])))

    return chances


def _search_machines(folded: DataFrame, points: list[tuple], folds: int, outer: list[int]):
    found = md.fit_machines(folded, [p for _, _, p in points], folds, outer)

    def chances(block: Block) -> Iterator[tuple]:
        for at, (i, _, _) in enumerate(points):
            yield i, md.scaled_chances(found[block.subset, at].model)(block.x)

    return chances


def mark_best(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("family").orderBy(F.col("mean_neg_log_loss").desc(), F.col("params"))
    return df.withColumn("best", F.row_number().over(w) == 1)


def best_params(search: DataFrame, grids: dict[str, list[dict]]) -> dict[str, dict]:
    """The winning settings of each family, as dictionaries."""
    by_text = {(fam, params_text(p)): p for fam, pts in grids.items() for p in pts}
    return {r.family: by_text[(r.family, r.params)]
            for r in search.where(F.col("best")).collect()}


def nested_cv(spark: SparkSession, rows: DataFrame, grids: dict[str, list[dict]], folds: int = 10,
              inner_folds: int = 10, seed: int = 42) -> DataFrame:
    """Per family and outer fold: search on the other folds, refit the best, score the fold."""
    outer = game_folds(rows, folds, seed, col="outer").persist()
    present = sorted(r.outer for r in outer.select("outer").distinct().collect())
    result = []
    for k in present:
        rest = outer.where(F.col("outer") != k).drop("outer")
        held = outer.where(F.col("outer") == k).drop("outer")
        search = grid_search(spark, rest, grids, inner_folds, seed + 1 + k)
        best = best_params(search, grids)
        for fam, params in best.items():
            fitted = md.fit(fam, rest, params)
            loss = md.scored_rows(fitted, held).agg(F.avg(ev.log_loss_term())).collect()[0][0]
            result.append((fam, int(k), -float(loss)))
    outer.unpersist()
    return spark.createDataFrame(result, "family string, fold int, neg_log_loss double")


def leaderboard(train_scored: DataFrame, test_scored: DataFrame, nested: DataFrame) -> DataFrame:
    """Per family: train/test accuracy, test F1 and AUROC, nested score and its spread,
    all to three decimals, with a rank under each of four metrics."""
    train = train_scored.groupBy("model_name").agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))
                                                   .alias("train_accuracy"))
    test = ev.metrics(test_scored, ["model_name"]).select(
        "model_name", F.col("accuracy").alias("test_accuracy"), "f1", "auroc")
    nest = nested.groupBy(F.col("family").alias("model_name")).agg(
        F.avg("neg_log_loss").alias("neg_log_loss"), (F.stddev_pop("neg_log_loss") * 100).alias("std_x100"))
    board = train.join(test, "model_name", "left").join(nest, "model_name", "left")
    metrics = ["train_accuracy", "test_accuracy", "f1", "auroc", "neg_log_loss", "std_x100"]
    board = board.select("model_name", *[F.bround(F.col(m), 3).alias(m) for m in metrics])
    for col, name in [("test_accuracy", "rank_accuracy"), ("f1", "rank_f1"), ("auroc", "rank_auroc"),
                      ("neg_log_loss", "rank_log_loss")]:
        w = Window.orderBy(F.col(col).desc_nulls_last(), F.col("model_name"))
        board = board.withColumn(name, F.row_number().over(w).cast("int"))
    return board


def save_best_models(search: DataFrame, grids, rows: DataFrame, path: str) -> dict[str, md.Fitted]:
    """Refit each family's best point on all rows and save the models to a new table."""
    fitted = {fam: md.fit(fam, rows, p) for fam, p in best_params(search, grids).items()}
    md.save(rows.sparkSession, fitted, path)
    return fitted
