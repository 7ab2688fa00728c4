"""Backward elimination: which features a logistic forecast can do without.

All candidates of a step are fitted together, so each pass over the rows serves every one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators import features as feat
from courtside.operators.blocks import Block, Blocks, make_blocks
from courtside.operators.evaluation import EPS
from courtside.operators.margins import Problem, solve
from courtside.operators.splits import TRAIN_THROUGH
from courtside.schemas import FEATURES

CHOOSE_THROUGH = 2010
"""Last season that candidates learn from; the seasons from here to the test seasons compare them."""
CHOICE, TEST = 0, 1


def _kept(features: tuple[int, ...], x: np.ndarray) -> np.ndarray:
    """Left-out features become zero, so their weights stay zero too."""
    out = np.zeros_like(x)
    out[:, features] = x[:, features]
    return out


def held_out_losses(blocks: Blocks, subset: int, sets: list[tuple[int, ...]], C: float) -> list[float]:
    """The log loss of each feature set's model on the rows of ``subset`` that it does not learn from."""
    weights = np.column_stack(solve(blocks, [Problem(subset, C, False, s) for s in sets], len(FEATURES), _kept))

    def losses(block: Block) -> Iterator[np.ndarray]:
        if block.subset == subset and not block.learn.all():
            out = ~block.learn
            margins = (2 * block.y[out] - 1)[:, None] * (block.x[out] @ weights[:-1] + weights[-1])
            chance = np.clip(1 / (1 + np.exp(np.clip(-margins, -700, 700))), EPS, 1 - EPS)
            yield np.append(-np.log(chance).sum(axis=0), out.sum())

    total = blocks.rdd.flatMap(losses).treeReduce(add)
    return (total[:-1] / total[-1]).tolist()


def eliminate(training: DataFrame, C: float = 1.0, choose_through: int = CHOOSE_THROUGH, train_through: int = TRAIN_THROUGH) -> DataFrame:
    """One row per step: the feature ``dropped``, the ``features`` left, ``valid_log_loss``, ``test_log_loss`` and ``best``.

    Each step drops the feature whose loss costs least on the seasons after ``choose_through``; of equal ones the first. Test seasons, those
    after ``train_through``, take no part in the choice. Rows with a gap are left out. Every one of the three periods must have rows.
    """
    rows = feat.complete(training).withColumns({"label": F.col("result"), "group": F.lit(0)})
    choice = rows.where(F.col("Season") <= train_through).withColumns({"subset": F.lit(CHOICE), "learn": F.col("Season") <= choose_through})
    test = rows.withColumns({"subset": F.lit(TEST), "learn": F.col("Season") <= train_through})
    blocks = make_blocks(choice.unionByName(test), bins=False)
    left = tuple(range(len(FEATURES)))
    steps = [(None, left, held_out_losses(blocks, CHOICE, [left], C)[0])]
    while len(left) > 1:
        sets = [tuple(f for f in left if f != gone) for gone in left]
        found = held_out_losses(blocks, CHOICE, sets, C)
        at = int(np.argmin(found))
        steps.append((FEATURES[left[at]], sets[at], found[at]))
        left = sets[at]
    tests = held_out_losses(blocks, TEST, [s for _, s, _ in steps], C)
    blocks.release()
    best = min(range(len(steps)), key=lambda i: (steps[i][2], -i))
    return training.sparkSession.createDataFrame(
        [(i, gone, [FEATURES[f] for f in kept], valid, tested, i == best) for i, ((gone, kept, valid), tested) in enumerate(zip(steps, tests))],
        "step int, dropped string, features array<string>, valid_log_loss double, test_log_loss double, best boolean",
    )
