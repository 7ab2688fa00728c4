"""Train/test splits and cross-validation folds that keep a game's two rows together.

Assignment is a pure function of the seed and the game's key (a 64-bit xxHash mapped to
[0, 1)), so it is the same whatever the partitioning or row order and needs no
shuffle, sort or global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAME_KEY = ("Season", "WTeamID", "LTeamID")
TRAIN_THROUGH = 2014
"""Last season of the out-of-time training side."""


def unit_hash(seed: int, *cols: str) -> Column:
    """A pseudo-random number in [0, 1) from the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)


def season_split(training: DataFrame, train_through: int = TRAIN_THROUGH) -> DataFrame:
    return training.withColumn("split", F.when(F.col("Season") <= train_through, "train").otherwise("test"))


def random_game_split(training: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Pseudo-random split by game; a game's two rows (one per label) share a side, so
    both sides hold equal numbers of each label."""
    u = unit_hash(seed, *GAME_KEY)
    return training.withColumn("split", F.when(u < test_share, "test").otherwise("train"))


def stratified_split(training: DataFrame, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """Class-preserving split: every game contributes one row of each label, so splitting
    by game keeps the class shares exactly equal on both sides."""
    return random_game_split(training, test_share=test_share, seed=seed)


def game_folds(training: DataFrame, k: int = 10, seed: int = 42, col: str = "fold") -> DataFrame:
    """Fold number in 0..k-1 per game."""
    u = unit_hash(seed, *GAME_KEY)
    return training.withColumn(col, F.least(F.floor(u * k), F.lit(k - 1)).cast("int"))
