"""Knockout brackets: every team's exact chance to reach each round, and a bracket filled out with picks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators import features as feat
from courtside.operators.seeds import seed_lines

SEMIFINALS = {"W": 0, "X": 0, "Y": 1, "Z": 1}
"""Regions with the same number meet in the semifinal."""


def _rounds(region: pd.Series, line: np.ndarray):
    """For each round the places left after it, and the place that each team plays for.

    Round one settles lines that teams share. Then line i of n meets n + 1 - i for place min(i, n + 1 - i).
    """
    n, place = int(line.max()), line
    yield 4 * n, list(zip(region, place))
    while n > 1:
        place, n = np.minimum(place, n + 1 - place), (n + 1) // 2
        yield 4 * n, list(zip(region, place))
    yield 2, [SEMIFINALS[r] for r in region]
    yield 1, [0] * len(region)


def _play(teams: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """All rounds of one bracket."""
    teams = teams.sort_values("TeamID", ignore_index=True)
    ids = teams.TeamID.to_numpy()
    beats = np.full((len(ids), len(ids)), 0.5)
    pairs = pairs[pairs.Team1.isin(ids) & pairs.Team2.isin(ids)]
    low, high = np.searchsorted(ids, pairs.Team1), np.searchsorted(ids, pairs.Team2)
    beats[low, high], beats[high, low] = pairs.Pred, 1 - pairs.Pred
    p, before, picked, out = np.ones(len(ids)), np.arange(len(ids)), np.arange(len(ids)), []
    for left, places in _rounds(teams.region, teams.line.to_numpy()):
        now = pd.factorize(pd.Series(places))[0]
        meets = (now[:, None] == now) & (before[:, None] != before)
        entries = np.array([len(np.unique(before[now == g])) for g in now])
        p = np.where(entries > 1, p * ((beats * meets) @ p) * 2 / np.maximum(1, entries * (entries - 1)), p)
        winners, loser = {}, {}
        for i in picked:  # by id, so the first of two is the one that Pred speaks of
            held = winners.get(now[i])
            winners[now[i]] = i if held is None or not beats[held, i] > 0.5 else held
            if held is not None:
                loser[now[i]] = held + i - winners[now[i]]
        picked, before = np.sort(list(winners.values())), now
        out.append(teams[["Season", "bracket", "TeamID"]].assign(
            teams_left=left, p=p, picked=np.isin(np.arange(len(ids)), picked),
            beaten=pd.array([ids[loser[g]] if winners[g] == i and g in loser else None for i, g in enumerate(now)], "Int64"),
        ))
    return pd.concat(out)


def advancement(preds: DataFrame, seeds: DataFrame) -> DataFrame:
    """One row per team and ``teams_left``, the places left in its bracket after a round.

    ``preds`` holds ID and Pred, the chance that the lower id wins. A bracket is the teams of one season that
    are paired with one another; ``bracket`` is its smallest TeamID. ``p`` is the exact chance that the team holds one of the
    places, with independent games. ``picked`` says whether it does when the likelier team wins every game, and ``beaten``
    whom it beats for it. An unknown Pred counts as one half. A team without an opponent moves on. Of three
    or more teams on one line any two are equally likely to play for it. Teams without a seed take no part.

    A bracket has at most a few teams a line, so each fits one task easily.
    """
    known = F.when(F.isnan("Pred"), None).otherwise(F.col("Pred"))
    pairs = feat.matchup_keys(preds).select("Season", "Team1", "Team2", F.coalesce(known, F.lit(0.5)).alias("Pred"))
    sides = pairs.select("Season", F.explode(F.array("Team1", "Team2")).alias("TeamID"), F.col("Team1").alias("low"))
    brackets = sides.groupBy("Season", "TeamID").agg(F.min("low").alias("bracket"))
    teams = brackets.join(seed_lines(seeds).where(F.col("region").isin(list(SEMIFINALS)) & (F.col("line") > 0)), ["Season", "TeamID"])
    teams = teams.select("Season", "bracket", "TeamID", "region", "line")
    placed = pairs.join(brackets.withColumnRenamed("TeamID", "Team1"), ["Season", "Team1"])
    placed = placed.toDF(*placed.columns)  # columns of its own, so that the keys of the two sides differ
    keys = ["Season", "bracket"]
    return teams.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInPandas(
        lambda t, g: _play(t, g) if len(t) else pd.DataFrame(columns=["Season", "bracket", "TeamID", "teams_left", "p", "picked", "beaten"]),
        "Season int, bracket bigint, TeamID bigint, teams_left int, p double, picked boolean, beaten bigint",
    )


def filled_out(odds: DataFrame, preds: DataFrame, teams: DataFrame) -> DataFrame:
    """Every game of the filled-out brackets with its named pick, from the result of :func:`advancement`."""
    pairing = F.concat_ws("_", "Season", F.least("TeamID", "beaten"), F.greatest("TeamID", "beaten"))
    games = odds.where(F.col("picked") & F.col("beaten").isNotNull()).select("Season", "bracket", "teams_left", pairing.alias("ID"))
    return games.join(feat.matchup_picks(preds, teams), "ID")
