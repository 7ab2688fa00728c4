"""Chances in small invented brackets against every possible outcome."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from courtside.operators import brackets as br

SEEDS = {"W01": 11, "W02": 12, "X01": 3, "X02": 14, "Y01": 15, "Y02a": 16, "Y02b": 7, "Z01": 18, "Z02": 19}


def chance(a, b):
    low, high = sorted((a, b))
    p = (low * 7 + high * 3) % 10 / 10 + 0.03
    return p if a == low else 1 - p


def outcomes():
    """The probability of every course of the tournament, with the teams left after each round."""
    s = SEEDS
    for wins in product((0, 1), repeat=8):
        p, turn, left = 1.0, iter(wins), []

        def play(a, b):
            nonlocal p
            winner, loser = (a, b) if next(turn) else (b, a)
            p *= chance(winner, loser)
            return winner

        opener = play(s["Y02a"], s["Y02b"])
        left.append((8, [t for t in s.values() if t not in (s["Y02a"], s["Y02b"])] + [opener]))
        four = [play(s["W01"], s["W02"]), play(s["X01"], s["X02"]), play(s["Y01"], opener), play(s["Z01"], s["Z02"])]
        two = [play(*four[:2]), play(*four[2:])]
        left += [(4, four), (2, two), (1, [play(*two)])]
        yield p, left


@pytest.fixture(scope="module")
def tables(spark):
    # a second bracket of the same season has the same seeds and higher ids
    ids = sorted(SEEDS.values())
    pairs = [(f"2019_{a + k}_{b + k}", chance(a, b)) for k in (0, 100) for a in ids for b in ids if a < b]
    seeds = [(2019, code, team + k) for k in (0, 100) for code, team in SEEDS.items()] + [(2019, "W01", 999), (2018, "Z02", 11)]
    return spark.createDataFrame(pairs, "ID string, Pred double"), spark.createDataFrame(seeds, "Season int, Seed string, TeamID bigint")


def test_chances_equal_full_enumeration(tables):
    got = {(r.bracket, r.TeamID, r.teams_left): r.p for r in br.advancement(*tables).collect()}
    want = dict.fromkeys(((3 + k, t + k, n) for k in (0, 100) for t in SEEDS.values() for n in (8, 4, 2, 1)), 0.0)
    for p, rounds in outcomes():
        for n, left in rounds:
            for team in left:
                want[3, team, n] += p
                want[103, team + 100, n] += p
    assert got == pytest.approx(want, abs=1e-12)


def test_bracket_filled_out_with_the_likelier_teams(spark, tables):
    preds, seeds = tables
    teams = spark.createDataFrame([(t + k, f"Team {t + k}") for k in (0, 100) for t in SEEDS.values()], "TeamID bigint, TeamName string")
    games = br.filled_out(br.advancement(preds, seeds), preds, teams).where("bracket = 3").collect()
    assert sorted(g.teams_left for g in games) == [1, 2, 2, 4, 4, 4, 4, 8]
    assert all(chance(g.winner, g.loser) > 0.5 and g.winner_name == f"Team {g.winner}" for g in games)
    out = [g.loser for g in games]
    assert sorted([*out, next(g.winner for g in games if g.teams_left == 1)]) == sorted(SEEDS.values())


def test_larger_regions_pair_best_with_worst():
    rounds = list(br._rounds(pd.Series(["W"] * 8), np.arange(1, 9)))
    assert [n for n, _ in rounds] == [32, 16, 8, 4, 2, 1]
    assert [int(place) for _, place in rounds[1][1]] == [1, 2, 3, 4, 4, 3, 2, 1]
    assert [int(place) for _, place in rounds[2][1]] == [1, 2, 2, 1, 1, 2, 2, 1]
