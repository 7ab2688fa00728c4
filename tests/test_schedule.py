"""Strength of schedule against a direct computation over invented games."""

from collections import defaultdict

import pytest

from courtside.operators import games as gm
from courtside.operators import seasons as ss
from tests.helpers import box, game_row, games_df

B = box(20, 50, 5, 15, 10, 14, 8, 20, 10, 12, 5, 3, 15)

# invented games: team 1 plays far more than anyone (the busy visitor), 2 and 3 meet
# twice, team 5 never wins, and a second season reuses the ids
GAMES = [
    (2010, 10, 2, 1), (2010, 11, 3, 1), (2010, 12, 1, 4), (2010, 13, 4, 1), (2010, 14, 2, 1),
    (2010, 15, 2, 3), (2010, 16, 2, 3), (2010, 17, 3, 5), (2010, 18, 1, 5), (2010, 19, 4, 5),
    (2011, 10, 1, 2), (2011, 11, 2, 3),
]


def brute(games):
    played = defaultdict(list)
    wins = defaultdict(int)
    for season, _, w, l in games:
        played[(season, w)].append(l)
        played[(season, l)].append(w)
        wins[(season, w)] += 1
    wp = {k: wins[k] / len(v) for k, v in played.items()}
    owp = {(s, t): sum(wp[(s, o)] for o in opps) / len(opps) for (s, t), opps in played.items()}
    oowp = {(s, t): sum(owp[(s, o)] for o in opps) / len(opps) for (s, t), opps in played.items()}
    return {k: (len(played[k]), owp[k], oowp[k]) for k in played}


def test_schedule_strength_matches_direct_computation(spark):
    rows = [game_row(s, d, w, 70, l, 60, B, B) for s, d, w, l in GAMES]
    tg = gm.team_games(games_df(spark, rows))
    got = {(r.Season, r.TeamID): r for r in ss.schedule_strength(tg).collect()}
    expected = brute(GAMES)
    assert set(got) == set(expected)
    for k, (n, owp, oowp) in expected.items():
        assert got[k].games == n
        assert got[k].opp_win_pct == pytest.approx(owp, abs=1e-12)
        assert got[k].opp_opp_win_pct == pytest.approx(oowp, abs=1e-12)
