"""Per-game metrics and season profiles on an invented three-game season.

Team 1101 wins both its games, 1102 wins one and loses one, 1103 loses both. The
expected values were worked out by hand from the metric definitions.
"""

import pytest
from pyspark.sql import functions as F

from courtside.operators import games as gm
from courtside.operators import seasons as ss
from tests.helpers import box, game_row, games_df

GAMES = [
    game_row(2019, 1, 1101, 80, 1102, 65, box(28, 60, 8, 20, 16, 25, 12, 24, 15, 10, 7, 4, 16),
             box(24, 50, 5, 18, 12, 15, 8, 20, 11, 14, 5, 3, 20)),
    game_row(2019, 2, 1101, 75, 1103, 51, box(30, 62, 6, 17, 9, 12, 10, 26, 17, 9, 6, 5, 12),
             box(22, 55, 7, 22, 0, 0, 9, 21, 10, 13, 4, 2, 15)),
    game_row(2019, 3, 1102, 72, 1103, 64, box(26, 50, 6, 16, 14, 20, 9, 25, 14, 12, 8, 6, 17),
             box(25, 60, 4, 19, 10, 16, 11, 18, 12, 15, 6, 1, 19)),
]

GAME1 = {
    1101: dict(Poss=66.24, SEf=1.126761, SOp=1.071860, TSP=56.338028, PIE=0.606335, eFGP=0.533333,
               ToR=0.123457, ORP=0.375, FTR=0.416667, DRP=0.75, RP=0.5625, ORTM=2.0, AR=15.625, BKP=8.0,
               STP=11.648030, PtsDf=15.0, FourFactor=0.381698, FTP=0.64),
    1102: dict(Poss=60.096, SEf=1.148410, SOp=0.941826, TSP=57.420495, PIE=0.393665, eFGP=0.53,
               ToR=0.198300, ORP=0.25, FTR=0.3, DRP=0.625, RP=0.4375, ORTM=-6.0, AR=13.480392, BKP=5.0,
               STP=7.548309, PtsDf=-15.0, FourFactor=0.356575, FTP=0.8),
}

SEASON = {
    1101: dict(SEf=1.120752, SOp=1.064621, TSP=56.037623, PIE=0.659299, eFGP=0.532796, ToR=0.120722,
               ORP=0.348790, FTR=0.305108, DRP=0.746429, RP=0.547609, ORTM=1.5, AR=16.924850, BKP=8.545455,
               STP=11.120625, PtsDf=19.5),
    1102: dict(SEf=1.186450, SOp=0.966463, TSP=59.322492, PIE=0.539472, eFGP=0.555, ToR=0.183896,
               ORP=0.291667, FTR=0.35, DRP=0.659722, RP=0.475694, ORTM=-4.5, AR=14.994913, BKP=7.5,
               STP=9.639395, PtsDf=-3.5),
    1103: dict(SEf=0.940963, SOp=0.977030, TSP=47.048167, PIE=0.301228, eFGP=0.456818, ToR=0.187007,
               ORP=0.281349, FTR=0.133333, DRP=0.672043, RP=0.476696, ORTM=-4.0, AR=12.790520, BKP=2.612903,
               STP=8.199865, PtsDf=-16.0),
}


@pytest.fixture(scope="module")
def team_games(spark):
    return gm.team_games(gm.clean_games(games_df(spark, GAMES)))


def test_game_one_metrics(team_games):
    rows = {r.TeamID: r for r in ss.team_game_metrics(team_games).where(F.col("DayNum") == 1).collect()}
    for team, expected in GAME1.items():
        for name, value in expected.items():
            assert rows[team][name] == pytest.approx(value, abs=1e-6), (team, name)


def test_season_profiles(team_games):
    rows = {r.TeamID: r for r in ss.season_profiles(team_games).collect()}
    assert rows[1101].WinPCT == 1.0 and rows[1103].WinPCT == 0.0 and rows[1102].WinPCT == 0.5
    for team, expected in SEASON.items():
        for name, value in expected.items():
            assert rows[team][name] == pytest.approx(value, abs=1e-6), (team, name)


def test_compat_profiles(team_games):
    rows = {r.TeamID: r for r in ss.season_profiles(team_games, compat=True).collect()}
    assert set(rows) == {1101, 1102}
    assert rows[1102].RP == pytest.approx(0.5, abs=1e-6)
    assert rows[1102].BKP == pytest.approx(6.0, abs=1e-6)
    assert rows[1102].STP == pytest.approx(10.921875, abs=1e-6)
    assert rows[1102].SEf == pytest.approx(SEASON[1102]["SEf"], abs=1e-6)


def test_game_laws(team_games):
    m = ss.team_game_metrics(team_games)
    by_game = m.groupBy("Season", "DayNum").agg(F.sum("PIE").alias("pie"), F.sum("PtsDf").alias("pts"))
    for r in by_game.collect():
        assert r.pie == pytest.approx(1.0) and r.pts == 0
    zero_fta = m.where((F.col("DayNum") == 2) & (F.col("TeamID") == 1103)).first()
    assert zero_fta.FTR == 0.0 and zero_fta.FTP == 0.0


def test_zero_denominator_gives_null(spark):
    empty = box(0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0)
    rows = [game_row(2019, 5, 1, 2, 2, 0, dict(empty, FGM=1, FGA=1), empty)]
    m = ss.team_game_metrics(gm.team_games(gm.clean_games(games_df(spark, rows)))).collect()
    loser = [r for r in m if r.TeamID == 2][0]
    assert loser.SEf is None and loser.eFGP is None and loser.ORP is None
