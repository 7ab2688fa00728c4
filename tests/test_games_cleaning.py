from pyspark.sql import functions as F

from courtside.operators import audits
from courtside.operators import games as gm
from courtside.operators.membership import may_be_in
from courtside.operators.seasons import season_profiles
from tests.helpers import box, game_row, games_df

GOOD_W = box(30, 60, 5, 15, 10, 14, 10, 25, 15, 10, 5, 3, 15)
GOOD_L = box(25, 60, 4, 16, 8, 10, 9, 20, 12, 12, 4, 2, 18)


def rows():
    base = game_row(2018, 10, 1, 75, 2, 62, GOOD_W, GOOD_L, "2017-12-01 00:00:00")
    repeat = base
    redelivered = game_row(2018, 10, 1, 75, 2, 62, GOOD_W, GOOD_L, "2018-05-20 00:00:00")
    with_null = game_row(2018, 11, 3, 75, 4, 62, dict(GOOD_W, Ast=None), GOOD_L, "2019-01-01 00:00:00")
    bad_threes = game_row(2018, 12, 5, 75, 6, 62, dict(GOOD_W, FGM3=16), GOOD_L)
    bad_score = game_row(2018, 13, 7, 76, 8, 62, GOOD_W, GOOD_L)
    same_team = game_row(2018, 14, 9, 75, 9, 62, GOOD_W, GOOD_L)
    return [base, repeat, redelivered, with_null, bad_threes, bad_score, same_team]


def test_clean_and_quarantine_partition_the_rows(spark):
    raw = games_df(spark, rows())
    clean = gm.clean_games(raw).collect()
    quarantine = gm.quarantine(raw).collect()
    assert sum(r.deliveries for r in clean) + len(quarantine) == raw.count()
    first = [r for r in clean if r.WTeamID == 1][0]
    assert first.deliveries == 3 and str(first.first_loaded_at).startswith("2017-12-01")
    assert any(r.WTeamID == 3 and r.WAst is None for r in clean)
    reasons = {r.WTeamID: r.reason for r in quarantine}
    assert "WFGM3>WFGA3" in reasons[5] and "WScore<>2*WFGM+WFGM3+WFTM" in reasons[7]
    assert reasons[9] == "WTeamID=LTeamID"


def test_ingest_audit_law(spark):
    audit = audits.game_ingest_audit(games_df(spark, rows())).collect()[0]
    assert audit.raw_rows == 7 and audit.exact_repeats == 1 and audit.redeliveries == 1
    assert audit.invalid_games == 3 and audit.games == 2
    assert audit.raw_rows == audit.exact_repeats + audit.redeliveries + audit.invalid_games + audit.games
    assert audit.late_games == 1


def test_team_games_two_rows_per_game(spark):
    tg = gm.team_games(gm.clean_games(games_df(spark, rows())))
    assert tg.count() == 4
    assert tg.where(F.col("won")).count() == 2


def test_games_by_team_are_the_sides_of_the_clean_games(spark):
    unusual = game_row(2018, 15, 11, 675, 12, 62, dict(GOOD_W, FGM=330, FGA=400), dict(GOOD_L, Blk=None, PF=-3))
    raw = games_df(spark, rows() + [unusual, unusual])
    expected = gm.team_games(gm.clean_games(raw))
    dealt = gm.games_by_team(raw).select(*expected.columns)
    assert sorted(map(repr, dealt.collect())) == sorted(map(repr, expected.collect()))
    assert dealt.where("own.FGM = 330").count() == 1


def test_season_profiles_shuffle_games_once(spark):
    profiles = season_profiles(gm.games_by_team(games_df(spark, rows())))
    plan = profiles._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert profiles.count() == 4


def test_only_the_given_teams_games_are_kept(spark):
    raw = games_df(spark, rows())
    of = spark.createDataFrame([(2018, 1, "W01"), (2018, 1, "W01"), (2018, 4, "X02"), (2017, 3, "Y03")], "Season int, TeamID bigint, Seed string")
    kept = gm.games_by_team(raw, of)
    every = gm.games_by_team(raw)
    assert sorted(r.TeamID for r in kept.collect()) == [1, 4]
    assert kept.exceptAll(every.where("TeamID in (1, 4)")).isEmpty()


def test_other_teams_games_stay_where_they_are_read(spark):
    of = spark.range(2000).selectExpr("2018 as Season", "3 * id as TeamID")
    sides = spark.range(6000).selectExpr("2018 as Season", "id as TeamID")
    passed = {r.TeamID for r in sides.where(may_be_in(of, "Season", "TeamID")).collect()}
    assert passed >= set(range(0, 6000, 3)) and len(passed) < 2050
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = gm.games_by_team(games_df(spark, rows()), of)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert plan.index("Exchange hashpartitioning(Season") < plan.index("getbit(")
        assert [r.TeamID for r in kept.collect()] == [3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
