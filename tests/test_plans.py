"""The core jobs plan as pure JVM work: no Python evaluation and no Cartesian product."""

from courtside.plans.common import Inputs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_plan_stays_in_the_jvm(spark, small_dir):
    plan = physical(Inputs(spark, small_dir).training_set())
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_snapshot_filter_reaches_the_scan(spark, small_dir):
    plan = physical(Inputs(spark, small_dir).final_rankings())
    assert "PushedFilters" in plan and "RankingDayNum" in plan.split("PushedFilters")[1].split("]")[0]


def test_seed_scan_reads_only_its_columns(spark, small_dir):
    from pyspark.sql import functions as F
    plan = physical(Inputs(spark, small_dir).seeds.select("Season").where(F.col("Season") > 2002))
    assert "ReadSchema: struct<Season:int>" in plan


def test_rating_attachment_parses_pages_once(spark, small_dir):
    from courtside.operators import ratings as rt
    base = spark.createDataFrame([(2010, 1101), (2011, 1102)], "Season int, TeamID bigint")
    plan = physical(rt.attach_season_ratings(base, Inputs(spark, small_dir).ratings_ids()))
    assert plan.count("rating_pages.parquet") == 1


def test_schedule_strength_reads_games_once(spark, small_dir):
    from courtside.operators import seasons as ss
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # the static plan shows exchange reuse directly
    try:
        plan = physical(ss.schedule_strength(Inputs(spark, small_dir).team_games()))
    finally:
        spark.conf.set(key, before)
    assert plan.count("games.parquet") == 1 and "ReusedExchange" in plan
