"""Ordinal ranking snapshots: the final rank per team-season and ranking audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The snapshot that feeds the model: RPI on day 133, or NET on day 128 where NET exists.
FINAL_SNAPSHOTS = (("RPI", 133), ("NET", 128))


def final_rankings(rankings: DataFrame, snapshots=FINAL_SNAPSHOTS) -> DataFrame:
    """One rank per (Season, TeamID) from the exact snapshot days (not an as-of lookup).

    Exact repeated rows count once. A team-season with two different ranks makes the
    job fail with a message naming every such key.
    """
    cond = None
    for system, day in snapshots:
        c = (F.col("SystemName") == system) & (F.col("RankingDayNum") == day)
        cond = c if cond is None else cond | c
    picked = rankings.where(cond).select("Season", "TeamID", "SystemName", "OrdinalRank")
    agg = picked.groupBy("Season", "TeamID").agg(
        F.min("SystemName").alias("SystemName"),
        F.min("OrdinalRank").alias("OrdinalRank"),
        F.count_distinct("OrdinalRank").alias("_ranks"))
    key = F.concat(F.lit("Season="), F.col("Season").cast("string"), F.lit(" TeamID="), F.col("TeamID").cast("string"))
    keys = agg.where(F.col("_ranks") > 1).agg(F.array_join(F.sort_array(F.collect_list(key)), ", "))
    message = F.concat(F.lit("conflicting final ranks for "), keys.scalar())
    checked = F.when(F.col("_ranks") > 1, F.raise_error(message).cast("int")).otherwise(F.col("OrdinalRank"))
    return agg.select("Season", "TeamID", "SystemName", checked.alias("OrdinalRank"))


def rows_per_season(rankings: DataFrame) -> DataFrame:
    return (rankings.groupBy("Season")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("SystemName").alias("systems"))
            .orderBy(F.col("rows").desc(), F.col("Season")))


def trajectories(rankings: DataFrame) -> DataFrame:
    """First, last and best rank of each team in each system and season.

    On a day with two ranks the smaller one counts, which min/max over (day, rank)
    structs give in the same single aggregation.
    """
    day, rank = F.col("RankingDayNum"), F.col("OrdinalRank")
    agg = rankings.groupBy("Season", "SystemName", "TeamID").agg(
        F.count_distinct(day).alias("days"),
        F.min(F.struct(day.alias("d"), rank.alias("r"))).alias("_first"),
        F.max(F.struct(day.alias("d"), (-rank).alias("r"))).alias("_last"),
        F.min(rank).alias("best_rank"))
    return agg.select(
        "Season", "SystemName", "TeamID", "days",
        F.col("_first.d").alias("first_day"), F.col("_first.r").alias("first_rank"),
        F.col("_last.d").alias("last_day"), (-F.col("_last.r")).alias("last_rank"),
        "best_rank",
        (F.col("_first.r") + F.col("_last.r")).alias("change"))


def pearson(x: str, y: str):
    """Pearson correlation over rows where both are known; null for fewer than two rows
    or zero variance. Written with regression sums, which return null where ``corr``
    would divide by zero."""
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))


def system_agreement(rankings: DataFrame) -> DataFrame:
    """Correlation of each pair of systems' ranks on their last day of each season.

    Each (Season, TeamID) group pairs only the few systems that ranked the team, so the
    self-join is bounded by the number of systems, not by the data.
    """
    last_day = rankings.groupBy("Season", "SystemName").agg(F.max("RankingDayNum").alias("RankingDayNum"))
    final = (rankings.join(last_day, ["Season", "SystemName", "RankingDayNum"], "left_semi")
             .groupBy("Season", "SystemName", "TeamID").agg(F.min("OrdinalRank").alias("rank")))
    a = final.select("Season", "TeamID", F.col("SystemName").alias("sys_a"), F.col("rank").alias("ra"))
    b = final.select("Season", "TeamID", F.col("SystemName").alias("sys_b"), F.col("rank").alias("rb"))
    pairs = a.join(b, ["Season", "TeamID"]).where(F.col("sys_a") < F.col("sys_b"))
    present = final.select("Season", "SystemName").distinct()
    sys_pairs = (present.alias("x").join(present.alias("y"), "Season")
                 .where(F.col("x.SystemName") < F.col("y.SystemName"))
                 .select("Season", F.col("x.SystemName").alias("sys_a"), F.col("y.SystemName").alias("sys_b")))
    stats = pairs.groupBy("Season", "sys_a", "sys_b").agg(
        F.count(F.lit(1)).alias("n"),
        pearson("ra", "rb").alias("r"))
    return (sys_pairs.join(stats, ["Season", "sys_a", "sys_b"], "left")
            .select("Season", "sys_a", "sys_b", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                    F.when(F.col("n") >= 2, F.col("r")).alias("r")))


def coverage_gaps(seeds: DataFrame, rankings: DataFrame, finals: DataFrame, first_season: int = 2003) -> DataFrame:
    """Seeded team-seasons without a final rank, and whether any other ranking exists."""
    seeded = seeds.where(F.col("Season") >= first_season).select("Season", "TeamID", "Seed").distinct()
    ranked = rankings.select("Season", "TeamID").distinct().withColumn("ranked_elsewhere", F.lit(True))
    return (seeded.join(finals, ["Season", "TeamID"], "left_anti")
            .join(ranked, ["Season", "TeamID"], "left")
            .select("Season", "TeamID", "Seed",
                    F.coalesce(F.col("ranked_elsewhere"), F.lit(False)).alias("ranked_elsewhere")))
