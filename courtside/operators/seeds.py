"""Tournament seeds and seed-line reports over tournament results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seed_lines(seeds: DataFrame) -> DataFrame:
    """Seed codes such as 'X07' or 'Z16b' split into region, line and play-in flag."""
    seed = F.col("Seed")
    return seeds.distinct().select(
        "Season", "TeamID", "Seed",
        F.substring(seed, 1, 1).alias("region"),
        F.substring(seed, 2, 2).try_cast("int").alias("line"),
        F.substring(seed, 4, 1).isin("a", "b").alias("play_in"))


def games_with_lines(tourney: DataFrame, seeds: DataFrame) -> DataFrame:
    """Distinct tournament games of two seeded teams with both seed lines."""
    lines = seed_lines(seeds).select("Season", "TeamID", "line")
    w = lines.select("Season", F.col("TeamID").alias("WTeamID"), F.col("line").alias("w_line"))
    l = lines.select("Season", F.col("TeamID").alias("LTeamID"), F.col("line").alias("l_line"))
    return tourney.distinct().join(w, ["Season", "WTeamID"]).join(l, ["Season", "LTeamID"])


def upsets(tourney: DataFrame, seeds: DataFrame) -> DataFrame:
    g = games_with_lines(tourney, seeds).where(F.col("w_line") > F.col("l_line"))
    return g.select("Season", "DayNum", "WTeamID", "LTeamID", "w_line", "l_line",
                    (F.col("w_line") - F.col("l_line")).alias("line_gap"),
                    (F.col("WScore") - F.col("LScore")).alias("margin"))


def line_matchup_records(tourney: DataFrame, seeds: DataFrame) -> DataFrame:
    g = games_with_lines(tourney, seeds).where(F.col("w_line") != F.col("l_line"))
    better = F.least("w_line", "l_line")
    return (g.select(better.alias("better_line"), F.greatest("w_line", "l_line").alias("worse_line"),
                     (F.col("w_line") == better).alias("better_won"), "Season")
            .groupBy("better_line", "worse_line").agg(
                F.count(F.lit(1)).alias("games"),
                F.count_if("better_won").alias("better_wins"),
                F.min("Season").alias("first_season"),
                F.max("Season").alias("last_season"))
            .select("better_line", "worse_line", "games", "better_wins",
                    (F.col("better_wins") / F.col("games")).alias("better_win_share"),
                    "first_season", "last_season"))
