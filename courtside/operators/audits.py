"""Ingest audits and table-level counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.games import by_game, is_invalid
from courtside.schemas import GAME_COLUMNS

LATE_MONTH = 5
"""Deliveries from 1 May of the season's calendar year on arrive after its tournament."""


def game_ingest_audit(raw: DataFrame) -> DataFrame:
    """Per season: raw rows, exact repeats, re-deliveries, invalid and valid games, late games.

    One aggregation per game identity (partially combined before its shuffle) reduces
    the raw rows to one row per game; a second, per-season aggregation counts them.
    """
    per_game = by_game(raw).groupBy(*GAME_COLUMNS).agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_distinct("loaded_at").alias("distinct_raw"),
        F.min("loaded_at").alias("first_loaded_at"))
    per_game = per_game.withColumn("valid", ~is_invalid())
    cutoff = F.make_timestamp(F.col("Season"), F.lit(LATE_MONTH), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    valid = F.col("valid")
    return per_game.groupBy("Season").agg(
        F.sum("raw").cast("bigint").alias("raw_rows"),
        F.sum(F.col("raw") - F.col("distinct_raw")).cast("bigint").alias("exact_repeats"),
        F.sum(F.col("distinct_raw") - 1).cast("bigint").alias("redeliveries"),
        F.count_if(~valid).alias("invalid_games"),
        F.count_if(valid).alias("games"),
        F.count_if(valid & (F.col("first_loaded_at") >= cutoff)).alias("late_games"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw row count of each named table, as one small union of global counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
