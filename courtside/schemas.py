"""Declared schemas of the input tables.

Every reader applies one of these instead of inferring types, so a file with a
drifted column type fails at read time rather than deep inside a job.
"""

from pyspark.sql import types as T

_BOX_COUNTS = ["FGM", "FGA", "FGM3", "FGA3", "FTM", "FTA", "OR", "DR",
               "Ast", "TO", "Stl", "Blk", "PF"]
"""Box-score counts recorded for each side of a game, in table order."""

BOX_COUNTS = tuple(_BOX_COUNTS)

GAME_HEAD = [
    T.StructField("Season", T.IntegerType()),
    T.StructField("DayNum", T.IntegerType()),
    T.StructField("WTeamID", T.LongType()),
    T.StructField("WScore", T.IntegerType()),
    T.StructField("LTeamID", T.LongType()),
    T.StructField("LScore", T.IntegerType()),
    T.StructField("WLoc", T.StringType()),
    T.StructField("NumOT", T.IntegerType()),
]

GAME_COLUMNS = [f.name for f in GAME_HEAD] + [f"W{c}" for c in _BOX_COUNTS] + [f"L{c}" for c in _BOX_COUNTS]
"""Columns that identify a delivered game: everything except the delivery time."""

GAMES = T.StructType(
    GAME_HEAD
    + [T.StructField(f"W{c}", T.IntegerType()) for c in _BOX_COUNTS]
    + [T.StructField(f"L{c}", T.IntegerType()) for c in _BOX_COUNTS]
    + [T.StructField("loaded_at", T.TimestampType())]
)

TOURNEY = T.StructType(GAME_HEAD)

TEAMS = T.StructType([
    T.StructField("TeamID", T.LongType()),
    T.StructField("TeamName", T.StringType()),
    T.StructField("FirstD1Season", T.IntegerType()),
    T.StructField("LastD1Season", T.IntegerType()),
])

SEEDS = T.StructType([
    T.StructField("Season", T.IntegerType()),
    T.StructField("Seed", T.StringType()),
    T.StructField("TeamID", T.LongType()),
])

RANKINGS = T.StructType([
    T.StructField("Season", T.IntegerType()),
    T.StructField("RankingDayNum", T.IntegerType()),
    T.StructField("SystemName", T.StringType()),
    T.StructField("TeamID", T.LongType()),
    T.StructField("OrdinalRank", T.IntegerType()),
])

RATING_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("canonical", T.StringType()),
    T.StructField("required", T.BooleanType()),
])

MATCHUPS = T.StructType([
    T.StructField("ID", T.StringType()),
    T.StructField("Pred", T.DoubleType()),
])

RATINGS = T.StructType([
    T.StructField("Season", T.IntegerType()),
    T.StructField("TeamName", T.StringType()),
    T.StructField("AdjO", T.DoubleType()),
    T.StructField("AdjD", T.DoubleType()),
    T.StructField("AdjEM", T.DoubleType()),
])

INPUTS = {
    "teams": TEAMS,
    "games": GAMES,
    "tourney": TOURNEY,
    "seeds": SEEDS,
    "rankings": RANKINGS,
    "rating_pages": RATING_PAGES,
    "aliases": ALIASES,
    "matchups": MATCHUPS,
}
"""Input tables in the order reports list them."""

FEATURES = ("Seed", "OrdinalRank", "SEf", "SOp", "TSP", "PIE", "eFGP", "ToR", "ORP", "FTR",
            "AdjO", "AdjD", "AdjEM", "DRP", "RP", "ORTM", "AR", "BKP", "STP", "PtsDf", "WinPCT")
"""The 21 model features, in model order."""
