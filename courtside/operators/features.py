"""Team features, the mirrored tournament training set and matchup features.

Feature tables have one row per seeded team-season, a tiny fraction of the game data.
They are joined to games on (Season, TeamID); the planner broadcasts them when their
measured size allows, otherwise it shuffles both sides on that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.seeds import seed_lines
from courtside.schemas import FEATURES

FIRST_FEATURE_SEASON = 2003
"""Box scores, pages and rankings start with this season."""

PROFILE_FEATURES = [f for f in FEATURES if f not in ("Seed", "OrdinalRank")]

MEAN_DECIMAL = "decimal(38,12)"
"""Exact type in which feature means are summed."""


def team_features(seeds: DataFrame, finals: DataFrame, profiles: DataFrame,
                  first_season: int = FIRST_FEATURE_SEASON) -> DataFrame:
    """The 21 features of every seeded team-season from ``first_season`` on."""
    seeded = (seed_lines(seeds).where(F.col("Season") >= first_season)
              .select("Season", "TeamID", F.col("line").alias("Seed")))
    ranks = finals.select("Season", "TeamID", "OrdinalRank")
    prof = profiles.select("Season", "TeamID", *PROFILE_FEATURES)
    return (seeded.join(ranks, ["Season", "TeamID"], "left")
            .join(prof, ["Season", "TeamID"], "left")
            .select("Season", "TeamID", *FEATURES))


def _side_features(features: DataFrame, prefix: str, id_col: str) -> DataFrame:
    return features.select("Season", F.col("TeamID").alias(id_col),
                           F.lit(True).alias(f"{prefix}found"),
                           *[F.col(f).alias(prefix + f) for f in FEATURES])


def differences(a: str, b: str, negate: bool = False) -> list[Column]:
    out = []
    for f in FEATURES:
        d = F.col(a + f).cast("double") - F.col(b + f).cast("double")
        out.append((-d if negate else d).alias(f))
    return out


def training_set(tourney: DataFrame, features: DataFrame,
                 first_season: int = FIRST_FEATURE_SEASON) -> DataFrame:
    """Two rows per distinct tournament game: winner minus loser (result 1) and its
    negation (result 0). The game's ids are kept unswapped in both rows; the two
    orientations come from one ``inline`` pass rather than a union."""
    games = (tourney.where(F.col("Season") >= first_season)
             .select("Season", "DayNum", "WTeamID", "LTeamID").distinct())
    joined = (games.join(_side_features(features, "w_", "WTeamID"), ["Season", "WTeamID"], "left")
              .join(_side_features(features, "l_", "LTeamID"), ["Season", "LTeamID"], "left"))
    pos = F.struct(F.lit(1).alias("result"), *differences("w_", "l_"))
    neg = F.struct(F.lit(0).alias("result"), *differences("w_", "l_", negate=True))
    return joined.select("Season", "DayNum", "WTeamID", "LTeamID", F.inline(F.array(pos, neg)))


def missing_features(features: DataFrame) -> Column:
    return F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in FEATURES]))


def incomplete_rows(features: DataFrame) -> DataFrame:
    return (features.select("Season", "TeamID", missing_features(features).alias("missing"))
            .where(F.size("missing") > 0))


def complete(df: DataFrame) -> DataFrame:
    """Rows with every feature known."""
    cond = None
    for f in FEATURES:
        c = F.col(f).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def correlation(features: DataFrame) -> DataFrame:
    """Pearson r of every ordered feature pair over pairwise-complete rows.

    Each row emits its 231 unordered pairs (diagonal included) through one
    ``transform`` over constant index arrays; a partial aggregate per map task
    collapses them before the shuffle, and the mirrored pairs are added at the end, so
    the work is linear in the rows.
    """
    names = list(FEATURES)
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    values = F.array(*[F.col(f).cast("double") for f in names])
    left = F.array(*[F.lit(i) for i, _ in pairs])
    right = F.array(*[F.lit(j) for _, j in pairs])
    long = features.select(values.alias("v")).select(F.inline(F.transform(
        F.sequence(F.lit(0), F.lit(len(pairs) - 1)),
        lambda k: F.struct(F.get(left, k).alias("i"), F.get(right, k).alias("j"),
                           F.get(F.col("v"), F.get(left, k)).alias("x"),
                           F.get(F.col("v"), F.get(right, k)).alias("y")))))
    r = F.try_divide(F.regr_sxy("y", "x"), F.sqrt(F.regr_sxx("y", "x") * F.regr_syy("y", "x")))
    stats = long.groupBy("i", "j").agg(
        F.regr_count("y", "x").alias("n"),
        F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)).alias("r"))
    name = F.array(*[F.lit(n) for n in names])
    named = stats.select(F.get(name, F.col("i")).alias("a"), F.get(name, F.col("j")).alias("b"), "n", "r")
    mirrored = named.where(F.col("a") != F.col("b")).select(
        F.col("b").alias("a"), F.col("a").alias("b"), "n", "r")
    out = named.unionByName(mirrored)
    return out.select("a", "b", F.col("n").cast("bigint"), F.when(F.col("n") >= 2, F.col("r")).alias("r"))


def season_drift(features: DataFrame) -> DataFrame:
    """Per season and feature among seeded teams: known values, mean, population
    deviation, and the change of the mean from the season before.

    A rating source or schedule change shows up as a jump in ``mean_change`` or a
    change of spread. The 21 features are turned into (feature, value) rows by one
    ``inline`` pass and aggregated with a partial aggregate before the shuffle; the
    season-over-season change is a window over one feature's seasons, a few dozen rows.

    Means are summed as decimals (values to 12 places), so they are exact and do not
    depend on how rows are split into partitions; a floating-point sum would change in
    its last bits with the partition layout. Values that are not finite are left out.
    """
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                       for f in FEATURES])
    exact = F.col("value").try_cast(MEAN_DECIMAL)
    stats = (features.select("Season", F.inline(values))
             .groupBy("Season", "feature")
             .agg(F.count(exact).alias("n"), F.avg(exact).alias("mean"),
                  F.stddev_pop(F.when(exact.isNotNull(), F.col("value"))).alias("std")))
    previous = F.lag("mean").over(Window.partitionBy("feature").orderBy("Season"))
    return stats.select("Season", "feature", "n", F.col("mean").cast("double").alias("mean"), "std",
                        (F.col("mean") - previous).cast("double").alias("mean_change"))


def matchup_keys(matchups: DataFrame) -> DataFrame:
    """Split ids of the form '<season>_<team1>_<team2>' into integer columns."""
    parts = F.split("ID", "_")
    return matchups.select(
        "ID", "Pred",
        F.get(parts, 0).try_cast("int").alias("Season"),
        F.get(parts, 1).try_cast("bigint").alias("Team1"),
        F.get(parts, 2).try_cast("bigint").alias("Team2"))


def matchup_features(matchups: DataFrame, features: DataFrame) -> DataFrame:
    keys = matchup_keys(matchups)
    joined = (keys.join(_side_features(features, "a_", "Team1"), ["Season", "Team1"], "left")
              .join(_side_features(features, "b_", "Team2"), ["Season", "Team2"], "left"))
    return joined.select("ID", "Season", "Team1", "Team2", *differences("a_", "b_"))


def matchup_picks(matchups: DataFrame, teams: DataFrame) -> DataFrame:
    """Winner, loser, probability and a sentence for each matchup from its Pred.

    Pred above 0.5 picks Team1; anything else (0.5 included) picks Team2 with 1 - Pred.
    The probability is rounded to six decimals before formatting so the printed value
    is the correctly rounded one.
    """
    keys = matchup_keys(matchups)
    pred = F.when(F.isnan("Pred"), F.lit(None).cast("double")).otherwise(F.col("Pred"))
    first = pred > 0.5
    picks = keys.select(
        "ID",
        F.when(first, F.col("Team1")).otherwise(F.col("Team2")).alias("winner"),
        F.when(first, F.col("Team2")).otherwise(F.col("Team1")).alias("loser"),
        F.when(first, pred).otherwise(F.lit(1.0) - pred).alias("p"))
    names = teams.select("TeamID", "TeamName")
    wn = names.select(F.col("TeamID").alias("winner"), F.col("TeamName").alias("winner_name"))
    ln = names.select(F.col("TeamID").alias("loser"), F.col("TeamName").alias("loser_name"))
    out = picks.join(wn, "winner", "left").join(ln, "loser", "left")
    sentence = F.format_string("%s beats %s: %.6f", F.col("winner_name"), F.col("loser_name"),
                               F.rint(F.col("p") * 1e6) / 1e6)
    return out.select("ID", "winner", "loser", "winner_name", "loser_name", "p", sentence.alias("sentence"))
