"""Team-season roll-ups of the two-sided game view.

Everything here groups by (Season, TeamID). Spark's hash aggregation combines rows on
the map side before the shuffle, so a team that plays a large share of all games (the
schedule has one such team every season) reaches the reducers as one partial row per
map task instead of one row per game. Season profiles keep thirty means for each team, more
than a game's box counts take, so they are best given games that are already partitioned by
team (:func:`courtside.operators.games.games_by_team`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.metrics import GAME_METRICS, PROFILE_METRICS, metric_columns

KEYS = ["Season", "TeamID"]
COMPAT_OPPONENT_METRICS = ("RP", "BKP", "STP")
"""Metrics whose loss-side mean the original tool took over beaten opponents."""


def team_game_metrics(team_games: DataFrame) -> DataFrame:
    """Per-game metrics of each side: Season, DayNum, TeamID, OppID, won and 18 metrics."""
    return team_games.select("Season", "DayNum", "TeamID", "OppID", "won", *metric_columns())


def records(team_games: DataFrame) -> DataFrame:
    """Wins, losses and win share per (Season, TeamID)."""
    agg = team_games.groupBy(*KEYS).agg(
        F.count_if(F.col("won")).alias("Wins"),
        F.count_if(~F.col("won")).alias("Losses"),
    )
    return agg.withColumn("WinPCT", F.col("Wins") / (F.col("Wins") + F.col("Losses")))


def schedule_strength(team_games: DataFrame) -> DataFrame:
    """Per (Season, TeamID): games, the mean season win share of the opponents over its
    games (opp_win_pct) and the mean of those opponents' own opp_win_pct
    (opp_opp_win_pct), each opponent weighted by the games played against it.

    Games are first reduced to distinct (Season, TeamID, OppID) pairs with game and win
    counts; the partial aggregate does this before any shuffle. That bounds how often a
    very busy team appears as an opponent by the number of teams rather than by its
    games, so the joins on (Season, OppID) that follow carry no hot key. Win shares are
    summed from the same pairs, so the games are read and de-duplicated once.
    """
    pairs = team_games.groupBy("Season", "TeamID", "OppID").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("won")).alias("w"))
    win_pct = pairs.groupBy("Season", "TeamID").agg((F.sum("w") / F.sum("n")).alias("WinPCT"))

    def weighted(value: DataFrame, col: str, out: str) -> DataFrame:
        opp = value.select("Season", F.col("TeamID").alias("OppID"), F.col(col).alias("_v"))
        return (pairs.join(opp, ["Season", "OppID"])
                .groupBy("Season", "TeamID")
                .agg(F.sum("n").alias("games"), (F.sum(F.col("n") * F.col("_v")) / F.sum("n")).alias(out)))

    owp = weighted(win_pct, "WinPCT", "opp_win_pct")
    oowp = weighted(owp, "opp_win_pct", "opp_opp_win_pct").drop("games")
    return owp.join(oowp, ["Season", "TeamID"]).select(
        "Season", "TeamID", "games", "opp_win_pct", "opp_opp_win_pct")


def blend(mw: Column, ml: Column, win_pct: Column) -> Column:
    """Win/loss-weighted mean; falls back to whichever side is known."""
    return (F.when(mw.isNull(), ml)
            .when(ml.isNull(), mw)
            .otherwise(mw * win_pct + ml * (F.lit(1.0) - win_pct)))


def season_profiles(team_games: DataFrame, compat: bool = False) -> DataFrame:
    """Record plus the blended mean of the fifteen profile metrics per team-season.

    With ``compat`` the original tool's grouping quirks are reproduced: winless teams are
    left out, and for RP, BKP and STP the loss-side mean is taken over the team's wins,
    of the beaten opponent's value.
    """
    extra = metric_columns(COMPAT_OPPONENT_METRICS, swapped=True, prefix="opp_") if compat else []
    own = team_games.select(*KEYS, "won", *metric_columns(PROFILE_METRICS), *extra)
    won = F.col("won")
    aggs = [F.count_if(won).alias("Wins"), F.count_if(~won).alias("Losses")]
    for m in PROFILE_METRICS:
        aggs.append(F.avg(F.when(won, F.col(m))).alias(f"w_{m}"))
        if compat and m in COMPAT_OPPONENT_METRICS:
            aggs.append(F.avg(F.when(won, F.col(f"opp_{m}"))).alias(f"l_{m}"))
        else:
            aggs.append(F.avg(F.when(~won, F.col(m))).alias(f"l_{m}"))
    agg = own.groupBy(*KEYS).agg(*aggs)
    if compat:
        agg = agg.where(F.col("Wins") > 0)
    wp = F.col("Wins") / (F.col("Wins") + F.col("Losses"))
    agg = agg.withColumn("WinPCT", wp)
    return agg.select(*KEYS, "Wins", "Losses", "WinPCT",
                      *[blend(F.col(f"w_{m}"), F.col(f"l_{m}"), F.col("WinPCT")).alias(m)
                        for m in PROFILE_METRICS])


def undefeated(records_df: DataFrame) -> DataFrame:
    return records_df.where((F.col("Losses") == 0) & (F.col("Wins") > 0)).select(*KEYS, "Wins")


def game_counts(team_games: DataFrame) -> DataFrame:
    """Games per team-season, wins by venue, and the team's share of the season's games.

    The season total is a second, tiny aggregate (one row per season) joined back on
    Season; it never carries game rows.
    """
    won = F.col("won")
    per_team = team_games.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(won & (F.col("WLoc") == "H")).alias("home_wins"),
        F.count_if(won & (F.col("WLoc") == "A")).alias("away_wins"),
        F.count_if(won & (F.col("WLoc") == "N")).alias("neutral_wins"),
    )
    per_season = team_games.where(won).groupBy("Season").agg(F.count(F.lit(1)).alias("season_games"))
    return (per_team.join(per_season, "Season", "left")
            .select(*KEYS, "games", "home_wins", "away_wins", "neutral_wins",
                    (F.col("games") / F.col("season_games")).alias("share")))


def league_averages(team_games: DataFrame) -> DataFrame:
    """Per season: number of games and the mean of every game metric over team-games."""
    names = list(GAME_METRICS)
    metrics = team_games.select("Season", "won", *metric_columns(names))
    return metrics.groupBy("Season").agg(
        F.count_if(F.col("won")).alias("games"),
        *[F.avg(n).alias(n) for n in names],
    )


def metric_leaders(profiles: DataFrame, metrics: list[str], top: int = 10) -> DataFrame:
    """Top ``top`` teams per (Season, metric), highest first, ties to the smaller id.

    The profile is unpivoted to long form and ranked in a window partitioned by
    (Season, metric), so each window holds one season's teams for one metric.
    """
    long = profiles.unpivot(KEYS, metrics, "metric", "value").where(F.col("value").isNotNull())
    w = Window.partitionBy("Season", "metric").orderBy(F.col("value").desc(), F.col("TeamID"))
    return (long.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= top)
            .select("Season", "metric", F.col("position").cast("int"), "TeamID", "value"))


def head_to_head(games: DataFrame) -> DataFrame:
    """All-time record of each unordered pair of teams that met."""
    a = F.least("WTeamID", "LTeamID")
    a_won = F.col("WTeamID") == a
    return (games.select(
                a.alias("TeamA"), F.greatest("WTeamID", "LTeamID").alias("TeamB"), "Season",
                a_won.alias("a_won"),
                F.when(a_won, F.col("WScore")).otherwise(F.col("LScore")).alias("a_pts"),
                F.when(a_won, F.col("LScore")).otherwise(F.col("WScore")).alias("b_pts"))
            .groupBy("TeamA", "TeamB").agg(
                F.count(F.lit(1)).alias("games"),
                F.count_if(F.col("a_won")).alias("a_wins"),
                F.count_if(~F.col("a_won")).alias("b_wins"),
                F.sum("a_pts").cast("bigint").alias("a_points"),
                F.sum("b_pts").cast("bigint").alias("b_points"),
                F.min("Season").alias("first_season"),
                F.max("Season").alias("last_season")))
