"""Jobs over the box scores, rating pages, seeds and rankings of one data set.

Every public function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame. Jobs that publish tables write them under the
session's shared work folder (see :mod:`courtside.session`), replacing the previous
output of the same job, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.metrics import PROFILE_METRICS
from courtside.operators import audits, features as feat, games as gm, names, rankings as rk
from courtside.operators import ratings as rt, rpi, seasons as ss, seeds as sd
from courtside.operators.adjusted import adjusted_ratings
from courtside.plans.common import Inputs, run_dir
from courtside.schemas import GAME_COLUMNS, GAMES, INPUTS

PROFILE_COLUMNS = ["Season", "TeamID", "Wins", "Losses", "WinPCT", *PROFILE_METRICS, "AdjO", "AdjD", "AdjEM"]


# box scores -----------------------------------------------------------------------

def write_clean_games(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Write the clean game table (by Season) and the quarantine; return the clean table."""
    clean = gm.clean_games(raw)
    clean.write.partitionBy("Season").parquet(f"{out}/clean_games")
    gm.quarantine(raw).write.partitionBy("Season").parquet(f"{out}/quarantine")
    return read_clean_games(spark, f"{out}/clean_games")


def read_clean_games(spark: SparkSession, path: str) -> DataFrame:
    schema = ",".join(f"{f.name} {f.dataType.simpleString()}" for f in GAMES.fields if f.name != "loaded_at")
    df = spark.read.schema(f"{schema}, first_loaded_at timestamp, deliveries bigint").parquet(path)
    return df.select(*GAME_COLUMNS, "first_loaded_at", "deliveries")


def clean_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, de-duplicated games written by season, invalid rows quarantined."""
    return write_clean_games(spark, Inputs(spark, data_dir).games, run_dir(spark, data_dir, "games"))


def game_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.game_ingest_audit(Inputs(spark, data_dir).games)


def team_game_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.team_game_metrics(Inputs(spark, data_dir).team_games())


def team_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).records()


def undefeated_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.undefeated(Inputs(spark, data_dir).records())


def team_season_game_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.game_counts(Inputs(spark, data_dir).team_games())


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strong each team's opponents were: their mean win share, and their
    opponents' mean win share, weighted by games played."""
    return ss.schedule_strength(Inputs(spark, data_dir).team_games())


def rpi_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's RPI and rank on each ranking day, from box scores alone.

    Also writes the ranks in the form of the rankings table, with SystemName RPI, to stand in for it.
    """
    out = run_dir(spark, data_dir, "rpi")
    rpi.rpi_rankings(gm.games_by_team(Inputs(spark, data_dir).games)).write.parquet(f"{out}/index")
    index = spark.read.parquet(f"{out}/index")
    index.select("Season", "RankingDayNum", F.lit("RPI").alias("SystemName"), "TeamID", "OrdinalRank").write.parquet(f"{out}/rankings")
    return index


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's offence and defence per season, adjusted for opponents and venue, from box scores alone."""
    return adjusted_ratings(gm.games_by_team(Inputs(spark, data_dir).games))


def season_league_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.league_averages(Inputs(spark, data_dir).team_games())


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.head_to_head(Inputs(spark, data_dir).clean_games())


def team_season_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season profiles, written partitioned by Season."""
    inp = Inputs(spark, data_dir)
    out = run_dir(spark, data_dir, "profiles")
    inp.profiles().select(*PROFILE_COLUMNS).write.partitionBy("Season").parquet(out)
    return spark.read.parquet(out).select(*PROFILE_COLUMNS)


def team_season_profiles_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).profiles(compat=True).select(*PROFILE_COLUMNS)


def season_metric_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = [*PROFILE_METRICS, "WinPCT", "AdjO", "AdjD", "AdjEM"]
    return ss.metric_leaders(Inputs(spark, data_dir).profiles(), metrics)


def hot_team_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each season's most frequent team (ties to the smaller id)."""
    inp = Inputs(spark, data_dir)
    counts = ss.game_counts(inp.team_games())
    top = counts.groupBy("Season").agg(
        F.max_by("TeamID", F.struct(F.col("games"), -F.col("TeamID"))).alias("TeamID"),
        F.max("games").alias("games"))
    prof = inp.profiles().select("Season", "TeamID", "Wins", "Losses", "WinPCT", "SEf", "PIE", "AdjEM")
    return (top.join(prof, ["Season", "TeamID"], "left")
            .select("Season", "TeamID", "games", "Wins", "Losses", "WinPCT", "SEf", "PIE", "AdjEM"))


# ratings --------------------------------------------------------------------------

def rating_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.rating_cells(Inputs(spark, data_dir).rating_pages)


def rating_team_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.rating_team_links(Inputs(spark, data_dir).rating_pages)


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """A team for every spelling on the rating pages that is no team's name."""
    inp = Inputs(spark, data_dir)
    return names.suggest_aliases(rt.rating_team_links(inp.rating_pages), inp.teams, inp.aliases)


def page_ratings_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.page_ratings_raw(Inputs(spark, data_dir).rating_pages)


def write_ratings(spark: SparkSession, pages: DataFrame, aliases: DataFrame, out: str) -> DataFrame:
    """Write per-season rating files, the combined table and the missing-alias audit."""
    ratings = rt.build_ratings(pages, aliases)
    ratings.write.parquet(f"{out}/ratings")
    combined = spark.read.parquet(f"{out}/ratings")
    (combined.repartition("Season").write.partitionBy("Season")
     .option("header", True).csv(f"{out}/ratings_by_season"))
    rt.missing_required_aliases(pages, aliases).write.parquet(f"{out}/missing_required_aliases")
    return combined


def build_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return write_ratings(spark, inp.rating_pages, inp.aliases, run_dir(spark, data_dir, "ratings"))


def read_season_files(spark: SparkSession, path: str, seasons=None) -> DataFrame:
    """Read per-season rating files back, the season taken from each file's folder."""
    df = (spark.read.schema("TeamName string, AdjO double, AdjD double, AdjEM double, Season int")
          .option("header", True).csv(path))
    if seasons is not None:
        df = df.where(F.col("Season").isin(list(seasons)))
    return df.select("Season", "TeamName", "AdjO", "AdjD", "AdjEM")


def ratings_from_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, data_dir, "ratings-from-files")
    inp = Inputs(spark, data_dir)
    write_ratings(spark, inp.rating_pages, inp.aliases, out)
    return read_season_files(spark, f"{out}/ratings_by_season")


def missing_required_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return rt.missing_required_aliases(inp.rating_pages, inp.aliases)


def unmatched_rating_names(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return rt.unmatched_names(inp.ratings(), inp.teams)


def ratings_with_team_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).ratings_ids()


def team_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).mean_ratings()


def team_season_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return inp.season_ratings(inp.records())


def rating_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return rt.page_audit(inp.rating_pages, inp.aliases, inp.teams)


# seeds, rankings, tournament --------------------------------------------------------

def seed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sd.seed_lines(Inputs(spark, data_dir).seeds)


def tournament_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return sd.upsets(inp.tourney, inp.seeds)


def seed_line_matchup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return sd.line_matchup_records(inp.tourney, inp.seeds)


def final_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).final_rankings()


def ranking_rows_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.rows_per_season(Inputs(spark, data_dir).rankings)


def ranking_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.trajectories(Inputs(spark, data_dir).rankings)


def ranking_system_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.system_agreement(Inputs(spark, data_dir).rankings)


def ranking_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return rk.coverage_gaps(inp.seeds, inp.rankings, inp.final_rankings())


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return audits.table_row_counts({name: inp.table(name) for name in INPUTS})


# features and training set ----------------------------------------------------------

def team_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).team_features()


def incomplete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.incomplete_rows(Inputs(spark, data_dir).team_features())


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.correlation(Inputs(spark, data_dir).team_features())


def season_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, how each team feature is spread among seeded teams and how its mean
    moved from the season before, to spot changes in rating sources or schedules."""
    return feat.season_drift(Inputs(spark, data_dir).team_features())


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return feat.matchup_features(inp.matchups, inp.team_features())


def matchup_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable picks, also written as a one-column text file headed 'prediction'."""
    inp = Inputs(spark, data_dir)
    picks = feat.matchup_picks(inp.matchups, inp.teams)
    out = run_dir(spark, data_dir, "picks")
    write_sentences(picks, f"{out}/readable_picks")
    return picks


def write_sentences(picks: DataFrame, path: str) -> None:
    (picks.select(F.col("sentence").alias("prediction")).repartition(1).sortWithinPartitions("prediction")
     .write.option("header", True).csv(path))


def write_training_set(spark: SparkSession, inp: Inputs, out: str) -> DataFrame:
    """Write the training table by Season and the report of games with feature gaps."""
    training = inp.training_set()
    training.write.partitionBy("Season").parquet(f"{out}/training")
    written = read_training(spark, f"{out}/training")
    gaps = written.where(F.col("result") == 1).select(
        "Season", "DayNum", "WTeamID", "LTeamID", feat.missing_features(written).alias("missing"))
    gaps.where(F.size("missing") > 0).write.parquet(f"{out}/incomplete_games")
    return written


def read_training(spark: SparkSession, path: str) -> DataFrame:
    from courtside.schemas import FEATURES
    cols = ["Season", "DayNum", "WTeamID", "LTeamID", "result", *FEATURES]
    return spark.read.parquet(path).select(*cols)


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feature job, from raw tables to the written, mirrored training table.

    The ratings and clean games are written first and read back, so the training table
    is built from the published stage outputs instead of parsing pages and de-duplicating
    box scores a second time."""
    inp = Inputs(spark, data_dir)
    out = run_dir(spark, data_dir, "training")
    inp.ratings_override = write_ratings(spark, inp.rating_pages, inp.aliases, f"{out}/ratings")
    inp.clean_override = write_clean_games(spark, inp.games, f"{out}/games")
    return write_training_set(spark, inp, out)
