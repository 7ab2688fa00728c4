"""Jobs over the mirrored training set: splits, scaling, baseline scores, evaluation,
and the fitted model families scored on held-out seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import evaluation as ev
from courtside.operators import features as feat
from courtside.operators import models as md
from courtside.operators import splits as sp
from courtside.operators.scaling import standardize
from courtside.plans.common import Inputs, run_dir
from courtside.schemas import FEATURES
from courtside.session import checkpoint_dir

_FEATURES: dict[tuple, DataFrame] = {}
_TRAINING: dict[tuple, DataFrame] = {}
_SOURCES = ("games", "tourney", "teams", "seeds", "rankings", "rating_pages", "aliases")


def input_files(spark: SparkSession, data_dir: str) -> list[tuple]:
    """Path, time of change and length of every input file. Lists files, reads none."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([f"{data_dir}/{name}.parquet" for name in _SOURCES]).select("path", "modificationTime", "length"))
    return [tuple(f) for f in files.collect()]


def _state(spark: SparkSession, data_dir: str) -> tuple:
    """Changes when the application, or any file of the input tables, does."""
    return spark.sparkContext.applicationId, data_dir, frozenset(input_files(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 team features of every seeded team-season, computed once per session and state
    of the input files, and checkpointed.

    Both the training set and the matchups to forecast are built from this table, so
    the feature plan (box scores, rating pages, rankings) runs once. The checkpoint lives
    in the session's checkpoint directory (shared storage on a cluster) and cuts the
    lineage back to the raw tables.
    """
    key = _state(spark, data_dir)
    if key not in _FEATURES:
        checkpoint_dir(spark)
        _FEATURES[key] = Inputs(spark, data_dir).team_features().checkpoint()
    return _FEATURES[key]


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mirrored training set of a data set, computed once per session from the
    checkpointed feature table and checkpointed itself."""
    key = _state(spark, data_dir)
    if key not in _TRAINING:
        features = feature_table(spark, data_dir)
        _TRAINING[key] = feat.training_set(Inputs(spark, data_dir).tourney, features).checkpoint()
    return _TRAINING[key]


def season_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.season_split(training_table(spark, data_dir))


def random_game_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sp.random_game_split(training_table(spark, data_dir), 0.2, seed)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sp.stratified_split(training_table(spark, data_dir), 0.3, seed)


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sp.game_folds(training_table(spark, data_dir), 10, seed)


def standardized_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(training_table(spark, data_dir))


# seed-based stand-in scores ---------------------------------------------------------

def formula_scores(training: DataFrame) -> DataFrame:
    """Three fixed predictors from single features: seed line, rank and rating margin."""
    def clipped(x):
        return F.when(x.isNull(), F.lit(0.5)).otherwise(F.least(F.greatest(x, F.lit(0.02)), F.lit(0.98)))
    models = {
        "seed": clipped(F.lit(0.5) - 0.03 * F.col("Seed")),
        "rank": clipped(F.lit(0.5) - F.col("OrdinalRank") / 150.0),
        "rating": clipped(F.lit(0.5) + F.col("AdjEM") / 60.0),
    }
    arr = F.array(*[F.struct(F.lit(k).alias("model"), v.alias("p")) for k, v in models.items()])
    out = training.select("Season", "WTeamID", "LTeamID", F.col("result").alias("label"), F.inline(arr))
    return out.withColumn("prediction", (F.col("p") > 0.5).cast("int"))


def seed_baseline(training: DataFrame) -> DataFrame:
    return formula_scores(training).where(F.col("model") == "seed") \
        .select("Season", "WTeamID", "LTeamID", "label", "p", "prediction")


def seed_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return seed_baseline(training_table(spark, data_dir))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.metrics_by_season_and_overall(seed_baseline(training_table(spark, data_dir)))


def baseline_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(seed_baseline(training_table(spark, data_dir)))


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(seed_baseline(training_table(spark, data_dir)))


def season_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    per_season = ev.metrics(seed_baseline(training_table(spark, data_dir)), ["Season"])
    return ev.score_summary(per_season, "log_loss").select(
        "folds", "mean_log_loss", "std_log_loss", "std_x100")


def baseline_leaderboard_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three formula predictors ranked under four metrics; the board is also written."""
    scored = formula_scores(training_table(spark, data_dir))
    board = ev.metrics(scored, ["model"]).withColumn("neg_log_loss", -F.col("log_loss"))
    ranks = ev.rank_per_metric(board, "model", ["accuracy", "f1", "auroc", "neg_log_loss"]) \
        .select("metric", "model", "value", "position")
    out = run_dir(spark, data_dir, "baseline_leaderboard")
    ranks.write.parquet(out)
    return spark.read.parquet(out)


# fitted families on held-out seasons ------------------------------------------------

def season_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    split = sp.season_split(training_table(spark, data_dir))
    complete = feat.complete(split)
    return complete.where(F.col("split") == "train"), complete.where(F.col("split") == "test")


def held_out_scores(spark: SparkSession, data_dir: str, family: str, params: dict | None = None) -> DataFrame:
    """Fit ``family`` on the train seasons and score the test seasons."""
    train, test = season_sides(spark, data_dir)
    fitted = md.fit(family, train, params)
    return md.scored_rows(fitted, test).select("Season", "WTeamID", "LTeamID", "label", "p", "prediction")


def logistic_model_scores(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    return held_out_scores(spark, data_dir, "logistic", {"C": C})


def rbf_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return held_out_scores(spark, data_dir, "rbf_svm")


def newton_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return held_out_scores(spark, data_dir, "newton_boosting")


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return held_out_scores(spark, data_dir, "decision_tree")


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return held_out_scores(spark, data_dir, "random_forest")


def gradient_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return held_out_scores(spark, data_dir, "gradient_boosting")


def upset_probability_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Reliability of held-out tournament forecasts: the logistic model fitted on the
    train seasons scores the test seasons, and its probabilities are bucketed against
    the outcomes. Each game appears in both orientations, so bin k mirrors bin
    bins-1-k; the bins below one half count underdog wins, i.e. upsets."""
    return ev.reliability(held_out_scores(spark, data_dir, "logistic", {"C": 1.0}), bins)


def linear_svm_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return held_out_scores(spark, data_dir, "linear_svm")


def calibrated_svm_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel-SVM margins of the test seasons with their Platt-calibrated probabilities."""
    train, test = season_sides(spark, data_dir)
    fitted = md.fit("rbf_svm", train)
    return md.scored_rows(fitted, test).select("Season", "WTeamID", "LTeamID", "label", "margin", "p")


