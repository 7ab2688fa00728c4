"""Shared pieces of the jobs: input loading, the derived tables, and output locations."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import features as feat
from courtside.operators import games as gm
from courtside.operators import rankings as rk
from courtside.operators import ratings as rt
from courtside.operators import seasons as ss
from courtside.session import fresh_path
from courtside.sources.tables import read_input


def run_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A new output folder for one run of a job on one data set; earlier output stays as it is."""
    slug = re.sub(r"[^A-Za-z0-9]+", "_", data_dir.strip("/"))[-40:]
    digest = hashlib.sha1(data_dir.encode()).hexdigest()[:10]
    return fresh_path(spark, "runs", f"{slug}-{digest}", *parts)


class Inputs:
    """Lazily read input tables of one data set, and the tables every job derives."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}
        self.clean_override: DataFrame | None = None
        self.ratings_override: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_input(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    # derived tables -------------------------------------------------------------
    def clean_games(self) -> DataFrame:
        if self.clean_override is not None:
            return self.clean_override
        return gm.clean_games(self.games)

    def team_games(self) -> DataFrame:
        return gm.team_games(self.clean_games())

    def records(self) -> DataFrame:
        return ss.records(self.team_games())

    def ratings(self) -> DataFrame:
        if self.ratings_override is not None:
            return self.ratings_override
        return rt.build_ratings(self.rating_pages, self.aliases)

    def ratings_ids(self) -> DataFrame:
        return rt.with_team_ids(self.ratings(), self.teams)

    def mean_ratings(self) -> DataFrame:
        return rt.team_mean_ratings(self.ratings_ids())

    def season_ratings(self, team_seasons: DataFrame) -> DataFrame:
        return rt.team_season_ratings(team_seasons, self.ratings_ids())

    def profiles(self, compat: bool = False, of: DataFrame | None = None) -> DataFrame:
        """Season profiles of all teams, or of the team-seasons ``of`` (Season, TeamID)."""
        games = self.games if self.clean_override is None else self.clean_override
        prof = ss.season_profiles(gm.games_by_team(games, of), compat=compat)
        return rt.attach_season_ratings(prof, self.ratings_ids()).drop("rated_this_season")

    def final_rankings(self) -> DataFrame:
        return rk.final_rankings(self.rankings)

    def team_features(self) -> DataFrame:
        """Only seeded teams have features, so the games of all others are dropped before they are shuffled."""
        return feat.team_features(self.seeds, self.final_rankings(), self.profiles(of=self.seeds))

    def training_set(self) -> DataFrame:
        return feat.training_set(self.tourney, self.team_features())
