import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.operators import features as feat
from courtside.plans.common import Inputs
from courtside.schemas import FEATURES


@pytest.fixture(scope="module")
def team_features(spark, small_dir):
    return Inputs(spark, small_dir).team_features().persist()


def test_correlation_matches_pairwise_pandas(team_features):
    got = {(r.a, r.b): r for r in feat.correlation(team_features).collect()}
    assert len(got) == len(FEATURES) ** 2
    pdf = team_features.select(*[F.col(f).cast("double") for f in FEATURES]).toPandas()
    expected = pdf.corr(min_periods=2)
    for a in FEATURES:
        for b in FEATURES:
            r = got[(a, b)]
            assert r.n == int((pdf[a].notna() & pdf[b].notna()).sum())
            e = expected.loc[a, b]
            if r.r is None:
                assert math.isnan(e) or np.isclose(pdf[a].std(), 0) or np.isclose(pdf[b].std(), 0)
            else:
                assert r.r == pytest.approx(e, abs=1e-9)
                assert got[(b, a)].r == r.r


def test_training_set_is_mirrored(spark, small_dir):
    training = Inputs(spark, small_dir).training_set()
    sums = training.groupBy("Season", "WTeamID", "LTeamID").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(f).alias(f) for f in FEATURES])
    for r in sums.collect():
        assert r.rows == 2
        for f in FEATURES:
            assert r[f] is None or abs(r[f]) < 1e-9


def test_incomplete_rows_name_their_gaps(team_features):
    rows = feat.incomplete_rows(team_features).collect()
    assert rows and all(r.missing for r in rows)
    order = list(FEATURES)
    for r in rows:
        assert r.missing == sorted(r.missing, key=order.index)


def test_season_drift_matches_pandas(spark, team_features):
    # invented odd rows: a repeated team row, and a season whose features are all unknown
    first = team_features.orderBy("Season", "TeamID").first()
    blank = {c: None for c in team_features.columns}
    blank.update(Season=1999, TeamID=1)
    extra = spark.createDataFrame([first.asDict(), blank], team_features.schema)
    features = team_features.unionByName(extra)
    got = {(r.Season, r.feature): r for r in feat.season_drift(features).collect()}
    pdf = features.select("Season", *[F.col(f).cast("double") for f in FEATURES]).toPandas()
    seasons = sorted(pdf.Season.unique())
    assert len(got) == len(seasons) * len(FEATURES)
    for f in FEATURES:
        prev = None
        for s in seasons:
            vals = pdf.loc[pdf.Season == s, f].dropna()
            r = got[(s, f)]
            assert r.n == len(vals)
            if len(vals) == 0:
                assert r.mean is None and r.std is None
            else:
                assert r.mean == pytest.approx(vals.mean(), abs=1e-9)
                assert r.std == pytest.approx(vals.std(ddof=0), abs=1e-9)
            if prev is None or r.mean is None:
                assert r.mean_change is None
            else:
                assert r.mean_change == pytest.approx(r.mean - prev, abs=1e-9)
            prev = r.mean
