"""Feature standardization fitted on one set of rows and applied to any other.

The fitted statistics are one mean and one population deviation per feature: a fixed,
tiny result (two numbers per feature) computed by a single global aggregate. Applying
them is a plain projection, so scoring a row never depends on the other rows scored
with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.schemas import FEATURES


@dataclass(frozen=True)
class Scaler:
    features: tuple[str, ...]
    means: tuple[float | None, ...]
    stds: tuple[float | None, ...]

    def transform(self, df: DataFrame) -> DataFrame:
        cols = {}
        for f, m, s in zip(self.features, self.means, self.stds):
            x = F.col(f).cast("double")
            if m is None:
                cols[f] = F.lit(None).cast("double")
            elif not s:
                cols[f] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                cols[f] = (x - F.lit(m)) / F.lit(s)
        return df.withColumns(cols)


def fit_scaler(df: DataFrame, features=FEATURES) -> Scaler:
    """Mean and population standard deviation of each feature over its non-null values."""
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"),
                 F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
    row = df.agg(*aggs).collect()[0]
    return Scaler(tuple(features), tuple(row[f"m_{f}"] for f in features), tuple(row[f"s_{f}"] for f in features))


def standardize(df: DataFrame, features=FEATURES) -> DataFrame:
    return fit_scaler(df, features).transform(df)
