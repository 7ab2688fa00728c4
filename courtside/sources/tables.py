"""Typed readers for the input tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Readers declare the
schema, so Spark never samples files to infer it and column pruning and predicate
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    schema = schemas.INPUTS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_input(spark, data_dir, n) for n in names}
