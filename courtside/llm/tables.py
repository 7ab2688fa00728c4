"""Intermediate tables in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.session import fresh_path


BATCH_BYTES = 4 << 20
_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Let Arrow batches of this session hold ``BATCH_BYTES`` at most.

    Rows with texts are large and uneven: by default a Python worker gets up to 64 MB at once
    and needs several times that to work on it.
    """
    if int(spark.conf.get(_BATCH_CONF).rstrip("b")) > BATCH_BYTES:
        spark.conf.set(_BATCH_CONF, f"{BATCH_BYTES}b")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder that all executors share, and read it back.

    The work behind the table runs once, later stages need no lineage beyond the files if an
    executor is lost, and the planner knows the table's real size when it picks a join.
    """
    spark = frame.sparkSession
    path = fresh_path(spark, "llm", name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
