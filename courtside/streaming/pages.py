"""Streaming upkeep of the ratings table as saved rating pages arrive.

Each micro-batch extracts team rows from its pages (as the batch ratings job does), appends
them under a name of their own, and then notes which urls that write covers. The current
ratings keep, for each url, only the rows of one write: the latest fetch, and the last noted
of equal fetches. A page delivered twice, or a batch run again after a failure, thus counts
once, and nothing written before is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import ratings as rt
from courtside.schemas import RATING_PAGES


def _write_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        written = F.lit(f"{batch_id:012d}-{uuid.uuid4().hex}").alias("written")
        rt.page_team_rows(rt.latest_rows(batch)).select("*", written).write.mode("append").parquet(f"{out}/rows")
        fetched = batch.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))  # needs no parsing
        fetched.select("url", "fetched_at", written).write.mode("append").parquet(f"{out}/fetches")
    return write


def ingest_pages(spark: SparkSession, landing_dir: str, out: str, checkpoint: str, files_per_batch: int = 1) -> None:
    stream = spark.readStream.schema(RATING_PAGES).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    query = (stream.writeStream.foreachBatch(_write_batch(out))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_ratings(spark: SparkSession, out: str, aliases: DataFrame) -> DataFrame:
    """Ratings from the latest fetch of every url seen so far, names canonical."""
    fetches = spark.read.parquet(f"{out}/fetches").groupBy("url").agg(F.max_by("written", F.struct("fetched_at", "written")).alias("written"))
    rows = spark.read.parquet(f"{out}/rows").join(fetches, ["url", "written"], "left_semi")
    return rt.canonical_names(rows, aliases).select("Season", "TeamName", "AdjO", "AdjD", "AdjEM")
