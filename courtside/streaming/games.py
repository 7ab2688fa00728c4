"""Streaming ingest of box scores and running team records.

Both jobs read a folder of Parquet files with the games schema as a file stream, a given
number of files per micro-batch in arrival order, and keep no row out for lateness (there is no
watermark: a game delivered years late still counts).

``ingest_games`` collects games by identity through ``foreachBatch``: each micro-batch appends
its quarantined rows and a per-game delta (earliest delivery, delivery count) under the name
of this attempt, and notes the attempt last. Of a batch replayed after a failure only one noted
attempt counts, and the clean table is the merge of these deltas (:func:`clean_table`).

``team_records_stream`` is a stateful query: invalid games are filtered, streaming
de-duplication on the game identity drops re-deliveries and repeats, and a streaming
aggregation keeps wins and losses per (Season, TeamID) in the state store, emitting
updated rows each batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import games as gm
from courtside.schemas import GAME_COLUMNS, GAMES


def game_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(GAMES).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def _write_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        name = uuid.uuid4().hex
        attempt = F.lit(name).alias("attempt")
        gm.quarantine(batch).select("*", attempt).write.mode("append").parquet(f"{out}/quarantine")
        gm.clean_games(batch).select("*", attempt).write.mode("append").parquet(f"{out}/deltas")
        done = batch.sparkSession.createDataFrame([(batch_id, name)], "batch_id bigint, attempt string")
        done.coalesce(1).write.mode("append").parquet(f"{out}/attempts")
    return write


def ingest_games(spark: SparkSession, landing_dir: str, out: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Process every file now in ``landing_dir`` and stop; rerun to pick up new files."""
    query = (game_stream(spark, landing_dir, files_per_batch).writeStream
             .foreachBatch(_write_batch(out))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _counted(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Rows of one noted attempt for each batch."""
    attempts = spark.read.parquet(f"{out}/attempts").groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return spark.read.parquet(f"{out}/{table}").join(attempts, "attempt", "left_semi").drop("attempt")


def clean_table(spark: SparkSession, out: str) -> DataFrame:
    """The clean game table: all deltas merged by game identity."""
    deltas = _counted(spark, out, "deltas").select(*GAME_COLUMNS, "first_loaded_at", "deliveries")
    return gm.once_per_game(deltas, first_loaded_at=F.min("first_loaded_at"), deliveries=F.sum("deliveries").cast("bigint"))


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    return _counted(spark, out, "quarantine")


def _records_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # a replayed batch adds equal rows, which do not change the latest counts
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out}/updates")
    return write


def team_records_stream(spark: SparkSession, landing_dir: str, out: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Maintain wins and losses per team-season from the stream; stops when caught up.

    Every game ever counted is kept in the state store, so only valid ones go there, packed.
    """
    valid = game_stream(spark, landing_dir, files_per_batch).where(~gm.is_invalid())
    sides = gm.packed(valid.select(*GAME_COLUMNS)).dropDuplicates().select("Season", F.inline(F.array(
        F.struct(F.col("WTeamID").alias("TeamID"), F.lit(True).alias("won")),
        F.struct(F.col("LTeamID").alias("TeamID"), F.lit(False).alias("won")))))
    counts = sides.groupBy("Season", "TeamID").agg(
        F.count_if(F.col("won")).alias("Wins"), F.count_if(~F.col("won")).alias("Losses"))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(_records_batch(out))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_records(spark: SparkSession, out: str) -> DataFrame:
    """Latest emitted counts per (Season, TeamID), with the win share."""
    updates = spark.read.parquet(f"{out}/updates")
    latest = updates.groupBy("Season", "TeamID").agg(
        F.max_by(F.struct("Wins", "Losses"), "batch_id").alias("r"))
    return latest.select("Season", "TeamID", F.col("r.Wins").alias("Wins"), F.col("r.Losses").alias("Losses"),
                         (F.col("r.Wins") / (F.col("r.Wins") + F.col("r.Losses"))).alias("WinPCT"))
