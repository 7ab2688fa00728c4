"""Streams that deliver the same input more than once."""

from courtside.operators.games import clean_games, team_games
from courtside.operators.seasons import records
from courtside.schemas import GAMES, RATING_PAGES
from courtside.streaming import games, pages


def test_a_page_delivered_twice_counts_once(spark, small_dir, tmp_path):
    page = spark.read.schema(RATING_PAGES).parquet(f"{small_dir}/rating_pages.parquet").limit(1)
    aliases = spark.read.parquet(f"{small_dir}/aliases.parquet")
    counts = []
    for _ in range(2):
        page.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        pages.ingest_pages(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        counts.append(pages.current_ratings(spark, str(tmp_path / "out"), aliases).count())
    assert counts[0] == counts[1] > 0


def test_a_replayed_batch_of_games_counts_once(spark, small_dir, tmp_path):
    batch = spark.read.schema(GAMES).parquet(f"{small_dir}/games.parquet").where("Season = 2010")
    write, out = games._write_batch(str(tmp_path)), str(tmp_path)
    tally = lambda: games.clean_table(spark, out).groupBy().sum("deliveries").first()[0]
    write(batch, 0)
    once = tally()
    write(batch, 0)
    assert tally() == once > 0
    write(batch, 1)
    assert tally() == 2 * once


def test_records_count_each_game_once_over_batches_of_several_files(spark, small_dir, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    raw = spark.read.schema(GAMES).parquet(f"{small_dir}/games.parquet").where("Season = 2010")
    for _ in range(2):
        raw.repartition(3).write.mode("append").parquet(landing)
        games.team_records_stream(spark, landing, out, checkpoint, files_per_batch=2)
    assert spark.read.parquet(f"{out}/updates").select("batch_id").distinct().count() <= 4
    expected = records(team_games(clean_games(raw)))
    assert sorted(games.current_records(spark, out).collect()) == sorted(expected.collect())
