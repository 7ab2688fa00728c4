"""Final ranks: repeats count once, contradictions stop the job."""

import pytest

from courtside.operators.rankings import final_rankings

SCHEMA = "Season int, RankingDayNum int, SystemName string, TeamID bigint, OrdinalRank int"


def test_repeated_snapshot_rows_count_once(spark):
    rows = [(2015, 133, "RPI", 7, 12), (2015, 133, "RPI", 7, 12), (2015, 120, "RPI", 7, 30), (2019, 128, "NET", 8, 4)]
    got = {tuple(r) for r in final_rankings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(2015, 7, "RPI", 12), (2019, 8, "NET", 4)}


def test_every_contradicting_key_is_named(spark):
    rows = [(2015, 133, "RPI", 7, 12), (2015, 133, "RPI", 7, 13), (2016, 133, "RPI", 9, 1), (2016, 133, "RPI", 9, 2),
            (2016, 133, "RPI", 5, 3)]
    with pytest.raises(Exception, match="Season=2015 TeamID=7, Season=2016 TeamID=9"):
        final_rankings(spark.createDataFrame(rows, SCHEMA)).collect()
