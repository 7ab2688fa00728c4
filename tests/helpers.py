"""Builders for small invented inputs used across the tests."""

from courtside import schemas

BOX = list(schemas.BOX_COUNTS)


def game_row(season, day, w, ws, l, ls, wbox, lbox, loaded="2020-01-01 00:00:00", wloc="N"):
    """A games row; wbox/lbox are dicts of box counts (missing keys are null)."""
    import datetime
    ts = datetime.datetime.fromisoformat(loaded)
    return ((season, day, w, ws, l, ls, wloc, 0)
            + tuple(wbox.get(c) for c in BOX) + tuple(lbox.get(c) for c in BOX) + (ts,))


def games_df(spark, rows):
    return spark.createDataFrame(rows, schemas.GAMES)


def box(fgm, fga, fgm3, fga3, ftm, fta, oreb, dreb, ast, tov, stl, blk, pf):
    return dict(zip(BOX, (fgm, fga, fgm3, fga3, ftm, fta, oreb, dreb, ast, tov, stl, blk, pf)))
