"""Box-score ingest: validation, quarantine, de-duplication, and the two-sided game view.

A delivered row identifies its game by every column except ``loaded_at``. Exact repeats
and later re-deliveries of a game therefore collapse to one clean row that remembers
its earliest delivery and how many raw rows carried it. Validity depends only on the
game's values, so all raw rows of a game land on the same side.

Shuffles: the collapse is one hash aggregation on the game identity. The two-sided view is
a narrow ``inline`` over each clean row and adds no shuffle. Roll-ups that need every value
of a team's games take :func:`games_by_team`, where each game crosses the network once for
each of its teams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.membership import may_be_in
from courtside.schemas import BOX_COUNTS, GAME_COLUMNS

SIDES = ("W", "L")
GAME_KEYS = ("Season", "DayNum", "WTeamID", "LTeamID", "WScore", "LScore")
"""Part of a game's identity, enough to bring its rows together."""


def _gt(a: Column, b: Column) -> Column:
    """a > b where both are known; unknown comparisons never invalidate."""
    return F.coalesce(a > b, F.lit(False))


def _side_checks(s: str) -> list[Column]:
    fgm, fga, fgm3, fga3, ftm, fta = (F.col(f"{s}{n}") for n in ("FGM", "FGA", "FGM3", "FGA3", "FTM", "FTA"))
    score = F.col(f"{s}Score")
    return [
        F.when(_gt(fgm, fga), F.lit(f"{s}FGM>{s}FGA")),
        F.when(_gt(fgm3, fga3), F.lit(f"{s}FGM3>{s}FGA3")),
        F.when(_gt(ftm, fta), F.lit(f"{s}FTM>{s}FTA")),
        F.when(_gt(fgm3, fgm), F.lit(f"{s}FGM3>{s}FGM")),
        F.when(F.coalesce(score != 2 * fgm + fgm3 + ftm, F.lit(False)),
               F.lit(f"{s}Score<>2*{s}FGM+{s}FGM3+{s}FTM")),
    ]


def invalid_reasons() -> Column:
    """Array of rule names a game breaks; empty for a valid game."""
    return F.array_compact(F.array(*invalid_reasons_list()))


def is_invalid() -> Column:
    """True when the game breaks any rule; a plain predicate that compiles with the scan."""
    cond = F.lit(False)
    for check in invalid_reasons_list():
        cond = cond | check.isNotNull()
    return cond


def invalid_reasons_list() -> list[Column]:
    checks: list[Column] = []
    for s in SIDES:
        checks += _side_checks(s)
    checks += [
        F.when(F.coalesce(F.col("WScore") <= F.col("LScore"), F.lit(False)), F.lit("WScore<=LScore")),
        F.when(F.coalesce(F.col("WTeamID") == F.col("LTeamID"), F.lit(False)), F.lit("WTeamID=LTeamID")),
    ]
    return checks


def with_validity(raw: DataFrame) -> DataFrame:
    """Adds ``reason``: the broken rules joined by ';', or null for a valid game."""
    reasons = invalid_reasons()
    return raw.withColumn("reason", F.when(is_invalid(), F.array_join(reasons, ";")))


def quarantine(raw: DataFrame) -> DataFrame:
    """One row per raw row of an invalid game, with the rules it breaks."""
    return with_validity(raw.where(is_invalid()))


_PLACE = {c: i for i, c in enumerate(f"{s}{c}" for s in SIDES for c in BOX_COUNTS)}


def packed(rows: DataFrame) -> DataFrame:
    """The same rows with all box counts in an array of bytes, into which they nearly always fit,
    or in one of integers where some count of the game does not. Equal games stay equal."""
    fits = F.lit(True)
    for c in _PLACE:
        fits = fits & F.coalesce(F.col(c).between(-128, 127), F.lit(True))
    return rows.select(*[c for c in rows.columns if c not in _PLACE],
                       F.when(fits, F.array(*[F.col(c).cast("tinyint") for c in _PLACE])).alias("_bytes"),
                       F.when(~fits, F.array(*_PLACE)).alias("_integers"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the rows that :func:`packed` was given."""
    def count(c: str) -> Column:
        i = F.lit(_PLACE[c])
        return F.coalesce(F.get("_bytes", i).cast("int"), F.get("_integers", i)).alias(c)

    return rows.select(*[count(c) if c in _PLACE else F.col(c) for c in columns])


def spread_by(rows: DataFrame, *keys: str) -> DataFrame:
    """The same rows, hash-partitioned on ``keys``.

    An explicit partition count keeps the work spread over all tasks even when the input
    arrives as a single file.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """:func:`spread_by`, with the rows packed on their way."""
    return unpacked(spread_by(packed(rows), *keys), rows.columns)


def by_game(rows: DataFrame) -> DataFrame:
    """Hash-partition raw rows so that all rows of a game meet.

    The partitioning columns are part of the game identity, so a per-game aggregation that
    follows needs no exchange of its own.
    """
    return dealt(rows, *GAME_KEYS)


def once_per_game(rows: DataFrame, **sums: Column) -> DataFrame:
    """One row per distinct game with the aggregates ``sums``. Games stay packed until their rows have met."""
    small = packed(rows)
    game = [c for c in small.columns if c in GAME_COLUMNS or c.startswith("_")]
    met = spread_by(small, *GAME_KEYS).groupBy(*game).agg(*[v.alias(n) for n, v in sums.items()])
    return unpacked(met, [*GAME_COLUMNS, *sums])


def collapse_deliveries(rows: DataFrame) -> DataFrame:
    """One row per distinct game with its first delivery time and delivery count."""
    return once_per_game(rows.select(*GAME_COLUMNS, "loaded_at"), first_loaded_at=F.min("loaded_at"), deliveries=F.count(F.lit(1)))


def clean_games(raw: DataFrame) -> DataFrame:
    """Valid games, each once, with ``first_loaded_at`` and ``deliveries``."""
    return collapse_deliveries(raw.where(~is_invalid()))


def _side(prefix: str) -> Column:
    return F.struct(
        F.col(f"{prefix}Score").alias("Score"),
        *[F.col(f"{prefix}{c}").alias(c) for c in BOX_COUNTS],
    )


def team_games(games: DataFrame) -> DataFrame:
    """Two rows per game, one from each team's point of view.

    Columns: Season, DayNum, WLoc, TeamID, OppID, won, own (struct of the team's box
    counts and Score) and opp (the same for the opponent).
    """
    w = F.struct(F.col("WTeamID").alias("TeamID"), F.col("LTeamID").alias("OppID"),
                 F.lit(True).alias("won"), _side("W").alias("own"), _side("L").alias("opp"))
    l = F.struct(F.col("LTeamID").alias("TeamID"), F.col("WTeamID").alias("OppID"),
                 F.lit(False).alias("won"), _side("L").alias("own"), _side("W").alias("opp"))
    return games.select("Season", "DayNum", "WLoc", F.inline(F.array(w, l)))


def games_by_team(raw: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """:func:`team_games` of the valid games among ``raw``, each once, partitioned on Season and TeamID.

    Both sides of a game are dealt to their teams before repeats are dropped, so neither the
    de-duplication nor a roll-up by team and season shuffles again. With ``of`` (Season, TeamID), only
    these teams' sides are kept; nearly all others are dropped before they cross the network.
    """
    w = F.struct(F.col("WTeamID").alias("TeamID"), F.lit(True).alias("won"))
    l = F.struct(F.col("LTeamID").alias("TeamID"), F.lit(False).alias("won"))
    games = packed(raw.where(~is_invalid()).select(*GAME_COLUMNS))
    sides = games.select("*", F.inline(F.array(w, l)))
    if of is not None:
        sides = sides.where(may_be_in(of, "Season", "TeamID")).join(of.select("Season", "TeamID"), ["Season", "TeamID"], "left_semi")
    once = unpacked(spread_by(sides, "Season", "TeamID").distinct(), [*GAME_COLUMNS, "TeamID", "won"])

    def of_side(winner: str, loser: str, name: str) -> Column:
        return F.when(F.col("won"), F.col(winner)).otherwise(F.col(loser)).alias(name)

    def box(first: str, second: str, name: str) -> Column:
        return F.struct(*[of_side(f"{first}{c}", f"{second}{c}", c) for c in ("Score", *BOX_COUNTS)]).alias(name)

    return once.select("Season", "DayNum", "WLoc", "TeamID", of_side("LTeamID", "WTeamID", "OppID"), "won", box("W", "L", "own"), box("L", "W", "opp"))
