"""Per-game efficiency metrics as Column expressions over one team's side of a game.

A team-game row carries two structs of box counts: ``own`` (the team) and ``opp`` (its
opponent). Every metric is a function of those two sides; applying the same function
with the sides swapped gives the opponent's value, which the compatibility roll-up uses.

All divisions go through :func:`ratio`, so a zero denominator or a null count yields
null instead of failing the job (Spark runs with ANSI arithmetic).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.numeric import ratio


class Side:
    """Accessor for one side's box counts inside a struct column."""

    def __init__(self, struct: str):
        self.struct = struct

    def __getattr__(self, name: str) -> Column:
        return F.col(f"{self.struct}.{name}")


Metric = Callable[[Side, Side], Column]

# Free-throw attempts count as 0.44 of a field-goal attempt in possession and
# shooting estimates; possessions are scaled by 0.96.
FT_WEIGHT = 0.44
POSS_SCALE = 0.96


def poss(s: Side, o: Side) -> Column:
    return POSS_SCALE * (s.FGA + s.TO + FT_WEIGHT * s.FTA - s.OR)


def shot_attempts(s: Side) -> Column:
    return s.FGA + FT_WEIGHT * s.FTA


def sef(s: Side, o: Side) -> Column:
    return ratio(s.Score, shot_attempts(s))


def sop(s: Side, o: Side) -> Column:
    return ratio(shot_attempts(s), poss(s, o))


def tsp(s: Side, o: Side) -> Column:
    return ratio(s.Score * 100, 2 * shot_attempts(s))


def impact(s: Side) -> Column:
    return (s.Score + s.FGM + s.FTM - s.FGA - s.FTA + s.DR + 0.5 * s.OR + s.Ast + s.Stl
            + 0.5 * s.Blk - s.PF - s.TO)


def pie(s: Side, o: Side) -> Column:
    return ratio(impact(s), impact(s) + impact(o))


def efgp(s: Side, o: Side) -> Column:
    return ratio(s.FGM + 0.5 * s.FGM3, s.FGA)


def tor(s: Side, o: Side) -> Column:
    return ratio(s.TO, s.FGA + FT_WEIGHT * s.FTA + s.TO)


def orp(s: Side, o: Side) -> Column:
    return ratio(s.OR, s.OR + o.DR)


def ftr(s: Side, o: Side) -> Column:
    return ratio(s.FTA, s.FGA)


def drp(s: Side, o: Side) -> Column:
    return ratio(s.DR, s.DR + o.OR)


def rp(s: Side, o: Side) -> Column:
    return (orp(s, o) + drp(s, o)) / 2


def ortm(s: Side, o: Side) -> Column:
    return (s.OR - s.TO).cast("double")


def ar(s: Side, o: Side) -> Column:
    return ratio(s.Ast * 100, s.FGA + s.FTA * FT_WEIGHT + s.Ast + s.TO)


def bkp(s: Side, o: Side) -> Column:
    return ratio(s.Blk * 100, o.FGA)


def stp(s: Side, o: Side) -> Column:
    return ratio(s.Stl * 100, poss(o, s))


def ptsdf(s: Side, o: Side) -> Column:
    return (s.Score - o.Score).cast("double")


def four_factor(s: Side, o: Side) -> Column:
    return 0.4 * efgp(s, o) + 0.25 * tor(s, o) + 0.2 * orp(s, o) + 0.15 * ftr(s, o)


def ftp(s: Side, o: Side) -> Column:
    return F.when(s.FTA == 0, F.lit(0.0)).otherwise(ratio(s.FTM, s.FTA))


GAME_METRICS: dict[str, Metric] = {
    "Poss": lambda s, o: poss(s, o).cast("double"),
    "SEf": sef,
    "SOp": sop,
    "TSP": tsp,
    "PIE": pie,
    "eFGP": efgp,
    "ToR": tor,
    "ORP": orp,
    "FTR": ftr,
    "DRP": drp,
    "RP": rp,
    "ORTM": ortm,
    "AR": ar,
    "BKP": bkp,
    "STP": stp,
    "PtsDf": ptsdf,
    "FourFactor": four_factor,
    "FTP": ftp,
}
"""Every per-game metric, in report order."""

PROFILE_METRICS = ("SEf", "SOp", "TSP", "PIE", "eFGP", "ToR", "ORP", "FTR", "DRP", "RP",
                   "ORTM", "AR", "BKP", "STP", "PtsDf")
"""The fifteen metrics rolled up into a team's season profile."""

OWN = Side("own")
OPP = Side("opp")


def metric_columns(names=None, swapped: bool = False, prefix: str = "") -> list[Column]:
    """Columns for the named metrics; ``swapped`` evaluates them for the opponent."""
    names = list(names or GAME_METRICS)
    s, o = (OPP, OWN) if swapped else (OWN, OPP)
    return [GAME_METRICS[n](s, o).alias(prefix + n) for n in names]
