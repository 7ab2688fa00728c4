"""Team ratings from saved rating pages, name reconciliation and the per-season rating.

Each saved page is one row holding the whole HTML text (tens to hundreds of kB). A single
file, even a single row group, may hold very many pages, and parsing is nearly all of the
work, so pages are first dealt to all tasks by url. Extraction is narrow after that:
regular-expression functions split a page into rows and cells and ``inline``/``posexplode``
turn them into table rows. Only the small per-row results take part in joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import html as H
from courtside.functions.numeric import parse_number

CELLS_PER_ROW = 21
"""td cells in one team row of the rating table."""
ADJ_EM_CELL = 4
"""0-based cell of the efficiency margin within a team row."""
LEFT_CELLS_PER_ROW = 8
"""td-left cells in one team row; the first two hold AdjO and AdjD."""
RATING_VALUES = ("AdjO", "AdjD", "AdjEM")


def spread(pages: DataFrame) -> DataFrame:
    """The same pages, dealt by url to as many tasks as a shuffle has."""
    return pages.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "url")


def latest_rows(pages: DataFrame) -> DataFrame:
    """``url``, ``fetched_at`` and ``rows`` (see :func:`team_rows`) of each url as last fetched."""
    parsed = spread(pages).select("url", "fetched_at", team_rows(F.col("html")).alias("rows"))
    latest = F.max_by(F.struct("rows", "fetched_at"), "fetched_at")
    return parsed.groupBy("url").agg(latest.alias("p")).select("url", "p.fetched_at", "p.rows")


def rating_cells(pages: DataFrame) -> DataFrame:
    """Every td cell of every page in document order: url, Season, pos, is_left, text."""
    cells = spread(pages).select("url", H.season_from_url(F.col("url")).alias("Season"),
                                       F.posexplode(H.td_cells(F.col("html"))).alias("pos", "cell"))
    return cells.select("url", "Season", F.col("pos").cast("int"),
                        H.cell_is_left(F.col("cell")).alias("is_left"),
                        H.cell_text(F.col("cell")).alias("text"))


def rating_team_links(pages: DataFrame) -> DataFrame:
    """Team-link names of each page in document order: url, Season, pos, TeamName."""
    links = spread(pages).select("url", H.season_from_url(F.col("url")).alias("Season"),
                                       F.posexplode(H.team_links(F.col("html"))).alias("pos", "link"))
    return links.select("url", "Season", F.col("pos").cast("int"),
                        H.inner_text(F.col("link")).alias("TeamName"))


def _texts(cells):
    return F.transform(cells, lambda c: H.cell_text(c))


def page_ratings_raw(pages: DataFrame) -> DataFrame:
    """Ratings as printed: names and value lists paired by position within each page.

    AdjEM is every 21st cell from cell 4; AdjO and AdjD are every 8th td-left cell from
    the first and the second. Shorter lists are padded with nulls by ``arrays_zip``.
    """
    cells = H.td_cells(F.col("html"))
    left = F.filter(cells, lambda c: H.cell_is_left(c))
    names = F.transform(H.team_links(F.col("html")), lambda t: H.inner_text(t))
    em = F.filter(cells, lambda c, i: i % CELLS_PER_ROW == ADJ_EM_CELL)
    adj_o = F.filter(left, lambda c, i: i % LEFT_CELLS_PER_ROW == 0)
    adj_d = F.filter(left, lambda c, i: i % LEFT_CELLS_PER_ROW == 1)
    zipped = F.arrays_zip(names.alias("TeamName"), _texts(adj_o).alias("AdjO"),
                          _texts(adj_d).alias("AdjD"), _texts(em).alias("AdjEM"))
    rows = spread(pages).select("url", H.season_from_url(F.col("url")).alias("Season"),
                                      F.posexplode(zipped).alias("pos", "r"))
    return rows.select("url", "Season", F.col("pos").cast("int"), F.col("r.TeamName").alias("TeamName"),
                       *[parse_number(F.col(f"r.{v}")).alias(v) for v in RATING_VALUES])


def team_rows(html: Column) -> Column:
    """The table rows with exactly 21 td cells: TeamName as spelled on the page, AdjO, AdjD and AdjEM.

    Header rows hold only th cells and yield nothing.
    """
    def values(row: Column) -> Column:
        return F.struct(
            H.inner_text(F.regexp_extract(row["tr"], H.TEAM_LINK, 1)).alias("TeamName"),
            parse_number(H.cell_text(F.get(row["left"], 0))).alias("AdjO"),
            parse_number(H.cell_text(F.get(row["left"], 1))).alias("AdjD"),
            parse_number(H.cell_text(F.get(row["cells"], ADJ_EM_CELL))).alias("AdjEM"),
        )

    rows = F.transform(H.tr_rows(html), lambda tr: F.struct(tr.alias("tr"), H.td_cells(tr).alias("cells")))
    rows = F.filter(rows, lambda r: F.size(r["cells"]) == CELLS_PER_ROW)
    rows = F.transform(rows, lambda r: F.struct(r["tr"].alias("tr"), r["cells"].alias("cells"), F.filter(r["cells"], lambda c: H.cell_is_left(c)).alias("left")))
    return F.transform(rows, values)


def page_team_rows(latest: DataFrame) -> DataFrame:
    """One row per team row of :func:`latest_rows`: url, Season, TeamName, AdjO, AdjD, AdjEM."""
    return latest.select("url", H.season_from_url(F.col("url")).alias("Season"), F.inline("rows"))


def canonical_names(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace site spellings by canonical team names (exact, case-sensitive match).

    A left equi-join: the planner broadcasts the spelling list when its measured size is
    under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    spell = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    joined = rows.join(spell, rows["TeamName"] == spell["_alias"], "left")
    return joined.withColumn("TeamName", F.coalesce(F.col("_canonical"), F.col("TeamName"))) \
        .drop("_alias", "_canonical")


def build_ratings(pages: DataFrame, aliases: DataFrame, keep_url: bool = False) -> DataFrame:
    """One ratings row per team row of each season's latest pages, names canonical."""
    rows = canonical_names(page_team_rows(latest_rows(pages)), aliases)
    cols = (["url"] if keep_url else []) + ["Season", "TeamName", *RATING_VALUES]
    return rows.select(*cols)


def missing_required_aliases(pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Required spellings absent from every page of a season: Season, alias, canonical.

    The set of seasons is the short list of years that have pages; it is gathered once
    and attached as an array, so each required alias expands only over the seasons it
    misses and no season-by-alias product of the inputs is formed.
    """
    links = rating_team_links(pages).select("Season", "TeamName").distinct()
    paged = pages.select(H.season_from_url(F.col("url")).alias("Season")).distinct().collect()
    seasons = sorted(r.Season for r in paged if r.Season is not None)
    required = aliases.where(F.col("required")).select("alias", "canonical")
    seen = (required.join(links, required["alias"] == links["TeamName"], "left")
            .groupBy("alias", "canonical")
            .agg(F.collect_set("Season").alias("seen")))
    all_seasons = F.array(*[F.lit(s) for s in seasons]) if seasons else F.array().cast("array<int>")
    return seen.select(F.explode(F.array_except(all_seasons, F.col("seen"))).alias("Season"),
                       "alias", "canonical")


def unmatched_names(ratings: DataFrame, teams: DataFrame) -> DataFrame:
    return ratings.join(teams.select("TeamName"), "TeamName", "left_anti").select("Season", "TeamName")


def with_team_ids(ratings: DataFrame, teams: DataFrame) -> DataFrame:
    return ratings.join(teams.select("TeamID", "TeamName"), "TeamName", "inner") \
        .select("Season", "TeamID", "TeamName", *RATING_VALUES)


def _exact_means() -> list:
    return [F.avg(F.col(v).cast("decimal(20,6)")).alias(v) for v in RATING_VALUES]


def _half_even(col: str, alias: str):
    return F.bround(F.col(col), 2).cast("double").alias(alias)


def team_mean_ratings(ratings_ids: DataFrame) -> DataFrame:
    """Mean of each rating over all of a team's seasons, two decimals, ties to even.

    The mean is taken over exact decimal values of the printed numbers, so a mean that
    lands on a rounding tie is recognised as one.
    """
    agg = ratings_ids.groupBy("TeamID").agg(*_exact_means(), F.count(F.lit(1)).alias("seasons"))
    return agg.select("TeamID", *[_half_even(v, v) for v in RATING_VALUES], "seasons")


def attach_season_ratings(base: DataFrame, ratings_ids: DataFrame) -> DataFrame:
    """Add rated_this_season, AdjO, AdjD, AdjEM to rows keyed by (Season, TeamID).

    A row takes that season's ratings when the team has a ratings row that season (even
    with null values), else the team's all-season mean, else nulls. The fallback fires
    on an absent row, not on a null value; several rows of one team and season each
    give a row, as a left join would.

    One aggregate per team yields both its all-season means and its season rows (at
    most a few per season, so the list is bounded by the number of seasons), and one
    join on TeamID attaches them. Reading the ratings once matters: they come from
    parsing whole HTML pages, and two separate joins (season rows, then means) would
    plan that parse twice.
    """
    per_team = ratings_ids.groupBy("TeamID").agg(
        *_exact_means(), F.collect_list(F.struct("Season", *RATING_VALUES)).alias("_rows"))
    per_team = per_team.select(F.col("TeamID").alias("_tid"), *[_half_even(v, f"_m_{v}") for v in RATING_VALUES],
                               "_rows")
    joined = base.join(per_team, base["TeamID"] == per_team["_tid"], "left")
    same_season = F.filter(F.coalesce(F.col("_rows"), F.array().cast(per_team.schema["_rows"].dataType)),
                           lambda r: r["Season"] == F.col("Season"))
    rows = joined.select(*base.columns, *[f"_m_{v}" for v in RATING_VALUES],
                         F.explode_outer(same_season).alias("_s"))
    found = F.col("_s").isNotNull()
    return rows.select(*base.columns, found.alias("rated_this_season"),
                       *[F.when(found, F.col(f"_s.{v}")).otherwise(F.col(f"_m_{v}")).alias(v)
                         for v in RATING_VALUES])


def team_season_ratings(team_seasons: DataFrame, ratings_ids: DataFrame) -> DataFrame:
    """The rating of each (Season, TeamID): that season's row, else the all-season mean."""
    return attach_season_ratings(team_seasons.select("Season", "TeamID"), ratings_ids)


def page_audit(pages: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Per page: team rows, null rating values, names matching no team, and page bytes."""
    rows = build_ratings(pages, aliases, keep_url=True)
    known = teams.select("TeamName", F.lit(True).alias("_known"))
    nulls = sum(F.col(v).isNull().cast("int") for v in RATING_VALUES)
    per_page = (rows.join(known, "TeamName", "left")
                .groupBy("url").agg(
                    F.count(F.lit(1)).alias("team_rows"),
                    F.sum(nulls).cast("bigint").alias("null_values"),
                    F.count_if(F.col("_known").isNull()).alias("unmatched")))
    base = pages.select("url", H.season_from_url(F.col("url")).alias("Season"),
                        F.octet_length("html").cast("bigint").alias("bytes"))
    return (base.join(per_page, "url", "left")
            .select("url", "Season",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("team_rows", "null_values", "unmatched")],
                    "bytes"))
