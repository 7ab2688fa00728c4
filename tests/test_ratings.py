from html import entities, unescape

import pytest
from pyspark.sql import functions as F

from courtside.functions import html as H
from courtside.operators import ratings as rt


def page(season, teams):
    """An invented rating page: one header row, then one 21-cell row per team."""
    head = "<tr class='thead'><th>Rk</th><th>Team</th></tr>"
    body = []
    for i, (name, em, adj_o, adj_d) in enumerate(teams):
        cells = [f"<td class=\"hard_left\">{i + 1}</td>",
                 f"<td class=\"next_left\"><a href=\"team.php?team={i}\"><span>{name}</span></a></td>",
                 "<td class=\"conf\">C1</td>", "<td class=\"wl\">10-5</td>", f"<td>{em}</td>"]
        values = [adj_o, adj_d, "1", "2", "3", "4", "5", "6"]
        for k, v in enumerate(values):
            cls = "td-left divide" if k == 1 else "td-left"
            cells.append(f"<td class=\"{cls}\">{v}</td>")
            cells.append("<td class=\"td-right\"><span class=\"seed\">1</span></td>")
        body.append("<tr>" + "".join(cells) + "</tr>")
    html = f"<html><body><table><thead>{head}</thead><tbody>{''.join(body)}</tbody></table></body></html>"
    return (f"https://ratings.example.test/index.php?y={season}&d=0", html)


@pytest.fixture(scope="module")
def pages(spark):
    import datetime
    t = datetime.datetime(2020, 1, 1)
    rows = [page(2003, [("Alpha A&amp;M", "+12.50", "110.0", "97.5"), ("Beta St.", "-3.25", "", "101.0")]),
            page(2004, [("Alpha A&amp;M", "+10.00", "105.5", "95.5"), ("Gamma", "x", "99.0", "100.0")]),
            page(2005, [("Beta State", "+1.00", "100.0", "99.0")])]
    return spark.createDataFrame([(u, h, t) for u, h in rows], "url string, html string, fetched_at timestamp")


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame([("Beta St.", "Beta State", True), ("Delta U.", "Delta", True)],
                                 "alias string, canonical string, required boolean")


def test_inner_text_decodes_entities(spark):
    df = spark.createDataFrame([(" <b>A&amp;M</b> &eacute;&#233;&#xE9; &amp;lt; ",)], "t string")
    assert df.select(H.inner_text(F.col("t"))).first()[0] == "A&M ééé &lt;"


def test_cells_and_links(spark, pages):
    cells = rt.rating_cells(pages).where(F.col("Season") == 2003).orderBy("pos").collect()
    assert len(cells) == 42
    assert cells[4].text == "+12.50" and cells[5].is_left and cells[7].is_left and not cells[6].is_left
    links = rt.rating_team_links(pages).where(F.col("Season") == 2003).orderBy("pos").collect()
    assert [r.TeamName for r in links] == ["Alpha A&M", "Beta St."]


def test_build_ratings_maps_aliases_and_parses(spark, pages, aliases):
    got = {(r.Season, r.TeamName): r for r in rt.build_ratings(pages, aliases).collect()}
    assert set(got) == {(2003, "Alpha A&M"), (2003, "Beta State"), (2004, "Alpha A&M"), (2004, "Gamma"),
                        (2005, "Beta State")}
    assert got[(2003, "Alpha A&M")].AdjEM == 12.5 and got[(2003, "Alpha A&M")].AdjO == 110.0
    assert got[(2003, "Beta State")].AdjO is None and got[(2003, "Beta State")].AdjEM == -3.25
    assert got[(2004, "Gamma")].AdjEM is None


def test_missing_required_aliases(spark, pages, aliases):
    got = {(r.Season, r.alias) for r in rt.missing_required_aliases(pages, aliases).collect()}
    assert got == {(2004, "Beta St."), (2005, "Beta St."), (2003, "Delta U."), (2004, "Delta U."),
                   (2005, "Delta U.")}


def test_mean_fallback(spark, pages, aliases):
    teams = spark.createDataFrame([(1, "Alpha A&M", 1985, 2019), (2, "Beta State", 1985, 2019)],
                                  "TeamID bigint, TeamName string, FirstD1Season int, LastD1Season int")
    ids = rt.with_team_ids(rt.build_ratings(pages, aliases), teams)
    means = {r.TeamID: r for r in rt.team_mean_ratings(ids).collect()}
    assert means[1].AdjO == 107.75 and means[1].seasons == 2
    seasons = spark.createDataFrame([(2005, 1), (2003, 2), (2006, 3)], "Season int, TeamID bigint")
    got = {(r.Season, r.TeamID): r for r in rt.team_season_ratings(seasons, ids).collect()}
    assert got[(2005, 1)].AdjO == 107.75 and not got[(2005, 1)].rated_this_season
    assert got[(2003, 2)].rated_this_season and got[(2003, 2)].AdjO is None
    assert got[(2006, 3)].AdjO is None and not got[(2006, 3)].rated_this_season


def test_repeated_season_rows_each_give_a_row(spark):
    # invented ratings: team 1 rated twice in 2003, once in 2004; team 2 never rated
    ids = spark.createDataFrame(
        [(2003, 1, "A", 100.0, 90.0, 10.0), (2003, 1, "A", 102.0, 92.0, None), (2004, 1, "A", 104.0, None, 14.0),
         (None, 1, "A", 96.0, 94.0, 2.0)],
        "Season int, TeamID bigint, TeamName string, AdjO double, AdjD double, AdjEM double")
    base = spark.createDataFrame([(2003, 1, "x"), (2005, 1, "y"), (2003, 2, "z"), (None, 1, "n")],
                                 "Season int, TeamID bigint, tag string")
    got = sorted((r.Season or 0, r.TeamID, r.tag, r.rated_this_season, r.AdjO, r.AdjD, r.AdjEM)
                 for r in rt.attach_season_ratings(base, ids).collect())
    assert got == [(0, 1, "n", False, 100.5, 92.0, 8.67),
                   (2003, 1, "x", True, 100.0, 90.0, 10.0), (2003, 1, "x", True, 102.0, 92.0, None),
                   (2003, 2, "z", False, None, None, None),
                   (2005, 1, "y", False, 100.5, 92.0, 8.67)]


def test_half_even_on_exact_decimal(spark):
    ids = spark.createDataFrame([(2003, 1, "A", 0.5, 0.5, 0.5), (2004, 1, "A", 0.65, 0.65, 0.65)],
                                "Season int, TeamID bigint, TeamName string, AdjO double, AdjD double, AdjEM double")
    assert rt.team_mean_ratings(ids).first().AdjO == 0.58


def test_named_and_impossible_character_references(spark):
    texts = ["a&rsquo;b", "&oslash;&ndash;&amp;&#233;&#xE9;", "x&#9999999;y", "&#xD800;&#0;", "&nosuch;"]  # malformed on purpose
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.d for r in df.select("i", H.decode_entities(F.col("t")).alias("d")).orderBy("i").collect()]
    assert got == ["a’b", "\xf8–&\xe9\xe9", "x�y", "��", "&nosuch;"]


def test_a_season_whose_page_has_no_team_link_misses_every_required_alias(spark):
    pages = spark.createDataFrame([("https://ratings.example.test/index.php?y=2010&d=1", "<html></html>", None)], "url string, html string, fetched_at timestamp")
    aliases = spark.createDataFrame([("St. A", "Saint A", True), ("B", "Bee", False)], "alias string, canonical string, required boolean")
    assert [tuple(r) for r in rt.missing_required_aliases(pages, aliases).collect()] == [(2010, "St. A", "Saint A")]


def test_every_named_reference_decodes_as_in_a_browser(spark):
    names = [n for n in entities.html5 if n.endswith(";") and n != "nbsp;"]
    texts = [f"a &{n} b" for n in names] + [f"&#{n};x" for n in (130, 146, 150, 159, 233, 0x1F600)] + ["&#x92;", "&unknown; & &amp;ccaron;"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = [r.d for r in df.select("i", H.decode_entities(F.col("t")).alias("d")).orderBy("i").collect()]
    assert got == [unescape(t) for t in texts]


def test_pages_of_one_file_are_parsed_by_many_tasks(spark, tmp_path):
    html = '<table><tr><td class="td-left">1</td></tr></table>'
    pages = spark.createDataFrame([(f"https://x.test/?y={y}", html) for y in range(2003, 2023)], "url string, html string")
    pages.coalesce(1).write.parquet(str(tmp_path / "pages"))
    cells = rt.rating_cells(spark.read.parquet(str(tmp_path / "pages")))
    assert cells.count() == 20
    assert cells.select(F.spark_partition_id()).distinct().count() > 2
