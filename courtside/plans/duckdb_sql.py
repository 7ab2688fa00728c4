"""The jobs' results restated as DuckDB SQL over the input tables, used to test them.

Each constant is one complete query over views named after the input tables (games,
tourney, teams, seeds, rankings, rating_pages, aliases, matchups). Shared steps are
written once as CTE text and prefixed to the queries that use them. Arithmetic keeps
the order of operations of the Spark expressions so both engines round alike; double
literals carry an exponent (0.44e0) so DuckDB does not treat them as decimals.
"""

from courtside.schemas import BOX_COUNTS, GAME_COLUMNS

_GAME_COLS = ", ".join(GAME_COLUMNS)


def _side_rules(s: str) -> str:
    return (f"coalesce({s}FGM > {s}FGA, false) OR coalesce({s}FGM3 > {s}FGA3, false) OR "
            f"coalesce({s}FTM > {s}FTA, false) OR coalesce({s}FGM3 > {s}FGM, false) OR "
            f"coalesce({s}Score <> 2*{s}FGM + {s}FGM3 + {s}FTM, false)")


INVALID = (f"({_side_rules('W')} OR {_side_rules('L')} OR coalesce(WScore <= LScore, false) "
           f"OR coalesce(WTeamID = LTeamID, false))")

CLEAN_CTE = f"""
flagged AS (SELECT *, {INVALID} AS invalid FROM games),
clean AS (
  SELECT {_GAME_COLS}, min(loaded_at) AS first_loaded_at, count(*) AS deliveries
  FROM flagged WHERE NOT invalid GROUP BY ALL
)"""


def _side_select(own: str, opp: str, won: str) -> str:
    cols = [f"{own}Score AS s_Score"] + [f"{own}{c} AS s_{c}" for c in BOX_COUNTS]
    cols += [f"{opp}Score AS o_Score"] + [f"{opp}{c} AS o_{c}" for c in BOX_COUNTS]
    return (f"SELECT Season, DayNum, WLoc, {own}TeamID AS TeamID, {opp}TeamID AS OppID, {won} AS won, "
            + ", ".join(cols) + " FROM clean")


TEAM_GAMES_CTE = CLEAN_CTE + f""",
tg AS ({_side_select('W', 'L', 'true')} UNION ALL {_side_select('L', 'W', 'false')})"""


def _poss(p: str) -> str:
    return f"0.96e0*({p}FGA + {p}TO + 0.44e0*{p}FTA - {p}OR)"


def _impact(p: str) -> str:
    return (f"({p}Score + {p}FGM + {p}FTM - {p}FGA - {p}FTA + {p}DR + 0.5e0*{p}OR + {p}Ast + {p}Stl"
            f" + 0.5e0*{p}Blk - {p}PF - {p}TO)")


def _metrics(s: str, o: str) -> dict[str, str]:
    orp = f"{s}OR / NULLIF({s}OR + {o}DR, 0)"
    drp = f"{s}DR / NULLIF({s}DR + {o}OR, 0)"
    efgp = f"({s}FGM + 0.5e0*{s}FGM3) / NULLIF({s}FGA, 0)"
    tor = f"{s}TO / NULLIF({s}FGA + 0.44e0*{s}FTA + {s}TO, 0)"
    ftr = f"{s}FTA / NULLIF({s}FGA, 0)"
    return {
        "Poss": f"CAST({_poss(s)} AS DOUBLE)",
        "SEf": f"{s}Score / NULLIF({s}FGA + 0.44e0*{s}FTA, 0)",
        "SOp": f"({s}FGA + 0.44e0*{s}FTA) / NULLIF({_poss(s)}, 0)",
        "TSP": f"{s}Score*100 / NULLIF(2*({s}FGA + 0.44e0*{s}FTA), 0)",
        "PIE": f"{_impact(s)} / NULLIF({_impact(s)} + {_impact(o)}, 0)",
        "eFGP": efgp,
        "ToR": tor,
        "ORP": orp,
        "FTR": ftr,
        "DRP": drp,
        "RP": f"(({orp}) + ({drp})) / 2",
        "ORTM": f"CAST({s}OR - {s}TO AS DOUBLE)",
        "AR": f"{s}Ast*100 / NULLIF({s}FGA + {s}FTA*0.44e0 + {s}Ast + {s}TO, 0)",
        "BKP": f"{s}Blk*100 / NULLIF({o}FGA, 0)",
        "STP": f"{s}Stl*100 / NULLIF({_poss(o)}, 0)",
        "PtsDf": f"CAST({s}Score - {o}Score AS DOUBLE)",
        "FourFactor": f"0.4e0*({efgp}) + 0.25e0*({tor}) + 0.2e0*({orp}) + 0.15e0*({ftr})",
        "FTP": f"CASE WHEN {s}FTA = 0 THEN 0.0e0 ELSE {s}FTM / {s}FTA END",
    }


METRIC_NAMES = list(_metrics("s_", "o_"))
PROFILE = ["SEf", "SOp", "TSP", "PIE", "eFGP", "ToR", "ORP", "FTR", "DRP", "RP", "ORTM", "AR", "BKP", "STP", "PtsDf"]

METRICS_CTE = TEAM_GAMES_CTE + """,
tgm AS (SELECT Season, DayNum, WLoc, TeamID, OppID, won, """ + ", ".join(
    f"{e} AS {n}" for n, e in _metrics("s_", "o_").items()) + ", " + ", ".join(
    f"{e} AS opp_{n}" for n, e in _metrics("o_", "s_").items() if n in ("RP", "BKP", "STP")) + " FROM tg)"

CLEAN_GAMES = "WITH " + CLEAN_CTE + "\nSELECT * FROM clean"

GAME_INGEST_AUDIT = f"""
WITH per_game AS (
  SELECT {_GAME_COLS}, count(*) AS raw, count(DISTINCT loaded_at) AS distinct_raw,
         min(loaded_at) AS first_loaded_at, {INVALID} AS invalid
  FROM games GROUP BY ALL
)
SELECT Season, CAST(sum(raw) AS BIGINT) AS raw_rows,
       CAST(sum(raw - distinct_raw) AS BIGINT) AS exact_repeats,
       CAST(sum(distinct_raw - 1) AS BIGINT) AS redeliveries,
       count_if(invalid) AS invalid_games, count_if(NOT invalid) AS games,
       count_if(NOT invalid AND first_loaded_at >= make_timestamptz(Season, 5, 1, 0, 0, 0, 'UTC')) AS late_games
FROM per_game GROUP BY Season"""

TEAM_GAME_METRICS = "WITH " + METRICS_CTE + "\nSELECT Season, DayNum, TeamID, OppID, won, " + \
    ", ".join(METRIC_NAMES) + " FROM tgm"

RECORDS_CTE = TEAM_GAMES_CTE + """,
rec AS (SELECT Season, TeamID, count_if(won) AS Wins, count_if(NOT won) AS Losses,
               count_if(won) / (count_if(won) + count_if(NOT won)) AS WinPCT
        FROM tg GROUP BY Season, TeamID)"""

TEAM_SEASON_RECORDS = "WITH " + RECORDS_CTE + "\nSELECT * FROM rec"

STRENGTH_OF_SCHEDULE = "WITH " + RECORDS_CTE + """,
pairs AS (SELECT Season, TeamID, OppID, count(*) AS n FROM tg GROUP BY Season, TeamID, OppID),
owp AS (SELECT p.Season, p.TeamID, sum(p.n) AS games, sum(p.n * o.WinPCT) / sum(p.n) AS opp_win_pct
        FROM pairs p JOIN rec o ON o.Season = p.Season AND o.TeamID = p.OppID GROUP BY p.Season, p.TeamID),
oowp AS (SELECT p.Season, p.TeamID, sum(p.n * o.opp_win_pct) / sum(p.n) AS opp_opp_win_pct
         FROM pairs p JOIN owp o ON o.Season = p.Season AND o.TeamID = p.OppID GROUP BY p.Season, p.TeamID)
SELECT w.Season, w.TeamID, w.games, w.opp_win_pct, oo.opp_opp_win_pct
FROM owp w JOIN oowp oo ON oo.Season = w.Season AND oo.TeamID = w.TeamID"""

UNDEFEATED_TEAM_SEASONS = "WITH " + RECORDS_CTE + "\nSELECT Season, TeamID, Wins FROM rec WHERE Losses = 0 AND Wins > 0"

TEAM_SEASON_GAME_COUNTS = "WITH " + TEAM_GAMES_CTE + """,
per_team AS (SELECT Season, TeamID, count(*) AS games,
                    count_if(won AND WLoc = 'H') AS home_wins, count_if(won AND WLoc = 'A') AS away_wins,
                    count_if(won AND WLoc = 'N') AS neutral_wins
             FROM tg GROUP BY Season, TeamID),
per_season AS (SELECT Season, count(*) AS n FROM clean GROUP BY Season)
SELECT t.Season, TeamID, games, home_wins, away_wins, neutral_wins, games / n AS share
FROM per_team t JOIN per_season s USING (Season)"""

HEAD_TO_HEAD_RECORDS = "WITH " + CLEAN_CTE + """
SELECT least(WTeamID, LTeamID) AS TeamA, greatest(WTeamID, LTeamID) AS TeamB, count(*) AS games,
       count_if(WTeamID < LTeamID) AS a_wins, count_if(WTeamID > LTeamID) AS b_wins,
       CAST(sum(CASE WHEN WTeamID < LTeamID THEN WScore ELSE LScore END) AS BIGINT) AS a_points,
       CAST(sum(CASE WHEN WTeamID < LTeamID THEN LScore ELSE WScore END) AS BIGINT) AS b_points,
       min(Season) AS first_season, max(Season) AS last_season
FROM clean GROUP BY 1, 2"""

SEASON_LEAGUE_AVERAGES = "WITH " + METRICS_CTE + "\nSELECT Season, count_if(won) AS games, " + \
    ", ".join(f"avg({n}) AS {n}" for n in METRIC_NAMES) + " FROM tgm GROUP BY Season"

_TEXT = ("regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace("
         "regexp_replace({x}, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), "
         "'&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^\\s+', ''), '\\s+$', '')")
_NUM = ("CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        "THEN CAST(replace(trim({x}), '+', '') AS DOUBLE) END")


def _text(x: str) -> str:
    return _TEXT.format(x=x)


def _num(x: str) -> str:
    return _NUM.format(x=x)


_CELL_TEXT = "regexp_extract({c}, '(?is)^<td\\b[^>]*>(.*)</td>$', 1)"
_IS_LEFT = ("regexp_matches(regexp_extract({c}, '(?is)^<td\\b([^>]*)>', 1), "
            "'(?is)\\bclass\\s*=\\s*\"(?:[^\"]*\\s)?td-left(?:\\s[^\"]*)?\"')")
_TEAM_LINK = "(?is)<a\\b[^>]*\\bhref\\s*=\\s*\"[^\"]*team\\.php\\?team=[^\"]+\"[^>]*>(.*?)</a>"

def _half_even_mean(v: str) -> str:
    """Exact mean of micro-unit integers, rounded to hundredths with ties to even."""
    d = f"(10000 * n_{v})"
    q, r = f"(abs(s_{v}) // {d})", f"(abs(s_{v}) % {d})"
    rounded = f"({q} + CASE WHEN 2 * {r} > {d} THEN 1 WHEN 2 * {r} = {d} THEN {q} % 2 ELSE 0 END)"
    return f"CASE WHEN n_{v} > 0 THEN sign(s_{v}) * CAST({rounded} AS DOUBLE) / 100 END AS {v}"


RATINGS_CTE = f"""
latest AS (SELECT url, arg_max(html, fetched_at) AS html FROM rating_pages GROUP BY url),
trs AS (SELECT url, TRY_CAST(regexp_extract(url, '[?&]y=([0-9]+)', 1) AS INTEGER) AS Season,
               unnest(regexp_extract_all(html, '(?is)<tr\\b[^>]*>.*?</tr>')) AS tr FROM latest),
trc AS (SELECT url, Season, tr, regexp_extract_all(tr, '(?is)<td\\b[^>]*>.*?</td>') AS cells FROM trs),
trl AS (SELECT url, Season, tr, cells, list_filter(cells, lambda c: {_IS_LEFT.format(c='c')}) AS lefts
        FROM trc WHERE len(cells) = 21),
raw_rows AS (
  SELECT url, Season, {_text(f"regexp_extract(tr, '{_TEAM_LINK}', 1)")} AS TeamName,
         {_num(_text(_CELL_TEXT.format(c='lefts[1]')))} AS AdjO,
         {_num(_text(_CELL_TEXT.format(c='lefts[2]')))} AS AdjD,
         {_num(_text(_CELL_TEXT.format(c='cells[5]')))} AS AdjEM
  FROM trl),
ratings AS (
  SELECT r.url, r.Season, coalesce(a.canonical, r.TeamName) AS TeamName, AdjO, AdjD, AdjEM
  FROM raw_rows r LEFT JOIN aliases a ON r.TeamName = a.alias),
rids AS (SELECT r.Season, t.TeamID, r.TeamName, AdjO, AdjD, AdjEM FROM ratings r JOIN teams t USING (TeamName)),
micro AS (
  SELECT TeamID, """ + ", ".join(
    f"CAST(CAST({v} AS DECIMAL(20,6)) * 1000000 AS BIGINT) AS {v}" for v in ("AdjO", "AdjD", "AdjEM")) + """
  FROM rids),
sums AS (
  SELECT TeamID, count(*) AS seasons, """ + ", ".join(
    f"CAST(sum({v}) AS HUGEINT) AS s_{v}, count({v}) AS n_{v}" for v in ("AdjO", "AdjD", "AdjEM")) + """
  FROM micro GROUP BY TeamID),
means AS (SELECT TeamID, """ + ", ".join(_half_even_mean(v) for v in ("AdjO", "AdjD", "AdjEM")) + """, seasons
  FROM sums)"""

BUILD_RATINGS = "WITH " + RATINGS_CTE + "\nSELECT Season, TeamName, AdjO, AdjD, AdjEM FROM ratings"
RATINGS_FROM_SEASON_FILES = BUILD_RATINGS
UNMATCHED_RATING_NAMES = "WITH " + RATINGS_CTE + \
    "\nSELECT Season, TeamName FROM ratings WHERE TeamName NOT IN (SELECT TeamName FROM teams)"
RATINGS_WITH_TEAM_IDS = "WITH " + RATINGS_CTE + "\nSELECT * FROM rids"
TEAM_MEAN_RATINGS = "WITH " + RATINGS_CTE + "\nSELECT * FROM means"

RATING_PAGE_AUDIT = "WITH " + RATINGS_CTE + """,
per_page AS (SELECT url, count(*) AS team_rows,
                    CAST(sum((AdjO IS NULL)::INT + (AdjD IS NULL)::INT + (AdjEM IS NULL)::INT) AS BIGINT) AS null_values,
                    count_if(TeamName NOT IN (SELECT TeamName FROM teams)) AS unmatched
             FROM ratings GROUP BY url)
SELECT p.url, TRY_CAST(regexp_extract(p.url, '[?&]y=([0-9]+)', 1) AS INTEGER) AS Season,
       coalesce(team_rows, 0) AS team_rows, coalesce(null_values, 0) AS null_values,
       coalesce(unmatched, 0) AS unmatched, CAST(octet_length(encode(html)) AS BIGINT) AS bytes
FROM rating_pages p LEFT JOIN per_page USING (url)"""

SEASON_RATINGS_CTE = RATINGS_CTE + """,
sr AS (
  SELECT k.Season, k.TeamID, s.TeamID IS NOT NULL AS rated_this_season,
         CASE WHEN s.TeamID IS NOT NULL THEN s.AdjO ELSE m.AdjO END AS AdjO,
         CASE WHEN s.TeamID IS NOT NULL THEN s.AdjD ELSE m.AdjD END AS AdjD,
         CASE WHEN s.TeamID IS NOT NULL THEN s.AdjEM ELSE m.AdjEM END AS AdjEM
  FROM rec k LEFT JOIN rids s ON k.Season = s.Season AND k.TeamID = s.TeamID
  LEFT JOIN means m ON k.TeamID = m.TeamID)"""

TEAM_SEASON_RATINGS = "WITH " + RECORDS_CTE + "," + SEASON_RATINGS_CTE + "\nSELECT * FROM sr"


def _blend(m: str, loss_expr: str) -> str:
    mw = f"avg(CASE WHEN won THEN {m} END)"
    ml = loss_expr
    return (f"CASE WHEN {mw} IS NULL THEN {ml} WHEN {ml} IS NULL THEN {mw} "
            f"ELSE {mw} * (count_if(won) / count(*)) + {ml} * (1 - count_if(won) / count(*)) END AS {m}")


def _profiles_sql(compat: bool) -> str:
    blends = []
    for m in PROFILE:
        if compat and m in ("RP", "BKP", "STP"):
            blends.append(_blend(m, f"avg(CASE WHEN won THEN opp_{m} END)"))
        else:
            blends.append(_blend(m, f"avg(CASE WHEN NOT won THEN {m} END)"))
    having = "HAVING count_if(won) > 0" if compat else ""
    return ("WITH " + METRICS_CTE + """,
rec AS (SELECT Season, TeamID, count_if(won) AS Wins, count_if(NOT won) AS Losses,
               count_if(won) / count(*) AS WinPCT, """ + ", ".join(blends) + f"""
        FROM tgm GROUP BY Season, TeamID {having}),""" + SEASON_RATINGS_CTE + """
SELECT rec.*, sr.AdjO, sr.AdjD, sr.AdjEM FROM rec JOIN sr USING (Season, TeamID)""")


TEAM_SEASON_PROFILES = _profiles_sql(False)
TEAM_SEASON_PROFILES_COMPAT = _profiles_sql(True)

SEED_LINES_CTE = """
sl AS (SELECT DISTINCT Season, TeamID, Seed, substr(Seed, 1, 1) AS region,
              TRY_CAST(substr(Seed, 2, 2) AS INTEGER) AS line, substr(Seed, 4, 1) IN ('a', 'b') AS play_in
       FROM seeds)"""

SEED_LINES = "WITH " + SEED_LINES_CTE + "\nSELECT * FROM sl"

_TOURNEY_LINES = "WITH " + SEED_LINES_CTE + """,
t AS (SELECT DISTINCT * FROM tourney),
g AS (SELECT t.*, w.line AS w_line, l.line AS l_line FROM t
      JOIN sl w ON w.Season = t.Season AND w.TeamID = t.WTeamID
      JOIN sl l ON l.Season = t.Season AND l.TeamID = t.LTeamID)"""

TOURNAMENT_UPSETS = _TOURNEY_LINES + """
SELECT Season, DayNum, WTeamID, LTeamID, w_line, l_line, w_line - l_line AS line_gap, WScore - LScore AS margin
FROM g WHERE w_line > l_line"""

SEED_LINE_MATCHUP_RECORDS = _TOURNEY_LINES + """
SELECT least(w_line, l_line) AS better_line, greatest(w_line, l_line) AS worse_line, count(*) AS games,
       count_if(w_line < l_line) AS better_wins, count_if(w_line < l_line) / count(*) AS better_win_share,
       min(Season) AS first_season, max(Season) AS last_season
FROM g WHERE w_line <> l_line GROUP BY 1, 2"""

FINAL_CTE = """
fr AS (SELECT Season, TeamID, min(SystemName) AS SystemName, min(OrdinalRank) AS OrdinalRank
       FROM rankings WHERE (SystemName = 'RPI' AND RankingDayNum = 133) OR (SystemName = 'NET' AND RankingDayNum = 128)
       GROUP BY Season, TeamID)"""

FINAL_RANKINGS = "WITH " + FINAL_CTE + "\nSELECT * FROM fr"

RANKING_ROWS_PER_SEASON = """
SELECT Season, count(*) AS rows, count(DISTINCT SystemName) AS systems FROM rankings
GROUP BY Season ORDER BY rows DESC, Season"""

RANKING_TRAJECTORIES = """
WITH r AS (SELECT DISTINCT * FROM rankings)
SELECT Season, SystemName, TeamID, count(DISTINCT RankingDayNum) AS days,
       min(RankingDayNum) AS first_day, min(struct_pack(d := RankingDayNum, r := OrdinalRank)).r AS first_rank,
       max(RankingDayNum) AS last_day, -max(struct_pack(d := RankingDayNum, r := -OrdinalRank)).r AS last_rank,
       min(OrdinalRank) AS best_rank,
       min(struct_pack(d := RankingDayNum, r := OrdinalRank)).r + max(struct_pack(d := RankingDayNum, r := -OrdinalRank)).r AS change
FROM r GROUP BY Season, SystemName, TeamID"""

RANKING_SYSTEM_AGREEMENT = """
WITH last AS (SELECT Season, SystemName, max(RankingDayNum) AS d FROM rankings GROUP BY 1, 2),
f AS (SELECT r.Season, r.SystemName, TeamID, min(OrdinalRank) AS rk FROM rankings r
      JOIN last l ON r.Season = l.Season AND r.SystemName = l.SystemName AND r.RankingDayNum = l.d
      GROUP BY 1, 2, 3),
sp AS (SELECT a.Season, a.SystemName AS sys_a, b.SystemName AS sys_b FROM last a JOIN last b
       ON a.Season = b.Season AND a.SystemName < b.SystemName),
st AS (SELECT a.Season, a.SystemName AS sys_a, b.SystemName AS sys_b, count(*) AS n,
              regr_sxy(b.rk, a.rk) / NULLIF(sqrt(regr_sxx(b.rk, a.rk) * regr_syy(b.rk, a.rk)), 0) AS r
       FROM f a JOIN f b ON a.Season = b.Season AND a.TeamID = b.TeamID AND a.SystemName < b.SystemName
       GROUP BY 1, 2, 3)
SELECT sp.Season, sp.sys_a, sp.sys_b, coalesce(st.n, 0) AS n, CASE WHEN st.n >= 2 THEN greatest(-1.0e0, least(1.0e0, st.r)) END AS r
FROM sp LEFT JOIN st USING (Season, sys_a, sys_b)"""

RANKING_COVERAGE_GAPS = "WITH " + FINAL_CTE + """
SELECT DISTINCT s.Season, s.TeamID, s.Seed,
       EXISTS (SELECT 1 FROM rankings r WHERE r.Season = s.Season AND r.TeamID = s.TeamID) AS ranked_elsewhere
FROM seeds s WHERE s.Season > 2002
  AND NOT EXISTS (SELECT 1 FROM fr WHERE fr.Season = s.Season AND fr.TeamID = s.TeamID)"""

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("teams", "games", "tourney", "seeds", "rankings", "rating_pages", "aliases", "matchups"))

_FEATURES = ["Seed", "OrdinalRank", "SEf", "SOp", "TSP", "PIE", "eFGP", "ToR", "ORP", "FTR", "AdjO", "AdjD",
             "AdjEM", "DRP", "RP", "ORTM", "AR", "BKP", "STP", "PtsDf", "WinPCT"]

TEAM_FEATURES_CTE = TEAM_SEASON_PROFILES[len("WITH "):].replace(
    "\nSELECT rec.*, sr.AdjO, sr.AdjD, sr.AdjEM FROM rec JOIN sr USING (Season, TeamID)",
    ",\nprof AS (SELECT rec.*, sr.AdjO, sr.AdjD, sr.AdjEM FROM rec JOIN sr USING (Season, TeamID)),") + \
    SEED_LINES_CTE + "," + FINAL_CTE + """,
tf AS (SELECT sl.Season, sl.TeamID, sl.line AS Seed, fr.OrdinalRank, """ + ", ".join(
        f"prof.{f}" for f in _FEATURES[2:]) + """
       FROM sl LEFT JOIN fr ON sl.Season = fr.Season AND sl.TeamID = fr.TeamID
       LEFT JOIN prof ON sl.Season = prof.Season AND sl.TeamID = prof.TeamID
       WHERE sl.Season > 2002)"""

TEAM_FEATURES = "WITH " + TEAM_FEATURES_CTE + "\nSELECT * FROM tf"

TRAINING_CTE = TEAM_FEATURES_CTE + """,
tgames AS (SELECT DISTINCT Season, DayNum, WTeamID, LTeamID FROM tourney WHERE Season > 2002),
pairs AS (SELECT g.*, """ + ", ".join(
        f"CAST(w.{f} AS DOUBLE) - CAST(l.{f} AS DOUBLE) AS d_{f}" for f in _FEATURES) + """
          FROM tgames g LEFT JOIN tf w ON w.Season = g.Season AND w.TeamID = g.WTeamID
          LEFT JOIN tf l ON l.Season = g.Season AND l.TeamID = g.LTeamID),
training AS (
  SELECT Season, DayNum, WTeamID, LTeamID, 1 AS result, """ + ", ".join(f"d_{f} AS {f}" for f in _FEATURES) + """ FROM pairs
  UNION ALL
  SELECT Season, DayNum, WTeamID, LTeamID, 0 AS result, """ + ", ".join(f"-d_{f} AS {f}" for f in _FEATURES) + """ FROM pairs)"""

BUILD_TRAINING_SET = "WITH " + TRAINING_CTE + "\nSELECT * FROM training"

SEASON_SPLIT = "WITH " + TRAINING_CTE + \
    "\nSELECT *, CASE WHEN Season <= 2014 THEN 'train' ELSE 'test' END AS split FROM training"

MATCHUP_FEATURES = "WITH " + TEAM_FEATURES_CTE + """,
m AS (SELECT ID, CAST(split_part(ID, '_', 1) AS INTEGER) AS Season, CAST(split_part(ID, '_', 2) AS BIGINT) AS Team1,
             CAST(split_part(ID, '_', 3) AS BIGINT) AS Team2 FROM matchups)
SELECT m.ID, m.Season, m.Team1, m.Team2, """ + ", ".join(
        f"CAST(a.{f} AS DOUBLE) - CAST(b.{f} AS DOUBLE) AS {f}" for f in _FEATURES) + """
FROM m LEFT JOIN tf a ON a.Season = m.Season AND a.TeamID = m.Team1
LEFT JOIN tf b ON b.Season = m.Season AND b.TeamID = m.Team2"""

INCOMPLETE_FEATURE_ROWS = "WITH " + TEAM_FEATURES_CTE + """,
inc AS (SELECT Season, TeamID, list_filter([""" + ", ".join(
        f"CASE WHEN {f} IS NULL THEN '{f}' END" for f in _FEATURES) + """], lambda x: x IS NOT NULL) AS missing FROM tf)
SELECT * FROM inc WHERE len(missing) > 0"""

MATCHUP_PICKS = """
WITH m AS (SELECT ID, Pred, CAST(split_part(ID, '_', 2) AS BIGINT) AS Team1, CAST(split_part(ID, '_', 3) AS BIGINT) AS Team2
           FROM matchups),
p AS (SELECT ID, CASE WHEN Pred > 0.5 THEN Team1 ELSE Team2 END AS winner,
             CASE WHEN Pred > 0.5 THEN Team2 ELSE Team1 END AS loser,
             CASE WHEN Pred > 0.5 THEN Pred ELSE 1 - Pred END AS p FROM m)
SELECT ID, winner, loser, w.TeamName AS winner_name, l.TeamName AS loser_name, p,
       printf('%s beats %s: %.6f', w.TeamName, l.TeamName, round_even(p * 1e6, 0) / 1e6) AS sentence
FROM p LEFT JOIN teams w ON w.TeamID = p.winner LEFT JOIN teams l ON l.TeamID = p.loser"""

SEED_BASELINE_CTE = TRAINING_CTE + """,
sb AS (SELECT Season, WTeamID, LTeamID, result AS label,
              CASE WHEN Seed IS NULL THEN 0.5e0 ELSE least(greatest(0.5e0 - 0.03e0 * Seed, 0.02e0), 0.98e0) END AS p
       FROM training)"""

SEED_BASELINE_SCORES = "WITH " + SEED_BASELINE_CTE + \
    "\nSELECT Season, WTeamID, LTeamID, label, p, CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS prediction FROM sb"

BASELINE_CONFUSION_MATRIX = "WITH " + SEED_BASELINE_CTE + """,
s AS (SELECT label, CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS prediction FROM sb),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(label, prediction))
SELECT c.label, c.prediction, count(s.label) AS n FROM cells c
LEFT JOIN s ON s.label = c.label AND s.prediction = c.prediction GROUP BY 1, 2"""

# Feature means are exact: decimal sums divided as integers in units of 1e-22.
SEASON_FEATURE_DRIFT = "WITH " + TEAM_FEATURES_CTE + """,
long AS (""" + "\n  UNION ALL ".join(
        f"SELECT Season, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM tf" for f in _FEATURES) + """),
dec AS (SELECT Season, feature, value, TRY_CAST(value AS DECIMAL(38,12)) AS d FROM long),
st AS (SELECT Season, feature, count(d) AS n, stddev_pop(CASE WHEN d IS NOT NULL THEN value END) AS std,
              CASE WHEN count(d) > 0
                   THEN (CAST(sum(d) * 1000000000000 AS HUGEINT) * 10000000000) // count(d) END AS m22
       FROM dec GROUP BY Season, feature)
SELECT Season, feature, n, CAST(CAST(m22 AS VARCHAR) || 'e-22' AS DOUBLE) AS mean, std,
       CAST(CAST(m22 - lag(m22) OVER (PARTITION BY feature ORDER BY Season) AS VARCHAR) || 'e-22' AS DOUBLE)
         AS mean_change
FROM st"""

QUERIES = {
    "clean_games": CLEAN_GAMES,
    "game_ingest_audit": GAME_INGEST_AUDIT,
    "team_game_metrics": TEAM_GAME_METRICS,
    "team_season_records": TEAM_SEASON_RECORDS,
    "undefeated_team_seasons": UNDEFEATED_TEAM_SEASONS,
    "team_season_game_counts": TEAM_SEASON_GAME_COUNTS,
    "head_to_head_records": HEAD_TO_HEAD_RECORDS,
    "season_league_averages": SEASON_LEAGUE_AVERAGES,
    "strength_of_schedule": STRENGTH_OF_SCHEDULE,
    "build_ratings": BUILD_RATINGS,
    "ratings_from_season_files": RATINGS_FROM_SEASON_FILES,
    "unmatched_rating_names": UNMATCHED_RATING_NAMES,
    "ratings_with_team_ids": RATINGS_WITH_TEAM_IDS,
    "team_mean_ratings": TEAM_MEAN_RATINGS,
    "rating_page_audit": RATING_PAGE_AUDIT,
    "team_season_ratings": TEAM_SEASON_RATINGS,
    "team_season_profiles": TEAM_SEASON_PROFILES,
    "team_season_profiles_compat": TEAM_SEASON_PROFILES_COMPAT,
    "seed_lines": SEED_LINES,
    "tournament_upsets": TOURNAMENT_UPSETS,
    "seed_line_matchup_records": SEED_LINE_MATCHUP_RECORDS,
    "final_rankings": FINAL_RANKINGS,
    "ranking_rows_per_season": RANKING_ROWS_PER_SEASON,
    "ranking_trajectories": RANKING_TRAJECTORIES,
    "ranking_system_agreement": RANKING_SYSTEM_AGREEMENT,
    "ranking_coverage_gaps": RANKING_COVERAGE_GAPS,
    "table_row_counts": TABLE_ROW_COUNTS,
    "team_features": TEAM_FEATURES,
    "build_training_set": BUILD_TRAINING_SET,
    "season_split": SEASON_SPLIT,
    "matchup_features": MATCHUP_FEATURES,
    "season_feature_drift": SEASON_FEATURE_DRIFT,
    "incomplete_feature_rows": INCOMPLETE_FEATURE_ROWS,
    "matchup_picks": MATCHUP_PICKS,
    "seed_baseline_scores": SEED_BASELINE_SCORES,
    "baseline_confusion_matrix": BASELINE_CONFUSION_MATRIX,
}
"""Query name -> DuckDB SQL stating its result."""
