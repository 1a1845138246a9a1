"""DuckDB SQL computing the league and club queries independently of Spark."""

_MATCHES = r"""
WITH parts AS (
  SELECT DISTINCT file, line_no, line, string_split(line, ',') AS f FROM match_csv
), valid AS (
  SELECT file, line_no, f[1] AS match_id, f[2] AS home_team, f[3] AS away_team,
         CAST(f[4] AS INTEGER) AS home_goals, CAST(f[5] AS INTEGER) AS away_goals,
         CASE WHEN len(f) >= 6 AND regexp_full_match(f[6], '[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS audience
  FROM parts
  WHERE len(f) >= 5 AND regexp_full_match(f[4], '[0-9]+') AND regexp_full_match(f[5], '[0-9]+')
), matches AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY file, match_id ORDER BY line_no) = 1
), sides AS (
  SELECT file, match_id, 'home' AS side, home_team AS team, away_team AS opponent,
         home_goals AS gf, away_goals AS ga FROM matches
  UNION ALL
  SELECT file, match_id, 'away', away_team, home_team, away_goals, home_goals FROM matches
), pts AS (
  SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points FROM sides
)
"""

READ_MATCH_CSV_SQL = _MATCHES + """
SELECT file, match_id, line_no, home_team, away_team, home_goals, away_goals, audience FROM matches
"""

HOME_AUDIENCE_PAIRS_SQL = _MATCHES + """
SELECT file, match_id, home_team, audience FROM matches WHERE audience IS NOT NULL
"""

HOME_AUDIENCE_LISTS_SQL = _MATCHES + """
SELECT home_team, list(audience ORDER BY audience) AS audiences
FROM matches WHERE audience IS NOT NULL GROUP BY home_team
"""

HOME_AUDIENCE_REPORT_SQL = _MATCHES + """
SELECT home_team, count(*) AS games, CAST(sum(audience) AS BIGINT) AS total,
       CAST(sum(audience) // count(*) AS BIGINT) AS average
FROM matches WHERE audience IS NOT NULL GROUP BY home_team
"""

MATCH_POINTS_SQL = _MATCHES + """
SELECT file, match_id, side, team, CAST(points AS INTEGER) AS points FROM pts
"""

LEAGUE_TABLE_JOB_SQL = _MATCHES + """
SELECT file, team, CAST(sum(points) AS BIGINT) AS points,
       CAST(row_number() OVER (PARTITION BY file ORDER BY sum(points) DESC, team) AS INTEGER) AS position
FROM pts GROUP BY file, team
"""

LEAGUE_STANDINGS_FULL_SQL = _MATCHES + """
SELECT file, team, count(*) AS played,
       count(*) FILTER (WHERE gf > ga) AS won, count(*) FILTER (WHERE gf = ga) AS drawn,
       count(*) FILTER (WHERE gf < ga) AS lost,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
       CAST(sum(gf) - sum(ga) AS BIGINT) AS goal_diff, CAST(sum(points) AS BIGINT) AS points,
       CAST(row_number() OVER (PARTITION BY file ORDER BY sum(points) DESC, team) AS INTEGER) AS position
FROM pts GROUP BY file, team
"""

STANDINGS_BY_ROUND_SQL = _MATCHES + """
, played AS (
  SELECT p.file, p.team, row_number() OVER w AS round, sum(p.points) OVER w AS total
  FROM pts p JOIN matches m ON p.file = m.file AND p.match_id = m.match_id
  WINDOW w AS (PARTITION BY p.file, p.team ORDER BY m.line_no, p.side DESC ROWS UNBOUNDED PRECEDING)
)
SELECT file, team, CAST(round AS INTEGER) AS round, CAST(total AS BIGINT) AS points,
       CAST(row_number() OVER (PARTITION BY file, round ORDER BY total DESC, team) AS INTEGER) AS position
FROM played
"""

LEAGUE_TABLE_REPORT_LINES_SQL = _MATCHES + """
SELECT file,
       CAST(row_number() OVER (PARTITION BY file ORDER BY sum(points) DESC, team) AS INTEGER) AS position,
       '(' || team || ',' || CAST(sum(points) AS BIGINT) || ')' AS line
FROM pts GROUP BY file, team
"""

HEAD_TO_HEAD_RECORDS_SQL = _MATCHES + """
SELECT team, opponent, count(*) AS played,
       count(*) FILTER (WHERE gf > ga) AS won, count(*) FILTER (WHERE gf = ga) AS drawn,
       count(*) FILTER (WHERE gf < ga) AS lost,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
FROM pts GROUP BY team, opponent
"""

STADIUM_CLUB_PAIRS_SQL = r"""
WITH s AS (SELECT string_split(line, ',') AS f FROM stadium_csv),
     g AS (SELECT string_split(line, ',') AS f FROM ground_csv)
SELECT DISTINCT s.f[2] AS stadium, g.f[1] AS club
FROM s JOIN g ON s.f[1] = g.f[2]
WHERE len(s.f) >= 2 AND len(g.f) >= 2
"""

PLAYERS_PER_CLUB_SQL = r"""
WITH p AS (SELECT string_split(line, ',') AS f FROM player_csv)
SELECT f[2] AS club, count(*) AS players FROM p WHERE len(f) >= 2 GROUP BY 1
"""

PLAYERS_PER_LISTED_CLUB_SQL = r"""
WITH p AS (SELECT string_split(line, ',') AS f FROM player_csv),
     counts AS (SELECT f[2] AS club, count(*) AS players FROM p WHERE len(f) >= 2 GROUP BY 1),
     clubs AS (SELECT DISTINCT line AS club FROM club_csv)
SELECT c.club, coalesce(n.players, 0) AS players FROM clubs c LEFT JOIN counts n USING (club)
"""

CLUB_DIRECTORY_SQL = _MATCHES + r"""
, s AS (SELECT string_split(line, ',') AS f FROM stadium_csv),
  g AS (SELECT string_split(line, ',') AS f FROM ground_csv),
  p AS (SELECT string_split(line, ',') AS f FROM player_csv),
  clubs AS (SELECT DISTINCT line AS club FROM club_csv),
  cs AS (
    SELECT g.f[1] AS club, list(DISTINCT s.f[2] ORDER BY s.f[2]) AS stadiums
    FROM g JOIN s ON s.f[1] = g.f[2] WHERE len(s.f) >= 2 AND len(g.f) >= 2 GROUP BY 1
  ),
  pc AS (SELECT f[2] AS club, count(*) AS players FROM p WHERE len(f) >= 2 GROUP BY 1),
  hg AS (SELECT home_team AS club, count(*) AS home_games FROM matches GROUP BY 1)
SELECT c.club, coalesce(cs.stadiums, []::VARCHAR[]) AS stadiums,
       coalesce(pc.players, 0) AS players, coalesce(hg.home_games, 0) AS home_games
FROM clubs c LEFT JOIN cs USING (club) LEFT JOIN pc USING (club) LEFT JOIN hg USING (club)
"""

SEASON_ATTENDANCE_TREND_SQL = _MATCHES + r"""
SELECT regexp_extract(file, '^(.*)/[^/]*$', 1) AS league,
       regexp_extract(file, '([^/]*?)(\.[^./]*)?$', 1) AS season,
       count(*) AS matches, CAST(sum(audience) AS BIGINT) AS total,
       CAST(sum(audience) // count(*) AS BIGINT) AS average
FROM matches WHERE audience IS NOT NULL GROUP BY 1, 2
"""
