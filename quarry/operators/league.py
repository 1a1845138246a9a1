"""Football league results: reading match lines, points, standings, audiences.

Match lines read ``match_id,home_team,away_team,home_goals,away_goals,audience``
by position.  A line is a match when it has at least five fields and both goal
fields are digit runs; within a file a match id counts once, from its valid
line with the smallest line number, so repeated lines and re-shipped rows do
not count twice.

Everything here is grouping by (file, match) or (file, team): keys with small,
bounded groups, aggregated map-side before the shuffle.  Standings are ranked
with a window per file, and a season holds a few dozen teams at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.delimited import digits_as_int, field, fields, is_digits

def _with_parts(lines: DataFrame) -> DataFrame:
    return lines.select("file", "line_no", "line", fields(F.col("line")).alias("__parts"))


def _valid(parts: Column) -> Column:
    return (F.size(parts) >= 5) & is_digits(field(parts, 4)) & is_digits(field(parts, 5))


def match_lines(lines: DataFrame) -> DataFrame:
    """Valid match lines typed by position, before de-duplication."""
    p = F.col("__parts")
    return (
        _with_parts(lines)
        .where(_valid(p))
        .select(
            "file",
            "line_no",
            field(p, 1).alias("match_id"),
            field(p, 2).alias("home_team"),
            field(p, 3).alias("away_team"),
            field(p, 4).try_cast("int").alias("home_goals"),
            field(p, 5).try_cast("int").alias("away_goals"),
            digits_as_int(field(p, 6)).alias("audience"),
        )
    )


def read_matches(lines: DataFrame) -> DataFrame:
    """One row per (file, match_id), from its valid line with the smallest line_no.

    ``min`` over a struct led by ``line_no`` picks that line in one partial
    aggregate, without a sort.
    """
    typed = match_lines(lines)
    picked = typed.groupBy("file", "match_id").agg(
        F.min(F.struct("line_no", "home_team", "away_team", "home_goals", "away_goals", "audience")).alias("m")
    )
    return picked.select(
        "file",
        "match_id",
        F.col("m.line_no").alias("line_no"),
        F.col("m.home_team").alias("home_team"),
        F.col("m.away_team").alias("away_team"),
        F.col("m.home_goals").alias("home_goals"),
        F.col("m.away_goals").alias("away_goals"),
        F.col("m.audience").alias("audience"),
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Distinct (file, line_no) lines that cannot be read as a match, with a reason."""
    p = F.col("__parts")
    reason = (
        F.when(F.col("line") == F.lit(""), F.lit("empty line"))
        .when(F.size(p) < 5, F.lit("fewer than five fields"))
        .when(~is_digits(field(p, 4)), F.lit("home goals are not a number"))
        .otherwise(F.lit("away goals are not a number"))
    )
    return (
        _with_parts(lines)
        .where(~_valid(p))
        .select("file", "line_no", "line", reason.alias("reason"))
        .distinct()
    )


def home_audiences(matches: DataFrame) -> DataFrame:
    """(file, match_id, home_team, audience) for matches with a known audience."""
    return matches.where(F.col("audience").isNotNull()).select("file", "match_id", "home_team", "audience")


def audience_lists(matches: DataFrame) -> DataFrame:
    """Every home audience of each team, sorted, duplicates kept."""
    return home_audiences(matches).groupBy("home_team").agg(
        F.sort_array(F.collect_list("audience")).alias("audiences")
    )


def audience_report(matches: DataFrame) -> DataFrame:
    """Games, total and truncated average home audience per team, best average first."""
    per_team = home_audiences(matches).groupBy("home_team").agg(
        F.count(F.lit(1)).alias("games"), F.sum(F.col("audience").cast("bigint")).alias("total")
    )
    return per_team.select(
        "home_team", "games", "total", F.expr("total div games").alias("average")
    ).orderBy(F.desc("average"), F.asc("home_team"))


def audience_quantiles(matches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact games and approximate median and 90th percentile of home audience."""
    q = F.percentile_approx("audience", [0.5, 0.9], accuracy)
    per_team = home_audiences(matches).groupBy("home_team").agg(F.count(F.lit(1)).alias("games"), q.alias("q"))
    return per_team.select(
        "home_team", "games", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def _points(goals_for: Column, goals_against: Column) -> Column:
    return F.when(goals_for > goals_against, 3).when(goals_for == goals_against, 1).otherwise(0)


def team_rows(matches: DataFrame, *carried: str) -> DataFrame:
    """Two rows per match, one per side, from that side's point of view.

    Generated with ``inline`` in the same pass over the matches; ``carried``
    names further match columns to keep.
    """
    home = F.struct(
        F.lit("home").alias("side"),
        F.col("home_team").alias("team"),
        F.col("away_team").alias("opponent"),
        F.col("home_goals").alias("goals_for"),
        F.col("away_goals").alias("goals_against"),
    )
    away = F.struct(
        F.lit("away").alias("side"),
        F.col("away_team").alias("team"),
        F.col("home_team").alias("opponent"),
        F.col("away_goals").alias("goals_for"),
        F.col("home_goals").alias("goals_against"),
    )
    sides = matches.select("file", "match_id", *carried, F.inline(F.array(home, away)))
    return sides.withColumn("points", _points(F.col("goals_for"), F.col("goals_against")).cast("int"))


def match_points(matches: DataFrame) -> DataFrame:
    return team_rows(matches).select("file", "match_id", "side", "team", "points")


def _rank_in_file(df: DataFrame) -> DataFrame:
    order = Window.partitionBy("file").orderBy(F.desc("points"), F.asc("team"))
    return df.withColumn("position", F.row_number().over(order).cast("int"))


def league_table(matches: DataFrame) -> DataFrame:
    """Total points per (file, team) and the team's position in its file."""
    totals = team_rows(matches).groupBy("file", "team").agg(F.sum("points").cast("bigint").alias("points"))
    return _rank_in_file(totals)


def standings_by_round(matches: DataFrame) -> DataFrame:
    """Points and position of every team after each of its matches of a season.

    A team's round ``k`` is its ``k``-th match in line order.  It is ranked
    among the teams of the file that have played ``k`` matches too.
    """
    # Should a team meet itself, its home side counts first.
    season = Window.partitionBy("file", "team").orderBy("line_no", F.desc("side"))
    so_far = season.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rounds = team_rows(matches, "line_no").select(
        "file",
        "team",
        F.row_number().over(season).alias("round"),
        F.sum("points").over(so_far).cast("bigint").alias("points"),
    )
    order = Window.partitionBy("file", "round").orderBy(F.desc("points"), F.asc("team"))
    return rounds.withColumn("position", F.row_number().over(order))


def full_standings(matches: DataFrame) -> DataFrame:
    """Played, won, drawn, lost, goals, difference, points and position per (file, team)."""
    rows = team_rows(matches)
    gf, ga = F.col("goals_for"), F.col("goals_against")
    totals = rows.groupBy("file", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(gf > ga, 1)).alias("won"),
        F.count(F.when(gf == ga, 1)).alias("drawn"),
        F.count(F.when(gf < ga, 1)).alias("lost"),
        F.sum(gf).cast("bigint").alias("goals_for"),
        F.sum(ga).cast("bigint").alias("goals_against"),
        F.sum("points").cast("bigint").alias("points"),
    )
    with_diff = totals.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
    return _rank_in_file(with_diff).select(
        "file", "team", "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_diff", "points",
        "position",
    )


def report_lines(table: DataFrame) -> DataFrame:
    """Standings rendered as ``(team,points)`` text lines with their position."""
    text = F.concat(F.lit("("), F.col("team"), F.lit(","), F.col("points").cast("string"), F.lit(")"))
    return table.select("file", "position", text.alias("line"))


def head_to_head(matches: DataFrame) -> DataFrame:
    """Record of every team against every opponent it met, over all files."""
    rows = team_rows(matches)
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return rows.groupBy("team", "opponent").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(gf > ga, 1)).alias("won"),
        F.count(F.when(gf == ga, 1)).alias("drawn"),
        F.count(F.when(gf < ga, 1)).alias("lost"),
        F.sum(gf).cast("bigint").alias("goals_for"),
        F.sum(ga).cast("bigint").alias("goals_against"),
    )


def season_attendance(matches: DataFrame) -> DataFrame:
    """Matches with a known audience, total and truncated average per league and season.

    League and season come from the file path ``<league>/<season>.csv``.
    """
    known = home_audiences(matches).select(
        F.regexp_extract("file", r"^(.*)/[^/]*$", 1).alias("league"),
        F.regexp_extract("file", r"([^/]*?)(\.[^./]*)?$", 1).alias("season"),
        "audience",
    )
    per_season = known.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("matches"), F.sum(F.col("audience").cast("bigint")).alias("total")
    )
    return per_season.select("league", "season", "matches", "total", F.expr("total div matches").alias("average"))
