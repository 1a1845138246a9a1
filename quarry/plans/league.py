"""League and club queries over a folder of tables.

``match_csv``, ``stadium_csv``, ``ground_csv``, ``club_csv`` and
``player_csv`` hold raw lines (``file, line_no, line``) of the source files.
SQL twins are in ``quarry.plans.league_sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import clubs, league, models
from quarry.sources.tables import read_table


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return league.read_matches(read_table(spark, data_dir, "match_csv"))


def read_match_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed match records, one per (file, match_id)."""
    return _matches(spark, data_dir)


def bad_match_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match lines that cannot be read as a match, with a reason."""
    return league.bad_lines(read_table(spark, data_dir, "match_csv"))


def home_audience_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(home team, audience) of every match with a known audience."""
    return league.home_audiences(_matches(spark, data_dir))


def home_audience_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's home audiences as one sorted list."""
    return league.audience_lists(_matches(spark, data_dir))


def home_audience_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, total and average home audience per team, best average first."""
    return league.audience_report(_matches(spark, data_dir))


def approx_audience_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of home audience per team."""
    return league.audience_quantiles(_matches(spark, data_dir))


def match_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per match with each side's league points."""
    return league.match_points(_matches(spark, data_dir))


def league_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and position per season file and team."""
    return league.league_table(_matches(spark, data_dir))


def league_standings_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full standings per season file and team."""
    return league.full_standings(_matches(spark, data_dir))


def standings_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """The league table after every round of each season."""
    return league.standings_by_round(_matches(spark, data_dir))


def player_club_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player lines whose club is not listed, with the closest listed spelling."""
    return clubs.club_mismatches(read_table(spark, data_dir, "player_csv"), read_table(spark, data_dir, "club_csv"))


def league_table_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings rendered as ``(team,points)`` lines."""
    return league.report_lines(league.league_table(_matches(spark, data_dir)))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's record against every opponent it met."""
    return league.head_to_head(_matches(spark, data_dir))


def stadium_club_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(stadium, club) pairs joined on stadium id."""
    return clubs.stadium_club_pairs(read_table(spark, data_dir, "stadium_csv"), read_table(spark, data_dir, "ground_csv"))


def players_per_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player lines per club name as written."""
    return clubs.players_per_club(read_table(spark, data_dir, "player_csv"))


def players_per_listed_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players of every listed club, zero when it has none."""
    return clubs.players_per_listed_club(read_table(spark, data_dir, "club_csv"), read_table(spark, data_dir, "player_csv"))


def club_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stadiums, players and home games of every listed club."""
    return clubs.club_directory(
        read_table(spark, data_dir, "club_csv"),
        read_table(spark, data_dir, "stadium_csv"),
        read_table(spark, data_dir, "ground_csv"),
        read_table(spark, data_dir, "player_csv"),
        _matches(spark, data_dir),
    )


def match_result_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted home win, draw or away win of held-out matches from earlier results."""
    return models.match_result_model(_matches(spark, data_dir))


def season_attendance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience totals and averages per league and season."""
    return league.season_attendance(_matches(spark, data_dir))
