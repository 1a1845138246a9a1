"""Club lookup files: stadiums, club grounds, the club list and players.

All files are comma separated without quoting; names compare exactly as
written.  The lookup tables are small next to the match data, and every join
here is an equi-join that adaptive execution can broadcast once it sees the
real sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.delimited import positional


def stadiums(stadium_lines: DataFrame) -> DataFrame:
    return positional(stadium_lines, ["stadium_id", "stadium"], 2).select("stadium_id", "stadium")


def grounds(ground_lines: DataFrame) -> DataFrame:
    return positional(ground_lines, ["club", "stadium_id"], 2).select("club", "stadium_id")


def players(player_lines: DataFrame) -> DataFrame:
    return positional(player_lines, ["player", "club"], 2).select("file", "line_no", "player", "club")


def listed_clubs(club_lines: DataFrame) -> DataFrame:
    """Distinct whole lines of the club list."""
    return club_lines.select(F.col("line").alias("club")).distinct()


def stadium_club_pairs(stadium_lines: DataFrame, ground_lines: DataFrame) -> DataFrame:
    """Distinct (stadium, club) pairs joined on the exact stadium id text."""
    return (
        stadiums(stadium_lines)
        .join(grounds(ground_lines), "stadium_id", "inner")
        .select("stadium", "club")
        .distinct()
    )


def players_per_club(player_lines: DataFrame) -> DataFrame:
    """Player lines per club name as written, listed or not."""
    return players(player_lines).groupBy("club").agg(F.count(F.lit(1)).alias("players"))


def players_per_listed_club(club_lines: DataFrame, player_lines: DataFrame) -> DataFrame:
    """Player count for every listed club, 0 for a listed club without players."""
    counts = players_per_club(player_lines)
    return listed_clubs(club_lines).join(counts, "club", "left").select(
        "club", F.coalesce(F.col("players"), F.lit(0).cast("bigint")).alias("players")
    )


#: Names in one block; every block of spellings is compared with every block of listed clubs in one row.
CLUBS_PER_BLOCK = 1000

#: Such rows that one task compares.
BLOCKS_PER_TASK = 8


def _blocks(names: DataFrame, blocks: int, block: str, held: str) -> DataFrame:
    """``block, held``: the names, with their lower-case forms, in sorted arrays of bounded size."""
    name = F.struct("club", F.lower("club").alias("lower"))
    return names.groupBy(F.pmod(F.xxhash64("club"), F.lit(blocks)).alias(block)).agg(F.sort_array(F.collect_list(name)).alias(held))


def _closest(lower: Column, listed: Column) -> Column:
    """The ``distance`` and name of the listed club nearest to a spelling, the first of equals.

    Once a club is found, the others are only measured as far as they could be nearer.
    """

    def nearer(best: Column, club: Column) -> Column:
        # -1 if the distance is beyond the bound.
        distance = F.call_function("levenshtein", lower, club["lower"], F.greatest(best["distance"] - 1, F.lit(0)))
        return F.when((best["distance"] > 0) & (distance >= 0), F.struct(distance.alias("distance"), club["club"].alias("closest"))).otherwise(best)

    first = F.get(listed, F.lit(0))
    return F.aggregate(listed, F.struct(F.levenshtein(lower, first["lower"]).alias("distance"), first["club"].alias("closest")), nearer)


def closest_clubs(names: DataFrame, clubs: DataFrame) -> DataFrame:
    """For each ``club`` of ``names``, the ``closest`` listed club and its edit ``distance``, case ignored.

    Ties go to the smallest name; both columns are null if no club is listed.
    Both sides are cut into blocks of bounded size, and each spelling keeps only
    its best club of every block, so no pair of names becomes a row.  The
    comparisons take long but few bytes, so they are dealt out by their number.
    """
    asked_blocks, listed_blocks = (-(-df.count() // CLUBS_PER_BLOCK) or 1 for df in (names, clubs))
    asked = _blocks(names, asked_blocks, "part", "asked").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(listed_blocks - 1))))
    pairs = asked.join(_blocks(clubs, listed_blocks, "block", "listed"), "block", "left")
    pairs = pairs.select("asked", "listed").repartition(-(-asked_blocks * listed_blocks // BLOCKS_PER_TASK))
    near = F.transform("asked", lambda a: F.struct(a["club"].alias("club"), _closest(a["lower"], F.col("listed")).alias("near")))
    best = pairs.select(F.inline(near)).groupBy("club").agg(F.min("near").alias("near"))
    return best.select("club", "near.closest", "near.distance")


def club_mismatches(player_lines: DataFrame, club_lines: DataFrame) -> DataFrame:
    """Player lines whose club is not on the list as written, with the closest listed spelling."""
    clubs = listed_clubs(club_lines)
    unlisted = players(player_lines).distinct().join(clubs, "club", "left_anti")
    found = closest_clubs(unlisted.select("club").distinct(), clubs)
    return unlisted.join(found, "club").select("file", "line_no", "player", "club", "closest", "distance")


def club_directory(
    club_lines: DataFrame,
    stadium_lines: DataFrame,
    ground_lines: DataFrame,
    player_lines: DataFrame,
    matches: DataFrame,
) -> DataFrame:
    """One row per listed club: sorted stadium names, player count, home games."""
    clubs = listed_clubs(club_lines)
    club_stadiums = (
        grounds(ground_lines)
        .join(stadiums(stadium_lines), "stadium_id", "inner")
        .groupBy("club")
        .agg(F.array_sort(F.collect_set("stadium")).alias("stadiums"))
    )
    homes = matches.groupBy(F.col("home_team").alias("club")).agg(F.count(F.lit(1)).alias("home_games"))
    return (
        clubs.join(club_stadiums, "club", "left")
        .join(players_per_club(player_lines), "club", "left")
        .join(homes, "club", "left")
        .select(
            "club",
            F.coalesce(F.col("stadiums"), F.array().cast("array<string>")).alias("stadiums"),
            F.coalesce(F.col("players"), F.lit(0).cast("bigint")).alias("players"),
            F.coalesce(F.col("home_games"), F.lit(0).cast("bigint")).alias("home_games"),
        )
    )
