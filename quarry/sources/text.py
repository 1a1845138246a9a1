"""Text files read as numbered lines, however large the files are.

Spark cuts large files into splits that are read by different tasks, so no task
knows the number of its first line.  :func:`read_text_lines` therefore reads in
two passes: the first counts the lines of every split, sums over the splits of
a file give each split's first line number, and the second pass adds the place
within the split.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

#: Splits whose line numbers are sent to every task (a few hundred bytes each); more are joined by a shuffle.
SPLITS_SENT = 200_000


def _path_below(root: str, path: Column) -> Column:
    """The part of a file's ``path`` below ``root``; its name may hold any characters."""
    folder = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", root) + "/"
    # A plus sign stands for itself here, not for a space.
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substring(path, F.instr(path, F.lit(folder)) + F.lit(len(folder)), F.lit(1 << 30))


def read_text_lines(spark: SparkSession, root: str, pattern: str | None = None, file_col: str = "file") -> DataFrame:
    """``file, line_no, line`` of the files under ``root`` that match ``pattern``, or of all of them.

    ``file`` is the path relative to ``root``.  Lines end at line feeds only
    and are kept exactly, blank ones too; a final line feed ends the last line
    rather than starting an empty one.  A byte-order mark at a file's start is
    not part of its first line.  Files are listed once, so lines added while
    the job runs do not shift the numbers.
    """
    root = root.rstrip("/")
    reader = spark.read.option("lineSep", "\n")
    text = reader.text(f"{root}/{pattern}") if pattern else reader.option("recursiveFileLookup", "true").text(root)
    lines = text.select(
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__split"),
        F.monotonically_increasing_id().alias("__row"),
        F.col("value").alias("line"),
    )
    checkpoint_root(spark)
    counted = lines.groupBy("__path", "__split").agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__lines"))
    earlier = Window.partitionBy("__path").orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("__lines").over(earlier), F.lit(0)) - F.col("__first") + 1
    # A file's name is worked out once for each split, not for each line.
    name = _path_below(root, F.col("__path")).alias(file_col)
    splits = counted.select("__path", "__split", before.alias("__before"), name).checkpoint()
    if splits.count() <= SPLITS_SENT:
        splits = F.broadcast(splits)
    return lines.join(splits, ["__path", "__split"]).select(file_col, (F.col("__before") + F.col("__row")).alias("line_no"), "line")


def write_text_files(lines: DataFrame, out_dir: str, file_col: str = "file") -> None:
    """Write lines back as text, one folder per source file, lines in order.

    Rows are shuffled by file and sorted by line number within it, so each
    source file becomes one output file with its lines in their original order.
    """
    (
        lines.repartition(file_col)
        .sortWithinPartitions(file_col, "line_no")
        .select(file_col, "line")
        .write.mode("overwrite")
        .partitionBy(file_col)
        .text(out_dir)
    )
