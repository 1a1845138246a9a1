"""Log reports that follow clients through time: outages, load and active users.

Each cuts time into short stretches, works within a stretch, and carries one
small summary per stretch forward.  A client, or a busy hour, with a third of
all requests is therefore never handled by one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.timestamps import day_of, from_seconds, seconds_of

#: Seconds of a stretch of one client's requests.
STRETCH = 600
#: Size of the stored sketches of clients: 2^14 registers, for a standard error below one in a hundred.
SKETCH_BITS = 14


def failures_since_success(requests: DataFrame) -> DataFrame:
    """Each failed request with the latest request before it that succeeded for the same client.

    ``requests`` has ``log_file, line_no, client, ts, status``.  Statuses from
    400 to 599 are failures, 200 to 299 successes.  Of successes at the same
    time the one with the smallest file name and line number is named; a
    client that never got through has nulls.
    """
    timed = requests.select("*", seconds_of(F.col("ts")).alias("at"), F.floor(seconds_of(F.col("ts")) / STRETCH).alias("stretch"))
    failed = timed.where("status between 400 and 599")
    success = F.struct("at", F.col("file").alias("file"), "line")
    succeeded = (
        timed.where("status between 200 and 299")
        .groupBy("client", "stretch", "at")
        .agg(F.min(F.struct("log_file", "line_no")).alias("first"))
        .select("client", "stretch", "at", F.col("first.log_file").alias("file"), F.col("first.line_no").alias("line"))
        .select("client", "stretch", "at", success.alias("success"))
    )
    # The last success of each stretch, carried over the later stretches of its client.
    ends = timed.select("client", "stretch").distinct().join(
        succeeded.groupBy("client", "stretch").agg(F.max("success").alias("success")), ["client", "stretch"], "left"
    )
    earlier = Window.partitionBy("client").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("client", "stretch", F.last("success", ignorenulls=True).over(earlier).alias("carried"))

    both = failed.unionByName(succeeded, allowMissingColumns=True)
    before = Window.partitionBy("client", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("inside", F.last("success", ignorenulls=True).over(before)).where("status is not null")
    last = F.coalesce("inside", "carried")
    return found.join(carried, ["client", "stretch"], "left").select(
        "log_file",
        "line_no",
        "client",
        "ts",
        "status",
        F.when(last.isNotNull(), from_seconds(last["at"])).alias("success_ts"),
        last["file"].alias("success_file"),
        last["line"].alias("success_line_no"),
    )


def peak_sessions(sessions: DataFrame) -> DataFrame:
    """``hour, peak, peak_at``: the most sessions open at once in each hour, and the first second of that.

    A session is open from the second it starts to the second it ends, both
    included.  Starts and ends are summed per second, so no two sessions are
    ever compared; hours in which none is open have no row.
    """
    start, end, hour = seconds_of(F.col("start")), seconds_of(F.col("end")), 3600
    changes = F.array(F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct((end + 1).alias("at"), F.lit(-1).alias("change")))
    # Nothing may change in an hour through which a session stays open, so each such hour begins with a change of none.
    hours = F.transform(F.sequence(F.floor(start / hour), F.floor(end / hour)), lambda h: F.struct((h * hour).alias("at"), F.lit(0).alias("change")))
    changed = sessions.select(F.inline(F.concat(changes, hours))).groupBy("at").agg(F.sum("change").alias("change"))
    changed = changed.withColumn("hour", F.floor(F.col("at") / hour))
    # One row for each hour: their number is bounded by the time span.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    open_before = changed.groupBy("hour").agg(F.sum("change").alias("change")).select("hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    sessions_open = changed.select("hour", "at", F.sum("change").over(so_far).alias("more")).join(open_before, "hour")
    peak = F.max(F.struct((F.col("before") + F.col("more")).alias("n"), (-F.col("at")).alias("at")))
    return sessions_open.groupBy("hour").agg(peak.alias("peak")).where("peak.n > 0").select(
        from_seconds(F.col("hour") * hour).alias("hour"), F.col("peak.n").cast("bigint").alias("peak"), from_seconds(-F.col("peak.at")).alias("peak_at")
    )


def store_daily_clients(requests: DataFrame, path: str) -> None:
    """Store one small row for each day: its requests and a sketch of its clients."""
    daily = requests.groupBy(day_of(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.hll_sketch_agg("client", SKETCH_BITS).alias("clients")
    )
    daily.write.mode("overwrite").parquet(path)


def active_clients(spark: SparkSession, path: str, first: str, last: str) -> int:
    """About how many clients were active from day ``first`` to day ``last``, from the stored rows alone."""
    days = spark.read.parquet(path).where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("clients")), F.lit(0))).first()[0]


def rolling_active_clients(spark: SparkSession, path: str) -> DataFrame:
    """Clients active on each stored day, in the 7 and in the 30 days that end with it.

    Sketches are united, so a client seen on several days counts once.  The
    counts are estimates; their error is below 5 % in all but one of millions.
    """
    days = spark.read.parquet(path)
    spread = days.select(F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(29)), lambda n: F.date_add("day", n))).alias("age", "day"), "clients")

    def estimate(days_back: int):
        return F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days_back, F.col("clients"))))

    active = spread.join(days.select("day"), "day", "left_semi").groupBy("day").agg(
        estimate(1).alias("day_clients"), estimate(7).alias("week_clients"), estimate(30).alias("month_clients")
    )
    return days.select("day", "requests").join(active, "day")
