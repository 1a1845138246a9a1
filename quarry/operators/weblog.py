"""Access-log parsing, usage extraction and per-customer billing.

A raw log table has one row per line: ``log_file``, ``line_no`` and ``line``.
Files shipped twice repeat whole rows, so ``(log_file, line_no)`` identifies a
line and every job collapses repeats on that pair.  Identical text at another
position is a separate request.

A well-formed line reads::

    client ident user [dd/MMM/yyyy:HH:mm:ss +hhmm] 'METHOD path PROTOCOL' status size

with the request in single or double quotes (the same on both sides), a
three-digit status, a size of digits or ``-``, and optionally a space and any
trailing text (referer, agent).  Times carry the server's own offset and are
converted to UTC ``timestamp_ntz``.

A line can be well-formed and still name a time that never was (31 February),
or a size or customer id beyond 64 bits.  One rule holds everywhere: such a
line takes no part in a report that uses that value, and ingestion sets it
aside with the reason.

Scale notes: parsing is a narrow projection, so Catalyst computes only the
fields a query uses.  Each job filters and projects before the one shuffle
that removes re-shipped rows, and aggregates per customer with partial
(map-side) aggregation, which keeps a customer holding a third of all lines
from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.timestamps import day_of

# English month abbreviations as written in access-log timestamps.
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"

# Java regex for a whole well-formed line, kept as the readable statement of
# the layout; the parser below checks the same thing field by field.
LOG_LINE_PATTERN = (
    r"(?s)^([^ ]+) ([^ ]+) ([^ ]+) "
    r"\[(\d{2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\] "
    r"(['\"])([^ ]+) ([^ ]+) ([^ ]+)\13 (\d{3}) (\d+|-)(?: .*)?\z"
)

# Every field of the layout is free of spaces, so splitting at single spaces
# (keeping the optional trailing text whole) puts each field in a fixed slot:
# 0 client, 1 ident, 2 user, 3 "[dd/MMM/yyyy:HH:mm:ss", 4 "+hhmm]",
# 5 quote + method, 6 path, 7 protocol + quote, 8 status, 9 size, 10 rest.
_SLOTS = 11
_TIME_SLOT = r"^\[\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}\z"
_OFFSET_SLOT = r"^[+-]\d{4}\]\z"
_STATUS_SLOT = r"^\d{3}\z"
_SIZE_SLOT = r"^(?:\d+|-)\z"

# Digits directly after the first 'customer/' of a path ('' when none).
CUSTOMER_ID_PATTERN = r"customer/(\d*)"


def _slots(line: Column) -> Column:
    return F.split(line, " ", _SLOTS)


def _well_formed(p: Column) -> Column:
    def slot(i: int) -> Column:
        return F.get(p, i)

    opening = F.substring(slot(5), 1, 1)
    closing = F.substring(slot(7), -1, 1)
    return (
        (F.size(p) >= 10)
        & (F.length(slot(0)) > 0)
        & (F.length(slot(1)) > 0)
        & (F.length(slot(2)) > 0)
        & slot(3).rlike(_TIME_SLOT)
        & slot(4).rlike(_OFFSET_SLOT)
        & opening.isin("'", '"')
        & (F.length(slot(5)) >= 2)
        & (F.length(slot(6)) > 0)
        & (F.length(slot(7)) >= 2)
        & (closing == opening)
        & slot(8).rlike(_STATUS_SLOT)
        & slot(9).rlike(_SIZE_SLOT)
    )


def _time_from_slots(p: Column) -> Column:
    stamp, offset = F.get(p, 3), F.get(p, 4)

    def part(text: Column, pos: int, n: int) -> Column:
        return F.substring(text, pos, n).cast("int")

    month = ((F.instr(F.lit(MONTHS), F.substring(stamp, 5, 3)) + 2) / 3).cast("int")
    local = F.try_make_timestamp_ntz(
        part(stamp, 9, 4), month, part(stamp, 2, 2), part(stamp, 14, 2), part(stamp, 17, 2),
        F.substring(stamp, 20, 2).cast("decimal(8,6)"),
    )
    sign = F.when(F.substring(offset, 1, 1) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    shift = F.make_dt_interval(F.lit(0), sign * part(offset, 2, 2), sign * part(offset, 4, 2), F.lit(0))
    return local - shift


def path_customer_id(path: Column) -> Column:
    """The digits directly after a path's first ``customer/``, as a bigint.

    Null when the path has no ``customer/``, no digit follows it, or the
    number does not fit: clients choose the path and must not stop a job.
    """
    digits = F.regexp_extract(path, CUSTOMER_ID_PATTERN, 1)
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def id_fits(path: Column) -> Column:
    """False for a path whose customer id is too large to be read."""
    return (F.regexp_extract(path, CUSTOMER_ID_PATTERN, 1) == F.lit("")) | path_customer_id(path).isNotNull()


def _fields(p: Column) -> dict[str, Column]:
    method_slot, protocol_slot, size_slot = F.get(p, 5), F.get(p, 7), F.get(p, 9)
    return {
        "client": F.get(p, 0),
        "ts": _time_from_slots(p),
        "method": F.substring(method_slot, 2, 1 << 30),
        "path": F.get(p, 6),
        "protocol": F.substring(protocol_slot, F.lit(1), F.length(protocol_slot) - 1),
        "status": F.get(p, 8).cast("int"),
        "size": F.when(size_slot != F.lit("-"), size_slot.try_cast("bigint")),
        # Null only if the size does not fit.
        "amount": F.when(size_slot == F.lit("-"), F.lit(0)).otherwise(size_slot.try_cast("bigint")),
        "rest": F.get(p, 10),
    }


def parse_log_lines(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the typed fields of each line; malformed lines get nulls.

    Adds ``ok, client, ts, method, path, protocol, status, size``.  The line
    is split once into slots and every field is read from that column;
    columns a query does not use are pruned.  The slots come out of a
    one-element generator so that filters on parsed fields, which Catalyst
    pushes towards the scan, read the materialised slots instead of splitting
    the line again for every condition.
    """
    with_slots = raw.select("*", F.explode(F.array(_slots(F.col(line_col)))).alias("__slots"))
    p = F.col("__slots")
    fields = _fields(p)
    staged = with_slots.withColumn("ok", _well_formed(p))
    names = ("client", "ts", "method", "path", "protocol", "status", "size")
    return staged.select(
        *raw.columns,
        "ok",
        *[F.when(F.col("ok"), fields[name]).alias(name) for name in names],
    )


def distinct_positions(df: DataFrame) -> DataFrame:
    """Collapse rows repeated by re-shipped files: one row per (log_file, line_no).

    Rows sharing a position are identical copies, so a hash ``distinct`` over
    the whole row gives one row per position without the sort-based aggregate
    that picking one text per key would need.
    """
    return df.distinct()


def well_formed_requests(raw: DataFrame, with_rest: bool = False) -> DataFrame:
    """Only the well-formed lines, with their typed fields (no null padding).

    Jobs that drop malformed lines anyway use this form: the layout check runs
    once as a filter and the fields are read without re-testing it, which keeps
    the generated code of the fused stage small.  ``with_rest`` adds ``rest``,
    the text after the size (referer and agent), null when there is none.
    """
    slotted = raw.select("*", F.explode(F.array(_slots(F.col("line")))).alias("__slots"))
    p = F.col("__slots")
    fields = _fields(p)
    kept = [c for c in raw.columns if c != "line"]
    names = ["client", "ts", "method", "path", "protocol", "status", "size", "amount"] + (["rest"] if with_rest else [])
    return slotted.where(_well_formed(p)).select(*kept, *[fields[name].alias(name) for name in names])


REQUEST_COLUMNS = ("client", "ts", "method", "path", "protocol", "status", "size", "amount", "custId")


def parsed_requests(raw: DataFrame, columns: tuple[str, ...] = REQUEST_COLUMNS) -> DataFrame:
    """Well-formed lines, one per position: ``log_file, line_no`` and ``columns``.

    Besides the parsed fields, ``amount`` is the size with '-' as 0 and
    ``custId`` the id in the path.  Only the requested columns are projected
    before the de-duplicating shuffle, so a report moves just what it uses.
    Lines whose time, size or id cannot be read are left out if that value is
    among ``columns``.  Rows sharing a position are identical, so a plain
    ``distinct`` removes the copies.
    """
    reqs = well_formed_requests(raw)
    if "ts" in columns:
        reqs = reqs.where(F.col("ts").isNotNull())
    if {"size", "amount"} & set(columns):
        reqs = reqs.where(F.col("amount").isNotNull())
    if "custId" in columns:
        reqs = reqs.where(id_fits(F.col("path")))
    cols = [path_customer_id(F.col("path")).alias(c) if c == "custId" else F.col(c) for c in columns]
    return reqs.select("log_file", "line_no", *cols).distinct()


def usage_lines(raw: DataFrame, with_client: bool = False) -> DataFrame:
    """GET requests whose path names a customer id: ``log_file, line_no, custId, amount``.

    Any status counts; a size of ``-`` counts as 0.  Whether the id is a known
    customer does not matter here.  Lines whose id or size does not fit 64 bits
    are left out.
    """
    requests = well_formed_requests(raw).where(F.col("method") == F.lit("GET"))
    cols = [
        "log_file",
        "line_no",
        path_customer_id(F.col("path")).alias("custId"),
        "amount",
    ]
    if with_client:
        cols.append("client")
    return requests.select(*cols).where("custId is not null and amount is not null").distinct()


def dated_usage(raw: DataFrame) -> DataFrame:
    """Usage lines with the UTC ``day`` of their request: ``log_file, line_no, day, custId, amount``.

    Lines with an impossible time, or whose customer id or size does not fit 64
    bits, are left out.
    """
    requests = well_formed_requests(raw).where(F.col("method") == F.lit("GET"))
    custid = path_customer_id(F.col("path")).alias("custId")
    usage = requests.select("log_file", "line_no", day_of(F.col("ts")).alias("day"), custid, "amount")
    return usage.where("custId is not null and amount is not null and day is not null").distinct()


def known_customers(customers: DataFrame) -> DataFrame:
    """Distinct customer rows; rows with the same id are identical copies."""
    return customers.distinct()


def customer_totals(usage: DataFrame) -> DataFrame:
    """Requests and bytes per customer id, aggregated map-side first."""
    return usage.groupBy("custId").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("amount").cast("bigint").alias("bytes")
    )


def billing(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Total billed bytes per known customer: ``custId, bytes``.

    Usage is summed per id before the join, so the join sees one row per id
    rather than one per request; ids absent from the register drop out through
    a semi-join.  Adaptive execution broadcasts whichever side turns out small.
    """
    totals = customer_totals(usage).select("custId", "bytes")
    ids = customers.select("custId")
    return totals.join(ids, "custId", "left_semi")


def extract_defaults(raw: DataFrame) -> DataFrame:
    """Quick per-line extraction with defaults, for every input row.

    ``custId`` is the digit run (possibly empty) after the line's first
    ``customer/``, or ``'000'`` when the line has none.  ``amount`` keeps only
    the last four digits of a trailing digit run, or 0.
    """
    line = F.col("line")
    cust = F.when(line.contains("customer/"), F.regexp_extract(line, CUSTOMER_ID_PATTERN, 1)).otherwise(
        F.lit("000")
    )
    tail = F.regexp_extract(line, r"(\d{1,4})\z", 1)
    amount = F.when(tail != F.lit(""), tail.cast("int")).otherwise(F.lit(0))
    return raw.select("log_file", "line_no", cust.alias("custId"), amount.alias("amount"))
