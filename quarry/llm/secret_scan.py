"""Find credentials in every version of every text, scanning each content once.

Texts are addressed by their SHA-256.  A ledger in shared storage records, for
each content, the rule versions it was scanned with and what they found.  A run
scans only pairs of content and rule version that the ledger lacks, then joins
the findings back to every row that holds the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import chunks, texts_of


class Rule(NamedTuple):
    """A kind of secret.  Give a changed rule a new ``version``, so that old contents are scanned again."""

    kind: str
    version: int
    pattern: str
    ignore_case: bool = False
    group: int = 0
    shortest: int = 0  #: characters that the group must have; shorter matches are dropped

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)

_FINDINGS = "array<struct<rule: string, kind: string, start: long, end: long>>"
_LEDGER = f"blob string, rules array<string>, findings {_FINDINGS}"


def spans_in(text: str, rule: Rule) -> list[tuple[int, int]]:
    """Start and end of the rule's matches, in characters."""
    pattern = re.compile(rule.pattern, re.ASCII | (re.IGNORECASE if rule.ignore_case else 0))
    return [m.span() for m in pattern.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.shortest]


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob`` and ``findings`` of every content that holds a secret, after scanning what is new in ``docs``.

    ``ledger`` is a folder in shared storage; it is created if it is absent.
    A content scanned by a run that failed halfway is either in the ledger or
    scanned again, never lost.  Null texts count as empty and hold no secrets.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], _LEDGER).write.mode("ignore").parquet(ledger)
    past = spark.read.schema(_LEDGER).parquet(ledger)
    done = past.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
    wanted = F.array(*[F.lit(r.name) for r in rules])
    contents = blobs(docs).groupBy("blob").agg(F.any_value("text").alias("text"))
    unseen = (
        contents.join(done, "blob", "left")
        .withColumn("rules", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))))
        .where(F.size("rules") > 0)
        .select("blob", "rules", "text")
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("rule", pa.string()), ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in chunks(batches):
            found = [
                [
                    {"rule": rule.name, "kind": rule.kind, "start": start, "end": end}
                    for rule in rules
                    if rule.name in names
                    for start, end in spans_in(text, rule)
                ]
                for names, text in zip(batch["rules"].to_pylist(), batch["text"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch["blob"], batch["rules"], pa.array(found, kind)], names=["blob", "rules", "findings"])

    unseen.mapInArrow(work, _LEDGER).write.mode("append").parquet(ledger)
    # By place, then in the order of the rules.
    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))])
    current = spark.read.schema(_LEDGER).parquet(ledger).where(F.size("findings") > 0)
    found = F.array_distinct(F.flatten(F.collect_list("findings")))
    ordered = F.transform(
        F.array_sort(F.transform(F.filter(found, lambda f: F.array_contains(wanted, f["rule"])), lambda f: F.struct(f["start"].alias("start"), rank[f["rule"]].alias("rank"), f["end"].alias("end"), f["kind"].alias("kind")))),
        lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end")),
    )
    return current.groupBy("blob").agg(ordered.alias("findings")).where(F.size("findings") > 0)


def blobs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the content's address ``blob``."""
    return texts_of(docs).withColumn("blob", F.sha2("text", 256))


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``findings`` (kind, start, end in characters) of every document; repeated rows stay repeated."""
    found = scan(docs, ledger, rules)
    joined = blobs(docs).select("doc_id", "blob").join(found, "blob", "left")
    nothing = F.array().cast("array<struct<kind: string, start: long, end: long>>")
    return joined.select("doc_id", F.coalesce("findings", nothing).alias("findings"))


def mask_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, mask: str = "[removed]") -> DataFrame:
    """The documents with each secret in ``text`` replaced by ``mask``; all columns stay.

    Overlapping findings are replaced together.  Texts without secrets, null
    ones included, are left as they are.
    """
    found = scan(docs, ledger, rules).select(F.col("blob").alias("__blob"), F.col("findings").alias("__findings"))
    keyed = docs.withColumn("__blob", F.sha2(F.coalesce("text", F.lit("")), 256))
    # From the first finding on: text so far, and where the rest of the original begins.
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    text = F.col("text")

    def step(done, f):
        cut = F.when(f["start"] < done["at"], done["out"]).otherwise(
            F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), (f["start"] - done["at"]).cast("int")), F.lit(mask))
        )
        return F.struct(cut.alias("out"), F.greatest(done["at"], f["end"]).alias("at"))

    masked = F.aggregate("__findings", start, step, lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    joined = keyed.join(found, "__blob", "left")
    return joined.withColumn("text", F.when(F.col("__findings").isNull(), text).otherwise(masked)).select(*[f"`{c}`" for c in docs.columns])
