"""Prepare a document table for training, stage by stage.

Each stage takes what its predecessor kept: bad documents go, near-duplicates
collapse to one document, documents with benchmark passages go, credentials are
masked, and the rest is packed into training sequences.  ``run`` stores every
stage's result in the shared folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontaminate import find_passages
from quarry.llm.packing import pack
from quarry.llm.quality import score_quality
from quarry.llm.queries import contaminated, fold, tokenizer_file
from quarry.llm.secret_scan import mask_secrets
from quarry.llm.simhash import near_duplicates
from quarry.session import fresh_dir
from quarry.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not among the rejected; rows without an id stay."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier bad than good."""
    labels = read_table(spark, sf_dir, "labels").where(~fold(3, 1))
    return _without(docs, score_quality(docs, labels).where("score < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once if its row is repeated.

    Rows without an id stay, one for each text.
    """
    kept = _without(docs, near_duplicates(docs, shingle=3, distance=3).where("doc_id != component_id"))
    unnamed = F.when(F.col("doc_id").isNull(), F.sha2("text", 256))
    return kept.withColumn("__unnamed", unnamed).dropDuplicates(["doc_id", "__unnamed"]).drop("__unnamed")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a twentieth or more of their words in benchmark passages."""
    return _without(docs, find_passages(docs, read_table(spark, sf_dir, "benchmark"), window=13).where(contaminated()))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; a column ``n_chars`` follows the new text."""
    masked = mask_secrets(docs, fresh_dir(spark, "secret-ledger"))
    if "n_chars" in docs.columns:
        length = F.coalesce(F.length("text").cast(dict(docs.dtypes)["n_chars"]), F.col("n_chars"))
        masked = masked.withColumn("n_chars", length)
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2,048, piece by piece."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, length=2048)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
