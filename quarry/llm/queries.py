"""The operators applied to a folder of tables, with production parameters.

Each function takes a session and the folder of tables and returns one row for
each document (or piece, or search hit) of the whole table.  Tokenizer files
come from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontaminate import find_passages
from quarry.llm.id_files import read_id_files, write_id_files
from quarry.llm.packing import pack
from quarry.llm.quality import score_quality
from quarry.llm.repeats import remove_repeats
from quarry.llm.secret_scan import find_secrets
from quarry.llm.simhash import near_duplicates
from quarry.llm.token_counts import count_tokens
from quarry.llm.top_k import search
from quarry.llm.toxicity import score_toxicity
from quarry.llm.vector_codes import codebook_digest, compress
from quarry.llm.vocabulary import source_divergence
from quarry.session import fresh_dir
from quarry.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int, part: int) -> Column:
    """Whether a document belongs to one of ``parts`` equal folds by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth vector."""
    return search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learned from two thirds of the labels."""
    held_out = fold(3, 1)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return _judged(score_quality(read_table(spark, data_dir, "documents"), labels), held_out)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048."""
    pieces = pack(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1, length=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels."""
    held_out = fold(5, 0)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return _judged(score_toxicity(read_table(spark, data_dir, "documents"), labels), held_out)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as entropy-coded files and describe what the files hold."""
    path = fresh_dir(spark, "id-files")
    write_id_files(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), path, end_id=2)
    return read_id_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occur earlier."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"), length=100)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        (F.size("spans") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each document; five hundredths of its words make it contaminated."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window=13)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def contaminated() -> Column:
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: how many of each kind, and where."""
    found = find_secrets(read_table(spark, data_dir, "documents"), fresh_dir(spark, "secret-ledger"))
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector as eight code numbers, with its rounding error and that of all vectors with its label."""
    path = fresh_dir(spark, "vector-codes")
    coded, codebooks = compress(read_table(spark, data_dir, "embeddings"), parts=8, entries=16, rounds=6, scale=4096, keep=("label",))
    coded.write.parquet(path)
    coded = spark.read.parquet(path)
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in the terms they use, and by which terms."""
    return source_divergence(read_table(spark, data_dir, "documents"), min_docs=10, top=10)
