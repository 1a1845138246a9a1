"""Tokenising short documents, building inverted and positional indexes, searching.

Documents are ``(doc_id, text)``.  Tokens follow one rule everywhere (see
:func:`quarry.functions.text.snippet_tokens`); the empty token is a term like
any other.

Two ways to search are offered:

- straight from the token arrays: each document is tested on its own, so a
  search is a single narrow pass with no shuffle at all;
- from a stored flat index (``term, doc_id, tf`` or ``term, doc_id, pos``),
  where a filter on the term is all a search reads.

The nested index views (one row per term with all its postings) exist because
callers ask for them, but a frequent term's row grows with the corpus, so
searches never go through them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import snippet_tokens

Score = Callable[[Column, Column], Column]


def product_score(tf1: Column, tf2: Column) -> Column:
    return tf1 * tf2


def tokenize(docs: DataFrame) -> DataFrame:
    """``doc_id, tokens`` for every document with a non-null text."""
    return docs.where(F.col("text").isNotNull()).select("doc_id", snippet_tokens(F.col("text")).alias("tokens"))


def token_positions(tokens: DataFrame) -> DataFrame:
    """One row per token: ``doc_id, pos`` (from 0) and ``term``."""
    return tokens.select("doc_id", F.posexplode("tokens").alias("pos", "term")).select(
        "doc_id", F.col("pos").cast("int").alias("pos"), "term"
    )


def term_frequencies(tokens: DataFrame) -> DataFrame:
    """The flat inverted index ``term, doc_id, tf``."""
    return (
        tokens.select("doc_id", F.explode("tokens").alias("term"))
        .groupBy("term", "doc_id")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def inverted_index(tf: DataFrame) -> DataFrame:
    """Nested view: per term, its (doc_id, tf) postings sorted by document."""
    return tf.groupBy("term").agg(
        F.count(F.lit(1)).alias("docs"),
        F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("postings"),
    )


def positional_index(positions: DataFrame) -> DataFrame:
    """Nested view: per term, one (doc_id, pos) posting per occurrence, sorted."""
    return positions.groupBy("term").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.sort_array(F.collect_list(F.struct("doc_id", "pos"))).alias("postings"),
    )


def index_summary(tf: DataFrame) -> DataFrame:
    """Per term: documents containing it and total occurrences."""
    return tf.groupBy("term").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("tf").cast("bigint").alias("occurrences")
    )


def _count_of(tokens: Column, term: str) -> Column:
    return F.size(F.filter(tokens, lambda t: t == F.lit(term))).cast("bigint")


def term_lookup(tokens: DataFrame, term: str) -> DataFrame:
    """``doc_id, tf`` of every document holding ``term`` exactly as given."""
    counted = tokens.select("doc_id", _count_of(F.col("tokens"), term).alias("tf"))
    return counted.where(F.col("tf") > 0)


def lookup_postings(tf_index: DataFrame, term: str) -> DataFrame:
    """The same lookup against a stored flat index; the filter reaches the scan."""
    return tf_index.where(F.col("term") == F.lit(term)).select("doc_id", "tf")


def two_term_search(tokens: DataFrame, w1: str, w2: str, score: Score = product_score) -> DataFrame:
    """Documents holding both terms with ``tf1, tf2`` and ``score(tf1, tf2)``."""
    counted = tokens.select(
        "doc_id",
        _count_of(F.col("tokens"), w1).alias("tf1"),
        _count_of(F.col("tokens"), w2).alias("tf2"),
    ).where((F.col("tf1") > 0) & (F.col("tf2") > 0))
    return counted.select("doc_id", "tf1", "tf2", score(F.col("tf1"), F.col("tf2")).alias("score"))


def two_term_search_index(tf_index: DataFrame, w1: str, w2: str, score: Score = product_score) -> DataFrame:
    """Two-term search over a stored flat index: one grouped pass over two terms' postings."""
    postings = tf_index.where(F.col("term").isin(w1, w2))
    per_doc = postings.groupBy("doc_id").agg(
        F.sum(F.when(F.col("term") == F.lit(w1), F.col("tf"))).alias("tf1"),
        F.sum(F.when(F.col("term") == F.lit(w2), F.col("tf"))).alias("tf2"),
    ).where(F.col("tf1").isNotNull() & F.col("tf2").isNotNull())
    return per_doc.select("doc_id", "tf1", "tf2", score(F.col("tf1"), F.col("tf2")).alias("score"))


def _positions_of(tokens: Column, term: str) -> Column:
    idx = F.sequence(F.lit(0), F.size(tokens) - 1)
    return F.filter(idx, lambda i: F.get(tokens, i) == F.lit(term))


def first_position_search(tokens: DataFrame, w1: str, w2: str) -> DataFrame:
    """Every position ``pos2`` of ``w2`` scored against the first position of ``w1``.

    Score 1 when ``pos2`` directly follows that first position, else 0; only
    documents holding both terms appear.  A document without ``w1`` has no list
    to explode, so no filter is left that Spark would answer by splitting the
    text again for each of its tokens.
    """
    t = F.col("tokens")
    with_first = tokens.select("doc_id", "tokens", (F.array_position(t, F.lit(w1)) - 1).cast("int").alias("p1"))
    rows = with_first.select("doc_id", "p1", F.explode(F.when(F.col("p1") >= 0, _positions_of(t, w2))).alias("pos2"))
    return rows.select(
        "doc_id",
        F.col("pos2").cast("int").alias("pos2"),
        F.when(F.col("pos2") - F.col("p1") == 1, 1).otherwise(0).cast("int").alias("score"),
    )


def phrase_search(tokens: DataFrame, w1: str, w2: str) -> DataFrame:
    """``doc_id, pos`` wherever ``w1`` at ``pos`` is directly followed by ``w2``."""
    t = F.col("tokens")
    idx = F.sequence(F.lit(0), F.size(t) - 2)
    hits = F.filter(idx, lambda i: (F.get(t, i) == F.lit(w1)) & (F.get(t, i + 1) == F.lit(w2)))
    return (
        tokens.where(F.size(t) >= 2)
        .select("doc_id", F.explode(hits).alias("pos"))
        .select("doc_id", F.col("pos").cast("int").alias("pos"))
    )


def phrase_search_index(positions: DataFrame, w1: str, w2: str) -> DataFrame:
    """Phrase search over a stored positional index: an equi-join on document and position."""
    first = positions.where(F.col("term") == F.lit(w1)).select("doc_id", "pos")
    second = positions.where(F.col("term") == F.lit(w2)).select("doc_id", (F.col("pos") - 1).alias("pos"))
    return first.join(second, ["doc_id", "pos"], "inner").select("doc_id", F.col("pos").cast("int").alias("pos"))


def bigram_frequencies(tokens: DataFrame) -> DataFrame:
    """Occurrences of each pair of adjacent tokens over all documents."""
    t = F.col("tokens")
    pairs = F.arrays_zip(F.slice(t, 1, F.greatest(F.size(t) - 1, F.lit(0))), F.slice(t, 2, F.size(t)))
    return (
        tokens.where(F.size(t) >= 2)
        .select(F.inline(pairs))
        .toDF("first", "second")
        .groupBy("first", "second")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def duplicate_texts(docs: DataFrame) -> DataFrame:
    """Texts held by two or more documents: first doc id, copies, length in code points."""
    return (
        docs.where(F.col("text").isNotNull())
        .groupBy("text")
        .agg(F.min("doc_id").alias("first_doc_id"), F.count(F.lit(1)).alias("docs"))
        .where(F.col("docs") >= 2)
        .select("first_doc_id", "docs", F.length("text").cast("bigint").alias("length"))
    )


def write_indexes(tokens: DataFrame, out_dir: str, parts: int | None = None) -> tuple[str, str]:
    """Store the flat term-frequency and position tables under ``out_dir``.

    The documents are tokenised once, for the positions; frequencies are
    counted from the stored positions.  Both tables are range-partitioned and
    sorted by term and document, so each file covers a narrow slice of terms,
    a frequent term spans several files, and Parquet statistics let a later
    ``term = ...`` filter skip every file and row group that cannot hold the
    term.  Returns the two table paths.
    """
    spark = tokens.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tf_path = f"{out_dir.rstrip('/')}/term_frequencies"
    pos_path = f"{out_dir.rstrip('/')}/positions"
    tables = (
        (pos_path, ["term", "doc_id", "pos"], lambda: token_positions(tokens)),
        (tf_path, ["term", "doc_id", "tf"], lambda: spark.read.parquet(pos_path).groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("tf"))),
    )
    for path, columns, rows in tables:
        ordered = rows().select(*columns).repartitionByRange(parts, "term", "doc_id").sortWithinPartitions(*columns)
        ordered.write.mode("overwrite").parquet(path)
    return tf_path, pos_path


#: Characters of text whose postings one task gathers and sorts.
TEXT_PER_TASK = 8_000_000


def merge_delivery(index_dir: str, number: int, docs: DataFrame, removed: DataFrame | None = None) -> None:
    """Add a delivery of new and changed ``docs``, and of the ``doc_id`` values ``removed``, to a stored index.

    Only the delivered texts are tokenised.  ``number`` orders the deliveries:
    the highest one that names a document decides about it, so merging a
    delivery again changes nothing.  Postings are written before the list of
    documents that refers to them; a merge that stops in between has no effect.

    A posting is a term, a document and the term's positions there.  Postings
    are sorted by term and document, so that a search reads only the parts of
    the files whose statistics admit its terms.  The texts are dealt out by
    document before they are taken apart, so a task's postings stay bounded
    however large the delivery or its files are.
    """
    length = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-length // TEXT_PER_TASK))
    part = f"part=p{uuid.uuid4().hex}"
    named = docs.select("doc_id") if removed is None else docs.select("doc_id").unionByName(removed.select("doc_id"))
    postings = token_positions(tokenize(docs.repartition(parts, "doc_id"))).groupBy("term", "doc_id").agg(F.sort_array(F.collect_list("pos")).alias("positions"))
    _write_postings(postings, f"{index_dir}/postings/{part}", parts)
    named.withColumn("delivery", F.lit(number)).write.parquet(f"{index_dir}/documents/{part}")


def _write_postings(postings: DataFrame, path: str, parts: int | None = None) -> None:
    parts = parts or int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    postings.repartitionByRange(parts, "term", "doc_id").sortWithinPartitions("term", "doc_id").write.parquet(path)


def _valid_postings(spark: SparkSession, index_dir: str, postings: DataFrame | None = None) -> DataFrame:
    """``term, doc_id, positions`` of the current documents, out of all or of the given postings."""
    newest = spark.read.parquet(f"{index_dir}/documents").groupBy("doc_id").agg(F.max(F.struct("delivery", "part")).alias("newest"))
    postings = spark.read.parquet(f"{index_dir}/postings") if postings is None else postings
    return postings.join(newest.select("doc_id", "newest.part"), ["doc_id", "part"], "left_semi").select("term", "doc_id", "positions")


def current_postings(spark: SparkSession, index_dir: str) -> DataFrame:
    """``term, doc_id, tf`` of the current documents of an index kept by :func:`merge_delivery`."""
    return _valid_postings(spark, index_dir).select("term", "doc_id", F.size("positions").cast("bigint").alias("tf"))


def compact_index(spark: SparkSession, index_dir: str, target_dir: str) -> None:
    """Write the index anew without replaced and removed postings; later deliveries can be merged into the copy.

    The copy still knows which delivery decided about each document, removed
    ones included, so an old delivery merged late changes nothing there either.
    """
    part = f"part=p{uuid.uuid4().hex}"
    _write_postings(_valid_postings(spark, index_dir), f"{target_dir}/postings/{part}")
    newest = spark.read.parquet(f"{index_dir}/documents").groupBy("doc_id").agg(F.max("delivery").alias("delivery"))
    newest.write.parquet(f"{target_dir}/documents/{part}")


def search_phrases(spark: SparkSession, index_dir: str, phrases: list[str]) -> DataFrame:
    """``phrase, doc_id, pos`` wherever the words of a phrase follow each other, from the stored index alone.

    Each occurrence of a phrase's word says where the phrase would have to
    begin; the phrase is where all of its words agree.  All phrases are
    answered in one pass over the postings of their words.  These are dealt out
    by document first, over as many tasks as the index has files, because the
    words of a phrase lie in different files.
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    words = asked.select("phrase", snippet_tokens(F.col("phrase")).alias("words")).collect()
    places = [(w, r["phrase"], i, len(r["words"])) for r in words for i, w in enumerate(r["words"])]
    wanted = spark.createDataFrame(places, "term string, phrase string, place int, words int")
    stored = spark.read.parquet(f"{index_dir}/postings")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), len(stored.inputFiles()))
    postings = stored.where(F.col("term").isin([p[0] for p in places]))
    begins = (
        _valid_postings(spark, index_dir, postings)
        .repartition(parts, "doc_id")
        .join(F.broadcast(wanted), "term")  # one row for each word that was asked for
        .select("phrase", "words", "doc_id", F.explode(F.transform("positions", lambda p: p - F.col("place"))).alias("pos"))
    )
    found = begins.groupBy("phrase", "words", "doc_id", "pos").agg(F.count(F.lit(1)).alias("agreeing"))
    return found.where(F.col("agreeing") == F.col("words")).select("phrase", "doc_id", "pos")


def ranked_search(tokens: DataFrame, searches: list[str], places: int = 10) -> DataFrame:
    """``search, place, doc_id, score``: the documents most relevant to each free-text search.

    A document scores tf x ln(N / df) for each distinct word of the search that
    it holds, so words in few documents count more.  ``tokens`` is the result
    of :func:`tokenize`; its rows are the N documents.
    """
    spark = tokens.sparkSession
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    wanted = asked.select("search", F.explode(F.array_distinct(snippet_tokens(F.col("search")))).alias("term"))
    terms = [r["term"] for r in wanted.select("term").distinct().collect()]
    held = tokens.select("doc_id", F.explode(F.filter("tokens", lambda t: t.isin(terms))).alias("term"))
    tf = held.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weights = wanted.join(df, "term").select("term", "search", F.log(F.lit(float(tokens.count())) / F.col("df")).alias("weight"))
    scored = tf.join(F.broadcast(weights), "term").groupBy("search", "doc_id").agg(F.round(F.sum(F.col("tf") * F.col("weight")), 6).alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= places).select("search", "place", "doc_id", "score")


def search_stored(tf_index: DataFrame, positions: DataFrame, searches: list[tuple[str, str]]) -> DataFrame:
    """Answer several two-term searches from the stored tables alone.

    ``w1, w2, doc_id``, the product ``score`` and ``phrase_hits``, the places
    where ``w2`` directly follows ``w1``.
    """
    found = []
    for w1, w2 in searches:
        phrases = phrase_search_index(positions, w1, w2).groupBy("doc_id").agg(F.count(F.lit(1)).alias("hits"))
        found.append(
            two_term_search_index(tf_index, w1, w2)
            .join(phrases, "doc_id", "left")
            .select(F.lit(w1).alias("w1"), F.lit(w2).alias("w2"), "doc_id", "score", F.coalesce("hits", F.lit(0).cast("bigint")).alias("phrase_hits"))
        )
    return reduce(DataFrame.unionByName, found)
