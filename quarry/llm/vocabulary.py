"""Find a corpus's common terms, and where its sources use them differently.

Common terms are found by refining prefixes: a prefix in too few documents
cannot start a common term, so only the prefixes that are common enough are
extended, level by level, until whole terms remain.  Rare terms, the bulk of
any vocabulary, are thereby dropped after their first few bytes.

Between levels, the surviving prefixes travel to the tasks as a bit map of
bounded size.  Prefixes that share a bit with a survivor are extended for
nothing and then counted exactly, so the size affects speed, never results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import binary_data, chunks
from quarry.session import fresh_dir

#: Lower-cases A-Z and turns every ASCII character but letters into a space.
TO_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Bytes of the first prefixes; each level doubles them.
FIRST_PREFIX = 8
#: Largest bit map of survivors, in bits (8 MB), and bits for each survivor below that.
MOST_BITS, BITS_EACH = 1 << 26, 16
_BUCKET = 1 << 15  # bits of one stored piece of a bit map
#: Entries that a task counts before it passes them on.
COUNTED_AT_ONCE = 3_000_000
#: Sources, over all languages, that are sent to every task (some 50 bytes each); more are joined by a shuffle.
SOURCES_SENT = 200_000
#: Most numbers in a block of terms by sources.
CELLS_AT_ONCE = 1 << 20


def term_blocks(docs: DataFrame, path: str) -> DataFrame:
    """The terms of all documents, read once and stored in blocks of a few thousand documents of one language.

    A block has each of its ``terms`` once, separated by spaces; what follows
    names them by number, four bytes each.  ``found`` holds the terms of each
    document without repeats, one document after the other, and ``sizes`` how
    many each has.  ``uses`` holds triples: a place in ``sources``, a term, and
    its occurrences in that source.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            batch = batch.take(pc.sort_indices(batch["lang"]))  # so that each language is one stretch
            data, bounds = binary_data(batch["text"].cast(pa.binary()))
            letters = pa.py_buffer(data.tobytes().translate(TO_TERMS))
            texts = pa.Array.from_buffers(pa.large_string(), len(batch), [None, pa.py_buffer(bounds), letters])
            pieces = pc.split_pattern(texts, " ")
            ends, flat = pieces.offsets.to_numpy(), pieces.flatten()
            langs = batch["lang"].to_pylist()
            starts = [i for i, lang in enumerate(langs) if not i or lang != langs[i - 1]]
            rows = []
            for first, last in zip(starts, [*starts[1:], len(langs)]):
                encoded = flat.slice(ends[first], ends[last] - ends[first]).dictionary_encode()
                terms, code = encoded.dictionary.to_pylist(), encoded.indices.to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(last - first), np.diff(ends[first : last + 1]))
                if "" in terms:
                    gap = terms.index("")
                    doc, code = doc[code != gap], code[code != gap]
                    del terms[gap]
                    code -= code > gap
                size = max(len(terms), 1)
                sources = batch["source"].slice(first, last - first).dictionary_encode()
                found = np.unique(doc * size + code)
                uses, n = np.unique(sources.indices.to_numpy().astype(np.int64)[doc] * size + code, return_counts=True)
                rows.append(
                    {
                        "lang": langs[first],
                        "terms": " ".join(terms).encode(),
                        "found": (found % size).astype("<u4").tobytes(),
                        "sizes": np.bincount(found // size, minlength=last - first).astype("<u4").tobytes(),
                        "sources": sources.dictionary.to_pylist(),
                        "uses": np.stack([uses // size, uses % size, n]).astype("<u4").tobytes(),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, kinds)

    names = {"lang": pa.string(), "terms": pa.binary(), "found": pa.binary(), "sizes": pa.binary(), "sources": pa.list_(pa.string()), "uses": pa.binary()}
    kinds = pa.schema(list(names.items()))
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    stored = texts.mapInArrow(work, "lang string, terms binary, found binary, sizes binary, sources array<string>, uses binary")
    stored.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u4").astype(np.int64)


def _checksum(lang: Column, term: Column) -> Column:
    """The number from which :class:`Survivors` derives the bit of a language's prefix."""
    return F.crc32(F.concat(lang.cast("binary"), F.lit(b"\0"), term))


class Survivors:
    """A bit map of (language, prefix) pairs: true for all that it was made from, and for few others."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, rows: DataFrame, term: str) -> Survivors | None:
        """The pairs in ``rows``; none, if there are no rows."""
        count = rows.count()
        if not count:
            return None
        size = _BUCKET
        while size < min(count * BITS_EACH, MOST_BITS):
            size *= 2
        bit = _checksum(F.col("lang"), F.col(term)) % size
        pieces = rows.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / _BUCKET).alias("piece"))
        bits = np.zeros((size // _BUCKET, _BUCKET // 8), np.uint8)
        for piece, content in pieces.agg(F.bitmap_construct_agg(F.col("bit") % _BUCKET)).collect():
            bits[piece] = np.frombuffer(content, np.uint8)
        return cls(bits.ravel())

    def holds(self, lang: str, terms: list[bytes]) -> np.ndarray:
        """Whether each of a language's terms may be among the pairs."""
        start = crc32(lang.encode() + b"\0")
        at = np.fromiter((crc32(t, start) for t in terms), np.int64, len(terms)) % (8 * len(self.bits))
        return (self.bits[at >> 3] >> (at & 7) & 1).astype(bool)


def _prefix_documents(stored: DataFrame, length: int, alive: Survivors | None) -> DataFrame:
    """``lang, prefix, docs``: documents with a term that starts so, among terms whose last prefix is alive.

    A prefix shorter than ``length`` is a whole term.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[str, list[pa.Table]] = defaultdict(list)

        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang, tables in pending.items():
                counts = pa.concat_tables(tables).group_by("prefix").aggregate([("docs", "sum")]).combine_chunks()
                for part in counts.select(["prefix", "docs_sum"]).to_batches():
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part), pa.string()), *part.columns], names=["lang", "prefix", "docs"])
            pending.clear()

        for batch in chunks(batches, "found"):
            for lang, terms, found, sizes in zip(*(batch[c].to_pylist() for c in ("lang", "terms", "found", "sizes"))):
                terms, found, sizes = terms.split(), _numbers(found), _numbers(sizes)
                doc = np.repeat(np.arange(len(sizes)), sizes)
                if alive is not None:
                    half = length // 2
                    extended = alive.holds(lang, [t[:half] for t in terms]) & (np.fromiter(map(len, terms), np.int64, len(terms)) >= half)
                    doc, found = doc[extended[found]], found[extended[found]]
                prefixes = pa.array([t[:length] for t in terms], pa.binary()).dictionary_encode()
                pairs = np.unique(prefixes.indices.to_numpy().astype(np.int64)[found] * len(sizes) + doc)
                docs = np.bincount(pairs // max(len(sizes), 1), minlength=len(prefixes.dictionary))
                pending[lang].append(pa.table({"prefix": prefixes.dictionary, "docs": docs}).filter(pa.array(docs > 0)))
            if sum(len(t) for tables in pending.values() for t in tables) > COUNTED_AT_ONCE:
                yield from passed_on()
        yield from passed_on()

    counted = stored.select("lang", "terms", "found", "sizes").mapInArrow(work, "lang string, prefix binary, docs long")
    return counted.groupBy("lang", "prefix").agg(F.sum("docs").alias("docs"))


def common_terms(stored: DataFrame, min_docs: int, path: str) -> DataFrame:
    """``lang, term, docs`` of all terms in at least ``min_docs`` documents of their language."""
    spark, length, alive = stored.sparkSession, FIRST_PREFIX, None
    while True:
        _prefix_documents(stored, length, alive).where(F.col("docs") >= min_docs).write.parquet(f"{path}/length={length}")
        level = spark.read.parquet(f"{path}/length={length}")
        alive = Survivors.of(level.where(F.octet_length("prefix") == length), "prefix")
        if alive is None:
            break
        length *= 2
    whole = F.octet_length("prefix") < F.col("length")
    return spark.read.parquet(path).where(whole).select("lang", F.col("prefix").alias("term"), "docs")


def _uses(stored: DataFrame, kept: Survivors) -> DataFrame:
    """``lang, term, uses``: how often each source has the terms that ``kept`` may hold."""
    kind = pa.struct([("source", pa.string()), ("n", pa.int64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[str, list[pa.Table]] = defaultdict(list)

        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang, tables in pending.items():
                counts = pa.concat_tables(tables).unify_dictionaries().combine_chunks()
                terms, sources = (counts[c].chunk(0) if len(counts) else pa.array([], pa.binary()).dictionary_encode() for c in ("term", "source"))
                place = terms.indices.to_numpy().astype(np.int64) * max(len(sources.dictionary), 1) + sources.indices.to_numpy()
                order = np.argsort(place)
                firsts = np.flatnonzero(np.diff(place[order], prepend=-1))
                n = np.add.reduceat(counts["n"].to_numpy()[order], firsts) if len(firsts) else np.empty(0, np.int64)
                place = place[order][firsts]
                term = place // max(len(sources.dictionary), 1)
                begin = np.flatnonzero(np.diff(term, prepend=-1))
                uses = pa.StructArray.from_arrays([sources.dictionary.take(pa.array(place % max(len(sources.dictionary), 1))).cast(pa.string()), pa.array(n)], fields=list(kind))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(begin), pa.string()), terms.dictionary.take(pa.array(term[begin])), pa.ListArray.from_arrays(pa.array([*begin, len(n)], pa.int32()), uses)],
                    names=["lang", "term", "uses"],
                )
            pending.clear()

        for batch in chunks(batches, "uses"):
            for lang, terms, sources, uses in zip(*(batch[c].to_pylist() for c in ("lang", "terms", "sources", "uses"))):
                terms, (source, term, n) = terms.split(), _numbers(uses).reshape(3, -1)
                common = kept.holds(lang, terms)[term] if terms else np.zeros(0, bool)
                columns = [
                    pa.DictionaryArray.from_arrays(pa.array(index[common].astype(np.int32)), pa.array(names, pa.binary()))
                    for index, names in ((term, terms), (source, [s.encode() for s in sources]))
                ]
                pending[lang].append(pa.table([*columns, pa.array(n[common])], names=["term", "source", "n"]))
            if sum(len(t) for tables in pending.values() for t in tables) > COUNTED_AT_ONCE:
                yield from passed_on()
        yield from passed_on()

    # Dealt out by term once; both sums then need no further exchange.
    counted = stored.select("lang", "terms", "sources", "uses").mapInArrow(work, "lang string, term binary, uses array<struct<source: string, n: long>>").repartition("lang", "term")
    by_source = counted.select("lang", "term", F.inline("uses")).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    return by_source.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("uses"))


def _shares(n: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * ``n`` / ``whole``) for n <= whole, by long division, so that nothing exceeds 64 bits."""
    quotient = np.zeros(np.broadcast_shapes(n.shape, whole.shape), np.int64)
    for _ in range(3):
        more, n = np.divmod(n * 1000, whole)
        quotient = quotient * 1000 + more
    return quotient + 1


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(terms: DataFrame, top: int) -> DataFrame:
    """``lang, source, part, item, value``: sums over the terms seen together, and the best of them.

    ``terms`` has a row for each common term with its ``uses`` and, of its
    language, the ``sources`` with their totals and the number of terms
    ``size``.  A row without a term only makes sure that its language is there.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for lang in sorted(set(langs)):
                rows = batch.take(pa.array([i for i, other in enumerate(langs) if other == lang]))
                sources = rows["sources"][0].values
                names, size = sources.field("source"), 2 * rows["size"][0].as_py()
                whole = sources.field("total").to_numpy() + size
                rows = rows.filter(pc.is_valid(rows["term"]))
                apart, best = np.zeros((len(names), len(names)), np.int64), []
                step = max(1, CELLS_AT_ONCE // len(names))
                for start in range(0, len(rows), step):
                    part = rows.slice(start, step)
                    uses, items = part["uses"].flatten(), part["term"].to_pylist()
                    counts = np.zeros((len(part), len(names)), np.int64)
                    row = np.repeat(np.arange(len(part)), pc.list_value_length(part["uses"]).to_numpy())
                    counts[row, pc.index_in(uses.field("source"), names).to_numpy()] = uses.field("n").to_numpy()
                    shares = _shares(counts + 2, whole[None])
                    for i in range(len(names) - 1):
                        apart[i, i + 1 :] += _differences(shares[:, i + 1 :], shares[:, i : i + 1]).sum(axis=0)
                    usual = _shares(counts.sum(axis=1, keepdims=True) + 2, np.array([[whole.sum() - (len(names) - 1) * size]]))
                    above = np.where((counts > 0) & (shares > usual), _differences(shares, usual), -1)
                    place = np.argsort(np.array(sorted(range(len(items)), key=items.__getitem__), np.int64))
                    for i in range(len(names)):
                        for k in np.lexsort((place, -above[:, i]))[:top]:
                            if above[k, i] >= 0:
                                best.append((i, items[k].decode(), int(above[k, i])))
                one, other = np.nonzero(~np.eye(len(names), dtype=bool))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * (len(one) + len(best)), pa.string()),
                        names.take(pa.array([*one.tolist(), *[b[0] for b in best]], pa.int64())),
                        pa.array(["pair"] * len(one) + ["term"] * len(best), pa.string()),
                        pa.array([*names.take(pa.array(other)).to_pylist(), *[b[1] for b in best]], pa.string()),
                        pa.array([*(apart + apart.T)[one, other].tolist(), *[b[2] for b in best]], pa.int64()),
                    ],
                    names=["lang", "source", "part", "item", "value"],
                )

    return terms.mapInArrow(work, "lang string, source string, part string, item string, value long")


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How far the sources of each language differ in their common terms.

    ``docs`` has ``lang``, ``source`` and ``text``; nulls count as empty.  A
    term is a run of letters and non-ASCII characters, in lower case if ASCII;
    it is common if ``min_docs`` documents of the language have it, each row
    being a document.  A term's share is 1 + floor(10^9 (n + 2) / (N + 2 V))
    for n of N occurrences of V common terms; shares p and q differ by
    floor((p - q)^2 / (p + q)).

    Columns: ``lang, source, part, item, value, rank``.  Part ``pair`` compares
    the source with each other source of its language over all common terms,
    most different first.  Part ``term`` names the ``top`` terms that have a
    greater share in the source than in its language.  Ties go by item.

    Texts without terms still make their source appear; a language without
    common terms gives pairs of value 0; no documents give no rows.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "vocabulary")
    stored = term_blocks(docs, f"{folder}/documents")
    common = common_terms(stored, min_docs, f"{folder}/prefixes").select("lang", "term")
    kept = Survivors.of(common, "term")
    if kept is None:
        terms = spark.createDataFrame([], "lang string, term binary, uses array<struct<source: string, n: long>>")
    else:
        _uses(stored, kept).join(common, ["lang", "term"], "left_semi").write.parquet(f"{folder}/terms")
        terms = spark.read.parquet(f"{folder}/terms")
    totals = terms.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = stored.select("lang", F.explode("sources").alias("source")).distinct().join(totals, ["lang", "source"], "left")
    langs = (
        sources.groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).cast("long").alias("total")))).alias("sources"))
        .join(common.groupBy("lang").agg(F.count(F.lit(1)).alias("size")), "lang", "left")
        .select("lang", "sources", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    )
    langs.write.parquet(f"{folder}/langs")
    langs = spark.read.parquet(f"{folder}/langs")
    every = terms.unionByName(langs.select("lang"), allowMissingColumns=True)
    # A join by language would put all terms of a common one in one task.
    small = (langs.agg(F.sum(F.size("sources"))).first()[0] or 0) <= SOURCES_SENT
    compared = _compare(every.join(F.broadcast(langs) if small else langs, "lang"), top).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return compared.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
