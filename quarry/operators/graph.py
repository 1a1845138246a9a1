"""Link-graph analytics: degrees, dead ends and PageRank.

The graph comes from crawled pages ``(page, links)``: each distinct page gives
one edge per element of its link list (repeats and self-links count); pages
and link targets together are the vertices.

PageRank is iterative, so it is the one place where the library runs jobs
while building its result:

- vertices get numbers, and the links are packed into blocks once and kept
  (:mod:`quarry.operators.link_flow`);
- in each round every block adds up what its vertices send to another block,
  so a round shuffles sums, never the links;
- ranks are checkpointed into the shared checkpoint folder every few rounds
  (``checkpoint()``, never a local checkpoint), which bounds the lineage and
  lets a lost executor recompute from the last checkpoint only.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.link_flow import LinkFlow
from quarry.session import checkpoint_root

DAMPING = 0.85
ROUNDS = 10


def distinct_pages(web_links: DataFrame) -> DataFrame:
    """Crawled pages counted once.

    Rows with the same page are identical copies, so a hash ``distinct`` over
    the whole row removes them (keeping the links as a grouping key avoids
    the sort-based aggregate that picking one array per page would need).
    """
    return web_links.select("page", "links").distinct()


def edges(web_links: DataFrame) -> DataFrame:
    """``src, dst``: one row per link element of each distinct page."""
    return (
        distinct_pages(web_links)
        .select(F.col("page").alias("src"), F.explode("links").alias("dst"))
        .where(F.col("dst").isNotNull())
    )


def vertices(web_links: DataFrame, edge_df: DataFrame | None = None) -> DataFrame:
    """``page, in_table``: all crawled pages and all link targets."""
    edge_df = edges(web_links) if edge_df is None else edge_df
    pages = web_links.select("page", F.lit(True).alias("in_table"))
    targets = edge_df.select(F.col("dst").alias("page"), F.lit(False).alias("in_table"))
    return pages.unionByName(targets).groupBy("page").agg(F.max("in_table").alias("in_table"))


def degree_stats(web_links: DataFrame) -> DataFrame:
    """Out-degree, distinct out-degree, in-degree and crawl flag of every vertex.

    One pass: each link of a crawled page (or the page alone, when its list
    is empty or null) gives a row for the page, counting the outgoing link,
    and a row for the target, counting the incoming one; a single aggregation
    per vertex then yields all four figures, so the links are read,
    de-duplicated and shuffled once.
    """
    pages = distinct_pages(web_links)
    link = pages.select("page", F.explode_outer("links").alias("dst"))
    has = F.col("dst").isNotNull()
    incidence = link.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("page").alias("vertex"),
                    F.lit(True).alias("in_table"),
                    F.when(has, 1).otherwise(0).alias("out"),
                    F.lit(0).alias("inn"),
                    F.col("dst").alias("dst"),
                ),
                F.struct(
                    F.col("dst").alias("vertex"),
                    F.lit(False).alias("in_table"),
                    F.lit(0).alias("out"),
                    F.lit(1).alias("inn"),
                    F.lit(None).cast("string").alias("dst"),
                ),
            )
        )
    ).where(F.col("vertex").isNotNull())
    return (
        incidence.groupBy("vertex")
        .agg(
            F.sum("out").cast("bigint").alias("out_degree"),
            F.countDistinct("dst").alias("distinct_out"),
            F.sum("inn").cast("bigint").alias("in_degree"),
            F.max("in_table").alias("in_table"),
        )
        .select(F.col("vertex").alias("page"), "out_degree", "distinct_out", "in_degree", "in_table")
    )


def dead_ends(web_links: DataFrame) -> DataFrame:
    """Vertices without outgoing edges, with crawl flag and in-degree."""
    return degree_stats(web_links).where(F.col("out_degree") == 0).select("page", "in_table", "in_degree")


def link_core(web_links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Peel off pages without outgoing or without incoming links until none is left.

    All such vertices of a round go together, with their edges, which may lay
    bare others for the next round.  Returns ``page, removed_round`` for every
    vertex (null for those that stay) and the edges ``src, dst`` between the
    vertices that stay.

    Rounds work on numbers instead of page names.  The edges are stored anew
    only when many vertices have gone since; until then those few are left out
    on reading, which needs no shuffle of the edges.
    """
    numbers, lists = numbered_graph(web_links)
    left, links = numbers.select("node"), lists.select(F.col("node").alias("src"), F.explode("to").alias("dst"))
    nobody = left.limit(0)
    removed, lately, number = nobody.withColumn("removed_round", F.lit(0)), nobody, 0
    while True:
        number += 1
        current = _without(links, lately, "node")
        ends = F.array(
            F.struct(F.col("src").alias("node"), F.lit(True).alias("out"), F.lit(False).alias("into")),
            F.struct(F.col("dst").alias("node"), F.lit(False).alias("out"), F.lit(True).alias("into")),
        )
        linked = current.select(F.inline(ends)).groupBy("node").agg(F.max("out").alias("out"), F.max("into").alias("into"))
        stay = linked.where("out and into").select("node").checkpoint()
        gone = left.join(stay, "node", "left_anti").checkpoint()
        if gone.isEmpty():
            break
        removed = removed.unionByName(gone.withColumn("removed_round", F.lit(number))).checkpoint()
        lately, left = lately.unionByName(gone).checkpoint(), stay
        if lately.count() * 10 > left.count():
            links, lately = _without(links, lately, "node").checkpoint(), nobody
    pages = numbers.join(removed, "node", "left").select("page", "removed_round").checkpoint()
    return pages, _without(edges(web_links), pages.where("removed_round is not null"), "page")


def _without(edge_df: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    """Edges with neither end among the ``key`` values of ``gone``."""
    sources, targets = gone.select(F.col(key).alias("src")), gone.select(F.col(key).alias("dst"))
    return edge_df.join(sources, "src", "left_anti").join(targets, "dst", "left_anti").select("src", "dst")


def numbered_graph(web_links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The graph with numbers for page names, so that repeated rounds shuffle no names.

    Returns ``page, node`` for every vertex and ``node, name_hash, to`` for every
    page with links, ``to`` holding the targets' numbers in the order of the
    page.  Both are checkpointed, which fixes the numbers.
    """
    checkpoint_root(web_links.sparkSession)
    numbers = vertices(web_links).select("page", F.monotonically_increasing_id().alias("node")).checkpoint()
    targets = numbers.select(F.col("page").alias("dst"), F.col("node").alias("target"))
    pages = distinct_pages(web_links).join(numbers.hint("merge"), "page").select("node", F.xxhash64("page").alias("name_hash"), "links")
    links = pages.select("node", "name_hash", F.posexplode("links").alias("at", "dst")).join(targets.hint("merge"), "dst")
    to = F.array_sort(F.collect_list(F.struct("at", "target")))["target"]
    return numbers, links.groupBy("node", "name_hash").agg(to.alias("to")).checkpoint()


def out_degrees(edge_df: DataFrame) -> DataFrame:
    return edge_df.groupBy(F.col("src").alias("page")).agg(F.count(F.lit(1)).alias("out_degree"))


def vertex_count(web_links: DataFrame) -> int:
    """N, the number of vertices (a single scalar brought to the driver)."""
    return vertices(web_links).count()


def rank_shares(web_links: DataFrame, n: int | None = None) -> DataFrame:
    """Out-degree and the share ``(1/N) / out_degree`` each linking page sends per link."""
    n = vertex_count(web_links) if n is None else n
    return out_degrees(edges(web_links)).select(
        "page", "out_degree", ((F.lit(1.0) / F.lit(n)) / F.col("out_degree")).alias("share")
    )


def pagerank_as_coded(web_links: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """Each page's share returns to itself: ``r <- (1-d)/N + d * r / outdeg``, no joins.

    The recurrence is per page, so all rounds run as one fold inside a single
    projection.
    """
    n = vertex_count(web_links)
    base = (1.0 - damping) / n
    deg = F.col("out_degree").cast("double")
    final = F.aggregate(
        F.sequence(F.lit(1), F.lit(rounds)),
        F.lit(1.0 / n),
        lambda r, _i: F.lit(base) + F.lit(damping) * r / deg,
    )
    return out_degrees(edges(web_links)).select("page", final.alias("rank"))


class _Ranks:
    """The graph made ready for PageRank, and its synchronous rounds."""

    def __init__(self, web_links: DataFrame, damping: float):
        self.vertices, lists = numbered_graph(web_links)
        self.n = self.vertices.count()
        self.flow = LinkFlow(self.vertices, lists)
        self.damping = damping

    def initial(self) -> DataFrame:
        """``1/N`` at every vertex."""
        # An arrival of 1/N everywhere makes every rank (1-d)/N + d/N.
        return self.rounds(self.flow.start(self.vertices.select("node", F.lit(1.0 / self.n).alias("amount"))), 1)

    def rounds(self, flow: DataFrame, count: int) -> DataFrame:
        base, damping = (1.0 - self.damping) / self.n, self.damping

        def react(state: np.ndarray, incoming: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
            ranks = base + damping * incoming
            return ranks, ranks, float((np.abs(ranks - state[0]) / ranks).max())

        return self.flow.rounds(flow, react, count)

    def by_page(self, flow: DataFrame) -> DataFrame:
        """``page, rank`` for every vertex, stored; the graph is let go."""
        ranks = self.flow.amounts(flow).withColumnRenamed("amount", "rank")
        result = ranks.join(self.vertices, "node").select("page", "rank").checkpoint(eager=True)
        self.flow.release()
        return result


def pagerank(
    web_links: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING, checkpoint_every: int = 5
) -> DataFrame:
    """``page, rank`` after ``rounds`` synchronous rounds from ``1/N``.

    ``rank(v) = (1-d)/N + d * sum(rank(u) / outdeg(u))`` over edges ``u -> v``;
    pages without outgoing edges pass nothing on.
    """
    state = _Ranks(web_links, damping)
    if state.n == 0:
        return state.vertices.select("page", F.lit(0.0).alias("rank"))
    flow, every = state.initial(), max(1, checkpoint_every)
    for done in range(0, rounds, every):
        if done:
            flow = flow.checkpoint(eager=True)
        flow = state.rounds(flow, min(every, rounds - done))
    return state.by_page(flow)


def pagerank_converged(
    web_links: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-8,
    max_rounds: int = 1000,
    rounds_per_check: int = 10,
) -> DataFrame:
    """PageRank iterated until the largest relative change per round is below ``tolerance``.

    With damping ``d`` the remaining error is at most ``d / (1 - d)`` times the
    last change, so the default tolerance keeps every rank well within 1e-6
    of the fixed point.  Ranks are checkpointed at every check.  Raises
    ``RuntimeError`` if ``max_rounds`` do not suffice.
    """
    state = _Ranks(web_links, damping)
    if state.n == 0:
        return state.vertices.select("page", F.lit(0.0).alias("rank"))
    flow, done, change = state.initial(), 0, float("inf")
    while change >= tolerance:
        if done >= max_rounds:
            state.flow.release()
            raise RuntimeError(f"ranks still change by {change:g} after {done} rounds")
        flow = state.rounds(flow, rounds_per_check).checkpoint(eager=True)
        done, change = done + rounds_per_check, state.flow.change(flow)
    return state.by_page(flow)


def _link_lists(web_links: DataFrame) -> DataFrame:
    """``page, to``: the non-null links of each page that has any, dealt out by page."""
    to = F.filter("links", lambda x: x.isNotNull()).alias("to")
    lists = distinct_pages(web_links).select("page", to).where(F.size("to") > 0)
    return lists.repartition(int(web_links.sparkSession.conf.get("spark.sql.shuffle.partitions")), "page")


class RankStore:
    """PageRank kept current from crawl to crawl, at the cost of what a new crawl changed.

    Stored are each page's links and rank.  A new crawl leaves most ranks almost
    right; what is wrong with them, the residual, arises only at the targets of
    pages whose links changed and at new pages.  :meth:`update` passes residuals
    on along the links, page by page as long as they matter, instead of ranking
    everything again.  An empty store makes every page a new one, so the first
    crawl needs no other method.
    """

    def __init__(self, spark: SparkSession, store_dir: str, damping: float = DAMPING):
        self.spark, self.dir, self.damping = spark, store_dir.rstrip("/"), damping

    def update(self, web_links: DataFrame, version: int, previous: int | None = None, accuracy: float = 1e-7, rounds_per_check: int = 8) -> None:
        """Rank a crawl, starting from the stored ranks of ``previous``, and store it as ``version``.

        Every rank ends within ``accuracy`` (relative) of the exact one: a
        residual is kept back only while it is below ``accuracy`` times
        ``(1 - d) / N``, and the exact ranks are what ``(1 - d) / N`` at every
        page adds up to.  The error of the stored ranks it starts from, scaled by the share
        of pages they still hold, comes on top.
        """
        spark, d = self.spark, self.damping
        path = f"{self.dir}/version={version}"
        checkpoint_root(spark)
        distinct_pages(web_links).write.mode("overwrite").parquet(f"{path}/pages")
        crawl = spark.read.parquet(f"{path}/pages")
        numbers, lists = numbered_graph(crawl)
        pages = numbers.select("page")
        n = pages.count()
        if not n:
            pages.withColumn("rank", F.lit(0.0)).write.mode("overwrite").parquet(f"{path}/ranks")
            return
        base = (1.0 - d) / n
        if previous is None:
            old_links, old = crawl.limit(0), pages.limit(0).withColumn("rank", F.lit(0.0))
        else:
            old_links, old = spark.read.parquet(f"{self.dir}/version={previous}/pages"), self.ranks(previous)
        scale = old.count() / n
        known = old.select("page", (F.col("rank") * scale).alias("rank"))

        # Pages whose links differ: their old shares are taken back, their new ones handed out.
        both = crawl.select("page", F.col("links").alias("now"), F.lit(1).alias("crawled")).join(
            old_links.select("page", F.col("links").alias("past")), "page", "full"
        )
        changed = both.where(~F.col("now").eqNullSafe(F.col("past"))).join(known, "page")

        def shares(links: str, sign: float) -> DataFrame:
            to = F.filter(links, lambda x: x.isNotNull())
            return changed.select(F.explode(to).alias("page"), (sign * d * F.col("rank") / F.size(to)).alias("residual"))

        fresh = pages.join(known, "page", "left_anti").withColumn("residual", F.lit(base))
        arisen = fresh.unionByName(shares("now", 1.0)).unionByName(shares("past", -1.0)).join(pages, "page", "left_semi")
        started = arisen.groupBy("page").agg(F.sum("residual").alias("residual"))
        links = LinkFlow(numbers, lists)
        flow = links.start(started.join(numbers, "page").select("node", F.col("residual").alias("amount")))
        limit = accuracy * base

        def react(state: np.ndarray, incoming: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
            """Kept are what a page has passed on so far and its residual, which it passes on once it matters."""
            gained, residual = state[0], state[-1] * (len(state) > 1) + incoming
            matters = np.abs(residual) > limit
            moved = np.where(matters, residual, 0.0)
            return np.stack([gained + moved, residual - moved]), d * moved, float(matters.any())

        change = 1.0
        while change:
            flow = links.rounds(flow, react, rounds_per_check).checkpoint()
            change = links.change(flow)
        state = links.amounts(flow, rows=2).withColumnRenamed("amount", "gained")
        ranks = numbers.join(state, "node", "left").join(known, "page", "left")
        total = F.coalesce("rank", F.lit(0.0)) + F.coalesce("gained", F.lit(0.0))
        ranks.select("page", total.alias("rank")).write.mode("overwrite").parquet(f"{path}/ranks")
        links.release()

    def ranks(self, version: int) -> DataFrame:
        """``page, rank`` of a stored crawl."""
        return self.spark.read.parquet(f"{self.dir}/version={version}/ranks")


def click_depth(web_links: DataFrame, start: str, rounds_per_check: int = 4) -> DataFrame:
    """``page, clicks``: the fewest links that lead from ``start`` to each vertex, null if none do.

    The front of newly reached pages moves along the links; each page joins it
    once.  Several steps run between checkpoints.
    """
    checkpoint_root(web_links.sparkSession)
    lists = _link_lists(web_links).persist(StorageLevel.MEMORY_AND_DISK)
    every = vertices(web_links).select("page").checkpoint()
    reached = every.where(F.col("page") == F.lit(start)).withColumn("clicks", F.lit(0)).checkpoint()
    clicks = 0
    while not reached.where(F.col("clicks") == clicks).isEmpty():
        for _ in range(rounds_per_check):
            own, front, clicks = F.struct("page", "clicks"), F.col("clicks") == clicks, clicks + 1
            step = F.transform("to", lambda x: F.struct(x.alias("page"), F.lit(clicks).alias("clicks")))
            rows = F.when(front & F.col("to").isNotNull(), F.concat(F.array(own), step)).otherwise(F.array(own))
            reached = reached.join(lists, "page", "left").select(F.inline(rows)).groupBy("page").agg(F.min("clicks").alias("clicks"))
        reached = reached.checkpoint()
    lists.unpersist()
    return every.join(reached, "page", "left")


def top_pages(ranks: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-ranked pages, ties by page; a top-k, not a full sort."""
    top = ranks.orderBy(F.desc("rank"), F.asc("page")).limit(k)
    order = Window.orderBy(F.desc("rank"), F.asc("page"))
    return top.select(F.row_number().over(order).cast("int").alias("position"), "page", "rank")


def _uniform(*parts) -> F.Column:
    """A deterministic uniform number in [0, 1) from a hash of the given columns."""
    h = F.xxhash64(*parts)
    return (F.abs(h % F.lit(1 << 40)).cast("double")) / F.lit(float(1 << 40))


#: Surfers of one page that are moved in one row.
SURFERS_PER_ROW = 1000


def random_surfer_rank(web_links: DataFrame, walkers_per_page: int = 64, damping: float = DAMPING, seed: int = 17) -> DataFrame:
    """Monte Carlo PageRank: simulate surfers and count their visits.

    Every vertex starts ``walkers_per_page`` surfers.  At each step a surfer
    stops with probability ``1 - damping`` (or at a dead end), else follows a
    uniformly chosen link of its page.  A vertex's estimate is its total
    visits times ``(1 - damping) / (N * walkers_per_page)``, an unbiased
    estimate of the damped PageRank in which dead ends pass nothing on.

    Where a surfer came from does not matter for its next step, so those on one
    page are kept as a number, and what a step stores is bounded by the pages,
    not by the surfers.  Each surfer still draws for itself, from a hash of
    (page, its number there, step, seed), so a recomputed task repeats the same
    walk.  The walk runs until no surfer is left.
    """
    numbers, lists = numbered_graph(web_links)
    lists = lists.repartition(int(web_links.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node").persist(StorageLevel.MEMORY_AND_DISK)
    surfers = numbers.select("node", F.lit(walkers_per_page).cast("bigint").alias("surfers"))
    visits, step = [surfers], 0
    while not surfers.isEmpty():
        step += 1
        rows = surfers.hint("shuffle_hash").join(lists, "node").withColumn("first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("surfers") - 1, F.lit(SURFERS_PER_ROW).cast("bigint"))))

        drawn = F.lit(step), F.lit(seed)

        def moved(i: F.Column) -> F.Column:
            pick = F.pmod(F.xxhash64("name_hash", i, *drawn, F.lit("link")), F.size("to"))
            return F.when(_uniform(F.col("name_hash"), i, *drawn, F.lit("go")) < damping, F.get("to", pick.cast("int")))

        last = F.least(F.col("first") + SURFERS_PER_ROW, F.col("surfers")) - 1
        arrived = rows.select(F.explode(F.transform(F.sequence("first", last), moved)).alias("node")).where("node is not null")
        surfers = arrived.groupBy("node").agg(F.count(F.lit(1)).alias("surfers")).checkpoint()
        visits.append(surfers)
        if len(visits) > 16:
            visits = [_total(visits).checkpoint()]
    scale = (1.0 - damping) / (max(numbers.count(), 1) * walkers_per_page)
    result = numbers.hint("merge").join(_total(visits), "node").select("page", (F.col("surfers") * F.lit(scale)).alias("rank_est")).checkpoint()
    lists.unpersist()
    return result


def _total(visits: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, visits).groupBy("node").agg(F.sum("surfers").alias("surfers"))
