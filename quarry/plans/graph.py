"""Link-graph queries over ``web_links`` (``page, links``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import graph
from quarry.session import fresh_dir
from quarry.sources.tables import read_table


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_links")


def pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds of damped PageRank."""
    return graph.pagerank(_links(spark, data_dir), rounds=10)


def pagerank_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds of the self-returning rank update, per linking page."""
    return graph.pagerank_as_coded(_links(spark, data_dir), rounds=10)


def rank_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree and initial per-link share of every linking page."""
    return graph.rank_shares(_links(spark, data_dir))


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damped PageRank iterated to its fixed point."""
    return graph.pagerank_converged(_links(spark, data_dir))


def link_degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree, distinct out-degree, in-degree and crawl flag per vertex."""
    return graph.degree_stats(_links(spark, data_dir))


def dead_end_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices without outgoing links."""
    return graph.dead_ends(_links(spark, data_dir))


def rankable_link_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """The round in which each page drops out of the part of the graph that ranks can flow through.

    The edges of that part are stored in the shared folder.
    """
    pages, core = graph.link_core(_links(spark, data_dir))
    core.write.parquet(fresh_dir(spark, "link-core"))
    return pages


def top_ranked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty highest-ranked pages after ten rounds."""
    return graph.top_pages(graph.pagerank(_links(spark, data_dir), rounds=10), 20)


def random_surfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank estimated by simulating random surfers."""
    return graph.random_surfer_rank(_links(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str, start: str = "https://portal.example/") -> DataFrame:
    """Fewest clicks from the start page to every page."""
    return graph.click_depth(_links(spark, data_dir), start)
