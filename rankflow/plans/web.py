"""Ranks of web pages straight from their crawled HTML.

Urls get numbers first, since the ranking works on 64-bit ids. Urls that a
large share of all links name are looked up in a broadcast table: at most as
many as there are shuffle partitions, so that none of them fills one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rankflow.operators.ranking import rank_edges
from rankflow.session import default_partitions, new_work_dir
from rankflow.sources.tables import read_table
from rankflow.sources.web_pages import page_links

# The target of urls that link nowhere; no url has this number.
NOWHERE = 0


def _numbered_urls(links: DataFrame, path: str) -> tuple[DataFrame, int]:
    """``url, id, crawled, n_links, uses`` for every url in ``links``, written to ``path``, and the sum of ``uses``."""
    sources = links.select("url", F.lit(True).alias("crawled"), F.size("targets").alias("n_links"))
    targets = links.select(F.explode("targets").alias("url"), F.lit(False).alias("crawled"), F.lit(0).alias("n_links"))
    obs = Observation()
    (sources.unionByName(targets).groupBy("url")
     .agg(F.max("crawled").alias("crawled"), F.sum("n_links").alias("n_links"), F.count(F.lit(1)).alias("uses"))
     .withColumn("id", F.monotonically_increasing_id() + 1)
     .observe(obs, F.coalesce(F.sum("uses"), F.lit(0)).alias("uses")).write.parquet(path))
    return links.sparkSession.read.parquet(path), obs.get["uses"]


def rank_pages(pages: DataFrame, rounds: int = 10) -> DataFrame:
    """``url, rank, crawled`` for every page and every url that one links to, after standard damped rounds.

    ``pages`` has ``url, html``. Rows with one url pool their links. ``crawled``
    is false for urls that are only linked to: those of high rank are worth
    fetching next. See ``page_links`` for what counts as a page and a link.
    """
    spark = pages.sparkSession
    work_dir = new_work_dir(spark, "web-ranks")
    page_links(pages).write.parquet(f"{work_dir}/links")
    links = spark.read.parquet(f"{work_dir}/links")
    urls, uses = _numbered_urls(links, f"{work_dir}/urls")
    frequent = F.col("uses") > uses / default_partitions(spark)

    def with_id(rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with the number of their ``url`` in its place."""
        ids = urls.select("url", F.col("id").alias(name), frequent.alias("frequent"))
        few, others = F.broadcast(ids.where("frequent")), ids.where("not frequent")
        return (rows.join(few, "url").unionByName(rows.join(few, "url", "left_anti").join(others, "url"))
                .drop("url", "frequent"))

    edges = (with_id(with_id(links, "src").select("src", F.explode("targets").alias("url")), "dst")
             .unionByName(urls.where("n_links = 0").select(F.col("id").alias("src"),
                                                           F.lit(NOWHERE).cast("bigint").alias("dst"))))
    edges.write.parquet(f"{work_dir}/edges")
    ranks = rank_edges(spark.read.parquet(f"{work_dir}/edges"), rounds, sink_id=NOWHERE,
                       work_dir=f"{work_dir}/run").ranks
    return ranks.join(urls, "id").select("url", "rank", "crawled")


def web_page_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of the crawled ``pages`` and of the urls they link to."""
    return rank_pages(read_table(spark, data_dir, "pages").select("url", "html"))
