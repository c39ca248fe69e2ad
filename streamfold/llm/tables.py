"""Helpers that several corpus operators share: reading, saving, components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.session import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Cuts the lineage: what follows reads finished files, so a lost executor
    costs only its own tasks, and the work before is done once however often
    the result is used.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, name: str = "links") -> DataFrame:
    """Connected components of ``links(a, b)``: one row ``(id, component)`` for
    each linked id, where ``component`` is the smallest id that it reaches.

    Every round points each id at the smallest id seen so far among its
    neighbours, first towards larger then towards smaller neighbours, which
    halves the depth of long chains.  Minima are grouped with map-side combine
    and joined back, so an id with very many links is never gathered in a task.
    The rounds end when no link changes; each is saved before the next.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        # Larger neighbours of an id now point at the smallest one around it.
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.union(lowest.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        # An id's smaller neighbours, and the id itself, point at the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(small.union(least.select("a", F.col("low").alias("b"))).distinct(), name)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = state
