"""Connected components of a link table, without gathering links or components in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.session import work_path
from linesmith.sinks.fs import remove_own


def stored(df: DataFrame, label: str, made: list[str] | None = None) -> DataFrame:
    """Write a table to the shared work folder and read it back, so that lost executors cost no recomputation.

    The folder's path is added to ``made``, for ``discard`` once the table is no longer needed.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    if made is not None:
        made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, made: list[str]) -> None:
    """Remove folders that ``stored`` made in this run."""
    while made:
        remove_own(spark, made.pop())


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked id to the smallest id that it can reach.

    ``links`` has the bigint columns ``a`` and ``b``; loops and repeated links are fine and
    nulls are ignored. The result has ``id`` and ``component`` and no row for an unlinked id.
    Each pass hangs every node's larger neighbours, then its smaller ones, on the smallest
    node among them, until only stars are left. The number of passes grows with the
    logarithm of the largest component.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    made: list[str] = []
    edges, seen = stored(edges, "links", made), None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        old, made = made, []
        edges = stored(small.union(low).distinct(), "links", made)
        discard(links.sparkSession, old)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        seen = state
