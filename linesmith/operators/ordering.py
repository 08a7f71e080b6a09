"""Ordering operators: distributed row numbering and prefix sums, and sorted file layouts.

Numbering rows in a global or per-group order never gathers a group into
one task: rows are numbered inside bounded chunks, and a small table of
chunk sizes supplies each chunk's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesmith.session import work_path


def segmented_prefix_sum(
    df: DataFrame,
    group: Sequence[str],
    chunk: Column,
    order: Sequence[Column],
    value: Column,
    name: str,
    slim: DataFrame | None = None,
) -> DataFrame:
    """Sum of ``value`` over the rows before each row, within ``group``, in ``order``.

    ``chunk`` must be non-decreasing along ``order`` within a group (for
    example ``line_no div 65536``).  Each row's window is limited to its
    chunk, and the totals of earlier chunks come from a per-chunk table
    whose size is the number of chunks, so a group of any size is split
    over many tasks.  ``slim`` may give the same rows without wide columns
    that neither ``chunk`` nor ``value`` needs, so that these move only once.
    """
    group = list(group)
    keyed = df.withColumn("_chunk", chunk).withColumn("_value", value)
    in_chunk = Window.partitionBy(*group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("_local", F.coalesce(F.sum("_value").over(in_chunk), F.lit(0)))
    if slim is not None:
        keyed = slim.withColumn("_chunk", chunk).withColumn("_value", value)
    sizes = keyed.groupBy(*group, "_chunk").agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_chunk", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    # The offset table has one row per chunk.  It is joined without a hint:
    # adaptive execution measures it after it is built and replicates it
    # only when it is actually small, otherwise the join stays a shuffle.
    joined = local.join(offsets, [*group, "_chunk"], "inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_chunk", "_value", "_local", "_offset"
    )


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """1-based position of every row in a total ``order``, computed without a single-task window.

    A range-partitioned sort places rows; each sorted partition is one chunk.
    The sorted partitions are stored before they are numbered: their boundaries
    come from a sample, and sorting again could place them elsewhere. The
    result is returned in that order.
    """
    spark, path = df.sparkSession, work_path(df.sparkSession, "ordered")
    # The id holds the number of the sorted partition above its lower 33 bits, and the row's place in it below them.
    df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    ordered = spark.read.parquet(path).withColumn("_part", F.shiftright("_place", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_rows"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_place").bitwiseAND((1 << 33) - 1)
    # There is one offset for each sorted partition, so the rows stay where they are.
    numbered = ordered.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + place + 1)
    return numbered.drop("_part", "_place", "_offset").orderBy(name)
