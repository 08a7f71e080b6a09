"""Keyed tables as versioned Parquet snapshots.

A table is a folder of numbered versions ``v=<n>``; a version counts only
once Spark's committer has written its ``_SUCCESS`` marker.  Every change
writes a new version, so a table is never overwritten while it is being
read, and readers always see one complete snapshot.  Rows are written
range-clustered and sorted by key so key filters prune row groups.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linesmith.sinks import fs

_VERSION_PREFIX = "v="


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in fs.list_names(spark, root):
        if name.startswith(_VERSION_PREFIX) and fs.exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(name[len(_VERSION_PREFIX):]))
    return sorted(out)


def table_exists(spark: SparkSession, root: str) -> bool:
    return bool(committed_versions(spark, root))


def write_version(df: DataFrame, root: str, key: Sequence[str], partitions: int | None = None) -> str:
    """Commit ``df`` as the next version of the table at ``root``.

    The rows are written to an attempt folder that is then renamed, so a killed
    write leaves nothing that a later one could meet.
    """
    spark = df.sparkSession
    names = [n for n in fs.list_names(spark, root) if n.startswith(_VERSION_PREFIX)]
    nxt = max((int(n[len(_VERSION_PREFIX):]) for n in names), default=0) + 1
    path = f"{root}/{_VERSION_PREFIX}{nxt:08d}"
    attempt = f"{root}/_attempts/{uuid.uuid4().hex}"
    laid = df.repartitionByRange(partitions, *key) if partitions else df.repartitionByRange(*key)
    laid.sortWithinPartitions(*key).write.parquet(attempt)
    fs.rename(spark, attempt, path)
    return path


def read_table(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """The latest committed version; an absent table is created empty first."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    versions = committed_versions(spark, root)
    if not versions:
        create_if_absent(spark, root, schema)
        versions = committed_versions(spark, root)
    return spark.read.schema(schema).parquet(f"{root}/{_VERSION_PREFIX}{versions[-1]:08d}")


def create_if_absent(spark: SparkSession, root: str, schema: StructType | str) -> None:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not committed_versions(spark, root):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(f"{root}/{_VERSION_PREFIX}{1:08d}")


def latest_wins(df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the largest ``order`` tuple.

    ``max_by`` over a struct is an ordinary aggregate with a map-side partial
    step, so a key written many times is folded before the shuffle.
    """
    best = F.max_by(F.struct(*values), F.struct(*order))
    return df.groupBy(*key).agg(best.alias("_w")).select(*key, *[F.col(f"_w.{v}").alias(v) for v in values])


def replace_keys_for_batch(batch: DataFrame, root: str, key: Sequence[str], batch_id: int, schema: StructType | str) -> None:
    """Fold one micro-batch of absolute per-key values into the table as version ``batch_id + 1``.

    Rows of the batch replace the table's rows with the same key; other
    rows are kept.  The version is written in a private attempt folder and
    moved into place by an atomic rename; a batch whose version is already
    in place is skipped, so replaying a batch after a restart changes
    nothing.
    """
    spark = batch.sparkSession
    version = batch_id + 1
    versions = committed_versions(spark, root)
    if version in versions or fs.exists(spark, f"{root}/{_VERSION_PREFIX}{version:08d}"):
        return
    earlier = [v for v in versions if v < version]
    cols = batch.columns
    if earlier:
        old = spark.read.schema(schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).parquet(
            f"{root}/{_VERSION_PREFIX}{earlier[-1]:08d}"
        )
        merged = old.join(batch.select(*key), list(key), "left_anti").select(*cols).unionByName(batch)
    else:
        merged = batch
    attempt = f"{root}/_attempts/{uuid.uuid4().hex}"
    merged.repartitionByRange(*key).sortWithinPartitions(*key).write.parquet(attempt)
    fs.rename(spark, attempt, f"{root}/{_VERSION_PREFIX}{version:08d}")
