"""Applying input batches one at a time to a stored result, each batch at most once.

A batch is applied by writing its contribution (or the merged result) and
then a completion marker ``_applied/<batch id>``.  The marker is written
last, so a stop before it only means the batch is applied again, and every
apply step is written so that repeating it gives the same stored result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from linesmith.sinks import fs


def batch_id(name: str) -> str:
    """A folder-safe identifier of a batch name."""
    return hashlib.sha256(name.encode("utf-8")).hexdigest()[:32]


def is_applied(spark: SparkSession, root: str, name: str) -> bool:
    return fs.exists(spark, f"{root}/_applied/{batch_id(name)}")


def mark_applied(spark: SparkSession, root: str, name: str) -> None:
    fs.write_marker(spark, f"{root}/_applied/{batch_id(name)}", name)


def applied_batches(spark: SparkSession, root: str) -> list[str]:
    """Names of the batches applied so far."""
    return [fs.read_marker(spark, f"{root}/_applied/{n}") for n in fs.list_names(spark, f"{root}/_applied")]
