"""Erasure of users from the stored listening log."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.functions.strings import strict_long
from linesmith.session import work_path
from linesmith.sinks import fs
from linesmith.sinks.publish import attempt_path


def _put_back(spark: SparkSession, log: str) -> None:
    """Return what a stopped run had set aside but not yet replaced."""
    for run in fs.list_names(spark, f"{log}/_earlier"):
        for name in fs.list_names(spark, f"{log}/_earlier/{run}"):
            fs.rename(spark, f"{log}/_earlier/{run}/{name}", f"{log}/{name}")


def erase_listeners(spark: SparkSession, log: str, users: Collection[int] = (1, 2, 3)) -> DataFrame:
    """Remove every line of the given users from the log, and report the lines of each file before and how many went.

    ``log`` holds a folder ``source_file=<name>`` for each file. A line belongs to the user whose id is its
    first word, whatever follows. Files without such lines aren't touched. Each other one is written
    anew first and then replaced, so a run that stops midway loses nothing and the next one completes it.

    The replaced files are set aside in ``_earlier`` inside the log, which Spark's readers skip. They
    still hold the users' lines: delete them to complete the erasure.
    """
    log = log.rstrip("/")
    _put_back(spark, log)
    first_word = F.regexp_extract("value", r"^[\x00-\x20]*([^\x00-\x20]+)", 1)
    lines = spark.read.schema("value string, source_file string").option("lineSep", "\n").text(log).select(
        "value", "source_file", F.coalesce(strict_long(first_word).isin(*users), F.lit(False)).alias("erase"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
    )
    path = work_path(spark, "erased-lines")
    lines.groupBy("source_file").agg(F.count("*").alias("lines"), F.count_if("erase").alias("erased")).write.parquet(path)
    counts = spark.read.parquet(path)

    touched = [r.source_file for r in counts.where("erased > 0").select("source_file").collect()]
    if touched:
        attempt, run = attempt_path(log), uuid.uuid4().hex
        kept = lines.where(F.col("source_file").isin(touched) & ~F.col("erase")).withColumn("place", F.monotonically_increasing_id())
        kept.sortWithinPartitions("source_file", "file", "block", "place").select("value", "source_file").write.option(
            "lineSep", "\n"
        ).partitionBy("source_file").text(attempt)
        folders = {unquote(name.partition("=")[2]): name for name in fs.list_names(spark, log) if name.startswith("source_file=")}
        for name in (folders[source] for source in touched):
            if not fs.exists(spark, f"{attempt}/{name}"):
                fs.write_bytes(spark, f"{attempt}/{name}/part-00000.txt", b"")
            fs.rename(spark, f"{log}/{name}", f"{log}/_earlier/{run}/{name}")
            fs.rename(spark, f"{attempt}/{name}", f"{log}/{name}")
    return counts
