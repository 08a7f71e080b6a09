"""Checks of uploaded files as they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def identical_files(files: DataFrame) -> DataFrame:
    """For each file, how many files have exactly its bytes, and the path of the first of them.

    ``files`` has ``path``, ``modification_time`` and ``content``; the first is the earliest, ties going
    to the smaller path. Only digests and sizes are compared and shuffled, never the files' bytes.
    """
    digests = files.select(
        "path", "modification_time", F.octet_length("content").cast("bigint").alias("size"), F.sha2("content", 256).alias("sha256")
    )
    first = F.min(F.struct("modification_time", "path")).getField("path").alias("first_path")
    groups = digests.groupBy("size", "sha256").agg(F.count("*").alias("copies"), first)
    return digests.join(groups, ["size", "sha256"]).select("path", "size", "sha256", "copies", "first_path")
