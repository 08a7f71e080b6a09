"""Where a job's output goes, and how it replaces what an earlier run left there.

Nothing is deleted. What stands at an output path is first set aside in the folder ``_earlier``
next to it, which Spark's readers skip, and stays there for its owner. So only the newest output
stands at the path itself.
"""

from __future__ import annotations

import posixpath
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from linesmith.session import work_path
from linesmith.sinks import fs


def fresh_output(spark: SparkSession, output: str | None, label: str) -> str:
    """The free path for this run's output: ``output``, or a new scratch folder without one."""
    if not output:
        return work_path(spark, label)
    output = output.rstrip("/")
    if fs.exists(spark, output):
        folder, name = posixpath.split(output)
        time = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
        fs.rename(spark, output, posixpath.join(folder, "_earlier", f"{name}-{time}"))
    return output


def attempt_path(root: str) -> str:
    """A private folder for one write attempt, published afterwards by an atomic rename."""
    return f"{root.rstrip('/')}/_attempts/{uuid.uuid4().hex}"


def publish(spark: SparkSession, attempt: str, target: str) -> bool:
    """Move a committed attempt to ``target`` unless ``target`` already exists; never replaces it."""
    if fs.exists(spark, target):
        return False
    return fs.rename(spark, attempt, target)
