"""Streaming readers of the raw tables (files arriving in a folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linesmith.session import table_path
from linesmith.sinks import fs
from linesmith.sources.tables import RAW_SCHEMAS


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a raw table: a folder of Parquet files, or a single ``<name>.parquet`` file in ``data_dir``."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
