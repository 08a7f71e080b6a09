"""Explicit schemas for the raw input tables; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from linesmith.session import table_path


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "weather_lines": _schema(("source_file", StringType()), ("line_no", LongType()), ("line", StringType())),
    "station_lines": _schema(("line_no", LongType()), ("line", StringType())),
    "climate_lines": _schema(("source_file", StringType()), ("line_no", LongType()), ("line", StringType())),
    "weather_archives": _schema(
        ("path", StringType()), ("modification_time", TimestampType()), ("length", LongType()), ("content", BinaryType())
    ),
    "archive_uploads": _schema(
        ("path", StringType()), ("modification_time", TimestampType()), ("length", LongType()), ("content", BinaryType())
    ),
    "station_puts": _schema(
        ("put_id", LongType()), ("row_key", StringType()), ("column_name", StringType()),
        ("value", StringType()), ("put_time", TimestampType()),
    ),
    "traffic_lines": _schema(("source_file", StringType()), ("line", StringType())),
    "listen_lines": _schema(("source_file", StringType()), ("line", StringType())),
    "timed_listen_lines": _schema(("source_file", StringType()), ("line", StringType())),
    "text_lines": _schema(("source_file", StringType()), ("line_no", LongType()), ("line", StringType())),
    "pair_lines": _schema(("source_file", StringType()), ("line", StringType())),
    "number_lines": _schema(("source_file", StringType()), ("line", StringType())),
}


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))
