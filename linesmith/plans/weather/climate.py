"""Monthly climate site files: parsed maxima and rejected-cell counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.plans.weather.yearly import CLIMATE_READINGS_SQL
from linesmith.sources import weather as wx
from linesmith.sources.tables import read_raw


def climate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "climate_lines")


def ingest_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source_file, line_no, year, temperature in tenths) of every distinct data line with a numeric maximum.

    Headers, footers and ``---`` give no row; see ``rejected_climate_lines``
    for data lines whose maximum is not a number.
    """
    parsed = wx.parse_monthly_climate(climate_lines(spark, data_dir))
    readings = parsed.where(F.col("kind") == "reading").select("source_file", "line_no", "year", "temperature")
    return wx.distinct_lines(readings)


INGEST_MONTHLY_CLIMATE_SQL = "WITH base AS (SELECT 1)" + CLIMATE_READINGS_SQL + "SELECT * FROM climate_readings"


def rejected_climate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct data lines whose maximum cell is not a number."""
    parsed = wx.parse_monthly_climate(climate_lines(spark, data_dir))
    return wx.distinct_lines(parsed.where(F.col("kind") == "rejected")).agg(F.count(F.lit(1)).alias("rejected"))
