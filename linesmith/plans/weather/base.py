"""Shared inputs of the weather jobs and the SQL statement of the typed observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linesmith.sinks.publish import fresh_output
from linesmith.sources import weather as wx
from linesmith.sources.tables import read_raw


def weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "weather_lines")


def station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "station_lines")


def observations(spark: SparkSession, data_dir: str, columns: Sequence[str] = wx.OBSERVATION_COLUMNS) -> DataFrame:
    return wx.observations(weather_lines(spark, data_dir), columns)


def valid(spark: SparkSession, data_dir: str, columns: Sequence[str], dedupe: bool = True) -> DataFrame:
    return wx.valid_readings(weather_lines(spark, data_dir), columns, dedupe=dedupe)


def output_or_scratch(spark: SparkSession, output: str | None, label: str) -> str:
    """The path for this run's output: ``output``, cleared of earlier output, or a scratch folder."""
    return fresh_output(spark, output, label)


# Typed observations in SQL, one row per distinct (source_file, line_no).  The
# statements of the weather jobs start from it; they are written for DuckDB.
OBSERVATIONS_SQL = """
WITH raw_lines AS (
  SELECT DISTINCT source_file, line_no, line FROM weather_lines
), lines AS (
  SELECT source_file, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM raw_lines
), classified AS (
  SELECT source_file, line_no, line,
    CASE WHEN length(line) >= 15 THEN substr(line, 5, 6) || '-' || substr(line, 11, 5) END AS station_id,
    CASE WHEN length(line) >= 15 THEN substr(line, 5, 6) END AS usaf,
    CASE WHEN length(line) >= 15 THEN substr(line, 11, 5) END AS wban,
    CASE WHEN regexp_full_match(substr(line, 16, 12), '[0-9]{12}')
         THEN try_strptime(substr(line, 16, 12), '%Y%m%d%H%M') END AS obs_time,
    CASE WHEN regexp_full_match(substr(line, 16, 4), '[0-9]{4}')
         THEN CAST(substr(line, 16, 4) AS INTEGER) END AS year,
    CASE WHEN length(line) >= 93 THEN substr(line, 93, 1) END AS quality,
    CASE WHEN length(line) < 93 OR substr(line, 88, 1) NOT IN ('+', '-')
              OR NOT regexp_full_match(substr(line, 89, 4), '[0-9]{4}') THEN 'malformed'
         WHEN substr(line, 88, 5) = '+9999' THEN 'missing'
         WHEN substr(line, 93, 1) NOT IN ('0', '1', '4', '5', '9') THEN 'bad_quality'
         ELSE 'valid' END AS status
  FROM lines
), observations AS (
  SELECT source_file, line_no, station_id, usaf, wban, obs_time, year,
    CASE WHEN status IN ('valid', 'bad_quality')
         THEN (CASE WHEN substr(line, 88, 1) = '-' THEN -1 ELSE 1 END) * CAST(substr(line, 89, 4) AS INTEGER)
    END AS temperature,
    quality, status, line
  FROM classified
), valid_readings AS (
  SELECT * FROM observations WHERE status = 'valid'
)
"""
