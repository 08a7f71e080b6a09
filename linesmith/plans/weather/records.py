"""Line-level weather jobs: typed ingest, filters, quarantine, counters and the cut loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linesmith.functions.strings import char_at, drop_trailing_cr
from linesmith.plans.weather.base import OBSERVATIONS_SQL, observations, output_or_scratch, valid, weather_lines
from linesmith.plans.weather.yearly import percentage
from linesmith.sources import weather as wx

VALID_COLUMNS = ("source_file", "line_no", "station_id", "year", "obs_time", "temperature", "quality")


def ingest_observations(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Type every weather line (one row per distinct line key) and write the observation table.

    No line is dropped: each carries a status.  The table is Parquet,
    clustered by station so station-scoped reads prune row groups.
    """
    table = observations(spark, data_dir)
    path = output_or_scratch(spark, output, "observations")
    table.sortWithinPartitions("station_id", "obs_time").write.parquet(path)
    return spark.read.parquet(path).select(*wx.OBSERVATION_COLUMNS)


INGEST_OBSERVATIONS_SQL = OBSERVATIONS_SQL + "SELECT * FROM observations"


def filter_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings only: well formed, not missing, good quality code."""
    return valid(spark, data_dir, VALID_COLUMNS)


FILTER_VALID_READINGS_SQL = OBSERVATIONS_SQL + """
SELECT source_file, line_no, station_id, year, obs_time, temperature, quality FROM valid_readings
"""


def filter_good_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose quality code alone is good (NULL is not good), whatever the temperature."""
    line = drop_trailing_cr(F.col("line"))
    rows = weather_lines(spark, data_dir).select(
        "source_file", "line_no", char_at(line, 93).alias("quality"), line.alias("line")
    ).where(wx.is_good_quality(F.col("quality")))
    return wx.distinct_lines(rows)


FILTER_GOOD_QUALITY_SQL = OBSERVATIONS_SQL + """
SELECT source_file, line_no, quality, line FROM observations WHERE quality IN ('0', '1', '4', '5', '9')
"""

CUT_SPEC = "5-10,11-15,16-19,88-92,93"
CUT_NAMES = ("usaf", "wban", "year", "temperature", "quality")
CUT_TYPES = ("string", "string", "int", "int", "int")


def cut_fixed_width_fields(
    spark: SparkSession,
    data_dir: str,
    spec: str = CUT_SPEC,
    names=CUT_NAMES,
    types=CUT_TYPES,
) -> DataFrame:
    """Load weather lines by a column-range spec; one row per distinct line key, short lines give NULLs."""
    return wx.distinct_lines(wx.cut_fields(weather_lines(spark, data_dir), spec, names, types))


CUT_FIXED_WIDTH_FIELDS_SQL = """
WITH l AS (SELECT DISTINCT source_file, line_no, line FROM weather_lines),
c AS (
  SELECT source_file, line_no,
    CASE WHEN length(line) >= 10 THEN substr(line, 5, 6) END AS usaf,
    CASE WHEN length(line) >= 15 THEN substr(line, 11, 5) END AS wban,
    CASE WHEN length(line) >= 19 THEN substr(line, 16, 4) END AS y,
    CASE WHEN length(line) >= 92 THEN substr(line, 88, 5) END AS t,
    CASE WHEN length(line) >= 93 THEN substr(line, 93, 1) END AS q
  FROM l
)
SELECT source_file, line_no, usaf, wban,
  CASE WHEN regexp_full_match(y, '[+-]?[0-9]+') THEN TRY_CAST(y AS INTEGER) END AS year,
  CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END AS temperature,
  CASE WHEN regexp_full_match(q, '[+-]?[0-9]+') THEN TRY_CAST(q AS INTEGER) END AS quality
FROM c
"""


def quarantine_malformed_readings(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Split lines into kept (valid), quarantined (malformed) and dropped (missing, bad quality).

    Malformed lines are written to their own table at ``quarantine``; the
    returned rows carry every line with its outcome.  ``quarantine_count``
    gives the count as a data-quality aggregate.
    """
    obs = observations(spark, data_dir, ["source_file", "line_no", "status", "line"])
    outcome = (
        F.when(F.col("status") == "valid", F.lit("kept"))
        .when(F.col("status") == "malformed", F.lit("quarantined"))
        .otherwise(F.lit("dropped"))
    )
    labelled = obs.select("source_file", "line_no", outcome.alias("outcome"), "line")
    path = output_or_scratch(spark, quarantine, "quarantine")
    labelled.where(F.col("outcome") == "quarantined").write.parquet(path)
    return labelled


def quarantine_count(labelled: DataFrame) -> DataFrame:
    return labelled.agg(F.count_if(F.col("outcome") == "quarantined").alias("quarantined"))


QUARANTINE_MALFORMED_READINGS_SQL = OBSERVATIONS_SQL + """
SELECT source_file, line_no,
  CASE status WHEN 'valid' THEN 'kept' WHEN 'malformed' THEN 'quarantined' ELSE 'dropped' END AS outcome, line
FROM observations
"""


def flag_temperature_outliers(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    """Valid readings with ``is_outlier`` (above 100 degrees C); outliers are kept.

    Pass an ``Observation`` to receive the outlier counter (``outliers``)
    once an action has run on the result; the plan is single-pass, so the
    counter is exact.
    """
    readings = valid(spark, data_dir, ["source_file", "line_no", "station_id", "year", "temperature"])
    flagged = readings.withColumn("is_outlier", F.col("temperature") > wx.OUTLIER_LIMIT)
    if observation is not None:
        flagged = flagged.observe(observation, F.count_if(F.col("is_outlier")).alias("outliers"))
    return flagged


FLAG_TEMPERATURE_OUTLIERS_SQL = OBSERVATIONS_SQL + """
SELECT source_file, line_no, station_id, year, temperature, temperature > 1000 AS is_outlier FROM valid_readings
"""


def record_status_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, malformed and missing line counts; malformed takes precedence over missing."""
    obs = observations(spark, data_dir, ["status"])
    return obs.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "malformed").alias("malformed"),
        F.count_if(F.col("status") == "missing").alias("missing"),
    )


RECORD_STATUS_COUNTERS_SQL = OBSERVATIONS_SQL + """
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'malformed') AS malformed,
       count(*) FILTER (WHERE status = 'missing') AS missing
FROM observations
"""


def quality_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per quality code (character 93, compared exactly); short lines form the NULL row."""
    obs = observations(spark, data_dir, ["quality"])
    return obs.groupBy("quality").agg(F.count(F.lit(1)).alias("count"))


QUALITY_CODE_COUNTS_SQL = OBSERVATIONS_SQL + "SELECT quality, count(*) AS count FROM observations GROUP BY quality"


def missing_temperature_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 * missing lines / all lines, rounded half up to two decimals; NULL with no lines."""
    obs = observations(spark, data_dir, ["status"])
    return obs.agg(
        percentage(F.count_if(F.col("status") == "missing"), F.count(F.lit(1))).alias("pct")
    )


MISSING_TEMPERATURE_PERCENTAGE_SQL = OBSERVATIONS_SQL + """
SELECT round(100.0 * count(*) FILTER (WHERE status = 'missing') / nullif(count(*), 0), 2) AS pct FROM observations
"""
