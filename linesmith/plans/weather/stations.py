"""Station jobs: list parsing, current names, and joins of readings to station names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.plans.weather.base import (
    OBSERVATIONS_SQL,
    observations,
    output_or_scratch,
    station_lines,
    valid,
    weather_lines,
)
from linesmith.sinks.text import read_delimited, write_delimited
from linesmith.sources import weather as wx


def ingest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station rows of every qualifying list line, padded name kept; a re-listed station gives two rows."""
    return wx.parse_stations(station_lines(spark, data_dir))


def rejected_station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of list lines skipped as header, blank, short or non-numeric."""
    return wx.rejected_station_lines(station_lines(spark, data_dir))


STATIONS_SQL = """
, station_clean AS (
  SELECT line_no, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM station_lines
), stations AS (
  SELECT line_no, substr(line, 1, 6) || '-' || substr(line, 8, 5) AS station_id,
         substr(line, 1, 6) AS usaf, substr(line, 8, 5) AS wban, substr(line, 14, 29) AS name
  FROM station_clean WHERE length(line) >= 42 AND regexp_full_match(substr(line, 1, 6), '[0-9]{6}')
), current_stations AS (
  SELECT * FROM stations QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY line_no DESC) = 1
), clean_names AS (
  SELECT station_id, usaf, wban, regexp_replace(name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS name, line_no
  FROM current_stations
)
"""

INGEST_STATIONS_SQL = "WITH base AS (SELECT 1)" + STATIONS_SQL + "SELECT line_no, station_id, usaf, wban, name FROM stations"


def clean_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station: the latest listing, name stripped of U+0000..U+0020 at both ends."""
    return wx.clean_names(ingest_stations(spark, data_dir))


CLEAN_STATION_NAMES_SQL = "WITH base AS (SELECT 1)" + STATIONS_SQL + "SELECT * FROM clean_names"


def station_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station profile: line counts by status, year span, valid extremes, current name.

    The readings are aggregated per station before the join, so the join
    sees one row per station on each side.
    """
    obs = observations(spark, data_dir, ["station_id", "status", "year", "temperature"]).where(
        F.col("station_id").isNotNull()
    )
    valid_t = F.when(F.col("status") == "valid", F.col("temperature"))
    summary = obs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("status") == "valid").alias("valid_count"),
        F.count_if(F.col("status") == "missing").alias("missing_count"),
        F.count_if(F.col("status") == "malformed").alias("malformed_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max(valid_t).alias("max_temperature"),
        F.min(valid_t).alias("min_temperature"),
    )
    names = clean_station_names(spark, data_dir).select("station_id", F.col("name").alias("station_name"))
    joined = summary.join(names, "station_id", "left")
    return joined.select(
        "station_id", "station_name", "record_count", "valid_count", "missing_count", "malformed_count",
        "first_year", "last_year", "max_temperature", "min_temperature",
    )


STATION_CLIMATE_SUMMARY_SQL = OBSERVATIONS_SQL + STATIONS_SQL + """
, summary AS (
  SELECT station_id, count(*) AS record_count,
    count(*) FILTER (WHERE status = 'valid') AS valid_count,
    count(*) FILTER (WHERE status = 'missing') AS missing_count,
    count(*) FILTER (WHERE status = 'malformed') AS malformed_count,
    min(year) AS first_year, max(year) AS last_year,
    max(temperature) FILTER (WHERE status = 'valid') AS max_temperature,
    min(temperature) FILTER (WHERE status = 'valid') AS min_temperature
  FROM observations WHERE station_id IS NOT NULL GROUP BY station_id
)
SELECT s.station_id, n.name AS station_name, record_count, valid_count, missing_count, malformed_count,
       first_year, last_year, max_temperature, min_temperature
FROM summary s LEFT JOIN clean_names n ON s.station_id = n.station_id
"""


def max_temperature_by_station_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid maximum per station id, labelled by its current trimmed name (the id when unnamed).

    Aggregates first, so the join with the names sees one row per station.
    """
    per_station = valid(spark, data_dir, ["station_id", "temperature"], dedupe=False).groupBy("station_id").agg(
        F.max("temperature").alias("max_temperature")
    )
    names = clean_station_names(spark, data_dir).select("station_id", "name")
    joined = per_station.join(names, "station_id", "left")
    label = F.when(F.coalesce(F.col("name"), F.lit("")) == "", F.col("station_id")).otherwise(F.col("name"))
    return joined.select("station_id", label.alias("station_name"), "max_temperature")


MAX_TEMPERATURE_BY_STATION_NAME_SQL = OBSERVATIONS_SQL + STATIONS_SQL + """
, per_station AS (SELECT station_id, max(temperature) AS max_temperature FROM valid_readings GROUP BY station_id)
SELECT p.station_id, CASE WHEN coalesce(n.name, '') = '' THEN p.station_id ELSE n.name END AS station_name,
       max_temperature
FROM per_station p LEFT JOIN clean_names n ON p.station_id = n.station_id
"""


def max_temperature_by_usaf_wban(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Valid maximum per (usaf, wban) inner-joined to trimmed names, written as tab-separated text."""
    per_pair = valid(spark, data_dir, ["usaf", "wban", "temperature"], dedupe=False).groupBy("usaf", "wban").agg(
        F.max("temperature").alias("max_temperature")
    )
    names = clean_station_names(spark, data_dir).select("usaf", "wban", F.col("name").alias("station_name"))
    result = per_pair.join(names, ["usaf", "wban"]).select(
        "usaf", "wban", "station_name", "max_temperature"
    )
    path = write_delimited(result, output_or_scratch(spark, output, "max_by_usaf_wban"))
    return read_delimited(spark, path, "usaf string, wban string, station_name string, max_temperature int", free_text="station_name")


MAX_TEMPERATURE_BY_USAF_WBAN_SQL = OBSERVATIONS_SQL + STATIONS_SQL + """
, per_pair AS (SELECT usaf, wban, max(temperature) AS max_temperature FROM valid_readings GROUP BY usaf, wban)
SELECT p.usaf, p.wban, n.name AS station_name, max_temperature
FROM per_pair p JOIN clean_names n ON p.usaf = n.usaf AND p.wban = n.wban
"""


def join_readings_with_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw record of a listed station with that station's latest listed name (padded).

    The station side is one row per station (latest listing), so each
    record appears once.  Copies of a record are removed after the join,
    when the records of unlisted stations are gone.
    """
    records = wx.parse_observations(weather_lines(spark, data_dir), ["source_file", "line_no", "station_id", "line"])
    names = wx.current_stations(ingest_stations(spark, data_dir)).select(
        "station_id", F.col("name").alias("station_name")
    )
    joined = records.join(names, "station_id").select("source_file", "line_no", "station_id", "station_name", "line")
    return wx.distinct_lines(joined)


JOIN_READINGS_WITH_STATION_NAMES_SQL = OBSERVATIONS_SQL + STATIONS_SQL + """
SELECT o.source_file, o.line_no, o.station_id, c.name AS station_name, o.line
FROM observations o JOIN current_stations c ON o.station_id = c.station_id
"""


def station_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: lines, valid readings and distinct calendar days with a valid reading.

    Shows gaps in a station's record (years with few covered days).  One
    aggregate over (station_id, year) with a conditional distinct count of
    days, pre-aggregated on (station, year, day) so a hot station is split.
    """
    obs = observations(spark, data_dir, ["station_id", "year", "status", "obs_date"]).where(
        F.col("station_id").isNotNull() & F.col("year").isNotNull()
    )
    is_valid = F.col("status") == "valid"
    return obs.groupBy("station_id", "year").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(is_valid).alias("valid_count"),
        F.count_distinct(F.when(is_valid, F.col("obs_date"))).alias("valid_days"),
    )


STATION_YEAR_COVERAGE_SQL = OBSERVATIONS_SQL + """
SELECT station_id, year, count(*) AS record_count, count(*) FILTER (WHERE status = 'valid') AS valid_count,
       count(DISTINCT CASE WHEN status = 'valid' AND regexp_full_match(substr(line, 16, 8), '[0-9]{8}')
                           THEN CAST(try_strptime(substr(line, 16, 8), '%Y%m%d') AS DATE) END) AS valid_days
FROM observations WHERE station_id IS NOT NULL AND year IS NOT NULL GROUP BY station_id, year
"""
