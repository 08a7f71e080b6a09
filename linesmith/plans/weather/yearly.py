"""Per-year weather jobs: maxima, counters, station counts, histograms and quantiles.

Aggregates that copies of a line cannot change (maximum, distinct sets)
skip line deduplication entirely, saving a full shuffle; counts and ranks
deduplicate on the narrow typed columns first.  Grouping by year is
pre-aggregated map-side, so a year holding a large share of all readings
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.functions.strings import all_digits, base_name, char_at, drop_trailing_cr, glob_to_regex
from linesmith.plans.weather.base import OBSERVATIONS_SQL, observations, output_or_scratch, valid, weather_lines
from linesmith.sinks.text import read_delimited, write_delimited
from linesmith.sources import weather as wx
from linesmith.sources.tables import read_raw

YEAR_MAX_SCHEMA = "year int, max_temperature int"


def yearly_max(readings: DataFrame) -> DataFrame:
    """Largest temperature per non-NULL year of (year, temperature) rows."""
    return (
        readings.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.max("temperature").alias("max_temperature"))
    )


def max_temperature_by_year(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Highest valid temperature per year, written as ``year<TAB>max`` text (replacing old output).

    Plan: scan -> typed projection + validity filter -> partial max ->
    exchange on year -> final max.  No deduplication is needed for a maximum.
    """
    result = yearly_max(valid(spark, data_dir, ["year", "temperature"], dedupe=False))
    path = write_delimited(result, output_or_scratch(spark, output, "max_temperature_by_year"))
    return read_delimited(spark, path, YEAR_MAX_SCHEMA)


MAX_TEMPERATURE_BY_YEAR_SQL = OBSERVATIONS_SQL + """
SELECT year, max(temperature) AS max_temperature
FROM valid_readings WHERE year IS NOT NULL GROUP BY year
"""


def max_temperature_gzip_output(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The yearly maximum written as gzip-compressed tab-separated text, read back."""
    result = yearly_max(valid(spark, data_dir, ["year", "temperature"], dedupe=False))
    path = write_delimited(result, output_or_scratch(spark, output, "max_temperature_gzip"), compression="gzip")
    return read_delimited(spark, path, YEAR_MAX_SCHEMA)


MAX_TEMPERATURE_GZIP_OUTPUT_SQL = MAX_TEMPERATURE_BY_YEAR_SQL


def climate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = wx.parse_monthly_climate(read_raw(spark, data_dir, "climate_lines"))
    return parsed.where(F.col("kind") == "reading").select("year", "temperature")


def max_temperature_two_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly maximum over the bag union of hourly records and monthly climate maxima."""
    hourly = valid(spark, data_dir, ["year", "temperature"], dedupe=False)
    return yearly_max(hourly.unionByName(climate_readings(spark, data_dir)))


CLIMATE_READINGS_SQL = """
, climate_raw AS (
  SELECT DISTINCT source_file, line_no, line FROM climate_lines
), climate_clean AS (
  SELECT source_file, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM climate_raw
), climate_cells AS (
  SELECT source_file, line_no, CAST(substr(line, 4, 4) AS INTEGER) AS year, trim(substr(line, 14, 5)) AS cell
  FROM climate_clean WHERE regexp_full_match(substr(line, 4, 4), '[0-9]{4}')
), climate_readings AS (
  SELECT source_file, line_no, year, CAST(CAST(cell AS DECIMAL(38, 10)) * 10 AS INTEGER) AS temperature
  FROM climate_cells WHERE regexp_full_match(cell, '-?[0-9]+(\\.[0-9]+)?')
)
"""

MAX_TEMPERATURE_TWO_SOURCES_SQL = OBSERVATIONS_SQL + CLIMATE_READINGS_SQL + """
SELECT year, max(temperature) AS max_temperature FROM (
  SELECT year, temperature FROM valid_readings
  UNION ALL
  SELECT year, temperature FROM climate_readings
) WHERE year IS NOT NULL GROUP BY year
"""


def yearly_weather_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: lines, valid lines, distinct stations, maximum, outliers and missing share.

    Two-level aggregation: first per (year, station_id), which folds a hot
    station or year map-side, then per year, where the distinct station
    count becomes a plain count of first-level rows.
    """
    obs = observations(spark, data_dir, ["year", "station_id", "status", "temperature"]).where(F.col("year").isNotNull())
    is_valid = F.col("status") == "valid"
    per_station = obs.groupBy("year", "station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_valid).alias("n_valid"),
        F.count_if(F.col("status") == "missing").alias("n_missing"),
        F.max(F.when(is_valid, F.col("temperature"))).alias("t_max"),
        F.count_if(is_valid & (F.col("temperature") > wx.OUTLIER_LIMIT)).alias("n_outliers"),
    )
    per_year = per_station.groupBy("year").agg(
        F.sum("n").alias("record_count"),
        F.sum("n_valid").alias("valid_count"),
        F.count("station_id").alias("station_count"),
        F.max("t_max").alias("max_temperature"),
        F.sum("n_outliers").alias("outlier_count"),
        F.sum("n_missing").alias("missing"),
    )
    return per_year.select(
        "year", "record_count", "valid_count", "station_count", "max_temperature", "outlier_count",
        percentage(F.col("missing"), F.col("record_count")).alias("missing_pct"),
    )


def percentage(part, whole):
    """100 * part / whole rounded half up to two decimals, in whole numbers so that it rounds once; NULL for 0 lines."""
    hundredths = F.call_function("div", part * 20_000 + whole, F.when(whole > 0, whole * 2))
    return hundredths / F.lit(100.0)


YEARLY_WEATHER_REPORT_SQL = OBSERVATIONS_SQL + """
SELECT year, count(*) AS record_count,
  count(*) FILTER (WHERE status = 'valid') AS valid_count,
  count(DISTINCT station_id) AS station_count,
  max(temperature) FILTER (WHERE status = 'valid') AS max_temperature,
  count(*) FILTER (WHERE status = 'valid' AND temperature > 1000) AS outlier_count,
  round(100.0 * count(*) FILTER (WHERE status = 'missing') / count(*), 2) AS missing_pct
FROM observations WHERE year IS NOT NULL GROUP BY year
"""


def year_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of unfiltered lines: distinct USAF ids, good-quality records, all records."""
    raw = weather_lines(spark, data_dir)
    line = drop_trailing_cr(F.col("line"))
    typed = raw.select(
        "source_file", "line_no",
        line.substr(16, 4).alias("y"),
        line.substr(5, 6).alias("usaf"),
        wx.is_good_quality(char_at(line, 93)).alias("good"),
    ).where(all_digits(F.col("y"), 4))
    lines = wx.distinct_lines(typed)
    per_station = lines.groupBy(F.col("y").cast("int").alias("year"), "usaf").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("n_good")
    )
    return per_station.groupBy("year").agg(
        F.count("usaf").alias("station_count"),
        F.sum("n_good").alias("good_record_count"),
        F.sum("n").alias("record_count"),
    )


YEAR_STATION_STATS_SQL = OBSERVATIONS_SQL + """
, year_lines AS (
  SELECT CAST(substr(line, 16, 4) AS INTEGER) AS year, substr(line, 5, 6) AS usaf,
         coalesce(quality IN ('0', '1', '4', '5', '9'), false) AS good
  FROM observations WHERE regexp_full_match(substr(line, 16, 4), '[0-9]{4}')
)
SELECT year, count(DISTINCT usaf) AS station_count, count(*) FILTER (WHERE good) AS good_record_count,
       count(*) AS record_count
FROM year_lines GROUP BY year
"""


def distinct_stations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (year, usaf) pairs over lines with a four-digit year; copies cannot add pairs."""
    line = drop_trailing_cr(F.col("line"))
    y = line.substr(16, 4)
    return (
        weather_lines(spark, data_dir)
        .where(all_digits(y, 4))
        .select(y.cast("int").alias("year"), line.substr(5, 6).alias("usaf"))
        .distinct()
    )


DISTINCT_STATIONS_PER_YEAR_SQL = OBSERVATIONS_SQL + """
SELECT DISTINCT CAST(substr(line, 16, 4) AS INTEGER) AS year, substr(line, 5, 6) AS usaf
FROM observations WHERE regexp_full_match(substr(line, 16, 4), '[0-9]{4}')
"""


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings per whole degree; the bucket is truncated toward zero (-9..9 -> 0)."""
    readings = valid(spark, data_dir, ["temperature"])
    return readings.groupBy(F.expr("temperature div 10").cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("count")
    )


TEMPERATURE_HISTOGRAM_SQL = OBSERVATIONS_SQL + """
SELECT CAST(trunc(temperature / 10) AS INTEGER) AS bucket, count(*) AS count
FROM valid_readings GROUP BY 1
"""


def hottest_reading_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hottest valid reading of each year as a whole record.

    One aggregate with ``max_by`` over a struct keeps the identifying
    columns of a single reading together; unlike sorting each year, it
    needs no task to hold a whole year.
    """
    readings = valid(spark, data_dir, ["year", "temperature", "station_id", "source_file", "line_no"], dedupe=False)
    best = F.max_by(F.struct("temperature", "station_id", "source_file", "line_no"), F.col("temperature"))
    return (
        readings.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(best.alias("r"))
        .select("year", "r.temperature", "r.station_id", "r.source_file", "r.line_no")
    )


def max_temperature_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest valid reading of each raw file, with the file's base name."""
    readings = valid(spark, data_dir, ["source_file", "temperature"], dedupe=False)
    return readings.groupBy("source_file").agg(F.max("temperature").alias("max_temperature")).select(
        "source_file", base_name(F.col("source_file")).alias("file_name"), "max_temperature"
    )


MAX_TEMPERATURE_PER_FILE_SQL = OBSERVATIONS_SQL + """
SELECT source_file, regexp_extract(source_file, '([^/]*)$', 1) AS file_name, max(temperature) AS max_temperature
FROM valid_readings GROUP BY source_file
"""

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def approx_temperature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of valid temperatures per year.

    ``percentile_approx`` keeps a mergeable quantile summary per year with
    rank error at most n / ``accuracy``, built partially on each executor, so
    memory per year is bounded whatever the year's size.
    """
    readings = valid(spark, data_dir, ["year", "temperature"]).where(F.col("year").isNotNull())
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_year = readings.groupBy("year").agg(F.percentile_approx("temperature", qs, accuracy).alias("v"))
    return per_year.select(
        "year", F.posexplode("v").alias("i", "value")
    ).select("year", F.element_at(qs, F.col("i") + 1).alias("q"), F.col("value").cast("int").alias("value"))


def max_temperature_parameterized(
    spark: SparkSession, data_dir: str, input_glob: str | None = None, output: str | None = None
) -> DataFrame:
    """The yearly maximum over files matching a glob, written to a run-time output path.

    The glob becomes a bound SQL parameter, never text pasted into the query.
    """
    readings = valid(spark, data_dir, ["source_file", "year", "temperature"], dedupe=False)
    pattern = glob_to_regex(input_glob) if input_glob else ".*"
    result = spark.sql(
        "SELECT year, max(temperature) AS max_temperature FROM {readings} "
        "WHERE year IS NOT NULL AND source_file RLIKE :pattern GROUP BY year",
        args={"pattern": pattern},
        readings=readings,
    )
    path = write_delimited(result, output_or_scratch(spark, output, "max_temperature_parameterized"))
    return read_delimited(spark, path, YEAR_MAX_SCHEMA)


MAX_TEMPERATURE_PARAMETERIZED_SQL = MAX_TEMPERATURE_BY_YEAR_SQL
