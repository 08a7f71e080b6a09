"""Daily weather jobs: maximum per station and day, and the floored mean across years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.functions.times import compact_date
from linesmith.plans.weather.base import OBSERVATIONS_SQL, output_or_scratch, weather_lines
from linesmith.sinks.text import read_delimited, write_delimited
from linesmith.sources import weather as wx


def daily_max(raw: DataFrame) -> DataFrame:
    """Largest valid reading per station and real calendar day (positions 16-23).

    Readings are grouped on the day's text first and the text is read as a
    date once per group afterwards, which is far fewer dates to parse than
    readings; text and date match one to one, so the groups are the same.
    """
    readings = wx.valid_readings(raw, ["station_id", "obs_day_text", "temperature"], dedupe=False)
    per_day = readings.groupBy("station_id", "obs_day_text").agg(F.max("temperature").alias("max_temperature"))
    dated = per_day.select("station_id", compact_date(F.col("obs_day_text")).alias("obs_date"), "max_temperature")
    return dated.where(F.col("obs_date").isNotNull())


def daily_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest valid reading per station and calendar day; copies of a line cannot change a maximum."""
    return daily_max(weather_lines(spark, data_dir))


DAILY_MAX_SQL = """
, daily_max AS (
  SELECT station_id, CAST(try_strptime(substr(line, 16, 8), '%Y%m%d') AS DATE) AS obs_date,
         max(temperature) AS max_temperature
  FROM valid_readings
  WHERE regexp_full_match(substr(line, 16, 8), '[0-9]{8}') AND try_strptime(substr(line, 16, 8), '%Y%m%d') IS NOT NULL
  GROUP BY 1, 2
)
"""

DAILY_MAX_TEMPERATURE_SQL = OBSERVATIONS_SQL + DAILY_MAX_SQL + "SELECT * FROM daily_max"



def mean_daily_max_temperature(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per station and ``MMdd``, the floored mean over years of the daily maximum, written as text."""
    daily = daily_max(weather_lines(spark, data_dir))
    sums = daily.groupBy("station_id", F.date_format("obs_date", "MMdd").alias("month_day")).agg(
        F.sum("max_temperature").alias("s"), F.count(F.lit(1)).alias("n")
    )
    result = sums.select(
        "station_id", "month_day", F.expr("(s - pmod(s, n)) div n").cast("int").alias("mean_max")
    )
    path = write_delimited(result, output_or_scratch(spark, output, "mean_daily_max"))
    return read_delimited(spark, path, "station_id string, month_day string, mean_max int")


MEAN_DAILY_MAX_TEMPERATURE_SQL = OBSERVATIONS_SQL + DAILY_MAX_SQL + """
SELECT station_id, strftime(obs_date, '%m%d') AS month_day,
       CAST(floor(sum(max_temperature) / count(*)) AS INTEGER) AS mean_max
FROM daily_max GROUP BY 1, 2
"""
