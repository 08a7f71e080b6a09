"""How much warmer or colder months were than usual, at each station and over the whole observed area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.plans.weather.base import weather_lines
from linesmith.plans.weather.keyed import OBSERVATION_TABLE_SQL, minute_readings
from linesmith.plans.weather.neighbours import station_positions

CELL_DEGREES = 5


def station_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's monthly means beside the mean of that calendar month over all its years, not rounded."""
    readings = minute_readings(spark, data_dir)
    months = readings.groupBy("station_id", F.year("obs_time").alias("year"), F.month("obs_time").alias("month")).agg(
        F.count("*").alias("readings"), F.avg("temperature").alias("mean_temperature")
    )
    usual = Window.partitionBy("station_id", "month")
    return months.withColumns({"normal": F.avg("mean_temperature").over(usual), "years": F.count("*").over(usual)})


def monthly_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's mean lay from that calendar month's mean over all years of the station, in tenths of a degree."""
    return station_months(spark, data_dir).select(
        "station_id", "year", "month", "readings", "mean_temperature", F.round("normal", 6).alias("normal"), "years",
        F.round(F.col("mean_temperature") - F.col("normal"), 6).alias("anomaly"),
    )


STATION_MONTHS_SQL = OBSERVATION_TABLE_SQL + """
, months AS (
  SELECT station_id, CAST(year(obs_time) AS INTEGER) AS year, CAST(month(obs_time) AS INTEGER) AS month, count(*) AS readings,
         avg(temperature) AS mean_temperature
  FROM observation_table GROUP BY 1, 2, 3
), station_months AS (
  SELECT *, avg(mean_temperature) OVER usual AS normal, count(*) OVER usual AS years
  FROM months WINDOW usual AS (PARTITION BY station_id, month)
)
"""

MONTHLY_TEMPERATURE_ANOMALIES_SQL = STATION_MONTHS_SQL + """
SELECT station_id, year, month, readings, mean_temperature, round(normal, 6) AS normal, years,
       round(mean_temperature - normal, 6) AS anomaly FROM station_months
"""


def global_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How warm each month was over the observed area, in tenths of a degree above what is usual.

    Stations are averaged in cells of five by five degrees, and cells are weighted by their area, so that
    regions with many stations don't outweigh the others. A station's month counts if it has another year
    to compare with.
    """
    size = CELL_DEGREES * 1000
    row = F.least(F.floor((F.col("lat") + 90_000) / size), F.lit(180 // CELL_DEGREES - 1))
    column = F.pmod(F.floor((F.col("lon") + 180_000) / size), F.lit(360 // CELL_DEGREES))
    places = station_positions(weather_lines(spark, data_dir)).select("station_id", row.alias("row"), column.alias("column"))
    months = station_months(spark, data_dir).where("years > 1").join(places, "station_id")
    cells = months.groupBy("year", "month", "row", "column").agg(
        F.count("*").alias("stations"), F.avg(F.col("mean_temperature") - F.col("normal")).alias("anomaly")
    )
    south, north = (F.sin(F.radians((F.col("row") + n) * CELL_DEGREES - 90)) for n in (0, 1))
    area = north - south
    return cells.groupBy("year", "month").agg(
        F.sum("stations").alias("stations"), F.count("*").alias("cells"),
        F.round(F.sum(F.col("anomaly") * area) / F.sum(area), 6).alias("anomaly"),
    )


GLOBAL_TEMPERATURE_ANOMALIES_SQL = STATION_MONTHS_SQL + """
, placed AS (
  SELECT station_id, CAST(substr(line, 29, 6) AS INTEGER) AS lat, CAST(substr(line, 35, 7) AS INTEGER) AS lon, source_file, line_no
  FROM valid_readings WHERE regexp_full_match(substr(line, 29, 13), '[+-][0-9]{5}[+-][0-9]{6}')
), places AS (
  SELECT station_id, least(floor((lat + 90000) / 5000), 35) AS r, floor((lon + 180000) / 5000) % 72 AS c
  FROM placed WHERE abs(lat) <= 90000 AND abs(lon) <= 180000
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY source_file DESC, line_no DESC) = 1
), cells AS (
  SELECT year, month, r, c, count(*) AS stations, avg(mean_temperature - normal) AS anomaly,
         sin(radians(r * 5 - 85)) - sin(radians(r * 5 - 90)) AS area
  FROM station_months JOIN places USING (station_id) WHERE years > 1 GROUP BY year, month, r, c
)
SELECT year, month, sum(stations)::BIGINT AS stations, count(*) AS cells, round(sum(anomaly * area) / sum(area), 6) AS anomaly
FROM cells GROUP BY year, month
"""
