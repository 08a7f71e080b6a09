"""Comparison of each weather station with the nearest other one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.plans.weather.base import OBSERVATIONS_SQL, weather_lines
from linesmith.plans.weather.daily import DAILY_MAX_SQL, daily_max
from linesmith.session import work_path
from linesmith.sources import weather as wx

EARTH_KM = 6371.0
# Cell widths as shares of the earth's radius: about 0.8 km, each four times the one before, and all of the earth at last.
CELL_WIDTHS = tuple(2.0**power for power in range(-13, 2, 2))


def station_positions(lines: DataFrame) -> DataFrame:
    """``station_id``, ``lat`` and ``lon`` (thousandths of a degree) from each station's last valid line with a position."""
    line = F.col("line")
    lat, lon = (F.when(text.rlike(rf"^[+-][0-9]{{{n}}}\z"), text.cast("int")) for text, n in ((line.substr(29, 6), 5), (line.substr(35, 7), 6)))
    placed = lines.where(wx.is_valid_line(line)).select(
        F.concat(line.substr(5, 6), F.lit("-"), line.substr(11, 5)).alias("station_id"),
        lat.alias("lat"), lon.alias("lon"), "source_file", "line_no",
    ).where("abs(lat) <= 90000 and abs(lon) <= 180000")
    last = F.max_by(F.struct("lat", "lon"), F.struct("source_file", "line_no")).alias("last")
    return placed.groupBy("station_id").agg(last).select("station_id", "last.*")


def _distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Great-circle distance; whole thousandths are subtracted first, so equal distances come out equal."""
    up, across = (F.sin(F.radians((F.col(a) - F.col(b)) / 1000) / 2) for a, b in ((lat, other_lat), (lon, other_lon)))
    both = F.cos(F.radians(F.col(lat) / 1000)) * F.cos(F.radians(F.col(other_lat) / 1000))
    return F.asin(F.sqrt(F.least(F.lit(1.0), up * up + both * across * across))) * (2 * EARTH_KM)


def nearest_stations(stations: DataFrame) -> DataFrame:
    """``station_id``, ``neighbour_id`` and ``distance_km`` of the nearest other station; ties go to the smaller id.

    Positions are points on a sphere in space, cut into cubes. The 27 cubes around a point hold all others
    within a cube's width of it, so a neighbour found that near is proven the nearest; stations without one
    are looked up again in larger cubes. Poles and date line need no care, crowded regions are settled in
    small cubes, and only remote stations meet many others. A lone station has NULL in both columns.
    """
    spark = stations.sparkSession
    # Stations at one place are each other's neighbours; only the first of them stands for the place below.
    at_place = Window.partitionBy("lat", "lon").orderBy("station_id")
    first_two = stations.withColumn("n", F.row_number().over(at_place)).where("n <= 2")
    places = first_two.groupBy("lat", "lon").agg(F.min("station_id").alias("first"), F.max("station_id").alias("second"))
    latitude, longitude = F.radians(F.col("lat") / 1000), F.radians(F.col("lon") / 1000)
    space = {"x": F.cos(latitude) * F.cos(longitude), "y": F.cos(latitude) * F.sin(longitude), "z": F.sin(latitude)}
    root = work_path(spark, "station-places")
    places.withColumns(space).write.parquet(f"{root}/places")
    places = spark.read.parquet(f"{root}/places")
    others = places.select("x", "y", "z", F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), F.col("first").alias("neighbour_id"))

    left = places.where("first = second").select("lat", "lon", "x", "y", "z")
    for n, width in enumerate(CELL_WIDTHS):
        cells = {axis: F.floor(F.col(axis) / width) for axis in "xyz"}
        around = {axis: F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)) for axis in "xyz"}
        asked = left.select("lat", "lon", *(cell.alias(axis) for axis, cell in cells.items()))
        for axis, cell in around.items():
            asked = asked.withColumn(axis, cell)
        met = asked.join(others.withColumns(cells), ["x", "y", "z"]).where("lat != lat2 or lon != lon2")
        met = met.withColumn("distance_km", _distance_km("lat", "lon", "lat2", "lon2"))
        best = F.min(F.struct("distance_km", "neighbour_id")).alias("best")
        # The arc over a chord of one width, less a margin for rounding.
        reach = 2 * EARTH_KM * F.asin(F.lit(width / 2)) * (1 - 1e-9) if width < 2 else F.lit(float("inf"))
        found = met.groupBy("lat", "lon").agg(best).select("lat", "lon", "best.*").where(F.col("distance_km") < reach)
        found.write.parquet(f"{root}/found/round={n}")
        left = left.join(spark.read.parquet(f"{root}/found/round={n}").select("lat", "lon"), ["lat", "lon"], "left_anti")
    found = spark.read.schema("lat int, lon int, distance_km double, neighbour_id string").parquet(f"{root}/found")

    shared = F.col("first") != F.col("second")
    other = F.when(F.col("station_id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    placed = stations.join(places.select("lat", "lon", "first", "second"), ["lat", "lon"]).join(found, ["lat", "lon"], "left")
    return placed.select(
        "station_id", F.when(shared, other).otherwise(F.col("neighbour_id")).alias("neighbour_id"),
        F.when(shared, 0.0).otherwise(F.col("distance_km")).alias("distance_km"),
    )


def compare_neighbour_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each station's daily maxima differ from those of the nearest other station on the same days.

    ``mean_difference`` is in tenths of a degree, and NULL where the two share no day.
    """
    lines = weather_lines(spark, data_dir)
    pairs = nearest_stations(station_positions(lines))
    days = daily_max(lines)
    other_days = days.select(F.col("station_id").alias("neighbour_id"), "obs_date", F.col("max_temperature").alias("other"))
    both = pairs.join(days, "station_id").join(other_days, ["neighbour_id", "obs_date"])
    shared = both.groupBy("station_id").agg(
        F.count("*").alias("shared_days"), F.avg(F.col("max_temperature") - F.col("other")).alias("mean_difference")
    )
    return pairs.join(shared, "station_id", "left").fillna(0, ["shared_days"])


COMPARE_NEIGHBOUR_STATIONS_SQL = OBSERVATIONS_SQL + DAILY_MAX_SQL + """
, placed AS (
  SELECT station_id, CAST(substr(line, 29, 6) AS INTEGER) AS lat, CAST(substr(line, 35, 7) AS INTEGER) AS lon, source_file, line_no
  FROM valid_readings WHERE regexp_full_match(substr(line, 29, 13), '[+-][0-9]{5}[+-][0-9]{6}')
), stations AS (
  SELECT * FROM placed WHERE abs(lat) <= 90000 AND abs(lon) <= 180000
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY source_file DESC, line_no DESC) = 1
), distances AS (
  SELECT a.station_id, b.station_id AS neighbour_id, 2 * 6371 * asin(sqrt(least(1,
    sin(radians((a.lat - b.lat) / 1000) / 2) ^ 2
    + cos(radians(a.lat / 1000)) * cos(radians(b.lat / 1000)) * sin(radians((a.lon - b.lon) / 1000) / 2) ^ 2))) AS distance_km
  FROM stations a JOIN stations b ON a.station_id <> b.station_id
), nearest AS (
  SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_km, neighbour_id) = 1
), shared AS (
  SELECT n.station_id, count(*) AS shared_days, avg(a.max_temperature - b.max_temperature) AS mean_difference
  FROM nearest n JOIN daily_max a ON a.station_id = n.station_id
  JOIN daily_max b ON b.station_id = n.neighbour_id AND b.obs_date = a.obs_date GROUP BY 1
)
SELECT s.station_id, neighbour_id, distance_km, coalesce(shared_days, 0) AS shared_days, mean_difference
FROM stations s LEFT JOIN nearest USING (station_id) LEFT JOIN shared USING (station_id)
"""
