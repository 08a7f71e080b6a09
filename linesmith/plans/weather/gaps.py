"""Estimates for records whose temperature is missing, learned from the valid readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.plans.weather.base import observations
from linesmith.session import work_path
from linesmith.sinks import fs
from linesmith.sinks.publish import fresh_output

CELL = ("station_id", "month", "hour")
# What is learned one after another, each from what the ones before leave unexplained.
EFFECTS = (("station_id",), ("station_id", "month"), ("station_id", "hour"), CELL)
# An effect counts as if this many more readings had shown none.
PRIOR = 3
HELD_OUT = 10
ESTIMATES_SCHEMA = "source_file string, line_no bigint, station_id string, obs_time timestamp, temperature double"


def cell_estimates(cells: DataFrame, count: str, total: str, mean: float, name: str) -> DataFrame:
    """Add the estimate of every cell as column ``name``, from its readings' ``count`` and ``total``.

    A cell is one hour of the day in one calendar month at one station. Cells without readings get an
    estimate too: that of their station in that month and at that hour, or the overall mean.
    """
    cells = cells.withColumn(name, F.lit(mean))
    for keys in EFFECTS:
        of = Window.partitionBy(*keys)
        rest = F.sum(F.col(total) - F.col(count) * F.col(name)).over(of)
        cells = cells.withColumn(name, F.col(name) + rest / (F.sum(count).over(of) + PRIOR))
    return cells


def estimate_missing_temperatures(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """An estimate, in tenths of a degree, for every record that lacks its temperature.

    The estimates are stored at ``output``. The folder ``_errors`` in it, which Spark's readers skip, holds the
    mean absolute error on a tenth of the valid readings when they take no part in the learning, and
    that of their stations' means. Estimates are null only if there is no valid reading at all.
    """
    records = observations(spark, data_dir, ["source_file", "line_no", "station_id", "obs_time", "temperature", "status"])
    records = records.where(F.col("status").isin("valid", "missing")).select(
        "source_file", "line_no", "station_id", "obs_time", "temperature",
        F.coalesce(F.month("obs_time"), F.lit(0)).alias("month"), F.coalesce(F.hour("obs_time"), F.lit(-1)).alias("hour"),
        (F.pmod(F.xxhash64("source_file", "line_no"), F.lit(HELD_OUT)) == 0).alias("held_out"),
    )
    scratch = work_path(spark, "temperature-gaps")
    records.write.parquet(f"{scratch}/records")
    records = spark.read.parquet(f"{scratch}/records")
    learned = F.when(~F.col("held_out"), F.col("temperature"))
    overall = records.agg(
        F.avg("temperature").alias("mean"), F.avg(learned).alias("learned_mean"), F.min("temperature").alias("low"), F.max("temperature").alias("high")
    ).first()
    # Every record has a cell, so those of missing temperatures are there even without a valid reading.
    cells = records.groupBy(*CELL).agg(
        F.count("temperature").alias("count"), F.coalesce(F.sum("temperature"), F.lit(0)).alias("total"),
        F.count(learned).alias("learned_count"), F.coalesce(F.sum(learned), F.lit(0)).alias("learned_total"),
    )
    cells = cell_estimates(cells, "count", "total", overall.mean, "estimate")
    cells = cell_estimates(cells, "learned_count", "learned_total", overall.learned_mean, "trial")
    station = Window.partitionBy("station_id")
    plain = F.coalesce(F.try_divide(F.sum("learned_total").over(station), F.sum("learned_count").over(station)), F.lit(overall.learned_mean))
    cells.withColumn("station_mean", plain).write.parquet(f"{scratch}/cells")
    joined = records.join(spark.read.parquet(f"{scratch}/cells"), list(CELL))

    path = fresh_output(spark, output, "estimated_temperatures")
    within = F.greatest(F.least("estimate", F.lit(overall.high)), F.lit(overall.low)).cast("double").alias("temperature")
    joined.where("temperature is null").select("source_file", "line_no", "station_id", "obs_time", within).write.parquet(path)
    joined.where("held_out and temperature is not null").agg(
        F.count("*").alias("readings"), F.avg(F.abs(F.col("temperature") - F.col("trial"))).alias("error"),
        F.avg(F.abs(F.col("temperature") - F.col("station_mean"))).alias("error_of_station_means"),
    ).write.parquet(f"{path}/_errors")
    fs.remove_own(spark, scratch)
    return spark.read.schema(ESTIMATES_SCHEMA).parquet(path)
