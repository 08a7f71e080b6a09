"""Groups of stations whose temperatures take a similar course through the year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.plans.weather.anomalies import monthly_temperature_anomalies
from linesmith.session import work_path

MONTHS = range(12)
SETTLED = 1e-9


def yearly_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's usual temperature of every calendar month, in tenths of a degree; stations that lack a month are left out."""
    normals = monthly_temperature_anomalies(spark, data_dir)
    by_month = [F.max(F.when(F.col("month") == m + 1, F.col("normal"))) for m in MONTHS]
    return normals.groupBy("station_id").agg(F.array(*by_month).alias("course")).where(F.forall("course", F.isnotnull))


def _nearest(centres: Sequence[Sequence[float]]) -> Column:
    """The squared distance to the nearest centre, and which one that is."""
    def measured(centre: Column, place: Column) -> Column:
        squares = F.zip_with(centre, "course", lambda a, b: (a - b) * (a - b))
        return F.struct(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x).alias("square"), (place + 1).alias("group_no"))

    # The centres are data of the expression, not part of its code, so it is compiled only once.
    return F.array_min(F.transform(F.lit(centres), measured))


def _first_centres(courses: DataFrame, k: int) -> list[list[float]]:
    """Up to ``k`` different courses, each drawn with a chance in proportion to its squared distance from those before."""
    centres: list[list[float]] = []
    while len(centres) < k:
        weight = _nearest(centres).getField("square") if centres else F.lit(1.0)
        even = (F.pmod(F.xxhash64("station_id", F.lit(len(centres))), F.lit(1 << 31)) + 0.5) / (1 << 31)
        drawn = F.max_by("course", F.when(weight > 0, F.log(even) / weight))
        course = courses.agg(drawn.alias("course")).first().course
        if course is None:
            break
        centres.append(course)
    return centres


def group_courses(courses: DataFrame, k: int = 8) -> DataFrame:
    """Divide courses into ``k`` groups by k-means, or into as many as there are different courses.

    Returns ``station_id``, ``group_no`` from 1 and ``distance``, from the station's course to the mean
    course of its group. The centres move until they settle, so no station is nearer to another group's
    mean. Only the centres reach the driver.
    """
    centres = _first_centres(courses, k)
    if not centres:
        return courses.select("station_id", F.lit(1).alias("group_no"), F.lit(0.0).alias("distance"))
    moved = float("inf")
    while moved > SETTLED:
        near = courses.withColumn("near", _nearest(centres))
        # The course farthest from its centre starts a group anew if one has become empty.
        rows = near.groupBy("near.group_no").agg(
            F.array(*[F.avg(F.col("course")[m]) for m in MONTHS]).alias("mean"), F.max(F.struct("near.square", "course")).alias("far")
        ).collect()
        means = {r.group_no: r.mean for r in rows}
        spare = [r.far.course for r in sorted(rows, key=lambda r: -r.far.square)]
        new = [means.get(i + 1) or spare.pop(0) for i in range(len(centres))]
        moved = max(abs(a - b) for old, now in zip(centres, new) for a, b in zip(old, now))
        centres = new
    near = courses.withColumn("near", _nearest(centres))
    return near.select("station_id", "near.group_no", F.sqrt("near.square").alias("distance"))


def climate_groups(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Stations in ``k`` groups of a similar course of temperatures through the year, for a map of climate regions."""
    path = work_path(spark, "yearly-courses")
    yearly_courses(spark, data_dir).write.parquet(path)
    return group_courses(spark.read.parquet(path), k)
