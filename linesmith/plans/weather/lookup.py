"""Lookup files: valid records by temperature, which later batches of source files are added to.

Each batch becomes one segment: its records in parts by the hash of their temperature, sorted by
temperature; an index with the number of records and the first record of each temperature; and
the list of its source files. A segment is written aside and then moved into place in one step,
and no segment is ever written anew. Lookups only read.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.plans.weather.base import OBSERVATIONS_SQL, output_or_scratch
from linesmith.plans.weather.ordering import keyed_records
from linesmith.sinks import fs
from linesmith.sinks.publish import attempt_path, publish

LOOKUP_SCHEMA = "source_file string, line_no bigint, temperature int, line string, part int"
INDEX_SCHEMA = "temperature int, records bigint, source_file string, line_no bigint"
PARTS = 8


def lookup_part(temperature: Column, n: int) -> Column:
    """The part holding a temperature: Spark's hash of the key modulo n, computable from the key alone."""
    return F.pmod(F.hash(temperature.cast("int")), F.lit(n))


def add_lookup_files(records: DataFrame, root: str, n: int = PARTS) -> bool:
    """Add the records of all source files that the lookup files at ``root`` don't hold yet.

    Returns whether there were any. Source files must arrive whole; adding one again changes
    nothing, whatever batch it comes in. ``n`` parts are made in the first segment and kept from then on.
    """
    spark = records.sparkSession
    if fs.exists(spark, f"{root}/segments"):
        records = records.join(_read(spark, root, "files", "source_file string"), "source_file", "left_anti")
    fs.write_marker(spark, f"{root}/_parts", str(n))
    attempt = attempt_path(root)
    parted = records.withColumn("part", lookup_part(F.col("temperature"), _parts(spark, root)))
    # Cutting on the whole order spreads a temperature that many records share over several files.
    order = ["part", "temperature", "source_file", "line_no"]
    parted.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("part").parquet(f"{attempt}/kind=records")
    written = spark.read.schema(LOOKUP_SCHEMA).parquet(f"{attempt}/kind=records")
    if written.isEmpty():
        fs.remove_own(spark, attempt)
        return False
    first = F.min(F.struct("source_file", "line_no")).alias("first")
    index = written.groupBy("part", "temperature").agg(F.count("*").alias("records"), first)
    index.select("part", "temperature", "records", "first.*").write.partitionBy("part").parquet(f"{attempt}/kind=index")
    written.select("part", "source_file").distinct().write.partitionBy("part").parquet(f"{attempt}/kind=files")
    return publish(spark, attempt, f"{root}/segments/segment={attempt.rsplit('/', 1)[-1]}")


def _parts(spark: SparkSession, root: str) -> int:
    return int(fs.read_marker(spark, f"{root}/_parts"))


def _read(spark: SparkSession, root: str, kind: str, schema: str) -> DataFrame:
    """One kind of table over all segments; its folders are named, so the others aren't opened."""
    wanted = spark.createDataFrame([], schema)
    if not fs.exists(spark, f"{root}/segments"):
        return wanted
    return spark.read.schema(f"{schema}, kind string").parquet(f"{root}/segments").where(F.col("kind") == kind).select(*wanted.columns)


def read_lookup_files(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its part."""
    return _read(spark, root, "records", LOOKUP_SCHEMA)


def count_by_temperature(spark: SparkSession, root: str) -> DataFrame:
    """The number of records with each temperature and the first of them, by source file and line, from the index alone."""
    index = _read(spark, root, "index", INDEX_SCHEMA)
    merged = index.groupBy("temperature").agg(F.sum("records").alias("records"), F.min(F.struct("source_file", "line_no")).alias("first"))
    return merged.select("temperature", "records", "first.*")


def lookup_all(spark: SparkSession, root: str, temperatures: Iterable[int]) -> DataFrame:
    """Every record whose temperature is in ``temperatures``; only their parts are read.

    The part of each key is a constant expression, folded at planning time,
    so the scan prunes every other part folder.
    """
    temps = sorted({int(t) for t in temperatures})
    n = _parts(spark, root)
    in_parts = reduce(lambda a, b: a | b, [F.col("part") == lookup_part(F.lit(t), n) for t in temps], F.lit(False))
    found = read_lookup_files(spark, root).where(in_parts & F.col("temperature").isin(temps))
    line = F.col("line")
    return found.select(
        "source_file", "line_no", F.concat(line.substr(5, 6), F.lit("-"), line.substr(11, 5)).alias("station_id"),
        F.when(line.substr(16, 4).rlike(r"^[0-9]{4}\z"), line.substr(16, 4).cast("int")).alias("year"), "temperature",
    )


def _lookup_files(spark: SparkSession, data_dir: str, root: str | None, n: int = PARTS) -> str:
    """The lookup files at ``root``, or new ones where there are none yet."""
    if root and fs.exists(spark, f"{root}/segments"):
        return root
    root = root or output_or_scratch(spark, None, "lookup_files")
    add_lookup_files(keyed_records(spark, data_dir), root, n)
    return root


def lookup_files_by_temperature(spark: SparkSession, data_dir: str, n: int = PARTS, output: str | None = None) -> DataFrame:
    """Write the lookup files of all records and read every record back with its part."""
    path = output_or_scratch(spark, output, "lookup_files")
    add_lookup_files(keyed_records(spark, data_dir), path, n)
    return read_lookup_files(spark, path)


def lookup_all_by_temperature(
    spark: SparkSession, data_dir: str, temperatures: Iterable[int] = (0,), files: str | None = None
) -> DataFrame:
    """Every valid record with the given temperature(s), from the lookup files at ``files``."""
    return lookup_all(spark, _lookup_files(spark, data_dir, files), temperatures)


LOOKUP_ALL_BY_TEMPERATURE_SQL = OBSERVATIONS_SQL + """
SELECT source_file, line_no, substr(line, 5, 6) || '-' || substr(line, 11, 5) AS station_id, year, temperature
FROM valid_readings WHERE temperature = 0
"""


def lookup_first_by_temperature(spark: SparkSession, data_dir: str, t: int = 0, files: str | None = None) -> DataFrame:
    """One record with temperature ``t``: the smallest (source_file, line_no); empty when none."""
    hits = lookup_all(spark, _lookup_files(spark, data_dir, files), [t])
    return hits.select("station_id", "year", "temperature", "source_file", "line_no").orderBy("source_file", "line_no").limit(1)


LOOKUP_FIRST_BY_TEMPERATURE_SQL = OBSERVATIONS_SQL + """
SELECT substr(line, 5, 6) || '-' || substr(line, 11, 5) AS station_id, year, temperature, source_file, line_no
FROM valid_readings WHERE temperature = 0 ORDER BY source_file, line_no LIMIT 1
"""


def scan_from_temperature(spark: SparkSession, data_dir: str, t: int = 0, n: int = 100, files: str | None = None) -> DataFrame:
    """The first n records with temperature above ``t`` in (temperature, source_file, line_no) order.

    A pushed filter plus a per-partition top-n merged once; no full sort.
    """
    order = [F.col("temperature"), F.col("source_file"), F.col("line_no")]
    records = read_lookup_files(spark, _lookup_files(spark, data_dir, files))
    top = records.where(F.col("temperature") > t).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "temperature", "source_file", "line_no"
    )


SCAN_FROM_TEMPERATURE_SQL = OBSERVATIONS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY temperature, source_file, line_no) AS INTEGER) AS rank,
       temperature, source_file, line_no
FROM valid_readings WHERE temperature > 0 ORDER BY temperature, source_file, line_no LIMIT 100
"""


def extend_lookup_files(spark: SparkSession, data_dir: str, batches: int = 3, files: str | None = None) -> DataFrame:
    """Add the source files in ``batches``, then count the records of every temperature and name the first.

    The files at ``files`` grow with every run by those source files that are new to them.
    """
    root = files or output_or_scratch(spark, None, "lookup_files")
    records = keyed_records(spark, data_dir)
    for batch in range(batches):
        add_lookup_files(records.where(F.pmod(F.xxhash64("source_file"), F.lit(batches)) == batch), root)
    return count_by_temperature(spark, root)


EXTEND_LOOKUP_FILES_SQL = OBSERVATIONS_SQL + """
SELECT temperature, count(*) AS records, min((source_file, line_no))[1] AS source_file, min((source_file, line_no))[2] AS line_no
FROM valid_readings GROUP BY temperature
"""
