"""Sorting jobs over valid readings keyed by temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.operators.ordering import segmented_prefix_sum
from linesmith.plans.weather.base import OBSERVATIONS_SQL, output_or_scratch, valid
from linesmith.sinks.binary import read_int_text_pairs, write_int_text_pairs
from linesmith.sinks.text import read_parts, write_delimited
from linesmith.sources.weather import distinct_lines

SORT_COLUMNS = ["source_file", "line_no", "temperature", "line"]


def keyed_records(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """Valid records keyed by temperature: (temperature, line, source_file, line_no), one per line key."""
    return valid(spark, data_dir, ["temperature", "line", "source_file", "line_no"], dedupe)


def sort_input_by_temperature(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Map-only preparation: valid records written as block-compressed (temperature, record) files.

    The value holds ``source_file<TAB>line_no<TAB>line``; nothing is
    regrouped between input and output. Lines that landed twice are written
    twice, and count once when the files are read back.
    """
    records = keyed_records(spark, data_dir, dedupe=False)
    value = F.concat_ws("\t", "source_file", F.col("line_no").cast("string"), "line").alias("value")
    path = output_or_scratch(spark, output, "sort_input")
    write_int_text_pairs(records.select("temperature", value), "temperature", "value", path)
    back = read_int_text_pairs(spark, path, "temperature", "value").distinct()
    parts = F.split(F.col("value"), "\t", 3)
    return back.select(
        "temperature",
        F.get(parts, 2).alias("line"),
        F.get(parts, 0).alias("source_file"),
        F.get(parts, 1).cast("bigint").alias("line_no"),
    )


SORT_INPUT_BY_TEMPERATURE_SQL = OBSERVATIONS_SQL + "SELECT temperature, line, source_file, line_no FROM valid_readings"


def _read_sorted_parts(spark: SparkSession, path: str) -> DataFrame:
    parts = read_parts(spark, path)
    f = F.split("value", "\t", 4)
    return parts.select(
        F.get(f, 0).alias("source_file"),
        F.get(f, 1).cast("bigint").alias("line_no"),
        F.get(f, 2).cast("int").alias("temperature"),
        F.get(f, 3).alias("line"),
        "part",
        "position_in_part",
    )


def sort_by_temperature_hashed(spark: SparkSession, data_dir: str, n: int = 8, output: str | None = None) -> DataFrame:
    """n files, each sorted by temperature; equal temperatures share a file; no order across files."""
    # A file is written by one task. Copies are dropped file by file, so that neighbouring lines, which are alike,
    # stay together and that task reads them well compressed.
    by_file = keyed_records(spark, data_dir, dedupe=False).select(*SORT_COLUMNS).repartition("source_file")
    laid = distinct_lines(by_file).repartition(n, "temperature").sortWithinPartitions("temperature", "source_file", "line_no")
    path = write_delimited(laid, output_or_scratch(spark, output, "sort_hashed"))
    return _read_sorted_parts(spark, path)


def sort_by_temperature_total(spark: SparkSession, data_dir: str, n: int = 8, output: str | None = None) -> DataFrame:
    """n range-ordered files, each ascending, so reading them in order gives a global sort.

    Ranges are cut on (temperature, source_file, line_no), so a temperature
    held by a large share of rows may straddle neighbouring files instead of
    overloading one.
    """
    records = keyed_records(spark, data_dir).select(*SORT_COLUMNS)
    laid = records.repartitionByRange(n, "temperature", "source_file", "line_no").sortWithinPartitions(
        "temperature", "source_file", "line_no"
    )
    path = write_delimited(laid, output_or_scratch(spark, output, "sort_total"))
    back = _read_sorted_parts(spark, path)
    sizes = back.groupBy("part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = back.join(F.broadcast(offsets), "part")
    return numbered.withColumn("global_position", F.col("_offset") + F.col("position_in_part")).drop("_offset")


def sampled_sort_boundaries(
    spark: SparkSession, data_dir: str, n: int = 30, fraction: float | None = None, seed: int = 7
) -> DataFrame:
    """n-1 temperature boundaries that split valid readings into n even ranges.

    A mergeable quantile summary (``percentile_approx``, rank error at most
    N/10000) is built in one distributed pass; each boundary is an actual
    temperature.  ``fraction`` samples the readings first, as a classic
    sampler does, trading accuracy for a smaller pass.
    """
    temps = valid(spark, data_dir, ["temperature"])
    if fraction is not None:
        temps = temps.sample(fraction=fraction, seed=seed)
    probs = [i / n for i in range(1, n)]
    qs = temps.agg(F.percentile_approx("temperature", probs, 10_000).alias("b"))
    return qs.select(F.posexplode("b").alias("i", "boundary_value")).select(
        (F.col("i") + 1).cast("int").alias("boundary_index"), F.col("boundary_value").cast("int")
    )


TIE_SALTS = 64


def year_temperature_secondary_sort(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Valid readings ranked within each year by descending temperature, one file per year.

    Ranks are computed per chunk of one temperature (split further among
    ties) with a prefix count over the chunks before it, so no task ranks a
    whole year; the output places each year in one file sorted by
    descending temperature, as the layout asks.
    """
    readings = valid(spark, data_dir, ["year", "temperature", "source_file", "line_no"]).where(
        F.col("year").isNotNull()
    )
    # Chunks are (descending temperature, salt): readings tied on one
    # temperature are spread over TIE_SALTS chunks, since any order of ties
    # is a valid ranking, so even one hot (year, temperature) is split.
    salt = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(TIE_SALTS))
    chunk = F.struct((-F.col("temperature")).alias("t"), salt.alias("s"))
    ranked = segmented_prefix_sum(
        readings, ["year"], chunk, [F.col("source_file"), F.col("line_no")], F.lit(1), "rank_in_year"
    ).withColumn("rank_in_year", F.col("rank_in_year") + 1)
    laid = ranked.select("year", "rank_in_year", "temperature", "source_file", "line_no").repartition("year").sortWithinPartitions(
        "year", "rank_in_year"
    )
    path = output_or_scratch(spark, output, "secondary_sort")
    laid.write.parquet(path)
    return spark.read.parquet(path)
