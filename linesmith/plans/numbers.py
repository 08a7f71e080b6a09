"""Integer jobs: pair sorting and grouping, positional joins, maxima and top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.functions.strings import field, split_keep_all, strict_int
from linesmith.operators.ordering import global_row_number
from linesmith.session import work_path
from linesmith.sinks.publish import fresh_output
from linesmith.sinks.text import read_delimited, write_delimited
from linesmith.sources.numbers import parse_numbers, parse_pairs
from linesmith.sources.tables import read_raw


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_pairs(read_raw(spark, data_dir, "pair_lines"))


def rejected_pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pair lines that are not two 64-bit integers."""
    return pairs(spark, data_dir).agg(F.count_if(~F.col("valid")).alias("rejected"))


PAIRS_SQL = """
WITH fields AS (SELECT string_split(line, chr(9)) AS f FROM pair_lines),
pairs AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS first,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS second
  FROM fields
), valid_pairs AS (SELECT first, second FROM pairs WHERE first IS NOT NULL AND second IS NOT NULL)
"""


def sorted_distinct_pairs(spark: SparkSession, data_dir: str, first_descending: bool = False) -> DataFrame:
    distinct = pairs(spark, data_dir).where("valid").select("first", "second").distinct()
    order = [F.col("first").desc() if first_descending else F.col("first").asc(), F.col("second").asc()]
    return global_row_number(distinct, order, "position")


def sort_pairs(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Distinct pairs ascending on (first, second) with their 1-based position, written as text.

    The sort is a range-partitioned total order: positions come from
    per-partition counts, so no task ever holds all pairs.
    """
    result = sorted_distinct_pairs(spark, data_dir)
    path = write_delimited(result.orderBy("position"), fresh_output(spark, output, "sort_pairs"))
    return read_delimited(spark, path, "first bigint, second bigint, position bigint")


SORT_PAIRS_SQL = PAIRS_SQL + """
SELECT first, second, row_number() OVER (ORDER BY first, second) AS position FROM (SELECT DISTINCT * FROM valid_pairs)
"""


def sort_pairs_mixed_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pairs ordered by first descending then second ascending, with positions."""
    return sorted_distinct_pairs(spark, data_dir, first_descending=True)


SORT_PAIRS_MIXED_DIRECTION_SQL = PAIRS_SQL + """
SELECT first, second, row_number() OVER (ORDER BY first DESC, second) AS position
FROM (SELECT DISTINCT * FROM valid_pairs)
"""


def group_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest second value per first value, compared as 64-bit numbers."""
    return pairs(spark, data_dir).where("valid").groupBy("first").agg(F.min("second").alias("min_second"))


GROUP_MIN_SQL = PAIRS_SQL + "SELECT first, min(second) AS min_second FROM valid_pairs GROUP BY first"


def join_pairs_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of the pair lines with themselves: left field 0 equals right field 1, as exact text.

    A many-to-many equi-join; repeated rows multiply.  Spark shuffles both
    sides on the key; adaptive execution splits a hot key's partition.
    """
    raw = read_raw(spark, data_dir, "pair_lines")
    f = split_keep_all(F.col("line"), "\t")
    left = raw.select(field(f, 0).alias("a_0"), field(f, 1).alias("a_1")).where(F.col("a_0").isNotNull())
    right = raw.select(field(f, 0).alias("b_0"), field(f, 1).alias("b_1")).where(F.col("b_1").isNotNull())
    return left.join(right, F.col("a_0") == F.col("b_1"), "inner").select("a_0", "a_1", "b_0", "b_1")


JOIN_PAIRS_POSITIONAL_SQL = """
WITH s AS (SELECT string_split(line, chr(9)) AS f FROM pair_lines)
SELECT a.f[1] AS a_0, a.f[2] AS a_1, b.f[1] AS b_0, b.f[2] AS b_1
FROM s a JOIN s b ON a.f[1] = b.f[2]
"""


def numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_numbers(read_raw(spark, data_dir, "number_lines"))


def invalid_number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines that are not a signed 64-bit integer."""
    return numbers(spark, data_dir).agg(F.count_if(F.col("value").isNull()).alias("invalid"))


NUMBERS_SQL = """
WITH numbers AS (
  SELECT CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS BIGINT) END AS value FROM number_lines
)
"""


def global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest valid number, NULL when there is none."""
    return numbers(spark, data_dir).agg(F.max("value").alias("max_value"))


GLOBAL_MAX_SQL = NUMBERS_SQL + "SELECT max(value) AS max_value FROM numbers"


def top_k_numbers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k largest values, duplicates kept, ranked 1..k; a per-partition top-k merged once."""
    top = numbers(spark, data_dir).where(F.col("value").isNotNull()).orderBy(F.col("value").desc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("value").desc())).cast("int").alias("rank"), "value")


TOP_K_NUMBERS_SQL = NUMBERS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY value DESC) AS INTEGER) AS rank, value
FROM numbers WHERE value IS NOT NULL ORDER BY value DESC LIMIT 100
"""


def warehouse_table_scan(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Register the number lines as a warehouse table, then ``SELECT *`` reading the line as an int.

    The table is a Parquet copy in the shared work folder registered in the
    session catalog; the query is plain SQL over it.
    """
    name = table or "number_lines_warehouse"
    path = work_path(spark, name)
    read_raw(spark, data_dir, "number_lines").select("line", "source_file").write.parquet(path)
    spark.read.parquet(path).createOrReplaceTempView(name)
    return spark.table(name).select(strict_int(F.col("line")).alias("value"), "line", "source_file")


WAREHOUSE_TABLE_SCAN_SQL = """
SELECT CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INTEGER) END AS value, line, source_file
FROM number_lines
"""
