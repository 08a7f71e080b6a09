"""File-level jobs: path selection, whole-file reading, byte offsets, packing and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.functions.strings import glob_to_regex
from linesmith.operators.ordering import global_row_number, segmented_prefix_sum
from linesmith.sinks.publish import fresh_output
from linesmith.sinks.text import read_parts
from linesmith.sources import weather as wx
from linesmith.sources.tables import read_raw

# Lines of one file are numbered in chunks of this many line numbers, so a
# very large file is spread over many tasks.
LINE_CHUNK = 65_536

DISTINCT_WEATHER_SQL = "WITH lines AS (SELECT DISTINCT source_file, line_no, line FROM weather_lines)\n"


def scan_glob_years(spark: SparkSession, data_dir: str, pattern: str = "ncdc/*/{1949,1950}/*") -> DataFrame:
    """Distinct lines of files whose whole path matches a glob (``*``, ``?``, ``{a,b}``)."""
    raw = read_raw(spark, data_dir, "weather_lines")
    return wx.distinct_lines(raw.where(F.col("source_file").rlike(glob_to_regex(pattern))))


SCAN_GLOB_YEARS_SQL = DISTINCT_WEATHER_SQL + """
SELECT * FROM lines WHERE regexp_full_match(source_file, 'ncdc/[^/]*/(1949|1950)/[^/]*')
"""


def scan_excluding_paths(spark: SparkSession, data_dir: str, regex: str = ".*/1950/.*") -> DataFrame:
    """Distinct lines of every file except those whose entire path matches ``regex``."""
    raw = read_raw(spark, data_dir, "weather_lines")
    return wx.distinct_lines(raw.where(~F.col("source_file").rlike(f"^(?:{regex})\\z")))


SCAN_EXCLUDING_PATHS_SQL = DISTINCT_WEATHER_SQL + """
SELECT * FROM lines WHERE NOT regexp_full_match(source_file, '.*/1950/.*')
"""


def scan_unsplit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line with its 1-based place among its file's lines in line_no order.

    Same result as reading each file whole in one task, computed as a
    chunked prefix count so a large file is never a single task.
    """
    # Dealt out by file and chunk, copies of a line meet where lines are numbered, so the lines move once for both.
    lines = read_raw(spark, data_dir, "weather_lines").withColumn("_of", F.floor(F.col("line_no") / LINE_CHUNK))
    numbered = segmented_prefix_sum(
        wx.distinct_lines(lines.repartition("source_file", "_of"), ["source_file", "_of", "line_no"]),
        ["source_file"], F.col("_of"), [F.col("line_no")], F.lit(1), "position", slim=wx.distinct_lines(lines.drop("line")),
    )
    return numbered.select("source_file", "line_no", (F.col("position") + 1).alias("position"), "line")


SCAN_UNSPLIT_FILES_SQL = DISTINCT_WEATHER_SQL + """
SELECT source_file, line_no, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS position, line FROM lines
"""


def scan_with_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line keyed by its byte offset in its file, in offset order, with its position.

    Offsets are a chunked prefix sum of UTF-8 lengths plus one newline; the
    global order is a range sort numbered per sorted partition.
    """
    # Dealt out by file and chunk, copies of a line meet where offsets are added up, so the lines move once for both.
    size = F.octet_length("line").cast("bigint") + 1
    lines = read_raw(spark, data_dir, "weather_lines").withColumn("_of", F.floor(F.col("line_no") / LINE_CHUNK)).withColumn("_size", size)
    lines, key = lines.repartition("source_file", "_of"), ["source_file", "_of", "line_no"]
    with_offsets = segmented_prefix_sum(
        wx.distinct_lines(lines, key), ["source_file"], F.col("_of"), [F.col("line_no")], F.col("_size"), "offset",
        slim=wx.distinct_lines(lines.drop("line"), key),
    )
    ordered = global_row_number(with_offsets, [F.col("offset"), F.col("source_file"), F.col("line_no")], "position")
    return ordered.select("source_file", "line_no", "offset", "line", "position")


SCAN_WITH_OFFSETS_SQL = DISTINCT_WEATHER_SQL + """
, offsets AS (
  SELECT source_file, line_no, line,
    coalesce(sum(octet_length(encode(line)) + 1) OVER (PARTITION BY source_file ORDER BY line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS "offset"
  FROM lines
)
SELECT source_file, line_no, CAST("offset" AS BIGINT) AS "offset", line,
       row_number() OVER (ORDER BY "offset", source_file, line_no) AS position
FROM offsets
"""


def pack_small_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One record per climate file: its name and exact bytes (distinct lines in order, each plus ``\\n``).

    A record per file is the point of the job, so each file's lines meet in
    one row; the records are written as a Parquet table of (name, bytes).
    """
    lines = wx.distinct_lines(read_raw(spark, data_dir, "climate_lines"))
    files = lines.groupBy("source_file").agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("ls"))
    packed = files.select(
        F.col("source_file").alias("file_name"),
        F.encode(F.concat_ws("", F.transform("ls", lambda x: F.concat(x["line"], F.lit("\n")))), "UTF-8").alias("content"),
    )
    path = fresh_output(spark, output, "packed_files")
    packed.write.parquet(path)
    return spark.read.parquet(path)


PACK_SMALL_FILES_SQL = """
WITH lines AS (SELECT DISTINCT source_file, line_no, line FROM climate_lines)
SELECT source_file AS file_name, encode(string_agg(line || chr(10), '' ORDER BY line_no)) AS content
FROM lines GROUP BY source_file
"""


def compact_small_text_files(spark: SparkSession, data_dir: str, n: int = 4, output: str | None = None) -> DataFrame:
    """Write every word line once into n text files, each source file whole, contiguous and in order."""
    lines = read_raw(spark, data_dir, "text_lines").dropDuplicates(["source_file", "line_no"])
    laid = lines.repartition(n, "source_file").sortWithinPartitions("source_file", "line_no").select("line")
    path = fresh_output(spark, output, "compacted")
    laid.write.option("lineSep", "\n").text(path)
    return read_parts(spark, path).select("part", "position_in_part", F.col("value").alias("line"))
