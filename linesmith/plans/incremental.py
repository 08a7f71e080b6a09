"""Jobs that fold new input batches into stored results, each batch exactly once.

Pending batches are found from the completion markers and applied one
step at a time: each step is one distributed job that folds its batches
(each batch's contribution kept apart where later steps need it), stores
the result, and only then marks its batches.  A step folds one batch by
default; folding several pending batches in one step gives the same stored
result as folding them one after another, in any order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.operators.incremental import batch_id, is_applied, mark_applied
from linesmith.operators.keyed import committed_versions, read_table, write_version
from linesmith.plans.listening import STATS_COLUMNS
from linesmith.session import work_path
from linesmith.sinks import fs
from linesmith.sinks.publish import attempt_path, publish
from linesmith.sources import weather as wx
from linesmith.sources.listening import parse_listens
from linesmith.sources.tables import read_raw

YEAR_MAX_SCHEMA = "year int, max_temperature int"
PAIRS_SCHEMA = "track_id int, user_id int, batch string"
SUMS_SCHEMA = "track_id int, listeners bigint, scrobbles bigint, radio_plays bigint, skips bigint, batch string"
# Up to this many pairs of a batch, about 20 MB, are sent to all tasks that read the earlier ones.
BROADCAST_PAIRS = 1_000_000
STATS_SCHEMA = "track_id int, listeners bigint, plays bigint, scrobbles bigint, radio_plays bigint, skips bigint"


def _load_of(source_file):
    return F.split(source_file, "/").getItem(1)


def load_folders(spark: SparkSession, data_dir: str) -> list[str]:
    """The distinct load folders (second path segment of source_file); only names reach the driver."""
    rows = read_raw(spark, data_dir, "weather_lines").select(_load_of(F.col("source_file")).alias("load"))
    return sorted(r.load for r in rows.where(F.col("load").isNotNull()).distinct().collect())


def merge_year_max(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Per year the larger of the stored and the new maximum; repeating a merge changes nothing."""
    return stored.unionByName(batch).groupBy("year").agg(F.max("max_temperature").alias("max_temperature"))


def apply_weather_loads(
    spark: SparkSession, data_dir: str, root: str, loads: Iterable[str], step_size: int = 1
) -> list[str]:
    """Merge the yearly maxima of every not-yet-applied load folder into the stored result.

    Loads are applied ``step_size`` at a time (one by default), storing the
    merged result and the markers after each step; a larger step catches up
    on a backlog in fewer jobs with the same result.  Returns the loads
    applied by this call.  A stop before the markers are written only means
    the same maxima are merged again, which changes nothing.
    """
    pending = sorted({ld for ld in loads if not is_applied(spark, root, ld)})
    for start in range(0, len(pending), step_size):
        _apply_weather_step(spark, data_dir, root, pending[start:start + step_size])
    return pending


def _apply_weather_step(spark: SparkSession, data_dir: str, root: str, pending: list[str]) -> None:
    lines = read_raw(spark, data_dir, "weather_lines").where(_load_of(F.col("source_file")).isin(pending))
    readings = wx.valid_readings(lines, ["year", "temperature"], dedupe=False).where(F.col("year").isNotNull())
    batch = readings.groupBy("year").agg(F.max("temperature").alias("max_temperature"))
    stored = read_table(spark, f"{root}/result", YEAR_MAX_SCHEMA)
    write_version(merge_year_max(stored, batch), f"{root}/result", ["year"])
    for ld in pending:
        mark_applied(spark, root, ld)


def incremental_max_temperature_by_year(
    spark: SparkSession, data_dir: str, root: str | None = None, loads: Iterable[str] | None = None,
    step_size: int = 1,
) -> DataFrame:
    """Fold load folders into a stored per-year maximum and return the stored result.

    ``loads`` picks the batches to apply now (default: every load folder).
    """
    root = root or work_path(spark, "incremental_yearly_max")
    apply_weather_loads(spark, data_dir, root, loads if loads is not None else load_folders(spark, data_dir), step_size)
    return read_table(spark, f"{root}/result", YEAR_MAX_SCHEMA)


def listen_files(spark: SparkSession, data_dir: str) -> list[str]:
    """The distinct listening files (the batch names); only names reach the driver."""
    rows = read_raw(spark, data_dir, "listen_lines").select("source_file").distinct()
    return sorted(r.source_file for r in rows.collect())


def _batch_col(source_file):
    return F.sha2(source_file, 256).substr(1, 32)


def apply_listen_files(
    spark: SparkSession, data_dir: str, root: str, files: Iterable[str], step_size: int = 1
) -> list[str]:
    """Store each pending file's new listener pairs and its sums as its own delta, then refresh the statistics.

    The deltas of all pending files are worked out together, in one pass over the input. Files are
    then applied ``step_size`` at a time (one by default), with the statistics stored and the files
    marked after each step, so a step's work doesn't grow with the input.

    A delta is moved into place by an atomic rename; a batch redone after a stop finds its delta
    already in place (complete, since renames are atomic) and keeps it.
    """
    pending = sorted({f for f in files if not is_applied(spark, root, f)})
    if pending:
        deltas = _listen_deltas(spark, data_dir, root, pending)
        for start in range(0, len(pending), step_size):
            _apply_listen_step(spark, root, pending[start:start + step_size], deltas)
    return pending


def _listen_deltas(spark: SparkSession, data_dir: str, root: str, pending: list[str]) -> str:
    """A folder with what each pending file adds to the ones before it: ``pairs`` and ``sums``, by batch."""
    raw = read_raw(spark, data_dir, "listen_lines").where(F.col("source_file").isin(pending))
    parsed = parse_listens(raw).withColumn("batch", _batch_col(F.col("source_file")))
    is_listen = F.col("listen_status") == "listen"
    # Files are published in this order, so a pair that several files hold is stored with the first of them.
    first = F.min(F.when(is_listen, F.col("source_file")))
    pairs = (
        parsed.groupBy("track_id", "user_id").agg(first.alias("_first")).where(F.col("_first").isNotNull())
        .select("track_id", "user_id", _batch_col(F.col("_first")).alias("batch"))
    )
    if fs.exists(spark, f"{root}/pairs"):
        pairs = _new_pairs(pairs, f"{root}/pairs")
    attempt = attempt_path(root)
    # Laid out by batch, so that the number of files stays near that of the batches.
    pairs.repartitionByRange("batch", "track_id", "user_id").write.partitionBy("batch").parquet(f"{attempt}/pairs")
    pairs = spark.read.schema(PAIRS_SCHEMA).parquet(f"{attempt}/pairs")
    if fs.exists(spark, f"{root}/pairs"):
        # A run that stopped halfway may have stored a pending file's pairs without its sums.
        stored = spark.read.schema(PAIRS_SCHEMA).parquet(f"{root}/pairs")
        pairs = pairs.unionByName(stored.where(F.col("batch").isin([batch_id(f) for f in pending])))
    valid_sum = F.col("sum_valid")

    def total(c):
        return F.sum(F.when(valid_sum, F.col(c).cast("bigint")))

    sums = (
        parsed.groupBy("batch", "track_id")
        .agg(total("scrobbles").alias("scrobbles"), total("radio").alias("radio_plays"), total("skip").alias("skips"),
             F.max(valid_sum).alias("_present"))
        .where(F.col("_present")).drop("_present")
    )
    listeners = pairs.groupBy("batch", "track_id").agg(F.count("*").alias("listeners"))
    sums = sums.join(listeners, ["batch", "track_id"], "full_outer")
    sums.repartitionByRange("batch", "track_id").write.partitionBy("batch").parquet(f"{attempt}/sums")
    return attempt


def _apply_listen_step(spark: SparkSession, root: str, pending: list[str], deltas: str) -> None:
    for name, schema in (("pairs", PAIRS_SCHEMA), ("sums", SUMS_SCHEMA)):
        for f in pending:
            src = f"{deltas}/{name}/batch={batch_id(f)}"
            if not fs.exists(spark, src):
                spark.createDataFrame([], schema).drop("batch").write.parquet(src)
            publish(spark, src, f"{root}/{name}/batch={batch_id(f)}")
    write_version(stats_from_deltas(spark, root), f"{root}/stats", ["track_id"])
    for f in pending:
        mark_applied(spark, root, f)


def _new_pairs(pairs: DataFrame, stored: str) -> DataFrame:
    """The pairs that no earlier batch has stored. Earlier pairs are read, but shuffled only for a very large batch."""
    spark = pairs.sparkSession
    path = work_path(spark, "batch-pairs")
    pairs.write.parquet(path)
    pairs = spark.read.schema(PAIRS_SCHEMA).parquet(path)
    sought = pairs.select("track_id", "user_id")
    if pairs.count() <= BROADCAST_PAIRS:
        sought = F.broadcast(sought)
    known = spark.read.schema(PAIRS_SCHEMA).parquet(stored).join(sought, ["track_id", "user_id"], "left_semi")
    return pairs.join(known, ["track_id", "user_id"], "left_anti")


def stats_from_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Track statistics over every stored delta: its new listeners and its totals, summed."""
    sums = spark.read.schema(SUMS_SCHEMA).parquet(f"{root}/sums")
    counts = ("listeners", "scrobbles", "radio_plays", "skips")
    stats = sums.groupBy("track_id").agg(*[F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(c) for c in counts])
    return stats.select("track_id", "listeners", (F.col("scrobbles") + F.col("radio_plays")).alias("plays"), *counts[1:])


def incremental_track_statistics(
    spark: SparkSession, data_dir: str, root: str | None = None, files: Iterable[str] | None = None,
    step_size: int = 1,
) -> DataFrame:
    """Apply listening files (default: all) to the stored statistics and return them."""
    root = root or work_path(spark, "incremental_tracks")
    apply_listen_files(spark, data_dir, root, files if files is not None else listen_files(spark, data_dir), step_size)
    if not committed_versions(spark, f"{root}/stats"):
        return spark.createDataFrame([], STATS_SCHEMA)
    return read_table(spark, f"{root}/stats", STATS_SCHEMA).select(*STATS_COLUMNS)
