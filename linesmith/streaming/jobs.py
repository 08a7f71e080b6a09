"""Streaming jobs.  Each runs until the data available now is processed (``availableNow``) and can be
started again on the same folder at any time: progress and operator state live in the checkpoint
under ``<root>/checkpoint``, and every sink write is keyed by micro-batch id, so a replayed batch
after a stop never counts twice.

``max_files_per_trigger`` caps the files taken into one micro-batch, so a large backlog is
worked off in bounded batches.  A scheduler can run the same functions with a processing-time
trigger instead; the results are the same once all rows have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.operators.keyed import read_table, replace_keys_for_batch
from linesmith.session import work_path
from linesmith.sinks import fs
from linesmith.sinks.publish import attempt_path, publish
from linesmith.sources import weather as wx
from linesmith.sources.listening import parse_listens
from linesmith.sources.traffic import parse_traffic
from linesmith.streaming.sources import read_stream

YEAR_MAX_SCHEMA = "year int, max_temperature int"
TOTALS_SCHEMA = "msisdn string, up_packets bigint, down_packets bigint, up_bytes bigint, down_bytes bigint"
SUMS_SCHEMA = "track_id int, scrobbles bigint, radio_plays bigint, skips bigint"
LISTENERS_SCHEMA = "track_id int, listeners bigint"


def _run(query_df: DataFrame, checkpoint: str, sink, output_mode: str = "update") -> None:
    q = (
        query_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _keyed_sink(root: str, key: list[str], schema: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        replace_keys_for_batch(batch, root, key, batch_id, schema)

    return sink


def streaming_max_temperature_by_year(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the yearly maximum valid temperature current as weather lines arrive.

    The per-year maximum is streaming aggregation state; no watermark is
    set, so a reading arriving any time later still updates its year.
    Copies of a line cannot change a maximum.
    """
    root = root or work_path(spark, "streaming_yearly_max")
    lines = read_stream(spark, data_dir, "weather_lines", max_files_per_trigger)
    readings = wx.valid_readings(lines, ["year", "temperature"], dedupe=False).where(F.col("year").isNotNull())
    yearly = readings.groupBy("year").agg(F.max("temperature").alias("max_temperature"))
    _run(yearly, f"{root}/checkpoint", _keyed_sink(f"{root}/result", ["year"], YEAR_MAX_SCHEMA))
    return read_table(spark, f"{root}/result", YEAR_MAX_SCHEMA)


def streaming_traffic_totals(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Maintain per-subscriber totals as traffic lines arrive; every arriving row counts exactly once."""
    root = root or work_path(spark, "streaming_traffic")
    records = parse_traffic(read_stream(spark, data_dir, "traffic_lines", max_files_per_trigger))
    usable = F.col("usable")
    counts = ("up_packets", "down_packets", "up_bytes", "down_bytes")
    totals = (
        records.groupBy("msisdn")
        .agg(*[F.sum(F.when(usable, F.col(c))).alias(c) for c in counts], F.max(usable).alias("_present"))
        .where(F.col("_present"))
        .select("msisdn", *counts)
    )
    _run(totals, f"{root}/checkpoint", _keyed_sink(f"{root}/result", ["msisdn"], TOTALS_SCHEMA))
    return read_table(spark, f"{root}/result", TOTALS_SCHEMA)


def streaming_track_statistics(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep track statistics current as listening lines arrive.

    Two stateful streams: sums per track, and listeners per track counted
    over (track, user) pairs deduplicated in state across the whole
    stream.  The statistics are the two result tables joined.
    """
    root = root or work_path(spark, "streaming_tracks")
    parsed = parse_listens(read_stream(spark, data_dir, "listen_lines", max_files_per_trigger))
    sums = parsed.where(F.col("sum_valid")).groupBy("track_id").agg(
        F.sum(F.col("scrobbles").cast("bigint")).alias("scrobbles"),
        F.sum(F.col("radio").cast("bigint")).alias("radio_plays"),
        F.sum(F.col("skip").cast("bigint")).alias("skips"),
    )
    listeners = (
        parsed.where(F.col("listen_status") == "listen")
        .select("track_id", "user_id")
        .dropDuplicates(["track_id", "user_id"])
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("listeners"))
    )
    _run(sums, f"{root}/checkpoint-sums", _keyed_sink(f"{root}/sums", ["track_id"], SUMS_SCHEMA))
    _run(listeners, f"{root}/checkpoint-listeners", _keyed_sink(f"{root}/listeners", ["track_id"], LISTENERS_SCHEMA))
    s = read_table(spark, f"{root}/sums", SUMS_SCHEMA)
    li = read_table(spark, f"{root}/listeners", LISTENERS_SCHEMA)
    joined = li.join(s, "track_id", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "track_id",
        F.coalesce("listeners", zero).alias("listeners"),
        (F.coalesce("scrobbles", zero) + F.coalesce("radio_plays", zero)).alias("plays"),
        F.coalesce("scrobbles", zero).alias("scrobbles"),
        F.coalesce("radio_plays", zero).alias("radio_plays"),
        F.coalesce("skips", zero).alias("skips"),
    )


def streaming_observation_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Continuously type arriving weather lines into the observation table; malformed lines also go to quarantine.

    Line keys seen before are dropped using streaming deduplication state,
    so a line arriving twice is written once.  Each micro-batch is written
    in a private attempt folder and moved to its ``batch_id=<n>`` folder by
    an atomic rename; a replayed batch whose folder is in place is skipped.
    """
    root = root or work_path(spark, "streaming_observations")
    parsed = wx.parse_observations(read_stream(spark, data_dir, "weather_lines", max_files_per_trigger))
    unique = parsed.dropDuplicates(["source_file", "line_no"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        table = f"{root}/table/batch_id={batch_id}"
        if fs.exists(spark, table):
            return
        batch.persist()
        attempt = attempt_path(root)
        batch.write.parquet(f"{attempt}/table")
        batch.where(F.col("status") == "malformed").write.parquet(f"{attempt}/quarantine")
        batch.unpersist()
        publish(spark, f"{attempt}/quarantine", f"{root}/quarantine/batch_id={batch_id}")
        publish(spark, f"{attempt}/table", table)

    _run(unique, f"{root}/checkpoint", sink, output_mode="append")
    return read_observation_table(spark, f"{root}/table")


def read_observation_table(spark: SparkSession, path: str) -> DataFrame:
    if not fs.exists(spark, path):
        return spark.createDataFrame([], _observation_schema())
    return spark.read.parquet(path).select(*wx.OBSERVATION_COLUMNS)


def _observation_schema() -> str:
    return (
        "source_file string, line_no bigint, station_id string, usaf string, wban string, obs_time timestamp, "
        "year int, temperature int, quality string, status string, line string"
    )
