"""Archive jobs: unpack uploaded yearly archives, recompress their members, and a resumable ingest."""

from __future__ import annotations

import bz2
import gzip
import hashlib
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.operators.ordering import segmented_prefix_sum
from linesmith.plans.weather.base import output_or_scratch
from linesmith.session import ensure_checkpoint_dir, work_path
from linesmith.sinks import fs
from linesmith.sinks.publish import fresh_output
from linesmith.sinks.text import read_lines
from linesmith.sources.archives import SUMMARY_SCHEMA, archive_lines, empty_members, summarise_archives, unpack_archives, unreadable_archives
from linesmith.sources.salvage import SALVAGE_SCHEMA, salvage_archives
from linesmith.sources.tables import read_raw

ARCHIVE_LINES_SCHEMA = "archive string, member string, line_no bigint, line string"
# A complete compressed stream of zero bytes per codec, for members without lines. The block
# codecs (lz4, snappy) write a block length of 0; for zstd it is an empty frame.
EMPTY_STREAMS = {
    "bzip2": bz2.compress(b""), "gzip": gzip.compress(b""), "deflate": zlib.compress(b""),
    "lz4": bytes(4), "snappy": bytes(4), "zstd": bytes.fromhex("28b52ffd2000010000"),
}
# File suffix of each codec Spark's text writer can use.
CODEC_SUFFIX = {"bzip2": ".bz2", "gzip": ".gz", "deflate": ".deflate", "lz4": ".lz4", "snappy": ".snappy", "zstd": ".zst"}


def archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "weather_archives")


def unpacked_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack every archive once and cut the lineage in the shared checkpoint folder."""
    ensure_checkpoint_dir(spark)
    return unpack_archives(archives(spark, data_dir)).checkpoint(eager=True)


def ingest_weather_archives(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Lines of every readable archive; one gzip text file per archive, unreadable archives reported.

    Writes ``<output>/lines/archive=<path>/`` (one gzip file each, lines in
    member and line order) and ``<output>/unreadable`` (archive, error).
    """
    path = output_or_scratch(spark, output, "archive_ingest")
    unpacked = unpacked_checkpoint(spark, data_dir)
    lines = archive_lines(unpacked)
    (
        lines.repartition("archive")
        .sortWithinPartitions("archive", "member", "line_no")
        .select("archive", "line")
        .write
        .option("compression", "gzip")
        .option("lineSep", "\n")
        .partitionBy("archive")
        .text(f"{path}/lines")
    )
    unreadable_archives(unpacked).write.parquet(f"{path}/unreadable")
    return lines


def recompress_weather_files(
    spark: SparkSession, data_dir: str, codec: str = "bzip2", output: str | None = None
) -> DataFrame:
    """Every member of every readable archive stored again with ``codec``, then read back.

    Each member goes to its own folder, named after the member with its
    ``.gz`` suffix replaced by the codec's, under its archive's folder.
    """
    suffix = CODEC_SUFFIX[codec]
    path = output_or_scratch(spark, output, "recompressed")
    unpacked = unpacked_checkpoint(spark, data_dir)
    lines = archive_lines(unpacked)
    target = F.regexp_replace(F.col("member"), r"\.gz\z", suffix)
    (
        lines.withColumn("file", target)
        .repartition("archive", "file")
        .sortWithinPartitions("archive", "file", "line_no")
        .select("archive", "file", "line")
        .write.option("compression", codec)
        .option("lineSep", "\n")
        .partitionBy("archive", "file")
        .text(path)
    )
    # Members without lines still get their (empty) file; only their names reach the driver.
    for row in empty_members(unpacked).collect():
        name = row.member[: -len(".gz")] + suffix if row.member.endswith(".gz") else row.member + suffix
        folder = f"{path}/archive={_escape(row.archive)}/file={_escape(name)}"
        fs.write_bytes(spark, f"{folder}/part-00000{suffix}", EMPTY_STREAMS[codec])
    return read_recompressed(spark, path, suffix)


def _escape(value: str) -> str:
    """Escape a partition value the way Spark names partition folders."""
    return "".join(c if c.isalnum() or c in "-_.~ " else f"%{ord(c):02X}" for c in value)


def read_recompressed(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Read recompressed members back with their line numbers (file order, numbered per split)."""
    raw = read_lines(spark, path).select(
        "value",
        F.col("archive"),
        F.col("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    numbered = segmented_prefix_sum(raw, ["archive", "file"], F.col("_block"), [F.col("_seq")], F.lit(1), "line_no")
    member = F.concat(F.regexp_replace(F.col("file"), f"{suffix.replace('.', '[.]')}\\z", ""), F.lit(".gz"))
    return numbered.select(
        "archive", member.alias("member"), (F.col("line_no") + 1).alias("line_no"), F.col("value").alias("line")
    )


def _archive_id(path: str) -> str:
    return hashlib.sha256(path.encode("utf-8")).hexdigest()[:32]


def resumable_ingest(spark: SparkSession, data_dir: str, root: str, batch_archives: int = 64) -> DataFrame:
    """Ingest archives so that a stop at any point and a rerun leave each archive's output exactly once.

    Per archive: its output is written inside a fresh staging folder,
    published by an atomic rename to ``done/<id>`` and then marked in
    ``_complete/<id>``.  A rerun skips marked archives, marks published but
    unmarked ones, and abandons unpublished staging folders.  New archives
    are picked up on the next run.  Unreadable archives are reported in
    ``_complete/<id>`` and give no lines.
    """
    table = archives(spark, data_dir).select("path")
    paths = [r.path for r in table.distinct().collect()]
    pending = []
    for p in paths:
        aid = _archive_id(p)
        if fs.exists(spark, f"{root}/_complete/{aid}"):
            continue
        if fs.exists(spark, f"{root}/done/{aid}/_SUCCESS"):
            fs.write_marker(spark, f"{root}/_complete/{aid}", f"{p}\tok")
            continue
        pending.append(p)
    ensure_checkpoint_dir(spark)
    for start in range(0, len(pending), batch_archives):
        batch = pending[start:start + batch_archives]
        chunk = archives(spark, data_dir).where(F.col("path").isin(batch))
        unpacked = unpack_archives(chunk).checkpoint(eager=True)
        staging = f"{root}/_staging/{uuid.uuid4().hex}"
        archive_lines(unpacked).withColumn("aid", F.sha2(F.col("archive"), 256).substr(1, 32)).write.mode(
            "errorifexists"
        ).partitionBy("aid").parquet(staging)
        bad = {r.archive: r.error for r in unreadable_archives(unpacked).collect()}
        for p in batch:
            aid = _archive_id(p)
            if p in bad:
                fs.write_marker(spark, f"{root}/_complete/{aid}", f"{p}\tunreadable\t{bad[p]}")
                continue
            src = f"{staging}/aid={aid}"
            if not fs.exists(spark, src):
                spark.createDataFrame([], "archive string, member string, line_no bigint, line string").write.parquet(src)
            else:
                fs.write_marker(spark, f"{src}/_SUCCESS")
            fs.rename(spark, src, f"{root}/done/{aid}")
            fs.write_marker(spark, f"{root}/_complete/{aid}", f"{p}\tok")
    return spark.read.schema(ARCHIVE_LINES_SCHEMA).parquet(f"{root}/done/*")


def resumable_archive_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run or continue the resumable ingest into ``root`` (a fresh folder by default) and return every ingested line."""
    return resumable_ingest(spark, data_dir, root or work_path(spark, "resumable_archives"))


def archive_delivery_report(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = (1901, 2000), output: str | None = None
) -> DataFrame:
    """For every expected year, whether a readable archive has been uploaded, and what the latest one holds.

    An upload belongs to the year that its file name starts with. The report is stored at ``output``, with
    the path and the error of every unreadable upload in the folder ``_unreadable``, which Spark's readers skip.
    """
    uploads = read_raw(spark, data_dir, "archive_uploads")
    scratch = work_path(spark, "upload-summaries")
    summarise_archives(uploads).write.parquet(scratch)
    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(scratch)
    year = F.regexp_extract("path", r"(?:^|/)([0-9]{4})[^/]*\z", 1).try_cast("int").alias("year")
    held = F.struct("path", "members", "empty_members", "lines")
    latest = F.max_by(F.when(F.col("error").isNull(), held), F.when(F.col("error").isNull(), F.struct("modification_time", "path")))
    found = summaries.join(uploads.select("path", "modification_time"), "path").groupBy(year).agg(
        F.count("*").alias("uploads"), latest.alias("best")
    )
    expected = spark.range(years[0], years[1] + 1).select(F.col("id").cast("int").alias("year"))
    status = F.when(F.col("best").isNotNull(), "complete").when(F.col("uploads") > 0, "unreadable").otherwise("missing")
    report = expected.join(found, "year", "left").select(
        "year", status.alias("status"), F.coalesce("uploads", F.lit(0)).alias("uploads"), F.col("best.path").alias("archive"),
        "best.members", "best.empty_members", "best.lines",
    )
    path = fresh_output(spark, output, "delivery_report")
    report.write.parquet(path)
    summaries.where("error is not null").select("path", "error").write.parquet(f"{path}/_unreadable")
    fs.remove_own(spark, scratch)
    return spark.read.schema(report.schema).parquet(path)


def salvage_damaged_archives(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Recover the lines that can still be read from uploads that are damaged or cut short, and count them by member.

    The lines go to ``<output>/lines``, one gzip text file for each upload; the paths of uploads from which
    nothing could be recovered go to ``<output>/lost``.
    """
    path, scratch = fresh_output(spark, output, "salvaged_archives"), work_path(spark, "salvaged-rows")
    salvage_archives(read_raw(spark, data_dir, "archive_uploads")).write.parquet(scratch)
    found = spark.read.schema(SALVAGE_SCHEMA).parquet(scratch)
    found.where("line_no > 0").repartition("path").sortWithinPartitions("path", "member_no", "line_no").select(
        F.col("path").alias("upload"), "line"
    ).write.option("compression", "gzip").option("lineSep", "\n").partitionBy("upload").text(f"{path}/lines")
    found.where("member_no is null").select("path").write.parquet(f"{path}/lost")
    members = found.where("member_no is not null").groupBy("path", "member_no", "member", "complete")
    return members.agg(F.count_if(F.col("line_no") > 0).alias("lines"))
