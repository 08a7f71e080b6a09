"""Cases that once gave wrong results: large sorts, cut archives, odd times, killed writes, rounding."""

import bz2
import datetime
import gzip
import io
import tarfile

import pytest
from pyspark.sql import functions as F

from linesmith.operators.keyed import read_table, write_version
from linesmith.operators.ordering import global_row_number
from linesmith.plans.traffic import traffic_import_rows
from linesmith.plans.weather.archives import archive_delivery_report, recompress_weather_files
from linesmith.plans.weather.yearly import percentage
from linesmith.sinks.binary import read_records, write_records
from linesmith.sinks.text import read_delimited, write_delimited
from linesmith.sources.archives import unpack_archives
from tests.helpers import write_tables


def test_positions_are_unique_in_a_large_sort(spark):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 50).alias("value"))
    out = global_row_number(rows, [F.col("key")]).agg(F.countDistinct("position"), F.min("position"), F.max("position"))
    assert tuple(out.first()) == (400_000, 1, 400_000)


def archive(members):
    """A made-up archive: gzip members in a bzip2 tar."""
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w") as tar:
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            packed = gzip.compress(data)
            info.size = len(packed)
            tar.addfile(info, io.BytesIO(packed))
    return out.getvalue()


@pytest.mark.parametrize("cut", [1, 10, 2000])
def test_a_cut_archive_is_unreadable(spark, cut):
    whole = bz2.compress(archive({f"1901/{i}.gz": b"%d\n" % i * 50 for i in range(400)}))
    rows = unpack_archives(spark.createDataFrame([("a", whole[:-cut])], "path string, content binary")).collect()
    assert [(r.readable, r.line) for r in rows] == [(False, None)]


def test_streams_end_to_end_and_odd_bytes_are_read(spark):
    plain = archive({"1901/a.gz": b"caf\xe9\nb\n"})
    content = bz2.compress(plain[:600]) + bz2.compress(plain[600:])
    rows = unpack_archives(spark.createDataFrame([("a", content)], "path string, content binary")).collect()
    assert sorted(r.line for r in rows) == ["b", "caf�"]


@pytest.mark.parametrize("codec", ["deflate", "snappy", "lz4", "bzip2"])
def test_empty_members_keep_their_file(spark, tmp_path, codec):
    content = bz2.compress(archive({"1901/a.gz": b"x\n", "1901/b.gz": b""}))
    spark.createDataFrame([("a", content)], "path string, content binary").withColumn(
        "modification_time", F.current_timestamp()
    ).withColumn("length", F.lit(1).cast("bigint")).write.parquet(str(tmp_path / "weather_archives.parquet"))
    recompress_weather_files(spark, str(tmp_path), codec, str(tmp_path / "out"))
    folders = [p for p in (tmp_path / "out").rglob("file=*") if p.is_dir()]
    assert len(folders) == 2 and spark.read.text(str(folders[0])).count() + spark.read.text(str(folders[1])).count() == 1


def test_a_time_in_microseconds_is_loaded(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {"traffic_lines": [("f", "1772323200000000\t13800000000\tap"), ("f", "x\t1\tap")]})
    rows = traffic_import_rows(spark.read.parquet(f"{folder}/traffic_lines.parquet")).where("ms is not null").collect()
    assert [r.row_key for r in rows] == ["13800000000:1772323200000000"]


def test_a_write_after_a_killed_one_succeeds(spark, tmp_path):
    root = str(tmp_path / "table")
    write_version(spark.range(3), root, ["id"])
    (tmp_path / "table" / "v=00000002").mkdir()
    write_version(spark.range(5), root, ["id"])
    assert read_table(spark, root, "id bigint").count() == 5


@pytest.mark.parametrize("part,whole,expected", [(1, 20_001, 0.0), (1, 20_000, 0.01), (1, 3, 33.33), (0, 0, None)])
def test_percentages_round_once(spark, part, whole, expected):
    row = spark.createDataFrame([(part, whole)], "part bigint, whole bigint").select(percentage(F.col("part"), F.col("whole")))
    assert row.first()[0] == expected


def test_a_name_keeps_its_tabs_in_written_text(spark, tmp_path):
    rows = [("1", "NORTH\tPIER\t", 5), ("2", "", None), ("3", "SOUTH", -7)]
    path = write_delimited(spark.createDataFrame(rows, "id string, name string, t int"), str(tmp_path / "out"))
    back = read_delimited(spark, path, "id string, name string, t int", free_text="name")
    assert sorted(map(tuple, back.collect())) == rows


def test_records_in_binary_files_come_back_unchanged(spark, tmp_path):
    moment = datetime.datetime(2001, 2, 3, 4, 5, 6, 789012)
    rows = [(1, None, moment, 1.5), (-(2**63), "", None, None), (2**63 - 1, "a\tb\r\nc ", moment.replace(year=1901), -0.0), (-7, "é語", moment, 2.0)]
    schema = "id bigint, text string, time timestamp, x double"
    path = write_records(spark.createDataFrame(rows, schema).coalesce(1), "id", str(tmp_path / "log"))
    assert sorted(map(tuple, read_records(spark, path, "id", schema).collect())) == sorted(rows)
    (part,) = (tmp_path / "log").glob("part-*")
    head = part.read_bytes()[:200]
    assert head.startswith(b"SEQ") and b"MapWritable\x01\x01" in head  # compressed, and in blocks


def test_the_delivery_report_takes_the_latest_readable_upload(spark, tmp_path):
    whole = bz2.compress(archive({"1901/a.gz": b"x\ny", "1901/b.gz": b"", "1901/c.gz": b"\n"}))
    older = bz2.compress(archive({"1901/a.gz": b"x\n"}))
    uploads = [("in/1901.tar.bz2", 1, older), ("in/1901-2.tar.bz2", 3, whole), ("in/1901-3.tar.bz2", 4, whole[:-1]), ("in/1902.tar.bz2", 2, b""), ("in/x1903", 2, older)]
    rows = [(path, datetime.datetime(2020, 1, day), len(content), content) for path, day, content in uploads]
    folder = write_tables(spark, tmp_path, {"archive_uploads": rows})
    found = archive_delivery_report(spark, folder, (1901, 1903), str(tmp_path / "out"))
    assert sorted(map(tuple, found.collect())) == [
        (1901, "complete", 3, "in/1901-2.tar.bz2", 3, 1, 3), (1902, "unreadable", 1, None, None, None, None), (1903, "missing", 0, None, None, None, None),
    ]
    assert {r.path for r in spark.read.parquet(str(tmp_path / "out" / "_unreadable")).collect()} == {"in/1901-3.tar.bz2", "in/1902.tar.bz2"}
