"""Archives built in memory, streams restarted mid-way, and batch-by-batch folds."""

import datetime
import gzip
import io
import os
import tarfile

import pytest
from pyspark.sql import functions as F

from linesmith.plans import incremental, listening, traffic
from linesmith.plans.weather import archives, yearly
from linesmith.sources.tables import read_raw
from linesmith.streaming import jobs
from tests.helpers import write_tables


def _archive(members):
    """A bzip2 tar of gzip members, as uploaded (made up for tests)."""
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:bz2") as tar:
        for name, text in members:
            data = gzip.compress(text.encode("utf-8")) if text is not None else b""
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def _archive_rows():
    now = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    good = _archive([("1950/a-1950.gz", "l1\nl2\r\nl3"), ("1950/b-1950.gz", None), ("1950/c-1950.gz", "x\n")])
    broken = _archive([("1951/a-1951.gz", "z\n" * 1000)])[:-40]
    return [
        ("ncdc-archives/l0/1950.tar.bz2", now, len(good), bytearray(good)),
        ("ncdc-archives/l0/1951.tar.bz2", now, len(broken), bytearray(broken)),
    ]


EXPECTED_LINES = [
    ("ncdc-archives/l0/1950.tar.bz2", "1950/a-1950.gz", 1, "l1"),
    ("ncdc-archives/l0/1950.tar.bz2", "1950/a-1950.gz", 2, "l2\r"),
    ("ncdc-archives/l0/1950.tar.bz2", "1950/a-1950.gz", 3, "l3"),
    ("ncdc-archives/l0/1950.tar.bz2", "1950/c-1950.gz", 1, "x"),
]


def test_archive_ingest_and_recompress(spark, tmp_path):
    d = write_tables(spark, tmp_path, {"weather_archives": _archive_rows()})
    out = str(tmp_path / "out")
    got = sorted(tuple(r) for r in archives.ingest_weather_archives(spark, d, out).collect())
    assert got == EXPECTED_LINES
    bad = spark.read.parquet(f"{out}/unreadable").collect()
    assert [r.archive for r in bad] == ["ncdc-archives/l0/1951.tar.bz2"]
    gz = [f for root, _, fs in os.walk(f"{out}/lines") for f in fs if f.endswith(".gz")]
    assert len(gz) == 1
    rec = sorted(tuple(r) for r in archives.recompress_weather_files(spark, d, "bzip2", str(tmp_path / "bz")).collect())
    assert rec == EXPECTED_LINES
    files = [os.path.join(root, f) for root, _, fs in os.walk(tmp_path / "bz") for f in fs if f.endswith(".bz2")]
    folders = sorted(os.path.basename(os.path.dirname(f)) for f in files)
    assert folders == ["file=1950%2Fa-1950.bz2", "file=1950%2Fb-1950.bz2", "file=1950%2Fc-1950.bz2"]


def test_resumable_ingest_after_stop_and_rerun(spark, tmp_path):
    rows = _archive_rows()
    root = str(tmp_path / "resume")
    d1 = write_tables(spark, tmp_path / "first", {"weather_archives": rows[:1]})
    assert archives.resumable_ingest(spark, d1, root).count() == 4
    # An interrupted earlier attempt left a staging folder behind; it must be ignored.
    os.makedirs(os.path.join(root, "_staging", "abandoned", "aid=x"))
    d2 = write_tables(spark, tmp_path / "second", {"weather_archives": rows})
    got = sorted(tuple(r) for r in archives.resumable_ingest(spark, d2, root).collect())
    assert got == EXPECTED_LINES
    again = sorted(tuple(r) for r in archives.resumable_ingest(spark, d2, root).collect())
    assert again == EXPECTED_LINES


def _split_table(spark, src_dir, name, folder, parts):
    """Copy a table into ``folder/<name>.parquet/`` as ``parts`` files, to arrive one by one."""
    df = read_raw(spark, src_dir, name)
    pieces = df.randomSplit([1.0] * parts, seed=3)
    target = os.path.join(folder, f"{name}.parquet")
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(str(folder), "staging", str(i)))
    return target, pieces


def _arrive(spark, folder, name, i):
    import glob
    import shutil

    src = glob.glob(os.path.join(str(folder), "staging", str(i), "*.parquet"))[0]
    dst_dir = os.path.join(str(folder), f"{name}.parquet")
    os.makedirs(dst_dir, exist_ok=True)
    shutil.copy(src, os.path.join(dst_dir, f"part-{i:05d}.parquet"))


def test_streams_restart_without_loss_or_double_counting(spark, small_dir, tmp_path):
    for name, job, batch_job in [
        ("listen_lines", jobs.streaming_track_statistics, listening.track_statistics),
        ("traffic_lines", jobs.streaming_traffic_totals, traffic.traffic_totals),
        ("weather_lines", jobs.streaming_max_temperature_by_year, yearly.max_temperature_by_year),
    ]:
        folder = tmp_path / name
        _split_table(spark, small_dir, name, folder, 3)
        root = str(tmp_path / f"{name}-state")
        _arrive(spark, folder, name, 0)
        job(spark, str(folder), root)
        _arrive(spark, folder, name, 1)
        _arrive(spark, folder, name, 2)
        got = sorted(tuple(r) for r in job(spark, str(folder), root).collect())
        again = sorted(tuple(r) for r in job(spark, str(folder), root).collect())
        expected = sorted(tuple(r) for r in batch_job(spark, small_dir).collect())
        assert got == expected, name
        assert again == expected, name


def test_streaming_ingest_drops_repeated_lines(spark, small_dir, tmp_path):
    from linesmith.plans.weather import records

    folder = tmp_path / "w"
    os.makedirs(folder / "weather_lines.parquet")
    raw = read_raw(spark, small_dir, "weather_lines")
    raw.coalesce(1).write.mode("overwrite").parquet(str(tmp_path / "a"))
    raw.limit(50).coalesce(1).write.mode("overwrite").parquet(str(tmp_path / "b"))
    root = str(tmp_path / "state")
    import glob
    import shutil

    shutil.copy(glob.glob(str(tmp_path / "a" / "*.parquet"))[0], folder / "weather_lines.parquet" / "part-0.parquet")
    jobs.streaming_observation_ingest(spark, str(folder), root)
    shutil.copy(glob.glob(str(tmp_path / "b" / "*.parquet"))[0], folder / "weather_lines.parquet" / "part-1.parquet")
    got = jobs.streaming_observation_ingest(spark, str(folder), root)
    expected = records.ingest_observations(spark, small_dir)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())
    quarantine = spark.read.parquet(f"{root}/quarantine")
    assert quarantine.count() == expected.where(F.col("status") == "malformed").count()


def test_incremental_folds_in_any_order_once(spark, tmp_path):
    now = "ncdc/{}/1950/x-1950.gz"
    from tests.helpers import weather_line

    rows = [
        (now.format("loadA"), 1, weather_line(when="195001010000", temp="+0100")),
        (now.format("loadB"), 1, weather_line(when="195001020000", temp="+0200")),
        (now.format("loadB"), 2, weather_line(when="195101020000", temp="-0200")),
        (now.format("loadC"), 1, weather_line(when="195101030000", temp="-0300")),
    ]
    d = write_tables(spark, tmp_path, {"weather_lines": rows})
    for order in (["loadA", "loadB", "loadC"], ["loadC", "loadB", "loadA"]):
        root = str(tmp_path / "-".join(order))
        for i, load in enumerate(order):
            incremental.incremental_max_temperature_by_year(spark, d, root, loads=[load])
        incremental.incremental_max_temperature_by_year(spark, d, root, loads=["loadB"])
        got = sorted(tuple(r) for r in incremental.incremental_max_temperature_by_year(spark, d, root, loads=[]).collect())
        assert got == [(1950, 200), (1951, -200)]


def test_incremental_track_statistics_after_each_batch(spark, tmp_path):
    lines = [("p0", "1 10 1 0 0"), ("p0", "2 10 1 0 1"), ("p1", "1 10 0 1 0"), ("p1", "3 11 1 0 0"), ("p2", "1 11 0 0 1")]
    d = write_tables(spark, tmp_path, {"listen_lines": lines})
    root = str(tmp_path / "state")
    seen = []
    for f in ["p1", "p0", "p2"]:
        seen.append(f)
        got = sorted(tuple(r) for r in incremental.incremental_track_statistics(spark, d, root, files=[f]).collect())
        sub = write_tables(spark, tmp_path / ("sub" + "".join(seen)), {"listen_lines": [r for r in lines if r[0] in seen]})
        assert got == sorted(tuple(r) for r in listening.track_statistics(spark, sub).collect())
    again = incremental.incremental_track_statistics(spark, d, root, files=["p0"])
    assert sorted(tuple(r) for r in again.collect()) == got
    # Each listener of a track is stored once, however many files hold it.
    assert spark.read.parquet(f"{root}/pairs").count() == sum(r[1] for r in got)
    together = incremental.incremental_track_statistics(spark, d, str(tmp_path / "together"), step_size=3)
    assert sorted(tuple(r) for r in together.collect()) == got


def test_many_listening_files_are_read_in_one_pass(spark, tmp_path, monkeypatch):
    lines = [(f"p{n}", f"{user} {n % 2} 1 0 1") for n in range(5) for user in (1, n)]
    folder, reads = write_tables(spark, tmp_path, {"listen_lines": lines}), []
    read_raw = incremental.read_raw
    monkeypatch.setattr(incremental, "read_raw", lambda *args: reads.append(args) or read_raw(*args))
    root, publish = str(tmp_path / "state"), incremental.publish

    def stopped(spark, source, target):
        if "/sums/" in target:
            raise InterruptedError
        return publish(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "publish", stopped)
        incremental.incremental_track_statistics(spark, folder, root)
    reads.clear()
    found = incremental.incremental_track_statistics(spark, folder, root)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, listening.track_statistics(spark, folder).collect()))
    assert len(reads) == 2  # the names of the files, then their lines
    assert len(incremental.committed_versions(spark, f"{root}/stats")) == 5
