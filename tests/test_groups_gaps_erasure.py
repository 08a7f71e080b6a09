"""Climate groups, estimates of missing temperatures and erasure of users. All rows are made up for the tests."""

import math
import random

from linesmith.plans.erasure import erase_listeners
from linesmith.plans.weather.gaps import estimate_missing_temperatures
from linesmith.plans.weather.groups import climate_groups, group_courses
from linesmith.sinks import fs
from tests.helpers import weather_line, write_tables

COURSES = "station_id string, course array<double>"


def test_no_station_is_nearer_to_another_group(spark):
    rng = random.Random(3)
    courses = {f"s{i}": [rng.choice([0, 100, 250]) + 80 * math.sin(m / 2) + rng.gauss(0, 20) for m in range(12)] for i in range(200)}
    table = spark.createDataFrame(list(courses.items()), COURSES)
    found = {r.station_id: r for r in group_courses(table, 6).collect()}
    members = {}
    for station, row in found.items():
        members.setdefault(row.group_no, []).append(courses[station])
    assert found.keys() == courses.keys() and sorted(members) == [1, 2, 3, 4, 5, 6]
    means = {g: [sum(x) / len(m) for x in zip(*m)] for g, m in members.items()}
    for station, row in found.items():
        assert abs(row.distance - math.dist(courses[station], means[row.group_no])) < 1e-6
        assert row.distance <= min(math.dist(courses[station], m) for m in means.values()) * (1 + 1e-6)


def test_few_different_courses_make_few_groups(spark):
    table = spark.createDataFrame([(f"s{i}", [float(i % 3)] * 12) for i in range(9)], COURSES)
    found = group_courses(table).collect()
    assert {r.group_no for r in found} == {1, 2, 3} and all(r.distance == 0 for r in found)
    assert group_courses(table.where("false")).count() == 0


def test_groups_of_given_stations(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        found = climate_groups(spark, folder)
        assert found.columns == ["station_id", "group_no", "distance"] and found.count() == found.select("station_id").distinct().count()


def test_estimates_beat_station_means(spark, small_dir, tmp_path):
    found = estimate_missing_temperatures(spark, small_dir, str(tmp_path / "out"))
    errors = spark.read.parquet(str(tmp_path / "out" / "_errors")).first()
    assert errors.readings > 100 and errors.error < errors.error_of_station_means
    assert found.where("temperature is null").count() == 0


def test_every_missing_temperature_gets_an_estimate(spark, tmp_path):
    rows = [("a", 1, weather_line(temp="+0100")), ("a", 2, weather_line(temp="+0200")), ("a", 3, weather_line(temp="+9999")),
            ("b", 1, weather_line(usaf="000001", temp="+9999")), ("b", 2, weather_line(when="x" * 12, temp="+9999"))]
    found = estimate_missing_temperatures(spark, write_tables(spark, tmp_path / "some", {"weather_lines": rows}))
    assert {(r.source_file, r.line_no): r.temperature for r in found.collect()} == {("a", 3): 150, ("b", 1): 150, ("b", 2): 150}
    found = estimate_missing_temperatures(spark, write_tables(spark, tmp_path / "none", {"weather_lines": rows[2:]}))
    assert [r.temperature for r in found.collect()] == [None] * 3


def test_erasure_keeps_all_other_lines(spark, tmp_path):
    log = tmp_path / "log"
    files = {"a": ["1 5 1 0 0", "4 5 1 0 0", "", "\t+02 broken", "x 1", "4 5 1 0 0", "12 1 1 0 0\r"], "b": ["9 1 1 1 1"], "c%2Fd": ["3", "003 1"]}
    for name, lines in files.items():
        (log / f"source_file={name}").mkdir(parents=True)
        (log / f"source_file={name}" / "part-0.txt").write_bytes("".join(x + "\n" for x in lines).encode())
    untouched = (log / "source_file=b" / "part-0.txt").stat().st_mtime_ns
    # What a run that was stopped between setting a file aside and replacing it leaves behind.
    fs.rename(spark, str(log / "source_file=a"), str(log / "_earlier" / "stopped" / "source_file=a"))
    found = {r.source_file: (r.lines, r.erased) for r in erase_listeners(spark, str(log)).collect()}
    assert found == {"a": (7, 2), "b": (1, 0), "c/d": (2, 2)}
    left = b"".join(p.read_bytes() for p in sorted((log / "source_file=a").glob("part-*")))
    assert left == b"4 5 1 0 0\n\nx 1\n4 5 1 0 0\n12 1 1 0 0\r\n"
    assert (log / "source_file=b" / "part-0.txt").stat().st_mtime_ns == untouched and (log / "source_file=c%2Fd").exists()
    assert sum(r.erased for r in erase_listeners(spark, str(log)).collect()) == 0
