"""Keyed tables, user extensions and skip prediction."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from linesmith.operators.extensions import map_reduce, pipe_groups, pipe_through, reduce_groups
from linesmith.operators.keyed import read_table
from linesmith.plans import skips
from linesmith.plans.weather import keyed, user_functions
from tests.helpers import weather_line, write_tables


def test_observation_table_reload_changes_nothing(spark, small_dir, tmp_path):
    root = str(tmp_path / "obs")
    first = sorted(tuple(r) for r in keyed.load_observations(spark, small_dir, root).collect())
    again = sorted(tuple(r) for r in keyed.load_observations(spark, small_dir, root).collect())
    assert first == again
    keys = [(r[0], r[1]) for r in first]
    assert len(keys) == len(set(keys))


def test_latest_readings_rank_and_station_scope(spark, tmp_path):
    rows = [
        ("f", 1, weather_line("000001", "99999", "195001010000", "+0010")),
        ("f", 2, weather_line("000001", "99999", "195001020000", "+0020")),
        ("f", 3, weather_line("000001", "99999", "195001030000", "+0030")),
        ("f", 4, weather_line("000002", "99999", "195001011559", "+0040")),
        ("f", 5, weather_line("000001", "99999", "193001010000", "+0050")),
    ]
    d = write_tables(spark, tmp_path, {"weather_lines": rows})
    table = keyed.load_observations(spark, d, str(tmp_path / "t"))
    got = [(r.station_id, r["rank"], r.temperature) for r in keyed.latest_n_as_of(table, "1950-01-02 00:00:00", 2).collect()]
    assert sorted(got) == [("000001-99999", 1, 20), ("000001-99999", 2, 10), ("000002-99999", 1, 40)]
    one = keyed.latest_n_as_of(table, "1950-01-01 00:00:00", 5, station_id="000001-99999").collect()
    assert [(r["rank"], r.temperature) for r in one] == [(1, 10), (2, 50)]


def test_cell_writes_replace_named_cells_and_are_idempotent(spark, tmp_path):
    station = "011990 99999 OLD NAME                      US    XX XXXX  +00000 -000000 +0000"
    t0 = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    puts = [
        (1, "011990-99999", "info:name", "NEW", t0),
        (2, "011990-99999", "info:name", "LATE BUT OLDER", t0 - datetime.timedelta(hours=1)),
        (3, "011990-99999", "info:location", None, t0),
        (4, "011990-99999", "info:description", "tie low id", t0),
        (5, "011990-99999", "info:description", "tie high id", t0),
        (6, "999999-99999", "Info:Name", " padded ", t0),
    ]
    d = write_tables(spark, tmp_path, {"station_lines": [(1, station)], "station_puts": puts})
    root = str(tmp_path / "cells")
    first = sorted(tuple(r) for r in keyed.upsert_cells(spark, d, root).collect())
    assert first == [
        ("011990-99999", "info:description", "tie high id"),
        ("011990-99999", "info:name", "NEW"),
        ("999999-99999", "Info:Name", " padded "),
    ]
    again = sorted(tuple(r) for r in keyed.upsert_cells(spark, d, root).collect())
    assert again == first
    scan = [(r.row_key, r.value, r.position) for r in keyed.scan_cells(spark, root, "info:name").collect()]
    assert scan == [("011990-99999", "NEW", 1)]


def test_scan_creates_absent_table(spark, tmp_path):
    root = str(tmp_path / "absent")
    assert keyed.scan_cells(spark, root).count() == 0
    assert read_table(spark, root, keyed.CELL_TABLE_SCHEMA).count() == 0


def test_station_info_found_and_absent(spark, small_dir):
    table = keyed.load_station_table(spark, small_dir)
    some = table.first().station_id
    got = {r.station_id: r for r in keyed.station_info(spark, table, [some, "nope", some]).collect()}
    assert got[some].found and got[some].location == "Location..."
    assert not got["nope"].found and got["nope"].name is None
    assert len(got) == 2


def test_failing_filter_program_fails_the_job(spark, tmp_path):
    script = tmp_path / "broken_filter.py"
    script.write_text("import sys\nsys.exit(3)\n")
    df = spark.createDataFrame([("a", 1)], "s string, n int")
    with pytest.raises(Exception):
        pipe_through(df, str(script), "s string, n int").collect()


def test_piped_filter_matches_valid_readings(spark, small_dir):
    from linesmith.plans.weather import records

    piped = sorted(tuple(r) for r in user_functions.max_temperature_piped_filter(spark, small_dir).collect())
    valid = records.filter_valid_readings(spark, small_dir).select("source_file", "line_no", "year", "temperature", "quality")
    assert piped == sorted(tuple(r) for r in valid.collect())
    assert os.path.exists(user_functions.FILTER_SCRIPT)


def test_map_reduce_sees_whole_sorted_groups(spark):
    df = spark.createDataFrame([(k % 3, (k * 37) % 101 - 50) for k in range(300)], "k int, v int").repartition(7)

    def mapper(b):
        return b.rename(columns={"k": "key", "v": "value"})

    def describe(key, values):
        values = list(values)
        assert values == sorted(values)
        return [(key, len(values), sum(values) / len(values))]

    out = "key int, n int, mean double"
    got = map_reduce(df, mapper, describe, "key", "value", "key int, value int", output_schema=out)
    expected = df.groupBy("k").agg(F.count("*"), F.avg("v"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_map_reduce_combines_before_the_shuffle(spark):
    df = spark.createDataFrame([(None, 4), (1, 2), (1, 9), (None, 5)], "key int, value int").repartition(3)

    def largest(key, values):
        return [(key, max(values))]

    got = map_reduce(df, lambda b: b, largest, "key", "value", "key int, value int", combiner=largest)
    assert {tuple(r) for r in got.collect()} == {(None, 5), (1, 9)}
    assert map_reduce(df.where("value > 99"), lambda b: b, largest, "key", "value", "key int, value int").count() == 0


def test_registered_functions_usable_in_sql(spark, small_dir):
    user_functions.max_temperature_quality_udf(spark, small_dir).collect()
    row = spark.sql("SELECT is_good_quality(4) AS a, is_good_quality(2) AS b, is_good_quality(NULL) AS c, trim_name(' x\\t') AS t").first()
    assert (row.a, row.b, row.c, row.t) == (True, False, False, "x")


def test_skip_model_beats_global_rate_on_held_out_rows(spark):
    # Made-up listening rows: track 1 is skipped often, track 2 rarely.
    rows = []
    for i in range(4000):
        track = 1 if i % 2 else 2
        skipped = int((i * 7919) % 100 < (60 if track == 1 else 5))
        rows.append((i % 50, track, skipped))
    df = spark.createDataFrame(rows, "user_id int, track_id int, skipped int")
    train = df.where(F.pmod(F.col("user_id"), F.lit(5)) != 0)
    test = df.where(F.pmod(F.col("user_id"), F.lit(5)) == 0)
    model = skips.fit_skip_model(train)
    p0 = model[0].first().p0

    def loss(p):
        return -(F.col("skipped") * F.log(p) + (1 - F.col("skipped")) * F.log(1 - p))

    scored = skips.score_pairs(test, model)
    res = scored.agg(F.avg(loss(F.col("skip_probability"))).alias("m"), F.avg(loss(F.lit(p0))).alias("b")).first()
    assert res.m < res.b * 0.9


def test_skip_predictions_cover_pairs(spark, small_dir):
    out = skips.predict_track_skip(spark, small_dir)
    assert out.where((F.col("skip_probability") < 0) | (F.col("skip_probability") > 1)).count() == 0
    assert out.select("user_id", "track_id").distinct().count() == out.count()


def test_a_reducer_gets_whole_groups_of_several_columns_in_order(spark):
    rows = [(g, None if g == 2 else "x", i % 10, i) for g in range(5) for i in range(40)]
    df = spark.createDataFrame(rows, "a int, b string, v int, w int").repartition(7)

    def describe(key, values):
        values = list(values)
        yield *key, len(values), sum(w for _, w in values) / len(values), str(values)

    found = reduce_groups(df, ["a", "b"], [F.desc("v"), "w"], ["v", "w"], describe, "a int, b string, n int, mean double, seen string").collect()
    seen = str(sorted(((i % 10, i) for i in range(40)), key=lambda r: (-r[0], r[1])))
    assert sorted(map(tuple, found)) == [(g, None if g == 2 else "x", 40, 19.5, seen) for g in range(5)]


def test_a_program_gets_each_group_in_one_run(spark, tmp_path):
    script = tmp_path / "runs.py"
    script.write_text("import os, sys\nfor line in sys.stdin: print(os.getpid(), line, sep='\\t', end='')\n")
    df = spark.createDataFrame([(i, f"g\t{i % 6}") for i in range(300)], "n int, g string").repartition(9)
    found = pipe_groups(df, ["g"], ["n"], str(script), "run int, n int, g string").collect()
    runs = {}
    for r in found:
        runs.setdefault(r.g, []).append((r.run, r.n))
    assert {g: [n for _, n in seen] for g, seen in runs.items()} == {f"g\t{i}": list(range(i, 300, 6)) for i in range(6)}
    assert all(len({run for run, _ in seen}) == 1 for seen in runs.values())
