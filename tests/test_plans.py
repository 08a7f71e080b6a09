"""Physical-plan properties: pushdown, exchange counts, broadcast and limit strategies."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from linesmith.plans import files, listening, numbers
from linesmith.plans.weather import keyed, stations, yearly
from linesmith.plans.weather.base import valid
from linesmith.sources.tables import read_raw


def nodes(plan: str, name: str) -> int:
    """Number of operators called ``name`` in a formatted plan's numbered list."""
    return len(re.findall(rf"^\(\d+\) {name}", plan, flags=re.MULTILINE))


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_yearly_maximum_is_one_exchange_reading_one_column(spark, small_dir):
    plan = plan_of(yearly.yearly_max(valid(spark, small_dir, ["year", "temperature"], dedupe=False)))
    assert nodes(plan, "Exchange") == 1
    assert "ReadSchema: struct<line:string>" in plan
    assert "Python" not in plan


def test_station_names_are_broadcast_after_aggregation(spark, small_dir):
    plan = plan_of(stations.max_temperature_by_station_name(spark, small_dir))
    assert "BroadcastHashJoin" in plan


def test_track_statistics_scan_once(spark, small_dir):
    plan = plan_of(listening.track_statistics_of(listening.listens(spark, small_dir)))
    assert nodes(plan, "Scan parquet") == 1
    assert "Expand" not in plan


def test_latest_readings_limit_per_station_before_shuffle(spark, small_dir, tmp_path):
    table = keyed.load_observations(spark, small_dir, str(tmp_path / "t"))
    plan = plan_of(keyed.latest_n_as_of(table, "1960-01-01 00:00:00", 3))
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [IsNotNull(obs_time), LessThanOrEqual(obs_time" in plan


def test_top_k_is_a_bounded_sort(spark, small_dir):
    top = numbers.numbers(spark, small_dir).where(F.col("value").isNotNull()).orderBy(F.col("value").desc()).limit(5)
    assert "TakeOrderedAndProject" in plan_of(top)


def test_projection_reaches_the_scan(spark, small_dir):
    plan = plan_of(read_raw(spark, small_dir, "weather_lines").select("source_file"))
    assert "ReadSchema: struct<source_file:string>" in plan


def test_whole_files_are_numbered_with_one_move_of_their_lines(spark, small_dir):
    plan = plan_of(files.scan_unsplit_files(spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[.*\bline#", plan, flags=re.MULTILINE)) == 1


def test_offsets_are_added_up_without_hashing_whole_lines(spark, small_dir, monkeypatch):
    monkeypatch.setattr(files, "global_row_number", lambda df, order, name: df.withColumn(name, F.lit(0)))
    plan = plan_of(files.scan_with_offsets(spark, small_dir))
    assert not re.search(r"HashAggregate\nInput .*\nKeys \[\d+\]: \[.*\bline#", plan)
    # A chunk's lengths are added up where its lines meet: besides these and the lines, only rows for whole chunks move.
    assert nodes(plan, "Exchange") == 3
