"""Weather jobs on small made-up records: statuses, the golden sample, and edge cases."""

import pytest
from pyspark.sql import functions as F

from linesmith.plans.weather import daily, records, stations, user_functions, yearly
from linesmith.sources import weather as wx
from tests.helpers import weather_line, write_tables

# The five-reading sample: 1949 readings 111 and 78, 1950 readings 0, 22 and -11.
GOLDEN = [
    weather_line("011990", "99999", "195005150700", "+0000", "1"),
    weather_line("011990", "99999", "195005151200", "+0022", "1"),
    weather_line("011990", "99999", "195005151800", "-0011", "1"),
    weather_line("012650", "99999", "194903241200", "+0111", "1"),
    weather_line("012650", "99999", "194903241800", "+0078", "1"),
]


@pytest.fixture
def golden_dir(spark, tmp_path):
    rows = [("ncdc/load0/1950/sample.gz", i + 1, line) for i, line in enumerate(GOLDEN)]
    rows.append(rows[0])  # a copy of a whole line
    return write_tables(spark, tmp_path, {"weather_lines": rows})


def test_golden_yearly_maximum(spark, golden_dir):
    got = sorted(tuple(r) for r in yearly.max_temperature_by_year(spark, golden_dir).collect())
    assert got == [(1949, 111), (1950, 22)]
    assert sorted(tuple(r) for r in yearly.max_temperature_gzip_output(spark, golden_dir).collect()) == got
    assert sorted(tuple(r) for r in user_functions.max_temperature_script_reducer(spark, golden_dir).collect()) == got


def test_golden_histogram_and_year_stats(spark, golden_dir):
    hist = sorted(tuple(r) for r in yearly.temperature_histogram(spark, golden_dir).collect())
    assert hist == [(-1, 1), (0, 1), (2, 1), (7, 1), (11, 1)]
    stats = sorted(tuple(r) for r in yearly.year_station_stats(spark, golden_dir).collect())
    assert stats == [(1949, 1, 2, 2), (1950, 1, 3, 3)]


@pytest.mark.parametrize(
    "temp,quality,status,value",
    [
        ("-0011", "1", "valid", -11),
        ("+9999", "1", "missing", None),
        ("+0011", "2", "bad_quality", 11),
        ("01957", "0", "malformed", None),
        ("+XXXX", "1", "malformed", None),
        ("-9999", "1", "valid", -9999),
    ],
)
def test_status_of_temperature_field(spark, temp, quality, status, value):
    df = spark.createDataFrame([("f", 1, weather_line(temp=temp, quality=quality))], "source_file string, line_no bigint, line string")
    row = wx.parse_observations(df).first()
    assert (row.status, row.temperature) == (status, value)


def test_short_blank_and_carriage_return_lines(spark):
    rows = [
        ("f", 1, ""),
        ("f", 2, "0029011990"),
        ("f", 3, weather_line(temp="+0050", quality="1") + "\r"),
        ("f", 4, weather_line(when="190113010900", temp="+0050", quality="1")),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    got = {r.line_no: r for r in wx.parse_observations(df).collect()}
    assert got[1].status == "malformed" and got[1].station_id is None and got[1].quality is None
    assert got[2].status == "malformed" and got[2].year is None
    assert got[3].status == "valid" and not got[3].line.endswith("\r") and got[3].temperature == 50
    assert got[4].status == "valid" and got[4].obs_time is None and got[4].year == 1901


def test_all_negative_year_keeps_true_maximum(spark, tmp_path):
    rows = [("f", i, weather_line(when=f"1930010{i}0000", temp=t)) for i, t in enumerate(["-0100", "-0050", "-0300"], 1)]
    d = write_tables(spark, tmp_path, {"weather_lines": rows})
    assert [tuple(r) for r in yearly.max_temperature_by_year(spark, d).collect()] == [(1930, -50)]
    assert [tuple(r) for r in user_functions.max_temperature_script_reducer(spark, d).collect()] == [(1930, -50)]
    daily_rows = daily.daily_max_temperature(spark, d).collect()
    assert sorted(r.max_temperature for r in daily_rows) == [-300, -100, -50]


def test_mean_daily_max_floors_toward_negative_infinity(spark, tmp_path):
    rows = [
        ("f", 1, weather_line(when="190101011200", temp="-0001")),
        ("f", 2, weather_line(when="190201011200", temp="-0002")),
        ("f", 3, weather_line(when="190101021200", temp="+0001")),
        ("f", 4, weather_line(when="190201021200", temp="+0002")),
    ]
    d = write_tables(spark, tmp_path, {"weather_lines": rows})
    got = {r.month_day: r.mean_max for r in daily.mean_daily_max_temperature(spark, d).collect()}
    assert got == {"0101": -2, "0102": 1}


def test_outliers_are_flagged_and_kept(spark, tmp_path):
    from pyspark.sql import Observation

    rows = [("f", 1, weather_line(temp="+1001")), ("f", 2, weather_line(when="195005150800", temp="+0999"))]
    d = write_tables(spark, tmp_path, {"weather_lines": rows})
    obs = Observation("outliers")
    flagged = records.flag_temperature_outliers(spark, d, obs)
    got = sorted((r.temperature, r.is_outlier) for r in flagged.collect())
    assert got == [(999, False), (1001, True)]
    assert obs.get["outliers"] == 1


def test_station_names_latest_listing_and_trim(spark, tmp_path):
    def station(usaf, wban, name):
        return f"{usaf} {wban} {name:<29}US    XX XXXX  +00000 -000000 +0000"

    lines = [
        (0, "USAF   WBAN  STATION NAME"),
        (10, ""),
        (20, station("011990", "99999", "\tOLD NAME")),
        (30, station("012650", "99999", "  ")),
        (40, station("011990", "99999", " NEW NAME ")),
        (50, station("ABC123", "99999", "BAD")),
    ]
    readings = [
        ("f", 1, weather_line("011990", "99999", temp="+0100")),
        ("f", 2, weather_line("012650", "99999", temp="+0200")),
        ("f", 3, weather_line("099999", "99999", temp="+0300")),
    ]
    d = write_tables(spark, tmp_path, {"station_lines": lines, "weather_lines": readings})
    names = {r.station_id: r.name for r in stations.clean_station_names(spark, d).collect()}
    assert names == {"011990-99999": "NEW NAME", "012650-99999": ""}
    assert stations.ingest_stations(spark, d).count() == 3
    labelled = {r.station_id: r.station_name for r in stations.max_temperature_by_station_name(spark, d).collect()}
    assert labelled == {"011990-99999": "NEW NAME", "012650-99999": "012650-99999", "099999-99999": "099999-99999"}
    joined = {r.station_id: r.station_name for r in stations.join_readings_with_station_names(spark, d).collect()}
    assert joined["011990-99999"].startswith(" NEW NAME") and "099999-99999" not in joined


def test_cut_loader_spec_errors_before_reading(spark, golden_dir):
    with pytest.raises(ValueError):
        records.cut_fixed_width_fields(spark, golden_dir, spec="5-x")
    empty = records.cut_fixed_width_fields(spark, golden_dir, spec="", names=(), types=())
    assert empty.columns == ["source_file", "line_no"]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = sorted(tuple(r) for r in yearly.yearly_weather_report(spark, small_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = sorted(tuple(r) for r in yearly.yearly_weather_report(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert before == after


def test_hottest_reading_agrees_with_yearly_maximum(spark, small_dir):
    hottest = {r.year: r.temperature for r in yearly.hottest_reading_per_year(spark, small_dir).collect()}
    maxima = {r.year: r.max_temperature for r in yearly.max_temperature_by_year(spark, small_dir).collect()}
    assert hottest == maxima
    valid = records.filter_valid_readings(spark, small_dir)
    picked = yearly.hottest_reading_per_year(spark, small_dir).alias("h").join(
        valid.alias("v"), ["source_file", "line_no"]
    ).where(F.col("h.temperature") == F.col("v.temperature"))
    assert picked.count() == len(hottest)


def test_quantiles_within_rank_error(spark, small_dir):
    readings = records.filter_valid_readings(spark, small_dir).select("year", "temperature").toPandas()
    for r in yearly.approx_temperature_quantiles(spark, small_dir).collect():
        temps = readings[readings.year == r.year].temperature
        n = len(temps)
        assert (temps < r.value).sum() <= r.q * n + 0.01 * n
        assert (temps <= r.value).sum() >= r.q * n - 0.01 * n
