from pyspark.sql import functions as F

from linesmith.functions.strings import (
    control_trim,
    glob_to_regex,
    split_dropping_trailing,
    strict_int,
    strict_long,
)
from linesmith.functions.times import compact_date, compact_minute_utc, format_epoch_millis_utc


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


def test_split_keeps_leading_and_inner_empty_tokens(spark):
    def f(c):
        return split_dropping_trailing(c, "\t")

    assert _one(spark, f, "a\t\tb\t\t") == ["a", "", "b"]
    assert _one(spark, f, "\ta") == ["", "a"]
    assert _one(spark, f, "") == [""]
    assert _one(spark, f, "\t\t\t") == []
    assert _one(spark, f, "a b") == ["a b"]


def test_control_trim_strips_low_characters_only(spark):
    assert _one(spark, control_trim, "\t\x01 MOOSE JAW CS \x1f ") == "MOOSE JAW CS"
    assert _one(spark, control_trim, "  ") == ""
    assert _one(spark, control_trim, " Zürich ") == "Zürich "
    assert _one(spark, control_trim, None) is None


def test_strict_integers(spark):
    assert _one(spark, strict_int, "+0011") == 11
    assert _one(spark, strict_int, "-0011") == -11
    assert _one(spark, strict_int, " 12") is None
    assert _one(spark, strict_int, "12 ") is None
    assert _one(spark, strict_int, "1.5") is None
    assert _one(spark, strict_int, "2147483648") is None
    assert _one(spark, strict_long, "9223372036854775807") == 9223372036854775807
    assert _one(spark, strict_long, "9223372036854775808") is None
    assert _one(spark, strict_long, "NaN") is None


def test_glob_to_regex():
    import re

    rx = re.compile(glob_to_regex("ncdc/*/{1949,1950}/*").replace("\\z", "$"))
    assert rx.match("ncdc/load000/1949/a.gz")
    assert rx.match("ncdc/x/1950/b")
    assert not rx.match("ncdc/x/1951/b")
    assert not rx.match("ncdc/x/y/1949/b")
    assert not rx.match("xncdc/x/1949/b")


def test_times_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = _one(spark, compact_minute_utc, "195005150700")
        assert ts is not None
        assert _one(spark, lambda c: F.date_format(compact_minute_utc(c), "yyyy-MM-dd HH:mm"), "195005150700") == "1950-05-15 03:00"
        assert _one(spark, compact_minute_utc, "190113010900") is None
        assert _one(spark, compact_minute_utc, "190101012400") is None
        assert _one(spark, compact_minute_utc, "19010229000") is None
        assert str(_one(spark, compact_date, "20000229")) == "2000-02-29"
        assert _one(spark, compact_date, "19000229") is None
        def fmt(c):
            return format_epoch_millis_utc(c, "yyyyMMddHHmmss")

        assert _one(spark, fmt, 1772325211552, "bigint") == "20260301003331"
        assert _one(spark, fmt, -1, "bigint") == "19691231235959"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
