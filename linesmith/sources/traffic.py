"""Typing of the tab-separated mobile traffic log.

Fields: 0 report time (epoch milliseconds), 1 subscriber number, 2 access
point, 3 client MAC, 4 host, 5 site category, 6-9 up/down packets and
bytes, 10 HTTP status.  Empty fields are kept; a missing field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.functions.strings import field, split_keep_all, strict_long

# Epoch milliseconds of 0001-01-01 and 9999-12-31: the span a timestamp can hold.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999

TRAFFIC_COLUMNS = (
    "source_file", "report_time", "msisdn", "ap", "client_mac", "host", "category",
    "up_packets", "down_packets", "up_bytes", "down_bytes", "http_status", "usable",
)


def report_millis(first_field: Column) -> Column:
    """Field 0 with spaces trimmed as whole epoch milliseconds, NULL otherwise."""
    return strict_long(F.trim(first_field))


def within_calendar(ms: Column) -> Column:
    """The milliseconds if they fall in the years 1 to 9999, which a timestamp column can show."""
    return F.when(ms.between(_MIN_MS, _MAX_MS), ms)


def parse_traffic(raw: DataFrame) -> DataFrame:
    """One typed row per input line, with ``usable`` when subscriber and all four counts parse.

    Staged projections: the line is split once, then fields are typed.
    """
    split = raw.select("source_file", split_keep_all(F.col("line"), "\t").alias("_f"))
    f = F.col("_f")
    typed = split.select(
        "source_file",
        F.timestamp_millis(within_calendar(report_millis(field(f, 0)))).alias("report_time"),
        field(f, 1).alias("msisdn"),
        field(f, 2).alias("ap"),
        field(f, 3).alias("client_mac"),
        field(f, 4).alias("host"),
        field(f, 5).alias("category"),
        strict_long(field(f, 6)).alias("up_packets"),
        strict_long(field(f, 7)).alias("down_packets"),
        strict_long(field(f, 8)).alias("up_bytes"),
        strict_long(field(f, 9)).alias("down_bytes"),
        field(f, 10).alias("http_status"),
    )
    usable = F.col("msisdn").isNotNull()
    for c in ("up_packets", "down_packets", "up_bytes", "down_bytes"):
        usable = usable & F.col(c).isNotNull()
    return typed.withColumn("usable", usable)
