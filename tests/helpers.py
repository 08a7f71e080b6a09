"""Builders of small made-up inputs for tests."""

from __future__ import annotations

import os

from linesmith.sources.tables import RAW_SCHEMAS


def weather_line(usaf="011990", wban="99999", when="195005150700", temp="+0000", quality="1", tail=""):
    """A fixed-width weather record with the given fields at their positions (made up for tests)."""
    head = "0029" + usaf + wban + when
    line = head.ljust(87, "0")[:87] + temp + quality + tail
    return line


def write_tables(spark, folder, tables: dict[str, list[tuple]]) -> str:
    """Write each table's rows as ``<folder>/<name>.parquet`` with its raw schema."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return str(folder)
