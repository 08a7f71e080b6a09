"""Typing of integer files: tab-separated pairs and one number per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.functions.strings import field, split_keep_all, strict_long


def parse_pairs(raw: DataFrame) -> DataFrame:
    """``first``/``second`` from fields 0 and 1 as signed 64-bit integers; ``valid`` when both parse.

    Further fields are ignored; a line with fewer than two fields, a sign
    or digit error, a space or a value out of range is not valid.
    """
    f = split_keep_all(F.col("line"), "\t")
    first = strict_long(field(f, 0))
    second = strict_long(field(f, 1))
    return raw.select(
        first.alias("first"), second.alias("second"), (first.isNotNull() & second.isNotNull()).alias("valid")
    )


def parse_numbers(raw: DataFrame) -> DataFrame:
    """``value`` as a signed 64-bit integer (optional sign, ASCII digits), NULL when invalid."""
    return raw.select(strict_long(F.col("line")).alias("value"))
