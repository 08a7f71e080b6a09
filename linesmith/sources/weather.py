"""Typing of fixed-width weather records, station lists and monthly climate files.

Every parser is a single projection of built-in expressions over the raw
line, so it runs inside whole-stage generated code next to the scan and
never moves data.  Positions are 1-based and inclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesmith.functions.strings import (
    all_digits,
    control_trim,
    cut,
    drop_trailing_cr,
    strict_int,
    strict_long,
)
from linesmith.functions.times import compact_date, compact_minute_utc

# Quality codes of a trustworthy air-temperature reading.
GOOD_QUALITY_CODES = ("0", "1", "4", "5", "9")
# Sentinel written in place of a missing air temperature (tenths of a degree).
MISSING_TEMPERATURE = 9999
# Readings above this many tenths of a degree (100 degrees C) are outliers.
OUTLIER_LIMIT = 1000

OBSERVATION_COLUMNS = (
    "source_file", "line_no", "station_id", "usaf", "wban", "obs_time",
    "year", "temperature", "quality", "status", "line",
)
LINE_KEY = ("source_file", "line_no")


def _station_id(line: Column) -> Column:
    return F.when(F.length(line) >= 15, F.concat(line.substr(5, 6), F.lit("-"), line.substr(11, 5)))


def year_of(line: Column) -> Column:
    """Positions 16-19 as an integer when all four are digits."""
    return F.when(all_digits(line.substr(16, 4), 4), line.substr(16, 4).cast("int"))


def is_good_quality(code: Column) -> Column:
    """The quality test alone; a NULL code is not good."""
    return F.coalesce(code.isin(*GOOD_QUALITY_CODES), F.lit(False))


# Every fixed field lies in the first 93 characters of a record.
_HEAD = 93


def _typed_stage(raw: DataFrame, keep_line: bool) -> DataFrame:
    """Cut the fixed fields out of the 93-character head of each line.

    Character positions in a UTF-8 string are found by walking it, and the
    optional remarks after position 105 can run to a thousand characters,
    so every field is cut from the short head instead of the whole line.
    """
    keep = [c for c in raw.columns if c != "line"]
    clean = drop_trailing_cr(F.col("line"))
    head_stage = raw.select(*keep, *([clean.alias("line")] if keep_line else []), clean.substr(1, _HEAD).alias("_head"))
    head = F.col("_head")
    sign = head.substr(88, 1)
    digits = head.substr(89, 4)
    full = F.length(head) == _HEAD
    in_range = F.length(head) >= 15
    return head_stage.select(
        *keep,
        *(["line"] if keep_line else []),
        (~full | ~sign.isin("+", "-") | ~all_digits(digits, 4)).alias("_malformed"),
        F.when(sign == "-", -digits.try_cast("int")).otherwise(digits.try_cast("int")).alias("_value"),
        F.when(full, head.substr(93, 1)).alias("quality"),
        _station_id(head).alias("station_id"),
        F.when(in_range, head.substr(5, 6)).alias("usaf"),
        F.when(in_range, head.substr(11, 5)).alias("wban"),
        compact_minute_utc(head.substr(16, 12)).alias("obs_time"),
        compact_date(head.substr(16, 8)).alias("obs_date"),
        head.substr(16, 8).alias("obs_day_text"),
        year_of(head).alias("year"),
    )


# Positions 88-93 of a valid record: a sign and four digits that are not
# the missing marker +9999, then a good quality code.
_VALID_TAIL = r"^(?:-[0-9]{4}|\+(?!9999)[0-9]{4})[01459]\z"


def is_valid_line(line: Column) -> Column:
    """Validity read straight off the raw line with one six-character cut and one match.

    Six characters at 88-93 exist only when the line has 93 or more, and a
    carriage return at 93 fails the quality match, so no length walk is
    needed; positions 88-93 are the same before and after the return is
    dropped.  Written on the raw column, so when Catalyst places the filter
    at the scan it copies nothing but a column read.
    """
    return line.substr(88, 6).rlike(_VALID_TAIL)


def parse_observations(raw: DataFrame, columns: Sequence[str] = OBSERVATION_COLUMNS) -> DataFrame:
    """Type raw weather lines into observations, one status per line (no deduplication).

    ``status`` is ``malformed`` (shorter than 93 characters, no sign at 88 or
    non-digits at 89-92), ``missing`` (+9999), ``bad_quality`` (code at 93 not
    0, 1, 4, 5 or 9) or ``valid``; ``temperature`` is set for the last two.
    Only the requested columns are kept, so the scan reads no more than it
    needs.
    """
    stage = _typed_stage(raw, keep_line="line" in columns)
    status = (
        F.when(F.col("_malformed"), F.lit("malformed"))
        .when(F.col("_value") == MISSING_TEMPERATURE, F.lit("missing"))
        .when(~is_good_quality(F.col("quality")), F.lit("bad_quality"))
        .otherwise(F.lit("valid"))
    )
    typed = stage.withColumn("status", status)
    typed = typed.withColumn(
        "temperature", F.when(F.col("status").isin("valid", "bad_quality"), F.col("_value"))
    )
    return typed.select(*columns)


def distinct_lines(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """One row per line.  ``df`` keeps the line key, and rows equal in it are copies of one line.

    Comparing all columns plans as a hash aggregate with a map-side partial
    step; keeping the first value of each text column would sort instead.
    Callers project to the narrow typed columns first so the shuffle never
    carries the raw text it does not need.

    Rows that are already dealt out by columns of the line key may give that
    ``key``: they are then sorted by it and the first of each is kept, which
    needs no hash tables and leaves them in order.
    """
    if key is None:
        return df.distinct()
    copy = F.row_number().over(Window.partitionBy(*key).orderBy(key[-1]))
    return df.withColumn("_copy", copy).where(F.col("_copy") == 1).drop("_copy")


def observations(raw: DataFrame, columns: Sequence[str] = OBSERVATION_COLUMNS) -> DataFrame:
    """Typed observations, one row per distinct (source_file, line_no)."""
    cols = list(columns)
    for k in LINE_KEY:
        if k not in cols:
            cols.append(k)
    return distinct_lines(parse_observations(raw, cols)).select(*columns)


def valid_readings(
    raw: DataFrame,
    columns: Sequence[str] = ("source_file", "line_no", "station_id", "year", "obs_time", "temperature", "quality"),
    dedupe: bool = True,
) -> DataFrame:
    """Rows whose status is valid.

    The validity test runs on the raw line before any field is cut.
    ``dedupe=False`` skips the line-key shuffle; only aggregates that are
    unchanged by copies of a line (maximum, minimum, distinct sets) may use it.
    """
    cols = list(columns)
    if dedupe:
        cols += [k for k in LINE_KEY if k not in cols]
    stage = _typed_stage(raw.where(is_valid_line(F.col("line"))), keep_line="line" in cols)
    out = stage.withColumn("temperature", F.col("_value")).withColumn("status", F.lit("valid")).select(*cols)
    if dedupe:
        out = distinct_lines(out)
    return out.select(*columns)


# ---------------------------------------------------------------- stations

STATION_COLUMNS = ("line_no", "station_id", "usaf", "wban", "name")


def parse_stations(raw: DataFrame) -> DataFrame:
    """Station rows from qualifying list lines: 42+ characters and six digits at 1-6.

    The name is positions 14-42 exactly as listed, padding and control
    characters kept.  A station listed twice gives two rows.
    """
    line = drop_trailing_cr(F.col("line"))
    qualifies = (F.length(line) >= 42) & all_digits(line.substr(1, 6), 6)
    return raw.where(qualifies).select(
        "line_no",
        F.concat(line.substr(1, 6), F.lit("-"), line.substr(8, 5)).alias("station_id"),
        line.substr(1, 6).alias("usaf"),
        line.substr(8, 5).alias("wban"),
        line.substr(14, 29).alias("name"),
    )


def rejected_station_lines(raw: DataFrame) -> DataFrame:
    """Count of list lines that give no station (header, blank, short, non-numeric)."""
    line = drop_trailing_cr(F.col("line"))
    qualifies = (F.length(line) >= 42) & all_digits(line.substr(1, 6), 6)
    return raw.agg(F.count_if(~qualifies).alias("rejected"))


def current_stations(stations: DataFrame) -> DataFrame:
    """Latest listing (largest line_no) of each station_id, name as listed."""
    latest = F.max_by(F.struct("usaf", "wban", "name", "line_no"), F.col("line_no"))
    return stations.groupBy("station_id").agg(latest.alias("s")).select("station_id", "s.*")


def clean_names(stations: DataFrame) -> DataFrame:
    """Current listing per station with the name stripped of U+0000..U+0020 at both ends."""
    return current_stations(stations).select(
        "station_id", "usaf", "wban", control_trim(F.col("name")).alias("name"), "line_no"
    )


# ---------------------------------------------------------------- monthly climate

def parse_monthly_climate(raw: DataFrame) -> DataFrame:
    """Classify monthly climate lines; every line keeps its key.

    ``kind`` is ``reading`` (year at 4-7, numeric tmax at 14-18),
    ``no_value`` (``---``), ``rejected`` (a data line whose tmax cell is not
    a number) or ``other`` (headers, footers).  ``temperature`` is the exact
    decimal value times ten as an integer, never via floating point.
    """
    line = drop_trailing_cr(F.col("line"))
    is_data = all_digits(line.substr(4, 4), 4)
    cell = F.trim(line.substr(14, 5))
    numeric = cell.rlike(r"^-?[0-9]+(\.[0-9]+)?\z")
    tenths = (cell.try_cast("decimal(38,10)") * F.lit(10)).try_cast("int")
    kind = (
        F.when(~is_data, F.lit("other"))
        .when(cell == "---", F.lit("no_value"))
        .when(numeric & tenths.isNotNull(), F.lit("reading"))
        .otherwise(F.lit("rejected"))
    )
    return raw.select(
        "source_file", "line_no",
        F.when(is_data, line.substr(4, 4).cast("int")).alias("year"),
        F.when(kind == "reading", tenths).alias("temperature"),
        kind.alias("kind"),
    )


# ---------------------------------------------------------------- cut loader

def parse_range_spec(spec: str) -> list[tuple[int, int]]:
    """Parse a column-range spec such as ``'5-10,11-15,93'`` into (start, end) pairs.

    An empty spec gives no ranges; anything non-numeric raises ``ValueError``
    before any data is read.
    """
    ranges: list[tuple[int, int]] = []
    if not spec.strip():
        return ranges
    for piece in spec.split(","):
        piece = piece.strip()
        bounds = piece.split("-")
        if len(bounds) not in (1, 2) or not all(b.strip().isdigit() and b.strip().isascii() for b in bounds):
            raise ValueError(f"invalid column range {piece!r} in spec {spec!r}")
        start = int(bounds[0])
        end = int(bounds[-1])
        if start < 1 or end < start:
            raise ValueError(f"invalid column range {piece!r} in spec {spec!r}")
        ranges.append((start, end))
    return ranges


def cut_fields(raw: DataFrame, spec: str, names: Sequence[str], types: Sequence[str]) -> DataFrame:
    """Cut fields by range spec and type them; a range past the line end gives NULL.

    Integer fields accept an optional sign then digits, anything else is
    NULL.  Strings are not trimmed and a trailing carriage return is part of
    the line.
    """
    ranges = parse_range_spec(spec)
    if len(names) != len(ranges) or len(types) != len(ranges):
        raise ValueError("one name and one type are needed per range")
    line = F.col("line")
    cols = []
    for (start, end), name, dtype in zip(ranges, names, types):
        piece = cut(line, start, end)
        if dtype in ("int", "integer"):
            piece = strict_int(piece)
        elif dtype in ("bigint", "long"):
            piece = strict_long(piece)
        elif dtype != "string":
            raise ValueError(f"unsupported field type {dtype!r}")
        cols.append(piece.alias(name))
    return raw.select("source_file", "line_no", *cols)
