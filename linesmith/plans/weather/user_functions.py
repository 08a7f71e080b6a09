"""Weather jobs built on user extension points: named SQL functions, a piped filter, map/reduce functions."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from linesmith.operators.extensions import flat_map_rows, map_reduce, pipe_groups, pipe_through, reduce_groups, register_functions
from linesmith.plans.weather.base import OBSERVATIONS_SQL, observations, weather_lines
from linesmith.plans.weather.daily import DAILY_MAX_SQL, daily_max_temperature
from linesmith.plans.weather.records import CUT_FIXED_WIDTH_FIELDS_SQL, CUT_NAMES, CUT_SPEC, CUT_TYPES
from linesmith.plans.weather.yearly import MAX_TEMPERATURE_BY_YEAR_SQL
from linesmith.sources import weather as wx

SCRIPTS = os.path.join(os.path.dirname(__file__), "scripts")
FILTER_SCRIPT = os.path.join(SCRIPTS, "valid_reading_filter.py")
FROST_SCRIPT = os.path.join(SCRIPTS, "frost_spells.py")


@F.pandas_udf(BooleanType())
def is_good_quality_udf(quality: pd.Series) -> pd.Series:
    """Quality test: code 0, 1, 4, 5 or 9; NULL is not good."""
    return quality.isin([0, 1, 4, 5, 9]).fillna(False).astype(bool)


@F.pandas_udf(StringType())
def trim_udf(text: pd.Series) -> pd.Series:
    """Strip characters up to U+0020 at both ends; NULL stays NULL."""
    low = "".join(chr(c) for c in range(0x21))
    return text.str.strip(low)


USER_FUNCTIONS = {"is_good_quality": is_good_quality_udf, "trim_name": trim_udf}


def max_temperature_quality_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly maximum over cut fields, filtering with the registered ``is_good_quality`` function in SQL.

    The cut loader accepts unsigned values, so an unsigned malformed reading
    such as ``01957`` counts here by definition.
    """
    register_functions(spark, USER_FUNCTIONS)
    fields = wx.cut_fields(weather_lines(spark, data_dir), CUT_SPEC, CUT_NAMES, CUT_TYPES)
    return spark.sql(
        "SELECT year, max(temperature) AS max_temperature FROM {fields} "
        "WHERE year IS NOT NULL AND temperature IS NOT NULL AND temperature <> 9999 AND is_good_quality(quality) "
        "GROUP BY year",
        fields=fields,
    )


def _quality_udf_sql() -> str:
    inner = CUT_FIXED_WIDTH_FIELDS_SQL.strip()
    return (
        f"WITH cut AS ({inner})\n"
        "SELECT year, max(temperature) AS max_temperature FROM cut\n"
        "WHERE year IS NOT NULL AND temperature IS NOT NULL AND temperature <> 9999 AND quality IN (0, 1, 4, 5, 9)\n"
        "GROUP BY year"
    )


MAX_TEMPERATURE_QUALITY_UDF_SQL = _quality_udf_sql()

PIPED_SCHEMA = "source_file string, line_no bigint, year int, temperature int, quality string"


def max_temperature_piped_filter(spark: SparkSession, data_dir: str, script: str = FILTER_SCRIPT) -> DataFrame:
    """Valid readings selected by streaming well-formed rows through an external filter program."""
    obs = observations(spark, data_dir, ["source_file", "line_no", "year", "status", "line", "quality"])
    well_formed = obs.where(F.col("status") != "malformed")
    written = F.when(F.col("line").substr(88, 1) == "-", -F.col("line").substr(89, 4).cast("int")).otherwise(
        F.col("line").substr(89, 4).cast("int")
    )
    rows = well_formed.select("source_file", "line_no", "year", written.alias("temperature"), "quality")
    return pipe_through(rows, script, PIPED_SCHEMA)


MAX_TEMPERATURE_PIPED_FILTER_SQL = OBSERVATIONS_SQL + """
SELECT source_file, line_no, year, temperature, quality FROM valid_readings
"""


def year_temperature_mapper(batch: pd.DataFrame) -> pd.DataFrame:
    """User mapper: valid readings to (year, temperature)."""
    kept = batch[batch["status"] == "valid"]
    kept = kept[kept["year"].notna()]
    return pd.DataFrame({"year": kept["year"].astype("int32"), "temperature": kept["temperature"].astype("int32")})


def max_reducer(year: int, temperatures: Iterator[int]) -> list[tuple[int, int]]:
    """User reducer: the largest temperature of one year."""
    return [(year, max(temperatures))]


def max_temperature_script_reducer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly maximum from user map and reduce functions over sorted per-year groups."""
    typed = wx.parse_observations(weather_lines(spark, data_dir), ["year", "temperature", "status"])
    result = map_reduce(
        typed, year_temperature_mapper, max_reducer, "year", "temperature", "year int, temperature int", combiner=max_reducer
    )
    return result.select("year", F.col("temperature").alias("max_temperature"))


MAX_TEMPERATURE_SCRIPT_REDUCER_SQL = MAX_TEMPERATURE_BY_YEAR_SQL


def records_reducer(station: tuple[str], days: Iterable[tuple[date, int]]) -> Iterator[tuple]:
    """User reducer: the days of a station, in order, on which it was warmer than ever before."""
    number, before, highest = 0, None, None
    for day, temperature in days:
        if highest is None or temperature > highest:
            number += 1
            yield *station, day, temperature, number, highest, (day - before).days if before else None
            before, highest = day, temperature


RECORD_SCHEMA = "station_id string, obs_date date, max_temperature int, record_no int, previous_record int, days_stood int"


def record_high_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a station broke its heat record, with the record beaten and the days that it had stood."""
    days = daily_max_temperature(spark, data_dir)
    return reduce_groups(days, ["station_id"], ["obs_date"], ["obs_date", "max_temperature"], records_reducer, RECORD_SCHEMA)


RECORD_HIGH_DAYS_SQL = OBSERVATIONS_SQL + DAILY_MAX_SQL + """
, before AS (
  SELECT *, max(max_temperature) OVER (PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record
  FROM daily_max
)
SELECT station_id, obs_date, max_temperature, CAST(row_number() OVER station AS INTEGER) AS record_no, previous_record,
       CAST(obs_date - lag(obs_date) OVER station AS INTEGER) AS days_stood
FROM before WHERE previous_record IS NULL OR max_temperature > previous_record WINDOW station AS (PARTITION BY station_id ORDER BY obs_date)
"""

SPELL_SCHEMA = "first_day date, last_day date, days int, lowest_max int, station_id string"


def frost_spells_by_script(spark: SparkSession, data_dir: str, script: str = FROST_SCRIPT) -> DataFrame:
    """Runs of days below freezing at each station, found by an external program that reads a station's days in order."""
    days = daily_max_temperature(spark, data_dir).select("obs_date", "max_temperature", "station_id")
    spells = pipe_groups(days, ["station_id"], ["obs_date"], script, SPELL_SCHEMA)
    return spells.select("station_id", "first_day", "last_day", "days", "lowest_max")


FROST_SPELLS_BY_SCRIPT_SQL = OBSERVATIONS_SQL + DAILY_MAX_SQL + """
, frost AS (
  SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS INTEGER) AS spell
  FROM daily_max WHERE max_temperature < 0
)
SELECT station_id, min(obs_date) AS first_day, max(obs_date) AS last_day, CAST(count(*) AS INTEGER) AS days, min(max_temperature) AS lowest_max
FROM frost GROUP BY station_id, spell
"""


class RemarkTerms:
    """User row function: counts the terms in observers' remarks, and hands the counts on whenever it has many.

    The additional section (``ADD`` at 106) holds the remark after ``REM``, a type of three characters and a
    length of three digits. Terms stand between spaces; digits at their end are dropped.
    """

    MOST_TERMS = 100_000

    def __init__(self):
        self.records, self.occurrences = Counter(), Counter()

    def row(self, year: int, line: str) -> Iterable[tuple]:
        _, mark, rest = line[108:].partition("REM")
        length = rest[3:6]
        if mark and len(length) == 3 and length.isascii() and length.isdigit():
            terms = Counter(term for word in rest[6 : 6 + int(length)].split(" ") if (term := word.rstrip("0123456789")))
            self.records.update((year, term) for term in terms)
            self.occurrences.update({(year, term): n for term, n in terms.items()})
        return self.end() if len(self.records) > self.MOST_TERMS else ()

    def end(self) -> Iterable[tuple]:
        rows = [(*key, n, self.occurrences[key]) for key, n in self.records.items()]
        self.__init__()
        return rows


def remark_terms_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which terms observers used in the remarks of weather records each year, and in how many records."""
    records = observations(spark, data_dir, ["year", "line"]).where((F.col("line").substr(106, 3) == "ADD") & F.col("year").isNotNull())
    counts = flat_map_rows(records, RemarkTerms, "year int, term string, records bigint, occurrences bigint")
    return counts.groupBy("year", "term").agg(F.sum("records").alias("records"), F.sum("occurrences").alias("occurrences"))


REMARK_TERMS_BY_YEAR_SQL = OBSERVATIONS_SQL + """
, remarked AS (
  SELECT year, source_file, line_no, substr(line, 109 + instr(substr(line, 109), 'REM') + 2) AS rest
  FROM observations WHERE year IS NOT NULL AND substr(line, 106, 3) = 'ADD' AND instr(substr(line, 109), 'REM') > 0
), terms AS (
  SELECT year, source_file, line_no, regexp_replace(unnest(string_split(substr(rest, 7, CAST(substr(rest, 4, 3) AS INTEGER)), ' ')), '[0-9]+$', '') AS term
  FROM remarked WHERE regexp_full_match(substr(rest, 4, 3), '[0-9]{3}')
)
SELECT year, term, count(DISTINCT (source_file, line_no)) AS records, count(*) AS occurrences
FROM terms WHERE term <> '' GROUP BY year, term
"""
