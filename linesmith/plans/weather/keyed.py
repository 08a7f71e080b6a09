"""Keyed-table jobs: the observation table, the station table and cell writes against it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.operators.keyed import create_if_absent, latest_wins, read_table, table_exists, write_version
from linesmith.operators.ordering import global_row_number
from linesmith.plans.weather.base import OBSERVATIONS_SQL, valid
from linesmith.plans.weather.stations import STATIONS_SQL, ingest_stations
from linesmith.session import work_path
from linesmith.sinks.binary import read_records, write_records
from linesmith.sinks.publish import fresh_output
from linesmith.sources import weather as wx
from linesmith.sources.tables import read_raw

OBSERVATION_TABLE_SCHEMA = "station_id string, obs_time timestamp, temperature int"
STATION_TABLE_SCHEMA = "station_id string, name string, description string, location string"
CELL_TABLE_SCHEMA = "row_key string, column_name string, value string"
# Placeholder cell values of a freshly loaded station.
STATION_DESCRIPTION = "Description..."
STATION_LOCATION = "Location..."


def minute_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings, one per (station, minute): the one with the largest (source_file, line_no)."""
    readings = valid(spark, data_dir, ["station_id", "obs_time", "temperature", "source_file", "line_no"], dedupe=False)
    return latest_wins(
        readings.where(F.col("obs_time").isNotNull()),
        ["station_id", "obs_time"], ["source_file", "line_no"], ["temperature"],
    )


def load_observations(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Merge valid readings into the keyed observation table at ``table``; one reading per (station, minute).

    Within the input the largest (source_file, line_no) wins a key; the new
    input overrides what the table already held, so loading the same input
    again leaves the table unchanged.
    """
    incoming = minute_readings(spark, data_dir)
    if table_exists(spark, table):
        old = read_table(spark, table, OBSERVATION_TABLE_SCHEMA).withColumn("_new", F.lit(0))
        merged = latest_wins(
            old.unionByName(incoming.withColumn("_new", F.lit(1))),
            ["station_id", "obs_time"], ["_new"], ["temperature"],
        )
    else:
        merged = incoming
    write_version(merged.select("station_id", "obs_time", "temperature"), table, ["station_id", "obs_time"])
    return read_table(spark, table, OBSERVATION_TABLE_SCHEMA)


def load_observation_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load valid readings into a keyed observation table clustered by station and time."""
    return load_observations(spark, data_dir, table or work_path(spark, "observation_table"))


OBSERVATION_TABLE_SQL = OBSERVATIONS_SQL + """
, observation_table AS (
  SELECT station_id, obs_time, temperature FROM valid_readings WHERE obs_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, obs_time ORDER BY source_file DESC, line_no DESC) = 1
)
"""

LOAD_OBSERVATION_TABLE_SQL = OBSERVATION_TABLE_SQL + "SELECT * FROM observation_table"

DEFAULT_AS_OF = "1960-01-01 00:00:00"


def utc_instant(text: str):
    """A ``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant, whatever the session zone."""
    return F.lit(f"{text.strip()}Z").cast("timestamp")


def latest_n_as_of(table: DataFrame, as_of: str, n: int = 10, station_id: str | None = None) -> DataFrame:
    """Newest n readings of each station at or before ``as_of`` (UTC), ranked 1..n newest first.

    The filter reaches the Parquet scan; the per-station limit plans as a
    window group limit, so each task keeps at most n rows per station
    before the shuffle.
    """
    rows = table.where(F.col("obs_time") <= utc_instant(as_of))
    if station_id is not None:
        rows = rows.where(F.col("station_id") == station_id)
    w = Window.partitionBy("station_id").orderBy(F.col("obs_time").desc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("station_id", F.col("rank").cast("int"), "obs_time", "temperature")


def latest_readings_as_of(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, n: int = 10, station_id: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Newest n readings per station at or before a UTC time, from the observation table at ``table``.

    The table is loaded first only where there is none yet.
    """
    if table and table_exists(spark, table):
        readings = read_table(spark, table, OBSERVATION_TABLE_SCHEMA)
    else:
        readings = load_observation_table(spark, data_dir, table)
    return latest_n_as_of(readings, as_of, n, station_id)


LATEST_READINGS_AS_OF_SQL = OBSERVATION_TABLE_SQL + """
SELECT station_id, CAST(rank AS INTEGER) AS rank, obs_time, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY obs_time DESC) AS rank
  FROM observation_table WHERE obs_time <= TIMESTAMP '1960-01-01 00:00:00'
) WHERE rank <= 10
"""


def station_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    current = wx.current_stations(ingest_stations(spark, data_dir))
    return current.select(
        "station_id", "name",
        F.lit(STATION_DESCRIPTION).alias("description"), F.lit(STATION_LOCATION).alias("location"),
    )


def load_station_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load the current station list (latest listing, padded name) into the keyed station table."""
    root = table or work_path(spark, "station_table")
    create_if_absent(spark, root, STATION_TABLE_SCHEMA)
    write_version(station_rows(spark, data_dir), root, ["station_id"])
    return read_table(spark, root, STATION_TABLE_SCHEMA)


LOAD_STATION_TABLE_SQL = "WITH base AS (SELECT 1)" + STATIONS_SQL + """
SELECT station_id, name, 'Description...' AS description, 'Location...' AS location FROM current_stations
"""

DEFAULT_STATION_IDS = ("009001-99999", "009002-23001", "999999-99999", "")
# Up to this many requested keys are replicated to every executor; more are joined by shuffle.
MAX_BROADCAST_KEYS = 100_000


def station_info(spark: SparkSession, table: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Get rows by key: absent cells read as '', absent rows as found = false with NULL cells.

    The requested keys filter the table through a semi join (broadcast when
    there are at most ``MAX_BROADCAST_KEYS`` of them), and only the matches
    meet the keys.
    """
    keys = list(dict.fromkeys(ids))
    wanted = spark.createDataFrame([(i,) for i in keys], "station_id string")
    small = len(keys) <= MAX_BROADCAST_KEYS
    probe = F.broadcast(wanted) if small else wanted
    hits = table.join(probe, "station_id", "left_semi").withColumn("found", F.lit(True))
    joined = wanted.join(F.broadcast(hits) if small else hits, "station_id", "left")
    found = F.coalesce(F.col("found"), F.lit(False))

    def cell(c):
        return F.when(found, F.coalesce(F.col(c), F.lit("")))

    return joined.select("station_id", found.alias("found"), cell("name").alias("name"),
                         cell("location").alias("location"), cell("description").alias("description"))


def get_station_info(
    spark: SparkSession, data_dir: str, ids: Sequence[str] = DEFAULT_STATION_IDS, table: str | None = None
) -> DataFrame:
    """Look up station ids in the station table at ``table``, which is loaded first only where there is none yet."""
    if table and table_exists(spark, table):
        return station_info(spark, read_table(spark, table, STATION_TABLE_SCHEMA), ids)
    return station_info(spark, load_station_table(spark, data_dir, table), ids)


GET_STATION_INFO_SQL = "WITH base AS (SELECT 1)" + STATIONS_SQL + """
, wanted AS (SELECT * FROM (VALUES ('009001-99999'), ('009002-23001'), ('999999-99999'), ('')) w(station_id))
SELECT w.station_id, c.station_id IS NOT NULL AS found,
       CASE WHEN c.station_id IS NOT NULL THEN coalesce(c.name, '') END AS name,
       CASE WHEN c.station_id IS NOT NULL THEN 'Location...' END AS location,
       CASE WHEN c.station_id IS NOT NULL THEN 'Description...' END AS description
FROM wanted w LEFT JOIN current_stations c ON w.station_id = c.station_id
"""

STATION_COLUMNS = {"name": "info:name", "description": "info:description", "location": "info:location"}


def station_cells(stations: DataFrame) -> DataFrame:
    """The wide station table as (row_key, column_name, value) cells; NULL cells are absent."""
    pairs = F.array(*[
        F.struct(F.lit(qualifier).alias("column_name"), F.col(c).alias("value")) for c, qualifier in STATION_COLUMNS.items()
    ])
    cells = stations.select(F.col("station_id").alias("row_key"), F.inline(pairs))
    return cells.where(F.col("value").isNotNull())


def apply_cell_writes(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply cell writes: per cell the latest put_time (then larger put_id) wins; a NULL value deletes.

    Existing cells rank below every write.  Applying the same writes again
    yields the same cells.
    """
    base = cells.select(
        "row_key", "column_name", "value",
        F.lit(0).alias("_is_put"), F.lit(None).cast("timestamp").alias("put_time"), F.lit(None).cast("bigint").alias("put_id"),
    )
    writes = puts.select("row_key", "column_name", "value", F.lit(1).alias("_is_put"), "put_time", "put_id")
    winners = latest_wins(base.unionByName(writes), ["row_key", "column_name"], ["_is_put", "put_time", "put_id"], ["value"])
    return winners.where(F.col("value").isNotNull())


def upsert_cells(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Apply the station puts to the cell table at ``root`` (seeded from the station list when absent)."""
    if not table_exists(spark, root):
        write_version(station_cells(station_rows(spark, data_dir)), root, ["row_key", "column_name"])
    current = read_table(spark, root, CELL_TABLE_SCHEMA)
    puts = read_raw(spark, data_dir, "station_puts")
    write_version(apply_cell_writes(current, puts), root, ["row_key", "column_name"])
    return read_table(spark, root, CELL_TABLE_SCHEMA)


def upsert_station_cells(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write a new snapshot of the station cell table with the batch of puts applied."""
    return upsert_cells(spark, data_dir, table or work_path(spark, "station_cells"))


CELLS_SQL = "WITH base AS (SELECT 1)" + STATIONS_SQL + """
, base_cells AS (
  SELECT station_id AS row_key, 'info:name' AS column_name, name AS value FROM current_stations
  UNION ALL SELECT station_id, 'info:description', 'Description...' FROM current_stations
  UNION ALL SELECT station_id, 'info:location', 'Location...' FROM current_stations
), all_writes AS (
  SELECT row_key, column_name, value, 0 AS is_put, NULL::TIMESTAMPTZ AS put_time, NULL::BIGINT AS put_id FROM base_cells
  UNION ALL SELECT row_key, column_name, value, 1, put_time, put_id FROM station_puts
), cells AS (
  SELECT row_key, column_name, value FROM all_writes
  QUALIFY row_number() OVER (PARTITION BY row_key, column_name
                             ORDER BY is_put DESC, put_time DESC NULLS LAST, put_id DESC NULLS LAST) = 1
)
"""

UPSERT_STATION_CELLS_SQL = CELLS_SQL + "SELECT * FROM cells WHERE value IS NOT NULL"


def scan_cells(spark: SparkSession, root: str, column_name: str = "info:name") -> DataFrame:
    """One column of the cell table in row-key byte order with 1-based positions; creates the table if absent."""
    cells = read_table(spark, root, CELL_TABLE_SCHEMA).where(F.col("column_name") == column_name)
    return global_row_number(cells.select("row_key", "value"), [F.col("row_key")], "position")


def scan_station_table(spark: SparkSession, data_dir: str, column_name: str = "info:name", table: str | None = None) -> DataFrame:
    """Scan a column of the station cell table at ``table``; where there is none yet, it is made from the list and the puts."""
    root = table or work_path(spark, "station_cells")
    if not table_exists(spark, root):
        upsert_cells(spark, data_dir, root)
    return scan_cells(spark, root, column_name)


SCAN_STATION_TABLE_SQL = CELLS_SQL + """
SELECT row_key, value, row_number() OVER (ORDER BY row_key) AS position
FROM cells WHERE value IS NOT NULL AND column_name = 'info:name'
"""


PUT_SCHEMA = "put_id bigint, row_key string, column_name string, value string, put_time timestamp"


def exchange_station_log(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Hand the log of cell writes to other tools as binary key-value files, and read those files back.

    The key is ``put_id``, the value a record of the other columns; every value comes back unchanged.
    """
    path = fresh_output(spark, output, "station_log")
    write_records(read_raw(spark, data_dir, "station_puts"), "put_id", path)
    return read_records(spark, path, "put_id", PUT_SCHEMA)


EXCHANGE_STATION_LOG_SQL = "SELECT * FROM station_puts"


def station_cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every station cell with the period in which it held.

    The station list gives the starting values (``valid_from`` NULL). Of several writes to a cell
    at one time the largest ``put_id`` counts. A NULL value ends a period and has no row.
    """
    start = station_cells(station_rows(spark, data_dir)).withColumn("valid_from", F.lit(None).cast("timestamp"))
    puts = read_raw(spark, data_dir, "station_puts").withColumnRenamed("put_time", "valid_from")
    puts = latest_wins(puts, ["row_key", "column_name", "valid_from"], ["put_id"], ["value"])
    by_time = Window.partitionBy("row_key", "column_name").orderBy(F.asc_nulls_first("valid_from"))
    periods = start.unionByName(puts).withColumn("valid_to", F.lead("valid_from").over(by_time))
    return periods.where(F.col("value").isNotNull()).select("row_key", "column_name", "valid_from", "valid_to", "value")


STATION_CELL_HISTORY_SQL = CELLS_SQL + """
, versions AS (
  SELECT * FROM all_writes
  QUALIFY row_number() OVER (PARTITION BY row_key, column_name, is_put, put_time ORDER BY put_id DESC NULLS LAST) = 1
), periods AS (
  SELECT row_key, column_name, put_time AS valid_from,
         lead(put_time) OVER (PARTITION BY row_key, column_name ORDER BY is_put, put_time) AS valid_to, value
  FROM versions
)
SELECT * FROM periods WHERE value IS NOT NULL
"""
