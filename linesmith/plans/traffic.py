"""Mobile traffic jobs: typed records, subscriber totals, routed outputs and the keyed import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.functions.strings import field, split_keep_all, strict_long
from linesmith.functions.times import format_epoch_millis_utc, utc_wall_clock
from linesmith.plans.listening import LISTENS_SQL, listening_rejections, listens
from linesmith.sinks.publish import fresh_output
from linesmith.sinks.text import read_delimited, write_delimited
from linesmith.sources.tables import read_raw
from linesmith.sources.traffic import parse_traffic, report_millis, within_calendar

TOTAL_COLUMNS = ("up_packets", "down_packets", "up_bytes", "down_bytes")
TOTALS_SCHEMA = "msisdn string, up_packets bigint, down_packets bigint, up_bytes bigint, down_bytes bigint"


def traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_traffic(read_raw(spark, data_dir, "traffic_lines"))


def parse_traffic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every traffic line typed into columns, with ``usable`` for lines the totals job can sum."""
    return traffic(spark, data_dir)


TRAFFIC_SQL = """
WITH fields AS (SELECT source_file, string_split(line, chr(9)) AS f FROM traffic_lines),
typed AS (
  SELECT source_file,
    CASE WHEN regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS ms,
    f[2] AS msisdn, f[3] AS ap, f[4] AS client_mac, f[5] AS host, f[6] AS category,
    CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS up_packets,
    CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS down_packets,
    CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS BIGINT) END AS up_bytes,
    CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS BIGINT) END AS down_bytes,
    f[11] AS http_status
  FROM fields
), records AS (
  SELECT source_file, make_timestamp(ms * 1000) AS report_time, msisdn, ap, client_mac, host, category,
    up_packets, down_packets, up_bytes, down_bytes, http_status,
    msisdn IS NOT NULL AND up_packets IS NOT NULL AND down_packets IS NOT NULL AND up_bytes IS NOT NULL
      AND down_bytes IS NOT NULL AS usable
  FROM typed
), totals AS (
  SELECT msisdn, CAST(sum(up_packets) AS BIGINT) AS up_packets, CAST(sum(down_packets) AS BIGINT) AS down_packets,
         CAST(sum(up_bytes) AS BIGINT) AS up_bytes, CAST(sum(down_bytes) AS BIGINT) AS down_bytes
  FROM records WHERE usable GROUP BY msisdn
)
"""

PARSE_TRAFFIC_RECORDS_SQL = TRAFFIC_SQL + "SELECT * FROM records"


def totals_of(records: DataFrame) -> DataFrame:
    """Per-subscriber sums of usable rows; partial sums fold a hot subscriber map-side.

    Usability is applied inside the sums with a presence flag, so each line
    is split and typed once (a row filter would be re-evaluated under the
    parsing projection).
    """
    usable = F.col("usable")
    agg = records.groupBy("msisdn").agg(
        *[F.sum(F.when(usable, F.col(c))).alias(c) for c in TOTAL_COLUMNS], F.max(usable).alias("_present")
    )
    return agg.where(F.col("_present")).select("msisdn", *TOTAL_COLUMNS)


def traffic_totals(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per-subscriber packet and byte totals, written as tab-separated text and read back."""
    result = totals_of(traffic(spark, data_dir))
    path = write_delimited(result, fresh_output(spark, output, "traffic_totals"))
    return read_delimited(spark, path, TOTALS_SCHEMA)


def rejected_traffic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of traffic lines the totals job cannot use."""
    return traffic(spark, data_dir).agg(F.count_if(~F.col("usable")).alias("rejected"))


TRAFFIC_TOTALS_SQL = TRAFFIC_SQL + "SELECT * FROM totals"


def traffic_totals_by_route(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Subscriber totals with route 0 for 11-character numbers and 1 otherwise, one output folder per route."""
    totals = totals_of(traffic(spark, data_dir))
    routed = totals.withColumn("route", F.when(F.length("msisdn") == 11, 0).otherwise(1))
    path = fresh_output(spark, output, "traffic_by_route")
    routed.write.partitionBy("route").parquet(path)
    back = spark.read.schema(TOTALS_SCHEMA + ", route int").parquet(path)
    return back.select("msisdn", "route", *TOTAL_COLUMNS)


TRAFFIC_TOTALS_BY_ROUTE_SQL = TRAFFIC_SQL + """
SELECT msisdn, CASE WHEN length(msisdn) = 11 THEN 0 ELSE 1 END AS route,
       up_packets, down_packets, up_bytes, down_bytes
FROM totals
"""


def traffic_import_rows(raw: DataFrame) -> DataFrame:
    """Candidate rows of the keyed traffic table, with ``ms`` NULL for an unparsable time.

    A time beyond the year 9999 (a number in microseconds, say) stands in the key as its number.
    """
    f = split_keep_all(F.col("line"), "\t")
    ms = report_millis(field(f, 0))
    msisdn = field(f, 1)
    second = F.coalesce(format_epoch_millis_utc(within_calendar(ms), "yyyyMMddHHmmss"), ms.cast("string"))
    return raw.select(
        ms.alias("ms"),
        F.concat(F.coalesce(msisdn, F.lit("")), F.lit(":"), second).alias("row_key"),
        field(f, 0).alias("date"),
        msisdn.alias("msisdn"),
    )


def load_traffic_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Keyed table by ``msisdn:yyyyMMddHHmmss`` (UTC); within a key the largest time, then date text, wins.

    Lines with an unparsable time are skipped (see ``rejected_line_counts``).
    The table is written sorted by key so key lookups prune row groups.
    """
    rows = traffic_import_rows(read_raw(spark, data_dir, "traffic_lines")).where(F.col("ms").isNotNull())
    winner = F.max_by(F.struct("date", "msisdn"), F.struct("ms", "date"))
    table = rows.groupBy("row_key").agg(winner.alias("w")).select("row_key", "w.date", "w.msisdn")
    path = fresh_output(spark, output, "traffic_table")
    table.sortWithinPartitions("row_key").write.parquet(path)
    return spark.read.parquet(path)


LOAD_TRAFFIC_TABLE_SQL = """
WITH fields AS (SELECT string_split(line, chr(9)) AS f FROM traffic_lines),
typed AS (
  SELECT f[1] AS date, f[2] AS msisdn,
    CASE WHEN regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS ms
  FROM fields
), keyed AS (
  SELECT coalesce(msisdn, '') || ':' || strftime(make_timestamp(ms * 1000), '%Y%m%d%H%M%S') AS row_key, date, msisdn, ms
  FROM typed WHERE ms IS NOT NULL
)
SELECT row_key, date, msisdn FROM keyed
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY ms DESC, date DESC) = 1
"""


def rejected_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per branch and reason: listener invalid and not-listen, sum invalid, import bad time."""
    bad_time = traffic_import_rows(read_raw(spark, data_dir, "traffic_lines")).agg(
        F.count_if(F.col("ms").isNull()).alias("count")
    )
    imports = bad_time.select(F.lit("import").alias("branch"), F.lit("bad_time").alias("reason"), "count")
    return listening_rejections(listens(spark, data_dir)).unionByName(imports)


REJECTED_LINE_COUNTS_SQL = LISTENS_SQL + """
, traffic_times AS (
  SELECT CASE WHEN regexp_full_match(trim(string_split(line, chr(9))[1], ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(string_split(line, chr(9))[1], ' ') AS BIGINT) END AS ms
  FROM traffic_lines
)
SELECT 'listeners' AS branch, 'invalid' AS reason, count(*) FILTER (WHERE listen_status = 'invalid') AS count FROM listens
UNION ALL SELECT 'listeners', 'not_listen', count(*) FILTER (WHERE listen_status = 'not_listen') FROM listens
UNION ALL SELECT 'sums', 'invalid', count(*) FILTER (WHERE NOT sum_valid) FROM listens
UNION ALL SELECT 'import', 'bad_time', count(*) FILTER (WHERE ms IS NULL) FROM traffic_times
"""


def traffic_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber and UTC hour of day: usable sessions and up/down bytes, for capacity planning.

    Lines without a readable report time are left out; the hour is taken
    from the epoch value in UTC whatever the session zone.  Partial sums
    fold a hot subscriber map-side.
    """
    raw = read_raw(spark, data_dir, "traffic_lines")
    split = raw.select(split_keep_all(F.col("line"), "\t").alias("_f"))
    f = F.col("_f")
    typed = split.select(
        within_calendar(report_millis(field(f, 0))).alias("ms"),
        field(f, 1).alias("msisdn"),
        strict_long(field(f, 6)).alias("up_packets"),
        strict_long(field(f, 7)).alias("down_packets"),
        strict_long(field(f, 8)).alias("up_bytes"),
        strict_long(field(f, 9)).alias("down_bytes"),
    )
    usable = (
        F.col("ms").isNotNull() & F.col("msisdn").isNotNull() & F.col("up_packets").isNotNull()
        & F.col("down_packets").isNotNull() & F.col("up_bytes").isNotNull() & F.col("down_bytes").isNotNull()
    )
    hour = F.hour(utc_wall_clock(F.col("ms")))
    agg = typed.groupBy("msisdn", hour.alias("hour")).agg(
        F.count_if(usable).alias("sessions"),
        F.sum(F.when(usable, F.col("up_bytes"))).alias("up_bytes"),
        F.sum(F.when(usable, F.col("down_bytes"))).alias("down_bytes"),
    )
    return agg.where(F.col("sessions") > 0).select("msisdn", F.col("hour").cast("int"), "sessions", "up_bytes", "down_bytes")


TRAFFIC_HOURLY_PROFILE_SQL = TRAFFIC_SQL + """
SELECT msisdn, CAST(hour(make_timestamp(ms * 1000)) AS INTEGER) AS hour, count(*) AS sessions,
       CAST(sum(up_bytes) AS BIGINT) AS up_bytes, CAST(sum(down_bytes) AS BIGINT) AS down_bytes
FROM typed
WHERE ms IS NOT NULL AND msisdn IS NOT NULL AND up_packets IS NOT NULL AND down_packets IS NOT NULL
  AND up_bytes IS NOT NULL AND down_bytes IS NOT NULL
GROUP BY 1, 2
"""


def data_allowance_alerts(spark: SparkSession, data_dir: str, allowance: int = 1_000_000) -> DataFrame:
    """When each subscriber's up and down bytes of a month (UTC) first reached ``allowance``.

    Running sums go through one day at a time and start from the sum of the month's earlier
    days, so a subscriber with very many sessions is shared out over many tasks.
    """
    sessions = traffic(spark, data_dir).where(F.col("usable") & F.col("report_time").isNotNull())
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_millis("report_time") / 86_400_000).cast("int"))
    times = sessions.groupBy("msisdn", "report_time").agg(F.sum(F.col("up_bytes") + F.col("down_bytes")).alias("bytes"))
    times = times.withColumn("day", day)
    month = Window.partitionBy("msisdn", "month")
    days = times.groupBy("msisdn", "day").agg(F.sum("bytes").alias("in_day")).withColumn("month", F.trunc("day", "month"))
    days = days.select(
        "msisdn", "day", "month", F.sum("in_day").over(month).alias("month_bytes"),
        (F.sum("in_day").over(month.orderBy("day")) - F.col("in_day")).alias("before"),
    )
    so_far = F.sum("bytes").over(Window.partitionBy("msisdn", "day").orderBy("report_time"))
    reached = times.join(days, ["msisdn", "day"]).withColumn("used_bytes", F.col("before") + so_far)
    return reached.where(F.col("used_bytes") >= allowance).groupBy("msisdn", "month").agg(
        F.min("report_time").alias("reached_at"), F.min_by("used_bytes", "report_time").alias("used_bytes"),
        F.max("month_bytes").alias("month_bytes"),
    )


DATA_ALLOWANCE_ALERTS_SQL = TRAFFIC_SQL + """
, times AS (
  SELECT msisdn, CAST(date_trunc('month', report_time) AS DATE) AS month, report_time, sum(up_bytes + down_bytes) AS bytes
  FROM records WHERE usable AND report_time IS NOT NULL GROUP BY ALL
), running AS (
  SELECT *, sum(bytes) OVER (PARTITION BY msisdn, month ORDER BY report_time) AS used,
         sum(bytes) OVER (PARTITION BY msisdn, month) AS total
  FROM times
)
SELECT msisdn, month, report_time AS reached_at, CAST(used AS BIGINT) AS used_bytes, CAST(total AS BIGINT) AS month_bytes
FROM running WHERE used >= 1000000
QUALIFY row_number() OVER (PARTITION BY msisdn, month ORDER BY report_time) = 1
"""


def traffic_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mobile data use per day, network and site category (level 3), with subtotals down to everything (level 0).

    Each subscriber counts once at every level. Sessions are first added up for each subscriber, so a hot one
    costs no task more than the others.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("report_time") / 86_400).cast("int"))
    sessions = traffic(spark, data_dir).where("usable and report_time is not null")
    parts = sessions.groupBy(day.alias("day"), F.regexp_replace("ap", "^[^:]*:", "").alias("network"), "category", "msisdn").agg(
        F.count("*").alias("n"), F.sum(F.col("up_bytes") + F.col("down_bytes")).alias("bytes")
    )
    report = parts.rollup("day", "network", "category").agg(
        F.bit_count(F.grouping_id()).alias("unused"), F.sum("n").alias("sessions"), F.count_distinct("msisdn").alias("subscribers"),
        F.sum("bytes").alias("bytes"),
    )
    return report.where("sessions > 0").select((3 - F.col("unused")).cast("int").alias("level"), "day", "network", "category", "sessions", "subscribers", "bytes")


TRAFFIC_USAGE_REPORT_SQL = TRAFFIC_SQL + """
, sessions AS (
  SELECT CAST(report_time AS DATE) AS day, CASE WHEN contains(ap, ':') THEN substr(ap, instr(ap, ':') + 1) ELSE ap END AS network,
         category, msisdn, up_bytes + down_bytes AS bytes
  FROM records WHERE usable AND report_time IS NOT NULL
)
SELECT CAST(3 - bit_count(GROUPING(day, network, category)) AS INTEGER) AS level, day, network, category, count(*) AS sessions,
       count(DISTINCT msisdn) AS subscribers, CAST(sum(bytes) AS BIGINT) AS bytes
FROM sessions GROUP BY ROLLUP (day, network, category)
"""
