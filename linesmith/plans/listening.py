"""Listening-statistics jobs: unique listeners, play totals and their merge, per track.

The whole statistics job is one aggregate over one scan: a distinct count
of listeners (planned by Spark as a (track, user) pre-aggregation, so a hot
track is spread over many tasks) next to conditional sums, combined
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.sinks.publish import fresh_output
from linesmith.sinks.text import read_delimited, write_delimited
from linesmith.sources.listening import parse_listens
from linesmith.sources.tables import read_raw

STATS_COLUMNS = ("track_id", "listeners", "plays", "scrobbles", "radio_plays", "skips")
STATS_SCHEMA = "track_id int, listeners bigint, plays bigint, scrobbles bigint, radio_plays bigint, skips bigint"


def listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_listens(read_raw(spark, data_dir, "listen_lines"))


def listener_pairs(parsed: DataFrame) -> DataFrame:
    """Distinct (track_id, user_id) of real listens.

    Written as a grouping whose filter reads an aggregate flag: a filter on
    the parsed columns themselves would be pushed under the parsing
    projection and re-parse each line once per use.
    """
    is_listen = F.col("listen_status") == "listen"
    grouped = parsed.groupBy("track_id", "user_id").agg(F.max(is_listen).alias("_listen"))
    return grouped.where(F.col("_listen")).select("track_id", "user_id")


def unique_listeners_of(parsed: DataFrame) -> DataFrame:
    return listener_pairs(parsed).groupBy("track_id").agg(F.count(F.lit(1)).alias("listeners"))


def unique_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users with a real listen per track."""
    return unique_listeners_of(listens(spark, data_dir))


LISTENS_SQL = """
WITH tokens AS (
  SELECT line,
    regexp_full_match(line, '[\\x00-\\x20]*') AS blank,
    CASE WHEN line = '' THEN [''] ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS t
  FROM listen_lines
), typed AS (
  SELECT blank,
    CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END AS user_id,
    CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS INTEGER) END AS track_id,
    CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN TRY_CAST(t[3] AS INTEGER) END AS scrobbles,
    CASE WHEN regexp_full_match(t[4], '[+-]?[0-9]+') THEN TRY_CAST(t[4] AS INTEGER) END AS radio,
    CASE WHEN regexp_full_match(t[5], '[+-]?[0-9]+') THEN TRY_CAST(t[5] AS INTEGER) END AS skip
  FROM tokens
), listens AS (
  SELECT *,
    CASE WHEN blank OR scrobbles IS NULL OR radio IS NULL THEN 'invalid'
         WHEN scrobbles <= 0 AND radio <= 0 THEN 'not_listen'
         WHEN track_id IS NULL OR user_id IS NULL THEN 'invalid'
         ELSE 'listen' END AS listen_status,
    (NOT blank AND track_id IS NOT NULL AND scrobbles IS NOT NULL AND radio IS NOT NULL AND skip IS NOT NULL)
      AS sum_valid
  FROM typed
), unique_listeners AS (
  SELECT track_id, count(DISTINCT user_id) AS listeners FROM listens WHERE listen_status = 'listen' GROUP BY track_id
), track_totals AS (
  SELECT track_id, CAST(sum(scrobbles) + sum(radio) AS BIGINT) AS plays, CAST(sum(scrobbles) AS BIGINT) AS scrobbles,
         CAST(sum(radio) AS BIGINT) AS radio_plays, CAST(sum(skip) AS BIGINT) AS skips
  FROM listens WHERE sum_valid GROUP BY track_id
), track_statistics AS (
  SELECT coalesce(u.track_id, s.track_id) AS track_id, coalesce(u.listeners, 0) AS listeners,
         coalesce(s.plays, 0) AS plays, coalesce(s.scrobbles, 0) AS scrobbles,
         coalesce(s.radio_plays, 0) AS radio_plays, coalesce(s.skips, 0) AS skips
  FROM unique_listeners u FULL OUTER JOIN track_totals s ON u.track_id = s.track_id
)
"""

UNIQUE_LISTENERS_SQL = LISTENS_SQL + "SELECT * FROM unique_listeners"


def track_totals_of(parsed: DataFrame) -> DataFrame:
    """Per-track sums over sum-valid lines, as conditional sums with a presence flag."""
    valid_sum = F.col("sum_valid")

    def total(c):
        return F.sum(F.when(valid_sum, F.col(c).cast("bigint")))

    agg = parsed.groupBy("track_id").agg(
        total("scrobbles").alias("scrobbles"), total("radio").alias("radio_plays"), total("skip").alias("skips"),
        F.max(valid_sum).alias("_present"),
    )
    return agg.where(F.col("_present")).select(
        "track_id", (F.col("scrobbles") + F.col("radio_plays")).alias("plays"), "scrobbles", "radio_plays", "skips"
    )


def track_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-track sums over every sum-valid line (repeated lines count each time); plays = scrobbles + radio."""
    return track_totals_of(listens(spark, data_dir))


TRACK_TOTALS_SQL = LISTENS_SQL + "SELECT * FROM track_totals"


def track_statistics_of(parsed: DataFrame) -> DataFrame:
    """Both branches in one aggregate; each branch applies its own validity rule.

    Conditions live inside the aggregates and a presence flag filters the
    grouped rows, so every line is parsed once.
    """
    is_listen = F.col("listen_status") == "listen"
    valid_sum = F.col("sum_valid")

    def total(c):
        return F.coalesce(F.sum(F.when(valid_sum, F.col(c).cast("bigint"))), F.lit(0).cast("bigint"))

    agg = parsed.groupBy("track_id").agg(
        F.count_distinct(F.when(is_listen, F.col("user_id"))).alias("listeners"),
        total("scrobbles").alias("scrobbles"),
        total("radio").alias("radio_plays"),
        total("skip").alias("skips"),
        F.max(is_listen | valid_sum).alias("_present"),
    )
    return agg.where(F.col("_present")).select(
        "track_id", "listeners", (F.col("scrobbles") + F.col("radio_plays")).alias("plays"),
        "scrobbles", "radio_plays", "skips",
    )


def track_statistics(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Unique listeners and play totals per track, merged, written as tab-separated text.

    Earlier output is set aside first. The counts of rejected lines stand in the output's folder
    ``_line_counts``, which Spark's readers skip.
    """
    stats = track_statistics_of(listens(spark, data_dir))
    path = write_delimited(stats, fresh_output(spark, output, "track_statistics"))
    write_delimited(listening_line_counts(spark, data_dir), f"{path}/_line_counts")
    return read_delimited(spark, path, STATS_SCHEMA)


def listening_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job report: invalid and not-listen line counts of each branch."""
    parsed = listens(spark, data_dir)
    return parsed.agg(
        F.count_if(F.col("listen_status") == "invalid").alias("listener_invalid"),
        F.count_if(F.col("listen_status") == "not_listen").alias("not_listen"),
        F.count_if(~F.col("sum_valid")).alias("sum_invalid"),
    )


TRACK_STATISTICS_SQL = LISTENS_SQL + "SELECT * FROM track_statistics"


def merge_partial_track_stats(spark: SparkSession, data_dir: str, workdir: str | None = None) -> DataFrame:
    """Store both branch results separately, then merge them by widening with zeros and adding.

    Equivalent to a full outer join, written as a union and a grouped sum.
    """
    base = fresh_output(spark, workdir, "partial_track_stats")
    parsed = listens(spark, data_dir)
    unique_listeners_of(parsed).write.parquet(f"{base}/unique_listeners")
    track_totals_of(parsed).write.parquet(f"{base}/track_totals")
    return merge_stored_stats(spark.read.parquet(f"{base}/unique_listeners"), spark.read.parquet(f"{base}/track_totals"))


def merge_stored_stats(listeners: DataFrame, totals: DataFrame) -> DataFrame:
    both = listeners.unionByName(totals, allowMissingColumns=True)
    measures = [c for c in STATS_COLUMNS if c != "track_id"]
    filled = both.select("track_id", *[F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")).alias(c) for c in measures])
    return filled.groupBy("track_id").agg(*[F.sum(c).alias(c) for c in measures]).select(*STATS_COLUMNS)


MERGE_PARTIAL_TRACK_STATS_SQL = TRACK_STATISTICS_SQL


def top_tracks_by_listeners(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k tracks with the most listeners (then most plays, then smallest id), ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so no
    task sorts the whole table; the rank is numbered over those k rows only.
    """
    stats = track_statistics_of(listens(spark, data_dir))
    order = [F.col("listeners").desc(), F.col("plays").desc(), F.col("track_id").asc()]
    top = stats.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "track_id", "listeners", "plays"
    )


TOP_TRACKS_BY_LISTENERS_SQL = LISTENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY listeners DESC, plays DESC, track_id) AS INTEGER) AS rank,
       track_id, listeners, plays
FROM track_statistics ORDER BY listeners DESC, plays DESC, track_id LIMIT 100
"""


def approx_unique_listeners(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct listeners per track with a HyperLogLog++ sketch of bounded size per track.

    The sketch is built map-side and merged, so a track's memory is the
    sketch alone (a few KB at ``rsd`` 0.02), however many listeners it has.
    """
    parsed = listens(spark, data_dir)
    is_listen = F.col("listen_status") == "listen"
    est = F.approx_count_distinct(F.when(is_listen, F.col("user_id")), rsd)
    per_track = parsed.groupBy("track_id").agg(est.alias("est"), F.max(is_listen).alias("_listen"))
    return per_track.where(F.col("_listen")).select(
        "track_id", F.greatest(F.col("est"), F.lit(1)).cast("bigint").alias("est_listeners")
    )


def listening_rejections(parsed: DataFrame) -> DataFrame:
    """(branch, reason, count) rows of the listening log's rejected lines."""
    counts = parsed.agg(
        F.count_if(F.col("listen_status") == "invalid").alias("li"),
        F.count_if(F.col("listen_status") == "not_listen").alias("ln"),
        F.count_if(~F.col("sum_valid")).alias("si"),
    )
    def row(branch: str, reason: str, count: str):
        return F.struct(F.lit(branch).alias("branch"), F.lit(reason).alias("reason"), F.col(count).alias("count"))

    return counts.select(
        F.inline(F.array(row("listeners", "invalid", "li"), row("listeners", "not_listen", "ln"), row("sums", "invalid", "si")))
    )
