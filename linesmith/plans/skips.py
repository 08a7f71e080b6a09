"""Skip prediction from the listening log: how likely a user is to skip a track.

The model is an empirical-Bayes blend of three rates, all computed with
grouped aggregates: the global skip rate, each track's rate and each
user's rate, the latter two shrunk toward the global rate by m
pseudo-lines (estimated from the data) so sparse or uninformative tracks
and users stay near the average.  A pair's
score combines them on the log-odds scale:

    logit(p) = logit(track rate) + logit(user rate) - logit(global rate)

Training lines are those valid under the sum rule whose user id parses;
the label is ``skip > 0``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.plans.listening import listens

_EPS = 1e-6


def training_rows(parsed: DataFrame) -> DataFrame:
    rows = parsed.where(F.col("sum_valid") & F.col("user_id").isNotNull())
    return rows.select("user_id", "track_id", (F.col("skip") > 0).cast("int").alias("skipped"))


def _logit(p: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(_EPS)), F.lit(1 - _EPS))
    return F.log(q / (1 - q))


def fit_skip_model(rows: DataFrame, strength: float | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(global rate, per-track rates, per-user rates) from labelled (user_id, track_id, skipped) rows.

    Each key's rate is (skips + m * p0) / (lines + m).  With ``strength``
    unset, m is estimated per key type by the method of moments: the spread
    of observed rates beyond what binomial noise explains gives the prior
    variance; with no spread left, m is huge and rates stay at p0.
    """
    overall = rows.agg(F.avg("skipped").alias("p0"))

    def shrunk(key: str) -> DataFrame:
        counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum("skipped").alias("k")).crossJoin(
            F.broadcast(overall)
        )
        if strength is None:
            rate = F.col("k") / F.col("n")
            moments = counts.agg(
                (F.avg((rate - F.col("p0")) ** 2) - F.avg(F.col("p0") * (1 - F.col("p0")) / F.col("n"))).alias("tau2"),
                F.first("p0").alias("p0m"),
            )
            m = F.when(
                F.col("tau2") > 0, F.greatest(F.col("p0m") * (1 - F.col("p0m")) / F.col("tau2") - 1, F.lit(0.0))
            ).otherwise(F.lit(1e9))
            counts = counts.crossJoin(F.broadcast(moments.select(m.alias("m"))))
        else:
            counts = counts.withColumn("m", F.lit(float(strength)))
        rate = (F.col("k") + F.col("m") * F.col("p0")) / (F.col("n") + F.col("m"))
        return counts.select(key, rate.alias(f"{key}_rate"))

    return overall, shrunk("track_id"), shrunk("user_id")


def score_pairs(pairs: DataFrame, model: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Add ``skip_probability`` to (user_id, track_id) rows; unseen users or tracks fall back to the global rate."""
    overall, tracks, users = model
    scored = pairs.join(tracks, "track_id", "left")
    scored = scored.join(users, "user_id", "left").crossJoin(F.broadcast(overall))
    p0 = F.col("p0")
    logit = (
        _logit(F.coalesce(F.col("track_id_rate"), p0)) + _logit(F.coalesce(F.col("user_id_rate"), p0)) - _logit(p0)
    )
    probability = (1 / (1 + F.exp(-logit))).alias("skip_probability")
    return scored.select(*[c for c in pairs.columns], probability)


def predict_track_skip(spark: SparkSession, data_dir: str, strength: float | None = None) -> DataFrame:
    """Skip probability of every (user, track) pair in the log, with its observed lines and skips."""
    rows = training_rows(listens(spark, data_dir))
    model = fit_skip_model(rows, strength)
    pairs = rows.groupBy("user_id", "track_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("skipped").cast("bigint").alias("skips")
    )
    return score_pairs(pairs, model).select("user_id", "track_id", "lines", "skips", "skip_probability")
