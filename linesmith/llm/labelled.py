"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no classifier learns from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, folds: int, fold: int, id_column: str = "doc_id"
) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents outside the held-out fold.

    Rows are chosen by a hash of their id, so that every run draws the same and labels keep
    their shares. Only the chosen ids are broadcast, at most ``rows`` of them.
    """
    usable = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")).where(
        ~held_out("id", folds, fold) & F.col("label").isin(0, 1)
    )
    chosen = usable.orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("text", "label")


def text_rows(docs: DataFrame, id_column: str, text_column: str, carry: Sequence[str]) -> tuple[DataFrame, str]:
    """``id`` and ``text`` and, where columns are to be carried along, the struct ``row`` of them with its type for a schema."""
    rows = docs.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"), *([F.struct(*carry).alias("row")] if carry else [])
    )
    return rows, f", row {rows.schema['row'].dataType.simpleString()}" if carry else ""


def with_row(out: pa.RecordBatch, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Results with the carried columns of the rows that they belong to."""
    return out.append_column("row", batch.column("row")) if "row" in batch.schema.names else out


def fit_logistic(features: np.ndarray, labels: np.ndarray, rounds: int = 30, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, the constant last."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = logistic(x @ weights)
        slope = x.T @ (labels - p) / len(x) - ridge * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
