"""What vector searches share: usable vectors, tiles of queries and rows, and the best rows of each query."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linesmith.llm.near_duplicates import _groups

def usable_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of every row whose vector has only finite components.

    Null, empty and partly null vectors are left out, and so are rows without an id. Of rows
    that repeat an id, one is kept.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (
        df.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        .where("id is not null and size(vector) > 0").where(finite).dropDuplicates(["id"])
    )


def matrix(table: pa.Table) -> np.ndarray:
    """The vectors as rows, the shorter ones padded with zeros."""
    column = table.column("vector").combine_chunks()
    lengths, flat = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
    if len(lengths) and lengths.min() == lengths.max():
        return flat.reshape(len(lengths), -1)
    out = np.zeros((len(lengths), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def search_tiles(
    queries: DataFrame, rows: DataFrame, search: Callable, score: str
) -> DataFrame:
    """Run ``search(query_ids, queries, row_ids, rows, bounds)`` on each tile.

    Both inputs have ``tile``, ``part``, ``id`` and ``vector``; queries may have a ``bound`` that
    scores must reach. ``search`` yields for each query its id with arrays of row ids and scores.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _groups(batches, ["tile", "part"]):
            cut = int(np.count_nonzero(tile.column("is_row").to_numpy() == 0))
            if 0 < cut < tile.num_rows:
                a, b = same_width(matrix(tile.slice(0, cut)), matrix(tile.slice(cut)))
                ids, bounds = tile.column("id").to_numpy(), tile.column("bound").to_numpy()[:cut]
                for query, found, scores in search(ids[:cut], a, ids[cut:], b, bounds):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), query)), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"]
                    )

    lowest = F.lit(float("-inf")).alias("bound")
    bound = "bound" if "bound" in queries.columns else lowest
    both = queries.select("tile", "part", F.lit(0).alias("is_row"), "id", "vector", bound).union(
        rows.select("tile", "part", F.lit(1).alias("is_row"), "id", "vector", lowest)
    )
    return both.repartition("tile", "part").sortWithinPartitions("tile", "part", "is_row", "id").mapInArrow(
        run, f"query_id bigint, vec_id bigint, score {score}"
    )


def best_rows(found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest scores with their ranks; ties go to the smaller id."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]
