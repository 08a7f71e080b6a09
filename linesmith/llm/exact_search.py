"""Exact top-k search by inner product over whole-number vectors, with block-at-a-time pruning.

Rows lie in blocks of neighbouring ids. A block keeps the largest and smallest weight of each
term (component); a query's terms summed over these bound every score in the block. Each query
visits the blocks from the highest bound down and stops where bounds fall below its k-th score.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.graph import stored
from linesmith.llm.vectors import best, best_rows, search_tiles, usable_vectors

BLOCK_ROWS = 64
RANGE_ROWS = 16_384
QUERY_ROWS = 4_096


def _pruned_search(query_ids, queries, ids, rows, _, k: int):
    safe = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1] < 2**53
    kind = np.float64 if safe else np.int64  # doubles hold these whole-number sums exactly
    queries, rows = queries.astype(kind), rows.astype(kind)
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    places = np.arange(BLOCK_ROWS)
    for query, weights, bound in zip(query_ids, queries, bounds):
        order = np.argsort(-bound, kind="stable")
        found, scores, at, step = ids[:0], np.empty(0, kind), 0, 2
        while at < len(order) and (len(found) < k or bound[order[at]] >= scores[-1]):
            at_rows = (starts[order[at : at + step], None] + places).ravel()
            at_rows = at_rows[at_rows < len(ids)]
            at_rows = at_rows[ids[at_rows] != query]
            found, scores = np.concatenate([found, ids[at_rows]]), np.concatenate([scores, rows[at_rows] @ weights])
            keep = best(found, scores, k)
            found, scores, at, step = found[keep], scores[keep], at + step, step * 2
        yield query, found, scores.astype(np.int64)


def exact_top_k(
    queries: DataFrame, rows: DataFrame, k: int = 10, scale: int = 1024,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """Each query's ``k`` highest inner products over ``rows``, a row with the query's own id aside.

    Components x count as ``floor(scale * x)``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller id. Vectors that are null, empty or not finite
    throughout take no part; shorter vectors count as padded with zeros. Scores must fit 64 bits.
    Queries and rows meet in tiles of bounded size, so neither side is ever broadcast.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    rows = usable_vectors(rows, id_column, vector_column).withColumn("vector", whole)
    queries = usable_vectors(queries, id_column, vector_column).withColumn("vector", whole)
    ranges = -(-rows.count() // RANGE_ROWS) or 1
    rows = stored(rows.repartitionByRange(ranges, "id").withColumn("tile", F.spark_partition_id().cast("bigint")), "ranges")
    last = rows.agg(F.max("tile")).first()[0] or 0
    parts = -(-queries.count() // QUERY_ROWS) or 1
    queries = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(
        "tile", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(last).cast("bigint")))
    )
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    return best_rows(search_tiles(queries, rows, partial(_pruned_search, k=k), "bigint"), k)
