"""Approximate nearest neighbours by inner product: inverted lists with an adaptive dimension scan.

One extra component turns the largest inner product into the smallest distance. Vectors are
rotated at random, so that any first few components estimate the whole distance. Within each
probed list a query reads them in column blocks; a hypothesis test on the partial distance
drops most candidates early, and the rest are scored on their original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.graph import stored
from linesmith.llm.vectors import best_rows, matrix, same_width, search_tiles, usable_vectors

LIST_ROWS = 4_096
CENTRES = 1_024
BROADCAST_LISTS = 500_000
COLUMNS = 16
CERTAINTY = 2.0
PAIRS = 1 << 20


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that gives them all the same length."""
    rest = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    step = max(1, PAIRS // len(centres))
    return np.concatenate([_distances(points[i : i + step], centres).argmin(axis=1) for i in range(0, len(points), step)])


def _centres(sample: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Centres by k-means."""
    centres = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = _nearest(sample, centres)
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        centres[used] = np.add.reduceat(sample[order], starts) / np.diff([*starts, len(sample)])[:, None]
    return centres


def fit_lists(
    sample: np.ndarray, lists: int, k: int, recall: float, most_centres: int = CENTRES
) -> list[tuple[np.ndarray, int]]:
    """Levels of centres that together make up ``lists`` lists, each with how many centres to probe.

    Every level divides what the centres of the levels above leave of a vector, so the number of
    lists can grow with the table while no level has more than ``most_centres``. The number of
    probes is measured: over some of the sample, how far down a query's ranking of the centres
    its true neighbours lie. Its margin allows for neighbours lost to early abandoning.
    """
    rng = np.random.default_rng(11)
    depth = 1
    while most_centres**depth < lists:
        depth += 1
    each = int(np.ceil(round(lists ** (1 / depth), 6)))
    tried = rng.choice(len(sample), min(256, len(sample)), replace=False)
    true = np.argsort(_distances(sample[tried], sample), axis=1)[:, 1 : k + 1]
    asked = np.repeat(sample[tried], true.shape[1], axis=0)
    asked[:, -1] = 0
    true, levels = true.ravel(), []
    for _ in range(depth):
        centres = _centres(sample, each, rng)
        nearest, probes = _nearest(sample, centres), len(centres)
        if len(true):
            distances = _distances(asked, centres)
            own = distances[np.arange(len(true)), nearest[true]]
            rank = np.sort((distances < own[:, None]).sum(axis=1))
            probes = int(rank[int((len(rank) - 1) * (1 - (1 - recall) / 2 / depth))]) + 1
        levels.append((centres, probes))
        asked -= centres[nearest[true]]
        sample = sample - centres[nearest]
    return levels


def _file(
    batches: Iterator[pa.RecordBatch], levels: list[tuple[np.ndarray, int]], longest: float, probe: bool
) -> Iterator[pa.RecordBatch]:
    """Add the nearest list to each row to store, or the lists to probe, nearest first, to each query (``longest`` 0)."""
    for batch in batches:
        if batch.num_rows:
            vectors, _ = same_width(matrix(pa.Table.from_batches([batch])), levels[0][0][:1, :-1])
            # Components beyond those of the sample don't help to find the list.
            vectors = vectors[:, : levels[0][0].shape[1] - 1]
            rest, tiles = _lifted(vectors, longest), np.zeros((batch.num_rows, 1), np.int64)
            for centres, probes in levels:
                near = np.argsort(_distances(rest, centres), axis=1)[:, : probes if probe else 1]
                rest = (rest[:, None] - centres[near]).reshape(-1, rest.shape[1])
                tiles = (tiles.reshape(-1, 1) * len(centres) + near).reshape(batch.num_rows, -1)
            column = pa.array(tiles.tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.select(["id", "vector"]).columns, column], ["id", "vector", "tiles"])


def _adaptive_search(query_ids, queries, ids, rows, bounds, k: int, longest: float):
    """Search all queries of a tile together, column block by column block."""
    width = rows.shape[1] + 1
    turn = np.linalg.qr(np.random.default_rng(12).standard_normal((width, width)))[0]
    turned, asked = _lifted(rows, longest) @ turn, _lifted(queries, 0) @ turn
    limits = longest + (queries**2).sum(axis=1) - 2 * bounds
    step = max(1, PAIRS // (len(ids) + k * width))
    for at in range(0, len(query_ids), step):
        chunk = slice(at, at + step)
        query, row = _near_pairs(asked[chunk], turned, query_ids[chunk, None] == ids, limits[chunk], k, 1e-9 * longest)
        query += at
        scores = (rows[row] * queries[query]).sum(axis=1)
        keep = np.flatnonzero(scores >= bounds[query])
        keep = keep[np.lexsort((ids[row[keep]], -scores[keep], query[keep]))]
        # The place of each pair among those of its query.
        place = np.arange(len(keep)) - np.searchsorted(query[keep], query[keep])
        keep = keep[place < k]
        yield query_ids[query[keep]], ids[row[keep]], scores[keep]


def _near_pairs(
    asked: np.ndarray, turned: np.ndarray, own: np.ndarray, limits: np.ndarray, k: int, rounding: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a row whose distance may be within the query's limit, or among its ``k`` smallest."""
    width = turned.shape[1]
    partial_sums = np.where(own, np.inf, 0.0)
    query = row = None
    for a in range(0, width, COLUMNS):
        b = min(a + COLUMNS, width)
        if query is None:
            partial_sums += _distances(asked[:, a:b], turned[:, a:b])
        else:
            partial_sums += ((turned[row, a:b] - asked[query, a:b]) ** 2).sum(axis=1)
        if a == 0 and len(turned) > k:
            near = np.argpartition(partial_sums, k - 1, axis=1)[:, :k]
            limits = np.minimum(limits, ((turned[near] - asked[:, None]) ** 2).sum(axis=2).max(axis=1))
        # The share of a distance that b of its rotated components hold follows a beta distribution.
        share = b / width
        most = (limits + rounding) * min(1, share + CERTAINTY * np.sqrt(2 * share * (1 - share) / (width + 2)))
        if query is not None:
            stay = partial_sums <= most[query]
            query, row, partial_sums = query[stay], row[stay], partial_sums[stay]
            continue
        stay = (partial_sums <= most[:, None]) & ~own
        # Whole blocks are multiplied while many pairs are left, single pairs after that.
        if b == width or np.count_nonzero(stay) * 16 < stay.size:
            query, row = np.nonzero(stay)
            partial_sums = partial_sums[query, row]
        else:
            partial_sums[~stay] = np.inf
    return query, row


def nearest_neighbours(
    queries: DataFrame, rows: DataFrame, k: int = 20, recall: float = 0.95, sample_rows: int = 20_000,
    id_column: str = "vec_id", vector_column: str = "embedding", list_rows: int = LIST_ROWS, most_centres: int = CENTRES,
) -> DataFrame:
    """Each query's ``k`` nearest rows by inner product, a row with the query's own id aside.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product of the
    original vectors in double precision; ties go to the smaller id. Vectors that are null, zero,
    empty or not finite throughout take no part; shorter ones count as padded with zeros.

    The lists' centres and the number of probes are fitted on at most ``sample_rows`` rows; every
    row is filed. There is a list for every ``list_rows`` rows, by as many levels of up to
    ``most_centres`` centres as that takes. A list with many rows is searched in parts, so that no
    task holds it whole.
    """
    some = F.exists("vector", lambda x: x != 0)
    rows = stored(usable_vectors(rows, id_column, vector_column).where(some), "vectors")
    queries = usable_vectors(queries, id_column, vector_column).where(some)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = rows.agg(F.count("*"), F.max(square)).first()
    if not count:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    picked = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()
    lists = -(-count // list_rows)
    levels = fit_lists(_lifted(matrix(picked), longest), lists, k, recall, most_centres)

    schema = "id bigint, vector array<double>, tiles array<bigint>"
    filed = rows.mapInArrow(partial(_file, levels=levels, longest=longest, probe=False), schema)
    filed = stored(filed.select("id", "vector", F.col("tiles")[0].alias("tile")), "lists")
    parts = filed.groupBy("tile").agg(F.ceil(F.count("*") / list_rows).alias("parts"))
    if lists <= BROADCAST_LISTS:
        parts = F.broadcast(parts)
    filed = filed.join(parts, "tile").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    asked = queries.mapInArrow(partial(_file, levels=levels, longest=0.0, probe=True), schema)
    asked = asked.select("id", "vector", F.posexplode("tiles").alias("place", "tile")).join(parts, "tile")
    asked = stored(asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))), "probes")
    search = partial(_adaptive_search, k=k, longest=longest)
    # The nearest list gives each query a k-th score, which rows of its other lists must reach.
    nearest = stored(best_rows(search_tiles(asked.where("place = 0"), filed, search, "double"), k), "nearest")
    bounds = nearest.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bound"))
    others = asked.where("place > 0").join(bounds, "id", "left").fillna(float("-inf"), ["bound"])
    found = search_tiles(others, filed, search, "double").union(nearest.select("query_id", "vec_id", "score"))
    return best_rows(found, k)
