"""Short codes for vectors: each of several equal parts is named by the nearest entry of a codebook.

Codebooks are fitted by k-means in whole numbers, so the result doesn't depend on how rows are
dealt out. Parts are sorted along a Hilbert curve and cut into flat blocks of neighbours; a block
keeps the smallest and largest value of each component (its box) and their sums. The distances
from a box to the entries leave a short list of entries that can be nearest to any of its parts.
Where one is left, the block's sums go to it at once; only the other blocks compare their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.graph import discard, stored
from linesmith.llm.labelled import with_row
from linesmith.llm.vectors import matrix

SLICE_ROWS = 4096
BLOCK_ROWS = 16
FARTHEST = np.iinfo(np.int64).max


class Blocks(NamedTuple):
    """One part of many vectors: ``values`` by block, place and component; a short last block repeats its last row."""

    values: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point (components of ``bits`` bits, 63 bits in all at most) on a Hilbert curve."""
    x = points.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for row in x:
            high = (row >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (x[0] ^ row) & below)
            x[0] ^= np.where(high, below, swapped)
            row ^= swapped
    for row, before in zip(x[1:], x):
        row ^= before
    turned = np.zeros_like(x[-1])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    keys = np.zeros_like(turned)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | (row >> bit & 1)
    return keys


def sorted_blocks(part: np.ndarray) -> tuple[Blocks, np.ndarray]:
    """Blocks of neighbouring rows, and the rows' places in the order of the blocks."""
    some = part[:, :63]
    spread = some - some.min(axis=0)
    needed = max(1, int(spread.max()).bit_length())
    bits = min(needed, 63 // some.shape[1])
    order = np.argsort(hilbert_keys(spread >> needed - bits, bits), kind="stable")
    values = part[order]
    starts = np.arange(0, len(values), BLOCK_ROWS)
    padded = np.concatenate([values, np.repeat(values[-1:], -len(values) % BLOCK_ROWS, axis=0)])
    measures = (f.reduceat(values, starts) for f in (np.minimum, np.maximum, np.add))
    return Blocks(padded.reshape(len(starts), BLOCK_ROWS, -1), *measures), order


def short_lists(blocks: Blocks, entries: np.ndarray) -> np.ndarray:
    """For each block, which entries may be nearest to one of its rows."""
    above, below = entries - blocks.high[:, None], blocks.low[:, None] - entries
    nearest = (np.maximum(0, np.maximum(above, below)) ** 2).sum(axis=2)
    farthest = (np.maximum(np.abs(entries - blocks.low[:, None]), np.abs(above)) ** 2).sum(axis=2)
    return nearest <= farthest.min(axis=1)[:, None]


def nearest_entries(values: np.ndarray, listed: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest listed entry of each row and its squared distance; ties go to the first entry."""
    codes, least = np.zeros(values.shape[:2], np.int64), np.full(values.shape[:2], FARTHEST)
    for code, entry in enumerate(entries):
        at = np.flatnonzero(listed[:, code])
        distances = ((values[at] - entry) ** 2).sum(axis=2)
        codes[at] = np.where(distances < least[at], code, codes[at])
        least[at] = np.minimum(distances, least[at])
    return codes, least


def _parts(batches: Iterator[pa.RecordBatch], scale: int, parts: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of rows with their vectors in whole numbers, by part, row and component."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            some = batch.slice(at, SLICE_ROWS)
            vectors = np.floor(matrix(pa.Table.from_batches([some])) * scale).astype(np.int64)
            vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
            yield some, vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def _store_blocks(batches: Iterator[pa.RecordBatch], **shape: int) -> Iterator[pa.RecordBatch]:
    for some, vectors in _parts(batches, **shape):
        rows = [(part, some.num_rows, *(x.tobytes() for x in sorted_blocks(values)[0])) for part, values in enumerate(vectors)]
        types = (pa.int32(), pa.int64(), *[pa.binary()] * 4)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["part", "n", *Blocks._fields])


def _sum_up(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums and counts of the parts nearest to each entry, over all blocks of a task."""
    parts, entries, width = codebooks.shape
    sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
    for batch in batches:
        for row in range(batch.num_rows):
            part, n = batch.column("part")[row].as_py(), batch.column("n")[row].as_py()
            flat = (np.frombuffer(batch.column(c)[row].as_buffer(), np.int64) for c in Blocks._fields)
            values, low, high, total = (x.reshape(-1, width) for x in flat)
            blocks = Blocks(values.reshape(len(low), BLOCK_ROWS, width), low, high, total)
            listed = short_lists(blocks, codebooks[part])
            sizes = np.minimum(BLOCK_ROWS, n - np.arange(len(low)) * BLOCK_ROWS)
            alone = listed.sum(axis=1) == 1
            only = listed[alone].argmax(axis=1)
            np.add.at(sums[part], only, total[alone])
            np.add.at(counts[part], only, sizes[alone])
            real = np.arange(BLOCK_ROWS) < sizes[~alone, None]
            codes = nearest_entries(blocks.values[~alone], listed[~alone], codebooks[part])[0][real]
            np.add.at(sums[part], codes, blocks.values[~alone][real])
            np.add.at(counts[part], codes, 1)
    part, entry = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))],
        ["part", "entry", "n", "sums"],
    )


def _encode(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, **shape: int) -> Iterator[pa.RecordBatch]:
    for some, vectors in _parts(batches, **shape):
        codes, error = np.empty((some.num_rows, len(vectors)), np.uint8), np.zeros(some.num_rows, np.int64)
        for part, values in enumerate(vectors):
            blocks, order = sorted_blocks(values)
            found, distances = nearest_entries(blocks.values, short_lists(blocks, codebooks[part]), codebooks[part])
            codes[order, part] = found.ravel()[: len(order)]
            error[order] += distances.ravel()[: len(order)]
        out = [some.column("id"), pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(error)]
        yield with_row(pa.RecordBatch.from_arrays(out, ["id", "code", "error"]), some)


def fit_codebooks(rows: DataFrame, parts: int, entries: int, rounds: int, scale: int, width: int) -> np.ndarray:
    """Whole-number entries by part, entry and component. Each round brings one sum for each entry to the driver."""
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    codebooks = np.concatenate([v for _, v in _parts(first.combine_chunks().to_batches(), scale, parts, width)], axis=1)
    made: list[str] = []
    schema = "part int, n bigint, values binary, low binary, high binary, sums binary"
    shape = {"scale": scale, "parts": parts, "width": width}
    blocks = stored(rows.select("vector").mapInArrow(partial(_store_blocks, **shape), schema), "blocks", made)
    for _ in range(rounds):
        found = blocks.mapInArrow(partial(_sum_up, codebooks=codebooks), "part bigint, entry bigint, n bigint, sums array<bigint>")
        found = found.select("part", "entry", "n", F.posexplode("sums").alias("place", "total"))
        codebooks = codebooks.copy()
        for part, entry, place, total, n in found.groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("n")).collect():
            codebooks[part, entry, place] = total // n
    discard(rows.sparkSession, made)
    return codebooks


def compress_vectors(
    rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
    id_column: str = "vec_id", vector_column: str = "embedding", carry: tuple[str, ...] = (),
) -> tuple[DataFrame, np.ndarray]:
    """Each vector as one code byte for each of ``parts`` equal parts, and the codebooks.

    Components x count as ``floor(scale * x)``. A codebook (at most 256 ``entries``) starts as the parts of
    the vectors with the smallest ids; each round moves every entry to the floored mean of the parts nearest
    to it, if there are any. The table has ``id``, ``code`` (two hex digits for each part) and ``error``, the
    squared distance between vector and entries; ``carry`` names columns to keep in a struct ``row``.

    Vectors that are null or hold a null or non-finite component are left out. Rows with a null id or one that
    others have too are kept, each for itself. Vectors shorter than the longest, or than a multiple of
    ``parts``, count as padded with zeros. Components may have up to 28 bits after scaling.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    carried = [F.struct(*carry).alias("row")] if carry else []
    usable = rows.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), *carried
    ).where(F.col("vector").isNotNull() & finite)
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    shape = {"scale": scale, "parts": parts, "width": max(1, -(-longest // parts)) * parts}
    if longest:
        codebooks = fit_codebooks(usable.select(F.col("id"), "vector"), parts, entries, rounds, scale, shape["width"])
    else:
        codebooks = np.zeros((parts, 1, 1), np.int64)
    kept = f", row {usable.schema['row'].dataType.simpleString()}" if carry else ""
    return usable.mapInArrow(partial(_encode, codebooks=codebooks, **shape), f"id bigint, code string, error bigint{kept}"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
