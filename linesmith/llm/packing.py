"""Best-fit packing of documents into training sequences of several permitted lengths.

Pieces are placed from the longest down. Each goes to the open sequence with the least room that
still holds it. If none does, the length with the least cost for each word is opened among those
that hold it. At the end every sequence shrinks to the shortest permitted length for its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.llm.near_duplicates import _groups
from linesmith.llm.text import bounded_slices, split_words

GROUP_ROWS = 20_000
CAPACITIES = (512, 1024, 2048, 4096)


def sequence_cost(capacity: int, start: float = 64.0, attention: float = 16_384.0) -> float:
    """Relative cost of training on one sequence: a fixed part, a part for each word, and attention."""
    return start + capacity + capacity**2 / attention


def best_fit(lengths: np.ndarray, capacities: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and each sequence's final capacity."""
    capacities = sorted(capacities)
    cheapest = [min(capacities[i:], key=lambda c: sequence_cost(c) / c) for i in range(len(capacities))]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used: list[int] = []
    room: list[tuple[int, int]] = []
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        at = bisect_left(room, (length, -1))
        if at < len(room):
            left, own = room.pop(at)
        else:
            left, own = cheapest[bisect_left(capacities, length)], len(used)
            used.append(0)
        sequence[i], offset[i] = own, used[own]
        used[own] += length
        if left > length:
            insort(room, (left - length, own))
    return sequence, offset, np.array([capacities[bisect_left(capacities, u)] for u in used], np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches, "text"):
        counts = np.diff(split_words(batch.column("text")).first)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts)], ["id", "total"])


def _pack(batches: Iterator[pa.RecordBatch], capacities: Sequence[int]) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches, ["part"]):
        sequence, offset, final = best_fit(group.column("length").to_numpy(), capacities)
        part = int(group.column("part")[0].as_py())
        columns = {"sequence_id": (part << 32) + sequence, "capacity": final[sequence], "offset": offset}
        group = group.drop_columns(["part"])
        for name, values in columns.items():
            group = group.append_column(name, pa.array(values))
        yield from group.to_batches()


def pack_documents(
    docs: DataFrame, capacities: Sequence[int] = CAPACITIES, length: Column | None = None,
    id_column: str = "doc_id", text_column: str = "text", group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Where each piece of each document goes: one row for each piece.

    ``length`` is a document's length in the unit of the capacities, by default its number of words.
    Documents beyond the largest capacity are cut into pieces of that length and a rest. Returns
    ``id``, ``piece`` (from 0), ``start`` and ``length`` in the document, ``sequence_id``,
    ``capacity`` and ``offset`` in the sequence. Empty and null texts have no piece.

    Pieces are packed in groups of ``group_rows`` at most on average, each by one task; what that wastes
    is less than one sequence for each group and capacity.
    """
    most, own = max(capacities), F.col(id_column).cast("bigint").alias("id")
    if length is None:
        sizes = docs.select(own, F.col(text_column).alias("text")).mapInArrow(_count_words, "id bigint, total bigint")
        longest = F.octet_length(text_column) / 2  # a word and its space have two bytes at least
    else:
        sizes, longest = docs.select(own, length.cast("bigint").alias("total")), length
    pieces = sizes.where("total > 0").select(
        "id", "total", F.posexplode(F.sequence(F.lit(0).cast("bigint"), F.col("total") - 1, F.lit(most).cast("bigint"))).alias("piece", "start")
    )
    expected = docs.agg(F.sum(F.floor(F.coalesce(longest, F.lit(0)) / most) + 1)).first()[0] or 0
    parts = max(1, -(-int(expected) // group_rows))
    pieces = pieces.select(
        "id", "piece", "start", F.least(F.col("total") - F.col("start"), F.lit(most)).alias("length"),
        F.pmod(F.xxhash64("id", "start"), F.lit(parts)).alias("part"),
    )
    return pieces.repartition("part").sortWithinPartitions("part", "id", "start").mapInArrow(
        partial(_pack, capacities=tuple(capacities)),
        "id bigint, piece int, start bigint, length bigint, sequence_id bigint, capacity bigint, offset bigint",
    )
