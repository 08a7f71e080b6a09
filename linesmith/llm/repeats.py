"""Removal of passages that an earlier document, or an earlier part of the same one, already holds.

Every document is cut into non-overlapping blocks, the fixed anchors, and every rolling window of
the same length probes them. A repeat as long as twice the block holds a whole block of the earlier
text, so no repeat escapes. Hits are then extended: the full windows around them are compared, and
each one that also starts earlier is marked. Marked windows that touch form the maximal repeats.

Blocks, probes and full windows travel packed, as bytes, and each is sent once for each run of
documents that holds it, so that a passage in a third of all documents burdens no single task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.near_duplicates import _groups
from linesmith.llm.text import Words, bounded_slices, hash_windows, hash_words, split_words
from linesmith.operators.ordering import global_row_number

PROBES = "slice int, kind int, batch bigint, segment int, hashes binary, places binary"
WINDOWS = "slice int, kind int, ids binary, counts binary, hashes binary, starts binary"


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Binary cells, each with the bytes of the values from one start to the next."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    )


def _values(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of binary cells in one array, and how many each cell holds."""
    cells = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return np.concatenate([np.empty(0, kind), *cells]), np.array([len(x) for x in cells], np.int64)


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts by the keys, the first one foremost, and where runs of the first key begin in it."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    ordered = keys[0][order]
    return order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(order)])


def _rest(words: Words) -> np.ndarray:
    """For each word, how many words its text has from there on."""
    return np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.begin))


def _probe(batches: Iterator[pa.RecordBatch], window: int, slices: int) -> Iterator[pa.RecordBatch]:
    block = window // 2
    for batch in bounded_slices(batches, "text"):
        words = split_words(batch.column("text"))
        counts = np.diff(words.first)
        hashes = hash_windows(hash_words(words), block)
        long_enough = np.repeat(counts >= window, counts)
        place = np.flatnonzero((long_enough & (_rest(words) >= block))[: len(hashes)])
        if not len(place):
            continue
        hashes = hashes[place]
        anchor = (place - np.repeat(words.first[:-1], counts)[place]) % block == 0
        order, runs = _runs(hashes)
        sent, anchored = order[runs], np.logical_or.reduceat(anchor[order], runs)
        lengths = np.diff(np.append(runs, len(order)))
        ids = batch.column("id").to_numpy()
        key = int.from_bytes(hashlib.blake2b(ids.tobytes(), digest_size=8).digest(), "little", signed=True)

        slot = ((hashes[sent] >> np.uint64(32)) % np.uint64(slices)).astype(np.int64)
        address = slot << 32 | place[sent]
        order = np.argsort(address)
        address, low = address[order], hashes[sent][order].astype(np.uint32) & np.uint32(0x7FFFFFFF)
        low |= anchored[order].astype(np.uint32) << np.uint32(31)
        _, cuts = _runs(address >> 16)

        # What repeats within these documents is known to be a hit.
        known = np.sort(place[np.setdiff1d(np.arange(len(place)), sent[lengths == 1])])
        _, known_cuts = _runs(known >> 16)
        own = key % slices
        rows = [
            (address[cuts] >> 32, 0, address[cuts] >> 16 & 0xFFFF, _packed(low, cuts), _packed(address.astype(np.uint16), cuts)),
            (np.full(len(known_cuts), own), 1, known[known_cuts] >> 16, None, _packed(known.astype(np.uint16), known_cuts)),
            (np.array([own]), 2, np.array([0]), _packed(ids, np.array([0])), _packed(words.first, np.array([0]))),
        ]
        for slot, kind, segment, data, places in rows:
            n = len(slot)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(slot.astype(np.int32)), pa.array(np.full(n, kind, np.int32)), pa.array(np.full(n, key)),
                    pa.array(segment.astype(np.int32)), data if data is not None else pa.nulls(n, pa.binary()), places,
                ],
                ["slice", "kind", "batch", "segment", "hashes", "places"],
            )


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the probes whose words are also an anchor elsewhere; pass known hits and documents on."""
    for table in _groups(batches, ["slice"]):
        kind = table.column("kind").to_numpy()
        yield from table.filter(pa.array(kind != 0)).to_batches()
        probes = table.filter(pa.array(kind == 0))
        hashes, counts = _values(probes.column("hashes"), np.uint32)
        places, _ = _values(probes.column("places"), np.uint16)
        if not len(hashes):
            continue
        order, runs = _runs(hashes & np.uint32(0x7FFFFFFF))
        lengths = np.diff(np.append(runs, len(order)))
        anchored = np.logical_or.reduceat(hashes[order] >> np.uint32(31) == 1, runs)
        hit = np.zeros(len(order), bool)
        hit[order] = np.repeat((lengths > 1) & anchored, lengths)
        row = np.repeat(np.arange(len(counts)), counts)[hit]
        _, cuts = _runs(row)
        found = probes.take(pa.array(row[cuts])).drop_columns(["hashes", "places"]).combine_chunks()
        found = found.append_column("hashes", pa.nulls(len(cuts), pa.binary()))
        yield from found.append_column("places", _packed(places[hit], cuts)).to_batches()


def _hits_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of hits (first and last place) of each document."""
    for table in _groups(batches, ["batch"]):
        kind = table.column("kind").to_numpy()
        about = table.filter(pa.array(kind == 2)).slice(0, 1)
        ids, first = _values(about.column("hashes"), np.int64)[0], _values(about.column("places"), np.int64)[0]
        hits = table.filter(pa.array(kind != 2))
        places, counts = _values(hits.column("places"), np.uint16)
        places = np.unique(places.astype(np.int64) + np.repeat(hits.column("segment").to_numpy().astype(np.int64) << 16, counts))
        if not len(places):
            continue
        doc = np.searchsorted(first, places, "right") - 1
        begin = np.flatnonzero(np.append(True, (np.diff(places) > 1) | (np.diff(doc) > 0)))
        last = np.append(begin[1:], len(places)) - 1
        stretches = np.column_stack([places[begin], places[last]]) - first[doc[begin]][:, None]
        _, cuts = _runs(doc[begin])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[doc[begin][cuts]]), _packed(stretches.astype(np.int32).ravel(), cuts * 2)], ["id", "hits"]
        )


def _extend(batches: Iterator[pa.RecordBatch], window: int, slices: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the full windows around hits, the first of each kind only; later ones are known repeats."""
    for batch in bounded_slices(batches, "text"):
        words = split_words(batch.column("text"))
        single = hash_words(words)
        hashes, blocks = hash_windows(single, window), hash_windows(single, window // 2)
        hits, counts = _values(batch.column("hits"), np.int32)
        doc = np.repeat(np.arange(batch.num_rows), counts // 2)
        low = np.maximum(hits[::2] - window // 2, 0) + words.first[doc]
        near = np.zeros(len(words.begin) + 1, np.int64)
        np.add.at(near, low, 1)
        np.add.at(near, hits[1::2] + words.first[doc] + 1, -1)
        place = np.flatnonzero(((np.cumsum(near)[:-1] > 0) & (_rest(words) >= window))[: len(hashes)])
        if not len(place):
            continue
        doc = np.searchsorted(words.first, place, "right") - 1
        ids, start, hashes = batch.column("id").to_numpy()[doc], place - words.first[doc], hashes[place]
        # Equal windows share their smallest block, and so do most neighbours, which thus travel together.
        smallest = np.minimum.reduce([blocks[place + k] for k in range(window - window // 2 + 1)])
        slots = ((smallest >> np.uint64(32)) % np.uint64(slices)).astype(np.int32)
        order, runs = _runs(hashes, ids, start)
        sent = order[runs]
        yield _known(ids, start, order, runs)
        sent = sent[np.lexsort((start[sent], ids[sent], slots[sent]))]
        slot = slots[sent]
        _, cuts = _runs(slot)
        by_doc = np.flatnonzero(np.append(True, (np.diff(ids[sent]) != 0) | (np.diff(slot) != 0)))
        doc_cuts = np.searchsorted(by_doc, cuts)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(slot[cuts]), pa.array(np.zeros(len(cuts), np.int32)), _packed(ids[sent][by_doc], doc_cuts),
                _packed(np.diff(np.append(by_doc, len(sent))).astype(np.int32), doc_cuts),
                _packed(hashes[sent], cuts), _packed(start[sent].astype(np.int32), cuts),
            ],
            ["slice", "kind", "ids", "counts", "hashes", "starts"],
        )


def _known(ids: np.ndarray, start: np.ndarray, order: np.ndarray, runs: np.ndarray) -> pa.RecordBatch:
    """Every window that starts later than the first of its run, by document."""
    first = np.repeat(order[runs], np.diff(np.append(runs, len(order))))
    later = order[(ids[order] != ids[first]) | (start[order] != start[first])]
    later = later[np.lexsort((start[later], ids[later]))]
    _, cuts = _runs(ids[later])
    n = len(cuts)
    return pa.RecordBatch.from_arrays(
        [
            pa.array((ids[later][cuts] % 1024).astype(np.int32)), pa.array(np.ones(n, np.int32)), _packed(ids[later][cuts], np.arange(n)),
            pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary()), _packed(start[later].astype(np.int32), cuts),
        ],
        ["slice", "kind", "ids", "counts", "hashes", "starts"],
    )


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starts of the windows that also start earlier, by document."""
    for table in _groups(batches, ["slice"]):
        kind = table.column("kind").to_numpy()
        sent = table.filter(pa.array(kind == 0))
        ids = np.repeat(_values(sent.column("ids"), np.int64)[0], _values(sent.column("counts"), np.int32)[0])
        start, hashes = _values(sent.column("starts"), np.int32)[0], _values(sent.column("hashes"), np.uint64)[0]
        for found in [*table.filter(pa.array(kind == 1)).to_batches(), _known(ids, start, *_runs(hashes, ids, start))]:
            owner = _values(found.column("ids"), np.int64)[0]
            yield pa.RecordBatch.from_arrays([pa.array(owner), found.column("starts")], ["id", "starts"])


def _cut(batches: Iterator[pa.RecordBatch], window: int, layout: bool) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches, "text"):
        words, texts, removed = split_words(batch.column("text")), [], []
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            gone = np.zeros(b - a + 1, np.int32)
            for cell in batch.column("starts")[i].as_py() or ():
                starts = np.frombuffer(cell, np.int32)
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + window, -1)
            gone = np.cumsum(gone)[:-1] > 0
            removed.append(int(gone.sum()))
            begin, end = words.begin[a:b], words.end[a:b]
            if layout and not gone.any():
                texts.append(batch.column("text")[i].as_py())
            elif layout:
                # Each kept word takes along the white space before it.
                before = np.append(begin[:1], end[:-1])
                texts.append(b"".join(words.data[x:y].tobytes() for x, y in _spans(before[~gone], end[~gone])).decode().lstrip())
            else:
                texts.append(b" ".join(words.data[begin[0] : end[-1]].tobytes().split() if len(begin) and not gone.any() else
                                       [words.data[x:y].tobytes() for x, y in zip(begin[~gone], end[~gone])]).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(words.first)), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
            ["id", "n_words", "n_removed", "kept"],
        )


def _spans(begin: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int]]:
    """Adjoining spans joined to one."""
    new = np.flatnonzero(np.append(True, begin[1:] != end[:-1])[: len(begin)])
    return zip(begin[new], end[np.append(new[1:], len(begin)) - 1] if len(new) else end)


def remove_repeats(
    docs: DataFrame, window: int = 20, layout: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove each word covered by a run of ``window`` words that also starts earlier.

    Earlier means a smaller id, or an earlier place in the same document; runs are judged on the
    input. Returns ``id``, ``n_words``, ``n_removed`` and ``kept``, one row for each input row with
    an id. ``kept`` is the rest of the text: words joined by single spaces or, with ``layout``,
    with the white space that stood before them. A null text has no words; ``kept`` is then empty
    (null with ``layout``). Rows that repeat an id and text count as one place and keep both copies;
    different texts with one id are documents of their own, in an order that every run repeats.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    if docs.groupBy("id").count().where("count > 1").isEmpty():
        return _without_repeats(docs, window, layout)
    docs = docs.withColumn("mark", F.xxhash64("text"))
    places = global_row_number(docs.select("id", "mark").distinct(), [F.col("id"), F.col("mark")], "place")
    kept = _without_repeats(docs.join(places, ["id", "mark"]).select(F.col("place").alias("id"), "text"), window, layout)
    return kept.withColumnRenamed("id", "place").join(places, "place").select("id", "n_words", "n_removed", "kept")


def _without_repeats(docs: DataFrame, window: int, layout: bool) -> DataFrame:
    """``remove_repeats`` for ``id`` and ``text`` where rows with equal ids have equal texts."""
    slices = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matched = (
        docs.mapInArrow(partial(_probe, window=window, slices=slices), PROBES)
        .repartition("slice").sortWithinPartitions("slice").mapInArrow(_match, PROBES)
    )
    hits = matched.repartition("batch").sortWithinPartitions("batch").mapInArrow(_hits_by_document, "id bigint, hits binary")
    starts = (
        docs.join(hits.groupBy("id").agg(F.first("hits").alias("hits")), "id")
        .mapInArrow(partial(_extend, window=window, slices=slices), WINDOWS)
        .repartition("slice").sortWithinPartitions("slice").mapInArrow(_later, "id bigint, starts binary")
        .groupBy("id").agg(F.collect_list("starts").alias("starts"))
    )
    return docs.join(starts, "id", "left").mapInArrow(
        partial(_cut, window=window, layout=layout), "id bigint, n_words bigint, n_removed bigint, kept string"
    )
