"""Near-duplicate documents: an exact Jaccard join of word-shingle sets over size-banded tiles.

Documents with equal shingle sets are folded into one class first. Each class is filed under
its smallest shingle hashes, its anchors. Hashes order the shingles at random, so two sets of
similarity ``s`` share none of their ``k`` smallest with a chance of at most ``(1 - s)^k``; ``k``
is chosen to bring this under 2^-64, the chance that two shingles share a hash. A tile holds the
classes of one anchor whose sizes allow the similarity asked for.

1. Every tile's members are compared with its smallest id. This joins a large group of near
   copies at a cost that grows with its size, not with its square.
2. Tiles that still hold several components are compared in blocks. Parity bitmaps of the sets
   bound each overlap from above, and only pairs that pass are compared exactly.

An overlap is always confirmed on the sorted arrays of shingle hashes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.graph import connected_components, discard, stored
from linesmith.llm.text import bounded_slices, hash_windows, hash_words, split_words

BLOCK_ROWS = 2048


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``n``-word shingles; a shorter text is one shingle, an empty one none."""
    words = split_words(texts, lower=True)
    hashes = hash_words(words)
    windows = hash_windows(hashes, n)
    out = []
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if end - begin >= n:
            out.append(np.unique(windows[begin : end - n + 1]))
        else:
            out.append(hash_windows(hashes[begin:end], end - begin) if end > begin else hashes[:0])
    return out


def parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """One bit for about each element, set where an odd number of elements falls."""
    width = 1 << max(6, int(len(hashes) - 1).bit_length())
    counts = np.bincount((hashes & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.uint64)


def _fold(bitmap: np.ndarray, words: int) -> np.ndarray:
    return np.bitwise_xor.reduce(bitmap.reshape(-1, words), axis=0)


def _sketch(batches: Iterator[pa.RecordBatch], n: int, anchors: int) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches, "text"):
        sets = shingle_sets(batch.column("text"), n)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([s[:anchors].view(np.int64) for s in sets], pa.list_(pa.int64())),
                pa.array([parity_bitmap(s).tobytes() for s in sets], pa.binary()),
            ],
            ["id", "size", "content", "anchors", "bitmap"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches, "text"):
        hashes = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), n)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), hashes], ["a", "hashes"])


def _likely(batches: Iterator[pa.RecordBatch], similarity: Fraction) -> Iterator[pa.RecordBatch]:
    """Pairs that their bitmaps don't rule out."""
    for batch in batches:
        total = (batch.column("left_size").to_numpy() + batch.column("right_size").to_numpy()).astype(np.int64)
        apart = []
        for x, y in zip(batch.column("left_bitmap"), batch.column("right_bitmap")):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            least = min(len(x), len(y))
            apart.append(int(np.bitwise_count(_fold(x, least) ^ _fold(y, least)).sum()))
        most = (total - np.array(apart, np.int64)) // 2
        keep = similarity.denominator * most >= similarity.numerator * (total - most)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _linked(batches: Iterator[pa.RecordBatch], n: int, similarity: Fraction) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets are similar enough: ``hashes`` is the set of ``a``, ``text`` the text of ``b``."""
    top, bottom = similarity.as_integer_ratio()
    for batch in bounded_slices(batches, "text"):
        keep = []
        for x, y in zip(batch.column("hashes"), shingle_sets(batch.column("text"), n)):
            both = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64), y]))
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(bottom * common >= top * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _candidates(batches: Iterator[pa.RecordBatch], similarity: Fraction) -> Iterator[pa.RecordBatch]:
    """Pairs of each tile that differ in component and that neither size nor bitmap rules out.

    Rows arrive sorted by tile. ``side`` is 0 for a row of the tile's first block, 1 for the
    second; a tile of one block has only side 0. A pair that shares several tiles counts only in
    the one of its smallest shared anchor and its larger band.
    """
    for tile in _groups(batches, ["anchor", "band", "low", "high"]):
        size, ids, component = (tile.column(c).to_numpy() for c in ("size", "id", "component"))
        side = tile.column("side").to_numpy()
        raw = [np.frombuffer(x.as_buffer(), np.uint64) for x in tile.column("bitmap").combine_chunks()]
        bits = np.stack([_fold(x, min(map(len, raw))) for x in raw])
        whole = not side.any()
        own_band, band, anchor = tile.column("own_band").to_numpy(), tile.column("band")[0].as_py(), tile.column("anchor")[0].as_py()
        anchors = [x.values.to_numpy().view(np.uint64) for x in tile.column("anchors").combine_chunks()]
        anchor = np.int64(anchor).view(np.uint64)
        for i in np.flatnonzero(side == 0):
            other = np.arange(i + 1, len(ids)) if whole else np.flatnonzero(side == 1)
            other = other[(component[other] != component[i]) & (np.maximum(own_band[other], own_band[i]) == band)]
            total = size[other] + size[i]
            apart = np.bitwise_count(bits[other] ^ bits[i]).sum(axis=1, dtype=np.int64)
            most = np.minimum((total - apart) // 2, np.minimum(size[other], size[i]))
            other = other[similarity.denominator * most >= similarity.numerator * (total - most)]
            earlier = anchors[i][: np.searchsorted(anchors[i], anchor)]
            other = np.array([j for j in other if not np.isin(earlier, anchors[j]).any()], np.int64)
            if len(other):
                pair = np.sort(np.stack([np.full(len(other), ids[i]), ids[other]]), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pair[0]), pa.array(pair[1])], ["a", "b"])


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of rows that arrive sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        cuts = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            part = batch.slice(begin, end - begin)
            if held and any(held[-1].column(k)[0] != part.column(k)[0] for k in keys):
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def near_duplicates(
    docs: DataFrame, shingle: int = 5, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Give every document the smallest id that it reaches over links of at least ``similarity``.

    A document's set holds its distinct ``shingle``-word runs, A-Z in lower case; a shorter
    text counts as one run. Returns ``id``, ``size`` (of the set) and ``component``, one row for
    each input row with an id. Texts that are null or have no words have size 0 and are linked
    with nothing. Rows that repeat an id are linked with each other only by their texts.
    Other columns are ignored.
    """
    least = Fraction(str(similarity))
    anchors = math.ceil(64 * math.log(2) / -math.log(float(1 - least))) if least < 1 else 1
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    sketches = docs.mapInArrow(
        partial(_sketch, n=shingle, anchors=anchors),
        "id bigint, size bigint, content binary, anchors array<bigint>, bitmap binary",
    )
    made: list[str] = []
    sketches = stored(sketches, "sketches")
    classes = sketches.where("size > 0").groupBy("content").agg(
        F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("size", "anchors", "bitmap")]
    )
    classes = stored(classes, "classes")
    # Most anchors belong to one class only and go before any tile is formed.
    filed = classes.select("id", "size", F.explode("anchors").alias("anchor"))
    shared = filed.groupBy("anchor").agg(F.count("*").alias("holders")).where("holders > 1")
    filed = filed.join(shared, "anchor", "left_semi")
    # Sizes of two linked sets differ by a factor of at most 1 / similarity, so by one band at most.
    band = F.floor(F.log("size") / -math.log(float(least)) + 1e-9) if least < 1 else F.col("size")
    bands = F.array(F.col("own_band"), F.col("own_band") + 1)
    filed = stored(filed.withColumn("own_band", band), "anchors", made).withColumn("band", F.explode(bands))
    tiles = filed.groupBy("anchor", "band").agg(F.min("id").alias("pivot"), F.count("*").alias("rows")).where("rows > 1")
    members = stored(filed.join(tiles, ["anchor", "band"]), "members", made)

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Compare the texts of pairs. Stored ids let Spark drop other texts before a shuffle where the ids are few."""
        pairs = stored(pairs, "pairs", made)

        def texts(side: str) -> DataFrame:
            return docs.join(stored(pairs.select(F.col(side).alias("id")).distinct(), "ids", made), "id", "left_semi")

        left = texts("a").mapInArrow(partial(_full_sets, n=shingle), "a bigint, hashes binary")
        both = texts("b").withColumnRenamed("id", "b").join(pairs.join(left, "a"), "b")
        return both.mapInArrow(partial(_linked, n=shingle, similarity=least), "a bigint, b bigint")

    left, right = (
        classes.select(F.col("id").alias(name), F.col("bitmap").alias(f"{side}_bitmap"), F.col("size").alias(f"{side}_size"))
        for name, side in (("a", "left"), ("b", "right"))
    )
    stars = members.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    stars = stars.join(left, "a").join(right, "b").mapInArrow(partial(_likely, similarity=least), "a bigint, b bigint")
    links = stored(confirmed(stars), "stars", made)
    found = stored(connected_components(links), "components", made)

    labelled = members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("anchor", "band").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    open_tiles = labelled.join(mixed.where("x != y").select("anchor", "band"), ["anchor", "band"])
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS)
    spread = (
        open_tiles.withColumn("block", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
        .select(
            "anchor", "band", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"),
            (F.col("block") > F.col("partner")).cast("int").alias("side"), "id", "size", "own_band", "component",
        )
        .join(classes.select("id", "bitmap", "anchors"), "id")
    )
    keys = ["anchor", "band", "low", "high"]
    candidates = (
        spread.repartition(*keys).sortWithinPartitions(*keys)
        .mapInArrow(partial(_candidates, similarity=least), "a bigint, b bigint").distinct()
    )
    components = connected_components(links.union(confirmed(candidates)))
    discard(docs.sparkSession, made)
    members_of = classes.select("content", F.col("id").alias("first"))
    return (
        sketches.join(members_of, "content", "left")
        .join(components.withColumnRenamed("id", "first"), "first", "left")
        .select("id", "size", F.coalesce("component", "first", "id").alias("component"))
    )
