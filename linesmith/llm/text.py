"""Vectorised word splitting and hashing over Arrow columns of whole texts.

A word is a maximal run of characters other than the space and the control
characters 9 to 13, so it never depends on a text's language. Hashes are 64 bits
wide; two different words or word sequences share one with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000
HASH_BYTES = 100_000

_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[32, *range(9, 14)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of several texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def bounded_slices(
    batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total, at = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(total, total[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of each text; a null text has none. ``lower`` folds A-Z only."""
    raw = [x or b"" for x in texts.cast(pa.binary()).to_pylist()]
    data = np.frombuffer(b"\n".join([*raw, b""]) or b"\n", np.uint8)
    if lower:
        data = _LOWER[data]
    edges = np.flatnonzero(np.diff(_WORD_BYTE[data], prepend=False))
    starts = np.cumsum([0, *(len(x) + 1 for x in raw)])
    return Words(data, edges[::2], edges[1::2], np.searchsorted(edges[::2], starts))


def hash_words(words: Words) -> np.ndarray:
    """Hash each word's bytes, in runs of bounded memory."""
    lengths = words.end - words.begin
    total = np.concatenate([[0], np.cumsum(lengths)])
    powers = np.full(int(lengths.max(initial=1)), _BASE)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    out, at = np.empty(len(lengths), np.uint64), 0
    while at < len(lengths):
        to = max(at + 1, int(np.searchsorted(total, total[at] + HASH_BYTES, "right")) - 1)
        inside = total[at:to] - total[at]
        place = np.arange(total[to] - total[at]) - np.repeat(inside, lengths[at:to])
        byte = words.data[place + np.repeat(words.begin[at:to], lengths[at:to])]
        out[at:to] = np.add.reduceat(_BYTE_VALUES[byte] * powers[place], inside)
        at = to
    return mix(out + lengths.astype(np.uint64) * _BASE)


def hash_windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every run of ``n`` consecutive values; the result is ``n - 1`` shorter."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    out, width, power, span = None, 0, hashes, 1
    while True:
        if n & span:
            out = power if out is None else mix(out[: len(hashes) - width - span + 1] * _BASE + power[width:])
            width += span
        if width == n:
            return mix(out + np.uint64(n))
        power = mix(power[: len(hashes) - 2 * span + 1] * _BASE + power[span:] + np.uint64(span))
        span *= 2
