"""Fill-in-the-middle examples: texts cut at line ends, with their middle moved behind the rest.

A text's UTF-8 bytes lie in blocks of fixed size. A Fenwick tree over the blocks holds how many
lines end and how many characters begin in each. Going down the tree by powers of two finds the
block where a given line ends and the characters before it; only that block is then searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.llm.text import bounded_slices

BLOCK_BYTES = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class LineEnds:
    """Finds the byte and the character after any line of a text."""

    def __init__(self, data: np.ndarray, block: int = BLOCK_BYTES):
        self.data, self.block = data, block
        starts = np.arange(0, len(data), block)
        counts = np.zeros((len(starts) + 1, 2), np.int64)
        if len(data):
            counts[1:, 0] = np.add.reduceat(data == 10, starts, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat((data & 0xC0) != 0x80, starts, dtype=np.int64)
            counts[-1, 0] += data[-1] != 10
        before = np.cumsum(counts, axis=0)
        node = np.arange(len(before))
        self.tree = before - before[node & (node - 1)]  # node i holds the blocks after i without its lowest bit
        self.lines, self.characters = map(int, before[-1])

    def after(self, line: int) -> tuple[int, int]:
        """How many bytes and characters the first ``line`` lines have."""
        if line == self.lines:
            return len(self.data), self.characters
        if line == 0:
            return 0, 0
        block = characters = 0
        step = 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if block + step < len(self.tree) and self.tree[block + step, 0] < line:
                block += step
                line -= int(self.tree[block, 0])
                characters += int(self.tree[block, 1])
        inside = self.data[block * self.block : (block + 1) * self.block]
        end = int(np.flatnonzero(inside == 10)[line - 1]) + 1
        return block * self.block + end, characters + int(np.count_nonzero((inside[:end] & 0xC0) != 0x80))


def _rearrange(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    for batch in bounded_slices(batches, "text"):
        rows = []
        columns = (batch.column(c).to_pylist() for c in ("one", "other", "form"))
        for text, one, other, form in zip(batch.column("text").cast(pa.binary()), *columns):
            raw = text.as_py()
            ends = LineEnds(np.frombuffer(raw, np.uint8), block)
            if form == "plain":
                rows.append((ends.lines, None, None, raw))
                continue
            first, last = sorted((one % (ends.lines + 1), other % (ends.lines + 1)))
            (a, before), (b, until) = ends.after(first), ends.after(last)
            prefix, suffix, middle = (m + part for m, part in zip(marks, (raw[:a], raw[b:], raw[a:b])))
            output = prefix + suffix + middle if form == "psm" else suffix + prefix + middle
            rows.append((ends.lines, before, until - before, output))
        found = [pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 3, pa.binary()))]
        found[3] = found[3].cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), found[0], batch.column("form"), *found[1:]],
            ["id", "n_lines", "form", "prefix_chars", "middle_chars", "output"],
        )


def fill_in_middle(
    docs: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7,
    id_column: str = "doc_id", text_column: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Each text cut at two line ends and written as a fill-in-the-middle example.

    Returns ``id``, ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``. The form is
    ``psm`` (``<P>`` prefix ``<S>`` suffix ``<M>`` middle), ``spm`` (``<S>`` suffix ``<P>`` prefix ``<M>`` middle)
    in ``suffix_first`` percent of cases, or ``plain``: the text as it is, with null lengths. Plain are all but
    ``percent`` percent, empty and null texts, and those that hold one of the three marks themselves.

    Everything is drawn from a hash of ``seed`` and the id, so equal ids are cut alike where they have as
    many lines, and every run gives the same rows. A null id counts as empty text. Each row gives one row.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    one, other, whether, which = (F.conv(F.substring(draw, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4))
    text = F.coalesce(F.col(text_column), F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (whether % 100 >= percent), "plain")
        .when(which % 100 < suffix_first, "spm").otherwise("psm")
    )
    rows = docs.select(
        F.col(id_column).cast("bigint").alias("id"), text.alias("text"), one.alias("one"), other.alias("other"), form.alias("form")
    )
    schema = "id bigint, n_lines bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return rows.mapInArrow(partial(_rearrange, block=block_bytes), schema)


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
