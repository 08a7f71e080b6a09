"""User extension points: named SQL functions, external filter programs and map/reduce functions.

These run a user's own logic, so they are the only operators that cross
into Python workers; data moves in Arrow batches (pandas UDFs,
``mapInPandas``, ``mapInArrow``) or as text lines through a pipe.
"""

from __future__ import annotations

import itertools
import os
import subprocess
import sys
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, Protocol

import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linesmith.sinks.text import render_delimited

OUTPUT_ROWS = 10_000


def register_functions(spark: SparkSession, functions: dict[str, Callable]) -> None:
    """Register user functions (pandas UDFs or plain UDFs) under names usable in SQL."""
    for name, fn in functions.items():
        spark.udf.register(name, fn)


def pipe_through(df: DataFrame, script: str, schema: StructType | str, sep: str = "\t") -> DataFrame:
    """Send rows as ``sep``-joined text through an external program and read its output back.

    The script is shipped to every executor with ``addFile`` and run once
    per partition with the task's rows on standard input.  A non-zero exit
    status fails the task, and so the job.  Separators beyond those between
    the columns belong to the last column, both ways.
    """
    spark = df.sparkSession
    spark.sparkContext.addFile(script)
    name = os.path.basename(script)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    lines = render_delimited(df, sep).rdd.map(lambda r: r[0])

    def run(rows: Iterator[str]) -> Iterator[list[str]]:
        proc = subprocess.Popen(
            [sys.executable, SparkFiles.get(name)], stdin=subprocess.PIPE, stdout=subprocess.PIPE
        )

        def feed():
            try:
                for row in rows:
                    proc.stdin.write(row.encode("utf-8") + b"\n")
            finally:
                proc.stdin.close()

        writer = threading.Thread(target=feed, daemon=True)
        writer.start()
        for out in proc.stdout:
            yield out.decode("utf-8").removesuffix("\n").split(sep, len(schema) - 1)
        writer.join()
        code = proc.wait()
        if code != 0:
            raise RuntimeError(f"filter program {name} exited with status {code}")

    piped = lines.mapPartitions(run).map(lambda fields: (fields,))
    raw = spark.createDataFrame(piped, "fields array<string>")
    return raw.select(
        *[F.get(F.col("fields"), i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )


class RowMapper(Protocol):
    """A user's row function. Each task makes its own, so it may keep what it has seen."""

    def row(self, *values: Any) -> Iterable[tuple]:
        """The rows to put in place of one row."""

    def end(self) -> Iterable[tuple]:
        """Rows to add once the task has no more input."""


def flat_map_rows(df: DataFrame, mapper: Callable[[], RowMapper], schema: StructType | str) -> DataFrame:
    """Turn each row into any number of rows of ``schema`` with a user's ``RowMapper``.

    How rows are dealt out to tasks is open, so results should not depend on it once they are put together.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        user = mapper()
        rows = (out for b in batches for row in zip(*(c.to_pylist() for c in b.columns)) for out in user.row(*row))
        return _batches(itertools.chain(rows, _later(user.end)), types)

    return df.mapInArrow(run, schema)


def _later(rows: Callable[[], Iterable[tuple]]) -> Iterator[tuple]:
    yield from rows()


def _batches(rows: Iterator[tuple], types: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(itertools.islice(rows, OUTPUT_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types.types)], schema=types)


def pipe_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], script: str, schema: StructType | str, sep: str = "\t"
) -> DataFrame:
    """Send rows through an external program that gets each group whole, one after another and in ``order``.

    A group is never split between two runs of the program. See ``pipe_through`` for the rest.
    """
    return pipe_through(df.repartition(*keys).sortWithinPartitions(*keys, *order), script, schema, sep)


Reducer = Callable[[Any, Iterator[Any]], Iterable[tuple]]


def reduce_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], values: Sequence[str], reducer: Reducer, schema: StructType | str
) -> DataFrame:
    """Run a user reducer over all rows of each group, in ``order``.

    The reducer gets the tuple of the group's ``keys`` and an iterator over tuples of its ``values``, and
    returns or yields rows of ``schema``. It sees a group whole, so it may also count or average. Rows are
    streamed both ways: neither a group nor its result is ever held in memory. Rows with equal NULLs in
    their keys form a group.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = df.repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, *values)
    return _reduce_sorted(rows, reducer, schema, len(keys))


def map_reduce(
    df: DataFrame,
    mapper: Callable[[pd.DataFrame], pd.DataFrame],
    reducer: Reducer,
    key: str,
    value: str,
    schema: str,
    combiner: Reducer | None = None,
    output_schema: str | None = None,
) -> DataFrame:
    """Run a user mapper, then a user reducer over each key's values in sorted order.

    The mapper turns input batches into (key, value) rows of ``schema``. The
    reducer gets a key and an iterator over all its values, smallest first,
    and returns rows of ``output_schema`` (by default ``schema``). Values are
    streamed, so a task never holds a whole group in memory.

    A ``combiner`` has the reducer's form, returns rows of ``schema`` and runs
    before the shuffle on the part of a group that each task has. Give one only
    where reducing its results gives what reducing all values would.
    """
    rows = df.mapInPandas(lambda batches: (mapper(b) for b in batches), schema).select(key, value)
    if combiner:
        rows = _reduce_sorted(rows.sortWithinPartitions(key, value), _single(combiner), rows.schema)
    out = StructType.fromDDL(output_schema) if output_schema else rows.schema
    return reduce_groups(rows, [key], [value], [value], _single(reducer), out)


def _single(reducer: Reducer) -> Reducer:
    """A reducer of plain keys and values in the form for tuples of them."""
    return lambda key, values: reducer(key[0], (value for value, in values))


def _reduce_sorted(rows: DataFrame, reducer: Reducer, schema: StructType, keys: int = 1) -> DataFrame:
    """Call the reducer once for each run of rows that are equal in their first ``keys`` columns."""
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tuples = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        groups = itertools.groupby(tuples, key=lambda row: row[:keys])
        return _batches((row for key, group in groups for row in reducer(key, (row[keys:] for row in group))), types)

    return rows.mapInArrow(run, schema)
