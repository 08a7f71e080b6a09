"""Unpacking uploaded archives: bzip2-compressed tar files of gzip-compressed text members.

Spark has no reader for archives inside binary cells, so each archive is
streamed in a Python task (``mapInPandas``): the tar is read member by
member and each member's lines are emitted in bounded batches, so memory
per task is one batch, not one archive.  An archive that cannot be read to
its end yields no lines at all, only a report row: each archive is read
once to check it, then again to emit its lines.
"""

from __future__ import annotations

import bz2
import gzip
import io
import tarfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_LINE_SCHEMA = "archive string, member string, line_no bigint, line string, readable boolean, error string"
BATCH_ROWS = 50_000


def _lines(content: bytes) -> Iterator[tuple[str, int, str | None]]:
    """Stream (member, line_no, line) from a bzip2 tar of gzip members, splitting only at ``\n``.

    A member without any line yields one (member, 0, None) entry, so its
    existence is kept.
    """
    with bz2.BZ2File(io.BytesIO(content)) as plain, tarfile.open(fileobj=plain, mode="r|") as tar:
        for info in tar:
            if not info.isfile():
                continue
            stream = tar.extractfile(info)
            count = 0
            if stream is not None and info.size > 0:
                with gzip.GzipFile(fileobj=stream) as member:
                    for count, raw in enumerate(member, start=1):
                        if raw.endswith(b"\n"):
                            raw = raw[:-1]
                        yield info.name, count, raw.decode("utf-8", "replace")
            if count == 0:
                yield info.name, 0, None


def _check(content: bytes) -> str | None:
    """Read the whole archive once, keeping nothing; the error text when it cannot be read to its end.

    The compressed stream is read to its end marker first, since a tar reader
    takes a cut between two members for the end of the archive.
    """
    try:
        with bz2.BZ2File(io.BytesIO(content)) as plain:
            while plain.read(1 << 20):
                pass
        for _ in _lines(content):
            pass
    except Exception as exc:  # any decoding failure marks the archive unreadable
        return f"{type(exc).__name__}: {exc}"
    return None


def unpack_partitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: (path, content) rows in, archive lines out, in bounded batches."""
    out: dict[str, list] = {k: [] for k in ("archive", "member", "line_no", "line", "readable", "error")}

    def flush():
        frame = pd.DataFrame(out)
        for v in out.values():
            v.clear()
        return frame

    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            data = bytes(content) if content is not None else b""
            error = _check(data)
            if error is not None:
                for k, v in zip(out, (path, None, None, None, False, error)):
                    out[k].append(v)
                continue
            for member, i, line in _lines(data):
                for k, v in zip(out, (path, member, i, line, True, None)):
                    out[k].append(v)
                if len(out["archive"]) >= BATCH_ROWS:
                    yield flush()
    if out["archive"]:
        yield flush()


SUMMARY_SCHEMA = "path string, error string, members bigint, empty_members bigint, lines bigint"


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            members = empty = lines = 0
            error = _check(content)
            for _, number, _ in _lines(content) if error is None else ():
                members, empty, lines = members + (number <= 1), empty + (number == 0), lines + (number > 0)
            rows.append((path, error, members, empty, lines))
        yield pd.DataFrame(rows, columns=["path", "error", "members", "empty_members", "lines"])


def summarise_archives(archives: DataFrame) -> DataFrame:
    """What each archive holds: members, members without text and lines; ``error`` tells why one can't be read to its end."""
    n = max(1, archives.sparkSession.sparkContext.defaultParallelism)
    return archives.select("path", "content").repartition(n, "path").mapInPandas(_summarise, SUMMARY_SCHEMA)


def unpack_archives(archives: DataFrame, partitions: int | None = None) -> DataFrame:
    """Lines of every readable archive plus one ``readable = false`` row per unreadable archive.

    Archives are spread one per task slot first (``repartition`` on the path),
    so large archives are unpacked in parallel.
    """
    n = partitions or max(1, archives.sparkSession.sparkContext.defaultParallelism)
    spread = archives.select("path", "content").repartition(n, "path")
    return spread.mapInPandas(unpack_partitions, ARCHIVE_LINE_SCHEMA)


def archive_lines(unpacked: DataFrame) -> DataFrame:
    return unpacked.where(F.col("readable") & (F.col("line_no") > 0)).select("archive", "member", "line_no", "line")


def empty_members(unpacked: DataFrame) -> DataFrame:
    """(archive, member) of members of readable archives that hold no line."""
    return unpacked.where(F.col("readable") & (F.col("line_no") == 0)).select("archive", "member")


def unreadable_archives(unpacked: DataFrame) -> DataFrame:
    return unpacked.where(~F.col("readable")).select("archive", "error")
