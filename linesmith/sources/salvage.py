"""What can still be read from uploaded archives that are damaged or cut short.

A bzip2 stream is a chain of blocks that start with a fixed mark at any bit. Each block is cut out
and decompressed by itself, which tells whole blocks from damaged ones even if the stream's end is
missing. The blocks before the first bad one hold the readable part of the tar data.
"""

from __future__ import annotations

import bz2
import io
import tarfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from linesmith.sources.archives import BATCH_ROWS, _check

# The 48-bit marks that start a block and end a stream.
BLOCK, STREAM_END = 0x314159265359, 0x177245385090
CHUNK = 1 << 16
SALVAGE_SCHEMA = "path string, member_no int, member string, complete boolean, line_no bigint, line string"


def _marks(data: bytes, mark: int) -> Iterator[int]:
    """Bit positions at which a mark stands, in no order."""
    for shift in range(8):
        # A mark that starts ``shift`` bits into a byte fills the five bytes after that one.
        middle = (mark >> shift & 0xFFFFFFFFFF).to_bytes(5, "big")
        at = data.find(middle, 1)
        while at >= 0:
            around = int.from_bytes(data[at - 1 : at + 6].ljust(7, b"\0"), "big")
            if around >> (8 - shift) & 0xFFFFFFFFFFFF == mark:
                yield (at - 1) * 8 + shift
            at = data.find(middle, at + 1)


def _unpacked(piece: bytes) -> bytes:
    """All data of the blocks in ``piece`` that are complete; raises ``OSError`` if one is damaged."""
    reader = bz2.BZ2Decompressor()
    found = [reader.decompress(b"BZh9" + piece)]
    # Each call returns a part of what a block holds.
    while found[-1] and not reader.eof:
        found.append(reader.decompress(b""))
    return b"".join(found)


def _block(piece: bytes) -> tuple[bytes, bool]:
    """The data of the block that a piece starts with, empty if it isn't whole, and whether the piece held nothing unexpected after it."""
    low, high, size = 0, len(piece), len(piece)
    while low <= high:
        try:
            found = _unpacked(piece[:size])
        except OSError:
            high = size - 1
        else:
            if found or size == len(piece):
                return found, size == len(piece)
            low = size + 1
        size = (low + high) // 2
    return b"", False


def readable_blocks(content: bytes) -> Iterator[bytes]:
    """The data of each bzip2 block up to the first one that is cut or damaged."""
    blocks = set(_marks(content, BLOCK))
    marks = sorted(blocks | set(_marks(content, STREAM_END)) | {len(content) * 8})
    if not marks or marks[0] != 32:
        return
    for start, end in zip(marks, marks[1:]):
        if start in blocks:
            bits = int.from_bytes(content[start // 8 : -(-end // 8)], "big") >> (-end % 8) & ((1 << (end - start)) - 1)
            found, clean = _block((bits << (-(end - start) % 8)).to_bytes(-(-(end - start) // 8), "big"))
            if found:
                yield found
            if not found or not clean:
                return


class _Blocks(io.RawIOBase):
    """A stream over blocks that come one at a time."""

    def __init__(self, blocks: Iterator[bytes]):
        self._blocks, self._rest = blocks, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if not self._rest:
            self._rest = memoryview(next(self._blocks, b""))
        n = min(len(buffer), len(self._rest))
        buffer[:n], self._rest = self._rest[:n], self._rest[n:]
        return n


def _text(packed: bytes) -> Iterator[bytes]:
    """Decompressed pieces of gzip data; raises ``EOFError`` after the last one if the data is cut short."""
    while packed:
        reader = zlib.decompressobj(wbits=31)
        for at in range(0, len(packed), CHUNK):
            yield reader.decompress(packed[at : at + CHUNK])
            if reader.eof:
                packed = (reader.unused_data + packed[at + CHUNK :]).lstrip(b"\0")
                break
        else:
            raise EOFError("gzip data is cut short")


def _whole_lines(packed: bytes) -> Iterator[bytes]:
    """Lines split at newlines; one without a newline at its end counts only if the data is complete."""
    rest = b""
    try:
        for piece in _text(packed):
            *lines, rest = (rest + piece).split(b"\n")
            yield from lines
    except EOFError:
        return
    if rest:
        yield rest


def _state(packed: bytes) -> str:
    try:
        for _ in _text(packed):
            pass
    except EOFError:
        return "cut"
    except zlib.error:
        return "damaged"
    return "complete"


def salvaged_members(content: bytes) -> Iterator[tuple[str, bool, Iterator[bytes]]]:
    """Name, completeness and readable lines of each member whose header can be read."""
    try:
        with tarfile.open(fileobj=io.BufferedReader(_Blocks(readable_blocks(content))), mode="r|") as tar:
            for info in tar:
                if info.isfile():
                    tar.fileobj.seek(info.offset_data)
                    packed = tar.fileobj.read(info.size)
                    state = _state(packed)
                    whole = len(packed) == info.size and state == "complete"
                    yield info.name, whole, iter(()) if state == "damaged" else _whole_lines(packed)
    except tarfile.TarError:
        return


def _salvage(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "member_no", "member", "complete", "line_no", "line"]
    for batch in batches:
        rows: list[tuple] = []
        for path, content in zip(batch["path"], batch["content"]):
            if _check(content) is None:
                continue
            number = 0
            for number, (name, complete, lines) in enumerate(salvaged_members(content), start=1):
                rows.append((path, number, name, complete, 0, None))
                for line_no, line in enumerate(lines, start=1):
                    rows.append((path, number, name, complete, line_no, line.decode("utf-8", "replace")))
                    if len(rows) >= BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
            if not number:
                rows.append((path, None, None, None, 0, None))
        yield pd.DataFrame(rows, columns=columns).astype({"member_no": "Int32", "complete": "boolean"})


def salvage_archives(archives: DataFrame) -> DataFrame:
    """Members and lines that can be recovered from those archives that can't be read to their end.

    Each member has a row with ``line_no`` 0 and one for each line. An archive without any member that
    can be recovered has one row, without a ``member_no``.
    """
    n = max(1, archives.sparkSession.sparkContext.defaultParallelism)
    return archives.select("path", "content").repartition(n, "path").mapInPandas(_salvage, SALVAGE_SCHEMA)
