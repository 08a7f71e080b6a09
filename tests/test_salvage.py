"""Lines recovered from damaged archives. All archives are made up and damaged on purpose for the tests."""

import bz2
import gzip
import io
import random
import tarfile
from datetime import datetime

from linesmith.plans.weather.archives import salvage_damaged_archives
from linesmith.sources.salvage import BLOCK, _marks, readable_blocks, salvaged_members
from tests.helpers import write_tables


def tar_of(members: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w") as tar:
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return out.getvalue()


def found(content):
    return [(name, complete, [x.decode() for x in lines]) for name, complete, lines in salvaged_members(content)]


def test_whole_blocks_are_read_wherever_the_data_is_cut_or_damaged():
    plain = random.Random(1).randbytes(350_000)
    packed = bz2.compress(plain, 1)
    sizes = [len(b) for b in readable_blocks(packed)]
    assert len(sizes) == 4 and b"".join(readable_blocks(packed)) == plain
    # All blocks are whole without the end mark and its checksum.
    assert b"".join(readable_blocks(packed[:-10])) == plain
    assert b"".join(readable_blocks(packed[:-11 - 50])) == plain[: sum(sizes[:3])]
    starts = sorted(_marks(packed, BLOCK))
    for at in range(1000, len(packed) - 20, 30_011):
        damaged = bytearray(packed)
        damaged[at] ^= 16
        before = sum(start <= at * 8 for start in starts) - 1
        assert b"".join(readable_blocks(bytes(damaged))) == plain[: sum(sizes[:before])]
    assert list(readable_blocks(b"")) == list(readable_blocks(b"no archive")) == []


def test_a_damaged_mark_leaves_the_block_before_it():
    plain = random.Random(2).randbytes(250_000)
    packed = bz2.compress(plain, 1)
    first = next(readable_blocks(packed))
    second = sorted(_marks(packed, BLOCK))[1]
    for byte in (1, 3, 5):
        damaged = bytearray(packed)
        damaged[second // 8 + byte] ^= 255
        assert b"".join(readable_blocks(bytes(damaged))) == first


def test_members_that_are_cut_or_damaged():
    noise = random.Random(3)
    lines = ["".join(noise.choices("abcdefgh", k=60)) for _ in range(9000)]
    good, long = gzip.compress(b"one\ntwo"), gzip.compress("\n".join(lines).encode())
    bad = bytearray(good)
    bad[-8] ^= 1
    content = bz2.compress(tar_of({"a.gz": good, "b.gz": bytes(bad), "c.gz": b"", "d.gz": good[:-9], "e.gz": long, "f.gz": good}), 1)
    whole = found(content)
    assert whole[0] == ("a.gz", True, ["one", "two"]) and whole[1] == ("b.gz", False, []) and whole[2] == ("c.gz", True, [])
    assert whole[3][:2] == ("d.gz", False) and whole[4] == ("e.gz", True, lines) and whole[5][0] == "f.gz"
    *_, (name, complete, left) = cut = found(content[: len(content) * 2 // 3])
    assert len(cut) == 5 and (name, complete) == ("e.gz", False) and 0 < len(left) < 9000 and left == lines[: len(left)]


def test_only_unreadable_uploads_are_salvaged(spark, tmp_path):
    content = bz2.compress(tar_of({"a.gz": gzip.compress(b"one\ntwo\n")}))
    time = datetime(2020, 1, 1)
    rows = [(p, time, len(c), bytearray(c)) for p, c in {"good": content, "cut": content[:-4], "lost": b"x", "empty": b""}.items()]
    data = write_tables(spark, tmp_path / "in", {"archive_uploads": rows})
    result = salvage_damaged_archives(spark, data, str(tmp_path / "out"))
    assert [tuple(r) for r in result.collect()] == [("cut", 1, "a.gz", True, 2)]
    assert {r.path for r in spark.read.parquet(str(tmp_path / "out" / "lost")).collect()} == {"lost", "empty"}
    assert [r.value for r in spark.read.text(str(tmp_path / "out" / "lines")).collect()] == ["one", "two"]
