"""Small file-system helpers over the session's own file-system API, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is on a local or mounted file system."""
    return _fs_path(spark, path)[0].getUri().getScheme() == "file"


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file; an existing marker is left as it is."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        return
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
    )
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(str(line))
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic rename within one file system (used to publish finished output).

    Returns whether this call moved it: a target that is there already comes from
    an earlier attempt and stands. Any other failure raises an error.
    """
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(d):
        return False
    if fs.rename(s, d):
        return True
    if not fs.exists(d):
        raise OSError(f"could not rename {src} to {dst}")
    return False


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Create a new file holding ``data``; an existing file is left as it is."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        return
    out = fs.create(p, False)
    out.write(bytearray(data))
    out.close()
