"""Delimited text output, optionally compressed, and its typed read-back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linesmith.functions.strings import split_keep_all


def render_delimited(df: DataFrame, sep: str = "\t") -> DataFrame:
    """One ``value`` text column per row: fields joined by ``sep``, NULL written as empty.

    Each field is coalesced to ``''`` first, because joining skips NULLs and
    would shift the later fields.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws(sep, *fields).alias("value"))


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    compression: str | None = None,
    mode: str = "errorifexists",
) -> str:
    """Write rows as separator-joined text lines into a folder that must not exist yet."""
    writer = render_delimited(df, sep).write.mode(mode).option("lineSep", "\n")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
    return path


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read text files line by line, splitting only at ``\\n`` (carriage returns stay in the line)."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.option("lineSep", "\n").text(paths)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, sep: str = "\t", free_text: str | None = None
) -> DataFrame:
    """Read separator-joined text back into typed columns.

    Empty text in a non-string column becomes NULL; string columns keep it.
    Separators beyond those between the columns belong to ``free_text``, the
    one column whose values may hold some.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    parts = split_keep_all(F.col("value"), sep)
    extra = F.size(parts) - len(schema.fields)
    open_at = schema.fieldNames().index(free_text) if free_text else len(schema.fields)
    cols = []
    for i, fld in enumerate(schema.fields):
        if i == open_at:
            raw = F.array_join(F.slice(parts, i + 1, extra + 1), sep)
        else:
            raw = F.get(parts, extra + i if i > open_at else F.lit(i))
        if fld.dataType.typeName() == "string":
            cols.append(raw.alias(fld.name))
        else:
            cols.append(F.when(raw != "", raw).try_cast(fld.dataType).alias(fld.name))
    return read_lines(spark, path).select(*cols)


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read written text files back as (part, position_in_part, value), in file order.

    ``part`` is the task number in the file name.  The position within a
    file comes from the split's start offset and the read order inside the
    split; a distributed prefix count numbers the rows, so large files
    never gather in one task.
    """
    from linesmith.operators.ordering import segmented_prefix_sum

    lines = read_lines(spark, path).select(
        F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int").alias("part"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        "value",
    )
    numbered = segmented_prefix_sum(lines, ["part"], F.col("_block"), [F.col("_seq")], F.lit(1), "position_in_part")
    return numbered.select("part", (F.col("position_in_part") + 1).alias("position_in_part"), "value")


def recompress_text(spark: SparkSession, src: str | Sequence[str], dst: str, codec: str | None) -> str:
    """Copy text files, decompressing by suffix and writing with ``codec`` (None for plain text)."""
    lines = read_lines(spark, src)
    writer = lines.write.option("lineSep", "\n")
    if codec:
        writer = writer.option("compression", codec)
    writer.text(dst)
    return dst
