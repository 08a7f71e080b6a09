"""Binary key-value files (SequenceFiles) with block compression.

Spark's DataFrame writers have no SequenceFile format, so this is the one
place that goes through an RDD: the rows are converted at the I/O edge
only, map-side, with no regrouping between input and output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Writing with any codec also turns on block compression.
_CODECS = {
    "gzip": "org.apache.hadoop.io.compress.GzipCodec",
    "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
    "bzip2": "org.apache.hadoop.io.compress.BZip2Codec",
}


def write_int_text_pairs(df: DataFrame, key: str, value: str, path: str, codec: str = "gzip") -> str:
    """Write (int key, text value) pairs as a block-compressed SequenceFile."""
    df.select(key, value).rdd.map(tuple).saveAsSequenceFile(path, _CODECS[codec])
    return path


def read_int_text_pairs(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read a SequenceFile of (int, text) pairs back as a DataFrame; the files name their own types."""
    return spark.createDataFrame(spark.sparkContext.sequenceFile(path), f"{key} int, {value} string")


def write_records(df: DataFrame, key: str, path: str, codec: str = "gzip") -> str:
    """Write each row as a 64-bit key and a record (a map by column name) of its other columns.

    The key is stored as its 8 bytes, highest first, so that small and large numbers have one type; Spark
    would store small ones in 32 bits. Times are stored as microseconds since 1970, NULLs as nulls.
    """
    columns = [F.unix_micros(f.name).alias(f.name) if f.dataType.typeName() == "timestamp" else f.name for f in df.schema if f.name != key]

    def pair(row):
        number, record = row
        return bytearray(number.to_bytes(8, "big", signed=True)), record.asDict()

    df.select(F.col(key).cast("bigint"), F.struct(*columns)).rdd.map(pair).saveAsSequenceFile(path, _CODECS[codec])
    return path


def read_records(spark: SparkSession, path: str, key: str, schema: str) -> DataFrame:
    """Read what ``write_records`` wrote. The files name the types of their keys and values; ``schema`` has the columns' SQL types."""
    wanted = StructType.fromDDL(schema)
    times = {f.name for f in wanted if f.dataType.typeName() == "timestamp"}
    stored = StructType.fromDDL(", ".join(f"`{f.name}` {'bigint' if f.name in times else f.dataType.simpleString()}" for f in wanted))
    names = [f.name for f in wanted if f.name != key]

    def row(pair):
        values = {key: int.from_bytes(pair[0], "big", signed=True)} | {name: pair[1][name] for name in names}
        return tuple(values[f.name] for f in wanted)

    found = spark.createDataFrame(spark.sparkContext.sequenceFile(path).map(row), stored)
    return found.select(*(F.timestamp_micros(f.name).alias(f.name) if f.name in times else f.name for f in wanted))
