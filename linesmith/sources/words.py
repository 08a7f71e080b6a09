"""Tokenizing tab-separated word documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.functions.strings import split_dropping_trailing


def tokenize(raw: DataFrame, sep: str = "\t") -> DataFrame:
    """One row per token with its 0-based ``token_index``; case, spaces and Unicode kept exactly.

    Trailing empty tokens are dropped; an empty line gives one empty token
    and a line of only separators gives none.
    """
    tokens = split_dropping_trailing(F.col("line"), sep)
    return raw.select("source_file", "line_no", F.posexplode(tokens).alias("token_index", "word")).select(
        "source_file", "line_no", F.col("token_index").cast("int"), "word"
    )
