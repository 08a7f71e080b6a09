"""From raw documents to packed training sequences, one stored table after another.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before it kept, and the
folder with the other tables. All but the last return the columns of ``documents``. Every row is
judged by its own text, also where rows have no doc_id or share one; of rows delivered twice, the
near-duplicate stage keeps one, unless they have no words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.llm.graph import stored
from linesmith.llm.near_duplicates import near_duplicates
from linesmith.llm.packing import pack_documents
from linesmith.llm.repeats import remove_repeats
from linesmith.llm.secrets import find_secrets, secret_network
from linesmith.llm.toxicity import score_toxicity, toxicity_model
from linesmith.session import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a unique ``row`` number each, in the order of their ids.

    That is the doc_id where it is unique. Otherwise the rows are numbered and stored, so that
    every later read sees the same numbers.
    """
    shared = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
    if shared.isEmpty():
        return docs.withColumn("row", F.col("doc_id"))
    placed = docs.withColumn("place", F.monotonically_increasing_id()).orderBy(F.col("doc_id").asc_nulls_last(), "place")
    return stored(placed.drop("place").withColumn("row", F.monotonically_increasing_id()), "numbered")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return score_toxicity(docs, toxicity_model(docs, labels), carry=COLUMNS).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    docs = _keyed(docs)
    groups = near_duplicates(docs, shingle=5, similarity=0.8, id_column="row")
    others = groups.where("id != component").select(F.col("id").alias("row"))
    return docs.join(others, "row", "left_anti").select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 20 words or more that an earlier text holds; texts left empty go."""
    docs = _keyed(docs)
    kept = remove_repeats(docs, layout=True, id_column="row").where("n_removed < n_words or n_words = 0")
    return _with_text(docs.drop("text").join(kept, F.col("row") == F.col("id")), "kept", docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with ``[secret]`` in place of every secret found."""
    found = find_secrets(docs, secret_network(docs), carry=("doc_id", "lang", "source"))
    return _with_text(found.select("redacted", "row.*"), "redacted", docs)


def _with_text(rows: DataFrame, text: str, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with a new text and its length."""
    length = F.length(text).cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return rows.select("doc_id", F.col(text).alias("text"), "lang", "source", length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes among the training sequences."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, storing each result before the next stage reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
