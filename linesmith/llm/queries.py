"""Ready-made jobs over the corpus tables, one function of a session and a data folder for each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.llm.exact_search import exact_top_k
from linesmith.llm.graph import stored
from linesmith.llm.labelled import held_out
from linesmith.llm.middle import fill_in_middle, restored_text
from linesmith.llm.near_duplicates import near_duplicates
from linesmith.llm.neighbours import nearest_neighbours
from linesmith.llm.packing import pack_documents
from linesmith.llm.pieces import encode_documents, piece_table
from linesmith.llm.pseudonyms import pseudonymise_documents
from linesmith.llm.quality import quality_model, score_quality
from linesmith.llm.repeats import remove_repeats
from linesmith.llm.secrets import KINDS, find_secrets, secret_network
from linesmith.llm.toxicity import score_toxicity, toxicity_model
from linesmith.llm.url_trust import Rule, judge_urls
from linesmith.llm.vector_codes import codebook_digest, compress_vectors
from linesmith.session import table_path

URL_RULES = (
    Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents say nearly the same: the smallest doc_id of each document's group."""
    found = near_duplicates(_table(spark, data_dir, "documents"), shingle=4, similarity=0.85)
    return found.select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id")
    )


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors, exactly."""
    rows = _table(spark, data_dir, "embeddings")
    return exact_top_k(rows.where("vec_id % 100 = 0"), rows, k=10)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector, by an approximate index over all vectors."""
    rows = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(rows.where("vec_id % 20 = 0"), rows, k=20)


def _scored(scores: DataFrame, folds: int, fold: int) -> DataFrame:
    return scores.select(
        F.col("id").alias("doc_id"), held_out("id", folds, fold).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    return _scored(score_quality(docs, quality_model(docs, _table(spark, data_dir, "labels"))), 3, 1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    return _scored(score_toxicity(docs, toxicity_model(docs, _table(spark, data_dir, "labels"))), 5, 0)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 20 words or more seen earlier are gone."""
    kept = remove_repeats(_table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_with_pseudonyms(spark: SparkSession, data_dir: str, key: bytes = b"change this key") -> DataFrame:
    """Every document with its personal data replaced. Pass a secret ``key`` of your own for real data."""
    found = pseudonymise_documents(_table(spark, data_dir, "documents"), key)
    return found.select(F.col("id").alias("doc_id"), "text", "kinds", F.size("kinds").alias("n_replaced"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence, offset and length of each piece of every document."""
    return pack_documents(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as token ids. ``model_file`` defaults to the BPE model in the folder TOKENIZER_DIR."""
    table = piece_table(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = encode_documents(_table(spark, data_dir, "documents"), table)
    return found.select(F.col("id").alias("doc_id"), F.size("tokens").alias("n_tokens"), "tokens", "lossless")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, and how many of each kind."""
    docs = _table(spark, data_dir, "documents")
    found = find_secrets(docs, secret_network(docs))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind != KINDS[-1])
    return found.select(
        F.col("id").alias("doc_id"), *map(count, KINDS[:-1]), F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"), count(KINDS[-1]),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep: by rules for hosts and paths, otherwise by whom their host links to and who links to it."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the example and of the text made from it again."""
    found = fill_in_middle(_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-byte codes of all vectors, with the squared error of each vector and of all vectors of its label."""
    found, codebooks = compress_vectors(_table(spark, data_dir, "embeddings"), carry=("label",))
    found = stored(found.select(F.col("id").alias("vec_id"), "code", "error", "row.label"), "vector-codes")
    labels = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return found.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
