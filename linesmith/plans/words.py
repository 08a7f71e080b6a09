"""Word jobs over tab-separated documents: tokens, counts, routed counts and term lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.functions.strings import split_dropping_trailing
from linesmith.session import table_path
from linesmith.sinks.publish import fresh_output
from linesmith.sinks.text import read_delimited, write_delimited
from linesmith.sources.tables import read_raw
from linesmith.sources.words import tokenize


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "text_lines")


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tab-separated token of every line, with its place in the line."""
    return tokenize(text_lines(spark, data_dir))


TOKENS_SQL = """
WITH split_lines AS (
  SELECT source_file, line_no,
    CASE WHEN line = '' THEN ['']
         WHEN regexp_replace(line, '\\t+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(line, '\\t+$', ''), chr(9)) END AS t
  FROM text_lines
), tokens AS (
  SELECT source_file, line_no, CAST(i - 1 AS INTEGER) AS token_index, t[i] AS word
  FROM split_lines, range(1, len(t) + 1) r(i)
)
"""

TOKENIZE_WORDS_SQL = TOKENS_SQL + "SELECT * FROM tokens"


def counts_of(tokens: DataFrame) -> DataFrame:
    """Occurrences per exact word; partial counts fold frequent words map-side."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Occurrences of each token, written as ``word<TAB>count`` text replacing earlier output."""
    result = counts_of(tokenize_words(spark, data_dir))
    path = write_delimited(result, fresh_output(spark, output, "word_count"))
    return read_delimited(spark, path, "word string, count bigint")


WORD_COUNT_SQL = TOKENS_SQL + "SELECT word, count(*) AS count FROM tokens GROUP BY word"


def word_count_by_route(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Word counts with route 0 for exactly ``hello`` and 1 for every other word, one output per route."""
    counts = counts_of(tokenize_words(spark, data_dir))
    routed = counts.withColumn("route", F.when(F.col("word") == "hello", 0).otherwise(1))
    path = fresh_output(spark, output, "word_count_by_route")
    routed.write.partitionBy("route").parquet(path)
    back = spark.read.schema("word string, count bigint, route int").parquet(path)
    return back.select("word", "route", "count")


WORD_COUNT_BY_ROUTE_SQL = TOKENS_SQL + """
SELECT word, CASE WHEN word = 'hello' THEN 0 ELSE 1 END AS route, count(*) AS count FROM tokens GROUP BY word
"""


def term_line_count(spark: SparkSession, data_dir: str, term: str = "hello") -> DataFrame:
    """Lines containing ``term`` as an exact, case-sensitive substring, each counted once."""
    return text_lines(spark, data_dir).agg(F.count_if(F.col("line").contains(term)).alias("count"))


TERM_LINE_COUNT_SQL = "SELECT count(*) FILTER (WHERE contains(line, 'hello')) AS count FROM text_lines"


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words with their counts.

    Counting is a spilling hash aggregate with partial counts before the
    shuffle, so memory per task stays bounded; the counts it reports are
    exact, which lies within any error allowance.  The top k is a
    per-partition top-k merged once.
    """
    counts = counts_of(tokenize_words(spark, data_dir))
    return counts.orderBy(F.col("count").desc(), F.col("word")).limit(k).select(
        "word", F.col("count").alias("estimated_count")
    )


INDEX_COLUMNS = "word string, source_file string, occurrences bigint, first_line bigint, documents bigint, weight double"


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.hash(word), F.lit(buckets))


def inverted_index(spark: SparkSession, data_dir: str, output: str | None = None, buckets: int = 64) -> DataFrame:
    """In which files each word occurs, how often, from which line on, and its weight there (tf-idf).

    The index is stored in folders by a hash of the word, sorted by word, so that
    ``index_entries`` reads little more than one word's rows. Empty tokens are left out.
    """
    lines = text_lines(spark, data_dir)
    postings = tokenize(lines).where("word != ''").groupBy("word", "source_file").agg(
        F.count("*").alias("occurrences"), F.min("line_no").alias("first_line")
    )
    documents = postings.groupBy("word").agg(F.count("*").alias("documents"))
    files = lines.agg(F.count_distinct("source_file").alias("files"))
    weight = F.col("occurrences") * F.log(F.col("files") / F.col("documents"))
    index = postings.join(documents, "word").crossJoin(files).withColumn("weight", weight).drop("files")
    index = index.withColumn("bucket", _bucket(F.col("word"), buckets))
    path = fresh_output(spark, output, "inverted_index")
    order = ["bucket", "word", "source_file"]
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("bucket").parquet(path)
    return spark.read.schema(f"{INDEX_COLUMNS}, bucket int").parquet(path).drop("bucket")


def index_entries(spark: SparkSession, path: str, word: str, buckets: int = 64) -> DataFrame:
    """One word's rows of an index stored with the same number of ``buckets``."""
    stored = spark.read.schema(f"{INDEX_COLUMNS}, bucket int").parquet(path)
    return stored.where((F.col("bucket") == _bucket(F.lit(word), buckets)) & (F.col("word") == word)).drop("bucket")


INVERTED_INDEX_SQL = TOKENS_SQL + """
, postings AS (
  SELECT word, source_file, count(*) AS occurrences, min(line_no) AS first_line FROM tokens WHERE word <> '' GROUP BY 1, 2
)
SELECT *, count(*) OVER (PARTITION BY word) AS documents,
       occurrences * ln((SELECT count(DISTINCT source_file) FROM text_lines)::DOUBLE / count(*) OVER (PARTITION BY word)) AS weight
FROM postings
"""


def word_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words follow each other more often than chance would have it, to find names and fixed phrases.

    ``score`` is the logarithm of a pair's count divided by the count that its words would have if they met
    by chance. An empty token between two words parts them.
    """
    tokens = split_dropping_trailing(F.col("line"), "\t")
    pairs = text_lines(spark, data_dir).select(tokens.alias("t")).where("size(t) > 1").select(
        F.inline(F.arrays_zip(F.expr("slice(t, 1, size(t) - 1)").alias("first"), F.expr("slice(t, 2, size(t) - 1)").alias("second")))
    ).toDF("first", "second").where("first != '' and second != ''")
    path = fresh_output(spark, None, "word_pairs")
    pairs.groupBy("first", "second").agg(F.count("*").alias("occurrences")).write.parquet(path)
    counts = spark.read.schema("first string, second string, occurrences bigint").parquet(path)
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    for side in ("first", "second"):
        counts = counts.join(counts.groupBy(side).agg(F.sum("occurrences").alias(f"with_{side}")), side)
    lift = F.col("occurrences") * F.lit(float(total)) / F.col("with_first") / F.col("with_second")
    return counts.select("first", "second", "occurrences", F.round(F.ln(lift), 6).alias("score"))


WORD_ASSOCIATIONS_SQL = TOKENS_SQL + """
, pairs AS (
  SELECT word AS first, lead(word) OVER (PARTITION BY source_file, line_no ORDER BY token_index) AS second FROM tokens
), counts AS (
  SELECT first, second, count(*) AS occurrences FROM pairs WHERE first <> '' AND second <> '' GROUP BY 1, 2
)
SELECT first, second, occurrences,
       round(ln(occurrences * (sum(occurrences) OVER ())::DOUBLE / sum(occurrences) OVER (PARTITION BY first)
                / sum(occurrences) OVER (PARTITION BY second)), 6) AS score
FROM counts
"""


def document_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, the documents and words in each language, to balance a training corpus.

    A word is a longest run of characters that Unicode doesn't count as white space. Missing sources and
    languages form groups of their own.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\p{IsWhite_Space}]+")), F.lit(0))
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return docs.groupBy("source", "lang").agg(F.count("*").alias("documents"), F.sum(words).alias("words"))


DOCUMENT_LANGUAGE_MIX_SQL = r"""
SELECT source, lang, count(*) AS documents,
       sum(len(regexp_extract_all(coalesce(text, ''), '[^\x09-\x0D \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')))::BIGINT AS words
FROM documents GROUP BY source, lang
"""
