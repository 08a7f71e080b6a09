"""Document quality from supervised subword embeddings.

Words and character n-grams are hashed to buckets, each with a learned vector. A document is the
average of its vectors, a softmax layer turns that into label probabilities, and both are trained
together by stochastic gradient descent. As the output is linear in the average, scoring needs
only one learned number for each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.labelled import labelled_sample, logistic
from linesmith.llm.text import bounded_slices, hash_words, split_words

BUCKET_BITS = 15
NGRAMS = (2, 3, 5)
DIMENSIONS = 8
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


def _bucket_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of feature buckets, each with the place where every text's features begin."""
    words = split_words(texts)
    hashes = hash_words(words)
    shift = np.uint64(64 - BUCKET_BITS)
    yield (hashes >> shift).astype(np.int32), words.first
    # A word bigram counts by whether it repeats its word, since unseen words have no vector of their own.
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    yield np.where(again, 1, 0).astype(np.int32), words.first
    # Characters from each text's first word to its last; an n-gram there ends with its text.
    some = np.flatnonzero(np.diff(words.first))
    begin, end = words.begin[words.first[some]], words.end[words.first[some + 1] - 1]
    first = np.zeros(len(words.first), np.int64)
    first[some + 1] = end - begin
    first = np.cumsum(first)
    data = np.concatenate([np.empty(0, np.uint8), *(words.data[a:b] for a, b in zip(begin, end))]).astype(np.uint32) + np.uint32(1)
    left = np.repeat(first[some + 1], end - begin) - np.arange(len(data))
    for n in NGRAMS:
        grams = np.full(len(data), n, np.uint32)
        for k in range(min(n, len(data))):
            grams[: len(data) - k] += np.where(left[: len(data) - k] > k, data[k:], np.uint32(0)) * _FACTORS[k]
        grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        yield (grams >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), first


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct buckets with their shares."""
    for batch in bounded_slices(batches, "text"):
        counts = np.zeros((batch.num_rows, 1 << BUCKET_BITS), np.float32) if batch.num_rows <= 64 else None
        if counts is None:
            yield from _bags(batch.slice(i, 64) for i in range(0, batch.num_rows, 64))
            continue
        for buckets, first in _bucket_runs(batch.column("text")):
            for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                if b > a:
                    counts[i] += np.bincount(buckets[a:b], minlength=1 << BUCKET_BITS) / (b - a)
        used = [np.flatnonzero(row) for row in counts]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("label"),
                pa.array([u.astype(np.uint16).tobytes() for u in used], pa.binary()),
                pa.array([row[u].tobytes() for row, u in zip(counts, used)], pa.binary()),
            ],
            ["label", "buckets", "shares"],
        )


def fit_quality(sample: DataFrame, epochs: int = 6, rate: float = 0.4) -> np.ndarray:
    """One number for each bucket, and a constant last: a document's log odds of label 1.

    ``sample`` is bounded and has ``text`` and ``label``. Without examples of both labels every
    document scores 0.5.
    """
    rows = sample.mapInArrow(_bags, "label int, buckets binary, shares binary").toArrow().combine_chunks()
    labels = rows.column("label").to_numpy()
    if len(set(labels.tolist())) < 2:
        return np.zeros((1 << BUCKET_BITS) + 1, np.float32)
    bags = [
        (np.frombuffer(b.as_buffer(), np.uint16), np.frombuffer(s.as_buffer(), np.float32))
        for b, s in zip(rows.column("buckets"), rows.column("shares"))
    ]
    rng = np.random.default_rng(13)
    vectors = rng.uniform(-0.1, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output, constant = rng.uniform(-0.5, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for i in rng.permutation(len(bags)):
            buckets, shares = bags[i]
            average = shares @ vectors[buckets]
            logits = average @ output + constant
            p = np.exp(logits - logits.max())
            error = p / p.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= step * np.outer(average, error)
            constant -= step * error
            vectors[buckets] -= (step * shares)[:, None] * back
    return np.append(vectors @ (output[:, 1] - output[:, 0]), constant[1] - constant[0]).astype(np.float32)


def score_quality(docs: DataFrame, model: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``score``, the probability of label 1, of every row; a null text scores as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            odds = np.full(batch.num_rows, float(model[-1]))
            for buckets, first in _bucket_runs(batch.column("text")):
                lengths = np.diff(first)
                full = np.flatnonzero(lengths)
                if len(full):
                    sums = np.add.reduceat(model[buckets].astype(np.float64), first[:-1][full])
                    odds[full] += sums / lengths[full]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(logistic(odds))], ["id", "score"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id bigint, score double")


def quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 4_000) -> np.ndarray:
    """A model fitted on at most ``sample_rows`` documents that ``labels.quality`` marks, one fold in three aside."""
    return fit_quality(labelled_sample(docs, labels, "quality", sample_rows, folds=3, fold=1))
