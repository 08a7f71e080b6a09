"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick on folded text.

Folding lowers the case, drops accents and invisible characters, maps letters that only look Latin
and digits that stand for letters to the letters meant, and turns everything else into spaces. The lexicon holds the beginnings of
words that mark toxic texts, with their log odds as weights. Words of clean texts that begin the
same way are exception phrases: they cancel the entry. A document's summed weights are
normalised by its length and mapped to a probability.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.labelled import fit_logistic, labelled_sample, logistic, text_rows, with_row
from linesmith.llm.text import bounded_slices

# Letters of other scripts that look like Latin ones, then digits and signs that stand for letters.
LOOKALIKES = dict(zip("аеорсухіјѕԁһкмтвнαορνικτ", "aeopcyxijsdhkmtbhaopvikt")) | dict(zip("0134578@$!", "oieastbasi"))
SHORTEST, LONGEST = 3, 14


class _Folding(dict):
    """Folded character of each character, worked out when first met."""

    def __missing__(self, code: int) -> str:
        plain = (c for c in unicodedata.normalize("NFKD", chr(code)).lower() if unicodedata.category(c) not in ("Mn", "Cf"))
        self[code] = out = "".join(LOOKALIKES.get(c, c if c.isalpha() else " ") for c in plain)
        return out


_FOLDING = _Folding()
# An exclamation mark is a letter only within a word.
_EXCLAIMED = re.compile(r"(?<![^\W_])!+|!+(?![^\W_])")


def fold(text: str) -> str:
    """Folded text with a space at both ends."""
    return f" {_EXCLAIMED.sub(' ', text).lower().translate(_FOLDING)} "


@dataclass
class ToxicityModel:
    """Weighted word beginnings, exception words, and the weights that map features to a score."""

    lexicon: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    weights: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, 0.0, -5.0]))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.lexicon.items():
            found.add_word(f" {entry}", (len(entry), weight))
        for word in self.exceptions:
            found.add_word(f" {word} ", (len(word) + 1, None))
        if len(found):
            found.make_automaton()
        return found

    def features(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text the features of the score, and the number of counted matches."""
        automaton, rows, hits = self.automaton(), [], []
        for text in texts:
            folded, marks = fold(text), {}
            for end, (length, weight) in automaton.iter(folded) if len(automaton) else ():
                start = end - length
                if weight is None or start not in marks:
                    marks[start] = weight
                elif marks[start] is not None:
                    marks[start] = max(marks[start], weight)
            counted = [w for w in marks.values() if w is not None]
            total, length = sum(counted), max(1, len(text))
            rows.append((math.log1p(total), math.log1p(1000 * total / length), math.log(length)))
            hits.append(len(counted))
        return np.array(rows, float).reshape(-1, 3), np.array(hits, np.int64)


def fit_toxicity(sample: DataFrame, support: int = 5, purity: float = 0.9) -> ToxicityModel:
    """Learn the lexicon from a bounded sample with ``text`` and ``label`` (1: toxic).

    An entry is the shortest word beginning that at least ``support`` toxic texts hold and whose
    texts are toxic in a share of ``purity``. Every word with such a beginning that is more common in
    clean texts is an exception. Without toxic or without clean texts the lexicon is empty and
    every score is near 0.
    """
    rows = sample.collect()
    labels = np.array([r.label for r in rows], float)
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel({})
    ratio = labels.sum() / (len(labels) - labels.sum())
    words: dict[int, Counter] = {0: Counter(), 1: Counter()}
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for row in rows:
        own = {w for w in fold(row.text).split() if len(w) >= SHORTEST}
        words[row.label].update(own)
        counts[row.label].update({w[:n] for w in own for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
    lexicon: dict[str, float] = {}
    for entry in sorted((e for e, n in counts[1].items() if n >= support), key=len):
        clean = counts[0][entry] * ratio
        if counts[1][entry] >= purity * (counts[1][entry] + clean) and not any(
            entry[:n] in lexicon for n in range(SHORTEST, len(entry))
        ):
            lexicon[entry] = math.log((counts[1][entry] + 0.5) / (clean + 0.5))
    excepted = set()
    for word, n in words[0].items():
        if n > words[1][word] / ratio and any(word[:k] in lexicon for k in range(SHORTEST, len(word) + 1)):
            excepted.add(word)
    model = ToxicityModel(lexicon, excepted)
    model.weights = fit_logistic(model.features([r.text for r in rows])[0], labels)
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """``id``, ``score`` (0 to 1) and ``hits`` of every row; a null text scores as an empty one.

    The columns named in ``carry`` come along in the struct ``row``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            features, hits = model.features([t or "" for t in batch.column("text").to_pylist()])
            score = logistic(features @ model.weights[:-1] + model.weights[-1])
            out = pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score), pa.array(hits)], ["id", "score", "hits"])
            yield with_row(out, batch)

    rows, more = text_rows(docs, id_column, text_column, carry)
    return rows.mapInArrow(run, "id bigint, score double, hits bigint" + more)


def toxicity_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 8_000) -> ToxicityModel:
    """A model fitted on at most ``sample_rows`` documents that ``labels.toxic`` marks, one fold in five aside."""
    return fit_toxicity(labelled_sample(docs, labels, "toxic", sample_rows, folds=5, fold=0))
