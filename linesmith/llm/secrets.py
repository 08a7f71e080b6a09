"""Secrets in texts: fixed patterns, and a character network over every other token that might be one.

The patterns' findings always stand. A small convolutional network reads each remaining candidate,
in overlapping windows with the characters around them, and adds the ones where a window looks like
a secret. It is trained on labelled
findings, its scores are calibrated, and its threshold is the highest that keeps the recall wanted.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.labelled import fit_logistic, logistic, text_rows, with_row
from linesmith.llm.text import bounded_slices

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
DIGIT, JOINTS = re.compile(r"[0-9]"), "+/_=.-"
SHORTEST, SHORTEST_NAMED = 16, 8
TOKEN = re.compile(rf"[A-Za-z0-9+/_=.-]{{{SHORTEST},}}")
# A value after a name for credentials, which may be shorter and hold no digit.
NAMED = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|auth(?:orization)?|credentials?|bearer|login)"""
    rf"""(?:["']?\s{{0,3}}(?:[:=]>?|\bis\b)\s{{0,3}}(?:bearer |basic )?|(?<=bearer)\s)["']?([A-Za-z0-9+/_=.-]{{{SHORTEST_NAMED},}})""",
    re.IGNORECASE | re.ASCII,
)
KINDS = ("assign", "access", "hex", "network")
# How keys and tokens of well-known services begin.
KEY_BEGINNINGS = ("ghp_", "sk-", "xoxb-", "key-", "eyJ")

BEFORE, INSIDE, AFTER = 20, 44, 8
CLASSES = string.ascii_lowercase + string.digits + " \n\"'=:+/_.-@&$<>(){}[],;"
_CLASS = np.full(128, len(CLASSES), np.int64)
_CLASS[[ord(c) for c in CLASSES]] = np.arange(len(CLASSES))
_CLASS[[ord(c) for c in string.ascii_uppercase]] = len(CLASSES) + 1
DEPTH, WIDTH, FILTERS = len(CLASSES) + 2, 5, 24
# Where the network's filters begin that read the text before a window, the window, and the text after the token.
REGIONS = ((0, BEFORE - 2), (BEFORE - 2, BEFORE + INSIDE - 2), (BEFORE + INSIDE - 2, BEFORE + INSIDE + AFTER - WIDTH + 1))
PART = re.compile(r"(?<=[/=.+_-])[A-Za-z0-9]{8,}")

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of the fixed patterns' findings, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 8]
    found += [(m.start(), kind, m.end()) for kind, rule in ((1, ACCESS), (2, HEX)) for m in rule.finditer(text)]
    return sorted(found)


class Stretches:
    """Parts of a text that some spans cover, joined where they touch, for quick look-up."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def within(self, start: int, end: int) -> list[tuple[int, int]]:
        """The stretches that overlap ``start`` to ``end``, in order."""
        some = slice(bisect_right(self.ends, start), bisect_left(self.starts, end))
        return list(zip(self.starts[some], self.ends[some]))


def long_tokens(text: str, taken: list[Span]) -> list[tuple[int, int]]:
    """Long tokens with a digit that no fixed pattern touches."""
    covered = Stretches((s, e) for s, _, e in taken)
    tokens = [m.span() for m in TOKEN.finditer(text) if DIGIT.search(m[0])]
    return [(a, b) for a, b in tokens if not covered.within(a, b)]


def candidates(text: str, taken: list[Span]) -> list[tuple[int, int]]:
    """What no fixed pattern covers of long tokens with a digit, and of shorter ones that a credential's name or value precedes."""
    out: list[tuple[int, int]] = []
    covered = Stretches((s, e) for s, _, e in taken)
    for start, end in (m.span() for m in TOKEN.finditer(text)):
        at = start
        for cut, after in [*((max(s, start), e) for s, e in covered.within(start, end)), (end, end)]:
            part = text[at:cut]
            a = at + len(part) - len(part.lstrip(JOINTS)) if at > start else at
            b = at + len(part.rstrip(JOINTS)) if cut < end else end
            if b - a >= SHORTEST_NAMED and (at > start or b - a >= SHORTEST and DIGIT.search(text, a, b)):
                out.append((a, b))
            at = max(at, after)
    known = Stretches([*out, *((s, e) for s, _, e in taken)])
    named = (m.span(1) for m in NAMED.finditer(text))
    return sorted([*out, *((start, end) for start, end in named if not known.within(start, end))])


def windows(text: str, start: int, end: int) -> list[int]:
    """Where to read a token: at its start, at the start of each longer part, and often enough to miss nothing."""
    parts = {m.start() for m in PART.finditer(text, start, end)}
    return sorted({start, *range(start, max(start, end - INSIDE // 2), INSIDE // 2), *parts})


def encode(text: str, start: int, end: int) -> np.ndarray:
    """Character classes of a token from ``start`` on, of what stands before that, and of what follows the token."""
    part = text[max(0, start - BEFORE) : start].rjust(BEFORE) + text[start : min(end, start + INSIDE)].ljust(INSIDE)
    part += text[end : end + AFTER].ljust(AFTER)
    return _CLASS[np.minimum(np.frombuffer(part.encode("utf-32-le"), np.uint32), 127)]


@dataclass
class SecretNetwork:
    """One convolution, the maximum of each filter before, inside and after the window, and a linear output."""

    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    calibration: np.ndarray
    threshold: float = 0.5

    def maxima(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = codes.shape[1] - WIDTH + 1
        values = sum(self.filters[k][codes[:, k : k + steps]] for k in range(WIDTH)) + self.bias
        places = np.stack([values[:, a:b].argmax(axis=1) + a for a, b in REGIONS], axis=1)
        return np.maximum(np.take_along_axis(values, places, axis=1), 0), places

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return self.maxima(codes)[0].reshape(len(codes), -1) @ self.output[:-1] + self.output[-1]

    def scores(self, codes: np.ndarray) -> np.ndarray:
        if not len(codes):
            return np.empty(0)
        logits = np.concatenate([self.logits(codes[i : i + 2048]) for i in range(0, len(codes), 2048)])
        return logistic(logits * self.calibration[0] + self.calibration[1])


def fit_network(codes: np.ndarray, labels: np.ndarray, recall: float = 0.98, epochs: int = 12) -> SecretNetwork:
    """Train on four fifths of the findings; calibrate and set the threshold on the rest."""
    rng = np.random.default_rng(17)
    order = rng.permutation(len(codes))
    kept, held = order[len(order) // 5 :], order[: len(order) // 5]
    net = SecretNetwork(
        rng.normal(0, 0.2, (WIDTH, DEPTH, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.2, len(REGIONS) * FILTERS + 1), np.array([1.0, 0.0])
    )
    for epoch in range(epochs):
        step = 0.3 * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(kept), max(1, len(kept) // 32)):
            peaks, places = net.maxima(codes[batch])
            flat = peaks.reshape(len(batch), -1)
            error = (logistic(flat @ net.output[:-1] + net.output[-1]) - labels[batch]) / len(batch)
            back = (error[:, None] * net.output[:-1]).reshape(peaks.shape) * (peaks > 0)
            net.output -= step * np.append(flat.T @ error, error.sum())
            net.bias -= step * back.sum(axis=(0, 1))
            column = np.broadcast_to(np.arange(FILTERS), places.shape)
            for k in range(WIDTH):
                seen = np.take_along_axis(codes[batch], (places + k).reshape(len(batch), -1), axis=1).reshape(places.shape)
                np.add.at(net.filters[k], (seen, column), -step * back)
    net.calibration = fit_logistic(net.logits(codes[held])[:, None], labels[held])
    secret = codes[held][labels[held] == 1]
    # Short secrets are harder to tell; many long ones must not make up for them.
    short = secret[:, BEFORE + SHORTEST - 1] == _CLASS[32]
    found = [np.sort(net.scores(part)) for part in (secret[short], secret[~short]) if len(part)]
    net.threshold = min((float(x[int(len(x) * (1 - recall))]) for x in found), default=0.5)
    return net


def made_up_findings(count: int) -> list[tuple[str, int, int, int]]:
    """Labelled examples of common forms (text, start, end, label), for corpora that hold few secrets of their own."""
    rng = np.random.default_rng(18)

    def draw(alphabet: str, low: int, high: int) -> str:
        return "".join(rng.choice(list(alphabet), rng.integers(low, high)))

    names, letters = string.ascii_letters + string.digits, string.ascii_lowercase
    out = []
    for i in range(count):
        kind = i % 14
        before = draw(letters + " ", 5, 25) + " "
        value = [
            lambda: rng.choice([*KEY_BEGINNINGS[:4], ""]) + draw(names, 24, 44),
            lambda: draw(names + "+/", 32, 60) + "==",
            lambda: "eyJ" + draw(names, 16, 30) + "." + draw(names, 16, 40),
            lambda: draw("0123456789ABCDEF", 32, 44),
            lambda: draw(names, 20, 40),
            lambda: draw(names, 8, 20),
            lambda: draw(string.ascii_letters, 8, 24),
            lambda: draw(names + "+/", 8, 41),
            lambda: draw(string.digits, 16, 21),
            lambda: draw(letters, 4, 9) + "." + draw(letters, 4, 9) + draw(string.digits, 1, 3) + ".example.com",
            lambda: f"{draw(letters, 4, 9)}-{draw(letters, 3, 9)}-{draw(letters, 3, 9)}-{draw(string.digits, 1, 5)}",
            lambda: f"20{draw(string.digits, 2, 3)}-{draw(string.digits, 2, 3)}-{draw(string.digits, 2, 3)}/{draw(letters, 4, 12)}/{draw(letters, 3, 9)}.html",
            lambda: f"{draw(letters, 4, 12)}-{draw(letters, 3, 9)}-{draw(letters, 3, 9)}{draw(string.digits, 1, 3)}.html",
            lambda: rng.choice([str.lower, str.capitalize])(draw(letters, 8, 14)) + rng.choice(["", "-" + draw(letters, 3, 9), "." + draw(letters, 3, 9)]),
        ][kind]()
        if kind == 7:
            before += "AKIA" + draw(string.ascii_uppercase + string.digits, 16, 17) + str(rng.choice(["/", "."]))
        elif kind in (5, 6, 13):
            before += str(rng.choice(["auth: ", "credential=", "Bearer ", 'private_key = "', "pwd: ", "password is "]))
        elif kind in (4, 12):
            before += f"https://{draw(letters, 4, 9)}.example.com/{draw(letters, 4, 9)}/{draw(names, 3, 10)}/"
        elif kind < 4 and i % 3 == 0:
            before += str(rng.choice(["auth: ", "credential=", "Bearer ", 'private_key = "']))
        after = str(rng.choice(["", "\n", '"', "'", ", ", " ", ". "])) + draw(letters + " ", 0, 8)
        out.append((before + value + after, len(before), len(before) + len(value), int(kind < 8)))
    return out


def labelled_findings(
    docs: DataFrame, rows: int, id_column: str = "doc_id", text_column: str = "text"
) -> tuple[np.ndarray, np.ndarray]:
    """Encoded tokens with labels, from at most ``rows`` of the corpus's own and as many made-up ones.

    Values that the fixed patterns find count as secrets, long tokens apart from them as none, unless they
    begin as keys of well-known services do. For half of the
    secrets the name before the value is blanked, so that the network learns what values look like.
    Documents and tokens are chosen by hashes, so that neither the order of rows nor a source counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text)
                for start, kind, end in spans:
                    a = ASSIGN.match(text, start).start(2) if kind == 0 else start
                    if end - a >= SHORTEST:
                        code = encode(text, a, end)
                        if a % 2:
                            code[:BEFORE] = _CLASS[32]
                        out.append((code.astype(np.uint8).tobytes(), 1))
                plain = (t for t in long_tokens(text, spans) if not text.startswith(KEY_BEGINNINGS, t[0]))
                others = ((w, b) for a, b in plain for w in windows(text, a, b))
                out += [(encode(text, w, b).astype(np.uint8).tobytes(), 0) for w, b in others]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in out], pa.binary()), pa.array([y for _, y in out], pa.int32())], ["code", "label"]
            )

    likely = docs.select(F.xxhash64(id_column, text_column).alias("key"), F.col(text_column).alias("text")).where(
        F.col("text").rlike(f"[A-Za-z0-9+/_=.-]{{{SHORTEST},}}")
    )
    chosen = likely.select("key").distinct().orderBy("key").limit(rows)
    texts = likely.join(F.broadcast(chosen), "key", "left_semi").dropDuplicates(["key"]).select("text")
    tokens = texts.mapInArrow(run, "code binary, label int")
    found = tokens.orderBy(F.xxhash64("code"), "code", "label").limit(rows).collect()
    made = made_up_findings(max(800, len(found)))
    codes = [np.frombuffer(r.code, np.uint8).astype(np.int64) for r in found] + [encode(t, a, b) for t, a, b, _ in made]
    return np.stack(codes), np.array([r.label for r in found] + [x[3] for x in made])


def secret_network(docs: DataFrame, sample_rows: int = 4_000, id_column: str = "doc_id") -> SecretNetwork:
    return fit_network(*labelled_findings(docs, sample_rows, id_column))


def find_secrets(
    docs: DataFrame, network: SecretNetwork, id_column: str = "doc_id", text_column: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """Every secret of every text, by start: ``id``, ``spans`` and ``redacted``, the text without them.

    A span has ``kind``, ``start`` and ``end``, in characters from 0, the end exclusive. A null text
    has no spans and stays null. Spans may overlap; ``redacted`` holds ``[secret]`` for each stretch.
    The columns named in ``carry`` come along in the struct ``row``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            spans, redacted, more, codes = [], [], [], []
            texts = batch.column("text").to_pylist()
            for i, text in enumerate(texts):
                spans.append(pattern_spans(text or ""))
                for a, b in candidates(text or "", spans[-1]):
                    for window in windows(text, a, b):
                        more.append((i, a, b))
                        codes.append(encode(text, window, b).astype(np.uint8))
            scores = network.scores(np.array(codes))
            for i, a, b in dict.fromkeys(found for found, score in zip(more, scores) if score >= network.threshold):
                spans[i].append((a, 3, b))
            for text, own in zip(texts, spans):
                own.sort()
                parts, at = [], 0
                for start, _, end in own:
                    if end > at:
                        parts += [text[at:start], "[secret]"] if start >= at else []
                        at = end
                redacted.append("".join([*parts, text[at:]]) if own else text)
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in own] for own in spans]
            out = pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(rows, kind), pa.array(redacted, pa.string())], ["id", "spans", "redacted"]
            )
            yield with_row(out, batch)

    rows, more = text_rows(docs, id_column, text_column, carry)
    return rows.mapInArrow(run, "id bigint, spans array<struct<kind string, start bigint, end bigint>>, redacted string" + more)
