"""SentencePiece encoding and decoding of whole texts by a batched Viterbi search.

Texts are cut into words and each different word is encoded once. Words of equal length advance
together, character by character: hashes of the substrings that end there probe the sorted hashes
of the vocabulary, and the best of them is kept as a back pointer.

For unigram models the best path has the highest sum of piece scores. For merge (BPE) models it is
the path on which no merge would have crossed a boundary; exactly one exists, the model's own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from linesmith.llm.text import bounded_slices, mix

SPACE = 0x2581
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
NO_LIMIT = 1 << 40
NONE = -1
SEEN_BITS = 20
PAIR_BITS = 20
LONG_WORD = 32


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _codes(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


def _prefixes(codes: np.ndarray) -> np.ndarray:
    """Running sums along the last axis, from which any substring's hash follows."""
    sums = np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * _powers(BASE, codes.shape[-1]), axis=-1, dtype=np.uint64)
    return np.concatenate([np.zeros((*codes.shape[:-1], 1), np.uint64), sums], axis=-1)


@dataclass
class PieceTable:
    """A model's pieces, numbered from the first merge to the last (unigram models: in their own order)."""

    model: bytes
    merges: bool
    ids: np.ndarray
    scores: np.ndarray
    keys: np.ndarray
    key_pieces: np.ndarray
    lengths: np.ndarray
    pairs: np.ndarray
    pair_pieces: np.ndarray
    left: np.ndarray
    right: np.ndarray
    blanks: dict[int, int]
    byte_ids: np.ndarray | None
    unknown: int
    unknown_score: float
    seen: np.ndarray
    answers: np.ndarray
    neighbours: np.ndarray

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether two characters stand side by side in no piece, so that no piece reaches across them."""
        pair = left.astype(np.uint64) << np.uint64(32) | right
        at = np.minimum(np.searchsorted(self.neighbours, pair), len(self.neighbours) - 1)
        return self.neighbours[at] != pair

    def find(self, hashes: np.ndarray) -> np.ndarray:
        out = np.full(len(hashes), NONE)
        likely = np.flatnonzero(self.seen[hashes >> np.uint64(64 - SEEN_BITS)])
        at = np.minimum(np.searchsorted(self.keys, hashes[likely]), len(self.keys) - 1)
        out[likely] = np.where(self.keys[at] == hashes[likely], self.key_pieces[at], NONE)
        return out

    def compatible(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int = NO_LIMIT) -> np.ndarray:
        """Whether merging would leave the boundary between two pieces alone.

        Both pieces are taken apart, latest merge first. The boundary falls if the parts beside it
        would have merged before the step that is being undone.
        """
        out = np.ones(len(left), bool)
        todo = np.flatnonzero((left != NONE) & (right != NONE))
        left, right, limit = left[todo], right[todo], np.broadcast_to(limit, out.shape)[todo]
        while len(todo):
            pair = left << 24 | right
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            crossed = (self.pairs[at] == pair) & (self.pair_pieces[at] < limit)
            out[todo[crossed]] = False
            new_left, new_right = self.right[left], self.left[right]
            whole_left, whole_right = new_left == left, new_right == right
            undo_left = ~whole_left & ((left > right) | whole_right)
            # Of equal merges the leftmost comes first, so one undone on the right may tie.
            limit = np.where(undo_left, left, right + 1)
            go = ~crossed & ~(whole_left & whole_right)
            left, right = np.where(undo_left, new_left, left)[go], np.where(undo_left, right, new_right)[go]
            todo, limit = todo[go], limit[go]
        return out

    def remembered(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``compatible``, with the answers for recent pairs kept by a hash of the pair."""
        pair = left << 24 | right
        slot = (pair.view(np.uint64) * np.uint64(BASE)) >> np.uint64(64 - PAIR_BITS)
        out = self.answers[slot]
        new = np.flatnonzero(out >> 1 != pair)
        if len(new):
            answer = self.compatible(left[new], right[new])
            self.answers[slot[new]] = pair[new] << 1 | answer
            out[new] = answer
        return (out & 1).astype(bool)

    def encode_words(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of equal length (one a row), all in one array, and how many each word has.

        A character without a piece appears as ``-2 - code``.
        """
        count, size = codes.shape
        sums, back = _prefixes(codes), _powers(INVERSE, size)
        last = np.full((count, size + 1), NONE)
        step = np.ones((count, size + 1), np.int64)
        score = np.zeros((count, size + 1), np.float32)
        for end in range(1, size + 1):
            best = np.full(count, -np.inf, np.float32)
            for length in self.lengths[self.lengths <= end][::-1]:
                begin = end - length
                piece = self.find((sums[:, end] - sums[:, begin]) * back[begin])
                rows = np.flatnonzero(piece != NONE)
                if self.merges:
                    rows = rows[best[rows] < 0]
                    rows = rows[self.remembered(last[rows, begin], piece[rows])]
                    value = np.zeros(len(rows))
                else:
                    value = score[rows, begin] + self.scores[piece[rows]]
                better = value > best[rows]
                rows, value = rows[better], value[better]
                best[rows], last[rows, end], step[rows, end] = value, piece[rows], length
            single = score[:, end - 1] + self.unknown_score if not self.merges else np.zeros(count)
            rows = np.flatnonzero((best == -np.inf) | ((single > best) & (self.find((sums[:, end] - sums[:, end - 1]) * back[end - 1]) == NONE)))
            best[rows], last[rows, end], step[rows, end] = single[rows], NONE, 1
            score[:, end] = best
        used, at, rows = np.zeros((count, size + 1), bool), np.full(count, size), np.arange(count)
        while len(rows):
            used[rows, at] = True
            at = at - step[rows, at]
            rows, at = rows[at > 0], at[at > 0]
        last[:, 1:] = np.where(last[:, 1:] == NONE, -2 - codes.astype(np.int64), last[:, 1:])
        return last[used], used.sum(axis=1)


def piece_table(model_file: str) -> PieceTable:
    """Read a SentencePiece model of type unigram or BPE whose pieces don't reach across words."""
    with open(model_file, "rb") as file:
        model = file.read()
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    merges = proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
    normal = [(i, p.piece, p.score) for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL]
    if any(chr(SPACE) in p.lstrip(chr(SPACE)) for _, p, _ in normal):
        raise ValueError("pieces that reach across words are not supported")
    blanks = {len(p): i for i, p, _ in normal if not p.strip(chr(SPACE))} if merges else {}
    pieces = [x for x in normal if not merges or len(x[1]) == 1 or x[1].strip(chr(SPACE))]
    if merges:
        pieces.sort(key=lambda x: (len(x[1]) > 1, -x[2]))
    codes = [_codes([p]) for _, p, _ in pieces]
    hashes = np.array([_prefixes(c)[-1] for c in codes], np.uint64)
    order = np.argsort(hashes)
    byte_ids = [i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE]
    n = np.arange(len(pieces))
    scores = np.array([s for _, _, s in pieces], np.float32)
    table = PieceTable(
        model, merges, np.array([i for i, _, _ in pieces]), scores, hashes[order], order, np.unique([len(c) for c in codes]),
        np.zeros(1, np.int64), np.zeros(1, np.int64), n.copy(), n.copy(), blanks,
        np.array(byte_ids) if byte_ids else None, proto.trainer_spec.unk_id, float(scores.min()) - 10, np.zeros(1 << SEEN_BITS, bool), np.zeros(0, np.int64),
        np.unique(np.concatenate([np.zeros(1, np.uint64), *(c[:-1].astype(np.uint64) << np.uint64(32) | c[1:] for c in codes)])),
    )
    if merges:
        place = {p: i for i, (_, p, _) in enumerate(pieces)}
        splits = np.array(
            [(place[p[:k]], place[p[k:]], i, len(p)) for i, (_, p, _) in enumerate(pieces) for k in range(1, len(p)) if p[:k] in place and p[k:] in place]
        ).reshape(-1, 4)
        keys = splits[:, 0] << 24 | splits[:, 1]
        by_key = np.argsort(keys)
        table.pairs, table.pair_pieces = keys[by_key], splits[by_key, 2]
        for length in table.lengths[table.lengths > 1]:
            left, right, piece, _ = splits[splits[:, 3] == length].T
            good = table.compatible(left, right, piece)
            table.left[piece[good]], table.right[piece[good]] = left[good], right[good]
        # A longer piece that no merge makes never appears.
        made = (table.left != n) | (np.array([len(c) for c in codes]) == 1)
        keep = made[table.key_pieces]
        table.keys, table.key_pieces = table.keys[keep], table.key_pieces[keep]
    table.seen[table.keys >> np.uint64(64 - SEEN_BITS)] = True
    return table


class WordPieces:
    """The pieces of each word met so far, by the word's hash; it starts afresh when full."""

    def __init__(self, table: PieceTable, most: int = 400_000) -> None:
        self.table, self.most = table, most
        table.answers = np.full(1 << PAIR_BITS, -(1 << 60))
        self.hashes, self.at, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.pieces = np.empty(0, np.int32)

    def look_up(self, hashes: np.ndarray, codes: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Places of some different words, given in the order of their hashes."""
        if len(self.hashes) > self.most:
            self.__init__(self.table, self.most)
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        found, counts, at, total = [self.pieces], np.zeros(len(new), np.int64), np.zeros(len(new), np.int64), len(self.pieces)
        for length in np.unique(size[new]):
            same = np.flatnonzero(size[new] == length)
            for part in np.array_split(same, -(-len(same) * int(length) // 400_000)):
                pieces, counts[part] = self.table.encode_words(codes[start[new[part], None] + np.arange(length)])
                at[part] = total + np.cumsum(counts[part]) - counts[part]
                total += len(pieces)
                found.append(pieces.astype(np.int32))
        self.pieces = np.concatenate(found)
        merged = np.concatenate([self.hashes, hashes[new]])
        order = np.argsort(merged, kind="stable")
        self.hashes = merged[order]
        self.at, self.counts = np.concatenate([self.at, at])[order], np.concatenate([self.counts, counts])[order]
        return np.searchsorted(self.hashes, hashes)


def encode_texts(
    texts: list[str], words: WordPieces, processor: sentencepiece.SentencePieceProcessor
) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and the place where each text's ids begin (one more at the end)."""
    table, plain = words.table, processor.normalize(texts)
    codes, ends = _codes(plain), np.cumsum([0, *map(len, plain)])
    if not len(codes):
        return np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    space = codes == SPACE
    # A word begins at its last leading space; spaces before that form a blank word of their own.
    begins = space & ~np.append(space[1:], False) | space & ~np.append(False, space[:-1])
    begins[ends[:-1][ends[:-1] < len(codes)]] = True
    if not table.merges:
        begins &= ~(space & np.append(False, space[:-1]))
        begins[ends[:-1][ends[:-1] < len(codes)]] = True
    start = np.flatnonzero(begins)
    size = np.diff(np.append(start, len(codes)))
    if size.max() > LONG_WORD:
        # Texts without spaces: cut where no piece can reach across, into many short words that advance together.
        inside = np.flatnonzero(np.repeat(size > LONG_WORD, size) & ~begins)
        begins[inside[table.apart(codes[inside - 1], codes[inside])]] = True
        start = np.flatnonzero(begins)
        size = np.diff(np.append(start, len(codes)))
    place = np.arange(len(codes)) - np.repeat(start, size)
    hashes = np.add.reduceat(mix(codes.astype(np.uint64) + np.uint64(1)) * _powers(BASE, int(size.max()))[place], start)
    different, first, which = np.unique(mix(hashes + size.astype(np.uint64)), return_index=True, return_inverse=True)
    which = words.look_up(different, codes, start[first], size[first])[which]
    at, counts = words.at[which], words.counts[which]
    out = words.pieces[np.repeat(at - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
    text_starts = np.append(0, np.cumsum(counts))[np.searchsorted(start, ends)]
    ids = np.where(out >= 0, table.ids[np.maximum(out, 0)], out)
    return _finish(ids, text_starts, table)


def _finish(ids: np.ndarray, starts: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Join runs of single spaces to blank pieces, and write characters without a piece as bytes or as unknown."""
    inside = np.append(False, np.ones(len(ids) - 1, bool))
    inside[starts[:-1][starts[:-1] < len(ids)]] = False
    blank = ids == table.blanks.get(1, NONE) if len(table.blanks) > 1 else np.zeros(len(ids), bool)
    odd = (ids < 0) | (blank & (np.append(blank[1:], False) & np.append(inside[1:], False) | np.append(False, blank[:-1]) & inside))
    if not odd.any():
        return ids, starts
    places = np.flatnonzero(odd)
    joined = (np.diff(places) == 1) & inside[places[1:]] & ((ids[places[1:]] >= 0) == (ids[places[:-1]] >= 0))
    cuts = np.append(0, np.flatnonzero(~joined) + 1)
    width, parts, at = np.ones(len(ids), np.int64), [], 0
    longest = max(table.blanks, default=1)
    for begin, end in zip(places[cuts], places[np.append(cuts[1:], len(places)) - 1] + 1):
        if ids[begin] >= 0:
            whole, rest = divmod(int(end - begin), longest)
            new = [table.blanks[n] for n in [longest] * whole + [rest] * (rest > 0)]
        elif table.byte_ids is not None:
            new = table.byte_ids[list("".join(chr(-2 - c) for c in ids[begin:end]).encode())]
        else:
            new = [table.unknown]
        parts += [ids[at:begin], new]
        width[begin:end] = 0
        width[begin] = len(new)
        at = end
    return np.concatenate([*parts, ids[at:]]).astype(np.int64), np.append(0, np.cumsum(width))[starts]


def piece_bytes(table: PieceTable) -> list[bytes]:
    """What each id stands for, as UTF-8."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(table.model)
    out = [p.piece.replace(chr(SPACE), " ").encode() if p.type in (1, 4) else b"" for p in proto.pieces]
    out[table.unknown] = " ⁇ ".encode()
    for value, i in enumerate(table.byte_ids if table.byte_ids is not None else ()):
        out[i] = bytes([value])
    return out


def decode(ids: list[int], pieces: list[bytes]) -> str:
    """The text of some ids, without the space that encoding puts before it."""
    return b"".join(map(pieces.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode_documents(docs: DataFrame, table: PieceTable, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``tokens`` and ``lossless`` (whether they decode to the same text) of every row.

    An empty text has no tokens; a null text has null for both.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordPieces(table)
        processor, pieces = sentencepiece.SentencePieceProcessor(model_proto=table.model), piece_bytes(table)
        for batch in bounded_slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            ids, starts = encode_texts([t or "" for t in texts], words, processor)
            flat, missing = ids.tolist(), np.array([t is None for t in texts])
            same = [None if t is None else decode(flat[a:b], pieces) == t for t, a, b in zip(texts, starts[:-1], starts[1:])]
            tokens = pa.ListArray.from_arrays(
                pa.array(starts.astype(np.int32), mask=np.append(missing, False)), pa.array(ids.astype(np.int32))
            )
            yield pa.RecordBatch.from_arrays([batch.column("id"), tokens, pa.array(same, pa.bool_())], ["id", "tokens", "lossless"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id bigint, tokens array<int>, lossless boolean")
