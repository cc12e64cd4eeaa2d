"""SentencePiece encoding and decoding of whole columns with numpy.

Texts are cut into words, and the distinct words of equal length are encoded
together as one matrix. Substring hashes probe the sorted hashes of all pieces.
A unigram model takes the best-scoring path (Viterbi, with backpointers from
vectorised maxima). A BPE model's scores aren't additive: they rank its merges, so
such a model merges the best-ranked neighbours of every word until none is left,
with the same matrices and probes. Both give the ids that the sentencepiece
library gives for the same model file.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from catalexis.llm.ragged import take_runs
from catalexis.llm.words import in_chunks

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
BASE = np.uint64(0x9E3779B97F4A7C15)
UNIGRAM, BPE = 1, 2
NORMAL, USER_DEFINED, UNUSED, BYTE = 1, 4, 5, 6
UNKNOWN_PENALTY = 10.0
LONG_WORD = 64
TEXT_BYTES = 12 << 20


class PieceModel:
    """Pieces of a SentencePiece model file, laid out for numpy."""

    def __init__(self, serialized: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that leave the text as it is are supported")
        self.kind, self.prefix = proto.trainer_spec.model_type, SPACE if rules.add_dummy_prefix else ""
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.unknown = proto.trainer_spec.unk_id
        self.byte_ids = np.full(256, self.unknown)
        written, usable = [], []
        for i, piece in enumerate(proto.pieces):
            if piece.type == BYTE:
                self.byte_ids[int(piece.piece[3:5], 16)] = i
                written.append(bytes([int(piece.piece[3:5], 16)]))
            else:
                seen = piece.type in (NORMAL, USER_DEFINED, UNUSED)
                written.append(piece.piece.replace(SPACE, " ").encode() if seen else b"")
                if seen:
                    usable.append((piece.piece, piece.score, i))
        self.written = np.frombuffer(b"".join(written), np.uint8)
        self.written_size = np.array([len(x) for x in written])
        self.written_start = np.cumsum(self.written_size) - self.written_size
        self.longest = max(len(p) for p, _, _ in usable)
        #: Words can be encoded alone if no piece goes on after a word's end.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p, _, _ in usable)
        self.ranks = {p: (score, i) for p, score, i in usable}
        self.lowest = min(score for _, score, _ in usable)
        keys = np.array([int(prefix_hashes(letters([p]))[0, -1]) for p, _, _ in usable], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.scores = np.append(np.array([s for _, s, _ in usable])[order], -np.inf)
        self.ids = np.append(np.array([i for _, _, i in usable])[order], -1)

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each substring among the sorted keys; the last place stands for no piece."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, len(self.keys))


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    with open(path, "rb") as file:
        return PieceModel(file.read())


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def prefix_hashes(rows: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes, the empty one first; they give every substring's hash."""
    out = np.zeros((len(rows), rows.shape[1] + 1), np.uint64)
    for j in range(rows.shape[1]):
        out[:, j + 1] = out[:, j] * BASE + rows[:, j] + np.uint64(1)
    return out


def powers(n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, BASE))]).astype(np.uint64)


def best_paths(rows: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi for all rows at once: (row, end) of each piece on the best path is marked with its start and place."""
    n, size = rows.shape
    hashes, power = prefix_hashes(rows), powers(size)
    score = np.full((n, size + 1), -np.inf)
    score[:, 0] = 0
    back, used = np.zeros((n, size + 1), int), np.full((n, size + 1), len(model.keys))
    for end in range(1, size + 1):
        start = np.arange(max(0, end - model.longest), end)
        place = model.probe(hashes[:, end, None] - hashes[:, start] * power[end - start])
        gain = model.scores[place]
        # A letter that is no piece costs a penalty and is written as bytes.
        gain[:, -1] = np.where(place[:, -1] < len(model.keys), gain[:, -1], model.lowest - UNKNOWN_PENALTY)
        total = score[:, start] + gain
        pick = total.argmax(axis=1)
        every = np.arange(n)
        score[:, end], back[:, end], used[:, end] = total[every, pick], start[pick], place[every, pick]
    begins, places = np.full((n, size), -1), np.full((n, size), len(model.keys))
    at, open_ = np.full(n, size), np.arange(n)
    while len(open_):
        start = back[open_, at[open_]]
        begins[open_, start], places[open_, start] = at[open_], used[open_, at[open_]]
        at[open_] = start
        open_ = open_[start > 0]
    return begins, places


def merged_pairs(rows: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """BPE for all rows at once: every round joins each row's best-ranked neighbours, the leftmost first."""
    n, size = rows.shape
    hashes, power = prefix_hashes(rows), powers(size)
    every = np.arange(n)
    end = np.tile(np.arange(1, size + 1), (n, 1))  # where the part that starts here ends; -1: no part starts here
    before = np.tile(np.arange(-1, size - 1), (n, 1))
    gain = np.full((n, size), -np.inf)

    def rate(row: np.ndarray, start: np.ndarray) -> None:
        middle = end[row, start]
        inside = middle < size
        gain[row[~inside], start[~inside]] = -np.inf
        row, start, middle = row[inside], start[inside], middle[inside]
        last = end[row, middle]
        gain[row, start] = model.scores[model.probe(hashes[row, last] - hashes[row, start] * power[last - start])]

    rate(np.repeat(every, size), np.tile(np.arange(size), n))
    open_ = every
    while len(open_):
        pick = gain[open_].argmax(axis=1)
        found = gain[open_, pick] > -np.inf
        open_, pick = open_[found], pick[found]
        middle = end[open_, pick]
        end[open_, pick] = end[open_, middle]
        end[open_, middle], gain[open_, middle] = -1, -np.inf
        after = end[open_, pick]
        follows = after < size
        before[open_[follows], after[follows]] = pick[follows]
        rate(open_, pick)
        precedes = pick > 0
        rate(open_[precedes], before[open_[precedes], pick[precedes]])
    row, start = np.nonzero(end >= 0)
    places = np.full((n, size), len(model.keys))
    last = end[row, start]
    places[row, start] = model.probe(hashes[row, last] - hashes[row, start] * power[last - start])
    return end, places


def merged_long(word: str, model: PieceModel) -> list[str]:
    """BPE of one long word with a queue of neighbours, for texts without spaces."""
    end, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    queue: list[tuple[float, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and end[start] < len(word) and (found := model.ranks.get(word[start : end[end[start]]])):
            heapq.heappush(queue, (-found[0], start, end[end[start]]))

    for i in range(len(word)):
        offer(i)
    while queue:
        _, start, last = heapq.heappop(queue)
        middle = end[start]
        if middle < 0 or middle >= len(word) or end[middle] != last:
            continue
        end[start], end[middle] = last, -1
        if last < len(word):
            before[last] = start
        offer(start)
        offer(before[start])
    return [word[i:e] for i, e in enumerate(end) if e >= 0]


def with_bytes(ids: np.ndarray, letters_: np.ndarray, word: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Writes every letter without a piece (id -1) as the pieces of its bytes, or as the unknown piece."""
    missing = np.flatnonzero(ids < 0)
    if not len(missing):
        return ids, word
    written = [list(chr(x).encode()) for x in letters_[missing].tolist()]
    in_bytes = model.byte_ids.min() != model.unknown
    size = np.ones(len(ids), int)
    size[missing] = [len(x) if in_bytes else 1 for x in written]
    ids, word, unknown = np.repeat(ids, size), np.repeat(word, size), np.repeat(ids < 0, size)
    ids[unknown] = model.byte_ids[[x for letter in written for x in letter]] if in_bytes else model.unknown
    return ids, word


def encode_words(words: list[str], model: PieceModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece ids of all words in one array, with each word's start and size in it.

    Words of equal length advance together.
    """
    length = np.fromiter(map(len, words), int, len(words))
    order = np.argsort(length, kind="stable")
    found, owner = [np.zeros(0, int)], [np.zeros(0, int)]
    for group in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(words) else []:
        long = model.kind == BPE and length[group[0]] > LONG_WORD
        step = 1 if long else max(1, (1 << 20) // int(length[group[0]]))
        for at in range(0, len(group), step):
            part = group[at : at + step]
            if long:
                parts = merged_long(words[part[0]], model)
                ids = np.array([model.ranks[p][1] if p in model.ranks else -1 for p in parts])
                first, row = np.array([ord(p[0]) for p in parts]), np.zeros(len(parts), int)
            else:
                rows = letters([words[i] for i in part.tolist()])
                end, place = (merged_pairs if model.kind == BPE else best_paths)(rows, model)
                row, start = np.nonzero(end >= 0)
                ids, first = model.ids[place[row, start]], rows[row, start]
            ids, row = with_bytes(ids, first, row, model)
            found.append(ids)
            owner.append(part[row])
    owner = np.concatenate(owner)
    size = np.bincount(owner, minlength=len(words))
    start, head = np.zeros(len(words), int), np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])[: len(owner)])
    start[owner[head]] = head
    return np.concatenate(found), start, size


def encode_texts(texts: list[str | None], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """All ids, one text after the other, and len(texts) + 1 offsets; null and empty texts have none."""
    words, count = [], []
    for text in texts:
        marked = model.prefix + text.replace(" ", SPACE) if text else ""
        found = WORD.findall(marked) if model.by_word else [marked] * bool(marked)
        words += found
        count.append(len(found))
    codes = pa.array(words, pa.large_string()).dictionary_encode()
    ids, at = take_runs(*encode_words(codes.dictionary.to_pylist(), model), codes.indices.to_numpy())
    return ids.astype(np.int32), at[np.concatenate([[0], np.cumsum(count)]).astype(int)]


def decode_texts(ids: np.ndarray, offsets: np.ndarray, model: PieceModel) -> list[str]:
    """The texts that the ids stand for; bytes that are no UTF-8 become replacement characters."""
    written, at = take_runs(model.written, model.written_start, model.written_size, ids)
    data, ends = written.tobytes(), at[offsets].tolist()
    skip = len(model.prefix)
    return [data[s:e].decode(errors="replace")[skip:] for s, e in zip(ends[:-1], ends[1:], strict=True)]


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of every document row (doc_id, text; other columns are ignored).

    Returns doc_id, pieces, n_pieces and round_trip: whether decoding the ids
    gives the text back. A null text counts as empty. ``model_file`` is read by
    every task.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_file)
        for batch in batches:
            for part in in_chunks(batch, most=TEXT_BYTES):
                texts = part.column("text").to_pylist()
                ids, at = encode_texts(texts, model)
                back = decode_texts(ids, at, model)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids)),
                    pa.array(np.diff(at).astype(np.int64)), pa.array([a == (b or "") for a, b in zip(back, texts, strict=True)]),
                ], ["doc_id", "pieces", "n_pieces", "round_trip"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        of, "doc_id long, pieces array<int>, n_pieces long, round_trip boolean"
    )
