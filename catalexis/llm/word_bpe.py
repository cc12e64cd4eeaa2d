"""Encoding and decoding with a BPE vocabulary whose words have end marks.

Texts are cut at white space, and each distinct piece is cut into words and
encoded once. A word is a row of part ids beside a row of ranks, one for every
two neighbouring parts. Each round looks for the smallest rank, joins its two
parts by taking out the boundary between them, and looks up the ranks of the new
neighbours. Words of equal length advance together, as rows of one array. The
ids are those of the ``tokenizers`` library for the same vocabulary file.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catalexis.llm.ragged import take_runs
from catalexis.llm.words import in_chunks

#: Rank of neighbours that never join.
APART = np.iinfo(np.int32).max
#: Longer words join their parts from a queue, since looking through all ranks each time takes the square of the length.
LONG_WORD = 128
KNOWN_PIECES = 500_000
ENCODED = "doc_id long, n_tokens long, ids binary, decoded string"


class WordBpe:
    """The vocabulary file at ``path``, and the ids of the pieces seen so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, added = spec["model"], spec["added_tokens"]
        self.suffix = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not self.suffix or spec["decoder"] or spec["post_processor"]:
            raise ValueError("only BPE vocabularies with word ends, without decoder or post-processor, are supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added):
            raise ValueError("added tokens must stand for exactly their own string")
        cut = Tokenizer.from_file(path)
        self.normalize, self.words = cut.normalizer.normalize_str, cut.pre_tokenizer.pre_tokenize_str
        vocabulary = model["vocab"]
        self.added = {t["content"]: t["id"] for t in added}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        self.inner, self.last = np.full((2, 512), -1)
        for letter, i in vocabulary.items():
            if len(letter) == 1:
                self.inner[ord(letter)] = i
            elif len(letter) == 1 + len(self.suffix) and letter.endswith(self.suffix):
                self.last[ord(letter[0])] = i
        pairs = {tuple(m if isinstance(m, list) else m.split(" ")): rank for rank, m in enumerate(model["merges"])}
        self.joined = np.array([vocabulary[a + b] for a, b in (m if isinstance(m, list) else m.split(" ") for m in model["merges"])])
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.rank = keys[order], np.fromiter(pairs.values(), np.int32, len(pairs))[order]
        written = {i: token for token, i in (vocabulary | self.added).items()}
        tokens = [(written.get(i, "") + " ").encode() for i in range(max(written) + 1)]
        self.written, self.written_size = np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens])
        self.written_start = np.cumsum(self.written_size) - self.written_size
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.start, self.size = np.zeros((3, 0), np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbouring parts, or APART."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], APART)

    def letters(self, words: list[str]) -> np.ndarray:
        """Ids of the letters of words of equal length, one row each."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
        return np.hstack([self.inner[codes[:, :-1]], self.last[codes[:, -1:]]])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in one array, with each word's start and size in it."""
        length = np.fromiter(map(len, words), int, len(words))
        order = np.argsort(length, kind="stable")
        found, owner = [np.zeros(0, int)], [np.zeros(0, int)]
        for group in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(words) else []:
            size = int(length[group[0]])
            step = 1 if size > LONG_WORD else max(1, (1 << 20) // size)
            for part in np.split(group, range(step, len(group), step)):
                letters = self.letters([words[i] for i in part.tolist()])
                ended = [(part, join_long(letters[0], self)[None])] if size > LONG_WORD else join_parts(part, letters, self)
                for word, ids in ended:
                    found.append(ids.ravel())
                    owner.append(np.repeat(word, ids.shape[1]))
        owner = np.concatenate(owner)
        by_word = np.argsort(owner, kind="stable")
        count = np.bincount(owner, minlength=len(words))
        return np.concatenate(found)[by_word], np.cumsum(count) - count, count

    def learn(self, pieces: list[str]) -> None:
        """Adds the ids of new pieces, which hold no ASCII white space."""
        # A piece is a list of words and, as negative numbers, added tokens.
        words: dict[str, int] = {}
        runs, count = [], []
        for piece in pieces:
            before = len(runs)
            for text in self.special.split(piece) if self.special else [piece]:
                if text in self.added:
                    runs.append(-1 - self.added[text])
                elif text:
                    runs += [words.setdefault(w, len(words)) for w, _ in self.words(self.normalize(text))]
            count.append(len(runs) - before)
        ids, start, size = self.encode_words(list(words))
        run, tokens = np.array(runs, int), np.array([*self.added.values()], int)
        place = {-1 - t: len(words) + i for i, t in enumerate(tokens.tolist())}
        for at in np.flatnonzero(run < 0).tolist():
            run[at] = place[runs[at]]
        start, size = np.append(start, len(ids) + np.arange(len(tokens))), np.append(size, np.ones(len(tokens), int))
        flat, at = take_runs(np.append(ids, tokens), start, size, run)
        ends = at[np.cumsum([0, *count])]
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.start, self.size = np.append(self.start, ends[:-1] + len(self.ids)), np.append(self.size, np.diff(ends))
        self.ids = np.append(self.ids, flat)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after the other, and len(texts) + 1 offsets; null and empty texts have none."""
        if len(self.known) > KNOWN_PIECES:
            self.clear()
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        codes = split.values.dictionary_encode()
        pieces = codes.dictionary.to_pylist()
        self.learn([p for p in pieces if p not in self.known])
        place = np.fromiter(map(self.known.__getitem__, pieces), int, len(pieces))
        flat, at = take_runs(self.ids, self.start, self.size, place[codes.indices.to_numpy()])
        return flat, at[split.offsets.to_numpy() - split.offsets[0].as_py()]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The tokens of every text, with a space between two."""
        written, at = take_runs(self.written, self.written_start, self.written_size, ids)
        ends = at[offsets]
        # The space after a text's last token doesn't belong to it.
        inside = np.ones(len(written), bool)
        inside[ends[1:][np.diff(offsets) > 0] - 1] = False
        sizes = np.diff(ends) - (np.diff(offsets) > 0)
        bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(bounds), pa.py_buffer(written[inside]))


def join_parts(word: np.ndarray, parts: np.ndarray, model: WordBpe) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Joins neighbours in all rows of ``parts``; yields finished rows with the numbers of their words."""
    rank = model.ranks(parts[:, :-1], parts[:, 1:])
    while parts.shape[1] > 1 and len(word):
        pick = rank.argmin(axis=1)
        least = rank[np.arange(len(word)), pick]
        ended = least == APART
        if ended.any():
            yield word[ended], parts[ended]
            word, parts, rank, pick, least = (x[~ended] for x in (word, parts, rank, pick, least))
        row, width = np.arange(len(word)), parts.shape[1] - 1
        parts[row, pick] = model.joined[least]
        stays = np.ones(parts.shape, bool)
        stays[row, pick + 1] = False
        parts = parts[stays].reshape(len(word), width)
        stays = np.ones(rank.shape, bool)
        stays[row, pick] = False
        rank = rank[stays].reshape(len(word), width - 1)
        for has, left in ((pick > 0, pick - 1), (pick < width - 1, pick)):
            near, left = row[has], left[has]
            rank[near, left] = model.ranks(parts[near, left], parts[near, left + 1])
    yield word, parts


def join_long(letters: np.ndarray, model: WordBpe) -> np.ndarray:
    """The same for one long word, with a queue of its neighbours."""
    part, size = letters.tolist(), len(letters)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    ranks = model.ranks(letters[:-1], letters[1:])
    queue = [(r, i, part[i], part[i + 1]) for i, r in enumerate(ranks.tolist()) if r < APART]
    heapq.heapify(queue)
    while queue:
        rank, at, left, right = heapq.heappop(queue)
        follower = after[at]
        if part[at] != left or follower >= size or part[follower] != right:
            continue  # one of the two has been joined with another part since
        part[at], part[follower] = int(model.joined[rank]), -1
        after[at] = after[follower]
        if after[at] < size:
            before[after[at]] = at
        for near in (before[at], at):
            if near >= 0 and after[near] < size:
                pair = part[near], part[after[near]]
                if (found := int(model.ranks(*map(np.array, pair)))) < APART:
                    heapq.heappush(queue, (found, near, *pair))
    return np.array([p for p in part if p >= 0])


@lru_cache(maxsize=1)
def load_vocabulary(path: str) -> WordBpe:
    return WordBpe(path)


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every document row (doc_id, text; other columns are ignored), and what they decode to.

    ``ids`` holds them as little-endian unsigned 32-bit integers. ``decoded`` joins
    the tokens with spaces, word ends included. A null text counts as empty: it has
    no ids, and decodes to an empty text. Repeated rows stay. ``tokenizer_file`` is
    read by every task.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_vocabulary(tokenizer_file)
        for batch in batches:
            for part in in_chunks(batch):
                ids, at = model.encode(part.column("text"))
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64) * 4), pa.py_buffer(ids.astype("<u4"))]
                )
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(at).astype(np.int64)), packed.cast(pa.binary()), model.decode(ids, at).cast(pa.string()),
                ], ["doc_id", "n_tokens", "ids", "decoded"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, ENCODED)


def encoding_digests(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Number of tokens of every document, and SHA-256 of its ids and of its decoded text; cheap to compare between runs."""
    encoded = encode_documents(documents, tokenizer_file)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
