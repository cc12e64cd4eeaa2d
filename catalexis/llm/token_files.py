"""Tokenised corpora as binary files of token ids.

Documents are sorted by id over all files. A file holds the ids of its documents
one after the other (two bytes each if the vocabulary allows it), then the
document ids and the end of every document in Elias-Fano form, then a footer:

    ids | document ids | document ends | footer

A table beside the files lists them in order with their numbers of documents and
ids. It names only files whose task succeeded, so a task that ran twice does no
harm.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catalexis.llm import elias_fano
from catalexis.llm.ragged import take_runs
from catalexis.llm.storage import stored
from catalexis.llm.words import in_chunks
from catalexis.session import new_run_dir

MAGIC = b"IDS1"
#: magic, bytes per id, documents, documents without an id, smallest document id, ids, sizes of the two Elias-Fano parts
FOOTER = "<4sBQQqQQQ"
FILES = "shard long, file string, n_docs long, n_ids long"
READ_IDS = 1 << 22
#: A piece that begins or ends with white space, or an empty one, can't be encoded apart from its neighbours.
TIED = r"^$|^[\s\v\x{1C}-\x{1F}\x{85}\p{Z}]|[\s\v\x{1C}-\x{1F}\x{85}\p{Z}]$"
#: A full stop or comma after a letter is a token of its own.
STOPPED = r"\p{L}[.,]$"
KNOWN_PIECES = 1_000_000


class PieceCache:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece once.

    The tokenizer never joins a word with the single space after it, so texts are
    cut before such spaces. Texts with other white space next to a space are
    encoded whole.
    """

    def __init__(self, path: str):
        # Spark runs a task on each core, so threads of the tokenizer's own would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.size = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def places(self, pieces: list[str]) -> np.ndarray:
        """Numbers of the pieces in the cache; new ones are added."""
        fresh = [p for p in dict.fromkeys(pieces) if p not in self.known]
        if fresh:
            encoded = self._encode(fresh)
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh)), strict=True))
            self.size.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            self.ids.append(np.fromiter((i for e in encoded for i in e), np.uint32, int(self.size[-1].sum())))
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every text; null counts as empty."""
        if len(self.known) > KNOWN_PIECES:
            self.clear()
        split = pc.split_pattern(texts.fill_null(""), " ")
        first = split.offsets.to_numpy().astype(np.int64)
        codes = split.values.dictionary_encode()
        code = codes.indices.to_numpy()
        tied = pc.match_substring_regex(codes.dictionary, TIED).to_numpy(zero_copy_only=False)[code]
        whole = np.add.reduceat(np.append(tied, False), first[:-1]).astype(bool) if len(texts) else tied
        used = np.repeat(~whole, np.diff(first))
        stopped = pc.match_substring_regex(codes.dictionary, STOPPED)
        stems = pc.if_else(stopped, pc.utf8_slice_codeunits(codes.dictionary, 0, -1), codes.dictionary)
        wanted, number = np.unique(code[used], return_inverse=True)
        place = np.zeros(len(code), np.int64)
        place[used] = self.places([" " + p for p in stems.take(pa.array(wanted)).to_pylist()])[number]
        heads = first[:-1][~whole]
        place[heads] = self.places(stems.take(pa.array(code[heads])).to_pylist())
        comma = pc.ends_with(codes.dictionary, ",").to_numpy(zero_copy_only=False)
        stop = np.where(comma, *self.places([",", "."]))[code[used]]
        # Each piece is one run of ids, or two with its full stop or comma.
        runs = 1 + stopped.to_numpy(zero_copy_only=False)[code[used]]
        last, place = np.cumsum(runs), np.repeat(place[used], runs)
        place[last[runs == 2] - 1] = stop[runs == 2]
        self.ids, self.size = [np.concatenate(self.ids)], [np.concatenate(self.size)]
        ids, size = self.ids[0], self.size[0]
        flat, at = take_runs(ids, np.cumsum(size) - size, size, place)
        ends = at[np.concatenate([[0], last])[np.cumsum(np.where(whole, 0, np.diff(first)))]]
        out = np.split(flat, ends[:-1]) if len(texts) else []
        apart = np.flatnonzero(whole).tolist()
        for i, found in zip(apart, self._encode([texts[i].as_py() or "" for i in apart]), strict=True):
            out[i] = np.array(found, np.uint32)
        return out


@lru_cache(maxsize=1)
def piece_cache(path: str) -> PieceCache:
    return PieceCache(path)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> DataFrame:
    """Writes the ids of all document rows (doc_id, text) in ascending doc_id order.

    ``end_id`` follows each document; null texts are empty, rows without a doc_id
    come first. ``folder`` must be shared by all executors. Returns the list of
    files: shard, file, n_docs, n_ids, ordered by shard.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, keys, sizes = piece_cache(tokenizer_file), [], []
        shard, name = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}.ids"
        store, path = _open(name)
        store.create_dir(os.path.dirname(path), recursive=True)
        with store.open_output_stream(path) as out:
            for batch in batches:
                for part in in_chunks(batch):
                    found = cache.encode(part.column("text"))
                    keys.append(part.column("doc_id"))
                    sizes.append(np.fromiter(map(len, found), np.int64, len(found)) + 1)
                    end = np.array([end_id], np.uint32)
                    out.write(np.concatenate([x for ids in found for x in (ids, end)]).astype(f"<u{cache.width}").tobytes())
            key, ends = pa.chunked_array(keys, pa.int64()), np.cumsum(np.concatenate([*sizes, np.zeros(0, np.int64)]))
            known = key.drop_null().to_numpy()
            least = int(known[0]) if len(known) else 0
            parts = [elias_fano.encode(known.astype(np.uint64) - np.array(least, np.int64).astype(np.uint64)), elias_fano.encode(ends)]
            total = int(ends[-1]) if len(ends) else 0
            out.write(b"".join(parts))
            out.write(struct.pack(FOOTER, MAGIC, cache.width, len(ends), key.null_count, least, total, *map(len, parts)))
        yield pa.RecordBatch.from_pydict({"shard": [shard], "file": [name], "n_docs": [len(ends)], "n_ids": [total]})

    rows = documents.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    return stored(ordered.select("doc_id", "text").mapInArrow(write, FILES), "token-file-list").orderBy("shard")


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of every document in ``files``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        footer = struct.calcsize(FOOTER)
        for name, base in ((r["file"], r["base"]) for b in batches for r in b.to_pylist()):
            store, path = _open(name)
            with store.open_input_file(path) as source:
                size = source.size()
                _, width, n, without, least, total, *parts = struct.unpack(FOOTER, source.read_at(footer, size - footer))
                keys = elias_fano.EliasFano(source.read_at(parts[0], total * width))
                ends = elias_fano.EliasFano(source.read_at(parts[1], total * width + parts[0]))
                first, rows = 0, 4096
                while first < n:
                    last = min(first + rows, n)
                    end = ends.select(first, last)
                    start = np.concatenate([[ends[first - 1] if first else 0], end[:-1]])
                    if last > first + 1 and end[-1] - start[0] > READ_IDS:
                        rows = max(1, (last - first) // 2)
                        continue
                    ids = np.frombuffer(source.read_at(int(end[-1] - start[0]) * width, int(start[0]) * width), f"<u{width}").astype("<u4")
                    cut = (start - start[0]).tolist()
                    sums = [zlib.crc32(ids[s : s + k]) for s, k in zip(cut, (end - start).tolist(), strict=True)]
                    known = (keys.select(max(first - without, 0), max(last - without, 0)) + least).tolist()
                    yield pa.RecordBatch.from_arrays([
                        pa.array([None] * (last - first - len(known)) + known, pa.int64()), pa.array(start + base),
                        pa.array(end - start), pa.array(sums, pa.int64()),
                    ], ["doc_id", "start", "n_tokens", "ids_crc32"])
                    first, rows = last, 4096

    # One row for each file, so that the running sum is a small one.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.select("file", "shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("base"))
    spread = listed.repartition(max(1, files.count()), "file")
    return spread.select("file", "base").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_offsets(documents: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Writes all documents as token files in the shared folder and reads them back."""
    folder = new_run_dir(documents.sparkSession, "token-files")
    return read_token_files(write_token_files(documents, tokenizer_file, end_id, folder))
