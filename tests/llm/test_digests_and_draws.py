"""BPE with word ends, Merkle manifests and importance resampling against plain versions of themselves."""

from __future__ import annotations

import hashlib
import math
import os
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catalexis.llm import checksums, importance, merkle, word_bpe
from tests.llm.test_texts import DOCUMENTS, ITEMS, lower, prose, rows_of, sha

VOCABULARY_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place int, tree string, node string, word string"


def with_sources(spark, sources: list[str | None], rows=None):
    """The shared odd documents under the given sources, with columns whose names the operators use themselves."""
    found = [
        (i, sources[k % len(sources)], None if k % 3 else "en", None if k % 4 else len(t or ""), t, 1, "t", "n", "w")
        for k, (i, t) in enumerate(DOCUMENTS if rows is None else rows)
    ]
    return spark.createDataFrame(found, SCHEMA), found


def test_bpe_equals_library(spark):
    library = Tokenizer.from_file(VOCABULARY_FILE)
    documents, rows = with_sources(spark, ["a"])
    want = []
    for doc, *_, text in (r[:5] for r in rows):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc, len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(library.decode(ids, skip_special_tokens=False))))
    assert rows_of(word_bpe.encoding_digests(documents, VOCABULARY_FILE)) == sorted(want, key=str)


@pytest.mark.parametrize("known", [0, 10**6])
def test_bpe_of_odd_letters_and_long_words(known, monkeypatch):
    """Letters that change with case or composition, marks without a letter, added tokens, and words of every length."""
    monkeypatch.setattr(word_bpe, "KNOWN_PIECES", known)
    library, own = Tokenizer.from_file(VOCABULARY_FILE), word_bpe.WordBpe(VOCABULARY_FILE)
    letters = [chr(c) for low, high in ((1, 0x600), (0x1E00, 0x2100), (0x3040, 0x30FF), (0x1F600, 0x1F640)) for c in range(low, high)]
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(letters, 80)) for _ in range(300)] + [
        "a<|endoftext|>b <|startoftext|><|endoftext|>'s don't", "ΑΣ ΣΑΣ é ́", "x" * 700, "banana" * 300, "", "日本語" * 60,
        *[prose(n, 40).replace(" ", "")[:n] for n in range(1, 200)],
    ]
    for _ in range(2):
        ids, at = own.encode(pa.array(texts))
        want = library.encode_batch(texts, add_special_tokens=False)
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [e.ids for e in want]
        assert own.decode(ids, at).to_pylist() == [library.decode(e.ids, skip_special_tokens=False) for e in want]


def digest_of(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def folded_levels(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The last node, and each leaf's siblings from its level upwards."""
    siblings, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + fanout, len(nodes))) for at in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    siblings[leaf] += [nodes[j] for j in run if j != i]
        nodes, under = [sha("".join(nodes[i] for i in r)) for r in runs], [[x for i in r for x in under[i]] for r in runs]
    return nodes[0], siblings


@pytest.mark.parametrize(("fanout", "sources"), [(16, ["b", None, "", "é"]), (2, [None]), (3, [f"s{i}" for i in range(40)])])
def test_manifest(spark, fanout, sources):
    texts = DOCUMENTS + [(100 + i, f"Text {i}") for i in range(70)]
    documents, rows = with_sources(spark, sources, texts)
    by_source: dict[str | None, list[tuple]] = {}
    for row in rows:
        by_source.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest_of(row)))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: (sorted(by_source[s]), *folded_levels([leaf for *_, leaf in sorted(by_source[s])], fanout)) for s in order}
    root, above = folded_levels([trees[s][1] for s in order], fanout)
    want = []
    for s, higher in zip(order, above, strict=True):
        leaves, subroot, siblings = trees[s]
        want += [(i if has else None, leaf, subroot, root, sha("".join(own + higher)), root, True) for (has, i, leaf), own in zip(leaves, siblings, strict=True)]
    manifest = merkle.build_manifest(documents, fanout)
    columns = ["doc_id", "leaf", "subroot", "root", merkle.proof_digest().alias("p"), "folded_root", "verified"]
    assert rows_of(merkle.verify(manifest, documents).select(*columns)) == sorted(want, key=str)

    # Change one row and leave one out: only these two fail, one with another root and one without any.
    later = documents.filter("doc_id IS NULL OR doc_id <> 101").withColumn("text", F.when(F.col("doc_id") == 102, F.lit("other")).otherwise(F.col("text")))
    failed = {r.doc_id: r.folded_root for r in merkle.verify(manifest, later).filter("NOT verified").collect()}
    assert failed.keys() == {101, 102}
    assert failed[101] is None
    assert failed[102] not in (None, root)


def test_resampling(spark):
    texts = DOCUMENTS + [(200 + i, prose(i % 50, 15 + i % 12)) for i in range(120)]
    documents, _ = with_sources(spark, ["a"], texts)

    def features(text: str | None) -> tuple[int, Counter]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = (" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
        return len(words), Counter(zlib.crc32(r.encode()) % 10000 for r in runs)

    corpus, target = sum((features(t)[1] for _, t in texts), Counter()), sum((features(t)[1] for _, t in ITEMS), Counter())
    S, T = corpus.total(), target.total()
    want = []
    for doc, text in texts:
        n, found = features(text)
        weight = sum(c * math.floor(1000 * math.log((target[b] + 1) * (S + 10000) / ((corpus[b] + 1) * (T + 10000)))) for b, c in found.items())
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        want.append((n >= 20, doc, found.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = sorted((w for w in want if w[0]), key=lambda w: (-w[4], w[1] is not None, w[1] or 0))
    for percent in (5, 60):
        drawn = [(*w[1:], k + 1) for k, w in enumerate(fit[: len(fit) * percent // 100])]
        rest = [(*w[1:], None) for w in fit[len(drawn) :] + [w for w in want if not w[0]]]
        got = importance.resample(documents, spark.createDataFrame(ITEMS, "item_id long, text string"), percent)
        assert rows_of(got) == sorted(drawn + rest, key=str)


def test_checksums():
    rng = np.random.default_rng(3)
    data, start, size = rng.integers(0, 256, 5000, np.uint8), rng.integers(0, 4900, 3000), rng.integers(0, 70, 3000)
    strings = [data[s : s + n].tobytes() for s, n in zip(start, size, strict=True)]
    assert checksums.xxh64(data, start, size).tolist() == [xxhash.xxh64_intdigest(s) for s in strings]
    crc = np.array([zlib.crc32(s) for s in strings], np.uint32)
    assert checksums.crc32_joined(crc[:-1], crc[1:], size[1:]).tolist() == [zlib.crc32(a + b) for a, b in zip(strings, strings[1:])]


def test_clashing_keys_stay_apart(monkeypatch):
    """With one hash key for all features, the comparison of bytes alone tells them apart."""
    monkeypatch.setattr(importance, "xxh64", lambda data, start, size: np.full(len(start), 7, np.uint64))
    table = importance.FeatureTable(pa.array(["a b a b longer-word-than-eight longer-word-than-nine", "a b"]), 1 << 32)
    assert len(np.unique(table.slot)) == len({zlib.crc32(f.encode()) for f in (
        "a", "b", "longer", "word", "than", "eight", "nine", "a b", "b a", "b longer", "longer word", "word than", "than eight", "eight longer",
        "than nine", "a b a", "b a b", "a b longer", "b longer word", "longer word than", "word than eight", "than eight longer", "eight longer word",
        "word than nine",
    )})


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert word_bpe.encode_documents(empty, VOCABULARY_FILE).count() == 0
    assert merkle.verify(merkle.build_manifest(empty), empty).count() == 0
    assert importance.resample(empty, empty).count() == 0
    documents, rows = with_sources(spark, ["a"])
    assert importance.resample(documents, empty).count() == len(rows)
