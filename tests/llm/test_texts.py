"""The text operators against plain versions of themselves, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import json
import math
import os
import re
import time
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
import zlib
from tokenizers import Tokenizer

from catalexis.llm import anchors, decontaminate, elias_fano, pieces, quality, repeats, secret_scan, simhash, token_files

VOCABULARY = [f"{a}{b}" for a in ("an", "ber", "cor", "dal", "em", "fir") for b in ("ra", "ti", "um", "os", "en", "ix")]


def prose(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, words))


SHARED = prose(99, 40)
#: Null, empty and blank texts, repeated rows and ids, shared passages, periodic and very long text.
DOCUMENTS = [
    (1, prose(1, 60)), (2, SHARED + ". " + prose(2, 30)), (3, prose(3, 25) + "\n" + SHARED), (4, None), (5, ""), (6, " \t\n"),
    (7, prose(1, 60)), (7, prose(7, 9)), (8, prose(8, 50)), (8, prose(8, 50)), (9, "ab " * 150), (10, "x" * 400), (11, prose(11, 30000)),
    (12, prose(11, 200)), (None, prose(12, 40)), (13, "Été ÉTÉ 日本語のテキスト 😀 " + SHARED[:150]), (14, "one"), (15, "One\x0bTWO three"),
]
ITEMS = [(1, SHARED), (2, prose(8, 50)), (2, "one"), (3, None), (4, ""), (5, "日本語のテキスト"), (None, prose(3, 14))]


@pytest.fixture(scope="module")
def documents(spark):
    """The rows above, with columns whose names the operators use themselves."""
    rows = [(i, t, 7, "own", 1) for i, t in DOCUMENTS]
    return spark.createDataFrame(rows, "doc_id long, text string, row int, words string, fingerprint int").repartition(3)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_benchmark_overlap(spark, documents):
    word, windows = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), defaultdict(set)
    for item, text in ITEMS:
        found = word.findall(lower(text))
        for at in range(max(len(found) - 13, 0) + 1 if found else 0):
            windows[tuple(found[at : at + 13])].add(item)
    want = []
    for doc, text in DOCUMENTS:
        found, hit, items = word.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(found) - size + 1):
                if (key := tuple(found[at : at + size])) in windows:
                    hit.update(range(at, at + size))
                    items |= windows[key] - {None}
        want.append((doc, len(found), len(hit), len(items), sha(",".join(sorted(map(str, items)))), 0 < len(hit) and 20 * len(hit) >= len(found)))
    got = decontaminate.benchmark_overlap(documents, spark.createDataFrame(ITEMS, "item_id long, text string")).drop("text_hash")
    assert rows_of(got) == sorted(want, key=str)
    assert sum(r[5] for r in want) >= 5


def test_near_duplicates(documents):
    def fingerprint(text: str | None) -> int:
        words = re.findall("[^\x20\x09-\x0d]+", lower(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [fingerprint(t) for _, t in DOCUMENTS]
    group = list(range(len(marks)))
    for _ in marks:
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    smallest = {g: min((d for (d, _), h in zip(DOCUMENTS, group, strict=True) if h == g and d is not None), default=None) for g in group}
    want = [(d, f"{m:016x}", smallest[g]) for (d, _), m, g in zip(DOCUMENTS, marks, group, strict=True)]
    assert rows_of(simhash.near_duplicates(documents).select("doc_id", "fingerprint", "component_id")) == sorted(want, key=str)
    kept = simhash.keep_first(documents)
    assert kept.columns == documents.columns
    assert kept.count() == len(set(group))


def test_large_bucket_of_near_fingerprints(spark):
    """More near fingerprints than a bucket takes stay one group."""
    rng = np.random.default_rng(5)
    near = {int(sum(1 << int(b) for b in rng.choice(60, 2, replace=False))) for _ in range(3000)}
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in near], "fingerprint long"))
    roots = simhash.connected_components(links)
    assert roots.select("root").distinct().count() == 1
    assert roots.count() == len(near)
    assert links.count() < 60 * len(near)


def test_fingerprint_copies_grow_with_the_table(spark, monkeypatch):
    """Ten times as many fingerprints need longer keys, not ten times as many copies of each."""
    monkeypatch.setattr(simhash, "BUCKET", 2)
    rng, copies = np.random.default_rng(9), []
    for n in (30_000, 300_000):
        bits = rng.integers(-(2**63), 2**63, n)
        copies.append(simhash.bucketed(spark.createDataFrame(pd.DataFrame({"fingerprint": bits}))).count() / n)
    assert copies[1] < 2 * copies[0] + 35


@pytest.mark.parametrize("blocks", [5, 6, 7, 8])
def test_close_fingerprints_share_a_key(blocks):
    masks = simhash.key_masks({5: 1, 6: 1 << 23, 7: 1 << 31, 8: 1 << 60}[blocks])
    assert len(masks) == math.comb(blocks, 4)
    rng = np.random.default_rng(1)
    for _ in range(2000):
        apart = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(not apart & mask for mask in masks)


@pytest.mark.parametrize("frequent", [repeats.FREQUENT, 1])
def test_remove_repeats(documents, frequent):
    seen, want = {}, []
    order = sorted({(d is not None, d or 0, t) for d, t in DOCUMENTS if t}, key=lambda r: r[:2])
    for known, doc, text in order:
        data = text.encode()
        for at in range(len(data) - 99):
            seen.setdefault(data[at : at + 100], (known, doc, text, at))
    for doc, text in DOCUMENTS:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if seen[data[at : at + 100]] != (doc is not None, doc or 0, text, at):
                gone[at : at + 100] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want.append((doc, len(data), int(gone.sum()), runs, sha(np.frombuffer(data, np.uint8)[~gone].tobytes())))
    assert rows_of(repeats.remove_repeats(documents, frequent)) == sorted(want, key=str)


def test_token_files(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = token_files.token_offsets(documents, path).collect()
    want = defaultdict(list)
    for doc, text in DOCUMENTS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want[doc].append((len(ids), zlib.crc32(ids.tobytes())))
    for doc, expected in want.items():
        assert sorted((r.n_tokens, r.ids_crc32) for r in got if r.doc_id == doc) == sorted(expected)
    place = 0
    for row in sorted(got, key=lambda r: r.start):
        assert row.start == place
        place += row.n_tokens
    assert [r.doc_id or -1 for r in sorted(got, key=lambda r: r.start)] == sorted(d or -1 for d, _ in DOCUMENTS)


def test_pieces_cut_at_spaces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a  b\n c", " x", None, "", "it's  don't 's ", "é,  x", "<|endoftext|> a", "\x1c a \x85b", "tab\t x", "end ", "so, it. is ,. no", "Yes.", "a <|endoftext|>, b.<|endoftext|>c d"]
    cache = token_files.PieceCache(path)
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids.tolist() for ids in cache.encode(pa.array(texts))] == want
    assert cache.encode(pa.array(["<|endoftext|>"]))[0].tolist() == [50256]


@pytest.mark.parametrize(("n", "below"), [(0, 1), (1, 1), (1, 10**12), (255, 300), (256, 10), (5000, 10**6), (700, 700)])
def test_elias_fano(n, below):
    values = np.sort(np.random.default_rng(n).integers(0, below, n))
    coded = elias_fano.encode(values)
    found = elias_fano.EliasFano(coded)
    assert (found.select(0, n) == values).all()
    assert all(found[i] == values[i] for i in range(0, n, 37))
    assert n < 1000 or len(coded) < 2 * n


def test_sentencepiece_bpe(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = rows_of(pieces.encode_documents(documents, path))
    want = [(d, ids := library.encode(t or ""), len(ids), True) for d, t in DOCUMENTS]
    assert got == sorted(want, key=str)


def test_sentencepiece_unigram():
    """A tiny model written by hand: the best path wins over the longest first piece."""
    model = sentencepiece.sentencepiece_model_pb2.ModelProto()
    for piece, score, kind in [("<unk>", 0, 2), ("▁", -2, 1), ("▁a", -1, 1), ("▁ab", -3, 1), ("b", -4, 1), ("bc", -1, 1), ("c", -5, 1)]:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type, model.trainer_spec.unk_id = 1, 0
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = ["abc", "ab", "a bc", "abcabc", "azc", ""]
    ids, at = pieces.encode_texts(texts, pieces.PieceModel(model.SerializeToString()))
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == [library.encode(t) for t in texts]


def encoded(data: dict) -> str:
    return base64.urlsafe_b64encode(json.dumps(data).encode()).decode().rstrip("=")


def test_secrets(spark):
    """All keys and tokens here are made up: their bytes are a counter."""
    key = bytes([0x30, 0x82, 0, 110, 2, 1, 0] + [x for _ in range(8) for x in (2, 11, *range(1, 12))][:103])
    key = key[:2] + (len(key) - 4).to_bytes(2, "big") + key[4:]
    while secret_scan.private_key_size(key) == 0:
        body = bytes([2, 1, 0]) + b"".join(bytes([2, 11, *range(1, 12)]) for _ in range(8))
        key = b"\x30\x82" + len(body).to_bytes(2, "big") + body
    token = f"{encoded({'alg': 'none'})}.{encoded({'sub': 'x'})}.abc"
    texts = {
        1: "see " + base64.b64encode(key).decode() + " end", 2: f"é {token}", 3: "key " + key.hex(), 4: None, 5: "",
        6: "secret=token: abcdef", 7: 'API_KEY = "abcdefgh", AKIA' + "A1" * 8, 8: base64.b64encode(bytes(range(90))).decode(),
        9: f"{encoded({'no': 1})}.{encoded({'sub': 'x'})}.abc", 10: "clean text",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secret_scan.scan_secrets(docs).collect()}
    length = len(base64.b64encode(key))
    assert found[1] == f"key:4:{4 + length}"
    assert found[2] == f"token:2:{2 + len(token)}"
    assert found[3].split(",") == [f"hex:4:{4 + 2 * len(key)}", f"key:4:{4 + 2 * len(key)}"]
    assert found[7] == "assign:0:19,access:22:42"
    assert all(found[i] == "" for i in (4, 5, 6, 8, 9, 10))
    cleaned = {r.doc_id: r.text for r in secret_scan.remove_secrets(docs).collect()}
    assert cleaned[1] == "see <secret> end" and cleaned[4] is None and cleaned[10] == "clean text"


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\\n", "\\r\\n", "\n    ", "\r\n\t"])
def test_keys_over_several_lines(line_break):
    """Keys in JSON strings, settings files and indented blocks; the key is made up, its numbers are counters."""
    body = b"\x02\x01\x00" + b"".join(bytes([2, 40, *range(1, 41)]) for _ in range(8))
    whole = base64.b64encode(b"\x30\x82" + len(body).to_bytes(2, "big") + body).decode()
    key = line_break.join(whole[i : i + 64] for i in range(0, len(whole), 64))
    before, after = f"-----BEGIN RSA PRIVATE KEY-----{line_break}", f"{line_break}-----END RSA PRIVATE KEY-----"
    assert secret_scan.blanked(before + key + after, "<secret>") == before + "<secret>" + after
    other = "Q" * 44 + line_break  # a line of base64 that is no key
    assert secret_scan.blanked(other + key + line_break + key, "<secret>") == f"{other}<secret>{line_break}<secret>"


def test_many_lines_that_start_like_keys():
    """Made-up lines that start like a key but are none, and one real encoding after them."""
    false = base64.b64encode(bytes([0x30, 0x82, 0x40, 0x00, 2, 1, 0] + [7] * 41)).decode()
    started = time.monotonic()
    assert not [s for s in secret_scan.find_secrets("\n".join([false] * 20_000)) if s[1] == 4]
    assert time.monotonic() - started < 5


def test_quality(spark):
    """Shouted, symbol-ridden and repetitive text goes; prose in sentences stays."""
    good = [". ".join(prose(100 * i + j, 9).capitalize() + " is to a" for j in range(8)) + "." for i in range(150)]
    bad = [prose(i, 80).upper().replace(" ", "!! ") for i in range(20)] + [f"{VOCABULARY[i]} " * 90 for i in range(20)]
    rows = [(i, t) for i, t in enumerate([*good, *bad, None, "", " \n"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    accepted = {r.doc_id for r in quality.judge_quality(docs).filter("accepted").collect()}
    assert accepted == set(range(len(good)))
    assert quality.keep_accepted(docs).count() == len(good)


def test_quality_with_books_and_repeated_rows(spark):
    """One text of 6 MB, and one row that is half of the table, change no verdict."""
    good = [". ".join(prose(100 * i + j, 9).capitalize() + " is to a" for j in range(8)) + "." for i in range(60)]
    rows = [*enumerate(good), (60, "\n".join(good * 170)), *((61 + i, prose(i, 80).upper().replace(" ", "!! ")) for i in range(20))]
    docs = spark.createDataFrame(rows + [rows[0]] * 80, "doc_id long, text string")
    found = quality.judge_quality(docs)
    assert found.count() == len(rows) + 80
    assert {r.doc_id for r in found.filter("accepted").collect()} == set(range(61))


def test_labellers_are_trusted_by_agreement():
    rng = np.random.default_rng(3)
    truth = rng.random(5000) < 0.7
    right = np.array([0.95, 0.9, 0.9, 0.85, 0.8, 0.6, 0.5])
    votes = np.where(rng.random((5000, 7)) < right, truth[:, None], ~truth[:, None]) + 1
    pattern, count = np.unique(votes @ 3 ** np.arange(7), return_counts=True)
    good, chances = quality.trust_labellers(pattern, count)
    assert np.abs(chances[0] - right).max() < 0.05
    assert ((good[votes @ 3 ** np.arange(7)] > 0.5) == truth).mean() > 0.95


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    tokenizers = os.environ["TOKENIZER_DIR"]
    for found in (
        decontaminate.benchmark_overlap(docs, items), simhash.near_duplicates(docs), simhash.keep_first(docs), repeats.remove_repeats(docs),
        token_files.token_offsets(docs, os.path.join(tokenizers, "byte_bpe_50k.json")), secret_scan.scan_secrets(docs),
        pieces.encode_documents(docs, os.path.join(tokenizers, "piece_bpe_32k.model")), quality.judge_quality(docs),
    ):
        assert found.count() == 0


def test_names_of_runs_are_spread_evenly():
    """Slices and bitmaps go by a name's leading bits."""
    raw = np.frombuffer(prose(21, 60_000).encode(), np.uint8)
    names = np.unique(anchors.window_runs(raw, np.array([0, len(raw)])).name)
    share = np.bincount((names >> np.uint64(60)).astype(int), minlength=16) / len(names)
    assert 0.04 < share.min() and share.max() < 0.09
