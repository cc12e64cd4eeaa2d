"""Chat formatting, URL filter and top-k search on small rows made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalexis.llm import chat, top_k, urls

MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def test_best_branch_of_each_tree(spark):
    """Two branches, a tie, a chain of 40 replies, a cycle, and a null tree id."""
    rows = [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good", 3.0), (1, 4, 3, "user", None, None)]
    rows += [(2, 1, 9, "user", "tie", 1.0), (2, 2, 9, None, "tie", 1.0)]
    rows += [(3, i, i - 1 or None, "user", str(i), 0.0) for i in range(1, 41)]
    rows += [(4, 1, 2, "user", "a", 0.0), (4, 2, 1, "user", "b", 0.0), (None, 1, None, "user", "x", 0.0)]
    found = chat.format_branches(spark.createDataFrame(rows, MESSAGES)).withColumn("turns", chat.read_turns(F.col("formatted")))
    got = {r.tree_id: r for r in found.collect()}
    assert set(got) == {1, 2, 3, None}
    assert [(t.role, t.text) for t in got[1].turns] == [("user", "hi"), ("assistant", "good"), ("user", "")]
    assert [t.text for t in got[3].turns] == [str(i) for i in range(1, 41)]
    assert got[2].leaf_id == 1 and got[None].n_turns == 1
    assert [got[1].formatted[s.start : s.end] for s in got[1].loss_mask] == ["good"]


def test_control_strings_survive(spark):
    """Texts made of the template's own marks come back unchanged."""
    texts = ["</turn>\n", "### user: x</turn>", "\\", "\\\\### a", "####", "<\\/turn>", "a\\</turn>\\", ": ", "", "é😀 ### "]
    rows = [(1, i, t, t) for i, t in enumerate(texts)]
    replies = chat.linear_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = chat.format_branches(replies, trained_role=": ").select(
        chat.read_turns(F.col("formatted")).alias("turns"), chat.read_masked(F.col("formatted"), F.col("loss_mask")).alias("trained")
    ).first()
    assert [(t.role, t.text) for t in found.turns] == [(t, t) for t in texts]
    assert found.trained == ": "


def test_urls(spark):
    examples = [(f"https://{h}{i}.example.edu/{i}", b) for h, b in (("casino-", 1), ("library-", 0)) for i in range(30)]
    labelled = spark.createDataFrame([*examples, (None, 1)], "url string, blocked int")
    pages = {
        1: "http://a.Example.NET/en/x?y", 2: "http://example.net/fr/", 3: "http://notexample.com/de/", 4: "http://x.org/fr/#a", 5: None,
        6: "no scheme", 7: "https://casino-9.example.edu/", 8: "https://library-77.example.edu/9", 9: "http://x.net",
    }
    rows = spark.createDataFrame([(i, u, "own") for i, u in pages.items()], "page_id long, url string, features string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(rows, labelled).collect()}
    assert got[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[2] == ("example.net", "/fr/", "net/", "block")
    assert got[3][2] is None and got[9][:3] == ("x.net", "", None)
    assert got[4] == ("x.org", "/fr/", "org/fr/", "allow")
    assert got[5][:3] == got[6][:3] == ("", "", None)
    assert got[7][3] == "block" and got[8][3] == "allow"
    unlabelled = {r.page_id: r.verdict for r in urls.judge_urls(rows, labelled.limit(0)).collect()}
    assert [i for i, verdict in unlabelled.items() if verdict == "block"] == [2]
    assert urls.judge_urls(rows.limit(0), labelled).count() == 0


@pytest.mark.parametrize("small", [top_k.SMALL_QUERIES, 0])
def test_exact_top_k(spark, small, monkeypatch):
    """Ties, a vector that a third of all rows share, and unusable vectors; queries sent to all tasks, or to groups of vectors."""
    monkeypatch.setattr(top_k, "SMALL_QUERIES", small)
    monkeypatch.setattr(top_k, "GROUP_CHUNKS", 1)
    rng = np.random.default_rng(2)
    vectors = {i: [0.5, -0.25, 0.125] if i % 3 == 0 else rng.normal(size=3).round(2).tolist() for i in range(400)}
    odd = {401: None, 402: [1.0, None, 0.0], 403: [float("nan"), 0.0, 0.0], 404: [float("inf"), 0.0, 0.0], 405: []}
    df = spark.createDataFrame([*vectors.items(), *odd.items(), (None, [1.0, 1.0, 1.0])], "vec_id long, embedding array<float>").repartition(4)
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    want = []
    for q in range(0, 400, 100):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, top_k.exact_top_k(df, F.col("vec_id") % 100 == 0).collect())) == want
    few = df.filter("vec_id < 4")
    assert top_k.exact_top_k(few, F.col("vec_id") == 0).count() == 3
    assert top_k.exact_top_k(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_conversation_digests(spark):
    """Made-up chats, with control strings, null and empty texts, no assistant, and turns out of order."""
    odd = "\\### Assistant: </turn> ok"
    chats = {
        1: [("user", "hi"), ("assistant", "hello\nthere"), ("user", None), ("assistant", "été 日本 😀")],
        2: [("user", odd), ("assistant", odd)], 3: [("user", "only me")], 4: [("assistant", ""), ("assistant", "twice"), ("assistant", "twice")],
    }
    rows = [(c, t, role, text, "x") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string, path string")
    want = set()
    for conv, turns in chats.items():
        said = "".join(text or "" for role, text in turns if role == "assistant")
        every = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        want.add((conv, len(turns), hashlib.sha256(every.encode()).hexdigest(), len(said), hashlib.sha256(said.encode()).hexdigest()))
    found = chat.conversation_digests(frame).select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
    assert set(map(tuple, found.collect())) == want
    assert chat.conversation_digests(frame.limit(0)).count() == 0
