"""Unknown words that users typed: the vocabulary words near them, and the known words they are made of."""

from __future__ import annotations

import math
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalexis.functions.similarity import damerau_levenshtein
from catalexis.operators import misspellings, pronunciation, segmentation


def letters(seed: int, n: int, alphabet: str, longest: int) -> list[str]:
    """Distinct words made up for the test."""
    rng = np.random.default_rng(seed)
    return sorted({"".join(rng.choice(list(alphabet), rng.integers(1, longest))) for _ in range(n)})


@pytest.mark.parametrize("errors", [1, 2])
def test_near_words_equal_full_comparison(spark, errors):
    typed = letters(1, 500, "abcdeé", 9) + ["ca", "x" * 300, "日本語", "ab" * 20]
    known = letters(2, 500, "abcdeé", 9) + ["abc", "日語本", "ab" * 19 + "ba"]
    typed, known = sorted({*typed}), sorted({*known})
    distance = damerau_levenshtein([t for t in typed for _ in known], known * len(typed)).reshape(len(typed), -1)
    want = {(typed[i], known[j], int(distance[i, j])) for i, j in zip(*np.nonzero(distance <= errors), strict=True)}
    found = misspellings.words_within(
        spark.createDataFrame([(t,) for t in typed], "wrongword string"), spark.createDataFrame([(k,) for k in known], "rightword string"), errors
    )
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == want
    assert len(rows) == len(want)


def test_clicks_of_typed_misspellings(spark):
    history = spark.createDataFrame(
        [("red shrit shrit", 1, 5), ("shrit", 2, 3), ("shrit", 9, 7), ("shrit", 3, 2), ("12345 the tha", 1, 4), ("shirt", 1, 1), ("shrot", 1, 0)],
        "query_normalised string, sku long, freq long",
    )
    catalogue = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (3, "A")], "product_id long, l1_name string")
    vocabulary = spark.createDataFrame([("A", "shirt"), ("A", "short"), ("B", "shirt"), ("A", "red"), ("A", "12346")], "l1_name string, rightword string")
    words = spark.createDataFrame([(1, "shirt"), (2, "short"), (3, "shirt")], "product_id long, word string")
    stop = spark.createDataFrame([("the",), ("tha",)], "entry string")
    typed = misspellings.typed_words(history, catalogue, vocabulary, stop)
    found = misspellings.typed_misspellings(typed, vocabulary, words)
    assert {tuple(r) for r in found.collect()} == {
        ("A", "shrit", "shirt", 1, 10, 7), ("A", "shrit", "short", 2, 10, 3), ("B", "shrit", "shirt", 1, 2, 2),
    }


def every_split(word: str, costs: dict[str, float]) -> list[str] | None:
    """The best of all ways to cut the word."""
    found = []
    for n in range(len(word)):
        for cuts in combinations(range(1, len(word)), n):
            parts = [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)), strict=True)]
            if all(p in costs for p in parts):
                found.append((round(sum(costs[p] for p in parts), 8), len(parts), parts))
    return min(found)[2] if found else None


def test_splits_equal_every_cut(spark):
    known = letters(3, 40, "abc", 4)
    # Many words share a support, so that splits of equal cost occur.
    vocabulary = [(w, None if i % 9 == 0 else 20 + 1000 * (i % 3), i % 9 != 0) for i, w in enumerate(known)] + [("rare", 3, True), ("日", None, False)]
    order = sorted(vocabulary, key=lambda v: (v[1] is None, -(v[1] or 0), v[0]))
    costs = {
        w: math.log((k + 1) * math.log(len(order) + 2)) for k, (w, s, new) in enumerate(order)
        if not new or (s or 0) >= (1000 if len(w) == 1 else 20)
    }
    words = letters(4, 300, "abc", 11) + ["日a日", "rarea", "d"]
    table = segmentation.part_costs(spark.createDataFrame(vocabulary, "word string, support long, is_new boolean"))
    assert {r.part: round(r.cost, 9) for r in table.collect()} == {w: round(c, 9) for w, c in costs.items()}
    found = segmentation.split_compounds(spark.createDataFrame([(w,) for w in words], "word string"), table)
    assert {r.word: r.parts for r in found.collect()} == {w: s for w in words if (s := every_split(w, costs))}


def test_split_of_a_very_long_word(spark):
    costs = spark.createDataFrame([("ab", 1.0), ("a", 0.9), ("b", 0.9)], "part string, cost double")
    found = segmentation.split_compounds(spark.createDataFrame([("ab" * 3000,), ("abc",)], "word string"), costs).collect()
    assert [(r.word, r.parts) for r in found] == [("ab" * 3000, ["ab"] * 3000)]


def test_no_known_parts(spark):
    none = spark.createDataFrame([], "part string, cost double")
    assert segmentation.split_compounds(spark.createDataFrame([("ab",)], "word string"), none).count() == 0


def test_pronunciation_is_learnt_on_all_cores(spark):
    """The words of one small file are dealt out, and the model doesn't depend on how."""
    words = [(f"{a}{b}{c}", f"{a}{b}ː{c}") for a in "bdgklmnp" for b in "aeiou" for c in "bdgklmnp"]
    known = spark.createDataFrame(words, "word string, form string").coalesce(1)
    tasks = pronunciation.spread(known).select(F.spark_partition_id()).distinct().count()
    assert tasks > 1
    assert pronunciation.train(known, 2).collect() == pronunciation.train(known.orderBy(F.desc("word")), 2).collect()


def test_pronunciation_is_learnt(spark):
    """Made-up words whose sounds follow rules: single letters, pairs that sound as one, one letter that gives two sounds."""
    rules = {"sh": "ʃ", "oo": "uː", "x": "ks", "a": "æ", "e": "ɛ", "o": "ɒ", "s": "s", "h": "h", "t": "t", "m": "m", "l": "l", "é": "eɪ"}
    rng = np.random.default_rng(6)
    parts = [[str(p) for p in rng.choice(list(rules), 5)] for _ in range(900)]
    # "s" before "h" and two single o are spelt like the pairs, so such words are left out.
    words = {"".join(p): "".join(rules[x] for x in p) for p in parts if not any(a + b in ("sh", "oo", "ooo") for a, b in zip(p, p[1:]))}
    cache = [(w, f) for w, f in words.items()] + [(next(iter(words)), "~later"), ("", "x"), (None, "x"), ("silent", None)]
    known = pronunciation.known_forms(spark.createDataFrame(cache, "word string, ipa_transliteration string"))
    held_out = {r.word for r in known.filter("held_out").collect()}
    assert held_out == set(sorted(words)[9::10])
    model = pronunciation.train(known.filter("NOT held_out"))
    pairs = spark.createDataFrame([("shoom", next(iter(words))), (None, "9q"), ("", "shoom")], "wrongword string, rightword string")
    found = {r.word: r for r in pronunciation.learned_pronunciation(known, pairs, model).collect()}
    assert found.keys() == held_out | {"shoom", "9q"}
    assert found["shoom"].predicted_ipa == "ʃuːm"
    assert found["9q"].predicted_ipa == "9q"
    assert found["9q"].similarity is None
    assert np.mean([found[w].similarity for w in held_out]) > 0.97
