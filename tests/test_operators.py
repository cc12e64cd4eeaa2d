"""Operators without reference SQL, checked against brute force or exact round trips on built rows."""

from __future__ import annotations

import itertools
import math
import os
import tempfile
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from catalexis.functions.similarity import damerau_levenshtein, dl_similarity
from catalexis.operators import history as hist
from catalexis.operators import ipa
from catalexis.operators import spellcheck as chk
from catalexis.operators import synonyms as syn
from catalexis.operators.scoring import one_to_one


def _fresh_dir() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="catalexis-test-"), "out")


def _edit_distance_by_search(a: str, b: str) -> int:
    """Breadth-first search over single edits (insert, delete, substitute, swap), for short words."""
    alphabet = set(a) | set(b)
    seen, frontier, d = {a}, {a}, 0
    while b not in frontier:
        nxt = set()
        for w in frontier:
            for i in range(len(w) + 1):
                for c in alphabet:
                    nxt.add(w[:i] + c + w[i:])
            for i in range(len(w)):
                nxt.add(w[:i] + w[i + 1:])
                for c in alphabet:
                    nxt.add(w[:i] + c + w[i + 1:])
            for i in range(len(w) - 1):
                nxt.add(w[:i] + w[i + 1] + w[i] + w[i + 2:])
        frontier = nxt - seen
        seen |= nxt
        d += 1
    return d


def test_damerau_levenshtein_known_values():
    pairs = [("bolt", "blot", 1), ("ca", "abc", 2), ("", "abc", 3), ("kitten", "sitting", 3), ("ʃɝt", "sɝt", 1), ("", "", 0)]
    a, b, want = map(list, zip(*pairs))
    assert damerau_levenshtein(a, b).tolist() == want
    assert damerau_levenshtein(a, b, cells=1).tolist() == want  # one pair at a time
    assert damerau_levenshtein([], []).tolist() == []


def test_damerau_levenshtein_against_search():
    words = ["", "a", "ab", "ba", "abc", "cab", "acb", "bca", "aab", "abba"]
    a, b = map(list, zip(*itertools.product(words, repeat=2)))
    assert damerau_levenshtein(a, b).tolist() == [_edit_distance_by_search(x, y) for x, y in zip(a, b)]


def test_dl_similarity_column(spark):
    df = spark.createDataFrame(
        [("bolt", "blot"), ("", ""), (None, "x"), ("shirt", "shirt")], "a string, b string"
    )
    got = [r[0] for r in df.select(dl_similarity("a", "b")).collect()]
    assert got == [0.75, 1.0, None, 1.0]


def test_similar_words_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(40)]
    vecs = rng.normal(size=(40, 8)).astype(np.float32)
    vecs /= np.linalg.norm(vecs, axis=1, keepdims=True)
    rows = [("A" if i % 2 else "B", w, v.tolist()) for i, (w, v) in enumerate(zip(words, vecs))]
    # Odd rows: a null vector and an all-zero vector never take part.
    rows += [("A", "nullvec", None), ("A", "zerovec", [0.0] * 8)]
    df = spark.createDataFrame(rows, "l1_name string, rightword string, vector array<float>")
    got = {(r.l1_name, r.rightword): (r.neighbour, r.similarity) for r in syn.similar_words(df, k=1).collect()}
    for l1 in ("A", "B"):
        members = [(w, v) for (g, w, v) in rows[:40] if g == l1]
        for w, v in members:
            sims = [(float(np.dot(v, u)), x) for x, u in members if x != w]
            best_sim, best = max(sims, key=lambda t: (t[0], [-ord(c) for c in t[1]]))
            assert got[(l1, w)][0] == best
            assert math.isclose(got[(l1, w)][1], best_sim, abs_tol=1e-4)
    assert ("A", "nullvec") not in got and ("A", "zerovec") not in got


def test_brand_family_by_prefix(spark):
    brands = spark.createDataFrame(
        [("tona", 50), ("tona home", 12), ("tona home kids", 3), ("ton", 40), ("zed", 2), ("zed max", 20)],
        "brand_key string, support bigint",
    )
    got = {(r.parent, r.child) for r in syn.brand_family_synonyms(brands, 10).collect()}
    want = set()
    rows = brands.collect()
    for p in rows:
        for c in rows:
            pt, ct = p.brand_key.split(), c.brand_key.split()
            if p.support >= 10 and len(ct) > len(pt) and ct[: len(pt)] == pt:
                want.add((p.brand_key, c.brand_key))
    assert got == want


def _clicks(spark):
    base = datetime(2026, 7, 1)
    rows = []
    for i in range(60):
        day = base + timedelta(days=i % 20)
        late = timedelta(days=(i * 7) % 45, hours=3)
        rows.append((["Red Shirt!", "red  shirt", "blue jeans", "shirt"][i % 4], None, 100 + i % 5, i % 3, day, day + late))
    rows.append(rows[0])  # an exact repeat (double load)
    rows.append(("!!", "", 1, 4, base, base))  # normalises to nothing
    return spark.createDataFrame(rows, "query string, query_normalised string, sku bigint, freq bigint, click_day timestamp, loaded_at timestamp")


def test_queries_are_normalised_once(spark):
    """Blank queries are left out without normalising the others a second time."""
    day = datetime(2026, 7, 1)
    clicks = spark.createDataFrame(
        [(q, None, 1, 2, day, day) for q in ("Red  SHIRT!", " ?! ", "", None)],
        "query string, query_normalised string, sku bigint, freq bigint, click_day timestamp, loaded_at timestamp",
    )
    history = hist.click_history_clean(clicks)
    assert [(r.query_normalised, r.sku, r.freq, r.days) for r in history.collect()] == [("red shirt", 1, 2, 1)]
    assert history._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1


def test_upsert_equals_batch_and_is_idempotent(spark):
    clicks = _clicks(spark)
    store = _fresh_dir()
    cuts = [datetime(2026, 7, 10), datetime(2026, 7, 25), datetime(2026, 9, 30)]
    for c in cuts:
        assert hist.upsert_clicks(clicks, store, c)
    assert not hist.upsert_clicks(clicks, store, cuts[1])
    got = sorted(hist.stored_history(spark, store).collect())
    want = sorted(hist.click_history_clean(clicks).collect())
    assert got == want


def test_ipa_enrichment_computes_each_miss_once(spark):
    pairs = spark.createDataFrame(
        [("shrit", "shirt", "spell", 0.9), ("shrit", "shirt", "spell", 0.9), ("sirt", "shirt", "phonetic", None),
         ("shirt", "shirt", "lemma", None), (None, "jeans", "spell", None), ("jens", None, "spell", None)],
        "wrongword string, rightword string, source string, source_score double",
    )
    cache = spark.createDataFrame(
        [("shirt", "ʃɝt"), ("shirt", "ʃɜːt"), ("jens", None), (None, "x")], "word string, ipa_transliteration string"
    )
    called = spark.sparkContext.accumulator(0)

    def slashed(w):
        called.add(1)
        return f"/{w}/"

    calls = F.udf(slashed)
    out = _fresh_dir()
    res = ipa.ipa_enrichment(pairs, cache, out, transliterate=lambda c: calls(c), budget=10)
    rows = res.enriched.collect()
    assert len(rows) == pairs.count()
    forms = {(r.wrongword, r.rightword): (r.ipa_wrongword, r.ipa_rightword) for r in rows}
    assert forms[("shrit", "shirt")] == ("/shrit/", "ʃɜːt")
    assert forms[("shirt", "shirt")] == ("ʃɜːt", "ʃɜːt")
    assert forms[("jens", None)] == ("/jens/", None)
    assert res.computed_words == 4  # jeans, shrit, sirt, jens
    assert called.value == 4
    assert res.cache.count() == cache.count() + 4
    again = ipa.ipa_enrichment(pairs, res.cache, _fresh_dir(), transliterate=lambda c: calls(c), budget=0)
    assert again.computed_words == 0
    assert called.value == 4
    checks = {r.check: (r.observed, r.passed) for r in ipa.enrichment_invariants(pairs, res.enriched, res.cache).collect()}
    # 'shirt' has two values in the old cache, 'jens' a null one and the computed one.
    assert checks == {"columns_added": (2, True), "rows_kept": (6, True), "key_unique": (2, False)}
    clean = res.cache.filter("ipa_transliteration is not null").dropDuplicates(["word"])
    assert {r.check: r.passed for r in ipa.enrichment_invariants(pairs, res.enriched, clean).collect()}["key_unique"]


def test_budget_exceeded_writes_missing_words(spark):
    pairs = spark.createDataFrame([("a1", "b1"), ("a2", "b2")], "wrongword string, rightword string")
    cache = spark.createDataFrame([], "word string, ipa_transliteration string")
    out = _fresh_dir()
    with pytest.raises(ipa.BudgetExceeded):
        ipa.ipa_enrichment(pairs, cache, out, budget=1)
    assert sorted(r.word for r in spark.read.parquet(os.path.join(out, "missing_rightword")).collect()) == ["b1", "b2"]


def test_one_to_one_picks_best_then_precision_then_word(spark):
    scored = spark.createDataFrame(
        [("shrit", "shirt", 0.8, 0.5), ("shrit", "short", 0.8, 0.9), ("jens", "jeans", 0.7, None),
         ("jens", "jeens", 0.7, None), ("same", "same", 1.0, 1.0)],
        "wrongword string, rightword string, final_score double, history_precision double",
    )
    got = {r.wrongword: r.rightword for r in one_to_one(scored).collect()}
    assert got == {"shrit": "short", "jens": "jeans"}


def test_spell_check_rules(spark):
    dictionary = chk.correction_dictionary(
        spark.createDataFrame([("A", "redshirt", "red", "shirt")], "l1_name string, word string, left_word string, right_word string"),
        spark.createDataFrame([], "l1_name string, word string, left_word string, right_word string"),
        spark.createDataFrame([("A", "red"), ("A", "shirt")], "l1_name string, rightword string"),
        spark.createDataFrame([("shrit", "shirt")], "wrongword string, rightword string"),
    )
    texts = spark.createDataFrame([("redshirt shrit",), ("unknownword",)], "normalised string")
    got = {r.normalised: r.corrected for r in chk.spell_check(texts, dictionary).collect()}
    assert got == {"redshirt shrit": "red shirt shirt", "unknownword": "unknownword"}


def test_ingest_then_scan_one_partition(spark, sf_small):
    from catalexis.plans import jobs
    from catalexis.operators.catalogue import CATALOGUE_VERTICAL_SCAN_SQL
    from tests.compare import assert_same_rows

    out = _fresh_dir()
    jobs.catalogue_ingest(spark, sf_small, out_dir=out)
    scan = jobs.catalogue_vertical_scan(spark, sf_small, "Fashion", ingested=os.path.join(out, "products"))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(l1_name" in plan and "Fashion" in plan
    assert_same_rows(scan, CATALOGUE_VERTICAL_SCAN_SQL, sf_small)


def test_split_candidates_against_every_cut(spark):
    from catalexis.operators import splitting as spl

    words = {"shoe": 40, "rack": 30, "shoerack": 25, "s": 2000, "hoe": 21, "shoes": 50, "a": 5, "the": 90,
             "therack": 22, "x": 3000, "xbox": 60, "box": 45}
    rw = spark.createDataFrame([("A", w, n) for w, n in words.items()], "l1_name string, rightword string, support bigint")
    stop = spark.createDataFrame([("the",)], "entry string")
    got = {(r.word, r.left_word): (r.right_word, r.score, r.rank) for r in spl.split_candidates(rw, stop).collect()}

    def ok(w):
        return w in words and w != "the" and words[w] >= (1000 if len(w) == 1 else 20)

    want = {}
    for w in words:
        cuts = [(w[:i], w[i:]) for i in range(1, len(w)) if ok(w[:i]) and ok(w[i:])]
        cuts.sort(key=lambda c: (-words[c[0]] * words[c[1]], len(c[0])))
        for rank, (a, b) in enumerate(cuts, start=1):
            want[(w, a)] = (b, float(words[a] * words[b]), rank)
    assert got == want
    best = {r.word: (r.left_word, r.right_word) for r in spl.split_words(spl.split_candidates(rw, stop)).collect()}
    assert best == {"shoerack": ("shoe", "rack"), "shoes": ("shoe", "s"), "xbox": ("x", "box"), "shoe": ("s", "hoe")}


def test_merge_phrase_keys_keeps_best_phrase(spark):
    from catalexis.operators.phrases import merge_phrase_keys

    combined = spark.createDataFrame(
        [("A", "stainless steel", "stainless steel", 9, ["A>Pans"], "derived"),
         ("A", "steel stainless", "stainless steel", 5, ["A>Knives"], "attribute"),
         ("A", "red bolt", "bolt red", None, None, "static"),
         ("A", "bolt red", "bolt red", None, ["A>Bolts"], "static")],
        "l1_name string, phrase string, phrase_key string, support bigint, categories array<string>, source string",
    )
    got = {r.phrase_key: (r.phrase, r.support, r.categories) for r in merge_phrase_keys(combined).collect()}
    assert got == {
        "stainless steel": ("stainless steel", 9, ["A>Knives", "A>Pans"]),
        "bolt red": ("bolt red", None, ["A>Bolts"]),
    }


@pytest.mark.parametrize("n, target_bucket", [(3000, 256), (50_000, 2048)])
def test_approximate_neighbours_within_error_bounds(spark, n, target_bucket):
    """Hashed search against exact search, on vectors whose nearest neighbour has a cosine near 0.6."""
    rng = np.random.default_rng(11)
    vecs = rng.normal(size=(n, 32)).astype(np.float32)
    vecs[n // 2:] = 0.6 * vecs[:n // 2] + 0.8 * vecs[n // 2:]
    pdf = pd.DataFrame({"l1_name": "A", "rightword": [f"w{i:05d}" for i in range(n)], "vector": list(vecs)})
    df = spark.createDataFrame(pdf, "l1_name string, rightword string, vector array<float>")
    approx = syn.similar_words_approx(df, target_bucket=target_bucket).toPandas()
    unit = vecs.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    a = approx["rightword"].str[1:].astype(int).to_numpy()
    b = approx["neighbour"].str[1:].astype(int).to_numpy()
    assert len(set(a)) == len(a) and (a != b).all()
    assert np.allclose((unit[a] * unit[b]).sum(axis=1), approx["similarity"], atol=1e-6)
    checked = approx[a % (n // 1000) == 0]  # 1000 words, each against all others
    rows = checked["rightword"].str[1:].astype(int).to_numpy()
    cos = unit[rows] @ unit.T
    cos[np.arange(len(rows)), rows] = -1
    close = cos.max(axis=1) - checked["similarity"].to_numpy() <= 0.02
    assert close.sum() >= 0.9 * 1000


def test_json_catalogue_scan_round_trip(spark, sf_small):
    """The raw catalogue read from JSON lines cleans to the same table as from Parquet."""
    from catalexis.operators import export as ex
    from catalexis.sources.catalogue import clean_catalogue
    from catalexis.sources.tables import SCHEMAS, Tables
    from tests.compare import as_bag

    raw = Tables.from_dir(spark, sf_small).products
    path = _fresh_dir()
    ex.write_json(raw, path)
    back = ex.scan_json(spark, path, SCHEMAS["products"])
    assert not [r for r in back.select("product_id", "_corrupt_record").collect() if r["_corrupt_record"]]
    assert as_bag(clean_catalogue(back.drop("_corrupt_record")).collect()) == as_bag(clean_catalogue(raw).collect())


def test_delimited_list_and_wordlist_round_trip(spark, sf_small):
    from catalexis.operators import export as ex
    from catalexis.operators import splitting as spl
    from catalexis.sources.tables import Tables
    from tests.compare import as_bag

    lists = Tables.from_dir(spark, sf_small).word_lists
    for sep in (",", "\t"):
        path = _fresh_dir()
        (
            lists.write.option("header", "true").option("sep", sep)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path)
        )
        back = ex.scan_delimited(spark, path, sep=sep, schema="list_name string, entry string")
        assert as_bag(back.collect()) == as_bag(lists.collect())
    words = spark.createDataFrame([("shirt",), ("t-shirt",), ("jeans",), ("ñandu",)], "word string")
    path = _fresh_dir()
    spl.write_wordlist(words, path)
    assert sorted(r.entry for r in ex.read_wordlist(spark, path).collect()) == sorted(r.word for r in words.collect())


def test_jdbc_round_trip_keeps_rows(spark):
    """Publication to an embedded in-memory database and back; nested columns travel as JSON text."""
    from catalexis.operators import export as ex

    url = "jdbc:derby:memory:catalexis_test;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    df = spark.createDataFrame(
        [("A", "shirt", ["s1", "s2"]), ("A", "jeans", []), ("B", None, None)], "l1_name string, token string, items array<string>"
    )
    ex.write_jdbc(df, url, "ROUND_TRIP", props)
    back = ex.read_jdbc(spark, url, "ROUND_TRIP", props).collect()
    got = sorted((r[0], r[1], r[2]) for r in back)
    assert got == sorted([("A", "shirt", '["s1","s2"]'), ("A", "jeans", "[]"), ("B", None, None)], key=str)


def test_ingest_from_json_lines(spark, sf_small):
    """Ingesting the catalogue from JSON lines, with one malformed line, gives the Parquet result."""
    from catalexis.operators import export as ex
    from catalexis.plans import jobs
    from catalexis.sources.tables import Tables
    from tests.compare import as_bag

    raw = Tables.from_dir(spark, sf_small).products
    src = _fresh_dir()
    ex.write_json(raw, os.path.join(src, "good"))
    # A made-up broken line, as a truncated upload would leave.
    spark.createDataFrame([('{"product_id": 1, "l1_name": "Fash',)], "value string").write.text(os.path.join(src, "bad"))
    from_json = jobs.catalogue_ingest(spark, sf_small, out_dir=_fresh_dir(), raw_json=os.path.join(src, "*"))
    from_parquet = jobs.catalogue_ingest(spark, sf_small, out_dir=_fresh_dir())
    assert as_bag(from_json.collect()) == as_bag(from_parquet.collect())


def test_bucketed_indexes_hold_the_same_sets(spark, sf_small):
    from catalexis.operators import catalogue as cat
    from catalexis.plans.corpus import CorpusBuild

    catalogue = CorpusBuild.from_dir(spark, sf_small).catalogue
    for build, keys, split_up in ((cat.open_token_index, ["l1_name", "token"], {"buckets": 4}),
                                  (cat.filter_word_index, ["l1_name", "attribute", "value_key"], {"list_size": 10})):
        whole = {tuple(r[k] for k in keys): set(r.products) for r in build(catalogue).collect()}
        split: dict = {}
        longest = 0
        for r in build(catalogue, **split_up).collect():
            assert r.product_count == len(r.products) and r.products == sorted(r.products)
            split.setdefault(tuple(r[k] for k in keys), []).extend(r.products)
            longest = max(longest, len(r.products))
        assert {k: set(v) for k, v in split.items()} == whole
        assert all(len(v) == len(set(v)) for v in split.values())
        assert longest < max(map(len, whole.values()))


def test_vocabulary_coverage_by_hand(spark):
    history = spark.createDataFrame(
        [("red shirt", 1, 10), ("red shrit", 1, 4), ("qqq", 2, 6), ("red shirt", 99, 50)],
        "query_normalised string, sku bigint, freq bigint",
    )
    catalogue = spark.createDataFrame([(1, "A"), (2, "A"), (2, "B")], "product_id bigint, l1_name string")
    trace = spark.createDataFrame(
        [("red shirt", 0, "red", "red", "known"), ("red shirt", 1, "shirt", "shirt", "known"),
         ("red shrit", 0, "red", "red", "known"), ("red shrit", 1, "shrit", "shirt", "corrected"),
         ("qqq", 0, "qqq", "qqq", "unchanged")],
        "normalised string, pos int, token string, result string, rule string",
    )
    got = {r.l1_name: tuple(r)[1:] for r in chk.vocabulary_coverage(history, catalogue, trace).collect()}
    # sku 99 is no catalogue product; sku 2 belongs to two verticals.
    assert got == {"A": (20, 10, 14, 0.5, 0.7), "B": (6, 0, 0, 0.0, 0.0)}


def test_quality_gate_strict_mode(spark, sf_small):
    from catalexis.operators import catalogue as cat
    from catalexis.plans.corpus import CorpusBuild

    catalogue = CorpusBuild.from_dir(spark, sf_small).catalogue
    with pytest.raises(cat.CatalogueGateError):
        cat.enforce_gate(cat.quality_gate(catalogue))
    relaxed = {"attributes": 1, "products": 1, "brands": 1, "l1l2": 1, "l1l3": 1}
    assert cat.enforce_gate(cat.quality_gate(catalogue, relaxed)).count() == 5


def test_numeric_corpus_export_reads_back(spark, sf_small):
    from catalexis.plans import jobs
    from tests.compare import as_bag

    out = _fresh_dir()
    table = jobs.export_numeric_corpus(spark, sf_small, out_dir=out)
    back = spark.read.schema(table.schema).json(os.path.join(out, "json"))
    assert as_bag(back.collect()) == as_bag(table.collect())
    db = spark.read.jdbc(jobs.EMBEDDED_DATABASE, "NUMERIC_CORPUS", properties=jobs.EMBEDDED_DRIVER)
    assert db.count() == table.count()


def test_inflected_phrases_by_brute_force(spark):
    from catalexis.operators.phrase_variants import inflected_phrases

    phrases = [("A", "red shirt"), ("A", "shirts for men"), ("A", "men shirt"), ("B", "red shirt"), ("A", "box of boxes")]
    plurals = [("A", "shirt", "shirts", True), ("A", "man", "men", False), ("A", "box", "boxes", True)]
    static = ["for", "of", "man"]
    combined = spark.createDataFrame(phrases, "l1_name string, phrase string")
    got = {tuple(r) for r in inflected_phrases(
        combined,
        spark.createDataFrame([(s,) for s in static], "entry string"),
        spark.createDataFrame(plurals, "l1_name string, singular string, plural string, is_category boolean"),
    ).collect()}
    other = {}
    for l1, s, p, _ in plurals:
        other[(l1, s)], other[(l1, p)] = p, s
    want = set()
    for l1, ph in phrases:
        toks = ph.split()
        for i, t in enumerate(toks):
            if t not in static and (l1, t) in other:
                v = " ".join(toks[:i] + [other[(l1, t)]] + toks[i + 1:])
                if v != ph:
                    want.add((l1, v, ph))
    assert got == want


def test_plural_permutations_by_brute_force(spark):
    from catalexis.operators.phrase_variants import plural_permutations

    phrases = [("A", "shirt for man"), ("A", "box shirt man cap hat"), ("A", "plain tee"), ("B", "shirt")]
    plurals = [("A", "shirt", "shirts", True), ("A", "man", "men", False), ("A", "box", "boxes", True),
               ("A", "cap", "caps", True), ("A", "hat", "hats", True), ("B", "shirt", "shirts", True)]
    stop = ["for"]
    merged = spark.createDataFrame(phrases, "l1_name string, phrase string")
    got = {tuple(r) for r in plural_permutations(
        merged,
        spark.createDataFrame([(s,) for s in stop], "entry string"),
        spark.createDataFrame(plurals, "l1_name string, singular string, plural string, is_category boolean"),
    ).collect()}
    other = {}
    for l1, s, p, _ in plurals:
        other[(l1, s)], other[(l1, p)] = p, s
    want = set()
    for l1, ph in phrases:
        toks = ph.split()
        switchable = [i for i, t in enumerate(toks) if t not in stop and (l1, t) in other][:4]
        for keep in itertools.product([False, True], repeat=len(switchable)):
            v = list(toks)
            for i, flip in zip(switchable, keep):
                if flip:
                    v[i] = other[(l1, toks[i])]
            want.add((l1, " ".join(v), ph))
    assert got == want
    assert sum(1 for r in got if r[2] == "box shirt man cap hat") == 16


def test_upsert_recovers_from_a_stop_before_commit(spark, monkeypatch):
    """Clicks written by a run that stopped before its commit are ignored, and the rerun counts them once."""
    clicks = _clicks(spark)
    store = _fresh_dir()
    cuts = [datetime(2026, 7, 20), datetime(2026, 9, 30)]
    assert hist.upsert_clicks(clicks, store, cuts[0])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(hist, "note", stop)
        with pytest.raises(KeyboardInterrupt):
            hist.upsert_clicks(clicks, store, cuts[1])
    partial = sorted(hist.stored_history(spark, store).collect())
    assert partial == sorted(hist.click_history_clean(clicks.filter(F.col("loaded_at") <= F.lit(cuts[0]))).collect())
    assert hist.upsert_clicks(clicks, store, cuts[1])
    assert sorted(hist.stored_history(spark, store).collect()) == sorted(hist.click_history_clean(clicks).collect())


def test_upsert_compacts_and_refuses_earlier_cutoffs(spark):
    clicks = _clicks(spark)
    store = _fresh_dir()
    cuts = [datetime(2026, 7, 10), datetime(2026, 7, 15), datetime(2026, 7, 25), datetime(2026, 9, 30)]
    for c in cuts:
        assert hist.upsert_clicks(clicks, store, c, compact_every=2)
    with pytest.raises(ValueError):
        hist.upsert_clicks(clicks, store, datetime(2026, 7, 12))
    commits = hist._commits(spark, store)
    assert [c["whole"] for c in commits] == [False, False, True, False]
    merged = spark.read.parquet(commits[2]["path"])
    assert merged.count() == merged.select("query_normalised", "sku").distinct().count()
    assert sorted(hist.stored_history(spark, store).collect()) == sorted(hist.click_history_clean(clicks).collect())
