"""Whole builds: stored tables that later builds read, optional merges, and the published corpora."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from catalexis.operators import demand
from catalexis.operators import export as ex
from catalexis.operators import phrases as ph
from catalexis.plans import jobs
from catalexis.plans.corpus import CorpusBuild, Settings
from catalexis.sources.tables import Tables
from tests.compare import as_bag

PROPERTIES = "l1_name string, token string, categories array<string>, entities array<string>, synonyms array<string>, is_additional boolean"


def fresh_dir() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="catalexis-test-"), "out")


def bag(df):
    return as_bag(df.collect())


def test_refreshed_corpora_equal_one_build(spark, sf_small):
    """Corpora refreshed with later clicks equal those of one build over all clicks; a rerun builds nothing."""
    store = fresh_dir()
    counted = jobs.corpus_click_refresh(spark, sf_small, store=store)
    first = bag(counted)
    assert {(r.corpus, r.reused) for r in counted.collect()} == {
        ("word", False), ("correction", False), ("phrase", False), ("entity", True), ("numeric", True)
    }
    written = set(glob.glob(os.path.join(store, "*")))
    names = {os.path.basename(f) for f in glob.glob(os.path.join(store, "finished", "*"))}
    assert {"combined_rightwords", "combined_word_variants", "correction_candidates", "corpus_entity"} <= names
    assert sum(n.startswith("corpus_word-clicks-") for n in names) == 2

    assert bag(jobs.corpus_click_refresh(spark, sf_small, store=store)) == first
    assert set(glob.glob(os.path.join(store, "*"))) == written

    whole = CorpusBuild.from_dir(spark, sf_small)
    refreshed = CorpusBuild.from_dir(spark, sf_small, store=store).with_clicks(whole.tables.query_clicks).published_corpora()
    for name, table in whole.published_corpora().items():
        if name != "numeric":  # its maps can't be compared as rows
            assert bag(refreshed[name]) == bag(table), name


def test_word_and_phrase_counts_are_stored_once(spark, sf_small):
    """Phrases and entities are made from stored counts, not from the catalogue again, and stay the same."""
    build = CorpusBuild.from_dir(spark, sf_small)
    for table in (build.derived_phrases, build.attribute_phrases, build.export_entity_corpus):
        assert not [f for f in table.inputFiles() if "products.parquet" in f]
    counted_anew = ph.derived_phrases(
        build.exploded_words, build.rightwords, build.static_words, build.entity_words, build.category_words, build.phrase_metadata
    )
    assert bag(build.derived_phrases) == bag(counted_anew[0])
    assert bag(build.derived_phrase_entities) == bag(counted_anew[1])


def test_texts_are_cut_into_words_once(spark, sf_small):
    """Words and phrases are counted over the stored tokens, and category names come from a stored table."""
    build = CorpusBuild.from_dir(spark, sf_small)
    for table in (build.raw_rightwords, build.brand_collection_words, build.placed_words, build.verticals, build.category_tokens):
        assert not [f for f in table.inputFiles() if "products.parquet" in f]


def test_products_of_several_rows_count_once(spark):
    rows = [
        (1, "Fashion", [("Men", "Shirts"), ("Women", "Shirts")], "Zed", "Zed red red shirt", "red"),
        (2, "Fashion", [("Men", "Shirts")], "Zed", "Zed shirt", "red"),
        (2, "Fashion", [("Men", "Shirts")], "Zed", "Zed shirt", "red"),
        (2, "Fashion", None, None, "blue shirt", None),
    ]
    products = spark.createDataFrame(
        rows, "product_id bigint, l1_name string, categories array<struct<l2:string,l3:string>>, brand string, name_text string, colour string"
    ).selectExpr("*", *[f"CAST(NULL AS string) AS {c}" for c in ("material", "pattern", "gender", "pack_size", "weight")])
    build = CorpusBuild(spark, Tables.from_frames(spark, products=products))
    assert {r.word: r.support for r in build.raw_rightwords.collect()} == {"zed": 2, "red": 2, "shirt": 2, "blue": 1}
    assert {(r.category, r.attribute, r.phrase): r.support for r in build.phrase_metadata.collect()} == {
        ("Fashion>Shirts", "brand", "zed"): 2, ("Fashion>Shirts", "colour", "red"): 2,
        ("Fashion>Shirts", "name_text", "zed red red shirt"): 1, ("Fashion>Shirts", "name_text", "zed shirt"): 1,
        (None, "name_text", "blue shirt"): 1,
    }


def test_clicks_are_matched_with_stored_product_words(spark, sf_small):
    """Words of products don't change with clicks, so a build over other clicks reads them back."""
    scores = CorpusBuild.from_dir(spark, sf_small).history_precision
    assert not [f for f in scores.inputFiles() if "products.parquet" in f]


def test_brands_are_stored_for_phrase_variants(spark, sf_small):
    """Chunks, acronyms and families of brands don't read the catalogue each time."""
    build = CorpusBuild.from_dir(spark, sf_small)
    for table in (build.brand_chunks, build.brand_acronyms, build.brand_family_synonyms):
        assert not [f for f in table.inputFiles() if "products.parquet" in f]


def test_token_properties_read_stored_tables(spark, sf_small):
    """Category synonyms and refined categories don't read the catalogue each time."""
    build = CorpusBuild.from_dir(spark, sf_small)
    for table in (build.filtered_category_synonyms, build.refined_words):
        assert not [f for f in table.inputFiles() if "products.parquet" in f]
    pairs = jobs.l1l3_to_l1l2_mapping(spark, sf_small).select("l1l3", "l1l2")
    assert bag(build.category_links) == bag(pairs)


def test_builds_over_the_same_clicks_sum_them_once(spark, sf_small):
    build = CorpusBuild.from_dir(spark, sf_small)
    history = set(build.click_history.inputFiles())
    assert set(build.with_tables(products=build.tables.products_prev).click_history.inputFiles()) == history
    fewer = build.with_tables(query_clicks=build.tables.query_clicks.limit(10))
    assert not history & set(fewer.click_history.inputFiles())


def test_merge_options(spark, sf_small):
    plain = CorpusBuild.from_dir(spark, sf_small)
    merged = CorpusBuild.from_dir(spark, sf_small, Settings(merge_phonetic_variants=True, merge_collection_phrases=True, only_filtered_splits=True))
    extra = merged.combined_word_variants.filter("source = 'phonetic'")
    sounds = plain.phonetic_variants.select("l1_name", "wrongword", "rightword")
    known = plain.combined_word_variants.select("l1_name", "wrongword", "rightword")
    assert bag(extra.select("l1_name", "wrongword", "rightword")) == bag(sounds.distinct().subtract(known))
    assert merged.combined_phrases.filter("source = 'collection'").count() == merged.brand_collection_phrases.join(
        plain.combined_phrases, ["l1_name", "phrase"], "left_anti"
    ).count()
    assert bag(merged.chosen_splits) == bag(merged.filtered_splits)

    report = jobs.corpus_merge_options(spark, sf_small)
    assert "Join" not in report._jdf.queryExecution().optimizedPlan().toString(), "the builds should be written, not left in one plan"
    added = report.filter("option = 'merge_phonetic_variants' AND corpus = 'word_variants'").agg(F.sum("added"), F.sum("removed")).first()
    assert added[0] > 0
    assert added[1] == 0


@pytest.mark.parametrize("job", [jobs.spell_check_trace, jobs.phrase_key_variants, jobs.vocabulary_coverage])
def test_jobs_read_stored_tables(spark, sf_small, job, shared_store):
    assert bag(job(spark, sf_small, store=shared_store)) == bag(job(spark, sf_small))
    finished = set(glob.glob(os.path.join(shared_store, "*")))
    assert bag(job(spark, sf_small, store=shared_store)) == bag(job(spark, sf_small))
    assert set(glob.glob(os.path.join(shared_store, "*"))) == finished


@pytest.fixture(scope="module")
def shared_store() -> str:
    return fresh_dir()


def test_changed_entries(spark):
    schema = "l1_name string, entry string, value string"
    old = spark.createDataFrame([("A", "x", "1"), ("A", "y", None), ("A", "z", "3"), (None, "x", "1"), ("A", "w", "1"), ("A", "w", "2")], schema)
    new = spark.createDataFrame([("A", "x", "2"), ("A", "y", None), ("A", "v", "3"), (None, "x", "1"), ("A", "w", "2"), ("A", "w", "1")], schema)
    assert {tuple(r) for r in demand.changed_entries(old, new).collect()} == {("A", 1, 1, 1), (None, 0, 0, 0)}


def test_products_found_by_queries(spark):
    words = {1: "red cotton shirt", 2: "red shirt", 3: "blue shirt", 4: "red"}
    product_words = spark.createDataFrame([(p, w) for p, t in words.items() for w in t.split()], "product_id long, word string")
    typed = {"red shirt": "red shirt", "rd shirt": "red shirt", "the shirt shirt": "the shirt shirt", "the": "the", "green": "green", "tshirt red": "t shirt red"}
    fixed = [(q, i, c) for q in typed for i, c in enumerate(typed[q].split() if q != "tshirt red" else ["red-shirt", "red"])]
    found = demand.query_result_counts(
        spark.createDataFrame([(q,) for q in typed], "normalised string"),
        spark.createDataFrame(fixed, "normalised string, pos int, corrected string"),
        product_words, spark.createDataFrame([("the",)], "entry string"),
        spark.createDataFrame([("red shirt", 1, 5), ("red shirt", 2, 6), ("the", 1, 2)], "query_normalised string, sku long, freq long"),
    )
    assert {tuple(r) for r in found.collect()} == {
        ("red shirt", 2, 2, 11), ("rd shirt", 0, 2, 0), ("the shirt shirt", 3, 3, 0), ("the", 0, 0, 2), ("green", 0, 0, 0), ("tshirt red", 0, 2, 0),
    }
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert joins
    assert not any("product_id" in line for line in joins), "the products that a query may find shouldn't be sent once more for each of its words"


def test_variants_take_their_words_properties(spark):
    """Every token stands for itself; a correction follows its word into each vertical that doesn't know the typed form."""
    words = spark.createDataFrame([
        ("A", "shirt", ["A>Tops"], ["name"], ["tee"], False), ("B", "shirt", [], [], None, False), ("B", "shrt", [], [], None, True),
    ], PROPERTIES)
    chosen = spark.createDataFrame([("shrt", "shirt", 0.8, 0.5), ("ht", "hat", 0.9, None)], "wrongword string, rightword string, final_score double, history_precision double")
    variants = ex.word_variants_with_properties(chosen, words)
    assert bag(variants.select("l1_name", "variant", "token", "score", "is_identity", "categories", "synonyms", "is_additional")) == as_bag([
        ("A", "shirt", "shirt", 1.0, True, ["A>Tops"], ["tee"], False), ("A", "shrt", "shirt", 0.8, False, ["A>Tops"], ["tee"], False),
        ("B", "shirt", "shirt", 1.0, True, [], None, False), ("B", "shrt", "shrt", 1.0, True, [], None, True),
    ])
    phrases = ex.phrase_variants_with_properties(
        spark.createDataFrame([("A", "redshirt", "red shirt", "key"), ("A", "sky", "blue sky", "key")], "l1_name string, variant_key string, phrase string, source string"),
        spark.createDataFrame([("A", "red shirt", ["A>Tops"], ["colour"], ["crimson"], False)], PROPERTIES),
    )
    assert bag(phrases) == as_bag([
        ("A", "redshirt", "red shirt", ["A>Tops"], ["colour"], ["crimson"], False, "key"), ("A", "sky", "blue sky", [], [], None, False, "key"),
    ])

    views = ex.word_corpus_views(variants.filter("l1_name = 'A'"))
    want = {
        "r2x": [("A", "shirt", ["shirt", "shrt"])],
        "w2r": [("A", "shirt", "shirt", 1.0, True), ("A", "shrt", "shirt", 0.8, False)],
        "w2r_errors": [("A", "shrt", "shirt", 0.8)],
        "r2categories": [("A", "shirt", ["A>Tops"])],
        "r2properties": [("A", "shirt", ["name"], ["tee"])],
    }
    assert {name: bag(views[name]) for name in want} == {name: as_bag(rows) for name, rows in want.items()}
    assert bag(views["full"]) == bag(variants.filter("l1_name = 'A'"))
    assert json.loads(views["documents"].first().doc) == {
        "token": "shirt", "categories": ["A>Tops"], "entities": ["name"], "synonyms": ["tee"],
        "variants": [{"variant": "shirt", "score": 1.0, "is_identity": True}, {"variant": "shrt", "score": 0.8, "is_identity": False}],
    }


def test_corpora_are_written_by_vertical(spark, sf_small):
    out = fresh_dir()
    counts = {(r.corpus, r.l1_name): r.rows for r in jobs.corpus_build_by_vertical(spark, sf_small, out_dir=out).collect()}
    build = CorpusBuild.from_dir(spark, sf_small)
    for corpus, table in {"rightwords": build.combined_rightwords, "phrases": build.merged_phrases, "word_r2x": build.word_corpus_r2x}.items():
        assert {k[1]: n for k, n in counts.items() if k[0] == corpus} == {r.l1_name: r["count"] for r in table.groupBy("l1_name").count().collect()}
        assert bag(spark.read.parquet(os.path.join(out, corpus)).select(table.columns)) == bag(table)
        assert len(glob.glob(os.path.join(out, corpus, "l1_name=*"))) == len({k for k in counts if k[0] == corpus})
