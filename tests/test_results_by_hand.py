"""Operators on a few rows whose results are worked out by hand."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

from pyspark.sql import functions as F

from catalexis.operators import demand
from catalexis.operators import entities as ent
from catalexis.operators import export as ex
from catalexis.operators import interpret
from catalexis.operators import phrase_variants as pv
from catalexis.operators import phrases as ph
from catalexis.operators import scoring as sco
from catalexis.operators import splitting as spl
from catalexis.operators import synonyms as syn
from catalexis.operators import variants as var
from catalexis.plans import jobs
from catalexis.plans.corpus import CorpusBuild
from catalexis.sources.tables import Tables
from tests.compare import as_bag

RIGHTWORDS = "l1_name string, rightword string, categories array<string>"
PHRASES = "l1_name string, phrase string, support bigint, categories array<string>"
PLURALS = "l1_name string, singular string, plural string, is_category boolean"
ENTITIES = "l1_name string, token string, category string, entity string, support bigint"
HISTORY = "query_normalised string, sku bigint, freq bigint"


def rows(df):
    return as_bag(df.collect())


def bag(*expected):
    return as_bag(expected)


def test_external_variants_have_one_kind_each(spark):
    curated = spark.createDataFrame(
        [("shrt", "shirt", "manual_mapping"), ("shrt", "shirt", "external_vocabulary"),
         ("tee", "shirt", "attribute_synonym"),  # 'tee' is a word itself
         ("rd shrt", "red shirt", "hinglish_variant"), ("cap", "hat", "manual_mapping")],
        "word string, target string, list_name string",
    )
    words = spark.createDataFrame([("A", "shirt", []), ("A", "tee", []), ("B", "shirt", [])], RIGHTWORDS)
    phrases = spark.createDataFrame([("A", "red shirt", 5, [])], PHRASES)
    got = var.external_variants(curated, words, phrases).select("l1_name", "kind", "wrongword", "target", "list_name")
    assert rows(got) == bag(
        ("A", "word", "shrt", "shirt", "external_vocabulary"),
        ("B", "word", "shrt", "shirt", "external_vocabulary"),
        ("A", "existing", "tee", "shirt", "attribute_synonym"),
        ("B", "word", "tee", "shirt", "attribute_synonym"),
        ("A", "phrase", "rd shrt", "red shirt", "hinglish_variant"),
    )


def test_clean_variants_drops_phrase_variants_and_known_forms(spark):
    pairs = spark.createDataFrame(
        [("A", "shrt", "shirt", "spell"), ("A", "shirts", "shirt", "lemma"), ("A", "tshirt", "shirt", "external"),
         ("B", "tshirt", "shirt", "external")],
        "l1_name string, wrongword string, rightword string, source string",
    )
    phrases = spark.createDataFrame([("A", "tshirt")], "l1_name string, wrongword string")
    plurals = spark.createDataFrame([("A", "shirt", "shirts", True)], PLURALS)
    assert rows(var.clean_variants(pairs, phrases, plurals)) == bag(
        ("A", "shrt", "shirt", "spell"), ("B", "tshirt", "shirt", "external")
    )


def test_phonetic_variants_keep_close_sounds(spark):
    words = spark.createDataFrame([("A", "phone", []), ("A", "fone", []), ("A", "wok", [])], RIGHTWORDS)
    candidates = {(r.wrongword, r.rightword, r.rule) for r in var.phonetic_candidates(words).collect()}
    assert ("vok", "wok", "w->v") in candidates
    assert not any(wrong == "fone" for wrong, _, _ in candidates)  # a word of the vertical is no misspelling
    sounds = spark.createDataFrame([("wok", "wɒkkkk"), ("vok", "vɒkkkk"), ("phone", "foʊn")], "word string, ipa string")
    assert rows(var.phonetic_variants(words, sounds, 0.8)) == bag(("A", "vok", "wok", "w->v", 0.833333))
    assert rows(var.phonetic_variants(words, sounds, 0.85)) == bag()


def test_entities_are_copied_to_tokens_without_any(spark):
    combined = spark.createDataFrame(
        [("A", "shirt", "A>Shirts", "name_text", 9), ("A", "shirt", None, "pattern", 2), ("A", "red", "A>Shirts", "colour", 4),
         ("A", "junk", "A>Shirts", "colour", 4)], ENTITIES,
    )
    words = spark.createDataFrame(
        [("A", w, []) for w in ("shirt", "shirts", "red", "crimson", "top", "blouse", "reds")], RIGHTWORDS
    )
    phrases = spark.createDataFrame([("A", "red tone", 5, [])], PHRASES)
    plurals = spark.createDataFrame([("A", "shirt", "shirts", True), ("A", "red", "reds", False)], PLURALS)
    synonyms = spark.createDataFrame(
        [("crimson", "red"), ("red", "red tone"), ("top", "shirts"), ("shirts", "red")], "word string, target string"
    )
    corpus = ent.entity_corpus(combined, words, phrases, plurals, synonyms)
    got = rows(ent.roll_up(corpus).select("l1_name", "token", "entities", "n_categories", "origin"))
    # 'junk' is no word, 'reds' no category word, 'top' only knows 'shirts', whose own entries are copies.
    assert got == bag(
        ("A", "shirt", ["name_text", "pattern"], 1, "own"),
        ("A", "red", ["colour"], 1, "own"),
        ("A", "shirts", ["name_text", "pattern"], 1, "plural"),
        ("A", "crimson", ["colour"], 1, "synonym"),
        ("A", "red tone", ["colour"], 1, "synonym"),
    )


def test_refined_categories_stay_within_the_own_ones(spark):
    words = spark.createDataFrame(
        [("A", "shirt", ["A>Shirt", "A>Tee", "A>Belt"]), ("A", "belt", ["A>Tee"]), ("A", "tees", ["A>Tee", "A>Belt"]),
         ("A", "blue", ["A>Belt"]), ("A", "shirtbelt", None)], RIGHTWORDS,
    )
    names = spark.createDataFrame(
        [("A", "A>Shirt", "shirt"), ("A", "A>Tee", "tee"), ("A", "A>Belt", "belt")], "l1_name string, category string, name string"
    )
    plurals = spark.createDataFrame([("A", "tee", "tees", True)], PLURALS)
    splits = spark.createDataFrame([("A", "shirtbelt", "shirt", "belt")], "l1_name string, word string, left_word string, right_word string")
    levels = spark.createDataFrame([("A>Shirt", "A>Tops"), ("A>Tee", "A>Tops"), ("A>Belt", "A>Extras")], "l1l3 string, l1l2 string")
    got = ent.refine_categories(words, "rightword", names, plurals, splits, splits.limit(0), levels)
    assert rows(got.select("rightword", "refined_categories", "rule")) == bag(
        ("shirt", ["A>Shirt", "A>Tee"], "own"),
        ("belt", ["A>Tee"], "none"),  # its own categories are not named and share no level-2 category
        ("tees", ["A>Tee"], "plural"),
        ("blue", ["A>Belt"], "none"),
        ("shirtbelt", None, "none"),
    )


def test_token_records_with_outside_synonyms(spark):
    tokens = spark.createDataFrame([("A", "red", "word", ["A>Shirts"]), ("A", "blue", "word", [])],
                                   "l1_name string, token string, kind string, categories array<string>")
    entities = spark.createDataFrame([("A", "red", ["colour"])], "l1_name string, token string, entities array<string>")
    listed = spark.createDataFrame([("red", "crimson"), ("red", "blue"), ("green", "lime")], "token string, synonym string")
    fitted = spark.createDataFrame([("A", "red", "crimson"), ("B", "red", "rouge")], "l1_name string, token string, synonym string")
    got = syn.token_properties(tokens, entities, [("listed", listed), ("fitted", fitted)])
    assert rows(got) == bag(
        ("A", "red", "word", ["A>Shirts"], ["colour"], [("fitted", "crimson"), ("listed", "blue"), ("listed", "crimson")], False),
        ("A", "blue", "word", [], [], [], False),
        ("A", "crimson", "word", ["A>Shirts"], ["colour"], [("fitted", "red")], True),
    )


def test_user_splits_take_the_most_clicked_pair(spark):
    queries = spark.createDataFrame(
        [("A", "head phone", 5), ("A", "blue head phone", 4), ("A", "he adphone", 8), ("A", "back pack", 7), ("B", "head phone", 2)],
        "l1_name string, query_normalised string, clicks bigint",
    )
    words = spark.createDataFrame([("A", "headphone", []), ("A", "backpack", [])], RIGHTWORDS)
    phrases = spark.createDataFrame([("A", "back pack", 5, [])], PHRASES)
    assert rows(spl.user_split_words(queries, phrases, words)) == bag(("A", "headphone", "head", "phone", 9))


def test_derived_phrases_of_rarely_used_words(spark):
    words = spark.createDataFrame(
        [(1, "A", "A>Shirts", "colour", "red"), (2, "A", "A>Shirts", "colour", "red"), (3, "A", None, "colour", "red"),
         (1, "A", "A>Shirts", "name_text", "blue"), (1, "A", "A>Shirts", "material", "wool")],
        "product_id bigint, l1_name string, category string, attribute string, word string",
    )
    rightwords = spark.createDataFrame([("A", "red", []), ("A", "blue", []), ("A", "wool", [])], RIGHTWORDS)
    static = spark.createDataFrame([], "entry string")
    entity_words = spark.createDataFrame([("colour", "colour")], "word string, target string")
    heads = spark.createDataFrame([("A", "A>Shirts", "shirt")], "l1_name string, category string, category_word string")
    literal = spark.createDataFrame([("A", "wool shirt")], "l1_name string, phrase string")
    phrases, entities = ph.derived_phrases(words, rightwords, static, entity_words, heads, literal)
    assert rows(phrases) == bag(("A", "red colour", 3, ["A>Shirts"]), ("A", "red shirt", 2, ["A>Shirts"]))
    assert rows(entities) == bag(
        ("A", "red colour", "A>Shirts", "colour", 2), ("A", "red colour", None, "colour", 1), ("A", "red shirt", "A>Shirts", "colour", 2)
    )


def test_derived_phrases_count_products_before_composing(spark):
    """A product counts once per phrase, however many places it has; no product meets the literal values."""
    words = spark.createDataFrame(
        [(1, "A", "A>Shirts", "colour", "red"), (1, "A", "A>Tops", "colour", "red"), (1, "A", "A>Shirts", "brand", "red"), (2, "A", "A>Tops", "brand", "red")],
        "product_id bigint, l1_name string, category string, attribute string, word string",
    )
    rightwords = spark.createDataFrame([("A", "red", [])], RIGHTWORDS)
    heads = spark.createDataFrame([("A", "A>Shirts", "shirt"), ("A", "A>Tops", "shirt")], "l1_name string, category string, category_word string")
    phrases, entities = ph.derived_phrases(
        words, rightwords, spark.createDataFrame([], "entry string"), spark.createDataFrame([("shirt", "colour")], "word string, target string"),
        heads, spark.createDataFrame([("A", "wool shirt")], "l1_name string, phrase string"),
    )
    assert rows(phrases) == bag(("A", "red shirt", 2, ["A>Shirts", "A>Tops"]))
    assert rows(entities) == bag(
        *[("A", "red shirt", c, e, 1) for c, e in [("A>Shirts", "brand"), ("A>Shirts", "colour"), ("A>Tops", "brand"), ("A>Tops", "colour")]]
    )
    composing = [line for line in phrases._jdf.queryExecution().optimizedPlan().toString().splitlines() if "AS phrase#" in line and "concat_ws" in line]
    assert composing
    assert all("count(distinct product_id" in line or "product_id" not in line for line in composing)


def test_category_synonyms_meet_on_the_product(spark):
    """Word and category may come from different rows of one product."""
    pairs = spark.createDataFrame([("A", "slim", "shirt", 0.9), ("A", "wide", "shirt", 0.8), ("A", "shirts", "shirt", 0.9)],
                                  "l1_name string, word string, category_word string, similarity double")
    seen = spark.createDataFrame([(1, "A", "A>Tops", "slim"), (2, "A", "A>Tops", "wide"), (1, "A", "A>Tops", "shirts")],
                                 "product_id bigint, l1_name string, category string, word string")
    categories = spark.createDataFrame([("A", 1, "shirt")], "l1_name string, product_id bigint, category_word string")
    plurals = spark.createDataFrame([("A", "shirt", "shirts", True)], PLURALS)
    assert rows(syn.filter_category_synonyms(pairs, plurals, seen, categories)) == bag(("A", "slim", "shirt", 0.9))


def test_phrase_variants_of_all_sources(spark):
    merged = spark.createDataFrame([("A", "red shrt", 5, ["A>Shirts"])], PHRASES)
    corrected = spark.createDataFrame([("red shrt", "red shirt")], "normalised string, corrected string")
    keys = pv.phrase_key_variants(merged, corrected)
    assert rows(keys) == bag(("A", "red shrt", "red shrt"), ("A", "red shirt", "red shrt"), ("A", "redshrt", "red shrt"))
    variants = pv.combined_phrase_variants(
        spark.createDataFrame([("zed star", "zed star co"), ("zed star", "zed star alpha")], "chunk string, brand_key string"),
        spark.createDataFrame([("zsc", "zed star co")], "acronym string, brand_key string"),
        spark.createDataFrame([("zed star co", ["A", "B"]), ("zed star alpha", ["A"])], "brand_key string, verticals array<string>"),
        spark.createDataFrame([("A", "star zed", "shadowed"), ("A", "!", "nothing")], "l1_name string, wrongword string, target string"),
        spark.createDataFrame([("A", "red shirts", "red shirt")], "l1_name string, variant string, phrase string"),
        keys,
        spark.createDataFrame([("A", "shirt red", "too late")], "l1_name string, variant string, phrase string"),
    )
    assert rows(variants.select("l1_name", "variant_key", "phrase", "source")) == bag(
        ("A", "star zed", "zed star alpha", "brand_chunks"), ("B", "star zed", "zed star co", "brand_chunks"),
        ("A", "zsc", "zed star co", "brand_acronyms"), ("B", "zsc", "zed star co", "brand_acronyms"),
        ("A", "red shirts", "red shirt", "plural_permutations"),
        ("A", "red shrt", "red shrt", "phrase_key_variants"), ("A", "red shirt", "red shrt", "phrase_key_variants"),
        ("A", "redshrt", "red shrt", "phrase_key_variants"),
    )
    docs = ex.export_phrase_corpus(variants.filter("variant_key in ('redshrt', 'zsc') and l1_name = 'A'"), merged)
    assert rows(docs) == bag(
        ("A", "redshrt", "red shrt", 5, ["A>Shirts"], '{"key":"redshrt","phrase":"red shrt","support":5,"categories":["A>Shirts"]}'),
        ("A", "zsc", "zed star co", None, [], '{"key":"zsc","phrase":"zed star co","support":null,"categories":[]}'),
    )


def test_scores_and_word_corpora(spark):
    similar = spark.createDataFrame(
        [("blt", "bolt", 0.75, 0.5), ("blt", "bolt", 0.75, 0.1), ("blt", "belt", 0.75, 0.5), ("bolt", "belt", 0.9, None)],
        "wrongword string, rightword string, levenshtein_score double, phonetic_score double",
    )
    history = spark.createDataFrame([("blt", "bolt", 5, 0.8)], "wrongword string, rightword string, clicks bigint, history_precision double")
    scored = sco.final_score(similar, history)
    assert rows(scored.select("wrongword", "rightword", "final_score")) == bag(
        ("blt", "bolt", 0.7125), ("blt", "belt", 0.3125), ("bolt", "belt", 0.225)
    )
    chosen = sco.one_to_one(scored)
    words = spark.createDataFrame([("A", "bolt", []), ("B", "bolt", []), ("A", "belt", [])], RIGHTWORDS)
    assert rows(ex.word_corpus_w2r(chosen, words)) == bag(
        ("bolt", "bolt", 1.0, True), ("belt", "belt", 1.0, True), ("blt", "bolt", 0.7125, False)
    )
    assert rows(ex.word_corpus_r2x(chosen, words)) == bag(
        ("A", "bolt", ["blt"], 1), ("B", "bolt", ["blt"], 1), ("A", "belt", ["bolt"], 1)
    )


def test_entity_documents(spark):
    corpus = spark.createDataFrame(
        [("A", "red", "A>Shirts", "pattern", 2), ("A", "red", "A>Shirts", "colour", 4), ("A", "tag", None, "colour", 1)], ENTITIES
    )
    assert rows(ex.export_entity_corpus(corpus).select("l1_name", "token", F.map_entries("entities"), "n_categories")) == bag(
        ("A", "red", [("A>Shirts", [("colour", 4), ("pattern", 2)])], 1), ("A", "tag", [], 0)
    )


def test_csv_is_read_by_other_programs(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="catalexis-test-"), "csv")
    ex.write_csv(spark.createDataFrame([('5" pipe, \\ long', ["a", 'b"c'])], "name string, parts array<string>").coalesce(1), out)
    with open(glob.glob(os.path.join(out, "*.csv"))[0], newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [["name", "parts"], ['5" pipe, \\ long', '["a","b\\"c"]']]
    assert rows(ex.scan_delimited(spark, out)) == bag(('5" pipe, \\ long', '["a","b\\"c"]'))


def test_backtest_counts_gains_and_losses(spark):
    history = spark.createDataFrame(
        [("red shrt", 1, 10), ("the shirt", 1, 5), ("wok", 2, 3), ("the", 1, 2), ("red", 2, 1), ("shrt", 9, 4)], HISTORY
    )
    catalogue = spark.createDataFrame([(1, "A"), (1, "A"), (2, "A"), (2, "B"), (9, None)], "product_id bigint, l1_name string")
    product_words = spark.createDataFrame([(1, "red"), (1, "shirt"), (2, "wok")], "product_id bigint, word string")
    stop = spark.createDataFrame([("the",)], "entry string")
    vocabulary = spark.createDataFrame([("A", "shirt"), ("A", "red"), ("B", "wok")], "l1_name string, rightword string")
    corrections = spark.createDataFrame(
        [("A", "shrt", "shirt"), ("A", "wok", "work"), ("A", "red", "rod"), ("B", "wok", "work")],
        "l1_name string, wrongword string, rightword string",
    )
    got = demand.correction_backtest(history, catalogue, product_words, stop, vocabulary, corrections)
    # A gains 'red shrt' and loses 'wok', which only B has in its vocabulary; 'the' alone never matches.
    assert rows(got) == bag(("A", 21, 8, 15, 10, 3), ("B", 4, 3, 3, 0, 0))


def test_corpora_are_compared_as_sets(spark):
    fixes = "l1_name string, wrongword string, rightword string"
    new = demand.corpus_entries(
        spark.createDataFrame([("A", "red", ["x", "y"]), ("A", "new", None), ("A", "hat", ["x"])], RIGHTWORDS),
        spark.createDataFrame([("A", "rde", "red")], fixes),
    )
    old = demand.corpus_entries(
        spark.createDataFrame([("A", "red", ["y", "x"]), ("A", "hat", []), ("A", "old", ["x"])], RIGHTWORDS),
        spark.createDataFrame([("A", "rde", "ride")], fixes),
    )
    history = spark.createDataFrame([("hat hat rde", 1, 5), ("hat", 2, 1)], HISTORY)
    assert rows(demand.corpus_comparison(new, old, history)) == bag(
        ("word", "A", "new", "added", None, [], 0), ("word", "A", "hat", "changed", [], ["x"], 6),
        ("word", "A", "old", "removed", ["x"], None, 0), ("correction", "A", "rde", "changed", ["ride"], ["red"], 5),
    )
    assert rows(demand.corpus_comparison(new, new, history)) == bag()


def test_queries_are_cut_at_the_longest_term(spark):
    catalogue = spark.createDataFrame(
        [(1, "A", [("Tops", "Red Shirts"), ("Tops", "&")])], "product_id bigint, l1_name string, categories array<struct<l2:string,l3:string>>"
    )
    terms = interpret.search_terms(
        spark.createDataFrame([("Red",), ("blue-star",)], "brand_key string"),
        spark.createDataFrame([("colour", "red"), ("colour", "dark blue")], "attribute string, value_key string"),
        catalogue,
        spark.createDataFrame([("A", "shirt", "shirts", True), ("B", "shirts", "shirtses", True)], PLURALS),
    )
    texts = {"q1": "dark red shirt red", "q2": "blue star blue", "q3": "red shirts"}
    corrected = spark.createDataFrame(
        [(q, i, w) for q, text in texts.items() for i, w in enumerate(text.split())], "normalised string, pos int, corrected string"
    )
    assert rows(interpret.interpret_queries(corrected, terms)) == bag(
        ("q1", 0, "dark", []), ("q1", 1, "red shirt", ["category"]), ("q1", 3, "red", ["brand", "colour"]),
        ("q2", 0, "blue star", ["brand"]), ("q2", 2, "blue", []),
        ("q3", 0, "red shirts", ["category"]),
    )


def test_stored_tables_are_not_built_again(spark, sf_small):
    """A second job over the same store gives the same result without the catalogue."""
    store = os.path.join(tempfile.mkdtemp(prefix="catalexis-test-"), "store")
    first = rows(jobs.spell_check_queries(spark, sf_small, store=store))
    clicks = Tables.from_dir(spark, sf_small).query_clicks
    again = CorpusBuild(spark, Tables.from_frames(spark, query_clicks=clicks), store=store)
    assert first and rows(again.spell_check_queries) == first


def test_counts_scan_only_their_columns(spark, sf_small, capsys):
    jobs.category_counts(spark, sf_small).explain("formatted")
    schemas = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("categories" in s and "brand" not in s and "name_text" not in s for s in schemas)


def test_brand_substitutes(spark):
    history = spark.createDataFrame(
        [
            ("nova shirt", 1, 6), ("nova shirt", 2, 3), ("nova shirt", 3, 1), ("nova shirt", 4, 5), ("nova shirt", 99, 7),
            ("nova sport", 1, 2), ("nova sport", 2, 2),  # names only the longer brand
            ("bolt nova", 2, 4), ("bolt nova", 5, 0), ("shirt", 2, 50),
        ],
        "query_normalised string, sku long, freq long",
    )
    catalogue = spark.createDataFrame(
        [(1, "Nova"), (2, "Bolt"), (2, "BOLT"), (3, "Nova Sport"), (4, None), (5, "Kite"), (6, "&")], "product_id long, brand string"
    )
    brands = catalogue.filter("brand is not null").selectExpr("lower(brand) AS brand_key").distinct()
    families = spark.createDataFrame([("nova", "nova sport")], "parent string, child string")
    found = demand.brand_substitutes(history, catalogue, brands, families)
    # Queries naming nova have 10 + 4 clicks on products with a brand; bolt counts only where it isn't named.
    assert {tuple(r) for r in found.collect()} == {("nova", "bolt", 3, 0.214286), ("nova sport", "bolt", 2, 0.5)}
    assert demand.brand_substitutes(history.limit(0), catalogue, brands, families).count() == 0
    assert demand.brand_substitutes(history, catalogue.limit(0), brands.limit(0), families.limit(0)).count() == 0
