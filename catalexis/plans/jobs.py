"""One job per published table: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``. Each
job declares a fresh ``CorpusBuild`` over it and returns the requested table
lazily; jobs with side effects (writes, checks) perform them before returning.

Jobs that read corpus tables also take ``ingested`` and ``store``: a catalogue and
a folder of tables that earlier jobs wrote (see ``CorpusBuild``). What is there is
not built again.
"""

from __future__ import annotations

import json
import os
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from catalexis.functions.phonetic import table_transliterator
from catalexis.functions.text import trim_ws
from catalexis.operators import catalogue as cat
from catalexis.operators import context_spell as ctx
from catalexis.operators import demand
from catalexis.operators import export as ex
from catalexis.operators import history as hist
from catalexis.operators import index_store as idx
from catalexis.operators import interpret, ipa
from catalexis.operators import pronunciation as pron
from catalexis.operators import spellcheck as chk
from catalexis.operators import splitting as spl
from catalexis.plans.corpus import CorpusBuild
from catalexis.session import new_run_dir
from catalexis.sources.catalogue import clean_catalogue, read_ingested, rejected_rows, vertical
from catalexis.sources.tables import SCHEMAS, Tables


def _build(spark: SparkSession, data_dir: str, **stored: str | None) -> CorpusBuild:
    return CorpusBuild.from_dir(spark, data_dir, **stored)


# --------------------------------------------------------------------- catalogue
def catalogue_vertical_scan(
    spark: SparkSession, data_dir: str, name: str = "Fashion", ingested: str | None = None
) -> DataFrame:
    """One vertical of the cleaned catalogue.

    ``ingested`` names a catalogue written by ``catalogue_ingest``; only the
    vertical's partition is then read. Without it the raw rows of the vertical
    are selected first and cleaned alone: trimming and whole-row de-duplication
    never mix verticals, so no other vertical is shuffled.
    """
    if ingested:
        return read_ingested(spark, ingested, name)
    raw = Tables.from_dir(spark, data_dir).products
    # ``contains`` is implied by the trimmed match and reaches the Parquet scan,
    # where dictionary-encoded row groups without the name are skipped.
    rows = raw.filter(F.col("l1_name").contains(name) & (trim_ws("l1_name") == F.lit(name)))
    return vertical(clean_catalogue(rows), name)


def category_counts(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    return _build(spark, data_dir, **stored).category_counts


def l1l3_to_l1l2_mapping(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    return cat.l1l3_to_l1l2(_build(spark, data_dir, **stored).catalogue)


def l1l2_to_l1l3_mapping(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    return cat.l1l2_to_l1l3(_build(spark, data_dir, **stored).catalogue)


def cooccurring_l1l3(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    return cat.cooccurring_l1l3(_build(spark, data_dir, **stored).catalogue)


def brand_list(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    return _build(spark, data_dir, **stored).brand_list


def special_brands(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    return cat.special_brands(_build(spark, data_dir, **stored).catalogue)


def transpose_attributes(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    return _build(spark, data_dir, **stored).transposed


def transpose_numeric(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    return _build(spark, data_dir, **stored).transposed_numeric


def hard_filter_value_counts(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    return _build(spark, data_dir, **stored).hard_filter_value_counts


def exploded_attribute_words(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    return _build(spark, data_dir, **stored).exploded_words


def catalogue_quality_gate(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Report mode of the size gate (strict mode: ``cat.enforce_gate``)."""
    return cat.quality_gate(_build(spark, data_dir, **stored).catalogue)


def catalogue_change_summary(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Current catalogue against the previous snapshot, both cleaned."""
    b = _build(spark, data_dir, **stored)
    return cat.change_summary(b.catalogue, b.previous_catalogue)


# -------------------------------------------------------------------- vocabulary
def raw_rightwords(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    return _build(spark, data_dir, **stored).raw_rightwords


def rightwords(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    return _build(spark, data_dir, **stored).rightwords


def brand_collection_words(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    return _build(spark, data_dir, **stored).brand_collection_words


def brand_collection_phrases(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    return _build(spark, data_dir, **stored).brand_collection_phrases


def combined_rightwords(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    return _build(spark, data_dir, **stored).combined_rightwords


def plural_mappings(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    return _build(spark, data_dir, **stored).plural_mappings


# --------------------------------------------------------------- corpus tables

def phrase_metadata(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Per normalised attribute value: support, token count, filter flag."""
    return _build(spark, data_dir, **stored).phrase_metadata

def attribute_phrases(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Multi-token attribute values with their entities."""
    return _build(spark, data_dir, **stored).attribute_phrases

def derived_phrases(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Phrases composed from a value word and its entity or category word."""
    return _build(spark, data_dir, **stored).derived_phrases

def combined_phrases(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Derived, attribute and static phrases keyed by phrase."""
    return _build(spark, data_dir, **stored).combined_phrases

def merge_phrase_keys(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """One phrase per lookup key."""
    return _build(spark, data_dir, **stored).merged_phrases

def entity_corpus_combined(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Word and phrase entities per category."""
    return _build(spark, data_dir, **stored).entity_corpus_combined

def entity_corpus(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """The amended entity corpus, rolled up per token."""
    return _build(spark, data_dir, **stored).token_entities

def token_entities(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Which attributes each word or phrase can stand for."""
    return _build(spark, data_dir, **stored).token_entities.select("l1_name", "token", "entities", "n_categories")

def numeric_ranges(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Quartile ranges of numeric attributes."""
    return _build(spark, data_dir, **stored).numeric_ranges

def brand_family_synonyms(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Parent brands of brands that extend their name."""
    return _build(spark, data_dir, **stored).brand_family_synonyms

def similar_words(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Nearest rightword by exact cosine similarity."""
    return _build(spark, data_dir, **stored).similar_words

def similar_words_approx(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Nearest rightword by hashed (approximate) search."""
    return _build(spark, data_dir, **stored).similar_words_approx

def outside_word_synonyms(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Nearest vocabulary word of each word that only the word vectors know."""
    return _build(spark, data_dir, **stored).outside_word_synonyms

def category_synonyms(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Neighbour pairs whose neighbour is a category word."""
    return _build(spark, data_dir, **stored).category_synonyms

def filter_category_synonyms(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Category synonyms seen on products of the category."""
    return _build(spark, data_dir, **stored).filtered_category_synonyms

def colour_synonyms(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Colour thesaurus pairs fitted to the vocabulary."""
    return _build(spark, data_dir, **stored).colour_synonyms

def token_properties(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """One record per word or phrase with categories, entities and synonyms."""
    return _build(spark, data_dir, **stored).token_properties

def split_words(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Best two-way split of run-together rightwords."""
    return _build(spark, data_dir, **stored).split_words

def split_candidates(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Every qualifying two-way split, ranked."""
    return _build(spark, data_dir, **stored).split_candidates

def filter_splits(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Splits that keep brands whole and share categories."""
    return _build(spark, data_dir, **stored).filtered_splits

def right_queries(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Popular queries made only of rightwords."""
    return _build(spark, data_dir, **stored).right_queries

def user_split_words(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Splits learned from queries."""
    return _build(spark, data_dir, **stored).user_split_words

def external_variants(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Curated variants fitted to the catalogue."""
    return _build(spark, data_dir, **stored).external_variants

def phonetic_variants(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Sound-alike misspellings of rightwords."""
    return _build(spark, data_dir, **stored).phonetic_variants

def spell_variants(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Single-edit misspellings of rightwords."""
    return _build(spark, data_dir, **stored).spell_variants

def lemma_variants(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Lemma -> catalogue form pairs."""
    return _build(spark, data_dir, **stored).lemma_variants

def combined_word_variants(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """External, spelling and lemma variants."""
    return _build(spark, data_dir, **stored).combined_word_variants

def clean_variants(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Word variants without false corrections."""
    return _build(spark, data_dir, **stored).clean_variants

def edit_similarity(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Spelling and phonetic similarity of correction pairs."""
    return _build(spark, data_dir, **stored).edit_similarity

def history_precision(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Click precision of correction pairs."""
    return _build(spark, data_dir, **stored).history_precision

def final_score(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Blended correction score per pair."""
    return _build(spark, data_dir, **stored).final_score

def final_one_to_one(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Best correction per wrongword."""
    return _build(spark, data_dir, **stored).final_one_to_one

def spell_check_queries(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Queries corrected token by token."""
    return _build(spark, data_dir, **stored).spell_check_queries

def spell_check_trace(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Per-token trace of the query correction."""
    return _build(spark, data_dir, **stored).spell_check_trace

def vocabulary_coverage(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Share of each vertical's clicks on queries the vocabulary covers, before and after correction."""
    return _build(spark, data_dir, **stored).vocabulary_coverage

def phrase_key_variants(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Lookup keys of each phrase."""
    return _build(spark, data_dir, **stored).phrase_key_variants

def inflected_phrases(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Phrases with one token switched between singular and plural."""
    return _build(spark, data_dir, **stored).inflected_phrases

def plural_permutations(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Singular/plural combinations of phrase tokens."""
    return _build(spark, data_dir, **stored).plural_permutations

def brand_chunks(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Short forms of multi-word brands."""
    return _build(spark, data_dir, **stored).brand_chunks

def brand_acronyms(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Brand initials, curated first."""
    return _build(spark, data_dir, **stored).brand_acronyms

def combined_phrase_variants(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """All phrase variants keyed by lookup key."""
    return _build(spark, data_dir, **stored).combined_phrase_variants

def word_corpus_w2r(spark: SparkSession, data_dir: str, out_dir: str | None = None, **stored: str | None) -> DataFrame:
    """Scored corrections with identity rows, written as CSV, with the non-identity rows as an error list."""
    out = out_dir or new_run_dir(spark, "word_corpus_w2r")
    b = _build(spark, data_dir, **stored)
    table = b.written(b.word_corpus_w2r)
    ex.write_csv(table, os.path.join(out, "csv"))
    ex.write_csv(table.filter(~F.col("is_identity")), os.path.join(out, "errors_csv"))
    return table

def word_corpus_r2x(spark: SparkSession, data_dir: str, out_dir: str | None = None, **stored: str | None) -> DataFrame:
    """Each rightword with its variants, written as CSV (variants as JSON text) and JSON lines."""
    out = out_dir or new_run_dir(spark, "word_corpus_r2x")
    b = _build(spark, data_dir, **stored)
    table = b.written(b.word_corpus_r2x)
    ex.write_csv(table, os.path.join(out, "csv"))
    ex.write_json(table, os.path.join(out, "json"))
    return table

def export_phrase_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None, **stored: str | None) -> DataFrame:
    """One document per phrase lookup key, written as JSON lines and CSV (arrays as JSON text)."""
    out = out_dir or new_run_dir(spark, "export_phrase_corpus")
    b = _build(spark, data_dir, **stored)
    table = b.written(b.export_phrase_corpus)
    ex.write_json(table, os.path.join(out, "json"))
    ex.write_csv(table, os.path.join(out, "csv"))
    return table

def export_entity_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, url: str | None = None,
    properties: dict[str, str] | None = None,
    **stored: str | None,
) -> DataFrame:
    """One document per token (category -> entities), written as JSON lines and published over JDBC."""
    out = out_dir or new_run_dir(spark, "export_entity_corpus")
    b = _build(spark, data_dir, **stored)
    table = b.written(b.export_entity_corpus)
    ex.write_json(table, os.path.join(out, "json"))
    _publish(table, "ENTITY_CORPUS", url, properties)
    return table

def export_numeric_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, url: str | None = None,
    properties: dict[str, str] | None = None,
    **stored: str | None,
) -> DataFrame:
    """One document per category (entity -> ranges), written as JSON lines and published over JDBC."""
    out = out_dir or new_run_dir(spark, "export_numeric_corpus")
    b = _build(spark, data_dir, **stored)
    table = b.written(b.export_numeric_corpus)
    ex.write_json(table, os.path.join(out, "json"))
    _publish(table, "NUMERIC_CORPUS", url, properties)
    return table


# ------------------------------------------------------ catalogue and history ETL
def catalogue_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, raw_json: str | None = None
) -> DataFrame:
    """Clean the raw catalogue and write it partitioned by vertical.

    The raw catalogue is ``products`` of ``data_dir``, or JSON lines at
    ``raw_json`` (lines that do not parse are written to ``malformed``).
    Rows without a product id are written aside (with their count in
    ``report``) and the quality gate runs in report mode on the result.
    Returns the written table, read back.
    """
    out = out_dir or new_run_dir(spark, "catalogue_ingest")
    raw = Tables.from_dir(spark, data_dir).products
    if raw_json:
        scanned = ex.scan_json(spark, raw_json, SCHEMAS["products"])
        ex.write_parquet(scanned, os.path.join(out, "scanned"))
        scanned = spark.read.parquet(os.path.join(out, "scanned"))
        ex.write_parquet(scanned.filter(F.col("_corrupt_record").isNotNull()), os.path.join(out, "malformed"))
        raw = scanned.filter(F.col("_corrupt_record").isNull()).select(*raw.columns)
    cleaned = clean_catalogue(raw)
    ex.write_parquet(cleaned, os.path.join(out, "products"), partition_by=["l1_name"])
    written = spark.read.parquet(os.path.join(out, "products")).select(*raw.columns)
    rejected = rejected_rows(raw)
    ex.write_parquet(rejected, os.path.join(out, "rejected"))
    gate = cat.quality_gate(written)
    ex.write_json(gate, os.path.join(out, "quality_gate"))
    report = {"rejected_rows": spark.read.parquet(os.path.join(out, "rejected")).count()}
    ex.write_json(spark.createDataFrame([(json.dumps(report),)], "report string"), os.path.join(out, "report"))
    return written


def click_history_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the click history (frequencies per normalised query and sku) and its repeat count."""
    out = out_dir or new_run_dir(spark, "click_history_clean")
    clicks = Tables.from_dir(spark, data_dir).query_clicks
    seen = Observation()
    rows = hist.distinct_clicks(clicks).observe(seen, F.sum(F.col("copies") - 1).alias("repeated_rows"))
    ex.write_parquet(hist.aggregate_history(rows.filter(F.col("qn") != "")), os.path.join(out, "history"))
    report = spark.createDataFrame([(seen.get["repeated_rows"] or 0,)], "repeated_rows bigint")
    ex.write_json(report, os.path.join(out, "report"))
    return spark.read.parquet(os.path.join(out, "history"))


def load_cutoffs(clicks: DataFrame, every_days: int = 7) -> list:
    """Cut-offs of a daily-style rerun: one every ``every_days`` from the first load to past the last."""
    lo, hi = clicks.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if lo is None:
        return []
    cuts, t = [], lo
    while t < hi:
        t = t + timedelta(days=every_days)
        cuts.append(t)
    return cuts


def click_history_upsert(spark: SparkSession, data_dir: str, store: str | None = None, every_days: int = 7) -> DataFrame:
    """Merge the click log into a stored history load by load, as a daily rerun would.

    Each cut-off merges the rows loaded since the previous one; the first
    cut-off is then run a second time to show a rerun changes nothing. The
    stored history after the last cut-off is returned.
    """
    store = store or new_run_dir(spark, "click_history_upsert")
    clicks = Tables.from_dir(spark, data_dir).query_clicks
    cuts = load_cutoffs(clicks, every_days)
    for c in cuts:
        hist.upsert_clicks(clicks, store, c)
    if cuts:
        hist.upsert_clicks(clicks, store, cuts[0])
    return hist.stored_history(spark, store)


def normalise_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw queries with their normalised form and token count."""
    return chk.normalise_text(Tables.from_dir(spark, data_dir).query_clicks, "query")


def filter_word_index(spark: SparkSession, data_dir: str, out_dir: str | None = None, **stored: str | None) -> DataFrame:
    """Write the hard-filter index partitioned by vertical and return it read back."""
    out = out_dir or new_run_dir(spark, "filter_word_index")
    ex.write_parquet(cat.filter_word_index(_build(spark, data_dir, **stored).catalogue), out, partition_by=["l1_name"])
    return spark.read.parquet(out).select("l1_name", "attribute", "value_key", "product_count", "products", "bucket")


def open_token_index(spark: SparkSession, data_dir: str, out_dir: str | None = None, **stored: str | None) -> DataFrame:
    """Write the title-token index partitioned by vertical and return it read back."""
    out = out_dir or new_run_dir(spark, "open_token_index")
    ex.write_parquet(cat.open_token_index(_build(spark, data_dir, **stored).catalogue), out, partition_by=["l1_name"])
    return spark.read.parquet(out).select("l1_name", "token", "product_count", "products")


def index_delta(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Products entering and leaving each index entry since the previous catalogue."""
    b = _build(spark, data_dir, **stored)
    return cat.index_delta(b.catalogue, b.previous_catalogue)


def search_index_refresh(spark: SparkSession, data_dir: str, index_dir: str | None = None, **stored: str | None) -> DataFrame:
    """Store the previous catalogue's search index and patch it with the changes since."""
    index_dir = index_dir or new_run_dir(spark, "search_index")
    b = _build(spark, data_dir, **stored)
    idx.build_index(cat.index_entries(b.previous_catalogue), index_dir)
    changes = b.written(cat.index_delta(b.catalogue, b.previous_catalogue))
    idx.patch_index(spark, index_dir, changes)
    return idx.index_rows(idx.read_index(spark, index_dir), changes)


def splitter_vocab(spark: SparkSession, data_dir: str, out_dir: str | None = None, **stored: str | None) -> DataFrame:
    """The extended splitter vocabulary; the word list is also written as gzip text."""
    out = out_dir or new_run_dir(spark, "splitter_vocab")
    vocab = _build(spark, data_dir, **stored).splitter_vocab
    spl.write_wordlist(vocab, out)
    return vocab


def refine_categories(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Refined categories of every word and phrase, with the rule that narrowed them."""
    b = _build(spark, data_dir, **stored)
    words = b.refined_words.select("l1_name", F.lit("word").alias("kind"), F.col("rightword").alias("token"), "categories", "refined_categories", "rule")
    phrases = b.refined_phrases.select("l1_name", F.lit("phrase").alias("kind"), F.col("phrase").alias("token"), "categories", "refined_categories", "rule")
    return words.unionByName(phrases)


# ------------------------------------------------------------- phonetic forms
def ipa_transliterate(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Correction pairs with the phonetic form of both words (cache first, computed for misses)."""
    b = _build(spark, data_dir, **stored)
    return b.enrich_in_memory(b.tables.w2r_pairs).select(
        "wrongword", "rightword", "source", "source_score", "ipa_rightword", "ipa_wrongword"
    )


def ipa_enrichment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, budget: int = 15000, cache_dir: str | None = None
) -> DataFrame:
    """Enrich the correction pairs through the stored cache and write pairs and new cache.

    ``cache_dir`` names a cache snapshot a previous run wrote; by default the
    stored cache table is used. The written pairs are checked to have gained
    exactly two columns and kept their row count.
    """
    out = out_dir or new_run_dir(spark, "ipa_enrichment")
    t = Tables.from_dir(spark, data_dir)
    cache = spark.read.parquet(cache_dir) if cache_dir else t.ipa_cache
    res = ipa.ipa_enrichment(t.w2r_pairs, cache, out, table_transliterator(t.sound_rules), budget)
    ipa.check_enrichment(t.w2r_pairs, res.enriched)
    return res.enriched


def ipa_cache_rerun(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the enrichment twice; the second run reads the first run's cache with a budget of 0."""
    out = out_dir or new_run_dir(spark, "ipa_cache_rerun")
    t = Tables.from_dir(spark, data_dir)
    transliterate = table_transliterator(t.sound_rules)
    first = ipa.ipa_enrichment(t.w2r_pairs, t.ipa_cache, os.path.join(out, "run1"), transliterate, budget=None)
    second = ipa.ipa_enrichment(t.w2r_pairs, first.cache, os.path.join(out, "run2"), transliterate, budget=0)
    rows = [
        (1, first.computed_words, first.cache.count(), first.enriched.count()),
        (2, second.computed_words, second.cache.count(), second.enriched.count()),
    ]
    return spark.createDataFrame(rows, "run int, computed bigint, cache_rows bigint, output_rows bigint")


def cache_miss_budget(spark: SparkSession, data_dir: str, budget: int = 15000, out_dir: str | None = None) -> DataFrame:
    """Words each enrichment pass would compute; a pass over budget writes its words and stops."""
    t = Tables.from_dir(spark, data_dir)
    report = ipa.cache_miss_budget(t.w2r_pairs, t.ipa_cache, budget)
    over = report.filter(~F.col("within_budget"))
    if not over.isEmpty():
        out = out_dir or new_run_dir(spark, "cache_miss_budget")
        over.write.mode("errorifexists").parquet(out)
        n = spark.read.parquet(out).count()
        raise ipa.BudgetExceeded("enrichment", n, budget, out)
    return report


def enrichment_invariants(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checks of an enrichment run: two columns added, rows kept, every cache word unique."""
    out = out_dir or new_run_dir(spark, "enrichment_invariants")
    t = Tables.from_dir(spark, data_dir)
    res = ipa.ipa_enrichment(t.w2r_pairs, t.ipa_cache, out, table_transliterator(t.sound_rules))
    return ipa.enrichment_invariants(t.w2r_pairs, res.enriched, res.cache)


def learned_pronunciation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn letter sounds from the stored cache, write the model, and predict from it the forms that the cache lacks."""
    out = out_dir or new_run_dir(spark, "learned_pronunciation")
    t = Tables.from_dir(spark, data_dir)
    ex.write_parquet(pron.known_forms(t.ipa_cache), os.path.join(out, "known"))
    known = spark.read.parquet(os.path.join(out, "known"))
    ex.write_parquet(pron.train(known.filter("NOT held_out")), os.path.join(out, "model"))
    return pron.learned_pronunciation(known, t.w2r_pairs, spark.read.parquet(os.path.join(out, "model")))


# ------------------------------------------------------ end-to-end corrections
def spelling_correction_build(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """One scored correction per wrongword and vertical, from this build's word variants and the given pairs."""
    return _build(spark, data_dir, **stored).built_one_to_one


def context_spell_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, **stored: str | None) -> DataFrame:
    """Train the context speller and write the model table; return it read back."""
    out = out_dir or new_run_dir(spark, "context_spell_model")
    b = _build(spark, data_dir, **stored)
    ctx_model = _context_model(b)
    ex.write_parquet(ctx_model, out)
    return spark.read.parquet(out)


def _context_model(b: CorpusBuild) -> DataFrame:
    vocab = b.combined_rightwords.select(F.col("rightword").alias("word")).unionByName(
        b.word_list("splitter_vocabulary").select(F.col("entry").alias("word"))
    )
    exceptions = b.external_variants.filter(F.col("kind") == "word").select(
        "wrongword", F.col("target").alias("rightword")
    )
    return ctx.train_model(b.click_history, vocab, exceptions)


def context_spell_correct(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Correct every normalised query token by score and bigram context."""
    b = _build(spark, data_dir, **stored)
    model = b.written(_context_model(b))
    texts = b.normalised_queries.select("normalised")
    return ctx.correct_tokens(texts, model, b.final_score)


def query_interpretation(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """The brands, filter values and categories that each corrected query names."""
    b = _build(spark, data_dir, **stored)
    terms = interpret.search_terms(b.brand_list, b.hard_filter_value_counts, b.catalogue, b.plural_mappings)
    model = b.written(_context_model(b))
    corrected = ctx.correct_tokens(b.normalised_queries.select("normalised"), model, b.final_score)
    return interpret.interpret_queries(b.written(corrected.select("normalised", "pos", "corrected")), b.written(terms))


# ------------------------------------------------------------ evidence from clicks
def typed_misspellings(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Vocabulary words up to two typing errors away from each unknown word that users typed."""
    return _build(spark, data_dir, **stored).typed_misspellings


def query_compound_splits(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Run-together words that users typed, cut into any number of known words."""
    return _build(spark, data_dir, **stored).compound_splits


def history_categories(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Categories that the searchers of each vocabulary word click."""
    b = _build(spark, data_dir, **stored)
    return demand.history_categories(b.click_history, b.combined_rightwords, b.catalogue)


def brand_substitutes(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Which other brands searchers accept when they search for a brand."""
    b = _build(spark, data_dir, **stored)
    return demand.brand_substitutes(b.click_history, b.catalogue, b.brand_list, b.brand_family_synonyms)


def query_result_counts(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """How many products every history query finds, as typed and as corrected."""
    b = _build(spark, data_dir, **stored)
    corrected = ctx.correct_tokens(b.normalised_queries.select("normalised"), b.written(_context_model(b)), b.final_score)
    return demand.query_result_counts(
        b.normalised_queries.select("normalised").distinct(), b.written(corrected), b.product_words, b.stop_words, b.click_history
    )


BACKTEST_CUTOFF = datetime(2026, 12, 1, tzinfo=timezone.utc)


def correction_backtest(spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF, **stored: str | None) -> DataFrame:
    """Corrections built from the clicks before ``cutoff``, tested on the later ones."""
    clicks = Tables.from_dir(spark, data_dir).query_clicks
    earlier = F.coalesce(F.col("click_day") < F.lit(cutoff), F.lit(False))
    b = _build(spark, data_dir, **stored).with_tables(query_clicks=clicks.filter(earlier))
    return demand.correction_backtest(
        hist.click_history_clean(clicks.filter(~earlier)), b.catalogue, b.product_words, b.stop_words,
        b.rightword_set(), b.written(b.built_one_to_one),
    )


def corpus_comparison(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Vocabulary and corrections built from the current catalogue against those of the previous one."""
    new = _build(spark, data_dir, **stored)
    old = new.with_tables(products=new.tables.products_prev)
    entries = [b.written(demand.corpus_entries(b.combined_rightwords, b.built_one_to_one)) for b in (new, old)]
    return demand.corpus_comparison(*entries, new.click_history)


# ---------------------------------------------------------------- publication
def variants_with_properties(spark: SparkSession, data_dir: str, **stored: str | None) -> DataFrame:
    """Word and phrase tokens with their chosen variants and assembled properties."""
    b = _build(spark, data_dir, **stored)
    words = b.word_variants_with_properties.select(
        "l1_name", F.lit("word").alias("kind"), "variant", "token", "score", "is_identity",
        "categories", "entities", "synonyms", "is_additional", F.lit("w2r").alias("source"),
    )
    phrases = b.phrase_variants_with_properties.select(
        "l1_name", F.lit("phrase").alias("kind"), F.col("variant_key").alias("variant"), F.col("phrase").alias("token"),
        F.lit(None).cast("double").alias("score"), (F.col("variant_key") == F.col("phrase")).alias("is_identity"),
        "categories", "entities", "synonyms", "is_additional", "source",
    )
    return words.unionByName(phrases)


def export_word_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None, **stored: str | None) -> DataFrame:
    """Write the seven word-corpus views as JSON and CSV; one row per view with rows read back."""
    out = out_dir or new_run_dir(spark, "export_word_corpus")
    b = _build(spark, data_dir, **stored)
    views = ex.word_corpus_views(b.written(b.word_variants_with_properties))
    paths = ex.write_views(views, out)
    rows = [(name, paths[name], spark.read.json(os.path.join(paths[name], "json")).count()) for name in views]
    return spark.createDataFrame(rows, "view string, path string, rows bigint")


def corpus_tables(b: CorpusBuild) -> dict[str, DataFrame]:
    """The published corpora, each keyed by vertical."""
    return {
        "word_r2x": b.word_corpus_r2x,
        "word_properties": b.word_variants_with_properties,
        "word_w2r": b.combined_rightwords.select("l1_name", F.col("rightword").alias("word")).join(
            b.word_corpus_w2r, F.col("word") == F.col("rightword")
        ).drop("word"),
        "phrase_corpus": b.export_phrase_corpus,
        "entity_corpus": b.export_entity_corpus,
        "numeric_corpus": b.export_numeric_corpus,
    }


EMBEDDED_DATABASE = "jdbc:derby:memory:catalexis_corpus;create=true"
EMBEDDED_DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _target(spark: SparkSession, url: str | None, properties: dict[str, str] | None) -> tuple[str, dict[str, str]]:
    """The database to publish to; a local session without one gets an embedded database in its own process."""
    if url:
        return url, properties or {}
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("publishing from a cluster needs the JDBC address of a database that every executor reaches")
    return EMBEDDED_DATABASE, {**EMBEDDED_DRIVER, **(properties or {})}


def _publish(df: DataFrame, table: str, url: str | None, properties: dict[str, str] | None) -> None:
    url, properties = _target(df.sparkSession, url, properties)
    ex.write_jdbc(df, url, table, properties)


def corpus_publish_relational(
    spark: SparkSession, data_dir: str, url: str | None = None, properties: dict[str, str] | None = None,
    **stored: str | None,
) -> DataFrame:
    """Publish the word, phrase, entity and numeric corpora to relational tables and count them back.

    ``url`` is a JDBC address reachable from every executor. On a local session
    an embedded in-memory Derby database inside this process can stand in.
    """
    url, properties = _target(spark, url, properties)
    b = _build(spark, data_dir, **stored)
    rows = []
    for name, df in corpus_tables(b).items():
        table = f"CORPUS_{name.upper()}"
        ex.write_jdbc(df, url, table, properties)
        rows.append((name, table, ex.read_jdbc(spark, url, table, properties).count()))
    return spark.createDataFrame(rows, "corpus string, table_name string, rows bigint")


def _per_vertical(table: DataFrame, corpus: str) -> DataFrame:
    return table.groupBy("l1_name").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(corpus).alias("corpus"), "l1_name", "rows")


def corpus_click_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF, store: str | None = None
) -> DataFrame:
    """Build all corpora from the clicks loaded before ``cutoff``, then refresh them with all clicks.

    The second build reads every stored table that clicks don't change and builds
    only the rest, as a later run over the same ``store`` would. Returns the rows of
    each corpus per vertical, and whether it was kept (``reused``).
    """
    store = store or new_run_dir(spark, "corpora")
    clicks = Tables.from_dir(spark, data_dir).query_clicks
    earlier = _build(spark, data_dir, store=store).with_clicks(clicks.filter(F.col("loaded_at") < F.lit(cutoff)))
    earlier.published_corpora()
    refreshed = earlier.with_clicks(clicks).published_corpora()
    return reduce(DataFrame.unionByName, [
        _per_vertical(table, name).withColumn("reused", F.lit(name in CorpusBuild.WITHOUT_CLICKS)) for name, table in refreshed.items()
    ])


def corpus_merge_options(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """What each optional merge would change: entries added, removed and changed, per corpus and vertical.

    All builds share the tables in ``store`` that the option leaves alone. Queries
    belong to no vertical.
    """
    store = store or new_run_dir(spark, "merge_options")
    plain = _build(spark, data_dir, store=store)
    # Each table is written as soon as it is declared: one plan over all builds would
    # hold the small sides of all their joins in memory at once.
    now: dict[str, DataFrame] = {}
    reports = []
    for option, corpora in MERGE_OPTIONS.items():
        merged = CorpusBuild(spark, plain.tables, replace(plain.settings, **{option: True}), store=store)
        for corpus, entries in corpora.items():
            if corpus not in now:
                now[corpus] = plain.written(entries(plain))
            changes = demand.changed_entries(now[corpus], plain.written(entries(merged)))
            reports.append(plain.written(changes.select(F.lit(option).alias("option"), F.lit(corpus).alias("corpus"), "*")))
    return reduce(DataFrame.unionByName, reports)


def _entries(table: DataFrame, key: F.Column, *values: str) -> DataFrame:
    vertical = F.col("l1_name") if "l1_name" in table.columns else F.lit(None).cast("string").alias("l1_name")
    return table.select(vertical, key.alias("entry"), F.to_json(F.struct(*values)).alias("value"))


def _corrections(b: CorpusBuild) -> DataFrame:
    return _entries(b.built_one_to_one, F.col("wrongword"), "rightword")


#: The settings that merge more into a corpus, and the corpora that each changes.
MERGE_OPTIONS = {
    "merge_phonetic_variants": {
        "word_variants": lambda b: _entries(b.clean_variants, F.concat_ws(">", "wrongword", "rightword"), "rightword"),
        "corrections": _corrections,
    },
    "merge_collection_phrases": {
        "phrases": lambda b: _entries(b.merged_phrases, F.col("phrase_key"), "phrase", "support", "categories"),
        "corrections": _corrections,
    },
    "only_filtered_splits": {
        "queries": lambda b: _entries(b.spell_check_queries, F.col("normalised"), "corrected"),
    },
}


def corpus_build_by_vertical(spark: SparkSession, data_dir: str, out_dir: str | None = None, **stored: str | None) -> DataFrame:
    """Build every corpus in one plan keyed by vertical and write each partitioned by ``l1_name``.

    Returns one row per (corpus, vertical) with the rows written, read back
    from the partitioned output.
    """
    out = out_dir or new_run_dir(spark, "corpus_build_by_vertical")
    b = _build(spark, data_dir, **stored)
    tables = {
        **corpus_tables(b),
        "rightwords": b.combined_rightwords,
        "phrases": b.merged_phrases,
        "corrections": b.built_one_to_one,
        "token_properties": b.token_properties,
    }
    counts = None
    for name, df in tables.items():
        path = os.path.join(out, name)
        ex.write_parquet(df, path, partition_by=["l1_name"])
        c = spark.read.parquet(path).groupBy("l1_name").count().select(
            F.lit(name).alias("corpus"), "l1_name", F.col("count").alias("rows")
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts
