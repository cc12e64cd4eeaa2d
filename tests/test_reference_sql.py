"""Queries whose result is fully specified, compared with DuckDB reference SQL.

Each query runs on the small tables and on the odd tables (nulls, repeated
rows, repeated keys, padded and mixed-case strings).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from catalexis.operators import catalogue as cat
from catalexis.operators import demand
from catalexis.operators import entities as ent
from catalexis.operators import history as hist
from catalexis.operators import index_store
from catalexis.operators import ipa
from catalexis.operators import phrase_variants as pv
from catalexis.operators import phrases as ph
from catalexis.operators import scoring as sco
from catalexis.operators import spellcheck as chk
from catalexis.operators import splitting as spl
from catalexis.operators import synonyms as syn
from catalexis.operators import vocabulary as voc
from catalexis.plans import jobs
from tests.compare import assert_same_rows

CASES = {
    "catalogue_ingest": (jobs.catalogue_ingest, cat.CATALOGUE_INGEST_SQL),
    "catalogue_vertical_scan": (jobs.catalogue_vertical_scan, cat.CATALOGUE_VERTICAL_SCAN_SQL),
    "category_counts": (jobs.category_counts, cat.CATEGORY_COUNTS_SQL),
    "l1l3_to_l1l2_mapping": (jobs.l1l3_to_l1l2_mapping, cat.L1L3_TO_L1L2_SQL),
    "l1l2_to_l1l3_mapping": (jobs.l1l2_to_l1l3_mapping, cat.L1L2_TO_L1L3_SQL),
    "cooccurring_l1l3": (jobs.cooccurring_l1l3, cat.COOCCURRING_L1L3_SQL),
    "hard_filter_value_counts": (jobs.hard_filter_value_counts, cat.HARD_FILTER_VALUE_COUNTS_SQL),
    "open_token_index": (jobs.open_token_index, cat.OPEN_TOKEN_INDEX_SQL),
    "filter_word_index": (jobs.filter_word_index, cat.FILTER_WORD_INDEX_SQL),
    "index_delta": (jobs.index_delta, cat.INDEX_DELTA_SQL),
    "history_categories": (jobs.history_categories, demand.HISTORY_CATEGORIES_SQL),
    "brand_substitutes": (jobs.brand_substitutes, demand.BRAND_SUBSTITUTES_SQL),
    "brand_list": (jobs.brand_list, cat.BRAND_LIST_SQL),
    "special_brands": (jobs.special_brands, cat.SPECIAL_BRANDS_SQL),
    "transpose_attributes": (jobs.transpose_attributes, cat.TRANSPOSE_ATTRIBUTES_SQL),
    "catalogue_quality_gate": (jobs.catalogue_quality_gate, cat.CATALOGUE_QUALITY_GATE_SQL),
    "search_index_refresh": (jobs.search_index_refresh, index_store.SEARCH_INDEX_REFRESH_SQL),
    "catalogue_change_summary": (jobs.catalogue_change_summary, cat.CATALOGUE_CHANGE_SUMMARY_SQL),
    "exploded_attribute_words": (jobs.exploded_attribute_words, voc.EXPLODED_ATTRIBUTE_WORDS_SQL),
    "raw_rightwords": (jobs.raw_rightwords, voc.RAW_RIGHTWORDS_SQL),
    "rightwords": (jobs.rightwords, voc.RIGHTWORDS_SQL),
    "brand_collection_words": (jobs.brand_collection_words, voc.BRAND_COLLECTION_WORDS_SQL),
    "brand_collection_phrases": (jobs.brand_collection_phrases, voc.BRAND_COLLECTION_PHRASES_SQL),
    "combined_rightwords": (jobs.combined_rightwords, voc.COMBINED_RIGHTWORDS_SQL),
    "right_queries": (jobs.right_queries, spl.RIGHT_QUERIES_SQL),
    "plural_mappings": (jobs.plural_mappings, voc.PLURAL_MAPPINGS_SQL),
    "spell_variants": (jobs.spell_variants, voc.SPELL_VARIANTS_SQL),
    "lemma_variants": (jobs.lemma_variants, voc.LEMMA_VARIANTS_SQL),
    "splitter_vocab": (jobs.splitter_vocab, voc.SPLITTER_VOCAB_SQL),
    "combined_word_variants": (jobs.combined_word_variants, voc.COMBINED_WORD_VARIANTS_SQL),
    "split_candidates": (jobs.split_candidates, spl.SPLIT_CANDIDATES_SQL),
    "split_words": (jobs.split_words, spl.SPLIT_WORDS_SQL),
    "filter_splits": (jobs.filter_splits, spl.FILTER_SPLITS_SQL),
    "colour_synonyms": (jobs.colour_synonyms, syn.COLOUR_SYNONYMS_SQL),
    "brand_family_synonyms": (jobs.brand_family_synonyms, syn.BRAND_FAMILY_SYNONYMS_SQL),
    "similar_words": (jobs.similar_words, syn.SIMILAR_WORDS_SQL),
    "category_synonyms": (jobs.category_synonyms, syn.CATEGORY_SYNONYMS_SQL),
    "filter_category_synonyms": (jobs.filter_category_synonyms, syn.FILTER_CATEGORY_SYNONYMS_SQL),
    "attribute_phrases": (jobs.attribute_phrases, ph.ATTRIBUTE_PHRASES_SQL),
    "brand_acronyms": (jobs.brand_acronyms, pv.BRAND_ACRONYMS_SQL),
    "brand_chunks": (jobs.brand_chunks, pv.BRAND_CHUNKS_SQL),
    "phrase_metadata": (jobs.phrase_metadata, ph.PHRASE_METADATA_SQL),
    "transpose_numeric": (jobs.transpose_numeric, cat.TRANSPOSE_NUMERIC_SQL),
    "numeric_ranges": (jobs.numeric_ranges, ent.NUMERIC_RANGES_SQL),
    "export_numeric_corpus": (
        lambda spark, d: jobs.export_numeric_corpus(spark, d).select(
            "l1_name", "category", F.array_sort(F.map_entries("ranges")).alias("ranges"), "n_entities"
        ),
        ent.NUMERIC_CORPUS_ENTRIES_SQL,
    ),
    "history_precision": (jobs.history_precision, sco.HISTORY_PRECISION_SQL),
    "cache_miss_budget": (jobs.cache_miss_budget, ipa.CACHE_MISS_BUDGET_SQL),
    "ipa_cache_rerun": (jobs.ipa_cache_rerun, ipa.IPA_CACHE_RERUN_SQL),
    "enrichment_invariants": (jobs.enrichment_invariants, ipa.ENRICHMENT_INVARIANTS_SQL),
    "normalise_text": (jobs.normalise_text, chk.NORMALISE_TEXT_SQL),
    "click_history_clean": (jobs.click_history_clean, hist.CLICK_HISTORY_SQL),
    "click_history_upsert": (jobs.click_history_upsert, hist.CLICK_HISTORY_SQL),
}

@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, sf_small, odd_dir, name, which):
    job, sql = CASES[name]
    data_dir = sf_small if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), sql, data_dir)
