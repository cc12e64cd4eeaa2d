"""The corpus build as one lazy graph of DataFrames.

``CorpusBuild`` wires the operators together the way the nightly build runs
them: catalogue -> vocabulary -> phrases -> entities -> synonyms -> splits ->
variants -> scoring -> exports. Each stage is a cached property, so a job that
asks for a late table reuses the same upstream DataFrames (and Spark reuses
their shuffles) instead of re-declaring them.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalexis.functions.phonetic import table_transliterator
from catalexis.functions.text import clean_entry, normalise, tokens
from catalexis.operators import catalogue as cat
from catalexis.operators import entities as ent
from catalexis.operators import export as ex
from catalexis.operators import history as hist
from catalexis.operators import misspellings as mis
from catalexis.operators import phrase_variants as pv
from catalexis.operators import phrases as ph
from catalexis.operators import scoring as sc
from catalexis.operators import segmentation as seg
from catalexis.operators import spellcheck as chk
from catalexis.operators import splitting as spl
from catalexis.operators import synonyms as syn
from catalexis.operators import variants as var
from catalexis.operators import vocabulary as voc
from catalexis.operators.ipa import usable_cache
from catalexis.sources.catalogue import category_entries, clean_rows, placed_texts, product_texts, read_ingested, verticals
from catalexis.sources.lists import list_entries, mapping
from catalexis.session import new_run_dir
from catalexis.sources.records import note, noted
from catalexis.sources.tables import Tables


@dataclass
class Settings:
    """Thresholds of the build; defaults are the production values."""

    max_rightword_length: int = 17
    min_product_count: int = 30
    min_product_count_for_known_words: int = 500
    min_category_percentage: float = 1.0
    max_categories: int = 1000
    phrase_min_product_count: int = 5
    next_best_fraction: float = 0.5
    phrase_min_tokens: int = 2
    phrase_max_tokens: int = 4
    min_entities_coverage: float = 0.9973
    min_count_for_brand_significance: int = 10
    max_similar_items: int = 1
    splitword_products_threshold: int = 20
    single_character_products_threshold: int = 1000
    min_query_clicks_confidence: int = 5
    max_query_length: int = 3
    min_token_count: int = 0
    ipa_budget: int = 15000
    weights: tuple[float, float, float] = (0.25, 0.25, 0.5)
    phonetic_similarity_threshold: float = 0.85
    filters: list[str] = field(default_factory=lambda: ["colour", "material", "pattern", "gender"])
    # Optional merges: sound-alike variants into the word variants, runs of brand
    # collection words into the phrases, and only splits that keep brands whole and
    # stay within a category for correcting queries and narrowing categories.
    merge_phonetic_variants: bool = False
    merge_collection_phrases: bool = False
    only_filtered_splits: bool = False
    # Write hub tables (read by many later stages) to the shared checkpoint
    # folder: each is computed once and later plans stay small.
    materialise: bool = True


class CorpusBuild:
    """All corpus tables of one catalogue snapshot, declared lazily.

    ``ingested`` names the catalogue that ``catalogue_ingest`` wrote, which is
    then read instead of the raw one. ``store`` names a folder for this one
    catalogue and its settings, where jobs share the tables they have built. Builds
    over other clicks or with other optional merges may use the same folder: they
    keep their own copies of the tables that these change.
    """

    #: Corpora that clicks don't change.
    WITHOUT_CLICKS = ("entity", "numeric")

    def __init__(
        self, spark: SparkSession, tables: Tables, settings: Settings | None = None,
        ingested: str | None = None, store: str | None = None,
    ):
        self.spark = spark
        self.tables = tables
        self.settings = settings or Settings()
        self.ingested = ingested
        self.store = store
        #: What sets this build's copy of a stored table apart from others, by what the table depends on.
        self.marks = {
            "phonetic": "phonetic" * self.settings.merge_phonetic_variants,
            "phrases": "collection" * self.settings.merge_collection_phrases,
            "splits": "filtered" * self.settings.only_filtered_splits,
        }

    @classmethod
    def from_dir(cls, spark: SparkSession, path: str, settings: Settings | None = None, **stored: str | None) -> "CorpusBuild":
        return cls(spark, Tables.from_dir(spark, path), settings, **stored)

    def with_tables(self, **frames: DataFrame) -> "CorpusBuild":
        """A build with the same settings over other inputs in place of some of these; the same clicks are summed once."""
        build = CorpusBuild(self.spark, Tables(self.spark, {**self.tables.frames, **frames}), self.settings)
        if "query_clicks" not in frames:
            build.click_history = self.click_history
        return build

    def with_clicks(self, clicks: DataFrame) -> "CorpusBuild":
        """The same build over other clicks; in a store these are told apart by when the last one was loaded."""
        last = clicks.agg(F.max("loaded_at").cast("string")).first()[0]
        build = CorpusBuild(self.spark, Tables(self.spark, {**self.tables.frames, "query_clicks": clicks}), self.settings, self.ingested, self.store)
        build.marks["clicks"] = "clicks-" + re.sub(r"\D", "", last or "none")
        return build

    def written(self, df: DataFrame) -> DataFrame:
        """``df`` written once as Parquet to the shared folder and read back.

        This cuts its lineage (a lost executor never recomputes upstream
        stages) and, unlike a row checkpoint, later readers get column pruning
        and filter pushdown on the written table.
        """
        path = new_run_dir(self.spark, "table")
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def _hub(self, name: str, declare: Callable[[], DataFrame], *depends: str) -> DataFrame:
        """A table many stages read, written once.

        ``depends`` says what besides the catalogue changes it: clicks, phonetic, phrases or splits.

        With a ``store``, a table that an earlier job of this build finished
        there is read as it is, and nothing it depends on is declared at all.
        """
        if not self.settings.materialise:
            return declare()
        if self.store is None:
            return self.written(declare())
        name = "-".join([name, *filter(None, (self.marks.get(d) for d in depends))])
        record = os.path.join(self.store, "finished", name)
        for found in noted(self.spark, record, "path string"):
            return self.spark.read.parquet(found["path"])
        path = os.path.join(self.store, f"{name}-{uuid.uuid4().hex[:12]}")
        declare().write.mode("errorifexists").parquet(path)
        note(self.spark, record, "path string", path)
        return self.spark.read.parquet(path)

    # ----------------------------------------------------------------- inputs
    @cached_property
    def catalogue(self) -> DataFrame:
        """The ingested catalogue if there is one, else the raw rows, cleaned as they are read."""
        return read_ingested(self.spark, self.ingested) if self.ingested else clean_rows(self.tables.products)

    @cached_property
    def previous_catalogue(self) -> DataFrame:
        return clean_rows(self.tables.products_prev)

    @cached_property
    def category_sets(self) -> DataFrame:
        """The distinct sets of categories that products have, for readers of names alone."""
        return self._hub("category_sets", lambda: self.catalogue.select("l1_name", "categories").distinct().select(
            F.lit(None).cast("bigint").alias("product_id"), "*"
        ))

    @cached_property
    def verticals(self) -> DataFrame:
        return verticals(self.category_sets)

    def word_list(self, name: str) -> DataFrame:
        return list_entries(self.tables.word_lists, name)

    @cached_property
    def stop_words(self) -> DataFrame:
        return self.word_list("stop_words")

    @cached_property
    def static_words(self) -> DataFrame:
        return self.word_list("static_words")

    @cached_property
    def incorrect_words(self) -> DataFrame:
        return self.word_list("incorrect_words")

    @cached_property
    def non_category_words(self) -> DataFrame:
        return self.word_list("non_category_words")

    @cached_property
    def static_phrases(self) -> DataFrame:
        return self.word_list("static_phrases")

    @cached_property
    def lemma_pairs(self) -> DataFrame:
        return mapping(self.tables.term_mappings, "lemma")

    # -------------------------------------------------------------- catalogue
    @cached_property
    def category_counts(self) -> DataFrame:
        return cat.category_counts(self.catalogue)

    @cached_property
    def brand_list(self) -> DataFrame:
        return self._hub("brand_list", lambda: cat.brand_list(self.catalogue))

    @cached_property
    def transposed(self) -> DataFrame:
        return cat.transpose_attributes(self.catalogue)

    @cached_property
    def transposed_numeric(self) -> DataFrame:
        return cat.transpose_numeric(self.catalogue)

    @cached_property
    def hard_filter_value_counts(self) -> DataFrame:
        return cat.hard_filter_value_counts(self.catalogue, self.settings.filters)

    @cached_property
    def exploded_words(self) -> DataFrame:
        return voc.exploded_attribute_words(self.transposed)

    @cached_property
    def product_texts(self) -> DataFrame:
        """The catalogue's texts as tokens, cut once for all counts of words and phrases."""
        return self._hub("product_texts", lambda: product_texts(self.catalogue))

    @cached_property
    def placed_words(self) -> DataFrame:
        return voc.placed_words(placed_texts(self.product_texts))

    # ------------------------------------------------------------- vocabulary
    @cached_property
    def raw_rightwords(self) -> DataFrame:
        return voc.raw_rightwords(self.product_texts, self.tables.word_vectors)

    @cached_property
    def rightwords(self) -> DataFrame:
        s = self.settings
        return self._hub("rightwords", lambda: voc.rightwords(
            self.raw_rightwords,
            self.product_texts,
            self.tables.word_vectors,
            self.static_words,
            self.incorrect_words,
            self.non_category_words,
            voc.word_category_support(self.product_texts),
            max_rightword_length=s.max_rightword_length,
            min_product_count=s.min_product_count,
            min_product_count_for_known_words=s.min_product_count_for_known_words,
            min_category_percentage=s.min_category_percentage,
            max_categories=s.max_categories,
        ))

    @cached_property
    def brand_collection_words(self) -> DataFrame:
        return voc.brand_collection_words(self.product_texts, self.rightwords, self.incorrect_words)

    @cached_property
    def brand_collection_phrases(self) -> DataFrame:
        return voc.brand_collection_phrases(self.catalogue, self.brand_collection_words)

    @cached_property
    def combined_rightwords(self) -> DataFrame:
        return self._hub("combined_rightwords", lambda: voc.combined_rightwords(
            self.static_words, self.verticals, self.rightwords, self.brand_collection_words
        ))

    @cached_property
    def plural_mappings(self) -> DataFrame:
        return self._hub("plural_mappings", lambda: voc.plural_mappings(self.combined_rightwords, self.lemma_pairs, self.category_sets))

    @cached_property
    def category_tokens(self) -> DataFrame:
        return voc.category_tokens(self.category_sets)

    def rightword_set(self) -> DataFrame:
        return self.combined_rightwords.select("l1_name", "rightword")

    # ---------------------------------------------------------------- phrases
    @cached_property
    def phrase_metadata(self) -> DataFrame:
        return self._hub("phrase_metadata", lambda: ph.phrase_metadata(placed_texts(self.product_texts), self.settings.filters))

    @cached_property
    def attribute_phrases(self) -> DataFrame:
        s = self.settings
        return ph.attribute_phrases(
            self.phrase_metadata, self.non_category_words, s.phrase_min_product_count,
            s.next_best_fraction, s.phrase_min_tokens, s.phrase_max_tokens,
        )

    @cached_property
    def entity_words(self) -> DataFrame:
        return self.tables.term_mappings.filter(F.col("list_name") == "entity_word").select(
            clean_entry("word").alias("word"), F.col("target")
        ).filter(F.col("word").isNotNull() & F.col("target").isNotNull()).distinct()

    @cached_property
    def category_words(self) -> DataFrame:
        return ph.category_words(self.category_sets, self.plural_mappings)

    @cached_property
    def _derived(self) -> tuple[DataFrame, DataFrame]:
        s = self.settings
        return ph.derived_phrases(
            self.placed_words, self.rightwords, self.static_words, self.entity_words,
            self.category_words, self.phrase_metadata, s.min_entities_coverage, self.word_entities,
        )

    @cached_property
    def derived_phrases(self) -> DataFrame:
        return self._hub("derived_phrases", lambda: self._derived[0])

    @property
    def derived_phrase_entities(self) -> DataFrame:
        return self._derived[1]

    @cached_property
    def combined_phrases(self) -> DataFrame:
        return ph.combined_phrases(
            self.derived_phrases, self.attribute_phrases, self.static_phrases, self.verticals,
            self.brand_collection_phrases if self.settings.merge_collection_phrases else None,
        )

    @cached_property
    def merged_phrases(self) -> DataFrame:
        return self._hub("merged_phrases", lambda: ph.merge_phrase_keys(self.combined_phrases), "phrases")

    # --------------------------------------------------------------- entities
    @cached_property
    def word_entities(self) -> DataFrame:
        return self._hub("word_entities", lambda: ent.word_entities(self.placed_words, self.combined_rightwords))

    @cached_property
    def entity_corpus_combined(self) -> DataFrame:
        return self._hub("entity_corpus_combined", lambda: ent.entity_corpus_combined(
            self.word_entities, self.derived_phrase_entities, self.attribute_phrases
        ))

    @cached_property
    def entity_corpus(self) -> DataFrame:
        return self._hub("entity_corpus", lambda: ent.entity_corpus(
            self.entity_corpus_combined, self.combined_rightwords, self.merged_phrases, self.plural_mappings,
            mapping(self.tables.term_mappings, "external_synonym"),
        ), "phrases")

    @cached_property
    def token_entities(self) -> DataFrame:
        return ent.roll_up(self.entity_corpus)

    @cached_property
    def numeric_ranges(self) -> DataFrame:
        return ent.numeric_ranges(self.transposed_numeric)

    @cached_property
    def category_links(self) -> DataFrame:
        """Which L1L2 categories each L1L3 category occurs under, from the sets of categories."""
        # The sets have no products. One stand-in for all will do, as nothing here depends on their number.
        return cat.l1l3_to_l1l2(self.category_sets.withColumn("product_id", F.lit(0))).select("l1l3", "l1l2")

    @cached_property
    def category_names(self) -> DataFrame:
        e = category_entries(self.category_sets).filter(F.col("l3").isNotNull())
        return e.select("l1_name", F.col("l1l3").alias("category"), normalise("l3").alias("name")).distinct()

    @cached_property
    def refined_words(self) -> DataFrame:
        return ent.refine_categories(
            self.combined_rightwords, "rightword", self.category_names, self.plural_mappings,
            self.chosen_splits, self.user_split_words, self.category_links,
        )

    @cached_property
    def refined_phrases(self) -> DataFrame:
        return ent.refine_categories(
            self.merged_phrases, "phrase", self.category_names, self.plural_mappings,
            self.chosen_splits, self.user_split_words, self.category_links,
        )

    # --------------------------------------------------------------- synonyms
    @cached_property
    def brand_family_synonyms(self) -> DataFrame:
        return syn.brand_family_synonyms(self.brand_list, self.settings.min_count_for_brand_significance)

    @cached_property
    def similar_words(self) -> DataFrame:
        return self._hub("similar_words", lambda: syn.similar_words(self.rightwords, self.settings.max_similar_items))

    @cached_property
    def similar_words_approx(self) -> DataFrame:
        return syn.similar_words_approx(self.rightwords)

    @cached_property
    def outside_word_synonyms(self) -> DataFrame:
        return syn.outside_word_synonyms(self.rightwords, self.tables.word_vectors)

    @cached_property
    def category_synonyms(self) -> DataFrame:
        return syn.category_synonyms(self.similar_words, self.category_tokens)

    @cached_property
    def product_category_words(self) -> DataFrame:
        e = category_entries(self.catalogue).filter(F.col("l3").isNotNull())
        return e.select("l1_name", "product_id", F.explode(tokens("l3")).alias("category_word")).distinct()

    @cached_property
    def filtered_category_synonyms(self) -> DataFrame:
        return self._hub("filtered_category_synonyms", lambda: syn.filter_category_synonyms(
            self.category_synonyms, self.plural_mappings, self.placed_words, self.product_category_words
        ))

    @cached_property
    def colour_synonyms(self) -> DataFrame:
        return syn.colour_synonyms(self.tables.colour_thesaurus, self.combined_rightwords, self.lemma_pairs)

    def synonym_sources(self) -> list[tuple[str, DataFrame]]:
        tm = self.tables.term_mappings

        def listed(name: str, flip: bool = False) -> DataFrame:
            m = mapping(tm, name)
            a, b = ("target", "word") if flip else ("word", "target")
            return m.select(F.col(a).alias("token"), F.col(b).alias("synonym"))

        plur = self.plural_mappings.filter(~F.col("is_category"))
        return [
            ("l1_synonym", listed("l1_synonym", flip=True)),
            ("category", self.filtered_category_synonyms.select("l1_name", F.col("category_word").alias("token"), F.col("word").alias("synonym"))),
            ("brand_family", self.brand_family_synonyms.select(F.col("parent").alias("token"), F.col("child").alias("synonym"))),
            ("colour", self.colour_synonyms.select("l1_name", F.col("colour").alias("token"), "synonym")),
            ("attribute", self.external_variants.filter(F.col("kind") == "existing").select("l1_name", F.col("target").alias("token"), F.col("wrongword").alias("synonym"))),
            ("non_category_plural", plur.select("l1_name", F.col("singular").alias("token"), F.col("plural").alias("synonym"))),
            ("uk_us", listed("uk_us")),
            ("external", listed("external_synonym")),
            ("same_attribute_value", listed("same_attribute_value")),
        ]

    @cached_property
    def token_properties(self) -> DataFrame:
        return self._hub("token_properties", self._token_properties, "clicks", "phrases", "splits")

    def _token_properties(self) -> DataFrame:
        words = self.refined_words.select(
            "l1_name", F.col("rightword").alias("token"), F.lit("word").alias("kind"), F.col("refined_categories").alias("categories")
        )
        phrases = self.refined_phrases.select(
            "l1_name", F.col("phrase").alias("token"), F.lit("phrase").alias("kind"), F.col("refined_categories").alias("categories")
        )
        # Read for the tokens, their synonyms and the additional tokens alike.
        refined = self._hub("refined_tokens", lambda: words.unionByName(phrases), "clicks", "phrases", "splits")
        return syn.token_properties(
            refined, self.token_entities.select("l1_name", "token", "entities"), self.synonym_sources()
        )

    # ----------------------------------------------------------------- splits
    @cached_property
    def split_candidates(self) -> DataFrame:
        s = self.settings
        return self._hub("split_candidates", lambda: spl.split_candidates(
            self.combined_rightwords, self.stop_words, s.splitword_products_threshold, s.single_character_products_threshold
        ))

    @cached_property
    def split_words(self) -> DataFrame:
        return spl.split_words(self.split_candidates)

    @cached_property
    def filtered_splits(self) -> DataFrame:
        return spl.filter_splits(self.split_words, self.brand_list, self.combined_rightwords)

    @property
    def chosen_splits(self) -> DataFrame:
        """The splits that later stages use."""
        return self.filtered_splits if self.settings.only_filtered_splits else self.split_words

    @cached_property
    def click_history(self) -> DataFrame:
        return self._hub("click_history", lambda: hist.click_history_clean(self.tables.query_clicks), "clicks")

    @cached_property
    def right_queries(self) -> DataFrame:
        return spl.right_queries(
            self.click_history, self.catalogue, self.combined_rightwords, self.settings.min_query_clicks_confidence
        )

    @cached_property
    def user_split_words(self) -> DataFrame:
        return self._hub("user_split_words", lambda: spl.user_split_words(self.right_queries, self.merged_phrases, self.combined_rightwords), "clicks", "phrases")

    @cached_property
    def splitter_vocab(self) -> DataFrame:
        return spl.splitter_vocab(self.word_list("splitter_vocabulary"), self.combined_rightwords)

    @cached_property
    def compound_splits(self) -> DataFrame:
        s = self.settings
        vocabulary = self.written(self.splitter_vocab)
        costs = seg.part_costs(vocabulary, s.splitword_products_threshold, s.single_character_products_threshold)
        return seg.query_compound_splits(self.click_history, vocabulary, self.written(costs))

    # --------------------------------------------------------------- variants
    @cached_property
    def external_variants(self) -> DataFrame:
        curated = mapping(self.tables.term_mappings, var.EXTERNAL_LISTS, collapse_spaces=True, keep_list_name=True)
        return self._hub(
            "external_variants", lambda: var.external_variants(curated, self.combined_rightwords, self.merged_phrases), "phrases"
        )

    @cached_property
    def spell_variants(self) -> DataFrame:
        return var.spell_variants(self.combined_rightwords)

    @cached_property
    def lemma_variants(self) -> DataFrame:
        return var.lemma_variants(self.combined_rightwords, self.lemma_pairs)

    @cached_property
    def combined_word_variants(self) -> DataFrame:
        ext = self.external_variants.filter(F.col("kind") == "word")
        phonetic = self.phonetic_variants if self.settings.merge_phonetic_variants else None
        return self._hub(
            "combined_word_variants", lambda: var.combined_word_variants(ext, self.spell_variants, self.lemma_variants, phonetic), "phonetic", "phrases"
        )

    @cached_property
    def clean_variants(self) -> DataFrame:
        phrases = self.external_variants.filter(F.col("kind") == "phrase")
        return var.clean_variants(self.combined_word_variants, phrases, self.plural_mappings)

    @cached_property
    def transliterate(self) -> Callable[[Column], Column]:
        """Gives words without a stored phonetic form one by the curated sound rules."""
        return table_transliterator(self.tables.sound_rules)

    def phonetic_forms(self, words: DataFrame) -> DataFrame:
        """(word, ipa) for distinct ``words``: the stored cache first, else the transliterator."""
        lookup = usable_cache(self.tables.ipa_cache)
        w = words.select("word").filter(F.col("word").isNotNull()).distinct()
        return w.join(lookup, "word", "left").select(
            "word", F.coalesce("ipa_transliteration", self.transliterate(F.col("word"))).alias("ipa")
        )

    @cached_property
    def phonetic_variants(self) -> DataFrame:
        cands = var.phonetic_candidates(self.combined_rightwords)
        words = cands.select(F.col("wrongword").alias("word")).unionByName(cands.select(F.col("rightword").alias("word")))
        return var.phonetic_variants(
            self.combined_rightwords, self.phonetic_forms(words), self.settings.phonetic_similarity_threshold
        )

    @cached_property
    def typed_misspellings(self) -> DataFrame:
        typed = mis.typed_words(self.click_history, self.catalogue, self.rightword_set(), self.stop_words)
        return mis.typed_misspellings(self.written(typed), self.rightword_set(), self.product_words)

    # ---------------------------------------------------------------- scoring
    @cached_property
    def product_words(self) -> DataFrame:
        return self._hub("product_words", lambda: voc.product_words(self.product_texts).select("product_id", "word").distinct())

    def enrich_in_memory(self, pairs: DataFrame) -> DataFrame:
        """Both phonetic columns without writing a cache (cache first, transliterator for misses)."""
        words = pairs.select(F.col("rightword").alias("word")).unionByName(pairs.select(F.col("wrongword").alias("word")))
        forms = self.phonetic_forms(words)
        return pairs.join(
            forms.select(F.col("word").alias("rightword"), F.col("ipa").alias("ipa_rightword")), "rightword", "left"
        ).join(forms.select(F.col("word").alias("wrongword"), F.col("ipa").alias("ipa_wrongword")), "wrongword", "left")

    @cached_property
    def edit_similarity(self) -> DataFrame:
        return sc.edit_similarity(self.enrich_in_memory(self.tables.w2r_pairs))

    @cached_property
    def history_precision(self) -> DataFrame:
        s = self.settings
        return sc.history_precision(
            self.click_history, self.product_words, self.tables.w2r_pairs, s.max_query_length, s.min_token_count
        )

    @cached_property
    def final_score(self) -> DataFrame:
        return sc.final_score(self.edit_similarity, self.history_precision, self.settings.weights)

    @cached_property
    def final_one_to_one(self) -> DataFrame:
        return self._hub("final_one_to_one", lambda: sc.one_to_one(self.final_score), "clicks")

    @cached_property
    def correction_candidates(self) -> DataFrame:
        """This build's word variants and the given correction pairs of each vertical's words, cleaned."""
        words = self.rightword_set()
        given = self.tables.w2r_pairs.select(
            clean_entry("wrongword").alias("wrongword"), clean_entry("rightword").alias("rightword")
        ).filter(F.col("wrongword").isNotNull()).distinct().join(words, "rightword").join(
            words.withColumnRenamed("rightword", "wrongword"), ["l1_name", "wrongword"], "left_anti"
        )
        pairs = self.combined_word_variants.select("l1_name", "wrongword", "rightword").unionByName(given).distinct()
        phrases = self.external_variants.filter(F.col("kind") == "phrase")
        return var.clean_variants(pairs, phrases, self.plural_mappings)

    @cached_property
    def built_scores(self) -> DataFrame:
        """Scores of the correction candidates, per vertical."""
        s = self.settings
        enriched = self._hub("correction_candidates", lambda: self.enrich_in_memory(self.correction_candidates), "phonetic", "phrases")
        pairs = enriched.select("l1_name", "wrongword", "rightword")
        sims = sc.edit_similarity(enriched.select("wrongword", "rightword", "ipa_wrongword", "ipa_rightword"))
        sims = pairs.select("l1_name", "wrongword", "rightword").join(sims, ["wrongword", "rightword"])
        hp = sc.history_precision(self.click_history, self.product_words, pairs, s.max_query_length, s.min_token_count)
        hp = pairs.select("l1_name", "wrongword", "rightword").join(hp, ["wrongword", "rightword"])
        return sc.final_score(sims, hp, s.weights, keys=("l1_name",))

    @cached_property
    def built_one_to_one(self) -> DataFrame:
        return sc.one_to_one(self.built_scores, keys=("l1_name",))

    # ------------------------------------------------------------ spell check
    @cached_property
    def normalised_queries(self) -> DataFrame:
        return chk.normalise_text(self.tables.query_clicks, "query")

    @cached_property
    def correction_dictionary(self) -> DataFrame:
        return self._hub("correction_dictionary", lambda: chk.correction_dictionary(
            self.user_split_words, self.chosen_splits, self.combined_rightwords, self.final_one_to_one
        ), "clicks", "phrases", "splits")

    @cached_property
    def spell_check_queries(self) -> DataFrame:
        return chk.spell_check(self.normalised_queries.select("normalised").distinct(), self.correction_dictionary)

    @cached_property
    def spell_check_trace(self) -> DataFrame:
        return chk.spell_check_trace(self.normalised_queries.select("normalised").distinct(), self.correction_dictionary)

    @cached_property
    def vocabulary_coverage(self) -> DataFrame:
        return chk.vocabulary_coverage(self.click_history, self.catalogue, self.spell_check_trace)

    # -------------------------------------------------------- phrase variants
    @cached_property
    def phrase_key_variants(self) -> DataFrame:
        texts = self.merged_phrases.select(normalise("phrase").alias("normalised")).filter(F.col("normalised") != "").distinct()
        corrected = chk.spell_check(texts, self.correction_dictionary)
        return pv.phrase_key_variants(self.merged_phrases, corrected)

    @cached_property
    def inflected_phrases(self) -> DataFrame:
        return pv.inflected_phrases(self.combined_phrases, self.static_words, self.plural_mappings)

    @cached_property
    def plural_permutations(self) -> DataFrame:
        return pv.plural_permutations(self.merged_phrases, self.stop_words, self.plural_mappings)

    @cached_property
    def brand_chunks(self) -> DataFrame:
        return pv.brand_chunks(self.brand_list, self.stop_words, self.combined_rightwords)

    @cached_property
    def brand_acronyms(self) -> DataFrame:
        return pv.brand_acronyms(self.brand_list, mapping(self.tables.term_mappings, "brand_acronym"))

    @cached_property
    def combined_phrase_variants(self) -> DataFrame:
        return self._hub("combined_phrase_variants", lambda: pv.combined_phrase_variants(
            self.brand_chunks, self.brand_acronyms, self.brand_list,
            self.external_variants.filter(F.col("kind") == "phrase"),
            self.plural_permutations, self.phrase_key_variants, self.inflected_phrases,
        ), "clicks", "phrases", "splits")

    # ---------------------------------------------------------------- exports
    @cached_property
    def word_corpus_w2r(self) -> DataFrame:
        return ex.word_corpus_w2r(self.final_one_to_one, self.combined_rightwords)

    @cached_property
    def word_corpus_r2x(self) -> DataFrame:
        return ex.word_corpus_r2x(self.final_one_to_one, self.combined_rightwords)

    @cached_property
    def word_variants_with_properties(self) -> DataFrame:
        words = self.token_properties.filter(F.col("kind") == "word")
        return ex.word_variants_with_properties(self.final_one_to_one, words)

    @cached_property
    def phrase_variants_with_properties(self) -> DataFrame:
        phrases = self.token_properties.filter(F.col("kind") == "phrase")
        return ex.phrase_variants_with_properties(self.combined_phrase_variants, phrases)

    @cached_property
    def export_phrase_corpus(self) -> DataFrame:
        return ex.export_phrase_corpus(self.combined_phrase_variants, self.merged_phrases)

    @cached_property
    def export_entity_corpus(self) -> DataFrame:
        return ex.export_entity_corpus(self.entity_corpus_combined)

    @cached_property
    def export_numeric_corpus(self) -> DataFrame:
        return ex.export_numeric_corpus(self.numeric_ranges)

    def published_corpora(self) -> dict[str, DataFrame]:
        """The corpora that search reads, each stored once."""
        corpora = {
            "word": lambda: self.word_corpus_r2x,
            "correction": lambda: self.built_one_to_one,
            "phrase": lambda: self.export_phrase_corpus,
            "entity": lambda: self.export_entity_corpus,
            "numeric": lambda: self.export_numeric_corpus,
        }
        return {
            name: self._hub(f"corpus_{name}", table, *([] if name in self.WITHOUT_CLICKS else ["clicks"]), "phonetic", "phrases", "splits")
            for name, table in corpora.items()
        }
