"""Synonyms: brand families, vector neighbours, category and colour synonyms, token records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalexis.functions.cells import nearest_in_cells
from catalexis.functions.text import clean_entry, tokens
from catalexis.functions.vectors import approximate_top_1, blocked_top_k
from catalexis.operators.catalogue import BRAND_LIST_SQL as _BRAND_LIST
from catalexis.operators.vocabulary import COMBINED_RIGHTWORDS_SQL as _COMBINED
from catalexis.operators.vocabulary import EXPLODED_ATTRIBUTE_WORDS_SQL as _EXPLODED
from catalexis.operators.vocabulary import PLURAL_MAPPINGS_SQL as _PLURALS
from catalexis.operators.vocabulary import RIGHTWORDS_SQL as _RIGHTWORDS
from catalexis.sources.catalogue import CLEAN_CATALOGUE_SQL as _CLEAN
from catalexis.operators.vocabulary import usable_vectors


def brand_family_synonyms(brands: DataFrame, min_support: int = 10) -> DataFrame:
    """A brand with enough support is parent of every brand whose tokens extend its own.

    Each child lists its proper token prefixes, which meet the parents through
    an equi-join; no pair of brands is compared otherwise.
    """
    b = brands.select("brand_key", "support", tokens("brand_key").alias("t"))
    parents = b.filter(F.col("support") >= min_support).select(
        F.array_join("t", " ").alias("prefix"), F.col("brand_key").alias("parent"), F.col("support").alias("parent_support")
    )
    children = b.filter(F.size("t") >= 2).select(
        F.col("brand_key").alias("child"),
        F.col("support").alias("child_support"),
        F.explode(F.expr("transform(sequence(1, size(t) - 1), i -> array_join(slice(t, 1, i), ' '))")).alias("prefix"),
    )
    return (
        children.join(parents, "prefix")
        .filter(F.col("parent") != F.col("child"))
        .select("parent", "child", "parent_support", "child_support")
        .distinct()
    )


def _vector_rows(rightwords: DataFrame) -> DataFrame:
    return usable_vectors(rightwords.select("l1_name", "rightword", F.col("vector")).withColumnRenamed("rightword", "word")).withColumnRenamed(
        "word", "rightword"
    )


def similar_words(rightwords: DataFrame, k: int = 1, group_cols: tuple[str, ...] = ("l1_name",), block_size: int = 2048) -> DataFrame:
    """Each rightword's k nearest other rightwords of its vertical by exact cosine similarity."""
    top = blocked_top_k(_vector_rows(rightwords), list(group_cols), "rightword", "vector", k=k, block_size=block_size)
    return top.select(*group_cols, "rightword", "neighbour", "similarity", F.col("rank").cast("int"))


def similar_words_approx(rightwords: DataFrame, target_bucket: int = 2048, seed: int = 17) -> DataFrame:
    """Approximate nearest rightword by cosine for vocabularies too large to compare exactly."""
    top = approximate_top_1(_vector_rows(rightwords), ["l1_name"], "rightword", "vector", target_bucket, seed=seed)
    return top.select("l1_name", "rightword", "neighbour", "similarity", F.col("rank").cast("int"))


def outside_word_synonyms(rightwords: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """The nearest vocabulary word of each word that only the vectors know.

    A word is outside if no vertical has its lower-cased form as a rightword. The
    search goes through an index of cells and is approximate.
    """
    vectors = usable_vectors(word_vectors).select("word", "vector")
    known = rightwords.select(F.col("rightword").alias("word")).distinct()
    outside = vectors.withColumn("lower", F.lower("word")).join(known.withColumnRenamed("word", "lower"), "lower", "left_anti").drop("lower")
    return nearest_in_cells(outside, vectors.join(known, "word", "left_semi"), "word", "vector")


def category_synonyms(similar: DataFrame, category_tokens: DataFrame) -> DataFrame:
    """Neighbour pairs whose neighbour is a category word of the same vertical."""
    return similar.join(
        category_tokens.select("l1_name", F.col("token").alias("neighbour")), ["l1_name", "neighbour"], "left_semi"
    ).select("l1_name", F.col("rightword").alias("word"), F.col("neighbour").alias("category_word"), "similarity")


def filter_category_synonyms(
    cat_synonyms: DataFrame, plurals: DataFrame, exploded_words: DataFrame, product_categories: DataFrame
) -> DataFrame:
    """Drop singular/plural pairs and keep pairs whose word occurs on a product of that category.

    ``product_categories`` holds (l1_name, product_id, category_word) for each
    token of a level-3 name of the product, from whichever of its rows. The
    word's occurrences are narrowed to the candidate words first, then meet
    the category tokens on the product.
    """
    pl = plurals.select("l1_name", F.col("singular").alias("a"), F.col("plural").alias("b"))
    pl = pl.unionByName(pl.select("l1_name", F.col("b").alias("a"), F.col("a").alias("b")))
    kept = cat_synonyms.join(
        pl.select("l1_name", F.col("a").alias("word"), F.col("b").alias("category_word")),
        ["l1_name", "word", "category_word"],
        "left_anti",
    )
    seen = (
        exploded_words.select("l1_name", "word", "product_id")
        .join(kept.select("l1_name", "word", "category_word"), ["l1_name", "word"])
        .distinct()
        .join(product_categories, ["l1_name", "product_id", "category_word"], "left_semi")
        .select("l1_name", "word", "category_word")
        .distinct()
    )
    return kept.join(seen, ["l1_name", "word", "category_word"], "left_semi")


def colour_synonyms(thesaurus: DataFrame, combined_rightwords: DataFrame, lemma_pairs: DataFrame) -> DataFrame:
    """(synonym, colour) pairs of the thesaurus whose colour is a rightword of the vertical."""
    lemma = lemma_pairs.groupBy(F.col("word").alias("synonym")).agg(F.min("target").alias("_lemma"))
    pairs = thesaurus.select(clean_entry("colour").alias("colour"), F.explode("synonyms").alias("s")).select(
        "colour", clean_entry("s").alias("synonym")
    )
    pairs = pairs.join(lemma, "synonym", "left").select("colour", F.coalesce("_lemma", "synonym").alias("synonym"))
    pairs = pairs.filter(
        F.col("synonym").isNotNull() & F.col("colour").isNotNull() & (F.col("synonym") != F.col("colour"))
    ).distinct()
    rw = combined_rightwords.select("l1_name", F.col("rightword").alias("colour"))
    return pairs.join(rw, "colour").select("l1_name", "synonym", "colour").distinct()


def token_properties(
    tokens_df: DataFrame,
    token_entities: DataFrame,
    sources: list[tuple[str, DataFrame]],
) -> DataFrame:
    """One record per token: categories, entities and (source, synonym) pairs.

    ``tokens_df`` holds (l1_name, token, kind, categories); ``token_entities``
    (l1_name, token, entities). Each source holds (l1_name, token, synonym), or
    (token, synonym) for lists that apply to every vertical. A synonym that is
    not itself a token becomes an additional token that inherits its target's
    categories and entities.
    """
    lex = tokens_df.select("l1_name", "token").distinct()
    parts = []
    for name, df in sources:
        if "l1_name" not in df.columns:
            df = df.join(lex, "token")
        parts.append(
            df.select("l1_name", "token", "synonym", F.lit(name).alias("source")).filter(
                F.col("synonym").isNotNull() & (F.col("synonym") != F.col("token"))
            )
        )
    syn = reduce(DataFrame.unionByName, parts).join(lex, ["l1_name", "token"], "left_semi").distinct()
    per_token = syn.groupBy("l1_name", "token").agg(
        F.array_sort(F.collect_set(F.struct("source", "synonym"))).alias("synonyms")
    )
    base = (
        tokens_df.join(token_entities, ["l1_name", "token"], "left")
        .join(per_token, ["l1_name", "token"], "left")
        .select(
            "l1_name", "token", "kind", "categories",
            F.coalesce("entities", F.array().cast("array<string>")).alias("entities"),
            F.coalesce("synonyms", F.array().cast("array<struct<source:string,synonym:string>>")).alias("synonyms"),
            F.lit(False).alias("is_additional"),
        )
    )
    extra = (
        syn.join(lex.withColumnRenamed("token", "synonym"), ["l1_name", "synonym"], "left_anti")
        .groupBy("l1_name", "synonym")
        .agg(F.min(F.struct("token", "source")).alias("_t"))
        .select("l1_name", F.col("synonym").alias("extra"), F.col("_t.token").alias("token"), F.col("_t.source").alias("source"))
    )
    additional = extra.join(base.drop("synonyms", "is_additional"), ["l1_name", "token"]).select(
        "l1_name",
        F.col("extra").alias("token"),
        "kind",
        "categories",
        "entities",
        F.array(F.struct(F.col("source"), F.col("token").alias("synonym"))).alias("synonyms"),
        F.lit(True).alias("is_additional"),
    )
    return base.unionByName(additional)


# Reference SQL (DuckDB): the colour thesaurus fitted to the vocabulary.
COLOUR_SYNONYMS_SQL = rf"""WITH crw AS ({_COMBINED}),
lem AS (SELECT word, min(target) AS target FROM (
          SELECT lower(nullif(regexp_replace(word, '^\s+|\s+$', '', 'g'), '')) AS word,
                 lower(nullif(regexp_replace(target, '^\s+|\s+$', '', 'g'), '')) AS target
          FROM term_mappings WHERE list_name = 'lemma') WHERE word IS NOT NULL AND target IS NOT NULL GROUP BY ALL),
p AS (SELECT lower(nullif(regexp_replace(colour, '^\s+|\s+$', '', 'g'), '')) AS colour,
             lower(nullif(regexp_replace(s, '^\s+|\s+$', '', 'g'), '')) AS synonym
      FROM (SELECT colour, unnest(synonyms) AS s FROM colour_thesaurus)),
q AS (SELECT DISTINCT p.colour, coalesce(lem.target, p.synonym) AS synonym FROM p LEFT JOIN lem ON p.synonym = lem.word)
SELECT DISTINCT crw.l1_name, q.synonym, q.colour FROM q JOIN crw ON crw.rightword = q.colour
WHERE q.synonym IS NOT NULL AND q.colour IS NOT NULL AND q.synonym <> q.colour"""


BRAND_FAMILY_SYNONYMS_SQL = rf"""WITH bl AS ({_BRAND_LIST}),
b AS (SELECT brand_key, support, regexp_extract_all(lower(brand_key), '[\p{{L}}\p{{M}}\p{{N}}]+') AS t FROM bl)
SELECT DISTINCT p.brand_key AS parent, c.brand_key AS child, p.support AS parent_support, c.support AS child_support
FROM b p JOIN b c ON len(c.t) > len(p.t) AND c.t[1:len(p.t)] = p.t
WHERE p.support >= 10 AND p.brand_key <> c.brand_key"""


SIMILAR_WORDS_SQL = rf"""WITH rw AS ({_RIGHTWORDS}),
v AS (SELECT l1_name, rightword, CAST(vector AS DOUBLE[]) AS vec FROM rw
      WHERE vector IS NOT NULL AND len(list_filter(vector, lambda x: x <> 0)) > 0),
p AS (SELECT a.l1_name, a.rightword, b.rightword AS neighbour, list_cosine_similarity(a.vec, b.vec) AS similarity
      FROM v a JOIN v b ON a.l1_name = b.l1_name AND a.rightword <> b.rightword)
SELECT l1_name, rightword, neighbour, similarity,
       CAST(row_number() OVER (PARTITION BY l1_name, rightword ORDER BY similarity DESC, neighbour) AS INTEGER) AS rank
FROM p QUALIFY rank <= 1"""

_CATEGORY_WORDS = r"""SELECT DISTINCT l1_name, product_id,
         unnest(regexp_extract_all(lower(e.l3), '[\p{L}\p{M}\p{N}]+')) AS category_word
  FROM (SELECT l1_name, product_id, unnest(categories) AS e FROM clean) WHERE e.l3 IS NOT NULL"""

CATEGORY_SYNONYMS_SQL = rf"""WITH clean AS ({_CLEAN}),
sw AS ({SIMILAR_WORDS_SQL}),
cw AS ({_CATEGORY_WORDS})
SELECT l1_name, rightword AS word, neighbour AS category_word, similarity FROM sw
WHERE EXISTS (SELECT 1 FROM cw WHERE cw.l1_name = sw.l1_name AND cw.category_word = sw.neighbour)"""

FILTER_CATEGORY_SYNONYMS_SQL = rf"""WITH clean AS ({_CLEAN}),
cs AS ({CATEGORY_SYNONYMS_SQL}),
pm AS ({_PLURALS}),
ew AS ({_EXPLODED}),
cw AS ({_CATEGORY_WORDS})
SELECT * FROM cs
WHERE NOT EXISTS (SELECT 1 FROM pm WHERE pm.l1_name = cs.l1_name
                  AND ((pm.singular = cs.word AND pm.plural = cs.category_word)
                       OR (pm.plural = cs.word AND pm.singular = cs.category_word)))
  AND EXISTS (SELECT 1 FROM ew JOIN cw ON ew.l1_name = cw.l1_name AND ew.product_id = cw.product_id
              WHERE ew.l1_name = cs.l1_name AND ew.word = cs.word AND cw.category_word = cs.category_word)"""
