"""Phrases: attribute-value metadata, extracted and derived phrases, phrase keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalexis.functions.text import phrase_key, tokens
from catalexis.operators.catalogue import TRANSPOSE_ATTRIBUTES_SQL as _TRANSPOSED
from catalexis.operators.unions import union_reference
from catalexis.sources.catalogue import FILTER_ATTRIBUTES, category_entries, count_products
from catalexis.sources.lists import per_vertical


def phrase_metadata(placed: DataFrame, filters: list[str] = FILTER_ATTRIBUTES) -> DataFrame:
    """Per (vertical, category, attribute, normalised value): support, token count, filter flag."""
    rows = placed.select(
        "l1_name", "category", "attribute", "shared_id", F.array_join("tokens", " ").alias("phrase")
    ).filter(F.col("phrase") != "")
    return rows.groupBy("l1_name", "category", "attribute", "phrase").agg(
        count_products(rows).alias("support")
    ).select(
        "l1_name", "category", "attribute", "phrase", "support",
        F.size(F.split("phrase", " ")).alias("n_tokens"),
        F.col("attribute").isin(filters).alias("is_filter"),
    )


def default_rules(metadata: DataFrame, min_tokens: int = 2, max_tokens: int = 4) -> F.Column:
    """Every attribute except the free-text title, with 2 to 4 tokens."""
    return (F.col("attribute") != "name_text") & F.col("n_tokens").between(min_tokens, max_tokens)


def attribute_phrases(
    metadata: DataFrame,
    non_category_words: DataFrame,
    min_product_count: int = 5,
    next_best_fraction: float = 0.5,
    min_tokens: int = 2,
    max_tokens: int = 4,
    rule: F.Column | None = None,
) -> DataFrame:
    """Multi-token attribute values with the entities (attributes) they belong to.

    Per (vertical, phrase, category) the best entity is kept, and every other
    entity whose support reaches ``next_best_fraction`` of the best.
    """
    rule = rule if rule is not None else default_rules(metadata, min_tokens, max_tokens)
    cands = metadata.filter(rule & (F.col("support") >= min_product_count))
    ent = cands.groupBy("l1_name", "phrase", "category", F.col("attribute").alias("entity")).agg(
        F.sum("support").alias("support")
    )
    w = Window.partitionBy("l1_name", "phrase", "category")
    return (
        ent.withColumn("_best", F.max("support").over(w))
        .filter(F.col("support") >= F.col("_best") * F.lit(next_best_fraction))
        .join(non_category_words.select(F.col("entry").alias("phrase")), "phrase", "left_anti")
        .select("l1_name", "phrase", "category", "entity", F.col("support").cast("bigint"))
    )


def category_words(catalogue: DataFrame, plurals: DataFrame) -> DataFrame:
    """The head word of each L1L3 category: last token of the level-3 name, singular if known.

    Names without a letter or digit have no head word and are left out.
    """
    cats = category_entries(catalogue).filter(F.col("l3").isNotNull()).select(
        "l1_name", F.col("l1l3").alias("category"), F.try_element_at(tokens("l3"), F.lit(-1)).alias("head")
    ).filter(F.col("head").isNotNull()).distinct()
    sing = plurals.select("l1_name", F.col("plural").alias("head"), F.col("singular"))
    sing = sing.groupBy("l1_name", "head").agg(F.min("singular").alias("singular"))
    return cats.join(sing, ["l1_name", "head"], "left").select(
        "l1_name", "category", F.coalesce("singular", "head").alias("category_word")
    )


def derived_phrases(
    exploded_words: DataFrame,
    rightwords: DataFrame,
    static_words: DataFrame,
    entity_words: DataFrame,
    category_word: DataFrame,
    metadata: DataFrame,
    coverage: float = 0.9973,
    counted: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Phrases composed from a value word and its entity word or category word.

    "red" in colour gives "red colour" (with an entity word for colour) and,
    on a product in Shirts, "red shirt". Literal attribute values are not
    derived. Per phrase, (category, entity) rows are kept in support order
    until they cover ``coverage`` of the phrase's total.

    ``counted`` holds the words' products per (vertical, token, category, entity), if
    they are counted already (see ``entities.word_entities``); else they are counted here.

    Returns (phrases, phrase entities per category).
    """
    def value_words(rows: DataFrame) -> DataFrame:
        return (
            rows.filter(F.col("attribute") != "name_text")
            .join(rightwords.select("l1_name", F.col("rightword").alias("word")), ["l1_name", "word"], "left_semi")
            .join(static_words.select(F.col("entry").alias("word")), "word", "left_anti")
        )

    words = value_words(exploded_words.select("product_id", "l1_name", "category", "attribute", "word"))
    by_entity = entity_words.select(F.col("target").alias("attribute"), F.col("word").alias("suffix"))
    by_category = category_word.withColumnRenamed("category_word", "suffix")

    def composed(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
        return rows.join(other, list(keys)).filter(F.col("word") != F.col("suffix"))

    def new_phrases(counted: DataFrame) -> DataFrame:
        """Counts per word and suffix as counts per phrase, without literal values."""
        return counted.withColumn("phrase", F.concat_ws(" ", "word", "suffix")).drop("word", "suffix").join(
            metadata.select("l1_name", "phrase").distinct(), ["l1_name", "phrase"], "left_anti"
        )

    # A word has no space, so word and suffix stand for one phrase. Products are counted
    # before phrases are put together: few rows then meet the literal values.
    pair = ["l1_name", "word", "suffix"]
    totals = new_phrases(
        composed(words.select("product_id", "l1_name", "attribute", "word"), by_entity, "attribute").select("product_id", *pair)
        .unionByName(composed(words.select("product_id", "l1_name", "category", "word"), by_category, "l1_name", "category").select("product_id", *pair))
        .groupBy(*pair).agg(F.countDistinct("product_id").alias("support"))
    )
    if counted is None:
        places = words.groupBy("l1_name", "category", "attribute", "word").agg(F.countDistinct("product_id").alias("support"))
    else:
        places = value_words(counted.withColumnsRenamed({"token": "word", "entity": "attribute"}))
    columns = [*pair, "category", F.col("attribute").alias("entity"), "support"]
    ent = new_phrases(
        composed(places, by_entity, "attribute").select(*columns)
        .unionByName(composed(places, by_category, "l1_name", "category").select(*columns)).distinct()
    )
    order = Window.partitionBy("l1_name", "phrase").orderBy(
        F.col("support").desc(), F.col("category").asc_nulls_last(), F.col("entity").asc()
    )
    whole = Window.partitionBy("l1_name", "phrase")
    ent = (
        ent.withColumn("_all", F.sum("support").over(whole))
        .withColumn("_before", F.sum("support").over(order.rowsBetween(Window.unboundedPreceding, -1)))
        .filter(F.coalesce(F.col("_before"), F.lit(0)) < F.col("_all") * F.lit(coverage))
        .select("l1_name", F.col("phrase").alias("token"), "category", "entity", "support")
    )
    cats = ent.filter(F.col("category").isNotNull()).groupBy("l1_name", F.col("token").alias("phrase")).agg(
        F.array_sort(F.collect_set("category")).alias("categories")
    )
    phrases = totals.join(cats, ["l1_name", "phrase"], "left").select(
        "l1_name", "phrase", "support",
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
    )
    return phrases, ent


def attribute_phrase_rollup(attr_phrases: DataFrame) -> DataFrame:
    """One row per (vertical, phrase): the largest support and the sorted categories."""
    return attr_phrases.groupBy("l1_name", "phrase").agg(
        F.max("support").alias("support"),
        F.array_sort(F.collect_set("category")).alias("categories"),
    )


def combined_phrases(
    derived: DataFrame,
    attr_phrases: DataFrame,
    static_phrases: DataFrame,
    verticals: DataFrame,
    collection: DataFrame | None = None,
) -> DataFrame:
    """Derived, attribute, static and, if given, brand collection phrases, one row per (vertical, phrase), with phrase_key."""
    reference = attribute_phrase_rollup(attr_phrases)
    static_rows = per_vertical(static_phrases, verticals, "entry").withColumnRenamed("entry", "phrase")
    u = union_reference(
        [("derived", derived), ("attribute", reference), ("static", static_rows), *([("collection", collection)] if collection else [])],
        reference=reference,
        keys=["l1_name", "phrase"],
    )
    return u.select("l1_name", "phrase", phrase_key("phrase").alias("phrase_key"), "support", "categories", "source")


def merge_phrase_keys(combined: DataFrame) -> DataFrame:
    """One row per (vertical, phrase_key): best-supported phrase, max support, union of categories."""
    best = F.min(F.struct(F.col("support").isNull(), -F.col("support"), F.col("phrase")))
    return combined.groupBy("l1_name", "phrase_key").agg(
        best.alias("_b"),
        F.max("support").alias("support"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("categories")))).alias("categories"),
    ).select("l1_name", "phrase_key", F.col("_b.phrase").alias("phrase"), "support", "categories")


# Reference SQL (DuckDB): per normalised attribute value, support, token count and filter flag.
PHRASE_METADATA_SQL = f"""WITH t AS ({_TRANSPOSED}),
p AS (SELECT *, array_to_string(regexp_extract_all(lower(value), '[\\p{{L}}\\p{{M}}\\p{{N}}]+'), ' ') AS phrase FROM t)
SELECT l1_name, category, attribute, phrase, count(DISTINCT product_id) AS support,
       CAST(len(string_split(phrase, ' ')) AS INTEGER) AS n_tokens,
       attribute IN ('colour', 'material', 'pattern', 'gender') AS is_filter
FROM p WHERE phrase <> '' GROUP BY ALL"""


ATTRIBUTE_PHRASES_SQL = rf"""WITH pm AS ({PHRASE_METADATA_SQL}),
ncw AS (SELECT DISTINCT lower(nullif(regexp_replace(entry, '^\s+|\s+$', '', 'g'), '')) AS e
        FROM word_lists WHERE list_name = 'non_category_words'),
c AS (SELECT l1_name, phrase, category, attribute AS entity, sum(support) AS support FROM pm
      WHERE attribute <> 'name_text' AND n_tokens BETWEEN 2 AND 4 AND support >= 5 GROUP BY ALL),
b AS (SELECT *, max(support) OVER (PARTITION BY l1_name, phrase, category) AS best FROM c)
SELECT l1_name, phrase, category, entity, CAST(support AS BIGINT) AS support FROM b
WHERE support >= best * 0.5 AND phrase NOT IN (SELECT e FROM ncw WHERE e IS NOT NULL)"""
