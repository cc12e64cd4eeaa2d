"""Entities: which attribute a token is a value of, per category; numeric ranges; category refinement."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalexis.operators.catalogue import TRANSPOSE_NUMERIC_SQL as _TRANSPOSED_NUMERIC

from catalexis.operators.unions import union_common
from catalexis.sources.catalogue import count_products


def word_entities(exploded_words: DataFrame, combined_rightwords: DataFrame) -> DataFrame:
    """Distinct products per (vertical, rightword, category, attribute)."""
    return (
        exploded_words.groupBy("l1_name", "word", "category", "attribute")
        .agg(count_products(exploded_words).alias("support"))
        .join(
            combined_rightwords.select("l1_name", F.col("rightword").alias("word")),
            ["l1_name", "word"],
            "left_semi",
        )
        .select("l1_name", F.col("word").alias("token"), "category", F.col("attribute").alias("entity"), "support")
    )


def entity_corpus_combined(words: DataFrame, derived: DataFrame, attr_phrases: DataFrame) -> DataFrame:
    """Word, derived-phrase and attribute-phrase entities on their common columns."""
    attr = attr_phrases.select("l1_name", F.col("phrase").alias("token"), "category", "entity", "support")
    return union_common(
        [("words", words), ("derived", derived), ("attribute", attr)],
        keys=["l1_name", "token", "category", "entity"],
        source=None,
    )


def entity_corpus(
    combined: DataFrame,
    combined_rightwords: DataFrame,
    merged_phrases: DataFrame,
    plurals: DataFrame,
    synonyms: DataFrame,
) -> DataFrame:
    """Amend the combined entity corpus.

    Only tokens that are rightwords or phrases of the vertical stay. One of
    them without entries of its own takes those of its singular or plural form
    (category words only); if that has none either, those of its synonyms
    (``synonyms``: word and target, in either direction). Only original entries
    are copied, never copies. ``origin`` says where a row comes from: own,
    plural or synonym; where several forms share an entry, the best supported
    one is copied.
    """
    valid = combined_rightwords.select("l1_name", F.col("rightword").alias("token")).unionByName(
        merged_phrases.select("l1_name", F.col("phrase").alias("token"))
    ).distinct()
    own = combined.join(valid, ["l1_name", "token"], "left_semi").withColumn("origin", F.lit("own"))
    bare = valid.join(own, ["l1_name", "token"], "left_anti")

    def copied(tokens: DataFrame, links: DataFrame, keys: list[str], origin: str) -> DataFrame:
        swapped = {"source": "token", "token": "source"}
        both = links.unionByName(links.select(*[F.col(swapped.get(c, c)).alias(c) for c in links.columns]))
        return (
            tokens.join(both, keys)
            .join(own.select("l1_name", F.col("token").alias("source"), "category", "entity", "support"), ["l1_name", "source"])
            .groupBy("l1_name", "token", "category", "entity")
            .agg(F.max("support").alias("support"))
            .withColumn("origin", F.lit(origin))
        )

    forms = plurals.filter("is_category").select("l1_name", F.col("singular").alias("source"), F.col("plural").alias("token"))
    from_forms = copied(bare, forms, ["l1_name", "token"], "plural")
    partners = synonyms.select(F.col("target").alias("source"), F.col("word").alias("token"))
    still_bare = bare.join(from_forms, ["l1_name", "token"], "left_anti")
    return own.unionByName(from_forms).unionByName(copied(still_bare, partners, ["token"], "synonym"))


def roll_up(corpus: DataFrame) -> DataFrame:
    """One row per token: its entities over all categories, how many categories, where they come from."""
    return corpus.groupBy("l1_name", "token").agg(
        F.array_sort(F.collect_set("entity")).alias("entities"),
        F.countDistinct("category").cast("int").alias("n_categories"),
        F.max("support").alias("support"),
        F.first("origin").alias("origin"),
    )


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the result has one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    out = left.join(r, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"_r_{k}" for k in keys])


NUMBER = r"^([0-9]+(?:\.[0-9]+)?)"
UNIT = r"^[0-9]+(?:\.[0-9]+)?\s*(\p{L}+)"


def parse_number_unit(value: str = "value") -> list[F.Column]:
    """The leading decimal number of ``value`` and the lower-cased letters right after it."""
    num = F.regexp_extract(F.col(value), NUMBER, 1)
    unit = F.lower(F.regexp_extract(F.col(value), UNIT, 1))
    return [
        F.when(num != "", num.cast("double")).alias("number"),
        F.when(unit != "", unit).alias("unit"),
    ]


#: Value ranges for each factor of e: the numbers in one are at most 0.1 % apart.
RANGES_PER_E = 1000


def numeric_ranges(transposed_numeric: DataFrame, min_products: int = 4) -> DataFrame:
    """Quartile buckets of each numeric attribute per (vertical, category, entity, unit).

    Cuts are exact 25/50/75th percentiles with linear interpolation over the
    distinct (product, number) pairs. A group's numbers are first counted in
    narrow value ranges; a running count over these few sums tells which ranges
    hold the quartiles, and only their numbers are then put in order. So no task
    gets all numbers of a large group.
    """
    keys = ["l1_name", "category", "entity", "unit"]
    vals = (
        transposed_numeric.select(
            "l1_name", "category", F.col("attribute").alias("entity"), "product_id", *parse_number_unit()
        )
        .filter(F.col("number").isNotNull())
        .select(*keys, "product_id", "number")
        .distinct()
    )
    sizes = vals.groupBy(*keys).agg(
        F.countDistinct("product_id").alias("products"), F.count("*").alias("n")
    ).filter(F.col("products") >= min_products)
    hist = _join_null_safe(vals, sizes.select(*keys), keys, "left_semi").groupBy(*keys, "number").agg(
        F.count("*").alias("c")
    )
    # Numbers are never negative; 0 has no logarithm and gets a range before all others.
    hist = hist.withColumn("range", F.coalesce(F.floor(F.log("number") * RANGES_PER_E), F.lit(-1 << 40)))
    before = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = hist.groupBy(*keys, "range").agg(F.sum("c").alias("size")).withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    sums = _join_null_safe(sums, sizes.select(*keys, "n"), keys)
    places = [f((F.col("n") - 1) * F.lit(p)) for p in (0.25, 0.5, 0.75) for f in (F.floor, F.ceil)]
    holds = reduce(or_, [(F.col("before") <= place) & (place < F.col("before") + F.col("size")) for place in places])
    running = Window.partitionBy(*keys, "range").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    hist = _join_null_safe(hist, sums.filter(holds).drop("size"), [*keys, "range"]).withColumn("cum", F.col("before") + F.sum("c").over(running))
    aggs = []
    for i, p in enumerate((0.25, 0.5, 0.75), start=1):
        h = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.floor(h), F.ceil(h)
        start = F.col("cum") - F.col("c")
        aggs.append(F.max(F.when((start <= lo) & (lo < F.col("cum")), F.col("number"))).alias(f"v{i}lo"))
        aggs.append(F.max(F.when((start <= hi) & (hi < F.col("cum")), F.col("number"))).alias(f"v{i}hi"))
        aggs.append(F.first(h - lo).alias(f"f{i}"))
    cuts = hist.groupBy(*keys).agg(*aggs).select(
        *keys,
        *[
            (F.col(f"v{i}lo") + F.col(f"f{i}") * (F.col(f"v{i}hi") - F.col(f"v{i}lo"))).alias(f"q{i}")
            for i in (1, 2, 3)
        ],
    )
    bucket = (
        F.when(F.col("number") <= F.col("q1"), 1)
        .when(F.col("number") <= F.col("q2"), 2)
        .when(F.col("number") <= F.col("q3"), 3)
        .otherwise(4)
    )
    return (
        _join_null_safe(vals, cuts, keys)
        .select(*keys, "product_id", "number", bucket.alias("bucket"))
        .groupBy(*keys, "bucket")
        .agg(
            F.min("number").alias("lo"),
            F.max("number").alias("hi"),
            F.countDistinct("product_id").alias("support"),
        )
    )


def refine_categories(
    tokens_df: DataFrame,
    token_col: str,
    category_names: DataFrame,
    plurals: DataFrame,
    splits: DataFrame,
    user_splits: DataFrame,
    l1l3_to_l1l2: DataFrame,
) -> DataFrame:
    """Narrow a token's categories to those its own form, plural or split form names.

    ``category_names`` holds (l1_name, category, name) with ``name`` the
    normalised level-3 name. When the token, one of its plural/singular forms or
    a part of its (user or dictionary) split equals a category name, the token
    keeps those of its own categories that are named or share an L1L2 with a
    named one. If none of its own are, or no form matches, it keeps them all.
    ``rule`` says which form narrowed them, else 'none'.
    """
    t = tokens_df.select("l1_name", F.col(token_col).alias("token"), "categories")
    forms = (
        t.select("l1_name", "token", F.col("token").alias("form"), F.lit(1).alias("prio"), F.lit("own").alias("rule"))
        .unionByName(plurals.select("l1_name", F.col("singular").alias("token"), F.col("plural").alias("form"), F.lit(2).alias("prio"), F.lit("plural").alias("rule")))
        .unionByName(plurals.select("l1_name", F.col("plural").alias("token"), F.col("singular").alias("form"), F.lit(2).alias("prio"), F.lit("plural").alias("rule")))
    )
    for sp, name in ((user_splits, "user_split"), (splits, "split")):
        for side in ("left_word", "right_word"):
            forms = forms.unionByName(
                sp.select("l1_name", F.col("word").alias("token"), F.col(side).alias("form"), F.lit(3).alias("prio"), F.lit(name).alias("rule"))
            )
    named = forms.join(category_names.withColumnRenamed("name", "form"), ["l1_name", "form"])
    best = Window.partitionBy("l1_name", "token").orderBy("prio")
    named = named.withColumn("_p", F.min("prio").over(best.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).filter(
        F.col("prio") == F.col("_p")
    )
    rules = named.groupBy("l1_name", "token").agg(F.min("rule").alias("rule"))
    l2 = l1l3_to_l1l2.select(F.col("l1l3").alias("category"), "l1l2")
    named_l2 = named.select("l1_name", "token", "category").join(l2, "category").select("l1_name", "token", "l1l2").distinct()
    own_cats = t.select("l1_name", "token", F.explode("categories").alias("category"))
    sharing = own_cats.join(l2, "category").join(named_l2, ["l1_name", "token", "l1l2"], "left_semi").select(
        "l1_name", "token", "category"
    )
    own_named = own_cats.join(named, ["l1_name", "token", "category"], "left_semi")
    kept = own_named.unionByName(sharing).groupBy("l1_name", "token").agg(
        F.array_sort(F.collect_set("category")).alias("kept")
    ).join(rules, ["l1_name", "token"])
    return t.join(kept, ["l1_name", "token"], "left").select(
        "l1_name",
        F.col("token").alias(token_col),
        "categories",
        F.coalesce("kept", "categories").alias("refined_categories"),
        F.coalesce("rule", F.lit("none")).alias("rule"),
    )


# Reference SQL (DuckDB): quartile ranges over the transposed numeric rows.
NUMERIC_RANGES_SQL = rf"""WITH t AS ({_TRANSPOSED_NUMERIC}),
v AS (SELECT DISTINCT l1_name, category, attribute AS entity,
             nullif(lower(regexp_extract(value, '^[0-9]+(?:\.[0-9]+)?\s*(\p{{L}}+)', 1)), '') AS unit,
             product_id, CAST(regexp_extract(value, '^([0-9]+(?:\.[0-9]+)?)', 1) AS DOUBLE) AS number
      FROM t WHERE regexp_matches(value, '^[0-9]')),
cuts AS (SELECT l1_name, category, entity, unit,
                quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS q2, quantile_cont(number, 0.75) AS q3
         FROM v GROUP BY ALL HAVING count(DISTINCT product_id) >= 4),
b AS (SELECT v.*, CASE WHEN number <= q1 THEN 1 WHEN number <= q2 THEN 2 WHEN number <= q3 THEN 3 ELSE 4 END AS bucket
      FROM v JOIN cuts ON v.l1_name = cuts.l1_name AND v.category IS NOT DISTINCT FROM cuts.category
                      AND v.entity = cuts.entity AND v.unit IS NOT DISTINCT FROM cuts.unit)
SELECT l1_name, category, entity, unit, bucket, min(number) AS lo, max(number) AS hi,
       count(DISTINCT product_id) AS support
FROM b GROUP BY ALL"""


# Reference SQL (DuckDB): one document per category, entity -> ranges sorted by
# unit (nulls first) and bucket. The map is given as its entries sorted by key.
NUMERIC_CORPUS_ENTRIES_SQL = f"""WITH r AS ({NUMERIC_RANGES_SQL}),
e AS (SELECT l1_name, category, entity,
             list({{'unit': unit, 'bucket': bucket, 'lo': lo, 'hi': hi, 'support': support}}
                  ORDER BY unit ASC NULLS FIRST, bucket) AS rs
      FROM r GROUP BY ALL)
SELECT l1_name, category, list({{'key': entity, 'value': rs}} ORDER BY entity) AS ranges,
       CAST(count(*) AS INTEGER) AS n_entities
FROM e GROUP BY ALL"""
