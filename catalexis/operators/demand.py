"""What searchers' clicks say about a build: wanted categories and brands, value of corrections, what a release changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalexis.functions.text import normalise, tokens
from catalexis.operators.catalogue import BRAND_LIST_SQL as _BRAND_LIST
from catalexis.operators.catalogue import brand_key
from catalexis.operators.history import CLICK_HISTORY_SQL as _HISTORY
from catalexis.operators.synonyms import BRAND_FAMILY_SYNONYMS_SQL as _FAMILIES
from catalexis.operators.vocabulary import COMBINED_RIGHTWORDS_SQL as _COMBINED
from catalexis.sources.catalogue import CLEAN_CATALOGUE_SQL as _CLEAN
from catalexis.sources.catalogue import category_entries


def clicks_per_word(history: DataFrame) -> DataFrame:
    """Clicks per (word, sku) over the queries that hold the word, each query once."""
    return history.select(
        F.explode(F.array_distinct(F.split("query_normalised", " "))).alias("word"), "sku", "freq"
    ).groupBy("word", "sku").agg(F.sum("freq").alias("freq"))


def history_categories(history: DataFrame, combined_rightwords: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Categories whose products searchers of each vocabulary word click, with their share of its clicks.

    A click counts in every vertical of its product and there for each of the
    product's level-3 categories, so the shares of a word may add up to more
    than 1. ``is_new`` marks categories the word's own products don't name.
    """
    placed = category_entries(catalogue).filter(F.col("l1_name").isNotNull() & F.col("l1l3").isNotNull()).groupBy(
        F.col("product_id").alias("sku"), "l1_name"
    ).agg(F.collect_set("l1l3").alias("wanted"))
    clicks = clicks_per_word(history).withColumnRenamed("word", "rightword").join(placed, "sku").join(
        combined_rightwords.select("l1_name", "rightword"), ["l1_name", "rightword"], "left_semi"
    )
    # The row without a category sums every click of the word once.
    counted = clicks.select(
        "l1_name", "rightword", "freq", F.explode(F.array_append("wanted", F.lit(None))).alias("category")
    ).groupBy("l1_name", "rightword", "category").agg(F.sum("freq").alias("clicks"))
    total = F.max(F.when(F.col("category").isNull(), F.col("clicks"))).over(Window.partitionBy("l1_name", "rightword"))
    shares = counted.withColumn("total", total).filter(F.col("category").isNotNull() & (F.col("clicks") > 0))
    known = F.coalesce(F.array_contains("categories", F.col("category")), F.lit(False))
    return shares.join(combined_rightwords.select("l1_name", "rightword", "categories"), ["l1_name", "rightword"]).select(
        "l1_name", "rightword", "category", "clicks",
        F.round(F.col("clicks") / F.col("total"), 6).alias("share"), (~known).alias("is_new"),
    )


def brands_in_queries(queries: DataFrame, brands: DataFrame) -> DataFrame:
    """The brand keys that each query (query_normalised) names, one row per query that names any.

    A brand is named where its tokens stand one after another, unless that place
    lies within a longer brand name. Brands that are spelt with the same tokens are
    named together; brands without tokens never are.
    """
    names = brands.select("brand_key", normalise("brand_key").alias("name")).filter(F.col("name") != "").groupBy("name").agg(
        F.collect_set("brand_key").alias("keys")
    )
    # Read once: no run of tokens longer than the longest name can match.
    longest = names.agg(F.max(F.size(F.split("name", " ")))).first()[0] or 1
    words = queries.select("query_normalised").distinct().withColumn("t", F.split("query_normalised", " "))
    starts = words.select("query_normalised", "t", F.explode(F.sequence(F.lit(1), F.size("t"))).alias("start"))
    runs = starts.select(
        "query_normalised", "t", "start",
        F.explode(F.sequence(F.col("start"), F.least(F.size("t"), F.col("start") + (longest - 1)))).alias("end"),
    ).select("query_normalised", "start", "end", F.expr("array_join(slice(t, start, end - start + 1), ' ')").alias("name"))
    places = runs.join(names, "name").groupBy("query_normalised").agg(F.collect_list(F.struct("start", "end", "keys")).alias("places"))
    outermost = F.expr("""filter(places, p -> not exists(places, o ->
        o.start <= p.start and o.end >= p.end and o.end - o.start > p.end - p.start))""")
    return places.select("query_normalised", F.array_distinct(F.flatten(outermost["keys"])).alias("named"))


def brand_substitutes(history: DataFrame, catalogue: DataFrame, brands: DataFrame, families: DataFrame) -> DataFrame:
    """Brands whose products searchers click although they asked for another brand.

    ``share`` is taken of all clicks of the queries that name ``brand_key``, those on
    its own products included. Clicks on products without a brand aren't counted.
    Brands of one family (parent, child) are no substitutes for each other.
    """
    labels = catalogue.filter(F.col("brand").isNotNull()).groupBy(F.col("product_id").alias("sku")).agg(
        F.array_sort(F.collect_set(brand_key())).alias("brands")
    )
    # Summed per query and brand first, so that a frequent query is few rows when its brands are joined.
    clicks = history.join(labels, "sku").groupBy("query_normalised", "brands").agg(F.sum("freq").alias("freq"))
    others = F.array_except("brands", "named")
    # The row without a substitute sums every click of the brand's queries once.
    counted = clicks.join(brands_in_queries(history, brands), "query_normalised").select(
        F.explode("named").alias("brand_key"), others.alias("others"), "freq"
    ).select("brand_key", F.explode(F.array_append("others", F.lit(None))).alias("substitute"), "freq").groupBy(
        "brand_key", "substitute"
    ).agg(F.sum("freq").alias("clicks"))
    total = F.max(F.when(F.col("substitute").isNull(), F.col("clicks"))).over(Window.partitionBy("brand_key"))
    related = families.select(F.col("parent").alias("brand_key"), F.col("child").alias("substitute"))
    related = related.unionByName(related.select(F.col("substitute").alias("brand_key"), F.col("brand_key").alias("substitute")))
    return counted.withColumn("total", total).filter(F.col("substitute").isNotNull() & (F.col("clicks") > 0)).join(
        related, ["brand_key", "substitute"], "left_anti"
    ).select("brand_key", "substitute", "clicks", F.round(F.col("clicks") / F.col("total"), 6).alias("share"))


def changed_entries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Entries added, removed and changed per vertical between two tables (l1_name, entry, value).

    An entry that has several values counts as changed when these differ.
    """
    sides = old.withColumn("side", F.lit("old")).unionByName(new.withColumn("side", F.lit("new")))
    entries = sides.groupBy("l1_name", "entry").agg(
        *[F.array_sort(F.collect_set(F.when(F.col("side") == s, F.coalesce("value", F.lit(""))))).alias(s) for s in ("old", "new")]
    )
    empty_old, empty_new = F.size("old") == 0, F.size("new") == 0
    return entries.groupBy("l1_name").agg(
        F.count_if(empty_old).alias("added"), F.count_if(empty_new).alias("removed"),
        F.count_if(~empty_old & ~empty_new & (F.col("old") != F.col("new"))).alias("changed"),
    )


def query_result_counts(
    queries: DataFrame, corrected: DataFrame, product_words: DataFrame, stop_words: DataFrame, history: DataFrame
) -> DataFrame:
    """Products that hold all words of a query, as typed and as corrected, with the query's clicks.

    ``corrected`` gives the result of each token (normalised, pos, corrected). Stop
    words aren't looked for; a query of stop words only finds nothing. Queries with
    the same words are looked up once, and only among the products of their rarest word.
    """
    typed = queries.select("normalised", F.lit("typed").alias("reading"), F.explode(F.split("normalised", " ")).alias("word"))
    fixed = corrected.select("normalised", F.lit("corrected").alias("reading"), F.explode(tokens("corrected")).alias("word"))
    readings = typed.unionByName(fixed).join(stop_words.select(F.col("entry").alias("word")), "word", "left_anti").groupBy(
        "normalised", "reading"
    ).agg(F.array_sort(F.collect_set("word")).alias("words"))

    products = product_words.filter(F.col("word").isNotNull()).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    wanted = readings.select("words").distinct()
    rarest = wanted.select("words", F.explode("words").alias("word")).join(products, "word", "left").groupBy("words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("rarest")
    ).filter("rarest.n > 0").select("words", "rarest.*")
    single = rarest.filter(F.size("words") == 1).select("words", F.col("n").alias("found"))
    # Products with the same words are found together. Each stands beside every word that
    # queries look it up by, with all its words, so that a match is settled where the two meet.
    alike = product_words.filter(F.col("word").isNotNull()).groupBy("product_id").agg(
        F.array_sort(F.collect_set("word")).alias("held")
    ).groupBy("held").agg(F.count(F.lit(1)).alias("n_alike"))
    others = rarest.filter(F.size("words") > 1).select("words", "word")
    listed = alike.select("held", "n_alike", F.explode("held").alias("word")).join(others.select("word").distinct(), "word", "left_semi")
    several = others.join(listed, "word").filter(
        F.forall("words", lambda word: F.array_contains("held", word))
    ).groupBy("words").agg(F.sum("n_alike").alias("found"))

    found = readings.join(single.unionByName(several), "words").groupBy("normalised").agg(
        *[F.max(F.when(F.col("reading") == r, F.col("found"))).alias(f"found_{r}") for r in ("typed", "corrected")]
    )
    clicks = history.groupBy(F.col("query_normalised").alias("normalised")).agg(F.sum("freq").alias("clicks"))
    return queries.join(found, "normalised", "left").join(clicks, "normalised", "left").select(
        "normalised", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("found_typed", "found_corrected", "clicks")]
    )


def correction_backtest(
    history: DataFrame,
    catalogue: DataFrame,
    product_words: DataFrame,
    stop_words: DataFrame,
    vocabulary: DataFrame,
    corrections: DataFrame,
) -> DataFrame:
    """Which clicks corrections help or harm, per vertical of the clicked product.

    Each query is read as typed and with every token outside the vertical's
    ``vocabulary`` replaced by its correction. A reading matches when it has a
    word that is no stop word and all such words are words of the clicked
    product. ``gained`` clicks match only as corrected, ``lost`` ones only as typed.
    """
    verticals = catalogue.filter(F.col("l1_name").isNotNull()).select(F.col("product_id").alias("sku"), "l1_name").distinct()
    fixes = corrections.join(
        vocabulary.select("l1_name", F.col("rightword").alias("wrongword")), ["l1_name", "wrongword"], "left_anti"
    ).select("l1_name", F.col("wrongword").alias("token"), F.col("rightword").alias("fixed"))
    click = ["l1_name", "query_normalised", "sku", "freq"]
    readings = (
        history.join(verticals, "sku")
        .select(*click, F.explode(F.split("query_normalised", " ")).alias("token"))
        .join(fixes, ["l1_name", "token"], "left")
        .select(*click, F.inline(F.array(
            F.struct(F.lit(False).alias("corrected"), F.col("token").alias("word")),
            F.struct(F.lit(True).alias("corrected"), F.coalesce("fixed", "token").alias("word")),
        )))
        .join(stop_words.select(F.col("entry").alias("word"), F.lit(True).alias("stop")), "word", "left")
        .join(product_words.select(F.col("product_id").alias("sku"), "word", F.lit(True).alias("hit")), ["sku", "word"], "left")
    )

    def matches(corrected: bool) -> F.Column:
        counted = (F.col("corrected") == corrected) & F.col("stop").isNull()
        return F.coalesce(F.bool_and(F.when(counted, F.col("hit").isNotNull())), F.lit(False))

    judged = readings.groupBy(*click).agg(matches(False).alias("typed"), matches(True).alias("fixed"))

    def clicks_where(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("freq")).otherwise(0))

    typed, fixed = F.col("typed"), F.col("fixed")
    return judged.groupBy("l1_name").agg(
        F.sum("freq").alias("clicks"),
        clicks_where(typed).alias("matched_typed"),
        clicks_where(fixed).alias("matched_corrected"),
        clicks_where(fixed & ~typed).alias("gained"),
        clicks_where(typed & ~fixed).alias("lost"),
    )


def corpus_entries(combined_rightwords: DataFrame, corrections: DataFrame) -> DataFrame:
    """The vocabulary and the corrections of a build as (corpus, l1_name, entry, targets)."""
    words = combined_rightwords.select(
        F.lit("word").alias("corpus"), "l1_name", F.col("rightword").alias("entry"), F.col("categories").alias("targets")
    )
    fixes = corrections.select(
        F.lit("correction").alias("corpus"), "l1_name", F.col("wrongword").alias("entry"), F.array("rightword").alias("targets")
    )
    return words.unionByName(fixes)


def corpus_comparison(new: DataFrame, old: DataFrame, history: DataFrame) -> DataFrame:
    """Entries that were added, removed or given other targets since the old build, and their clicks.

    Both take ``corpus_entries``. Targets are compared as sets, with a null
    list as the empty one; entries that agree give no row.
    """
    targets = F.array_sort(F.array_distinct(F.coalesce("targets", F.array().cast("array<string>"))))
    keys = ["corpus", "l1_name", "entry"]
    both = new.select(*keys, targets.alias("new"), F.lit(None).cast("array<string>").alias("old")).unionByName(
        old.select(*keys, F.lit(None).cast("array<string>").alias("new"), targets.alias("old"))
    ).groupBy(*keys).agg(F.max("old").alias("old_targets"), F.max("new").alias("new_targets"))
    changed = both.filter(~F.col("old_targets").eqNullSafe(F.col("new_targets")))
    clicks = clicks_per_word(history).groupBy(F.col("word").alias("entry")).agg(F.sum("freq").alias("clicks"))
    return changed.join(clicks, "entry", "left").select(
        *keys,
        F.when(F.col("old_targets").isNull(), "added").when(F.col("new_targets").isNull(), "removed")
        .otherwise("changed").alias("status"),
        "old_targets", "new_targets", F.coalesce("clicks", F.lit(0)).alias("clicks"),
    )


# Reference SQL (DuckDB): clicks per vocabulary word and category.
HISTORY_CATEGORIES_SQL = f"""WITH clean AS ({_CLEAN}),
crw AS ({_COMBINED}),
h AS ({_HISTORY}),
pc AS (SELECT DISTINCT product_id, l1_name, l1_name || '>' || c.l3 AS category
       FROM (SELECT product_id, l1_name, unnest(categories) AS c FROM clean) WHERE c.l3 IS NOT NULL AND l1_name IS NOT NULL),
q AS (SELECT DISTINCT query_normalised, sku, freq, unnest(string_split(query_normalised, ' ')) AS rightword FROM h),
t AS (SELECT v.l1_name, rightword, sum(freq) AS total
      FROM q JOIN (SELECT DISTINCT product_id, l1_name FROM pc) v ON sku = product_id GROUP BY ALL),
n AS (SELECT l1_name, rightword, category, sum(freq) AS clicks FROM q JOIN pc ON sku = product_id GROUP BY ALL)
SELECT l1_name, rightword, category, clicks, round(clicks / total, 6) AS share,
       NOT coalesce(list_contains(categories, category), false) AS is_new
FROM n JOIN t USING (l1_name, rightword) JOIN crw USING (l1_name, rightword) WHERE clicks > 0"""

# Reference SQL (DuckDB): clicks of queries that name one brand on products of another.
BRAND_SUBSTITUTES_SQL = rf"""WITH clean AS ({_CLEAN}),
bl AS ({_BRAND_LIST}),
fam AS ({_FAMILIES}),
h AS ({_HISTORY}),
names AS (SELECT brand_key, regexp_extract_all(lower(brand_key), '[\p{{L}}\p{{M}}\p{{N}}]+') AS t FROM bl),
w AS (SELECT query_normalised, t, unnest(range(1, len(t) + 1)) AS a
      FROM (SELECT DISTINCT query_normalised, string_split(query_normalised, ' ') AS t FROM h)),
found AS (SELECT query_normalised, brand_key, a, a + len(n.t) AS b
          FROM w JOIN names n ON n.t[1] = w.t[a] AND w.t[a:a + len(n.t) - 1] = n.t),
named AS (SELECT DISTINCT query_normalised, brand_key FROM found f WHERE NOT EXISTS (
            SELECT 1 FROM found g WHERE g.query_normalised = f.query_normalised
            AND g.a <= f.a AND g.b >= f.b AND g.b - g.a > f.b - f.a)),
pb AS (SELECT DISTINCT product_id AS sku, lower(brand) AS substitute FROM clean WHERE brand IS NOT NULL),
kept AS (SELECT query_normalised, sku, freq FROM h WHERE sku IN (SELECT sku FROM pb)),
total AS (SELECT brand_key, sum(freq) AS total FROM named JOIN kept USING (query_normalised) GROUP BY ALL)
SELECT brand_key, substitute, sum(freq) AS clicks, round(sum(freq) / any_value(total), 6) AS share
FROM named JOIN kept USING (query_normalised) JOIN pb USING (sku) JOIN total USING (brand_key)
WHERE (query_normalised, substitute) NOT IN (SELECT (query_normalised, brand_key) FROM named)
  AND (brand_key, substitute) NOT IN (SELECT (parent, child) FROM fam)
  AND (substitute, brand_key) NOT IN (SELECT (parent, child) FROM fam)
GROUP BY brand_key, substitute HAVING sum(freq) > 0"""
