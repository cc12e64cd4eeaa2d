"""Catalogue preparation: categories, brands, attribute transposition, checks and indexes.

Every function takes the cleaned catalogue (see ``sources.catalogue``) and
returns a DataFrame; support is always a count of distinct product ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalexis.functions.text import tokens, value_key
from catalexis.sources.catalogue import (
    CLEAN_CATALOGUE_SQL,
    FILTER_ATTRIBUTES,
    NUMBER_UNIT_COLUMNS,
    NUMERIC_COLUMNS,
    OPEN_ATTRIBUTES,
    TEXT_ATTRIBUTES,
    category_entries,
    l1l3_array,
)


def category_counts(catalogue: DataFrame) -> DataFrame:
    """Distinct products per L1L2 and per L1L3 category."""
    e = category_entries(catalogue)
    l2 = e.filter(F.col("l1l2").isNotNull()).select(
        F.lit("l1l2").alias("level"), F.col("l1l2").alias("category"), "l1_name", "product_id"
    )
    l3 = e.filter(F.col("l1l3").isNotNull()).select(
        F.lit("l1l3").alias("level"), F.col("l1l3").alias("category"), "l1_name", "product_id"
    )
    return (
        l2.unionByName(l3)
        .groupBy("level", "category", "l1_name")
        .agg(F.countDistinct("product_id").alias("support"))
    )


def _linked(catalogue: DataFrame) -> DataFrame:
    return (
        category_entries(catalogue)
        .filter(F.col("l2").isNotNull() & F.col("l3").isNotNull())
        .select("product_id", "l1l2", "l1l3")
    )


def _mapping(catalogue: DataFrame, source: str, target: str) -> DataFrame:
    links = _linked(catalogue)
    pairs = links.groupBy(source, target).agg(F.countDistinct("product_id").alias("support"))
    totals = links.groupBy(source).agg(F.countDistinct("product_id").alias("total"))
    w = Window.partitionBy(source).orderBy(F.col("support").desc(), F.col(target).asc())
    return (
        pairs.join(totals, source)
        .select(
            source,
            target,
            "support",
            (F.col("support") / F.col("total")).alias("share"),
            F.row_number().over(w).alias("rank"),
        )
    )


def l1l3_to_l1l2(catalogue: DataFrame) -> DataFrame:
    """Each L1L3 category with the L1L2 categories it occurs under: support, share, rank."""
    return _mapping(catalogue, "l1l3", "l1l2")


def l1l2_to_l1l3(catalogue: DataFrame) -> DataFrame:
    """Each L1L2 category with the L1L3 categories under it: support, share, rank."""
    return _mapping(catalogue, "l1l2", "l1l3")


def cooccurring_l1l3(catalogue: DataFrame) -> DataFrame:
    """Products shared by each unordered pair of different L1L3 categories.

    The self-join is on product id, so each product only pairs its own few
    categories with each other.
    """
    pc = (
        category_entries(catalogue)
        .filter(F.col("l1l3").isNotNull())
        .select("product_id", "l1l3")
        .distinct()
    )
    a = pc.select("product_id", F.col("l1l3").alias("category_a"))
    b = pc.select("product_id", F.col("l1l3").alias("category_b"))
    return (
        a.join(b, "product_id")
        .filter(F.col("category_a") < F.col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.count("*").alias("support"))
    )


def brand_key(c: str = "brand") -> F.Column:
    return F.lower(F.col(c))


def brand_list(catalogue: DataFrame) -> DataFrame:
    """Brands (lower-cased) with distinct-product support, L1L3 categories and verticals."""
    rows = catalogue.filter(F.col("brand").isNotNull()).select(
        brand_key().alias("brand_key"),
        "product_id",
        "l1_name",
        F.explode_outer(l1l3_array()).alias("category"),
    )
    return rows.groupBy("brand_key").agg(
        F.countDistinct("product_id").alias("support"),
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.array_sort(F.collect_set("l1_name")).alias("verticals"),
    )


SPECIAL_CHAR = r"[^\p{L}\p{Nd} ]"


def special_brands(catalogue: DataFrame) -> DataFrame:
    """Brands whose key holds a character other than a letter, digit or space."""
    rows = (
        catalogue.filter(F.col("brand").isNotNull())
        .select(brand_key().alias("brand_key"), "product_id")
        .filter(F.col("brand_key").rlike(SPECIAL_CHAR))
    )
    return rows.groupBy("brand_key").agg(
        F.countDistinct("product_id").alias("support"),
    ).select(
        "brand_key",
        "support",
        F.array_sort(
            F.array_distinct(F.regexp_extract_all("brand_key", F.lit(SPECIAL_CHAR), 0))
        ).alias("special_chars"),
    )


def transpose_attributes(catalogue: DataFrame, attributes: list[str] = TEXT_ATTRIBUTES) -> DataFrame:
    """One row per distinct (product, vertical, L1L3 category, attribute, value)."""
    wide = catalogue.select(
        "product_id", "l1_name", F.explode(l1l3_array()).alias("category"), *attributes
    )
    return (
        wide.unpivot(["product_id", "l1_name", "category"], attributes, "attribute", "value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )


def number_text(c: str) -> F.Column:
    """A numeric column written in its shortest decimal form ('323.81', '0.0', '64')."""
    text = F.col(c).cast("string")
    plain = F.regexp_replace(F.col(c).cast("decimal(38,12)").cast("string"), "(\\.[0-9]+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def transpose_numeric(
    catalogue: DataFrame,
    numeric_columns: list[str] = NUMERIC_COLUMNS,
    number_unit_columns: list[str] = NUMBER_UNIT_COLUMNS,
) -> DataFrame:
    """Numeric columns and number-with-unit text columns as (product, category, attribute, value)."""
    cols = numeric_columns + number_unit_columns
    wide = catalogue.select(
        "product_id",
        "l1_name",
        F.explode(l1l3_array()).alias("category"),
        *[number_text(c).alias(c) for c in numeric_columns],
        *number_unit_columns,
    )
    return (
        wide.unpivot(["product_id", "l1_name", "category"], cols, "attribute", "value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )


def hard_filter_value_counts(catalogue: DataFrame, filters: list[str] = FILTER_ATTRIBUTES) -> DataFrame:
    """Distinct products per (vertical, filter attribute, normalised value)."""
    long = catalogue.select("product_id", "l1_name", *filters).unpivot(
        ["product_id", "l1_name"], filters, "attribute", "value"
    )
    return (
        long.filter(F.col("value").isNotNull())
        .select("l1_name", "attribute", value_key("value").alias("value_key"), "product_id")
        .groupBy("l1_name", "attribute", "value_key")
        .agg(F.countDistinct("product_id").alias("support"))
    )


DEFAULT_MINIMUMS = {
    "attributes": 100,
    "products": 400_000,
    "brands": 3_500,
    "l1l2": 70,
    "l1l3": 290,
}


class CatalogueGateError(RuntimeError):
    """Raised in strict mode when the catalogue is smaller than its minimums."""


def quality_gate(
    catalogue: DataFrame,
    minimums: dict[str, int] | None = None,
    attributes: list[str] = OPEN_ATTRIBUTES,
) -> DataFrame:
    """One (check, observed, minimum, passed) row per size check over all verticals.

    All five observations come from a single aggregation pass over the catalogue.
    """
    m = {**DEFAULT_MINIMUMS, **(minimums or {})}
    entries = catalogue.select(
        "product_id",
        "l1_name",
        "brand",
        *attributes,
        F.explode_outer("categories").alias("c"),
    )
    agg = entries.agg(
        F.countDistinct("product_id").alias("products"),
        F.countDistinct(F.lower("brand")).alias("brands"),
        F.countDistinct(F.when(F.col("c.l2").isNotNull(), F.struct("l1_name", F.col("c.l2")))).alias("l1l2"),
        F.countDistinct(F.when(F.col("c.l3").isNotNull(), F.struct("l1_name", F.col("c.l3")))).alias("l1l3"),
        *[F.max(F.col(a).isNotNull().cast("int")).alias(f"filled_{a}") for a in attributes],
    )
    filled = sum((F.coalesce(F.col(f"filled_{a}"), F.lit(0)) for a in attributes), F.lit(0))
    wide = agg.select(
        filled.cast("bigint").alias("attributes"),
        F.col("products").cast("bigint"),
        F.col("brands").cast("bigint"),
        F.col("l1l2").cast("bigint"),
        F.col("l1l3").cast("bigint"),
    )
    checks = ["attributes", "products", "brands", "l1l2", "l1l3"]
    long = wide.unpivot([], checks, "check", "observed")
    mins = F.create_map(*[x for c in checks for x in (F.lit(c), F.lit(m[c]).cast("bigint"))])
    return long.select(
        "check",
        "observed",
        mins[F.col("check")].alias("minimum"),
        (F.col("observed") >= mins[F.col("check")]).alias("passed"),
    )


def enforce_gate(gate: DataFrame) -> DataFrame:
    """Fail when any check of a quality-gate report did not pass (strict mode)."""
    failed = gate.filter(~F.col("passed")).collect()
    if failed:
        names = ", ".join(f"{r['check']} {r['observed']} < {r['minimum']}" for r in failed)
        raise CatalogueGateError(f"catalogue below its minimums: {names}")
    return gate


COMPARED_COLUMNS = [
    "l1_name", "categories", "brand", "name_text", "colour", "material", "pattern", "gender",
    "pack_size", "weight", "price", "mrp", "storage_gb",
]


def represent(catalogue: DataFrame) -> DataFrame:
    """One row per product id: the latest update, then the smallest price (nulls last), then the smallest other columns (nulls first)."""
    best = F.min_by(
        F.struct(*COMPARED_COLUMNS),
        F.struct(-F.unix_micros("updated_at"), F.col("price").isNull(), F.col("price"), F.struct(*COMPARED_COLUMNS)),
    )
    return catalogue.groupBy("product_id").agg(best.alias("r")).select("product_id", "r.*")


def change_summary(new: DataFrame, old: DataFrame, columns: list[str] = COMPARED_COLUMNS) -> DataFrame:
    """Compare two catalogue snapshots.

    A products row counts added, removed, changed and unchanged ids; then one
    row per compared column gives its fill and distinct counts before and after.
    """
    n = represent(new).withColumn("_present", F.lit(True))
    o = represent(old).withColumn("_present", F.lit(True))
    j = n.alias("n").join(o.alias("o"), "product_id", "full_outer")
    in_new = F.col("n._present").isNotNull()
    in_old = F.col("o._present").isNotNull()
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
    products = j.agg(
        F.count_if(in_new & ~in_old).alias("added"),
        F.count_if(in_old & ~in_new).alias("removed"),
        F.count_if(in_new & in_old & ~same).alias("changed"),
        F.count_if(in_new & in_old & same).alias("unchanged"),
    ).select(
        F.lit("products").alias("metric"),
        F.lit(None).cast("string").alias("attribute"),
        *[F.col(c).cast("bigint").alias(c) for c in ["added", "removed", "changed", "unchanged"]],
        *[F.lit(None).cast("bigint").alias(c) for c in ["filled_old", "filled_new", "distinct_old", "distinct_new"]],
    )

    # One row for each value of each column, then a count of these rows: no plan with an aggregate for every column.
    def values(df: DataFrame, is_new: bool) -> DataFrame:
        texts = [F.to_json(c) if c == "categories" else F.col(c).cast("string") for c in columns]
        return df.select(F.lit(is_new).alias("is_new"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("attribute"), text.alias("value")) for c, text in zip(columns, texts, strict=True)
        ])))

    counted = values(o, False).unionByName(values(n, True)).groupBy("attribute", "value").agg(
        F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
    )
    known = F.col("value").isNotNull()
    attrs = counted.groupBy("attribute").agg(
        F.sum(F.when(known, F.col("old")).otherwise(0)).alias("filled_old"), F.sum(F.when(known, F.col("new")).otherwise(0)).alias("filled_new"),
        F.count_if(known & (F.col("old") > 0)).alias("distinct_old"), F.count_if(known & (F.col("new") > 0)).alias("distinct_new"),
    )
    # Empty catalogues have no values, but every column keeps its row.
    named = new.sparkSession.createDataFrame([(c,) for c in columns], "attribute string")
    attrs = named.join(attrs, "attribute", "left").select(
        F.lit("attribute").alias("metric"),
        "attribute",
        *[F.lit(None).cast("bigint").alias(c) for c in ["added", "removed", "changed", "unchanged"]],
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["filled_old", "filled_new", "distinct_old", "distinct_new"]],
    )
    return products.unionByName(attrs)


def filter_entries(catalogue: DataFrame, filters: list[str] = FILTER_ATTRIBUTES) -> DataFrame:
    """Distinct (vertical, filter attribute, normalised value, product)."""
    long = catalogue.select("product_id", "l1_name", *filters).unpivot(
        ["product_id", "l1_name"], filters, "attribute", "value"
    )
    return long.filter(F.col("value").isNotNull()).select(
        "l1_name", "attribute", value_key("value").alias("value_key"), "product_id"
    ).distinct()


def filter_word_index(
    catalogue: DataFrame,
    filters: list[str] = FILTER_ATTRIBUTES,
    list_size: int = 100_000,
) -> DataFrame:
    """Products per (vertical, filter attribute, normalised value), for hard filtering.

    A value's products are spread by hash over as many rows (``bucket``) as keep
    each list near ``list_size``, so no row or task grows with the catalogue;
    the union of a value's rows is its product set.
    """
    entries = filter_entries(catalogue, filters)
    keys = ["l1_name", "attribute", "value_key"]
    sizes = entries.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.ceil(F.count("*") / list_size).alias("_buckets")
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    spread = entries.join(sizes, same).withColumn(
        "bucket", F.pmod(F.xxhash64("product_id"), F.col("_buckets")).cast("int")
    )
    out = spread.groupBy(*keys, "bucket").agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    return out.select(*keys, F.size("products").cast("bigint").alias("product_count"), "products", "bucket")


def token_entries(catalogue: DataFrame) -> DataFrame:
    """Distinct (vertical, title token, product)."""
    return catalogue.select(
        "l1_name", F.explode(F.array_distinct(tokens("name_text"))).alias("token"), "product_id"
    ).distinct()


def open_token_index(catalogue: DataFrame, buckets: int = 1) -> DataFrame:
    """Products per (vertical, title token), ids sorted ascending.

    Ids are first gathered per (token, id range) in parallel, then the sorted
    range pieces are concatenated in range order, so no task sorts a whole list.
    With ``buckets`` > 1 the list of a token is split by product-id hash into
    that many rows (a ``bucket`` column is added), which bounds the size of a
    row for tokens found in a large share of all titles.
    """
    pt = token_entries(catalogue)
    keys = ["l1_name", "token"]
    if buckets > 1:
        pt = pt.withColumn("bucket", F.pmod(F.xxhash64("product_id"), F.lit(buckets)).cast("int"))
        keys = keys + ["bucket"]
    ranged = pt.withColumn("range", F.floor(F.col("product_id") / F.lit(1 << 20)))
    pieces = ranged.groupBy(*keys, "range").agg(F.array_sort(F.collect_list("product_id")).alias("ids"))
    out = pieces.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("range", "ids"))).alias("parts"))
    return out.select(
        *keys, F.flatten(F.transform("parts", lambda p: p["ids"])).alias("products"),
    ).select(*keys, F.size("products").cast("bigint").alias("product_count"), "products")


def index_entries(catalogue: DataFrame) -> DataFrame:
    """Distinct (l1_name, attribute, entry, product_id) of both indexes: title tokens and filter values."""
    titles = token_entries(catalogue).select("l1_name", F.lit("name_text").alias("attribute"), F.col("token").alias("entry"), "product_id")
    return titles.unionByName(filter_entries(catalogue).withColumnRenamed("value_key", "entry"))


def index_delta(new: DataFrame, old: DataFrame) -> DataFrame:
    """Which products enter and leave each entry of both indexes when ``new`` replaces ``old``.

    Both catalogues' index rows meet in one aggregation; rows found in both are
    dropped, so a serving index is patched with what is left.
    """
    keys = ["l1_name", "attribute", "entry", "product_id"]
    return (
        index_entries(new).withColumn("is_new", F.lit(True)).unionByName(index_entries(old).withColumn("is_new", F.lit(False)))
        .groupBy(*keys).agg(F.min("is_new").alias("only_new"), F.max("is_new").alias("any_new"))
        .filter(F.col("only_new") == F.col("any_new"))
        .select(*keys, F.when(F.col("only_new"), "add").otherwise("remove").alias("change"))
    )


# ------------------------------------------------------------ reference SQL
# DuckDB statements over views named after the input tables; tests compare
# each with the Spark query of the same name.

_ENTRIES = rf"""WITH clean AS ({CLEAN_CATALOGUE_SQL}),
e AS (SELECT product_id, l1_name, unnest(categories) AS c FROM clean)"""

CATEGORY_COUNTS_SQL = rf"""{_ENTRIES}
SELECT 'l1l2' AS level, l1_name || '>' || c.l2 AS category, l1_name, count(DISTINCT product_id) AS support
FROM e WHERE c.l2 IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'l1l3', l1_name || '>' || c.l3, l1_name, count(DISTINCT product_id)
FROM e WHERE c.l3 IS NOT NULL GROUP BY ALL"""

L1L3_TO_L1L2_SQL = rf"""{_ENTRIES},
linked AS (SELECT DISTINCT product_id, l1_name || '>' || c.l3 AS l1l3, l1_name || '>' || c.l2 AS l1l2
           FROM e WHERE c.l2 IS NOT NULL AND c.l3 IS NOT NULL),
pair AS (SELECT l1l3, l1l2, count(DISTINCT product_id) AS support FROM linked GROUP BY ALL),
tot AS (SELECT l1l3, count(DISTINCT product_id) AS n FROM linked GROUP BY ALL)
SELECT l1l3, l1l2, support, support / n AS share,
       CAST(row_number() OVER (PARTITION BY l1l3 ORDER BY support DESC, l1l2) AS INTEGER) AS rank
FROM pair JOIN tot USING (l1l3)"""

L1L2_TO_L1L3_SQL = rf"""{_ENTRIES},
linked AS (SELECT DISTINCT product_id, l1_name || '>' || c.l3 AS l1l3, l1_name || '>' || c.l2 AS l1l2
           FROM e WHERE c.l2 IS NOT NULL AND c.l3 IS NOT NULL),
pair AS (SELECT l1l2, l1l3, count(DISTINCT product_id) AS support FROM linked GROUP BY ALL),
tot AS (SELECT l1l2, count(DISTINCT product_id) AS n FROM linked GROUP BY ALL)
SELECT l1l2, l1l3, support, support / n AS share,
       CAST(row_number() OVER (PARTITION BY l1l2 ORDER BY support DESC, l1l3) AS INTEGER) AS rank
FROM pair JOIN tot USING (l1l2)"""

COOCCURRING_L1L3_SQL = rf"""{_ENTRIES},
pc AS (SELECT DISTINCT product_id, l1_name || '>' || c.l3 AS cat FROM e WHERE c.l3 IS NOT NULL)
SELECT a.cat AS category_a, b.cat AS category_b, count(DISTINCT a.product_id) AS support
FROM pc a JOIN pc b ON a.product_id = b.product_id AND a.cat < b.cat GROUP BY ALL"""

HARD_FILTER_VALUE_COUNTS_SQL = rf"""WITH clean AS ({CLEAN_CATALOGUE_SQL}),
long AS (UNPIVOT (SELECT product_id, l1_name, colour, material, pattern, gender FROM clean)
         ON colour, material, pattern, gender INTO NAME attribute VALUE value)
SELECT l1_name, attribute, regexp_replace(lower(value), '\s+', ' ', 'g') AS value_key,
       count(DISTINCT product_id) AS support
FROM long WHERE value IS NOT NULL GROUP BY ALL"""

CATALOGUE_VERTICAL_SCAN_SQL = rf"""WITH clean AS ({CLEAN_CATALOGUE_SQL})
SELECT * FROM clean WHERE l1_name = 'Fashion'"""

CATALOGUE_INGEST_SQL = CLEAN_CATALOGUE_SQL

OPEN_TOKEN_INDEX_SQL = rf"""WITH clean AS ({CLEAN_CATALOGUE_SQL}),
pt AS (SELECT DISTINCT l1_name, product_id,
              unnest(regexp_extract_all(lower(name_text), '[\p{{L}}\p{{M}}\p{{N}}]+')) AS token
       FROM clean)
SELECT l1_name, token, count(*) AS product_count, list_sort(list(product_id)) AS products
FROM pt GROUP BY ALL"""

FILTER_WORD_INDEX_SQL = rf"""WITH clean AS ({CLEAN_CATALOGUE_SQL}),
long AS (UNPIVOT (SELECT product_id, l1_name, colour, material, pattern, gender FROM clean)
         ON colour, material, pattern, gender INTO NAME attribute VALUE value),
k AS (SELECT DISTINCT l1_name, attribute, regexp_replace(lower(value), '\s+', ' ', 'g') AS value_key, product_id
      FROM long WHERE value IS NOT NULL)
SELECT l1_name, attribute, value_key, count(*) AS product_count, list_sort(list(product_id)) AS products,
       0 AS bucket
FROM k GROUP BY ALL"""

_INDEX_ENTRIES = r"""SELECT l1_name, 'name_text' AS attribute,
         unnest(regexp_extract_all(lower(name_text), '[\p{{L}}\p{{M}}\p{{N}}]+')) AS entry, product_id FROM {0}
  UNION
  SELECT l1_name, attribute, regexp_replace(lower(value), '\s+', ' ', 'g'), product_id
  FROM (UNPIVOT (SELECT product_id, l1_name, colour, material, pattern, gender FROM {0})
        ON colour, material, pattern, gender INTO NAME attribute VALUE value)"""

INDEX_DELTA_SQL = f"""WITH new_products AS ({CLEAN_CATALOGUE_SQL}),
old_products AS ({CLEAN_CATALOGUE_SQL.replace("FROM products", "FROM products_prev")}),
n AS ({_INDEX_ENTRIES.format("new_products")}),
o AS ({_INDEX_ENTRIES.format("old_products")})
SELECT *, 'add' AS change FROM (SELECT * FROM n EXCEPT SELECT * FROM o)
UNION ALL SELECT *, 'remove' FROM (SELECT * FROM o EXCEPT SELECT * FROM n)"""

_L1L3_ROWS = f"""WITH clean AS ({CLEAN_CATALOGUE_SQL}),
rc AS (SELECT *, list_transform(list_filter(categories, lambda e: e.l3 IS NOT NULL), lambda e: l1_name || '>' || e.l3) AS cs
       FROM clean),
rcat AS (SELECT * EXCLUDE (cs), unnest(CASE WHEN len(coalesce(cs, [])) > 0 THEN cs ELSE [NULL::VARCHAR] END) AS category
         FROM rc)"""

BRAND_LIST_SQL = rf"""{_L1L3_ROWS}
SELECT lower(brand) AS brand_key, count(DISTINCT product_id) AS support,
       coalesce(list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))), []) AS categories,
       list_sort(list_distinct(list(l1_name))) AS verticals
FROM rcat WHERE brand IS NOT NULL GROUP BY ALL"""

SPECIAL_BRANDS_SQL = rf"""WITH clean AS ({CLEAN_CATALOGUE_SQL}),
b AS (SELECT lower(brand) AS brand_key, product_id FROM clean WHERE brand IS NOT NULL)
SELECT brand_key, count(DISTINCT product_id) AS support,
       list_sort(list_distinct(regexp_extract_all(brand_key, '[^\p{{L}}\p{{Nd}} ]'))) AS special_chars
FROM b WHERE regexp_matches(brand_key, '[^\p{{L}}\p{{Nd}} ]') GROUP BY ALL"""

TRANSPOSE_ATTRIBUTES_SQL = rf"""{_L1L3_ROWS}
SELECT DISTINCT product_id, l1_name, category, attribute, value FROM (
  UNPIVOT (SELECT product_id, l1_name, category, brand, name_text, colour, material, pattern, gender, pack_size, weight FROM rcat)
  ON brand, name_text, colour, material, pattern, gender, pack_size, weight INTO NAME attribute VALUE value)
WHERE value IS NOT NULL"""

CATALOGUE_QUALITY_GATE_SQL = rf"""WITH clean AS ({CLEAN_CATALOGUE_SQL}),
e AS (SELECT l1_name, unnest(categories) AS c FROM clean),
obs AS (
  SELECT 'attributes' AS "check",
         (count(colour) > 0)::INT + (count(material) > 0)::INT + (count(pattern) > 0)::INT + (count(gender) > 0)::INT
         + (count(pack_size) > 0)::INT + (count(weight) > 0)::INT + (count(price) > 0)::INT + (count(mrp) > 0)::INT
         + (count(storage_gb) > 0)::INT AS observed, 100 AS minimum FROM clean
  UNION ALL SELECT 'products', count(DISTINCT product_id), 400000 FROM clean
  UNION ALL SELECT 'brands', count(DISTINCT lower(brand)), 3500 FROM clean
  UNION ALL SELECT 'l1l2', count(DISTINCT (l1_name, c.l2)) FILTER (WHERE c.l2 IS NOT NULL), 70 FROM e
  UNION ALL SELECT 'l1l3', count(DISTINCT (l1_name, c.l3)) FILTER (WHERE c.l3 IS NOT NULL), 290 FROM e)
SELECT "check", observed, minimum, observed >= minimum AS passed FROM obs"""

TRANSPOSE_NUMERIC_SQL = rf"""{_L1L3_ROWS}
SELECT DISTINCT product_id, l1_name, category, attribute, value FROM (
  UNPIVOT (SELECT product_id, l1_name, category, CAST(price AS VARCHAR) AS price, CAST(mrp AS VARCHAR) AS mrp,
                  CAST(storage_gb AS VARCHAR) AS storage_gb, pack_size, weight FROM rcat)
  ON price, mrp, storage_gb, pack_size, weight INTO NAME attribute VALUE value)
WHERE value IS NOT NULL"""

CATALOGUE_CHANGE_SUMMARY_SQL = rf"""WITH clean AS ({CLEAN_CATALOGUE_SQL}),
clean_prev AS ({CLEAN_CATALOGUE_SQL.replace(" FROM products ", " FROM products_prev ")}),
n AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, price ASC NULLS LAST,
        l1_name NULLS FIRST, list_transform(categories, lambda e: [coalesce('1' || e.l2, '0'), coalesce('1' || e.l3, '0')]) NULLS FIRST,
        brand NULLS FIRST, name_text NULLS FIRST, colour NULLS FIRST, material NULLS FIRST, pattern NULLS FIRST, gender NULLS FIRST,
        pack_size NULLS FIRST, weight NULLS FIRST, mrp NULLS FIRST, storage_gb NULLS FIRST) = 1),
o AS (SELECT * FROM clean_prev QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, price ASC NULLS LAST,
        l1_name NULLS FIRST, list_transform(categories, lambda e: [coalesce('1' || e.l2, '0'), coalesce('1' || e.l3, '0')]) NULLS FIRST,
        brand NULLS FIRST, name_text NULLS FIRST, colour NULLS FIRST, material NULLS FIRST, pattern NULLS FIRST, gender NULLS FIRST,
        pack_size NULLS FIRST, weight NULLS FIRST, mrp NULLS FIRST, storage_gb NULLS FIRST) = 1),
j AS (SELECT n.product_id AS nid, o.product_id AS oid, (n.l1_name IS NOT DISTINCT FROM o.l1_name AND n.categories IS NOT DISTINCT FROM o.categories AND n.brand IS NOT DISTINCT FROM o.brand AND n.name_text IS NOT DISTINCT FROM o.name_text AND n.colour IS NOT DISTINCT FROM o.colour AND n.material IS NOT DISTINCT FROM o.material AND n.pattern IS NOT DISTINCT FROM o.pattern AND n.gender IS NOT DISTINCT FROM o.gender AND n.pack_size IS NOT DISTINCT FROM o.pack_size AND n.weight IS NOT DISTINCT FROM o.weight AND n.price IS NOT DISTINCT FROM o.price AND n.mrp IS NOT DISTINCT FROM o.mrp AND n.storage_gb IS NOT DISTINCT FROM o.storage_gb) AS same
      FROM n FULL OUTER JOIN o ON n.product_id = o.product_id)
SELECT 'products' AS metric, NULL::VARCHAR AS attribute,
       count(*) FILTER (WHERE oid IS NULL) AS added, count(*) FILTER (WHERE nid IS NULL) AS removed,
       count(*) FILTER (WHERE nid IS NOT NULL AND oid IS NOT NULL AND NOT same) AS changed,
       count(*) FILTER (WHERE nid IS NOT NULL AND oid IS NOT NULL AND same) AS unchanged,
       NULL::BIGINT AS filled_old, NULL::BIGINT AS filled_new, NULL::BIGINT AS distinct_old, NULL::BIGINT AS distinct_new
FROM j
UNION ALL
SELECT 'attribute', attribute, NULL, NULL, NULL, NULL, filled_old, filled_new, distinct_old, distinct_new FROM (
  SELECT 'l1_name' AS attribute, (SELECT count(l1_name) FROM o) AS filled_old, (SELECT count(l1_name) FROM n) AS filled_new, (SELECT count(DISTINCT l1_name) FROM o) AS distinct_old, (SELECT count(DISTINCT l1_name) FROM n) AS distinct_new
  UNION ALL SELECT 'categories' AS attribute, (SELECT count(categories) FROM o) AS filled_old, (SELECT count(categories) FROM n) AS filled_new, (SELECT count(DISTINCT categories) FROM o) AS distinct_old, (SELECT count(DISTINCT categories) FROM n) AS distinct_new
  UNION ALL SELECT 'brand' AS attribute, (SELECT count(brand) FROM o) AS filled_old, (SELECT count(brand) FROM n) AS filled_new, (SELECT count(DISTINCT brand) FROM o) AS distinct_old, (SELECT count(DISTINCT brand) FROM n) AS distinct_new
  UNION ALL SELECT 'name_text' AS attribute, (SELECT count(name_text) FROM o) AS filled_old, (SELECT count(name_text) FROM n) AS filled_new, (SELECT count(DISTINCT name_text) FROM o) AS distinct_old, (SELECT count(DISTINCT name_text) FROM n) AS distinct_new
  UNION ALL SELECT 'colour' AS attribute, (SELECT count(colour) FROM o) AS filled_old, (SELECT count(colour) FROM n) AS filled_new, (SELECT count(DISTINCT colour) FROM o) AS distinct_old, (SELECT count(DISTINCT colour) FROM n) AS distinct_new
  UNION ALL SELECT 'material' AS attribute, (SELECT count(material) FROM o) AS filled_old, (SELECT count(material) FROM n) AS filled_new, (SELECT count(DISTINCT material) FROM o) AS distinct_old, (SELECT count(DISTINCT material) FROM n) AS distinct_new
  UNION ALL SELECT 'pattern' AS attribute, (SELECT count(pattern) FROM o) AS filled_old, (SELECT count(pattern) FROM n) AS filled_new, (SELECT count(DISTINCT pattern) FROM o) AS distinct_old, (SELECT count(DISTINCT pattern) FROM n) AS distinct_new
  UNION ALL SELECT 'gender' AS attribute, (SELECT count(gender) FROM o) AS filled_old, (SELECT count(gender) FROM n) AS filled_new, (SELECT count(DISTINCT gender) FROM o) AS distinct_old, (SELECT count(DISTINCT gender) FROM n) AS distinct_new
  UNION ALL SELECT 'pack_size' AS attribute, (SELECT count(pack_size) FROM o) AS filled_old, (SELECT count(pack_size) FROM n) AS filled_new, (SELECT count(DISTINCT pack_size) FROM o) AS distinct_old, (SELECT count(DISTINCT pack_size) FROM n) AS distinct_new
  UNION ALL SELECT 'weight' AS attribute, (SELECT count(weight) FROM o) AS filled_old, (SELECT count(weight) FROM n) AS filled_new, (SELECT count(DISTINCT weight) FROM o) AS distinct_old, (SELECT count(DISTINCT weight) FROM n) AS distinct_new
  UNION ALL SELECT 'price' AS attribute, (SELECT count(price) FROM o) AS filled_old, (SELECT count(price) FROM n) AS filled_new, (SELECT count(DISTINCT price) FROM o) AS distinct_old, (SELECT count(DISTINCT price) FROM n) AS distinct_new
  UNION ALL SELECT 'mrp' AS attribute, (SELECT count(mrp) FROM o) AS filled_old, (SELECT count(mrp) FROM n) AS filled_new, (SELECT count(DISTINCT mrp) FROM o) AS distinct_old, (SELECT count(DISTINCT mrp) FROM n) AS distinct_new
  UNION ALL SELECT 'storage_gb' AS attribute, (SELECT count(storage_gb) FROM o) AS filled_old, (SELECT count(storage_gb) FROM n) AS filled_new, (SELECT count(DISTINCT storage_gb) FROM o) AS distinct_old, (SELECT count(DISTINCT storage_gb) FROM n) AS distinct_new)"""
