"""Reading and cleaning the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalexis.functions.text import tokens, trim_ws

PRODUCT_COLUMNS = [
    "product_id", "l1_name", "categories", "brand", "name_text", "colour", "material",
    "pattern", "gender", "pack_size", "weight", "price", "mrp", "storage_gb", "updated_at",
]
TEXT_ATTRIBUTES = ["brand", "name_text", "colour", "material", "pattern", "gender", "pack_size", "weight"]
WORD_ATTRIBUTES = ["brand", "name_text", "colour", "material", "pattern", "gender"]
FILTER_ATTRIBUTES = ["colour", "material", "pattern", "gender"]
NUMERIC_COLUMNS = ["price", "mrp", "storage_gb"]
NUMBER_UNIT_COLUMNS = ["pack_size", "weight"]
OPEN_ATTRIBUTES = ["colour", "material", "pattern", "gender", "pack_size", "weight", "price", "mrp", "storage_gb"]


def clean_strings(df: DataFrame) -> DataFrame:
    """Trim every string field (also l2 and l3 inside ``categories``); blanks become null."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(trim_ws(f.name).alias(f.name))
        elif f.name == "categories":
            cols.append(
                F.transform(
                    "categories",
                    lambda e: F.struct(trim_ws(e["l2"]).alias("l2"), trim_ws(e["l3"]).alias("l3")),
                ).alias("categories")
            )
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def clean_rows(raw: DataFrame) -> DataFrame:
    """Every row with a product id, its strings trimmed with blanks as null.

    Exact repeats stay, so nothing is shuffled and a reader's columns alone are
    scanned. Corpus jobs count distinct products, which repeats don't change.
    """
    return clean_strings(raw).filter(F.col("product_id").isNotNull())


def clean_catalogue(raw: DataFrame) -> DataFrame:
    """The cleaned catalogue as ingestion stores it: ``clean_rows`` without exact repeats.

    Rows that share an id but differ in content are all kept; case and Unicode
    are left alone.
    """
    return clean_rows(raw).distinct()


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Cleaned rows that the catalogue sets aside because they have no product id."""
    return clean_strings(raw).filter(F.col("product_id").isNull())


def read_ingested(spark, path: str, name: str | None = None) -> DataFrame:
    """The cleaned catalogue as written by ingestion (partitioned by ``l1_name``).

    With ``name``, only that vertical's partition folder is listed and read
    (partition pruning), whatever the size of the rest of the catalogue.
    """
    df = spark.read.parquet(path)
    if name is not None:
        df = df.filter(F.col("l1_name") == F.lit(name))
    return df.select(*PRODUCT_COLUMNS)


def vertical(catalogue: DataFrame, name: str) -> DataFrame:
    """One vertical of the cleaned catalogue (exact, case-sensitive match)."""
    return catalogue.filter(F.col("l1_name") == F.lit(name))


def verticals(catalogue: DataFrame) -> DataFrame:
    return catalogue.select("l1_name").distinct()


def category_entries(catalogue: DataFrame) -> DataFrame:
    """One row per categories entry: product_id, l1_name, l2, l3, l1l2, l1l3."""
    e = catalogue.select("product_id", "l1_name", F.explode("categories").alias("c"))
    return e.select(
        "product_id",
        "l1_name",
        F.col("c.l2").alias("l2"),
        F.col("c.l3").alias("l3"),
        F.concat_ws(">", "l1_name", "c.l2").alias("l1l2"),
        F.concat_ws(">", "l1_name", "c.l3").alias("l1l3"),
    ).select(
        "product_id", "l1_name", "l2", "l3",
        F.when(F.col("l2").isNotNull(), F.col("l1l2")).alias("l1l2"),
        F.when(F.col("l3").isNotNull(), F.col("l1l3")).alias("l1l3"),
    )


def l1l3_array(categories: str = "categories", l1: str = "l1_name") -> F.Column:
    """The row's L1L3 categories (entries with a level-3 name), or [null] when none."""
    named = F.filter(F.col(categories), lambda e: e["l3"].isNotNull())
    cats = F.transform(named, lambda e: F.concat_ws(">", F.col(l1), e["l3"]))
    return F.when(F.size(F.coalesce(cats, F.array())) > 0, cats).otherwise(
        F.array(F.lit(None).cast("string"))
    )


def product_texts(catalogue: DataFrame) -> DataFrame:
    """Each row's texts cut into tokens, with its L1L3 categories (``category``) and lower-cased brand.

    ``shared_id`` is the product id where the product has several rows, else null.
    With it ``count_products`` need not tell apart the products of one row.
    """
    shared = catalogue.groupBy("product_id").count().filter(F.col("count") > 1).select("product_id", F.col("product_id").alias("shared_id"))
    return catalogue.select(
        "product_id", "l1_name", F.array_distinct(l1l3_array()).alias("category"), F.lower("brand").alias("brand_key"),
        *[tokens(a).alias(a) for a in TEXT_ATTRIBUTES],
    ).join(shared, "product_id", "left")


def placed_texts(texts: DataFrame) -> DataFrame:
    """``product_texts`` as one row per L1L3 category and attribute that has a text (column ``tokens``)."""
    ids = ["product_id", "shared_id", "l1_name", "category"]
    wide = texts.withColumn("category", F.explode("category")).select(*ids, *TEXT_ATTRIBUTES)
    return wide.unpivot(ids, TEXT_ATTRIBUTES, "attribute", "tokens").filter(F.col("tokens").isNotNull())


def count_products(rows: DataFrame) -> F.Column:
    """Distinct products of a group of ``rows``.

    Rows with a ``shared_id`` must hold a product of one catalogue row once per group.
    """
    if "shared_id" not in rows.columns:
        return F.countDistinct("product_id")
    return F.count(F.when(F.col("shared_id").isNull(), 1)) + F.countDistinct("shared_id")


def _trim_sql(c: str) -> str:
    return f"nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


# Reference SQL (DuckDB) of the cleaned catalogue, for use as a CTE named ``clean``
# over a view ``products``: every string trimmed with blanks as null, ids
# required, exact repeats removed.
CLEAN_CATALOGUE_SQL = (
    "SELECT DISTINCT product_id, "
    + _trim_sql("l1_name") + " AS l1_name, "
    + "list_transform(categories, lambda e: {'l2': " + _trim_sql("e.l2") + ", 'l3': " + _trim_sql("e.l3") + "}) AS categories, "
    + ", ".join(_trim_sql(c) + f" AS {c}" for c in ["brand", "name_text", "colour", "material", "pattern", "gender", "pack_size", "weight"])
    + ", price, mrp, storage_gb, updated_at FROM products WHERE product_id IS NOT NULL"
)
