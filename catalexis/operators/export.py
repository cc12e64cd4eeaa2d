"""Published corpora: word, phrase, entity and numeric documents and their file and table sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# ----------------------------------------------------------------------- sinks
def _flat(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text, for sinks that only take scalars (CSV, JDBC)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


# Timestamps are written and read with microseconds (the default keeps milliseconds).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json(df: DataFrame, path: str) -> str:
    """Write JSON lines to a new folder."""
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write CSV with a header to a new folder; arrays and maps as JSON text, quotes doubled."""
    (
        _flat(df).write.mode("errorifexists")
        .option("header", "true")
        .option("escape", '"')
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, mode: str = "overwrite") -> None:
    """Publish a table to a relational database; nested columns are stored as JSON text."""
    _flat(df).write.mode(mode).jdbc(url, table, properties=properties or {})


def read_jdbc(spark, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def scan_json(spark, path: str, schema: str | T.StructType) -> DataFrame:
    """Read JSON lines with a declared schema; malformed lines land in ``_corrupt_record``."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    schema = schema.add("_corrupt_record", "string")
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )


def scan_delimited(spark, path: str, sep: str = ",", schema: str | None = None) -> DataFrame:
    """Read a curated CSV or TSV list with a header row."""
    r = spark.read.option("header", "true").option("escape", '"').option("sep", sep)
    if schema:
        r = r.schema(schema)
    return r.csv(path)


def read_wordlist(spark, path: str) -> DataFrame:
    """A word list stored as (optionally gzip) text, one word per line, as column ``entry``."""
    return spark.read.text(path).select(F.col("value").alias("entry"))


# ---------------------------------------------------------------- word corpus
def word_corpus_w2r(one_to_one: DataFrame, combined_rightwords: DataFrame) -> DataFrame:
    """Chosen corrections plus an identity row per rightword; one row per wrongword."""
    identity = combined_rightwords.select(F.col("rightword").alias("wrongword")).distinct().select(
        "wrongword", F.col("wrongword").alias("rightword"), F.lit(1.0).alias("final_score"), F.lit(True).alias("is_identity")
    )
    chosen = one_to_one.join(identity.select("wrongword"), "wrongword", "left_anti").select(
        "wrongword", "rightword", "final_score", F.lit(False).alias("is_identity")
    )
    return identity.unionByName(chosen)


def word_corpus_r2x(one_to_one: DataFrame, combined_rightwords: DataFrame) -> DataFrame:
    """Each (vertical, rightword) with the sorted wrongwords whose chosen correction it is."""
    variants = one_to_one.groupBy("rightword").agg(F.array_sort(F.collect_set("wrongword")).alias("variants"))
    return (
        combined_rightwords.select("l1_name", "rightword")
        .join(variants, "rightword", "left")
        .select(
            "l1_name", "rightword",
            F.coalesce("variants", F.array().cast("array<string>")).alias("variants"),
        )
        .select("l1_name", "rightword", "variants", F.size("variants").alias("n_variants"))
    )


def word_variants_with_properties(
    one_to_one: DataFrame, word_properties: DataFrame
) -> DataFrame:
    """Every word token with its chosen variants: one identity row per token plus one per wrongword.

    ``word_properties`` is the word part of the token records (additional
    tokens included). Corrections apply in each vertical where their rightword
    is a token.
    """
    props = word_properties.select("l1_name", "token", "categories", "entities", "synonyms", "is_additional")
    identity = props.select(
        "l1_name", F.col("token").alias("variant"), "token", F.lit(1.0).alias("score"),
        F.lit(True).alias("is_identity"), "categories", "entities", "synonyms", "is_additional",
    )
    corrections = one_to_one.select(F.col("wrongword").alias("variant"), F.col("rightword").alias("token"), F.col("final_score").alias("score"))
    variants = corrections.join(props, "token").join(
        props.select("l1_name", F.col("token").alias("variant")), ["l1_name", "variant"], "left_anti"
    ).select(
        "l1_name", "variant", "token", "score", F.lit(False).alias("is_identity"),
        "categories", "entities", "synonyms", "is_additional",
    )
    return identity.unionByName(variants)


def phrase_variants_with_properties(phrase_variants: DataFrame, phrase_properties: DataFrame) -> DataFrame:
    """Each phrase lookup key with its phrase and that phrase's properties."""
    props = phrase_properties.select(F.col("l1_name"), F.col("token").alias("phrase"), "categories", "entities", "synonyms", "is_additional")
    return phrase_variants.join(props, ["l1_name", "phrase"], "left").select(
        "l1_name", "variant_key", "phrase",
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        F.coalesce("entities", F.array().cast("array<string>")).alias("entities"),
        "synonyms", F.coalesce("is_additional", F.lit(False)).alias("is_additional"), "source",
    )


def word_corpus_views(word_variants: DataFrame) -> dict[str, DataFrame]:
    """The seven published views of the word corpus, in publication order."""
    doc = word_variants.groupBy("l1_name", "token").agg(
        F.first("categories").alias("categories"),
        F.first("entities").alias("entities"),
        F.first("synonyms").alias("synonyms"),
        F.array_sort(F.collect_list(F.struct("variant", "score", "is_identity"))).alias("variants"),
    )
    return {
        "full": word_variants,
        "documents": doc.select("l1_name", "token", F.to_json(F.struct("token", "categories", "entities", "synonyms", "variants")).alias("doc")),
        "r2x": word_variants.groupBy("l1_name", "token").agg(F.array_sort(F.collect_set("variant")).alias("variants")),
        "w2r": word_variants.select("l1_name", "variant", "token", "score", "is_identity"),
        "w2r_errors": word_variants.filter(~F.col("is_identity")).select("l1_name", "variant", "token", "score"),
        "r2categories": doc.select("l1_name", "token", "categories"),
        "r2properties": doc.select("l1_name", "token", "entities", "synonyms"),
    }


def write_views(views: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each view as JSON lines and CSV under ``out_dir``/<view>/."""
    paths = {}
    for name, df in views.items():
        base = os.path.join(out_dir, name)
        write_json(df, os.path.join(base, "json"))
        write_csv(df, os.path.join(base, "csv"))
        paths[name] = base
    return paths


# -------------------------------------------------------------- phrase corpus
def export_phrase_corpus(phrase_variants: DataFrame, merged: DataFrame) -> DataFrame:
    """One document per (vertical, lookup key): phrase, support and categories of the phrase."""
    m = merged.select("l1_name", "phrase", "support", "categories")
    j = phrase_variants.select("l1_name", "variant_key", "phrase").join(m, ["l1_name", "phrase"], "left")
    out = j.select(
        "l1_name", "variant_key", "phrase", "support",
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
    )
    return out.withColumn(
        "doc",
        F.to_json(
            F.struct(F.col("variant_key").alias("key"), "phrase", "support", "categories"),
            {"ignoreNullFields": "false"},
        ),
    )


# -------------------------------------------------------------- entity corpus
def export_entity_corpus(entities: DataFrame) -> DataFrame:
    """One document per (vertical, token): category -> entities with support, best first."""
    per_cat = entities.filter(F.col("category").isNotNull()).groupBy("l1_name", "token", "category").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("support")).alias("o"), "entity", "support"))).alias("_e")
    ).select(
        "l1_name", "token", "category",
        F.transform("_e", lambda x: F.struct(x["entity"].alias("entity"), x["support"].alias("support"))).alias("e"),
    )
    tokens_ = entities.select("l1_name", "token").distinct()
    docs = per_cat.groupBy("l1_name", "token").agg(F.map_from_entries(F.collect_list(F.struct("category", "e"))).alias("entities"))
    empty = F.create_map().cast("map<string,array<struct<entity:string,support:bigint>>>")
    return tokens_.join(docs, ["l1_name", "token"], "left").select(
        "l1_name", "token", F.coalesce("entities", empty).alias("entities")
    ).select("l1_name", "token", "entities", F.size("entities").alias("n_categories"))


# ------------------------------------------------------------- numeric corpus
def export_numeric_corpus(ranges: DataFrame) -> DataFrame:
    """One document per (vertical, category): entity -> its ranges by unit (nulls first) and bucket."""
    per_entity = ranges.groupBy("l1_name", "category", "entity").agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("unit").isNotNull().alias("_u"), "unit", "bucket", "lo", "hi", "support"))
        ).alias("_r")
    ).select(
        "l1_name", "category", "entity",
        F.transform(
            "_r",
            lambda x: F.struct(
                x["unit"].alias("unit"), x["bucket"].alias("bucket"), x["lo"].alias("lo"), x["hi"].alias("hi"), x["support"].alias("support")
            ),
        ).alias("r"),
    )
    docs = per_entity.groupBy("l1_name", "category").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "r"))).alias("ranges")
    )
    return docs.select("l1_name", "category", "ranges", F.size("ranges").alias("n_entities"))
