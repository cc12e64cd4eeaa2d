"""Query normalisation and token-by-token spelling correction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalexis.functions.text import normalise, tokens


def normalise_text(df: DataFrame, column: str = "query") -> DataFrame:
    """Distinct non-null values of ``column`` with their normalised form and token count."""
    return (
        df.select(F.col(column).alias(column))
        .filter(F.col(column).isNotNull())
        .distinct()
        .select(column, tokens(column).alias("_t"))
        .filter(F.size("_t") > 0)
        .select(column, F.array_join("_t", " ").alias("normalised"), F.size("_t").alias("n_tokens"))
    )


def _first_vertical(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per ``key``, the row of the vertical first by name."""
    return df.groupBy(key).agg(F.min(F.struct("l1_name", *cols)).alias("_b")).select(
        key, *[F.col(f"_b.{c}").alias(c) for c in cols]
    )


RULES = ["user_split", "dictionary_split", "known", "corrected", "unchanged"]


def correction_dictionary(
    user_splits: DataFrame, splits: DataFrame, combined_rightwords: DataFrame, one_to_one: DataFrame
) -> DataFrame:
    """token -> (result, rule): the first rule that applies, over all verticals together.

    Built once from the (bounded) vocabulary tables, so each query token meets a
    single equi-join instead of four.
    """
    us = _first_vertical(user_splits, "word", ["left_word", "right_word"]).select(
        F.col("word").alias("token"), F.concat_ws(" ", "left_word", "right_word").alias("result"), F.lit(1).alias("r")
    )
    ds = _first_vertical(splits, "word", ["left_word", "right_word"]).select(
        F.col("word").alias("token"), F.concat_ws(" ", "left_word", "right_word").alias("result"), F.lit(2).alias("r")
    )
    kn = combined_rightwords.select(F.col("rightword").alias("token")).distinct().select(
        "token", F.col("token").alias("result"), F.lit(3).alias("r")
    )
    co = one_to_one.select(F.col("wrongword").alias("token"), F.col("rightword").alias("result"), F.lit(4).alias("r"))
    rules = F.array(*[F.lit(r) for r in RULES])
    return (
        us.unionByName(ds).unionByName(kn).unionByName(co)
        .groupBy("token")
        .agg(F.min(F.struct("r", "result")).alias("_b"))
        .select("token", F.col("_b.result").alias("result"), F.element_at(rules, F.col("_b.r")).alias("rule"))
    )


def spell_check_trace(texts: DataFrame, dictionary: DataFrame, text_col: str = "normalised") -> DataFrame:
    """One row per (text, pos): the token, its result and the rule that produced it."""
    toks = texts.select(text_col).distinct().select(text_col, F.posexplode(F.split(text_col, " ")).alias("pos", "token"))
    return toks.join(dictionary, "token", "left").select(
        text_col, "pos", "token",
        F.coalesce("result", "token").alias("result"),
        F.coalesce("rule", F.lit("unchanged")).alias("rule"),
    )


def spell_check(texts: DataFrame, dictionary: DataFrame, text_col: str = "normalised") -> DataFrame:
    """Each normalised text corrected token by token, order kept."""
    trace = spell_check_trace(texts, dictionary, text_col)
    out = trace.groupBy(text_col).agg(F.array_sort(F.collect_list(F.struct("pos", "result"))).alias("_r"))
    return out.select(
        text_col, F.array_join(F.transform("_r", lambda x: x["result"]), " ").alias("corrected")
    ).select(text_col, "corrected", (F.col("corrected") != F.col(text_col)).alias("changed"))


def normalised_queries(clicks: DataFrame) -> DataFrame:
    return normalise_text(clicks, "query").select("normalised").distinct()


def phrase_text(df: DataFrame, col: str = "phrase") -> F.Column:
    return normalise(col)



def vocabulary_coverage(history: DataFrame, catalogue: DataFrame, trace: DataFrame) -> DataFrame:
    """How much of each vertical's search traffic the vocabulary covers, before and after correction.

    ``history`` holds (query_normalised, sku, freq); a click belongs to the
    vertical of its product (clicks on unknown products are left out).
    ``trace`` is the per-token spell-check trace. Per vertical: total clicks,
    clicks on queries whose every token is a known word, clicks on queries
    whose every token some rule resolved (split, known or corrected), and the
    two shares. Queries are summarised once, then joined to the clicks.
    """
    per_query = trace.groupBy(F.col("normalised").alias("query_normalised")).agg(
        F.bool_and(F.col("rule") == "known").alias("known"),
        F.bool_and(F.col("rule") != "unchanged").alias("resolved"),
    )
    sku_vertical = catalogue.select(F.col("product_id").alias("sku"), "l1_name").distinct()
    clicks = history.join(sku_vertical, "sku").join(per_query, "query_normalised", "left")
    out = clicks.groupBy("l1_name").agg(
        F.sum("freq").alias("clicks"),
        F.sum(F.when(F.col("known"), F.col("freq")).otherwise(0)).alias("known_clicks"),
        F.sum(F.when(F.col("resolved"), F.col("freq")).otherwise(0)).alias("resolved_clicks"),
    )
    return out.select(
        "l1_name",
        F.col("clicks").cast("bigint"),
        F.col("known_clicks").cast("bigint"),
        F.col("resolved_clicks").cast("bigint"),
        F.round(F.try_divide("known_clicks", "clicks"), 6).alias("known_share"),
        F.round(F.try_divide("resolved_clicks", "clicks"), 6).alias("resolved_share"),
    )


# Reference SQL (DuckDB) over a view ``query_clicks``: distinct queries with
# their normalised form and token count.
NORMALISE_TEXT_SQL = """WITH q AS (
  SELECT DISTINCT query, regexp_extract_all(lower(query), '[\\p{L}\\p{M}\\p{N}]+') AS t
  FROM query_clicks WHERE query IS NOT NULL)
SELECT query, array_to_string(t, ' ') AS normalised, CAST(len(t) AS INTEGER) AS n_tokens
FROM q WHERE len(t) > 0"""
