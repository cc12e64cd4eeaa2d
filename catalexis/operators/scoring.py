"""Scoring of correction pairs: spelling, phonetic and click evidence, then one choice per wrongword."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalexis.functions.similarity import dl_similarity
from catalexis.operators.history import CLICK_HISTORY_SQL as _HISTORY
from catalexis.sources.catalogue import CLEAN_CATALOGUE_SQL as _CLEAN


def edit_similarity(enriched: DataFrame) -> DataFrame:
    """Spelling and phonetic similarity of each distinct enriched pair.

    The distance UDF only sees distinct (word, word, ipa, ipa) rows.
    """
    pairs = (
        enriched.filter(F.col("wrongword").isNotNull() & F.col("rightword").isNotNull())
        .select("wrongword", "rightword", "ipa_wrongword", "ipa_rightword")
        .distinct()
    )
    return pairs.select(
        "wrongword", "rightword", "ipa_wrongword", "ipa_rightword",
        dl_similarity("wrongword", "rightword").alias("levenshtein_score"),
        dl_similarity("ipa_wrongword", "ipa_rightword").alias("phonetic_score"),
    )


def history_precision(
    clicks: DataFrame,
    product_words: DataFrame,
    pairs: DataFrame,
    max_query_length: int = 3,
    min_token_count: int = 0,
) -> DataFrame:
    """Share of the clicks of short queries containing the wrongword that land on products with the rightword.

    Clicks are first summed per (query token, sku), which collapses the
    history before it meets the pairs; the rightword test is an equi-join on
    (sku, word), so a frequent token never fans out over whole products.
    """
    short = clicks.select("sku", "freq", F.split("query_normalised", " ").alias("t")).filter(
        F.size("t") <= max_query_length
    )
    per_token = short.select(F.explode(F.array_distinct("t")).alias("wrongword"), "sku", "freq").groupBy(
        "wrongword", "sku"
    ).agg(F.sum("freq").alias("freq"))
    p = pairs.filter(F.col("wrongword").isNotNull() & F.col("rightword").isNotNull()).select(
        "wrongword", "rightword"
    ).distinct()
    hits = product_words.select(F.col("product_id").alias("sku"), F.col("word").alias("rightword"), F.lit(1).alias("_hit"))
    j = per_token.join(p, "wrongword").join(hits, ["sku", "rightword"], "left")
    agg = j.groupBy("wrongword", "rightword").agg(
        F.sum("freq").alias("clicks"),
        F.sum(F.when(F.col("_hit").isNotNull(), F.col("freq")).otherwise(0)).alias("hits"),
    )
    return agg.filter((F.col("clicks") > 0) & (F.col("clicks") > min_token_count)).select(
        "wrongword", "rightword", F.col("clicks").cast("bigint"),
        F.round(F.col("hits") / F.col("clicks"), 6).alias("history_precision"),
    )


def final_score(
    similarity: DataFrame,
    history: DataFrame,
    weights: tuple[float, float, float] = (0.25, 0.25, 0.5),
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Weighted blend of spelling, phonetic and click scores (a missing score counts 0)."""
    k = list(keys) + ["wrongword", "rightword"]
    best = similarity.groupBy(*k).agg(F.max(F.struct("levenshtein_score", "phonetic_score")).alias("_b")).select(
        *k, F.col("_b.levenshtein_score").alias("levenshtein_score"), F.col("_b.phonetic_score").alias("phonetic_score")
    )
    ws, wp, wh = weights
    h = history.select(*k, "history_precision")
    j = best.join(h, k, "left")
    score = (
        F.lit(ws) * F.coalesce("levenshtein_score", F.lit(0.0))
        + F.lit(wp) * F.coalesce("phonetic_score", F.lit(0.0))
        + F.lit(wh) * F.coalesce("history_precision", F.lit(0.0))
    )
    return j.select(*k, "levenshtein_score", "phonetic_score", "history_precision", F.round(score, 6).alias("final_score"))


def one_to_one(scored: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Best rightword per wrongword: final score, then history precision (null lowest), then rightword."""
    k = list(keys) + ["wrongword"]
    order = F.struct(
        -F.col("final_score"),
        F.col("history_precision").isNull(),
        -F.coalesce("history_precision", F.lit(0.0)),
        F.col("rightword"),
        F.col("final_score").alias("fs"),
        F.col("history_precision").alias("hp"),
    )
    return (
        scored.filter(F.col("wrongword") != F.col("rightword"))
        .groupBy(*k)
        .agg(F.min(order).alias("_b"))
        .select(
            *k,
            F.col("_b.rightword").alias("rightword"),
            F.col("_b.fs").alias("final_score"),
            F.col("_b.hp").alias("history_precision"),
        )
    )


# Reference SQL (DuckDB) over views query_clicks, products and w2r_pairs: click
# precision of each correction pair (queries of at most 3 tokens).

_TOKENS = r"regexp_extract_all(lower({}), '[\p{{L}}\p{{M}}\p{{N}}]+')"

HISTORY_PRECISION_SQL = f"""WITH h AS ({_HISTORY}),
clean AS ({_CLEAN}),
pw AS (SELECT DISTINCT product_id, unnest(list_concat(
         {_TOKENS.format("brand")}, {_TOKENS.format("name_text")}, {_TOKENS.format("colour")},
         {_TOKENS.format("material")}, {_TOKENS.format("pattern")}, {_TOKENS.format("gender")})) AS word FROM clean),
pairs AS (SELECT DISTINCT wrongword, rightword FROM w2r_pairs WHERE wrongword IS NOT NULL AND rightword IS NOT NULL),
q AS (SELECT sku, freq, string_split(query_normalised, ' ') AS t FROM h WHERE len(string_split(query_normalised, ' ')) <= 3),
j AS (SELECT p.wrongword, p.rightword, qt.sku, qt.freq,
             EXISTS (SELECT 1 FROM pw WHERE pw.product_id = qt.sku AND pw.word = p.rightword) AS hit
      FROM pairs p JOIN (SELECT sku, freq, wrongword FROM q, unnest(list_distinct(t)) u(wrongword)) qt USING (wrongword))
SELECT wrongword, rightword, sum(freq) AS clicks,
       round(sum(CASE WHEN hit THEN freq ELSE 0 END) / sum(freq), 6) AS history_precision
FROM j GROUP BY ALL HAVING sum(freq) > 0"""
