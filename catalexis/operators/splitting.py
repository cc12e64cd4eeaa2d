"""Compound splitting: dictionary splits, splits learned from queries, splitter vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalexis.functions.text import adjacent_pairs
from catalexis.operators.catalogue import BRAND_LIST_SQL as _BRAND_LIST
from catalexis.operators.history import CLICK_HISTORY_SQL as _HISTORY
from catalexis.operators.vocabulary import COMBINED_RIGHTWORDS_SQL as _COMBINED
from catalexis.sources.catalogue import CLEAN_CATALOGUE_SQL as _CLEAN


def split_candidates(
    combined_rightwords: DataFrame,
    stop_words: DataFrame,
    min_support: int = 20,
    min_support_single_char: int = 1000,
) -> DataFrame:
    """Every cut of a rightword into two qualifying rightwords, ranked.

    Both parts must be non-stop rightwords of the vertical with enough support
    (more for one-character parts). Cuts come from ``sequence`` over each word
    and meet the parts through two equi-joins. Rank 1 is the cut with the
    largest product of supports, ties by the shorter left part.
    """
    rw = combined_rightwords.select("l1_name", "rightword", "support")
    parts = (
        rw.join(stop_words.select(F.col("entry").alias("rightword")), "rightword", "left_anti")
        .filter(
            F.when(F.length("rightword") == 1, F.col("support") >= min_support_single_char).otherwise(
                F.col("support") >= min_support
            )
        )
        .groupBy("l1_name", "rightword")
        .agg(F.max("support").alias("support"))
    )
    cuts = rw.filter(F.length("rightword") >= 2).select(
        "l1_name",
        F.col("rightword").alias("word"),
        F.explode(F.sequence(F.lit(1), F.length("rightword") - 1)).alias("i"),
    ).select(
        "l1_name", "word",
        F.expr("left(word, i)").alias("left_word"),
        F.expr("substring(word, i + 1)").alias("right_word"),
    ).distinct()
    left = parts.select("l1_name", F.col("rightword").alias("left_word"), F.col("support").alias("ls"))
    right = parts.select("l1_name", F.col("rightword").alias("right_word"), F.col("support").alias("rs"))
    scored = cuts.join(left, ["l1_name", "left_word"]).join(right, ["l1_name", "right_word"]).select(
        "l1_name", "word", "left_word", "right_word", (F.col("ls") * F.col("rs")).cast("double").alias("score")
    )
    w = Window.partitionBy("l1_name", "word").orderBy(F.col("score").desc(), F.length("left_word").asc())
    return scored.withColumn("rank", F.row_number().over(w))


def split_words(candidates: DataFrame) -> DataFrame:
    """The chosen (rank 1) cut of each splittable rightword."""
    return candidates.filter(F.col("rank") == 1).select("l1_name", "word", "left_word", "right_word", "score")


def filter_splits(splits: DataFrame, brands: DataFrame, combined_rightwords: DataFrame) -> DataFrame:
    """Never split a brand (or a brand token); both parts must share a category with the word."""
    brand_words = brands.select(F.col("brand_key").alias("word")).unionByName(
        brands.select(F.explode(F.regexp_extract_all(F.lower("brand_key"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)).alias("word"))
    ).distinct()
    cats = combined_rightwords.select("l1_name", F.col("rightword").alias("w"), "categories")
    j = (
        splits.join(brand_words, "word", "left_anti")
        .join(cats.select("l1_name", F.col("w").alias("word"), F.col("categories").alias("wc")), ["l1_name", "word"], "left")
        .join(cats.select("l1_name", F.col("w").alias("left_word"), F.col("categories").alias("lc")), ["l1_name", "left_word"], "left")
        .join(cats.select("l1_name", F.col("w").alias("right_word"), F.col("categories").alias("rc")), ["l1_name", "right_word"], "left")
    )
    keep = F.coalesce(F.arrays_overlap("lc", "wc"), F.lit(False)) & F.coalesce(F.arrays_overlap("rc", "wc"), F.lit(False))
    return j.filter(keep).select(*splits.columns)


def right_queries(
    history: DataFrame,
    catalogue: DataFrame,
    combined_rightwords: DataFrame,
    min_clicks: int = 5,
) -> DataFrame:
    """Popular normalised queries, per vertical of the clicked product, made only of rightwords."""
    sku_vertical = catalogue.select(F.col("product_id").alias("sku"), "l1_name").distinct()
    per_vertical = history.join(sku_vertical, "sku").groupBy("l1_name", "query_normalised").agg(
        F.sum("freq").alias("clicks")
    ).filter(F.col("clicks") >= min_clicks)
    toks = per_vertical.select(
        "l1_name", "query_normalised", F.explode(F.split("query_normalised", " ")).alias("rightword")
    )
    known = combined_rightwords.select("l1_name", "rightword", F.lit(True).alias("_k")).distinct()
    ok = toks.join(known, ["l1_name", "rightword"], "left").groupBy("l1_name", "query_normalised").agg(
        F.bool_and(F.coalesce("_k", F.lit(False))).alias("_all")
    ).filter("_all")
    return per_vertical.join(ok.select("l1_name", "query_normalised"), ["l1_name", "query_normalised"]).select(
        "l1_name", "query_normalised", F.col("clicks").cast("bigint"),
        F.size(F.split("query_normalised", " ")).alias("n_tokens"),
    )


def user_split_words(rq: DataFrame, merged_phrases: DataFrame, combined_rightwords: DataFrame) -> DataFrame:
    """Splits learned from users who typed the two parts of a rightword apart.

    Adjacent query tokens whose concatenation is a rightword, and which are not
    already a phrase, are a candidate; the most clicked candidate wins.
    """
    pairs = rq.select(
        "l1_name", "clicks", F.explode(adjacent_pairs(F.split("query_normalised", " "))).alias("p")
    ).select(
        "l1_name", "clicks", F.col("p.left").alias("left_word"), F.col("p.right").alias("right_word"),
        F.concat("p.left", "p.right").alias("word"),
        F.concat_ws(" ", "p.left", "p.right").alias("phrase"),
    )
    rw = combined_rightwords.select("l1_name", F.col("rightword").alias("word"))
    ph = merged_phrases.select("l1_name", "phrase")
    cands = (
        pairs.join(rw, ["l1_name", "word"], "left_semi")
        .join(ph, ["l1_name", "phrase"], "left_anti")
        .groupBy("l1_name", "word", "left_word", "right_word")
        .agg(F.sum("clicks").alias("clicks"))
    )
    best = cands.groupBy("l1_name", "word").agg(
        F.min(F.struct(-F.col("clicks"), F.col("left_word"), F.col("right_word"), F.col("clicks").alias("c"))).alias("_b")
    )
    return best.select(
        "l1_name", "word", F.col("_b.left_word").alias("left_word"), F.col("_b.right_word").alias("right_word"),
        F.col("_b.c").cast("bigint").alias("clicks"),
    )


def splitter_vocab(existing: DataFrame, combined_rightwords: DataFrame) -> DataFrame:
    """The word-splitter vocabulary extended with this build's rightwords.

    ``existing`` holds the stored list (column ``entry``, already cleaned).
    """
    ours = combined_rightwords.groupBy(F.col("rightword").alias("word")).agg(F.max("support").alias("support"))
    old = existing.select(F.col("entry").alias("word"), F.lit(True).alias("_old")).distinct()
    return ours.join(old, "word", "full_outer").select(
        "word", "support", F.col("_old").isNull().alias("is_new")
    )


def write_wordlist(words: DataFrame, path: str) -> None:
    """Write one word per line as gzip text to a new folder."""
    words.select("word").orderBy("word").write.mode("errorifexists").option("compression", "gzip").text(path)


# Reference SQL (DuckDB): popular history queries made only of vocabulary words.
RIGHT_QUERIES_SQL = f"""WITH h AS ({_HISTORY}),
clean AS ({_CLEAN}),
crw AS ({_COMBINED}),
sv AS (SELECT DISTINCT product_id AS sku, l1_name FROM clean),
pv AS (SELECT l1_name, query_normalised, sum(freq) AS clicks FROM h JOIN sv USING (sku) GROUP BY ALL HAVING sum(freq) >= 5)
SELECT l1_name, query_normalised, clicks, CAST(len(string_split(query_normalised, ' ')) AS INTEGER) AS n_tokens
FROM pv
WHERE NOT EXISTS (SELECT 1 FROM unnest(string_split(pv.query_normalised, ' ')) u(tok)
                  WHERE NOT EXISTS (SELECT 1 FROM crw WHERE crw.l1_name = pv.l1_name AND crw.rightword = u.tok))"""


SPLIT_CANDIDATES_SQL = rf"""WITH crw AS ({_COMBINED}),
stop AS (SELECT DISTINCT lower(nullif(regexp_replace(entry, '^\s+|\s+$', '', 'g'), '')) AS e
         FROM word_lists WHERE list_name = 'stop_words'),
parts AS (SELECT l1_name, rightword, max(support) AS support FROM crw
          WHERE rightword NOT IN (SELECT e FROM stop WHERE e IS NOT NULL)
            AND support >= CASE WHEN length(rightword) = 1 THEN 1000 ELSE 20 END
          GROUP BY ALL),
cuts AS (SELECT DISTINCT l1_name, rightword AS word, left(rightword, i) AS left_word, substr(rightword, i + 1) AS right_word
         FROM crw, range(1, length(rightword)) t(i) WHERE length(rightword) >= 2),
scored AS (SELECT c.l1_name, c.word, c.left_word, c.right_word, CAST(l.support * r.support AS DOUBLE) AS score
           FROM cuts c JOIN parts l ON l.l1_name = c.l1_name AND l.rightword = c.left_word
                       JOIN parts r ON r.l1_name = c.l1_name AND r.rightword = c.right_word)
SELECT *, CAST(row_number() OVER (PARTITION BY l1_name, word ORDER BY score DESC, length(left_word)) AS INTEGER) AS rank
FROM scored"""

SPLIT_WORDS_SQL = f"""SELECT l1_name, word, left_word, right_word, score FROM ({SPLIT_CANDIDATES_SQL}) WHERE rank = 1"""


FILTER_SPLITS_SQL = rf"""WITH sw AS ({SPLIT_WORDS_SQL}),
bl AS ({_BRAND_LIST}),
crw AS ({_COMBINED}),
bw AS (SELECT brand_key AS w FROM bl
       UNION SELECT unnest(regexp_extract_all(lower(brand_key), '[\p{{L}}\p{{M}}\p{{N}}]+')) FROM bl)
SELECT sw.* FROM sw
LEFT JOIN crw wc ON wc.l1_name = sw.l1_name AND wc.rightword = sw.word
LEFT JOIN crw lc ON lc.l1_name = sw.l1_name AND lc.rightword = sw.left_word
LEFT JOIN crw rc ON rc.l1_name = sw.l1_name AND rc.rightword = sw.right_word
WHERE sw.word NOT IN (SELECT w FROM bw WHERE w IS NOT NULL)
  AND coalesce(list_has_any(lc.categories, wc.categories), false)
  AND coalesce(list_has_any(rc.categories, wc.categories), false)"""
