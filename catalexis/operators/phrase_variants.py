"""Phrase variants: lookup keys, inflections, plural permutations, brand chunks and acronyms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalexis.functions.text import normalise, phrase_key, tokens
from catalexis.operators.catalogue import BRAND_LIST_SQL as _BRAND_LIST
from catalexis.operators.unions import union_common
from catalexis.operators.vocabulary import COMBINED_RIGHTWORDS_SQL as _COMBINED


def phrase_key_variants(merged: DataFrame, corrected: DataFrame) -> DataFrame:
    """Lookup keys of each phrase: its own, its spelling-corrected and its space-free form.

    ``corrected`` maps a normalised phrase (``normalised``) to ``corrected``.
    """
    p = merged.select("l1_name", "phrase", normalise("phrase").alias("normalised"))
    j = p.join(corrected.select("normalised", "corrected"), "normalised", "left")
    forms = F.array(
        F.col("phrase"), F.coalesce("corrected", "phrase"), F.regexp_replace("phrase", r"\s+", "")
    )
    return (
        j.select("l1_name", "phrase", F.explode(F.array_distinct(forms)).alias("form"))
        .select("l1_name", phrase_key("form").alias("variant_key"), "phrase")
        .filter(F.col("variant_key") != "")
        .distinct()
    )


def other_forms(plurals: DataFrame) -> DataFrame:
    """(l1_name, token, other): each plural mapping in both directions."""
    return plurals.select("l1_name", F.col("singular").alias("token"), F.col("plural").alias("other")).unionByName(
        plurals.select("l1_name", F.col("plural").alias("token"), F.col("singular").alias("other"))
    ).distinct()


def inflected_phrases(combined: DataFrame, static_words: DataFrame, plurals: DataFrame) -> DataFrame:
    """Variants of a phrase with one non-static token replaced by its other plural form."""
    p = combined.select("l1_name", "phrase", tokens("phrase").alias("t")).distinct()
    pos = p.select("l1_name", "phrase", "t", F.posexplode("t").alias("pos", "token"))
    pos = pos.join(static_words.select(F.col("entry").alias("token")), "token", "left_anti")
    j = pos.join(other_forms(plurals), ["l1_name", "token"])
    variant = F.array_join(
        F.transform("t", lambda x, i: F.when(i == F.col("pos"), F.col("other")).otherwise(x)), " "
    )
    return (
        j.select("l1_name", variant.alias("variant"), "phrase")
        .filter(F.col("variant") != F.col("phrase"))
        .distinct()
    )


def plural_permutations(merged: DataFrame, stop_words: DataFrame, plurals: DataFrame, max_tokens: int = 4) -> DataFrame:
    """Every keep/switch combination of the first ``max_tokens`` switchable tokens of a phrase.

    A token is switchable when it is not a stop word and has another plural
    form; at most 2**max_tokens variants per phrase, the original included.
    """
    alt = other_forms(plurals).groupBy("l1_name", "token").agg(F.min("other").alias("other"))
    p = merged.select("l1_name", "phrase", tokens("phrase").alias("t")).distinct()
    pos = p.select("l1_name", "phrase", "t", F.posexplode("t").alias("pos", "token"))
    eligible = (
        pos.join(stop_words.select(F.col("entry").alias("token")), "token", "left_anti")
        .join(alt, ["l1_name", "token"])
    )
    per_phrase = eligible.groupBy("l1_name", "phrase", "t").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("pos", "other"))), 1, max_tokens).alias("sw")
    )
    masks = per_phrase.select(
        "l1_name", "phrase", "t", "sw",
        F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.size("sw")).cast("int") - 1)).alias("mask"),
    )

    def pick(x, i):
        hit = F.filter(
            F.transform(F.col("sw"), lambda s, k: F.struct(s["pos"].alias("pos"), s["other"].alias("other"), k.alias("k"))),
            lambda s: (s["pos"] == i) & (F.col("mask").bitwiseAND(F.pow(F.lit(2), s["k"]).cast("int")) != 0),
        )
        return F.when(F.size(hit) > 0, hit[0]["other"]).otherwise(x)

    variants = masks.select("l1_name", F.array_join(F.transform("t", pick), " ").alias("variant"), "phrase")
    originals = merged.select("l1_name", F.col("phrase").alias("variant"), "phrase")
    return variants.unionByName(originals).distinct()


def brand_chunks(brands: DataFrame, stop_words: DataFrame, combined_rightwords: DataFrame) -> DataFrame:
    """Contiguous proper sub-sequences of multi-token brand names that identify one brand.

    A chunk is kept when no other brand has it as a chunk or as its whole
    name, it is not a stop word, and it is not a rightword unless it is a
    token of this brand only.
    """
    b = brands.select("brand_key", tokens("brand_key").alias("t")).filter(F.size("t") >= 2)
    chunks = b.select(
        "brand_key",
        F.explode(
            F.expr(
                "filter(flatten(transform(sequence(1, size(t)), i -> "
                "transform(sequence(i, size(t)), j -> array_join(slice(t, i, j - i + 1), ' ')))), "
                "c -> c != array_join(t, ' '))"
            )
        ).alias("chunk"),
    ).distinct()
    whole = brands.select(F.array_join(tokens("brand_key"), " ").alias("chunk"), "brand_key")
    owners = chunks.unionByName(whole).groupBy("chunk").agg(F.countDistinct("brand_key").alias("_owners"))
    token_owners = brands.select(F.explode(F.array_distinct(tokens("brand_key"))).alias("chunk"), "brand_key").groupBy(
        "chunk"
    ).agg(F.countDistinct("brand_key").alias("_token_owners"))
    rw = combined_rightwords.select(F.col("rightword").alias("chunk"), F.lit(True).alias("_rw")).distinct()
    return (
        chunks.join(owners.filter(F.col("_owners") == 1), "chunk", "left_semi")
        .join(stop_words.select(F.col("entry").alias("chunk")), "chunk", "left_anti")
        .join(rw, "chunk", "left")
        .join(token_owners, "chunk", "left")
        .filter(F.col("_rw").isNull() | (F.coalesce("_token_owners", F.lit(0)) == 1))
        .select("chunk", "brand_key")
    )


def brand_acronyms(brands: DataFrame, curated: DataFrame) -> DataFrame:
    """Brand initials: curated (brand -> acronym) pairs first, then unambiguous derived initials.

    ``curated`` holds cleaned (word = brand, target = acronym) pairs.
    """
    cur = curated.join(brands.select(F.col("brand_key").alias("word")), "word", "left_semi").select(
        F.col("target").alias("acronym"), F.col("word").alias("brand_key"), F.lit("curated").alias("origin")
    ).distinct()
    derived = brands.select("brand_key", tokens("brand_key").alias("t")).filter(F.size("t") >= 2).select(
        F.array_join(F.transform("t", lambda x: F.substring(x, 1, 1)), "").alias("acronym"), "brand_key"
    )
    unique = derived.groupBy("acronym").agg(F.count("*").alias("_n"), F.min("brand_key").alias("brand_key")).filter(
        F.col("_n") == 1
    )
    der = unique.join(cur.select("acronym"), "acronym", "left_anti").select(
        "acronym", "brand_key", F.lit("derived").alias("origin")
    )
    return cur.unionByName(der)


def combined_phrase_variants(
    chunks: DataFrame,
    acronyms: DataFrame,
    brands: DataFrame,
    external_phrases: DataFrame,
    permutations: DataFrame,
    key_variants: DataFrame,
    inflected: DataFrame,
) -> DataFrame:
    """All phrase variant sources keyed by (vertical, variant key); the earliest source wins.

    Brand-derived rows apply to every vertical the brand sells in.
    """
    verts = brands.select("brand_key", F.explode("verticals").alias("l1_name"))

    def keyed(df: DataFrame, variant: str, phrase: str) -> DataFrame:
        return df.select("l1_name", phrase_key(variant).alias("variant_key"), F.col(phrase).alias("phrase"))

    inputs = [
        ("brand_chunks", keyed(chunks.join(verts, "brand_key"), "chunk", "brand_key")),
        ("brand_acronyms", keyed(acronyms.join(verts, "brand_key"), "acronym", "brand_key")),
        ("external_variants", keyed(external_phrases, "wrongword", "target")),
        ("plural_permutations", keyed(permutations, "variant", "phrase")),
        ("phrase_key_variants", key_variants.select("l1_name", "variant_key", "phrase")),
        ("inflected_phrases", keyed(inflected, "variant", "phrase")),
    ]
    inputs = [(n, d.filter(F.col("variant_key") != "")) for n, d in inputs]
    return union_common(inputs, keys=["l1_name", "variant_key"])


# ------------------------------------------------------------ reference SQL
# DuckDB statements over views named after the input tables.
_CLEAN_TEXT = r"lower(nullif(regexp_replace({}, '^\s+|\s+$', '', 'g'), ''))"
_BRAND_TOKENS = r"regexp_extract_all(lower(brand_key), '[\p{L}\p{M}\p{N}]+')"

BRAND_ACRONYMS_SQL = rf"""WITH bl AS ({_BRAND_LIST}),
cur AS (SELECT DISTINCT {_CLEAN_TEXT.format("target")} AS acronym, {_CLEAN_TEXT.format("word")} AS brand_key
        FROM term_mappings WHERE list_name = 'brand_acronym'),
curated AS (SELECT acronym, brand_key FROM cur
            WHERE acronym IS NOT NULL AND brand_key IS NOT NULL AND brand_key IN (SELECT brand_key FROM bl)),
b AS (SELECT brand_key, {_BRAND_TOKENS} AS t FROM bl),
d AS (SELECT array_to_string(list_transform(t, lambda x: left(x, 1)), '') AS acronym, brand_key FROM b WHERE len(t) >= 2),
u AS (SELECT acronym, min(brand_key) AS brand_key FROM d GROUP BY ALL HAVING count(*) = 1)
SELECT acronym, brand_key, 'curated' AS origin FROM curated
UNION ALL
SELECT acronym, brand_key, 'derived' FROM u WHERE acronym NOT IN (SELECT acronym FROM curated)"""

BRAND_CHUNKS_SQL = rf"""WITH bl AS ({_BRAND_LIST}),
crw AS ({_COMBINED}),
stop AS (SELECT DISTINCT {_CLEAN_TEXT.format("entry")} AS e FROM word_lists WHERE list_name = 'stop_words'),
b AS (SELECT brand_key, {_BRAND_TOKENS} AS t FROM bl),
ch AS (SELECT DISTINCT brand_key, array_to_string(t[i:j], ' ') AS chunk
       FROM b, range(1, len(t) + 1) r(i), range(1, len(t) + 1) s(j)
       WHERE len(t) >= 2 AND j >= i AND NOT (i = 1 AND j = len(t))),
whole AS (SELECT array_to_string(t, ' ') AS chunk, brand_key FROM b),
owners AS (SELECT chunk FROM (SELECT * FROM ch UNION ALL SELECT brand_key, chunk FROM whole)
           GROUP BY chunk HAVING count(DISTINCT brand_key) = 1),
tok AS (SELECT chunk, count(DISTINCT brand_key) AS n
        FROM (SELECT brand_key, unnest(list_distinct(t)) AS chunk FROM b) GROUP BY ALL)
SELECT ch.chunk, ch.brand_key FROM ch LEFT JOIN tok USING (chunk)
WHERE ch.chunk IN (SELECT chunk FROM owners)
  AND ch.chunk NOT IN (SELECT e FROM stop WHERE e IS NOT NULL)
  AND (ch.chunk NOT IN (SELECT rightword FROM crw) OR coalesce(tok.n, 0) = 1)"""
