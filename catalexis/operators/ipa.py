"""Phonetic enrichment of correction pairs through a persistent transliteration cache.

A pass looks each distinct key up in the cache, computes the transliterator
only for distinct misses, appends them to the cache and joins the result back.
The second pass (wrongwords) sees the cache as the first pass extended it, so
a word is computed at most once per run. Each run writes its cache to a new
snapshot folder; a rerun on that snapshot computes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalexis.functions.phonetic import approximate_ipa

Transliterator = Callable[[Column], Column]


class BudgetExceeded(RuntimeError):
    """A pass has more distinct misses than its budget; the missing words were written out."""

    def __init__(self, pass_name: str, misses: int, budget: int, path: str | None):
        super().__init__(
            f"{pass_name}: {misses} distinct words missing from the cache exceed the budget of {budget}"
            + (f"; they were written to {path}" if path else "")
        )
        self.pass_name, self.misses, self.budget, self.path = pass_name, misses, budget, path


def usable_cache(cache: DataFrame) -> DataFrame:
    """Cache entries that can answer a lookup: non-null word and value; smallest value per word."""
    return (
        cache.filter(F.col("word").isNotNull() & F.col("ipa_transliteration").isNotNull())
        .groupBy("word")
        .agg(F.min("ipa_transliteration").alias("ipa_transliteration"))
    )


def distinct_misses(df: DataFrame, key: str, lookup: DataFrame) -> DataFrame:
    keys = df.select(F.col(key).alias("word")).filter(F.col("word").isNotNull()).distinct()
    return keys.join(lookup.select("word"), "word", "left_anti")


@dataclass
class PassResult:
    enriched: DataFrame
    cache: DataFrame
    lookup: DataFrame
    computed: DataFrame
    misses: int


def cache_and_compute(
    df: DataFrame,
    cache: DataFrame,
    key: str,
    out: str,
    computed_path: str,
    transliterate: Transliterator = approximate_ipa,
    budget: int | None = None,
    lookup: DataFrame | None = None,
    missing_path: str | None = None,
    pass_name: str = "pass",
) -> PassResult:
    """One cache pass: add ``out`` = cached or computed transliteration of ``key``.

    ``cache`` keeps every stored row (null words, null values and repeats
    included) and gains one row per computed word. ``lookup`` is the usable
    view of the cache; it is derived from ``cache`` when not given. Computed
    words are written to ``computed_path`` and read back, so that everything
    built on them later never calls the transliterator again.
    """
    lookup = lookup if lookup is not None else usable_cache(cache)
    misses = distinct_misses(df, key, lookup)
    n = misses.count()
    if budget is not None and n > budget:
        if missing_path:
            misses.write.mode("errorifexists").parquet(missing_path)
        raise BudgetExceeded(pass_name, n, budget, missing_path)
    misses.select("word", transliterate(F.col("word")).alias("ipa_transliteration")).write.mode(
        "errorifexists"
    ).parquet(computed_path)
    computed = df.sparkSession.read.parquet(computed_path)
    new_cache = cache.select("word", "ipa_transliteration").unionByName(computed)
    new_lookup = lookup.unionByName(computed)
    enriched = df.join(
        new_lookup.select(F.col("word").alias("_k"), F.col("ipa_transliteration").alias(out)),
        F.col(key) == F.col("_k"),
        "left",
    ).drop("_k")
    return PassResult(enriched, new_cache, new_lookup, computed, n)


@dataclass
class EnrichmentResult:
    enriched: DataFrame
    cache: DataFrame
    computed_words: int
    pairs_path: str
    cache_path: str


def ipa_enrichment(
    pairs: DataFrame,
    cache: DataFrame,
    out_dir: str,
    transliterate: Transliterator = approximate_ipa,
    budget: int | None = 15000,
) -> EnrichmentResult:
    """Add ``ipa_rightword`` then ``ipa_wrongword``; write the pairs and the new cache.

    Outputs go to ``out_dir``/pairs and ``out_dir``/cache (a new snapshot), the
    words each pass computed to ``out_dir``/computed_<pass>; on a
    budget failure the missing words go to ``out_dir``/missing_<pass> and the
    run stops. The written pairs keep every input row and gain two columns.
    """
    first = cache_and_compute(
        pairs, cache, "rightword", "ipa_rightword", os.path.join(out_dir, "computed_rightword"), transliterate, budget,
        missing_path=os.path.join(out_dir, "missing_rightword"), pass_name="rightword",
    )
    second = cache_and_compute(
        first.enriched, first.cache, "wrongword", "ipa_wrongword", os.path.join(out_dir, "computed_wrongword"),
        transliterate, budget,
        lookup=first.lookup, missing_path=os.path.join(out_dir, "missing_wrongword"), pass_name="wrongword",
    )
    pairs_path = os.path.join(out_dir, "pairs")
    cache_path = os.path.join(out_dir, "cache")
    cols = pairs.columns + ["ipa_rightword", "ipa_wrongword"]
    second.cache.write.mode("errorifexists").parquet(cache_path)
    second.enriched.select(*cols).write.mode("errorifexists").parquet(pairs_path)
    spark = pairs.sparkSession
    written_pairs = spark.read.parquet(pairs_path)
    written_cache = spark.read.parquet(cache_path)
    return EnrichmentResult(written_pairs, written_cache, first.misses + second.misses, pairs_path, cache_path)


def cache_miss_budget(pairs: DataFrame, cache: DataFrame, budget: int = 15000) -> DataFrame:
    """The distinct words each pass would compute, and whether its budget allows it.

    Pass 'rightword' misses are rightwords without a cache value; pass
    'wrongword' misses are wrongwords found neither in the cache nor among the
    first pass's misses. A pass fails when its count is strictly above budget.
    """
    lookup = usable_cache(cache)
    first = distinct_misses(pairs, "rightword", lookup)
    extended = lookup.select("word").unionByName(first)
    second = distinct_misses(pairs, "wrongword", extended)
    rows = first.select(F.lit("rightword").alias("pass"), "word").unionByName(
        second.select(F.lit("wrongword").alias("pass"), "word")
    )
    counts = rows.groupBy("pass").agg(F.count("*").alias("_n"))
    return rows.join(counts, "pass").select("pass", "word", (F.col("_n") <= budget).alias("within_budget"))


def enrichment_invariants(
    source: DataFrame,
    enriched: DataFrame,
    written_cache: DataFrame,
    added_columns: int = 2,
) -> DataFrame:
    """Checks of one enrichment run: columns added, rows kept, every cache word unique.

    ``key_unique`` observes how many words occur in more than one row of the
    written cache. A run keeps old rows as they are, so repeats that were in
    the cache before make the check fail until the cache is cleaned.
    """
    spark = source.sparkSession
    in_rows = source.count()
    out_rows = enriched.count()
    repeated = written_cache.filter(F.col("word").isNotNull()).groupBy("word").count().filter("count > 1").count()
    delta = len(set(enriched.columns) - set(source.columns)) - len(set(source.columns) - set(enriched.columns))
    rows = [
        ("columns_added", delta, added_columns),
        ("rows_kept", out_rows, in_rows),
        ("key_unique", repeated, 0),
    ]
    return spark.createDataFrame(
        [(c, int(o), int(e), int(o) == int(e)) for c, o, e in rows],
        "check string, observed bigint, expected bigint, passed boolean",
    )


def check_enrichment(source: DataFrame, enriched: DataFrame, added_columns: int = 2) -> None:
    """Fail when an enrichment did not add exactly ``added_columns`` or changed the row count."""
    added = len(enriched.columns) - len(source.columns)
    if added != added_columns:
        raise AssertionError(f"expected {added_columns} added columns, found {added}")
    a, b = source.count(), enriched.count()
    if a != b:
        raise AssertionError(f"row count changed from {a} to {b}")


# Reference SQL (DuckDB) over views w2r_pairs and ipa_cache: the words each pass
# would compute with the default budget of 15000.
CACHE_MISS_BUDGET_SQL = """WITH lk AS (SELECT DISTINCT word FROM ipa_cache
                                   WHERE word IS NOT NULL AND ipa_transliteration IS NOT NULL),
m1 AS (SELECT DISTINCT rightword AS word FROM w2r_pairs
       WHERE rightword IS NOT NULL AND rightword NOT IN (SELECT word FROM lk)),
m2 AS (SELECT DISTINCT wrongword AS word FROM w2r_pairs
       WHERE wrongword IS NOT NULL AND wrongword NOT IN (SELECT word FROM lk)
         AND wrongword NOT IN (SELECT word FROM m1))
SELECT 'rightword' AS pass, word, (SELECT count(*) FROM m1) <= 15000 AS within_budget FROM m1
UNION ALL
SELECT 'wrongword', word, (SELECT count(*) FROM m2) <= 15000 FROM m2"""


# Reference SQL (DuckDB): a first run computes every miss once, a rerun on its
# cache computes nothing.
IPA_CACHE_RERUN_SQL = f"""WITH m AS ({CACHE_MISS_BUDGET_SQL}),
n AS (SELECT count(*) AS c FROM m),
k AS (SELECT count(*) AS c FROM ipa_cache),
p AS (SELECT count(*) AS c FROM w2r_pairs)
SELECT 1 AS run, n.c AS computed, k.c + n.c AS cache_rows, p.c AS output_rows FROM n, k, p
UNION ALL
SELECT 2, 0, k.c + n.c, p.c FROM n, k, p"""

# Reference SQL (DuckDB): the checks of a run, with the repeated words of the old
# cache and the words the run adds to it.
ENRICHMENT_INVARIANTS_SQL = f"""WITH m AS ({CACHE_MISS_BUDGET_SQL}),
p AS (SELECT count(*) AS c FROM w2r_pairs),
w AS (SELECT word FROM ipa_cache WHERE word IS NOT NULL UNION ALL SELECT word FROM m),
r AS (SELECT count(*) AS c FROM (SELECT word FROM w GROUP BY word HAVING count(*) > 1))
SELECT 'columns_added' AS "check", 2::BIGINT AS observed, 2::BIGINT AS expected, true AS passed
UNION ALL SELECT 'rows_kept', p.c, p.c, true FROM p
UNION ALL SELECT 'key_unique', r.c, 0, r.c = 0 FROM r"""
