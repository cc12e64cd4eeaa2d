"""Vocabulary: catalogue words, accepted rightwords, brand collections and plurals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalexis.functions.morphology import plural_of
from catalexis.functions.text import only_digits, tokens
from catalexis.operators.unions import union_reference
from catalexis.sources.catalogue import WORD_ATTRIBUTES, category_entries, count_products
from catalexis.sources.lists import per_vertical
from catalexis.operators.catalogue import TRANSPOSE_ATTRIBUTES_SQL as _TRANSPOSED
from catalexis.sources.catalogue import CLEAN_CATALOGUE_SQL as _CLEAN


def _word_array(attributes: list[str] = WORD_ATTRIBUTES) -> F.Column:
    empty = F.array().cast("array<string>")
    return F.array_distinct(F.concat(*[F.coalesce(F.col(a), empty) for a in attributes]))


def exploded_attribute_words(transposed: DataFrame) -> DataFrame:
    """Every transposed attribute value split into its tokens with 0-based positions."""
    return transposed.select(
        "product_id", "l1_name", "category", "attribute", "value",
        F.posexplode(tokens("value")).alias("pos", "word"),
    )


def placed_words(placed: DataFrame) -> DataFrame:
    """The distinct words of each of ``placed_texts``."""
    return placed.withColumn("word", F.explode(F.array_distinct("tokens"))).drop("tokens")


def product_words(texts: DataFrame, attributes: list[str] = WORD_ATTRIBUTES) -> DataFrame:
    """The distinct words of each row of ``product_texts``, over its word attributes."""
    return texts.select("product_id", "shared_id", "l1_name", F.explode(_word_array(attributes)).alias("word"))


def usable_vectors(word_vectors: DataFrame) -> DataFrame:
    """Words whose vector is present and not all zeros (exact, case-sensitive word)."""
    return word_vectors.filter(
        F.col("vector").isNotNull() & F.exists("vector", lambda x: x != 0)
    )


def raw_rightwords(texts: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Every catalogue word per vertical with distinct-product support and vector presence."""
    words = product_words(texts)
    support = words.groupBy("l1_name", "word").agg(count_products(words).alias("support"))
    vec = usable_vectors(word_vectors).select("word", F.lit(True).alias("_v"))
    return support.join(vec, "word", "left").select(
        "l1_name", "word", "support", F.coalesce("_v", F.lit(False)).alias("has_vector")
    )


def brand_tokens(texts: DataFrame) -> DataFrame:
    return texts.select(F.explode("brand").alias("word")).distinct()


def word_category_support(texts: DataFrame, attributes: list[str] = WORD_ATTRIBUTES) -> DataFrame:
    """Distinct products per (vertical, word, L1L3 category)."""
    rows = texts.select("shared_id", "l1_name", F.explode("category").alias("category"), _word_array(attributes).alias("words"))
    words = rows.filter(F.col("category").isNotNull()).withColumn("word", F.explode("words"))
    return words.groupBy("l1_name", "word", "category").agg(count_products(words).alias("n"))


def rightwords(
    raw: DataFrame,
    texts: DataFrame,
    word_vectors: DataFrame,
    static_words: DataFrame,
    incorrect_words: DataFrame,
    non_category_words: DataFrame,
    category_support: DataFrame,
    max_rightword_length: int = 17,
    min_product_count: int = 30,
    min_product_count_for_known_words: int = 500,
    min_category_percentage: float = 1.0,
    max_categories: int = 1000,
) -> DataFrame:
    """Catalogue words taken as correctly spelled, with support, categories and vector.

    A word qualifies when it is short enough, not only digits, not a known
    misspelling, and is static, a brand token, has a vector and enough support,
    or has very high support. Its categories are the L1L3 categories holding
    at least ``min_category_percentage`` percent of its products.
    """
    static = static_words.select(F.col("entry").alias("word"), F.lit(True).alias("_static"))
    brand = brand_tokens(texts).select("word", F.lit(True).alias("_brand"))
    kept = (
        raw.filter((F.length("word") <= max_rightword_length) & ~only_digits("word"))
        .join(incorrect_words.select(F.col("entry").alias("word")), "word", "left_anti")
        .join(static, "word", "left")
        .join(brand, "word", "left")
        .filter(
            F.coalesce("_static", F.lit(False))
            | F.coalesce("_brand", F.lit(False))
            | (F.col("has_vector") & (F.col("support") >= min_product_count))
            | (F.col("support") >= min_product_count_for_known_words)
        )
        .select("l1_name", "word", "support")
    )
    placed = texts.select("shared_id", F.explode("category").alias("category")).filter(F.col("category").isNotNull())
    cat_totals = placed.groupBy("category").agg(count_products(placed).alias("total"))
    wc = (
        category_support.join(kept.select("l1_name", "word"), ["l1_name", "word"], "left_semi")
        .join(non_category_words.select(F.col("entry").alias("word")), "word", "left_anti")
        .join(cat_totals, "category")
        .filter(F.col("n") * 100 >= F.col("total") * F.lit(min_category_percentage))
    )
    w = Window.partitionBy("l1_name", "word").orderBy(F.col("n").desc(), F.col("category").asc())
    cats = (
        wc.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= max_categories)
        .groupBy("l1_name", "word")
        .agg(F.array_sort(F.collect_list("category")).alias("categories"))
    )
    vec = word_vectors.select("word", "vector")
    return (
        kept.join(cats, ["l1_name", "word"], "left")
        .join(vec, "word", "left")
        .select(
            "l1_name",
            F.col("word").alias("rightword"),
            "support",
            F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
            "vector",
        )
    )


def brand_collection_words(texts: DataFrame, rightwords_df: DataFrame, incorrect_words: DataFrame) -> DataFrame:
    """Title words that, within a vertical, occur under exactly one brand.

    The word must not be a token of that brand, a rightword of the vertical or
    a known misspelling.
    """
    rows = texts.filter(F.col("brand_key").isNotNull()).select(
        "l1_name", "shared_id", "brand_key", F.explode(F.array_distinct("name_text")).alias("word")
    )
    g = rows.groupBy("l1_name", "word").agg(
        F.min("brand_key").alias("brand_key"),
        F.max("brand_key").alias("_other"),
        count_products(rows).alias("support"),
    )
    return (
        g.filter((F.col("brand_key") == F.col("_other")) & ~F.array_contains(tokens("brand_key"), F.col("word")))
        .join(
            rightwords_df.select("l1_name", F.col("rightword").alias("word")),
            ["l1_name", "word"],
            "left_anti",
        )
        .join(incorrect_words.select(F.col("entry").alias("word")), "word", "left_anti")
        .select("l1_name", "word", "brand_key", "support")
    )


def brand_collection_phrases(catalogue: DataFrame, collection_words: DataFrame) -> DataFrame:
    """Maximal runs of two or more adjacent brand-collection words in a title.

    Runs are found with a window per title (bounded by the title's length):
    consecutive collection-word positions share ``pos - row_number``.
    """
    titles = catalogue.filter(F.col("brand").isNotNull()).select("l1_name", "product_id", "name_text").distinct()
    toks = titles.select(
        "l1_name", "product_id", "name_text", F.posexplode(tokens("name_text")).alias("pos", "word")
    )
    hit = toks.join(collection_words.select("l1_name", "word", "brand_key"), ["l1_name", "word"])
    w = Window.partitionBy("l1_name", "product_id", "name_text").orderBy("pos")
    runs = hit.withColumn("_run", F.col("pos") - F.row_number().over(w))
    grouped = runs.groupBy("l1_name", "product_id", "name_text", "_run").agg(
        F.array_sort(F.collect_list(F.struct("pos", "word", "brand_key"))).alias("t")
    ).filter(F.size("t") >= 2)
    phrases = grouped.select(
        "l1_name",
        "product_id",
        F.array_join(F.transform("t", lambda x: x["word"]), " ").alias("phrase"),
        F.col("t")[0]["brand_key"].alias("brand_key"),
    )
    return phrases.groupBy("l1_name", "phrase").agg(
        F.min("brand_key").alias("brand_key"),
        F.countDistinct("product_id").alias("support"),
    )


def combined_rightwords(
    static_words: DataFrame,
    verticals: DataFrame,
    rightwords_df: DataFrame,
    collection_words: DataFrame,
) -> DataFrame:
    """Static words, catalogue rightwords and collection words, one row per (vertical, word)."""
    static_rows = per_vertical(static_words, verticals, "entry").withColumnRenamed("entry", "rightword")
    collection = collection_words.select("l1_name", F.col("word").alias("rightword"), "support")
    return union_reference(
        [("static", static_rows), ("catalogue", rightwords_df), ("collection", collection)],
        reference=rightwords_df,
        keys=["l1_name", "rightword"],
    )


def category_tokens(catalogue: DataFrame) -> DataFrame:
    """Distinct (l1_name, token) over the tokens of each vertical's level-3 names."""
    return (
        category_entries(catalogue)
        .filter(F.col("l3").isNotNull())
        .select("l1_name", F.explode(tokens("l3")).alias("token"))
        .distinct()
    )


def plural_mappings(combined: DataFrame, lemma_pairs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Singular/plural pairs of rightwords by suffix rule or curated lemma entry.

    ``lemma_pairs`` holds (word = plural, target = singular). ``is_category``
    says whether either form is a token of a level-3 name of the vertical.
    """
    rw = combined.select("l1_name", F.col("rightword").alias("w")).distinct()
    by_rule = rw.select("l1_name", F.col("w").alias("singular"), plural_of("w").alias("plural"))
    by_lemma = rw.join(lemma_pairs, F.col("w") == F.col("target")).select(
        "l1_name", F.col("target").alias("singular"), F.col("word").alias("plural")
    )
    cands = by_rule.unionByName(by_lemma).filter(F.col("singular") != F.col("plural")).distinct()
    pairs = cands.join(
        rw.select("l1_name", F.col("w").alias("plural")), ["l1_name", "plural"], "left_semi"
    )
    ct = category_tokens(catalogue)
    s_cat = ct.select("l1_name", F.col("token").alias("singular"), F.lit(True).alias("_s"))
    p_cat = ct.select("l1_name", F.col("token").alias("plural"), F.lit(True).alias("_p"))
    return (
        pairs.join(s_cat, ["l1_name", "singular"], "left")
        .join(p_cat, ["l1_name", "plural"], "left")
        .select(
            "l1_name",
            "singular",
            "plural",
            (F.coalesce("_s", F.lit(False)) | F.coalesce("_p", F.lit(False))).alias("is_category"),
        )
    )


# ------------------------------------------------------------ reference SQL
# DuckDB statements over views named after the input tables.

_TOKENS = r"regexp_extract_all(lower({}), '[\p{{L}}\p{{M}}\p{{N}}]+')"

EXPLODED_ATTRIBUTE_WORDS_SQL = f"""WITH t AS ({_TRANSPOSED}),
tt AS (SELECT *, {_TOKENS.format("value")} AS toks FROM t)
SELECT product_id, l1_name, category, attribute, value, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS word
FROM tt, range(1, len(toks) + 1) r(i)"""

RAW_RIGHTWORDS_SQL = f"""WITH clean AS ({_CLEAN}),
w AS (SELECT DISTINCT product_id, l1_name, unnest(list_concat(
        {_TOKENS.format("brand")}, {_TOKENS.format("name_text")}, {_TOKENS.format("colour")},
        {_TOKENS.format("material")}, {_TOKENS.format("pattern")}, {_TOKENS.format("gender")})) AS word
      FROM clean),
v AS (SELECT DISTINCT word FROM word_vectors
      WHERE vector IS NOT NULL AND len(list_filter(vector, lambda x: x <> 0)) > 0)
SELECT l1_name, w.word, count(*) AS support, v.word IS NOT NULL AS has_vector
FROM w LEFT JOIN v ON w.word = v.word GROUP BY ALL"""

_LIST_ENTRY = r"lower(nullif(regexp_replace(entry, '^\s+|\s+$', '', 'g'), ''))"

RIGHTWORDS_SQL = rf"""WITH raw AS ({RAW_RIGHTWORDS_SQL.replace("WITH clean AS", "WITH clean0 AS").replace("FROM clean)", "FROM clean0)")}),
clean AS ({_CLEAN}),
lst AS (SELECT DISTINCT list_name, {_LIST_ENTRY} AS e FROM word_lists),
brand_tok AS (SELECT DISTINCT unnest({_TOKENS.format("brand")}) AS word FROM clean),
kept AS (
  SELECT r.l1_name, r.word, r.support FROM raw r
  WHERE length(r.word) <= 17 AND NOT regexp_matches(r.word, '^\p{{Nd}}+$')
    AND r.word NOT IN (SELECT e FROM lst WHERE list_name = 'incorrect_words' AND e IS NOT NULL)
    AND (r.word IN (SELECT e FROM lst WHERE list_name = 'static_words' AND e IS NOT NULL)
         OR r.word IN (SELECT word FROM brand_tok)
         OR (r.has_vector AND r.support >= 30) OR r.support >= 500)),
rc AS (SELECT *, list_transform(list_filter(categories, lambda e: e.l3 IS NOT NULL), lambda e: l1_name || '>' || e.l3) AS cs
       FROM clean),
pwc AS (SELECT DISTINCT product_id, l1_name, unnest(list_concat(
          {_TOKENS.format("brand")}, {_TOKENS.format("name_text")}, {_TOKENS.format("colour")},
          {_TOKENS.format("material")}, {_TOKENS.format("pattern")}, {_TOKENS.format("gender")})) AS word, cs FROM rc),
wc AS (SELECT l1_name, word, category, count(DISTINCT product_id) AS n
       FROM (SELECT product_id, l1_name, word, unnest(cs) AS category FROM pwc) GROUP BY ALL),
tot AS (SELECT category, count(DISTINCT product_id) AS total FROM (SELECT product_id, unnest(cs) AS category FROM rc) GROUP BY ALL),
qual AS (SELECT wc.l1_name, wc.word, wc.category,
                row_number() OVER (PARTITION BY wc.l1_name, wc.word ORDER BY wc.n DESC, wc.category) AS rk
         FROM wc JOIN tot USING (category)
         WHERE wc.n * 100 >= tot.total * 1.0
           AND wc.word NOT IN (SELECT e FROM lst WHERE list_name = 'non_category_words' AND e IS NOT NULL)),
cats AS (SELECT l1_name, word, list_sort(list(category)) AS categories FROM qual WHERE rk <= 1000 GROUP BY ALL)
SELECT k.l1_name, k.word AS rightword, k.support, coalesce(c.categories, []) AS categories, v.vector
FROM kept k LEFT JOIN cats c ON k.l1_name = c.l1_name AND k.word = c.word
LEFT JOIN word_vectors v ON k.word = v.word"""

BRAND_COLLECTION_WORDS_SQL = rf"""WITH clean AS ({_CLEAN}),
rw AS ({RIGHTWORDS_SQL}),
lst AS (SELECT DISTINCT list_name, {_LIST_ENTRY} AS e FROM word_lists),
t AS (SELECT DISTINCT l1_name, product_id, lower(brand) AS brand_key,
             unnest(list_distinct({_TOKENS.format("name_text")})) AS word
      FROM clean WHERE brand IS NOT NULL),
g AS (SELECT l1_name, word, min(brand_key) AS brand_key, max(brand_key) AS other,
             count(DISTINCT product_id) AS support FROM t GROUP BY ALL)
SELECT l1_name, word, brand_key, support FROM g
WHERE brand_key = other AND NOT list_contains({_TOKENS.format("brand_key")}, word)
  AND NOT EXISTS (SELECT 1 FROM rw WHERE rw.l1_name = g.l1_name AND rw.rightword = g.word)
  AND word NOT IN (SELECT e FROM lst WHERE list_name = 'incorrect_words' AND e IS NOT NULL)"""

COMBINED_RIGHTWORDS_SQL = rf"""WITH clean AS ({_CLEAN}),
rw AS ({RIGHTWORDS_SQL}),
bc AS ({BRAND_COLLECTION_WORDS_SQL}),
lst AS (SELECT DISTINCT list_name, {_LIST_ENTRY} AS e FROM word_lists),
u AS (
  SELECT v.l1_name, l.e AS rightword, NULL::BIGINT AS support, NULL::VARCHAR[] AS categories,
         NULL::FLOAT[] AS vector, 'static' AS source, 0 AS prio
  FROM (SELECT DISTINCT l1_name FROM clean) v, (SELECT e FROM lst WHERE list_name = 'static_words' AND e IS NOT NULL) l
  UNION ALL SELECT l1_name, rightword, support, categories, vector, 'catalogue', 1 FROM rw
  UNION ALL SELECT l1_name, word, support, NULL, NULL, 'collection', 2 FROM bc)
SELECT l1_name, rightword, support, categories, vector, source FROM u
QUALIFY row_number() OVER (PARTITION BY l1_name, rightword ORDER BY prio) = 1"""

_LEMMA_PAIRS = r"""SELECT DISTINCT lower(nullif(regexp_replace(word, '^\s+|\s+$', '', 'g'), '')) AS word,
         lower(nullif(regexp_replace(target, '^\s+|\s+$', '', 'g'), '')) AS target
  FROM term_mappings WHERE list_name = 'lemma'"""

PLURAL_MAPPINGS_SQL = rf"""WITH clean AS ({_CLEAN}),
crw AS ({COMBINED_RIGHTWORDS_SQL}),
lem AS (SELECT * FROM ({_LEMMA_PAIRS}) WHERE word IS NOT NULL AND target IS NOT NULL),
rw AS (SELECT DISTINCT l1_name, rightword AS w FROM crw),
cands AS (
  SELECT l1_name, w AS singular,
         CASE WHEN regexp_matches(w, '(s|x|z|ch|sh)$') THEN w || 'es'
              WHEN regexp_matches(w, '\p{{L}}y$') AND NOT regexp_matches(w, '[aeiou]y$') THEN left(w, length(w) - 1) || 'ies'
              ELSE w || 's' END AS plural
  FROM rw
  UNION SELECT rw.l1_name, lem.target, lem.word FROM rw JOIN lem ON rw.w = lem.target),
pairs AS (SELECT DISTINCT c.* FROM cands c JOIN rw ON rw.l1_name = c.l1_name AND rw.w = c.plural
          WHERE c.singular <> c.plural),
ct AS (SELECT DISTINCT l1_name, unnest({_TOKENS.format("e.l3")}) AS token
       FROM (SELECT l1_name, unnest(categories) AS e FROM clean) WHERE e.l3 IS NOT NULL)
SELECT l1_name, singular, plural,
       EXISTS (SELECT 1 FROM ct WHERE ct.l1_name = pairs.l1_name AND ct.token IN (pairs.singular, pairs.plural)) AS is_category
FROM pairs"""

SPELL_VARIANTS_SQL = rf"""WITH crw AS ({COMBINED_RIGHTWORDS_SQL}),
w AS (SELECT l1_name, rightword, support FROM crw WHERE length(rightword) >= 3),
e AS (
  SELECT l1_name, rightword, support, left(rightword, i - 1) || substr(rightword, i + 1) AS wrongword, 1 AS r, 'delete' AS edit
  FROM w, range(1, length(rightword) + 1) t(i)
  UNION ALL
  SELECT l1_name, rightword, support,
         left(rightword, i - 1) || substr(rightword, i + 1, 1) || substr(rightword, i, 1) || substr(rightword, i + 2), 2, 'swap'
  FROM w, range(1, length(rightword)) t(i) WHERE substr(rightword, i, 1) <> substr(rightword, i + 1, 1)
  UNION ALL
  SELECT l1_name, rightword, support, left(rightword, i) || substr(rightword, i), 3, 'double'
  FROM w, range(1, length(rightword) + 1) t(i))
SELECT l1_name, wrongword, rightword, arg_min(edit, r) AS edit, max(support) AS support FROM e
WHERE length(wrongword) >= 2
  AND NOT EXISTS (SELECT 1 FROM crw c WHERE c.l1_name = e.l1_name AND c.rightword = e.wrongword)
GROUP BY ALL"""

LEMMA_VARIANTS_SQL = rf"""WITH crw AS ({COMBINED_RIGHTWORDS_SQL}),
lem AS (SELECT word, min(target) AS target FROM ({_LEMMA_PAIRS}) WHERE word IS NOT NULL AND target IS NOT NULL GROUP BY ALL),
rw AS (SELECT DISTINCT l1_name, rightword FROM crw),
l AS (SELECT rw.l1_name, rw.rightword,
             coalesce(lem.target,
               CASE WHEN regexp_matches(rw.rightword, 'ies$') THEN left(rw.rightword, length(rw.rightword) - 3) || 'y'
                    WHEN regexp_matches(rw.rightword, '(s|x|z|ch|sh)es$') THEN left(rw.rightword, length(rw.rightword) - 2)
                    WHEN regexp_matches(rw.rightword, '(^|[^s])s$') THEN left(rw.rightword, length(rw.rightword) - 1)
                    ELSE rw.rightword END) AS wrongword
      FROM rw LEFT JOIN lem ON rw.rightword = lem.word)
SELECT l1_name, wrongword, rightword FROM l
WHERE wrongword <> rightword
  AND NOT EXISTS (SELECT 1 FROM rw WHERE rw.l1_name = l.l1_name AND rw.rightword = l.wrongword)"""

SPLITTER_VOCAB_SQL = rf"""WITH crw AS ({COMBINED_RIGHTWORDS_SQL}),
ex AS (SELECT DISTINCT {_LIST_ENTRY} AS word FROM word_lists WHERE list_name = 'splitter_vocabulary'),
ours AS (SELECT rightword AS word, max(support) AS support FROM crw GROUP BY ALL)
SELECT coalesce(o.word, e.word) AS word, o.support, e.word IS NULL AS is_new
FROM ours o FULL OUTER JOIN (SELECT word FROM ex WHERE word IS NOT NULL) e ON o.word = e.word"""

_CURATED_TEXT = r"regexp_replace(lower(nullif(regexp_replace({}, '^\s+|\s+$', '', 'g'), '')), '\s+', ' ', 'g')"

COMBINED_WORD_VARIANTS_SQL = rf"""WITH crw AS ({COMBINED_RIGHTWORDS_SQL}),
rw AS (SELECT DISTINCT l1_name, rightword AS w FROM crw),
cur AS (SELECT DISTINCT {_CURATED_TEXT.format("word")} AS word, {_CURATED_TEXT.format("target")} AS target
        FROM term_mappings
        WHERE list_name IN ('external_vocabulary', 'manual_mapping', 'hinglish_variant', 'attribute_synonym')),
ext AS (SELECT DISTINCT rw.l1_name, cur.word AS wrongword, cur.target AS rightword
        FROM cur JOIN rw ON rw.w = cur.target
        WHERE cur.word IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM rw r2 WHERE r2.l1_name = rw.l1_name AND r2.w = cur.word)),
u AS (SELECT l1_name, wrongword, rightword, 'external' AS source, 0 AS prio FROM ext
      UNION ALL SELECT l1_name, wrongword, rightword, 'spell', 1 FROM ({SPELL_VARIANTS_SQL})
      UNION ALL SELECT l1_name, wrongword, rightword, 'lemma', 2 FROM ({LEMMA_VARIANTS_SQL}))
SELECT l1_name, wrongword, rightword, source FROM u
QUALIFY row_number() OVER (PARTITION BY l1_name, wrongword, rightword ORDER BY prio) = 1"""

BRAND_COLLECTION_PHRASES_SQL = rf"""WITH clean AS ({_CLEAN}),
bcw AS ({BRAND_COLLECTION_WORDS_SQL}),
t AS (SELECT DISTINCT l1_name, product_id, name_text, {_TOKENS.format("name_text")} AS toks
      FROM clean WHERE brand IS NOT NULL),
tok AS (SELECT l1_name, product_id, name_text, unnest(toks) AS word, generate_subscripts(toks, 1) AS pos FROM t),
hit AS (SELECT tok.*, bcw.brand_key FROM tok JOIN bcw ON tok.l1_name = bcw.l1_name AND tok.word = bcw.word),
runs AS (SELECT *, pos - row_number() OVER (PARTITION BY l1_name, product_id, name_text ORDER BY pos) AS run FROM hit),
g AS (SELECT l1_name, product_id, name_text, run, list(word ORDER BY pos) AS ws, arg_min(brand_key, pos) AS bk
      FROM runs GROUP BY ALL HAVING count(*) >= 2)
SELECT l1_name, array_to_string(ws, ' ') AS phrase, min(bk) AS brand_key, count(DISTINCT product_id) AS support
FROM g GROUP BY ALL"""
