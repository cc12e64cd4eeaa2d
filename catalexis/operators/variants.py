"""Word variants: curated, single-edit, lemma and sound-alike misspellings of rightwords."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalexis.functions.morphology import lemma_rule
from catalexis.functions.similarity import dl_similarity
from catalexis.operators.unions import union_common

EXTERNAL_LISTS = ["external_vocabulary", "manual_mapping", "hinglish_variant", "attribute_synonym"]


def external_variants(curated: DataFrame, combined_rightwords: DataFrame, merged_phrases: DataFrame) -> DataFrame:
    """Fit curated (word, target, list_name) pairs to each vertical's vocabulary.

    kind 'existing': an attribute synonym whose word is already a rightword or
    phrase; of the others, kind 'word': the target is a rightword and the word
    is not; kind 'phrase': the target is a phrase. The smallest list name is
    kept per row.
    """
    rw = combined_rightwords.select("l1_name", F.col("rightword").alias("t")).distinct()
    ph = merged_phrases.select("l1_name", F.col("phrase").alias("t")).distinct()
    known = rw.unionByName(ph).distinct()
    existing = (
        curated.filter(F.col("list_name") == "attribute_synonym")
        .join(known, curated["word"] == known["t"])
        .select("l1_name", F.lit("existing").alias("kind"), "word", "target", "list_name")
    )
    moved = ["l1_name", "word", "target", "list_name"]
    word = (
        curated.join(rw, curated["target"] == rw["t"])
        .join(rw.select("l1_name", F.col("t").alias("word")), ["l1_name", "word"], "left_anti")
        .select("l1_name", F.lit("word").alias("kind"), "word", "target", "list_name")
        .join(existing, moved, "left_anti")
    )
    phrase = curated.join(ph, curated["target"] == ph["t"]).select(
        "l1_name", F.lit("phrase").alias("kind"), "word", "target", "list_name"
    ).join(existing, moved, "left_anti")
    return (
        word.unionByName(phrase)
        .unionByName(existing)
        .groupBy("l1_name", "kind", F.col("word").alias("wrongword"), "target")
        .agg(F.min("list_name").alias("list_name"))
    )


EDITS_SQL = """
concat(
  transform(sequence(1, length(w)),
            i -> named_struct('r', 1, 'edit', 'delete',
                              'wrongword', concat(left(w, i - 1), substring(w, i + 1)))),
  transform(filter(sequence(1, length(w) - 1), i -> substring(w, i, 1) != substring(w, i + 1, 1)),
            i -> named_struct('r', 2, 'edit', 'swap',
                              'wrongword', concat(left(w, i - 1), substring(w, i + 1, 1),
                                                  substring(w, i, 1), substring(w, i + 2)))),
  transform(sequence(1, length(w)),
            i -> named_struct('r', 3, 'edit', 'double',
                              'wrongword', concat(left(w, i), substring(w, i))))
)
"""


def spell_variants(combined_rightwords: DataFrame, min_length: int = 3) -> DataFrame:
    """Single deletions, adjacent swaps and doubled letters of rightwords of ``min_length``+ characters.

    Candidates are generated inside one projection per word; results that are
    rightwords of the vertical, or shorter than 2 characters, are dropped.
    """
    words = combined_rightwords.filter(F.length("rightword") >= min_length).select(
        "l1_name", F.col("rightword").alias("w"), "support"
    )
    edits = words.select("l1_name", "w", "support", F.explode(F.expr(EDITS_SQL)).alias("e")).select(
        "l1_name", F.col("w").alias("rightword"), "support", F.col("e.wrongword").alias("wrongword"),
        F.col("e.r").alias("r"), F.col("e.edit").alias("edit"),
    ).filter(F.length("wrongword") >= 2)
    first = edits.groupBy("l1_name", "wrongword", "rightword").agg(
        F.min(F.struct("r", "edit")).alias("_e"), F.max("support").alias("support")
    )
    rw = combined_rightwords.select("l1_name", F.col("rightword").alias("wrongword"))
    return first.join(rw, ["l1_name", "wrongword"], "left_anti").select(
        "l1_name", "wrongword", "rightword", F.col("_e.edit").alias("edit"), "support"
    )


def lemma_variants(combined_rightwords: DataFrame, lemma_pairs: DataFrame) -> DataFrame:
    """(lemma -> catalogue form) pairs where the lemma differs and is not itself a rightword."""
    curated = lemma_pairs.groupBy(F.col("word").alias("rightword")).agg(F.min("target").alias("_lemma"))
    rw = combined_rightwords.select("l1_name", "rightword").distinct()
    lem = rw.join(curated, "rightword", "left").select(
        "l1_name", "rightword", F.coalesce("_lemma", lemma_rule("rightword")).alias("wrongword")
    )
    return (
        lem.filter(F.col("wrongword") != F.col("rightword"))
        .join(rw.select("l1_name", F.col("rightword").alias("wrongword")), ["l1_name", "wrongword"], "left_anti")
        .select("l1_name", "wrongword", "rightword")
    )


# Sound-alike spelling substitutions: (pattern, replacement), applied one at a time.
SOUND_ALIKE_RULES: list[tuple[str, str]] = [
    ("ph", "f"),
    ("f", "ph"),
    ("ck", "k"),
    ("c(?=[aou])", "k"),
    ("k", "c"),
    ("ee", "ea"),
    ("ea", "ee"),
    ("ee", "i"),
    ("oo", "u"),
    ("u", "oo"),
    ("ou", "ow"),
    ("ow", "ou"),
    ("s", "z"),
    ("z", "s"),
    ("x", "ks"),
    ("qu", "kw"),
    ("w", "v"),
    ("v", "w"),
    ("th", "t"),
    ("dh", "d"),
    ("bh", "b"),
    ("kh", "k"),
    ("aa", "a"),
    ("a", "aa"),
    ("i", "ee"),
    ("y$", "i"),
    ("i$", "y"),
    ("ai", "ay"),
    ("j", "z"),
]


def phonetic_variants(
    combined_rightwords: DataFrame,
    phonetic: DataFrame,
    threshold: float = 0.85,
) -> DataFrame:
    """Sound-alike misspellings whose phonetic form stays ``threshold``-similar to the word's.

    ``phonetic`` holds (word, ipa) for every rightword and candidate; see
    ``phonetic_candidates`` for the candidates that need a transliteration.
    """
    cands = phonetic_candidates(combined_rightwords)
    ipa_r = phonetic.select(F.col("word").alias("rightword"), F.col("ipa").alias("ipa_rightword"))
    ipa_w = phonetic.select(F.col("word").alias("wrongword"), F.col("ipa").alias("ipa_wrongword"))
    scored = cands.join(ipa_r, "rightword").join(ipa_w, "wrongword")
    pairs = scored.select("wrongword", "rightword", "ipa_wrongword", "ipa_rightword").distinct().select(
        "wrongword", "rightword", dl_similarity("ipa_wrongword", "ipa_rightword").alias("phonetic_score")
    )
    return scored.join(pairs, ["wrongword", "rightword"]).filter(F.col("phonetic_score") >= threshold).select(
        "l1_name", "wrongword", "rightword", "rule", "phonetic_score"
    )


def phonetic_candidates(combined_rightwords: DataFrame) -> DataFrame:
    """One substitution rule applied to each rightword; results that are rightwords are dropped."""
    # One literal pattern per rule, compiled once per task.
    rewritten = F.array(*[
        F.struct(F.lit(f"{p}->{r}").alias("rule"), F.regexp_replace("rightword", p, r).alias("wrongword"))
        for p, r in SOUND_ALIKE_RULES
    ])
    words = combined_rightwords.select("l1_name", "rightword").distinct()
    applied = words.select("l1_name", "rightword", F.inline(rewritten)).filter((F.col("wrongword") != F.col("rightword")) & (F.length("wrongword") >= 2))
    first = applied.groupBy("l1_name", "wrongword", "rightword").agg(F.min("rule").alias("rule"))
    rw = words.select("l1_name", F.col("rightword").alias("wrongword"))
    return first.join(rw, ["l1_name", "wrongword"], "left_anti")


def combined_word_variants(external_words: DataFrame, spell: DataFrame, lemma: DataFrame, phonetic: DataFrame | None = None) -> DataFrame:
    """External, spelling, lemma and, if given, phonetic variants on their shared columns, earliest source per pair."""
    ext = external_words.select("l1_name", "wrongword", F.col("target").alias("rightword"))
    return union_common(
        [("external", ext), ("spell", spell), ("lemma", lemma), *([("phonetic", phonetic)] if phonetic else [])],
        keys=["l1_name", "wrongword", "rightword"],
    )


def clean_variants(combined: DataFrame, phrase_variants: DataFrame, plurals: DataFrame) -> DataFrame:
    """Drop pairs whose wrongword is a phrase variant or a known singular/plural form of the vertical."""
    pv = phrase_variants.select("l1_name", "wrongword").distinct()
    forms = plurals.select("l1_name", F.col("singular").alias("wrongword")).unionByName(
        plurals.select("l1_name", F.col("plural").alias("wrongword"))
    ).distinct()
    return combined.join(pv, ["l1_name", "wrongword"], "left_anti").join(forms, ["l1_name", "wrongword"], "left_anti")
