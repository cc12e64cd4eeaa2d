"""Vocabulary words that users may have meant by the unknown words they typed.

Candidates come from what was really typed, not from edits of known words. Two
words at most two typing errors apart become equal once at most two letters are
left out of each, so both sides are joined on what is left of them; only pairs
that meet are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalexis.functions.similarity import dl_distance
from catalexis.functions.text import only_digits
from catalexis.operators.demand import clicks_per_word


def one_letter_less(word: Column) -> Column:
    """The word itself and all it becomes when one letter is left out."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))
    )
    return F.when(F.length(word) == 0, F.array(word)).otherwise(F.array_distinct(F.concat(F.array(word), shorter)))


def words_within(typed: DataFrame, known: DataFrame, errors: int = 2) -> DataFrame:
    """(wrongword, rightword, distance) for all pairs at most ``errors`` typing errors apart.

    ``typed`` has a column wrongword, ``known`` a column rightword, both distinct and
    not null. A typing error is a letter left out, added, replaced or swapped with the
    next one. The result equals a comparison of every word with every other.
    """

    def keyed(words: DataFrame, name: str) -> DataFrame:
        left = F.array(F.col(name))
        for _ in range(errors):
            left = F.array_distinct(F.flatten(F.transform(left, one_letter_less)))
        return words.select(name, F.explode(F.transform(left, lambda w: F.xxhash64(w))).alias("rest"))

    # A typed word far longer than all known ones has no partner, but very many rests.
    longest = known.agg(F.max(F.length("rightword"))).first()[0] or 0
    pairs = keyed(typed.filter(F.length("wrongword") <= longest + errors), "wrongword").join(keyed(known, "rightword"), "rest").filter(
        F.abs(F.length("wrongword") - F.length("rightword")) <= errors
    ).select("wrongword", "rightword").distinct()
    return pairs.withColumn("distance", dl_distance("wrongword", "rightword")).filter(F.col("distance") <= errors)


def typed_words(history: DataFrame, catalogue: DataFrame, vocabulary: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(l1_name, wrongword, sku, freq): clicks of the queries with each word that a vertical doesn't know.

    A click counts in every vertical of its product. Words of fewer than three
    letters, numbers and stop words are left out.
    """
    verticals = catalogue.select(F.col("product_id").alias("sku"), "l1_name").filter("l1_name IS NOT NULL").distinct()
    words = clicks_per_word(history.filter("freq > 0")).filter((F.length("word") >= 3) & ~only_digits("word"))
    return (
        words.join(stop_words.select(F.col("entry").alias("word")), "word", "left_anti").join(verticals, "sku")
        .join(vocabulary.select("l1_name", F.col("rightword").alias("word")), ["l1_name", "word"], "left_anti")
        .select("l1_name", F.col("word").alias("wrongword"), "sku", "freq")
    )


def typed_misspellings(typed: DataFrame, vocabulary: DataFrame, product_words: DataFrame, errors: int = 2) -> DataFrame:
    """Every unknown word with the vertical's words at most ``errors`` typing errors away.

    ``clicks`` are those of the queries with the typed word, ``hits`` the part of them
    on products that have the vocabulary word. ``typed`` comes from ``typed_words``.
    """
    near = words_within(typed.select("wrongword").distinct(), vocabulary.select("rightword").distinct(), errors)
    counted = typed.groupBy("l1_name", "wrongword").agg(F.sum("freq").alias("clicks"))
    # Summed per word of the clicked products first, so a typed word with many neighbours isn't joined with all its clicks for each.
    met = typed.join(product_words.select(F.col("product_id").alias("sku"), F.col("word").alias("rightword")), "sku").groupBy(
        "l1_name", "wrongword", "rightword"
    ).agg(F.sum("freq").alias("hits"))
    return (
        near.join(counted, "wrongword").join(vocabulary.select("l1_name", "rightword").distinct(), ["l1_name", "rightword"])
        .join(met, ["l1_name", "wrongword", "rightword"], "left")
        .select("l1_name", "wrongword", "rightword", "distance", "clicks", F.coalesce("hits", F.lit(0)).alias("hits"))
    )
