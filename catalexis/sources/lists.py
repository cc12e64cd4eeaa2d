"""Curated word lists and word-to-target mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalexis.functions.text import clean_entry


def list_entries(word_lists: DataFrame, name: str, column: str = "entry") -> DataFrame:
    """Distinct entries of one list, trimmed and lower-cased; blanks dropped."""
    return (
        word_lists.filter(F.col("list_name") == name)
        .select(clean_entry("entry").alias(column))
        .filter(F.col(column).isNotNull())
        .distinct()
    )


def mapping(
    term_mappings: DataFrame,
    name: str | list[str],
    word: str = "word",
    target: str = "target",
    collapse_spaces: bool = False,
    keep_list_name: bool = False,
) -> DataFrame:
    """Distinct (word, target) pairs of one or more lists, cleaned; null targets dropped."""
    names = [name] if isinstance(name, str) else list(name)
    cols = [
        clean_entry("word", collapse_spaces).alias(word),
        clean_entry("target", collapse_spaces).alias(target),
    ]
    if keep_list_name:
        cols.append(F.col("list_name"))
    return (
        term_mappings.filter(F.col("list_name").isin(names))
        .select(*cols)
        .filter(F.col(word).isNotNull() & F.col(target).isNotNull())
        .distinct()
    )


def per_vertical(entries: DataFrame, verticals: DataFrame, column: str) -> DataFrame:
    """Repeat each entry of a small curated list once per catalogue vertical.

    Both inputs are folded into one row of two arrays and exploded there, so the
    product of a short list and the handful of verticals needs no join.
    """
    both = entries.select(F.lit(None).cast("string").alias("l1_name"), F.col(column)).unionByName(
        verticals.select("l1_name", F.lit(None).cast("string").alias(column))
    )
    folded = both.agg(
        F.collect_set("l1_name").alias("vs"), F.collect_set(column).alias("es")
    )
    return folded.select(F.explode("vs").alias("l1_name"), "es").select(
        "l1_name", F.explode("es").alias(column)
    )
