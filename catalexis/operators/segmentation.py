"""Cutting run-together words into any number of known words.

Frequent words are cheap parts and rare ones dear; the cheapest way through a
word is found by dynamic programming from its end. The vocabulary may be of any
size: the substrings of each typed word are joined with it, and only those that
are known words come back to the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalexis.operators.demand import clicks_per_word

#: Totals that are closer than this count as equal.
TIE = 1e-9


def part_costs(vocabulary: DataFrame, min_support: int = 20, min_support_single_char: int = 1000) -> DataFrame:
    """(part, cost) for the words that may be parts: entries of the curated list and words with enough support.

    ``vocabulary`` is the splitter vocabulary (word, support, is_new). The r-th most
    frequent of N words costs ln(r * ln(N + 2)).
    """
    # Rank = words of greater support + place among those of equal support, so no task sorts all words.
    same = vocabulary.groupBy("support").agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("support").desc_nulls_last())
    steps = same.select(
        "support", (F.sum("n").over(order) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy()).alias("total")
    )
    within = F.row_number().over(Window.partitionBy("support").orderBy("word"))
    ranked = vocabulary.withColumn("place", within).join(
        steps.withColumnRenamed("support", "of"), F.col("support").eqNullSafe(F.col("of"))
    )
    enough = F.when(F.length("word") == 1, F.col("support") >= min_support_single_char).otherwise(F.col("support") >= min_support)
    return ranked.filter((~F.col("is_new") | F.coalesce(enough, F.lit(False))) & (F.length("word") > 0)).select(
        F.col("word").alias("part"), F.log((F.col("before") + F.col("place")) * F.log(F.col("total") + 2)).alias("cost")
    )


def cheapest_split(size: int, parts: list[tuple[int, str, float]]) -> list[str] | None:
    """The cheapest sequence of parts (start, text, cost) that covers ``size`` letters, or None.

    Ties go to fewer parts, then to the smaller first part that differs.
    """
    best: list[tuple[float, int, str] | None] = [None] * size + [(0.0, 0, "")]
    for start, text, cost in sorted(parts, reverse=True):
        after = best[start + len(text)]
        if after is None:
            continue
        new, old = (cost + after[0], 1 + after[1], text), best[start]
        if old is None or new[0] < old[0] - TIE or (new[0] <= old[0] + TIE and new[1:] < old[1:]):
            best[start] = new
    if best[0] is None:
        return None
    out, at = [], 0
    while at < size:
        out.append(best[at][2])
        at += len(out[-1])
    return out


def split_compounds(words: DataFrame, costs: DataFrame) -> DataFrame:
    """(word, parts) for each distinct ``word`` that known parts cover completely."""
    # Only substrings as long as some part are looked up.
    lengths = [r[0] for r in costs.select(F.length("part")).distinct().collect()]
    if not lengths:
        return words.select("word", F.array().cast("array<string>").alias("parts")).limit(0)
    places = F.flatten(F.transform(
        F.array(*map(F.lit, sorted(lengths))),
        lambda n: F.when(F.length("word") < n, F.array().cast("array<struct<start:int,part:string>>")).otherwise(F.transform(
            F.sequence(F.lit(1), F.length("word") - n + 1), lambda i: F.struct((i - 1).alias("start"), F.substring("word", i, n).alias("part"))
        )),
    ))
    known = words.select("word", F.inline(places)).join(costs, "part").groupBy("word").agg(
        F.collect_list(F.struct("start", "part", "cost")).alias("found")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            parts = [cheapest_split(len(w), [(p["start"], p["part"], p["cost"]) for p in f]) for w, f in zip(rows["word"], rows["found"], strict=True)]
            yield pd.DataFrame({"word": rows["word"], "parts": parts})

    return known.mapInPandas(run, "word string, parts array<string>").filter("parts IS NOT NULL")


def query_compound_splits(history: DataFrame, vocabulary: DataFrame, costs: DataFrame) -> DataFrame:
    """Splits of the words that users typed and ``vocabulary`` lacks, with the clicks of their queries."""
    typed = clicks_per_word(history).groupBy("word").agg(F.sum("freq").alias("clicks")).join(vocabulary.select("word"), "word", "left_anti")
    return split_compounds(typed.select("word"), costs).join(typed, "word").select(
        "word", "parts", F.size("parts").alias("n_parts"), "clicks"
    )
