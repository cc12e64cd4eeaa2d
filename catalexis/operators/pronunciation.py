"""Phonetic forms of unknown words, learnt from words whose form is stored.

Which letters make which sound isn't given, so it is learnt by expectation
maximisation: every way to cut a word and its form into matching pieces of up to
three letters and sounds is weighed by how likely its pairs are, and the weighted
pairs give the likelihoods of the next round. A new word then gets the sounds of
its most likely pieces. Longer pieces learn what a letter sounds like beside others.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalexis.functions.ordering import numbered
from catalexis.functions.similarity import dl_similarity

LETTERS, SOUNDS = 3, 3
#: Expected counts below this are noise.
LEAST_COUNT = 1e-3
#: Expected counts are summed as whole numbers of this fraction, so that their order doesn't matter.
UNIT = 2**30
ROUNDS = 6
#: Size of the model: only the most frequent pairs are kept.
MOST_PAIRS = 100_000
#: The pieces of a word and its form stay this close to the diagonal, so the work grows with the length and not its square.
SLACK = 4

Model = dict[tuple[str, str], float]


def piece_counts(word: str, form: str, model: Model | None) -> dict[tuple[str, str], float]:
    """How often each (letters, sounds) pair is expected in this word; nothing if the two can't be matched.

    Without a model all pieces count as likely as their length allows. The likelihood
    of a word of some hundred letters is too small for a number, so it adds nothing.
    """
    n, m = len(word), len(form)
    steps = []
    for i in range(n):
        middle = i * m // n
        for j in range(max(0, middle - SLACK), min(m, middle + SLACK) + 1):
            for a in range(i + 1, min(n, i + LETTERS) + 1):
                for b in range(j, min(m, j + SOUNDS) + 1):
                    pair = word[i:a], form[j:b]
                    likely = 0.1 ** (a - i + b - j) if model is None else model.get(pair, 0.0)
                    if likely:
                        steps.append((i, j, a, b, pair, likely))
    forward: dict[tuple[int, int], float] = defaultdict(float, {(0, 0): 1.0})
    backward: dict[tuple[int, int], float] = defaultdict(float, {(n, m): 1.0})
    for i, j, a, b, _, likely in steps:
        forward[a, b] += forward[i, j] * likely
    for i, j, a, b, _, likely in reversed(steps):
        backward[i, j] += backward[a, b] * likely
    counts: dict[tuple[str, str], float] = defaultdict(float)
    if forward[n, m] > 0:
        for i, j, a, b, pair, likely in steps:
            counts[pair] += forward[i, j] * likely * backward[a, b] / forward[n, m]
    return counts


def spread(words: DataFrame) -> DataFrame:
    """``words`` dealt out to all cores. A file of many words is small, and would be read by one task."""
    return words.repartition(4 * words.sparkSession.sparkContext.defaultParallelism, "word")


def train(known: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """The model (letters, sounds, likelihood) after some rounds over all ``known`` words (word, form)."""
    known = spread(known.select("word", "form"))
    model: DataFrame | None = None
    likely: Model | None = None
    for _ in range(rounds):

        def expected(batches: Iterator[pd.DataFrame], likely: Model | None = likely) -> Iterator[pd.DataFrame]:
            total: dict[tuple[str, str], int] = defaultdict(int)
            for rows in batches:
                for word, form in zip(rows["word"], rows["form"], strict=True):
                    for pair, count in piece_counts(word, form, likely).items():
                        total[pair] += round(count * UNIT)
            yield pd.DataFrame([(*pair, n) for pair, n in total.items()], columns=["letters", "sounds", "n"])

        counts = known.mapInPandas(expected, "letters string, sounds string, n bigint").groupBy("letters", "sounds").agg(
            (F.sum("n") / UNIT).alias("n")
        ).filter(F.col("n") > LEAST_COUNT).orderBy(F.col("n").desc(), "letters", "sounds").limit(MOST_PAIRS)
        # The size of the model is bounded, so it fits everywhere.
        found = [tuple(r) for r in counts.collect()]
        whole = math.fsum(n for *_, n in found)
        likely = {(a, b): n / whole for a, b, n in found}
        model = known.sparkSession.createDataFrame([(a, b, p) for (a, b), p in likely.items()], "letters string, sounds string, likelihood double")
    return model


def best_sounds(model: DataFrame) -> dict[str, tuple[float, str]]:
    """The likeliest sounds of each piece, with minus the logarithm of their likelihood."""
    best: dict[str, tuple[float, str]] = {}
    for letters, sounds, likelihood in model.select("letters", "sounds", "likelihood").collect():
        way = (-math.log(likelihood), sounds)
        best[letters] = min(best.get(letters, way), way)
    return best


def pronounce(word: str, best: dict[str, tuple[float, str]]) -> str:
    """The sounds of the likeliest pieces; a letter that is in no piece stands for itself.

    Of equally likely ways to cut the word, the one with the longer last piece counts.
    """
    cost, sound, start = [0.0], [""], [0]
    for end in range(1, len(word) + 1):
        ways = []
        for at in range(max(0, end - LETTERS), end):
            piece = best.get(word[at:end], (100.0, word[at:end]) if end - at == 1 else None)
            if piece:
                ways.append((cost[at] + piece[0], piece[1], at))
        for kept, value in zip((cost, sound, start), min(ways, key=lambda way: (round(way[0], 9), way[2])), strict=True):
            kept.append(value)
    out, end = [], len(word)
    while end:
        out.append(sound[end])
        end = start[end]
    return "".join(reversed(out))


def predict(words: DataFrame, model: DataFrame) -> DataFrame:
    """``words`` with predicted_ipa, the phonetic form of each ``word``."""
    best = best_sounds(model)

    @F.pandas_udf("string")
    def sounds(column: pd.Series) -> pd.Series:
        return column.map(lambda word: pronounce(word, best))

    return words.withColumn("predicted_ipa", sounds("word"))


def known_forms(cache: DataFrame, one_in: int = 10) -> DataFrame:
    """(word, form, held_out): the smallest stored form of each word; every ``one_in``-th word in order is held out."""
    known = cache.filter("word <> '' AND ipa_transliteration IS NOT NULL").groupBy("word").agg(F.min("ipa_transliteration").alias("form"))
    placed = numbered(known.withColumn("all", F.lit(0)), "all", F.col("word"))
    return placed.select("word", "form", (F.col("place") % one_in == one_in - 1).alias("held_out"))


def learned_pronunciation(known: DataFrame, pairs: DataFrame, model: DataFrame) -> DataFrame:
    """Predicted forms of the held-out words, beside the stored ones, and of the correction words that the cache lacks."""
    words = pairs.select(F.explode(F.array("wrongword", "rightword")).alias("word")).filter("word <> ''").distinct()
    held_out = known.filter("held_out").select("word", F.col("form").alias("cached_ipa"))
    new = words.join(known.select("word"), "word", "left_anti").withColumn("cached_ipa", F.lit(None).cast("string"))
    return predict(spread(held_out.unionByName(new)), model).select(
        "word", "predicted_ipa", "cached_ipa", dl_similarity("cached_ipa", "predicted_ipa").alias("similarity")
    )
