"""Structured search: which parts of a corrected query name a brand, a filter value or a category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalexis.functions.text import normalise
from catalexis.sources.catalogue import category_entries


def search_terms(brands: DataFrame, filter_values: DataFrame, catalogue: DataFrame, plurals: DataFrame) -> DataFrame:
    """Every normalised brand, filter value and level-3 category name with the sorted kinds it can be.

    Category names are also known with their last word in its other forms
    (singular or plural) of the same vertical.
    """
    brand = brands.select(normalise("brand_key").alias("term"), F.lit("brand").alias("kind"))
    value = filter_values.select(normalise("value_key").alias("term"), F.col("attribute").alias("kind"))
    names = category_entries(catalogue).select("l1_name", normalise("l3").alias("term")).distinct()
    forms = plurals.select("l1_name", F.col("singular").alias("last"), F.col("plural").alias("other"))
    forms = forms.unionByName(forms.select("l1_name", F.col("other").alias("last"), F.col("last").alias("other")))
    inflected = names.withColumn("last", F.substring_index("term", " ", -1)).join(forms, ["l1_name", "last"]).select(
        F.concat(F.expr("left(term, length(term) - length(last))"), "other").alias("term")
    )
    category = names.select("term").unionByName(inflected).withColumn("kind", F.lit("category"))
    terms = brand.unionByName(value).unionByName(category).filter(F.col("term") != "")
    return terms.groupBy("term").agg(F.array_sort(F.collect_set("kind")).alias("kinds"))


def interpret_queries(corrected: DataFrame, terms: DataFrame) -> DataFrame:
    """Cut each corrected query into segments: from the left, always the longest known term.

    ``corrected`` holds (normalised, pos, corrected), one row per token. Where
    no term fits, the single token is a segment without kinds.
    """
    # Read once: no run of tokens longer than the longest term can match.
    longest = terms.agg(F.max(F.size(F.split("term", " ")))).first()[0] or 1
    queries = corrected.groupBy("normalised").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "corrected"))), lambda x: x["corrected"]).alias("t")
    )
    runs = queries.select("normalised", "t", F.explode(F.sequence(F.lit(0), F.size("t") - 1)).alias("pos")).select(
        "normalised", "t", "pos",
        F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.size("t") - F.col("pos")))).alias("n"),
    ).select("normalised", "pos", "n", F.array_join(F.slice("t", F.col("pos") + 1, F.col("n")), " ").alias("term"))
    best = runs.join(terms, "term").groupBy("normalised", "pos").agg(
        F.max_by(F.struct("n", "kinds"), "n").alias("found")
    ).groupBy("normalised").agg(F.map_from_entries(F.collect_list(F.struct("pos", "found"))).alias("best"))
    starts = F.expr("""aggregate(
        sequence(0, size(t) - 1),
        named_struct('next', 0, 'starts', cast(array() AS array<int>)),
        (s, i) -> if(i = s.next,
                     named_struct('next', i + coalesce(best[i].n, 1), 'starts', array_append(s.starts, i)),
                     s),
        s -> s.starts)""")
    found = F.col("best")[F.col("pos")]
    return queries.join(best, "normalised", "left").select("normalised", "t", "best", F.explode(starts).alias("pos")).select(
        "normalised", "pos",
        F.array_join(F.slice("t", F.col("pos") + 1, F.coalesce(found["n"], F.lit(1))), " ").alias("segment"),
        F.coalesce(found["kinds"], F.array().cast("array<string>")).alias("kinds"),
    )
