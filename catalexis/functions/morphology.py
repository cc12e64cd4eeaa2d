"""English suffix rules for plurals and lemmas, as Spark column expressions.

Curated lemma lists take precedence where a job has one; these rules are the
fallback for regular forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalexis.functions.text import col_

# Singulars ending in a sibilant take "-es".
SIBILANT_END = r"(s|x|z|ch|sh)$"
# A consonant is any letter other than a, e, i, o, u.
CONSONANT_Y_END = r"[\p{L}&&[^aeiou]]y$"


def strip_suffix(c: str | Column, n: int) -> Column:
    """``c`` without its last ``n`` characters."""
    c = col_(c)
    return F.left(c, F.greatest(F.length(c) - n, F.lit(0)))


def plural_of(c: str | Column) -> Column:
    """Regular plural: +es after s, x, z, ch, sh; consonant+y -> ies; otherwise +s."""
    c = col_(c)
    return (
        F.when(c.rlike(SIBILANT_END), F.concat(c, F.lit("es")))
        .when(c.rlike(CONSONANT_Y_END), F.concat(strip_suffix(c, 1), F.lit("ies")))
        .otherwise(F.concat(c, F.lit("s")))
    )


def lemma_rule(c: str | Column) -> Column:
    """Regular lemma: -ies -> y; -es after s, x, z, ch, sh -> drop es; -s not after s -> drop s."""
    c = col_(c)
    return (
        F.when(c.rlike(r"ies$"), F.concat(strip_suffix(c, 3), F.lit("y")))
        .when(c.rlike(r"(s|x|z|ch|sh)es$"), strip_suffix(c, 2))
        .when(c.rlike(r"(^|[^s])s$"), strip_suffix(c, 1))
        .otherwise(c)
    )
