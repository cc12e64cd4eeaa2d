"""Text normalisation shared by every corpus job.

All helpers return Spark ``Column`` expressions so they run inside whole-stage
codegen on the executors; nothing here calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, combining marks and digits.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
WHITE_SPACE = " \t\n\x0b\f\r"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strip leading and trailing white space and turn an empty result into null."""
    return F.nullif(F.btrim(col_(c), F.lit(WHITE_SPACE)), F.lit(""))


def tokens(c: str | Column) -> Column:
    """Lower-case (Unicode) then extract the tokens in order. Null stays null."""
    return F.regexp_extract_all(F.lower(col_(c)), F.lit(TOKEN_PATTERN), 0)


def normalise(c: str | Column) -> Column:
    """Tokens joined by one space ('RED  BOLT!' -> 'red bolt')."""
    return F.array_join(tokens(c), " ")


def phrase_key(c: str | Column) -> Column:
    """Order-free lookup key: the tokens sorted by code point, joined by one space."""
    return F.array_join(F.array_sort(tokens(c)), " ")


def value_key(c: str | Column) -> Column:
    """Lower-cased value with every run of white space made one space."""
    return F.regexp_replace(F.lower(col_(c)), r"\s+", " ")


def clean_entry(c: str | Column, collapse_spaces: bool = False) -> Column:
    """Curated-list form of a value: trimmed, lower-cased, blank as null."""
    out = F.lower(trim_ws(c))
    if collapse_spaces:
        out = F.regexp_replace(out, r"\s+", " ")
    return out


def only_digits(c: str | Column) -> Column:
    return col_(c).rlike(r"^\p{Nd}+$")


def adjacent_pairs(arr: Column) -> Column:
    """Array of (left, right, pos) structs for neighbouring elements of ``arr``."""
    n = F.size(arr)
    return F.when(
        n >= 2,
        F.transform(
            F.sequence(F.lit(0), n - 2),
            lambda i: F.struct(
                F.element_at(arr, i + 1).alias("left"),
                F.element_at(arr, i + 2).alias("right"),
                i.alias("pos"),
            ),
        ),
    ).otherwise(F.array().cast("array<struct<left:string,right:string,pos:int>>"))
