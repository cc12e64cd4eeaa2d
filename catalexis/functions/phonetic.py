"""Rule-based transliterators from letters to IPA, evaluated in Spark.

``table_transliterator`` applies a curated table of letter-to-sound rules;
``approximate_ipa``, a fixed approximation for English, serves where there is none.
Both are deterministic and run JVM-side, and are therefore cheap on any number of
words. Any other ``Column -> Column`` function can be passed to the enrichment instead.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalexis.functions.text import col_

# Ordered (pattern, IPA) rules: letter groups first, then single letters.
# Outputs use IPA symbols or letters no later rule rewrites.
IPA_RULES: list[tuple[str, str]] = [
    ("tion", "ʃən"),
    ("sion", "ʒən"),
    ("igh", "aɪ"),
    ("sch", "sk"),
    ("tch", "tʃ"),
    ("sh", "ʃ"),
    ("ch", "tʃ"),
    ("th", "θ"),
    ("ph", "f"),
    ("ck", "k"),
    ("ng", "ŋ"),
    ("qu", "kw"),
    ("wh", "w"),
    ("kn", "n"),
    ("ee", "iː"),
    ("ea", "iː"),
    ("oo", "uː"),
    ("ou", "aʊ"),
    ("ow", "aʊ"),
    ("ai", "eɪ"),
    ("ay", "eɪ"),
    ("oi", "ɔɪ"),
    ("oy", "ɔɪ"),
    ("au", "ɔː"),
    ("aw", "ɔː"),
    ("c(?=[eiy])", "s"),
    ("g(?=[eiy])", "dʒ"),
    ("c", "k"),
    ("q", "k"),
    ("x", "ks"),
    ("j", "dʒ"),
    ("y$", "i"),
    ("y", "j"),
    ("a", "æ"),
    ("e", "ɛ"),
    ("i", "ɪ"),
    ("o", "ɒ"),
    ("u", "ʌ"),
    ("r", "ɹ"),
    ("(.)\\1", "$1"),
]


def approximate_ipa(c: str | Column) -> Column:
    """Approximate IPA of a word (lower-cased first). Null stays null."""
    out = F.lower(col_(c))
    for pattern, sound in IPA_RULES:
        out = F.regexp_replace(out, pattern, sound)
    return out


# A curated table has far fewer rules; more would not fit into one expression.
MAX_RULES = 5000


def table_transliterator(rules: DataFrame) -> Callable[[str | Column], Column]:
    """A transliterator that follows ``rules`` (letters, sound), or ``approximate_ipa`` if there are none.

    A word is lower-cased and read from the left, always by the longest rule that
    fits; characters without a rule stay. Rules without letters or without a sound are
    ignored, while an empty sound makes letters silent. Of repeated letters the
    smallest sound counts.
    """
    usable = rules.filter((F.col("letters") != "") & F.col("sound").isNotNull())
    found = usable.groupBy(F.lower("letters").alias("letters")).agg(F.min("sound").alias("sound")).take(MAX_RULES + 1)
    if len(found) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} letter-to-sound rules")
    if not found:
        return approximate_ipa
    sounds = {r["letters"]: r["sound"] for r in found}
    longest_first = sorted(sounds, key=lambda letters: (-len(letters), letters))
    pattern = "(?s)" + "|".join([*map(re.escape, longest_first), "."])

    def transliterate(c: str | Column) -> Column:
        table = F.create_map(*[F.lit(x) for rule in sounds.items() for x in rule])
        parts = F.regexp_extract_all(F.lower(col_(c)), F.lit(pattern), 0)
        return F.array_join(F.transform(parts, lambda part: F.coalesce(table[part], part)), "")

    return transliterate
