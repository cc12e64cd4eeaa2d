"""Letter-to-sound rules from a table."""

from __future__ import annotations

from catalexis.functions.phonetic import approximate_ipa, table_transliterator


def sounds(spark, rules: list[tuple], words: list[str | None]) -> list[str | None]:
    transliterate = table_transliterator(spark.createDataFrame(rules, "letters string, sound string"))
    rows = spark.createDataFrame(list(enumerate(words)), "i int, word string").select("i", transliterate("word").alias("ipa"))
    return [r["ipa"] for r in sorted(rows.collect())]


def test_longest_rule_wins(spark):
    rules = [
        ("s", "s"), ("sh", "ʃ"), ("i", "ɪ"), ("igh", "aɪ"), ("gh", ""), ("mb", None), ("m", "m"), ("b", "b"),
        (".", "!"), ("a|b", "?"), ("é", "eɪ"), ("t", "t"), ("t", "θ"), (None, "x"), ("", "x"),
    ]
    words = ["Sight", "shish", "limb", "é.b", "ghgh", "a|ba", "日s\n", "", None]
    assert sounds(spark, rules, words) == ["saɪt", "ʃɪʃ", "lɪmb", "eɪ!b", "", "?a", "日s\n", "", None]


def test_without_rules(spark):
    for rules in ([], [("mb", None)]):
        assert table_transliterator(spark.createDataFrame(rules, "letters string, sound string")) is approximate_ipa
