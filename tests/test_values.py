"""Very large and small prices, and category names without letters."""

from __future__ import annotations

from catalexis.operators.catalogue import number_text
from catalexis.operators.phrases import category_words


def test_numbers_are_written_without_exponents(spark):
    prices = [12_000_000.0, 1e7, 323.81, 0.0, 0.0005, 12345678.25, None]
    rows = spark.createDataFrame([(p,) for p in prices], "price double")
    got = [r[0] for r in rows.select(number_text("price")).collect()]
    assert got == ["12000000.0", "10000000.0", "323.81", "0.0", "0.0005", "12345678.25", None]


def test_category_name_without_letters(spark):
    catalogue = spark.createDataFrame(
        [(1, "Home", [("Decor", "&"), ("Decor", "Wall Clocks")])], "product_id long, l1_name string, categories array<struct<l2:string,l3:string>>"
    )
    plurals = spark.createDataFrame([("Home", "clocks", "clock")], "l1_name string, plural string, singular string")
    assert [r.category_word for r in category_words(catalogue, plurals).collect()] == ["clock"]
