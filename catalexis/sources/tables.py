"""Input tables of the corpus build and their declared schemas.

A build reads ten tables. ``Tables.from_dir`` loads them from a folder of
Parquet files (``<name>.parquet``); tests pass small DataFrames instead. A
table that is absent is an empty DataFrame with the declared schema, so every
job still plans and runs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "products": (
        "product_id bigint, l1_name string, categories array<struct<l2:string,l3:string>>, "
        "brand string, name_text string, colour string, material string, pattern string, "
        "gender string, pack_size string, weight string, price double, mrp double, "
        "storage_gb int, updated_at timestamp"
    ),
    "products_prev": (
        "product_id bigint, l1_name string, categories array<struct<l2:string,l3:string>>, "
        "brand string, name_text string, colour string, material string, pattern string, "
        "gender string, pack_size string, weight string, price double, mrp double, "
        "storage_gb int, updated_at timestamp"
    ),
    "query_clicks": (
        "query string, query_normalised string, sku bigint, freq bigint, "
        "click_day timestamp, loaded_at timestamp"
    ),
    "word_vectors": "word string, vector array<float>",
    "ipa_cache": "word string, ipa_transliteration string",
    "w2r_pairs": "wrongword string, rightword string, source string, source_score double",
    "word_lists": "list_name string, entry string",
    "term_mappings": "list_name string, word string, target string",
    "colour_thesaurus": "colour string, synonyms array<string>",
    "sound_rules": "letters string, sound string",
}


@dataclass
class Tables:
    """The raw inputs of one corpus build."""

    spark: SparkSession
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_dir(cls, spark: SparkSession, path: str) -> "Tables":
        frames = {}
        for name, schema in SCHEMAS.items():
            file = os.path.join(path, f"{name}.parquet")
            if "://" in path or os.path.exists(file):
                frames[name] = spark.read.schema(schema).parquet(file)
        return cls(spark, frames)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, dict(frames))

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            self.frames[name] = self.spark.createDataFrame([], SCHEMAS[name])
        return self.frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
