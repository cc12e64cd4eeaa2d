"""The operators over whole tables: each function takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalexis.llm import decontaminate, importance, pieces, quality, repeats, secret_scan, simhash, token_files, top_k, word_bpe
from catalexis.llm.storage import table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and verdict of every document."""
    return quality.judge_quality(table(spark, folder, "documents"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that stand earlier are cut out."""
    return repeats.remove_repeats(table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return pieces.encode_documents(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def token_file_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the token files, read back from them."""
    return token_files.token_offsets(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.scan_secrets(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_k.exact_top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontaminate.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("text_hash")


def word_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text they decode to."""
    return word_bpe.encoding_digests(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of 5 % of the documents, the likelier the more they resemble the benchmark's texts."""
    return importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
