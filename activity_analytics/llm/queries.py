"""The operators with production parameters over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .byte_bpe import encode_texts
from .collocations import collocations
from .near_duplicates import near_duplicates
from .parity_join import similar_texts
from .quality_classifier import score_quality
from .quality_rules import quality_report
from .repeated_passages import remove_repeats
from .secret_scan import scan_secrets
from .source_mixing import mix_sources, word_count

RANKS_FILE = "byte_bpe_50k.tiktoken"


def ranks_path() -> str:
    """The vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, written plainly or wrapped in encodings."""
    return scan_secrets(read_documents(spark, data_dir))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the token ids and of the text decoded from them, per document."""
    encoded = encode_texts(read_documents(spark, data_dir), ranks_path())
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and the verdict of each document, with its host's failure rate."""
    return quality_report(read_documents(spark, data_dir))


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to at least 85 percent."""
    return near_duplicates(read_documents(spark, data_dir), width=3, percent=85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as often as the temperature mix of its source reads it: at most twice on average."""
    mixed = mix_sources(read_documents(spark, data_dir), most_repeated=2.0)
    return mixed.select("doc_id", "source", word_count(F.col("text")).alias("n_words"),
                        F.col("_pass").alias("pass"), F.col("_block").alias("block"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality, learned from the labelled ones."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return score_quality(read_documents(spark, data_dir), labels)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without its repeats of 100 bytes or more."""
    return remove_repeats(read_documents(spark, data_dir)).drop("kept_bytes")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to at least 90 percent."""
    return similar_texts(read_documents(spark, data_dir), width=3, percent=90)
