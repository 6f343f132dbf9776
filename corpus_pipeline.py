"""Prepare a documents table for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` writes each
stage's result to the shared checkpoint folder and feeds it to the next; a lost
executor or a rerun of a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.llm.byte_bpe import encode_texts
from activity_analytics.llm.near_duplicates import near_duplicates
from activity_analytics.llm.quality_rules import keep_good_documents
from activity_analytics.llm.queries import ranks_path, read_documents
from activity_analytics.llm.secret_scan import redact_secrets
from activity_analytics.llm.source_mixing import mix_sources
from activity_analytics.sources.staging import staged


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Only the documents that pass the quality rules."""
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to at least 80 percent."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every secret replaced by its kind, and ``n_chars`` of the changed texts brought up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_temperature(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once; those of smaller sources up to twice on average."""
    return mix_sources(docs, most_repeated=2.0).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, tokens``, with the check that the tokens decode to the text they came from."""
    encoded = encode_texts(docs, ranks_path(), keep_text=True)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "tokens", same.alias("round_trip"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("source mix", mix_by_temperature),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages over the ``documents`` table of ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
