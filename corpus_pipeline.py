"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; it is written as
Parquet and read back as the next stage's documents. All stages but the last keep the
columns of the documents table; mixing adds the order that packing follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.llm.languages import UNDETERMINED, predict_languages, train_languages
from sparkvault.llm.mixing import mix_sources
from sparkvault.llm.near_duplicates import without_near_duplicates
from sparkvault.llm.packing import pack_documents
from sparkvault.llm.secrets import redact_secrets
from sparkvault.llm.tables import read_corpus, stored
from sparkvault.llm.tokens import tokenizer_text

MIXTURE = ("mix_slot", "mix_place")  # ascending, these columns read the mixture


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language and give the others the language they are in."""
    known = predict_languages(docs, train_languages(docs.select("text", "lang")))
    return (known.where(F.col("lang_pred") != UNDETERMINED)
            .withColumn("lang", F.col("lang_pred")).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask live-looking secrets in the texts."""
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give the documents their places in the mixture; files and rows follow it."""
    return (mix_sources(docs).repartitionByRange(*MIXTURE).sortWithinPartitions(*MIXTURE)
            .select(*[c for c in docs.columns if c not in MIXTURE], *MIXTURE))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences that follow the mixture."""
    return pack_documents(docs, tokenizer_text("word_bpe_49k.json"), by=MIXTURE).drop(*MIXTURE)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; gives the packed pieces."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
