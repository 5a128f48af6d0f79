"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it left, as read back from storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.llm import line_labels, mixing, packing, privacy, simhash
from elevclim.plans.common import save_in_workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and boilerplate documents."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return line_labels.keep_content(docs, line_labels.fit_line_model(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the words that give it away; ``n_chars`` follows the text."""
    masked = privacy.mask_private_data(docs, privacy.revealing_words(docs))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin large sources and repeat small ones."""
    return mixing.mix_sources(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save_in_workspace(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
