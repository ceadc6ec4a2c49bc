"""From raw documents to packed training sequences, one written stage after another.

Each stage takes all that the one before it kept. Every stage but the last
returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.classify import score_quality
from switchyard.llm.near_duplicates import one_of_each_group
from switchyard.llm.packing import pack
from switchyard.llm.quality_rules import quality_rules
from switchyard.llm.queries import GOOD_FROM, tokenizer_file
from switchyard.llm.secrets import secret_scan
from switchyard.session import fresh_output_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the table ``labels``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_quality(docs, labels).where(F.col("quality_score") >= GOOD_FROM).select(docs.columns)


def within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within all thresholds of length, symbols, stop words and repetition."""
    return quality_rules(docs).where("kept").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked in their texts."""
    clean = secret_scan(docs).withColumn("text", F.col("masked_text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its token ids and its place in a training sequence."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", within_rules),
    ("near duplicates", without_near_copies),
    ("secrets", without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; each result is written and read back for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_output_dir(spark, "corpus_pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
