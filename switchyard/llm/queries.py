"""Corpus queries over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.byte_pieces import encode_and_decode_bytes
from switchyard.llm.classify import labelled_texts, score_quality, score_toxicity, train_toxicity
from switchyard.llm.licenses import license_scan
from switchyard.llm.near_duplicates import near_duplicate_groups
from switchyard.llm.nearest import nearest
from switchyard.llm.packing import pack
from switchyard.llm.quality_rules import quality_rules
from switchyard.llm.secrets import secret_scan
from switchyard.llm.token_store import read_token_store, write_token_store
from switchyard.llm.word_pieces import encode_and_decode
from switchyard.session import fresh_output_dir

VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
TOXIC_FROM = 0.7
GOOD_FROM = 0.5


def tokenizer_file() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from the text and metadata classifiers, and whether it is kept."""
    scored = score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= GOOD_FROM).alias("kept"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every document: counts of the known forms, a digest of their spans, and all spans."""
    found = secret_scan(_table(spark, folder, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document states, with the closest match of all."""
    found = license_scan(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.array_join(F.array_distinct("licenses.license"), ",").alias("licenses"),
                        F.size("licenses").cast("long").alias("n_lines"), F.array_max("licenses.dice").alias("best_dice"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to a token store and reads them back: place, size and checksum of each."""
    path = fresh_output_dir(spark, "token_store")
    write_token_store(_table(spark, folder, "documents"), path, tokenizer_file())
    return read_token_store(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents, chosen by checksum, never teach the model."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = _table(spark, folder, "labels").where(~held_out)
    model = train_toxicity(labelled_texts(documents.select("doc_id", "text"), labels, F.col("toxic")).select("text", "label"))
    return score_toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it passes the threshold table."""
    judged = quality_rules(_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & F.col("kept")).alias("kept"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence and a checksum of its ids."""
    return pack(_table(spark, folder, "documents"), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _round_trip_digests(coded: DataFrame) -> DataFrame:
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenizer_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    return _round_trip_digests(encode_and_decode(_table(spark, folder, "documents"), tokenizer_file()))


def byte_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level ids and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS)
    return _round_trip_digests(encode_and_decode_bytes(_table(spark, folder, "documents"), ranks))
