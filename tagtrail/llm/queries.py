"""One query per corpus operator: functions of a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm import (
    byte_bpe,
    html_text,
    language_model,
    licenses,
    mixing,
    personal_data,
    quality,
    repeated_passages,
    simhash,
    token_files,
    topk,
    vector_codes,
)
from tagtrail.llm.tables import read_corpus
from tagtrail.session import run_folder


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.quality_report(read_corpus(spark, folder, "documents"))


def file_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every file of the source trees, and where it was found."""
    return licenses.scan_licenses(read_corpus(spark, folder, "files"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources at weights 3, 1, 2 takes of every document."""
    return mixing.mix_report(read_corpus(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = byte_bpe.encode_texts(read_corpus(spark, folder, "documents"), ranks, decode=True)
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.personal_data_digest(read_corpus(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_corpus(spark, folder, "documents"))


def embedding_top_ten(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by inner product, of every hundredth embedding."""
    vectors = read_corpus(spark, folder, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"),
        topk.whole_vector(F.col("embedding")).alias("vector"),
    )
    return topk.top_k(vectors.where("vec_id % 100 = 0"), vectors, 10)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(read_corpus(spark, folder, "pages"))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, by a model of four fifths of them."""
    return language_model.score_documents(read_corpus(spark, folder, "documents"))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    left = repeated_passages.remove_repeated_passages(read_corpus(spark, folder, "documents"))
    return left.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every document's ids, read back from the token files written for it."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = run_folder(spark, "token_files")
    token_files.write_token_files(read_corpus(spark, folder, "documents"), tokenizer, 2, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen-byte codes of all embeddings, their errors and a digest of the codebooks."""
    vectors = read_corpus(spark, folder, "embeddings").withColumn(
        "vector", topk.whole_vector(F.col("embedding"), 256)
    )
    coded, codebooks = vector_codes.compress_vectors(vectors)
    return coded.select(
        "vec_id",
        vector_codes.hex_code(F.col("codes")).alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"),
    )
