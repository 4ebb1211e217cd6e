"""Prepare the documents of a corpus for training, stage by stage.

Bad documents go first, then near-duplicates; what stays is freed of personal data, mixed to the
target weights of its sources and turned into token ids. Each stage writes a Parquet table below the
shared checkpoint folder and the next one reads it, so a lost executor costs no more than the work
of the running stage.

Every stage takes (spark, docs, folder), where ``folder`` holds the input tables, and works on all
rows of ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tagtrail.llm import byte_bpe, mixing, personal_data, quality, simhash
from tagtrail.llm.tables import keep, read_corpus


def reject_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return simhash.keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.mix_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens, ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode_texts(docs, ranks)


STAGES = [
    ("quality rules", reject_bad_documents),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
