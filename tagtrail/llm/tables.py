"""Reading corpus tables and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.session import checkpoint_root, delete_folder

#: ASCII white space, the only characters that separate words in every operator here.
SPACES = " \t\n\x0b\x0c\r"
WORD_GAP = r"[ \t-\r]+"
WORD = r"[^ \t-\r]+"

#: Where ``keep`` wrote its tables, until they are deleted.
_kept: list[str] = []


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The corpus table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table below the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, and gives Spark the table's real size, so
    that it broadcasts the table in later joins only when it is small. ``delete_kept`` removes it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex[:12]}"
    _kept.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def delete_kept(spark: SparkSession) -> int:
    """Delete the tables that ``keep`` wrote in this process, and return their number.

    Call it when the results built on them are written or collected: they can't be read afterwards.
    """
    deleted = 0
    while _kept:
        deleted += delete_folder(spark, _kept.pop())
    return deleted


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, WORD_GAP))
