"""Text files read one row per line, with each line's file and 1-based position.

DataFrames carry no row order, and a large file is read by many tasks, so the position is
rebuilt from the scan itself: each split of a file is identified by its start offset, rows
are numbered inside the split, and a small per-split table of row counts supplies the offset
of each split within its file. Nothing is ever gathered per file into one task.

Spark cuts files into splits anew for every scan, by the cores it has at that moment. The files are
therefore scanned once, and both the lines and the row counts come from that stored scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrail.plans.dimensions import broadcast_if_small
from tagtrail.session import store


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path``: ``file`` (base name), ``line_no``, ``line``, ``file_path``.

    Only LF ends a line, so carriage returns, tabs and trailing whitespace stay in the text. The
    call reads the files and keeps their lines as a table below the checkpoint folder; later changes
    to the files or to the cluster do not matter. The offsets of the splits are broadcast while they
    are few, so the text itself is not shuffled.
    """
    scanned = (
        spark.read.option("lineSep", "\n")
        .option("wholetext", "false")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        )
    )
    raw = store(scanned, "text_lines")
    splits = raw.groupBy("_path", "_split").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_rows")
    )
    in_file = Window.partitionBy("_path").orderBy("_split")
    offsets = splits.select(
        "_path",
        "_split",
        "_first_row",
        (F.sum("_rows").over(in_file) - F.col("_rows")).alias("_offset"),
    )
    offsets, _ = broadcast_if_small(offsets)
    return raw.join(offsets, ["_path", "_split"]).select(
        "file",
        (F.col("_offset") + F.col("_row") - F.col("_first_row") + 1).alias("line_no"),
        "line",
        F.col("_path").alias("file_path"),
    )
