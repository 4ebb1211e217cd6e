"""Result tables that are replaced as a whole: every write makes a new version next to the old one.

Readers take the latest complete version, so they always find a table, and a crash in the middle of a
write leaves the previous one in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtrail.session import delete_folder

#: Versions that a writer leaves behind its latest one, for readers that have already opened them.
SPARE_VERSIONS = 2


def version_folder(path: str, version: int) -> str:
    return f"{path}/version-{version}"


def latest_version(spark: SparkSession, path: str, part: str = "") -> int | None:
    """Number of the latest complete version at ``path``, None if there is none.

    ``part`` names the folder that is written last, for versions of several tables.
    """
    jvm = spark.sparkContext._jvm
    done = f"{part}/_SUCCESS" if part else "_SUCCESS"
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/version-*/{done}")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [str(status.getPath()).removesuffix(f"/{done}") for status in fs.globStatus(pattern) or []]
    return max((int(name.rsplit("version-", 1)[1]) for name in found), default=None)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of the table at ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version of a table in {path}")
    return spark.read.parquet(version_folder(path, version))


class VersionWriter:
    """Writes versions of the table at ``path`` and deletes its own old ones, never those of others."""

    def __init__(self, path: str):
        self.path = path
        self.written: list[int] = []

    def write(self, table: DataFrame, version: int) -> None:
        """Write ``table`` as ``version``; what an interrupted run left under this number is replaced."""
        table.write.mode("overwrite").parquet(version_folder(self.path, version))
        self.written.append(version)
        while len(self.written) > SPARE_VERSIONS + 1:
            delete_folder(table.sparkSession, version_folder(self.path, self.written.pop(0)))
