"""Licences of source files: from their own notice, or from the licence files of the directories above."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What names each licence, as words in lower case. Letters and digits make words, all else separates them.
LICENSE_PHRASES = {
    "MIT": ["mit license", "identifier mit", "or mit"],
    "Apache-2.0": ["apache 2 0", "apache license version 2 0"],
    "BSD-2-Clause": ["bsd 2 clause"],
    "BSD-3-Clause": ["bsd 3 clause"],
    "MPL-2.0": ["mpl 2 0", "mozilla public license version 2 0"],
    "GPL-2.0": ["gpl 2 0", "gnu general public license version 2"],
    "GPL-3.0": ["gpl 3 0", "gnu general public license version 3"],
    "LGPL-3.0": ["lgpl 3 0", "gnu lesser general public license version 3"],
}
LICENSE_FILE = r"(?i)^(?=.*(?:license|licence|copying))(?:[^.]*|.*\.(?:txt|md))\z"


def named_licenses(text: Column) -> Column:
    """The sorted licences that a text names; none for null."""
    words = F.concat(F.lit(" "), F.lower(F.regexp_replace(text, "[^A-Za-z0-9]+", " ")), F.lit(" "))

    def names(phrases: list[str]) -> Column:
        found = F.lit(False)
        for phrase in phrases:
            found = found | F.contains(words, F.lit(f" {phrase} "))
        return found

    ids = [F.when(names(phrases), F.lit(name)) for name, phrases in LICENSE_PHRASES.items()]
    return F.array_sort(F.array_compact(F.array(*ids)))


def scan_source_licenses(files: DataFrame) -> DataFrame:
    """Licences of every file (``path``, ``text``): path, licenses and source.

    The source is 'notice' if the text names a licence. Otherwise the nearest directory with licence files,
    its own or one above, decides (source 'directory'), even if these name none. Without one the source is
    null. Directories are joined by path, each only once however many files it holds.
    """
    folder = F.regexp_extract("path", r"^(.*)/[^/]*\z", 1)
    # a generator keeps the texts from being searched again in every later step
    read = files.select("path", folder.alias("folder"), F.inline(F.array(F.struct(named_licenses(F.col("text")).alias("own")))))
    base = F.regexp_extract("path", r"([^/]*)\z", 1)
    licensed = (
        read.where(base.rlike(LICENSE_FILE))
        .select("folder", F.explode_outer("own").alias("license"))
        .groupBy("folder")
        .agg(F.array_sort(F.collect_set("license")).alias("inherited"))
        .withColumnRenamed("folder", "above")
    )
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        read.select("folder")
        .distinct()
        .select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, "above")
        .groupBy("folder")
        .agg(F.max_by("inherited", F.length("above")).alias("inherited"))
    )
    has_notice = F.size("own") > 0
    return read.join(nearest, "folder", "left").select(
        "path",
        F.when(has_notice, F.col("own")).otherwise(F.coalesce("inherited", F.col("own"))).alias("licenses"),
        F.when(has_notice, "notice").when(F.col("inherited").isNotNull(), "directory").alias("source"),
    )


# Expected-result SQL (DuckDB) over the table files, used to test the Spark operator.
LICENSE_SCAN_SQL = (
    "WITH phrases(id, phrase) AS (VALUES "
    + ", ".join(f"('{name}', '{phrase}')" for name, phrases in LICENSE_PHRASES.items() for phrase in phrases)
    + r"""),
read AS (
  SELECT path, CASE WHEN contains(path, '/') THEN regexp_replace(path, '/[^/]*$', '') ELSE '' END AS folder,
         lower(regexp_replace(path, '^.*/', '')) AS base,
         ' ' || lower(regexp_replace(text, '[^A-Za-z0-9]+', ' ', 'g')) || ' ' AS words FROM files),
named AS (
  SELECT path, list(DISTINCT id ORDER BY id) AS ids
  FROM read JOIN phrases ON contains(words, ' ' || phrase || ' ') GROUP BY path),
license_files AS (
  SELECT folder, coalesce(ids, []) AS ids FROM read LEFT JOIN named USING (path)
  WHERE (contains(base, 'license') OR contains(base, 'licence') OR contains(base, 'copying'))
    AND (NOT contains(base, '.') OR base LIKE '%.txt' OR base LIKE '%.md')),
folders AS (SELECT folder, list_sort(list_distinct(flatten(list(ids)))) AS ids FROM license_files GROUP BY folder),
nearest AS (
  SELECT r.path, f.ids FROM read r JOIN folders f
    ON f.folder = '' OR r.folder = f.folder OR starts_with(r.folder, f.folder || '/')
  QUALIFY row_number() OVER (PARTITION BY r.path ORDER BY length(f.folder) DESC) = 1)
SELECT path, coalesce(named.ids, nearest.ids, []) AS licenses,
       CASE WHEN named.ids IS NOT NULL THEN 'notice' WHEN nearest.ids IS NOT NULL THEN 'directory' END AS source
FROM read LEFT JOIN named USING (path) LEFT JOIN nearest USING (path)"""
)
