"""Licences of files: notices and licence files matched to templates, then inherited by directory.

Every stretch of a text that is as long as a template is compared with it by the cosine of their TF-IDF
vectors, across line breaks and comment marks. In an ordinary file the closest stretch is its notice;
that of a licence file (LICENSE, COPYING and the like) holds for its directory. A file without a
notice of its own takes the licence of the nearest directory above it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm.tables import keep

#: Notices as they stand in file headers and licence files, with their SPDX identifier.
NOTICES = [
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    (
        "CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (
        "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    ("CC0-1.0", "Dedicated to the public domain under the CC0 1.0 Universal license."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
    ),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    *(
        (
            license,
            f"GNU {name} as published by the Free Software Foundation, either version {version} of the License",
        )
        for license, name, version in (
            ("AGPL-3.0", "Affero General Public License", 3),
            ("GPL-2.0", "General Public License", 2),
            ("GPL-3.0", "General Public License", 3),
            ("LGPL-3.0", "Lesser General Public License", 3),
        )
    ),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the"
        " software and accompanying documentation covered by this license",
    ),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        " is hereby granted",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("proprietary", "All rights reserved."),
]
#: Titles as they stand above licence texts and in short references.
TITLES = {
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause",
    "BSD-3-Clause": "BSD 3-Clause",
    "BSL-1.0": "Boost Software License, Version 1.0",
    "EPL-2.0": "Eclipse Public License 2.0",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, version 2.0",
}
NOTICES += TITLES.items()
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in (*TITLES, "CC-BY-4.0", "CC0-1.0", "Unlicense")]
#: Reserved rights stand beside most grants, so they count only in a text that grants nothing.
RESERVED = "proprietary"
SPEAKS_OF_LICENSE = re.compile(
    r"licen[sc]e|copyright|copying|rights reserved|public domain|redistribution|spdx", re.I
)
LICENSE_FILE = (
    r"(?i)(?:^|/)(?:[a-z0-9.]+[_-])?(?:un)?(?:licen[sc]es?|copying|copyright|notice)(?:[_-][^/.]*)?"
    r"(?:\.(?:txt|md|rst|html|lesser))?$"
)
#: For any stretch of text; parts of short templates, such as "all rights", are common phrases.
LEAST_COSINE = 0.65
#: For a whole line that speaks of a licence, such as a heading.
LEAST_LINE_COSINE = 0.5
#: Words, where version numbers stay whole; all comment marks but these three fall between them.
TOKEN = re.compile(r"[^\W_]+(?:\.+[^\W_]+)*")
COMMENT_WORD = re.compile(r"^[ \t]*(?:rem|dnl|c)[ \t]", re.M)
#: Characters of text that are compared at once.
CHUNK = 1 << 20


def notice_templates(spark: SparkSession) -> DataFrame:
    """The short notices as a table ``license``, ``template``."""
    return spark.createDataFrame(NOTICES, "license string, template string")


def _tokens(text: str) -> list[str]:
    return TOKEN.findall(COMMENT_WORD.sub("", text.lower()))


def _terms(tokens: list[str]) -> Counter:
    """Words and pairs of neighbouring words."""
    return Counter(tokens) + Counter(zip(tokens, tokens[1:]))


class Notices:
    """Templates as TF-IDF vectors, and the search for the closest one in texts."""

    def __init__(self, templates: list[tuple[str, str]]):
        known = sorted({(t, lic) for lic, t in templates if t is not None and _tokens(t)})
        self.licenses = [lic for _, lic in known]
        self.sizes = [len(_tokens(t)) for t, _ in known]
        terms = [_terms(_tokens(t)) for t, _ in known]
        texts = {t: c for (t, _), c in zip(known, terms)}
        seen = Counter(term for c in texts.values() for term in c)
        self.idf = {t: log((len(texts) + 1) / (n + 1)) + 1 for t, n in seen.items()}
        #: Terms of no template weigh most.
        self.highest = max(self.idf.values(), default=1.0)
        self.vectors = []
        for counts in terms:
            norm = sqrt(sum((n * self.idf[t]) ** 2 for t, n in counts.items()))
            self.vectors.append({t: n * self.idf[t] / norm for t, n in counts.items()})
        words = [t for t in self.idf if isinstance(t, str)]
        pairs = [t for t in self.idf if not isinstance(t, str)]
        self.words = {w: i for i, w in enumerate(words, 1)}
        #: Numbers of the known pairs by the numbers of their words; 0 is any other.
        self.pairs = np.zeros((len(words) + 1, len(words) + 1), np.int32)
        for i, (a, b) in enumerate(pairs, 1):
            self.pairs[self.words[a], self.words[b]] = i
        self.squares = [
            np.array([self.highest**2, *(self.idf[t] ** 2 for t in part)]) for part in (words, pairs)
        ]
        self.shares = [
            [np.array([0.0, *(self.idf[t] * v.get(t, 0.0) for t in part)]) for part in (words, pairs)]
            for v in self.vectors
        ]

    def cosine(self, tokens: list[str], template: int) -> float:
        weights = {t: n * self.idf.get(t, self.highest) for t, n in _terms(tokens).items()}
        vector = self.vectors[template]
        norm = sqrt(sum(w * w for w in weights.values()))
        return round(sum(w * vector.get(t, 0.0) for t, w in weights.items()) / norm, 9)

    def closest(self, texts: list[str]) -> list[tuple[str, float] | None]:
        """Licence and cosine of the notice in each text.

        Sums over the terms of a stretch give its cosine as if no term occurred twice, which is never
        too low. Only where that is high enough the cosine itself is worked out.
        """
        tokens: list[str] = []
        ends, line_start, line_end = [], [], []
        for text in texts:
            for line in text.split("\n"):
                found = _tokens(line)
                if found and SPEAKS_OF_LICENSE.search(line):
                    line_start.append(len(tokens))
                    line_end.append(len(tokens) + len(found))
                tokens += found
            ends.append(len(tokens))
        best: list[tuple | None] = [None] * len(texts)
        if not tokens:
            return best
        word = np.fromiter((self.words.get(t, 0) for t in tokens), np.int32, len(tokens))
        pair = self.pairs[word[:-1], word[1:]]

        def sums(of_words: np.ndarray, of_pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Sums over the words, and over the pairs, before each position."""
            return (
                np.concatenate([[0.0], np.cumsum(of_words[word])]),
                np.concatenate([[0.0], np.cumsum(of_pairs[pair])]),
            )

        def between(total, start, end):
            return total[0][end] - total[0][start] + total[1][end - 1] - total[1][start]

        squares = sums(*self.squares)
        last = np.array(ends)
        first = np.concatenate([[0], last[:-1]])
        owner = np.repeat(np.arange(len(texts)), last - first)

        def stretches(start, end, least):
            """The stretches, and what their shares must add up to."""
            return start, end, least, (least - 1e-6) * np.sqrt(between(squares, start, end))

        lines = stretches(np.array(line_start, np.int64), np.array(line_end, np.int64), LEAST_LINE_COSINE)
        of_size = {}
        for size in set(self.sizes):
            # a text shorter than the template is one stretch
            start = np.arange(len(tokens))
            end = np.minimum(start + size, last[owner])
            whole = (end - start == size) | (start == first[owner])
            of_size[size] = stretches(start[whole], end[whole], LEAST_COSINE)
        for template, size in enumerate(self.sizes):
            shares = sums(*self.shares[template])
            for a, b, least, needed in (of_size[size], lines):
                high = between(shares, a, b) >= needed
                for i, j in zip(a[high].tolist(), b[high].tolist()):
                    cosine = self.cosine(tokens[i:j], template)
                    if cosine >= least:
                        license = self.licenses[template]
                        rank = license == RESERVED, -cosine, license or ""
                        text = owner[i]
                        if best[text] is None or rank < best[text][0]:
                            best[text] = rank, license, cosine
        return [b and b[1:] for b in best]


def _notices(files: DataFrame, templates: DataFrame) -> DataFrame:
    """``path`` and ``own`` (license and cosine of the text's notice, or null) of every file."""
    # a short list that does not grow with the corpus
    known = [(r["license"], r["template"]) for r in templates.collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = Notices(known)
        kind = pa.struct([("license", pa.string()), ("cosine", pa.float64())])
        for batch in batches:
            own, texts, size = [], [], 0
            for value in batch.column("text"):
                texts.append(value.as_py() or "")
                size += len(texts[-1])
                if size >= CHUNK:
                    own += notices.closest(texts)
                    texts, size = [], 0
            own += notices.closest(texts)
            found = [o and {"license": o[0], "cosine": o[1]} for o in own]
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), pa.array(found, kind)], ["path", "own"]
            )

    return files.select("path", "text").mapInArrow(
        run, "path string, own struct<license: string, cosine: double>"
    )


def scan_licenses(files: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """The licence of every file in ``files`` (``path``, ``text``).

    Returns path, license, cosine (of the passage that decided it) and found_in: the file's own path
    or the directory it inherits from ('' is the top). Files with none have nulls. Of several notices
    the closest to a template counts, then the first by name; reserved rights count only beside no
    other. Null and empty texts have no notice; files without a path inherit nothing; repeated rows
    are all returned; an empty table gives an empty result; other columns play no part.
    """
    templates = notice_templates(files.sparkSession) if templates is None else templates
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    rows = keep(_notices(files, templates).withColumn("folder", folder), "own-licenses")
    closest = F.min_by(
        "own", F.struct(F.col("own.license") == RESERVED, -F.col("own.cosine"), "own.license")
    ).alias("own")
    granted = (
        rows.where(F.col("own").isNotNull() & F.col("path").rlike(LICENSE_FILE))
        .groupBy(F.col("folder").alias("found_in")).agg(closest)
    )
    parts = F.split("folder", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")
    )
    nearest = keep(
        rows.where("path is not null").select("folder").distinct()
        .select("folder", F.explode(F.array_distinct(above)).alias("found_in"))
        .join(keep(granted, "directory-licenses"), "found_in")
        .groupBy("folder")
        .agg(F.max_by(F.struct("found_in", "own"), F.length("found_in")).alias("inherited")),
        "inherited-licenses",
    )
    chosen = F.coalesce("own", "inherited.own")
    return rows.join(nearest, "folder", "left").select(
        "path",
        chosen["license"].alias("license"),
        chosen["cosine"].alias("cosine"),
        F.when(F.col("own").isNotNull(), F.col("path"))
        .otherwise(F.col("inherited.found_in"))
        .alias("found_in"),
    )
