"""Licences that are easily taken for each other. The files are made up; the wording is the usual one."""

import re

import pytest

from conftest import DATA_ROOT
from tagtrail.llm import licenses

NOTICES = licenses.Notices(licenses.NOTICES)


@pytest.mark.parametrize("name", sorted(licenses.TITLES))
def test_identifiers_and_titles(name):
    code = "int main() { return 0; } " * 20
    for notice in (f"// SPDX-License-Identifier: {name}\n", f"{licenses.TITLES[name]}\n\n"):
        assert NOTICES.closest([notice + code])[0][0] == name


def test_relatives_are_told_apart():
    grants = {
        "BSL-1.0": "Permission is hereby granted, free of charge, to any person or organization\n# obtaining a copy"
        " of the software and accompanying documentation covered by\n# this license to use it",
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining\n a copy of this software and",
        "LGPL-2.1": "terms of the GNU Lesser General Public License, version 2.1, see there",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee"
        " is hereby granted, provided",
    }
    assert [found[0] for found in NOTICES.closest(list(grants.values()))] == list(grants)


def test_license_file_names():
    def named(path):
        return bool(re.search(licenses.LICENSE_FILE, path))

    assert all(map(named, ["LICENSE", "a/MIT-LICENSE.txt", "a/licence.md", "COPYING.LESSER", "x/LICENSE-12", "UNLICENSE"]))
    assert not any(map(named, ["license.py", "a/licenses.js", "a/license/readme.md", "mylicense", "notice_board.c"]))


def test_given_files_with_an_identifier_get_it(spark):
    files = spark.read.parquet(f"{DATA_ROOT}/sf0.01/files.parquet")
    got = {r.path: r.license for r in licenses.scan_licenses(files).collect()}
    wrong, seen = [], 0
    for row in files.collect():
        found = re.findall(r"SPDX-License-Identifier: ([A-Za-z]+-?[0-9.]*(?:-Clause)?)(?! OR)", row.text or "")
        if len(found) == 1 and found[0] in licenses.TITLES and " OR " not in row.text:
            seen += 1
            wrong += [(row.path, found[0], got[row.path])] * (got[row.path] != found[0])
    assert seen > 20 and not wrong
