"""Licences named in a few words."""

from __future__ import annotations

from tabsift.llm import licenses

NOTICES = {
    "License: MIT": ["MIT"],
    "Released under the BSD license.": ["BSD"],
    "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
    "The code is licensed under the MIT License and the docs under CC BY 4.0.": ["CC-BY-4.0", "MIT"],
    "Licensed under the Eclipse Public License 1.0": ["EPL-1.0"],
    "Licensed under the EUPL, Version 1.2": ["EUPL-1.2"],
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.": ["OFL-1.1"],
    "Licensed under the MIT license or the GPL v2": ["GPL-2.0-only", "MIT"],
    "We compared MIT or BSD code.": None,
    "You need a license. MIT is a university.": None,
}


def test_short_notices_name_their_licences(spark):
    docs = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    found = {row.doc_id: sorted(row.licenses) for row in licenses.find_licenses(docs).collect()}
    assert {text: found.get(k) for k, text in enumerate(NOTICES)} == NOTICES
