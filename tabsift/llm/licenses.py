"""Licences recognised by their sentences.

Texts are normalised, and stretches between two borders, which are ends of
lines or sentences, are looked up among known licence sentences. The sequence
of sentences found in a document is then matched against ordered rules: the
first rule of each licence family that fits names the licence. SPDX lines name
their licences themselves.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.sources.tables import read_table

# Wordings are patterns over lower-case words. Each blank also stands for a line
# break or the end of a sentence, and for a comment word that begins a line.
BLANK = r"(?: |\n(?:dnl |rem )?)"
UNDER = (
    r"(?:licen[sc]e |(?:(?:this|the|all)(?: \S+){1,6}? (?:is|are) )?(?:dual )?"
    r"(?:licensed|released|distributed|published|provided|(?:made )?available) under "
    r"(?:either (?:of )?)?(?:an? |the )?(?:terms (?:and conditions )?of (?:an? |the )?)?)"
)
DETAILS = r"(?: the license)?(?: at your option)?(?: (?:see|which)(?: \S+){1,14}?)?"
LATER = r" or (?:at your option )?(?:any )?later(?: version)?"

# Names after "licensed under", by the licence that they mean.
NAMES = {
    "MIT": r"(?:mit|expat)(?: licen[sc]e)?(?: mit)?",
    "Apache-2.0": r"apache(?: software)?(?: licen[sc]e)?(?: version| v)? ?2(?: 0)?(?: licen[sc]e)?",
    "MPL-2.0": r"(?:mozilla public licen[sc]e|mpl)(?: mpl)?(?: version| v)? ?2(?: 0)?",
    "EPL-2.0": r"(?:eclipse public licen[sc]e|epl)(?: epl)?(?: version| v)? ?2(?: 0)?",
    "EPL-1.0": r"(?:eclipse public licen[sc]e|epl)(?: epl)?(?: version| v)? ?1(?: 0)?",
    "EUPL-1.2": r"(?:european union public licen[sc]e|eupl)(?: eupl)?(?: version| v)? ?1 2",
    "OFL-1.1": r"(?:sil )?(?:open font licen[sc]e|ofl)(?: ofl)?(?: version| v)? ?1 1",
    "ISC": r"isc(?: licen[sc]e)?",
    "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[sc]e)?",
    "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)(?: licen[sc]e)?",
    "BSD": r"bsd(?: licen[sc]e)?",
    "CC0-1.0": r"(?:creative commons )?(?:cc0|zero)(?: 1 0)?(?: universal)?(?: licen[sc]e)?",
}
CC_TERMS = {
    "BY": "attribution", "BY-SA": "attribution share ?alike", "BY-ND": "attribution no ?deriv(?:ative)?s",
    "BY-NC": "attribution non ?commercial", "BY-NC-SA": "attribution non ?commercial share ?alike",
    "BY-NC-ND": "attribution non ?commercial no ?deriv(?:ative)?s",
}
for _terms, _long in CC_TERMS.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_terms}-{_version}"] = (
            rf"(?:cc {_terms.lower().replace('-', ' ')}|creative commons {_long}) {_version.replace('.', ' ')}"
            r"(?: (?:international|unported|generic))?(?: licen[sc]e)?"
        )
GNU = {
    "GPL": ("general", ["1.0", "2.0", "3.0"]), "LGPL": ("(?:lesser|library) general", ["2.0", "2.1", "3.0"]),
    "AGPL": ("affero general", ["3.0"]),
}

# Known sentences: what each means, and its wording.
SENTENCES = {f"{name} named": UNDER + wording + DETAILS for name, wording in NAMES.items()} | {
    "MIT grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction including without "
    "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
    "and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "MIT notice": "the above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the software",
    "Apache-2.0 compliance": "you may not use this file except in compliance with the license",
    "Apache-2.0 title": "apache license version 2 0 january 2004",
    "MPL-2.0 notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "MPL-2.0 title": "mozilla public license version 2 0",
    "ISC grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without "
    "fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "BSD terms": "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met",
    "BSD source": "redistributions of source code must retain the above copyright notice this list of conditions and "
    "the following disclaimer",
    "BSD names": r"neither the names? of (?:\S+ ){1,14}?(?:may|can) be used to endorse or promote products derived "
    "from this software without specific prior written permission",
    "BSD advertising": "all advertising materials mentioning features or use of this software must display the "
    "following acknowledge?ment",
    "Unlicense grant": "this is free and unencumbered software released into the public domain",
    "Zlib grant": "permission is granted to anyone to use this software for any purpose including commercial "
    "applications and to alter it and redistribute it freely subject to the following restrictions",
    "BSL-1.0 title": "boost software license version 1 0(?: august 17th 2003)?",
}
# Families of rules, each from the most to the least specific: sentences that
# must follow each other, others between them allowed, and the licence.
RULES = [
    [(["MIT named"], "MIT"), (["MIT grant"], "MIT")],
    [(["Apache-2.0 named"], "Apache-2.0"), (["Apache-2.0 title"], "Apache-2.0")],
]
for _kind, (_long, _versions) in GNU.items():
    for _version in reversed(_versions):
        _id, _number = f"{_kind}-{_version}", _version.replace(" ", "").replace(".0", "(?: 0)?").replace(".1", " 1")
        _name = f"gnu {_long} public license"
        _short = rf"(?:(?:gnu )?{_long} public licen[sc]e|(?:gnu )?{_kind.lower()})(?: {_kind.lower()})?"
        _grant = (
            r"(?:(?:this|the) (?:\S+ ){1,4}?is free software )?you can redistribute it and or modify it under the "
            rf"terms of the (?:{_name} as published by the free software foundation (?:either )?version {_number}"
            rf"(?: of the license)?|{_name} version {_number} as published by the free software foundation)"
        )
        _named = rf"{UNDER}{_short} ?(?:version |v ?)?{_number}"
        SENTENCES |= {
            f"{_id} or later": f"(?:{_grant}|{_named}){LATER}{DETAILS}",
            f"{_id} only": f"(?:{_grant}|{_named})(?: only)?{DETAILS}",
            f"{_id} title": rf"{_name} version {_number}(?: \d+)? [a-z]+ \d+",
        }
        # The licence's own text ends with a sample notice that says "or later".
        RULES.append([
            ([f"{_id} or later", f"{_id} title"], f"{_id}-or-later"), ([f"{_id} title"], f"{_id}-only"),
            ([f"{_id} or later"], f"{_id}-or-later"), ([f"{_id} only"], f"{_id}-only"),
        ])
RULES += [[([f"{name} named"], name)] for name in NAMES if name.startswith("CC")]
RULES += [
    [
        (["BSD terms", "BSD source", "BSD advertising"], "BSD-4-Clause"),
        (["BSD terms", "BSD source", "BSD names"], "BSD-3-Clause"), (["BSD terms", "BSD source"], "BSD-2-Clause"),
        (["BSD-3-Clause named"], "BSD-3-Clause"), (["BSD-2-Clause named"], "BSD-2-Clause"),
        (["BSD named"], "BSD"),
    ],
    [(["MPL-2.0 notice"], "MPL-2.0"), (["MPL-2.0 named"], "MPL-2.0"), (["MPL-2.0 title"], "MPL-2.0")],
    [(["EPL-2.0 named"], "EPL-2.0")],
    [(["EPL-1.0 named"], "EPL-1.0")],
    [(["EUPL-1.2 named"], "EUPL-1.2")],
    [(["OFL-1.1 named"], "OFL-1.1")],
    [(["ISC grant"], "ISC"), (["ISC named"], "ISC")],
    [(["Unlicense grant"], "Unlicense")],
    [(["Zlib grant"], "Zlib")],
    [(["BSL-1.0 title"], "BSL-1.0")],
]

WORDINGS = {meaning: wording.replace(" ", BLANK) for meaning, wording in SENTENCES.items()}
# A second licence in one sentence, "under A or B", "under A and the texts under B": it gets a sentence of its own.
ANY_NAME = rf"(?:{'|'.join([*NAMES.values(), r'(?:gnu )?[al]?gpl(?: version| v)? ?[1-3](?: [01])?'])})"
SECOND_NAME = (
    rf"(under (?:either (?:of )?)?(?:an? |the )?{ANY_NAME}) (?:and|or)(?: (?:\S+ ){{0,4}}?under)?(?: an?| the)? (?={ANY_NAME}\b)"
).replace(" ", BLANK)
# A list number may stand before a sentence.
KNOWN = rf"(?<![^\n])(?:dnl |rem )?(?:[0-9a-d] )?({'|'.join(WORDINGS.values())})(?![^\n])"
# A run of marks and white space that ends a line or a sentence.
BORDER = (
    r"(?<![^\p{L}\p{N}])[^\p{L}\p{N}.!?:;\n]*+(?:\n|[.!?:;][^\p{L}\p{N}\s]*+\s)[^\p{L}\p{N}]*+"
)
SPDX_ID = r"[A-Za-z0-9](?:[\w.+-]*[\w+])?"
SPDX_TERM = rf"\(*{SPDX_ID}(?: +WITH +{SPDX_ID})?\)*"
SPDX_LINE = rf"SPDX-License-Identifier:[ \t]*({SPDX_TERM}(?: +(?:AND|OR) +{SPDX_TERM})*)"


def _meaning(sentence: Column) -> Column:
    found = F.lit(None).cast("string")
    for meaning, wording in reversed(WORDINGS.items()):
        found = F.when(sentence.rlike(rf"\A(?:{wording})\z"), f"<{meaning}>").otherwise(found)
    return found


def _spdx_licenses(line: Column) -> Column:
    """The licences of an SPDX expression, without exceptions; old GNU names in their present form."""
    names = F.regexp_extract_all(
        F.regexp_replace(line, rf" +WITH +{SPDX_ID}", ""), F.lit(rf"(?!(?:AND|OR)\b)(?<![\w.+-])({SPDX_ID})"), F.lit(1)
    )
    return F.transform(
        names,
        lambda n: F.regexp_replace(
            F.regexp_replace(n, r"^([AL]?GPL-[\d.]+)$", "$1-only"), r"^([AL]?GPL-[\d.]+)\+$", "$1-or-later"
        ),
    )


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with a licence: the id, ``licenses`` and ``n_sentences``.

    ``licenses`` has the licences named, in the order of the rules and then of
    the SPDX lines, and ``n_sentences`` counts the licence sentences and SPDX
    lines found. A sentence begins and ends with a line, or with a mark beside
    white space, and may be wrapped over lines; case, punctuation, symbols and
    comment marks don't matter. Documents without a licence, null and empty
    texts have no row. "BSD" stands for that licence where its clauses aren't
    told. Repeated rows of one id count as one text; rows without
    an id are left out.
    """
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower(text_col), BORDER, "\n"), r"[^\p{L}\p{N}\n]++", " "))
    plain = F.when(F.contains(plain, F.lit("licen")), F.regexp_replace(plain, SECOND_NAME, "$1\nlicensed under ")).otherwise(plain)
    found = (
        docs.where(F.col(id_col).isNotNull())
        .select(
            F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"),
            F.regexp_extract_all(plain, F.lit(KNOWN), F.lit(1)).alias("known"),
            F.regexp_extract_all(text_col, F.lit(SPDX_LINE), F.lit(1)).alias("spdx"),
        )
        .where("size(known) > 0 or size(spdx) > 0")
        .groupBy("id").agg(F.array_sort(F.collect_set(F.struct("text", "known", "spdx"))).alias("texts"))
        .select("id", F.flatten("texts.known").alias("known"), F.flatten("texts.spdx").alias("spdx"))
        .withColumn("sequence", F.array_join(F.transform("known", _meaning), ""))
    )
    families = []
    for rules in RULES:
        named = F.lit(None).cast("string")
        for meanings, license_id in reversed(rules):
            in_order = ".*".join(re.escape(f"<{meaning}>") for meaning in meanings)
            named = F.when(F.col("sequence").rlike(in_order), license_id).otherwise(named)
        families.append(named)
    spdx = F.flatten(F.transform("spdx", _spdx_licenses))
    return (
        found.select(
            F.col("id").alias(id_col),
            F.array_distinct(F.concat(F.array_compact(F.array(*families)), spdx)).alias("licenses"),
            (F.size("known") + F.size("spdx")).alias("n_sentences"),
        )
        .where(F.size("licenses") > 0)
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in the whole ``documents`` table."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
