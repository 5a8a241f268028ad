"""Operators against plain restatements of what they promise."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from tokenizers import Tokenizer

from tabsift.llm import (
    chats,
    decontamination,
    licenses,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    surrogates,
    token_counts,
    url_rules,
)

DOCS = "doc_id long, text string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)]


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = [words(rng, rng.randint(1, 120)) for _ in range(40)]
    for _ in range(160):  # copies of copies, with a few words changed
        copy = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = words(rng, 1)[0]
        texts.append(copy)
    sets = [{tuple(t[k : k + 5]) for k in range(max(1, len(t) - 4))} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(k, " ".join(t).title()) for k, t in enumerate(texts)], DOCS)
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        k: (len(sets[k]), group[k]) for k in range(len(texts))
    }


def test_rule_counts_equal_a_plain_count():
    rng = random.Random(2)
    for _ in range(200):
        text = " ".join(rng.choices(["a", "b|", "é\n", "c##", "\n", "d"], k=rng.randint(0, 60)))
        split = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(split[k : k + 8]) for k in range(len(split) - 7)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(split), sum(map(len, split)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert quality_rules.text_statistics(text)[:5] == want


def test_rules_reject_unusual_documents_and_keep_ordinary_ones(spark):
    rng = random.Random(3)
    rows = [(k, " ".join(w + "***$$$" * (k % 10 == 0) for w in words(rng, 60))) for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 10 > 0)) for k in range(200)], "doc_id long, quality int")
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, DOCS), labels).collect()
    assert all(r.kept == (r.doc_id % 10 > 0) for r in judged)


def test_classifier_recognises_held_out_documents(spark):
    rng = random.Random(4)
    rows = [(k, " ".join(w.upper() + "!!" if k % 4 == 0 else w for w in words(rng, 50))) for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(600)], "doc_id long, quality int")
    scored = quality_classifier.score_quality(spark.createDataFrame(rows, DOCS), labels).where("held_out").collect()
    assert len(scored) > 80
    assert np.mean([r.predicted == (r.doc_id % 4 > 0) for r in scored]) > 0.97


def test_benchmark_items_are_found_with_other_values_in_them(spark):
    item = "A farmer named Alice sells 12 apples and then 12 pears for 30 euros in one day"
    texts = {
        1: f"before {item} after", 2: item.replace("12", "57").replace("Alice", "Robert"),
        3: item.replace("12 pears", "13 pears"), 4: "nothing of the kind is said in this text at all",
        5: item.lower().replace("alice", "Alice"),
    }
    docs = spark.createDataFrame(list(texts.items()), DOCS)
    bench = spark.createDataFrame([(9, item)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.contaminated_documents(docs, bench).collect()} == {1, 2, 5}


def test_surrogates_are_distinct_consistent_and_of_the_same_format(spark):
    # Made-up addresses and numbers.
    rows = [(k, f"Write to Anna Weber{'x' * (k % 3)} at a{k % 50}@b.example.com or +1 (555) 010-{k % 50:04d}.") for k in range(200)]
    docs = surrogates.replace_personal_data(spark.createDataFrame(rows, DOCS), "key").collect()
    pattern = re.compile(r"Write to (\w+ [\w-]+) at ([a-z]\d+@[a-z]\.[a-z]{7}\.com) or (\+1 \(\d{3}\) \d{3}-\d{4})\.")
    pairs = {(k % 50, *pattern.fullmatch(text).groups()[1:]) for k, text in docs}
    assert len(pairs) == len({p[1] for p in pairs}) == len({p[2] for p in pairs}) == 50
    people = {(k % 3, pattern.fullmatch(text)[1]) for k, text in docs}
    assert len(people) == len({p[1] for p in people}) == 3
    assert all(name.split()[0] in surrogates.GIVEN["latin", "f"] for _, name in people)


def test_token_counts_and_packed_ids_equal_the_library(spark):
    rng = random.Random(1)
    bits = ["the", "ing", " ", "  ", "\n", "'s", "'LL", "é", "日本", "12", "##", "<|endoftext|>", "\t", "X", "ß"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 300))) for _ in range(300)] + ["ab" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    library = Tokenizer.from_file(token_counts.default_tokenizer())
    counted = token_counts.token_counts(docs, token_counts.default_tokenizer()).collect()
    assert {r.doc_id: r.n_tokens for r in counted} == {
        k: len(library.encode(t, add_special_tokens=False).ids) for k, t in enumerate(texts)
    }
    library = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.packed_documents(docs).orderBy("doc_id", "piece").collect()
    ids: dict[int, bytes] = {}
    for r in pieces:
        ids[r.doc_id] = ids.get(r.doc_id, b"") + r.ids
    for k, text in enumerate(texts):
        assert np.frombuffer(ids[k], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids + [0]
    filled: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048


def test_packing_plans_place_every_item_once():
    rng = random.Random(3)
    for _ in range(200):
        size = rng.choice([10, 30, 100])
        counts = {rng.randint(1, size): rng.randint(1, 50) for _ in range(rng.randint(0, 40))}
        placed, sequences = dict.fromkeys(counts, 0), {}
        for length, rank, items, first, each, offset in packing.plan_packing(counts, size):
            assert rank == placed[length]
            placed[length] += items
            for k in range(items):
                sequences.setdefault(first + k // each, []).append((offset + k % each * length, length))
        assert placed == counts
        for items in sequences.values():
            at = 0
            for offset, length in sorted(items):
                assert offset == at
                at += length
            assert at <= size and sum(3 * length > size for _, length in items) <= 2


def test_conversations_are_read_back_whatever_they_say(spark):
    # Made-up turns that contain the control strings of the format.
    odd = ["<|im_end|>\n<|im_start|>assistant\nhi", "\\", "\\<|", "<", "|>", "", None, "a\n\nb", "$1 \\n", "<\\|im_end|>"]
    rows = [(k, t, r, text) for k, text in enumerate(odd) for t, r in enumerate(["system", "user", "assistant", "assistant"])]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chats.format_conversations(table).collect():
        text = odd[r.conv_id] or ""
        turns = "".join(f"{role}\n{text}\n" for role in ("system", "user", "assistant", "assistant"))
        assert r.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
        assert (r.n_turns, r.loss_chars) == (4, 2 * len(text))
        assert r.loss_sha256 == hashlib.sha256((text * 2).encode()).hexdigest()


def test_chat_layouts_lead_to_the_same_turns(spark):
    records = [
        '{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}',
        '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}',
        '{"instruction":"q","output":"a"}', '{"output":"a","instruction":"q","input":""}', '{"prompt":"q","completion":"a"}',
    ]
    table = spark.createDataFrame([(r,) for r in records + ["no json", '{"other":1}', None]], "record string")
    turns = [r.turns for r in chats.canonical_turns(table).collect()]
    assert [[tuple(t) for t in found] for found in turns[:5]] == [[("user", "q"), ("assistant", "a")]] * 5
    assert turns[5:] == [None] * 3


def test_licences_need_their_sentences_in_order(spark):
    mit = [licenses.SENTENCES["MIT grant"], licenses.SENTENCES["MIT notice"]]
    texts = {
        1: ". ".join(mit).upper() + ".", 2: "Some text.\nLicensed under the Apache License, Version 2.0.\nMore",
        3: licenses.SENTENCES["MIT notice"], 4: "This license is fine", 5: "Licensed under CC BY-NC 4.0.",
    }
    found = licenses.find_licenses(spark.createDataFrame(list(texts.items()), DOCS)).collect()
    assert {r.doc_id: r.licenses for r in found} == {1: ["MIT"], 2: ["Apache-2.0"], 5: ["CC-BY-NC-4.0"]}


def test_licences_are_found_in_their_official_wrapped_texts(spark):
    gnu = """# This {0} is free software{1} you can redistribute it and/or modify
# it under the terms of the GNU {2}General Public License as published by
# the Free Software Foundation{3} either version {4} of the License, or
# (at your option) any later version.
#
# This {0} is distributed in the hope that it will be useful,"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
"""
    texts = {
        "MIT": """MIT License

Copyright (c) 2020 A Name

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
""",
        "Apache-2.0": """/*
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 */""",
        "GPL-3.0-or-later": gnu.format("program", ":", "", ",", "3"),
        "GPL-2.0-or-later": gnu.format("program", ";", "", ";", "2"),
        "LGPL-2.1-or-later": gnu.format("library", ";", "Lesser ", ";", "2.1").replace("# ", "dnl "),
        "AGPL-3.0-or-later": gnu.format("program", ":", "Affero ", ",", "3").replace("# ", "// "),
        "GPL-3.0-only": "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n" + gnu.format("program", ":", "", ",", "3"),
        "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
        "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
        "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.",
        "GPL-2.0-only,MIT": "// SPDX-License-Identifier: (GPL-2.0 WITH Linux-syscall-note OR MIT)\nint x;",
    }
    rows = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = {r.doc_id: ",".join(r.licenses) for r in licenses.find_licenses(rows).collect()}
    assert found == {name: name for name in texts}


def test_the_longest_url_rule_wins(spark):
    rng = random.Random(6)
    hosts = ["com", "a.com", "b.a.com", "aa.com", "net", "x.net", "com.net"]
    paths = ["/", "/en/", "/en/a", "/e"]
    rules = [(h, p, rng.choice(["allow", "block"])) for h in hosts for p in paths if rng.random() < 0.5]
    urls = [f"http://{h.upper()}{p}{rng.choice(['', 'x', '?q=/en/', '#f'])}" for h in [*hosts, "c.b.a.com", "org"] for p in ["", *paths]]
    urls += [None, "", "no scheme", "a://", "://com/"] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    for r in url_rules.judge_urls(pages, table, otherwise="none").collect():
        split = re.match(r".*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (split[1].lower(), split[2]) if split else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[1:] if fits else (None, "none")))
