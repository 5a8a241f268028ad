"""Long benchmark items that are quoted in part."""

from __future__ import annotations

import random

from tabsift.llm import decontamination


def test_long_quotations_are_found_whatever_the_length_of_the_item(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(500)]
    parts = {1: words, 2: words[100:400], 3: words[:50], 4: words[450:], 5: words[:49], 6: words[:40] + ["x"] + words[41:80]}
    docs = spark.createDataFrame([(k, " ".join(part)) for k, part in parts.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = {r.doc_id: r.n_found for r in decontamination.contaminated_documents(docs, bench).collect()}
    assert found == {1: 496, 2: 296, 3: 46, 4: 46}
