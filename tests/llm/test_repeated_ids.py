"""Near duplicates where one id comes with several texts or many times."""

from __future__ import annotations

import random

from tabsift.llm.near_duplicates import near_duplicate_groups, shingle_set

DOCS = "doc_id long, text string"


def test_only_the_speaking_text_is_compared(spark):
    """Texts are made up. The other text of id 1 must not hide the link of the speaking one."""
    rng = random.Random(9)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(120))
    for _ in range(4):
        first, second = text(), text()
        speaking = min(first, second, key=lambda t: int(shingle_set(t).sum().astype("int64")))
        rows = [(1, first), (1, second), (2, speaking + " end"), (3, text())]
        found = {r.doc_id: r.component_id for r in near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
        assert found == {1: 1, 2: 1, 3: 3}


def test_many_repeats_of_two_near_copies(spark):
    text = " ".join(f"word{k}" for k in range(200))
    rows = [(1, text), (2, text + " end")] * 1500
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: 1, 2: 1}
