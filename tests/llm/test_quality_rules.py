"""Documents that stand out in one rule statistic only."""

from __future__ import annotations

import random

import pytest

from tabsift.llm import quality_rules


def word(rng: random.Random, low: int = 2, high: int = 6) -> str:
    return "".join(rng.choices("abcdefgh", k=rng.randint(low, high)))


ODD = {
    "menu lines": lambda rng: "\n".join(f"{' '.join(word(rng) for _ in range(8))}\nhome" for _ in range(50)),
    "unbroken strings": lambda rng: " ".join(word(rng, 150, 250) for _ in range(40)),
}


@pytest.mark.parametrize("kind", ODD)
def test_every_statistic_can_reject_a_document(spark, kind):
    rng = random.Random(7)
    rows = [(k, ODD[kind](rng) if k % 10 == 0 else " ".join(word(rng) for _ in range(60))) for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 10 > 0)) for k in range(200)], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judged = quality_rules.judge_quality(docs, labels).collect()
    assert not any(r.base_failed for r in judged)
    assert {r.doc_id for r in judged if not r.kept} == set(range(0, 300, 10))


def test_ordinary_values_in_an_unusual_combination(spark):
    """Long words are common, and so are symbols, but not long words with symbols."""
    rng = random.Random(3)

    def text(long: bool, symbols: bool) -> str:
        return " ".join(word(rng, *((9, 12) if long else (3, 5))) + "#" * symbols for _ in range(rng.randint(60, 90)))

    odd = {k for k in range(600) if k % 20 == 0}
    rows = [(k, text(True, True) if k in odd else text(k % 2 == 0, k % 2 == 1)) for k in range(600)]
    labels = spark.createDataFrame([(k, int(k not in odd)) for k in range(400)], "doc_id long, quality int")
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    rejected = {r.doc_id for r in judged if not r.kept}
    assert rejected >= odd and len(rejected - odd) <= 6
    assert len({r.anomaly for r in judged if r.doc_id not in odd}) > 10  # ordinary documents differ too
