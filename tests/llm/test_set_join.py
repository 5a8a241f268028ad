"""The join of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

from tabsift.llm.set_join import join_similar

DOCS = "doc_id long, text string, id int, key string, own int"


def some_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 5))) for _ in range(n)]


def test_groups_equal_all_pairs(spark):
    """Copies of a few texts lie around the limit, in sizes from one word to hundreds."""
    rng = random.Random(6)
    texts = [some_words(rng, rng.choice([1, 2, 9, 10, 11, 12, 13, 20, 45, 90, 160, 400])) for _ in range(40)]
    passage = some_words(rng, 60)
    for _ in range(460):
        copy = list(rng.choice(texts if rng.random() < 0.5 else texts[:6]))
        for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 8])):
            at = rng.randrange(len(copy))
            copy[at : at + rng.choice([0, 1, 1])] = some_words(rng, 1)
        texts.append(copy + passage if rng.random() < 0.1 else copy)
    sets = [{tuple(t[k : k + 3]) for k in range(max(1, len(t) - 2))} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(k, " ".join(t).title(), 1, "k", 0) for k, t in enumerate(texts)], DOCS)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in range(len(texts))}


def test_odd_rows(spark):
    """One text speaks for an id that has several; rows without words stay alone."""
    rng = random.Random(1)
    first, second = " ".join(some_words(rng, 80)), " ".join(some_words(rng, 80))
    rows = [(1, first), (2, first + " end"), (3, second), (3, second), (4, second + " end"), (5, None), (6, " \n"),
            (None, first), (7, "one"), (8, "ONE"), (9, "word " * 200_000)]
    found = {r.doc_id: r for r in join_similar(spark.createDataFrame([(*r, 1, "k", 0) for r in rows], DOCS)).collect()}
    assert {k: r.component_id for k, r in found.items()} == {
        1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, None: None
    }
    assert found[5].n_shingles == found[6].n_shingles == 0 and found[9].n_shingles == 1

    # The same texts under one id: the text that doesn't count takes no part in any link.
    both = [(1, first), (1, second), (2, first + " end"), (3, second + " end")]
    groups = {r.doc_id: r.component_id for r in join_similar(spark.createDataFrame([(*r, 1, "k", 0) for r in both], DOCS)).collect()}
    assert sorted(groups.values()) in ([1, 1, 2], [1, 1, 3])


def test_empty_table(spark):
    assert join_similar(spark.createDataFrame([], DOCS)).count() == 0
