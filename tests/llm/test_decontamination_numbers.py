"""Items made of numbers, and items of a few words. All texts are made up for the test."""

from __future__ import annotations

import time

from tabsift.llm import decontamination

PRIMES = "3 5 7 11 13 17 19 23 29 31"


def _found(spark, texts: dict[int, str], items: dict[int, str]) -> set[tuple[int, int]]:
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(docs, bench).collect()}


def test_lists_of_numbers_match_only_with_equal_values(spark):
    texts = {
        1: "Sales by month were 12 15 18 20 22 25 27 30 31 35 in the north",
        2: f"The first odd primes are {PRIMES} and so on",
        3: "We sold 4, 8, 15, 16, 23 and 42 boxes",
        4: "We sold 1, 2, 3, 4, 5 and 6 boxes",
    }
    assert _found(spark, texts, {1: PRIMES, 2: "1, 2, 3, 4, 5 and 6"}) == {(2, 1), (4, 2)}


def test_questions_with_many_numbers_are_found_with_other_values(spark):
    ask = "The bags weigh {} {} {} {} {} pounds so what do all of them weigh together on the old scale"
    texts = {1: ask.format(*range(1, 6)), 2: ask.format(*range(11, 16)), 3: ask.format(7, 7, 7, 7, 7)}
    assert _found(spark, texts, {1: ask.format(*range(1, 6))}) == {(1, 1), (2, 1)}


def test_short_items_are_found_where_they_stand_alone(spark):
    items = {1: "What is 7 + 5?", 2: "Name the capital", 3: "Who? When? Where?"}
    texts = {
        1: "A sum. What is 7 + 5? It is twelve.", 2: "What is 9 + 4?", 3: "He knows what is 7 5 to her",
        4: "first line\nname the capital\nlast line", 5: "Please name the capital of the country",
        6: "They asked: Who? When? Where? Nobody knew.", 7: "Who?", 8: "",
    }
    assert _found(spark, texts, items) == {(1, 1), (2, 1), (4, 2), (6, 3)}


def test_time_grows_with_the_table_not_its_square(spark):
    items = {k: " ".join(str(k * n) for n in range(1, 40)) for k in range(1, 51)}
    table = " ".join(str(n * 7919 % 100_003) for n in range(40_000))
    started = time.monotonic()
    assert _found(spark, {1: table}, items) == set()
    assert time.monotonic() - started < 30
