"""Every document operator on nulls, empty and long texts, repeats and clashing columns."""

from __future__ import annotations

import pytest

from tabsift.llm import (
    decontamination,
    licenses,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    surrogates,
    token_counts,
)

DOCS = "doc_id long, text string, id string, n int, tries int, dropped_id long, component string, length int"
LONG = "one word after another fills this very long text " * 20_000
TEXTS = [
    (1, "a b c d e f g"), (1, "a b c d e f g"), (2, None), (3, ""), (4, " \n\t "), (5, LONG), (None, "no id"),
    (None, None), (6, "x" * 100_000), (7, "a b c d e f g"), (8, "Ünïcode 日本語 😀"),
]

OPERATORS = {
    "score quality": lambda d, labels, bench: quality_classifier.score_quality(d, labels),
    "judge quality": lambda d, labels, bench: quality_rules.judge_quality(d, labels),
    "keep good": lambda d, labels, bench: quality_rules.keep_good(d, labels),
    "near duplicates": lambda d, labels, bench: near_duplicates.near_duplicate_groups(d),
    "keep one": lambda d, labels, bench: near_duplicates.keep_one_of_each(d),
    "contaminated": lambda d, labels, bench: decontamination.contaminated_documents(d, bench),
    "drop contaminated": lambda d, labels, bench: decontamination.drop_contaminated(d, bench),
    "surrogates": lambda d, labels, bench: surrogates.replace_personal_data(d, "key"),
    "licenses": lambda d, labels, bench: licenses.find_licenses(d),
    "packing": lambda d, labels, bench: packing.packed_documents(d),
    "token counts": lambda d, labels, bench: token_counts.token_counts(d, token_counts.default_tokenizer()),
}
ONE_PER_ROW = {"score quality", "judge quality", "surrogates", "token counts"}
SAME_COLUMNS = {"keep good", "keep one", "drop contaminated", "surrogates"}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_have_a_result(spark, name):
    docs = spark.createDataFrame([(*row, "x", 1, 2, 3, "c", 4) for row in TEXTS], DOCS)
    labels = spark.createDataFrame([(1, 1), (5, 0), (None, 1), (2, None)], "doc_id long, quality int")
    bench = spark.createDataFrame([(1, None), (2, ""), (None, "a b c d e f g")], "item_id long, text string")
    found = OPERATORS[name](docs, labels, bench)
    rows = found.collect()
    if name in ONE_PER_ROW:
        assert len(rows) == len(TEXTS)
    if name in SAME_COLUMNS:
        assert found.columns == docs.columns


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_empty_results(spark, name):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert OPERATORS[name](docs, labels, bench).count() == 0
