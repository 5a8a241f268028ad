"""Copies of benchmark items in another case or with other line breaks."""

from __future__ import annotations

from tabsift.llm import decontamination


def test_copies_are_found_in_any_case_and_wrapping(spark):
    item = "Every morning the old farmer gives Alice some fresh bread and asks her about school"
    swapped = "Today Alice met Robert, and then Robert thanked Alice for the very long letter"
    texts = {
        1: item, 2: item.lower(), 3: item.upper(), 4: item.replace(" Alice", "\nAlice"),
        5: item.replace("Alice", "Thomas"), 6: f"He said {item}", 7: "nothing of the kind is said in this text",
        8: swapped.replace(" Robert thanked", "\nRobert thanked"),
        9: swapped.replace("met Robert", "met Thomas").replace(" Robert thanked", "\nRobert thanked"),
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, swapped)], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.n_windows) for r in decontamination.contaminated_documents(docs, bench).collect()}
    assert found == {k: (1, 11) for k in range(1, 7)} | {8: (2, 10)}
