"""Removing judged documents from a table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``docs`` without the rows whose id is in the first column of ``ids``.

    A null in ``ids`` drops the rows without an id. The planner broadcasts the
    ids when they are few, else it hashes them part by part, so the texts are
    never sorted.
    """
    gone = ids.toDF("dropped_id").distinct().hint("shuffle_hash")
    return docs.join(gone, docs[id_col].eqNullSafe(gone["dropped_id"]), "left_anti")


def free_name(docs: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``docs`` has the name."""
    taken = {name.lower() for name in docs.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
