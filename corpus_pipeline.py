"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns them in
the same columns; the last one returns token pieces with their place in a
sequence. Stages are written and read again, so a failed run resumes from the
last one that ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsift.llm import decontamination, near_duplicates, packing, quality_rules, surrogates
from tabsift.session import write_and_read
from tabsift.sources.tables import read_table


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return surrogates.replace_personal_data(docs, surrogates.session_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of the documents into sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
