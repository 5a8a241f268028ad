"""Keyed, seeded buckets for reproducible splits.

``bucket(seed, key)`` is the first 8 hex digits of ``md5(seed + ':' + key)``
read as a number, modulo 10,000. It depends only on the key, never on
partitioning or row order, so a split made from it is the same on every run
and on every cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

N_BUCKETS = 10_000


def bucket(seed: str, key: Column) -> Column:
    """Bucket 0..9999 of ``key`` (cast to its decimal text) under ``seed``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(N_BUCKETS)


def holdout_label(
    key: Column,
    seed: str = "42",
    train_weight: float = 0.7,
    test_seed: str | None = None,
    test_share: float = 0.17,
    train_name: str = "train",
    validation_name: str = "validation",
) -> Column:
    """'train' / 'validation' (and optionally 'test' first) for each key.

    With ``test_seed`` set, keys with ``bucket(test_seed, key) < test_share``
    of the buckets form the test part; the others are train when
    ``bucket(seed, key) < train_weight`` of the buckets, else validation.
    """
    train_cut = int(round(N_BUCKETS * train_weight))
    part = F.when(bucket(seed, key) < train_cut, F.lit(train_name)).otherwise(
        F.lit(validation_name)
    )
    if test_seed is not None:
        test_cut = int(round(N_BUCKETS * test_share))
        part = F.when(bucket(test_seed, key) < test_cut, F.lit("test")).otherwise(part)
    return part
