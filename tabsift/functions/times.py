"""Times as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_of(time: Column) -> Column:
    """Microseconds of a time without zone since 1970, whatever the session's time zone."""
    seconds = F.unix_date(F.to_date(time)) * F.lit(86_400).cast("bigint") + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("bigint")


def time_then_id(time: Column, key: Column) -> Column:
    """One decimal that orders rows by time and then by a 64-bit id.

    Unlike a struct of both, it can be kept in place by a hash aggregation, so
    finding the smallest one needs no sort.
    """
    return micros_of(time).cast("decimal(17,0)") * F.lit(str(2**64)).cast("decimal(20,0)") + key.cast("decimal(20,0)")
