"""Number checks and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
# NaN, infinity and empty text are not numbers.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def is_decimal(text: Column) -> Column:
    """True when ``text`` is a decimal number (null text gives false)."""
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0.0 when ``den`` is 0 (P, R and F1)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when ``den`` is 0 (error rates, AUC)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    """F1 as one division, ``2tp / (2tp + fp + fn)``, 0 for 0/0.

    A single division makes equal fractions give exactly equal doubles, so
    ties between thresholds are kept exact.
    """
    return ratio_or_zero(tp * 2, tp * 2 + fp + fn)


def f1_from_rates(precision: Column, recall: Column) -> Column:
    """``2PR / (P + R)``, 0 when ``P + R`` is 0."""
    return ratio_or_zero(precision * recall * 2, precision + recall)
