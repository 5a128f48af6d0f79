"""Long period rows to the wide layouts the charts use, and first-to-last period changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from elevclim.settings import PERIODS, period_label, period_labels, wide_period_column


def periods_to_wide(df: DataFrame, keys: Sequence[str], periods=PERIODS, value: str = "value") -> DataFrame:
    """One row per ``keys`` with ``from_<start>_<end>`` columns, NULL where a period has no row.

    A conditional aggregate per period: one shuffle, and values meet periods by key.
    """
    cols = [
        F.max(F.when(F.col("period") == label, F.col(value))).alias(wide_period_column(label))
        for label in period_labels(periods)
    ]
    return df.groupBy(*keys).agg(*cols)


def first_to_last(df: DataFrame, keys: Sequence[str], periods=PERIODS, value: str = "value",
                  require_both: bool = False) -> DataFrame:
    """Per ``keys``: the value of the first and of the last period and their difference.

    With ``require_both`` only keys holding both periods are returned.
    """
    first = period_label(*periods[0])
    last = period_label(*periods[-1])
    out = df.groupBy(*keys).agg(
        F.max(F.when(F.col("period") == first, F.col(value))).alias("first_value"),
        F.max(F.when(F.col("period") == last, F.col(value))).alias("last_value"),
    )
    if require_both:
        out = out.filter(F.col("first_value").isNotNull() & F.col("last_value").isNotNull())
    return out.withColumn("change", F.col("last_value") - F.col("first_value"))
