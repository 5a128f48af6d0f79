"""Table rules the database would enforce: keys, uniqueness, non-null and length limits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """A table broke one of its declared rules."""


def constraint_violations(df: DataFrame, unique: Sequence[str] = (), not_null: Sequence[str] = (),
                          max_length: Mapping[str, int] | None = None) -> dict[str, int]:
    """Counts of rule violations: ``duplicate_keys`` (keys held by more than one row),
    ``null_<col>`` and ``too_long_<col>``. Runs one aggregate job per rule family."""
    counts: dict[str, int] = {}
    checks = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null]
    checks += [
        F.count_if(F.length(F.col(c)) > n).alias(f"too_long_{c}") for c, n in (max_length or {}).items()
    ]
    if checks:
        counts.update(df.agg(*checks).first().asDict())
    if unique:
        counts["duplicate_keys"] = (
            df.groupBy(*unique).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).count()
        )
    return counts


def assert_constraints(df: DataFrame, **rules) -> None:
    """Raise :class:`ConstraintViolation` when ``df`` breaks any rule of
    :func:`constraint_violations`."""
    broken = {k: v for k, v in constraint_violations(df, **rules).items() if v}
    if broken:
        raise ConstraintViolation(f"constraint violations: {broken}")
