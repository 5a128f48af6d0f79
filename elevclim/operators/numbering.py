"""Dense row numbers in a global order without moving all rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: Sequence[str], buckets: Sequence[Column | str],
                id_col: str = "id") -> DataFrame:
    """Give rows ids 1..n, dense and without gaps, in ascending ``order``.

    ``buckets`` are expressions that are non-decreasing along ``order`` (a prefix of the
    order, or a coarsening of its first column). Rows are numbered inside each bucket by a
    window partitioned on the bucket, and each bucket's offset is a running total over the
    small table of bucket sizes; no step sorts the whole table in one task.
    """
    bucket_names = [f"_bucket{i}" for i in range(len(buckets))]
    keyed = df.select(
        "*", *[(F.col(b) if isinstance(b, str) else b).alias(n) for b, n in zip(buckets, bucket_names)]
    )
    within = Window.partitionBy(*bucket_names).orderBy(*order)
    ranked = keyed.withColumn("_pos", F.row_number().over(within))
    # Sizes come from the ranked rows, already partitioned by bucket: no second shuffle.
    sizes = ranked.groupBy(*bucket_names).agg(F.max("_pos").alias("_size"))
    before = Window.orderBy(*bucket_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *bucket_names, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    return (
        ranked.join(offsets, bucket_names)
        .withColumn(id_col, (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_pos", "_offset", *bucket_names)
    )


def number_counted(df: DataFrame, order: Sequence[str], buckets: Sequence[Column | str], id_col: str = "id",
                   at_once: int = 10_000) -> DataFrame:
    """Give the rows of ``df``, whose columns are ``order``, ids 1..n in ascending order.

    Equal rows are counted before anything is ordered, and each run of them takes successive ids. So a
    table of mostly equal rows is numbered as fast as its distinct rows. The ids of a run are written out
    in blocks of ``at_once``. ``buckets`` are as in :func:`number_rows`.
    """
    names = [f"_bucket{i}" for i in range(len(buckets))]
    keys = [(F.col(b) if isinstance(b, str) else b).alias(n) for b, n in zip(buckets, names)]
    runs = df.groupBy(*order).agg(F.count(F.lit(1)).alias("_n")).select("*", *keys)
    within = Window.partitionBy(*names).orderBy(*order)
    placed = runs.withColumn("_last", F.sum("_n").over(within))
    sizes = placed.groupBy(*names).agg(F.max("_last").alias("_size"))
    before = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*[F.col(n).alias(f"{n}_") for n in names], F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    same = [F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names]
    first = F.col("_offset") + F.col("_last") - F.col("_n") + 1
    ranged = placed.join(offsets, same).select(*order, first.alias("_first"), (first + F.col("_n") - 1).alias("_end"))
    blocks = ranged.select(*order, "_end", F.explode(F.sequence("_first", "_end", F.lit(at_once).cast("long"))).alias("_block"))
    return blocks.select(F.explode(F.sequence("_block", F.least(F.col("_block") + at_once - 1, F.col("_end")))).alias(id_col), *order)
