"""Least-squares lines of a value on elevation, fitted per group with Spark's aggregates.

Every fit is a single grouped aggregate with map-side partial aggregation, so a group of any
size never has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from elevclim.session import cut_lineage

def fit_lines(points: DataFrame, groups: Sequence[str], x: str = "elevation", y: str = "value") -> DataFrame:
    """Per group: ``slope``, ``intercept``, in-sample ``r2`` and point count ``n``.

    When all x are equal the line is flat through the mean (slope 0, intercept mean y, r2 NULL);
    when x differ but all y are equal, slope 0 and r2 1.
    """
    fitted = points.groupBy(*groups).agg(
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"),
        F.regr_r2(y, x).alias("_r2"),
        F.count(F.lit(1)).alias("n"),
        F.min(x).alias("_xmin"),
        F.max(x).alias("_xmax"),
        F.avg(y).alias("_ymean"),
    )
    flat = F.col("_xmin") == F.col("_xmax")
    return fitted.select(
        *groups,
        F.when(flat, F.lit(0.0)).otherwise(F.col("_slope")).alias("slope"),
        F.when(flat, F.col("_ymean")).otherwise(F.col("_intercept")).alias("intercept"),
        F.when(flat, F.lit(None).cast("double")).otherwise(F.col("_r2")).alias("r2"),
        F.col("n").cast("long").alias("n"),
    )


def with_prediction(points: DataFrame, models: DataFrame, groups: Sequence[str], x: str = "elevation") -> DataFrame:
    """Adds ``predicted`` = x * slope + intercept of the group's model."""
    m = models.select(*groups, "slope", "intercept")
    return points.join(m, list(groups)).withColumn(
        "predicted", F.col(x) * F.col("slope") + F.col("intercept")
    )


def leave_one_out_errors(points: DataFrame, groups: Sequence[str], x: str = "elevation",
                         y: str = "value") -> DataFrame:
    """Adds ``loo_error`` = y - prediction of the line fitted to the group without the point.

    Uses the exact least-squares identity ``e_i / (1 - h_ii)``, with leverage
    ``h_ii = 1/n + (x_i - mean x)^2 / Sxx``, so only per-group sums are shuffled. When the other
    points share one elevation their line is flat through their mean; a lone point gives NULL.
    """
    groups = list(groups)
    stats = points.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(x).alias("_xbar"),
        F.avg(y).alias("_ybar"),
        F.sum(y).alias("_sy"),
        (F.var_pop(x) * F.count(F.lit(1))).alias("_sxx"),
        (F.covar_pop(x, y) * F.count(F.lit(1))).alias("_sxy"),
    )
    ends = (
        points.groupBy(*groups, x).agg(F.count(F.lit(1)).alias("_at"))
        .groupBy(*groups)
        .agg(
            F.min(x).alias("_xmin"),
            F.max(x).alias("_xmax"),
            F.min_by("_at", x).alias("_cmin"),
            F.max_by("_at", x).alias("_cmax"),
        )
    )
    per_group = stats.join(ends, groups)
    c = F.col
    others_flat = (
        (c("_xmin") == c("_xmax"))
        | ((c(x) == c("_xmin")) & (c("_cmin") == 1) & (c("_cmax") == c("_n") - 1))
        | ((c(x) == c("_xmax")) & (c("_cmax") == 1) & (c("_cmin") == c("_n") - 1))
    )
    slope = c("_sxy") / c("_sxx")
    residual = c(y) - (slope * c(x) + (c("_ybar") - slope * c("_xbar")))
    leverage = F.lit(1.0) / c("_n") + F.pow(c(x) - c("_xbar"), 2) / c("_sxx")
    error = (
        F.when(c("_n") == 1, F.lit(None).cast("double"))
        .when(others_flat, c(y) - (c("_sy") - c(y)) / (c("_n") - 1))
        .otherwise(residual / (F.lit(1.0) - leverage))
    )
    helper = ["_n", "_xbar", "_ybar", "_sy", "_sxx", "_sxy", "_xmin", "_xmax", "_cmin", "_cmax"]
    return points.join(per_group, groups).withColumn("loo_error", error).drop(*helper)


def fit_planes(points: DataFrame, groups: Sequence[str], predictors: Sequence[str], y: str = "value",
               names: Sequence[str] | None = None) -> DataFrame:
    """Ordinary least squares of ``y`` on several predictors with an intercept, per group.

    Spark aggregates the means and centred cross-products of each group (partial aggregation,
    any group size); a Pandas function then solves each group's small system. Coefficients and
    r2 are NULL when they are not unique: fewer points than coefficients, or predictors that
    are linearly dependent with the constant. The solver is defined inside this function so
    that Python workers receive it with the task and need no installed copy of the package.
    """
    groups = list(groups)
    predictors = list(predictors)
    names = list(names or [f"b_{p}" for p in predictors])
    k = len(predictors)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("m_y"), F.var_pop(y).alias("c_y_y")]
    for i, p in enumerate(predictors):
        aggs.append(F.avg(p).alias(f"m_{i}"))
        aggs.append(F.covar_pop(p, y).alias(f"c_{i}_y"))
        for j in range(i, k):
            aggs.append(F.covar_pop(p, predictors[j]).alias(f"c_{i}_{j}"))
    moments = points.groupBy(*groups).agg(*aggs)

    group_fields = [f for f in moments.schema.fields if f.name in groups]
    out_schema = StructType(
        group_fields
        + [StructField("intercept", DoubleType())]
        + [StructField(nm, DoubleType()) for nm in names]
        + [StructField("r2", DoubleType()), StructField("n", LongType())]
    )

    def solve_group(row: pd.Series, k: int) -> tuple[list, float | None]:
        """Coefficients (intercept first) and r2 from one group's means and centred moments."""
        n = int(row["n"])
        cxx = np.empty((k, k))
        for i in range(k):
            for j in range(k):
                a, b = min(i, j), max(i, j)
                cxx[i, j] = row[f"c_{a}_{b}"]
        cxy = np.array([row[f"c_{i}_y"] for i in range(k)], dtype=float)
        means = np.array([row[f"m_{i}"] for i in range(k)], dtype=float)
        none = ([None] * (k + 1), None)
        if n < k + 1 or not np.all(np.isfinite(cxx)):
            return none
        scale = np.sqrt(np.clip(np.diag(cxx), 0.0, None))
        if not np.all(scale > 0):
            return none
        if np.linalg.matrix_rank(cxx / np.outer(scale, scale), tol=1e-10) < k:
            return none
        b = np.linalg.solve(cxx, cxy)
        intercept = float(row["m_y"]) - float(b @ means)
        syy = float(row["c_y_y"]) * n
        ss_res = max(syy - float(b @ cxy) * n, 0.0)
        r2 = 1.0 if syy == 0 else 1.0 - ss_res / syy
        return [intercept, *[float(v) for v in b]], r2

    def solve(batches):
        for pdf in batches:
            rows = []
            for _, row in pdf.iterrows():
                coef, r2 = solve_group(row, k)
                rows.append([*[row[g] for g in groups], *coef, r2, int(row["n"])])
            yield pd.DataFrame(rows, columns=out_schema.fieldNames())

    return moments.mapInPandas(solve, out_schema)


def trimmed_fits(points: DataFrame, groups: Sequence[str], key: str = "id", x: str = "elevation",
                 y: str = "value", threshold: float = 3.0) -> DataFrame:
    """Refit each group's line, dropping points whose absolute residual exceeds
    ``threshold`` times the root mean squared residual, until a round drops nothing or the
    spread is 0.

    Every round drops a point or ends a group, so the rounds always stop. Returns the last fit of each group with ``n`` (points kept), ``dropped`` and ``rounds``.
    Each round is one aggregate and one join; the working set is checkpointed every round so
    the plan does not grow with the number of rounds.
    """
    groups = list(groups)
    active = points.select(*groups, key, x, y)
    finished = None
    rounds = 0
    total = points.groupBy(*groups).agg(F.count(F.lit(1)).alias("_total"))
    while True:
        rounds += 1
        fits = fit_lines(active, groups, x, y)
        scored = with_prediction(active, fits, groups, x).withColumn(
            "_res2", F.pow(F.col(y) - F.col("predicted"), 2)
        )
        spread = scored.groupBy(*groups).agg(F.sqrt(F.avg("_res2")).alias("_s"))
        scored = scored.join(spread, groups).withColumn(
            "_drop", (F.col("_s") > 0) & (F.sqrt(F.col("_res2")) > threshold * F.col("_s"))
        )
        per_group = scored.groupBy(*groups).agg(F.count_if("_drop").alias("_dropped_now"))
        state = cut_lineage(
            fits.join(per_group, groups).withColumn("rounds", F.lit(rounds))
        )
        done_now = state.filter(F.col("_dropped_now") == 0)
        finished = done_now if finished is None else finished.unionByName(done_now)
        still = state.filter(F.col("_dropped_now") > 0).select(*groups)
        if still.count() == 0:
            break
        active = cut_lineage(
            scored.filter(~F.col("_drop")).join(still, groups).select(*groups, key, x, y)
        )
    result = cut_lineage(finished)
    return result.join(total, groups).select(
        *groups,
        "slope",
        "intercept",
        "r2",
        "n",
        (F.col("_total") - F.col("n")).cast("long").alias("dropped"),
        F.col("rounds").cast("int").alias("rounds"),
    )
