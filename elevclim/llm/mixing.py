"""Mix the sources of a corpus to target weights by Poisson replication.

A source that should weigh more than it does is repeated, one that should weigh less is thinned. How
often a document occurs is drawn from a Poisson distribution whose mean is its source's repetition
rate; the draw inverts the distribution at a hash of the document, so that a rerun repeats it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.plans.common import save_in_workspace

SEED = 17

# Weights follow size to this power: 1 keeps the corpus as it is, 0 gives all sources the same weight.
SIZE_EXPONENT = 0.7


def source_sizes(docs: DataFrame) -> DataFrame:
    """``source`` and ``size``: characters of its texts, and one for the end of each text."""
    return docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)) + F.lit(1.0)).alias("size")
    )


def poisson_steps(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... for a Poisson mean, until the rest is below 1e-16.

    Summed from logarithms, as the first terms of a large mean underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 25).cast("int")
    first = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("steps"))

    def add(so_far: Column, k: Column) -> Column:
        log = so_far["log"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log.alias("log"), F.concat(so_far["steps"], F.array(F.element_at(so_far["steps"], -1) + F.exp(log))).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), first, add, lambda x: x["steps"])).otherwise(
        F.array(F.lit(1.0))
    )


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """``source`` and ``rate``: how often its documents should occur on average.

    ``weights`` are target shares of the characters, up to a common factor; a source that is not
    named gets weight 0. Without ``weights`` they follow the sizes to the power ``SIZE_EXPONENT``. The
    mix is as large as the corpus.
    """
    sizes = source_sizes(docs)
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(SIZE_EXPONENT)))
    else:
        named = docs.sparkSession.createDataFrame(
            [(name, float(weight)) for name, weight in weights.items()], "name string, weight double"
        )
        weighed = (
            sizes.join(named, F.col("source").eqNullSafe(F.col("name")), "left")
            .drop("name")
            .fillna(0.0, ["weight"])
        )
    total = weighed.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    scale = total["size"] / total["weight"] if total["weight"] else 0.0
    return weighed.select("source", (F.col("weight") * F.lit(scale) / F.col("size")).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, seed: int = SEED
) -> DataFrame:
    """Repeat or thin the documents of each source to its target weight, in random order.

    Returns the columns of ``docs`` and ``copy`` (from 1; a column of that name is replaced).
    Documents without ``source`` are a source of their own. Null and empty texts count one character.
    Rows equal in id and text are drawn alike. An empty table gives no rows.
    """
    # Stored, so that the join knows how few rows there are and leaves the documents where they lie.
    rates = save_in_workspace(
        repetition_rates(docs, weights).select("source", poisson_steps(F.col("rate")).alias("steps")), "rates"
    )
    # Uniform in (0, 1), from 52 bits of the hash.
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), 12) + 0.5) / float(1 << 52)
    times = F.size(F.filter("steps", lambda step: step < F.col("draw")))
    names = [name for name in docs.columns if name != "copy"]
    return (
        docs.select(F.struct(*names).alias("doc"))
        .join(rates, F.col("doc.source").cast("string").eqNullSafe(F.col("source")))
        .withColumn("draw", draw)
        .select("doc", "draw", F.posexplode(F.array_repeat(F.lit(True), times)).alias("copy", "occurs"))
        .select("doc", (F.col("copy") + 1).alias("copy"), F.xxhash64("draw", "copy").alias("turn"))
        .repartition("turn")
        .sortWithinPartitions("turn")
        .select("doc.*", "copy")
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table with its large sources thinned and its small ones repeated."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
