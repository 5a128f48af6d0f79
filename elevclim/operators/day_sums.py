"""Station-day sums: the mergeable form of the daily table.

Means cannot be merged, sums and counts can. A table of per-station-day sums and counts lets
new readings be added to the days they touch, in any grouping and order, and still give the
exact daily means; micro-batches and late-reading merges both use it. Sums are kept by station
code for every station, so that they stay right when the catalogue grows and ids change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.operators.readings import attach_stations, with_day
from elevclim.settings import ELEMENT_OF_METRIC, METRIC_DIVISOR, METRICS
from elevclim.sources import schemas
from elevclim.sources.files import path_exists

DAY_KEY = ["station_name", "date", "year", "month"]


def day_sums(dated: DataFrame) -> DataFrame:
    """Per station-day: the sum and count of each metric's non-null readings. Sums merge by
    addition, so batches can be combined in any grouping and still give the exact means."""
    aggs = []
    for m in METRICS:
        value = F.when(F.col("data_type") == ELEMENT_OF_METRIC[m], F.col("data"))
        aggs += [F.sum(value).alias(f"s_{m}"), F.count(value).alias(f"n_{m}")]
    sums = dated.groupBy("station_name", F.col("day").alias("date")).agg(*aggs)
    return sums.withColumn("year", F.year("date")).withColumn("month", F.month("date"))


def add_sums(frames: DataFrame) -> DataFrame:
    aggs = []
    for m in METRICS:
        aggs += [F.sum(f"s_{m}").alias(f"s_{m}"), F.sum(f"n_{m}").alias(f"n_{m}")]
    return frames.groupBy(*DAY_KEY).agg(*aggs)


def sums_to_daily(sums: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily rows of the stations from station-day sums: each metric's mean, scaled, NULL without
    readings."""
    metrics = [
        (F.col(f"s_{m}") / F.when(F.col(f"n_{m}") > 0, F.col(f"n_{m}")) / METRIC_DIVISOR[m]).alias(m)
        for m in METRICS
    ]
    return attach_stations(sums, stations).select("id", "date", "elevation", *metrics, F.col("year").cast("int"), F.col("month").cast("int"))


class StationDaySums:
    """A table of station-day sums, in folders by time, that micro-batches upsert into.

    A batch rewrites the folders it touches. ``folders`` names their columns: ``("year",)`` keeps the
    files of a small archive few; with ``("year", "month")`` a large one rewrites single months when
    readings come in late. A table keeps the layout that it was first written with.

    A batch writes its merged station-days, for the folders it touches, to the staging folder,
    under its batch id; the staged folders then replace the same ones of the table
    (dynamic partition overwrite). A batch replayed after a failure, under the same id, finds
    its staging complete and only repeats the replacement, so no batch is counted twice. The next
    batch overwrites the staging, as only the last batch can be replayed.
    """

    def __init__(self, spark: SparkSession, root: str, folders: Sequence[str] = ("year",)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = f"{self.root}/sums"
        self.folders = list(folders)

    def read(self) -> DataFrame | None:
        if not path_exists(self.spark, self.table):
            return None
        return self.spark.read.parquet(self.table)

    def replace(self, sums: DataFrame) -> None:
        """Replace the whole table with ``sums``."""
        sums.hint("rebalance", *self.folders).write.mode("overwrite").partitionBy(*self.folders).parquet(self.table)

    def merge(self, batch_sums: DataFrame, batch_id: int | str) -> None:
        staging = f"{self.root}/staging"
        staged_batch = f"{staging}/batch_id={batch_id}"
        if not (path_exists(self.spark, f"{staging}/_SUCCESS") and path_exists(self.spark, staged_batch)):
            # The batch is used twice (its folders, then the merge): keep it for this call.
            batch_sums = batch_sums.persist()
            try:
                # Built from folder columns alone, the condition prunes the scan to the touched folders.
                folder = F.concat_ws("/", *self.folders)
                touched = [r[0] for r in batch_sums.select(folder).distinct().collect()]
                if not touched:
                    return
                current = self.read()
                merged = batch_sums
                if current is not None:
                    merged = current.filter(folder.isin(touched)).unionByName(batch_sums)
                merged_sums = add_sums(merged).hint("rebalance", *self.folders).withColumn("batch_id", F.lit(str(batch_id)))
                (
                    merged_sums.write.mode("overwrite")
                    .option("partitionOverwriteMode", "static")
                    .partitionBy("batch_id", *self.folders)
                    .parquet(staging)
                )
            finally:
                batch_sums.unpersist()
        staged = self.spark.read.parquet(staged_batch)
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.folders)
            .parquet(self.table)
        )

    def daily(self, stations: DataFrame) -> DataFrame:
        current = self.read()
        if current is None:
            return self.spark.createDataFrame([], schemas.DAILY)
        return sums_to_daily(current, stations)


def readings_to_sums(readings: DataFrame) -> DataFrame:
    """Station-day sums of the readings on real days."""
    dated = with_day(readings.select("station_name", "date", "data_type", "data")).filter(F.col("day").isNotNull())
    return day_sums(dated)
