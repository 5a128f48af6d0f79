"""Relational database sink and source through Spark's JDBC data source.

The driver jar of the target database must be on the classpath; the URL and the connection
properties are arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                  column_types: str | None = None, batch_size: int = 10_000) -> None:
    """Drop ``table`` if present, then create it and insert the rows of ``df`` in batches.

    ``column_types`` declares column types for the new table, for example
    ``"station_name VARCHAR(20), name VARCHAR(100)"``.
    """
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    writer = writer.option("truncate", "false").option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_table_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int,
                      upper: int, partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of ``column``, read in parallel.

    Rows outside ``[lower, upper]`` still arrive (in the first and last range); the bounds only
    set the stride.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", lower)
        .option("upperBound", upper)
        .option("numPartitions", partitions)
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_query(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """Result of a SQL query run by the database, as one partition."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
