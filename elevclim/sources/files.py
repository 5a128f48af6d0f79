"""Readers and writers of the stored tables: year-partitioned daily data, cell text, CSV readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.sources import schemas

YEAR_FOLDER = "yr"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store), asked through
    the Hadoop file system API of the session."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` that have a ``column=value`` folder directly below ``path``: a file
    listing, no data is read."""
    if not path_exists(spark, path):
        return []
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    prefix = f"{column}="
    names = [status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()]
    return sorted(n[len(prefix):] for n in names if n.startswith(prefix))


def read_observations_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Headerless yearly reading files with a fixed eight-column schema.

    ``PERMISSIVE`` keeps short or long rows with NULLs rather than dropping or failing on them.
    """
    return spark.read.csv(paths, schema=schemas.OBSERVATIONS_CSV, header=False, mode="PERMISSIVE", escape='"')


def write_text_table(df: DataFrame, path: str) -> None:
    """Replace the headerless comma-separated table at ``path``; texts keep blanks, commas and quotes."""
    df.write.mode("overwrite").csv(
        path, header=False, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def write_partitioned(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet",
                      whole: bool = False) -> None:
    """Write ``df`` with one folder per value of ``partition_col``.

    Only the partitions present in ``df`` are replaced (dynamic partition overwrite); other
    folders stay as they were. With ``whole`` the entire table is replaced, so that values which
    have left the data leave the table too. The rows are first
    rebalanced on ``partition_col``: adaptive execution then gives each write task one
    partition value's slice of about the advisory partition size (splitting large values,
    merging small ones), so the output has a few well-sized files per folder rather than one
    file per task and value.
    """
    writer = (
        df.hint("rebalance", partition_col).write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(partition_col)
    )
    if fmt == "csv":
        writer.option("header", False).csv(path)
    else:
        writer.format(fmt).save(path)


def write_daily(daily: DataFrame, path: str, fmt: str = "parquet", whole: bool = False) -> None:
    """Daily table in one folder per year; see :func:`write_partitioned` for ``whole``.

    Parquet moves ``year`` into the folder name (``year=1938``). CSV keeps all eight columns
    in the file, as the yearly text layout does, and names the folder ``yr=1938``.
    """
    if fmt == "csv":
        out = daily.select(*schemas.DAILY.fieldNames()).withColumn(YEAR_FOLDER, F.col("year"))
        write_partitioned(out, path, YEAR_FOLDER, fmt="csv", whole=whole)
    else:
        write_partitioned(daily, path, "year", fmt=fmt, whole=whole)


def read_daily(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All years of a daily folder with the fixed eight-column schema."""
    if fmt == "csv":
        return (
            spark.read.option("recursiveFileLookup", "true")
            .csv(path, schema=schemas.DAILY, header=False)
        )
    return spark.read.schema(schemas.DAILY).format(fmt).load(path).select(*schemas.DAILY.fieldNames())


def read_monthly(spark: SparkSession, path: str) -> DataFrame:
    """All years of a monthly folder with its fixed schema."""
    return spark.read.schema(schemas.MONTHLY).parquet(path).select(*schemas.MONTHLY.fieldNames())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def write_cells_text(cells: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Cells as headerless ``state,elevation`` lines, the layout the cell loader reads."""
    cells.select("state", "elevation").write.mode(mode).option("header", False).csv(path)


def read_cells_text(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``state,elevation`` lines with a fixed two-column schema."""
    return spark.read.csv(path, schema=schemas.CELL_TEXT, header=False)
