"""The readings table as a stream, and the stored station-day sums that batches merge into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from elevclim.operators.day_sums import StationDaySums, add_sums, day_sums, sums_to_daily
from elevclim.sources import schemas
from elevclim.sources.files import is_folder, path_exists
from elevclim.sources.tables import table_path

__all__ = ["StationDaySums", "add_sums", "day_sums", "path_exists", "reading_stream", "sums_to_daily"]


def reading_stream(spark: SparkSession, folder: str, table: str = "observations",
                   files_per_batch: int | None = None) -> DataFrame:
    """The readings table of ``folder`` as a stream.

    A table stored as a folder is read with every part file that is or will be in it. A stream
    cannot start from a single file, so a table of one file is found by its name in ``folder``.
    """
    reader = spark.readStream.schema(schemas.OBSERVATIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(folder, table)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
