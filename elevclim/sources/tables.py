"""The input tables of a data folder: ``<root>/<name>.parquet``.

Every reader selects only the columns later steps use, so the Parquet scan reads no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from elevclim.sources import schemas

OBSERVATIONS = "observations"
STATION_LINES = "station_lines"
RASTER_STRIPS = "raster_strips"
ZONE_VERTICES = "zone_vertices"
STATE_NAMES = "state_names"
RASTER_FILES = "raster_files"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_observations(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.OBSERVATIONS).parquet(table_path(root, OBSERVATIONS))


def read_station_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STATION_LINES).select("value")


def read_raster_strips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RASTER_STRIPS)


def read_zone_vertices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ZONE_VERTICES).select("state", "ring", "seq", "x", "y")


def read_state_names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STATE_NAMES).select("state", "state_name")


def read_raster_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RASTER_FILES).select("path", "content")
