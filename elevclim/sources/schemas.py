"""Fixed schemas of the stored tables."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw readings as archived: one row per station, day and element.
OBSERVATIONS = StructType(
    [
        StructField("station_name", StringType()),
        StructField("date", StringType()),
        StructField("data_type", StringType()),
        StructField("data", DoubleType()),
        StructField("m_flag", StringType()),
        StructField("q_flag", StringType()),
        StructField("s_flag", StringType()),
        StructField("obs_time", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

# Headerless yearly CSV files of the public daily archive carry the first eight columns.
OBSERVATIONS_CSV = StructType(OBSERVATIONS.fields[:8])

STATIONS = StructType(
    [
        StructField("id", IntegerType()),
        StructField("station_name", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("elevation", DoubleType()),
        StructField("state", StringType()),
        StructField("name", StringType()),
    ]
)

DAILY = StructType(
    [
        StructField("id", IntegerType()),
        StructField("date", DateType()),
        StructField("elevation", DoubleType()),
        StructField("tmax", DoubleType()),
        StructField("tmin", DoubleType()),
        StructField("prcp", DoubleType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
    ]
)

MONTHLY = StructType(
    [
        StructField("id", IntegerType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("elevation", DoubleType()),
        StructField("tmax", DoubleType()),
        StructField("tmin", DoubleType()),
        StructField("prcp", DoubleType()),
    ]
)

CELL_TEXT = StructType([StructField("state", StringType()), StructField("elevation", DoubleType())])

RASTER_STRIPS = StructType(
    [
        StructField("source", StringType()),
        StructField("row_idx", IntegerType()),
        StructField("col0", IntegerType()),
        StructField("x0", DoubleType()),
        StructField("y", DoubleType()),
        StructField("dx", DoubleType()),
        StructField("pixels", ArrayType(DoubleType())),
    ]
)

CELLS = StructType(
    [
        StructField("state", StringType()),
        StructField("row_idx", IntegerType()),
        StructField("col_idx", IntegerType()),
        StructField("x", DoubleType()),
        StructField("y", DoubleType()),
        StructField("elevation", DoubleType()),
    ]
)

CELL_IDS = StructType([StructField("id", LongType())] + CELLS.fields)
