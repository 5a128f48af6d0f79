"""Defaults shared by every job: the analysis periods, metrics, elements and thresholds."""

# The five 20-year analysis periods, both end years included.
PERIODS = ((1919, 1938), (1939, 1958), (1959, 1978), (1979, 1998), (1999, 2018))

# Metrics carried by the daily and monthly tables, and the raw element each comes from.
METRICS = ("tmax", "tmin", "prcp")
ELEMENT_OF_METRIC = {"tmax": "TMAX", "tmin": "TMIN", "prcp": "PRCP"}

# Temperatures arrive in tenths of a degree C; precipitation stays in tenths of a mm.
METRIC_DIVISOR = {"tmax": 10.0, "tmin": 10.0, "prcp": 1.0}

# Station catalogue filter: contiguous-US stations strictly above sea level.
COUNTRY_PREFIX = "US"
EXCLUDED_STATES = ("AK", "HI")

# Grid cells are kept when strictly between these elevations (metres); -999 is no-data.
CELL_LOW = 0.0
CELL_HIGH = 4500.0
NODATA = -999.0

# Readings with this value are missing in the raw archive.
MISSING_VALUE = -9999.0

# Elevation bands for the serving tables.
BAND_WIDTH = 200
BAND_TOP = 4400


def period_label(start: int, end: int) -> str:
    return f"{start}_{end}"


def period_labels(periods=PERIODS) -> list[str]:
    return [period_label(a, b) for a, b in periods]


def wide_period_column(label: str) -> str:
    return f"from_{label}"
