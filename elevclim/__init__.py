"""elevclim: long-term station climate and elevation analysis on Apache Spark.

The package turns raw daily weather-station readings, a fixed-width station catalogue,
an elevation grid and state boundary rings into daily, monthly and 20-year tables,
fits temperature and precipitation against elevation, applies the fits to every grid
cell and summarizes the change by state, calendar month and elevation band.

Layout:

* ``functions``  - column expressions (calendar, bands, fixed-width fields, geometry)
* ``sources``    - readers and writers (Parquet, CSV, binary rasters, JDBC)
* ``operators``  - DataFrame-to-DataFrame building blocks
* ``plans``      - whole jobs that read a folder of input tables and return a result
* ``streaming``  - Structured Streaming jobs over arriving readings
"""

__version__ = "0.1.0"
