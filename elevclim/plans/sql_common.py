"""Reference SQL (DuckDB dialect) for the tables every job derives, stated directly from the
rules each job follows. Job modules build their reference statements from these views and
the tests compare each job with its statement over the same input tables."""

# A plain decimal number, the same pattern the catalogue parser uses.
DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _decimal(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_RE}') THEN CAST({expr} AS DOUBLE) END"


# The day written as yyyyMMdd, NULL unless it is a real calendar day.
DAY = (
    "CASE WHEN regexp_full_match(date, '[0-9]{8}') "
    "AND strftime(try_strptime(date, '%Y%m%d'), '%Y%m%d') = date "
    "THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END"
)

CATALOGUE_VIEWS = f"""
catalogue AS (
  SELECT value,
         trim(substring(value, 1, 11)) AS station_name,
         {_decimal("trim(substring(value, 13, 8))")} AS latitude,
         {_decimal("trim(substring(value, 22, 9))")} AS longitude,
         {_decimal("trim(substring(value, 32, 6))")} AS elevation,
         trim(substring(value, 39, 2)) AS state,
         trim(substring(value, 42, 30)) AS name
  FROM (SELECT DISTINCT value FROM station_lines)
),
screened AS (
  SELECT *,
         CASE WHEN latitude IS NULL OR longitude IS NULL OR elevation IS NULL THEN 'unparsable'
              WHEN NOT starts_with(station_name, 'US') THEN 'not_us'
              WHEN length(state) <> 2 OR state IN ('AK', 'HI') THEN 'state'
              WHEN NOT (elevation > 0) THEN 'elevation'
              WHEN name = '' THEN 'name' END AS reason
  FROM catalogue
),
candidates AS (
  SELECT DISTINCT station_name, latitude, longitude, elevation, state, name
  FROM screened WHERE reason IS NULL
),
stations AS (
  SELECT CAST(row_number() OVER (ORDER BY station_name) AS INTEGER) AS id,
         station_name, latitude, longitude, elevation, state, name
  FROM candidates
  WHERE station_name IN (SELECT station_name FROM candidates GROUP BY station_name HAVING count(*) = 1)
)"""

READING_VIEWS = f"""
readings AS (
  SELECT *, {DAY} AS day FROM observations
)"""

DAILY_VIEWS = f"""
readings AS (
  SELECT *, {DAY} AS day FROM observations
),
daily AS (
  SELECT s.id, r.day AS date, s.elevation,
         avg(CASE WHEN r.data_type = 'TMAX' THEN r.data END) / 10 AS tmax,
         avg(CASE WHEN r.data_type = 'TMIN' THEN r.data END) / 10 AS tmin,
         avg(CASE WHEN r.data_type = 'PRCP' THEN r.data END) AS prcp,
         CAST(year(r.day) AS INTEGER) AS year, CAST(month(r.day) AS INTEGER) AS month
  FROM readings r JOIN stations s ON r.station_name = s.station_name
  WHERE r.day IS NOT NULL
  GROUP BY s.id, r.day, s.elevation
)"""

MONTHLY_VIEWS = """
monthly AS (
  SELECT id, year, month, elevation, avg(tmax) AS tmax, avg(tmin) AS tmin, sum(prcp) AS prcp
  FROM daily GROUP BY id, year, month, elevation
),
monthly_long AS (
  SELECT id, year, month, elevation, 'tmax' AS metric, tmax AS value FROM monthly WHERE tmax IS NOT NULL
  UNION ALL
  SELECT id, year, month, elevation, 'tmin', tmin FROM monthly WHERE tmin IS NOT NULL
  UNION ALL
  SELECT id, year, month, elevation, 'prcp', prcp FROM monthly WHERE prcp IS NOT NULL
),
periods AS (
  SELECT * FROM (VALUES ('1919_1938', 1919, 1938), ('1939_1958', 1939, 1958), ('1959_1978', 1959, 1978),
                        ('1979_1998', 1979, 1998), ('1999_2018', 1999, 2018)) p(period, first_year, last_year)
),
period_long AS (
  SELECT l.*, p.period FROM monthly_long l JOIN periods p ON l.year BETWEEN p.first_year AND p.last_year
),
station_normals AS (
  SELECT metric, period, id, elevation, avg(value) AS value FROM period_long GROUP BY metric, period, id, elevation
),
month_normals AS (
  SELECT metric, period, month, id, avg(value) AS value FROM period_long GROUP BY metric, period, month, id
)"""


def fit_select(points: str, groups: str) -> str:
    """Least-squares line per group with the flat-line rule for equal elevations."""
    return f"""
  SELECT {groups},
         CASE WHEN min(elevation) = max(elevation) THEN 0.0 ELSE regr_slope(value, elevation) END AS slope,
         CASE WHEN min(elevation) = max(elevation) THEN avg(value) ELSE regr_intercept(value, elevation) END AS intercept,
         CASE WHEN min(elevation) = max(elevation) THEN NULL ELSE regr_r2(value, elevation) END AS r2,
         count(*) AS n
  FROM {points} GROUP BY {groups}"""


MODEL_VIEWS = f"""
models AS ({fit_select("station_normals", "metric, period")}
)"""

CELL_VIEWS = """
pixels AS (
  SELECT source, row_idx, CAST(col0 + k AS INTEGER) AS col_idx, x0 + k * dx AS x, y, pixels[k + 1] AS elevation, dx
  FROM (SELECT *, unnest(range(len(pixels))) AS k FROM raster_strips)
),
ring_points AS (
  SELECT DISTINCT upper(state) AS zone, state, ring, seq, x, y FROM zone_vertices
),
ring_edges AS (
  SELECT zone, x AS x1, y AS y1,
         lead(x) OVER (PARTITION BY state, ring ORDER BY seq) AS x2,
         lead(y) OVER (PARTITION BY state, ring ORDER BY seq) AS y2
  FROM ring_points
),
edges AS (
  SELECT zone,
         CASE WHEN y1 < y2 THEN x1 ELSE x2 END AS xl, least(y1, y2) AS yl,
         CASE WHEN y1 < y2 THEN x2 ELSE x1 END AS xh, greatest(y1, y2) AS yh
  FROM ring_edges WHERE y2 IS NOT NULL AND y1 <> y2
),
inside AS (
  SELECT p.row_idx, p.col_idx, e.zone
  FROM pixels p JOIN edges e ON e.yl <= p.y AND p.y < e.yh
  WHERE p.x < e.xl + (p.y - e.yl) * (e.xh - e.xl) / (e.yh - e.yl)
  GROUP BY p.row_idx, p.col_idx, e.zone
  HAVING count(*) % 2 = 1
),
cells AS (
  SELECT i.zone AS state, p.row_idx, p.col_idx, p.x, p.y, p.elevation, p.dx
  FROM inside i JOIN pixels p ON p.row_idx = i.row_idx AND p.col_idx = i.col_idx
  WHERE NOT isnan(p.elevation) AND p.elevation > 0 AND p.elevation < 4500
)"""

SUMMARY_VIEWS = """
state_summary AS (
  SELECT m.metric, n.state_name, m.period, avg(c.elevation * m.slope + m.intercept) AS value
  FROM cells c JOIN state_names n ON upper(n.state) = c.state CROSS JOIN models m
  GROUP BY m.metric, n.state_name, m.period
),
band_summary AS (
  SELECT m.metric, CAST(ceil(c.elevation / 200) AS INTEGER) AS band,
         CASE WHEN ceil(c.elevation / 200) = 1 THEN '0-200'
              ELSE CAST(CAST(200 * (ceil(c.elevation / 200) - 1) + 1 AS BIGINT) AS VARCHAR) || '-' ||
                   CAST(CAST(200 * ceil(c.elevation / 200) AS BIGINT) AS VARCHAR) END AS band_label,
         m.period, avg(c.elevation * m.slope + m.intercept) AS value
  FROM cells c CROSS JOIN models m
  GROUP BY ALL
)"""


def with_views(*views: str) -> str:
    return "WITH " + ",".join(v.strip("\n") for v in views) + "\n"


def wide(source: str, keys: str) -> str:
    """Long ``period, value`` rows of ``source`` as one column per period."""
    cols = ",\n".join(
        f"  max(CASE WHEN period = '{p}' THEN value END) AS from_{p}"
        for p in ("1919_1938", "1939_1958", "1959_1978", "1979_1998", "1999_2018")
    )
    return f"SELECT {keys},\n{cols}\nFROM {source} GROUP BY {keys}"


def change(source: str, keys: str) -> str:
    """First-to-last period change of ``source`` per ``keys``."""
    return (
        f"SELECT {keys}, first_value, last_value, last_value - first_value AS change FROM (\n"
        f"  SELECT {keys}, max(CASE WHEN period = '1919_1938' THEN value END) AS first_value,\n"
        f"         max(CASE WHEN period = '1999_2018' THEN value END) AS last_value\n"
        f"  FROM {source} GROUP BY {keys})"
    )
