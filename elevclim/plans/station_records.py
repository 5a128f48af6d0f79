"""How far each station's record can be trusted, and series that make up for its faults: jumps, gaps,
stations that open and close, and days unusual for their place and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from elevclim.functions.calendar import period_of
from elevclim.operators.nearest import compare_with_nearest
from elevclim.operators.normals import annual_means, metrics_to_long, with_period
from elevclim.operators.readings import clean_daily
from elevclim.plans import common, ingest
from elevclim.settings import METRICS, PERIODS, period_label
from elevclim.sources import tables
from elevclim.plans.sql_common import CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS, with_views

FIRST_YEAR, LAST_YEAR = PERIODS[0][0], PERIODS[-1][1]

# A series that departs less than this from the national one has no jumps.
FLAT = 1e-9
# Latitude and longitude of a box of the gridded series, in degrees.
BOX_DEGREES = 5
BASE_PERIOD = period_label(*PERIODS[2])
# Stations that a reading is compared with.
NEIGHBOURS = 5
# Days before and after a day that share its season.
SEASON_DAYS = 2


def breakpoints(series: DataFrame) -> DataFrame:
    """The most likely jump of each series of ``metric``, ``id``, ``year`` and ``d``, by the standard
    normal homogeneity test.

    Every split into earlier and later years is tried from running sums, in one pass over the series.
    ``statistic`` is compared after rounding to 6 decimals; of equal splits the earliest counts.
    """
    whole = Window.partitionBy("metric", "id")
    years = whole.orderBy("year")
    so_far = years.rowsBetween(Window.unboundedPreceding, 0)
    scaled = series.select(
        "metric", "id", "year", "d",
        F.count("d").over(whole).alias("n"), F.avg("d").over(whole).alias("mean"), F.stddev_pop("d").over(whole).alias("s"),
    ).withColumn("z", F.when(F.col("s") >= FLAT, (F.col("d") - F.col("mean")) / F.col("s")))
    split = scaled.select(
        "metric", "id", "n", "s",
        F.row_number().over(years).alias("k"), F.lead("year").over(years).alias("break_year"),
        F.sum("z").over(so_far).alias("before"), F.sum("z").over(whole).alias("all"),
        F.sum("d").over(so_far).alias("d_before"), F.sum("d").over(whole).alias("d_all"),
    )
    later = F.col("n") - F.col("k")
    statistic = F.col("before") ** 2 / F.col("k") + (F.col("all") - F.col("before")) ** 2 / later
    shift = (F.col("d_all") - F.col("d_before")) / later - F.col("d_before") / F.col("k")
    found = F.when(
        (later > 0) & (F.col("s") >= FLAT),
        F.struct(F.round(statistic, 6).alias("statistic"), (-F.col("k")).alias("earliest"), "break_year", shift.alias("shift")),
    )
    best = split.withColumn("found", found).groupBy("metric", "id").agg(F.max("n").alias("years"), F.max("found").alias("found"))
    return best.select("metric", "id", "years", "found.break_year", "found.statistic", "found.shift")


def station_breakpoints(spark: SparkSession, root: str) -> DataFrame:
    """Per station and metric: the year in which its annual series most likely jumps against the national
    one, as after a move of the station."""
    annual = annual_means(common.monthly(spark, root).where(F.col("year").between(FIRST_YEAR, LAST_YEAR)))
    long = annual.unpivot(["id", "year"], list(METRICS), "metric", "value").where("value is not null")
    stored = common.save_in_workspace(long, "annual-series")
    national = stored.groupBy("metric", "year").agg(F.avg("value").alias("national"))
    return breakpoints(stored.join(national, ["metric", "year"]).withColumn("d", F.col("value") - F.col("national")))


def fill_months(monthly: DataFrame, stations: DataFrame) -> DataFrame:
    """Complete each station's months from its first to its last value of a metric.

    A missing month is the station's normal of that calendar month and period plus the mean departure of
    the state's stations in that month, or of all stations if the state has none. ``source`` says which:
    ``measured``, ``state``, ``national``, or ``none`` where no estimate is possible.
    """
    month = (F.col("year") * 12 + F.col("month") - 1).alias("at")
    long = with_period(metrics_to_long(monthly)).join(stations.select("id", "state"), "id").select("metric", "id", "state", month, "value")
    # Each value also stands for the missing months up to the next one.
    following = F.lead("at").over(Window.partitionBy("metric", "id").orderBy("at"))
    months = long.withColumn("until", F.coalesce(following - 1, F.col("at"))).select(
        "metric", "id", "state", F.col("at").alias("known"), F.explode(F.sequence("at", "until")).alias("at"), "value"
    )
    complete = months.select(
        "metric", "id", "state", F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"),
        F.when(F.col("at") == F.col("known"), F.col("value")).alias("value"),
    )
    same_month = Window.partitionBy("metric", "id", "month", period_of(F.col("year")))
    complete = common.save_in_workspace(complete.withColumn("normal", F.avg("value").over(same_month)), "complete-months")

    departure = F.col("value") - F.col("normal")
    in_state = complete.groupBy("metric", "state", "year", "month").agg(F.sum(departure).alias("sum"), F.count(departure).alias("n"))
    in_nation = in_state.groupBy("metric", "year", "month").agg((F.sum("sum") / F.nullif(F.sum("n"), F.lit(0))).alias("of_nation"))
    in_state = in_state.select("metric", "state", "year", "month", (F.col("sum") / F.nullif("n", F.lit(0))).alias("of_state"))
    joined = complete.join(in_state, ["metric", "state", "year", "month"], "left").join(in_nation, ["metric", "year", "month"], "left")
    estimate = F.col("normal") + F.coalesce("of_state", "of_nation")
    source = (
        F.when(F.col("value").isNotNull(), "measured").when(estimate.isNull(), "none").when(F.col("of_state").isNotNull(), "state").otherwise("national")
    )
    return joined.select("metric", "id", "year", "month", F.coalesce("value", estimate).alias("value"), source.alias("source"))


def fill_missing_months(spark: SparkSession, root: str) -> DataFrame:
    """Each station's monthly series without gaps, so that they don't skew the comparison of periods."""
    return fill_months(common.monthly(spark, root), common.stations(spark, root))


def reading_gaps(days: DataFrame, stations: DataFrame, first: str = f"{FIRST_YEAR}-01-01", last: str = f"{LAST_YEAR}-12-31") -> DataFrame:
    """The runs of days from ``first`` to ``last`` that are not among a station's ``days`` (``id``, ``date``).

    ``kind`` is ``never`` without any day, ``before`` and ``after`` for the time before the first and after
    the last one, also of those beyond the given range, else ``between``.
    """
    # A day before all others lets the time up to the first reading be a gap like any other.
    start = F.lit("0001-01-01").cast("date")
    marked = days.select("id", "date").unionByName(stations.select("id", start.alias("date")))
    begins, following = F.col("date") == start, F.lead("date").over(Window.partitionBy("id").orderBy("date"))
    gaps = marked.select(
        "id", F.greatest(F.date_add("date", 1), F.lit(first).cast("date")).alias("first_day"),
        F.least(F.date_sub(following, 1), F.lit(last).cast("date")).alias("last_day"),
        F.when(begins & following.isNull(), "never").when(begins, "before").when(following.isNull(), "after").otherwise("between").alias("kind"),
    ).where("first_day <= last_day")
    length = (F.datediff("last_day", "first_day") + 1).alias("days")
    longest = Window.partitionBy("id").orderBy(F.desc("days"), "first_day")
    ranked = gaps.select("*", length).withColumn("gap_rank", F.row_number().over(longest))
    return ranked.join(stations.select("id", "station_name"), "id").select(
        "id", "station_name", "gap_rank", "first_day", "last_day", "days", "kind"
    )


def station_daily_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per kept station, the runs of days without readings, longest first: closed stations have one long
    gap at the end, patchy ones many in between."""
    return reading_gaps(common.daily(spark, root), common.stations(spark, root))


def gridded_series(monthly: DataFrame, stations: DataFrame, base_period: str = BASE_PERIOD) -> DataFrame:
    """Yearly departures from the normals of ``base_period`` in which equal areas weigh the same.

    Stations are averaged per box of latitude and longitude and month; boxes are averaged with the cosine
    of their middle latitude as weight. Stations without a normal in the base period don't take part.
    """
    box = [F.floor(F.col(c) / BOX_DEGREES).alias(name) for c, name in (("latitude", "row"), ("longitude", "column"))]
    long = with_period(metrics_to_long(monthly)).join(stations.select("id", *box), "id")
    in_base = F.avg(F.when(F.col("period") == base_period, F.col("value"))).over(Window.partitionBy("metric", "id", "month"))
    departures = long.withColumn("departure", F.col("value") - in_base).where("departure is not null")
    stored = common.save_in_workspace(departures.select("metric", "id", "year", "month", "row", "column", "departure"), "departures")
    boxes = stored.groupBy("metric", "year", "month", "row", "column").agg(F.avg("departure").alias("value"))
    weight = F.cos(F.radians((F.col("row") + 0.5) * BOX_DEGREES))
    months = boxes.groupBy("metric", "year", "month").agg((F.sum(weight * F.col("value")) / F.sum(weight)).alias("value"))
    years = months.groupBy("metric", "year").agg(F.avg("value").alias("value"), F.count(F.lit(1)).cast("int").alias("months"))
    behind = stored.select("metric", "year", "id").distinct().groupBy("metric", "year").agg(F.count(F.lit(1)).alias("stations"))
    return years.join(behind, ["metric", "year"]).select("metric", "year", "value", "months", "stations")


def gridded_national_series(spark: SparkSession, root: str, base_period: str = BASE_PERIOD) -> DataFrame:
    """National yearly departures per metric that don't change when stations open or close in one region."""
    return gridded_series(common.monthly(spark, root), common.stations(spark, root), base_period)


def unusual_days(daily: DataFrame, season_days: int = SEASON_DAYS) -> DataFrame:
    """Per station and period: days warmer than nine tenths, and nights colder than nine tenths, of the
    station's days in the same season of all years.

    A season is a calendar day and ``season_days`` days on both sides; 29 February counts as 28 February.
    Each station and calendar day has at most one value a year, so that the sorted lists stay short.
    """
    day = F.dayofyear(F.make_date(F.lit(2001), F.month("date"), F.least(F.dayofmonth("date"), F.when(F.month("date") == 2, 28).otherwise(31))))
    days = common.save_in_workspace(
        with_period(daily).select("id", "elevation", "period", day.alias("day"), "tmax", "tmin").where("tmax is not null or tmin is not null"),
        "calendar-days",
    )
    lists = days.groupBy("id", "day").agg(F.collect_list("tmax").alias("tmax"), F.collect_list("tmin").alias("tmin"))
    near = F.explode(F.array(*[F.pmod(F.col("day") - 1 + F.lit(i), F.lit(365)) + 1 for i in range(-season_days, season_days + 1)]))
    season = lists.select("id", near.alias("day"), "tmax", "tmin").groupBy("id", "day").agg(
        F.array_sort(F.flatten(F.collect_list("tmax"))).alias("tmax"), F.array_sort(F.flatten(F.collect_list("tmin"))).alias("tmin")
    )
    limits = season.select(
        "id", "day", F.expr("get(tmax, cast((9 * size(tmax) + 9) div 10 as int) - 1)").alias("warm"),
        F.expr("get(tmin, cast((size(tmin) + 9) div 10 as int) - 1)").alias("cold"),
    )
    counted = days.join(limits, ["id", "day"]).groupBy("id", "period", "elevation").agg(
        F.count("tmax").alias("tmax_days"), F.count_if(F.col("tmax") > F.col("warm")).alias("warm_days"),
        F.count("tmin").alias("tmin_days"), F.count_if(F.col("tmin") < F.col("cold")).alias("cold_nights"),
    )
    return counted.select(
        "id", "period", "elevation",
        "tmax_days", "warm_days", (F.col("warm_days") / F.nullif("tmax_days", F.lit(0))).alias("warm_share"),
        "tmin_days", "cold_nights", (F.col("cold_nights") / F.nullif("tmin_days", F.lit(0))).alias("cold_share"),
    )


def warm_day_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per station and period, the share of days unusually warm and nights unusually cold for the place and
    season, comparable at every elevation."""
    return unusual_days(clean_daily(tables.read_observations(spark, root), common.stations(spark, root)))


def neighbour_check(spark: SparkSession, root: str, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Each validated daily temperature beside those of the nearest stations on the same day: a large
    difference points to a wrong reading that carries no quality flag.

    Departures from the station's own normals are compared, so that height and season don't matter.
    Both tables are stored before they are joined on month and period: otherwise these would be worked
    out from the date text over and over for each reading scanned.
    """
    stations = common.stations(spark, root)
    daily = clean_daily(tables.read_observations(spark, root), stations)
    long = with_period(daily.select("id", "date", "year", "month", "tmax", "tmin")).unpivot(
        ["id", "date", "month", "period"], ["tmax", "tmin"], "metric", "value"
    )
    long = common.save_in_workspace(long.where("value is not null"), "daily-temperatures")
    normals = common.save_in_workspace(common.month_normals(spark, root).withColumnRenamed("value", "normal"), "month-normals")
    departures = long.join(normals, ["metric", "id", "month", "period"])
    placed = departures.join(stations.select("id", "latitude", "longitude"), "id").select(
        "metric", "id", "date", "value", (F.col("value") - F.col("normal")).alias("departure"), "latitude", "longitude"
    )
    return compare_with_nearest(placed, neighbours).drop("latitude", "longitude")


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.

_MONTHS = with_views(CATALOGUE_VIEWS, DAILY_VIEWS, MONTHLY_VIEWS)

STATION_BREAKPOINTS_SQL = _MONTHS + """
, annual AS (SELECT metric, id, year, avg(value) AS value FROM period_long GROUP BY ALL),
departures AS (SELECT metric, id, year, value - avg(value) OVER (PARTITION BY metric, year) AS d FROM annual),
spread AS (SELECT metric, id, count(*) AS years, avg(d) AS mean, stddev_pop(d) AS s FROM departures GROUP BY ALL),
splits AS (
  SELECT a.metric, a.id, a.year AS break_year,
         round(count(*) FILTER (b.year < a.year) * pow(avg((b.d - s.mean) / s.s) FILTER (b.year < a.year), 2)
             + count(*) FILTER (b.year >= a.year) * pow(avg((b.d - s.mean) / s.s) FILTER (b.year >= a.year), 2), 6) AS statistic,
         avg(b.d) FILTER (b.year >= a.year) - avg(b.d) FILTER (b.year < a.year) AS shift
  FROM departures a JOIN departures b ON a.metric = b.metric AND a.id = b.id JOIN spread s ON s.metric = a.metric AND s.id = a.id
  WHERE s.s >= 1e-9 GROUP BY a.metric, a.id, a.year HAVING min(b.year) < a.year
)
SELECT s.metric, s.id, s.years, b.break_year, b.statistic, b.shift FROM spread s LEFT JOIN (
  SELECT *, row_number() OVER (PARTITION BY metric, id ORDER BY statistic DESC, break_year) AS place FROM splits
) b ON b.metric = s.metric AND b.id = s.id AND b.place = 1"""

FILL_MISSING_MONTHS_SQL = _MONTHS + """
, anomalies AS (
  SELECT l.metric, l.id, s.state, l.year, l.month, l.value - n.value AS anomaly
  FROM period_long l JOIN month_normals n USING (metric, period, month, id) JOIN stations s ON s.id = l.id
),
months AS (
  SELECT metric, id, CAST(t // 12 AS INTEGER) AS year, CAST(t % 12 + 1 AS INTEGER) AS month FROM (
    SELECT metric, id, unnest(range(min(year * 12 + month - 1), max(year * 12 + month))) AS t FROM period_long GROUP BY metric, id)
)
SELECT m.metric, m.id, m.year, m.month, coalesce(l.value, n.value + coalesce(st.anomaly, na.anomaly)) AS value,
       CASE WHEN l.value IS NOT NULL THEN 'measured' WHEN n.value IS NULL OR na.anomaly IS NULL THEN 'none'
            WHEN st.anomaly IS NOT NULL THEN 'state' ELSE 'national' END AS source
FROM months m JOIN stations s ON s.id = m.id JOIN periods p ON m.year BETWEEN p.first_year AND p.last_year
LEFT JOIN period_long l ON l.metric = m.metric AND l.id = m.id AND l.year = m.year AND l.month = m.month
LEFT JOIN month_normals n ON n.metric = m.metric AND n.id = m.id AND n.month = m.month AND n.period = p.period
LEFT JOIN (SELECT metric, state, year, month, avg(anomaly) AS anomaly FROM anomalies GROUP BY ALL) st
  ON st.metric = m.metric AND st.state = s.state AND st.year = m.year AND st.month = m.month
LEFT JOIN (SELECT metric, year, month, avg(anomaly) AS anomaly FROM anomalies GROUP BY ALL) na
  ON na.metric = m.metric AND na.year = m.year AND na.month = m.month"""

STATION_DAILY_GAPS_SQL = with_views(CATALOGUE_VIEWS, DAILY_VIEWS) + """
, missing AS (
  SELECT s.id, s.station_name, c.day FROM stations s
  CROSS JOIN (SELECT CAST(unnest(range(DATE '1919-01-01', DATE '2019-01-01', INTERVAL 1 DAY)) AS DATE) AS day) c
  ANTI JOIN daily d ON d.id = s.id AND d.date = c.day
),
gaps AS (
  SELECT id, station_name, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days
  FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY id ORDER BY day) AS INTEGER) AS run FROM missing) GROUP BY id, station_name, run
)
SELECT g.id, g.station_name, CAST(row_number() OVER (PARTITION BY g.id ORDER BY days DESC, first_day) AS INTEGER) AS gap_rank,
       first_day, last_day, days,
       CASE WHEN r.first IS NULL THEN 'never' WHEN r.first > last_day THEN 'before' WHEN r.last < first_day THEN 'after' ELSE 'between' END AS kind
FROM gaps g LEFT JOIN (SELECT id, min(date) AS first, max(date) AS last FROM daily GROUP BY id) r ON r.id = g.id"""

GRIDDED_NATIONAL_SERIES_SQL = _MONTHS + """
, departures AS (
  SELECT l.metric, l.id, l.year, l.month, floor(s.latitude / 5) AS r, floor(s.longitude / 5) AS c, l.value - n.value AS departure
  FROM period_long l JOIN month_normals n ON n.metric = l.metric AND n.id = l.id AND n.month = l.month AND n.period = '1959_1978'
  JOIN stations s ON s.id = l.id
),
boxes AS (SELECT metric, year, month, r, c, avg(departure) AS value, cos(radians(5 * r + 2.5)) AS w FROM departures GROUP BY ALL),
national AS (SELECT metric, year, month, sum(w * value) / sum(w) AS value FROM boxes GROUP BY ALL)
SELECT n.metric, n.year, avg(n.value) AS value, CAST(count(*) AS INTEGER) AS months, any_value(b.stations) AS stations
FROM national n JOIN (SELECT metric, year, count(DISTINCT id) AS stations FROM departures GROUP BY ALL) b
  ON b.metric = n.metric AND b.year = n.year GROUP BY n.metric, n.year"""

WARM_DAY_SHARES_SQL = _MONTHS + f"""
, clean AS ({ingest.DAILY_CLEAN_SQL}), days AS (
  SELECT c.*, p.period, dayofyear(make_date(2001, month(date), CASE WHEN month(date) = 2 THEN least(day(date), 28) ELSE day(date) END)) AS d
  FROM clean c JOIN periods p ON year BETWEEN first_year AND last_year WHERE tmax IS NOT NULL OR tmin IS NOT NULL
),
season AS (
  SELECT id, (d - 1 + o + 365) % 365 + 1 AS d, list_sort(list(tmax) FILTER (tmax IS NOT NULL)) AS highs, list_sort(list(tmin) FILTER (tmin IS NOT NULL)) AS lows
  FROM days, (SELECT unnest([-2, -1, 0, 1, 2]) AS o) GROUP BY ALL
)
SELECT a.id, period, elevation, count(tmax) AS tmax_days,
       count(*) FILTER (tmax > highs[(9 * len(highs) + 9) // 10]) AS warm_days, warm_days / nullif(tmax_days, 0) AS warm_share,
       count(tmin) AS tmin_days,
       count(*) FILTER (tmin < lows[(len(lows) + 9) // 10]) AS cold_nights, cold_nights / nullif(tmin_days, 0) AS cold_share
FROM days a JOIN season s ON s.id = a.id AND s.d = a.d GROUP BY a.id, period, elevation"""

NEIGHBOUR_CHECK_SQL = _MONTHS + f"""
, clean AS ({ingest.DAILY_CLEAN_SQL}),
departures AS (
  SELECT c.metric, c.id, c.date, c.value, c.value - n.value AS departure, radians(s.latitude) AS lat, radians(s.longitude) AS lon
  FROM (SELECT 'tmax' AS metric, id, date, year, month, tmax AS value FROM clean
        UNION ALL SELECT 'tmin', id, date, year, month, tmin FROM clean) c
  JOIN periods p ON c.year BETWEEN p.first_year AND p.last_year JOIN stations s ON s.id = c.id
  JOIN month_normals n ON n.metric = c.metric AND n.id = c.id AND n.month = c.month AND n.period = p.period
  WHERE c.value IS NOT NULL
),
pairs AS (
  SELECT a.metric, a.id, a.date, b.departure, b.id AS other,
         2 * 6371 * asin(sqrt(pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))) AS km
  FROM departures a JOIN departures b ON a.metric = b.metric AND a.date = b.date AND a.id <> b.id
),
near AS (
  SELECT metric, id, date, count(*) AS neighbours, max(km) AS reach_km, median(departure) AS middle
  FROM (SELECT *, row_number() OVER (PARTITION BY metric, id, date ORDER BY km, other) AS place FROM pairs) WHERE place <= 5 GROUP BY ALL
)
SELECT d.metric, d.id, d.date, d.value, d.departure, CAST(coalesce(n.neighbours, 0) AS INTEGER) AS neighbours, n.reach_km,
       d.departure - n.middle AS difference
FROM departures d LEFT JOIN near n ON n.metric = d.metric AND n.id = d.id AND n.date = d.date"""
