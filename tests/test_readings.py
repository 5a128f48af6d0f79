"""Daily and monthly rows, quarantine and cleaning on hand-made readings."""

import datetime as dt


from elevclim.operators.readings import clean_daily, daily_from_readings, monthly_rollup, quarantine, repeat_rows
from elevclim.sources import schemas

T0 = dt.datetime(1938, 1, 2, 12, 0, 0)


def _obs(spark, rows):
    full = [(s, d, e, v, None, q, "0", None, ts or T0) for s, d, e, v, q, ts in rows]
    return spark.createDataFrame(full, schemas.OBSERVATIONS)


def _stations(spark):
    return spark.createDataFrame(
        [(1, "USC00000001", 37.0, -120.0, 100.0, "CA", "ALPHA FLAT")], schemas.STATIONS
    )


READINGS = [
    ("USC00000001", "19380101", "TMAX", 100.0, None, None),
    ("USC00000001", "19380101", "TMAX", 120.0, "I", None),
    ("USC00000001", "19380101", "TMIN", -20.0, None, None),
    ("USC00000001", "19380101", "PRCP", 30.0, None, None),
    ("USC00000001", "19380102", "TMAX", 150.0, None, None),
    ("USC00000001", "19380102", "PRCP", 5.0, None, None),
    ("USC00000001", "19380201", "SNOW", 40.0, None, None),
    ("USC00000004", "19380101", "TMAX", -100.0, None, None),
    ("USC00000001", "19380230", "TMAX", 1.0, None, None),
]


def test_daily_and_monthly_match_hand_worked_rows(spark):
    daily = daily_from_readings(_obs(spark, READINGS), _stations(spark))
    got = {str(r["date"]): (r["tmax"], r["tmin"], r["prcp"], r["year"], r["month"]) for r in daily.collect()}
    assert got == {
        "1938-01-01": (11.0, -2.0, 30.0, 1938, 1),
        "1938-01-02": (15.0, None, 5.0, 1938, 1),
        "1938-02-01": (None, None, None, 1938, 2),
    }
    monthly = {(r["year"], r["month"]): (r["tmax"], r["tmin"], r["prcp"]) for r in monthly_rollup(daily).collect()}
    assert monthly == {(1938, 1): (13.0, -2.0, 35.0), (1938, 2): (None, None, None)}


def test_rows_are_repeated_in_blocks(spark):
    rows = spark.createDataFrame([("a", 0), ("b", 1), ("c", 3), ("d", 10), ("e", None)], "name string, n long")
    counts = {r["name"]: r["count"] for r in repeat_rows(rows, rows["n"], at_once=3).groupBy("name").count().collect()}
    assert counts == {"b": 1, "c": 3, "d": 10}


def test_quarantine_reports_first_reason_and_extra_copies(spark):
    later = dt.datetime(1938, 3, 1)
    rows = READINGS + [
        ("USC00000001", "19380103", "TMAX", -9999.0, None, None),
        ("USC00000001", "19380103", "TMIN", None, None, None),
        ("USC00000001", "19380104", "TMAX", 50.0, None, None),
        ("USC00000001", "19380104", "TMAX", 50.0, None, None),
        ("USC00000001", "19380104", "TMAX", 50.0, None, None),
        ("USC00000001", "19380104", "TMAX", 70.0, None, later),
    ]
    got = sorted((r["date"], r["data_type"], r["reason"]) for r in quarantine(_obs(spark, rows), _stations(spark)).collect())
    assert got == sorted([
        ("19380101", "TMAX", "flagged"),
        ("19380101", "TMAX", "unknown_station"),
        ("19380230", "TMAX", "bad_date"),
        ("19380103", "TMAX", "missing_value"),
        ("19380103", "TMIN", "missing_value"),
        ("19380104", "TMAX", "copy"),
        ("19380104", "TMAX", "copy"),
    ])


def test_clean_daily_keeps_latest_version_and_averages_ties(spark):
    t1, t2 = dt.datetime(1938, 1, 2), dt.datetime(1938, 2, 10)
    rows = [
        ("USC00000001", "19380104", "TMAX", 50.0, None, t1),
        ("USC00000001", "19380104", "TMAX", 70.0, None, t2),
        ("USC00000001", "19380104", "TMAX", 90.0, None, t2),
        ("USC00000001", "19380104", "TMAX", 90.0, None, t2),
        ("USC00000001", "19380104", "TMIN", 10.0, "X", t2),
        ("USC00000001", "19380104", "PRCP", 3.0, None, t1),
    ]
    row = clean_daily(_obs(spark, rows), _stations(spark)).collect()
    assert len(row) == 1
    assert (row[0]["tmax"], row[0]["tmin"], row[0]["prcp"]) == (8.0, None, 3.0)


def test_quarantine_deals_rows_out_before_it_counts_them(spark):
    """Counting whole readings as they are scanned would hold a file split of them in memory."""
    plan = quarantine(_obs(spark, READINGS), _stations(spark))._jdf.queryExecution().executedPlan().toString()
    counts, dealt = plan.rindex("partial_count"), plan.index("REPARTITION_BY_COL")
    assert counts < dealt and plan[:dealt].count("Exchange") == 1
