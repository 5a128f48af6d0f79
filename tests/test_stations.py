"""The station catalogue: parsing by position, filters, conflicts and numbering."""

from elevclim.operators.stations import catalogue_rejections, kept_stations

# Made-up catalogue lines for the test, laid out in the fixed-width columns.
LINES = [
    "USC00000001  37.0000 -120.0000  100.0 CA ALPHA FLAT",
    "USC00000002  39.0000 -105.0000 1100.0 CO BRAVO MESA",
    "USC00000003  38.9000  -77.0000   20.0 DC CHARLIE PARK",
    "USC00000004  61.0000 -150.0000   40.0 AK DELTA BAY",
    "USC00000005  21.0000 -157.0000    5.0 HI ECHO BEACH",
    "USC00000006  36.4000 -116.8000  -59.1 CA FOXTROT BASIN",
    "USC00000007  29.0000  -90.0000    0.0 LA GOLF MARSH",
    "USC00000008  40.0000 -100.0000 -999.9 NE HOTEL FARM",
    "USC00000009  41.0000 -101.0000  900.0    INDIA FIELD",
    "CA000000010  49.0000 -123.0000   10.0 BC JULIET POINT",
    "USC00000011  44.0000  -71.0000  300.0 NH",
    "USC00000012  45.0000  -70.0000  310.0 ME KILO RIDGE",
    "USC00000012  45.0000  -70.0000  315.0 ME KILO RIDGE",
    "USC00000001  37.0000 -120.0000  100.0 CA ALPHA FLAT",
    "USC0000",
    "",
]


def _lines(spark):
    return spark.createDataFrame([(v,) for v in LINES], "value string")


def test_kept_stations_match_hand_worked_rows(spark):
    rows = sorted(kept_stations(_lines(spark)).collect(), key=lambda r: r["id"])
    assert [(r["id"], r["station_name"], r["state"], r["name"], r["elevation"]) for r in rows] == [
        (1, "USC00000001", "CA", "ALPHA FLAT", 100.0),
        (2, "USC00000002", "CO", "BRAVO MESA", 1100.0),
        (3, "USC00000003", "DC", "CHARLIE PARK", 20.0),
    ]
    assert rows[0]["latitude"] == 37.0 and rows[0]["longitude"] == -120.0


def test_rejections_carry_the_first_failed_check(spark):
    got = {r["value"]: (r["reason"], r["copies"]) for r in catalogue_rejections(_lines(spark)).collect()}
    assert got[LINES[3]] == ("state", 1)
    assert got[LINES[4]] == ("state", 1)
    assert got[LINES[5]] == ("elevation", 1)
    assert got[LINES[6]] == ("elevation", 1)
    assert got[LINES[7]] == ("elevation", 1)
    assert got[LINES[8]] == ("state", 1)
    assert got[LINES[9]] == ("not_us", 1)
    assert got[LINES[10]] == ("name", 1)
    assert got[LINES[11]] == ("conflict", 1)
    assert got[LINES[12]] == ("conflict", 1)
    assert got["USC0000"] == ("unparsable", 1)
    assert got[""] == ("unparsable", 1)
    assert LINES[0] not in got


def test_ids_are_dense_in_code_order_across_buckets(spark):
    codes = [f"US{p}{i:06d}" for p in ("1AB", "C00", "W00") for i in range(0, 40, 3)]
    lines = [f"{c}  40.0000 -100.0000  500.0 CO NAME {c}" for c in codes]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = kept_stations(df).orderBy("id").collect()
    assert [r["id"] for r in rows] == list(range(1, len(codes) + 1))
    assert [r["station_name"] for r in rows] == sorted(codes)
