"""Small click tables built by the tests."""

from datetime import datetime, timedelta

from pyspark.sql import types as T

CLICK_ROWS_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("line_no", T.LongType()),
])


def _t(s):
    return datetime.strptime(s, "%Y-%m-%d %H:%M:%S.%f")


# Six sessions, twenty clicks; the last two rows are identical on purpose.
GOLDEN = [
    (5, "2014-04-07 17:13:46.713", 214530776),
    (5, "2014-04-07 17:20:56.973", 214530776),
    (5, "2014-04-07 17:21:19.602", 214530776),
    (10, "2014-04-04 07:44:14.590", 214820942),
    (10, "2014-04-04 07:45:20.245", 214826810),
    (15, "2014-04-05 08:14:28.645", 214555903),
    (15, "2014-04-05 08:15:49.200", 214547255),
    (15, "2014-04-05 08:19:55.455", 214547255),
    (20, "2014-04-03 14:42:25.879", 214829282),
    (20, "2014-04-03 14:42:43.585", 214718203),
    (20, "2014-04-03 14:44:40.147", 214829282),
    (20, "2014-04-03 14:45:09.199", 214819552),
    (25, "2014-04-07 03:32:19.078", 214836761),
    (25, "2014-04-07 03:32:44.139", 214839313),
    (25, "2014-04-07 03:32:47.525", 214839313),
    (25, "2014-04-07 03:32:48.647", 214839313),
    (25, "2014-04-07 03:32:57.321", 214839313),
    (25, "2014-04-07 03:32:59.910", 214839313),
    (30, "2014-04-06 11:11:19.232", 214820201),
    (30, "2014-04-06 11:11:19.232", 214820201),
]

GOLDEN_ITEM_FEATURES = [
    (5, 214530776, 3, 3, 430260),
    (10, 214820942, 1, 1, None),
    (10, 214826810, 1, 1, None),
    (15, 214547255, 2, 2, 246255),
    (15, 214555903, 1, 1, None),
    (20, 214718203, 1, 1, None),
    (20, 214819552, 1, 1, None),
    (20, 214829282, 2, 1, None),
    (25, 214836761, 1, 1, None),
    (25, 214839313, 5, 5, 8674),
    (30, 214820201, 2, 2, 0),
]

GOLDEN_SESSION_FEATURES = [
    (5, 3, 3.0, 452889, 430260, 226444.5, 3, 3, 430260),
    (10, 2, 1.0, 65655, 65655, 65655.0, 1, 1, None),
    (15, 3, 1.5, 326810, 246255, 163405.0, 2, 2, 246255),
    (20, 4, 4 / 3, 163320, 116562, 54440.0, 2, 1, None),
    (25, 6, 3.0, 40832, 25061, 8166.4, 5, 5, 8674),
    (30, 2, 2.0, 0, 0, 0.0, 2, 2, 0),
]


def golden_clicks(spark):
    rows = [(s, _t(ts), i, None, n + 1) for n, (s, ts, i) in enumerate(GOLDEN)]
    return spark.createDataFrame(rows, CLICK_ROWS_SCHEMA)


def clicks_from_spec(spark, spec, session_id=1, start="2025-01-01 00:00:00.000"):
    """Clicks from 'A@0 A@1 B@3' (item letter @ seconds), listed in file order."""
    base = _t(start)
    rows = []
    for n, tok in enumerate(spec.split()):
        item, sec = tok.split("@")
        rows.append((session_id, base + timedelta(seconds=float(sec)), ord(item), None, n + 1))
    return spark.createDataFrame(rows, CLICK_ROWS_SCHEMA)


# Edge cases: (clicks, item-A f3, f6, f7, p1, p2, p3, p4, p5, p6, p10, p11)
EDGE_CASES = [
    ("A@0", 1, 1, None, 1, 1.0, 0, 0, None, 1, 1, None),
    ("A@0 A@1 B@3 A@6 A@10", 4, 4, 4000, 5, 2.5, 10000, 4000, 2500.0, 4, 4, 4000),
    ("A@0 A@1 B@3 A@60", 3, 2, 1000, 4, 2.0, 60000, 57000, 20000.0, 3, 2, 1000),
    ("A@0 B@5 A@5", 2, 1, None, 3, 1.5, 5000, 5000, 2500.0, 2, 1, None),
    ("A@2 B@3 A@0", 2, 2, 2000, 3, 1.5, 3000, 2000, 1500.0, 2, 2, 2000),
]
