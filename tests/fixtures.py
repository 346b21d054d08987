"""Small hand-made inputs with expected values worked out by hand.

All rows here are made up for the tests; they imitate the log format only.
"""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from botsight.sources.tables import ACTION_LOG_SCHEMA, FLAGGED_SCHEMA, OP_CODES_SCHEMA

# Dictionary: the last line for 5300101 overrides the third; 5300103 never occurs.
DICTIONARY = [
    (1, "5300030", 0, "login"),
    (2, "5300035", 0, "logout"),
    (3, "5300101", 0, None),
    (4, "5300102", 0, None),
    (5, "5300103", 2, None),
    (6, "5300101", 1, None),
]

# p1 is listed twice, p9 never plays, " p2" carries a leading space and never matches.
FLAGGED = [
    ("2016-03-01", "p1"),
    ("2016-03-01", "p1"),
    ("2016-03-01", "p9"),
    ("2016-03-01", " p2"),
]

LOG = [
    "2016-03-01 10:00:00 LOGIN|[5300030]p1,srv1",
    "2016-03-01 10:10:00 PLAYER|[5300101]item9, p1 ,3",
    "2016-03-01 10:20:00 PLAYER|[5300101]item9,p1,[rare]",
    "2016-03-01 10:30:00 PLAYER|[5300102][zone7]p1,x",
    "2016-03-01 12:00:00 LOGIN|[5300035]p1,srv1",
    "2016-03-01 21:00:00 LOGIN|[5300035]p2",
    "2016-03-01 08:00:00 LOGIN|[5300030]p2",
    "2016-03-01 08:30:00 LOGIN|[5300035]p2",
    "2016-03-01 20:00:00 LOGIN|[5300030]p2",
    "2016-03-01 23:00:00 PLAYER|[5300102]p2",
    "2016-03-01 23:30:00 LOGIN|[5300030]p3",
    "2016-03-02 00:30:00 LOGIN|[5300035]p3",
    "2016-03-01 01:00:00 LOGIN|[5300035]p4",
    "2016-03-01 23:00:00 LOGIN|[5300030]p4",
    "2016-03-01 09:00:00 PLAYER|[5300102]p5",
    "2017-03-01 09:00:00 PLAYER|[5300102]p1",
    "2016-03-01 09:00:00 PLAYER|[9999999]p1",
    "2016-03-01 09:00:00 SYSTEM|[5300102]p1",
    "2016-03-01 09:00:00 PLAYER|[53001020]p1",
    "x 2016-03-01 09:00:00 PLAYER|[5300102]p1",
    # Lines that look valid but fail later checks.
    "2016-03-01 09:00:00 PLAYER|[5300103]a,b",
    "2016-03-01 09:00:00 PLAYER|[5300102]",
    "2016-03-01 09:00:00 PLAYER|[5300102],x",
    "2016-02-30 09:00:00 PLAYER|[5300102]p1",
]

EXPECTED_REASONS = {
    16: "wrong_year", 17: "unknown_op", 18: "no_marker", 19: "no_marker", 20: "no_timestamp",
    21: "missing_actor", 22: "empty_actor", 23: "empty_actor", 24: "impossible_time",
}


def _day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def log_frame(spark: SparkSession, lines=None, start: datetime.datetime | None = None):
    start = start or datetime.datetime(2016, 3, 3, 0, 0, 0)
    rows = [(i + 1, "gs01", start, line) for i, line in enumerate(lines or LOG)]
    return spark.createDataFrame(rows, ACTION_LOG_SCHEMA)


def dictionary_frame(spark: SparkSession, rows=None):
    return spark.createDataFrame(rows or DICTIONARY, OP_CODES_SCHEMA)


def flagged_frame(spark: SparkSession, rows=None):
    return spark.createDataFrame([(_day(d), a) for d, a in (rows or FLAGGED)], FLAGGED_SCHEMA)
