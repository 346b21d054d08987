import datetime

from pyspark.sql import functions as F

from botsight.functions.time import epoch_seconds, hour_start, seconds_between


def test_wall_clock_math_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2016-03-13 does not exist in New York (clocks jump from 02:00 to 03:00).
        df = spark.sql("SELECT timestamp_ntz'2016-03-13 02:30:15.250000' AS a, timestamp_ntz'2016-03-13 01:59:00' AS b")
        row = df.select(epoch_seconds(F.col("a")).alias("e"), hour_start(F.col("a")).alias("h"),
                        seconds_between(F.col("b"), F.col("a")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["e"] == int((datetime.datetime(2016, 3, 13, 2, 30, 15) - datetime.datetime(1970, 1, 1)).total_seconds())
    assert row["h"] == datetime.datetime(2016, 3, 13, 2, 0, 0)
    assert row["d"] == 31 * 60 + 15.25
