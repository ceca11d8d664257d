"""Calendar values never depend on the session time zone, daylight-saving gaps included."""

from __future__ import annotations

from starmart.plans.star import Star
from starmart.sources.staging import read_staging
from tests.compare import spark_rows
from tests.conftest import data_dir


def _tables(spark):
    star = Star(read_staging(spark, data_dir("sf0.001")))
    return {name: sorted(spark_rows(df), key=str) for name, df in
            [("dates", star.order_date), ("times", star.order_time), ("fact", star.fact)]}


def test_star_is_the_same_under_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _tables(spark)
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        new_york = _tables(spark)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        kolkata = _tables(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == new_york == kolkata
