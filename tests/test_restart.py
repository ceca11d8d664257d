"""Writes that are stopped and repeated, and loads that change, move and delete orders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import jobs
from starmart.plans.warehouse import build_star
from starmart.sources.staging import read_staging
from starmart.sources.warehouse import Warehouse
from tests.compare import spark_rows
from tests.conftest import data_dir


def test_files_of_a_stopped_write_do_no_harm(spark, scratch):
    house = Warehouse(spark, "leftovers", os.path.join(scratch, "leftovers")).ensure()
    for name in ("t", "t-0123"):
        os.makedirs(os.path.join(scratch, "leftovers", name))
        with open(os.path.join(scratch, "leftovers", name, "part-0.parquet"), "w") as f:
            f.write("half a file")
    for n in (3, 5):
        assert house.save("t", spark.range(n)).count() == n
    assert spark.sql("SELECT count(*) FROM leftovers.t").first()[0] == 5
    assert house.save("t", spark.range(2).withColumn("x", F.lit("new column"))).columns == ["id", "x"]


def test_star_after_a_stop_equals_a_clean_one(spark, scratch, monkeypatch):
    staging = read_staging(spark, data_dir("sf0.001"))
    clean = Warehouse(spark, "clean", os.path.join(scratch, "clean")).ensure()
    want = sorted(spark_rows(build_star(staging, clean)), key=str)
    house = Warehouse(spark, "stopped", os.path.join(scratch, "stopped")).ensure()
    save = Warehouse.save

    def stops(self, table, df):
        if table == "dim_order_time":
            raise KeyboardInterrupt
        return save(self, table, df)

    monkeypatch.setattr(Warehouse, "save", stops)
    with pytest.raises(KeyboardInterrupt):
        build_star(staging, house)
    monkeypatch.setattr(Warehouse, "save", save)
    again = Warehouse(spark, "stopped", os.path.join(scratch, "stopped")).ensure()
    assert sorted(spark_rows(build_star(staging, again)), key=str) == want


def test_estimated_customers_are_close_in_every_group(spark):
    folder = data_dir("sf0.01")
    got = {tuple(r)[:3]: r["customers"] for r in jobs.approx_distinct_customers_by_country_month(spark, folder).collect()}
    exact = F.count_distinct("customer_id")
    fact = jobs.fact_order_details(spark, folder)
    joined = fact.select("customer_id", "order_date").join(read_staging(spark, folder).customers.select("customer_id", "country"), "customer_id")
    want = {tuple(r)[:3]: r[3] for r in joined.groupBy("country", F.year("order_date"), F.month("order_date")).agg(exact).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
