"""CSV loading on small invented files: quoting, NULLs, rounding, failures, reruns."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from starmart import schemas as S
from starmart.sources.csv_ingest import ingest_source
from starmart.sources.warehouse import Warehouse


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


@pytest.fixture()
def warehouse(spark, scratch):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    return Warehouse(spark, ns, os.path.join(scratch, ns)).ensure()


def test_categories_quoting_and_nulls(spark, scratch, warehouse):
    # Header names differ from the declared ones on purpose: columns bind by position.
    path = _write(scratch, f"cat-{uuid.uuid4().hex}.csv",
                  'CategoryID,Name,Text\r\n'
                  '1,Tools,"Saws, drills"\r\n'
                  '2,"x ""y"", z",""\r\n'
                  "3,it''s,\r\n"
                  '4,"  Ölé ",\\N\r\n')
    rows = ingest_source(spark, path, S.CATEGORIES, warehouse).orderBy("category_id").collect()
    assert [tuple(r) for r in rows] == [
        (1, "Tools", "Saws, drills"),
        (2, 'x "y", z', ""),
        (3, "it''s", None),
        (4, "  Ölé ", None),
    ]


def test_product_prices_round_half_away_from_zero(spark, scratch, warehouse):
    path = _write(scratch, f"prod-{uuid.uuid4().hex}.csv",
                  "a,b,c,d,e,f\n1,A,1,1,u,2.50\n2,B,1,1,u,2.49\n3,C,,9,u,\n4,D,1,1,u,-2.5\n5,E,1,1,u,0\n")
    rows = ingest_source(spark, path, S.PRODUCTS, warehouse).orderBy("product_id").collect()
    assert [r["price"] for r in rows] == [3, 2, None, -3, 0]
    assert rows[2]["supplier_id"] is None


def test_order_dates_keep_microseconds_under_any_zone(spark, scratch, warehouse):
    path = _write(scratch, f"ord-{uuid.uuid4().hex}.csv",
                  "a,b,c,d,e\n1,1,1,2024-03-10 02:30:00.500000,1\n2,,,1928-09-19 00:00:00,\n")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = ingest_source(spark, path, S.ORDERS, warehouse).orderBy("order_id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert str(rows[0]["order_date"]) == "2024-03-10 02:30:00.500000"
    assert str(rows[1]["order_date"]) == "1928-09-19 00:00:00"


def test_a_value_wider_than_its_column_fails_the_load(spark, scratch, warehouse):
    path = _write(scratch, f"ship-{uuid.uuid4().hex}.csv",
                  "a,b,c\n1,Fast,+1 555 0100\n2," + "N" * 26 + ",\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest_source(spark, path, S.SHIPPERS, warehouse).collect()


def test_a_value_that_is_not_a_number_fails_the_load(spark, scratch, warehouse):
    path = _write(scratch, f"lines-{uuid.uuid4().hex}.csv", "a,b,c,d\n1,1,1,5\n2,1,1,x\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest_source(spark, path, S.ORDER_DETAILS, warehouse).collect()


def test_loading_twice_replaces_the_table(spark, scratch, warehouse):
    path = _write(scratch, f"ship-{uuid.uuid4().hex}.csv", "a,b,c\n1,Fast,\n2,Slow,123\n")
    ingest_source(spark, path, S.SHIPPERS, warehouse)
    assert ingest_source(spark, path, S.SHIPPERS, warehouse).count() == 2


def test_quoted_line_breaks_load_in_multi_line_mode(spark, scratch, warehouse):
    # Invented category text with a line break inside a quoted value.
    path = _write(scratch, f"cat-ml-{uuid.uuid4().hex}.csv",
                  'a,b,c\r\n1,Tools,"first line\r\nsecond line"\r\n2,Paint,plain\r\n')
    rows = ingest_source(spark, path, S.CATEGORIES, warehouse, multi_line=True).orderBy("category_id").collect()
    assert [r.category_id for r in rows] == [1, 2]
    assert rows[0].description.splitlines() == ["first line", "second line"]
    assert rows[1].description == "plain"


def test_one_bad_source_fails_the_whole_staging(spark, scratch, warehouse):
    from starmart.sources.csv_ingest import source_path, stage_sources

    root = os.path.join(scratch, f"landing-{uuid.uuid4().hex}")
    os.makedirs(root)
    # Invented, minimal sources: every table gets one valid row except the
    # order lines, whose quantity is not a number.
    rows = {
        S.CATEGORIES.name: "a,b,c\n1,Tools,\n", S.CUSTOMERS.name: "a,b,c,d,e,f,g\n1,A,,,,,\n",
        S.EMPLOYEES.name: "a,b,c,d,e,f\n1,Lee,Sam,,,\n", S.SHIPPERS.name: "a,b,c\n1,Fast,\n",
        S.SUPPLIERS.name: "a,b,c,d,e,f,g,h\n1,Sup,,,,,,\n",
        S.PRODUCTS.name: "a,b,c,d,e,f\n1,P,1,1,u,2.5\n",
        S.ORDERS.name: "a,b,c,d,e\n1,1,1,2024-01-01 10:00:00,1\n",
        S.ORDER_DETAILS.name: "a,b,c,d\n1,1,1,many\n",
    }
    for spec in S.STAGING:
        _write(root, os.path.basename(source_path(root, spec)), rows[spec.name])
    with pytest.raises((PySparkException, Py4JJavaError)):
        stage_sources(spark, root, warehouse)
