"""The whole rerunnable warehouse job: stage, build the star, audit, clean up.

Order of work, and why:

1. create the namespace if missing;
2. load the eight landed sources into staging; every column is parsed and
   width-checked while it is written, so a bad value fails the run before
   the star is touched;
3. write the five entity dimensions and the two calendar dimensions;
4. write the fact, joining the calendar dimensions as written, so its keys
   agree with the stored dimensions;
5. write the load audit (rows per table, dropped lines per reason);
6. drop staging, only after everything above is written.

Every table write is an overwrite, so a rerun replaces and never appends,
and a run stopped part way and started again converges to the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas as S
from starmart.operators import dimensions as D
from starmart.operators import facts as FX
from starmart.operators import quality as Q
from starmart.sources.csv_ingest import stage_sources
from starmart.sources.staging import Staging
from starmart.sources.warehouse import Warehouse

AUDIT_TABLE = "load_audit"


def build_star(staging: Staging, warehouse: Warehouse, parallel: int = 4) -> DataFrame:
    """Write the seven dimensions and the fact from staging; return the stored fact.

    The dimensions do not depend on each other, and each is small next to
    the cluster, so up to parallel of them are written at once (Spark runs
    jobs submitted from several threads side by side). The fact follows and
    joins the calendar dimensions as stored.
    """
    s = staging
    dims = {
        "dim_customers": D.dim_customers(s.customers),
        "dim_shippers": D.dim_shippers(s.shippers),
        "dim_employees": D.dim_employees(s.employees),
        "dim_products": D.dim_products(s.products, s.categories),
        "dim_suppliers": D.dim_suppliers(s.suppliers),
        "dim_order_date": D.dim_order_date(s.orders),
        "dim_order_time": D.dim_order_time(s.orders),
    }
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(warehouse.save, name, df) for name, df in dims.items()]
        for f in futures:
            f.result()
    dates = warehouse.table("dim_order_date")
    times = warehouse.table("dim_order_time")
    fact = FX.order_line_fact(s.order_details, s.orders, s.products, dates, times)
    return warehouse.save("fact_order_details", fact)


def bucket_by_order(staging: Staging, warehouse: Warehouse, buckets: int) -> Staging:
    """Staging with orders and their lines stored in as many buckets by order_id.

    What is built per order from them, the fact above all, then shuffles neither. Worth
    it where several jobs read the same staging. Choose buckets so that one of the lines
    fits an executor's memory.
    """
    tables = staging.by_name()
    for spec in (S.ORDERS, S.ORDER_DETAILS):
        tables[spec.name] = warehouse.save_bucketed(spec.name, tables[spec.name], "order_id", buckets)
    return Staging.from_tables(tables)


def refresh(spark: SparkSession, landing_root: str, warehouse: Warehouse,
            multi_line: bool = False) -> DataFrame:
    """Run the whole job and return the stored fact table."""
    stage_sources(spark, landing_root, warehouse, multi_line)
    staging = Staging.from_tables({spec.name: warehouse.table(spec.name) for spec in S.STAGING})
    fact = build_star(staging, warehouse)
    tables = dict(staging.by_name())
    tables.update({spec.name: warehouse.table(spec.name) for spec in S.STAR})
    dropped = Q.dropped_lines(staging.order_details, staging.orders, staging.products)
    warehouse.save(AUDIT_TABLE, Q.load_audit(tables, dropped))
    drop_staging(warehouse)
    return fact


def drop_staging(warehouse: Warehouse) -> None:
    """Drop the eight staging tables; call only once the star is written."""
    for spec in S.STAGING:
        warehouse.drop(spec.name)
