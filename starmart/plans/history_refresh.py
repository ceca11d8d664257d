"""Type 2 histories that are carried forward from one refresh to the next.

Beside each history lies the log of all states received. A refresh appends its
rows to the log and builds the versions of the entities that these rows name
anew; all others keep theirs. So a change that arrives late takes its place by
time. Rows appended twice count once, and the history is replaced in one step, so
a refresh that stopped part way is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.operators import history as H
from starmart.sources.tables import materialize
from starmart.sources.warehouse import Warehouse


def refresh_history(warehouse: Warehouse, table: str, spec: S.TableSpec, changes: DataFrame,
                    base: DataFrame | None = None) -> DataFrame:
    """Bring the stored history `table` of spec's entities up to date and return it.

    base holds the staged rows that open the log; it is given on the first run.
    """
    key, attrs, log_table = spec.key, spec.names[1:], f"{table}_log"
    new = materialize(H.change_log(base, changes, key, attrs))
    if not warehouse.exists(log_table):
        columns = ", ".join(f"`{name}` {kind}" for name, kind in new.dtypes)
        warehouse.spark.sql(f"CREATE TABLE IF NOT EXISTS {warehouse.name(log_table)} ({columns}) USING parquet")
    new.write.insertInto(warehouse.name(log_table))
    named = new.select(key).distinct()
    log = warehouse.table(log_table).join(named, key, "left_semi").distinct()
    rows = H.versions(log, key, attrs)
    if "price" in attrs:
        rows = rows.withColumn("price", F.col("price").cast(S.MONEY))
    if warehouse.exists(table):
        rows = rows.unionByName(warehouse.table(table).join(named, key, "left_anti"))
    return warehouse.save(table, rows)
