"""Landed sources and typed staging tables.

A landed source is any table whose columns arrive in the declared order;
names are ignored and columns bind by position, as the CSV loader does.
Conforming casts every column to its declared type and rounds prices to
whole currency units, the staging table's NUMERIC scale.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions.money import whole_units


def conform(df: DataFrame, spec: S.TableSpec) -> DataFrame:
    """Bind df's columns by position to spec's declared names and types."""
    if len(df.columns) < len(spec.columns):
        raise ValueError(f"{spec.name}: expected {len(spec.columns)} columns, got {len(df.columns)}")
    cols = []
    for src, (name, dtype) in zip(df.columns, spec.columns):
        col = F.col(f"`{src}`")
        if name == "price":
            col = whole_units(col)
        cols.append(col.cast(dtype).alias(name))
    return df.select(*cols)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, source_dir: str, spec: S.TableSpec) -> DataFrame:
    """Read one landed Parquet table from source_dir and conform it."""
    return conform(spark.read.parquet(table_path(source_dir, spec.name)), spec)


class Staging:
    """The eight typed staging tables of one load.

    Tables are given as DataFrames or as functions that build them; a
    function runs on first use only, so a job opens just the tables it
    reads.
    """

    def __init__(self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]):
        missing = [spec.name for spec in S.STAGING if spec.name not in tables]
        if missing:
            raise ValueError(f"missing staging tables: {missing}")
        self._sources = dict(tables)
        self._loaded: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._loaded:
            source = self._sources[name]
            self._loaded[name] = source if isinstance(source, DataFrame) else source()
        return self._loaded[name]

    categories = property(lambda self: self.table(S.CATEGORIES.name))
    customers = property(lambda self: self.table(S.CUSTOMERS.name))
    employees = property(lambda self: self.table(S.EMPLOYEES.name))
    shippers = property(lambda self: self.table(S.SHIPPERS.name))
    suppliers = property(lambda self: self.table(S.SUPPLIERS.name))
    products = property(lambda self: self.table(S.PRODUCTS.name))
    orders = property(lambda self: self.table(S.ORDERS.name))
    order_details = property(lambda self: self.table(S.ORDER_DETAILS.name))

    def by_name(self) -> dict[str, DataFrame]:
        return {spec.name: self.table(spec.name) for spec in S.STAGING}

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]) -> "Staging":
        return cls(tables)


def read_staging(spark: SparkSession, source_dir: str) -> Staging:
    """All eight staging tables, conformed, from one folder of landed tables (opened on use)."""
    def loader(spec: S.TableSpec) -> Callable[[], DataFrame]:
        return lambda: read_landed(spark, source_dir, spec)
    return Staging({spec.name: loader(spec) for spec in S.STAGING})


def read_feed(spark: SparkSession, source_dir: str, spec: S.TableSpec) -> DataFrame:
    """A change feed (customer_updates, product_updates, employee_updates), conformed."""
    return read_landed(spark, source_dir, spec)
