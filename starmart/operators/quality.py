"""Data-quality jobs for the declared constraints.

The warehouse declares primary keys, foreign keys and column limits but a
Parquet table enforces none of them, so each becomes a job that returns its
violations as rows. Found key violations are reported and stop nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions.money import whole_units
from starmart.operators.baskets import bounded_broadcast
from starmart.sources.tables import materialize


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations(df: DataFrame, table_name: str, key: str | None = None) -> DataFrame:
    """Key values held by more than one row, and the NULL key if any row has it.

    occurrences counts the rows; identical tells whether they agree in every
    column. Whole rows are grouped first, so a hot key value is partially
    aggregated before any shuffle.
    """
    key = key or df.columns[0]
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(key).agg(F.sum("_n").alias("occurrences"),
                                        F.count(F.lit(1)).alias("_versions"))
    bad = per_key.where((F.col("occurrences") > 1) | F.col(key).isNull())
    return bad.select(F.lit(table_name).alias("table_name"),
                      F.col(key).cast("bigint").alias("key_value"),
                      F.col("occurrences").cast("bigint"),
                      (F.col("_versions") == 1).alias("identical"))


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """key_violations over several tables, each keyed by its first column."""
    return _union([key_violations(df, name) for name, df in tables.items()])


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, relation: str,
            child_key: str | None = None) -> DataFrame:
    """Distinct (relation, child_key, missing_value) for non-NULL fk with no parent row.

    The missing values are found first, among distinct ones, so a value that
    very many rows hold is compared once.
    """
    child_key = child_key or child.columns[0]
    refs = child.where(F.col(fk).isNotNull()).select(
        F.col(child_key).alias("child_key"), F.col(fk).alias("missing_value"))
    unknown = refs.select("missing_value").distinct().join(
        parent.select(F.col(pk).alias("missing_value")), "missing_value", "left_anti")
    missing = refs.join(unknown, "missing_value", "left_semi").distinct()
    return missing.select(F.lit(relation).alias("relation"),
                          F.col("child_key").cast("bigint"), F.col("missing_value").cast("bigint"))


def staging_relations(staging) -> list[tuple]:
    """(child, fk, parent, pk, relation) for the seven staging foreign keys."""
    s = staging
    return [
        (s.products, "supplier_id", s.suppliers, "supplier_id", "products_staging.supplier_id"),
        (s.products, "category_id", s.categories, "category_id", "products_staging.category_id"),
        (s.orders, "customer_id", s.customers, "customer_id", "orders_staging.customer_id"),
        (s.orders, "employee_id", s.employees, "employee_id", "orders_staging.employee_id"),
        (s.orders, "shipper_id", s.shippers, "shipper_id", "orders_staging.shipper_id"),
        (s.order_details, "order_id", s.orders, "order_id", "order_details_staging.order_id"),
        (s.order_details, "product_id", s.products, "product_id", "order_details_staging.product_id"),
    ]


def fact_relations(fact: DataFrame, star) -> list[tuple]:
    """(child, fk, parent, pk, relation) for the fact's five dimension references."""
    return [
        (fact, "customer_id", star.customers, "customer_id", "fact_order_details.customer_id"),
        (fact, "shipper_id", star.shippers, "shipper_id", "fact_order_details.shipper_id"),
        (fact, "employee_id", star.employees, "employee_id", "fact_order_details.employee_id"),
        (fact, "supplier_id", star.suppliers, "supplier_id", "fact_order_details.supplier_id"),
        (fact, "product_id", star.products, "product_id", "fact_order_details.product_id"),
    ]


def foreign_key_violations(relations: list[tuple]) -> DataFrame:
    """As orphans, for many relations at once.

    Each child table emits all its references at once. The missing values are found
    first, among distinct ones, so a value that very many rows hold is compared once;
    the references are then only looked up among the missing values.
    """
    children: dict[int, tuple[DataFrame, list]] = {}
    for child, fk, _, _, relation in relations:
        children.setdefault(id(child), (child, []))[1].append(
            F.struct(F.lit(relation).alias("relation"), F.col(fk).cast("bigint").alias("missing_value")))
    references = _union([
        child.select(F.col(child.columns[0]).cast("bigint").alias("child_key"), F.explode(F.array(*held)).alias("_r"))
        .select("_r.relation", "child_key", "_r.missing_value") for child, held in children.values()])
    keys = _union([parent.select(F.lit(relation).alias("relation"), F.col(pk).cast("bigint").alias("missing_value"))
                   for _, _, parent, pk, relation in relations])
    references = references.where("missing_value IS NOT NULL")
    unknown = materialize(references.select("relation", "missing_value").distinct()
                          .join(keys, ["relation", "missing_value"], "left_anti"))
    return (references.join(bounded_broadcast(unknown), ["relation", "missing_value"], "left_semi").distinct()
            .select("relation", "child_key", "missing_value"))


def price_digits(price) -> F.Column:
    """Digits of a price rounded to whole units."""
    return F.length(F.abs(whole_units(price)).cast("string"))


def limit_violations(df: DataFrame, table_name: str, widths: dict[str, int],
                     price_col: str | None = None) -> DataFrame:
    """Per column: values wider than the declared width, and the widest found.

    One aggregation pass over the table computes every column's counts;
    widths are in characters, so a decomposed accent counts as two.
    NULLs never violate.
    """
    checks = [(c, F.length(F.col(c)), n) for c, n in widths.items() if c in df.columns]
    if price_col and price_col in df.columns:
        checks.append((price_col, price_digits(F.col(price_col)), S.MONEY_DIGITS))
    aggs = []
    for c, size, limit in checks:
        aggs += [F.count_if(size > limit).alias(f"{c}__v"), F.max(size).alias(f"{c}__m")]
    stats = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(limit).cast("bigint").alias("max_width"),
                 F.col(f"{c}__v").cast("bigint").alias("violations"),
                 F.col(f"{c}__m").cast("bigint").alias("longest"))
        for c, _, limit in checks]))
    return stats.select(F.lit(table_name).alias("table_name"), rows.alias("r")) \
        .select("table_name", "r.*").where(F.col("violations") > 0)


def column_limit_violations(tables: list[tuple[str, DataFrame, dict[str, int], str | None]]) -> DataFrame:
    return _union([limit_violations(df, name, widths, price) for name, df, widths, price in tables])


def assert_within_limits(df: DataFrame, widths: dict[str, int], table_name: str) -> DataFrame:
    """Pass df through, failing the job on the first value wider than its column's width.

    The check rides along with the write of the table, so the data is read
    once; raise_error stops the task with the table and column named.
    """
    out = []
    for c in df.columns:
        col = F.col(c)
        if c in widths:
            msg = F.lit(f"{table_name}.{c} is wider than {widths[c]} characters: ")
            col = F.when(F.length(col) > widths[c], F.raise_error(F.concat(msg, col))).otherwise(col)
        out.append(col.alias(c))
    return df.select(*out)


REASON_NO_ORDER = "no_order"
REASON_NO_PRODUCT = "no_product"
REASON_NO_ORDER_DATE = "no_order_date"


def dropped_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Staged lines that yield no fact row, with the first reason that applies."""
    order_dates = orders.groupBy("order_id").agg(
        F.max(F.col("order_date").isNotNull()).alias("_has_date"))
    unknown = lines.select("product_id").distinct().join(
        products.select("product_id"), "product_id", "left_anti").withColumn("_unknown", F.lit(True))
    tagged = lines.join(order_dates, "order_id", "left").join(unknown, "product_id", "left")
    reason = (F.when(F.col("order_id").isNull() | F.col("_has_date").isNull(), F.lit(REASON_NO_ORDER))
              .when(F.col("product_id").isNull() | F.col("_unknown"), F.lit(REASON_NO_PRODUCT))
              .when(~F.col("_has_date"), F.lit(REASON_NO_ORDER_DATE)))
    return tagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "order_detail_id", "order_id", "product_id", "quantity", "reason")


AUDIT_REASONS = {
    REASON_NO_ORDER: "lines_without_order",
    REASON_NO_PRODUCT: "lines_without_product",
    REASON_NO_ORDER_DATE: "lines_without_order_date",
}


def load_audit(tables: dict[str, DataFrame], dropped: DataFrame) -> DataFrame:
    """Row count per table, and dropped staged lines per reason (zero included)."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("item"), "row_count") for name, df in tables.items()]
    per_reason = dropped.agg(*[F.count_if(F.col("reason") == reason).alias(item)
                               for reason, item in AUDIT_REASONS.items()])
    counts.append(per_reason.unpivot([], list(AUDIT_REASONS.values()), "item", "row_count"))
    return _union(counts)


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """order_detail_id values delivered more than once, with how many distinct versions."""
    versions = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("order_detail_id").agg(
        F.sum("_n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_versions"))
    return per_id.where(F.col("copies") > 1)
