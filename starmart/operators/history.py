"""Dimension history: type 0 extension, type 1 upsert, type 2 versions and lookups.

Parquet tables have no MERGE, so every operator returns the new state of a
dimension as a DataFrame; the caller writes it to a new location and never
overwrites a table it is still reading.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions.calendar import calendar_date, wall_clock_micros
from starmart.operators import sequence as SQ
from starmart.operators.dimensions import with_date_attributes
from starmart.sources.tables import bounded_broadcast, materialize

# Time given to a staged row when it opens a change log.
HISTORY_START = "2019-01-01 00:00:00"
# A row is compared with this many versions of its key before the history is cut into spans.
MANY_VERSIONS = 32


# Type 0 --------------------------------------------------------------------

def extend_date_dimension(existing: DataFrame, orders: DataFrame,
                          ts_col: str = "order_date") -> DataFrame:
    """Keep every existing row and id; append unseen calendar dates with the next ids.

    New dates are numbered after the current maximum id in ascending order,
    a NULL date last. Running it again with the same orders adds nothing.
    The new dates are bounded by the calendar, so numbering them in one task
    is cheap.
    """
    incoming = orders.select(calendar_date(F.col(ts_col)).alias("full_date")).distinct()
    seen = existing.select("full_date")
    new = incoming.join(seen, incoming["full_date"].eqNullSafe(seen["full_date"]), "left_anti")
    top = existing.agg(F.coalesce(F.max("order_date_id"), F.lit(0))).scalar()
    numbered = new.withColumn(
        "order_date_id",
        (top + F.row_number().over(Window.orderBy(F.asc_nulls_last("full_date")))).cast("bigint"))
    return existing.select(*S.DIM_ORDER_DATE.names).unionByName(
        with_date_attributes(numbered).select(*S.DIM_ORDER_DATE.names))


def extend_time_dimension(existing: DataFrame, orders: DataFrame,
                          ts_col: str = "order_date") -> DataFrame:
    """Type 0 for the time of day: unseen times get the next ids in ascending order."""
    from starmart.operators.dimensions import time_rows

    incoming = time_rows(orders, ts_col)
    new = incoming.join(existing.select("full_time"), "full_time", "left_anti")
    top = existing.agg(F.coalesce(F.max("order_time_id"), F.lit(0))).scalar()
    numbered = SQ.row_numbers(new, [F.col("full_time")], "_rn")
    numbered = numbered.withColumn("order_time_id", (top + F.col("_rn")).cast("bigint"))
    return existing.select(*S.DIM_ORDER_TIME.names).unionByName(
        numbered.select(*S.DIM_ORDER_TIME.names))


# Type 1 --------------------------------------------------------------------

def latest_changes(changes: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """The latest change per key: greatest changed_at, then greatest change_id.

    An aggregate (max_by) rather than a window, so a key with very many
    changes is reduced partially before the shuffle.
    """
    order = F.struct(F.col("changed_at"), F.col("change_id"))
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*attrs), order).alias("_s"))
    return latest.select(key, *[F.col("_s." + a).alias(a) for a in attrs])


def upsert_latest(dim: DataFrame, changes: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Type 1: the latest change overwrites every attribute (NULLs included); new keys are added."""
    latest = latest_changes(changes, key, attrs).withColumn("_changed", F.lit(True))
    d = dim.select(key, *attrs)
    joined = d.alias("d").join(latest.alias("c"), key, "full_outer")
    pick = [F.when(F.col("c._changed"), F.col("c." + a)).otherwise(F.col("d." + a)).alias(a)
            for a in attrs]
    return joined.select(key, *pick)


# Type 2 --------------------------------------------------------------------

def _differs(attrs: list[str], prefix: str) -> Column:
    checks = [~F.col(a).eqNullSafe(F.col(prefix + a)) for a in attrs]
    return reduce(lambda x, y: x | y, checks)


def change_log(base: DataFrame | None, changes: DataFrame, key: str, attrs: list[str],
               start: str = HISTORY_START) -> DataFrame:
    """The states of each key: its staged row (as of start) and its changes, repeats once."""
    log = changes.select(key, "changed_at", F.lit(1).alias("_src"), "change_id", *attrs)
    if base is not None:
        log = log.unionByName(base.select(
            key, F.lit(start).cast("timestamp_ntz").alias("changed_at"), F.lit(0).alias("_src"),
            F.lit(None).cast("bigint").alias("change_id"), *attrs))
    return log.distinct()


def version_history(base: DataFrame, changes: DataFrame, key: str, attrs: list[str],
                    start: str = HISTORY_START) -> DataFrame:
    """Type 2 versions with [valid_from, valid_to) from a staged state and a change feed."""
    return versions(change_log(base, changes, key, attrs, start), key, attrs)


def versions(log: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Type 2 versions of a change log.

    A key's log is ordered by (changed_at, change_id); its staged row sorts
    first on a tie. A log row opens a version when any attribute differs from
    the previous log row (NULL equal to NULL). The log is put in order once and
    scanned block-wise, so one key with a long history does not hold up one
    task. Rows without a key have no versions.
    """
    order = [F.col(key), wall_clock_micros(F.col("changed_at")), F.col("_src"), F.coalesce(F.col("change_id"), F.lit(0))]
    prev = SQ.previous_values(log.where(F.col(key).isNotNull()), order, [key, *attrs], prefix="_p_", keep_blocks=True)
    opens = F.col("_p_" + key).isNull() | (F.col("_p_" + key) != F.col(key)) | _differs(attrs, "_p_")
    own = Window.partitionBy(SQ.BLOCK, key).orderBy(*order[1:])
    starts = materialize(prev.where(opens).select(
        SQ.BLOCK, key, "changed_at", *attrs, F.row_number().over(own).alias("_at"),
        F.lead(F.struct("changed_at")).over(own).alias("_next")))
    # A key can go on from block to block: its versions so far, and the start after each block.
    ends = starts.groupBy(SQ.BLOCK).agg(F.min(F.struct(key, "_at", "changed_at")).alias("_first"),
                                        F.max(F.struct(key, "_at")).alias("_last"))
    blocks, same_key = Window.orderBy(SQ.BLOCK), Window.partitionBy(f"_last.{key}").orderBy(SQ.BLOCK)
    ends = ends.withColumn("_so_far", F.struct(F.col(f"_last.{key}").alias(key), F.sum("_last._at").over(same_key).alias("n")))
    carry = ends.select(SQ.BLOCK, F.lag("_so_far").over(blocks).alias("_before"), F.lead("_first").over(blocks).alias("_after"))
    later = F.when(F.col(f"_after.{key}") == F.col(key), F.col("_after.changed_at"))
    earlier = F.when(F.col(f"_before.{key}") == F.col(key), F.col("_before.n")).otherwise(0)
    out = starts.join(F.broadcast(carry), SQ.BLOCK).withColumn(
        "valid_to", F.when(F.col("_next").isNotNull(), F.col("_next.changed_at")).otherwise(later))
    return out.select(key, (F.col("_at") + earlier).cast("bigint").alias("version"), F.col("changed_at").alias("valid_from"),
                      "valid_to", F.col("valid_to").isNull().alias("is_current"), *attrs)


def with_spans(rows: DataFrame, history: DataFrame, key: str, ts_col: str,
               many: int = MANY_VERSIONS) -> tuple[DataFrame, DataFrame]:
    """rows and history with _span, such that a row's version in force has the row's span too.

    The history of a key with more than `many` versions is cut into as many equal spans
    of time as it has versions, and a version is listed in each span that it touches: at
    most twice as many rows. So neither the versions that a row is compared with nor the
    rows that share a join key grow with the history. Other keys have one span.
    """
    at = wall_clock_micros
    cut = history.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min(at(F.col("valid_from"))).alias("_first"),
                                   F.max(at(F.col("valid_from"))).alias("_last")).where(F.col("_n") > many)
    cut = bounded_broadcast(materialize(cut.select(
        F.col(key).alias("_ck"), "_n", "_first", F.expr("greatest(1, (_last - _first) DIV _n)").alias("_width"))))

    def span(ts: Column) -> Column:
        return F.least(F.floor((at(ts) - F.col("_first")) / F.col("_width")), F.col("_n"))

    placed = rows.join(cut, F.col(key) == F.col("_ck"), "left").withColumn("_span", F.coalesce(span(F.col(ts_col)), F.lit(0)))
    until = F.coalesce(span(F.col("valid_to")), F.col("_n"))
    touched = F.when(F.col("_n").isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(F.sequence(span(F.col("valid_from")), until))
    listed = history.join(cut, F.col(key) == F.col("_ck"), "left").withColumn("_span", F.explode(touched))
    own = ["_ck", "_n", "_first", "_width"]
    return placed.drop(*own), listed.drop(*own)


def in_force(rows: DataFrame, history: DataFrame, key: str, ts_col: str, keep_unmatched: bool,
             take: list[str]) -> DataFrame:
    """Attach to each row the version of its key in force at ts_col, as _h_<column>.

    valid_from <= ts < valid_to, an open valid_to counting as unbounded. An
    equi-join on the key and a span of time, with the interval as join condition.
    """
    rows, history = with_spans(rows, history.select(key, "valid_from", "valid_to", *take), key, ts_col)
    h = history.select(F.col(key).alias("_hk"), F.col("_span").alias("_hs"), F.col("valid_from").alias("_vf"),
                       F.col("valid_to").alias("_vt"), *[F.col(c).alias("_h_" + c) for c in take])
    cond = ((F.col(key) == F.col("_hk")) & (F.col("_span") == F.col("_hs")) & (F.col("_vf") <= F.col(ts_col))
            & (F.col("_vt").isNull() | (F.col(ts_col) < F.col("_vt"))))
    joined = rows.join(h, cond, "left" if keep_unmatched else "inner")
    return joined.drop("_hk", "_hs", "_vf", "_vt", "_span")


def in_force_by_scan(rows: DataFrame, history: DataFrame, key: str, ts_col: str, take: list[str]) -> DataFrame:
    """As in_force with keep_unmatched, for keys with many versions and many rows.

    in_force lists the versions of such keys once per span of time. Here versions and rows
    stand in one ordering by key and time, and a single scan hands each row the
    version before it, across block borders too. Rows without a key or time have no
    version and stay out of the scan.
    """
    placed = F.col(key).isNotNull() & F.col(ts_col).isNotNull()
    version = F.struct(F.col(key).alias("key"), "valid_to", *take)
    versions_ = history.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), wall_clock_micros(F.col("valid_from")).alias("_at"), F.lit(0).alias("_kind"),
        F.col("version").alias("_tie"), version.alias("_version"))
    looked_up = rows.where(placed).select(
        F.col(key).alias("_key"), wall_clock_micros(F.col(ts_col)).alias("_at"), F.lit(1).alias("_kind"),
        F.xxhash64(*rows.columns).alias("_tie"), F.struct(*rows.columns).alias("_row"))
    log = looked_up.unionByName(versions_, allowMissingColumns=True)
    found = SQ.last_known(log, [F.col(c) for c in ("_key", "_at", "_kind", "_tie")], "_version", "_found")
    in_time = F.col("_found.valid_to").isNull() | (F.col(f"_row.{ts_col}") < F.col("_found.valid_to"))
    held = F.when((F.col("_found.key") == F.col("_key")) & in_time, F.col("_found"))
    out = found.where("_kind = 1").select("_row.*", *[held[c].alias("_h_" + c) for c in take])
    return out.unionByName(rows.where(~placed), allowMissingColumns=True)


def with_versions(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
                  suppliers: DataFrame) -> DataFrame:
    """Lines with their order's columns and customer_version, product_version, supplier_id and supplier_version at order_date.

    The customer's version is looked up once per order, of which there are far fewer than
    lines. The supplier is that of the product version. Where no version is in force
    the number is null and the row stays.
    """
    orders = in_force(orders, customers, "customer_id", "order_date", True, ["version"])
    rows = lines.join(orders.withColumnRenamed("_h_version", "customer_version"), "order_id")
    rows = in_force(rows, products, "product_id", "order_date", True, ["version", "supplier_id"])
    rows = rows.withColumnsRenamed({"_h_version": "product_version", "_h_supplier_id": "supplier_id"})
    rows = in_force(rows, suppliers, "supplier_id", "order_date", True, ["version"])
    return rows.select("order_detail_id", "order_id", "order_date", "quantity", "customer_id", "customer_version",
                       "product_id", "product_version", "supplier_id", F.col("_h_version").alias("supplier_version"))


def price_changes(history: DataFrame, key: str = "product_id") -> DataFrame:
    """Versions whose price differs from the previous version's (NULL equal to NULL)."""
    prev = history.select(key, (F.col("version") + 1).alias("version"),
                          F.col("price").alias("old_price"))
    joined = history.join(prev, [key, "version"])
    changed = joined.where(~F.col("price").eqNullSafe(F.col("old_price")))
    pct = F.when(F.col("old_price") == 0, F.lit(None)).otherwise(
        (F.col("price") - F.col("old_price")).cast("double") / F.col("old_price").cast("double"))
    return changed.select(key, "version", F.col("valid_from").alias("changed_at"),
                          F.col("old_price").cast(S.MONEY), F.col("price").cast(S.MONEY).alias("new_price"),
                          pct.alias("change_pct"))
