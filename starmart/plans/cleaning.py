"""Cleaning staged tables before the star is built, with a log of every changed value.

Rows delivered twice become one. Texts get one Unicode form and single spaces, and
empty ones become NULL. Countries get one spelling over customers and suppliers, so that
reports per country no longer split a country in several rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S
from starmart.functions.text import clean_text
from starmart.plans.warehouse import build_star
from starmart.sources.staging import Staging
from starmart.sources.tables import materialize
from starmart.sources.warehouse import Warehouse

LOG = "cleaning_log"


def _texts(spec: S.TableSpec) -> list[str]:
    return [name for name, kind in spec.columns if isinstance(kind, T.StringType)]


def common_spellings(countries: DataFrame) -> DataFrame:
    """(spelling, country): of the values of country equal in lower case, the most frequent; ties go to the smallest."""
    counted = countries.where("country IS NOT NULL").groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(F.lower("country").alias("spelling")).agg(
        F.min_by("country", F.struct(-F.col("n"), F.col("country"))).alias("country"))


def clean_tables(staging: Staging) -> dict[str, DataFrame]:
    """Each staging table's distinct rows, cleaned, with the texts as staged in a struct _raw."""
    cleaned = {}
    for spec in S.STAGING:
        rows, texts = staging.table(spec.name).distinct(), _texts(spec)
        if texts:
            rows = materialize(rows.withColumn("_raw", F.struct(*texts)).withColumns({c: clean_text(F.col(c)) for c in texts}))
        cleaned[spec.name] = rows
    with_country = [spec.name for spec in S.STAGING if "country" in spec.names]
    spellings = materialize(common_spellings(reduce(DataFrame.unionByName, [cleaned[t].select("country") for t in with_country])))
    for table in with_country:
        rows = cleaned[table].withColumn("spelling", F.lower("country")).drop("country").join(spellings, "spelling", "left")
        cleaned[table] = rows.select(*S.STAGING_BY_NAME[table].names, "_raw")
    return cleaned


def changed_values(table: DataFrame, spec: S.TableSpec) -> DataFrame:
    """One row per text of a cleaned table that differs from the staged one."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_raw")[c].alias("raw_value"), F.col(c).alias("clean_value"))
                       for c in _texts(spec)])
    return table.select(F.lit(spec.name).alias("table_name"), F.col(spec.names[0]).alias("row_id"), F.explode(values).alias("_v")) \
        .where("NOT _v.raw_value <=> _v.clean_value").select("table_name", "row_id", "_v.*")


def cleaned_refresh(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Write the cleaned tables, the star built from them and the log; return the log.

    Every table is replaced, so a rerun leaves the same tables. Cleaning what is clean
    changes nothing.
    """
    warehouse.ensure()
    cleaned = clean_tables(staging)
    stored = {spec.name: warehouse.save(f"cleaned_{spec.name}", cleaned[spec.name].select(*spec.names)) for spec in S.STAGING}
    build_star(Staging.from_tables(stored), warehouse)
    return warehouse.save(LOG, reduce(DataFrame.unionByName, [
        changed_values(cleaned[spec.name], spec) for spec in S.STAGING if _texts(spec)]))
