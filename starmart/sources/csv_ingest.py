"""Loading landed CSV files into typed staging tables.

Each source is a CSV file (or a folder of CSV parts) with one header line.
Columns bind by position to the declared schema, whatever the header says.
Parsing fails the load on a value that is not of its column's type
(FAILFAST), and on a text wider than its declared width; every column is
written, so every value is parsed and checked before anything downstream
reads the table.

Quoting: '"' quotes a field and '""' inside quotes is a literal quote; an
unquoted empty field and \\N are NULL, while '""' is an empty string.
Quoted line breaks need multi_line=True, which reads each file in one task.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.operators.quality import assert_within_limits
from starmart.sources.warehouse import Warehouse

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "mode": "FAILFAST",
    # Blanks around a value are data: never trim them.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def source_path(landing_root: str, spec: S.TableSpec) -> str:
    """Where a source lands under the landing root, by its file name."""
    return f"{landing_root.rstrip('/')}/{spec.source_file}"


def read_csv_source(spark: SparkSession, path: str, spec: S.TableSpec,
                    multi_line: bool = False) -> DataFrame:
    """Read one landed CSV source with its declared schema, columns by position.

    Prices parse straight into the staging NUMERIC (scale 0), which rounds
    halves away from zero.
    """
    reader = spark.read.schema(spec.schema).options(**CSV_OPTIONS)
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def ingest_source(spark: SparkSession, path: str, spec: S.TableSpec, warehouse: Warehouse,
                  multi_line: bool = False) -> DataFrame:
    """Load one source into its staging table (replacing it) and return the table."""
    df = assert_within_limits(read_csv_source(spark, path, spec, multi_line), spec.widths, spec.name)
    return warehouse.save(spec.name, df)


def stage_sources(spark: SparkSession, landing_root: str, warehouse: Warehouse,
                  multi_line: bool = False, parallel: int = 4) -> DataFrame:
    """Load all eight sources into staging and report the rows each received.

    The loads are independent, so up to parallel of them run at once (Spark
    runs jobs from several threads side by side); every load has finished,
    or the first failure has been raised, before this returns.
    """
    warehouse.ensure()

    def load(spec: S.TableSpec) -> DataFrame:
        return ingest_source(spark, source_path(landing_root, spec), spec, warehouse, multi_line)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        staged = list(pool.map(load, S.STAGING))
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(spec.name).alias("table_name"), "row_count")
              for spec, df in zip(S.STAGING, staged)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
