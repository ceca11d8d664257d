"""Loading landed CSV files although some of their rows are bad.

csv_ingest stops a load at the first bad value. Here the good rows reach staging, and
each bad row is kept as it stands in its file, with the reason and the file's name, so
that its owner can mend and resend it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.sources.csv_ingest import CSV_OPTIONS, source_path
from starmart.sources.warehouse import Warehouse

REJECTS = "load_rejects"


def read_judged(spark: SparkSession, path: str, spec: S.TableSpec, multi_line: bool = False) -> DataFrame:
    """Each record of a CSV source: row_key, reason, row_text, source_file, and row, its typed values.

    reason is NULL for a good row. Otherwise it is the first of: 'fields', a wrong number
    of fields; 'type', a value that isn't of its column's type; 'width', a text wider than
    its column. multi_line allows quoted line breaks, and reads each file in one task.
    """
    tolerant = CSV_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad"}
    # Read as one column, every longer record counts as malformed, and comes with its whole text.
    records = (spark.read.schema("_key string, _bad string").options(**tolerant)
               .options(columnPruning="false", multiLine=str(multi_line).lower()).csv(path))
    records = records.select(F.col("_key").alias("row_key"), F.coalesce("_bad", "_key").alias("row_text"),
                             F.input_file_name().alias("source_file"))
    typed = ", ".join(f"`{n}` {t.simpleString()}" for n, t in spec.columns)
    untyped = ", ".join(f"`{n}` string" for n in spec.names)
    parsed = records.withColumns({
        "_fields": F.from_csv("row_text", f"{untyped}, _bad string", tolerant)["_bad"],
        "_typed": F.from_csv("row_text", f"{typed}, _bad string", tolerant)})
    too_wide = reduce(lambda a, b: a | b, [F.length(f"_typed.{c}") > w for c, w in spec.widths.items()], F.lit(False))
    reason = (F.when(F.col("_fields").isNotNull(), "fields").when(F.col("_typed._bad").isNotNull(), "type")
              .when(too_wide, "width"))
    return parsed.select("row_key", reason.alias("reason"), "row_text", "source_file",
                         F.struct(*[F.col(f"_typed.{c}") for c in spec.names]).alias("row"))


def load_with_rejects(spark: SparkSession, landing_root: str, warehouse: Warehouse, multi_line: bool = False) -> DataFrame:
    """Load the eight sources' good rows into staging; store and return the rejected ones.

    Both replace what an earlier load left. Each source is read twice, for its good and
    for its rejected rows, rather than stored in between.
    """
    warehouse.ensure()
    rejected = []
    for spec in S.STAGING:
        judged = read_judged(spark, source_path(landing_root, spec), spec, multi_line)
        warehouse.save(spec.name, judged.where("reason IS NULL").select("row.*"))
        rejected.append(judged.where("reason IS NOT NULL").select(
            F.lit(spec.name).alias("table_name"), "row_key", "reason", "row_text", "source_file"))
    return warehouse.save(REJECTS, reduce(DataFrame.unionByName, rejected))
