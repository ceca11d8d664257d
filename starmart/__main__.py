"""Command line: run the warehouse refresh, or any job, with spark-submit or python -m.

    python -m starmart refresh LANDING_DIR NAMESPACE [--location PATH] [--multi-line]
    python -m starmart job NAME SOURCE_DIR [--show N] [--out PATH]
    python -m starmart charts NAMESPACE [--show N]
    python -m starmart list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from starmart.plans import dashboard, jobs
from starmart.plans.warehouse import refresh
from starmart.sources.warehouse import Warehouse


def _jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="load landed CSV sources and rebuild the star")
    r.add_argument("landing")
    r.add_argument("namespace")
    r.add_argument("--location")
    r.add_argument("--multi-line", action="store_true")
    j = sub.add_parser("job", help="run one job over a folder of landed Parquet tables")
    j.add_argument("name")
    j.add_argument("source_dir")
    j.add_argument("--show", type=int, default=20)
    j.add_argument("--out", help="write the result as Parquet here instead of showing it")
    c = sub.add_parser("charts", help="show the dashboard charts of a refreshed namespace")
    c.add_argument("namespace")
    c.add_argument("--show", type=int, default=20)
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_jobs())))
        return
    spark = (SparkSession.builder.appName(f"starmart-{args.command}")
             .config("spark.ui.enabled", "false").getOrCreate())
    if args.command == "refresh":
        wh = Warehouse(spark, args.namespace, args.location)
        fact = refresh(spark, args.landing, wh, args.multi_line)
        print(f"{wh.namespace}.fact_order_details: {fact.count()} rows")
    elif args.command == "job":
        df = _jobs()[args.name](spark, args.source_dir)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    else:
        for name, df in dashboard.charts(Warehouse(spark, args.namespace)).items():
            print(name)
            df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
