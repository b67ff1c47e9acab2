"""Run one report from the command line.

    python -m rentscope REPORT DATA_DIR [--out FOLDER] [--show N]

Runs ``rentscope.jobs.REPORT`` over the raw tables in ``DATA_DIR`` with the
active Spark configuration (``spark-submit`` options or ``spark-defaults``),
then writes the result as Parquet to ``FOLDER`` or prints its first rows.

Tables can be published once and analysed from there, by city and snapshot:

    python -m rentscope publish_partitioned_tables DATA_DIR --database NAME --location FOLDER
    python -m rentscope priciest_neighbourhoods --database NAME [--city CITY] [--snapshot DATE]

``stored_market_reports`` runs all analyses, separately for every city and snapshot.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from rentscope import jobs
from rentscope.plans import flows, stored_reports


def reports() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    )


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m rentscope", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=reports())
    parser.add_argument("data_dir", nargs="?", help="folder of raw tables; without it, published tables are read")
    parser.add_argument("--database", help="database of the published tables")
    parser.add_argument("--location", help="folder to publish tables to")
    parser.add_argument("--city", help="read only this city's published partitions")
    parser.add_argument("--snapshot", help="read only this snapshot's published partitions (yyyy-mm-dd)")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args()
    if args.data_dir is None and not (args.database and args.report in (*flows.ANALYSES, "stored_market_reports")):
        parser.error("give DATA_DIR, or --database and a market analysis")
    if args.data_dir is not None and (args.city or args.snapshot):
        parser.error("--city and --snapshot choose partitions of published tables; leave out DATA_DIR")
    spark = SparkSession.builder.appName(f"rentscope {args.report}").getOrCreate()
    if args.data_dir is None and args.report == "stored_market_reports":
        result = stored_reports.market_reports(spark, args.database, city=args.city, snapshot_date=args.snapshot)
    elif args.data_dir is None:
        result = flows.stored_analysis(
            spark, args.report, args.database, city=args.city, snapshot_date=args.snapshot
        )
    elif args.report in ("publish_partitioned_tables", "stored_market_reports"):
        result = getattr(jobs, args.report)(spark, args.data_dir, args.location, args.database)
    else:
        result = getattr(jobs, args.report)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
