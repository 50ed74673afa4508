"""Command line: run the load or a report against a folder of input tables.

    python -m tierlake refresh --input /data/taxi --bronze bronze.yellow_trips --silver silver.yellow_trips
    python -m tierlake report monthly_total_average --input /data/taxi [--output /out/monthly]
    python -m tierlake report monthly_total_average --silver silver.yellow_trips
    python -m tierlake reports
    python -m tierlake fetch --source https://files.example/trips --landing /data/landing --fleet yellow_tripdata --from 2023-01 --to 2023-05
    python -m tierlake ingest --landing /data/landing/yellow_tripdata --bronze /lake/bronze --checkpoint /lake/_checkpoints/bronze [--interval "5 minutes"]

``refresh`` rebuilds bronze from the landed yellow trips and silver from the
stored bronze table. ``fetch`` copies a fleet's monthly files that aren't there
yet into the landing area. ``ingest`` appends newly landed files to a bronze
folder, each file once, as a scheduled run or, with ``--interval``, as a
continuously running stream. ``report`` runs one report and shows it, or writes it as
Parquet with ``--output``. The session comes from the environment
(``spark-submit`` settings or a local master).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tierlake.plans import analytics, curation, fleets, landed, layers, operations, reports, summaries, trips
from tierlake.sources import landing

REPORT_MODULES = (reports, curation, landed, fleets, analytics, operations, summaries)


def _reports() -> dict:
    found = {}
    for module in REPORT_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "root") and fn.__annotations__.get("return") == "DataFrame":
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tierlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="land -> bronze -> silver")
    source = r.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder with yellow_trips.parquet")
    source.add_argument("--landing", help="a fleet's landing folder (year=/month= inside); schemas may differ by file")
    r.add_argument("--bronze", required=True, help="bronze table name, e.g. bronze.yellow_trips")
    r.add_argument("--silver", required=True, help="silver table name, e.g. silver.yellow_trips")
    q = sub.add_parser("report", help="run one report")
    q.add_argument("name")
    q.add_argument("--input", default="", help="folder of input tables; a report of silver trips alone doesn't need it with --silver")
    q.add_argument("--silver", help="read silver trips from this table instead of deriving them from landed rows")
    q.add_argument("--output", help="write the result here as Parquet instead of showing it")
    sub.add_parser("reports", help="list the reports")
    f = sub.add_parser("fetch", help="copy a publisher's monthly files to the landing area")
    f.add_argument("--source", required=True, help="folder, filesystem URI or HTTP(S) address that holds the files")
    f.add_argument("--landing", required=True, help="landing area; a folder per fleet is made in it")
    f.add_argument("--fleet", default="yellow_tripdata", help="start of the file names")
    f.add_argument("--from", dest="first", required=True, help="first month, YYYY-MM")
    f.add_argument("--to", dest="last", required=True, help="last month, YYYY-MM")
    g = sub.add_parser("ingest", help="append newly landed files to bronze")
    g.add_argument("--landing", required=True, help="a fleet's landing folder (year=/month= inside)")
    g.add_argument("--bronze", required=True, help="bronze folder the file sink writes")
    g.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    g.add_argument("--drifted", action="store_true", help="take files of any schema; keep to this for a bronze folder")
    g.add_argument("--interval", help="keep running, checking for files at this pace")
    args = parser.parse_args(argv)

    if args.command == "reports":
        print("\n".join(sorted(_reports())))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tierlake-{args.command}").getOrCreate()
    if args.command == "fetch":
        manifest = landing.monthly_manifest(spark, args.fleet, args.first, args.last)
        landing.run_fetch(manifest, args.source, args.landing, unsized=True).orderBy("file_name").show(1000, truncate=False)
        return 0
    if args.command == "ingest":
        from tierlake.streaming import files

        if args.drifted:
            query = files.ingest_drifted(spark, args.landing, args.bronze, args.checkpoint, interval=args.interval)
        else:
            stream = files.landed_stream(spark, args.landing, files.landed_schema(spark, args.landing))
            query = files.ingest_bronze(stream, args.bronze, args.checkpoint, interval=args.interval)
        if args.interval:
            query.awaitTermination()
        return 0
    if args.command == "refresh":
        if args.landing:
            landed_rows = landing.read_landing(spark, args.landing, trips.TRIP_SCHEMA, required=trips.REQUIRED_COLUMNS)
        else:
            landed_rows = trips.landed_yellow(spark, args.input)
        stored = layers.refresh(landed_rows, args.bronze, args.silver)
        print(f"silver {args.silver}: {stored.count()} rows")
    else:
        known = _reports()
        if args.name not in known:
            print(f"unknown report {args.name!r}; see `python -m tierlake reports`", file=sys.stderr)
            return 2
        options = {"silver_table": args.silver} if args.silver else {}
        if not options.keys() <= inspect.signature(known[args.name]).parameters.keys():
            print(f"report {args.name!r} doesn't read silver trips", file=sys.stderr)
            return 2
        df = known[args.name](spark, args.input, **options)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
