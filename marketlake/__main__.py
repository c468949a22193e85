"""Command line: run lake stages and reports.

    python -m marketlake land      --source DIR --lake ROOT
    python -m marketlake clean     --lake ROOT
    python -m marketlake register  --lake ROOT [--database NAME]
    python -m marketlake publish   --lake ROOT [--refined URI] [--buckets N]
    python -m marketlake all       --source DIR --lake ROOT
    python -m marketlake report    NAME --source DIR [--out URI] [--show N]
    python -m marketlake list

Under spark-submit the cluster decides the master; ``--master`` sets it for local runs.
"""

from __future__ import annotations

import argparse
import sys

from marketlake.plans import analytics, baskets, demand, lake, models, nearby, quality, reports, statistics, timelines
from marketlake.sources.tables import TrustedTables

REPORT_MODULES = (reports, analytics, timelines, nearby, baskets, demand, quality, statistics, models)


def report_functions() -> dict:
    """Every ``run_<name>(spark, source_dir)`` query of the report modules, by name."""
    out = {}
    for module in REPORT_MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                out[attr[4:]] = getattr(module, attr)
    return out


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="marketlake", description=__doc__.split("\n")[0])
    p.add_argument("--master", default=None)
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("land", "all", "clean", "register", "publish"):
        s = sub.add_parser(name)
        if name in ("land", "all"):
            s.add_argument("--source", required=True)
        s.add_argument("--lake", required=True)
        s.add_argument("--database", default="marketlake_trusted")
        s.add_argument("--refined", default=None)
        s.add_argument(
            "--buckets",
            type=int,
            default=0,
            help="bucket the order tables by order_id into N buckets before publishing",
        )
    r = sub.add_parser("report")
    r.add_argument("name")
    r.add_argument("--source", required=True)
    r.add_argument("--out", default=None)
    r.add_argument("--show", type=int, default=20)
    sub.add_parser("list")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(report_functions())))
        return 0
    from marketlake.session import build_session

    spark = build_session("marketlake", master=args.master)
    if args.command == "report":
        fn = report_functions().get(args.name)
        if fn is None:
            print(f"unknown report {args.name!r}; see 'list'", file=sys.stderr)
            return 2
        df = fn(spark, args.source)
        if args.out:
            df.write.mode("overwrite").option("compression", "snappy").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0
    paths = lake.LakePaths(args.lake.rstrip("/"))
    if args.command in ("land", "all"):
        lake.land_raw_zone(spark, lake.source_tables(spark, args.source), paths).show()
        lake.enforce_raw_zone_gate(
            lake.raw_zone_gate(lake.raw_zone_stats(spark, lake.landed_file_inventory(spark, paths.raw)))
        )
    if args.command in ("clean", "all"):
        lake.clean_raw_zone(spark, paths).show()
    if args.command in ("register", "all"):
        lake.register_trusted_tables(spark, paths, args.database).show()
    if args.command in ("publish", "all"):
        refined = args.refined or paths.refined
        if args.buckets > 0:
            lake.bucket_order_tables(spark, paths, args.buckets, args.database).show()
            trusted = lake.order_bucketed_tables(spark, paths, args.database)
        else:
            trusted = TrustedTables.from_zone(spark, paths.trusted)
        lake.publish_reports(spark, trusted, refined).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
