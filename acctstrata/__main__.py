"""Command line: run the ingest or the whole report pack over a landing folder or CSV files.

    python -m acctstrata ingest --landing /data/landing --out /data/out
    python -m acctstrata pack --landing /data/landing --out /data/out --as-of 2026-02-03
    python -m acctstrata pack --csv /data/csv --out /data/out --open O,Open --personal P,Personal

On a cluster, submit this module with ``spark-submit``; the session comes from the
submit settings.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from dataclasses import replace

from pyspark.sql import SparkSession

from acctstrata.config import DEFAULT_CONFIG
from acctstrata.plans.pack import run_csv_pack, run_ingest, run_report_pack
from acctstrata.sources.sinks import read_report


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="acctstrata")
    parser.add_argument("command", choices=("ingest", "pack"))
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing", help="folder with od_extract, od_extract_alt, extract_files")
    source.add_argument("--csv", help="folder with the clients' CSV files (pack only)")
    parser.add_argument("--out", required=True, help="output folder; every run adds a folder of its own")
    parser.add_argument("--as-of", help="run date for the manifest, yyyy-mm-dd (default: today)")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--only", help="outputs to write, with commas between (default: all)")
    for name in ("open", "personal", "business"):
        codes = getattr(DEFAULT_CONFIG, f"{name}_codes")
        parser.add_argument(f"--{name}", default=",".join(codes), help=f"codes that mean {name}, with commas between")
    args = parser.parse_args(argv)
    if args.csv and args.command == "ingest":
        parser.error("--csv works with pack")

    spark = SparkSession.builder.appName(f"acctstrata-{args.command}").getOrCreate()
    config = replace(DEFAULT_CONFIG, **{f"{n}_codes": tuple(getattr(args, n).split(",")) for n in ("open", "personal", "business")})
    if args.command == "ingest":
        run, failing = run_ingest(spark, args.landing, args.out, config)
        print(run)
    else:
        as_of = dt.date.fromisoformat(args.as_of) if args.as_of else None
        pack, folder = (run_csv_pack, args.csv) if args.csv else (run_report_pack, args.landing)
        names = args.only and {"delivery_validation", *args.only.split(",")}
        paths = pack(spark, folder, args.out, config, as_of=as_of, fmt=args.format, names=names)
        for name, path in sorted(paths.items()):
            print(f"{name}\t{path}")
        if not args.csv:
            return 0
        failing = read_report(spark, paths["delivery_validation"], args.format).where("not cast(passes as boolean)")
    code = 0
    for r in failing.toLocalIterator():
        print(f"{r['source_file']}: missing {r['missing']}, doubled {r['doubled']}", file=sys.stderr)
        code = 1
    return code


if __name__ == "__main__":
    sys.exit(main())
