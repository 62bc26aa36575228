"""Command line: run the offer, the roster, or the file-to-file job.

    python -m plazas offer  --tables /data/2019 --out /out/2019/offer
    python -m plazas roster --tables /data/2019 --out /out/2019/roster [--built-offer]
    python -m plazas files  --input log_cupo=/raw/log.csv ... --out /out/2019

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are whatever ``spark-submit`` or the environment provides.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from plazas.plans import files
from plazas.plans import roster as roster_plan
from plazas.sources.tables import INPUT_TABLES, TableFolder

OPTIONAL_TABLE = "oferta_test"


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m plazas", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    offer = sub.add_parser("offer", help="build and write the course offer")
    offer.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    offer.add_argument("--out", required=True, help="output folder (overwritten)")
    roster = sub.add_parser("roster", help="build and write the guaranteed roster")
    roster.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    roster.add_argument("--out", required=True, help="output folder (overwritten)")
    roster.add_argument("--built-offer", action="store_true",
                        help="use the offer built from the declarations instead of oferta_test")
    run = sub.add_parser("files", help="run offer then roster from delimited extracts")
    run.add_argument("--input", action="append", default=[], metavar="TABLE=PATH",
                     help=f"one per table: {', '.join(INPUT_TABLES)}; without {OPTIONAL_TABLE} "
                          "the roster uses the offer that the run builds")
    run.add_argument("--out", required=True, help="output folder (offer/ and roster/ inside)")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(level=logging.INFO)
    spark = spark or SparkSession.builder.appName("plazas").getOrCreate()
    if args.command == "offer":
        files.run_offer(spark, args.tables, args.out)
    elif args.command == "roster":
        offer = roster_plan.materialised_offer(TableFolder(spark, args.tables)) if args.built_offer else None
        files.run_roster(spark, args.tables, args.out, offer=offer)
    else:
        inputs = dict(item.split("=", 1) for item in args.input)
        missing = [t for t in INPUT_TABLES if t not in inputs and t != OPTIONAL_TABLE]
        if missing:
            raise SystemExit(f"missing --input for: {', '.join(missing)}")
        for row in files.run_files(spark, inputs, args.out).collect():
            logging.getLogger("plazas").info("%s: %d rows", row["step"], row["n_rows"])
    return 0


if __name__ == "__main__":
    sys.exit(main())
