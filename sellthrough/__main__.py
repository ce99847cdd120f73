"""Command line: load an input folder into a fact table, reconcile it, or run a report.

    python -m sellthrough load INPUT TARGET [--replace] [--sum-groups]
    python -m sellthrough reconcile INPUT TARGET REPORT
    python -m sellthrough workbooks WORKBOOKS LOOKUPS TARGET

INPUT holds the decoded tables (``sheet_rows``, ``typology_channels``,
``value_remaps`` ... as Parquet); WORKBOOKS holds ``.xlsx`` files and LOOKUPS
the lookup tables.  Staging goes below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import logging

from sellthrough.plans import cells, fact
from sellthrough.session import build_session
from sellthrough.sources.tables import Inputs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="sellthrough")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load every workbook of INPUT into TARGET")
    load.add_argument("input")
    load.add_argument("target")
    load.add_argument("--replace", action="store_true", help="replace workbooks instead of appending")
    load.add_argument("--sum-groups", action="store_true",
                      help="purchase groups sharing a key add up instead of averaging")
    rec = sub.add_parser("reconcile", help="load, then reconcile purchases and write REPORT")
    rec.add_argument("input")
    rec.add_argument("target")
    rec.add_argument("report")
    books = sub.add_parser("workbooks", help="load a folder of .xlsx workbooks")
    books.add_argument("workbooks")
    books.add_argument("lookups")
    books.add_argument("target")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session()
    if args.command == "load":
        fact.load_into(spark, args.input, args.target, replace=args.replace,
                       several_groups="sum" if args.sum_groups else "mean")
    elif args.command == "reconcile":
        fact.load_then_reconcile(spark, args.input, args.target, args.report).show(truncate=False)
    else:
        inp = Inputs(spark, args.lookups)
        quarantine = cells.load_workbooks(spark, args.workbooks, inp.typology_channels,
                                          inp.value_remaps, inp.header_aliases, args.target)
        quarantine.show(truncate=False)


if __name__ == "__main__":
    main()
