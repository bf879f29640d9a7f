"""Run one report from the command line and write it as Parquet.

    python -m eventlens REPORT ROOT OUT [--master URL] [--partitions N]

ROOT is the folder holding the raw logs as ``<log>.parquet``; OUT is
overwritten. ``python -m eventlens --list`` prints the report names.
"""

from __future__ import annotations

import argparse

from eventlens.plans import (access, ads, alerts, archive, conversion, feed, logins, marketing, orders,
                             payments, quality, shoppers, traffic)
from eventlens.session import build_session

MODULES = (access, ads, alerts, archive, conversion, feed, logins, marketing, orders, payments, quality,
           shoppers, traffic)


def reports() -> dict:
    """Every report of the plan modules by name."""
    return {name: getattr(module, name) for module in MODULES for name in module.REPORTS}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m eventlens", description=__doc__.split("\n")[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--partitions", type=int, default=200)
    parser.add_argument("--list", action="store_true", help="list the report names")
    args = parser.parse_args(argv)
    catalog = reports()
    if args.list:
        print("\n".join(sorted(catalog)))
        return
    if not (args.report and args.root and args.out) or args.report not in catalog:
        parser.error("give a known REPORT, ROOT and OUT (see --list)")
    spark = build_session(args.master, args.partitions, f"eventlens-{args.report}")
    catalog[args.report](spark, args.root).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
