"""Run one report or job of the catalog from the command line.

    python -m ledgerline daily_summary /data/commerce --show 20
    python -m ledgerline incremental_load /data/commerce --run-ts 2025-03-17 --show 4
    python -m ledgerline vendor_scorecard /data/commerce --out /data/reports/vendor_scorecard

The result is printed (``--show``) and/or written as Parquet (``--out``).
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from ledgerline.plans import catalog
from ledgerline.run_time import hold_run_time
from ledgerline.session import build_session


def reports() -> dict:
    """Every public function of the catalog that takes (spark, root)."""
    found = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != catalog.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = reports()
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=sorted(available))
    parser.add_argument("root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the cluster's")
    parser.add_argument("--out", default=None, help="write the result as Parquet to this path")
    parser.add_argument("--run-ts", type=datetime.fromisoformat, help="run as of this ISO time (UTC unless it has a zone); default: now")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    hold_run_time(args.run_ts)
    spark = build_session(args.master)
    result = available[args.report](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
