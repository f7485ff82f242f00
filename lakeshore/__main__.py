"""Run one job from the command line.

    python -m lakeshore list
    python -m lakeshore <job> <data_dir> [--show N] [--out PATH]

``<job>`` is a ``*_job`` function of ``lakeshore.plans`` without the suffix, for
example ``top_titles`` or ``listening_star_hourly``. The result is shown, or written
as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lakeshore.plans import (arrival_reports, arrival_star, host_visits, listening, listening_history, olap, quality, rentals, ssb,
                             text, travel, travel_places, trips, weblogs)

MODULES = (arrival_reports, arrival_star, host_visits, listening, listening_history, olap, quality, rentals, ssb, text, travel,
           travel_places, trips, weblogs)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and not name.startswith("_") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lakeshore", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")
    from lakeshore.session import build_session

    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
