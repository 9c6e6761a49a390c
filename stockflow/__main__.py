"""Run one job from the command line and store or show its result.

    spark-submit --py-files stockflow.zip stockflow/__main__.py otif_by_region /data/feeds --out /data/results/otif_by_region
    python -m stockflow --list

Without ``--out`` the first rows are printed; with it the whole result is
written as Parquet (overwriting that folder). Jobs that answer a dashboard request
take its regions, products, dates and grain as options:

    python -m stockflow causes_tab /data/feeds --regions NA EU --start 2024-01-01 --grain month
"""

from __future__ import annotations

import argparse
import inspect

from stockflow import jobs
from stockflow.plans.dashboard import Request
from stockflow.session import build_session


def available_jobs() -> dict[str, object]:
    """Public job functions of :mod:`stockflow.jobs` by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stockflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the raw feed tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    chosen = parser.add_argument_group("dashboard request (an option left out does not filter)")
    chosen.add_argument("--regions", nargs="+")
    chosen.add_argument("--products", nargs="+")
    chosen.add_argument("--start", help="first date, yyyy-MM-dd")
    chosen.add_argument("--end", help="last date, yyyy-MM-dd")
    chosen.add_argument("--grain", choices=["month", "quarter"])
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:34s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    if args.job not in registry or not args.source_dir:
        parser.error("give a known job name and the source folder")
    options = {}
    if args.regions or args.products or args.start or args.end or args.grain:
        if "request" not in inspect.signature(registry[args.job]).parameters:
            parser.error(f"{args.job} answers no dashboard request")
        options["request"] = Request(args.regions, args.products, args.start, args.end, args.grain or "quarter")

    spark = build_session(f"stockflow-{args.job}")
    result = registry[args.job](spark, args.source_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
