"""Command line: run one report over a folder of landed tables.

    python -m hoodlens REPORT DATA_DIR [--output FOLDER] [--show N] [--master URL] [--ds DAY] [--sql TEXT]

With ``--output`` the result is written as Parquet; otherwise the first rows
are shown.  ``--ds`` names the snapshot day for reports that take one,
and ``--sql`` the text for ``sql_over_views``.  ``python -m hoodlens --list`` names the reports.
"""

from __future__ import annotations

import argparse
import inspect

from hoodlens.plans import jobs
from hoodlens.session import build_session


def _reports() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hoodlens", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--ds", help="snapshot day, as yyyy-MM-dd")
    parser.add_argument("--sql", help="SQL text, for sql_over_views")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    reports = _reports()
    if args.list or not args.report:
        width = max(map(len, reports))
        for name in sorted(reports):
            summary = (reports[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:<{width}}  {summary}")
        return
    spark = build_session(args.master)
    options = {k: v for k, v in {"ds": args.ds, "sql": args.sql}.items() if v}
    result = reports[args.report](spark, args.data_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
