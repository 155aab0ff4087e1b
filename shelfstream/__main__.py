"""Command line: list the ready jobs, or run one over a folder of tables.

    python -m shelfstream list
    python -m shelfstream run category_stats /data/shop [--out /data/out/stats] [--master local[8]]

A run shows the first rows, or writes the whole result as Parquet with --out.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shelfstream.plans import clients, monitoring, shop, streams


def jobs() -> dict:
    """Every public job of (spark, folder) in the plan modules, by name."""
    found = {}
    for module in (shop, clients, monitoring, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and fn.__annotations__.get("return") in ("DataFrame", None):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfstream")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding the tables as <name>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--master", help="Spark master, for example local[8]")
    run.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            doc = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:28s} {doc}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see: python -m shelfstream list", file=sys.stderr)
        return 2
    from shelfstream.session import build_session
    spark = build_session(args.master)
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
