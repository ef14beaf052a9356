"""Run a named job from the command line.

    python -m ledgerline velocity_alerts /data/payments --out /data/reports/alerts
    python -m ledgerline --list

Without ``--out`` the first rows are printed; with it, the result is written
as Parquet (the folder must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect

from ledgerline.plans import codec, investigation, publishing, reports, scoring, state, streams, transactions, windows
from ledgerline.session import build_session

_MODULES = [transactions, windows, codec, publishing, streams, state, scoring, reports, investigation]


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters.values())
                extra_need_values = any(p.default is inspect.Parameter.empty for p in params[2:])
                if [p.name for p in params[:2]] == ["spark", "base_dir"] and not extra_need_values:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run a named ledgerline job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. velocity_alerts")
    parser.add_argument("base_dir", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--master", default="local[*]", help="Spark master when no session is running")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(name)
        return
    if args.job not in available or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing base_dir; use --list")
    spark = build_session(args.master)
    result = available[args.job](spark, args.base_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
