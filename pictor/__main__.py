"""Command line: run one job over a table folder.

    python -m pictor <job> <tables-folder> [--out PATH] [--format parquet|csv]
                     [--master URL] [--show N]

``<job>`` is the name of a function in ``pictor.plans`` (for example
``duplicate_audit_job`` or ``cv_head_training_job``); ``python -m pictor --list``
prints them.  Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pictor.plans import (audit, duplicates, evaluation, history, images, ingest, scoring,
                          splits, streams, training)

PLAN_MODULES = (ingest, audit, duplicates, splits, evaluation, scoring, history, training,
                images, streams)


def jobs() -> dict[str, object]:
    """Public functions of the plan modules that take (spark, folder)."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pictor", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    from pictor.session import build_session
    spark = build_session(args.master)
    result = available[args.job](spark, args.folder)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
