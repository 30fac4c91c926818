"""Run one job from the command line.

    python -m loadwright JOB SOURCE_ROOT [--warehouse DIR] [--master URL]
                         [--show N] [--output DIR]

JOB is a job name such as ``load_status`` or ``journal_feed_load``; ``--list``
prints them all.  The result is shown (first N rows) or written as Parquet; the
job's intermediate copies are removed after that.
"""

from __future__ import annotations

import argparse
import inspect

JOB_MODULES = ("loadwright.plans.history", "loadwright.plans.feeds", "loadwright.plans.lists",
               "loadwright.plans.entities", "loadwright.plans.extracts", "loadwright.plans.sql_tasks",
               "loadwright.streaming.log_streams")


def jobs() -> dict:
    """Public functions of the job modules whose first parameters are (spark, root)."""
    import importlib

    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[attr] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="loadwright", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_root", nargs="?")
    parser.add_argument("--warehouse")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.source_root:
        parser.error(f"unknown job {args.job!r} or missing source root (see --list)")
    from loadwright.session import build_session, remove_copies

    spark = build_session(master=args.master)
    fn = available[args.job]
    kwargs = {}
    params = inspect.signature(fn).parameters
    # Feed loads hand their further arguments on.
    if args.warehouse and ("warehouse" in params or any(p.kind == p.VAR_KEYWORD for p in params.values())):
        kwargs["warehouse"] = args.warehouse
    result = fn(spark, args.source_root, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    remove_copies(spark)


if __name__ == "__main__":
    main()
