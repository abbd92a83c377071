"""Run one job from the command line.

    python -m contrail JOB TABLES_DIR [--output PATH] [--master URL]

TABLES_DIR holds the input tables as ``<name>.parquet``.  With ``--output``
the job's result is written there as Parquet (replacing what is there);
without it, the row count and the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from contrail.plans import jobs
from contrail.session import build_session


def _job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        if [p.name for p in params[:2]] == ["spark", "tables_dir"] and all(
            p.default is not inspect.Parameter.empty for p in params[2:]
        ):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m contrail", description="Run one contrail job.")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master URL; the submit settings apply when omitted")
    args = parser.parse_args(argv)
    spark = build_session(f"contrail-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        print(f"{result.count()} rows")
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
