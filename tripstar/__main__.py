"""Run one job from the command line.

    python -m tripstar JOB DATA_DIR [--show N] [--output PATH] [--master URL]

Prints the first N rows (default 20), or stores the whole result as Parquet at
PATH. ``python -m tripstar --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def job_names() -> list[str]:
    from tripstar import jobs

    skip = {"models", "raw_yellow", "raw_green", "raw_zones", "listing"}
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in skip
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tripstar", description="Run one warehouse job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="store the whole result as Parquet here instead of printing")
    parser.add_argument("--master", help="Spark master URL (default: the session's)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.data_dir:
        parser.error("give a job name and a data folder")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")

    from tripstar import jobs, session

    spark = session.builder(master=args.master).getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
