"""Command line: run one job over a bronze folder.

    python -m riftlake JOB BRONZE_DIR [--lake DIR] [--warehouse-url URL] [--now TIME]
                                      [--output DIR] [--show N] [--master URL]

The session's master comes from the launcher (such as `spark-submit`) unless `--master` is
given. The job's result is written as Parquet to `--output` when given, else its first rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from riftlake import jobs
from riftlake.session import build_session


def _jobs() -> dict:
    """Public job functions of `riftlake.jobs` that take (spark, bronze_dir, ...)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "bronze_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parses the arguments, runs the job and writes or shows its result."""
    available = _jobs()
    parser = argparse.ArgumentParser(prog="python -m riftlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("bronze_dir")
    parser.add_argument("--lake", dest="lake_dir")
    parser.add_argument("--warehouse-url")
    parser.add_argument("--warehouse-options", help="file of user, password and driver, as a JSON object")
    parser.add_argument("--now", help="audit time of the run, as ISO text in UTC")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    spark = build_session(f"riftlake-{args.job}", master=args.master)
    fn = available[args.job]
    accepted = inspect.signature(fn).parameters
    options = {key: value for key, value in (("lake_dir", args.lake_dir), ("warehouse_url", args.warehouse_url),
                                            ("now", args.now)) if value is not None and key in accepted}
    if args.warehouse_options and "warehouse_options" in accepted:
        with open(args.warehouse_options) as file:  # a file, so that no password shows in a process list
            options["warehouse_options"] = json.load(file)
    result = fn(spark, args.bronze_dir, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
