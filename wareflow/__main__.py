"""Run one job from the command line.

    python -m wareflow JOB BASE_DIR [--output PATH] [--master URL] [--checkpoint-dir DIR]

``BASE_DIR`` holds the landed tables as ``<name>.parquet``.  The job's result
is written as Parquet to ``--output`` (or its row count is printed).  Jobs
that keep state write it under ``--checkpoint-dir`` (default: the cluster's
``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import inspect

from wareflow.plans import dimension_states, feed, personnel, personnel_reports, staff_profiles
from wareflow.session import build_session


def jobs() -> dict:
    """Every job taking (spark, base_dir), by name."""
    found = {}
    for module in (personnel, personnel_reports, dimension_states, staff_profiles, feed):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            returns = fn.__annotations__.get("return")
            if names[:2] == ["spark", "base_dir"] and optional_rest and returns == "DataFrame":
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job, write or count its result."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m wareflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("base_dir")
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir")
    args = parser.parse_args(argv)
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, conf=conf)
    result = available[args.job](spark, args.base_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        print(f"{args.job}: written to {args.output}")
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
