"""Run one job from the command line.

    python -m earshot JOB DATA_DIR [--out PATH] [--as-of YYYY-MM-DD] [--master local[8]]

JOB is the name of a job in :mod:`earshot.jobs` without the ``_job`` suffix (for
example ``top_tracks`` or ``etl_load``). The result is shown, or written as
Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from earshot import jobs
from earshot.session import build_session


def available_jobs() -> dict:
    return {name[:-4]: fn for name, fn in vars(jobs).items()
            if name.endswith("_job") and callable(fn)}


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m earshot", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--as-of", help="report date (yyyy-MM-dd) for jobs that take one")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    job = known[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(job).parameters:
        kwargs["as_of"] = args.as_of
    result = job(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
