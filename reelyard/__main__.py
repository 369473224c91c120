"""Command line: ``python -m reelyard <job> --input DIR [--output DIR] [--show N]``.

``python -m reelyard list`` prints the job names.  The result of a job is written as
Parquet to ``--output`` (which must not exist yet) or, with ``--show``, printed.
"""

from __future__ import annotations

import argparse
import sys

from reelyard.jobs import JOBS
from reelyard.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelyard", description=__doc__)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--input", help="folder holding the raw tables")
    parser.add_argument("--output", help="folder to write the result to")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the cluster's")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder, used only where the cluster names none")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.input:
        parser.error(f"unknown job {args.job!r} or missing --input; see 'list'")
    spark = build_session(args.master, app_name=f"reelyard-{args.job}", checkpoint_dir=args.checkpoint_dir)
    result = JOBS[args.job](spark, args.input)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
