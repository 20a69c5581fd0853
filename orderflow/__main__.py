"""Command line: list the jobs, or run one over a data folder and print its result."""

from __future__ import annotations

import argparse
import inspect
import sys

from orderflow.plans.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m orderflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and print its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--rows", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="folder for saved reports (report jobs)")
    run.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (inspect.getdoc(JOBS[name]) or "").splitlines()
            print(f"{name:26s} {doc[0] if doc else ''}")
        return 0

    from orderflow.session import build_session

    spark = build_session(master=args.master)
    job = JOBS[args.job]
    kwargs = {}
    if args.out and "out_dir" in inspect.signature(job).parameters:
        kwargs["out_dir"] = args.out
    job(spark, args.data_dir, **kwargs).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
