"""Command-line runner: ``python -m callstream run JOB --data DIR --out PATH``.

Runs one named job over the feeds in ``DIR`` and writes its result to ``PATH``
(Parquet; text lines for the report and topic jobs), or prints the first rows
with ``--show N``.  ``python -m callstream list`` lists the jobs.
"""

from __future__ import annotations

import argparse

from callstream.plans.catalog import JOBS, TEXT_JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="callstream")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding the feeds")
    run.add_argument("--out", help="folder to write the result to (must not exist)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return

    from callstream.session import build_session

    spark = build_session(args.master, app_name=f"callstream-{args.job}")
    result = JOBS[args.job](spark, args.data)
    if args.out:
        if args.job in TEXT_JOBS:
            from callstream.sinks.folders import write_text_lines

            write_text_lines(result, TEXT_JOBS[args.job], args.out)
        else:
            result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
