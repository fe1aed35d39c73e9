"""Command line: run one audit job over a source folder and write its result.

    python -m oncaudit screening_audit_report --source /data/clinic --out /data/out/report
    python -m oncaudit --list

Without ``--out`` the first rows are shown instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from oncaudit import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters) == ["spark", "source_dir"])


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="oncaudit", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?", help="job name (see --list)")
    p.add_argument("--source", help="folder holding the ten source tables")
    p.add_argument("--out", help="write the result here as Parquet")
    p.add_argument("--master", help="Spark master, e.g. local[8]")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = p.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.source:
        p.error("give a job from --list and --source")
    from oncaudit.session import get_session
    from oncaudit.sources.sinks import report_sink
    spark = get_session(args.master)
    df = getattr(jobs, args.job)(spark, args.source)
    if args.out:
        report_sink(df, args.out)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
