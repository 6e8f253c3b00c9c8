"""Command line: run one report or the whole pipeline over a folder of landed tables.

    spark-submit -m factorflow run-all /data/landed
    python -m factorflow job build_portfolio /data/landed --show 20

Stage tables go under the session's spark.checkpoint.dir; the path of each
report table is printed.
"""

from __future__ import annotations

import argparse
import inspect

from factorflow.plans import jobs
from factorflow.plans.run_all import run_all_stages
from factorflow.session import build_session


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "pipeline"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="factorflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run-all", help="run or resume every stage and print the performance summary")
    run.add_argument("folder")
    job = sub.add_parser("job", help="run one report")
    job.add_argument("name", choices=_job_names())
    job.add_argument("folder")
    job.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "run-all":
        run_all_stages(spark, args.folder).show(truncate=False)
    else:
        df = getattr(jobs, args.name)(spark, args.folder)
        df.show(args.show, truncate=False)
        for path in df.inputFiles()[:1]:
            print(f"report table: {path.rsplit('/', 1)[0]}")


if __name__ == "__main__":
    main()
