"""Command line: run a job over a folder of Parquet tables, or count words file to file.

    spark-submit --py-files quarry.zip quarry/__main__.py run top_ads_per_province /data/tables /data/out/top_ads
    python -m quarry word-count /data/texts /data/out/word_counts
    python -m quarry list

``run`` writes the job's result as Parquet to the output folder (failing if it exists).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from quarry.session import build_session

MODULES = [
    "quarry.plans.ads", "quarry.plans.camera", "quarry.plans.events", "quarry.plans.jobads", "quarry.plans.movies",
    "quarry.plans.sales", "quarry.plans.staff", "quarry.plans.telecom", "quarry.plans.text", "quarry.plans.usage",
    "quarry.plans.weblogs", "quarry.streaming.ads", "quarry.streaming.camera", "quarry.streaming.movies",
    "quarry.streaming.usage",
]


def is_job(fn) -> bool:
    """A job runner is a ``*_job`` function taking ``(spark, data_dir)``."""
    if not callable(fn) or not getattr(fn, "__name__", "").endswith("_job"):
        return False
    return list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]


def available_jobs() -> dict:
    """Job name -> function(spark, folder) for every job runner of the job modules."""
    jobs = {}
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if is_job(getattr(mod, attr)):
                jobs[attr[: -len("_job")]] = getattr(mod, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="cmd", required=True)
    run = sub.add_parser("run", help="run a job over <tables> and write its result to <output>")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("output")
    wc = sub.add_parser("word-count", help="count words of the text files at <input> into text at <output>")
    wc.add_argument("input")
    wc.add_argument("output")
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.cmd == "list":
        print("\n".join(sorted(available_jobs())))
        return 0
    spark = build_session(f"quarry-{args.cmd}")
    if args.cmd == "word-count":
        from quarry.plans.text import word_count_files

        word_count_files(spark, args.input, args.output)
    else:
        jobs = available_jobs()
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; see 'quarry list'")
        jobs[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
