"""Run one job from the command line and write its rows.

    python -m ferry ferry.plans.migrate:migrate_users /data/users /data/out/target_rows
    python -m ferry ferry.plans.history:file_delivery_counts /data/users /data/out/counts --format csv

The job is any function ``(spark, tables_dir) -> DataFrame``; its result is written in
parallel as parquet (default) or headed delimited files. Exit status 1 reports a failure,
naming the stage when a job stage failed.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from ferry.plans.stages import StageError
from ferry.session import build_session
from ferry.sources.delimited import csv_sink


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ferry", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function taking (spark, tables_dir)")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="folder to overwrite with the job's rows")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(module_name), func_name)
    spark = build_session(f"ferry {func_name}", master=args.master)
    try:
        rows = job(spark, args.tables_dir)
        if args.format == "csv":
            csv_sink(rows, args.output)
        else:
            rows.write.mode("overwrite").parquet(args.output)
    except StageError as err:
        print(f"failed in stage '{err.stage}': {err.__cause__}", file=sys.stderr)
        return 1
    except Exception as exc:
        print(f"failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
