"""Run one job from the command line and store its result.

    spark-submit --py-files clientela.zip --conf spark.checkpoint.dir=hdfs:///shared/ckpt \\
        clientela/__main__.py additive_rfm_report /data/retail /out/customers

or locally ``python -m clientela additive_rfm_report /data/retail /out/customers``.
The result is written as Parquet (``--format csv`` for the CSV export style).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from clientela import jobs
from clientela.session import RECOMMENDED_CONF
from clientela.sources.csv import write_csv


def job_names() -> list[str]:
    """Names of the runnable jobs."""
    return sorted(name for name in dir(jobs) if not name.startswith("_")
                  and callable(getattr(jobs, name)) and getattr(jobs, name).__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clientela", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder of Parquet tables (txn_lines, pos_receipts, ...)")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--ui", action="store_true", help="keep Spark's web UI on")
    parser.add_argument("--overwrite", action="store_true",
                        help="replace the output folder if it exists")
    parser.add_argument("--state-dir", help="folder a resumable job keeps its state in")
    parser.add_argument("--out-dir", help="new folder an export job writes its files to")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    folders = {name: value for name, value in
               (("state_dir", args.state_dir), ("out_dir", args.out_dir)) if value}
    for name in folders:
        if name not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no --{name.replace('_', '-')}")

    builder = SparkSession.builder.appName(f"clientela-{args.job}")
    builder = builder.config("spark.ui.enabled", "true" if args.ui else "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = job(spark, args.data_dir, **folders)
    mode = "overwrite" if args.overwrite else "errorifexists"
    if args.format == "csv":
        write_csv(result, args.output, mode)
    else:
        result.write.mode(mode).parquet(args.output)
    print(f"{args.job}: wrote {spark.read.parquet(args.output).count() if args.format == 'parquet' else 'csv'} "
          f"to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
