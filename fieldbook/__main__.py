"""Run one job from the command line and store its result.

    python -m fieldbook weather low_visibility_days --tables DIR --output PATH
    spark-submit --py-files fieldbook.zip fieldbook/__main__.py weather low_visibility_days \\
        --tables s3a://bucket/tables --output s3a://bucket/answers/low_visibility

``<workload>`` is a module of :mod:`fieldbook.plans` (weather, climate, fire,
flights, iot, candy, trips, events, orders) and ``<job>`` names one of its ``run_<job>`` functions.  The
job reads ``<tables>/<name>.parquet`` and its result is written as Parquet (or
CSV / JSON Lines with ``--format``) at ``--output``, replacing earlier output.
"""

from __future__ import annotations

import argparse
import importlib

WORKLOADS = ("weather", "climate", "fire", "flights", "iot", "candy", "trips", "events", "orders")


def job_function(workload: str, job: str):
    """The ``run_<job>`` function of plans module ``workload``."""
    if workload not in WORKLOADS:
        raise SystemExit(f"unknown workload {workload!r}; choose one of {', '.join(WORKLOADS)}")
    module = importlib.import_module(f"fieldbook.plans.{workload}")
    fn = getattr(module, f"run_{job}", None)
    if fn is None:
        jobs = sorted(name[4:] for name in dir(module) if name.startswith("run_"))
        raise SystemExit(f"unknown job {job!r} for {workload}; choose one of {', '.join(jobs)}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fieldbook", description=__doc__.split("\n\n")[0])
    parser.add_argument("workload")
    parser.add_argument("job")
    parser.add_argument("--tables", required=True, help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", required=True, help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from fieldbook.operators.sinks import write

    fn = job_function(args.workload, args.job)
    spark = SparkSession.builder.appName(f"fieldbook {args.workload} {args.job}").getOrCreate()
    write(fn(spark, args.tables), args.output, args.format, mode="overwrite")


if __name__ == "__main__":
    main()
