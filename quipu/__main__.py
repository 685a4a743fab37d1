"""Command-line entry point, for ``spark-submit`` or ``python -m quipu``.

    python -m quipu list
    python -m quipu run <job> <tables_dir> [--output DIR] [--show N]
    python -m quipu stream <job> <landing> <table> <checkpoint> [--continuous --interval "1 minute"]

``run`` executes one batch job on the raw tables in ``tables_dir`` and writes
its result as Parquet under ``--output`` (or prints its first rows with
``--show``).  ``stream`` starts one streaming job; without ``--continuous`` it
processes the files that have arrived and stops.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from quipu.plans import (accident_risk, accidents, billing_history, electricity, energy_levels, energy_market, exports, road_hotspots,
                         school_checks, school_codes, schools, seismic, unrest)
from quipu.session import build_session
from quipu.streaming import jobs as streaming_jobs
from quipu.streaming.core import run_to_end

_SKIP = {"read_", "clean_accident_rows", "clean_event_rows", "department_mode_totals", "fact_rows", "company_rows",
         "tariff_rows", "joined_star", "institution_rows", "staff_rows", "gender_balance_rows", "training_",
         "write_", "harm_by_kilometre", "load_into_database", "frequency_band", "school_encoding_roundtrip", "school_jdbc_roundtrip"}


def batch_jobs() -> dict:
    """Every public job of the plan modules that takes ``(spark, tables_dir)``."""
    found = {}
    for module in (accident_risk, accidents, billing_history, electricity, energy_levels, energy_market, exports, road_hotspots,
                   school_checks, school_codes, schools, seismic, unrest):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or any(name.startswith(s) for s in _SKIP):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


STREAMING_JOBS = {
    "seismic_stream_clean": streaming_jobs.seismic_stream_clean,
    "seismic_monthly_energy_stream": streaming_jobs.seismic_monthly_energy_stream,
    "accidents_stream_department_totals": streaming_jobs.accidents_stream_department_totals,
    "billing_stream_fact_load": streaming_jobs.billing_stream_fact_load,
    "billing_stream_current_lines": streaming_jobs.billing_stream_current_lines,
    "seismic_swarm_stream": streaming_jobs.seismic_swarm_stream,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quipu")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=0)
    stream = sub.add_parser("stream")
    stream.add_argument("job", choices=sorted(STREAMING_JOBS))
    stream.add_argument("landing")
    stream.add_argument("table")
    stream.add_argument("checkpoint")
    stream.add_argument("--continuous", action="store_true")
    stream.add_argument("--interval", default="1 minute")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(batch_jobs())))
        print("\n".join(f"{name} (stream)" for name in sorted(STREAMING_JOBS)))
        return 0
    spark = build_session(f"quipu-{args.job}")
    if args.command == "run":
        jobs = batch_jobs()
        if args.job not in jobs:
            parser.error(f"unknown job {args.job}; see 'python -m quipu list'")
        result = jobs[args.job](spark, args.tables_dir)
        if args.output:
            result.write.parquet(args.output)
        if args.show or not args.output:
            result.show(args.show or 20, truncate=False)
        return 0
    query = STREAMING_JOBS[args.job](spark, args.landing, args.table, args.checkpoint, once=not args.continuous,
                                     interval=args.interval)
    run_to_end(query)
    return 0


if __name__ == "__main__":
    sys.exit(main())
