"""Run one job from the command line.

    python -m riskpath list
    python -m riskpath <job> <tables_dir> [--show N] [--output PATH] [--checkpoint-dir DIR]

``--output`` writes the job's result as Parquet (replacing PATH); without it the first rows are
printed. ``--checkpoint-dir`` is for local runs; on a cluster the session's
``spark.checkpoint.dir`` is used. ``--bundle`` names the folder of a stored model: a new one for
``store_model_bundle``, an existing one for ``score_with_bundle``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from riskpath.plans import activity, bundle, dormant, features, forecasting, modeling, profiling, quality, streams

MODULES = [activity, features, modeling, bundle, forecasting, profiling, quality, dormant, streams]


def jobs() -> dict:
    """Every job function ``(spark, tables_dir) -> DataFrame`` of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riskpath", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--bundle")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error("unknown job or missing tables_dir (see 'list')")
    options = {}
    if "bundle" in inspect.signature(available[args.job]).parameters:
        if not args.bundle:
            parser.error(f"{args.job} needs --bundle")
        options["bundle"] = args.bundle
    from riskpath.session import local_session

    spark = local_session(cores=args.cores, checkpoint_dir=args.checkpoint_dir)
    result = available[args.job](spark, args.tables_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
