"""Command line: run one report over a folder of stored tables, show a stored table, or run the whole flow.

    python -m salesmart report target_attainment --tables /data/mart [--output /data/out/attainment]
    python -m salesmart report target_attainment --tables /data/mart --storage /data/reports --table vendas_agregadas [--description "..."]
    python -m salesmart show vendas_agregadas --storage /data/reports
    python -m salesmart flow --landing /data/landing [--database mart] [--sql model.sql] [--description "..."]

Under ``spark-submit`` the cluster's session settings apply; the library
defaults only fill what is unset.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from salesmart.plans import flow, jobs
from salesmart.plans.store import read_stored, store_table, stored_description
from salesmart.session import build_session


def report_names() -> list[str]:
    """Reports that take (spark, tables_dir) and return a DataFrame."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        sig = inspect.signature(fn)
        required = [p.name for p in sig.parameters.values() if p.default is inspect.Parameter.empty]
        returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
        if fn.__module__ == jobs.__name__ and required == ["spark", "tables_dir"] and returns_frame:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one report over stored tables")
    rep.add_argument("name", choices=report_names())
    rep.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    rep.add_argument("--output", help="write the result as Parquet here instead of showing it")
    rep.add_argument("--storage", help="store the result in this folder, where later processes find it by its name")
    rep.add_argument("--table", help="name of the stored result (default: the report's name)")
    rep.add_argument("--description", help="description stored with it")
    show = sub.add_parser("show", help="description and rows of a table stored by an earlier process")
    show.add_argument("table")
    show.add_argument("--storage", required=True)
    fl = sub.add_parser("flow", help="load landing files, run the model, store the described result")
    fl.add_argument("--landing", required=True, help="folder with vendas/<day>/*.csv and metas/<day>/*.csv")
    fl.add_argument("--database", help="catalog database for the tables")
    fl.add_argument("--sql", help="file with the SELECT text of the model (default: target attainment)")
    fl.add_argument("--description", help="description stored with the result table")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "report":
        result = getattr(jobs, args.name)(spark, args.tables)
        if args.storage:
            store_table(result, args.table or args.name, args.description, storage=args.storage)
        elif args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(20, truncate=False)
        return 0
    if args.command == "show":
        print(stored_description(spark, args.storage, args.table) or "")
        read_stored(spark, args.storage, args.table).show(20, truncate=False)
        return 0
    sql = None
    if args.sql:
        with open(args.sql, encoding="utf-8") as fh:
            sql = fh.read()
    out = flow.run_flow(spark, args.landing, args.database, sql, args.description)
    out.refused_sales_files.show(truncate=False)
    out.refused_target_files.show(truncate=False)
    out.result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
