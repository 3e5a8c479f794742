"""Command line: run a batch job or report over a data folder, a stream, or a report over stored tables.

    python -m shopstream list
    python -m shopstream dau_daily_series /data/shop --show 20
    python -m shopstream sale_detail_build /data/shop --warehouse /warehouse/shop
    python -m shopstream gmv_daily_series /data/shop --out /reports/gmv_daily
    python -m shopstream compact dau /warehouse/shop/dau --version 1200
    python -m shopstream fold /warehouse/shop/dau
    python -m shopstream stream cdc /landing /warehouse/shop
    python -m shopstream erase /warehouse/shop 100
    python -m shopstream serve daily_totals /warehouse/shop date=2026-03-05
"""

from __future__ import annotations

import argparse
import inspect

from shopstream.plans import batch, live, serving
from shopstream.session import build_session


def _jobs(module=batch) -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == module.__name__
    }


def _stream(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="shopstream stream", description="Run a continuous job until it is stopped.")
    parser.add_argument("job", choices=live.JOBS + live.MONITORS)
    parser.add_argument("landing", help="folder where the raw feeds arrive")
    parser.add_argument("warehouse", help="folder of topics, tables and checkpoints")
    parser.add_argument("--once", action="store_true", help="stop after what has arrived so far")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(f"shopstream-{args.job}", master=args.master)
    live.start(spark, args.job, args.landing, args.warehouse, args.once).awaitTermination()
    spark.stop()


def _serve(argv: list[str]) -> None:
    reports = _jobs(serving)
    parser = argparse.ArgumentParser(prog="shopstream serve", description="Show a dashboard report from the stored tables.")
    parser.add_argument("report", choices=sorted(reports))
    parser.add_argument("warehouse", help="folder of the stored tables")
    parser.add_argument("settings", nargs="*", metavar="name=value", help="the report's parameters, e.g. date=2026-03-05")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    settings = dict(s.split("=", 1) for s in args.settings)
    settings |= {name: int(settings[name]) for name in ("page", "size") if name in settings}
    spark = build_session(f"shopstream-{args.report}", master=args.master)
    reports[args.report](spark, args.warehouse, **settings).show(100, truncate=False)
    spark.stop()


def _compact(argv: list[str]) -> None:
    from shopstream.plans.maintenance import STREAM_TABLES, compact_stream_table

    parser = argparse.ArgumentParser(prog="shopstream compact", description="Fold a stream table's versions.")
    parser.add_argument("kind", choices=sorted(STREAM_TABLES))
    parser.add_argument("path", help="folder of the versioned table")
    parser.add_argument("--version", type=int, required=True, help="the stream's last committed batch id")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(f"shopstream-compact-{args.kind}", master=args.master)
    compact_stream_table(spark, args.kind, args.path, args.version)
    spark.stop()


def _fold(argv: list[str]) -> None:
    from shopstream.sources.snapshots import fold_partitions

    parser = argparse.ArgumentParser(prog="shopstream fold", description="Fold the small files of a table kept by the batch builds.")
    parser.add_argument("path", help="folder of the snapshot table")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session("shopstream-fold", master=args.master)
    fold_partitions(spark, args.path)
    spark.stop()


def _erase(argv: list[str]) -> None:
    from shopstream.plans.erasure import erase_account

    parser = argparse.ArgumentParser(prog="shopstream erase", description="Erase an account from the stored tables.")
    parser.add_argument("warehouse", help="folder of the stored tables")
    parser.add_argument("account", help="the account's id")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session("shopstream-erase", master=args.master)
    erase_account(spark, args.warehouse, args.account).show(truncate=False)
    spark.stop()


def main(argv: list[str] | None = None) -> None:
    import sys

    argv = sys.argv[1:] if argv is None else argv
    commands = {"compact": _compact, "stream": _stream, "serve": _serve, "fold": _fold, "erase": _erase}
    if argv and argv[0] in commands:
        commands[argv[0]](argv[1:])
        return
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="shopstream", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job or report name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw Parquet tables")
    parser.add_argument("--warehouse", help="folder for tables written by *_build jobs")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in sorted(jobs):
            print(f"{name:32s} {(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")
    spark = build_session(f"shopstream-{args.job}", master=args.master)
    fn = jobs[args.job]
    kwargs = {}
    if args.warehouse and "warehouse" in inspect.signature(fn).parameters:
        kwargs["warehouse"] = args.warehouse
    result = fn(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
