"""Run one ready-made job from the command line and store its result.

    spark-submit --py-files rowtide.zip rowtide/__main__.py current_members /data/cdc /out/members
    python -m rowtide --list
    python -m rowtide current_members /data/cdc --append lake.members
    spark-submit ... rowtide/__main__.py ingest appdb.public.users events.raw --location /lake/raw \\
        --checkpoint /lake/raw-checkpoint --option kafka.bootstrap.servers=broker:9092
    spark-submit ... rowtide/__main__.py inspect events.raw

The job reads the tables under the data folder (``<table>.parquet``) and its result is
written as Parquet to the output folder or appended to a named table.  With neither, its first 20
rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from rowtide.plans import (accounts, connectors, discovery, landed, members, ownership, profiles, replica, streams, topics,
                           transactions)
from rowtide.session import build_session
from rowtide.sinks.tables import append_table, ensure_namespace
from rowtide.streaming.ingest import live_ingest

MODULES = (members, accounts, landed, connectors, topics, discovery, ownership, profiles, transactions, replica, streams)


def jobs() -> dict:
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    out[name] = fn
    return out


def table_command(argv: list[str]) -> None:
    """``ingest`` a topic into a named table until interrupted, or ``inspect`` such a table."""
    parser = argparse.ArgumentParser(prog="rowtide")
    commands = parser.add_subparsers(dest="command", required=True)
    live = commands.add_parser("ingest", help="append a topic's messages to a table until stopped")
    live.add_argument("topic")
    live.add_argument("table")
    live.add_argument("--location", required=True, help="folder of the table")
    live.add_argument("--checkpoint", required=True, help="folder of the stream's checkpoint")
    live.add_argument("--source-format", default="kafka")
    live.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of the source")
    live.add_argument("--table-format", default="parquet")
    live.add_argument("--drain", action="store_true", help="stop when everything there has landed")
    look = commands.add_parser("inspect", help="count and preview a table")
    look.add_argument("table")
    look.add_argument("--rows", type=int, default=100)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(None, shuffle_partitions=200)
    if args.command == "inspect":
        landed.preview_table(spark, args.table, args.rows)
        return
    query = live_ingest(spark, args.topic, args.table, args.location, args.checkpoint, args.source_format,
                        dict(o.split("=", 1) for o in args.option), args.table_format)
    if args.drain:
        query.processAllAvailable()
        query.stop()
    else:
        query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] in (["ingest"], ["inspect"]):
        return table_command(argv)
    parser = argparse.ArgumentParser(prog="rowtide", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--append", metavar="TABLE", help="append the result to this table, created if absent")
    parser.add_argument("--table-format", default="parquet", help="format of a table that --append creates")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None,
                        help="Spark master (default: the launcher's, else local[*])")
    parser.add_argument("--shuffle-partitions", type=int, default=200,
                        help="spark.sql.shuffle.partitions (adaptive execution coalesces small ones)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {' '.join((fn.__doc__ or '').split('. ')[0].split())}")
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    try:
        spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    except Exception:
        if args.master is not None:
            raise
        spark = build_session("local[*]", shuffle_partitions=args.shuffle_partitions)
    result = available[args.job](spark, args.data_dir)
    if args.append:
        if "." in args.append:
            ensure_namespace(spark, args.append.rsplit(".", 1)[0])
        append_table(result, args.append, args.table_format)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    elif not args.append:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
