"""Command line for pulseboard jobs.

Bounded jobs over a folder of tables (store and landed feed):

    python -m pulseboard list
    python -m pulseboard <job> <location> [--output PATH] [--format parquet]

Long-running streaming jobs with explicit locations:

    python -m pulseboard ingest-stream --source S --store T --checkpoint C
        [--kafka] [--starting earliest|latest] [--once] [--reset] [--copy-slots N]
    python -m pulseboard live-stream --source S --target T --checkpoint C
        [--kafka] [--starting earliest|latest] [--once]

Setting up a store and moving it to topics:

    python -m pulseboard create-store --store T
    python -m pulseboard publish --store T (--target FOLDER | --kafka SERVERS)

Repairing a store from the landed feed, and writing a new one from it:

    python -m pulseboard backfill-store --store T --feed F
    python -m pulseboard fill-challenges --store T --feed F --target NEW
    python -m pulseboard standardize-store --store T --target NEW
    python -m pulseboard migrate-store --store T --topics FOLDER --target NEW --checkpoint C

Adding the team report's runs that are due to a history of them:

    python -m pulseboard report-history --feed F --history H [--period-hours 6]

A stream's first run starts from --starting: ingest-stream at the earliest record, live-stream
at the latest, which leaves out files that are there already.

With --kafka, the source is the bootstrap servers; otherwise it is a folder
(or glob) of landed feed files. --once processes what is there and stops.
--reset empties the stored tables and the quarantine first; use it with a
new checkpoint folder so the reload starts from the earliest record. Set
spark.checkpoint.dir to shared storage when running bounded streaming jobs
on a cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pulseboard.plans import batch_jobs, periodic, store_jobs, stream_jobs
from pulseboard.session import build_session
from pulseboard.sources import publish, store
from pulseboard.sources.feed import read_feed

STREAM_COMMANDS = ("ingest-stream", "live-stream")
STORE_COMMANDS = ("create-store", "publish", "backfill-store", "fill-challenges", "standardize-store", "migrate-store")

REPORT_COMMAND = "report-history"


def registry() -> dict:
    jobs = {}
    for module in (batch_jobs, periodic, store_jobs, stream_jobs):
        for name in dir(module):
            if name.endswith("_job"):
                jobs[name[: -len("_job")]] = getattr(module, name)
    return jobs


def _stream_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="pulseboard " + argv[0])
    p.add_argument("command", choices=STREAM_COMMANDS)
    p.add_argument("--source", required=True)
    p.add_argument("--store", help="store folder (ingest-stream)")
    p.add_argument("--target", help="results folder (live-stream)")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--kafka", action="store_true", help="source is Kafka bootstrap servers")
    p.add_argument("--starting", default=None, help="earliest or latest (first run)")
    p.add_argument("--once", action="store_true", help="process what is there, then stop")
    p.add_argument("--reset", action="store_true", help="empty the store first (ingest-stream)")
    p.add_argument("--min-partitions", type=int, default=None)
    p.add_argument("--copy-slots", type=int, default=0,
                   help="spread copies of heavily re-landed records over N tasks (ingest-stream)")
    return p.parse_args(argv)


def run_stream(argv: list[str]) -> int:
    from pulseboard.streaming import ingest, live

    args = _stream_args(argv)
    spark = build_session(f"pulseboard-{args.command}")
    fmt = "kafka" if args.kafka else "parquet"
    trigger = {"availableNow": True} if args.once else None
    if args.command == "ingest-stream":
        if not args.store:
            raise SystemExit("ingest-stream needs --store")
        if args.reset:
            if ingest.checkpoint_query(spark, args.checkpoint):
                raise SystemExit("--reset needs a new checkpoint folder: this one would not read the feed again")
            ingest.reset_store(spark, args.store)
        q = ingest.start_ingest(spark, args.source, args.store, args.checkpoint, fmt=fmt,
                                starting=args.starting or "earliest", trigger=trigger,
                                min_partitions=args.min_partitions, copy_slots=args.copy_slots)
        live.await_all([q])
        return 0
    if not args.target:
        raise SystemExit("live-stream needs --target")
    queries = live.start_live_metrics(spark, args.source, args.target, args.checkpoint, fmt=fmt,
                                      starting=args.starting or "latest", trigger=trigger,
                                      min_partitions=args.min_partitions)
    if args.once:
        live.await_all(queries)
    else:
        live.await_any_then_stop(queries)
    return 0


def run_store(argv: list[str]) -> int:
    """Create, publish, repair, standardize or move a store."""
    p = argparse.ArgumentParser(prog="pulseboard " + argv[0])
    p.add_argument("command", choices=STORE_COMMANDS)
    p.add_argument("--store", required=True)
    p.add_argument("--target", help="folder for the events of each topic (publish), or of the new store")
    p.add_argument("--feed", help="the landed feed (backfill-store, fill-challenges)")
    p.add_argument("--topics", help="folder for the events on their way (migrate-store)")
    p.add_argument("--checkpoint", help="folder for the stream's position (migrate-store)")
    p.add_argument("--kafka", help="bootstrap servers to publish to instead")
    args = p.parse_args(argv)
    needs = {"backfill-store": ("feed",), "fill-challenges": ("feed", "target"), "standardize-store": ("target",), "migrate-store": ("topics", "target", "checkpoint")}
    if any(getattr(args, name) is None for name in needs.get(args.command, ())):
        p.error(f"{args.command} needs " + ", ".join(f"--{name}" for name in needs[args.command]))
    spark = build_session(f"pulseboard-{args.command}")
    if args.command == "create-store":
        store.create_tables(spark, args.store)
    elif args.command == "backfill-store":
        store_jobs.backfill_store(spark, read_feed(spark, args.feed), args.store)
    elif args.command == "fill-challenges":
        store_jobs.repair_submissions(spark, read_feed(spark, args.feed), args.store, args.target)
    elif args.command == "standardize-store":
        store_jobs.standardize_store(spark, args.store, args.target)
    elif args.command == "migrate-store":
        store_jobs.migrate_store(spark, args.store, args.topics, args.target, args.checkpoint)
    elif args.kafka:
        publish.publish_to_kafka(publish.encode_events(store.read_tables(spark, args.store)), args.kafka)
    elif args.target:
        publish.publish_to_folders(publish.encode_events(store.read_tables(spark, args.store)), args.target)
    else:
        p.error("publish needs --target or --kafka")
    return 0


def run_report(argv: list[str]) -> int:
    """Add the report's runs that are due."""
    p = argparse.ArgumentParser(prog="pulseboard " + argv[0])
    p.add_argument("command", choices=[REPORT_COMMAND])
    p.add_argument("--feed", required=True)
    p.add_argument("--history", required=True)
    p.add_argument("--period-hours", type=float, default=periodic.PERIOD_HOURS)
    args = p.parse_args(argv)
    spark = build_session(f"pulseboard-{args.command}")
    periodic.extend_history(spark, read_feed(spark, args.feed), args.history, dt.datetime.now(dt.timezone.utc), args.period_hours)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0] in STORE_COMMANDS:
        return run_store(argv)
    if argv and argv[0] == REPORT_COMMAND:
        return run_report(argv)
    if argv and argv[0] in STREAM_COMMANDS:
        return run_stream(argv)
    jobs = registry()
    parser = argparse.ArgumentParser(prog="pulseboard", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, 'list', or a streaming command")
    parser.add_argument("location", nargs="?", help="folder of tables (store and feed)")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.location:
        parser.error(f"unknown job {args.job!r} or missing location; try 'list'")
    spark = build_session(f"pulseboard-{args.job}")
    result = jobs[args.job](spark, args.location)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
