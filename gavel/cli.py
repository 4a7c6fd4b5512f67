"""Command line: run the reminder jobs or write a named report.

Meant for ``spark-submit`` with the package shipped as ``--py-files``
(the session takes the cluster's settings), or ``python -m gavel``
locally::

    spark-submit --py-files gavel.zip gavel/cli.py run --tables /data/auction \\
        --store /shared/reminders --now 2024-01-15T12:00:00 --interval 24 [--job payment]
    python -m gavel report outstanding_invoices --tables /data/auction --out /tmp/oi

    python -m gavel stream dispatch --source /landing/registrations --tables /data/auction \\
        --checkpoint /shared/ck/dispatch --out /shared/reminders --now 2024-01-15T12:00:00
    python -m gavel stream throttle --source /landing/requests --tables /data/auction \\
        --checkpoint /shared/ck/throttle --out /shared/throttle [--every "1 minute"]
    python -m gavel stream registrations --source /landing/registrations --tables /data/auction \\
        --checkpoint /shared/ck/registrations --out /shared/reminders --interval 1

``run`` gates and commits each job (all three unless ``--job`` is given)
and prints one line per job: whether it ran, and why not; ``--last-run``
(GMT) is taken over for jobs that have no stored last run yet.  ``report``
writes the named report to Parquet.  ``stream`` runs one of the streams
(``dedupe``, ``throttle``, ``dispatch``) on a checkpoint: until caught up,
or continuously with ``--every``.  A dispatch serves one run, at ``--now``.

``stream registrations`` and ``stream invoices`` are services to call from a
scheduler at every run.  They file what has arrived (registrations, or invoice
versions in ``invoice_change*.parquet`` files) and make all runs that are due
since the last call.  ``--interval`` gives the first one's start.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from gavel import queries
from gavel.codes import JOBS, RunClock
from gavel.plans import replay, reports
from gavel.plans.jobs import run_job
from gavel.sinks.store import ReminderStore
from gavel.sources.tables import Tables
from gavel.streaming import attempts, dispatch, invoices, registrations
from gavel.streaming.sinks import BatchLog, source_stream


def report_functions() -> dict:
    """Every named report taking (spark, folder)."""
    found = {}
    for module in (queries, reports, replay, attempts, dispatch, registrations):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "location"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gavel")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="gate and commit reminder jobs")
    run.add_argument("--tables", required=True)
    run.add_argument("--store", required=True)
    run.add_argument("--now", required=True, type=datetime.fromisoformat)
    run.add_argument("--interval", type=int, default=24)
    run.add_argument("--last-run", type=datetime.fromisoformat)
    run.add_argument("--job", choices=JOBS, action="append")
    stm = sub.add_parser("stream", help="run a stream on a checkpoint")
    stm.add_argument("kind", choices=["dedupe", "throttle", "dispatch", "registrations", "invoices"])
    stm.add_argument("--source", required=True, help="folder the request or registration files land in")
    stm.add_argument("--tables", required=True)
    stm.add_argument("--checkpoint", required=True)
    stm.add_argument("--out", required=True, help="decision log, or store folder for dispatch")
    stm.add_argument("--every", default=None, help="processing-time trigger; default: run until caught up")
    stm.add_argument("--files-per-batch", type=int, default=None)
    stm.add_argument("--disorder", type=float, default=1, help="hours that throttled requests wait for earlier ones")
    stm.add_argument("--now", type=datetime.fromisoformat, help="time of the run a dispatch catches up on")
    stm.add_argument("--last-run", type=datetime.fromisoformat, help="time of the run before; default: by the interval")
    stm.add_argument("--interval", type=int, default=24)
    rep = sub.add_parser("report", help="write a named report to Parquet")
    rep.add_argument("name", choices=sorted(report_functions()))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    if args.command == "stream" and args.kind in SERVICES and args.every is not None:
        parser.error(f"call {args.kind} from a scheduler at every run")
    if args.command == "stream" and args.kind == "dispatch" and args.now is None:
        parser.error("a dispatch stream takes --now; registrations may also arrive before their auction is due")

    spark = SparkSession.builder.appName("gavel").getOrCreate()
    if args.command == "run":
        t = Tables.load(spark, args.tables)
        store = ReminderStore(spark, args.store)
        new = [job for job in args.job or JOBS if store.last_run(job) is None]
        if args.last_run and new:
            store.seed_state(args.last_run, args.interval, new)
        for job in args.job or JOBS:
            gate = run_job(t, store, job, args.now, args.interval).gate
            print(f"{job}: {'ran' if gate.ran else 'refused: ' + gate.reason}")
    elif args.command == "stream":
        query = start_stream(spark, args)
        if query is not None and args.every is not None:
            query.awaitTermination()
    else:
        report_functions()[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)


def _file_registrations(spark: SparkSession, args, store: ReminderStore) -> None:
    stream = dispatch.registrations_stream(spark, args.source, args.files_per_batch)
    registrations.file_registrations(stream, store, args.checkpoint)


def _file_invoices(spark: SparkSession, args, store: ReminderStore) -> None:
    stream = source_stream(spark, args.source, "invoice_change", invoices.VERSION_SCHEMA, args.files_per_batch)
    invoices.file_changes(stream, store, args.checkpoint)


# What takes in new rows, what makes the runs that are due, and the jobs these belong to.
SERVICES = {
    "registrations": (_file_registrations, registrations.remind_registered, ["registration"]),
    "invoices": (_file_invoices, invoices.remind_invoiced, list(invoices.JOBS)),
}


def start_stream(spark: SparkSession, args):
    """Start the chosen stream; returns the query (running when a trigger interval is set)."""
    t = Tables.load(spark, args.tables)
    if args.kind in SERVICES:
        collect, remind, jobs = SERVICES[args.kind]
        store = ReminderStore(spark, args.out)
        now = args.now or datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
        if store.last_run(jobs[0]) is None:
            store.seed_state(args.last_run or now - timedelta(hours=args.interval), args.interval, jobs)
        collect(spark, args, store)
        print(f"{args.kind}: {remind(t, store, now)} runs")
        return None
    if args.kind == "dispatch":
        stream = dispatch.registrations_stream(spark, args.source, args.files_per_batch)
        store = ReminderStore(spark, args.out)
        clock = RunClock(args.now, args.last_run, args.interval)
        return dispatch.start_dispatch(stream, t, store, args.checkpoint, clock, processing_time=args.every)
    stream = attempts.attempts_stream(spark, args.source, args.files_per_batch)
    if args.kind == "dedupe":
        return attempts.start_attempt_dedupe(stream, BatchLog(args.out), args.checkpoint, args.every)
    log = attempts.ThrottleLog(args.out, t.account, timedelta(hours=args.disorder))
    return attempts.start_throttle(stream, log, args.checkpoint, args.every)


if __name__ == "__main__":
    main()
