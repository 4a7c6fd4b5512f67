"""Streams equal their batch answers for any split into batches, and across a restart."""

import os
import shutil
import tempfile
from datetime import timedelta

import pyarrow.parquet as pq

from gavel.codes import REPORT_RUN
from gavel.sinks.store import ReminderStore
from gavel.sources.tables import Tables
from gavel.streaming import attempts as sa
from gavel.streaming import dispatch as sd
from gavel.streaming.sinks import BatchLog
from tests.oracle import diff, duck, rows_of_spark, rows_of_sql


def _split(src_dir: str, table: str, parts: int, order: str | None, dest: str, first: int = 0, last: int | None = None):
    """Write ``table`` as ``parts`` files in arrival order; only files first..last-1 are written."""
    data = pq.read_table(f"{src_dir}/{table}.parquet")
    if order:
        data = data.sort_by([(order, "ascending"), ("attempt_id", "ascending")] if order == "received_at" else order)
    n = data.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(first, parts if last is None else last):
        path = f"{dest}/{table}-{i:03d}.parquet"
        pq.write_table(data.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _folder(src_dir: str) -> str:
    dest = tempfile.mkdtemp(prefix="gavel-stream-test-")
    for name in ("account", "auction", "auction_cache", "auction_lot_item", "auction_parameters", "users",
                 "email_template", "invoice", "invoice_item", "lot_item"):
        shutil.copy(f"{src_dir}/{name}.parquet", dest)
    return dest


def test_throttle_stream_any_split_and_restart(spark, data_root):
    src = f"{data_root}/sf0.01"
    want = rows_of_sql(duck(src), sa.THROTTLE_STREAM_SQL, ["attempt_id", "job", "account_id", "requested_at", "accepted"])
    for parts in (1, 7):
        dest = _folder(src)
        _split(src, "reminder_attempt", parts, "received_at", dest)
        got = rows_of_spark(sa.throttle_stream(spark, dest, files_per_batch=1))
        assert diff(got, want) == ""
    # Stop after three of six files, then restart on the same checkpoint.
    dest = _folder(src)
    root = tempfile.mkdtemp(prefix="gavel-throttle-restart-")
    log = sa.ThrottleLog(f"{root}/log", Tables.load(spark, dest).account)
    _split(src, "reminder_attempt", 6, "received_at", dest, 0, 3)
    sa.start_throttle(sa.attempts_stream(spark, dest, 1), log, f"{root}/checkpoint")
    _split(src, "reminder_attempt", 6, "received_at", dest, 3, 6)
    sa.start_throttle(sa.attempts_stream(spark, dest, 1), log, f"{root}/checkpoint")
    assert diff(rows_of_spark(sa.decision_view(spark, log)), want) == ""


def test_throttle_stream_takes_files_in_any_order(spark, data_root):
    src = f"{data_root}/sf0.01"
    want = rows_of_sql(duck(src), sa.THROTTLE_STREAM_SQL, ["attempt_id", "job", "account_id", "requested_at", "accepted"])
    dest = _folder(src)
    _split(src, "reminder_attempt", 5, "received_at", dest)
    for turn, i in enumerate([2, 0, 1, 4, 3]):
        os.utime(f"{dest}/reminder_attempt-{i:03d}.parquet", (1_700_000_000 + turn, 1_700_000_000 + turn))
    # the files overtake each other by up to three fifths of the requests' half year
    got = rows_of_spark(sa.throttle_stream(spark, dest, files_per_batch=1, disorder=timedelta(days=130)))
    assert diff(got, want) == ""


def test_attempt_dedupe_across_batches_and_restart(spark, data_root):
    src = f"{data_root}/odd"
    cols = ["attempt_id", "job", "account_id", "requested_at", "first_received_at", "deliveries"]
    want = rows_of_sql(duck(src), sa.ATTEMPT_DEDUPE_STREAM_SQL, cols)
    dest = _folder(src)
    root = tempfile.mkdtemp(prefix="gavel-dedupe-restart-")
    log = BatchLog(f"{root}/log")
    _split(src, "reminder_attempt", 5, "received_at", dest, 0, 2)
    sa.start_attempt_dedupe(sa.attempts_stream(spark, dest, 1), log, f"{root}/checkpoint")
    _split(src, "reminder_attempt", 5, "received_at", dest, 2, 5)
    sa.start_attempt_dedupe(sa.attempts_stream(spark, dest, 1), log, f"{root}/checkpoint")
    assert diff(rows_of_spark(sa.dedupe_log_view(spark, log).select(*cols)), want) == ""


def test_dispatch_stream_split_restart_equals_batch(spark, data_root):
    src = f"{data_root}/sf0.01"
    cols = ["auction_id", "user_id", "account_id", "anchor_ts", "email", "template", "priority"]
    want = rows_of_sql(duck(src), sd.DISPATCH_STREAM_SQL, cols)
    dest = _folder(src)
    root = tempfile.mkdtemp(prefix="gavel-dispatch-restart-")
    store = ReminderStore(spark, root)
    t = Tables.load(spark, dest)
    _split(src, "auction_bidder", 6, None, dest, 0, 2)
    sd.start_dispatch(sd.registrations_stream(spark, dest, 1), t, store, f"{root}/checkpoint", REPORT_RUN)
    _split(src, "auction_bidder", 6, None, dest, 2, 6)
    sd.start_dispatch(sd.registrations_stream(spark, dest, 2), t, store, f"{root}/checkpoint", REPORT_RUN)
    got = rows_of_spark(store.outbox().select(*cols))
    assert diff(got, want) == ""
    # Every candidate has one audit record, whatever the batches.
    audit = store.spark.read.parquet(store.path("audit_log"))
    assert audit.count() == duck(src).sql(
        __import__("gavel.operators.dispatch", fromlist=["x"])._outcomes_sql()
        + "SELECT COUNT(*) FROM classified WHERE job = 'registration'"
    ).fetchall()[0][0]


def test_two_streams_share_a_store_and_run_at_their_own_time(spark, data_root, tmp_path):
    from datetime import datetime, timedelta

    from gavel.cli import main
    from gavel.codes import RunClock
    from gavel.operators.registration import registered_bidders

    src, out = f"{data_root}/sf0.01", str(tmp_path / "store")
    times = [datetime(2024, 1, 15, 12), datetime(2024, 1, 17, 12)]
    for now in times:
        main(["stream", "dispatch", "--source", src, "--tables", src, "--out", out, "--now", now.isoformat(),
              "--checkpoint", str(tmp_path / f"ck{now.day}")])
    t = Tables.load(spark, src)
    want = {now: registered_bidders(t, RunClock(now, now - timedelta(hours=24), 24)).count() for now in times}
    audit = spark.read.parquet(f"{out}/audit_log")
    assert {r["run_ts"]: r["count"] for r in audit.groupBy("run_ts").count().collect()} == want and all(want.values())


def test_continuous_dispatch_asks_for_the_time_of_every_batch(spark, data_root):
    from datetime import timedelta

    from gavel.codes import RunClock

    src = f"{data_root}/sf0.01"
    dest = _folder(src)
    _split(src, "auction_bidder", 3, None, dest)
    root = tempfile.mkdtemp(prefix="gavel-dispatch-clock-")
    store, asked = ReminderStore(spark, root), []

    def clock():
        asked.append(REPORT_RUN.now + timedelta(minutes=len(asked)))
        return RunClock(asked[-1], None, 24)

    sd.start_dispatch(sd.registrations_stream(spark, dest, 1), Tables.load(spark, dest), store, f"{root}/ck", clock)
    seen = {r.run_ts for r in spark.read.parquet(store.path("audit_log")).select("run_ts").distinct().collect()}
    assert len(asked) == 3 and seen and seen <= set(asked)
