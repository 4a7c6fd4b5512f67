"""Stores under several writers and broken-off runs, keyed tables, and the services built on them."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import reduce
from threading import Barrier

import pytest
from pyspark.sql import DataFrame

from gavel.codes import REPORT_RUN, RunClock
from gavel.operators.dispatch import one_after_another
from gavel.plans.jobs import job_outcomes, run_all
from gavel.session import fresh_folder
from gavel.sinks import keyed
from gavel.sinks.store import ReminderStore, messages_of
from gavel.streaming import invoices as iv
from gavel.streaming import registrations as rg
from tests.frames import bundle, money

NOW = REPORT_RUN.now
USERS = [
    {"id": i, "account_id": 1, "username": f"u{i}", "email": f"u{i}@example.com", "user_status_id": 1, "flag": 0}
    for i in range(1, 6)
]
ACCOUNT = {"id": 1, "active": 1, "is_main": 1, "payment_reminder_frequency": 24, "pickup_reminder_frequency": 24}


def invoice(i: int, **changes) -> dict:
    row = {"id": i, "invoice_no": i, "account_id": 1, "bidder_id": i, "invoice_status_id": 1, "cash_discount": 0}
    return row | {"bid_total": money("10"), "buyers_premium": money("1"), "tax": money("0")} | changes


def tables(spark, *invoices: dict):
    items = [{"id": i, "invoice_id": i, "lot_item_id": i, "hammer_price": money("1"), "active": 1} for i in range(1, 6)]
    lots = [{"id": i, "account_id": 1, "active": 1} for i in range(1, 6)]
    listings = [{"id": i, "auction_id": 1, "lot_item_id": i, "lot_num": 1, "lot_status_id": 1} for i in range(1, 6)]
    return bundle(
        spark, users=USERS, account=[ACCOUNT], auction_parameters=[{"account_id": 1, "reg_reminder_email": 48}],
        invoice=list(invoices), invoice_item=items, lot_item=lots, auction_lot_item=listings,
    )


def test_parallel_appends_leave_one_row_for_each_key(spark, monkeypatch):
    root = fresh_folder(spark, "test-parallel")
    t = tables(spark, *[invoice(i) for i in range(1, 6)])
    messages = messages_of(job_outcomes(t, "payment", REPORT_RUN)).checkpoint()
    barrier, write = Barrier(2), ReminderStore._unsent

    def both_at_once(self, rows, view):
        done = write(self, rows, view)
        if not view.get("outbox"):
            barrier.wait(60)  # nobody commits before both have written
        return done

    monkeypatch.setattr(ReminderStore, "_unsent", both_at_once)
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda part: ReminderStore(spark, root).append_outbox(part), [messages, messages.limit(3)]))
    assert sorted(r.invoice_id for r in ReminderStore(spark, root).outbox().collect()) == [1, 2, 3, 4, 5]


def test_records_of_several_jobs_are_written_as_they_come(spark):
    """A task that sorted its records by job before writing them would need memory for all of them."""
    t, root = tables(spark, *[invoice(i, invoice_status_id=1 + i % 2) for i in range(1, 6)]), fresh_folder(spark, "test-audit")
    both = job_outcomes(t, "payment", REPORT_RUN).unionByName(job_outcomes(t, "pickup", REPORT_RUN)).coalesce(1)
    store = ReminderStore(spark, root)
    store.write_audit(both, None, NOW, ["payment", "pickup"])
    written = [f for _, _, files in os.walk(store.path("audit").removeprefix("file:")) for f in files if f.endswith(".parquet")]
    assert len(written) == 1
    found = {job: sorted(r.invoice_id for r in store.audit(job, NOW).collect()) for job in ("payment", "pickup", "all")}
    assert found == {"payment": [2, 4], "pickup": [1, 3, 5], "all": []}


def test_messages_are_shuffled_before_they_are_sorted(spark):
    messages = messages_of(job_outcomes(tables(spark, invoice(1)), "payment", REPORT_RUN).localCheckpoint())
    plan = messages._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort " not in plan[plan.index("Exchange") :]


@pytest.mark.parametrize("stop", ["audit", "outbox", None])
def test_a_retry_on_changed_tables_agrees_with_what_was_sent(spark, stop):
    root = fresh_folder(spark, "test-retry")
    ReminderStore(spark, root).seed_state(REPORT_RUN.last_run, 24, ["payment", "pickup", "registration"])
    before = tables(spark, *[invoice(i) for i in range(1, 6)])
    after = tables(spark, *[invoice(i, invoice_status_id=2 if i < 4 else 1) for i in range(1, 6)])
    run_all(before, ReminderStore(spark, root), NOW, stop_after=stop)
    run_all(after, ReminderStore(spark, root), NOW)
    # a later run, too soon for the frequency, must see that this one has run
    run_all(after, ReminderStore(spark, root), NOW + timedelta(hours=1))
    store = ReminderStore(spark, root)
    records = store.reconciled().collect()
    want = {("payment", i) for i in range(1, 6)} if stop != "audit" else {*[("payment", 4), ("payment", 5)], *[("pickup", i) for i in (1, 2, 3)]}
    assert {(r.job, r.invoice_id) for r in records} == want
    assert all(r.messages == (r.outcome == "created") == 1 for r in records)
    assert {(r.job, r.invoice_id) for r in store.outbox().collect()} == want
    queued = {(r.job, r.run_ts): r.queued for r in store.stats().collect() if r.ran}
    assert queued["payment", NOW] == len([k for k in want if k[0] == "payment"])
    assert store.last_run("payment") == NOW


def test_keyed_table_equals_a_dictionary_and_writes_only_changes(spark, monkeypatch):
    monkeypatch.setattr(keyed, "MOST_CHANGES", 2)
    monkeypatch.setattr(keyed, "BUCKETS", 4)
    table, want, rng = keyed.KeyedTable(spark, fresh_folder(spark, "test-keyed")), {}, random.Random(5)
    for step in range(9):
        rows = {(rng.randrange(40), None if rng.random() < 0.1 else "k"): step for _ in range(1 if step % 2 else 25)}
        rows = {k: v for k, v in rows.items() if k[1]}
        want |= rows
        table.upsert(spark.createDataFrame([(*k, v) for k, v in rows.items()], "a int, b string, v int"), ["a", "b"])
        assert {(r.a, r.b): r.v for r in table.read().collect()} == want
    commits = table.log.view()["buckets"].values()
    assert max(map(len, commits)) <= 3
    before = set(os.listdir(table.files.removeprefix("file:")))
    table.upsert(spark.createDataFrame([(1, "k", 99)], "a int, b string, v int"), ["a", "b"])
    first = [f for f in os.listdir(table.files.removeprefix("file:")) if f not in before]
    buckets = {b for f in first for b in os.listdir(f"{table.files.removeprefix('file:')}/{f}") if b.startswith("bucket")}
    assert len(buckets) == 1


def auctions_in(days: int) -> dict:
    start = NOW + timedelta(days=days)
    return {"id": days, "account_id": 1, "sale_no": days, "auction_status_id": 1, "auction_type": "L",
            "start_date_gmt": start}


def test_early_registrations_wait_for_their_auction_across_restarts(spark):
    t = bundle(
        spark, users=USERS, account=[ACCOUNT], auction_parameters=[{"account_id": 1, "reg_reminder_email": 48}],
        auction=[auctions_in(4), auctions_in(5), auctions_in(60)],
    )
    root = fresh_folder(spark, "test-waiting")
    ReminderStore(spark, root).seed_state(NOW, 24, ["registration"])
    schema = "auction_id long, user_id long, bidder_num string, registered_on timestamp_ntz"

    def arrive(*rows) -> None:
        batch = spark.createDataFrame([(a, u, None, on) for a, u, on in rows], schema)
        rg.waiting_room(ReminderStore(spark, root)).write(batch, arrive.batches)
        arrive.batches += 1

    arrive.batches = 0
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", "made-up")
    arrive((4, 1, NOW), (4, 1, NOW + timedelta(minutes=5)), (5, 2, NOW), (60, 3, NOW))
    sent = {}
    for hours in range(1, 100, 7):
        if hours == 50:
            arrive((4, 4, NOW + timedelta(hours=49)), (4, 5, NOW + timedelta(hours=47)))
        now = NOW + timedelta(hours=hours)
        rg.remind_registered(t, ReminderStore(spark, root), now)
        for r in ReminderStore(spark, root).outbox().collect():
            assert sent.setdefault((r.auction_id, r.user_id), r.run_ts) == r.run_ts <= now
    at = {(4, 1): 48, (5, 2): 72, (4, 4): 49}
    assert {k: v for k, v in sent.items() if k != (4, 5)} == {k: NOW + timedelta(hours=h) for k, h in at.items()}


def test_invoice_changes_for_any_split_and_late_arrival(spark):
    day = timedelta(days=1)
    changes = [
        (invoice(1), NOW), (invoice(1, invoice_status_id=2), NOW + 3 * day),
        (invoice(2), NOW), (invoice(2, total_payment=money("11")), NOW + 2 * day),
        (invoice(3), NOW + 5 * day), (invoice(4, invoice_status_id=2), NOW + day),
        (invoice(4, invoice_status_id=3), NOW + 4 * day),
    ]
    rows = [tuple((row | {"changed_on": on}).get(f) for f in iv.VERSION_SCHEMA.fieldNames()) for row, on in changes]
    want = {
        ("payment", 1): (0, 2, 3), ("pickup", 1): (3, 6, 4), ("payment", 2): (0, 1, 2), ("payment", 3): (5, 6, 2),
        ("pickup", 4): (1, 3, 3),
    }
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", "made-up")
    for parts, stops in [([rows], [6]), ([rows[::-1][:3], rows[::-1][3:]], [6]), ([rows[:1] + rows[2:3], rows], [0, 1, 6])]:
        root = fresh_folder(spark, "test-invoices")
        ReminderStore(spark, root).seed_state(NOW - day, 24, iv.JOBS)
        for k, stop in enumerate(stops):
            for j, part in enumerate(parts if len(stops) == 1 else parts[k : k + 1]):
                batch = spark.createDataFrame(part, iv.VERSION_SCHEMA)
                iv._changes(ReminderStore(spark, root)).write(batch, 10 * k + j)
            iv.remind_invoiced(tables(spark), ReminderStore(spark, root), NOW + stop * day)
        got = {
            (r.job, r.invoice_id): ((r.first_run_ts - NOW).days, (r.last_run_ts - NOW).days, r.runs)
            for r in iv.reminded_invoices(ReminderStore(spark, root)).collect()
        }
        assert got == want


def test_jobs_put_together_keep_tasks_of_their_own(spark):
    jobs = [spark.range(20 * k, 20 * k + 20).repartition(4, "id").selectExpr("id", "id % 2 AS odd") for k in range(3)]
    assert reduce(DataFrame.union, jobs).rdd.getNumPartitions() == 4
    together = one_after_another(jobs)
    assert together.rdd.getNumPartitions() == 12
    assert sorted(r.id for r in together.collect()) == list(range(60))


def test_messages_of_runs_made_in_one_go_are_complete_and_small(spark):
    hour, runs = timedelta(hours=1), 2000
    root, last = fresh_folder(spark, "test-series"), NOW + (runs - 1) * timedelta(hours=1)
    store = ReminderStore(spark, root)
    t = tables(spark, *[invoice(i) for i in range(1, 6)])
    outcomes = job_outcomes(t, "payment", REPORT_RUN)
    store.append_outbox(messages_of(outcomes.filter("invoice_id = 1")))  # the first run has reached one invoice
    parts = [(NOW, 1500), (NOW + 1000 * hour, 1000)]  # records that overlap by 500 runs
    series = outcomes.drop("run_ts").crossJoin(
        spark.createDataFrame([(*p, 1) for p in parts], "run_ts timestamp_ntz, runs int, step_hours int")
    )
    attempt = store.write_audit(series, None, last, ["payment"])
    store.send(attempt, ["payment"], last, 1, NOW)
    # a single run within the series finds its messages sent
    store.append_outbox(messages_of(job_outcomes(t, "payment", RunClock(NOW + 5 * hour, None, 24))))
    outbox = ReminderStore(spark, root).outbox()
    assert outbox.count() == outbox.select("invoice_id", "run_ts").distinct().count() == 5 * runs
    assert outbox.select("message_key").distinct().count() == 5 * runs
    assert store.audit("payment", last).count() == 5 * (1500 + 1000)
    files = [f"{at}/{f}" for at, _, fs in os.walk(root.removeprefix("file:")) for f in fs if f.endswith(".parquet")]
    assert sum(os.path.getsize(f) for f in files if "/outbox" in f) < 20 * 5 * runs
