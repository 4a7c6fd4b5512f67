"""Edge cases on small hand-built rows: money, windows, gates, state, plans."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from gavel.codes import REPORT_RUN, RunClock
from gavel.functions.columns import cents, reminder_name, to_gmt, truncate_to_second
from gavel.operators import auctions, billing, dispatch, ordered, schedule
from gavel.plans.jobs import job_outcomes, run_all, run_job
from gavel.session import fresh_folder
from gavel.sinks.store import ReminderStore
from gavel.sources.tables import SchemaMismatch, Tables, read_table
from tests.frames import bundle, money, ts

ACTIVE_ACCOUNT = {"id": 1, "active": 1, "is_main": 1, "payment_reminder_frequency": 24,
                  "pickup_reminder_frequency": 12, "created_on": ts("2020-01-01")}


def test_cents_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(money("10.0050"),), (money("-0.1250"),), (money("2.3449"),)], "x decimal(16,4)")
    assert [r[0] for r in df.select(cents("x")).collect()] == [Decimal("10.01"), Decimal("-0.13"), Decimal("2.34")]


def _invoice(**kw):
    base = {"id": 10, "invoice_no": 500, "account_id": 1, "bidder_id": 7, "invoice_status_id": 1,
            "bid_total": money("101"), "buyers_premium": money("0"), "tax": money("0"), "cash_discount": 1,
            "created_on": ts("2024-01-01")}
    base.update(kw)
    return base


# A made-up bidder for these tests.
USER = {"id": 7, "account_id": 1, "username": "Test User", "email": "made-up@example.test",
        "user_status_id": 1, "flag": 0, "created_on": ts("2023-01-01")}


def test_ledger_discount_example(spark):
    t = bundle(spark, invoice=[_invoice()], users=[USER], account=[ACTIVE_ACCOUNT],
               auction_parameters=[{"account_id": 1, "cash_discount": money("0.50"), "reg_reminder_email": 24}])
    row = billing.invoice_ledger(t).collect()[0]
    assert row.cash_discount == Decimal("0.51") and row.total == Decimal("100.50")
    assert row.balance == Decimal("100.50")


def test_discount_rate_null_row_vs_missing_row(spark):
    t = bundle(spark, invoice=[_invoice(id=1, account_id=1), _invoice(id=2, account_id=2)],
               auction_parameters=[{"account_id": 1, "cash_discount": None}])
    rates = {r.invoice_id: r.rate for r in billing.with_discount_rate(t.invoice, t.auction_parameters).collect()}
    assert rates == {1: Decimal("0.00"), 2: None}


def test_flagged_invoice_without_parameters_has_null_balance(spark):
    accounts = [ACTIVE_ACCOUNT, dict(ACTIVE_ACCOUNT, id=2, is_main=0)]
    t = bundle(spark, invoice=[_invoice(account_id=2)], users=[USER], account=accounts)
    report = billing.ledger_null_balance_report(t).collect()
    assert [(r.invoice_id, r.reason) for r in report] == [(10, "missing_parameters")]
    assert billing.outstanding_invoices(t).count() == 0


def test_duplicate_parameters_fail(spark):
    t = bundle(spark, invoice=[_invoice()],
               auction_parameters=[{"account_id": 1, "cash_discount": money("1")}] * 2)
    with pytest.raises(Exception):
        billing.with_discount_rate(t.invoice, t.auction_parameters).collect()


def test_two_main_accounts_fail(spark):
    t = bundle(spark, account=[ACTIVE_ACCOUNT, dict(ACTIVE_ACCOUNT, id=2)])
    with pytest.raises(Exception):
        schedule.main_account_settings(t.account).collect()


def _auction(aid, start, kind="L", status=1):
    return {"id": aid, "account_id": 1, "sale_no": aid, "auction_status_id": status, "auction_type": kind,
            "start_date_gmt": start, "created_on": ts("2023-01-01")}


def test_long_lead_window_bounds(spark):
    now = REPORT_RUN.now
    starts = {1: now + timedelta(hours=24), 2: now + timedelta(hours=48), 3: now + timedelta(hours=24, seconds=-1),
              4: now + timedelta(hours=48, seconds=1)}
    t = bundle(spark, auction=[_auction(a, s) for a, s in starts.items()], account=[ACTIVE_ACCOUNT],
               auction_parameters=[{"account_id": 1, "reg_reminder_email": 48}])
    due = {r.auction_id: r.branch for r in auctions.due_live_auctions(t).collect()}
    assert due == {1: "long", 2: "long"}
    bounds = {r.auction_id: r.bound for r in auctions.window_bound_auctions(t).collect()}
    assert bounds == {1: "lower", 2: "upper"}


def test_short_lead_window_ignores_last_run(spark):
    now = REPORT_RUN.now
    starts = {1: now, 2: now + timedelta(hours=12), 3: now - timedelta(hours=1)}
    t = bundle(spark, auction=[_auction(a, s) for a, s in starts.items()], account=[ACTIVE_ACCOUNT],
               auction_parameters=[{"account_id": 1, "reg_reminder_email": 12}])
    assert {r.auction_id for r in auctions.due_live_auctions(t).collect()} == {1, 2}
    assert {r.auction_id for r in auctions.missed_short_lead_auctions(t).collect()} == {3}


def test_timed_auction_uses_only_first_lot_end(spark):
    now = REPORT_RUN.now
    lots = [
        {"id": 1, "auction_id": 9, "lot_item_id": 1, "lot_num": 1, "lot_status_id": 1, "end_date_gmt": now},
        {"id": 2, "auction_id": 9, "lot_item_id": 2, "lot_num": 2, "lot_status_id": 1,
         "end_date_gmt": now + timedelta(hours=30)},
    ]
    t = bundle(spark, auction=[_auction(9, None, "T")], account=[ACTIVE_ACCOUNT],
               auction_cache=[{"auction_id": 9, "total_lots": 2, "modified_on": now}], auction_lot_item=lots,
               auction_parameters=[{"account_id": 1, "reg_reminder_email": 48}])
    # The first lot ends at now, before the long window [last run + 48h, now + 48h].
    assert auctions.due_timed_auctions(t).count() == 0
    first = auctions.timed_auction_first_end(t).collect()[0]
    assert first.first_end == now and first.lots == 2


def test_schedule_matches_run_by_run_rule(spark):
    now = REPORT_RUN.now
    starts = [now + timedelta(hours=h, minutes=m) for h in range(0, 60, 7) for m in (0, 30)]
    t = bundle(spark, auction=[_auction(i, s) for i, s in enumerate(starts)], account=[ACTIVE_ACCOUNT],
               auction_parameters=[{"account_id": 1, "reg_reminder_email": 30}])
    first = datetime(2024, 1, 15, 13)
    got = {(r.run_ts, r.auction_id) for r in auctions.due_auction_schedule(t, first, runs=20).collect()}
    want = set()
    for k in range(20):
        clock = RunClock(first + timedelta(hours=k), first + timedelta(hours=k - 1), 24)
        want |= {(clock.now, r.auction_id) for r in auctions.due_live_auctions(t, clock).collect()}
    assert got == want and got


def test_positions_follow_sort_order(spark):
    rows = [(a, u) for a in (3, 1, 2) for u in (5, 4, 4)]
    df = spark.createDataFrame(rows, "auction_id bigint, user_id bigint").repartition(3)
    out = ordered.with_positions(df, ["auction_id", "user_id"]).orderBy("pos").collect()
    assert [r.pos for r in out] == list(range(1, 10))
    assert [(r.auction_id, r.user_id) for r in out] == sorted(rows)


def test_throttle_example(spark):
    base = datetime(2024, 1, 1)
    attempts = [{"attempt_id": i, "job": "payment", "account_id": 1, "requested_at": base + timedelta(hours=h),
                 "received_at": base + timedelta(hours=h)} for i, h in enumerate([0, 20, 24, 40, 48])]
    t = bundle(spark, reminder_attempt=attempts, account=[ACTIVE_ACCOUNT])
    got = {r.attempt_id: r.accepted for r in schedule.throttle(t.reminder_attempt, t.account).collect()}
    assert got == {0: True, 1: False, 2: True, 3: False, 4: True}


def test_gmt_conversion_and_truncation(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 20, 0, 5, 999999),)], "t timestamp_ntz")
    row = df.select(to_gmt("t").alias("g"), truncate_to_second("t").alias("s")).collect()[0]
    assert row.g == datetime(2024, 1, 2, 1, 0, 5) and row.s == datetime(2024, 1, 1, 20, 0, 5)


def test_reminder_name(spark):
    df = spark.createDataFrame([("Payment_Reminder",), ("ÉTAT",), (" a_b",)], "template string")
    assert [r[0] for r in df.select(reminder_name("template")).collect()] == ["payment", "état", " a"]


def test_outcomes_first_match_wins(spark):
    users = [dict(USER, id=7, email=None), dict(USER, id=8, email="0"), dict(USER, id=9, email=" ")]
    invoices = [_invoice(id=i, bidder_id=u, cash_discount=0) for i, u in [(1, 7), (2, 8), (3, 9)]]
    t = bundle(spark, invoice=invoices, users=users, account=[ACTIVE_ACCOUNT],
               email_template=[{"account_id": 1, "template": "payment_reminder", "disabled": 1}],
               auction_parameters=[{"account_id": 1, "cash_discount": money("0")}])
    got = {r.invoice_id: r.outcome for r in dispatch.classify_outcomes(t).collect() if r.job == "payment"}
    assert got == {1: "missing_email", 2: "missing_email", 3: "template_disabled"}


def test_schema_mismatch_fails(spark, tmp_path):
    path = str(tmp_path)
    spark.createDataFrame([(1, "x")], "id bigint, name string").write.parquet(f"{path}/account.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, "account")


def test_commit_retry_adds_nothing_and_state_is_written_last(spark):
    t = bundle(spark, invoice=[_invoice(cash_discount=0)], users=[USER], account=[ACTIVE_ACCOUNT],
               auction_parameters=[{"account_id": 1, "cash_discount": money("0")}])
    store = ReminderStore(spark, fresh_folder(spark, "test-retry"))
    store.seed_state(REPORT_RUN.last_run, 24, ["payment"])
    run_job(t, store, "payment", REPORT_RUN.now, stop_after="outbox")
    assert store.last_run("payment") == REPORT_RUN.last_run
    run_job(t, store, "payment", REPORT_RUN.now)
    assert store.outbox().count() == 1
    assert store.last_run("payment") == REPORT_RUN.now
    third = run_job(t, store, "payment", REPORT_RUN.now)
    assert not third.gate.ran and third.gate.reason == "timeout_not_expired"
    assert store.outbox().count() == 1


def test_invoice_settled_before_the_retry_is_not_reminded(spark):
    def tables(**invoice):
        return bundle(spark, invoice=[_invoice(cash_discount=0, **invoice)], users=[USER], account=[ACTIVE_ACCOUNT],
                      auction_parameters=[{"account_id": 1, "cash_discount": money("0")}])

    for retry in (lambda t, s: run_job(t, s, "payment", REPORT_RUN.now), lambda t, s: run_all(t, s, REPORT_RUN.now)):
        store = ReminderStore(spark, fresh_folder(spark, "test-settled"))
        store.seed_state(REPORT_RUN.last_run, 24, ["payment"])
        store.write_audit(job_outcomes(tables(), "payment", REPORT_RUN), "payment", REPORT_RUN.now)
        assert store.audit("payment", REPORT_RUN.now).count() == 1
        retry(tables(invoice_status_id=2), store)
        assert store.outbox().count() == 0 and store.audit("payment").count() == 0


def test_request_delivered_again_changes_nothing(spark):
    t = bundle(spark, invoice=[_invoice(cash_discount=0)], users=[USER], account=[ACTIVE_ACCOUNT],
               auction_parameters=[{"account_id": 1, "cash_discount": money("0")}])
    store = ReminderStore(spark, fresh_folder(spark, "test-again"))
    store.seed_state(REPORT_RUN.last_run, 24, ["payment", "registration"])

    def records():
        stats = sorted((r.job, r.ran, r.queued) for r in store.stats().collect())
        return stats, store.audit().count(), store.outbox().count()

    for job in ("payment", "registration"):
        run_job(t, store, job, REPORT_RUN.now)
    first = records()
    assert first == ([("payment", True, 1), ("registration", True, 0)], 1, 1)
    for job in ("payment", "registration"):
        assert not run_job(t, store, job, REPORT_RUN.now).gate.ran
    assert records() == first
    run_all(t, store, REPORT_RUN.now)
    assert [r for r in records()[0] if r[0] != "pickup"] == first[0] and records()[1:] == first[1:]


def test_refused_without_last_run_or_frequency(spark):
    t = bundle(spark, account=[dict(ACTIVE_ACCOUNT, payment_reminder_frequency=None)])
    store = ReminderStore(spark, fresh_folder(spark, "test-gate"))
    store.seed_state(None, 0, ["payment", "pickup"])
    assert run_job(t, store, "payment", REPORT_RUN.now, interval_hours=0).gate.reason == "no_last_run"
    assert run_job(t, store, "payment", REPORT_RUN.now, interval_hours=24).gate.reason == "frequency_undefined"
    with pytest.raises(ValueError):
        run_job(t, store, "registration", REPORT_RUN.now, interval_hours=None)


def test_plans_have_no_cartesian_product_or_python(spark, sf001):
    import inspect

    from gavel import queries as q

    python_allowed = {"throttle"}
    for name, fn in inspect.getmembers(q, inspect.isfunction):
        if fn.__module__ != q.__name__ or name.startswith("_"):
            continue
        plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        if name not in python_allowed:
            assert "Python" not in plan and "ArrowEval" not in plan, name


def test_filters_reach_the_scan(spark, sf001):
    from gavel import queries as q

    plan = q.outstanding_invoices(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(invoice_status_id), EqualTo(invoice_status_id,1)" in plan
    # Only the columns the ledger needs are read; the account flag filter is pushed too.
    assert "ReadSchema: struct<id:bigint,account_id:bigint,bidder_id:bigint,invoice_status_id:int" in plan
    assert "created_on" not in plan
    assert "PushedFilters: [IsNotNull(active), Not(EqualTo(active,0)), IsNotNull(id)]" in plan


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_throttle_splits_a_hot_key_exactly(spark, monkeypatch, broadcast_rows):
    import random

    # 0 forces the shuffle join of the entry table instead of its broadcast.
    monkeypatch.setattr(schedule, "ENTRY_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(7)
    base = datetime(2024, 1, 1)
    attempts, accounts = [], []
    # One hot key (account 1, payment) with most requests, a few small keys,
    # an account with frequency 0 and one with NULL frequency.
    freqs = {1: 24, 2: 5, 3: 0, 4: None}
    for acc, f in freqs.items():
        accounts.append(dict(ACTIVE_ACCOUNT, id=acc, is_main=int(acc == 1), payment_reminder_frequency=f))
    aid = 0
    for acc, n in {1: 3000, 2: 40, 3: 10, 4: 10}.items():
        t = base
        for _ in range(n):
            t += timedelta(minutes=rng.choice([0, 7, 30, 60, 61, 300, 1440]))
            attempts.append({"attempt_id": aid, "job": "payment", "account_id": acc, "requested_at": t,
                             "received_at": t})
            aid += 1
    t_ = bundle(spark, reminder_attempt=attempts, account=accounts)
    got = {r.attempt_id: r.accepted for r in schedule.throttle(t_.reminder_attempt, t_.account, partitions=16).collect()}
    want = {}
    for acc in freqs:
        rows = sorted((a["requested_at"], a["attempt_id"]) for a in attempts if a["account_id"] == acc)
        last, f = None, freqs[acc]
        for ts_, i in rows:
            ok = bool(f) and f > 0 and (last is None or ts_ >= last + timedelta(hours=f))
            if ok:
                last = ts_
            want[i] = ok
    assert got == want


def test_previous_value_across_partitions(spark):
    import random

    rng = random.Random(3)
    rows = [(k, rng.randrange(10_000), i) for i, k in enumerate([1] * 400 + [2] * 30 + [3])]
    df = spark.createDataFrame(rows, "k bigint, t bigint, i bigint")
    got = {r.i: r.prev for r in ordered.previous_value(df, ["k"], ["t", "i"], "i", "prev", partitions=9).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted((t, i) for kk, t, i in rows if kk == k)
        for j, (_, i) in enumerate(seq):
            want[i] = seq[j - 1][1] if j else None
    assert got == want


def test_command_line_runs_jobs_and_reports(spark, sf001, tmp_path, capsys):
    from gavel.cli import main, report_functions

    assert {"outstanding_invoices", "payment_reminders", "replay_attempt_log", "throttle_stream"} <= set(
        report_functions()
    )
    store = str(tmp_path / "store")
    main(["run", "--tables", sf001, "--store", store, "--now", "2024-01-15T12:00:00", "--job", "pickup"])
    # No stored last run and a 24-hour interval: the run resolves its last run and goes ahead.
    assert "pickup: ran" in capsys.readouterr().out
    assert ReminderStore(spark, store).outbox().count() > 0
    main(["report", "due_auctions", "--tables", sf001, "--out", str(tmp_path / "due")])
    assert spark.read.parquet(str(tmp_path / "due")).count() == auctions.due_auctions(Tables.load(spark, sf001)).count()


def test_zero_lead_is_one_instant_and_null_lead_never_matches(spark):
    now = REPORT_RUN.now
    accounts = [ACTIVE_ACCOUNT, dict(ACTIVE_ACCOUNT, id=2, is_main=0)]
    auctions_ = [_auction(1, now), _auction(2, now + timedelta(seconds=1)), dict(_auction(3, now), account_id=2)]
    t = bundle(spark, auction=auctions_, account=accounts,
               auction_parameters=[{"account_id": 1, "reg_reminder_email": 0},
                                   {"account_id": 2, "reg_reminder_email": None}])
    assert {r.auction_id: r.bound for r in auctions.window_bound_auctions(t).collect()} == {1: "upper"}
    assert {r.auction_id for r in auctions.lead_time_window(t).collect()} == {1}


def test_nightly_run_commits_only_the_jobs_that_pass(spark):
    from gavel.plans.jobs import run_all

    account = dict(ACTIVE_ACCOUNT, payment_reminder_frequency=None)
    t = bundle(spark, invoice=[_invoice(cash_discount=0)], users=[USER], account=[account],
               auction_parameters=[{"account_id": 1, "cash_discount": money("0")}])
    store = ReminderStore(spark, fresh_folder(spark, "test-nightly"))
    store.seed_state(REPORT_RUN.last_run, 24, ["payment", "pickup", "registration"])
    results = run_all(t, store, REPORT_RUN.now)
    assert not results["payment"].gate.ran and results["payment"].outcomes.count() == 0
    stats = {r.job: r.ran for r in store.stats().collect()}
    assert stats == {"payment": False, "pickup": True, "registration": True}
    assert store.last_run("payment") == REPORT_RUN.last_run
    assert store.last_run("pickup") == REPORT_RUN.now == store.last_run("registration")
    assert store.outbox().count() == 0


def test_command_line_stream_catches_up(spark, sf001, tmp_path):
    from gavel.cli import main
    from gavel.streaming import attempts as sa

    out, ck = str(tmp_path / "log"), str(tmp_path / "ck")
    main(["stream", "throttle", "--source", sf001, "--tables", sf001, "--checkpoint", ck, "--out", out])
    decided = sa.decision_view(spark, sa.ThrottleLog(out, Tables.load(spark, sf001).account))
    assert decided.count() == schedule.throttle(Tables.load(spark, sf001).reminder_attempt,
                                                Tables.load(spark, sf001).account).count()


def test_no_main_account_gives_no_settings_and_refuses_the_gate(spark):
    t = bundle(spark, account=[dict(ACTIVE_ACCOUNT, is_main=0)])
    assert schedule.main_account_settings(t.account).count() == 0
    store = ReminderStore(spark, fresh_folder(spark, "test-no-main"))
    store.seed_state(REPORT_RUN.last_run, 24, ["payment"])
    assert run_job(t, store, "payment", REPORT_RUN.now).gate.reason == "frequency_undefined"


def test_unknown_column_and_differing_part_fail(spark, tmp_path):
    from tests.frames import raw

    path = str(tmp_path)
    rows = raw(spark, "auction_parameters", [{"account_id": 1, "reg_reminder_email": 24}])
    table = f"{path}/auction_parameters.parquet"
    rows.write.parquet(table)
    assert read_table(spark, path, "auction_parameters").count() == 1
    # a part that arrives after the table was first read is checked as well
    rows.selectExpr("*", "1 AS extra").write.mode("append").parquet(table)
    with pytest.raises(SchemaMismatch, match="unknown column extra"):
        read_table(spark, path, "auction_parameters")
    other = f"{path}/other"
    rows.write.parquet(f"{other}/auction_parameters.parquet")
    rows.selectExpr("CAST(account_id AS string) account_id", "cash_discount", "reg_reminder_email").write.mode(
        "append"
    ).parquet(f"{other}/auction_parameters.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, other, "auction_parameters")


def test_two_main_accounts_stop_a_run(spark):
    t = bundle(spark, account=[ACTIVE_ACCOUNT, dict(ACTIVE_ACCOUNT, id=2)])
    store = ReminderStore(spark, fresh_folder(spark, "test-two-main"))
    store.seed_state(REPORT_RUN.last_run, 24, ["payment"])
    with pytest.raises(Exception, match="more than one main account"):
        run_job(t, store, "payment", REPORT_RUN.now)


def test_duplicate_parameters_fail_for_auctions(spark):
    t = bundle(spark, auction=[_auction(1, REPORT_RUN.now)], account=[ACTIVE_ACCOUNT],
               auction_parameters=[{"account_id": 1, "reg_reminder_email": 24}] * 2)
    with pytest.raises(Exception, match="several auction_parameters rows"):
        auctions.due_live_auctions(t).collect()


def test_upsert_replaces_keeps_and_adds_and_ignores_an_unfinished_write(spark):
    table = ReminderStore(spark, fresh_folder(spark, "test-upsert")).keyed("t")

    def rows(*pairs):
        return spark.createDataFrame(pairs, "k bigint, v string")

    table.upsert(rows((1, "a"), (2, "b")), ["k"])
    table.upsert(rows((2, "new"), (3, "c")), ["k"])
    want = [(1, "a"), (2, "new"), (3, "c")]
    assert sorted(map(tuple, table.read().collect())) == want
    # what a write that stopped half-way leaves: files that no log entry names
    table._write(rows((9, "x"), (1, "x")).withColumn("bucket", table._bucket(["k"])))
    assert sorted(map(tuple, table.read().collect())) == want
    table.upsert(rows((1, "z")), ["k"])
    assert sorted(map(tuple, table.read().collect())) == [(1, "z"), (2, "new"), (3, "c")]


def test_timed_auction_that_began_to_close_before_the_window_is_not_due(spark):
    def listing(i, auction, hours):
        end = REPORT_RUN.now + timedelta(hours=hours)
        return {"id": i, "auction_id": auction, "lot_item_id": i, "lot_status_id": 1, "end_date_gmt": end}

    # leads of 6 and 96 hours: the windows are now to 6 hours later, and 72 to 96 hours later
    timed = {10: 1, 11: 1, 12: 1, 13: 2, 14: 2, 15: 2}
    ends = {10: [5, 90], 11: [-1, 5], 12: [-2000, 5, 6], 13: [80, 90], 14: [5, 80], 15: [-2000, 80]}
    t = bundle(
        spark,
        account=[dict(ACTIVE_ACCOUNT, id=i) for i in (1, 2)],
        auction_parameters=[{"account_id": 1, "reg_reminder_email": 6}, {"account_id": 2, "reg_reminder_email": 96}],
        auction=[{"id": i, "account_id": a, "auction_status_id": 1, "auction_type": "T"} for i, a in timed.items()],
        auction_cache=[{"auction_id": i} for i in timed],
        auction_lot_item=[listing(100 * a + n, a, h) for a, hours in ends.items() for n, h in enumerate(hours)],
    )
    want = {(10, REPORT_RUN.now + timedelta(hours=5)), (13, REPORT_RUN.now + timedelta(hours=80))}
    for due in (auctions.due_timed_auctions, auctions.due):
        assert {(r.auction_id, r.anchor_ts) for r in due(t).collect()} == want


def test_registrations_are_not_shuffled_by_auction_while_few_are_due(spark, sf001, monkeypatch):
    from gavel.operators import registration

    def plan():
        df = registration.registered_bidders(Tables.load(spark, sf001))
        return df._jdf.queryExecution().executedPlan().toString(), sorted(map(tuple, df.collect()))

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few, rows = plan()
        monkeypatch.setattr(auctions, "BROADCAST_AUCTIONS", 0)
        many, same = plan()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(auction_id" not in few and "hashpartitioning(auction_id" in many
    assert rows == same and rows


def test_command_line_takes_over_a_last_run(spark, sf001, tmp_path, capsys):
    from gavel.cli import main

    args = ["run", "--tables", sf001, "--now", "2024-01-15T12:00:00", "--job", "payment"]
    main([*args, "--store", str(tmp_path / "s"), "--last-run", "2024-01-15T11:59:00"])
    assert "timeout_not_expired" in capsys.readouterr().out
