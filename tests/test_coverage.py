"""Reasons for reminders that were or weren't sent, and a site's own rules, on hand-built rows."""

from datetime import datetime

from pyspark.sql import functions as F

from gavel.operators import auctions
from gavel.operators.coverage import invoice_reminder_reasons, registration_coverage
from gavel.plans.jobs import run_job
from gavel.sinks.store import ReminderStore
from tests.frames import bundle, money, ts


def _invoice(i, bidder=1, status=1, owed="10", account=1, **other):
    amounts = {"bid_total": money(owed), "buyers_premium": money("0"), "tax": money("0")}
    return {"id": i, "account_id": account, "bidder_id": bidder, "invoice_status_id": status, **amounts, **other}


def test_first_rule_against_an_invoice_reminder(spark):
    t = bundle(
        spark,
        account=[{"id": 1, "active": 1}, {"id": 2, "active": 0}, {"id": 3, "active": 1}],
        email_template=[{"account_id": 3, "template": "payment_reminder", "disabled": 1}],
        users=[
            {"id": 1, "user_status_id": 1, "email": "a@example.org"},
            {"id": 2, "user_status_id": 3, "email": "b@example.org"},
            {"id": 3, "user_status_id": 1, "email": "0"},
        ],
        invoice=[
            _invoice(1),
            _invoice(2, bidder=9),
            _invoice(3, bidder=2, account=2),
            _invoice(4, account=2),
            _invoice(5, tax=None),
            _invoice(6, owed="0"),
            _invoice(7, bidder=3, account=3),
            _invoice(8, account=3),
            _invoice(9, status=2),
            _invoice(10, status=2, account=2, owed="0"),
            _invoice(11, status=3),
        ],
        invoice_item=[{"id": 1, "invoice_id": 10, "lot_item_id": 1, "active": 1}],
        lot_item=[{"id": 1, "account_id": 1, "active": 1}],
        auction_lot_item=[{"id": 1, "auction_id": 1, "lot_item_id": 1, "lot_status_id": 3}],
    )
    got = {r.invoice_id: (r.job, r.reason) for r in invoice_reminder_reasons(t).collect()}
    assert got == {
        1: ("payment", "queued"),
        2: ("payment", "no_bidder"),
        3: ("payment", "inactive_bidder"),
        4: ("payment", "inactive_account"),
        5: ("payment", "unknown_balance"),
        6: ("payment", "nothing_owed"),
        7: ("payment", "missing_email"),
        8: ("payment", "template_disabled"),
        9: ("pickup", "nothing_to_collect"),
        10: ("pickup", "queued"),
    }


def _auction(i, start, kind="L", account=1):
    return {
        "id": i, "account_id": account, "sale_no": 100 + i, "auction_status_id": 1, "auction_type": kind,
        "start_date_gmt": ts(start),
    }


def test_late_registrations_wait_for_the_next_run_or_miss_it(spark):
    people = [{"id": 1, "flag": 0}, {"id": 2, "flag": 1}, {"id": 3, "flag": 0}]
    t = bundle(
        spark,
        account=[{"id": 1, "active": 1}],
        auction_parameters=[{"account_id": 1, "reg_reminder_email": 48}],
        # with a lead of 48 hours the first is due on the 3rd and, as its bound is shared, on the 4th
        auction=[_auction(1, "2024-01-05 12:00:00"), _auction(2, "2025-01-01 00:00:00")],
        users=[{**p, "user_status_id": 1, "email": "x@example.org"} for p in people],
        auction_bidder=[
            {"auction_id": 1, "user_id": 1, "registered_on": ts("2024-01-03 12:00:01")},
            {"auction_id": 1, "user_id": 1, "registered_on": ts("2024-01-03 12:00:00")},
            {"auction_id": 1, "user_id": 2, "registered_on": ts("2024-01-01 00:00:00")},
            {"auction_id": 1, "user_id": 3, "registered_on": ts("2024-01-03 13:00:00")},
            {"auction_id": 1, "user_id": 9, "registered_on": ts("2024-01-03 13:00:00")},
            {"auction_id": 2, "user_id": 1, "registered_on": ts("2024-01-01 00:00:00")},
            {"auction_id": 2, "user_id": 3, "registered_on": ts("2024-01-01 00:00:00")},
        ],
    )
    runs = {"first_now": datetime(2024, 1, 1, 12), "step_hours": 24}
    got = {(r.auction_id, r.user_id): (r.status, r.reminded_at) for r in registration_coverage(t, runs=9, **runs).collect()}
    assert got == {
        (1, 1): ("reminded", ts("2024-01-03 12:00:00")),
        (1, 2): ("ineligible_user", None),
        (1, 3): ("reminded", ts("2024-01-04 12:00:00")),
        (1, 9): ("ineligible_user", None),
        (2, 1): ("never_due", None),
        (2, 3): ("never_due", None),
    }
    three = {(r.auction_id, r.user_id): r.status for r in registration_coverage(t, runs=3, **runs).collect()}
    assert three[1, 1] == "reminded" and three[1, 3] == "registered_late"


def test_a_site_supplies_closing_time_sale_number_template_and_last_run(spark, tmp_path):
    t = bundle(
        spark,
        account=[{"id": 1, "active": 1}],
        auction_parameters=[{"account_id": 1, "reg_reminder_email": 48}],
        auction=[_auction(1, "2024-01-10 12:00:00", "T"), _auction(2, "2024-01-12 12:00:00")],
        auction_cache=[{"auction_id": 1}],
        auction_lot_item=[
            {"id": 1, "auction_id": 1, "lot_num": 5, "lot_status_id": 1},
            {"id": 2, "auction_id": 1, "lot_num": 3, "lot_status_id": 2},
            {"id": 3, "auction_id": 1, "lot_num": 1, "lot_status_id": 4, "end_date_gmt": ts("2024-01-12 11:00:00")},
        ],
        email_template=[{"account_id": 1, "template": "registration_reminder", "disabled": 1}],
        users=[{"id": 1, "user_status_id": 1, "flag": 0, "email": "x@example.org"}],
        auction_bidder=[{"auction_id": i, "user_id": 1} for i in (1, 2)],
    )
    store = ReminderStore(spark, str(tmp_path))
    store.take_over(datetime(2024, 1, 9, 7, 0, 0, 5), "-05:00", 24, ["registration"])
    assert store.last_run("registration") == datetime(2024, 1, 9, 12)
    closing = F.timestamp_add("HOUR", F.col("lot.lot_num"), F.col("auction.start_date_gmt"))
    anchors = auctions.anchors(t, lot_end=closing, sale_number=F.concat_ws("/", "account_id", "sale_no"))
    run = run_job(t, store, "registration", datetime(2024, 1, 10, 16), 24, anchors=anchors, template="welcome")
    found = {(r.auction_id, r.anchor_ts, r.doc_no, r.template, r.outcome) for r in run.outcomes.collect()}
    # the timed auction closes first at lot 3, three hours after its start: not within the window of 48 hours' lead
    assert found == {(2, ts("2024-01-12 12:00:00"), "1/102", "welcome", "queued")}
    later = run_job(t, store, "registration", datetime(2024, 1, 8, 16), 24, anchors=anchors, template="welcome")
    assert later.gate.reason == "already_run"
    fresh = ReminderStore(spark, f"{tmp_path}/other")
    early = run_job(t, fresh, "registration", datetime(2024, 1, 8, 16), 24, anchors=anchors, template="welcome")
    assert [(r.auction_id, r.anchor_ts, r.doc_no) for r in early.outcomes.collect()] == [
        (1, ts("2024-01-10 15:00:00"), "1/101")
    ]
    assert {r.template for r in fresh.outbox().collect()} == {"welcome"}
