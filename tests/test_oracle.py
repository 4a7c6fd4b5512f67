"""Every named query against its DuckDB statement over the same raw tables."""

import pytest

from gavel import queries as q
from gavel.operators import auctions, billing, coverage, dispatch, eligibility, pickup, registration, schedule
from gavel.plans import reports as r
from gavel.streaming import attempts as sa
from gavel.streaming import dispatch as sd
from tests.oracle import diff, duck, rows_of_spark, rows_of_sql

OPERATOR_CASES = {
    "main_account_settings": (q.main_account_settings, schedule.MAIN_ACCOUNT_SETTINGS_SQL),
    "invoices_in_status": (q.invoices_in_status, billing.INVOICES_IN_STATUS_SQL),
    "normalize_amounts": (q.normalize_amounts, billing.NORMALIZE_AMOUNTS_SQL),
    "with_discount_rate": (q.with_discount_rate, billing.WITH_DISCOUNT_RATE_SQL),
    "cash_discount": (q.cash_discount, billing.CASH_DISCOUNT_SQL),
    "invoice_ledger": (q.invoice_ledger, billing.INVOICE_LEDGER_SQL),
    "outstanding_invoices": (q.outstanding_invoices, billing.OUTSTANDING_INVOICES_SQL),
    "outstanding_by_account": (q.outstanding_by_account, billing.OUTSTANDING_BY_ACCOUNT_SQL),
    "ledger_null_balance_report": (q.ledger_null_balance_report, billing.LEDGER_NULL_BALANCE_REPORT_SQL),
    "with_active_bidder": (q.with_active_bidder, eligibility.WITH_ACTIVE_BIDDER_SQL),
    "with_active_account": (q.with_active_account, eligibility.WITH_ACTIVE_ACCOUNT_SQL),
    "eligible_bidders": (q.eligible_bidders, eligibility.ELIGIBLE_BIDDERS_SQL),
    "contactable_users": (q.contactable_users, eligibility.CONTACTABLE_USERS_SQL),
    "unreceived_lots": (q.unreceived_lots, pickup.UNRECEIVED_LOTS_SQL),
    "pickup_lines": (q.pickup_lines, pickup.PICKUP_LINES_SQL),
    "invoices_awaiting_pickup": (q.invoices_awaiting_pickup, pickup.INVOICES_AWAITING_PICKUP_SQL),
    "unreceived_lines_per_invoice": (q.unreceived_lines_per_invoice, pickup.UNRECEIVED_LINES_PER_INVOICE_SQL),
    "pickup_backlog_by_account": (q.pickup_backlog_by_account, pickup.PICKUP_BACKLOG_BY_ACCOUNT_SQL),
    "open_auctions": (q.open_auctions, auctions.OPEN_AUCTIONS_SQL),
    "lead_time_window": (q.lead_time_window, auctions.LEAD_TIME_WINDOW_SQL),
    "shift_hours": (q.shift_hours, auctions.SHIFT_HOURS_SQL),
    "due_live_auctions": (q.due_live_auctions, auctions.DUE_LIVE_AUCTIONS_SQL),
    "timed_auction_lots": (q.timed_auction_lots, auctions.TIMED_AUCTION_LOTS_SQL),
    "due_timed_auctions": (q.due_timed_auctions, auctions.DUE_TIMED_AUCTIONS_SQL),
    "due_auctions": (q.due_auctions, auctions.DUE_AUCTIONS_SQL),
    "timed_auction_first_end": (q.timed_auction_first_end, auctions.TIMED_AUCTION_FIRST_END_SQL),
    "reminder_calendar": (q.reminder_calendar, auctions.REMINDER_CALENDAR_SQL),
    "due_auction_schedule": (q.due_auction_schedule, auctions.DUE_AUCTION_SCHEDULE_SQL),
    "window_bound_auctions": (q.window_bound_auctions, auctions.WINDOW_BOUND_AUCTIONS_SQL),
    "missed_short_lead_auctions": (q.missed_short_lead_auctions, auctions.MISSED_SHORT_LEAD_AUCTIONS_SQL),
    "duplicate_registrations": (q.duplicate_registrations, registration.DUPLICATE_REGISTRATIONS_SQL),
    "registered_bidders": (q.registered_bidders, dispatch.REGISTERED_BIDDERS_SQL),
    "order_by_auction": (q.order_by_auction, dispatch.ORDER_BY_AUCTION_SQL),
    "registration_fanout": (q.registration_fanout, dispatch.REGISTRATION_FANOUT_SQL),
    "with_template_status": (q.with_template_status, dispatch.WITH_TEMPLATE_STATUS_SQL),
    "enrich_candidates": (q.enrich_candidates, dispatch.ENRICH_CANDIDATES_SQL),
    "classify_outcomes": (q.classify_outcomes, dispatch.CLASSIFY_OUTCOMES_SQL),
    "reminded_count": (q.reminded_count, dispatch.REMINDED_COUNT_SQL),
    "reminded_auction_count": (q.reminded_auction_count, dispatch.REMINDED_AUCTION_COUNT_SQL),
    "outcome_summary": (q.outcome_summary, dispatch.OUTCOME_SUMMARY_SQL),
    "users_missing_email": (q.users_missing_email, dispatch.USERS_MISSING_EMAIL_SQL),
    "replace_by_key": (q.replace_by_key, schedule.REPLACE_BY_KEY_SQL),
    "to_gmt": (q.to_gmt, schedule.TO_GMT_SQL),
    "resolve_last_run": (q.resolve_last_run, schedule.RESOLVE_LAST_RUN_SQL),
    "frequency_gate": (q.frequency_gate, schedule.FREQUENCY_GATE_SQL),
    "throttle": (q.throttle, schedule.THROTTLE_SQL),
    "reminder_name": (q.reminder_name, schedule.REMINDER_NAME_SQL),
    "bidder_reminder_load": (q.bidder_reminder_load, dispatch.BIDDER_REMINDER_LOAD_SQL),
    "invoice_reminder_reasons": (q.invoice_reminder_reasons, coverage.INVOICE_REMINDER_REASONS_SQL),
    "registration_coverage": (q.registration_coverage, coverage.REGISTRATION_COVERAGE_SQL),
    "scheduler_delivery_lag": (q.scheduler_delivery_lag, schedule.SCHEDULER_DELIVERY_LAG_SQL),
}

JOB_CASES = {
    "advance_state": (r.advance_state, schedule.ADVANCE_STATE_SQL),
    "payment_reminders": (r.payment_reminders, r.PAYMENT_REMINDERS_SQL),
    "pickup_reminders": (r.pickup_reminders, r.PICKUP_REMINDERS_SQL),
    "registration_reminders": (r.registration_reminders, r.REGISTRATION_REMINDERS_SQL),
    "custom_registration_run": (r.custom_registration_run, r.CUSTOM_REGISTRATION_RUN_SQL),
    "all_reminders": (r.all_reminders, r.ALL_REMINDERS_SQL),
    "payment_commit_retry": (r.payment_commit_retry, r.PAYMENT_COMMIT_RETRY_SQL),
    "enqueue_messages": (r.enqueue_messages, r.ENQUEUE_MESSAGES_SQL),
    "audit_trail": (r.audit_trail, r.AUDIT_TRAIL_SQL),
    "run_statistics": (r.run_statistics, r.RUN_STATISTICS_SQL),
    "attempt_dedupe_stream": (sa.attempt_dedupe_stream, sa.ATTEMPT_DEDUPE_STREAM_SQL),
    "throttle_stream": (sa.throttle_stream, sa.THROTTLE_STREAM_SQL),
    "dispatch_stream": (sd.dispatch_stream, sd.DISPATCH_STREAM_SQL),
}


def _check(spark, location, fn, sql):
    df = fn(spark, location)
    got = rows_of_spark(df)
    want = rows_of_sql(duck(location), sql, df.columns)
    assert diff(got, want) == ""
    return got


@pytest.mark.parametrize("name", sorted(OPERATOR_CASES))
def test_operator_matches_sql(spark, sf001, name):
    fn, sql = OPERATOR_CASES[name]
    _check(spark, sf001, fn, sql)


@pytest.mark.parametrize("name", sorted(OPERATOR_CASES))
def test_operator_matches_sql_on_odd_rows(spark, odd, name):
    fn, sql = OPERATOR_CASES[name]
    _check(spark, odd, fn, sql)


@pytest.mark.parametrize("name", sorted(JOB_CASES))
def test_job_matches_sql(spark, sf001, name):
    fn, sql = JOB_CASES[name]
    _check(spark, sf001, fn, sql)


@pytest.mark.parametrize("name", ["all_reminders", "throttle_stream", "attempt_dedupe_stream"])
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    fn, sql = JOB_CASES[name]
    _check(spark, odd, fn, sql)


def test_hourly_registration_day(spark, data_root):
    _check(spark, f"{data_root}/sf0.001", r.registration_hourly_day, r.REGISTRATION_HOURLY_DAY_SQL)


def test_approximate_users_within_five_percent(spark, sf001):
    df = q.approx_reminded_users(spark, sf001)
    want = {
        (j, a): n
        for j, a, n in duck(sf001).sql(
            dispatch._outcomes_sql()
            + "SELECT job, account_id, COUNT(DISTINCT user_id) FROM classified WHERE outcome = 'queued' GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(row.job, row.account_id): row.users for row in df.collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_scan_counts_every_row(spark, odd):
    counts = {row.table_name: row.row_count for row in q.scan_tables(spark, odd).collect()}
    con = duck(odd)
    for name, n in counts.items():
        assert n == con.sql(f"SELECT COUNT(*) FROM {name}").fetchall()[0][0]
    assert len(counts) == 12
