"""Named reports over a folder of operational tables.

Each function takes a session and the folder that holds the tables
(``<name>.parquet``) and returns a lazy DataFrame.  The run-dependent
reports use :data:`gavel.codes.REPORT_RUN` unless a clock is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.codes import REPORT_RUN, RunClock
from gavel.operators import auctions, billing, coverage, dispatch, eligibility, pickup, registration, schedule
from gavel.sources.tables import Tables
from gavel.sources.tables import scan_tables as _scan_tables


def _t(spark: SparkSession, location: str) -> Tables:
    return Tables.load(spark, location)


# --- sources -------------------------------------------------------------
def scan_tables(spark: SparkSession, location: str) -> DataFrame:
    """Rows read per table through the schema-checked scan."""
    return _scan_tables(spark, location)


def main_account_settings(spark: SparkSession, location: str) -> DataFrame:
    return schedule.main_account_settings(_t(spark, location).account)


# --- billing ---------------------------------------------------------------
def invoices_in_status(spark: SparkSession, location: str) -> DataFrame:
    return billing.invoices_in_status(_t(spark, location).invoice, [1, 2])


def normalize_amounts(spark: SparkSession, location: str) -> DataFrame:
    return billing.normalize_amounts(_t(spark, location).invoice)


def with_discount_rate(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return billing.with_discount_rate(t.invoice, t.auction_parameters)


def cash_discount(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return billing.cash_discount(t.invoice, t.auction_parameters)


def invoice_ledger(spark: SparkSession, location: str) -> DataFrame:
    return billing.invoice_ledger(_t(spark, location))


def outstanding_invoices(spark: SparkSession, location: str) -> DataFrame:
    return billing.outstanding_invoices(_t(spark, location))


def outstanding_by_account(spark: SparkSession, location: str) -> DataFrame:
    return billing.outstanding_by_account(_t(spark, location))


def ledger_null_balance_report(spark: SparkSession, location: str) -> DataFrame:
    return billing.ledger_null_balance_report(_t(spark, location))


# --- eligibility ---------------------------------------------------------------
def with_active_bidder(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return eligibility.with_active_bidder(t.invoice, t.users)


def with_active_account(spark: SparkSession, location: str) -> DataFrame:
    return eligibility.with_active_account(_t(spark, location))


def eligible_bidders(spark: SparkSession, location: str) -> DataFrame:
    return eligibility.eligible_bidders(_t(spark, location).users)


def contactable_users(spark: SparkSession, location: str) -> DataFrame:
    return eligibility.contactable_users(_t(spark, location).users)


def invoice_reminder_reasons(spark: SparkSession, location: str) -> DataFrame:
    return coverage.invoice_reminder_reasons(_t(spark, location))


def registration_coverage(spark: SparkSession, location: str) -> DataFrame:
    return coverage.registration_coverage(_t(spark, location))


# --- pickup ---------------------------------------------------------------
def unreceived_lots(spark: SparkSession, location: str) -> DataFrame:
    return pickup.unreceived_lots(_t(spark, location).auction_lot_item)


def pickup_lines(spark: SparkSession, location: str) -> DataFrame:
    return pickup.pickup_lines(_t(spark, location))


def invoices_awaiting_pickup(spark: SparkSession, location: str) -> DataFrame:
    return pickup.invoices_awaiting_pickup(_t(spark, location))


def unreceived_lines_per_invoice(spark: SparkSession, location: str) -> DataFrame:
    return pickup.unreceived_lines_per_invoice(_t(spark, location))


def pickup_backlog_by_account(spark: SparkSession, location: str) -> DataFrame:
    return pickup.pickup_backlog_by_account(_t(spark, location))


# --- auctions -------------------------------------------------------------
def open_auctions(spark: SparkSession, location: str) -> DataFrame:
    return auctions.open_auctions(_t(spark, location).auction)


def lead_time_window(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    return auctions.lead_time_window(_t(spark, location), clock)


def shift_hours(spark: SparkSession, location: str) -> DataFrame:
    return auctions.shift_hours_report(_t(spark, location))


def due_live_auctions(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    return auctions.due_live_auctions(_t(spark, location), clock)


def timed_auction_lots(spark: SparkSession, location: str) -> DataFrame:
    return auctions.timed_auction_lots(_t(spark, location))


def due_timed_auctions(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    return auctions.due_timed_auctions(_t(spark, location), clock)


def due_auctions(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    return auctions.due_auctions(_t(spark, location), clock)


def timed_auction_first_end(spark: SparkSession, location: str) -> DataFrame:
    return auctions.timed_auction_first_end(_t(spark, location))


def reminder_calendar(spark: SparkSession, location: str) -> DataFrame:
    return auctions.reminder_calendar(_t(spark, location))


def due_auction_schedule(spark: SparkSession, location: str) -> DataFrame:
    return auctions.due_auction_schedule(_t(spark, location))


def window_bound_auctions(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    return auctions.window_bound_auctions(_t(spark, location), clock)


def missed_short_lead_auctions(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    return auctions.missed_short_lead_auctions(_t(spark, location), clock)


# --- registration -----------------------------------------------------------
def registered_bidders(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    return registration.registered_bidders(_t(spark, location), clock)


def order_by_auction(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    return registration.order_by_auction(_t(spark, location), clock)


def registration_fanout(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    return registration.registration_fanout(_t(spark, location), clock)


def duplicate_registrations(spark: SparkSession, location: str) -> DataFrame:
    return registration.duplicate_registrations(_t(spark, location).auction_bidder)


# --- dispatch ---------------------------------------------------------------
def enrich_candidates(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    return dispatch.enrich_candidates(_t(spark, location), clock)


def with_template_status(spark: SparkSession, location: str) -> DataFrame:
    return dispatch.with_template_status(_t(spark, location))


def classify_outcomes(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    return dispatch.classify_outcomes(_t(spark, location), clock)


def reminded_count(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    return dispatch.reminded_count(_t(spark, location), clock)


def reminded_auction_count(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    return dispatch.reminded_auction_count(_t(spark, location), clock)


def outcome_summary(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    return dispatch.outcome_summary(_t(spark, location), clock)


def users_missing_email(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    return dispatch.users_missing_email(_t(spark, location), clock)


def approx_reminded_users(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    return dispatch.approx_reminded_users(_t(spark, location), clock)


# --- scheduler state -----------------------------------------------------------
def replace_by_key(spark: SparkSession, location: str) -> DataFrame:
    return schedule.latest_delivery(_t(spark, location).reminder_attempt)


def to_gmt(spark: SparkSession, location: str) -> DataFrame:
    return schedule.to_gmt_report(_t(spark, location).reminder_attempt)


def resolve_last_run(spark: SparkSession, location: str) -> DataFrame:
    return schedule.resolve_last_run(_t(spark, location).reminder_attempt)


def frequency_gate(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return schedule.frequency_gate(t.reminder_attempt, t.account)


def throttle(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return schedule.throttle(t.reminder_attempt, t.account)


def reminder_name(spark: SparkSession, location: str) -> DataFrame:
    return schedule.reminder_name_report(_t(spark, location).email_template)


def bidder_reminder_load(spark: SparkSession, location: str, clock: RunClock = REPORT_RUN) -> DataFrame:
    return dispatch.bidder_reminder_load(_t(spark, location), clock)


def scheduler_delivery_lag(spark: SparkSession, location: str) -> DataFrame:
    return schedule.scheduler_delivery_lag(_t(spark, location).reminder_attempt)
