"""Why a bidder did or did not get a reminder.

The jobs only ever see who is left after all rules.  These reports keep
everybody and name the first rule that decided, for support staff who
answer a bidder's question and for checking that nobody is forgotten.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.codes import DEFAULT_CODES, Codes
from gavel.operators.auctions import due_auction_schedule, few, open_auctions
from gavel.operators.billing import active_account_ids, balanced
from gavel.operators.dispatch import outcome_of, with_template_status
from gavel.operators.eligibility import eligible_users
from gavel.operators.pickup import uncollected_items
from gavel.sources.tables import Tables


def invoice_reminder_reasons(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """For every pending or paid invoice, the first rule against a reminder, or ``queued``.

    One row per invoice: ``invoice_id``, ``account_id``, ``user_id``, ``job``
    (payment for pending ones, pickup for paid ones) and ``reason``.  Run
    times and frequencies play no part.
    """
    pending, paid = codes.invoice_pending, codes.invoice_paid
    invoices = balanced(t.invoice.filter(F.col("invoice_status_id").isin(pending, paid)), t.auction_parameters)
    job = F.when(F.col("invoice_status_id") == pending, F.lit("payment")).otherwise(F.lit("pickup"))
    users = t.users.select(F.col("id").alias("bidder_id"), "user_status_id", "email")
    accounts = active_account_ids(t.account).withColumn("_active", F.lit(True))
    collect = uncollected_items(t, codes).select(F.col("invoice_id").alias("id")).distinct().withColumn("_lots", F.lit(True))
    switches = with_template_status(t).select("account_id", "job", "disabled")
    payment = F.col("job") == "payment"
    reason = (
        F.when(F.col("user_status_id").isNull(), F.lit("no_bidder"))
        .when(F.col("user_status_id") != codes.user_active, F.lit("inactive_bidder"))
        .when(payment & F.col("_active").isNull(), F.lit("inactive_account"))
        .when(payment & F.col("balance").isNull(), F.lit("unknown_balance"))
        .when(payment & (F.col("balance") <= 0), F.lit("nothing_owed"))
        .when(~payment & F.col("_lots").isNull(), F.lit("nothing_to_collect"))
        .otherwise(outcome_of("email", "disabled"))
    )
    return (
        invoices.select("id", "account_id", "bidder_id", "balance", job.alias("job"))
        .join(accounts, "account_id", "left")
        .join(switches, ["account_id", "job"], "left")
        .join(collect, "id", "left")
        .join(users, "bidder_id", "left")
        .select(
            F.col("id").alias("invoice_id"), "account_id", F.col("bidder_id").alias("user_id"), "job",
            reason.alias("reason"),
        )
    )


def registration_coverage(
    t: Tables,
    first_now: datetime = datetime(2023, 10, 1, 12),
    runs: int = 183,
    step_hours: int = 24,
    codes: Codes = DEFAULT_CODES,
) -> DataFrame:
    """Which registered bidders a series of runs reminds, when, and why not the others.

    One row per auction and user: ``registered_on`` (the earliest),
    ``status`` and ``reminded_at``.  A run sees the registrations made until
    its time; every run's last run is the one before.  All that depends on the
    auction alone, its few due runs included, is one row per auction, so
    registrations are never multiplied by runs.
    """
    due_runs = (
        due_auction_schedule(t, first_now, runs, step_hours, step_hours, codes)
        .groupBy("auction_id")
        .agg(F.array_sort(F.collect_set("run_ts")).alias("runs"))
    )
    switches = with_template_status(t).filter(F.col("job") == "registration").select("account_id", "disabled")
    auctions = (
        open_auctions(t.auction, codes)
        .select("auction_id", "account_id")
        .join(due_runs, "auction_id", "left")
        .join(switches, "account_id", "left")
        .select("auction_id", "runs", "disabled")
    )
    registered = t.auction_bidder.groupBy("auction_id", "user_id").agg(F.min("registered_on").alias("registered_on"))
    users = eligible_users(t.users, codes).select(F.col("id").alias("user_id"), "email", F.lit(True).alias("_eligible"))
    found = F.filter("runs", lambda run: run >= F.col("registered_on"))
    status = (
        F.when(F.col("_eligible").isNull(), F.lit("ineligible_user"))
        .when(F.col("runs").isNull(), F.lit("never_due"))
        .when(F.col("found").isNull(), F.lit("registered_late"))
        .otherwise(outcome_of("email", "disabled"))
    )
    return (
        registered.join(few(auctions), "auction_id")
        .withColumn("found", F.get(found, F.lit(0)))
        .join(users, "user_id", "left")
        .withColumn("status", F.regexp_replace(status, "^queued$", "reminded"))
        .select(
            "auction_id",
            "user_id",
            "registered_on",
            "status",
            F.when(F.col("status") == "reminded", F.col("found")).alias("reminded_at"),
        )
    )


INVOICE_REMINDER_REASONS_SQL = """
WITH discount AS (
  SELECT i.*, CASE WHEN i.cash_discount = 1
                   THEN (ROUND(bid_total, 2) + ROUND(buyers_premium, 2)) * CASE WHEN p.account_id IS NOT NULL
                        THEN COALESCE(p.cash_discount, 0) END * 0.01
                   ELSE 0 END AS off
  FROM invoice i LEFT JOIN auction_parameters p ON p.account_id = i.account_id WHERE invoice_status_id IN (1, 2)
), owed AS (
  SELECT *, CASE invoice_status_id WHEN 1 THEN 'payment' ELSE 'pickup' END AS job,
         ROUND(ROUND(bid_total, 2) + ROUND(buyers_premium, 2) + ROUND(tax, 2) + ROUND(COALESCE(shipping_fees, 0), 2)
               + ROUND(COALESCE(extra_charges, 0), 2) - off, 2) - ROUND(COALESCE(total_payment, 0), 2) AS balance
  FROM discount
), collect AS (
  SELECT ii.invoice_id FROM invoice_item ii JOIN lot_item l ON l.id = ii.lot_item_id AND l.active = 1
  JOIN account a ON a.id = l.account_id AND a.active <> 0
  JOIN auction_lot_item x ON x.lot_item_id = l.id AND x.lot_status_id <> 4 WHERE ii.active = 1
)
SELECT o.id AS invoice_id, o.account_id, o.bidder_id AS user_id, o.job,
       CASE WHEN u.id IS NULL THEN 'no_bidder'
            WHEN u.user_status_id <> 1 THEN 'inactive_bidder'
            WHEN o.job = 'payment' AND o.account_id NOT IN (SELECT id FROM account WHERE active <> 0)
              THEN 'inactive_account'
            WHEN o.job = 'payment' AND o.balance IS NULL THEN 'unknown_balance'
            WHEN o.job = 'payment' AND o.balance <= 0 THEN 'nothing_owed'
            WHEN o.job = 'pickup' AND o.id NOT IN (SELECT invoice_id FROM collect) THEN 'nothing_to_collect'
            WHEN u.email IS NULL OR u.email IN ('', '0') THEN 'missing_email'
            WHEN EXISTS (SELECT 1 FROM email_template e JOIN account a ON a.id = e.account_id
                         WHERE e.account_id = o.account_id AND e.template = o.job || '_reminder' AND e.disabled <> 0)
              THEN 'template_disabled'
            ELSE 'queued' END AS reason
FROM owed o LEFT JOIN users u ON u.id = o.bidder_id
"""

REGISTRATION_COVERAGE_SQL = """
WITH acc AS (
  SELECT p.account_id, p.reg_reminder_email AS lead_hours FROM auction_parameters p
  JOIN account a ON a.id = p.account_id AND a.active <> 0
), anchors AS (
  SELECT a.id AS auction_id, lead_hours, start_date_gmt AS anchor_ts
  FROM auction a JOIN acc USING (account_id) WHERE auction_type IN ('L', 'H')
  UNION ALL
  SELECT a.id, lead_hours, MIN(l.end_date_gmt) FROM auction a JOIN acc USING (account_id)
  JOIN auction_lot_item l ON l.auction_id = a.id AND l.lot_status_id IN (1, 2, 3)
  WHERE auction_type = 'T' AND a.id IN (SELECT auction_id FROM auction_cache) GROUP BY a.id, lead_hours
), due AS (
  SELECT auction_id, run_ts
  FROM anchors, (SELECT TIMESTAMP '2023-10-01 12:00:00' + k * INTERVAL 1 DAY AS run_ts FROM range(183) r(k))
  WHERE anchor_ts <= run_ts + lead_hours * INTERVAL 1 HOUR
    AND anchor_ts >= CASE WHEN lead_hours > 24 THEN run_ts - INTERVAL 24 HOUR + lead_hours * INTERVAL 1 HOUR
                          ELSE run_ts END
), reg AS (
  SELECT b.auction_id, b.user_id, a.account_id, MIN(b.registered_on) AS registered_on
  FROM auction_bidder b JOIN auction a ON a.id = b.auction_id
  WHERE a.auction_status_id IN (1, 2) AND a.auction_type IN ('L', 'H', 'T') GROUP BY ALL
), seen AS (
  SELECT r.auction_id, r.user_id, r.account_id, r.registered_on, COUNT(d.run_ts) AS due_runs,
         MIN(d.run_ts) FILTER (WHERE d.run_ts >= r.registered_on) AS run_ts
  FROM reg r LEFT JOIN due d ON d.auction_id = r.auction_id GROUP BY ALL
), decided AS (
  SELECT s.*, CASE WHEN u.id IS NULL THEN 'ineligible_user' WHEN due_runs = 0 THEN 'never_due'
                   WHEN run_ts IS NULL THEN 'registered_late'
                   WHEN u.email IS NULL OR u.email IN ('', '0') THEN 'missing_email'
                   WHEN EXISTS (SELECT 1 FROM email_template e WHERE e.account_id = s.account_id
                                AND e.template = 'registration_reminder' AND e.disabled <> 0) THEN 'template_disabled'
                   ELSE 'reminded' END AS status
  FROM seen s LEFT JOIN users u ON u.id = s.user_id AND u.user_status_id = 1 AND u.flag NOT IN (1, 2)
)
SELECT auction_id, user_id, registered_on, status, CASE WHEN status = 'reminded' THEN run_ts END AS reminded_at
FROM decided
"""
