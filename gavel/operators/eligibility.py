"""Who and what may be reminded: active bidders, active accounts, eligible
users and users with a usable email.

These are semi joins and filters.  The three jobs disagree on purpose about
the deciding account (the invoice's for payment, the lot's for pickup, the
auction's for registration) and about flags (only registration excludes
blocked users and users without auction approval).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.codes import DEFAULT_CODES, Codes
from gavel.functions.columns import has_email
from gavel.operators.billing import active_account_ids, active_user_ids
from gavel.sources.tables import Tables


def with_active_bidder(invoice: DataFrame, users: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Invoices (any status) whose bidder is an existing active user; flags do not matter."""
    return invoice.join(active_user_ids(users, codes), "bidder_id", "left_semi").select(
        F.col("id").alias("invoice_id"), "bidder_id"
    )


def with_active_account(t: Tables) -> DataFrame:
    """Rows of the three jobs kept because their deciding account is active.

    ``payment``: one per invoice under the invoice's account; ``pickup``: one
    per invoice item whose lot exists, under the lot's account;
    ``registration``: one per auction under the auction's account.
    """
    active = active_account_ids(t.account)
    payment = t.invoice.select(F.lit("payment").alias("kind"), "id", "account_id")
    pickup = t.invoice_item.join(
        t.lot_item.select(F.col("id").alias("lot_item_id"), "account_id"), "lot_item_id"
    ).select(F.lit("pickup").alias("kind"), "id", "account_id")
    registration = t.auction.select(F.lit("registration").alias("kind"), "id", "account_id")
    return reduce(DataFrame.unionByName, [payment, pickup, registration]).join(
        active, "account_id", "left_semi"
    ).select("kind", "id", "account_id")


def eligible_users(users: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Active users flagged neither blocked nor without auction approval (NULL flag excluded)."""
    return users.filter(
        (F.col("user_status_id") == codes.user_active)
        & F.col("flag").isNotNull()
        & ~F.col("flag").isin(list(codes.user_blocked_flags))
    )


def eligible_bidders(users: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """One row per eligible user: user_id, flag."""
    return eligible_users(users, codes).select(F.col("id").alias("user_id"), "flag")


def contactable_users(users: DataFrame) -> DataFrame:
    """Users whose email counts as present (not NULL, not '' and not '0'), email as stored."""
    return users.filter(has_email("email")).select(F.col("id").alias("user_id"), "email")


WITH_ACTIVE_BIDDER_SQL = """
SELECT i.id AS invoice_id, i.bidder_id FROM invoice i
WHERE EXISTS (SELECT 1 FROM users u WHERE u.id = i.bidder_id AND u.user_status_id = 1)
"""

WITH_ACTIVE_ACCOUNT_SQL = """
WITH rows AS (
  SELECT 'payment' AS kind, id, account_id FROM invoice
  UNION ALL
  SELECT 'pickup', ii.id, l.account_id FROM invoice_item ii JOIN lot_item l ON l.id = ii.lot_item_id
  UNION ALL
  SELECT 'registration', id, account_id FROM auction
)
SELECT kind, id, account_id FROM rows r
WHERE EXISTS (SELECT 1 FROM account a WHERE a.id = r.account_id AND a.active <> 0)
"""

ELIGIBLE_BIDDERS_SQL = """
SELECT id AS user_id, flag FROM users
WHERE user_status_id = 1 AND flag IS NOT NULL AND flag NOT IN (1, 2)
"""

CONTACTABLE_USERS_SQL = """
SELECT id AS user_id, email FROM users
WHERE email IS NOT NULL AND email <> '' AND email <> '0'
"""
