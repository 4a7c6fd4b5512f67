"""The payment ledger: exact-decimal invoice amounts, discount and balance.

Pending invoices of an active bidder and an active account get their six
stored amounts rounded to cents, a cash discount when they are flagged for
one, a total and a balance.  Payment reminders go to invoices whose balance
is above zero.

Money stays in exact decimals end to end: amounts are rounded to cents on
read; the discount is ``(bid total + premium) * rate * 0.01``, kept
unrounded inside the total; the total is then rounded half away from zero.
A NULL bid total, premium or tax makes the total NULL and the invoice drops
out of the reminders; so does a flagged invoice of an account that has no
parameters row (its rate is NULL, while a NULL rate on an existing row
counts as zero).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.codes import DEFAULT_CODES, Codes
from gavel.functions.columns import MONEY, cents, percent
from gavel.sources.tables import Tables

LEDGER_COLUMNS = [
    "invoice_id",
    "account_id",
    "user_id",
    "bid_total",
    "premium",
    "tax",
    "shipping_fees",
    "extra_charges",
    "total_payment",
    "cash_discount",
    "total",
    "balance",
]


def invoices_in_status(invoice: DataFrame, statuses) -> DataFrame:
    """Invoices whose status is one of ``statuses`` (pending for payment, paid for pickup)."""
    statuses = [statuses] if isinstance(statuses, int) else list(statuses)
    return invoice.filter(F.col("invoice_status_id").isin(statuses)).select(
        F.col("id").alias("invoice_id"), "account_id", "bidder_id", "invoice_status_id"
    )


def amounts(invoice: DataFrame) -> DataFrame:
    """The six stored amounts rounded to cents, next to the invoice's own columns.

    Bid total, premium and tax stay NULL when NULL; shipping, extra charges
    and payments count as zero when missing.
    """
    return invoice.withColumns(
        {
            "bid_total": cents("bid_total"),
            "premium": cents("buyers_premium"),
            "tax": cents("tax"),
            "shipping_fees": cents(F.coalesce("shipping_fees", F.lit(0))),
            "extra_charges": cents(F.coalesce("extra_charges", F.lit(0))),
            "total_payment": cents(F.coalesce("total_payment", F.lit(0))),
        }
    )


def normalize_amounts(invoice: DataFrame) -> DataFrame:
    """One row per invoice with its six amounts rounded to cents."""
    return amounts(invoice).select(
        F.col("id").alias("invoice_id"),
        "bid_total",
        "premium",
        "tax",
        "shipping_fees",
        "extra_charges",
        "total_payment",
    )


def discount_rates(auction_parameters: DataFrame) -> DataFrame:
    """Each account's cash-discount rate, a NULL rate counting as zero.

    More than one parameters row for an account is an error: the query
    fails instead of multiplying invoices.  The result has one row per
    account with parameters, so it is tenant-sized.
    """
    return (
        auction_parameters.groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.coalesce(F.max("cash_discount"), F.lit(0)).cast("decimal(5,2)").alias("rate"),
        )
        .select(
            "account_id",
            F.when(F.col("_rows") > 1, F.raise_error(F.lit("several auction_parameters rows for one account")))
            .otherwise(F.col("rate"))
            .cast("decimal(5,2)")
            .alias("rate"),
        )
    )


def with_rate(invoice: DataFrame, auction_parameters: DataFrame) -> DataFrame:
    """Invoices with their account's ``rate``; NULL when the account has no parameters row."""
    return invoice.join(discount_rates(auction_parameters), "account_id", "left")


def with_discount_rate(invoice: DataFrame, auction_parameters: DataFrame) -> DataFrame:
    """One row per invoice: invoice_id, account_id, rate."""
    return with_rate(invoice, auction_parameters).select(F.col("id").alias("invoice_id"), "account_id", "rate")


def discounted(amounted: DataFrame) -> DataFrame:
    """Add the exact and the rounded cash discount to invoices with amounts and a rate."""
    exact = F.when(
        F.col("cash_discount"),
        ((F.col("bid_total") + F.col("premium")) * percent("rate")).cast("decimal(20,6)"),
    ).otherwise(F.lit(0).cast("decimal(20,6)"))
    return amounted.withColumn("discount_exact", exact).withColumn("discount", cents("discount_exact"))


def cash_discount(invoice: DataFrame, auction_parameters: DataFrame) -> DataFrame:
    """One row per invoice: invoice_id, discount_exact, discount."""
    return discounted(amounts(with_rate(invoice, auction_parameters))).select(
        F.col("id").alias("invoice_id"), "discount_exact", "discount"
    )


def active_user_ids(users: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    return users.filter(F.col("user_status_id") == codes.user_active).select(F.col("id").alias("bidder_id"))


def active_bidders(users: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Active users as bidders, with the name and email a reminder needs.

    Users are unique on id, so an inner join with this both keeps invoices
    of active bidders and attaches the contact columns in one shuffle of
    the users table; queries that do not read the contact columns have
    them pruned from the scan.
    """
    return users.filter(F.col("user_status_id") == codes.user_active).select(
        F.col("id").alias("bidder_id"), "username", "email"
    )


def active_account_ids(account: DataFrame) -> DataFrame:
    return account.filter("active").select(F.col("id").alias("account_id"))


def balanced(invoice: DataFrame, auction_parameters: DataFrame) -> DataFrame:
    """Invoices with rounded amounts, discount, ``total`` and ``balance``."""
    d = discounted(amounts(with_rate(invoice, auction_parameters)))
    total = cents(
        F.col("bid_total")
        + F.col("premium")
        + F.col("tax")
        + F.col("shipping_fees")
        + F.col("extra_charges")
        - F.col("discount_exact")
    )
    return d.withColumn("total", total).withColumn("balance", (F.col("total") - F.col("total_payment")).cast(MONEY))


def ledger(t: Tables, codes: Codes = DEFAULT_CODES, keep: Sequence[str] = ()) -> DataFrame:
    """The payment ledger with the invoice number and the bidder's contact kept for records.

    ``keep`` names further columns of the invoices to carry along.

    A semi join keeps invoices of an active account; the account and
    parameters sides are tenant-sized, so the planner broadcasts them by
    their measured size.  The bidder join (see :func:`active_bidders`)
    filters and enriches at once; it comes last, so that a filter on the
    balance drops settled invoices before it.
    """
    pending = (
        t.invoice.filter(F.col("invoice_status_id") == codes.invoice_pending)
        .join(active_account_ids(t.account), "account_id", "left_semi")
    )
    return (
        balanced(pending, t.auction_parameters)
        .join(active_bidders(t.users, codes), "bidder_id")
        .select(
            F.col("id").alias("invoice_id"),
            "account_id",
            F.col("bidder_id").alias("user_id"),
            "bid_total",
            "premium",
            "tax",
            "shipping_fees",
            "extra_charges",
            "total_payment",
            F.col("discount").alias("cash_discount"),
            "total",
            "balance",
            "invoice_no",
            "username",
            "email",
            F.col("cash_discount").alias("_flagged"),
            F.col("rate").alias("_rate"),
            *keep,
        )
    )


def invoice_ledger(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Every pending invoice of an active bidder and account, with total and balance."""
    return ledger(t, codes).select(*LEDGER_COLUMNS)


def outstanding(t: Tables, codes: Codes = DEFAULT_CODES, keep: Sequence[str] = ()) -> DataFrame:
    """Ledger rows with a positive balance (NULL, zero and negative drop out)."""
    return ledger(t, codes, keep).filter(F.col("balance") > 0)


def outstanding_invoices(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Payment reminder candidates: ledger rows whose balance is above zero."""
    return outstanding(t, codes).select(*LEDGER_COLUMNS)


def outstanding_by_account(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per account: outstanding invoices, the exact sum and the largest balance."""
    return outstanding(t, codes).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("balance").cast("decimal(22,2)").alias("balance_sum"),
        F.max("balance").alias("balance_max"),
    )


def ledger_null_balance_report(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Pending ledger invoices skipped because their balance is NULL, with the reason."""
    return (
        ledger(t, codes)
        .filter(F.col("balance").isNull())
        .select(
            "invoice_id",
            "account_id",
            F.when(
                F.col("bid_total").isNull() | F.col("premium").isNull() | F.col("tax").isNull(),
                F.lit("missing_amount"),
            )
            .otherwise(F.lit("missing_parameters"))
            .alias("reason"),
        )
    )


# DuckDB statements of the same results over the raw tables.
NORMALIZE_AMOUNTS_SQL = """
SELECT id AS invoice_id,
       CAST(ROUND(bid_total, 2) AS DECIMAL(12,2)) AS bid_total,
       CAST(ROUND(buyers_premium, 2) AS DECIMAL(12,2)) AS premium,
       CAST(ROUND(tax, 2) AS DECIMAL(12,2)) AS tax,
       CAST(ROUND(COALESCE(shipping_fees, 0), 2) AS DECIMAL(12,2)) AS shipping_fees,
       CAST(ROUND(COALESCE(extra_charges, 0), 2) AS DECIMAL(12,2)) AS extra_charges,
       CAST(ROUND(COALESCE(total_payment, 0), 2) AS DECIMAL(12,2)) AS total_payment
FROM invoice
"""

INVOICES_IN_STATUS_SQL = """
SELECT id AS invoice_id, account_id, bidder_id, invoice_status_id
FROM invoice WHERE invoice_status_id IN (1, 2)
"""

WITH_DISCOUNT_RATE_SQL = """
SELECT i.id AS invoice_id, i.account_id,
       CAST((SELECT COALESCE(p.cash_discount, 0) FROM auction_parameters p
             WHERE p.account_id = i.account_id) AS DECIMAL(5,2)) AS rate
FROM invoice i
"""

CASH_DISCOUNT_SQL = """
WITH r AS (
  SELECT i.id, i.cash_discount AS flag,
         CAST(ROUND(i.bid_total, 2) AS DECIMAL(12,2)) AS b,
         CAST(ROUND(i.buyers_premium, 2) AS DECIMAL(12,2)) AS p,
         (SELECT COALESCE(p.cash_discount, 0) FROM auction_parameters p
          WHERE p.account_id = i.account_id) AS rate
  FROM invoice i
), d AS (
  SELECT id, CASE WHEN flag = 1 THEN CAST((b + p) * rate * 0.01 AS DECIMAL(20,6))
                  ELSE CAST(0 AS DECIMAL(20,6)) END AS discount_exact
  FROM r
)
SELECT id AS invoice_id, discount_exact, CAST(ROUND(discount_exact, 2) AS DECIMAL(12,2)) AS discount FROM d
"""

INVOICE_LEDGER_SQL = """
WITH base AS (
  SELECT i.id AS invoice_id, i.account_id, i.bidder_id AS user_id, i.cash_discount AS flag,
         CAST(ROUND(i.bid_total, 2) AS DECIMAL(12,2)) AS bid_total,
         CAST(ROUND(i.buyers_premium, 2) AS DECIMAL(12,2)) AS premium,
         CAST(ROUND(i.tax, 2) AS DECIMAL(12,2)) AS tax,
         CAST(ROUND(COALESCE(i.shipping_fees, 0), 2) AS DECIMAL(12,2)) AS shipping_fees,
         CAST(ROUND(COALESCE(i.extra_charges, 0), 2) AS DECIMAL(12,2)) AS extra_charges,
         CAST(ROUND(COALESCE(i.total_payment, 0), 2) AS DECIMAL(12,2)) AS total_payment,
         (SELECT COALESCE(p.cash_discount, 0) FROM auction_parameters p WHERE p.account_id = i.account_id) AS rate
  FROM invoice i
  JOIN users u ON u.id = i.bidder_id AND u.user_status_id = 1
  JOIN account a ON a.id = i.account_id AND a.active <> 0
  WHERE i.invoice_status_id = 1
), d AS (
  SELECT *, CASE WHEN flag = 1 THEN CAST((bid_total + premium) * rate * 0.01 AS DECIMAL(20,6))
                 ELSE CAST(0 AS DECIMAL(20,6)) END AS discount_exact
  FROM base
), t AS (
  SELECT *, CAST(ROUND(bid_total + premium + tax + shipping_fees + extra_charges - discount_exact, 2)
                 AS DECIMAL(12,2)) AS total
  FROM d
)
SELECT invoice_id, account_id, user_id, bid_total, premium, tax, shipping_fees, extra_charges,
       total_payment, CAST(ROUND(discount_exact, 2) AS DECIMAL(12,2)) AS cash_discount, total,
       CAST(total - total_payment AS DECIMAL(12,2)) AS balance
FROM t
"""

OUTSTANDING_INVOICES_SQL = f"SELECT * FROM ({INVOICE_LEDGER_SQL}) WHERE balance > 0"

OUTSTANDING_BY_ACCOUNT_SQL = f"""
SELECT account_id, COUNT(*) AS invoices, CAST(SUM(balance) AS DECIMAL(22,2)) AS balance_sum,
       MAX(balance) AS balance_max
FROM ({OUTSTANDING_INVOICES_SQL}) GROUP BY account_id
"""

LEDGER_NULL_BALANCE_REPORT_SQL = f"""
SELECT invoice_id, account_id,
       CASE WHEN bid_total IS NULL OR premium IS NULL OR tax IS NULL THEN 'missing_amount'
            ELSE 'missing_parameters' END AS reason
FROM ({INVOICE_LEDGER_SQL}) WHERE balance IS NULL
"""
