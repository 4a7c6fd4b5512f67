"""Pickup: paid invoices that still have a lot the buyer has not collected.

The chain is paid invoice -> active item -> active lot of an active account
-> any listing of that lot, in any auction, whose status is set and is not
received.  The invoice's own account is not tested; the lot's is.

Reminder candidates only need to know that a chain exists, so
:func:`awaiting_pickup` is built from semi joins that never widen a row,
while :func:`pickup_lines` materialises every combination for the reports
that count lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.codes import DEFAULT_CODES, Codes
from gavel.operators.billing import active_account_ids, active_bidders
from gavel.sources.tables import Tables


def unreceived_lots(auction_lot_item: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Listings whose lot status is set and is not received."""
    return auction_lot_item.filter(
        F.col("lot_status_id").isNotNull() & (F.col("lot_status_id") != codes.lot_received)
    ).select(F.col("id").alias("auction_lot_item_id"), "auction_id", "lot_item_id", "lot_status_id")


def paid_invoices(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Paid invoices of an active bidder, with the bidder's name and email."""
    return t.invoice.filter(F.col("invoice_status_id") == codes.invoice_paid).join(
        active_bidders(t.users, codes), "bidder_id"
    )


def active_lots(t: Tables) -> DataFrame:
    """Active lots of active accounts, as ``lot_item_id``."""
    return (
        t.lot_item.filter("active")
        .join(active_account_ids(t.account), "account_id", "left_semi")
        .select(F.col("id").alias("lot_item_id"))
    )


def active_items(t: Tables) -> DataFrame:
    return t.invoice_item.filter("active").select(
        F.col("id").alias("invoice_item_id"), "invoice_id", "lot_item_id"
    )


def account_lines(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Every pickup line (see :func:`pickup_lines`) with its invoice's ``account_id``."""
    invoices = paid_invoices(t, codes).select(F.col("id").alias("invoice_id"), "account_id")
    listings = unreceived_lots(t.auction_lot_item, codes).select("auction_lot_item_id", "lot_item_id")
    return (
        active_items(t)
        .join(invoices, "invoice_id")
        .join(active_lots(t), "lot_item_id", "left_semi")
        .join(listings, "lot_item_id")
        .select("invoice_id", "invoice_item_id", "lot_item_id", "auction_lot_item_id", "account_id")
    )


def pickup_lines(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Every (paid invoice, active item, active lot, unreceived listing) combination."""
    return account_lines(t, codes).drop("account_id")


def uncollected_items(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """``invoice_id`` of every active item whose active lot has an unreceived listing.

    Only semi joins: a lot with many unreceived listings never multiplies
    rows, each step keeps or drops a row of the side it filters.
    """
    listings = unreceived_lots(t.auction_lot_item, codes).select("lot_item_id")
    lots = active_lots(t).join(listings, "lot_item_id", "left_semi")
    return active_items(t).join(lots, "lot_item_id", "left_semi").select("invoice_id")


def awaiting_pickup(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Paid invoices of an active bidder with at least one pickup line.

    Names and emails are joined last, to the invoices that are left.
    """
    items = uncollected_items(t, codes).withColumnRenamed("invoice_id", "id")
    paid = t.invoice.filter(F.col("invoice_status_id") == codes.invoice_paid)
    return paid.join(items, "id", "left_semi").join(active_bidders(t.users, codes), "bidder_id")


def invoices_awaiting_pickup(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Pickup reminder candidates: invoice_id, account_id (the invoice's), user_id."""
    return awaiting_pickup(t, codes).select(
        F.col("id").alias("invoice_id"), "account_id", F.col("bidder_id").alias("user_id")
    )


def unreceived_lines_per_invoice(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per invoice awaiting pickup: distinct items, lots and listings still to collect."""
    return pickup_lines(t, codes).groupBy("invoice_id").agg(
        F.count_distinct("invoice_item_id").alias("items"),
        F.count_distinct("lot_item_id").alias("lots"),
        F.count_distinct("auction_lot_item_id").alias("listings"),
    )


def pickup_backlog_by_account(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per invoicing account: invoices awaiting pickup and distinct uncollected lots."""
    return account_lines(t, codes).groupBy("account_id").agg(
        F.count_distinct("invoice_id").alias("invoices"),
        F.count_distinct("lot_item_id").alias("lots"),
    )


UNRECEIVED_LOTS_SQL = """
SELECT id AS auction_lot_item_id, auction_id, lot_item_id, lot_status_id
FROM auction_lot_item WHERE lot_status_id IS NOT NULL AND lot_status_id <> 4
"""

PICKUP_LINES_SQL = """
SELECT i.id AS invoice_id, ii.id AS invoice_item_id, l.id AS lot_item_id, ali.id AS auction_lot_item_id
FROM invoice i
JOIN users u ON u.id = i.bidder_id AND u.user_status_id = 1
JOIN invoice_item ii ON ii.invoice_id = i.id AND ii.active = 1
JOIN lot_item l ON l.id = ii.lot_item_id AND l.active = 1
JOIN account a ON a.id = l.account_id AND a.active <> 0
JOIN auction_lot_item ali ON ali.lot_item_id = l.id AND ali.lot_status_id <> 4
WHERE i.invoice_status_id = 2
"""

INVOICES_AWAITING_PICKUP_SQL = f"""
SELECT i.id AS invoice_id, i.account_id, i.bidder_id AS user_id FROM invoice i
WHERE i.id IN (SELECT invoice_id FROM ({PICKUP_LINES_SQL}))
"""

UNRECEIVED_LINES_PER_INVOICE_SQL = f"""
SELECT invoice_id, COUNT(DISTINCT invoice_item_id) AS items, COUNT(DISTINCT lot_item_id) AS lots,
       COUNT(DISTINCT auction_lot_item_id) AS listings
FROM ({PICKUP_LINES_SQL}) GROUP BY invoice_id
"""

PICKUP_BACKLOG_BY_ACCOUNT_SQL = f"""
SELECT i.account_id, COUNT(DISTINCT p.invoice_id) AS invoices, COUNT(DISTINCT p.lot_item_id) AS lots
FROM ({PICKUP_LINES_SQL}) p JOIN invoice i ON i.id = p.invoice_id GROUP BY i.account_id
"""
