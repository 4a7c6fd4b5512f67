"""Registration candidates: each registration of an eligible user for a due auction.

Registrations are the largest table, and one popular auction may hold a
large share of them.  The due auctions are few, so registrations meet them
first, and only then are they joined to users, on the evenly spread user id.
The due auctions are worked out and counted beforehand: up to a stated number
they are broadcast, so that the registrations are never shuffled by auction;
beyond it the planner decides, with adaptive handling of a hot auction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.codes import DEFAULT_CODES, REPORT_RUN, Codes, RunClock
from gavel.operators.auctions import due, few
from gavel.operators.eligibility import eligible_users
from gavel.operators.ordered import with_positions
from gavel.sources.tables import Tables

CANDIDATE_COLUMNS = ["auction_id", "user_id", "account_id", "anchor_ts"]


def registrations_for(due_auctions: DataFrame, auction_bidder: DataFrame) -> DataFrame:
    """Registrations of the given auctions, carrying the auction's columns."""
    return auction_bidder.select("auction_id", "user_id").join(few(due_auctions), "auction_id")


def eligible_registrations(t: Tables, auctions: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Registrations of eligible users for the given auction ids, with name and email.

    Use it to prepare the registrations of every auction a series of runs
    may find due, once, instead of joining users again in every run.
    """
    users = eligible_users(t.users, codes).select(F.col("id").alias("user_id"), "username", "email")
    return (
        t.auction_bidder.select("auction_id", "user_id")
        .join(auctions.select("auction_id"), "auction_id", "left_semi")
        .join(users, "user_id")
    )


def registered(
    t: Tables,
    clock: RunClock = REPORT_RUN,
    codes: Codes = DEFAULT_CODES,
    due_auctions: DataFrame | None = None,
    registrations: DataFrame | None = None,
) -> DataFrame:
    """Registration candidates with the user's name and email and the sale number.

    Repeated registration rows stay repeated candidates.  The inner join to
    eligible users (unique on id) both filters and enriches.  A prepared
    ``registrations`` frame (see :func:`eligible_registrations`) replaces
    the registration and user joins.
    """
    d = due(t, clock, codes) if due_auctions is None else due_auctions
    d = d.select("auction_id", "account_id", "anchor_ts", "sale_no")
    if registrations is not None:
        return registrations.join(d, "auction_id")
    users = eligible_users(t.users, codes).select(F.col("id").alias("user_id"), "username", "email")
    return registrations_for(d, t.auction_bidder).join(users, "user_id")


def registered_bidders(t: Tables, clock: RunClock = REPORT_RUN, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Registration candidates: each registration of an eligible user for a due auction."""
    return registered(t, clock, codes).select(*CANDIDATE_COLUMNS)


def order_by_auction(t: Tables, clock: RunClock = REPORT_RUN, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Registration candidates sorted by auction, then user, with a 1-based position."""
    return with_positions(registered_bidders(t, clock, codes), ["auction_id", "user_id"]).select(
        "pos", *CANDIDATE_COLUMNS
    )


def registration_fanout(t: Tables, clock: RunClock = REPORT_RUN, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per due auction: candidate rows (repeats counted) and distinct users, 0 when none."""
    d = due(t, clock, codes)
    counted = (
        registered(t, clock, codes, due_auctions=d)
        .groupBy("auction_id")
        .agg(F.count(F.lit(1)).alias("candidates"), F.count_distinct("user_id").alias("users"))
    )
    return (
        d.select("auction_id")
        .join(counted, "auction_id", "left")
        .select(
            "auction_id",
            F.coalesce("candidates", F.lit(0)).alias("candidates"),
            F.coalesce("users", F.lit(0)).alias("users"),
        )
    )


def duplicate_registrations(auction_bidder: DataFrame) -> DataFrame:
    """(auction, user) pairs registered more than once, with the number of rows.

    Grouping on both columns spreads a popular auction over many tasks.
    """
    return (
        auction_bidder.groupBy("auction_id", "user_id")
        .agg(F.count(F.lit(1)).alias("registrations"))
        .filter(F.col("registrations") > 1)
    )


DUPLICATE_REGISTRATIONS_SQL = """
SELECT auction_id, user_id, COUNT(*) AS registrations FROM auction_bidder
GROUP BY auction_id, user_id HAVING COUNT(*) > 1
"""
