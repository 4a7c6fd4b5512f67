"""Auctions due for a registration reminder.

An auction is reminded one lead time before its *anchor*: the start for
live and hybrid auctions, the earliest cached lot end for timed ones.  The
lead is the account's ``reg_reminder_email`` hours.  A run at ``now`` finds
an auction due when its anchor lies in the lead-time window (see
:func:`gavel.functions.columns.window_bounds`).

Only open auctions of active accounts that have a parameters row take
part; timed auctions also need an auction cache row, and only in-auction
listings with a cached end time count towards the first lot end.  Listings
are reduced to one row per auction *before* they meet the auction table, so
the large side is aggregated map-side and the joins after it are
auction-sized.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.codes import DEFAULT_CODES, REPORT_RUN, Codes, RunClock
from gavel.functions.columns import micros_between, shift_hours, ts_literal, window_bounds
from gavel.session import work_root
from gavel.sources.tables import Tables

DUE_COLUMNS = ["auction_id", "account_id", "lead_hours", "anchor_ts", "branch"]
HOUR_MICROS = 3_600_000_000
# More due auctions than this (some tens of MB) are not broadcast.
BROADCAST_AUCTIONS = 500_000


def open_auctions(auction: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Open auctions of a reminder type; kind 'start' for live/hybrid, 'close' for timed."""
    return auction.filter(
        F.col("auction_status_id").isin(list(codes.auction_open))
        & F.col("auction_type").isin(list(codes.reminder_types))
    ).select(
        F.col("id").alias("auction_id"),
        "account_id",
        "auction_type",
        F.when(F.col("auction_type").isin(list(codes.start_types)), F.lit("start"))
        .otherwise(F.lit("close"))
        .alias("kind"),
        "start_date_gmt",
    )


def lead_times(auction_parameters: DataFrame) -> DataFrame:
    """Each account's registration reminder lead; several parameters rows for one account are an error."""
    several = F.raise_error(F.lit("several auction_parameters rows for one account"))
    return (
        auction_parameters.groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.max("reg_reminder_email").alias("lead_hours"))
        .select("account_id", F.when(F.col("_rows") > 1, several).otherwise(F.col("lead_hours")).alias("lead_hours"))
    )


def reminder_accounts(t: Tables) -> DataFrame:
    """Active accounts that have a parameters row, with their lead (which may be NULL)."""
    return lead_times(t.auction_parameters).join(
        t.account.filter("active").select(F.col("id").alias("account_id")), "account_id", "left_semi"
    )


def in_window(anchored: DataFrame, clock: RunClock, anchor: str = "anchor_ts") -> DataFrame:
    """Rows whose anchor lies in the run's lead-time window, with ``branch``."""
    lower, upper, branch = window_bounds("lead_hours", clock.now, clock.resolved_last_run, clock.interval_hours)
    return anchored.filter(F.col(anchor).between(lower, upper)).withColumn("branch", branch)


def lead_time_window(t: Tables, clock: RunClock = REPORT_RUN) -> DataFrame:
    """Every auction with a start and a parameters row whose start is in the window."""
    a = t.auction.filter(F.col("start_date_gmt").isNotNull()).select(
        F.col("id").alias("auction_id"), "account_id", "start_date_gmt"
    )
    return in_window(a.join(lead_times(t.auction_parameters), "account_id"), clock, "start_date_gmt").select(
        "auction_id", "lead_hours", "branch", "start_date_gmt"
    )


def shift_hours_report(t: Tables) -> DataFrame:
    """Each auction's reminder send time: its start minus its account's lead hours."""
    a = t.auction.filter(F.col("start_date_gmt").isNotNull()).select(
        F.col("id").alias("auction_id"), "account_id", "start_date_gmt"
    )
    return (
        a.join(lead_times(t.auction_parameters).filter(F.col("lead_hours").isNotNull()), "account_id")
        .select("auction_id", "start_date_gmt", "lead_hours", shift_hours("start_date_gmt", -F.col("lead_hours")).alias("send_at"))
    )


def few(auctions: DataFrame) -> DataFrame:
    """The given auctions, worked out, counted and marked for broadcast if there are few enough."""
    work_root(auctions.sparkSession)
    counted = auctions.checkpoint()
    return F.broadcast(counted) if counted.count() <= BROADCAST_AUCTIONS else counted


def live_anchors(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Open live and hybrid auctions of reminder accounts, anchored at their start."""
    opened = t.auction.filter(
        F.col("auction_status_id").isin(list(codes.auction_open))
        & F.col("auction_type").isin(list(codes.start_types))
    )
    return opened.join(reminder_accounts(t), "account_id").select(
        F.col("id").alias("auction_id"),
        "account_id",
        "auction_type",
        "lead_hours",
        F.col("start_date_gmt").alias("anchor_ts"),
        "sale_no",
    )


def timed_auctions(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Open timed auctions with a cache row, of reminder accounts."""
    opened = t.auction.filter(
        F.col("auction_status_id").isin(list(codes.auction_open))
        & F.col("auction_type").isin(list(codes.close_types))
    ).join(t.auction_cache.select(F.col("auction_id").alias("id")), "id", "left_semi")
    return opened.join(reminder_accounts(t), "account_id").select(
        F.col("id").alias("auction_id"), "account_id", "auction_type", "lead_hours", "sale_no"
    )


def ending_listings(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """In-auction listings with a cached end time."""
    return t.auction_lot_item.filter(
        F.col("lot_status_id").isin(list(codes.lot_in_auction)) & F.col("end_date_gmt").isNotNull()
    )


def timed_auction_lots(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Each in-auction listing with an end time of an eligible open timed auction."""
    return (
        ending_listings(t, codes)
        .select(F.col("id").alias("auction_lot_item_id"), "auction_id", "end_date_gmt")
        .join(timed_auctions(t, codes), "auction_id")
        .select("auction_id", "account_id", "lead_hours", "auction_lot_item_id", "end_date_gmt")
    )


def timed_first_ends(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per eligible timed auction: first and last lot end and the number of listings.

    The listings are aggregated per auction first (partial aggregation, so
    an auction with a great many lots is combined map-side), then joined to
    the auction-sized side.
    """
    per_auction = (
        ending_listings(t, codes)
        .groupBy("auction_id")
        .agg(
            F.min("end_date_gmt").alias("first_end"),
            F.max("end_date_gmt").alias("last_end"),
            F.count(F.lit(1)).alias("lots"),
        )
    )
    return timed_auctions(t, codes).join(per_auction, "auction_id")


def supplied_first_ends(t: Tables, lot_end: Column, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per eligible timed auction, the earliest ``lot_end`` of its in-auction listings.

    ``lot_end`` is an expression over ``auction.<column>`` and
    ``lot.<column>`` (the listing's).  A listing for which it is NULL doesn't count.
    """
    lots = t.auction_lot_item.filter(F.col("lot_status_id").isin(list(codes.lot_in_auction)))
    timed = t.auction.filter(F.col("auction_type").isin(list(codes.close_types)))
    ends = (
        lots.alias("lot")
        .join(timed.alias("auction"), F.col("lot.auction_id") == F.col("auction.id"))
        .groupBy("lot.auction_id")
        .agg(F.min(lot_end).alias("first_end"))
    )
    return timed_auctions(t, codes).join(ends, "auction_id")


def timed_anchors(t: Tables, codes: Codes = DEFAULT_CODES, lot_end: Column | None = None) -> DataFrame:
    """Eligible timed auctions anchored at their earliest lot end, the cached one unless ``lot_end`` is given."""
    ends = timed_first_ends(t, codes) if lot_end is None else supplied_first_ends(t, lot_end, codes)
    return ends.select(
        "auction_id", "account_id", "auction_type", "lead_hours", F.col("first_end").alias("anchor_ts"), "sale_no"
    )


def timed_auctions_in_window(t: Tables, clock: RunClock, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Eligible timed auctions whose earliest cached lot end is in the run's window, with ``branch``.

    Only listings that end within the widest window of any account are read
    at first.  An auction that is due by these may still have a listing that
    ended before, so the earlier listings are searched for the auctions found,
    within their range of ids.
    """
    lower, upper, _ = window_bounds("lead_hours", clock.now, clock.resolved_last_run, clock.interval_hours)
    widest = reminder_accounts(t).agg(F.min(lower).alias("start"), F.max(upper).alias("end")).first()
    start, end = ts_literal(widest.start), ts_literal(widest.end)
    listings = ending_listings(t, codes).select("auction_id", "end_date_gmt")
    near = (
        listings.filter(F.col("end_date_gmt").between(start, end))
        .groupBy("auction_id")
        .agg(F.min("end_date_gmt").alias("anchor_ts"))
    )
    columns = ["auction_id", "account_id", "auction_type", "lead_hours", "anchor_ts", "sale_no", "branch"]
    found = few(in_window(timed_auctions(t, codes).join(near, "auction_id"), clock).select(*columns))
    ids = found.agg(F.min("auction_id"), F.max("auction_id")).first()
    before = listings.filter((F.col("end_date_gmt") < start) & F.col("auction_id").between(*map(F.lit, ids)))
    begun = before.join(found.select("auction_id"), "auction_id", "left_semi").select("auction_id").distinct()
    return found.join(begun, "auction_id", "left_anti")


def anchors(
    t: Tables, codes: Codes = DEFAULT_CODES, lot_end: Column | None = None, sale_number: Column | None = None
) -> DataFrame:
    """Live/hybrid start anchors and timed first-end anchors together (disjoint by type).

    A site may supply how a lot's closing time is worked out (see
    :func:`supplied_first_ends`) and the sale number that records show, an
    expression over ``account_id`` and ``sale_no``.
    """
    both = live_anchors(t, codes).unionByName(timed_anchors(t, codes, lot_end))
    return both if sale_number is None else both.withColumn("sale_no", sale_number)


def due_live_auctions(t: Tables, clock: RunClock = REPORT_RUN, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Open live and hybrid auctions of reminder accounts whose start is in the run's window."""
    return in_window(live_anchors(t, codes), clock).select(*DUE_COLUMNS)


def due_timed_auctions(t: Tables, clock: RunClock = REPORT_RUN, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Open timed auctions whose earliest lot end (only the minimum) is in the window."""
    return timed_auctions_in_window(t, clock, codes).select(*DUE_COLUMNS)


def due(t: Tables, clock: RunClock = REPORT_RUN, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """All due auctions with type and sale number: one row per auction."""
    return in_window(live_anchors(t, codes), clock).unionByName(timed_auctions_in_window(t, clock, codes))


def due_auctions(t: Tables, clock: RunClock = REPORT_RUN, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """All auctions due in the run, live/hybrid and timed, one row each, with their type."""
    return due(t, clock, codes).select(*DUE_COLUMNS, "auction_type")


def timed_auction_first_end(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per eligible open timed auction, without a window: first and last lot end and listings."""
    return timed_first_ends(t, codes).select("auction_id", "account_id", "lead_hours", "first_end", "last_end", "lots")


def reminder_calendar(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """For every open reminder-eligible auction: anchor, lead and the time the reminder is due."""
    return (
        anchors(t, codes)
        .filter(F.col("anchor_ts").isNotNull() & F.col("lead_hours").isNotNull())
        .select(
            "auction_id",
            "account_id",
            "auction_type",
            "anchor_ts",
            "lead_hours",
            shift_hours("anchor_ts", -F.col("lead_hours")).alias("due_at"),
        )
    )


def _floor_div(a, b: int):
    return (a - F.pmod(a, F.lit(b))) / F.lit(b)


def due_ranges(
    t: Tables, first_now: datetime, runs: int, step_hours: int, interval_hours: int, codes: Codes = DEFAULT_CODES
) -> DataFrame:
    """For each auction that a series of runs finds due, the first and last of them, ``k_lo`` and ``k_hi``.

    Each run's last run is the run before it.  Run ``k`` (now = first + k
    steps) holds the anchor when now lies in [anchor - lead, anchor - lead +
    span], where span is the step for long leads and the lead for short ones.
    """
    step = step_hours * HOUR_MICROS
    a = anchors(t, codes).filter(F.col("anchor_ts").isNotNull() & F.col("lead_hours").isNotNull())
    long_branch = F.col("lead_hours") > F.lit(interval_hours)
    span = F.when(long_branch, F.lit(step)).otherwise(F.col("lead_hours").cast("bigint") * HOUR_MICROS)
    start = micros_between(ts_literal(first_now), "anchor_ts") - F.col("lead_hours").cast("bigint") * HOUR_MICROS
    k_lo = F.greatest(-_floor_div(-start, step), F.lit(0)).cast("int")
    k_hi = F.least(_floor_div(start + span, step), F.lit(runs - 1)).cast("int")
    return a.withColumns({"k_lo": k_lo, "k_hi": k_hi}).filter(F.col("k_lo") <= F.col("k_hi"))


def due_auction_schedule(
    t: Tables,
    first_now: datetime = datetime(2024, 1, 15, 13, 0, 0),
    runs: int = 168,
    step_hours: int = 1,
    interval_hours: int = 24,
    codes: Codes = DEFAULT_CODES,
) -> DataFrame:
    """Which auctions each of a series of runs finds due, each run's last run
    being the run before it (``now - step``).

    Instead of pairing every run with every auction, each anchor works out
    the range of runs whose window holds it (see :func:`due_ranges`).  The
    range is exploded into rows, so the work is proportional to the output.
    """
    long_branch = F.col("lead_hours") > F.lit(interval_hours)
    runs_of = due_ranges(t, first_now, runs, step_hours, interval_hours, codes).select(
        "auction_id", "anchor_ts", "lead_hours", F.explode(F.sequence("k_lo", "k_hi")).alias("k")
    ).withColumn("run_ts", shift_hours(ts_literal(first_now), F.col("k") * step_hours))
    # The arithmetic picks the runs; the window rule itself confirms each one.
    last_run = shift_hours("run_ts", -step_hours)
    lower = F.when(long_branch, shift_hours(last_run, "lead_hours")).otherwise(F.col("run_ts"))
    upper = shift_hours("run_ts", "lead_hours")
    return runs_of.filter(F.col("anchor_ts").between(lower, upper)).select(
        "run_ts",
        "auction_id",
        "anchor_ts",
        F.when(long_branch, F.lit("long")).otherwise(F.lit("short")).alias("branch"),
    )


def window_bound_auctions(t: Tables, clock: RunClock = REPORT_RUN, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Due auctions whose anchor sits exactly on a bound of the window ('upper' wins for lead 0)."""
    lower, upper, _ = window_bounds("lead_hours", clock.now, clock.resolved_last_run, clock.interval_hours)
    bound = F.when(F.col("anchor_ts") == upper, F.lit("upper")).when(F.col("anchor_ts") == lower, F.lit("lower"))
    return (
        due(t, clock, codes)
        .withColumn("bound", bound)
        .filter(F.col("bound").isNotNull())
        .select("auction_id", "lead_hours", "anchor_ts", "branch", "bound")
    )


def missed_short_lead_auctions(t: Tables, clock: RunClock = REPORT_RUN, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Short-lead auctions whose anchor fell strictly between the previous window and now."""
    last_run = clock.resolved_last_run
    return (
        anchors(t, codes)
        .filter(
            F.col("lead_hours").isNotNull()
            & (F.col("lead_hours") <= F.lit(clock.interval_hours))
            & (F.col("anchor_ts") > shift_hours(ts_literal(last_run), "lead_hours"))
            & (F.col("anchor_ts") < ts_literal(clock.now))
        )
        .select("auction_id", "account_id", "lead_hours", "anchor_ts")
    )


# DuckDB statements of the same results over the raw tables (default run).
_NOW = "TIMESTAMP '2024-01-15 12:00:00'"
_LAST = "TIMESTAMP '2024-01-14 12:00:00'"

OPEN_AUCTIONS_SQL = """
SELECT id AS auction_id, account_id, auction_type,
       CASE WHEN auction_type IN ('L', 'H') THEN 'start' ELSE 'close' END AS kind, start_date_gmt
FROM auction WHERE auction_status_id IN (1, 2) AND auction_type IN ('L', 'H', 'T')
"""

LEAD_TIME_WINDOW_SQL = f"""
SELECT a.id AS auction_id, p.reg_reminder_email AS lead_hours,
       CASE WHEN p.reg_reminder_email > 24 THEN 'long' ELSE 'short' END AS branch, a.start_date_gmt
FROM auction a JOIN auction_parameters p ON p.account_id = a.account_id
WHERE a.start_date_gmt BETWEEN
      CASE WHEN p.reg_reminder_email > 24 THEN {_LAST} + p.reg_reminder_email * INTERVAL 1 HOUR ELSE {_NOW} END
  AND {_NOW} + p.reg_reminder_email * INTERVAL 1 HOUR
"""

SHIFT_HOURS_SQL = """
SELECT a.id AS auction_id, a.start_date_gmt, p.reg_reminder_email AS lead_hours,
       a.start_date_gmt - p.reg_reminder_email * INTERVAL 1 HOUR AS send_at
FROM auction a JOIN auction_parameters p ON p.account_id = a.account_id
WHERE a.start_date_gmt IS NOT NULL AND p.reg_reminder_email IS NOT NULL
"""

_ANCHORS_SQL = """
WITH acc AS (
  SELECT p.account_id, p.reg_reminder_email AS lead_hours FROM auction_parameters p
  JOIN account a ON a.id = p.account_id AND a.active <> 0
), live AS (
  SELECT a.id AS auction_id, a.account_id, a.auction_type, acc.lead_hours, a.start_date_gmt AS anchor_ts
  FROM auction a JOIN acc ON acc.account_id = a.account_id
  WHERE a.auction_status_id IN (1, 2) AND a.auction_type IN ('L', 'H')
), lots AS (
  SELECT a.id AS auction_id, a.account_id, a.auction_type, acc.lead_hours, ali.id AS auction_lot_item_id,
         ali.end_date_gmt
  FROM auction a JOIN acc ON acc.account_id = a.account_id
  JOIN auction_lot_item ali ON ali.auction_id = a.id
  WHERE a.auction_status_id IN (1, 2) AND a.auction_type = 'T'
    AND a.id IN (SELECT auction_id FROM auction_cache)
    AND ali.lot_status_id IN (1, 2, 3) AND ali.end_date_gmt IS NOT NULL
), timed AS (
  SELECT auction_id, account_id, auction_type, lead_hours, MIN(end_date_gmt) AS anchor_ts,
         MAX(end_date_gmt) AS last_end, COUNT(*) AS lots
  FROM lots GROUP BY auction_id, account_id, auction_type, lead_hours
), anchors AS (
  SELECT auction_id, account_id, auction_type, lead_hours, anchor_ts FROM live
  UNION ALL
  SELECT auction_id, account_id, auction_type, lead_hours, anchor_ts FROM timed
)
"""

TIMED_AUCTION_LOTS_SQL = _ANCHORS_SQL + """
SELECT auction_id, account_id, lead_hours, auction_lot_item_id, end_date_gmt FROM lots
"""

TIMED_AUCTION_FIRST_END_SQL = _ANCHORS_SQL + """
SELECT auction_id, account_id, lead_hours, anchor_ts AS first_end, last_end, lots FROM timed
"""

_WINDOW = f"""
anchor_ts BETWEEN CASE WHEN lead_hours > 24 THEN {_LAST} + lead_hours * INTERVAL 1 HOUR ELSE {_NOW} END
              AND {_NOW} + lead_hours * INTERVAL 1 HOUR
"""
_BRANCH = "CASE WHEN lead_hours > 24 THEN 'long' ELSE 'short' END"

DUE_LIVE_AUCTIONS_SQL = _ANCHORS_SQL + f"""
SELECT auction_id, account_id, lead_hours, anchor_ts, {_BRANCH} AS branch FROM live WHERE {_WINDOW}
"""

DUE_TIMED_AUCTIONS_SQL = _ANCHORS_SQL + f"""
SELECT auction_id, account_id, lead_hours, anchor_ts, {_BRANCH} AS branch FROM timed WHERE {_WINDOW}
"""

DUE_AUCTIONS_SQL = _ANCHORS_SQL + f"""
SELECT auction_id, account_id, lead_hours, anchor_ts, {_BRANCH} AS branch, auction_type
FROM anchors WHERE {_WINDOW}
"""

REMINDER_CALENDAR_SQL = _ANCHORS_SQL + """
SELECT auction_id, account_id, auction_type, anchor_ts, lead_hours,
       anchor_ts - lead_hours * INTERVAL 1 HOUR AS due_at
FROM anchors WHERE anchor_ts IS NOT NULL AND lead_hours IS NOT NULL
"""

DUE_AUCTION_SCHEDULE_SQL = _ANCHORS_SQL + """
, runs AS (
  SELECT TIMESTAMP '2024-01-15 13:00:00' + k * INTERVAL 1 HOUR AS run_ts FROM range(168) r(k)
)
SELECT r.run_ts, a.auction_id, a.anchor_ts, CASE WHEN a.lead_hours > 24 THEN 'long' ELSE 'short' END AS branch
FROM anchors a JOIN runs r ON a.anchor_ts BETWEEN
     CASE WHEN a.lead_hours > 24 THEN r.run_ts - INTERVAL 1 HOUR + a.lead_hours * INTERVAL 1 HOUR ELSE r.run_ts END
 AND r.run_ts + a.lead_hours * INTERVAL 1 HOUR
"""

WINDOW_BOUND_AUCTIONS_SQL = _ANCHORS_SQL + f"""
, d AS (
  SELECT *, {_BRANCH} AS branch,
         CASE WHEN lead_hours > 24 THEN {_LAST} + lead_hours * INTERVAL 1 HOUR ELSE {_NOW} END AS lo,
         {_NOW} + lead_hours * INTERVAL 1 HOUR AS hi
  FROM anchors WHERE {_WINDOW}
)
SELECT auction_id, lead_hours, anchor_ts, branch,
       CASE WHEN anchor_ts = hi THEN 'upper' ELSE 'lower' END AS bound
FROM d WHERE anchor_ts = hi OR anchor_ts = lo
"""

MISSED_SHORT_LEAD_AUCTIONS_SQL = _ANCHORS_SQL + f"""
SELECT auction_id, account_id, lead_hours, anchor_ts FROM anchors
WHERE lead_hours IS NOT NULL AND lead_hours <= 24
  AND anchor_ts > {_LAST} + lead_hours * INTERVAL 1 HOUR AND anchor_ts < {_NOW}
"""
