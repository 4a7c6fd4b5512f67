"""Scalar column functions shared by the operators.

All of them are compositions of built-in Spark functions, so they stay
inside whole-stage code generation and are independent of the session time
zone: stored times are ``timestamp_ntz`` holding UTC wall-clock values.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money after rounding to cents.
MONEY = "decimal(12,2)"

_EPOCH = datetime(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: datetime | None) -> Column:
    """A ``timestamp_ntz`` literal (NULL for ``None``)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def cents(c: Column | str) -> Column:
    """Round to cents, half away from zero, as ``decimal(12,2)``.

    Spark's ``round`` on a decimal rounds half up in magnitude, as the
    database's ``ROUND(x, 2)`` does: 10.005 gives 10.01, -0.125 gives -0.13.
    """
    return F.round(_col(c), 2).cast(MONEY)


def shift_hours(ts: Column | str, hours: Column | str | int) -> Column:
    """``ts`` plus a signed, per-row number of whole hours (exact, no zone)."""
    h = F.lit(hours) if isinstance(hours, int) else _col(hours)
    return F.timestamp_add("HOUR", h, _col(ts))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Whole microseconds from ``start`` to ``end`` (signed bigint)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def truncate_to_second(ts: Column | str) -> Column:
    """Drop the fraction of a second, without passing through a time zone."""
    t = _col(ts)
    frac = F.pmod(micros_between(ts_literal(_EPOCH), t), F.lit(1_000_000))
    return F.timestamp_add("MICROSECOND", -frac, t)


def to_gmt(ts: Column | str, zone: str = "-05:00") -> Column:
    """Convert a wall-clock time of ``zone`` to GMT at whole seconds.

    ``zone`` is a region id or a fixed offset such as ``-05:00``.
    """
    return truncate_to_second(F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(ts)))


def is_truthy_text(c: Column | str) -> Column:
    """True when a text is set the way the jobs test it: not NULL, not '' and not '0'.

    There is no trimming and no syntax check.
    """
    x = _col(c)
    return x.isNotNull() & (x != F.lit("")) & (x != F.lit("0"))


def has_email(email: Column | str = "email") -> Column:
    """True when a user's email counts as present (see :func:`is_truthy_text`)."""
    return F.coalesce(is_truthy_text(email), F.lit(False))


def reminder_name(template: Column | str, name: Column | str | None = None) -> Column:
    """A reminder's name: the explicit name if it is set, else the template's
    first underscore-separated token in lower case (the whole template when
    it has no underscore)."""
    derived = F.lower(F.substring_index(_col(template), "_", 1))
    if name is None:
        return derived
    return F.when(is_truthy_text(name), _col(name)).otherwise(derived)


def window_bounds(lead: Column | str, now: datetime, last_run: datetime | None, interval_hours: int):
    """Bounds of the registration lead-time window, as (lower, upper, branch).

    With a lead longer than the script interval (branch ``long``) the window
    runs from the last run plus the lead to now plus the lead, so runs that
    are late or skipped still find every anchor.  Otherwise (``short``) it is
    now to now plus the lead.  Both ends are inclusive.  A NULL lead gives a
    NULL upper bound, which never matches.
    """
    lead = _col(lead)
    long_branch = lead > F.lit(interval_hours)
    lower = F.when(long_branch, shift_hours(ts_literal(last_run), lead)).otherwise(ts_literal(now))
    upper = shift_hours(ts_literal(now), lead)
    branch = F.when(long_branch, F.lit("long")).otherwise(F.lit("short"))
    return lower, upper, branch


def percent(rate: Column | str) -> Column:
    """A percentage as an exact decimal fraction (rate times 0.01)."""
    return _col(rate) * F.lit(Decimal("0.01"))
