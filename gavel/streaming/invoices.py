"""Payment and pickup reminders from a stream of invoice changes.

Every change brings the whole invoice as it is from ``changed_on`` on.  A run
at some time sees each invoice's latest version by then: pending ones are
reminded to pay, paid ones to collect their lots.  Changes may come late or
out of order; they count from the next run.

Between runs a keyed table holds one version of each invoice, and only the
changes since are read besides.  Several runs are made in one go: a version is
judged once and then stands for all runs until the next version.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.codes import DEFAULT_CODES, Codes
from gavel.functions.columns import micros_between, shift_hours, ts_literal
from gavel.operators.auctions import HOUR_MICROS
from gavel.operators.dispatch import classify, one_after_another, payment_candidates, pickup_candidates, template_status
from gavel.plans.jobs import finish_runs
from gavel.sinks.store import ReminderStore
from gavel.sources.tables import RAW_SCHEMAS, Tables, normalise_flags
from gavel.streaming.sinks import BatchLog, run_until_caught_up

VERSION_SCHEMA = T.StructType([*RAW_SCHEMAS["invoice"].fields, T.StructField("changed_on", T.TimestampNTZType())])
_LOG_SCHEMA = T.StructType(
    [*VERSION_SCHEMA.fields, T.StructField("query_id", T.StringType()), T.StructField("batch_id", T.LongType())]
)
JOBS = ("payment", "pickup")


def _changes(store: ReminderStore) -> BatchLog:
    return BatchLog(store.path("invoice_changes"))


def file_changes(stream: DataFrame, store: ReminderStore, checkpoint: str, processing_time: str | None = None):
    """File arriving invoice versions, each batch once, also across restarts."""
    log = _changes(store)
    writer = stream.select(*VERSION_SCHEMA.fieldNames()).writeStream.foreachBatch(log.write)
    return run_until_caught_up(writer, checkpoint, processing_time)


def _new_changes(store: ReminderStore) -> DataFrame:
    """Versions of the batches that the keyed table doesn't hold yet."""
    read = store.keyed("invoices").note("batches") or {}
    new = F.lit(True)
    for query, batch in read.items():
        new = new & ((F.col("query_id") != query) | (F.col("batch_id") > batch))
    return _changes(store).read(store.spark, _LOG_SCHEMA).filter(new)


def versions(store: ReminderStore) -> DataFrame:
    """Every known version of each invoice with ``replaced_on``, null for the latest."""
    found = _new_changes(store).select(*VERSION_SCHEMA.fieldNames())
    latest = store.keyed("invoices")
    if latest.exists():
        found = found.unionByName(latest.read())
    others = [c for c in VERSION_SCHEMA.fieldNames() if c not in ("id", "changed_on")]
    # of versions from the same moment, the one with the greatest values counts
    single = found.groupBy("id", "changed_on").agg(F.max(F.struct(*others)).alias("row"))
    following = F.lead("changed_on").over(Window.partitionBy("id").orderBy("changed_on"))
    return single.select("id", "row.*", "changed_on", following.alias("replaced_on"))


def run_outcomes(
    t: Tables, invoices: DataFrame, first_now: datetime, runs: int, step_hours: int, codes: Codes = DEFAULT_CODES
) -> DataFrame:
    """Outcomes of both jobs in a series of runs, over invoice ``versions``.

    An outcome stands for ``runs`` runs, the first at ``run_ts`` and each ``step_hours`` after the one before.
    """

    def first_run_from(moment: str):
        return F.ceil(micros_between(ts_literal(first_now), moment) / F.lit(step_hours * HOUR_MICROS)).cast("int")

    seen = invoices.withColumns(
        {
            "k_lo": F.greatest(first_run_from("changed_on"), F.lit(0)),
            "k_hi": F.least(F.coalesce(first_run_from("replaced_on"), F.lit(runs)), F.lit(runs)) - 1,
        }
    ).filter("k_lo <= k_hi")
    now = Tables({"invoice": normalise_flags("invoice", seen)}, lambda name: getattr(t, name))
    keep = ["k_lo", "k_hi"]
    candidates = one_after_another([payment_candidates(now, codes, keep), pickup_candidates(now, codes, keep)])
    status = template_status(t.account, t.email_template, JOBS)
    runs_of = {
        "run_ts": shift_hours(ts_literal(first_now), F.col("k_lo") * step_hours),
        "runs": F.col("k_hi") - F.col("k_lo") + 1,
        "step_hours": F.lit(step_hours),
    }
    return classify(candidates, status).withColumns(runs_of).drop(*keep)


def _fold(store: ReminderStore, until: datetime) -> None:
    """Take batches with nothing later than ``until`` into the keyed table, which keeps the latest versions."""
    done: dict[str, int] = {}
    batches = _new_changes(store).groupBy("query_id", "batch_id").agg(F.max("changed_on").alias("last"))
    closed = set()
    for row in batches.orderBy("query_id", "batch_id").collect():
        if row.last > until:
            closed.add(row.query_id)
        elif row.query_id not in closed:
            done[row.query_id] = row.batch_id
    if done:
        table = store.keyed("invoices")
        latest = versions(store).filter(F.col("replaced_on").isNull() | (F.col("replaced_on") > ts_literal(until)))
        latest = latest.filter(F.col("changed_on") <= ts_literal(until)).select(*VERSION_SCHEMA.fieldNames())
        table.upsert(latest, ["id"], {"batches": (table.note("batches") or {}) | done})


def remind_invoiced(
    t: Tables, store: ReminderStore, until: datetime, step_hours: int = 24, codes: Codes = DEFAULT_CODES
) -> int:
    """Make all runs of both jobs since the stored last one up to ``until``; returns their number.

    They are committed as one run, so a stop on the way is made good by the
    next call.  There is no frequency gate: ``step_hours`` sets the pace.
    """
    finish_runs(store)
    last = store.last_run("payment")
    if last is None:
        raise ValueError("the service needs a stored last run to start from")
    runs = (until - last) // timedelta(hours=step_hours)
    if runs > 0:
        first, now = last + timedelta(hours=step_hours), last + timedelta(hours=runs * step_hours)
        outcomes = run_outcomes(t, versions(store), first, runs, step_hours, codes)
        attempt = store.write_audit(outcomes, None, now, list(JOBS))
        store.send(attempt, list(JOBS), now, step_hours, first)
        finish_runs(store)
    _fold(store, last + timedelta(hours=max(runs, 0) * step_hours))
    return max(runs, 0)


def reminded_invoices(store: ReminderStore) -> DataFrame:
    """Per job and invoice, the first and last run that sent a message, and how many did."""
    return store.outbox().groupBy("job", "invoice_id", "account_id", "user_id").agg(
        F.min("run_ts").alias("first_run_ts"), F.max("run_ts").alias("last_run_ts"), F.count(F.lit(1)).alias("runs")
    )
