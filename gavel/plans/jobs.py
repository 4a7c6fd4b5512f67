"""The three reminder jobs, run and committed.

A run has three parts:

1. **Gate** -- resolve the last run (the stored one, else now minus the
   script interval when it is non-zero, else refuse).  Payment and pickup
   also wait for the main account's frequency after the stored last run
   (each job its own frequency).  Registration needs an interval and has
   no frequency gate.  The gate reads a handful of scalars; a refused run
   builds no plan at all.
2. **Outcomes** -- the job's candidates, classified, as one lazy plan.
3. **Commit** -- audit records, outbox messages, and last the statistics with
   the advanced state.  The audit records written first are the one
   materialisation of the outcomes; the outbox and the statistics read them
   back instead of recomputing the plan.

A run may stop at any point, and several workers may start the same one.  Its
first messages settle it: whoever comes later, with whatever the tables then
hold, adds no message and only writes what is missing.  Every run first
finishes what earlier ones left behind.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.codes import DEFAULT_CODES, JOBS, Codes, RunClock
from gavel.functions.columns import ts_literal
from gavel.operators import dispatch
from gavel.operators.auctions import in_window
from gavel.operators.dispatch import classify, template_status
from gavel.operators.schedule import main_account_settings
from gavel.sinks.store import ReminderStore
from gavel.sources.tables import Tables

OUTCOME_COLUMNS = {
    "payment": ["invoice_id", "account_id", "user_id", "outcome", "run_ts"],
    "pickup": ["invoice_id", "account_id", "user_id", "outcome", "run_ts"],
    "registration": ["auction_id", "account_id", "user_id", "anchor_ts", "outcome", "run_ts"],
}
FREQUENCY_OF = {"payment": "payment_frequency_hours", "pickup": "pickup_frequency_hours"}


@dataclass
class Gate:
    job: str
    now: datetime
    last_run: datetime | None
    ran: bool
    reason: str | None = None


@dataclass
class JobResult:
    """A committed run: the gate and its outcomes, read back from the audit."""

    gate: Gate
    outcomes: DataFrame


def check_gate(t: Tables, store: ReminderStore, job: str, now: datetime, interval_hours: int | None) -> Gate:
    """Decide whether ``job`` runs at ``now`` (see the module doc)."""
    if job == "registration" and interval_hours is None:
        raise ValueError("the registration job needs a script interval")
    stored = store.last_run(job)
    last_run = RunClock(now, stored, interval_hours).resolved_last_run
    if last_run is None:
        return Gate(job, now, None, False, "no_last_run")
    if job in FREQUENCY_OF:
        row = main_account_settings(t.account).select(FREQUENCY_OF[job]).first()
        frequency = None if row is None else row[0]
        if frequency is None or frequency <= 0:
            return Gate(job, now, last_run, False, "frequency_undefined")
        if stored is not None and now < stored + timedelta(hours=frequency):
            return Gate(job, now, last_run, False, "timeout_not_expired")
    elif stored is not None and now <= stored:
        return Gate(job, now, last_run, False, "already_run")
    return Gate(job, now, last_run, True)


def job_candidates(
    t: Tables,
    job: str,
    clock: RunClock,
    codes: Codes = DEFAULT_CODES,
    due_auctions: DataFrame | None = None,
    registrations: DataFrame | None = None,
    anchors: DataFrame | None = None,
) -> DataFrame:
    """One job's candidates.  Registration may take prepared ``anchors``
    (see :func:`gavel.operators.auctions.anchors`) and ``registrations``."""
    if anchors is not None and due_auctions is None:
        due_auctions = in_window(anchors, clock)
    if job == "payment":
        return dispatch.payment_candidates(t, codes)
    if job == "pickup":
        return dispatch.pickup_candidates(t, codes)
    if job == "registration":
        return dispatch.registration_candidates(t, clock, codes, due_auctions, registrations)
    raise ValueError(f"unknown job {job}")


def job_outcomes(
    t: Tables,
    job: str,
    clock: RunClock,
    codes: Codes = DEFAULT_CODES,
    template: str | None = None,
    **prepared,
) -> DataFrame:
    """Classified candidates of one job at ``clock.now``, with ``run_ts``, for its own or the given template."""
    cands = job_candidates(t, job, clock, codes, **prepared)
    names = {job: template} if template else None
    status = template_status(t.account, t.email_template, [job], names)
    return classify(cands, status, names).withColumn("run_ts", ts_literal(clock.now))


def _stats(persisted: DataFrame, job: str, now: datetime, ran: bool) -> DataFrame:
    """One statistics row from a run's audit records, in a single aggregation."""
    outcome = F.col("outcome")
    created = outcome == "created"
    auctions = F.count_distinct(F.when(created, F.col("auction_id")))
    return persisted.agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(created).alias("queued"),
        F.count_if(outcome == "missing_email").alias("missing_email"),
        F.count_if(outcome == "template_disabled").alias("template_disabled"),
        (auctions if job == "registration" else F.lit(None).cast("bigint")).alias("auctions"),
    ).select(
        F.lit(job).alias("job"),
        ts_literal(now).alias("run_ts"),
        F.lit(ran).alias("ran"),
        "candidates",
        "queued",
        "missing_email",
        "template_disabled",
        "auctions",
    )


def _refused_stats(t: Tables, job: str, now: datetime) -> DataFrame:
    spark = t.account.sparkSession
    return spark.range(1).select(
        F.lit(job).alias("job"),
        ts_literal(now).alias("run_ts"),
        F.lit(False).alias("ran"),
        *[F.lit(0).cast("bigint").alias(c) for c in ("candidates", "queued", "missing_email", "template_disabled")],
        F.lit(None).cast("bigint").alias("auctions"),
    )


def finish_runs(store: ReminderStore) -> dict[datetime, list[str]]:
    """Write the statistics and the last run of all runs that stopped after their messages; returns those runs."""
    open_runs = store.unfinished()
    for now, jobs in open_runs.items():
        stats = [_stats(store.audit(job, now), job, now, True) for job in jobs]
        store.write_stats(reduce(DataFrame.unionByName, stats), jobs, now)
    return open_runs


def run_job(
    t: Tables,
    store: ReminderStore,
    job: str,
    now: datetime,
    interval_hours: int | None = 24,
    codes: Codes = DEFAULT_CODES,
    stop_after: str | None = None,
    **prepared,
) -> JobResult:
    """Gate, classify and commit one run of ``job`` at ``now`` (see :func:`run_jobs`)."""
    return run_jobs(t, store, [job], now, interval_hours, codes, stop_after, **prepared)[job]


def store_outcome_schema() -> str:
    return (
        "job string, run_ts timestamp_ntz, account_id bigint, user_id bigint, username string, email string,"
        " doc_no string, invoice_id bigint, auction_id bigint, anchor_ts timestamp_ntz, template string,"
        " outcome string"
    )


def run_jobs(
    t: Tables,
    store: ReminderStore,
    jobs: Sequence[str],
    now: datetime,
    interval_hours: int | None = 24,
    codes: Codes = DEFAULT_CODES,
    stop_after: str | None = None,
    **prepared,
) -> dict[str, JobResult]:
    """Gate each job on its own, then classify and commit those that pass together.

    One write of audit records, one outbox append with every passing job's
    messages, and one statistics write that also advances exactly the jobs
    that ran.  ``stop_after`` 'audit' or 'outbox' returns after that step,
    as a run that is lost there would.
    """
    resumed = finish_runs(store).get(now, [])
    gates = {
        job: Gate(job, now, None, True) if job in resumed else check_gate(t, store, job, now, interval_hours)
        for job in jobs
    }
    ran = [job for job in jobs if gates[job].ran and job not in resumed]
    refused = [job for job in jobs if not gates[job].ran and job not in store.finished(now)]
    if refused:
        # a request delivered again leaves the finished run's statistics alone
        stats = reduce(DataFrame.unionByName, [_refused_stats(t, job, now) for job in refused])
        store.write_stats(stats, refused, now, ran=False)
    if ran:
        outcomes = [
            job_outcomes(t, job, RunClock(now, gates[job].last_run, interval_hours), codes, **prepared) for job in ran
        ]
        attempt = store.write_audit(dispatch.one_after_another(outcomes), None, now, ran)
        if stop_after != "audit":
            store.send(attempt, ran, now, interval_hours)
        if stop_after is None:
            finish_runs(store)
    queued = F.when(F.col("outcome") == "created", F.lit("queued")).otherwise(F.col("outcome"))
    nothing = t.account.sparkSession.createDataFrame([], store_outcome_schema())
    return {
        job: JobResult(gates[job], store.audit(job, now).withColumn("outcome", queued) if gates[job].ran else nothing)
        for job in jobs
    }


def run_all(
    t: Tables,
    store: ReminderStore,
    now: datetime,
    interval_hours: int = 24,
    codes: Codes = DEFAULT_CODES,
    stop_after: str | None = None,
) -> dict[str, JobResult]:
    """The nightly run: the three jobs, committed together (see :func:`run_jobs`)."""
    return run_jobs(t, store, JOBS, now, interval_hours, codes, stop_after)
