"""Replay of the scheduler's request log as one distributed plan.

Running the named job for every accepted request, one after the other,
is equivalent to a set computation because the tables are one snapshot:

* payment and pickup -- a request runs when the throttle accepts it
  (per job and account, a full frequency after the last accepted request;
  see :func:`gavel.operators.schedule.throttle`), starting with the first
  request that knows a last run.  Each accepted run reminds every queued
  candidate of its account again, so a candidate's first and last reminder
  and their number are those of its account's runs;
* registration -- every request with a script interval runs; its last run
  is the previous request's clock for the same account (in request order,
  see :func:`gavel.operators.ordered.previous_value`), or for the first
  request its own resolved last run.
  Each run's window selects the account's due anchors (an equi-join on the
  account with a range condition), and because a registration message is
  keyed without the run time, only the earliest run that finds an
  auction matters.

The result has one row per reminded candidate, not one per message: its
size doesn't grow with the number of runs.  The last accepted clock per job and
account is written as state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.codes import DEFAULT_CODES, Codes
from gavel.functions.columns import shift_hours
from gavel.operators import auctions, dispatch
from gavel.operators.ordered import previous_value
from gavel.operators.registration import eligible_registrations
from gavel.operators.schedule import throttle, with_last_run
from gavel.session import fresh_folder
from gavel.sinks.store import ReminderStore
from gavel.sources.tables import Tables


def startable(t: Tables) -> DataFrame:
    """Scheduler requests from the first one of each job and account on that has a last run.

    A job without any last run refuses to run; after one run there always is one.
    """
    place = F.struct("requested_at", "attempt_id")
    known = with_last_run(t.reminder_attempt).filter("can_run")
    first = known.groupBy("job", "account_id").agg(F.min(place).alias("_first"))
    return t.reminder_attempt.join(first, ["job", "account_id"]).filter(place >= F.col("_first")).drop("_first")


def accepted_runs(t: Tables) -> DataFrame:
    """(job, account_id, run_ts, last_run, interval) of every request that runs."""
    clocks = with_last_run(t.reminder_attempt).select(
        "attempt_id", "job", "account_id", "now_ts", "last_run", "script_interval_hours", "requested_at"
    )
    billing = (
        throttle(startable(t), t.account)
        .filter("accepted")
        .select("attempt_id")
        .join(clocks, "attempt_id")
        .select("job", "account_id", F.col("now_ts").alias("run_ts"), "last_run", "script_interval_hours")
    )
    registration = (
        previous_value(
            clocks.filter((F.col("job") == "registration") & F.col("script_interval_hours").isNotNull()),
            ["account_id"],
            ["requested_at", "attempt_id"],
            "now_ts",
            "previous",
        )
        .select(
            "job",
            "account_id",
            F.col("now_ts").alias("run_ts"),
            F.coalesce("previous", "last_run").alias("last_run"),
            "script_interval_hours",
        )
        .filter(F.col("last_run").isNotNull())
    )
    return billing.unionByName(registration)


def first_finding_runs(anchors: DataFrame, reg_runs: DataFrame) -> DataFrame:
    """For each anchored auction, the earliest registration run whose window holds it.

    A range join, bucketed by day: each run lists the days its window
    [lower, upper] touches (a window spans at most the lead plus the time
    since the last run), anchors are keyed by their day, and the equi-join
    on (account, day) meets each run only with anchors of those days.
    The exact window test follows the join, so no run is paired with an
    account's other auctions.
    """
    lead = F.col("lead_hours")
    leads = anchors.select("account_id", "lead_hours").distinct()
    windows = reg_runs.join(leads, "account_id").select(
        "account_id",
        "run_ts",
        "lead_hours",
        F.when(lead > F.col("script_interval_hours"), shift_hours("last_run", lead))
        .otherwise(F.col("run_ts"))
        .alias("lower"),
        shift_hours("run_ts", lead).alias("upper"),
    ).filter(F.col("lower") <= F.col("upper"))
    days = windows.withColumn(
        "day", F.explode(F.sequence(F.to_date("lower"), F.to_date("upper")))
    )
    keyed = anchors.filter(F.col("anchor_ts").isNotNull()).withColumn("day", F.to_date("anchor_ts"))
    return (
        keyed.join(days.drop("lead_hours"), ["account_id", "day"])
        .filter(F.col("anchor_ts").between(F.col("lower"), F.col("upper")))
        .groupBy("auction_id", "account_id", "anchor_ts", "sale_no")
        .agg(F.min("run_ts").alias("run_ts"))
    )


def replay_outcomes(t: Tables, runs: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Classified candidates of the accepted ``runs`` with ``first_run``, ``last_run`` and number of ``runs``."""
    status = dispatch.with_template_status(t)
    span = [F.min("run_ts").alias("first_run"), F.max("run_ts").alias("last_run"), F.count_distinct("run_ts").alias("runs")]
    billing_runs = runs.filter(F.col("job").isin("payment", "pickup")).groupBy("job", "account_id").agg(*span)
    invoiced = [dispatch.payment_candidates(t, codes), dispatch.pickup_candidates(t, codes)]
    billing = dispatch.classify(dispatch.one_after_another(invoiced), status).join(billing_runs, ["job", "account_id"])

    first_runs = first_finding_runs(auctions.anchors(t, codes), runs.filter(F.col("job") == "registration"))
    registrations = eligible_registrations(t, first_runs.select("auction_id"), codes)
    reg = dispatch.classify(
        dispatch.registration_candidates(t, codes=codes, due_auctions=first_runs, registrations=registrations),
        status,
    ).join(
        first_runs.select("auction_id", F.col("run_ts").alias("first_run"), F.col("run_ts").alias("last_run")), "auction_id"
    )
    # a registration is reminded once, however many runs find its auction or rows repeat it
    reg = reg.dropDuplicates(["auction_id", "user_id", "anchor_ts"]).withColumn("runs", F.lit(1).cast("bigint"))
    return billing.unionByName(reg)


def replay_attempt_log(spark: SparkSession, location: str, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Whom the logged requests reminded of what: first and last time and how often."""
    t = Tables.load(spark, location)
    store = ReminderStore(spark, fresh_folder(spark, "replay"))
    runs = accepted_runs(t).checkpoint()
    reminded = replay_outcomes(t, runs, codes).filter("outcome = 'queued'").checkpoint()
    last = runs.groupBy("job", "account_id").agg(F.max("run_ts").alias("last_run"))
    store.keyed("account_state").upsert(last, ["job", "account_id"])
    return reminded.select(
        "job", "template", "account_id", "user_id", "invoice_id", "auction_id", "anchor_ts", "email", "first_run",
        "last_run", "runs",
    )
