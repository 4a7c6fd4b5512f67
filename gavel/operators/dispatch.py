"""From candidates to outcomes.

Every job produces *candidates* with one shape: job, account_id, user_id,
invoice_id or auction_id (the other NULL), anchor_ts (registration only),
the user's name and email, and ``doc_no`` (invoice number or sale number as
text).  Each candidate gets one outcome, the first that applies:

* ``missing_email`` -- the user's email is NULL, '' or '0';
* ``template_disabled`` -- the account disabled the job's template;
* ``queued`` -- a message goes to the outbox.

The per-row lookups of a loop become joins: users are joined once when the
candidates are made, and the template status is a tenant-sized table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.codes import DEFAULT_CODES, JOBS, REPORT_RUN, Codes, RunClock
from gavel.functions.columns import has_email
from gavel.operators.billing import outstanding
from gavel.operators.pickup import awaiting_pickup
from gavel.operators.registration import registered
from gavel.sources.tables import Tables

CANDIDATES = ["job", "account_id", "user_id", "invoice_id", "auction_id", "anchor_ts", "username", "email", "doc_no"]
OUTCOMES = ["job", "account_id", "user_id", "invoice_id", "auction_id", "outcome"]
# More partitions than any frame has.
_ANY_NUMBER = 1_000_000


def one_after_another(frames: Sequence[DataFrame]) -> DataFrame:
    """The rows of all ``frames``, each of which keeps tasks of its own.

    A plain union of frames that were joined on the same column puts them into the same tasks, and every
    task then holds the sorted rows of all their joins.  Coalescing without a smaller number of partitions
    moves no rows; it only keeps Spark from pairing the partitions up.
    """
    return reduce(DataFrame.unionByName, [frame.coalesce(_ANY_NUMBER) for frame in frames])


def payment_candidates(t: Tables, codes: Codes = DEFAULT_CODES, keep: Sequence[str] = ()) -> DataFrame:
    """Outstanding invoices as payment candidates under the invoice's account.

    ``keep`` names further columns of the invoices to carry along.
    """
    return (
        outstanding(t, codes, keep)
        .select(
            F.lit("payment").alias("job"),
            "account_id",
            "user_id",
            "invoice_id",
            F.lit(None).cast("bigint").alias("auction_id"),
            F.lit(None).cast("timestamp_ntz").alias("anchor_ts"),
            "username",
            "email",
            F.col("invoice_no").cast("string").alias("doc_no"),
            *keep,
        )
    )


def pickup_candidates(t: Tables, codes: Codes = DEFAULT_CODES, keep: Sequence[str] = ()) -> DataFrame:
    """Invoices awaiting pickup as candidates under the invoice's (not the lot's) account.

    ``keep`` names further columns of the invoices to carry along.
    """
    return (
        awaiting_pickup(t, codes)
        .select(
            F.lit("pickup").alias("job"),
            "account_id",
            F.col("bidder_id").alias("user_id"),
            F.col("id").alias("invoice_id"),
            F.lit(None).cast("bigint").alias("auction_id"),
            F.lit(None).cast("timestamp_ntz").alias("anchor_ts"),
            "username",
            "email",
            F.col("invoice_no").cast("string").alias("doc_no"),
            *keep,
        )
    )


def registration_candidates(
    t: Tables,
    clock: RunClock = REPORT_RUN,
    codes: Codes = DEFAULT_CODES,
    due_auctions: DataFrame | None = None,
    registrations: DataFrame | None = None,
) -> DataFrame:
    """Registrations of eligible users for due auctions, under the auction's account."""
    return registered(t, clock, codes, due_auctions, registrations).select(
        F.lit("registration").alias("job"),
        "account_id",
        "user_id",
        F.lit(None).cast("bigint").alias("invoice_id"),
        "auction_id",
        "anchor_ts",
        "username",
        "email",
        F.col("sale_no").cast("string").alias("doc_no"),
    )


def candidates(t: Tables, clock: RunClock = REPORT_RUN, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Candidates of the three jobs, gates ignored."""
    return one_after_another(
        [payment_candidates(t, codes), pickup_candidates(t, codes), registration_candidates(t, clock, codes)]
    )


def enrich_candidates(t: Tables, clock: RunClock = REPORT_RUN, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Candidates of the three jobs with the user's name and email and the document number."""
    return candidates(t, clock, codes).select(
        "job", "account_id", "user_id", "invoice_id", "auction_id", "username", "email", "doc_no"
    )


def template_of(templates: dict[str, str] | None = None) -> Column:
    """The template of a row's job: the one given for it, else ``<job>_reminder``."""
    name = F.concat(F.col("job"), F.lit("_reminder"))
    for job, template in (templates or {}).items():
        name = F.when(F.col("job") == job, F.lit(template)).otherwise(name)
    return name


def template_status(
    account: DataFrame, email_template: DataFrame, jobs=JOBS, template_names: dict[str, str] | None = None
) -> DataFrame:
    """For each account and job: the job's template, whether a row exists and whether it is disabled.

    The (account, job) grid comes from exploding the job list on each
    account row, not from a join.  Copies of a template row collapse.
    """
    templates = (
        email_template.select("account_id", "template", "disabled")
        .groupBy("account_id", "template")
        .agg(F.max(F.col("disabled").cast("int")).alias("_disabled"))
    )
    job = F.explode(F.array(*[F.lit(j) for j in jobs]))
    grid = account.select(F.col("id").alias("account_id"), job.alias("job")).withColumn(
        "template", template_of(template_names)
    )
    return grid.join(templates, ["account_id", "template"], "left").select(
        "account_id",
        "job",
        "template",
        F.col("_disabled").isNotNull().alias("has_row"),
        F.coalesce(F.col("_disabled") == 1, F.lit(False)).alias("disabled"),
    )


def with_template_status(t: Tables) -> DataFrame:
    """For each account and reminder job, whether its reminder template is disabled."""
    return template_status(t.account, t.email_template)


def outcome_of(email: str, disabled: str) -> Column:
    """What becomes of a candidate with this email and template switch (NULL: no switch)."""
    return (
        F.when(~has_email(email), F.lit("missing_email"))
        .when(F.coalesce(disabled, F.lit(False)), F.lit("template_disabled"))
        .otherwise(F.lit("queued"))
    )


def classify(cands: DataFrame, status: DataFrame, template_names: dict[str, str] | None = None) -> DataFrame:
    """Candidates with their ``outcome`` and ``template``, first match winning."""
    flags = status.select("account_id", "job", F.col("disabled").alias("_disabled"))
    return (
        cands.join(flags, ["account_id", "job"], "left")
        .withColumn("outcome", outcome_of("email", "_disabled"))
        .withColumn("template", template_of(template_names))
        .drop("_disabled")
    )


def outcomes(t: Tables, clock: RunClock = REPORT_RUN, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Outcomes of all candidates of the three jobs, gates ignored."""
    return classify(candidates(t, clock, codes), with_template_status(t))


def classify_outcomes(t: Tables, clock: RunClock = REPORT_RUN, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Each candidate's outcome: missing email, template disabled or queued, first match winning."""
    return outcomes(t, clock, codes).select(*OUTCOMES)


def job_counts(out: DataFrame, jobs=JOBS) -> DataFrame:
    """One row per job (even with no rows): candidates and the count of each outcome.

    A single global aggregation with one conditional count per job and
    outcome, unpivoted into rows; no join with a job list is needed.
    """
    aggs = []
    for j in jobs:
        is_job = F.col("job") == j
        aggs += [
            F.count_if(is_job).alias(f"{j}__candidates"),
            F.count_if(is_job & (F.col("outcome") == "queued")).alias(f"{j}__queued"),
            F.count_if(is_job & (F.col("outcome") == "missing_email")).alias(f"{j}__missing_email"),
            F.count_if(is_job & (F.col("outcome") == "template_disabled")).alias(f"{j}__template_disabled"),
        ]
    wide = out.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(j).alias("job"),
                    F.col(f"{j}__candidates").alias("candidates"),
                    F.col(f"{j}__queued").alias("queued"),
                    F.col(f"{j}__missing_email").alias("missing_email"),
                    F.col(f"{j}__template_disabled").alias("template_disabled"),
                )
                for j in jobs
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def reminded_count(t: Tables, clock: RunClock = REPORT_RUN, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Queued messages per job (messages, not distinct users); 0 for a job with none."""
    return job_counts(classify_outcomes(t, clock, codes)).select("job", F.col("queued").alias("n"))


def queued_auctions(out: DataFrame) -> DataFrame:
    """One row: distinct auctions with at least one queued registration reminder."""
    return out.agg(
        F.count_distinct(
            F.when((F.col("job") == "registration") & (F.col("outcome") == "queued"), F.col("auction_id"))
        ).alias("n")
    )


def reminded_auction_count(t: Tables, clock: RunClock = REPORT_RUN, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """One row: distinct auctions with at least one queued registration reminder (0 when none)."""
    reg = classify(registration_candidates(t, clock, codes), with_template_status(t))
    return queued_auctions(reg)


def outcome_summary(t: Tables, clock: RunClock = REPORT_RUN, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per job, account and outcome: candidates and distinct users."""
    return (
        classify_outcomes(t, clock, codes)
        .groupBy("job", "account_id", "outcome")
        .agg(F.count(F.lit(1)).alias("candidates"), F.count_distinct("user_id").alias("users"))
    )


def users_missing_email(t: Tables, clock: RunClock = REPORT_RUN, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Users owed reminders without a usable email: reminders lost and distinct jobs."""
    return (
        outcomes(t, clock, codes)
        .filter(F.col("outcome") == "missing_email")
        .groupBy("user_id")
        .agg(
            F.any_value("email").alias("email"),
            F.count(F.lit(1)).alias("lost"),
            F.count_distinct("job").alias("jobs"),
        )
        .select("user_id", "email", "lost", "jobs")
    )


def approx_reminded_users(
    t: Tables, clock: RunClock = REPORT_RUN, codes: Codes = DEFAULT_CODES, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct users queued a reminder, per job and account (HyperLogLog++).

    The sketch is merged map-side, so the estimate costs a fixed amount of
    memory per group however many rows feed it; ``rsd`` 0.01 keeps the
    error well inside 5%.
    """
    return (
        classify_outcomes(t, clock, codes)
        .filter(F.col("outcome") == "queued")
        .groupBy("job", "account_id")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users"))
    )


WITH_TEMPLATE_STATUS_SQL = """
WITH grid AS (
  SELECT a.id AS account_id, j.job, j.job || '_reminder' AS template
  FROM account a, (VALUES ('payment'), ('pickup'), ('registration')) j(job)
), t AS (
  SELECT account_id, template, MAX(disabled) AS disabled FROM email_template GROUP BY account_id, template
)
SELECT g.account_id, g.job, g.template, t.disabled IS NOT NULL AS has_row,
       COALESCE(t.disabled <> 0, FALSE) AS disabled
FROM grid g LEFT JOIN t ON t.account_id = g.account_id AND t.template = g.template
"""


def _outcomes_sql(now: str = "TIMESTAMP '2024-01-15 12:00:00'") -> str:
    """Classified candidates of the three jobs at the default run, as a DuckDB statement prefix
    ending in a ``classified`` relation."""
    from gavel.operators.auctions import _ANCHORS_SQL, _BRANCH, _WINDOW
    from gavel.operators.billing import OUTSTANDING_INVOICES_SQL
    from gavel.operators.pickup import INVOICES_AWAITING_PICKUP_SQL

    return _ANCHORS_SQL + f"""
, due AS (SELECT *, {_BRANCH} AS branch FROM anchors WHERE {_WINDOW})
, cands AS (
  SELECT 'payment' AS job, o.account_id, o.user_id, o.invoice_id, CAST(NULL AS BIGINT) AS auction_id,
         CAST(NULL AS TIMESTAMP) AS anchor_ts
  FROM ({OUTSTANDING_INVOICES_SQL}) o
  UNION ALL
  SELECT 'pickup', p.account_id, p.user_id, p.invoice_id, NULL, NULL FROM ({INVOICES_AWAITING_PICKUP_SQL}) p
  UNION ALL
  SELECT 'registration', d.account_id, ab.user_id, NULL, d.auction_id, d.anchor_ts
  FROM due d JOIN auction_bidder ab ON ab.auction_id = d.auction_id
  WHERE ab.user_id IN (SELECT id FROM users WHERE user_status_id = 1 AND flag IS NOT NULL AND flag NOT IN (1, 2))
)
, enriched AS (
  SELECT c.*, u.username, u.email, CAST(COALESCE(i.invoice_no, a.sale_no) AS VARCHAR) AS doc_no
  FROM cands c JOIN users u ON u.id = c.user_id
  LEFT JOIN invoice i ON i.id = c.invoice_id LEFT JOIN auction a ON a.id = c.auction_id
)
, status AS ({WITH_TEMPLATE_STATUS_SQL})
, classified AS (
  SELECT e.*, e.job || '_reminder' AS template, {now} AS run_ts,
         CASE WHEN e.email IS NULL OR e.email = '' OR e.email = '0' THEN 'missing_email'
              WHEN s.disabled THEN 'template_disabled' ELSE 'queued' END AS outcome
  FROM enriched e LEFT JOIN status s ON s.account_id = e.account_id AND s.job = e.job
)
"""


ENRICH_CANDIDATES_SQL = _outcomes_sql() + """
SELECT job, account_id, user_id, invoice_id, auction_id, username, email, doc_no FROM classified
"""
CLASSIFY_OUTCOMES_SQL = _outcomes_sql() + """
SELECT job, account_id, user_id, invoice_id, auction_id, outcome FROM classified
"""
REGISTERED_BIDDERS_SQL = _outcomes_sql() + """
SELECT auction_id, user_id, account_id, anchor_ts FROM classified WHERE job = 'registration'
"""
ORDER_BY_AUCTION_SQL = _outcomes_sql() + """
SELECT ROW_NUMBER() OVER (ORDER BY auction_id, user_id) AS pos, auction_id, user_id, account_id, anchor_ts
FROM classified WHERE job = 'registration'
"""
REGISTRATION_FANOUT_SQL = _outcomes_sql() + """
SELECT d.auction_id, COUNT(c.user_id) AS candidates, COUNT(DISTINCT c.user_id) AS users
FROM due d LEFT JOIN classified c ON c.auction_id = d.auction_id AND c.job = 'registration'
GROUP BY d.auction_id
"""
REMINDED_COUNT_SQL = _outcomes_sql() + """
SELECT j.job, COUNT(c.job) AS n
FROM (VALUES ('payment'), ('pickup'), ('registration')) j(job)
LEFT JOIN classified c ON c.job = j.job AND c.outcome = 'queued'
GROUP BY j.job
"""
REMINDED_AUCTION_COUNT_SQL = _outcomes_sql() + """
SELECT COUNT(DISTINCT auction_id) AS n FROM classified WHERE job = 'registration' AND outcome = 'queued'
"""
OUTCOME_SUMMARY_SQL = _outcomes_sql() + """
SELECT job, account_id, outcome, COUNT(*) AS candidates, COUNT(DISTINCT user_id) AS users
FROM classified GROUP BY job, account_id, outcome
"""
USERS_MISSING_EMAIL_SQL = _outcomes_sql() + """
SELECT user_id, ANY_VALUE(email) AS email, COUNT(*) AS lost, COUNT(DISTINCT job) AS jobs
FROM classified WHERE outcome = 'missing_email' GROUP BY user_id
"""


def bidder_reminder_load(t: Tables, clock: RunClock = REPORT_RUN, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per user: messages one run would queue for each job and in total (gates ignored).

    Registration messages count once per (auction, anchor), as the outbox
    keeps them.  A bidder with many open invoices and registrations shows
    up here before the messages go out.
    """
    queued = outcomes(t, clock, codes).filter(F.col("outcome") == "queued")
    per_message = queued.select("user_id", "job", "invoice_id", "auction_id", "anchor_ts").distinct()
    counts = per_message.groupBy("user_id").agg(
        *[F.count_if(F.col("job") == j).alias(j) for j in JOBS], F.count(F.lit(1)).alias("total")
    )
    return counts.select("user_id", *JOBS, "total")


BIDDER_REMINDER_LOAD_SQL = _outcomes_sql() + """
, msgs AS (SELECT DISTINCT user_id, job, invoice_id, auction_id, anchor_ts FROM classified WHERE outcome = 'queued')
SELECT user_id, COUNT(*) FILTER (WHERE job = 'payment') AS payment,
       COUNT(*) FILTER (WHERE job = 'pickup') AS pickup,
       COUNT(*) FILTER (WHERE job = 'registration') AS registration, COUNT(*) AS total
FROM msgs GROUP BY user_id
"""
