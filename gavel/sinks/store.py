"""Where reminder runs leave their results.

A :class:`ReminderStore` is a folder of Parquet tables and a commit log:

``outbox``
    Append-only queue of messages, partitioned by commit, job and
    ``key_day`` (the day of the run time, or of the anchor for registration).  Each
    message has a ``message_key``
    (SHA-256 of its identity: job, invoice and run time for payment and
    pickup; job, auction, user and anchor for registration).  A message
    whose key is already present is never appended again, so a retried
    or overlapping run adds nothing twice, and existing rows are never
    rewritten.
``outbox_series``
    The outbox messages of payment and pickup runs made in one go, each in a
    row of its own.  They lie in order of invoices and their keys are worked
    out on reading, so a message that differs from the one before only in
    its run time takes next to no space.
``audit``
    One record per candidate and run.  Records of runs made in one go say for
    how many runs they stand, and are told apart on reading.
``stats``
    One statistics row per job and run.
``log``
    What counts (see :class:`gavel.sinks.log.CommitLog`): which files of the
    tables above, how far each run has come, and the stored last run per job.

Everything is written first and counts from its log entry on.  Of several
writers only one can add the next entry, and the others check again against
it.  A run's decisions may change until its messages are out.  From then on
they stand: the same entry names the messages and the audit records they came
from, and whoever goes on with the run takes these (see
:func:`gavel.plans.jobs.finish_runs`).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.functions.columns import shift_hours, to_gmt, ts_literal
from gavel.sinks.keyed import KeyedTable
from gavel.sinks.log import CommitLog, View

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("message_key", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("template", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("invoice_id", T.LongType()),
        T.StructField("auction_id", T.LongType()),
        T.StructField("anchor_ts", T.TimestampNTZType()),
        T.StructField("email", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField(
            "context",
            T.StructType([T.StructField("username", T.StringType()), T.StructField("doc_no", T.StringType())]),
        ),
        T.StructField("commit_id", T.StringType()),
        T.StructField("key_day", T.DateType()),
    ]
)

AUDIT_COLUMNS = [
    "job",
    "run_ts",
    "account_id",
    "user_id",
    "username",
    "email",
    "doc_no",
    "invoice_id",
    "auction_id",
    "anchor_ts",
    "template",
    "outcome",
]

def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, d) for n, d in spec])


_S, _L, _TS, _B = T.StringType(), T.LongType(), T.TimestampNTZType(), T.BooleanType()
AUDIT_SCHEMA = _struct(
    [("job", _S), ("run_ts", _TS), ("account_id", _L), ("user_id", _L), ("username", _S), ("email", _S),
     ("doc_no", _S), ("invoice_id", _L), ("auction_id", _L), ("anchor_ts", _TS), ("template", _S),
     ("outcome", _S), ("runs", T.IntegerType()), ("step_hours", T.IntegerType()), ("job_key", _S), ("run_key", _S),
     ("attempt", _S)]
)
STATS_SCHEMA = _struct(
    [("job", _S), ("run_ts", _TS), ("ran", _B), ("candidates", _L), ("queued", _L), ("missing_email", _L),
     ("template_disabled", _L), ("auctions", _L), ("job_key", _S), ("run_key", _S), ("attempt", _S)]
)

# Stored columns of messages of a series of runs; the others follow from these.
SERIES_SCHEMA = T.StructType([f for f in OUTBOX_SCHEMA.fields if f.name not in ("message_key", "key_day")])

STATE_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("last_run", T.TimestampNTZType()),
        T.StructField("script_interval_hours", T.IntegerType()),
    ]
)

STATS_COLUMNS = [
    "job",
    "run_ts",
    "ran",
    "candidates",
    "queued",
    "missing_email",
    "template_disabled",
    "auctions",
]

PRIORITY = "low"


def message_key(job="job", invoice_id="invoice_id", auction_id="auction_id", user_id="user_id",
                anchor_ts="anchor_ts", run_ts="run_ts"):
    """SHA-256 of a message's identity."""
    by_invoice = F.concat_ws("|", F.col(job), F.col(invoice_id).cast("string"), F.col(run_ts).cast("string"))
    by_auction = F.concat_ws(
        "|", F.col(job), F.col(auction_id).cast("string"), F.col(user_id).cast("string"),
        F.col(anchor_ts).cast("string"),
    )
    return F.sha2(F.when(F.col(job) == "registration", by_auction).otherwise(by_invoice), 256)


def key_day() -> Column:
    """The day that a message's key fixes."""
    return F.to_date(F.when(F.col("job") == "registration", F.col("anchor_ts")).otherwise(F.col("run_ts")))


def run_times(first="run_ts", runs="runs", step_hours="step_hours") -> Column:
    """The times of all runs that a record stands for: ``runs`` of them from ``first`` on (NULL: that one alone)."""
    first, runs, step = (F.col(c) if isinstance(c, str) else c for c in (first, runs, step_hours))
    places = F.sequence(F.lit(0), F.coalesce(runs, F.lit(1)) - 1)
    return F.transform(places, lambda k: shift_hours(first, k * F.coalesce(step, F.lit(0))))


def messages_of(outcomes: DataFrame) -> DataFrame:
    """Outbox rows for the queued candidates of classified outcomes (one per key)."""
    queued = outcomes.filter(F.col("outcome").isin("queued", "created"))
    return _one_per_key(
        queued.select(
            message_key().alias("message_key"),
            "job",
            "template",
            "account_id",
            "user_id",
            "invoice_id",
            "auction_id",
            "anchor_ts",
            "email",
            F.lit(PRIORITY).alias("priority"),
            "run_ts",
            F.struct("username", "doc_no").alias("context"),
            key_day().alias("key_day"),
        )
    )


def _one_per_key(messages: DataFrame) -> DataFrame:
    """One message for each key.

    They are shuffled before they are sorted: shuffled partitions have a bounded size, while a small file of
    repetitive records may unpack to any number of messages.
    """
    return messages.repartition("message_key").dropDuplicates(["message_key"])


def audit_records(outcomes: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Audit rows: 'queued' is recorded as 'created'; everything else as its reason."""
    return outcomes.withColumn(
        "outcome", F.when(F.col("outcome") == "queued", F.lit("created")).otherwise(F.col("outcome"))
    ).select(*AUDIT_COLUMNS, *keep)


_TAG = "%Y%m%dT%H%M%S%f"
# So many writers' folders are read one by one; of more, the whole table is.
_LISTED = 500
# The ``job_key`` of a folder whose rows are each filed under their own job.
_OWN_JOB = "own"


def run_tag(now: datetime) -> str:
    return now.strftime(_TAG)


def run_name(job: str, now: datetime) -> str:
    """A run's name in the log."""
    return f"{job}/{run_tag(now)}"


class ReminderStore:
    """The folder of outbox, audit and statistics tables and their log (see module doc)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, self.path("log"))

    # -- paths and existence -------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _write(self, rows: DataFrame, table: str, writer: str, partitions: list[str], folder: str = "") -> str:
        """Add rows to ``table`` in a folder of their own, so that writers don't meet; returns the writer's id.

        ``folder`` names partitions that all rows share.  They cost nothing, while every task sorts its rows by
        ``partitions``.
        """
        own = uuid.uuid4().hex
        rows.write.partitionBy(*partitions).parquet(f"{self.path(table)}/{writer}={own}{folder}")
        return own

    def _counting(self, table: str, schema: T.StructType, writer: str, ids: Iterable[str]) -> DataFrame:
        """The rows of ``table`` by the writers with the given ids."""
        ids, path = sorted(set(ids)), self.path(table)
        if not ids:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", path)
        if len(ids) <= _LISTED:
            return reader.parquet(*[f"{path}/{writer}={own}" for own in ids])
        known = self.spark.createDataFrame([(own,) for own in ids], f"{writer} string")
        return reader.parquet(path).join(known, writer, "left_semi")

    # -- outbox ----------------------------------------------------------------
    def outbox(self, view: View | None = None) -> DataFrame:
        """All outbox messages, or those of an earlier ``view`` of the log."""
        commits = (self.log.view() if view is None else view).get("outbox", {})
        series = [c for c, span in commits.items() if span]
        rows = self._counting("outbox", OUTBOX_SCHEMA, "commit_id", commits.keys() - set(series))
        if not series:
            return rows
        keyed = {"message_key": message_key(), "key_day": key_day()}
        return rows.unionByName(
            self._counting("outbox_series", SERIES_SCHEMA, "commit_id", series).withColumns(keyed)
        )

    def _outbox_near(self, view: View, first: date, last: date) -> DataFrame:
        """The outbox without series of runs that lie wholly outside the given days."""
        days = first.isoformat(), last.isoformat()
        near = {c: s for c, s in view["outbox"].items() if not s or (s[0][:10] <= days[1] and days[0] <= s[1][:10])}
        return self.outbox({"outbox": near})

    def _unsent(self, messages: DataFrame, view: View) -> str:
        """Write the messages whose key the outbox of ``view`` doesn't hold; returns their commit id.

        A key fixes the job and the day of its run time (payment, pickup) or
        of its anchor (registration), so only the outbox partitions of the
        (job, day) pairs present among the new messages -- a handful per run
        -- are read to find messages already sent; the cost of the check
        follows the run, not the outbox's history.
        """
        fresh = _one_per_key(messages)
        if view.get("outbox"):
            touched = [(r["job"], r["key_day"]) for r in fresh.select("job", "key_day").distinct().collect()]
            if touched:
                where = None
                for job, day in touched:
                    cond = (F.col("job") == job) & (F.col("key_day") == F.lit(day))
                    where = cond if where is None else where | cond
                days = [day for _, day in touched if day is not None] or [date.min]
                sent = self._outbox_near(view, min(days), max(days)).filter(where).select("message_key")
                fresh = fresh.join(sent, "message_key", "left_anti")
        columns = [c for c in OUTBOX_SCHEMA.fieldNames() if c != "commit_id"]
        partitions = ["job", "key_day"]
        return self._write(fresh.select(*columns).hint("rebalance", *partitions), "outbox", "commit_id", partitions)

    def _unsent_series(self, records: DataFrame, view: View, first: datetime, now: datetime) -> str:
        """Write the messages of a series of payment and pickup runs which ``view`` lacks; returns their commit id.

        Each run time of an invoice goes to one record that stands for it.
        Only then do records unfold into messages, so these are never shuffled.
        """
        invoice = ["job", "invoice_id"]
        before = Window.partitionBy(*invoice).orderBy("run_ts").rowsBetween(Window.unboundedPreceding, -1)
        earlier = F.collect_list(F.struct("run_ts", "runs", "step_hours")).over(before)
        taken = F.flatten(F.transform(earlier, lambda r: run_times(r["run_ts"], r["runs"], r["step_hours"])))
        fresh = records.filter(F.col("outcome") == "created").withColumn("_taken", taken)
        times = F.array_except(run_times(), "_taken")
        if view.get("outbox"):
            sent = self._outbox_near(view, first.date(), now.date()).filter(
                F.col("job").isin("payment", "pickup")
                & F.col("key_day").between(F.lit(first.date()), F.lit(now.date()))
            )
            if not sent.isEmpty():
                sent = sent.groupBy(*invoice).agg(F.collect_set("run_ts").alias("_sent"))
                fresh = fresh.join(sent, invoice, "left")
                times = F.when(F.col("_sent").isNull(), times).otherwise(F.array_except(times, "_sent"))
        messages = fresh.withColumns(
            {"run_ts": F.explode(times), "priority": F.lit(PRIORITY), "context": F.struct("username", "doc_no")}
        )
        columns = [c for c in SERIES_SCHEMA.fieldNames() if c != "commit_id"]
        return self._write(messages.select(*columns), "outbox_series", "commit_id", [])

    def append_outbox(self, messages: DataFrame) -> str:
        """Append messages whose key the outbox does not hold; returns the commit id.

        Rows appended by this call carry the returned ``commit_id``.  Calls
        at the same time leave one row for each key.
        """
        written: dict = {}

        def change(view: View) -> View:
            # other writers' entries matter only if they brought messages
            if written.get("after") != view.get("outbox", {}).keys():
                written.update(after=set(view.get("outbox", {})), id=self._unsent(messages, view))
            return {"outbox": {written["id"]: ""}}

        self.log.update(change)
        return written["id"]

    def appended(self, commit_id: str) -> DataFrame:
        return self.outbox().filter(F.col("commit_id") == commit_id)

    def send(
        self,
        attempt: str,
        jobs: list[str],
        now: datetime,
        interval_hours: int | None,
        first: datetime | None = None,
    ) -> None:
        """Put the messages of an attempt at a run into the outbox, which settles the run's decisions.

        Jobs whose run another attempt has settled are left as they are.  If
        payment and pickup runs from ``first`` to ``now`` are made in one go,
        their records are those of the run at ``now``.
        """
        written: dict = {}

        def change(view: View) -> View | None:
            left = [job for job in jobs if run_name(job, now) not in view.get("sent", {})]
            if not left:
                return None
            after = (left, set(view.get("outbox", {})))
            if written.get("after") != after:
                records = self._records("audit", AUDIT_SCHEMA, {run_name(job, now): attempt for job in left})
                if first:
                    own = self._unsent_series(records, view, first, now)
                else:
                    own = self._unsent(messages_of(records), view)
                written.update(after=after, id=own)
            runs = {run_name(job, now): attempt for job in left}
            return {
                "outbox": {written["id"]: [first.isoformat(), now.isoformat()] if first else ""},
                "audit": runs,
                "sent": {run: interval_hours for run in runs},
            }

        self.log.update(change)

    # -- audit and statistics --------------------------------------------------
    def _write_records(self, rows: DataFrame, table: str, job_key: str | None, now: datetime) -> str:
        """Add rows to ``table`` under a new attempt, whose id is returned; they don't count yet."""
        folder = f"/job_key={_OWN_JOB if job_key is None else job_key}/run_key={run_tag(now)}"
        return self._write(rows, table, "attempt", [], folder)

    def _records(self, table: str, schema: T.StructType, runs: dict[str, str]) -> DataFrame:
        """What the given attempts wrote on their runs."""
        rows = self._counting(table, schema, "attempt", runs.values())
        own = F.when(F.col("job_key") == _OWN_JOB, F.col("job")).otherwise(F.col("job_key"))
        rows = rows.withColumn("job_key", own)
        if len(runs) > _LISTED:
            known = self.spark.createDataFrame(list(runs.items()), "run string, attempt string")
            run = F.concat_ws("/", "job_key", "run_key")
            return rows.join(known, (run == known["run"]) & (rows["attempt"] == known["attempt"]), "left_semi")
        names = [f"{run}/{attempt}" for run, attempt in runs.items()]
        return rows.filter(F.concat_ws("/", "job_key", "run_key", "attempt").isin(names))

    def write_audit(
        self, outcomes: DataFrame, job_key: str | None, now: datetime, jobs: list[str] | None = None
    ) -> str:
        """Write a run's audit records; ``job_key`` None files each row under its own job, one of ``jobs``.

        They replace what an earlier attempt at the same run wrote, unless
        its messages are out.  Returns the attempt's id.
        """
        records = audit_records(outcomes, [c for c in ("runs", "step_hours") if c in outcomes.columns])
        attempt = self._write_records(records, "audit", job_key, now)
        runs = [run_name(name, now) for name in ([job_key] if job_key is not None else jobs or [])]
        self.log.update(lambda view: {"audit": {run: attempt for run in runs if run not in view.get("sent", {})}})
        return attempt

    def audit(self, job_key: str | None = None, now: datetime | None = None) -> DataFrame:
        runs = {
            run: attempt
            for run, attempt in self.log.view().get("audit", {}).items()
            if job_key in (None, run.split("/")[0]) and (now is None or run.endswith("/" + run_tag(now)))
        }
        records = self._records("audit", AUDIT_SCHEMA, runs)
        return records.withColumn("run_ts", F.explode(run_times())).select(*AUDIT_COLUMNS)

    def write_stats(self, stats: DataFrame, jobs: list[str], now: datetime, ran: bool = True) -> None:
        """Write the statistics of a run of ``jobs``.

        If they ran, this finishes their runs and advances the stored last
        run.  Finished runs are left as they are.
        """
        attempt = self._write_records(stats.select(*STATS_COLUMNS), "stats", None, now)

        def change(view: View) -> View | None:
            left = {job: run_name(job, now) for job in jobs if run_name(job, now) not in view.get("done", {})}
            if not left:
                return None
            entry = {"stats": {run: attempt for run in left.values()}}
            if ran:
                entry["done"] = {run: "" for run in left.values()}
                entry["state"] = {
                    job: [now.isoformat(), view["sent"][run]]
                    for job, run in left.items()
                    if now.isoformat() >= (view.get("state", {}).get(job, [None])[0] or "")
                }
            return entry

        self.log.update(change)

    def stats(self) -> DataFrame:
        return self._records("stats", STATS_SCHEMA, self.log.view().get("stats", {})).select(*STATS_COLUMNS)

    def finished(self, now: datetime) -> set[str]:
        """The jobs whose run at ``now`` is complete."""
        return {run.split("/")[0] for run in self.log.view().get("done", {}) if run.endswith("/" + run_tag(now))}

    def unfinished(self) -> dict[datetime, list[str]]:
        """Runs whose messages are out but whose statistics and last run aren't written: times and jobs."""
        view, found = self.log.view(), {}
        for run in sorted(view.get("sent", {}).keys() - view.get("done", {}).keys()):
            job, tag = run.split("/")
            found.setdefault(datetime.strptime(tag, _TAG), []).append(job)
        return dict(sorted(found.items()))

    def reconciled(self) -> DataFrame:
        """Every audit record with ``messages``, how many the outbox holds for it: 1 if it says so, else 0."""
        identity = ["job", "invoice_id", "auction_id", "user_id"]
        keys = [F.coalesce(c, F.lit(-1)).alias(f"_{c}") for c in identity[1:]]
        sent = self.outbox().groupBy("job", *keys).agg(F.count(F.lit(1)).alias("messages"))
        return (
            self.audit()
            .select("*", *keys)
            .join(sent, ["job", *[f"_{c}" for c in identity[1:]]], "left")
            .select(*AUDIT_COLUMNS, F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"))
        )

    # -- state -----------------------------------------------------------------
    def keyed(self, table: str) -> KeyedTable:
        """A table of this store whose rows are replaced by key."""
        return KeyedTable(self.spark, self.path(table))

    def state(self) -> DataFrame:
        """The stored last run and interval: one row per job."""
        rows = self.log.view().get("state", {}).items()
        rows = [(job, last and datetime.fromisoformat(last), interval) for job, (last, interval) in sorted(rows)]
        return self.spark.createDataFrame(rows, STATE_SCHEMA)

    def last_run(self, job: str) -> datetime | None:
        """The stored last run of one job."""
        last = self.log.view().get("state", {}).get(job, [None])[0]
        return last and datetime.fromisoformat(last)

    def seed_state(self, last_run: datetime | None, interval_hours: int | None, jobs) -> None:
        """Store the same last run and interval for each job."""
        row = [last_run and last_run.isoformat(), interval_hours]
        self.log.update(lambda view: {"state": {job: row for job in jobs}})

    def take_over(self, last_run_local: datetime, zone: str, interval_hours: int | None, jobs) -> None:
        """Store a last run that another scheduler kept in its own ``zone`` (see :func:`to_gmt`)."""
        row = self.spark.range(1).select(to_gmt(ts_literal(last_run_local), zone).alias("last_run")).first()
        self.seed_state(row["last_run"], interval_hours, jobs)
