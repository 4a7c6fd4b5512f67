"""The request-log replay against a run-by-run simulation in plain Python."""

from datetime import timedelta

import pandas as pd

from gavel.operators import auctions, dispatch
from gavel.plans.replay import accepted_runs, replay_attempt_log
from gavel.sources.tables import Tables
from tests.frames import bundle, ts


def _first_deliveries(t):
    a = t.reminder_attempt.toPandas()
    a = a.sort_values(["attempt_id", "received_at"]).drop_duplicates("attempt_id")
    a["now"] = a["requested_at"].dt.floor("s")
    a["stored"] = (a["last_run_local"] + pd.Timedelta(hours=5)).dt.floor("s")
    return a


def _simulate(spark, location):
    t = Tables.load(spark, location)
    a = _first_deliveries(t)
    acc = t.account.toPandas().set_index("id")
    expected = set()
    outcomes = dispatch.outcomes(t).toPandas()
    queued = outcomes[outcomes["outcome"] == "queued"]
    # Payment and pickup: walk each key's requests in time order.
    for (job, account), g in a[a["job"].isin(["payment", "pickup"])].groupby(["job", "account_id"]):
        f = acc.loc[account, f"{job}_reminder_frequency"] if account in acc.index else None
        last = None
        for _, r in g.sort_values(["requested_at", "attempt_id"]).iterrows():
            interval = r["script_interval_hours"]
            if last is None and pd.isna(r["stored"]) and (pd.isna(interval) or interval == 0):
                continue
            if pd.notna(f) and f > 0 and (last is None or r["requested_at"] >= last + timedelta(hours=int(f))):
                last = r["requested_at"]
                mine = queued[(queued["job"] == job) & (queued["account_id"] == account)]
                expected |= {(job, int(i), None, r["now"]) for i in mine["invoice_id"]}
    # Registration: each run's window over the account's anchors, first run wins.
    anchors = auctions.anchors(t).toPandas()
    regs = dispatch.classify(
        dispatch.registration_candidates(t, due_auctions=auctions.anchors(t)), dispatch.with_template_status(t)
    ).toPandas()
    regs = regs[regs["outcome"] == "queued"]
    first_run = {}
    for account, g in a[(a["job"] == "registration") & a["script_interval_hours"].notna()].groupby("account_id"):
        previous = None
        for _, r in g.sort_values(["requested_at", "attempt_id"]).iterrows():
            now, interval = r["now"], int(r["script_interval_hours"])
            if previous is not None:
                last = previous
            elif pd.notna(r["stored"]):
                last = r["stored"]
            elif interval != 0:
                last = now - timedelta(hours=interval)
            else:
                last = None
            previous = now
            if last is None:
                continue
            for _, x in anchors[anchors["account_id"] == account].iterrows():
                lead = x["lead_hours"]
                if pd.isna(lead) or pd.isna(x["anchor_ts"]):
                    continue
                lo = last + timedelta(hours=int(lead)) if lead > interval else now
                if lo <= x["anchor_ts"] <= now + timedelta(hours=int(lead)):
                    first_run.setdefault(x["auction_id"], now)
                    first_run[x["auction_id"]] = min(first_run[x["auction_id"]], now)
    for _, r in regs.iterrows():
        if r["auction_id"] in first_run:
            expected.add(("registration", int(r["auction_id"]), int(r["user_id"]), first_run[r["auction_id"]]))
    return expected


def test_replay_matches_run_by_run_simulation(spark, data_root):
    location = f"{data_root}/sf0.001"
    rows = replay_attempt_log(spark, location).collect()
    got = {
        (r.job, r.invoice_id or r.auction_id, r.user_id if r.auction_id else None): (r.first_run, r.last_run, r.runs)
        for r in rows
    }
    times = {}
    for job, subject, user, run in _simulate(spark, location):
        times.setdefault((job, subject, user), []).append(run.to_pydatetime())
    assert got == {key: (min(runs), max(runs), len(runs)) for key, runs in times.items()}
    assert len(got) == len(rows) > 0


def test_requests_wait_for_the_first_known_last_run(spark):
    def request(i, hour, interval=None):
        at = ts(f"2024-01-01 {hour:02}:00:00")
        return {"attempt_id": i, "job": "payment", "account_id": 1, "requested_at": at, "received_at": at,
                "script_interval_hours": interval}

    t = bundle(
        spark,
        account=[{"id": 1, "active": 1, "payment_reminder_frequency": 4}],
        reminder_attempt=[request(1, 1), request(2, 2, 0), request(3, 3, 24), request(4, 4), request(5, 8)],
    )
    assert [r.run_ts.hour for r in accepted_runs(t).orderBy("run_ts").collect()] == [3, 8]
