"""Reports against brute-force versions computed in plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

import pytest

from paylake.plans.customers import first_seen_devices, monthly_churn
from paylake.plans.device_changes import device_changes
from paylake.plans.reports import quartiles_by_type


def brute_quartile(values, q4):
    ordered = sorted(values)
    n = len(ordered)
    for v in ordered:
        if sum(1 for x in ordered if x <= v) * 4 >= n * q4:
            return v
    return None


@pytest.mark.parametrize("step", [1, 7, 1000])
def test_quartiles_equal_brute_force(spark, step):
    rnd = random.Random(step)
    rows = []
    for _ in range(1500):
        kind = rnd.choice(["pix"] * 5 + ["ted", "PIX", None])
        amount = Decimal(rnd.choice([rnd.randint(-3000, 3000), rnd.randint(0, 9000000),
                                     1234, 1234, 1234])) / 100
        rows.append((kind, amount if rnd.random() > 0.03 else None))
    rows.append(("solo", Decimal("5.00")))
    df = spark.createDataFrame(rows, "transaction_type string, amount decimal(15,2)")
    got = {r.transaction_type: tuple(r)[1:] for r in quartiles_by_type(df, step).collect()}
    groups = {}
    for kind, amount in rows:
        if amount is not None:
            groups.setdefault(kind, []).append(amount)
    want = {
        kind: (len(vals), min(vals), brute_quartile(vals, 1), brute_quartile(vals, 2),
               brute_quartile(vals, 3), max(vals))
        for kind, vals in groups.items()
    }
    assert got == want


def test_first_seen_devices_brute_force(spark):
    import datetime as dt

    rnd = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for k in range(400):
        rows.append((f"e{rnd.randint(0, 300):04d}", dt.date(2026, 1, rnd.randint(1, 3)),
                     rnd.choice(["hot", "hot", "hot", "a", "b"]),
                     rnd.choice(["10.0.0.1", "10.0.0.2", "10.0.0.3", None]),
                     base + dt.timedelta(minutes=rnd.randint(0, 3000))))
        if rnd.random() < 0.1:
            rows.append(rows[-1])
    df = spark.createDataFrame(rows, "event_id string, batch_date date, customer_id string, "
                                     "device_ip_address string, event_ts timestamp_ntz")
    got = sorted(tuple(r) for r in first_seen_devices(df).collect())
    kept = [r for r in rows if r[3] is not None]
    ordered = sorted(kept, key=lambda r: (r[2], r[4], r[0], r[1]))
    want, seen, first_of = [], set(), {}
    for r in ordered:
        first_of.setdefault(r[2], r)
        if (r[2], r[3]) not in seen:
            seen.add((r[2], r[3]))
            want.append((r[0], r[1], r[2], r[3], r[4], first_of[r[2]] == r))
    assert got == sorted(want)


def brute_bursts(rows, gap=600, least=2):
    """Bursts by walking each customer's ordered pix transfers."""
    import datetime as dt

    epoch = dt.datetime(1970, 1, 1)
    out = []
    by_customer = {}
    for r in rows:
        event_id, batch, customer, kind, ts, amount = r
        if customer is None or ts is None or kind != "pix":
            continue
        by_customer.setdefault(customer, []).append(r)
    for customer, items in by_customer.items():
        items.sort(key=lambda r: (r[4], r[0], r[1]))
        runs, last = [], None
        for r in items:
            s = int((r[4] - epoch).total_seconds())
            if last is None or s - last > gap:
                runs.append([])
            runs[-1].append(r)
            last = s
        for run in runs:
            if len(run) >= least:
                amounts = [r[5] for r in run if r[5] is not None]
                out.append((customer, run[0][4], run[-1][4],
                            int((run[-1][4] - run[0][4]).total_seconds()), len(run),
                            sum(amounts) if amounts else None))
    return sorted(out)


def test_pix_bursts_brute_force(spark):
    import datetime as dt

    from paylake.plans.customers import pix_bursts

    rnd = random.Random(21)
    base = dt.datetime(2026, 1, 1, 23, 0)
    rows, t = [], 0
    for k in range(1500):
        # Mostly short gaps, some long ones, runs across midnight and past a
        # whole day, same-second ties and copies.
        t += rnd.choice([0, 1, 30, 300, 599, 600, 601, 900, 5000, 90000])
        customer = rnd.choice(["hot"] * 5 + ["a", "b", None])
        kind = rnd.choice(["pix"] * 6 + ["ted", "PIX", None])
        amount = None if rnd.random() < 0.05 else Decimal(rnd.randint(1, 50000)) / 100
        ts = None if rnd.random() < 0.02 else base + dt.timedelta(seconds=t)
        rows.append((f"e{k:05d}", dt.date(2026, 1, 2), customer, kind, ts, amount))
        if rnd.random() < 0.05:
            rows.append(rows[-1])
    df = spark.createDataFrame(rows, "event_id string, batch_date date, customer_id string, "
                                     "transaction_type string, event_ts timestamp_ntz, "
                                     "amount decimal(15,2)")
    got = sorted(tuple(r) for r in pix_bursts(df).collect())
    assert got == brute_bursts(rows)


def test_fused_cohort_report_equals_two_table_version(spark, tables_odd):
    from compare import rows_of_spark
    from paylake import jobs
    from paylake.plans.gold import dim_users, fact_transactions
    from paylake.plans.reports import cohort_report, cohort_report_from_silver

    silver = jobs.silver_rows(spark, tables_odd)
    two = cohort_report(fact_transactions(silver), dim_users(silver))
    assert rows_of_spark(cohort_report_from_silver(silver)) == rows_of_spark(two)


@pytest.mark.parametrize("n", [1, 2500, 100000])
def test_newest_rows_from_recent_batches_equal_full_scoring(spark, tables_mid, n):
    from compare import rows_of_spark
    from paylake import jobs
    from paylake.plans import gold, reports

    fact = gold.fact_transactions(jobs.silver_rows(spark, tables_mid))
    assert rows_of_spark(jobs.risk_report(spark, tables_mid, n)) == rows_of_spark(
        reports.risk_report(fact, n))
    assert rows_of_spark(jobs.latest_transactions(spark, tables_mid, n)) == rows_of_spark(
        reports.latest_transactions(fact, n))


def test_newest_rows_do_not_depend_on_time_zones(spark, tables_small, monkeypatch):
    import time

    from paylake import jobs

    want = jobs.latest_transactions(spark, tables_small, 20).select("event_id").collect()
    assert len(want) == 20
    session = spark.conf.get("spark.sql.session.timeZone")
    try:
        for here, there in (("America/Sao_Paulo", "UTC"), ("UTC", "Asia/Tokyo")):
            monkeypatch.setenv("TZ", here)
            time.tzset()
            spark.conf.set("spark.sql.session.timeZone", there)
            assert jobs.latest_transactions(spark, tables_small, 20).select("event_id").collect() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", session)
        monkeypatch.undo()
        time.tzset()


def test_churn_counts_months_without_customers(spark):
    # per customer, the months of 2025 with a transaction; nobody has one in March
    active = {"a": [1, 2, 4], "b": [1], "c": [2, 5], "d": [5, 5]}
    rows = [(c, dt.datetime(2025, m, 28, 23, 59)) for c, months in active.items() for m in months] + [("e", None), (None, dt.datetime(2025, 3, 1))]
    got = monthly_churn(spark.createDataFrame(rows, "customer_id string, event_ts timestamp_ntz")).collect()
    assert sorted(map(tuple, got)) == [
        ("2025-01", 2, 2, 0, 0, 0, None), ("2025-02", 2, 1, 1, 0, 1, 0.5), ("2025-03", 0, 0, 0, 0, 2, 1.0),
        ("2025-04", 1, 0, 0, 1, 0, None), ("2025-05", 2, 1, 0, 1, 1, 1.0)]


def test_device_changes_deal_a_customer_out_by_hour(spark):
    """One customer with very many transactions must not fill one task."""
    start = dt.datetime(2026, 1, 1)
    uses = [(n, "iOS" if n % 7 == 3 else "Android") for n in range(60)]
    rows = [(f"e{n}", dt.date(2026, 1, 1), "C1", start + dt.timedelta(minutes=20 * n), os) for n, os in uses]
    silver = spark.createDataFrame(
        rows, "event_id string, batch_date date, customer_id string, event_ts timestamp_ntz, device_os string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changes = device_changes(silver)
        plan = changes._jdf.queryExecution().executedPlan().toString()
        got = sorted((r.event_id, r.usual_os) for r in changes.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got == sorted((f"e{n}", "Android") for n, os in uses if os == "iOS")
    assert re.search(r"SortMergeJoin \[customer_id#\d+, hour#\d+L\], ", plan)
