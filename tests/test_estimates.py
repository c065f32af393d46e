"""Jobs without an exact statement: estimates within their bounds, the sample
within its binomial bounds, outliers against pandas, and the models on
held-out data."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paylake import jobs
from paylake.plans.approx import heavy_customers


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in ("raw_transactions", "customer_master", "product_sales"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    out = con.execute(sql).fetchall()
    con.close()
    return out


def test_approx_active_customers_within_five_percent(spark, tables_mid):
    exact = {r.cohort_month: r for r in jobs.cohort_report(spark, tables_mid).collect()}
    est = {r.cohort_month: r for r in jobs.approx_active_customers_by_cohort(spark, tables_mid).collect()}
    assert set(est) == set(exact)
    for k, r in est.items():
        assert abs(r.active_customers_est - exact[k].active_customers) <= 0.05 * exact[k].active_customers
        assert r.volume == exact[k].volume


def test_approx_quartiles_within_rank_error(spark, tables_mid):
    silver = jobs.typed_rows(spark, tables_mid).where(F.col("amount").isNotNull())
    amounts = {}
    for r in silver.select("transaction_type", "amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_amount_quantiles_by_type(spark, tables_mid).collect():
        vals = amounts[r.transaction_type]
        n = len(vals)
        assert r.n == n
        ordered = sorted(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            rank = sum(1 for x in vals if x <= v)
            assert v in vals
            # In a tiny group, tied amounts can leave no value within 1% of
            # q * n; the exact quantile is then the best possible answer.
            exact = next(x for x in ordered if sum(1 for y in vals if y <= x) >= q * n)
            assert abs(rank - q * n) <= 0.01 * n + 1 or v == exact
        assert r.p25 <= r.p50 <= r.p75


def test_approx_distinct_ips_within_five_percent(spark, tables_mid):
    got = {r.event_date: r.distinct_ips_est
           for r in jobs.approx_distinct_ips_daily(spark, tables_mid).collect()}
    typed = jobs.typed_rows(spark, tables_mid).where(
        F.col("event_ts").isNotNull() & F.col("device_ip_address").isNotNull())
    exact = {r[0]: r[1] for r in typed.groupBy(F.to_date("event_ts")).agg(
        F.count_distinct("device_ip_address")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_heavy_customers_bounds(spark, tables_mid):
    counts = dict(duck(tables_mid, "SELECT customer.customer_id, count(*) FROM raw_transactions "
                                   "WHERE customer.customer_id IS NOT NULL GROUP BY 1"))
    total = sum(counts.values())
    got = {r.customer_id: r.transactions_est for r in jobs.approx_top_customers(spark, tables_mid).collect()}
    for cid, n in counts.items():
        if n > 0.01 * total:
            assert cid in got
        if n < 0.005 * total:
            assert cid not in got
    for cid, est in got.items():
        assert abs(est - counts[cid]) <= 0.001 * total


def test_heavy_customers_with_a_small_sketch(spark):
    """Far more customers than the sketch tracks: counts stay within its error."""
    rows = 60_000
    ident = F.when(F.col("id") % 20 == 0, "heavy").when(F.col("id") % 101 == 1, F.lit(None)).otherwise(
        F.concat(F.lit("C"), (F.col("id") % 17_011).cast("string")))
    raw = spark.range(0, rows, 1, 6).select(F.struct(ident.alias("customer_id")).alias("customer"))
    got = {r.customer_id: r.transactions_est for r in heavy_customers(raw, tracked=1000).collect()}
    assert list(got) == ["heavy"]
    assert abs(got["heavy"] - rows // 20) <= 2.7 / 1000 * rows
    assert heavy_customers(raw.where("false")).count() == 0


def test_sample_bounds_and_repeatability(spark, tables_mid):
    a = jobs.sample_transactions_by_day(spark, tables_mid, 0.05, 11)
    b = jobs.sample_transactions_by_day(spark, tables_mid, 0.05, 11)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    per_day = dict(duck(tables_mid, "SELECT batch_date, count(*) FROM raw_transactions GROUP BY 1"))
    got = {}
    for r in rows_a:
        got[r[1]] = got.get(r[1], 0) + 1
    f = 0.05
    for day, n in per_day.items():
        assert abs(got.get(day, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    raw = {(r[0], r[1], r[2], r[3]) for r in duck(
        tables_mid, "SELECT event_id, batch_date, customer.customer_id, transaction_amount "
                    "FROM raw_transactions")}
    assert all(r in raw for r in rows_a)


def test_zscore_outliers_against_pandas(spark, tables_mid):
    typed = jobs.typed_rows(spark, tables_mid).where(
        F.col("customer_id").isNotNull() & F.col("amount").isNotNull())
    pdf = pd.DataFrame([(r.event_id, r.customer_id, float(r.amount)) for r in
                        typed.select("event_id", "customer_id", "amount").collect()],
                       columns=["event_id", "customer_id", "amount"])
    stats = pdf.groupby("customer_id")["amount"].agg(["mean", lambda s: s.std(ddof=0)])
    stats.columns = ["mean", "std"]
    joined = pdf.join(stats, on="customer_id")
    joined = joined[(joined["std"] > 0) & ((joined["amount"] - joined["mean"]).abs() > 3 * joined["std"])]
    got = jobs.amount_zscore_outliers(spark, tables_mid).collect()
    assert sorted(r.event_id for r in got) == sorted(joined["event_id"])
    z = dict(zip(joined["event_id"], (joined["amount"] - joined["mean"]) / joined["std"]))
    assert all(abs(r.z - z[r.event_id]) < 1e-6 for r in got)


def test_segments_cover_every_customer(spark, tables_mid):
    segments = jobs.customer_spend_segments(spark, tables_mid, k=4)
    n_customers = jobs.typed_rows(spark, tables_mid).where(
        F.col("customer_id").isNotNull()).select("customer_id").distinct().count()
    assert segments.count() == n_customers
    assert {r.segment for r in segments.select("segment").distinct().collect()} <= {0, 1, 2, 3}


@pytest.mark.parametrize("name", ["risk_report", "latest_transactions"])
def test_newest_rows_respect_n(spark, tables_mid, name):
    df = getattr(jobs, name)(spark, tables_mid, 2500)
    if name == "risk_report":
        row = df.collect()[0]
        assert row.transactions == 2500
    else:
        assert df.count() == 2500


def test_sample_does_not_depend_on_how_files_are_split(spark, tables_mid):
    from paylake import jobs
    from paylake.plans.approx import sample_by_day

    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    try:
        for part in (size, "200k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", part)
            rows = sample_by_day(jobs.raw_table(spark, tables_mid), 0.05, 7)
            found.append(sorted(r.event_id for r in rows.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found[0] == found[1] and found[0]
