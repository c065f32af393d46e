"""The churn scores rank the customers who left about as well as counting their transactions, or better."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paylake import jobs
from paylake.plans.churn import churn_risk


def ranked_right(rows, score) -> float:
    """The share of (left, stayed) pairs in which the one who left has the higher score, ties counting half."""
    left, stayed = ([score(r) for r in rows if r.has_left == gone] for gone in (True, False))
    return sum((a > b) + (a == b) / 2 for a in left for b in stayed) / (len(left) * len(stayed))


def test_scores_rank_customers_who_left(spark, tables_mid):
    rows = jobs.churn_risk_scores(spark, tables_mid).collect()
    assert len(rows) == len({r.customer_id for r in rows})
    assert all(0 <= r.leave_score <= 1 for r in rows)
    by_count = ranked_right(rows, lambda r: -r.known_transactions)
    by_score = ranked_right(rows, lambda r: r.leave_score)
    print(len(rows), sum(r.has_left for r in rows), by_count, by_score)
    assert by_score >= by_count - 0.02


def test_known_rows_and_leavers_equal_a_plain_count(spark, tables_mid):
    silver = jobs.typed_rows(spark, tables_mid).where("customer_id is not null and event_ts is not null")
    silver = silver.select("customer_id", "batch_date", F.to_date("event_ts").alias("day")).toPandas()
    cutoff = silver.batch_date.max() - dt.timedelta(days=30)
    known = silver[silver.batch_date <= cutoff].groupby("customer_id").size().to_dict()
    stayed = set(silver[(silver.batch_date > cutoff) & (silver.day > cutoff)].customer_id)
    got = {r.customer_id: (r.known_transactions, r.has_left) for r in jobs.churn_risk_scores(spark, tables_mid).collect()}
    assert got == {c: (n, c not in stayed) for c, n in known.items()}


def test_without_history_every_score_is_one_half(spark, tables_small, scratch):
    silver = jobs.typed_rows(spark, tables_small)
    first, last = silver.agg(F.min("batch_date"), F.max("batch_date")).first()
    late = silver.where(F.datediff(F.lit(last), "batch_date") <= 40)
    assert {r.leave_score for r in churn_risk(late, first, last, f"{scratch}/model").collect()} == {0.5}
