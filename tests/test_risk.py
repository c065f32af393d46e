"""The fraud rules and history windows.

The first test is a table of worked cases, one per rule edge.  The others
compare the bucketed windows with a direct per-scope window written the
plain way, on generated rows with bursts, ties, NULLs and one customer
holding most rows, at bucket sizes that put many rows near bucket edges.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff, rows_of_spark
from paylake.functions import epoch_seconds, type_indicator
from paylake.operators.risk import rule_hits, score_full_history, score_history

BASE = dt.datetime(2024, 1, 1)

# id, customer, batch day, seconds after BASE, type, amount,
# expected prior mean, velocity count, flag
CASES = [
    ("e01", "a", 1, 0, "pix", "10.00", None, 1, False),
    ("e02", "a", 1, 200, "pix", "10.00", "10.000000", 2, False),
    ("e03", "a", 1, 400, "pix", "10.00", "10.000000", 3, False),
    ("e04", "a", 1, 600, "ted", "10.00", "10.000000", 4, True),
    ("e05", "a", 1, 600, "pix", "10.00", "10.000000", 4, True),
    ("e06", "a", 1, 601, "PIX", "10.00", "10.000000", 3, False),
    ("e07", "b", 1, 0, "ted", "100.00", None, 0, False),
    ("e08", "b", 1, 10, "ted", "300.00", "100.000000", 0, False),
    ("e09", "b", 1, 20, "ted", "600.01", "200.000000", 0, True),
    ("e10", "c", 1, 0, "ted", "10000.00", None, 0, False),
    ("e11", "c", 1, 10, "ted", "10000.01", "10000.000000", 0, True),
    ("e12", "d", 1, 0, "ted", "-5.00", None, 0, True),
    ("e13", "e", 1, 0, None, None, None, 0, False),
    ("e14", "e", 1, 10, "ted", "50.00", None, 0, False),
    ("e15", "f", 1, 0, "ted", "10.00", None, 0, False),
    ("e16", "f", 1, 10, "ted", "10.00", "10.000000", 0, False),
    ("e17", "f", 1, 20, "ted", "20.00", "10.000000", 0, False),
    ("e18", "f", 1, 30, "ted", "40.00", "13.333333", 0, True),
    ("e19", "g", 1, 86399, "pix", "10.00", None, 1, False),
    ("e20", "g", 2, 86400, "pix", "500.00", None, 1, False),
    ("e21", "h", 1, 5, "ted", "10.00", None, 0, False),
    ("e22", "h", 1, 5, "ted", "90.00", "10.000000", 0, True),
    ("e23", "i", 1, None, "pix", "10.00", None, 1, False),
    ("e24", "i", 1, 0, "pix", "90.00", "10.000000", 1, True),
]

SCHEMA = ("event_id string, customer_id string, batch_date date, event_ts timestamp_ntz, "
          "transaction_type string, amount decimal(15,2)")


def case_rows(spark):
    rows = [
        (i, c, dt.date(2024, 1, b), None if t is None else BASE + dt.timedelta(seconds=t), ty,
         None if a is None else Decimal(a))
        for i, c, b, t, ty, a, *_ in CASES
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("bucket_seconds", [600, 3600])
def test_worked_cases(spark, bucket_seconds):
    scored = rule_hits(score_history(case_rows(spark), bucket_seconds=bucket_seconds))
    got = {r.event_id: (r.prior_avg_amount, r.velocity_count, r.is_suspicious)
           for r in scored.collect()}
    want = {i: (None if p is None else Decimal(p), n, f) for i, *_, p, n, f in CASES}
    assert got == want


def test_full_history_crosses_batches(spark):
    scored = {r.event_id: r for r in score_full_history(case_rows(spark)).collect()}
    e20 = scored["e20"]
    assert (e20.prior_avg_amount, e20.velocity_count, e20.is_suspicious) == (
        Decimal("10.000000"), 2, True)


def direct_scores(df, scope, order, span=600):
    """The plain formulation: one window partition per scope."""
    sec = epoch_seconds("event_ts")
    w = Window.partitionBy(*scope).orderBy(F.col("event_ts").asc_nulls_first(),
                                           *[F.col(c) for c in order])
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    trailing = Window.partitionBy(*scope).orderBy(sec).rangeBetween(-span, 0)
    return df.select(
        *df.columns,
        F.avg("amount").over(before).alias("prior_avg_amount"),
        F.sum(type_indicator("transaction_type")).over(trailing).cast("long").alias("velocity_count"),
    )


def generated_rows(spark, n=3000, seed=5):
    rnd = random.Random(seed)
    rows = []
    for k in range(n):
        customer = rnd.choice(["hot"] * 6 + ["c1", "c2", "c3", None])
        day = rnd.randint(1, 4)
        if rnd.random() < 0.02:
            ts = None
        else:
            # Bursts: many rows in the first minutes of each hour, near bucket edges.
            hour = rnd.randint(0, 47)
            ts = BASE + dt.timedelta(days=day - 1, hours=hour, seconds=rnd.choice(
                [0, 1, 1, 599, 600, 601, rnd.randint(0, 3599)]))
        kind = rnd.choice(["pix", "pix", "ted", "PIX", None])
        amount = None if rnd.random() < 0.05 else Decimal(rnd.randint(-500, 90000)) / 100
        event = f"ev{rnd.randint(0, n // 2):06d}"
        rows.append((event, customer, dt.date(2024, 1, day), ts, kind, amount))
        if rnd.random() < 0.05:
            rows.append(rows[-1])
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("bucket_seconds", [600, 900, 3600])
def test_bucketed_equals_direct_per_batch(spark, bucket_seconds):
    df = generated_rows(spark)
    got = score_history(df, bucket_seconds=bucket_seconds)
    want = direct_scores(df, ["customer_id", "batch_date"], ["event_id"])
    a, b = rows_of_spark(got), rows_of_spark(want.select(*got.columns))
    assert a == b, diff(a, b)


@pytest.mark.parametrize("bucket_seconds", [600, 3600])
def test_bucketed_equals_direct_full_history(spark, bucket_seconds):
    df = generated_rows(spark, seed=9)
    got = score_history(df, ("customer_id",), ("event_id", "batch_date"),
                        bucket_seconds=bucket_seconds)
    want = direct_scores(df, ["customer_id"], ["event_id", "batch_date"])
    a, b = rows_of_spark(got), rows_of_spark(want.select(*got.columns))
    assert a == b, diff(a, b)


def test_plan_has_no_python_and_no_sliding_frame(spark):
    plan = score_history(generated_rows(spark, n=200))._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # a frame that starts at a moving row keeps its rows on the heap
    frames = re.findall(r"specifiedwindowframe\((\w+), ([^,]+),", plan)
    assert frames and {start for _, start in frames} == {"unboundedpreceding$()"}


def test_rejects_private_column_names(spark):
    df = case_rows(spark).withColumn("_risk_bucket", F.lit(1))
    with pytest.raises(ValueError):
        score_history(df)


def test_rows_without_a_time_are_ordered_by_id(spark):
    rnd = random.Random(11)
    ids = ["", "a", "ab", "abcd", "abcde", "\u00e9\u00e9", "\U0001f600", "zz", None] + [f"{rnd.getrandbits(32):08x}" for _ in range(300)]
    rows = [(rnd.choice(ids), "hot" if k % 5 else None, dt.date(2024, 1, 1), None if k % 3 else BASE, rnd.choice(["pix", "ted"]),
             Decimal(rnd.randint(1, 900)) / 100) for k in range(800)]
    # rows of one id are equal, so that their order can't matter
    rows = list({(r[0], r[1], r[3]): r for r in rows}.values())
    df = spark.createDataFrame(rows, SCHEMA)
    got = score_history(df)
    want = direct_scores(df, ["customer_id", "batch_date"], ["event_id"]).select(*got.columns)
    assert rows_of_spark(got) == rows_of_spark(want), diff(rows_of_spark(got), rows_of_spark(want))


def test_only_given_values_are_shuffled(spark, capsys):
    score_history(case_rows(spark)).explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    sent = plan.split("RepartitionByExpression", 1)[1]
    assert "_risk_bucket" in sent and "_risk_at" not in sent and "_risk_pix" not in sent
