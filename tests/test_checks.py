"""Quality checks and streams on rows with planted faults, all made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F
from paylake.operators.quality import assert_balanced, layer_counts, star_integrity
from paylake.plans.customers import zscore_outliers
from paylake.schemas import RAW
from paylake.sources.raw import read_raw, write_raw

DAYS = [dt.date(2026, 1, d) for d in (1, 2, 3)]


def star(spark, facts, dates, statuses, users):
    fact = spark.createDataFrame(facts, "date_key int, status_key string, customer_id string")
    return fact, {
        "dim_date": spark.createDataFrame([(d,) for d in dates], "date_key int"),
        "dim_status": spark.createDataFrame([(s,) for s in statuses], "status_key string"),
        "dim_users": spark.createDataFrame([(u,) for u in users], "customer_id string"),
    }


def test_star_integrity_counts_planted_faults(spark):
    fact, dims = star(
        spark,
        [(1, "a", "u1"), (1, "a", "gone"), (9, "a", "gone"), (None, "b", "u1"), (2, None, None), (2, "x", None)],
        [1, 2, 2, None, None], ["a", "b", "b", "b"], ["u1", "u2"])
    got = [tuple(r) for r in star_integrity(fact, dims).collect()]
    assert got == [
        ("date_null", 1), ("date_orphan", 1), ("date_dup", 2),
        ("status_null", 1), ("status_orphan", 1), ("status_dup", 3),
        ("customer_null", 2), ("customer_orphan", 2), ("customer_dup", 0)]


def test_star_integrity_of_empty_tables(spark):
    got = star_integrity(*star(spark, [], [], [], [])).collect()
    assert len(got) == 9 and not any(r.bad_rows for r in got)


def test_a_lost_row_fails_the_reconciliation(spark):
    rows = spark.createDataFrame([("a", DAYS[0]), ("b", DAYS[0]), ("c", DAYS[1])], "event_id string, batch_date date")
    assert_balanced(layer_counts(rows, rows, rows, rows))
    lost = rows.where("event_id <> 'b'")
    with pytest.raises(RuntimeError, match="disagree"):
        assert_balanced(layer_counts(rows, rows, lost, lost))
    with pytest.raises(RuntimeError, match="disagree"):
        assert_balanced(layer_counts(rows, rows, rows, lost))


def deliveries(spark, wanted):
    """Raw events with only an id, a status and a delivery date."""
    rows = [(event, None, None, None, None, status, None, None, None, None, None, day) for event, status, day in wanted]
    return spark.createDataFrame(rows, RAW)


def test_broken_line_fails_the_read(spark, scratch):
    write_raw(deliveries(spark, [("a", "pending", DAYS[0])]), scratch)
    with open(os.path.join(scratch, f"batch_date={DAYS[0]}", "more.json"), "w") as more:
        more.write('{"event_id": "b", "status": \n')
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        read_raw(spark, scratch).collect()


def test_outliers_of_a_customer_with_most_rows(spark):
    amounts = [("hot", 10 + i % 5) for i in range(2000)] + [("hot", 5000), ("hot", -4000)] + [("calm", i) for i in range(9)]
    rows = spark.createDataFrame(
        [(f"e{i}", DAYS[i % 3], who, x) for i, (who, x) in enumerate(amounts)],
        "event_id string, batch_date date, customer_id string, amount int")
    got = zscore_outliers(rows.withColumn("amount", F.col("amount").cast("decimal(15,2)")))
    assert sorted(int(r.amount) for r in got.collect()) == [-4000, 5000]
