"""Stream jobs between deliveries: what they have stored after each date equals a fresh run over the dates so far."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake import jobs
from paylake.operators.risk import score_full_history
from paylake.operators.flatten import flatten
from paylake.schemas import RAW
from paylake.streaming.closing import close_days, read_days

SCORES = ("event_id", "batch_date", "customer_id", "event_ts", "amount", "prior_avg_amount", "velocity_count",
          "is_suspicious")


@pytest.fixture()
def deliveries(spark, tables_small):
    """The raw rows and their first three dates."""
    raw = jobs.raw_table(spark, tables_small).select(*RAW.fieldNames())
    dates = sorted(r[0] for r in raw.select("batch_date").distinct().collect())[:3]
    return raw.where(F.col("batch_date").isin(dates)), dates


def event(number: int, day: int, time: str | None, customer: str = "CUST-1", amount: str = "10.00", kind: str = "pix"):
    """A made-up raw event, delivered on a day of January 2026."""
    return (f"e{number:03d}", "TXN-1", time, amount, 1.0, "approved", kind, "food",
            (customer, "Ana", "1", "05/01/2024"), ("iOS", "10.0.0.1"), None, dt.date(2026, 1, day))


def test_closed_days_never_change(spark, scratch):
    """Made-up deliveries: late rows, one without a time, one from the far future, and a micro-batch that runs twice."""
    days = {
        1: [event(1, 1, "2026-01-01 10:00:00"), event(2, 1, "2027-01-01 00:00:00"), event(3, 1, None)],
        3: [event(4, 3, "2026-01-01 11:00:00"), event(5, 3, "2026-01-03 00:00:00", amount="n/a")],
        4: [event(6, 4, "2026-01-01 12:00:00"), event(7, 4, "2026-01-04 00:00:00")],
        5: [event(8, 5, "2025-12-31 12:00:00"), event(8, 5, "2025-12-31 12:00:00")],
    }
    seen = []
    for number, (_, rows) in enumerate(days.items()):
        batch = spark.createDataFrame(rows, RAW)
        for _ in range(1 + (number == 2)):
            close_days(batch, scratch, number)
        seen.append({str(r.event_date): tuple(r)[1:] for r in read_days(spark, scratch).collect()})
    ten, twenty = 10, 20
    assert seen[0] == {"2026-01-01": (1, ten, 0, None, False), "2027-01-01": (1, ten, 0, None, False), "None": (0, None, 1, ten, False)}
    assert seen[1]["2026-01-01"] == (2, twenty, 0, None, False)
    assert seen[1]["2026-01-03"] == (1, None, 0, None, False)
    assert seen[2]["2026-01-01"] == seen[3]["2026-01-01"] == (2, twenty, 1, ten, True)
    assert seen[3]["2025-12-31"] == (0, None, 2, twenty, True)
    assert seen[3]["2027-01-01"] == (1, ten, 0, None, False)
    assert sum(v[0] + v[2] for v in seen[3].values()) == sum(map(len, days.values()))
