"""Fraud rules judged against investigated cases.

A case names the payment event that a customer disputed, and what the
investigation found.  An event counts once, however often it was delivered or
disputed: a rule flags it if it flags any of its rows, and it is a confirmed
fraud if any of its cases ended so.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions import year_month
from paylake.operators.risk import ceiling_rule, spike_rule, velocity_rule

RULES = {"velocity": "velocity_hit", "spike": "spike_hit", "ceiling": "ceiling_hit", "any": "is_suspicious"}


def confirmed_frauds(cases: DataFrame) -> DataFrame:
    """The events (``event_id``) with a case that ended as fraud, in any letter case."""
    return cases.where((F.lower("outcome") == "fraud") & F.col("event_id").isNotNull()).select("event_id").distinct()


def with_outcome(events: DataFrame, cases: DataFrame) -> DataFrame:
    """``events``, one row for each event_id, with ``is_fraud``."""
    frauds = confirmed_frauds(cases).withColumn("_fraud", F.lit(True))
    return events.join(frauds, "event_id", "left").withColumn("is_fraud", F.coalesce("_fraud", F.lit(False))).drop("_fraud")


def rule_outcomes(hits: DataFrame, cases: DataFrame) -> DataFrame:
    """Per month and rule: events flagged, confirmed frauds, those that are both, precision and recall.

    ``hits`` has the rule results of every delivered row.  An event belongs to the month of its first delivery.
    """
    events = hits.groupBy("event_id").agg(
        year_month(F.min("batch_date")).alias("month"), *[F.bool_or(c).alias(rule) for rule, c in RULES.items()])
    months = with_outcome(events, cases).groupBy("month").agg(
        F.count_if("is_fraud").alias("fraud_events"),
        *[F.struct(F.lit(rule).alias("rule"), F.count_if(F.col(rule)).alias("flagged_events"),
                   F.count_if(F.col(rule) & F.col("is_fraud")).alias("caught_events")).alias(rule) for rule in RULES])
    rows = months.select("month", "fraud_events", F.explode(F.array(*RULES)).alias("r")).select("month", "fraud_events", "r.*")

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part).cast("double") / F.col(whole))

    return rows.select("month", "rule", "flagged_events", "fraud_events", "caught_events",
                       share("caught_events", "flagged_events").alias("precision"),
                       share("caught_events", "fraud_events").alias("recall"))


def backtest_limits(scored: DataFrame, cases: DataFrame, velocity_limits: Sequence[int] = (2, 3, 5),
                    spike_factors: Sequence[int] = (2, 3, 5), ceilings: Sequence[int] = (5000, 10000, 20000)) -> DataFrame:
    """Events flagged, frauds caught and frauds missed under every combination of rule limits.

    The history is read once.  Each event keeps which limits of each rule any of its rows exceeds, one bit
    for each limit.  Events with equal bits are counted together, and each combination adds up the counts
    whose bits hold one of its limits.
    """
    def exceeded(tests: list[Column]) -> Column:
        bits = [F.when(test, F.lit(1 << k)).otherwise(0) for k, test in enumerate(tests)]
        return F.bit_or(reduce(Column.bitwiseOR, bits).cast("long"))

    events = scored.groupBy("event_id").agg(
        exceeded([velocity_rule("velocity_count", v) for v in velocity_limits]).alias("velocity"),
        exceeded([spike_rule("amount", "prior_avg_amount", s) for s in spike_factors]).alias("spike"),
        exceeded([ceiling_rule("amount", c) for c in ceilings]).alias("ceiling"))
    counts = with_outcome(events, cases).groupBy("velocity", "spike", "ceiling").agg(
        F.count("*").alias("events"), F.count_if("is_fraud").alias("frauds"))

    combinations = list(product(enumerate(velocity_limits), enumerate(spike_factors), enumerate(ceilings)))
    limits = F.array(*[F.struct(
        F.lit(v).alias("velocity_limit"), F.lit(s).alias("spike_factor"), F.lit(c).alias("ceiling"),
        ((F.col("velocity").bitwiseAND(F.lit(1 << i)) > 0) | (F.col("spike").bitwiseAND(F.lit(1 << j)) > 0)
         | (F.col("ceiling").bitwiseAND(F.lit(1 << k)) > 0)).alias("flagged")) for (i, v), (j, s), (k, c) in combinations])
    cells = counts.select("events", "frauds", F.explode(limits).alias("l")).select("events", "frauds", "l.*")
    keys = ["velocity_limit", "spike_factor", "ceiling"]
    added = cells.groupBy(*keys).agg(*[F.sum(F.when(when, F.col(what)).otherwise(0)).alias(name) for name, what, when in (
        ("flagged_events", "events", F.col("flagged")), ("caught_events", "frauds", F.col("flagged")),
        ("missed_events", "frauds", ~F.col("flagged")))])
    # without any event, the combinations still have their rows
    every = scored.sparkSession.createDataFrame(
        [(v, s, c) for (_, v), (_, s), (_, c) in combinations], "velocity_limit int, spike_factor int, ceiling int")
    return every.join(added, keys, "left").select(
        *keys, *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("flagged_events", "caught_events", "missed_events")])
