"""Fraud rings and training rows on made-up events, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from paylake.operators.groups import connected
from paylake.plans.fraud_rings import fraud_rings
from paylake.plans.training_set import disputed_events, training_set

EVENTS = "event_id string, batch_date date, customer_id string, event_ts timestamp_ntz, amount decimal(15,2), device_ip_address string"
CASES = "case_id long, event_id string, opened_date date, outcome string"


def roots(links):
    parent = {n: n for link in links for n in link}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in parent}


def test_groups_of_chains_hubs_and_single_nodes(spark):
    draw = random.Random(5)
    names = [f"{k:04d}" for k in draw.sample(range(10_000), 900)]
    chain, hub, pairs = names[:150], names[150:500], names[500:]
    links = list(zip(chain, chain[1:])) + [(hub[0], n) for n in hub[1:]]
    links += [tuple(draw.sample(pairs, 2)) for _ in range(150)] + [("alone", "alone")]
    rows = spark.createDataFrame([*links, *links[:20], ("x", None), (None, None)], "a string, b string")
    got = connected(rows).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.root for r in got} == roots(links)


def test_no_links_give_no_groups(spark):
    assert connected(spark.createDataFrame([], "a string, b string")).count() == 0


def test_a_ring_reaches_over_other_customers(spark):
    def event(name, customer, address):
        return name, dt.date(2026, 1, 1), customer, dt.datetime(2026, 1, 1), Decimal(1), address

    rows = [event("e1", "b", "1"), event("e2", "a", "1"), event("e3", "a", "2"), event("e4", "c", "2"), event("e4", "c", "2"),
            event("e5", "c", "3"), event("e6", "d", "9"), event("e7", "d", "1"), event("e8", None, "1"), event("e9", "e", None)]
    cases = [(k, f"e{k}", None, "legitimate" if k == 7 else "Fraud") for k in range(1, 10)] + [(10, "e1", None, "fraud"), (11, None, None, "fraud")]
    got = fraud_rings(spark.createDataFrame(rows, EVENTS), spark.createDataFrame(cases, CASES)).collect()
    assert sorted(map(tuple, got)) == [("a", "a", 3, 3, 2), ("a", "b", 3, 3, 1), ("a", "c", 3, 3, 2)]


def test_training_rows_know_only_what_was_delivered(spark):
    """Events at few different times, some delivered weeks late or before they happened, and some delivered twice."""
    draw = random.Random(3)
    start = dt.datetime(2026, 1, 1)
    rows, cases = [], []
    for k in range(500):
        time = start + dt.timedelta(hours=draw.randrange(600), seconds=draw.choice([0, 1, 5]))
        delivered = time.date() + dt.timedelta(days=draw.choice([0, 0, 0, 1, 3, 20, -2]))
        row = (f"e{k}", delivered, draw.choice(["hot", "hot", "b", None]), draw.choice([time] * 9 + [None]),
               draw.choice([None, Decimal(k)]), draw.choice([None, "1", "2", "3", str(k)]))
        rows += [row] * draw.choice([1, 1, 2])
        if k % 9 == 0:
            rows.append((row[0], delivered + dt.timedelta(days=2), *row[2:5], "later"))
        if k % 3 == 0:
            opened = draw.choice([None, delivered + dt.timedelta(days=draw.randrange(1, 30))])
            cases += [(k, row[0], opened, draw.choice(["fraud", "Legitimate", None])) for _ in range(draw.choice([1, 2]))]
    first = {}
    for row in sorted(rows, key=lambda r: r[1]):
        first.setdefault(row[0], row)
    first = [r for r in first.values() if r[2] and r[3]]
    opened = {e: min((c[2] for c in cases if c[1] == e and c[2]), default=None) for e in {c[1] for c in cases}}
    want = {}
    for name, day, customer, time, _, address in first:
        ends = {c[3].lower() for c in cases if c[1] == name and c[3]}
        if not ends:
            continue
        past = [r for r in first if r[2] == customer and r[3] < time and r[1] <= day]
        amounts = [r[4] for r in past if r[4] is not None]
        want[name] = (
            len(past), round(float(sum(amounts)) / len(amounts), 6) if amounts else None,
            int((time - max(r[3] for r in past)).total_seconds()) if past else None,
            None if address is None else all(r[5] != address for r in past),
            sum(opened.get(r[0]) is not None and opened[r[0]] < day for r in past), "fraud" in ends)
    events = disputed_events(spark.createDataFrame(rows, EVENTS), spark.createDataFrame(cases, CASES)).checkpoint()
    got = {r.event_id: (r.prior_events, None if r.prior_avg_amount is None else round(r.prior_avg_amount, 6), r.seconds_since_last,
                        r.new_ip, r.prior_disputes, r.is_fraud) for r in training_set(events).collect()}
    assert got == want
    assert training_set(events.where("false")).count() == 0
