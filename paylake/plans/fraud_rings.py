"""Groups of customers whose confirmed frauds came from the same device addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.operators.groups import connected
from paylake.plans.fraud_outcomes import confirmed_frauds


def fraud_rings(silver: DataFrame, cases: DataFrame) -> DataFrame:
    """One row for each customer who shares an address with another, directly or through others.

    Customers are linked to their addresses and not to each other, so an address with n
    customers has n links.  A ring is named after its first customer.
    """
    rows = silver.where("customer_id is not null and device_ip_address is not null").join(
        confirmed_frauds(cases), "event_id", "left_semi").select("customer_id", "device_ip_address", "event_id").distinct()
    # customers sort before addresses, so the least node of a group is a customer
    customer, address = F.concat(F.lit("c"), "customer_id"), F.concat(F.lit("ip"), "device_ip_address")
    groups = connected(rows.select(customer.alias("a"), address.alias("b")).distinct())
    is_customer = F.col("node").startswith("c")
    rings = groups.groupBy("root").agg(
        F.count_if(is_customer).alias("ring_customers"), F.count_if(~is_customer).alias("ring_addresses")).where("ring_customers > 1")
    members = groups.where(is_customer).join(rings, "root").select(
        F.substring("root", 2, 2**31 - 1).alias("ring_id"), F.substring("node", 2, 2**31 - 1).alias("customer_id"),
        "ring_customers", "ring_addresses")
    events = rows.select("customer_id", "event_id").distinct().groupBy("customer_id").agg(F.count("*").alias("fraud_events"))
    return members.join(events, "customer_id").select("ring_id", "customer_id", "ring_customers", "ring_addresses", "fraud_events")
