"""Reports over silver and the star schema.

Every report is a lazy DataFrame.  Aggregations that group by a customer first
reduce the rows per customer (a map-side partial aggregate absorbs a customer
holding many rows) and only then join customer attributes, so the large fact
table is never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions import event_date, parse_signup, percentage, year_month

VOLUME_TYPE = "decimal(25,2)"

# The status codes that get a column of their own in the daily pivot.
PIVOT_STATUSES = ("pending", "approved", "denied", "refunded")


def _count_rows():
    return F.count(F.lit(1))


def _alerts():
    return F.count_if(F.col("is_suspicious"))


def cohort_report(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Active customers and money moved per monthly signup cohort.

    Fact rows join customers on equal non-null ``customer_id``; the sum covers
    all dates, statuses and flags.  A NULL cohort is a row of its own, last.
    """
    per_customer = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("volume"))
    )
    joined = per_customer.join(
        users.where(F.col("customer_id").isNotNull()).select("customer_id", "cohort_month"),
        "customer_id",
    )
    return (
        joined.groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.sum("volume").cast(VOLUME_TYPE).alias("volume"),
        )
        .orderBy(F.col("cohort_month").asc_nulls_last())
    )


def customer_cohorts(silver: DataFrame) -> DataFrame:
    """Each customer's ``volume`` and ``cohort_month``, by the greatest signup text among its rows.

    The rows are first added up for each signup text, since Spark has to sort for a maximum over texts.
    """
    by_text = silver.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "signup_text").agg(F.sum("amount").alias("_sum"))
    return by_text.groupBy("customer_id").agg(F.sum("_sum").alias("volume"), F.max("signup_text").alias("_signup")).select(
        "customer_id", "volume", year_month(parse_signup("_signup")).alias("cohort_month"))


def cohort_report_from_silver(silver: DataFrame) -> DataFrame:
    """:func:`cohort_report` when the fact and the customer dimension are both
    built from these silver rows.

    Every silver row is a fact row, so one grouped pass per customer gives both
    its volume and its cohort: one scan instead of two and a join.
    """
    return (
        customer_cohorts(silver).groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.sum("volume").cast(VOLUME_TYPE).alias("volume"),
        )
        .orderBy(F.col("cohort_month").asc_nulls_last())
    )


def cohort_activity_matrix(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Active customers and volume per signup cohort and activity month."""
    per_customer_month = (
        fact.where(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("customer_id", year_month("event_ts").alias("activity_month"))
        .agg(F.sum("amount").alias("volume"))
    )
    joined = per_customer_month.join(
        users.where(F.col("customer_id").isNotNull()).select("customer_id", "cohort_month"),
        "customer_id",
    )
    return joined.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("volume").cast(VOLUME_TYPE).alias("volume"),
    )


def newest(fact: DataFrame, n: int = 25000) -> DataFrame:
    """The n newest fact rows: time descending with NULL times oldest, then
    event id descending, then flagged rows first."""
    return fact.orderBy(
        F.col("event_ts").desc_nulls_last(),
        F.col("event_id").desc_nulls_last(),
        F.col("is_suspicious").desc_nulls_last(),
    ).limit(n)


def latest_transactions(fact: DataFrame, n: int = 25000) -> DataFrame:
    """The newest n transactions with time, amount, flag, type and id."""
    return newest(fact, n).select(
        "event_ts", "amount", "is_suspicious", "transaction_type", "event_id"
    )


def risk_kpis(df: DataFrame) -> DataFrame:
    """Row count, alert count and alert percentage of the input, in one row."""
    return df.agg(
        _count_rows().alias("transactions"), _alerts().alias("alerts")
    ).select(
        "transactions",
        "alerts",
        percentage("alerts", "transactions").alias("alert_pct"),
    )


def risk_report(fact: DataFrame, n: int = 25000) -> DataFrame:
    """Alert figures over the newest n rows, not the whole table."""
    return risk_kpis(newest(fact, n))


def daily_kpis(silver: DataFrame) -> DataFrame:
    """Operational figures per delivery batch."""
    return silver.groupBy("batch_date").agg(
        _count_rows().alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("amount").cast(VOLUME_TYPE).alias("volume"),
        F.sum("fee").cast(VOLUME_TYPE).alias("fees"),
        _alerts().alias("alerts"),
    ).withColumn("alert_pct", percentage("alerts", "transactions"))


def customer_daily_summary(silver: DataFrame) -> DataFrame:
    """Per customer and event day: transactions, volume, fees and alerts."""
    return (
        silver.where(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("customer_id", event_date("event_ts").alias("event_date"))
        .agg(
            _count_rows().alias("transactions"),
            F.sum("amount").cast(VOLUME_TYPE).alias("volume"),
            F.sum("fee").cast(VOLUME_TYPE).alias("fees"),
            _alerts().alias("alerts"),
        )
    )


def alert_rate_by_day_and_type(silver: DataFrame) -> DataFrame:
    """Alert rate per event day and payment type over the whole history."""
    return (
        silver.where(F.col("event_ts").isNotNull())
        .groupBy(event_date("event_ts").alias("event_date"), "transaction_type")
        .agg(_count_rows().alias("transactions"), _alerts().alias("alerts"))
        .withColumn("alert_pct", percentage("alerts", "transactions"))
    )


def fee_revenue_by_month(silver: DataFrame) -> DataFrame:
    """Fee revenue, transactions and volume per event month and payment type."""
    return (
        silver.where(F.col("event_ts").isNotNull())
        .groupBy(year_month("event_ts").alias("event_month"), "transaction_type")
        .agg(
            F.sum("fee").cast(VOLUME_TYPE).alias("fee_total"),
            _count_rows().alias("transactions"),
            F.sum("amount").cast(VOLUME_TYPE).alias("volume"),
        )
    )


def top_customers_by_volume(silver: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the largest volume; ties go to the smaller id."""
    per_customer = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("amount").cast(VOLUME_TYPE).alias("volume"),
            _count_rows().alias("transactions"),
        )
        .where(F.col("volume").isNotNull())
    )
    top = per_customer.orderBy(F.col("volume").desc(), F.col("customer_id").asc()).limit(k)
    # Numbering k rows: the window runs on the top-k result only.
    rank = F.row_number().over(
        Window.orderBy(F.col("volume").desc(), F.col("customer_id").asc())
    )
    return top.select(rank.cast("int").alias("rank"), "customer_id", "volume", "transactions")


def volume_rollup_type_category(silver: DataFrame) -> DataFrame:
    """Transactions and volume per type and category, with type subtotals and
    a grand total.  NULL type or category values stay groups of their own,
    told apart from subtotal rows by the ``level`` column."""
    rolled = silver.rollup("transaction_type", "transaction_category").agg(
        _count_rows().alias("transactions"),
        F.sum("amount").cast(VOLUME_TYPE).alias("volume"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "type_category")
        .when(F.col("_gid") == 1, "type")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("level"),
        "transaction_type",
        "transaction_category",
        "transactions",
        "volume",
    )


def status_pivot_daily(silver: DataFrame) -> DataFrame:
    """Per event day, one count column per status and one for all others."""
    day = event_date("event_ts").alias("event_date")
    counts = [
        F.count_if(F.col("status").eqNullSafe(F.lit(s))).alias(s) for s in PIVOT_STATUSES
    ]
    known = F.col("status").isin(*PIVOT_STATUSES)
    other = F.count_if(F.coalesce(~known, F.lit(True))).alias("other")
    return silver.where(F.col("event_ts").isNotNull()).groupBy(day).agg(*counts, other)


QUARTERS = {"p25": 1, "p50": 2, "p75": 3}


def quartiles_by_type(silver: DataFrame, step: int = 1) -> DataFrame:
    """Exact minimum, quartiles and maximum of the amount per payment type.

    A quartile q is the smallest amount v with at least q x n amounts <= v.
    The selection runs in two levels, so no task orders a whole type:

    1. amounts are counted per type and range of ``step`` currency units,
       and a running count over those ranges (one row per range) finds the
       range holding each quartile's rank;
    2. only the distinct amounts inside those ranges are counted and ordered,
       starting from the count of all amounts below the range.
    """
    # A NULL type is a group of its own: key the joins on text plus a flag.
    rows = silver.where(F.col("amount").isNotNull()).select(
        F.coalesce(F.col("transaction_type"), F.lit("")).alias("_type"),
        F.col("transaction_type").isNull().alias("_type_null"),
        "amount", F.floor(F.col("amount") / step).alias("_range"))
    ranges = rows.groupBy("_type", "_type_null", "_range").agg(_count_rows().alias("_n"))
    by_type = Window.partitionBy("_type", "_type_null")
    upto = Window.partitionBy("_type", "_type_null").orderBy("_range").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cumulative = ranges.select(
        "_type", "_type_null", "_range",
        (F.sum("_n").over(upto) - F.col("_n")).alias("_below"),
        F.sum("_n").over(upto).alias("_through"),
        F.sum("_n").over(by_type).alias("_total"),
    )
    # The range of quartile k (k quarters) is the first whose running count
    # reaches k/4 of the total; integers keep the test exact.
    targets = None
    for name, k in QUARTERS.items():
        hit = cumulative.where(
            (F.col("_through") * 4 >= F.col("_total") * k) & (F.col("_below") * 4 < F.col("_total") * k)
        ).select("_type", "_type_null", "_range", "_below", "_total", F.lit(name).alias("_q"),
                 F.lit(k).alias("_k"))
        targets = hit if targets is None else targets.unionByName(hit)
    wanted = targets.select("_type", "_type_null", "_range").distinct()
    inside = rows.join(wanted, ["_type", "_type_null", "_range"], "left_semi").groupBy(
        "_type", "_type_null", "_range", "amount").agg(_count_rows().alias("_n"))
    within = Window.partitionBy("_type", "_type_null", "_range").orderBy("amount").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = inside.select("_type", "_type_null", "_range", "amount",
                            F.sum("_n").over(within).alias("_cum"))
    picked = running.join(targets, ["_type", "_type_null", "_range"]).where(
        (F.col("_below") + F.col("_cum")) * 4 >= F.col("_total") * F.col("_k")
    ).groupBy("_type", "_type_null").pivot("_q", list(QUARTERS)).agg(F.min("amount"))
    extremes = rows.groupBy("_type", "_type_null").agg(
        _count_rows().alias("n"), F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"))
    return extremes.join(picked, ["_type", "_type_null"]).select(
        F.when(~F.col("_type_null"), F.col("_type")).alias("transaction_type"),
        "n", "min_amount", *QUARTERS, "max_amount")


def sales_by_product(sales: DataFrame) -> DataFrame:
    """Per product: sales with a sale id, total revenue (returns included) and
    the latest sale date."""
    return sales.groupBy("product_id").agg(
        F.count("sale_id").alias("sales"),
        F.sum("amount").cast(VOLUME_TYPE).alias("revenue"),
        F.max("sale_date").alias("last_sale_date"),
    )


def daily_status_volume(
    fact: DataFrame, calendar: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Transactions, alerts and volume per calendar date and status label,
    reached through the fact's date and status keys.

    The fact is reduced to one row per key pair before it meets the
    dimensions, which are then joined on their keys.
    """
    per_key = (
        fact.where(F.col("date_key").isNotNull() & F.col("status_key").isNotNull())
        .groupBy("date_key", "status_key")
        .agg(
            _count_rows().alias("transactions"),
            _alerts().alias("alerts"),
            F.sum("amount").alias("volume"),
        )
    )
    joined = per_key.join(
        calendar.where(F.col("date_key").isNotNull()).select("date_key", "calendar_date"),
        "date_key",
    ).join(
        statuses.where(F.col("status_key").isNotNull()).select("status_key", "status_label"),
        "status_key",
    )
    return joined.groupBy("calendar_date", "status_label").agg(
        F.sum("transactions").cast("long").alias("transactions"),
        F.sum("alerts").cast("long").alias("alerts"),
        F.sum("volume").cast(VOLUME_TYPE).alias("volume"),
    )


def customer_risk_profile(scored: DataFrame) -> DataFrame:
    """Per customer: transactions, hits of each fraud rule, alerts, the share
    of transactions flagged, and the times of the first and last alert.

    ``scored`` holds rule results per row (``risk_rule_hits``); rows without a
    customer id are left out.  One grouped aggregate with map-side partial
    sums, so a customer with many rows costs one partial row per task.
    """
    flagged_ts = F.when(F.col("is_suspicious"), F.col("event_ts"))
    return (
        scored.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            _count_rows().alias("transactions"),
            F.count_if(F.col("velocity_hit")).alias("velocity_hits"),
            F.count_if(F.col("spike_hit")).alias("spike_hits"),
            F.count_if(F.col("ceiling_hit")).alias("ceiling_hits"),
            _alerts().alias("alerts"),
            F.min(flagged_ts).alias("first_alert_ts"),
            F.max(flagged_ts).alias("last_alert_ts"),
        )
        .withColumn("alert_pct", percentage("alerts", "transactions"))
    )


def open_payments(silver: DataFrame, status: str = "pending", overdue_days: int = 30) -> DataFrame:
    """Per delivery day: payments open then, their amount, those opened and settled that day, and those overdue.

    An event's state is that of its latest delivery so far.  Each stretch of days between two deliveries is
    one change up and one down, so an event costs the same however long it stays open.
    """
    rows = silver.groupBy("event_id", "batch_date").agg(F.any_value("status").alias("status"), F.any_value("amount").alias("amount"))
    deliveries = Window.partitionBy("event_id").orderBy("batch_date")
    is_open = F.coalesce(F.col("status") == status, F.lit(False))
    states = rows.select("event_id", "batch_date", "amount", is_open.alias("open")).withColumns({
        "was_open": F.coalesce(F.lag("open").over(deliveries), F.lit(False)), "until": F.lead("batch_date").over(deliveries),
        "first": F.min("batch_date").over(deliveries)})
    late = F.greatest("batch_date", F.date_add("first", overdue_days + 1))
    names = ["open_events", "amounts", "open_amount", "opened", "settled", "overdue"]

    def change(day: Column, sign: int, **values: Column) -> Column:
        zero = {"open_amount": F.lit(0).cast("decimal(15,2)")}
        return F.struct(day.alias("day"), *[(values[n] * sign if n in values else zero.get(n, F.lit(0))).alias(n) for n in names])

    one, flag = F.lit(1), lambda c: c.cast("int")
    held = {"open_events": one, "amounts": flag(F.col("amount").isNotNull()), "open_amount": F.coalesce("amount", F.lit(0))}
    changes = F.array(
        F.when(F.col("open"), change(F.col("batch_date"), 1, **held)), F.when(F.col("open"), change(F.col("until"), -1, **held)),
        F.when(F.col("open") & F.coalesce(late < F.col("until"), F.lit(True)), change(late, 1, overdue=one)),
        F.when(F.col("open") & (late < F.col("until")), change(F.col("until"), -1, overdue=one)),
        # every delivery day has its row
        change(F.col("batch_date"), 1, opened=flag(F.col("open") & ~F.col("was_open")), settled=flag(~F.col("open") & F.col("was_open"))))
    by_day = states.select(F.explode(changes).alias("c")).where("c.day is not null").groupBy("c.day").agg(*[F.sum(f"c.{n}").alias(n) for n in names])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row for each day
    totals = by_day.select("day", "opened", "settled", *[
        F.sum(n).over(so_far).alias(n) for n in ("open_events", "amounts", "open_amount", "overdue")])
    days = silver.select(F.col("batch_date").alias("day")).distinct()
    return totals.join(days, "day").select(
        F.col("day").alias("batch_date"), "open_events", F.when(F.col("amounts") > 0, F.col("open_amount")).cast(VOLUME_TYPE).alias("open_amount"),
        "opened", "settled", "overdue")
