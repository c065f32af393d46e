"""Customer analytics over silver rows and the customer register.

Each report first reduces transactions to one row per customer (or per
customer and day), with a map-side partial aggregate that absorbs a customer
holding many rows; joins with the register and per-customer windows then run
on those reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions import epoch_seconds, event_date, parse_signup, year_month

VOLUME_TYPE = "decimal(25,2)"


def lifecycle(silver: DataFrame, users: DataFrame) -> DataFrame:
    """First and last transaction, active days, transactions, and days from
    signup to the first transaction, per customer with a known time."""
    per_customer = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count_distinct(F.to_date("event_ts")).alias("active_days"),
            F.count(F.lit(1)).alias("transactions"),
        )
        .where(F.col("first_ts").isNotNull())
    )
    signup = users.where(F.col("customer_id").isNotNull()).select("customer_id", "signup_date")
    joined = per_customer.join(signup, "customer_id", "left")
    return joined.select(
        "customer_id",
        "first_ts",
        "last_ts",
        "active_days",
        "transactions",
        "signup_date",
        F.datediff(F.to_date("first_ts"), F.col("signup_date")).cast("int").alias("days_to_first"),
    )


def rolling_volume(silver: DataFrame, days: int = 7) -> DataFrame:
    """Per customer and active day, volume and transactions over that day and
    the ``days - 1`` days before it, across batches.

    Rows are first summed per customer and day; the range window then runs
    over at most one row per active day of a customer.
    """
    daily = (
        silver.where(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("customer_id", event_date("event_ts").alias("event_date"))
        .agg(F.sum("amount").alias("_vol"), F.count(F.lit(1)).alias("_n"))
    )
    day_no = F.datediff(F.col("event_date"), F.lit("1970-01-01").cast("date"))
    span = Window.partitionBy("customer_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(
        "customer_id",
        "event_date",
        F.sum("_vol").over(span).cast(VOLUME_TYPE).alias(f"volume_{days}d"),
        F.sum("_n").over(span).cast("long").alias(f"transactions_{days}d"),
    )


def zscore_outliers(silver: DataFrame, threshold: float = 3.0, spread: int = 16) -> DataFrame:
    """Transactions more than ``threshold`` population standard deviations from
    their customer's mean amount over the whole history.

    Only customers whose least or greatest amount is an outlier are joined back.
    Each has ``spread`` copies of its statistics, so that the rows of a customer
    with very many are dealt to as many tasks.
    """
    rows = silver.where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull())
    x = F.col("amount").cast("double")
    stats = rows.groupBy("customer_id").agg(
        F.avg(x).alias("mean_amount"), F.stddev_pop(x).alias("std_amount"),
        F.min(x).alias("_least"), F.max(x).alias("_most"),
    ).where(F.col("std_amount") > 0)
    limit = F.lit(threshold) * F.col("std_amount")
    stats = stats.where(
        (F.abs(F.col("_most") - F.col("mean_amount")) > limit)
        | (F.abs(F.col("_least") - F.col("mean_amount")) > limit)
    ).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    part = F.pmod(F.xxhash64("event_id", "batch_date"), F.lit(spread)).cast("int")
    joined = rows.select(
        "event_id", "batch_date", "customer_id", "amount", part.alias("_part")
    ).join(stats, ["customer_id", "_part"])
    dev = F.col("amount").cast("double") - F.col("mean_amount")
    return joined.where(F.abs(dev) > limit).select(
        "event_id",
        "batch_date",
        "customer_id",
        "amount",
        "mean_amount",
        "std_amount",
        (dev / F.col("std_amount")).alias("z"),
    )


def first_seen_devices(silver: DataFrame) -> DataFrame:
    """Rows made from an address the customer had not used before.

    Rows are ordered by time, event id and batch date across all batches; of
    identical repeated rows only the first can qualify.  Each (customer,
    address) pair yields its earliest row, found by a grouped minimum, and the
    customer's first row by a second grouped minimum over those, so no task
    sorts a whole customer.
    """
    rows = silver.where(
        F.col("customer_id").isNotNull()
        & F.col("device_ip_address").isNotNull()
        & F.col("event_ts").isNotNull()
    )
    first = rows.groupBy("customer_id", "device_ip_address").agg(
        F.min(F.struct("event_ts", "event_id", "batch_date")).alias("_first")
    )
    customer_first = first.groupBy("customer_id").agg(F.min("_first").alias("_customer_first"))
    return first.join(customer_first, "customer_id").select(
        F.col("_first.event_id").alias("event_id"),
        F.col("_first.batch_date").alias("batch_date"),
        "customer_id",
        "device_ip_address",
        F.col("_first.event_ts").alias("event_ts"),
        (F.col("_first") == F.col("_customer_first")).alias("first_of_customer"),
    )


def attach_customers(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Every raw row with the register's name, tax id and signup date of its
    customer, matched by exact id text; NULL when there is no match."""
    master = customers.select(
        F.col("customer_id").alias("_cid"),
        F.col("full_name").alias("master_full_name"),
        F.col("document_cpf").alias("master_document_cpf"),
        F.col("signup_date").alias("master_signup_date"),
    )
    rows = raw.select("event_id", "batch_date", F.col("customer.customer_id").alias("customer_id"))
    return rows.join(master, rows["customer_id"] == master["_cid"], "left").select(
        "event_id",
        "batch_date",
        "customer_id",
        "master_full_name",
        "master_document_cpf",
        "master_signup_date",
    )


def unknown_customers(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids of transactions with no register row of exactly that text."""
    seen = (
        raw.select(F.col("customer.customer_id").alias("customer_id"), "batch_date")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
        )
    )
    return seen.join(customers.select("customer_id"), "customer_id", "left_anti")


def inactive_customers(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Register customers whose id occurs in no transaction."""
    active = raw.select(F.col("customer.customer_id").alias("customer_id")).where(
        F.col("customer_id").isNotNull()
    ).distinct()
    return customers.join(active, "customer_id", "left_anti").select(
        "customer_id", "signup_date"
    )


def attribute_drift(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer in both, raw rows whose name, tax id or signup text differs
    from the register's, compared as exact text with NULL equal to NULL.

    Raw rows are first counted per distinct attribute combination, so the join
    with the register sees one row per combination, not per transaction.
    """
    combos = (
        raw.select(
            F.col("customer.customer_id").alias("customer_id"),
            F.col("customer.full_name").alias("name"),
            F.col("customer.document_cpf").alias("doc"),
            F.col("customer.signup_date").alias("signup"),
        )
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "name", "doc", "signup")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = combos.join(customers, "customer_id")

    def mismatched(a: str, b: str):
        return F.sum(F.when(~F.col(a).eqNullSafe(F.col(b)), F.col("_n")).otherwise(0))

    per_customer = joined.groupBy("customer_id").agg(
        F.sum("_n").cast("long").alias("rows"),
        mismatched("name", "full_name").cast("long").alias("name_mismatch_rows"),
        mismatched("doc", "document_cpf").cast("long").alias("document_mismatch_rows"),
        mismatched("signup", "signup_date").cast("long").alias("signup_mismatch_rows"),
    )
    return per_customer.where(
        (F.col("name_mismatch_rows") + F.col("document_mismatch_rows")
         + F.col("signup_mismatch_rows")) > 0
    )


def shared_addresses(raw: DataFrame, min_customers: int = 3) -> DataFrame:
    """IP addresses used by at least ``min_customers`` distinct customers."""
    rows = raw.select(
        F.col("device_info.ip_address").alias("ip_address"),
        F.col("customer.customer_id").alias("customer_id"),
        "batch_date",
    ).where(F.col("ip_address").isNotNull())
    return rows.groupBy("ip_address").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("transactions"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
    ).where(F.col("customers") >= min_customers)


def retention(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each signup cohort's register customers active per month."""
    register = customers.select(
        "customer_id", year_month(parse_signup("signup_date")).alias("cohort_month")
    ).where(F.col("cohort_month").isNotNull())
    sizes = register.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        silver.where(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull())
        .select("customer_id", year_month("event_ts").alias("activity_month"))
        .distinct()
    )
    monthly = active.join(register, "customer_id").groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return monthly.join(sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def masked_directory(customers: DataFrame) -> DataFrame:
    """The register with trimmed names, masked tax ids and typed signup dates."""
    from paylake.functions import clean_name, mask_document

    signup = parse_signup("signup_date")
    return customers.select(
        "customer_id",
        clean_name("full_name").alias("customer_name"),
        mask_document("document_cpf").alias("document_masked"),
        signup.alias("signup_date"),
        year_month(signup).alias("cohort_month"),
    )


def scd2_history(silver: DataFrame) -> DataFrame:
    """A version per change of name, masked tax id or signup text.

    Rows are ordered per customer by time, event id and batch date, and a row
    opens a version when any attribute differs from the previous row's (NULL
    equal to NULL).  The comparison runs per customer and hour; the first row
    of an hour is compared with the last row of the customer's previous active
    hour, taken from a small per-hour table.  Versions are then numbered over
    the change points only, so no task holds a whole customer's rows.
    """
    attrs = ("customer_name", "document_masked", "signup_text")
    key = F.struct("event_ts", "event_id", "batch_date")
    rows = silver.where(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "customer_id", F.floor(epoch_seconds("event_ts") / 3600).alias("_hour"), "event_ts", "event_id",
        "batch_date", *attrs,
    )
    hour_last = rows.groupBy("customer_id", "_hour").agg(
        F.max_by(F.struct(*attrs), key).alias("_last")
    )
    prev_hour = hour_last.select(
        "customer_id", "_hour",
        F.lag("_last").over(Window.partitionBy("customer_id").orderBy("_hour")).alias("_prev"),
    )
    in_hour = Window.partitionBy("customer_id", "_hour").orderBy("event_ts", "event_id", "batch_date")
    # event_id is never NULL, so a NULL lag marks the first row of the hour.
    first_in_hour = F.lag("event_id").over(in_hour).isNull()
    changed = None
    for a in attrs:
        prior_value = F.when(first_in_hour, F.col(f"_prev.{a}")).otherwise(F.lag(a).over(in_hour))
        differs = ~F.col(a).eqNullSafe(prior_value)
        changed = differs if changed is None else changed | differs
    opened = F.when(first_in_hour & F.col("_prev").isNull(), F.lit(True)).otherwise(changed)
    starts = (
        rows.join(prev_hour, ["customer_id", "_hour"])
        .withColumn("_open", opened)
        .where(F.col("_open"))
    )
    versions = Window.partitionBy("customer_id").orderBy("event_ts", "event_id", "batch_date")
    return starts.select(
        "customer_id",
        F.row_number().over(versions).cast("long").alias("version_no"),
        *attrs,
        F.col("event_ts").alias("start_date"),
        F.lead("event_ts").over(versions).alias("end_date"),
    ).withColumn("is_current", F.col("end_date").isNull())


def pix_bursts(silver: DataFrame, gap_seconds: int = 600, min_transfers: int = 2) -> DataFrame:
    """Runs of a customer's pix transfers less than ``gap_seconds`` apart.

    Transfers (type exactly ``pix``, with a known time) are ordered per
    customer by time, event id and batch date across batches; a burst starts
    at a transfer more than ``gap_seconds`` after the previous one.  One row
    per burst of at least ``min_transfers`` transfers: its first and last
    time, span, transfers (repeats counting) and volume.  These show how often
    and how far customers come near the velocity limit.

    Gaps are tested per customer and hour; the first transfer of an hour is
    compared with the customer's previous active hour, and a burst running
    past an hour keeps the start carried from a small per-hour table, so no
    task holds a whole customer's transfers.
    """
    sec = epoch_seconds("event_ts")
    rows = silver.where(
        F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull()
        & F.col("transaction_type").eqNullSafe(F.lit("pix"))
    ).select("customer_id", "event_ts", "event_id", "batch_date", "amount",
             sec.alias("_sec"), F.floor(sec / 3600).alias("_hour"))
    in_hour = Window.partitionBy("customer_id", "_hour").orderBy("_sec", "event_id", "batch_date")
    hours = Window.partitionBy("customer_id").orderBy("_hour")
    per_hour = rows.groupBy("customer_id", "_hour").agg(F.max("_sec").alias("_hour_last"))
    per_hour = per_hour.select("customer_id", "_hour",
                               F.lag("_hour_last").over(hours).alias("_prev_hour_last"))
    before = F.coalesce(F.lag("_sec").over(in_hour), F.col("_prev_hour_last"))
    flagged = rows.join(per_hour, ["customer_id", "_hour"]).withColumn(
        "_start", F.when(before.isNull() | (F.col("_sec") - before > gap_seconds), F.col("_sec")))
    # The latest burst start so far in the hour; rows before the hour's first
    # start continue the burst carried from earlier hours.
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = flagged.withColumn("_hour_start", F.max("_start").over(so_far))
    hour_starts = flagged.groupBy("customer_id", "_hour").agg(F.max("_start").alias("_last_start"))
    carried = hour_starts.select(
        "customer_id", "_hour",
        F.max("_last_start").over(hours.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    bursts = flagged.join(carried, ["customer_id", "_hour"]).withColumn(
        "_burst", F.coalesce("_hour_start", "_carried"))
    out = bursts.groupBy("customer_id", "_burst").agg(
        F.min("event_ts").alias("burst_start"),
        F.max("event_ts").alias("burst_end"),
        F.count(F.lit(1)).alias("transfers"),
        F.sum("amount").cast(VOLUME_TYPE).alias("volume"),
    ).where(F.col("transfers") >= min_transfers)
    return out.select(
        "customer_id", "burst_start", "burst_end",
        F.timestamp_diff("SECOND", F.col("burst_start"), F.col("burst_end")).alias("span_seconds"),
        "transfers", "volume",
    )


def monthly_churn(silver: DataFrame) -> DataFrame:
    """Per calendar month: customers active, new, retained, returned and lost, and the churn rate.

    A customer is active in a month with one of its transactions, by event time.  Months without any
    customer have their row too.  Lost are those of the month before who are not active now.
    """
    month = F.trunc("event_ts", "month")
    active = silver.where("customer_id is not null and event_ts is not null").select("customer_id", month.alias("month")).distinct()
    order = Window.partitionBy("customer_id").orderBy("month")
    months = active.withColumns({"before": F.lag("month").over(order), "after": F.lead("month").over(order)})
    follows = F.add_months("before", 1) == F.col("month")
    counts = months.groupBy("month").agg(
        F.count("*").alias("active_customers"), F.count_if(F.col("before").isNull()).alias("new_customers"),
        F.count_if(follows).alias("retained_customers"), F.count_if(~follows).alias("returned_customers"),
        # those not active in the next month are lost there
        F.count_if(F.coalesce(F.col("after") > F.add_months("month", 1), F.lit(True))).alias("leaving"))
    calendar = counts.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    names = ["active_customers", "new_customers", "retained_customers", "returned_customers"]
    whole = calendar.join(counts, "month", "left").fillna(0)
    previous = Window.orderBy("month")  # one row for each month
    lost, base = F.lag("leaving", 1, 0).over(previous), F.lag("active_customers").over(previous)
    return whole.select("month", *names, lost.alias("lost_customers"), base.alias("base")).select(
        F.date_format("month", "yyyy-MM").alias("month"), *names, "lost_customers",
        F.when(F.col("base") > 0, F.col("lost_customers").cast("double") / F.col("base")).alias("churn_rate"))
