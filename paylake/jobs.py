"""Runnable jobs over a folder of input tables.

Each job takes a session and the folder holding the input tables
(``raw_transactions.parquet``, ``customer_master.parquet``,
``product_sales.parquet``, ``fraud_cases.parquet``) and returns its result as a DataFrame.  Jobs that
write tables put them in a new folder below the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage, and return
the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from paylake.operators import quality
from paylake.operators import risk
from paylake.operators.risk import rule_hits, score_history
from paylake.plans import approx, batch_profile, churn, customers, device_changes, fraud_outcomes, fraud_rings as rings, gold, loads, models, reports, training_set, versions
from paylake.plans.bronze import bronze
from paylake.plans.silver import refine, typed
from paylake.schemas import RAW, SILVER_COLUMNS
from paylake.session import ensure_checkpoint_dir, work_folder
from paylake.sources import csv as csv_io
from paylake.sources.raw import read_raw, write_raw
from paylake.sources.tables import materialize, replace_partitions

PARTITION = "batch_date"


# ---------------------------------------------------------------- inputs


def raw_table(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/raw_transactions.parquet")


def customer_table(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/customer_master.parquet")


def sales_table(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/product_sales.parquet")


def cases_table(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/fraud_cases.parquet")


def bronze_rows(spark: SparkSession, tables: str) -> DataFrame:
    return bronze(raw_table(spark, tables))


def silver_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows computed in memory, risk scores included."""
    return refine(bronze_rows(spark, tables))


def typed_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Silver values without risk scores, for reports that do not need them."""
    return typed(bronze_rows(spark, tables))


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = work_folder(spark, name)
    materialize(df, path)
    return spark.read.parquet(path)


# ------------------------------------------------------------- risk scores


def prior_average_amount(spark: SparkSession, tables: str) -> DataFrame:
    scored = score_history(typed_rows(spark, tables))
    return scored.select("event_id", PARTITION, "customer_id", "event_ts", "amount",
                         "prior_avg_amount")


def pix_velocity_count(spark: SparkSession, tables: str) -> DataFrame:
    scored = score_history(typed_rows(spark, tables))
    return scored.select("event_id", PARTITION, "customer_id", "event_ts",
                         "transaction_type", "velocity_count")


def risk_rule_hits(spark: SparkSession, tables: str) -> DataFrame:
    hits = rule_hits(score_history(typed_rows(spark, tables)))
    return hits.select("event_id", PARTITION, "customer_id", "amount", "prior_avg_amount",
                       "velocity_count", "velocity_hit", "spike_hit", "ceiling_hit",
                       "is_suspicious")


def customer_risk_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Rule hits and alerts per customer, with the same-batch history scope."""
    return reports.customer_risk_profile(rule_hits(score_history(typed_rows(spark, tables))))


def fraud_rule_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """How many alerts of each rule were real fraud, and how much fraud each caught, by month."""
    hits = rule_hits(score_history(typed_rows(spark, tables)))
    return fraud_outcomes.rule_outcomes(hits, cases_table(spark, tables))


def backtest_risk_limits(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts raised and confirmed frauds caught over the whole history under other rule limits."""
    return fraud_outcomes.backtest_limits(score_history(typed_rows(spark, tables)), cases_table(spark, tables))


def fraud_rings(spark: SparkSession, tables: str) -> DataFrame:
    """Customers whose confirmed frauds are connected through shared device addresses."""
    return rings.fraud_rings(typed_rows(spark, tables), cases_table(spark, tables))


def fraud_training_set(spark: SparkSession, tables: str) -> DataFrame:
    """Writes and returns every investigated payment with its outcome and what was known at its delivery."""
    events = _written(spark, training_set.disputed_events(typed_rows(spark, tables), cases_table(spark, tables)), "disputed-events")
    return _written(spark, training_set.training_set(events), "training-set")


def score_full_history(spark: SparkSession, tables: str) -> DataFrame:
    return risk.score_full_history(typed_rows(spark, tables)).select(
        "event_id", PARTITION, "customer_id", "event_ts", "amount", "prior_avg_amount",
        "velocity_count", "is_suspicious")


# ----------------------------------------------------------------- loads


def refine_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Writes bronze and then silver for every batch date; returns silver."""
    work = work_folder(spark, "silver")
    paths = loads.lake_paths(work)
    dates = replace_partitions(bronze_rows(spark, tables), paths["bronze"], gathered=True)
    loads.load_silver(spark, paths["bronze"], paths["silver"], dates)
    return spark.read.parquet(paths["silver"])


def backfill_dates(spark: SparkSession, tables: str, first=None, last=None) -> DataFrame:
    work = work_folder(spark, "backfill")
    loads.backfill(spark, bronze_rows(spark, tables), work, first, last)
    return spark.read.parquet(work)


def _all_dates(df: DataFrame) -> list:
    return sorted(r[0] for r in df.select(PARTITION).distinct().collect())


def rerun_replace_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Loads every batch date, then loads every date again; returns silver."""
    work = work_folder(spark, "rerun")
    silver = silver_rows(spark, tables)
    dates = _all_dates(raw_table(spark, tables))
    loads.replace_silver(silver, work, dates, gathered=True)
    loads.replace_silver(silver, work, dates, gathered=True)
    return spark.read.parquet(work)


def append_silver_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Appends every batch twice, as the original daily job does."""
    work = work_folder(spark, "append")
    silver = silver_rows(spark, tables)
    loads.append_silver(silver, work, gathered=True)
    loads.append_silver(silver, work, gathered=True)
    return spark.read.parquet(work)


def merge_silver_by_event(spark: SparkSession, tables: str) -> DataFrame:
    """Merges the batches into a silver table keyed by event: the earlier half
    of the dates, then the rest, then the earliest date again (a no-op)."""
    ensure_checkpoint_dir(spark)
    work = work_folder(spark, "merge")
    rows, day = bronze_rows(spark, tables), F.col(PARTITION)
    dates = _all_dates(raw_table(spark, tables))
    if dates:
        middle = F.lit(dates[len(dates) // 2])
        for batches in (day < middle, day >= middle, day == F.lit(dates[0])):
            loads.merge_by_event(spark, work, loads.refine_first_copies(rows.where(batches)))
    return spark.read.parquet(work)


def dedup_events(spark: SparkSession, tables: str) -> DataFrame:
    return _written(spark, quality.latest_delivery(bronze_rows(spark, tables)), "dedup")


def raw_json_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    work = work_folder(spark, "raw")
    raw = raw_table(spark, tables).select(*RAW.fieldNames())
    write_raw(raw, work, gathered=True)
    return read_raw(spark, work)


def customer_master_csv_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    work = work_folder(spark, "register")
    csv_io.write_customers(customer_table(spark, tables), work)
    return csv_io.read_customers(spark, work)


# ------------------------------------------------------------------ gold


def _gold(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """Builds the four gold tables from in-memory silver and reads them back."""
    work = work_folder(spark, "lake")
    silver_path = f"{work}/silver"
    replace_partitions(silver_rows(spark, tables), silver_path, gathered=True)
    paths = loads.build_gold(spark, silver_path, f"{work}/gold")
    return {name: spark.read.parquet(p) for name, p in paths.items()}


def build_fact_transactions(spark: SparkSession, tables: str) -> DataFrame:
    return _written(spark, gold.fact_transactions(silver_rows(spark, tables)), "fact")


def build_dim_date(spark: SparkSession, tables: str) -> DataFrame:
    table = _written(spark, gold.dim_date(typed_rows(spark, tables)), "dim_date")
    return table.orderBy(F.col("date_key").asc_nulls_last())


def build_dim_status(spark: SparkSession, tables: str) -> DataFrame:
    return _written(spark, gold.dim_status(typed_rows(spark, tables)), "dim_status")


def build_dim_users(spark: SparkSession, tables: str) -> DataFrame:
    return _written(spark, gold.dim_users(typed_rows(spark, tables)), "dim_users")


def build_dim_devices(spark: SparkSession, tables: str) -> DataFrame:
    return _written(spark, gold.dim_devices(typed_rows(spark, tables)), "dim_devices")


def check_star_integrity(spark: SparkSession, tables: str) -> DataFrame:
    g = _gold(spark, tables)
    checks = quality.star_integrity(g["fact_transactions"], g)
    return _written(spark, checks, "integrity")


def gold_daily_status_volume(spark: SparkSession, tables: str) -> DataFrame:
    g = _gold(spark, tables)
    return reports.daily_status_volume(g["fact_transactions"], g["dim_date"], g["dim_status"])


def export_gold_csv(spark: SparkSession, tables: str) -> DataFrame:
    g = _gold(spark, tables)
    out = work_folder(spark, "export")
    rows = []
    for name, df in g.items():
        csv_io.export_csv(df, f"{out}/{name}")
        rows.append((name, df.count()))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def reconcile_layer_counts(spark: SparkSession, tables: str) -> DataFrame:
    work = work_folder(spark, "layers")
    paths = loads.lake_paths(work)
    raw = raw_table(spark, tables)
    replace_partitions(bronze(raw), paths["bronze"], gathered=True)
    bronze_written = spark.read.parquet(paths["bronze"])
    replace_partitions(refine(bronze_written), paths["silver"], gathered=True)
    silver_written = spark.read.parquet(paths["silver"])
    fact = gold.fact_transactions(silver_written)
    counts = quality.layer_counts(raw, bronze_written, silver_written, fact)
    counts = _written(spark, counts, "layer_counts")
    quality.assert_balanced(counts)
    return counts


def compare_silver_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Compares silver, as stored, with a version that scores over the whole history instead of one batch."""
    work = work_folder(spark, "versions")
    replace_partitions(silver_rows(spark, tables), f"{work}/old", gathered=True)
    replace_partitions(risk.score_full_history(typed_rows(spark, tables)).select(*SILVER_COLUMNS), f"{work}/new")
    old, new = (spark.read.parquet(f"{work}/{name}").select(*SILVER_COLUMNS) for name in ("old", "new"))
    return versions.compare_versions(old, new)


# --------------------------------------------------------------- reports


def cohort_report(spark: SparkSession, tables: str) -> DataFrame:
    """Active customers and volume per signup cohort, in one pass over silver."""
    return reports.cohort_report_from_silver(typed_rows(spark, tables))


def _unscored(rows: DataFrame) -> DataFrame:
    """Typed rows with NULL score columns, for fact columns a report ignores."""
    return rows.withColumn("prior_avg_amount", F.lit(None).cast("decimal(19,6)")).withColumn(
        "is_suspicious", F.lit(None).cast("boolean"))


def cohort_activity_matrix(spark: SparkSession, tables: str) -> DataFrame:
    rows = typed_rows(spark, tables)
    return reports.cohort_activity_matrix(gold.fact_transactions(_unscored(rows)),
                                          gold.dim_users(rows))


def _newest_batches_fact(spark: SparkSession, tables: str, n: int) -> DataFrame:
    """Fact rows of the hours that hold the n newest rows, ties at the edge included.

    Rows are counted by hour to find the hour that completes n; only batches with
    rows since then are scored, since a score depends on the row's own batch alone.
    The hour stays text all the way, so no time zone can shift it.
    """
    rows = bronze_rows(spark, tables)
    unscored = typed(rows)
    hour = F.substring(F.col("event_ts").cast("string"), 1, 13)
    by_hour = unscored.groupBy(hour.alias("hour")).agg(F.count("*").alias("n")).where("hour is not null")
    so_far = F.sum("n").over(Window.orderBy(F.desc("hour")))
    edge = by_hour.withColumn("so_far", so_far).where(F.col("so_far") >= n).agg(F.max("hour")).first()[0]
    if edge is None:
        return gold.fact_transactions(refine(rows))
    dates = [r[0] for r in unscored.where(hour >= edge).select(PARTITION).distinct().collect()]
    recent = rows.where(F.col(PARTITION).isin([F.lit(d) for d in dates]))
    return gold.fact_transactions(refine(recent)).where(hour >= edge)


def risk_report(spark: SparkSession, tables: str, n: int = 25000) -> DataFrame:
    return reports.risk_report(_newest_batches_fact(spark, tables, n), n)


def latest_transactions(spark: SparkSession, tables: str, n: int = 25000) -> DataFrame:
    return reports.latest_transactions(_newest_batches_fact(spark, tables, n), n)


def daily_kpis(spark: SparkSession, tables: str) -> DataFrame:
    return reports.daily_kpis(silver_rows(spark, tables))


def customer_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    return reports.customer_daily_summary(silver_rows(spark, tables))


def alert_rate_by_day_and_type(spark: SparkSession, tables: str) -> DataFrame:
    return reports.alert_rate_by_day_and_type(silver_rows(spark, tables))


def fee_revenue_by_month(spark: SparkSession, tables: str) -> DataFrame:
    return reports.fee_revenue_by_month(typed_rows(spark, tables))


def top_customers_by_volume(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    return reports.top_customers_by_volume(typed_rows(spark, tables), k)


def volume_rollup_type_category(spark: SparkSession, tables: str) -> DataFrame:
    return reports.volume_rollup_type_category(typed_rows(spark, tables))


def amount_quartiles_by_type(spark: SparkSession, tables: str) -> DataFrame:
    return reports.quartiles_by_type(typed_rows(spark, tables))


def open_payments_by_day(spark: SparkSession, tables: str) -> DataFrame:
    return reports.open_payments(typed_rows(spark, tables))


def status_pivot_daily(spark: SparkSession, tables: str) -> DataFrame:
    return reports.status_pivot_daily(typed_rows(spark, tables))


def sales_by_product(spark: SparkSession, tables: str) -> DataFrame:
    return _written(spark, reports.sales_by_product(sales_table(spark, tables)), "sales")


# ---------------------------------------------------- customers and quality


def customer_lifecycle(spark: SparkSession, tables: str) -> DataFrame:
    rows = typed_rows(spark, tables)
    return customers.lifecycle(rows, gold.dim_users(rows))


def customer_rolling_7day_volume(spark: SparkSession, tables: str) -> DataFrame:
    return customers.rolling_volume(typed_rows(spark, tables), 7)


def amount_zscore_outliers(spark: SparkSession, tables: str) -> DataFrame:
    return customers.zscore_outliers(typed_rows(spark, tables))


def first_seen_device_rows(spark: SparkSession, tables: str) -> DataFrame:
    return customers.first_seen_devices(typed_rows(spark, tables))


def device_change_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Transactions from another operating system than the one mostly used in the 30 days before."""
    return device_changes.device_changes(typed_rows(spark, tables))


def attach_customer_attributes(spark: SparkSession, tables: str) -> DataFrame:
    return customers.attach_customers(raw_table(spark, tables), customer_table(spark, tables))


def unknown_customers(spark: SparkSession, tables: str) -> DataFrame:
    return customers.unknown_customers(raw_table(spark, tables), customer_table(spark, tables))


def inactive_customers(spark: SparkSession, tables: str) -> DataFrame:
    return customers.inactive_customers(raw_table(spark, tables), customer_table(spark, tables))


def customer_attribute_drift(spark: SparkSession, tables: str) -> DataFrame:
    return customers.attribute_drift(raw_table(spark, tables), customer_table(spark, tables))


def shared_device_ips(spark: SparkSession, tables: str, min_customers: int = 3) -> DataFrame:
    return customers.shared_addresses(raw_table(spark, tables), min_customers)


def pix_bursts(spark: SparkSession, tables: str) -> DataFrame:
    return customers.pix_bursts(typed_rows(spark, tables))


def cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    return customers.retention(typed_rows(spark, tables), customer_table(spark, tables))


def monthly_churn(spark: SparkSession, tables: str) -> DataFrame:
    return customers.monthly_churn(typed_rows(spark, tables))


def masked_customer_directory(spark: SparkSession, tables: str) -> DataFrame:
    return _written(spark, customers.masked_directory(customer_table(spark, tables)), "directory")


def scd2_customer_history(spark: SparkSession, tables: str) -> DataFrame:
    return _written(spark, customers.scd2_history(typed_rows(spark, tables)), "history")


def transaction_id_collisions(spark: SparkSession, tables: str) -> DataFrame:
    return quality.transaction_id_collisions(raw_table(spark, tables))


def duplicate_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return quality.duplicate_deliveries(raw_table(spark, tables))


def late_arrivals_by_batch(spark: SparkSession, tables: str) -> DataFrame:
    return quality.late_arrivals(raw_table(spark, tables))


def profile_batch_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivery and raw field: how well it is filled, and how many values are new."""
    return batch_profile.profile_fields(raw_table(spark, tables))


def validate_customer_master(spark: SparkSession, tables: str) -> DataFrame:
    return _written(spark, quality.validate_register(customer_table(spark, tables)), "issues")


def split_invalid_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Writes valid silver rows and the quarantine; returns the quarantine."""
    work = work_folder(spark, "split")
    rows = bronze_rows(spark, tables)
    valid, quarantine = quality.split_invalid(rows)
    silver = refine(rows)
    replace_partitions(
        silver.where(F.col("event_ts").isNotNull() & F.col("amount").isNotNull()),
        f"{work}/silver")
    replace_partitions(quarantine, f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine").select(*quarantine.columns)


# ------------------------------------------------------ approximate reports


def approx_active_customers_by_cohort(spark: SparkSession, tables: str) -> DataFrame:
    return approx.approx_active_by_cohort(typed_rows(spark, tables))


def approx_amount_quantiles_by_type(spark: SparkSession, tables: str) -> DataFrame:
    return approx.approx_quartiles_by_type(typed_rows(spark, tables))


def approx_top_customers(spark: SparkSession, tables: str) -> DataFrame:
    return approx.heavy_customers(raw_table(spark, tables))


def approx_distinct_ips_daily(spark: SparkSession, tables: str) -> DataFrame:
    return approx.approx_distinct_ips_daily(raw_table(spark, tables))


def sample_transactions_by_day(spark: SparkSession, tables: str, fraction: float = 0.01,
                               seed: int = 7) -> DataFrame:
    work = work_folder(spark, "sample")
    replace_partitions(approx.sample_by_day(raw_table(spark, tables), fraction, seed), work)
    return spark.read.parquet(work).select("event_id", PARTITION, "customer_id",
                                           "transaction_amount")


# ------------------------------------------------------------- models


def fraud_score_model(spark: SparkSession, tables: str) -> DataFrame:
    """Trains on silver and returns every scored transaction."""
    silver = _written(spark, silver_rows(spark, tables), "model_silver")
    model = models.train_fraud_model(silver, work_folder(spark, "fraud-model"))
    return model.score(silver)


def fraud_model_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Trains the fraud model on the earlier dates and reports, per batch date,
    its ranking quality and whether the date was held out of training."""
    silver = _written(spark, silver_rows(spark, tables), "metrics_silver")
    model = models.train_fraud_model(silver, work_folder(spark, "fraud-model"))
    quality = models.ranking_quality_by_date(model.score(silver))
    return quality.withColumn("held_out", F.col("batch_date") > F.lit(model.split_date_value()))


def customer_spend_segments(spark: SparkSession, tables: str, k: int = 4) -> DataFrame:
    silver = _written(spark, typed_rows(spark, tables), "segment_silver")
    return models.spend_segments(silver, k)


def churn_risk_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each customer was to stop transacting in the last 30 days, from what was known before them."""
    first, last = raw_table(spark, tables).agg(F.min(PARTITION), F.max(PARTITION)).first()
    return churn.churn_risk(typed_rows(spark, tables), first, last, work_folder(spark, "churn-model"))
