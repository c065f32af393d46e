"""Fraud rules over a customer's ordered transactions.

Three rules flag a transaction:

* velocity: more than ``velocity_limit`` pix transfers by the same customer in
  the ``window_seconds`` up to it, both ends included;
* spike: the amount is above ``spike_factor`` times the mean of the customer's
  earlier non-null amounts (the amount itself when there is no history);
* ceiling: the amount is above a fixed ceiling.

Both history measures are windows over a *scope* (by default the customer and
the delivery batch).  One customer can hold a large share of all rows, so a
window partitioned by the scope alone would put that customer in one task.
Instead every scope is cut into fixed time buckets:

* the running sum and count of amounts are taken inside a bucket, and the
  totals of all earlier buckets come first, from a small per-bucket prefix table;
* the trailing pix count needs the last ``window_seconds`` of the previous
  bucket, so pix rows that close to a bucket's end are copied into the next
  bucket as context rows that count for that window only.

Rows without a time come first, in the order of their ids; their buckets are
ranges of the id's first four bytes.  The results are exact, and no task ever
holds more than one scope-bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from paylake.functions import epoch_seconds, type_indicator

AVG_TYPE = "decimal(19,6)"

# Rows without a time have bucket numbers that no real timestamp reaches.
_NO_TIME_BUCKET = -(2**62)

# Earlier than any second that a real timestamp reaches.
_BEFORE_ALL = -(2**62)

# A row of the input, its context copy in the next bucket, and the totals of a bucket's earlier ones.
_OWN, _COPY, _TOTALS = 0, 1, -1


@dataclass(frozen=True)
class RiskRules:
    """Thresholds of the fraud rules."""

    pix_type: str = "pix"
    window_seconds: int = 600
    velocity_limit: int = 3
    spike_factor: int = 3
    ceiling: Decimal = Decimal("10000.00")


DEFAULT_RULES = RiskRules()


def mean_amount(total: Column, count: Column) -> Column:
    """The mean of ``count`` amounts, rounded half up to six places; NULL when there are none."""
    return F.when(count > 0, (total.cast(DecimalType(25, 2)) / count.cast(DecimalType(20, 0))).cast(AVG_TYPE))


def _no_time_bucket(df: DataFrame, order: Sequence[str]) -> Column:
    """Ascending bucket numbers for rows without a time, by the first of the ``order`` columns if that is text."""
    if not order or not isinstance(df.schema[order[0]].dataType, StringType):
        return F.lit(_NO_TIME_BUCKET)
    start = F.rpad(F.hex(F.substring(F.encode(F.col(order[0]), "UTF-8"), 1, 4)), 8, "0")
    return F.coalesce(F.conv(start, 16, 10).cast("long"), F.lit(0)) + _NO_TIME_BUCKET


def score_history(
    df: DataFrame,
    scope: Sequence[str] = ("customer_id", "batch_date"),
    order: Sequence[str] = ("event_id",),
    rules: RiskRules = DEFAULT_RULES,
    ts: str = "event_ts",
    amount: str = "amount",
    type_col: str = "transaction_type",
    bucket_seconds: int = 3600,
    with_position: bool = False,
    with_totals: bool = False,
    together: str | None = None,
) -> DataFrame:
    """Adds ``prior_avg_amount`` and ``velocity_count`` to every row.

    ``prior_avg_amount``: mean of the non-null amounts of the rows before this
    one in the scope, ordered by ``ts`` (NULL first) and then ``order``, rounded
    half up to six places; NULL when there are none.  Identical rows sit next
    to each other and each sees the copies before it.

    ``velocity_count``: rows of the scope whose type is exactly the pix type and
    whose time lies in ``[t - window_seconds, t]`` for this row's time ``t``,
    the row itself and same-second rows included.  A row without a time counts
    the pix rows of its scope that have no time either.

    With ``with_position``, ``order_position`` is the number of scope rows
    before this one in that order (0 for the first), which tells identical
    copies apart.

    With ``with_totals``, ``prior_sum`` and ``prior_count`` are the sum and number of
    amounts that the mean is taken of, so that a caller can add what came before ``df``.

    With ``together``, one of the ``scope`` columns, rows that agree in it come out in a
    few tasks only, so they can be written as a few files without being moved again.

    One row out per row in; the input columns are unchanged.
    """
    clash = [c for c in df.columns if c.startswith("_risk_")]
    if clash:
        raise ValueError(f"input columns may not start with _risk_: {clash}")
    if bucket_seconds < rules.window_seconds:
        raise ValueError("bucket_seconds must be at least the velocity window")
    span = rules.window_seconds
    inputs = df.columns

    sec = epoch_seconds(ts)
    pix = type_indicator(type_col, rules.pix_type)
    staged = df.withColumn("_risk_bucket", F.coalesce(F.floor(sec / bucket_seconds), _no_time_bucket(df, order)))

    # A pix row in the last `span` seconds of its bucket is also needed by the
    # trailing count of the next bucket: emit it there as a context copy.
    near_end = (pix == 1) & sec.isNotNull() & (sec - F.col("_risk_bucket") * bucket_seconds >= bucket_seconds - span)
    copies = F.when(near_end, F.array(F.lit(_OWN), F.lit(_COPY))).otherwise(F.array(F.lit(_OWN)))
    spread = (
        staged.withColumn("_risk_kind", F.explode(copies))
        .withColumn("_risk_bucket", F.col("_risk_bucket") + F.col("_risk_kind"))
        # a copy counts only; its other values would be shuffled for nothing
        .withColumns({c: F.when(F.col("_risk_kind") == _OWN, F.col(c)) for c in inputs if c not in (*scope, ts, type_col)})
    )

    part = [*scope, "_risk_bucket"]
    # Totals of every earlier bucket of the scope: a table with one row per
    # scope and bucket, far smaller than the input.
    totals = staged.groupBy(*part).agg(
        F.sum(amount).alias("_risk_b_sum"), F.count(amount).alias("_risk_b_cnt"),
        F.count(F.lit(1)).alias("_risk_b_rows"),
        F.sum(F.when(sec.isNull(), pix)).alias("_risk_b_no_time"),
    )
    earlier = Window.partitionBy(*scope).orderBy("_risk_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *part,
        F.sum("_risk_b_sum").over(earlier).alias("_risk_off_sum"),
        F.sum("_risk_b_cnt").over(earlier).alias("_risk_off_cnt"),
        F.sum("_risk_b_rows").over(earlier).alias("_risk_off_rows"),
        F.sum("_risk_b_no_time").over(Window.partitionBy(*scope)).alias("_risk_no_time_pix"),
    ).where("_risk_off_rows is not null or _risk_no_time_pix is not null")

    # The totals join their bucket as its first row, so that the running sums start from
    # them and the wide rows are shuffled once.
    everything = spread.unionByName(offsets.withColumn("_risk_kind", F.lit(_TOTALS)), allowMissingColumns=True)
    group = part
    if together is not None:
        pieces = max(4, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 16)
        everything = everything.withColumn("_risk_piece", F.pmod(F.xxhash64(*part), F.lit(pieces)).cast("int"))
        group = [together, "_risk_piece"]
        part = part + ["_risk_piece"]
    # What follows from a row's own values is worked out after the shuffle, not sent along.
    everything = everything.repartition(*group).withColumns({
        "_risk_own": F.col("_risk_kind") == _OWN,
        "_risk_at": F.when(F.col("_risk_kind") == _TOTALS, F.lit(_BEFORE_ALL)).otherwise(F.coalesce(sec, F.lit(0))),
        "_risk_pix": pix,
    })

    ordered = Window.partitionBy(*part).orderBy("_risk_at", *[F.col(c).asc_nulls_first() for c in order])
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    # A sliding frame would hold its ten minutes of rows on the heap, however many they are.
    # The count up to now less the count up to the frame's start needs no such buffer.
    by_time = Window.partitionBy(*part).orderBy("_risk_at")
    pix_so_far = F.sum("_risk_pix").over(by_time.rangeBetween(Window.unboundedPreceding, 0))
    pix_outdated = F.sum("_risk_pix").over(by_time.rangeBetween(Window.unboundedPreceding, -span - 1))

    def so_far(own: Column, offset: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_risk_own"), own).otherwise(F.col(offset))).over(before), F.lit(0))

    # Both running measures share one window node; the trailing count orders
    # by a prefix of the same keys, so it reuses that sort.
    windowed = (
        everything.select(
            "*",
            so_far(F.col(amount), "_risk_off_sum").alias("_risk_sum"),
            so_far(F.col(amount).isNotNull().cast("long"), "_risk_off_cnt").alias("_risk_cnt"),
            so_far(F.lit(1).cast("long"), "_risk_off_rows").alias("_risk_rows"),
            F.max("_risk_no_time_pix").over(before).alias("_risk_no_time"),
        )
        .withColumn("velocity_count", (pix_so_far - F.coalesce(pix_outdated, F.lit(0))).cast("long"))
        .where(F.col("_risk_own"))
    )

    total_sum = F.col("_risk_sum").cast(DecimalType(25, 2))
    total_cnt = F.col("_risk_cnt")
    prior = mean_amount(total_sum, total_cnt)
    extra = [total_sum.alias("prior_sum"), total_cnt.alias("prior_count")] if with_totals else []
    if with_position:
        extra.append(F.col("_risk_rows").alias("order_position"))
    return windowed.select(
        *[F.col(c) for c in inputs],
        prior.alias("prior_avg_amount"),
        F.when(sec.isNull(), F.col("_risk_no_time")).otherwise(F.col("velocity_count")).cast("long").alias(
            "velocity_count"),
        *extra,
    )


def velocity_rule(count: Column | str, limit: int = 3) -> Column:
    """The trailing pix count is strictly above the limit."""
    count = F.col(count) if isinstance(count, str) else count
    return count > F.lit(limit)


def spike_rule(amount: Column | str, prior_avg: Column | str, factor: int = 3) -> Column:
    """The amount is strictly above factor times the earlier mean.

    With no history the amount is its own baseline, so a negative first
    amount is a hit.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    prior_avg = F.col(prior_avg) if isinstance(prior_avg, str) else prior_avg
    return amount > F.coalesce(prior_avg, amount) * F.lit(factor)


def ceiling_rule(amount: Column | str, ceiling: Decimal = Decimal("10000.00")) -> Column:
    """The amount is strictly above a fixed ceiling."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return amount > F.lit(ceiling)


def rule_hits(df: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Adds the three rule results and ``is_suspicious``, their OR.

    A rule with a NULL operand is false, so no result is ever NULL.
    """
    no = F.lit(False)
    return (
        df.withColumn(
            "velocity_hit",
            F.coalesce(velocity_rule("velocity_count", rules.velocity_limit), no),
        )
        .withColumn(
            "spike_hit",
            F.coalesce(spike_rule("amount", "prior_avg_amount", rules.spike_factor), no),
        )
        .withColumn("ceiling_hit", F.coalesce(ceiling_rule("amount", rules.ceiling), no))
        .withColumn(
            "is_suspicious",
            F.col("velocity_hit") | F.col("spike_hit") | F.col("ceiling_hit"),
        )
    )


def flag_suspicious(df: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Adds only ``is_suspicious``: velocity or spike or ceiling."""
    return rule_hits(df, rules).drop("velocity_hit", "spike_hit", "ceiling_hit")


def score_batches(
    df: DataFrame, rules: RiskRules = DEFAULT_RULES, bucket_seconds: int = 3600
) -> DataFrame:
    """Scores with the history of the same customer and delivery batch."""
    return rule_hits(
        score_history(df, ("customer_id", "batch_date"), ("event_id",), rules,
                      bucket_seconds=bucket_seconds),
        rules,
    )


def score_full_history(
    df: DataFrame, rules: RiskRules = DEFAULT_RULES, bucket_seconds: int = 3600
) -> DataFrame:
    """Scores with the customer's whole history across every batch.

    Earlier batches count as history and the velocity span may cross midnight
    and batch boundaries.  Ties are broken by event id and then batch date, so
    a resent event follows its first delivery.
    """
    return rule_hits(
        score_history(df, ("customer_id",), ("event_id", "batch_date"), rules,
                      bucket_seconds=bucket_seconds),
        rules,
    )
