"""Daily loads: raw events to bronze to silver, and the gold rebuild.

Table layout below a lake root::

    <lake>/bronze/batch_date=.../       flat text rows
    <lake>/quarantine/batch_date=.../   lines that hold no event, as they came
    <lake>/silver/batch_date=.../       typed and scored rows
    <lake>/gold/<version>/{dim_date,dim_status,dim_users,fact_transactions}/
    <lake>/gold/_current/               the versions completed; the newest counts
    <lake>/_progress/<run>/             one row per batch date that a run completed

Bronze and silver loads replace exactly the dates they load, so a rerun or a
backfill never duplicates rows.  Progress rows are written only after a
date's silver partition is committed, so a restarted run skips finished dates
and redoes the rest, replacing any partial output.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylake.operators.risk import DEFAULT_RULES, RiskRules, rule_hits, score_history
from paylake.plans.bronze import bronze
from paylake.plans.gold import (
    current_version_path,
    dim_date,
    dim_status,
    dim_users,
    fact_transactions,
    gold_paths,
)
from paylake.plans.silver import refine, typed
from paylake.schemas import SILVER_COLUMNS
from paylake.session import work_folder
from paylake.sources.raw import read_lines, read_raw
from paylake.sources.tables import (
    PARTITION,
    append_batches,
    as_date,
    folder_names,
    listed_dates,
    materialize,
    read_batches,
    replace_partitions,
)

GOLD_TABLES = ("dim_date", "dim_status", "dim_users", "fact_transactions")


def lake_paths(lake: str) -> dict[str, str]:
    lake = lake.rstrip("/")
    return {
        "bronze": f"{lake}/bronze",
        "quarantine": f"{lake}/quarantine",
        "silver": f"{lake}/silver",
        "gold": f"{lake}/gold",
        "progress": f"{lake}/_progress",
    }


def raw_dates(spark: SparkSession, raw_root: str) -> list[dt.date]:
    """The batch dates that have a raw folder."""
    return sorted(listed_dates(spark, raw_root))


def ingest_bronze(spark: SparkSession, raw_root: str, bronze_path: str,
                  dates: Iterable, quarantine_path: str | None = None) -> list[dt.date]:
    """Flattens the raw folders of ``dates`` into bronze, replacing those dates.

    A missing folder fails before anything is written; a folder with no rows
    empties its date.  A line that holds no event fails the load or, with a
    ``quarantine_path``, goes there unchanged.
    """
    dates = sorted({as_date(d) for d in dates})
    if quarantine_path is None:
        return replace_partitions(bronze(read_raw(spark, raw_root, dates)), bronze_path, dates, gathered=True)
    lines = read_lines(spark, raw_root, dates)
    seen = Observation(f"broken_{uuid.uuid4().hex[:8]}")
    watched = lines.observe(seen, F.collect_set(F.when(F.col("event").isNull(), F.col(PARTITION))).alias("dates"))
    filled = replace_partitions(bronze(watched.where("event is not null").select("event.*", PARTITION)), bronze_path, dates, gathered=True)
    # most dates have no broken line, so only those that do are read again
    broken = {as_date(d) for d in seen.get["dates"]}
    cleared = listed_dates(spark, quarantine_path) & set(dates)
    if broken | cleared:
        aside = lines.where(F.col("event").isNull() & F.col(PARTITION).isin([F.lit(d) for d in broken]))
        replace_partitions(aside.select("line", PARTITION), quarantine_path, broken | cleared)
    return filled


def line_counts(spark: SparkSession, raw_root: str, bronze_path: str, quarantine_path: str) -> DataFrame:
    """For each raw folder: its lines, and how many are in bronze and in quarantine.

    Each of the three is counted where it is stored, so a lost or doubled line shows.
    """
    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col(PARTITION).cast("date").alias(PARTITION), F.lit(name).alias("place"))

    places = [counted(spark.read.text(raw_root), "raw_lines"), counted(spark.read.parquet(bronze_path), "bronze_rows")]
    if listed_dates(spark, quarantine_path):
        places.append(counted(spark.read.schema(f"line string, {PARTITION} date").parquet(quarantine_path), "broken_lines"))
    names = ["raw_lines", "bronze_rows", "broken_lines"]
    return reduce(DataFrame.union, places).groupBy(PARTITION).agg(
        *[F.count_if(F.col("place") == name).alias(name) for name in names])


def load_silver(spark: SparkSession, bronze_path: str, silver_path: str,
                dates: Iterable, rules: RiskRules = DEFAULT_RULES) -> list[dt.date]:
    """Refines the bronze rows of ``dates`` into silver, replacing those dates.

    A date with no bronze folder fails the load before anything is written.
    """
    dates = sorted({as_date(d) for d in dates})
    rows = read_batches(spark, bronze_path, dates)
    return replace_partitions(refine(rows, rules), silver_path, dates, gathered=True)


def replace_silver(silver_rows: DataFrame, silver_path: str,
                   dates: Iterable, gathered: bool = False) -> list[dt.date]:
    """Writes already refined rows for exactly the named dates.

    Rows outside the named dates fail the write; a named date without rows
    is emptied; other dates are kept.
    """
    return replace_partitions(silver_rows, silver_path, dates, gathered=gathered)


def append_silver(silver_rows: DataFrame, silver_path: str, gathered: bool = False) -> None:
    """Appends refined rows by date, removing nothing: running a date twice
    stores its rows twice."""
    append_batches(silver_rows, silver_path, gathered=gathered)


def completed_dates(spark: SparkSession, progress_path: str) -> set[dt.date]:
    """Batch dates recorded as complete (none when there is no record yet)."""
    try:
        rows = spark.read.parquet(progress_path).select(PARTITION).distinct().collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return set()
        raise
    return {as_date(r[0]) for r in rows}


def mark_complete(spark: SparkSession, progress_path: str, dates: Iterable) -> None:
    """Records that the silver partitions of ``dates`` are committed."""
    rows = [(as_date(d),) for d in dates]
    if not rows:
        return
    marks = spark.createDataFrame(rows, f"{PARTITION} date").withColumn(
        "completed_at", F.current_timestamp()
    )
    marks.coalesce(1).write.mode("append").parquet(progress_path)


def chunks(items: Sequence, size: int) -> list[list]:
    size = max(1, size)
    return [list(items[i:i + size]) for i in range(0, len(items), size)]


def load_silver_resumable(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    progress_path: str,
    dates: Iterable,
    dates_per_job: int = 7,
    rules: RiskRules = DEFAULT_RULES,
) -> list[dt.date]:
    """Loads the dates not yet recorded as complete, in date order.

    Dates are loaded ``dates_per_job`` at a time; each group is recorded only
    after its partitions are committed.  A date interrupted part way is loaded
    again in full, replacing its partial rows.  Returns the dates loaded.
    """
    done = completed_dates(spark, progress_path)
    pending = sorted({as_date(d) for d in dates} - done)
    for group in chunks(pending, dates_per_job):
        load_silver(spark, bronze_path, silver_path, group, rules)
        mark_complete(spark, progress_path, group)
    return pending


def build_gold(spark: SparkSession, silver_path: str, gold_root: str) -> dict[str, str]:
    """Rebuilds the four gold tables in full from all of silver.

    The tables go to a new version folder.  Only when all are complete does one
    row make that version the current one, so a build that fails leaves readers
    of ``gold_paths`` with the previous tables, whole.
    """
    silver = spark.read.parquet(silver_path)
    builders = {
        "dim_date": dim_date,
        "dim_status": dim_status,
        "dim_users": dim_users,
        "fact_transactions": fact_transactions,
    }
    version = f"version-{uuid.uuid4().hex[:12]}"
    for name, build in builders.items():
        materialize(build(silver), f"{gold_root.rstrip('/')}/{version}/{name}")
    spark.createDataFrame([(version,)], "version string").withColumn(
        "built_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(current_version_path(gold_root))
    return gold_paths(spark, gold_root)


def clear_old_gold(spark: SparkSession, gold_root: str, keep: int = 2) -> list[str]:
    """Empties all gold versions but the newest ``keep``, and those of builds that failed; returns those emptied.

    A reader opens the version that is newest at that time, so keep as many as are built while the slowest
    reader runs.  An emptied version's tables stay, without rows.  Not to be run while another gold build is.
    """
    root = gold_root.rstrip("/")
    built = [r.version for r in spark.read.parquet(current_version_path(root)).orderBy(F.desc("built_at")).collect()]
    done = {name.removeprefix("cleared-") for name in folder_names(spark, f"{root}/_cleared")}
    old = [v for v in folder_names(spark, root) if v.startswith("version-") and v not in built[:keep] and v not in done]
    for version in old:
        for table in folder_names(spark, f"{root}/{version}"):
            path = f"{root}/{version}/{table}"
            if "_SUCCESS" in folder_names(spark, path):
                materialize(spark.read.parquet(path).where("false"), path)
            else:  # a build that failed here
                spark.range(0).write.mode("overwrite").parquet(path)
        spark.range(0).write.mode("overwrite").parquet(f"{root}/_cleared/cleared-{version}")
    return old


def run_pipeline(
    spark: SparkSession,
    raw_root: str,
    lake: str,
    dates: Iterable | None = None,
    dates_per_job: int = 31,
    rules: RiskRules = DEFAULT_RULES,
    run_id: str | None = None,
    quarantine: bool = False,
) -> dict[str, str]:
    """Takes batch dates from raw events to the gold star schema.

    Every requested date must have a raw folder; otherwise the run fails
    before anything is written.  Bronze and silver partitions of the requested
    dates are replaced, also those loaded before, so corrected batches take
    effect and withdrawn ones (a folder without rows) are cleared.  Other dates
    are kept, and the gold tables are rebuilt from all of silver.

    A run that may have to be restarted gets a ``run_id``: started again under
    the same one, it does only the dates it had not finished.

    A line that holds no event fails the run; with ``quarantine`` it is set aside
    in the lake's quarantine table instead.  Of gold, the last two versions are
    kept, so that a reader can finish.  Returns the gold table paths.
    """
    paths = lake_paths(lake)
    if dates is None:
        dates = raw_dates(spark, raw_root)
    dates = sorted({as_date(d) for d in dates})
    read_raw(spark, raw_root, dates)  # fails now if any folder is missing
    progress = f"{paths['progress']}/{run_id}"
    done = completed_dates(spark, progress) if run_id else set()
    for group in chunks([d for d in dates if d not in done], dates_per_job):
        filled = ingest_bronze(spark, raw_root, paths["bronze"], group, paths["quarantine"] if quarantine else None)
        rows = read_batches(spark, paths["bronze"], filled) if filled else bronze(read_raw(spark, raw_root)).where("false")
        replace_partitions(refine(rows, rules), paths["silver"], group, gathered=True)
        if run_id:
            mark_complete(spark, progress, group)
    built = build_gold(spark, paths["silver"], paths["gold"])
    clear_old_gold(spark, paths["gold"])
    return built


def backfill(
    spark: SparkSession,
    bronze_rows: DataFrame,
    silver_path: str,
    first: dt.date | str | None = None,
    last: dt.date | str | None = None,
    rules: RiskRules = DEFAULT_RULES,
) -> list[dt.date]:
    """Loads every batch date between ``first`` and ``last`` in one pass.

    Windows keep their per-customer, per-batch scope, so the result equals
    loading each date on its own.  Dates without rows contribute nothing and
    dates outside the range are untouched.  Returns the dates written.
    """
    rows = bronze_rows
    if first is not None:
        rows = rows.where(F.col(PARTITION) >= F.lit(as_date(first)))
    if last is not None:
        rows = rows.where(F.col(PARTITION) <= F.lit(as_date(last)))
    return replace_partitions(refine(rows, rules), silver_path, gathered=True)


def refine_first_copies(bronze_rows: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Silver rows with identical copies of an event in one batch collapsed.

    The batch is scored over all of its rows, repeats included, and the first
    copy in scoring order is kept, so the later copies count for it as rows
    that came after it.
    """
    scored = rule_hits(
        score_history(typed(bronze_rows), ("customer_id", "batch_date"), ("event_id",),
                      rules, with_position=True),
        rules,
    )
    cols = [c for c in SILVER_COLUMNS if c not in ("event_id", PARTITION)]
    # dealt by event alone, so that a merge by event need not move the rows again
    first = scored.repartition("event_id").groupBy("event_id", PARTITION).agg(
        F.min_by(F.struct(*cols), F.col("order_position")).alias("_row")
    )
    return first.select("event_id", PARTITION, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(
        *SILVER_COLUMNS)


def _aside(rows: DataFrame) -> DataFrame:
    """``rows`` stored in a new folder, so that they are computed once."""
    path = work_folder(rows.sparkSession, "merge-aside")
    materialize(rows, path)
    return rows.sparkSession.read.parquet(path)


def merge_by_event(spark: SparkSession, table_path: str, silver_rows: DataFrame) -> None:
    """Upserts silver rows into a table keyed by ``event_id``.

    A new event is inserted; an existing one is replaced by a row from a
    later (or the same) batch, never by an older one, so merging a batch
    again changes nothing.

    The table is partitioned by the batch date of each event's current
    version.  A merge writes the partitions of its own batch dates and
    rewrites only the older partitions holding an event it replaces; finding
    them reads just the key and date columns.  Rewritten partitions are
    stored aside before they replace the files they were read from.
    """
    incoming = silver_rows.groupBy("event_id").agg(
        F.max_by(F.struct(*SILVER_COLUMNS), F.col(PARTITION)).alias("_row")
    ).select("_row.*")
    try:
        keys = spark.read.parquet(table_path).select(
            "event_id", F.col(PARTITION).alias("_stored_date"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        replace_partitions(incoming.select(*SILVER_COLUMNS), table_path)
        return
    incoming = _aside(incoming)
    matched = incoming.select("event_id", PARTITION).join(keys, "event_id")
    # Incoming rows older than the stored version are dropped.
    stale = matched.where(F.col(PARTITION) < F.col("_stored_date")).select("event_id")
    winners = incoming.join(stale, "event_id", "left_anti")
    # Partitions to rewrite: the winners' own dates and the older dates that
    # hold a version a winner replaces.
    replaced_dates = matched.where(F.col(PARTITION) > F.col("_stored_date")).select(
        F.col("_stored_date").alias(PARTITION))
    touched = [r[0] for r in winners.select(PARTITION).union(replaced_dates).distinct().collect()]
    if not touched:
        return
    old = spark.read.parquet(table_path).where(F.col(PARTITION).isin(touched))
    kept = old.join(winners.select("event_id"), "event_id", "left_anti").select(*SILVER_COLUMNS)
    rewritten = kept.unionByName(winners.select(*SILVER_COLUMNS))
    replace_partitions(_aside(rewritten), table_path, touched)
