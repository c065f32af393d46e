"""Sources, sinks and loads: round trips, per-date replacement and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import rows_of_spark
from paylake import jobs
from paylake.plans import loads
from paylake.plans.bronze import bronze
from paylake.plans.silver import refine
from paylake.schemas import BRONZE_COLUMNS, RAW
from paylake.sources.raw import read_raw, write_raw
from paylake.sources.tables import OPEN_FILES, append_batches, read_evolved, replace_partitions, unsorted_writes

D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)


def raw_rows(spark):
    # Made-up events for the test, with a NULL object, an object of NULLs and
    # non-ASCII text.
    rows = [
        ("e1", "TXN-1", "2026-01-01 10:00:00", "10.00", 1.25, "pending", "pix", "food",
         ("CUST-1", " João ", "123.456.789-01", "5/1/2024"), ("iOS", "10.0.0.1"), None, D1),
        ("e2", "TXN-2", "2026-01-01 11:00:00", "n/a", None, None, None, None,
         None, (None, None), None, D1),
        ("e2", "TXN-2", "2026-01-01 11:00:00", "n/a", None, None, None, None,
         None, (None, None), None, D1),
        ("e3", "TXN-3", "2026-01-02 09:00:00", "5", 0.1 + 0.2, "approved", "ted", "transport",
         (None, None, None, None), None, "app", D2),
    ]
    return spark.createDataFrame(rows, RAW)


def test_raw_json_round_trip(spark, scratch):
    df = raw_rows(spark)
    write_raw(df, scratch)
    back = read_raw(spark, scratch)
    assert rows_of_spark(back) == rows_of_spark(df)
    assert {"batch_date=2026-01-01", "batch_date=2026-01-02"} <= set(os.listdir(scratch))


def test_raw_read_fails_on_missing_date(spark, scratch):
    write_raw(raw_rows(spark), scratch)
    with pytest.raises(FileNotFoundError):
        read_raw(spark, scratch, [D3])


def test_write_raw_replaces_only_its_dates(spark, scratch):
    df = raw_rows(spark)
    write_raw(df, scratch)
    write_raw(df.where(F.col("batch_date") == F.lit(D2)), scratch)
    assert read_raw(spark, scratch).count() == 4


def silver_of(spark, df):
    return refine(bronze(df))


def test_replace_is_idempotent_and_keeps_other_dates(spark, scratch):
    silver = silver_of(spark, raw_rows(spark))
    loads.replace_silver(silver, scratch, [D1, D2])
    loads.replace_silver(silver.where(F.col("batch_date") == F.lit(D1)), scratch, [D1])
    back = spark.read.parquet(scratch)
    assert rows_of_spark(back.select(*silver.columns)) == rows_of_spark(silver)


def test_replace_rejects_rows_outside_named_dates(spark, scratch):
    silver = silver_of(spark, raw_rows(spark))
    with pytest.raises(Exception, match="outside the named batch dates"):
        loads.replace_silver(silver, scratch, [D1])


def test_empty_batch_empties_its_date(spark, scratch):
    silver = silver_of(spark, raw_rows(spark))
    loads.replace_silver(silver, scratch, [D1, D2])
    loads.replace_silver(silver.where(F.lit(False)), scratch, [D1])
    back = spark.read.parquet(scratch)
    assert {r.batch_date for r in back.select("batch_date").collect()} == {D2}


def test_append_stores_a_rerun_twice(spark, scratch):
    silver = silver_of(spark, raw_rows(spark))
    loads.append_silver(silver, scratch)
    loads.append_silver(silver, scratch)
    assert spark.read.parquet(scratch).count() == 2 * silver.count()


def test_read_evolved_fills_missing_column(spark, scratch):
    a = spark.createDataFrame([("e1", D1)], "event_id string, batch_date date")
    b = spark.createDataFrame([("e2", "web", D2)], "event_id string, channel string, batch_date date")
    replace_partitions(a, scratch)
    append_batches(b, scratch)
    got = {(r.event_id, r.channel) for r in read_evolved(spark, scratch).collect()}
    assert got == {("e1", None), ("e2", "web")}


def test_resume_replaces_partial_date(spark, tables_small, scratch):
    paths = loads.lake_paths(scratch)
    rows = jobs.bronze_rows(spark, tables_small)
    dates = replace_partitions(rows, paths["bronze"])
    loads.load_silver_resumable(spark, paths["bronze"], paths["silver"], paths["progress"], dates[:3])
    partial = refine(rows.where(F.col("batch_date") == F.lit(dates[3]))).limit(2)
    replace_partitions(partial, paths["silver"], [dates[3]])
    loaded = loads.load_silver_resumable(spark, paths["bronze"], paths["silver"],
                                         paths["progress"], dates)
    assert loaded == dates[3:]
    got = spark.read.parquet(paths["silver"])
    assert rows_of_spark(got.select(*refine(rows).columns)) == rows_of_spark(refine(rows))


def test_pipeline_fails_before_writing_on_missing_folder(spark, scratch):
    raw_root = os.path.join(scratch, "raw")
    write_raw(raw_rows(spark), raw_root)
    lake = os.path.join(scratch, "lake")
    with pytest.raises(FileNotFoundError):
        loads.run_pipeline(spark, raw_root, lake, [D1, D3])
    assert not os.path.exists(lake)


def test_pipeline_per_date_equals_one_pass(spark, tables_small, scratch):
    raw_root = os.path.join(scratch, "raw")
    write_raw(jobs.raw_table(spark, tables_small).select(*RAW.fieldNames()), raw_root)
    dates = loads.raw_dates(spark, raw_root)[:6]
    one = loads.run_pipeline(spark, raw_root, os.path.join(scratch, "one"), dates)
    lake = os.path.join(scratch, "each")
    for d in dates:
        each = loads.run_pipeline(spark, raw_root, lake, [d])
    again = loads.run_pipeline(spark, raw_root, lake, dates)
    for name in loads.GOLD_TABLES:
        a = rows_of_spark(spark.read.parquet(one[name]))
        assert a == rows_of_spark(spark.read.parquet(each[name]))
        assert a == rows_of_spark(spark.read.parquet(again[name]))


def test_nest_inverts_flatten(spark):
    from paylake.operators.flatten import nest

    raw = raw_rows(spark).drop("channel")
    back = nest(bronze(raw))

    def all_null_as_null(name, fields):
        cond = None
        for f in fields:
            c = F.col(f"{name}.{f}").isNull()
            cond = c if cond is None else cond & c
        return F.when(cond, F.lit(None)).otherwise(F.col(name))

    # Flat rows cannot tell a NULL object from an object of NULLs.
    want = raw.withColumn(
        "customer", all_null_as_null("customer", ["customer_id", "full_name", "document_cpf",
                                                  "signup_date"])
    ).withColumn("device_info", all_null_as_null("device_info", ["os", "ip_address"]))
    assert rows_of_spark(back.select(*want.columns)) == rows_of_spark(want)


def test_query_gold_and_missing_table(spark, tables_small, scratch):
    from paylake.plans.gold import query_gold

    silver_path = os.path.join(scratch, "silver")
    replace_partitions(refine(jobs.bronze_rows(spark, tables_small)), silver_path)
    paths = loads.build_gold(spark, silver_path, os.path.join(scratch, "gold"))
    got = query_gold(spark, os.path.join(scratch, "gold"),
                     "SELECT d.calendar_date, count(*) AS n FROM fact_transactions f "
                     "JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.calendar_date")
    assert got.agg(F.sum("n")).collect()[0][0] == spark.read.parquet(
        paths["fact_transactions"]).where(F.col("date_key").isNotNull()).count()
    with pytest.raises(AnalysisException):
        query_gold(spark, os.path.join(scratch, "absent"), "SELECT 1")


def test_stamp_batch(spark):
    from paylake.plans.silver import stamp_batch

    silver = refine(bronze(raw_rows(spark)))
    stamped = stamp_batch(silver, "2026-02-01")
    assert {r.batch_date for r in stamped.select("batch_date").collect()} == {dt.date(2026, 2, 1)}
    assert stamped.columns == silver.columns


def test_read_batches_fails_on_missing_date(spark, scratch):
    from paylake.sources.tables import read_batches

    replace_partitions(silver_of(spark, raw_rows(spark)), scratch)
    assert read_batches(spark, scratch, [D2]).count() == 1
    with pytest.raises(FileNotFoundError):
        read_batches(spark, scratch, [D1, D3])


def test_read_table_registers_a_view(spark, scratch):
    from paylake.sources.tables import read_table

    silver = silver_of(spark, raw_rows(spark))
    replace_partitions(silver, scratch)
    read_table(spark, scratch, "silver_view")
    assert spark.sql("SELECT count(*) FROM silver_view").collect()[0][0] == silver.count()


def test_named_dates_are_always_loaded_anew(spark, scratch):
    raw_root, lake = os.path.join(scratch, "raw"), os.path.join(scratch, "lake")
    rows = raw_rows(spark)
    write_raw(rows, raw_root)
    dates = loads.raw_dates(spark, raw_root)
    loads.run_pipeline(spark, raw_root, lake, dates)
    corrected = rows.where(F.col("batch_date") == F.lit(dates[0])).withColumn("transaction_amount", F.lit("7.77"))
    write_raw(corrected, raw_root)
    # a withdrawn batch: its folder holds a file without rows
    rows.drop("batch_date").where("false").coalesce(1).write.mode("overwrite").json(
        os.path.join(raw_root, f"batch_date={dates[1]}"))
    for _ in range(2):
        gold = loads.run_pipeline(spark, raw_root, lake, dates[:2])
        fact = spark.read.parquet(gold["fact_transactions"])
        assert {str(r.amount) for r in fact.collect()} == {"7.77"}
        assert fact.count() == corrected.count()


def test_a_run_with_an_id_does_only_what_is_left(spark, scratch, monkeypatch):
    raw_root, lake = os.path.join(scratch, "raw"), os.path.join(scratch, "lake")
    write_raw(raw_rows(spark), raw_root)
    dates = loads.raw_dates(spark, raw_root)
    loads.run_pipeline(spark, raw_root, lake, dates[:1], run_id="monday")
    loaded = []
    ingest = loads.ingest_bronze
    monkeypatch.setattr(loads, "ingest_bronze", lambda *a: loaded.extend(a[3]) or ingest(*a))
    loads.run_pipeline(spark, raw_root, lake, dates, run_id="monday")
    assert loaded == dates[1:]


def test_failed_gold_build_leaves_the_previous_tables(spark, scratch, monkeypatch):
    silver_path, root = os.path.join(scratch, "silver"), os.path.join(scratch, "gold")
    replace_partitions(silver_of(spark, raw_rows(spark)), silver_path)
    before = loads.build_gold(spark, silver_path, root)

    def broken(silver):
        return silver.select(F.raise_error(F.lit("made to fail")).alias("x"))

    monkeypatch.setattr(loads, "fact_transactions", broken)
    with pytest.raises(Exception, match="made to fail"):
        loads.build_gold(spark, silver_path, root)
    assert loads.gold_paths(spark, root) == before
    assert all(spark.read.parquet(p).count() for p in before.values())


def test_command_reports_failure_by_exit_code(spark, scratch, capsys):
    from paylake.command import run_date

    raw_root, lake = os.path.join(scratch, "raw"), os.path.join(scratch, "lake")
    write_raw(raw_rows(spark), raw_root)
    first = str(loads.raw_dates(spark, raw_root)[0])
    assert run_date(spark, raw_root, lake, [first]) == 0
    for arguments in (["2031-01-01"], ["2026-1-1"], ["not-a-date"], [], [first, first]):
        assert run_date(spark, raw_root, lake, arguments) == 1
        assert "load failed" in capsys.readouterr().err


def test_few_files_for_each_date(spark, scratch):
    rows = silver_of(spark, raw_rows(spark)).repartition(8)
    replace_partitions(rows, scratch)
    files = [f for d, _, names in os.walk(scratch) for f in names if f.endswith(".parquet")]
    assert len(files) == rows.select("batch_date").distinct().count()


def test_refined_rows_need_no_second_shuffle_to_be_few_files(spark, scratch):
    text = {c: F.lit(None).cast("string") for c in BRONZE_COLUMNS}
    rows = spark.range(900).select(*[c.alias(name) for name, c in (text | {
        "event_id": F.col("id").cast("string"), "customer_id": (F.col("id") % 97).cast("string"), "fee_charged": F.lit(1.0),
        "timestamp_brt": F.lit("2026-01-01 10:00:00"), "batch_date": F.date_add(F.lit("2026-01-01"), (F.col("id") % 3).cast("int"))}).items()])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows are one task anyway
    try:
        replace_partitions(refine(rows), scratch, gathered=True)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = [d for d, _, names in os.walk(scratch) for f in names if f.endswith(".parquet")]
    assert max(files.count(d) for d in files) <= 4


def test_bronze_is_written_where_its_folders_are_read(spark, tables_small, scratch):
    write_raw(jobs.raw_table(spark, tables_small).select(*RAW.fieldNames()), f"{scratch}/raw")
    assert all(f.endswith(".gz") for f in spark.read.text(f"{scratch}/raw").inputFiles())
    loads.ingest_bronze(spark, f"{scratch}/raw", f"{scratch}/bronze", loads.raw_dates(spark, f"{scratch}/raw"))
    written = spark.read.parquet(f"{scratch}/bronze")
    assert all(f.endswith(".zstd.parquet") for f in written.inputFiles())
    assert len(written.inputFiles()) == len(loads.raw_dates(spark, f"{scratch}/raw"))


def test_broken_lines_are_set_aside(spark, scratch):
    raw_root, paths = os.path.join(scratch, "raw"), loads.lake_paths(os.path.join(scratch, "lake"))
    write_raw(raw_rows(spark), raw_root)
    # made up for the test: lines that break off, hold no object, or have a value of the wrong type
    broken = ['{"event_id":"b1","status":"pending"', "", "null", "[1]", "no json", '{"event_id":"b2","fee_charged":"free"}',
              '{"event_id":"b3","customer":{"customer_id":"CUST-9"', "  "]
    for date, lines in ((D1, broken), (D3, broken[:2])):
        os.makedirs(os.path.join(raw_root, f"batch_date={date}"), exist_ok=True)
        with open(os.path.join(raw_root, f"batch_date={date}", "extra.jsonl"), "w") as f:
            f.write("".join(line + "\n" for line in lines))
    dates = loads.raw_dates(spark, raw_root)
    assert dates == [D1, D2, D3]
    for _ in range(2):  # a second load replaces both tables' rows
        loads.ingest_bronze(spark, raw_root, paths["bronze"], dates, paths["quarantine"])
        assert rows_of_spark(spark.read.parquet(paths["bronze"])) == rows_of_spark(bronze(raw_rows(spark)))
        aside = spark.read.parquet(paths["quarantine"]).collect()
        assert sorted((str(r.batch_date), r.line) for r in aside) == sorted(
            [(str(D1), line) for line in broken] + [(str(D3), line) for line in broken[:2]])
    counts = loads.line_counts(spark, raw_root, paths["bronze"], paths["quarantine"]).collect()
    assert sorted(map(tuple, counts)) == [(D1, 11, 3, 8), (D2, 1, 1, 0), (D3, 2, 0, 2)]
    # the source mends a date: nothing of it stays in quarantine
    write_raw(raw_rows(spark), raw_root)
    loads.run_pipeline(spark, raw_root, os.path.join(scratch, "lake"), [D1], quarantine=True)
    assert {r.batch_date for r in spark.read.parquet(paths["quarantine"]).collect()} == {D3}
    with pytest.raises(Exception, match="FAILFAST|[Mm]alformed"):
        loads.run_pipeline(spark, raw_root, os.path.join(scratch, "strict"), [D3])


def test_a_folder_without_files_clears_its_date(spark, scratch):
    raw_root, lake = os.path.join(scratch, "raw"), os.path.join(scratch, "lake")
    write_raw(raw_rows(spark), raw_root)
    loads.run_pipeline(spark, raw_root, lake)
    os.makedirs(os.path.join(scratch, "later", f"batch_date={D2}"))
    write_raw(raw_rows(spark).where(F.col("batch_date") == F.lit(D1)), os.path.join(scratch, "later"))
    gold = loads.run_pipeline(spark, os.path.join(scratch, "later"), lake, [D2])
    assert spark.read.parquet(gold["fact_transactions"]).count() == 3


def test_dates_are_written_without_sorting(spark, scratch):
    name = "unsorted_dates"
    spark.sql(f"CREATE TABLE {name} (id bigint, batch_date date) USING parquet PARTITIONED BY (batch_date) LOCATION '{scratch}/t'")
    try:
        explain = f"EXPLAIN INSERT INTO {name} SELECT id, date_add(DATE'2026-01-01', cast(id AS int)) FROM range(9)"
        assert "Sort [" in spark.sql(explain).first()[0]
        with unsorted_writes(spark):
            assert "Sort [" not in spark.sql(explain).first()[0]
        assert "Sort [" in spark.sql(explain).first()[0]
    finally:
        spark.sql(f"DROP TABLE {name}")


def test_a_task_may_hold_more_dates_than_open_files(spark, scratch):
    dates = OPEN_FILES + 9
    rows = spark.range(0, 5 * dates, 1, 1).withColumn("batch_date", F.date_add(F.lit("2026-01-01").cast("date"), (F.col("id") % dates).cast("int")))
    assert len(replace_partitions(rows, scratch, gathered=True)) == dates
    assert rows_of_spark(spark.read.parquet(scratch).select("id", "batch_date")) == rows_of_spark(rows)
