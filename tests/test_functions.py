"""Scalar column functions on hand-picked values, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paylake.functions import (
    clean_name,
    date_key,
    label_codes,
    mask_document,
    money_or_zero,
    month_name,
    parse_money,
    parse_signup,
    parse_timestamp,
    percentage,
    quarter_label,
    surrogate_key,
    type_indicator,
)


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_parse_timestamp(spark):
    values = ["2024-01-02 03:04:05", "2026-03-12", "2026-03-12T10:11:12", "x", "",
              "2026-02-30 10:00:00", "2026-01-01 24:00:00", "19/03/2026 11:51:19",
              " 2026-01-01 10:00:00", "2026-1-1 10:00:00", "2026-01-01 10:00", None]
    got = one_column(spark, values, "string", parse_timestamp)
    assert got == [dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2026, 3, 12),
                   dt.datetime(2026, 3, 12, 10, 11, 12)] + [None] * 9


def test_parse_timestamp_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = one_column(spark, ["2024-01-02 03:04:05"], "string", parse_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2024, 1, 2, 3, 4, 5)]


def test_parse_money(spark):
    values = ["1.005", "1,5", "1e14", "x", "12.305", " 41.00 ", "R$ 60.65", "-318.87", "",
              "n/a", "9999999999999.99", "99999999999999", "1E2", "\t7.1\t", None]
    got = one_column(spark, values, "string", parse_money)
    assert got == [Decimal("1.01"), None, None, None, Decimal("12.31"), Decimal("41.00"),
                   None, Decimal("-318.87"), None, None, Decimal("9999999999999.99"), None,
                   Decimal("100.00"), Decimal("7.10"), None]


def test_money_or_zero(spark):
    got = one_column(spark, [None, 2.5, 4.41], "double", money_or_zero)
    assert got == [Decimal("0.00"), Decimal("2.50"), Decimal("4.41")]


def test_mask_document(spark):
    values = ["123.456.789-01", "12345678901", "12345", "", None, "854 178 674/76"]
    got = one_column(spark, values, "string", mask_document)
    assert got == ["***.456.789-**", "***.456.789-**", "***.45.-**", "***..-**", None,
                   "***.178.674-**"]


def test_clean_name_keeps_tabs_and_inner_spaces(spark):
    got = one_column(spark, ["  Ana  Maria ", "João\t", None], "string", clean_name)
    assert got == ["Ana  Maria", "João\t", None]


def test_calendar_functions(spark):
    day = dt.date(2024, 2, 29)
    assert one_column(spark, [day], "date", date_key) == [20240229]
    assert one_column(spark, [day], "date", month_name) == ["February"]
    assert one_column(spark, [day], "date", quarter_label) == ["Q1"]


def test_parse_signup(spark):
    values = ["05/01/2024", "5/1/2024", "31/02/2024", "2025-02-03", "", "1/12/25", None]
    got = one_column(spark, values, "string", parse_signup)
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None]


def test_keys_and_labels(spark):
    assert one_column(spark, ["pending", None], "string", surrogate_key) == [
        "7c6c2e5d48ab37a007cbf70d3ea25fa4", None]
    assert one_column(spark, ["denied", "refunded", "PENDING", None], "string", label_codes) == [
        "Recusada", "refunded", "PENDING", None]
    assert one_column(spark, ["pix", "PIX", " pix", None], "string", type_indicator) == [1, 0, 0, 0]


def test_percentage(spark):
    df = spark.createDataFrame([(1, 4), (0, 0), (None, 3)], "a bigint, b bigint")
    got = [r[0] for r in df.select(percentage("a", "b")).collect()]
    assert got == [25.0, 0.0, 0.0]


def test_text_with_a_trailing_newline_is_no_time(spark):
    from paylake.functions import parse_timestamp

    rows = spark.createDataFrame([("2026-01-02 03:04:05",), ("2026-01-02 03:04:05\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp("t")).collect()] == [False, True]
