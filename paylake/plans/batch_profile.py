"""A profile of every field of every delivery, to notice when a source changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from paylake.operators.flatten import flatten
from paylake.schemas import FLATTEN_FIELDS


def profile_fields(raw: DataFrame) -> DataFrame:
    """Per ``batch_date`` and field: rows, NULLs, blank texts, distinct values and values never seen before.

    The fields of nested raw events have their flat names.  All of them are counted in one pass: each row gives one
    (field, value) for every field.  Equal values are added up before they are sent, so that a value that nearly
    every row holds costs no more than a rare one.  Text is compared exactly, numbers by value.
    """
    rows = flatten(raw, {**FLATTEN_FIELDS, "channel": "channel"})
    fields = [f for f in rows.schema.fields if f.name != "batch_date"]

    def entry(field: StructField) -> Column:
        text = field.dataType.typeName() == "string"
        # adding zero makes no difference but for negative zero, which is the same value
        value = F.col(field.name) if text else (F.col(field.name) + F.lit(0)).cast("string")
        return F.struct(F.lit(field.name).alias("column_name"), value.alias("value"),
                        (F.lit(text) & F.coalesce(value.rlike(r"\A[ \t\r\n]*\z"), F.lit(False))).alias("blank"))

    values = rows.select("batch_date", F.explode(F.array(*[entry(f) for f in fields])).alias("e")).groupBy(
        "e.column_name", "e.value", "batch_date").agg(F.count("*").alias("n"), F.bool_or("e.blank").alias("blank"))
    first = F.min("batch_date").over(Window.partitionBy("column_name", "value"))
    held = F.col("value").isNotNull()
    return values.withColumn("first", first).groupBy("batch_date", "column_name").agg(
        F.sum("n").alias("total_rows"), F.sum(F.when(held, 0).otherwise(F.col("n"))).alias("null_rows"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blank_rows"), F.count_if(held).alias("distinct_values"),
        F.count_if(held & (F.col("first") == F.col("batch_date"))).alias("new_values"))
