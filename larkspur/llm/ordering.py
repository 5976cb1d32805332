"""Exact running totals over groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _unbroken(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def running_totals(rows: DataFrame, group: str, order: str, value: str) -> DataFrame:
    """`rows` with `running_total`: the sum of `value` up to and including each row.

    Totals run within each `group` (nulls are one group) along `order`, a
    column of evenly spread 64-bit hashes. The hashes are cut into as many ranges as
    the square root of the row count: each range is summed on its own, and the
    ranges' sums give every range its start. So neither a range nor the list of
    ranges of a group outgrows a task, even if one group holds all rows. The
    number of ranges never changes a total. `rows` is read three times; pass a
    stored table.
    """
    ranges = max(1, math.ceil(math.sqrt(rows.count())))
    upper = F.shiftright(F.col(order), 32) + F.lit(2**31)
    rows = rows.withColumn("hash_range", F.shiftright(upper * F.lit(ranges), 32))
    inside = Window.partitionBy(group, "hash_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("range_group").orderBy("range_number").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(F.col(group).alias("range_group"), F.col("hash_range").alias("range_number"))
        .agg(F.sum(value).alias("range_total"))
        .withColumn("range_start", F.coalesce(F.sum("range_total").over(before), F.lit(0)))
        .drop("range_total")
    )
    return (
        rows.withColumn("running_total", F.sum(value).over(inside))
        .join(starts, _unbroken(group, "range_group") & _unbroken("hash_range", "range_number"))
        .withColumn("running_total", F.col("running_total") + F.col("range_start"))
        .drop("hash_range", "range_group", "range_number", "range_start")
    )
