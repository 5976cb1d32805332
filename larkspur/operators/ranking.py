"""Row numbers along a total order, for tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.sources.store import stored

#: Bits that `monotonically_increasing_id` leaves for the position within a partition.
_POSITION_BITS = 33


def numbered(rows: DataFrame, order: Sequence[str | Column], name: str) -> DataFrame:
    """`rows` with their number along `order`, from 1 and without gaps, as column `name`.

    Rows are cut into sorted ranges, so no task ever holds more than one range; the
    lengths of the ranges (one short row each) give every range its first number.
    Rows with equal order columns share a range: end `order` with a column that tells
    them apart. `rows` is read twice; pass a stored table if it is dear to compute.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranged.withColumn("numbered_place", F.monotonically_increasing_id()), "numbered-rows")
    part = F.shiftright("numbered_place", _POSITION_BITS)
    before = Window.orderBy("numbered_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("numbered_part")).count().select(
        "numbered_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("numbered_start")
    )
    position = F.col("numbered_place").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (
        placed.join(F.broadcast(starts), part == F.col("numbered_part"))
        .withColumn(name, F.col("numbered_start") + position + 1)
        .select(*[f"`{c}`" for c in rows.columns], name)
    )
