"""Lending measures as aggregate Column expressions.

Each measure is defined once here and reused by every mart, report and
check. They are plain conditional counts and sums, so Spark computes them
map-side (partial aggregation) before any shuffle, which keeps a lender or
county that holds a large share of the rows from overloading one task.

Rates are always recomputed from summed counts, never averaged from
subgroups, and a rate with a zero denominator is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larkspur import schema

ACTION = "action_taken"


def _action() -> Column:
    return F.col(ACTION)


def is_application() -> Column:
    """Application volume: every outcome except purchased loans."""
    return _action() != schema.PURCHASED_ACTION


def is_decision() -> Column:
    return _action().isin(*schema.DECISION_ACTIONS)


def is_action(code: int) -> Column:
    return _action() == code


def records() -> Column:
    return F.count(F.lit(1)).alias("records")


def volume() -> Column:
    return F.count_if(is_application()).alias("volume")


def decisions() -> Column:
    return F.count_if(is_decision()).alias("decisions")


def originations() -> Column:
    return F.count_if(is_action(schema.ORIGINATED_ACTION)).alias("originations")


def denials() -> Column:
    return F.count_if(is_action(schema.DENIED_ACTION)).alias("denials")


def action_count(code: int) -> Column:
    return F.count_if(is_action(code)).alias(f"action_{code}")


def population_counts() -> list[Column]:
    return [records(), volume(), decisions()]


def geography_counts() -> list[Column]:
    return [records(), volume(), decisions(), originations(), denials()]


def rate(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


def decision_rates() -> list[Column]:
    """Origination and denial rates over credit decisions (from count columns)."""
    return [
        rate("originations", "decisions").alias("origination_rate"),
        rate("denials", "decisions").alias("denial_rate"),
    ]


def originated_amount_sum() -> Column:
    ok = is_action(schema.ORIGINATED_ACTION) & F.col("loan_amount").isNotNull()
    return F.sum(F.when(ok, F.col("loan_amount"))).alias("originated_amount_sum")


def originated_count() -> Column:
    ok = is_action(schema.ORIGINATED_ACTION) & F.col("loan_amount").isNotNull()
    return F.count_if(ok).alias("originated_count")


def avg_originated_amount() -> Column:
    """Mean loan amount over originated loans with a known amount."""
    return F.avg(
        F.when(is_action(schema.ORIGINATED_ACTION), F.col("loan_amount"))
    ).alias("avg_originated_amount")


def median_of(c: str) -> Column:
    """Exact interpolated median; NULL values are skipped.

    Spark's exact percentile keeps one counter per distinct value and merges
    them map-side; amounts and incomes are banded, so the state is small.
    """
    return F.median(F.col(c))


def median_income() -> Column:
    return median_of("income").alias("median_income")


def avg_income() -> Column:
    return F.avg("income").alias("avg_income")
