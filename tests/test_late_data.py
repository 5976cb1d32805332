"""Jobs that meet data later than others: late files, late records and names
from an earlier run; and the approval model, which learns from earlier years."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larkspur.operators import approval, lenders
from larkspur.operators.ingest import lending_view
from larkspur.plans import  names
from larkspur.session import fresh_work_dir
from larkspur.sources import store


def raw_lines(spark, name, rows):
    made_up = [(name, i, *r) for i, r in enumerate(rows, 1)]
    lines = spark.createDataFrame(made_up, "source_file string, source_row long, activity_year string, lei string, "
                                           "state_code string, action_taken string, loan_amount string, income string")
    return lines


def test_names_come_from_the_cache_alone(spark):
    work = fresh_work_dir(spark, "cache-names")
    cache = [("AA", 'Bank "Ä", Inc', 2024, "s", "matched"), ("BB", None, 2023, "s", "blank_name")]
    lenders.write_name_cache(
        spark.createDataFrame(cache, "lei string, lender_name string, source_year int, source string, status string"), f"{work}/cache"
    )
    dim = spark.createDataFrame([(1, "aa", None), (2, "BB", None), (3, "CC", None)], "lender_key long, lei string, lender_name string")
    store.write_version(dim, f"{work}/wh", "dim_lender", "v1")
    store.publish(spark, f"{work}/wh", "v1")
    found = names.enrich_from_cache(spark, f"{work}/wh", f"{work}/cache").orderBy("lei").collect()
    assert [tuple(r) for r in found] == [
        ("BB", None, 2023, "blank_name"), ("CC", None, None, None), ("aa", cache[0][1], 2024, "matched"),
    ]
    renamed = store.read_current(spark, f"{work}/wh", "dim_lender").orderBy("lender_key").collect()
    assert [tuple(r) for r in renamed] == [(1, "aa", cache[0][1]), (2, "BB", None), (3, "CC", None)]


def test_approval_follows_what_decided_before(spark):
    """Made-up decisions: an income above 80 was enough."""
    ids = spark.range(3000)
    income = F.when(F.col("id") % 50 == 0, None).otherwise(F.pmod(F.xxhash64("id"), F.lit(160)).cast("double"))
    view = ids.select(
        F.lit("f").alias("source_file"), F.col("id").alias("source_row"), (2023 + F.col("id") % 3).alias("year"),
        income.alias("income"), F.lit(100.0).alias("loan_amount"),
        *[F.when(F.col("id") % 7 > 0, F.lit("1")).alias(c) for c in approval.CODES],
    ).withColumn("action_taken", F.when(F.col("income") > 80, 1).otherwise(3))
    rows = approval.approval_probabilities(view).collect()
    assert len(rows) == 1000 and all(0 <= r.probability <= 1 for r in rows)
    good, bad = ([r.probability for r in rows if r.originated is o] for o in (True, False))
    pairs = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert pairs / len(good) / len(bad) > 0.9
    turned = view.withColumn("action_taken", F.when(F.col("year") == 2025, 2).otherwise(F.col("action_taken")))
    again = {r.source_row: r.probability for r in approval.approval_probabilities(turned).collect()}
    assert all(again[r.source_row] == pytest.approx(r.probability) for r in rows)
    assert approval.approval_probabilities(view.filter("year = 2025")).count() == 0
