"""Staging, dimensions, fact and the thirteen checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larkspur import schema
from larkspur.operators import warehouse
from larkspur.operators.ingest import lending_view
from larkspur.plans import tables
from larkspur.plans.warehouse import build_warehouse_from, published, validate_published
from larkspur.session import fresh_work_dir
from larkspur.sources import store

LOADED = dt.datetime(2026, 1, 2, 3, 4, 5)


def test_profile_hash_null_equals_blank_and_positions_matter(spark):
    cols = list(schema.PROFILE_HASH_COLUMNS)
    base = {c: None for c in cols}
    rows = [
        {**base},
        {**base, cols[0]: "  "},
        {**base, cols[0]: "\t1 "},
        {**base, cols[0]: "1"},
        {**base, cols[1]: "1"},
    ]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ", ".join(f"{c} string" for c in cols))
    h = [r[0] for r in df.select(warehouse.profile_hash()).collect()]
    assert h[0] == h[1]
    assert h[2] == h[3]
    assert h[3] != h[4]
    import hashlib

    assert h[3] == hashlib.sha256(("1" + "|" * 32).encode()).hexdigest()


def test_stage_ids_unique_and_in_file_order(spark, sf0001):
    st = warehouse.stage_records(tables.valid_lines(spark, sf0001), LOADED)
    rows = st.select("stg_row_id", "source_file", "source_row").collect()
    ids = [r.stg_row_id for r in rows]
    assert len(ids) == len(set(ids))
    ordered = sorted(rows, key=lambda r: (r.source_file, r.source_row))
    assert [r.stg_row_id for r in ordered] == sorted(ids)
    assert st.select("load_timestamp").distinct().count() == 1
    assert "applicant_race_observed" not in st.columns


def test_geography_dimension_first_row_wins(spark):
    cols = ["stg_row_id", "state_code", "county_code", "census_tract"] + [a for a, _ in schema.TRACT_ATTRIBUTES]
    base = ["100", "5.5", "70000", "90.1", "30", "40", "25"]
    rows = [
        (2, "CA", "06037", "06037000100", *base),
        (1, "ca", None, "06037000100", "999", *base[1:]),
        (3, "CA", None, None, *base),
        (4, None, "06037", "06037000100", *base),
        (5, "CA", "06037", "06037000200", " ", "x", *base[2:]),
    ]
    ddl = ", ".join(f"{c} {'bigint' if c == 'stg_row_id' else 'string'}" for c in cols)
    d = {(r.state, r.county, r.tract): r for r in warehouse.dim_geography_build(spark.createDataFrame(rows, ddl)).collect()}
    assert set(d) == {("CA", "06037", "06037000100"), ("CA", "UNKNOWN", "UNKNOWN"), ("CA", "06037", "06037000200")}
    assert d[("CA", "06037", "06037000100")].tract_population == 999
    assert d[("CA", "UNKNOWN", "UNKNOWN")].tract_population is None
    assert d[("CA", "06037", "06037000200")].tract_population is None
    assert d[("CA", "06037", "06037000200")].tract_minority_population_percent is None


def test_loan_dimension_nulls_compare_equal(spark):
    cols = list(schema.LOAN_KEY_COLUMNS)
    rows = [("1", "1", "1", None, "2", None, "C"), ("1", "1", "1", None, "2", None, "C"), ("1", None, "1", "1", "1", "1", "1")]
    staging = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    first = warehouse.dim_loan_build(staging)
    assert first.count() == 1
    again = warehouse.dim_loan_build(staging, first)
    assert sorted(r.loan_key for r in again.collect()) == sorted(r.loan_key for r in first.collect())


def test_new_members_get_keys_above_those_in_use(spark):
    old = spark.createDataFrame([(7, "A", "a name"), (3, "B", None)], "lender_key long, lei string, lender_name string")
    staging = spark.createDataFrame([(f"L{i}",) for i in range(500)] + [("A",), (None,)], "lei string").repartition(5)
    rows = {r.lei: r.lender_key for r in warehouse.dim_lender_build(staging, old).collect()}
    assert (rows.pop("A"), rows.pop("B")) == (7, 3)
    assert len(rows) == len(set(rows.values())) == 500 and min(rows.values()) > 7


def test_checks_count_pairs_of_repeated_row_ids(spark):
    staged = [(1, 2024, 5.0, None), (1, 2024, 5.0, None), (2, 2024, None, 1.0), (3, 2023, 1.0, 1.0)]
    facts = [(1, 2024, 5.0, None), (1, 2024, 6.0, None), (2, 2024, None, 1.0), (4, 2023, 0.0, 1.0), (4, 2023, 0.0, 1.0)]
    staging = spark.createDataFrame(staged, "stg_row_id long, activity_year long, loan_amount double, income double")
    fact = spark.createDataFrame(
        [(i, *[None if i == 2 else 1] * 5, *r) for i, *r in facts],
        "source_row_id long, lender_key long, geo_key long, loan_key long, profile_key long, action_key long, "
        "application_year long, loan_amount double, income double",
    )
    names = ("lender", "geo", "loan", "profile")
    dims = {n: spark.createDataFrame([(1,)], f"{k}_key long") for n, k in zip(("dim_lender", "dim_geography", "dim_loan", "dim_applicant_profile"), names)}
    dims["dim_action_taken"] = spark.createDataFrame([(1, 9)], "action_key long, action_taken long")
    found = {r.check: r.actual_count for r in warehouse.warehouse_checks(staging, fact, dims).collect()}
    assert found == {
        "staging_count_equals_fact": 4, "fact_count_equals_staging": 5, "count_difference": 1, "staging_not_empty": 4,
        "duplicate_staging_rows": 2, "duplicate_fact_source_rows": 2, "null_foreign_keys": 1, "orphan_foreign_keys": 1,
        "invalid_action": 4, "nonpositive_amount": 2, "staging_without_fact": 1, "fact_without_staging": 2, "lineage_mismatch": 2,
    }


@pytest.fixture(scope="module")
def built(spark, sf0001):
    root = fresh_work_dir(spark, "warehouse-test")
    checks = build_warehouse_from(spark, tables.valid_lines(spark, sf0001), root, LOADED)
    return root, checks


def test_build_passes_all_checks(built):
    _, checks = built
    rows = checks.collect()
    assert len(rows) == 13 and all(r.status == "PASS" for r in rows)
    assert [r.check for r in rows] == list(warehouse.CHECK_NAMES)


def test_fact_matches_staging_and_is_partitioned(spark, built):
    root, _ = built
    staging, fact, dims = published(spark, root)
    assert fact.count() == staging.count()
    path = store.current_path(spark, root, "fact")
    assert any("application_year=" in f for f in spark.read.parquet(path).inputFiles())


def test_reload_keeps_keys_and_fact(spark, sf0001, built):
    root, _ = built
    _, fact1, dims1 = published(spark, root)
    keys1 = {n: sorted(tuple(r) for r in d.collect()) for n, d in dims1.items()}
    f1 = sorted(tuple(r) for r in fact1.drop("load_timestamp").collect())
    build_warehouse_from(spark, tables.valid_lines(spark, sf0001), root, LOADED)
    _, fact2, dims2 = published(spark, root)
    assert {n: sorted(tuple(r) for r in d.collect()) for n, d in dims2.items()} == keys1
    assert sorted(tuple(r) for r in fact2.drop("load_timestamp").collect()) == f1
    assert validate_published(spark, root).filter("status != 'PASS'").count() == 0


def test_each_check_fails_on_its_defect(spark, built):
    root, _ = built
    staging, fact, dims = published(spark, root)

    def failing(st, fa, ds):
        return {r.check for r in warehouse.warehouse_checks(st, fa, ds).collect() if r.status == "FAIL"}

    one_fact = fact.limit(1)
    assert {"staging_count_equals_fact", "fact_count_equals_staging", "count_difference",
            "duplicate_fact_source_rows"} <= failing(staging, fact.unionByName(one_fact), dims)
    assert "staging_not_empty" in failing(staging.limit(0), fact.limit(0), dims)
    assert "duplicate_staging_rows" in failing(staging.unionByName(staging.limit(1)), fact, dims)
    assert "null_foreign_keys" in failing(staging, fact.withColumn("loan_key", F.lit(None).cast("bigint")), dims)
    assert "orphan_foreign_keys" in failing(staging, fact, {**dims, "dim_lender": dims["dim_lender"].limit(1)})
    bad_action = dims["dim_action_taken"].withColumn("action_taken", F.lit(9).cast("bigint"))
    assert "invalid_action" in failing(staging, fact, {**dims, "dim_action_taken": bad_action})
    assert "nonpositive_amount" in failing(staging, fact.withColumn("loan_amount", F.lit(-1.0)), dims)
    assert "staging_without_fact" in failing(staging, fact.filter("source_row_id % 2 = 0"), dims)
    shifted = fact.withColumn("source_row_id", F.col("source_row_id") + 1)
    assert "fact_without_staging" in failing(staging, shifted, dims)
    assert "lineage_mismatch" in failing(staging, fact.withColumn("income", F.col("income") + 1), dims)


def test_failed_check_publishes_nothing(spark, sf0001):
    root = fresh_work_dir(spark, "warehouse-fail")
    valid = tables.valid_lines(spark, sf0001)
    bad = valid.withColumn("state_code", F.when(F.col("source_row") % 7 == 0, F.lit(None)).otherwise(F.col("state_code")))
    with pytest.raises(Exception):
        build_warehouse_from(spark, bad, root, LOADED)
    assert store.current_version(spark, root) is None


def test_enrichment_apply_is_idempotent(spark, sf0001, tmp_path):
    from larkspur.plans.names import enrich_lenders

    root = fresh_work_dir(spark, "warehouse-names")
    build_warehouse_from(spark, tables.valid_lines(spark, sf0001), root, LOADED)
    payloads = tables.read_table(spark, sf0001, "filer_payloads")
    before = {r.lei: r.lender_key for r in store.read_current(spark, root, "dim_lender").collect()}
    runs = []
    for i in range(2):
        dim = store.read_current(spark, root, "dim_lender")
        summary = enrich_lenders(spark, dim, payloads, f"{tmp_path}/cache{i}", apply=True, warehouse_root=root)
        runs.append(sorted(tuple(r) for r in store.read_current(spark, root, "dim_lender").collect()))
        assert summary.first().total_leis > 0
    assert runs[0] == runs[1]
    after = store.read_current(spark, root, "dim_lender").collect()
    assert {r.lei: r.lender_key for r in after} == before
    assert any(r.lender_name for r in after)
    assert validate_published(spark, root).filter("status != 'PASS'").count() == 0
    dry = enrich_lenders(spark, store.read_current(spark, root, "dim_lender"), payloads, f"{tmp_path}/dry")
    assert dry.count() == 1 and sorted(tuple(r) for r in store.read_current(spark, root, "dim_lender").collect()) == runs[1]
