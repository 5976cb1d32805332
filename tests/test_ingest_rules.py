"""Typing, rejection rules, the valid/rejected split and file checks on
small frames built here (including odd rows)."""

from __future__ import annotations

from pyspark.sql import functions as F

from larkspur.functions.text import parse_double, parse_integer, strip
from larkspur.operators import ingest
from larkspur.sources.manifest import manifest_violations, source_manifest
from larkspur.sources.raw import read_raw_records

COLS = ["source_file", "source_row", "activity_year", "action_taken", "loan_amount", "income", "lei", "state_code"]


def lines(spark, rows, cols=COLS):
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'source_row' else 'string'}" for c in cols))


def tagged(spark, rows):
    return ingest.tag_rejections(ingest.clean_records(read_raw_records(lines(spark, rows))))


def test_number_parsing_is_strict(spark):
    vals = ["1", " 12 ", "\t7", "+5", "1.0", "2024.0", "9x", "2.55e5", ".5", "NaN", "Infinity", "1d", "0x1p3",
            "1e999", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = {r.v: (r.i, r.d) for r in df.select("v", parse_integer("v").alias("i"), parse_double("v").alias("d")).collect()}
    assert got["1"] == (1, 1.0) and got[" 12 "] == (12, 12.0) and got["\t7"] == (7, 7.0)
    assert got["+5"] == (5, 5.0)
    assert got["1.0"] == (None, 1.0) and got["2024.0"] == (None, 2024.0)
    assert got["9x"] == (None, None)
    assert got["2.55e5"] == (None, 255000.0) and got[".5"] == (None, 0.5)
    for bad in ("NaN", "Infinity", "1d", "0x1p3", "1e999", ""):
        assert got[bad] == (None, None), bad


def test_strip_removes_tabs_and_unicode_spaces(spark):
    df = spark.createDataFrame([("\t a b  　",)], "v string")
    assert df.select(strip("v")).first()[0] == "a b"


def test_null_tokens_exact_and_case_sensitive(spark):
    raw = read_raw_records(lines(spark, [
        ("f.csv", 1, "NA", " NA", "Exempt", "n/a", "na", "#N/A N/A"),
    ]))
    r = raw.first()
    assert r.activity_year is None
    assert r.action_taken == " NA"  # padded marker stays text
    assert r.loan_amount is None and r.income is None
    assert r.lei == "na"  # lower-case 'na' is not a marker
    assert r.state_code is None


def test_lei_blank_spellings_become_null(spark):
    rows = [("hmda_2024_ca.csv", i, "2024", "1", "100", "1", lei, "CA")
            for i, lei in enumerate(["12345678901234567890", "", "  ", "NA", " N/A ", "nan", "<NA>", " abc "])]
    got = [r.lei for r in tagged(spark, rows).orderBy("source_row").collect()]
    assert got == ["12345678901234567890", None, None, None, None, None, None, "abc"]


def test_actions_split_three_valid_three_rejected(spark):
    rows = [("hmda_2024_ca.csv", i, "2024", a, "100000", "50", "L1", "CA")
            for i, a in enumerate(["1", "5", "9", "0", None, "2"])]
    t = tagged(spark, rows)
    assert ingest.valid_records(t).count() == 3
    assert ingest.rejected_records(t).count() == 3


def test_reasons_in_fixed_order(spark):
    rows = [
        ("hmda_2024_ca.csv", 1, None, "1", "100", "1", None, "CA"),
        ("hmda_2024_ca.csv", 2, "2024", "1", "-100", "1", None, "CA"),
        ("hmda_2024_ca.csv", 3, "2024", "1", None, "1", "L", "CA"),  # NULL amount passes
        ("hmda_2024_ca.csv", 4, "1.0", "1.0", "0", "x", "L", "CA"),
    ]
    got = {r.source_row: r.rejection_reason for r in tagged(spark, rows).collect()}
    assert got[1] == "missing_activity_year;missing_lei"
    assert got[2] == "missing_lei;invalid_loan_amount"
    assert got[3] == ""
    assert got[4] == "missing_activity_year;invalid_action_taken;invalid_loan_amount"


def test_identical_rows_all_kept(spark):
    rows = [("hmda_2024_ca.csv", 7, "2024", "1", "100", "1", "L", "CA")] * 1000
    t = tagged(spark, rows)
    assert ingest.valid_records(t).count() == 1000


def test_reconciliation_balances_and_counts_rules(spark):
    rows = [
        ("hmda_2024_ca.csv", 1, "2024", "1", None, "50", "L1", "CA"),
        ("hmda_2024_ca.csv", 2, "2024", "1", "100", None, "L1", "CA"),
        ("hmda_2024_ca.csv", 3, "2024", "1", "0", "50", "L1", "CA"),
        ("hmda_2024_ca.csv", 4, "2024", "1", "-100", "50", "L1", "CA"),
        ("hmda_2024_ca.csv", 5, "2024", "1", "100", "50", None, "CA"),
        ("hmda_2024_ca.csv", 6, "2024", "1", "100", "50", "", "CA"),
        ("hmda_2025_multi_state.csv", 1, "2025", "3", "100", "50", "L2", " tx"),
        ("hmda_2025_multi_state.csv", 2, "2025", "3", "100", "50", "L2", "FL"),
        ("input.csv", 1, "2025", "3", "100", "50", "L2", "FL"),  # unconventional: ignored
    ]
    rec = {(r.level, r.bucket): (r.total_rows, r.valid_rows, r.rejected_rows)
           for r in ingest.ingest_reconciliation(tagged(spark, rows)).collect()}
    assert rec[("overall", "all")] == (8, 4, 4)
    assert rec[("file", "hmda_2024_ca.csv")] == (6, 2, 4)
    assert rec[("year", "2025")] == (2, 2, 0)
    assert rec[("state", "TX")] == (1, 1, 0) and rec[("state", "CA")] == (6, 2, 4)
    assert rec[("rule", "missing_lei")] == (2, 0, 2)
    assert rec[("rule", "invalid_loan_amount")] == (2, 0, 2)
    assert rec[("rule", "missing_activity_year")] == (0, 0, 0)
    assert ("file", "input.csv") not in rec
    for (level, _), (t, v, r) in rec.items():
        if level != "rule":
            assert t == v + r


def test_source_mismatches_and_missing_states(spark):
    rows = [
        ("hmda_2024_ca.csv", 1, "2023", "1", "1", "1", "L", "CA"),
        ("hmda_2024_ca.csv", 2, "2024", "1", "1", "1", "L", "tx"),
        ("hmda_2024_ca.csv", 3, None, "1", "1", "1", "L", None),
        ("hmda_2025_multi_state.csv", 1, "2025", "1", "1", "1", "L", "GA"),
        ("hmda_2025_multi_state.csv", 2, "2025", "1", "1", "1", "L", "CA"),
        ("late.csv", 1, "2022", "1", "1", "1", "L", "GA"),
    ]
    clean = ingest.clean_records(read_raw_records(lines(spark, rows)))
    got = {(r.file_name, r.kind, r.observed): r.rows for r in ingest.source_mismatches(clean).collect()}
    assert got == {
        ("hmda_2024_ca.csv", "year", "2023"): 1,
        ("hmda_2024_ca.csv", "year", None): 1,
        ("hmda_2024_ca.csv", "state", "TX"): 1,
        ("hmda_2024_ca.csv", "state", None): 1,
        ("hmda_2025_multi_state.csv", "state", "GA"): 1,
    }
    missing = {r.state for r in ingest.missing_states(clean).collect()}
    assert missing == {"FL", "IL", "NY", "TX"}


def test_manifest_names_and_scope(spark):
    listing = spark.createDataFrame([
        ("/l/hmda_2023_ca.csv", 10), ("/l/HMDA_2023_TX.csv", 10), ("/l/hmda_2024_Fl.csv", 10),
        ("/l/hmda_2025_MULTI_STATE.csv", 10), ("/l/notes.csv", 10), ("/l/empty_export.csv", 0),
        ("/l/hmda_2024_ca.csv.bak", 10),
    ], "path string, size_bytes bigint")
    m = {r.file_name: (r.year, r.state, r.is_multi_state) for r in source_manifest(listing).collect()}
    assert m == {
        "hmda_2023_ca.csv": (2023, "CA", False), "hmda_2024_Fl.csv": (2024, "FL", False),
        "hmda_2025_MULTI_STATE.csv": (2025, None, True),
    }
    assert manifest_violations(source_manifest(listing, keep_size=True)).count() == 0


def test_manifest_violations_cases(spark):
    def viol(paths):
        listing = spark.createDataFrame(paths, "path string, size_bytes bigint")
        return {(r.violation, r.file_name) for r in manifest_violations(source_manifest(listing, keep_size=True)).collect()}

    assert viol([("/l/hmda_2023_ca.csv", 1), ("/l/hmda_2024_multi_state.csv", 1)]) == set()
    assert viol([("/l/hmda_2024_ca.csv", 1), ("/l/hmda_2024_multi_state.csv", 1)]) == {
        ("ambiguous_year", "hmda_2024_ca.csv"), ("ambiguous_year", "hmda_2024_multi_state.csv")}
    assert viol([("/l/hmda_2022_ca.csv", 1)]) == {("unsupported_year", "hmda_2022_ca.csv")}
    assert viol([("/l/hmda_2023_ga.csv", 1)]) == {("unsupported_state", "hmda_2023_ga.csv")}
    assert viol([("/l/notes.csv", 1)]) == {("no_files", None)}
    assert viol([("/l/hmda_2023_ca.csv", 0)]) == {("empty_file", "hmda_2023_ca.csv")}


def test_canonical_geography_falls_back_to_tract(spark):
    df = spark.createDataFrame([
        ("tx", None, "48113007206"), (" CA", "06037", None), ("NY", None, None), ("FL", "  ", "12086000100"),
    ], "state_code string, county_code string, census_tract string")
    geo = ingest.canonical_geography_columns()
    got = [tuple(r) for r in df.select(geo["state"], geo["county"], geo["tract"]).collect()]
    assert got == [("TX", "48113", "48113007206"), ("CA", "06037", "UNKNOWN"), ("NY", "UNKNOWN", "UNKNOWN"),
                   ("FL", "12086", "12086000100")]


def test_partition_count_does_not_change_results(spark, sf0001):
    from larkspur.plans import lending

    a = sorted(tuple(r) for r in lending.executive_kpis(spark, sf0001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in lending.executive_kpis(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    assert F is not None
