"""Lender names, display labels, rankings and market observations on small
frames built here."""

from __future__ import annotations

import json
import os

from larkspur.operators import geography, lenders

LEI_A = "AAAAAAAAAAAAAAAAAAA1"
LEI_B = "BBBBBBBBBBBBBBBBBBB2"
LEI_C = "CCCCCCCCCCCCCCCCCCC3"
LEI_D = "DDDDDDDDDDDDDDDDDDD4"


def dim(spark, leis):
    return spark.createDataFrame([(i, l, None) for i, l in enumerate(leis)], "lender_key bigint, lei string, lender_name string")


def payloads(spark, bodies):
    rows = [(i, year, json.dumps(body)) for i, (year, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "payload_id bigint, requested_year int, body string").selectExpr(
        "payload_id", "requested_year", "timestamp'2026-01-01 00:00:00' as fetched_at", "body"
    )


def test_filer_records_are_normalised(spark):
    # Made-up filer list responses.
    body = {"institutions": [
        {"lei": " aaaaaaaaaaaaaaaaaaa1 ", "name": "  Acme\tHome   Loans ", "period": 2024},
        {"LEI": LEI_B, "institutionName": "Beta Bank", "year": "2023"},
        {"institutionId": LEI_C},
        "withheld", None, 42,
    ], "requestedYear": 2025}
    got = {r.lei: (r.lender_name, r.source_year) for r in lenders.read_filer_records(payloads(spark, [(2025, body)])).collect()}
    assert got == {LEI_A: ("Acme Home Loans", 2024), LEI_B: ("Beta Bank", 2023), LEI_C: (None, 2025)}


def test_payload_without_list_fails(spark):
    import pytest

    with pytest.raises(Exception):
        lenders.read_filer_records(payloads(spark, [(2025, {"data": []})])).collect()


def test_resolution_priority_conflict_blank_and_miss(spark):
    filers = spark.createDataFrame([
        (0, LEI_A, "Old Name", 2024), (1, LEI_A, "New Name", 2025),
        (2, LEI_B, "Beta", 2025), (3, LEI_B, "Beta", 2025),
        (4, LEI_C, "One", 2025), (5, LEI_C, "Two", 2025), (6, LEI_C, "Good", 2024),
        (7, "EEEEEEEEEEEEEEEEEEE5", None, 2025), (8, "EEEEEEEEEEEEEEEEEEE5", "Older", 2024),
    ], "payload_id bigint, lei string, lender_name string, source_year int")
    d = dim(spark, [LEI_A, LEI_B.lower(), LEI_C, LEI_D, "EEEEEEEEEEEEEEEEEEE5"])
    got = {r.lei: (r.lender_name, r.source_year, r.status) for r in lenders.resolve_lender_names(d, filers).collect()}
    assert got[LEI_A] == ("New Name", 2025, "matched")
    assert got[LEI_B] == ("Beta", 2025, "matched")
    assert got[LEI_C] == (None, 2025, "duplicate_name_conflict")
    assert got[LEI_D] == (None, None, "unmatched")
    assert got["EEEEEEEEEEEEEEEEEEE5"] == (None, 2025, "blank_name")
    applied = {r.lei: r.lender_name for r in lenders.apply_lender_names(d, lenders.resolve_lender_names(d, filers)).collect()}
    assert applied[LEI_B.lower()] == "Beta" and applied[LEI_C] is None


def test_enrichment_summary_counts(spark):
    filers = spark.createDataFrame([
        (0, LEI_A, "Acme", 2025), (1, LEI_A, "Acme", 2025), (2, LEI_B, None, 2025),
    ], "payload_id bigint, lei string, lender_name string, source_year int")
    d = dim(spark, [LEI_A, LEI_B, LEI_C])
    s = lenders.enrichment_summary(lenders.resolve_lender_names(d, filers), filers).first()
    assert (s.total_leis, s.matched, s.unmatched, s.blank_name, s.duplicate_records) == (3, 1, 2, 1, 1)
    assert abs(s.match_pct - 100 / 3) < 1e-9


def test_name_cache_round_trip_keeps_unicode_and_commas(spark, tmp_path):
    resolved = spark.createDataFrame([
        (LEI_A, "Société Hypothécaire, Émeraude", 2025, "Official HMDA Data Browser filers API", "matched"),
        (LEI_B, None, None, "Official HMDA Data Browser filers API", "unmatched"),
    ], "lei string, lender_name string, source_year int, source string, status string")
    path = os.path.join(str(tmp_path), "cache")
    lenders.write_name_cache(resolved, path)
    back = sorted(tuple(r) for r in lenders.read_name_cache(spark, path).collect())
    assert back == sorted(tuple(r) for r in resolved.collect())


def test_display_labels_suffix_shared_names(spark):
    d = spark.createDataFrame([
        (1, LEI_A, "Acme"), (2, LEI_B, " Acme "), (3, LEI_C, "  "), (4, LEI_D, "Delta"),
    ], "lender_key bigint, lei string, lender_name string")
    got = {r.lei: r.label for r in lenders.lender_display(d).collect()}
    assert got == {LEI_A: "Acme (AAAAA1)", LEI_B: "Acme (BBBBB2)", LEI_C: LEI_C, LEI_D: "Delta"}


def test_rank_breaks_ties_by_lei(spark):
    rows = [(l, a) for l, n in ((LEI_B, 3), (LEI_A, 3), (LEI_C, 1)) for a in [1] * n] + [(LEI_D, 6)]
    view = spark.createDataFrame(rows, "lei string, action_taken bigint")
    got = [(r.lei, r.volume, r.rank) for r in lenders.lender_rank(view).orderBy("rank").collect()]
    assert got == [(LEI_A, 3, 1), (LEI_B, 3, 2), (LEI_C, 1, 3)]


def test_search_order_and_literal_match(spark):
    geo = spark.createDataFrame([(LEI_A, 5), (LEI_B, 50), (LEI_C, 9)], "lei string, volume bigint")
    d = spark.createDataFrame([(1, LEI_A, "Acme"), (2, LEI_B, "Acme Bank"), (3, LEI_C, "100% Lending")],
                              "lender_key bigint, lei string, lender_name string")
    got = [r.lei for r in lenders.search_lenders(geo, d, " acme ").collect()]
    assert got == [LEI_A, LEI_B]
    assert [r.lei for r in lenders.search_lenders(geo, d, "0%").collect()] == [LEI_C]
    assert [r.lei for r in lenders.search_lenders(geo, d, "").collect()] == [LEI_B, LEI_C, LEI_A]


def markets(spark, rows):
    return spark.createDataFrame(rows, "code string, volume bigint, decisions bigint, denials bigint").selectExpr(
        "code", "volume", "decisions", "denials", "denials / nullif(decisions, 0) as denial_rate",
        "cast(null as double) as origination_rate",
    )


def test_market_observations(spark):
    rows = markets(spark, [("06", 500, 500, 100), ("48", 300, 300, 90), ("12", 200, 200, 80)])
    got = {r.observation: (r.value, r.code, r.other_code) for r in geography.market_observations(rows, "denial_rate").collect()}
    assert got["leader"][1] == "12"
    assert abs(got["top3_share"][0] - 100.0) < 1e-9
    assert abs(got["denial_spread"][0] - 20.0) < 1e-9 and got["denial_spread"][1:] == ("12", "06")
    assert geography.market_observations(markets(spark, []), "volume").count() == 0


def test_selection_observations(spark):
    rows = markets(spark, [("48001", 300, 300, 90), ("48002", 700, 700, 140), ("48003", 100, 100, 50)])
    scope = spark.createDataFrame(
        [("selected", 300, 0.30), ("parent", 1000, 0.25)], "role string, volume bigint, denial_rate double"
    )
    got = {r.observation: (r.value, r.detail) for r in geography.selection_observations(rows, scope, "48001", "denial_rate").collect()}
    assert got["rank"] == (2.0, 3)
    assert abs(got["share_of_parent"][0] - 30.0) < 1e-9
    assert abs(got["denial_gap_points"][0] - 5.0) < 1e-9


def test_quintiles_share_ties_and_skip_nulls(spark):
    rows = spark.createDataFrame(
        [("a", 1.0), ("b", 2.0), ("c", 2.0), ("d", 3.0), ("e", 5.0), ("f", None)], "code string, volume double"
    )
    got = {r.code: r.bucket for r in geography.metric_quintiles(rows, "volume").collect()}
    assert got == {"a": 0, "b": 1, "c": 1, "d": 3, "e": 4, "f": None}
