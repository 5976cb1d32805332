"""Values of lending operators against plain Python over made-up records."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict

import pytest

from larkspur import schema
from larkspur.operators import columns, geography, lenders, metrics, profile, warehouse
from larkspur.plans import lending

FIELDS = ("year", "state", "purpose", "county", "tract", "lei", "action_taken", "loan_amount", "income")
TYPES = "year long, state string, purpose string, county string, tract string, lei string, action_taken long, loan_amount double, income double"
COUNTS = ("records", "volume", "decisions", "originations", "denials")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    counties = {"CA": ["06037", "06001", "UNKNOWN", "32003"], "TX": ["48201", "48113"], None: ["UNKNOWN"]}
    out = []
    for _ in range(600):
        state = rng.choice(["CA", "CA", "TX", None])
        county = rng.choice(counties[state])
        lei = f"LENDER{min(int(rng.expovariate(0.2)), 19):02d}"
        out.append((
            rng.choice([2023, 2024]), state, rng.choice(["1", "2", "31", None]), county, county + "000100", lei,
            rng.choice([1, 1, 2, 3, 4, 5, 6, 6, 7, 8]), rng.choice([None, 105000.0, 255000.0]), rng.choice([None, 40.0, 55.0, 90.0]),
        ))
    return out + [(2023, "CA", "1", "06001", "x", "ONLYBOUGHT", 6, 5.0, None)]


@pytest.fixture(scope="module")
def view(spark, rows):
    return spark.createDataFrame(rows, TYPES).cache()


def counts(records):
    actions = [r[6] for r in records]
    return (
        len(actions), sum(a != 6 for a in actions), sum(a in (1, 2, 3) for a in actions), actions.count(1), actions.count(3)
    )


def rates(c):
    return (c[3] / c[2], c[4] / c[2]) if c[2] else (None, None)


def grouped(rows, *fields):
    at = [FIELDS.index(f) for f in fields]
    out = defaultdict(list)
    for r in rows:
        out[tuple(r[i] for i in at)].append(r)
    return out


def top(rows, n):
    volumes = {k[0]: counts(v)[1] for k, v in grouped(rows, "lei").items()}
    return sorted((x for x in volumes.items() if x[1]), key=lambda x: (-x[1], x[0]))[:n]


def mean(values):
    values = [v for v in values if v is not None]
    return statistics.fmean(values) if values else None


def test_lenders_are_ranked_without_ties(view, rows):
    found = [(r.lei, r.volume, r.rank, r.top10, r.top15) for r in lenders.lender_rank(view).orderBy("rank").collect()]
    assert found == [(lei, n, i, i <= 10, i <= 15) for i, (lei, n) in enumerate(top(rows, 99), 1)]


def test_lenders_of_one_volume_are_ranked_by_lei(spark):
    same = spark.range(3000).selectExpr("2024L as year", "format_string('L%05d', (id * 7) % 3000) as lei", "1L as action_taken")
    found = [(r.lei, r.rank) for r in lenders.lender_rank(same).orderBy("rank").collect()]
    assert found == [(f"L{i:05d}", i + 1) for i in range(3000)]


def test_scorecard_of_the_top_lenders(spark, view, rows):
    display = spark.createDataFrame([(lei, f"Name {lei}") for lei, _ in top(rows, 99)][1:], "lei string, label string")
    found = {r.lei: tuple(r) for r in lenders.top_lender_scorecard(view, display, n=5).collect()}
    members = top(rows, 5)
    by_lei = grouped(rows, "lei")
    want = {lei: (i, by_lei[lei,]) for i, (lei, _) in enumerate(members, 1)}
    want[None] = (None, [r for lei, _ in members for r in by_lei[lei,]])
    assert found.keys() == want.keys()
    for lei, (rank, own) in want.items():
        label = "Total" if lei is None else lei if rank == 1 else f"Name {lei}"
        c = counts(own)
        assert found[lei] == pytest.approx((rank, lei, label, c[1], *rates(c), mean(r[7] for r in own if r[6] == 1)))


@pytest.mark.parametrize("segment", ["state", "purpose"])
def test_segments_of_the_top_lenders_add_up(view, rows, segment):
    members = dict(top(rows, 10))
    cells = grouped([r for r in rows if r[5] in members], "lei", segment)
    found = {(r.lei, r.segment): (r.volume, r.share) for r in lenders.top_lender_segments(view, segment).collect()}
    assert found == {k: (counts(v)[1], pytest.approx(counts(v)[1] / members[k[0]])) for k, v in cells.items()}
    checks = lenders.segment_reconciliation(view, segment).collect()
    assert {(r.lei, r.total_volume, r.segment_sum, r.difference, r.status) for r in checks} == {(k, n, n, 0, "PASS") for k, n in members.items()}


def test_county_comparison_and_ranks(spark, view, rows):
    ref = spark.createDataFrame([("06037", "CA", "Los Angeles"), ("06001", "CA", "Alameda"), ("32003", "NV", "Clark")], "county_fips string, state string, name string")
    mart = metrics.geography_metrics(view)
    found = geography.county_comparison(mart, ref, "CA", year=2024)
    names = {"06037": ("Los Angeles", True), "06001": ("Alameda", True), "UNKNOWN": ("County not reported", False), "32003": ("Unmapped county (32003)", False)}
    cells = {k[0]: counts(v) for k, v in grouped([r for r in rows if r[:2] == (2024, "CA")], "county").items()}
    order = sorted(cells, key=lambda c: (-cells[c][1], c))
    want = [(i, c, "CA", *names[c], *cells[c], *rates(cells[c])) for i, c in enumerate(order, 1)]
    assert [tuple(r) for r in found.orderBy("position").collect()] == [pytest.approx(w) for w in want]
    ranked = sorted(cells, key=lambda c: (-rates(cells[c])[1], -cells[c][1], c))
    assert [(r.code, r.rank) for r in geography.rank_markets(found, "denial_rate").orderBy("rank").collect()] == [(c, i) for i, c in enumerate(ranked, 1)]
    scope = {r.role: r for r in geography.scope_metrics(mart, ref, "CA", "06001", lei="LENDER00").collect()}
    own = [r for r in rows if r[5] == "LENDER00" and r[1] == "CA"]
    for role, name, part in (("selected", "Alameda", [r for r in own if r[3] == "06001"]), ("parent", "California", own)):
        assert (scope[role].scope_name, *(scope[role][c] for c in COUNTS)) == (name, *counts(part))


def test_lender_volume_carries_names(spark, view, rows):
    dim = spark.createDataFrame([("LENDER00", "First"), ("LENDER01", None)], "lei string, lender_name string")
    found = {tuple(r)[:4]: (r.lender_name, r.volume) for r in metrics.lender_volume(view, dim).collect()}
    cells = grouped(rows, "year", "state", "purpose", "lei")
    assert found == {k: ("First" if k[3] == "LENDER00" else None, counts(v)[1]) for k, v in cells.items()}


def test_geographic_and_borrower_summaries(spark, view, rows):
    attributes = [a for a, _ in schema.TRACT_ATTRIBUTES]
    dim = spark.createDataFrame([("CA", "06037", "06037000100", *range(7))], ", ".join(["state string, county string, tract string", *(f"{a} long" for a in attributes)]))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in metrics.geographic_analysis(view, dim).collect()}
    cells = grouped([r for r in rows if r[1]], "state", "county", "tract")
    assert found.keys() == cells.keys()
    for key, own in cells.items():
        sums = [f([r[i] for r in own if r[i] is not None] or [None]) for i in (7, 8) for f in (lambda v: sum(v) if v != [None] else None, mean)]
        known = tuple(range(7)) if key[1] == "06037" else (None,) * 7
        assert found[key] == pytest.approx((*known, len(own), *sums))
    people = [(*[None] * 10, "1" if r[6] % 2 else None, "25-34", "1", r[8]) for r in rows]
    table = spark.createDataFrame(people, ", ".join([*(f"{c} string" for c in metrics.BORROWER_COLUMNS), "income double"]))
    for r in metrics.borrower_analysis(table).collect():
        own = [p[13] for p in people if p[:13] == tuple(r)[:13]]
        assert tuple(r)[13:] == pytest.approx((len(own), mean(own), statistics.median(x for x in own if x is not None)))


def test_field_quality_counts_missing_and_invalid(spark):
    staged = [(1999, "A", 0.0, -1.0), (2024, " ", None, None), (None, None, 5.0, 0.0), (2031, "B", -2.0, 3.0)]
    table = spark.createDataFrame(staged, "activity_year long, lei string, loan_amount double, income double")
    assert {tuple(r) for r in warehouse.field_quality(table).collect()} == {("activity_year", 1, 2), ("lei", 1, 1), ("loan_amount", 1, 2), ("income", 1, 1)}


def test_column_names_are_normalised(spark):
    table = spark.createDataFrame([(1, 2, 3)], "` Activity-Year ` int, `co-applicant__race 1` int, `_x_` int")
    assert columns.normalize_columns(table).columns == ["activity_year", "co_applicant__race_1", "_x_"]
    assert columns.normalize_columns(table, collapse=True).columns == ["activity_year", "co_applicant_race_1", "x"]
    with pytest.raises(ValueError, match="collide"):
        columns.normalize_columns(table.toDF("a b", "a-b", "c"))


def test_filers_without_a_warehouse_lender_are_left_out(spark):
    dim = spark.createDataFrame([(" aa ",), ("BB",), ("",), (None,)], "lei string")
    filers = spark.createDataFrame([(1, "AA", "a", 2024), (1, "AA", "a", 2024), (2, "CC", "c", 2024), (3, None, "n", 2024), (4, "", "e", 2024)], "payload_id long, lei string, lender_name string, source_year int")
    assert [tuple(r) for r in lenders.filers_in_warehouse(filers, dim).collect()] == [(1, "AA", "a", 2024)] * 2


def test_keys_tell_null_from_empty_and_shifted_values(spark):
    made_up = [("a", ""), ("", "a"), ("a", None), (None, "a"), ("a", None), ("1:a", "-"), ("-", "1:a")]
    table = spark.createDataFrame(made_up, "x string, y string")
    assert tuple(profile.key_uniqueness(table, ["x", "y"]).first()) == (7, len(set(made_up)), 1, False)
