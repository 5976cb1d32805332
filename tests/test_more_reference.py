"""More jobs against their DuckDB reference queries at sf0.01."""

from __future__ import annotations

import pytest

from larkspur.plans import geography, lending
from tests.helpers import assert_same_rows

PAIRS = [
    ("state_scorecard", lending.state_scorecard, lending.STATE_SCORECARD_SQL),
    ("income_band_outcomes", lending.income_band_outcomes, lending.INCOME_BAND_OUTCOMES_SQL),
    ("yearly_trend", lending.yearly_trend, lending.YEARLY_TREND_SQL),
    ("denial_reason_slots", lending.denial_reason_slots, lending.DENIAL_REASON_SLOTS_SQL),
    ("ingest_reconciliation", lending.ingest_reconciliation, lending.INGEST_RECONCILIATION_SQL),
    ("top_counties", geography.top_counties, geography.TOP_COUNTIES_SQL),
    ("state_comparison", geography.state_comparison, geography.STATE_COMPARISON_SQL),
]


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, sf001, duck, name, job, sql):
    assert_same_rows([tuple(r) for r in job(spark, sf001).collect()], duck.execute(sql).fetchall())
