"""Lending metrics over valid records.

Every function takes the lending view (`operators.ingest.lending_view`:
valid records with year, state, purpose, county and tract) and optional
equality filters, and returns an aggregate DataFrame. Each is one scan and
one hash aggregation with map-side partial aggregation, so skewed keys
(one lender with a tenth of the rows, one heavy county per state) are
pre-combined in every task before the shuffle. Windows only ever run over
the small aggregated rows, never over records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur import schema
from larkspur.functions import labels as L
from larkspur.functions import measures as M
from larkspur.functions.filters import Filters, apply_filters

RATE_COLUMNS = ("origination_rate", "denial_rate")


def _with_rates(df: DataFrame) -> DataFrame:
    return df.select("*", *M.decision_rates())


def executive_kpis(view: DataFrame, f: Filters | None = None) -> DataFrame:
    """The five headline KPIs by year and state, with their counts."""
    v = apply_filters(view, f)
    agg = v.groupBy("year", "state").agg(
        *M.geography_counts(), M.avg_originated_amount(), M.median_income()
    )
    return agg.select(
        "year", "state", "records", "volume", "decisions", "originations", "denials",
        *M.decision_rates(), "avg_originated_amount", "median_income",
    )


def outcome_counts(view: DataFrame, f: Filters | None = None) -> DataFrame:
    """Records per outcome code 1-8 per (year, state), zeros included."""
    v = apply_filters(view, f)
    agg = v.groupBy("year", "state").agg(
        M.records().alias("all_records"), *[M.action_count(a) for a in schema.ACTION_CODES]
    )
    stack = ", ".join(f"{a}L, action_{a}" for a in schema.ACTION_CODES)
    long = agg.selectExpr(
        "year", "state", "all_records",
        f"stack({len(schema.ACTION_CODES)}, {stack}) as (action_taken, records)",
    )
    return long.select(
        "year", "state", F.col("action_taken").cast("bigint").alias("action_taken"),
        L.action_label("action_taken").alias("action_label"),
        F.col("records").cast("bigint").alias("records"),
        M.rate("records", "all_records").alias("share_of_records"),
    )


def process_rates(view: DataFrame, f: Filters | None = None) -> DataFrame:
    """Withdrawal and incomplete-file rates over application volume."""
    v = apply_filters(view, f)
    agg = v.groupBy("year", "state", "purpose").agg(
        M.volume(),
        F.count_if(M.is_action(schema.WITHDRAWN_ACTION)).alias("withdrawn"),
        F.count_if(M.is_action(schema.INCOMPLETE_ACTION)).alias("incomplete"),
    )
    return agg.select(
        "*",
        M.rate("withdrawn", "volume").alias("withdrawal_rate"),
        M.rate("incomplete", "volume").alias("incomplete_rate"),
    )


def distinct_entities(view: DataFrame, f: Filters | None = None) -> DataFrame:
    """Distinct lenders and canonical counties per (year, state)."""
    v = apply_filters(view, f)
    return v.groupBy("year", "state").agg(
        F.count_distinct("lei").alias("lenders"),
        F.count_distinct("county").alias("counties"),
    )


CUBE_DIMS = ("year", "state", "purpose")
_CUBE_FLAGS = ("g_year", "g_state", "g_purpose")


def _histogram_median(n: Column, pos_rank: Column, value: Column, cum: Column, count: Column) -> Column:
    """The value at 0-based rank `pos_rank` of a histogram ordered by value,
    given each row's running count `cum` and own `count`."""
    return F.max(F.when((count > 0) & (cum - count <= pos_rank) & (pos_rank < cum), value))


def executive_cube(view: DataFrame) -> DataFrame:
    """Full cube of (year, state, purpose); rolled-up levels are year 0 and
    state/purpose 'ALL', detected with grouping(), not NULL.

    The records are first reduced to one row per (year, state, purpose,
    income) with every additive count (a map-side combined hash
    aggregate), and the eight grouping sets are formed over those rows, so
    the cube's expansion never touches the records. The exact median
    income of each cell is read off that cell's income histogram: the
    values at ranks floor and ceil of (n - 1) / 2, interpolated as Spark's
    exact percentile does. A cell's histogram has one row per distinct
    income, so the largest (national) cell is bounded by the income domain,
    not by the record count.
    """
    return cube_of_cells(income_cells(view))


def income_cells(view: DataFrame, *by: str) -> DataFrame:
    """Every additive count of the cube by (year, state, purpose, income), and by further columns.

    Cells of separate parts of the records add up to those of all of them."""
    additive = [
        *M.population_counts(), *[M.action_count(a) for a in schema.ACTION_CODES],
        M.originated_amount_sum(), M.originated_count(),
    ]
    return view.groupBy(*by, *CUBE_DIMS, "income").agg(*additive)


def cube_of_cells(fine: DataFrame) -> DataFrame:
    """The executive cube of the records that `income_cells` counted."""
    names = ["records", "volume", "decisions", *[f"action_{a}" for a in schema.ACTION_CODES],
             "originated_amount_sum", "originated_count"]
    sets = [[*[d for d, keep in zip(CUBE_DIMS, mask) if keep], "income"]
            for mask in ((a, b, c) for a in (1, 0) for b in (1, 0) for c in (1, 0))]
    cells = fine.groupingSets(sets, *CUBE_DIMS, "income").agg(
        *[F.grouping(d).alias(g) for d, g in zip(CUBE_DIMS, _CUBE_FLAGS)],
        *[F.sum(c).alias(c) for c in names],
    )
    key = [*_CUBE_FLAGS, *CUBE_DIMS]
    count = F.when(F.col("income").isNotNull(), F.col("records")).otherwise(F.lit(0))
    running = Window.partitionBy(*key).orderBy("income").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = cells.select(
        "*", count.alias("hist_count"), F.sum(count).over(running).alias("cum"),
        F.sum(count).over(Window.partitionBy(*key)).alias("n"),
    )
    position = (F.col("n") - 1).cast("double") * 0.5
    lower, higher = F.floor(position), F.ceil(position)
    at = lambda rank: _histogram_median(F.col("n"), rank, F.col("income"), F.col("cum"), F.col("hist_count"))
    agg = hist.groupBy(*key).agg(
        *[F.sum(c).alias(c) for c in names],
        F.sum(F.col("income") * F.col("hist_count")).alias("income_sum"),
        F.max("n").alias("n"),
        at(lower).alias("v_low"), at(higher).alias("v_high"),
    )
    p = (F.col("n") - 1).cast("double") * 0.5
    lo, hi = F.floor(p).cast("double"), F.ceil(p).cast("double")
    median = (
        F.when(F.col("n") == 0, F.lit(None).cast("double"))
        .when((lo == hi) | (F.col("v_low") == F.col("v_high")), F.col("v_low"))
        .otherwise((hi - p) * F.col("v_low") + (p - lo) * F.col("v_high"))
    )
    return agg.select(
        F.when(F.col("g_year") == 1, F.lit(0).cast("bigint")).otherwise(F.col("year")).alias("year"),
        F.when(F.col("g_state") == 1, F.lit("ALL")).otherwise(F.col("state")).alias("state"),
        F.when(F.col("g_purpose") == 1, F.lit("ALL")).otherwise(F.col("purpose")).alias("purpose"),
        *names[:-2],
        F.col("originated_amount_sum"), F.col("originated_count"),
        F.when(F.col("n") > 0, F.col("income_sum") / F.col("n")).alias("avg_income"),
        median.alias("median_income"),
    )


def county_volume(view: DataFrame) -> DataFrame:
    """Application volume by (year, state, county, purpose); zero-volume
    groups stay."""
    return view.groupBy("year", "state", "county", "purpose").agg(M.volume())


def geography_metrics(view: DataFrame) -> DataFrame:
    """Record, volume, decision, origination and denial counts by (year,
    state, county, lei): additive, so any subset sums to a direct query."""
    return view.groupBy("year", "state", "county", "lei").agg(*M.geography_counts())


def lender_volume(view: DataFrame, dim_lender: DataFrame) -> DataFrame:
    """Application volume by (year, state, purpose, lei) with the lender's
    name from the lender dimension (one row per LEI)."""
    agg = view.groupBy("year", "state", "purpose", "lei").agg(M.volume())
    names = dim_lender.select("lei", "lender_name")
    return agg.join(names, "lei", "left").select(
        "year", "state", "purpose", "lei", "lender_name", "volume"
    )


LENDER_COUNTS = ("records", "volume", "decisions", "originations", "denials")


def lender_cells(view: DataFrame, *by: str) -> DataFrame:
    """The counts behind the county, lender and geography marts by (year, state, county,
    purpose, lei), and by further columns. Cells of separate parts of the records add up."""
    return view.groupBy(*by, "year", "state", "county", "purpose", "lei").agg(*M.geography_counts())


def marts_of_cells(incomes: DataFrame, lenders: DataFrame, dim_lender: DataFrame) -> dict[str, DataFrame]:
    """The four marts of the records that `income_cells` and `lender_cells` counted."""
    volume = F.sum("volume").alias("volume")
    by_lender = lenders.groupBy("year", "state", "purpose", "lei").agg(volume)
    return {
        "executive_cube": cube_of_cells(incomes),
        "county_volume": lenders.groupBy("year", "state", "county", "purpose").agg(volume),
        "lender_volume": by_lender.join(dim_lender.select("lei", "lender_name"), "lei", "left").select(
            "year", "state", "purpose", "lei", "lender_name", "volume"
        ),
        "geography_metrics": lenders.groupBy("year", "state", "county", "lei").agg(
            *[F.sum(c).alias(c) for c in LENDER_COUNTS]
        ),
    }


def state_scorecard(view: DataFrame, f: Filters | None = None) -> DataFrame:
    """The five headline KPIs per state."""
    v = apply_filters(view, f)
    agg = v.groupBy("state").agg(
        M.volume(), M.decisions(), M.originations(), M.denials(),
        M.avg_originated_amount(), M.median_income(),
    )
    return agg.select(
        "state", L.state_label("state").alias("state_label"), "volume", *M.decision_rates(),
        "avg_originated_amount", "median_income",
    )


def yearly_trend(view: DataFrame, f: Filters | None = None) -> DataFrame:
    """Volume by (year, state) and (year, purpose), and per-year totals with
    decision rates. One aggregation feeds all three breakdowns."""
    v = apply_filters(view, f)
    base = v.groupBy("year", "state", "purpose").agg(
        M.volume(), M.decisions(), M.originations(), M.denials()
    )
    null_rate = F.lit(None).cast("double")
    by_state = base.groupBy("year", F.col("state").alias("value")).agg(
        F.sum("volume").alias("volume")
    ).select(F.lit("state").alias("breakdown"), "year", "value", "volume",
             null_rate.alias("origination_rate"), null_rate.alias("denial_rate"))
    by_purpose = base.groupBy("year", F.col("purpose").alias("value")).agg(
        F.sum("volume").alias("volume")
    ).select(F.lit("purpose").alias("breakdown"), "year", "value", "volume",
             null_rate.alias("origination_rate"), null_rate.alias("denial_rate"))
    totals = base.groupBy("year").agg(
        *[F.sum(c).alias(c) for c in ("volume", "decisions", "originations", "denials")]
    ).select(F.lit("total").alias("breakdown"), "year", F.lit("ALL").alias("value"), "volume",
             *M.decision_rates())
    out = by_state.unionByName(by_purpose).unionByName(totals)
    return out.withColumn("volume", F.col("volume").cast("bigint"))


def year_over_year(view: DataFrame, f: Filters | None = None, by: str = "state") -> DataFrame:
    """Latest year in context against exactly that year - 1, per `by` group.

    The prior year ignores the year filter but keeps the others; a gap year
    is not a prior (a range frame, not lag). Works on per-(group, year)
    aggregates only.
    """
    f = f or Filters()
    v = apply_filters(view, f.without("year"))
    per_year = v.groupBy(by, "year").agg(M.volume(), M.decisions(), M.originations(), M.denials())
    per_year = per_year.select("*", *M.decision_rates())
    w = Window.partitionBy(by).orderBy("year").rangeBetween(-1, -1)
    prior = {
        "prior_rows": F.count(F.lit(1)).over(w),
        "prior_volume": F.max("volume").over(w),
        "prior_origination_rate": F.max("origination_rate").over(w),
        "prior_denial_rate": F.max("denial_rate").over(w),
    }
    with_prior = per_year.withColumns(prior)
    in_context = with_prior if f.year is None else with_prior.filter(F.col("year") == f.year)
    latest = Window.partitionBy(by)
    current = in_context.withColumn("current_year", F.max("year").over(latest)).filter(
        F.col("year") == F.col("current_year")
    )
    has_prior = F.col("prior_rows") > 0
    return current.select(
        by,
        F.col("current_year").cast("bigint").alias("current_year"),
        (F.col("current_year") - 1).cast("bigint").alias("prior_year"),
        "volume",
        F.when(has_prior, F.col("prior_volume")).alias("prior_volume"),
        F.when(has_prior, M.rate(F.col("volume") - F.col("prior_volume"), "prior_volume")).alias(
            "volume_change"
        ),
        F.when(has_prior, 100.0 * (F.col("origination_rate") - F.col("prior_origination_rate"))).alias(
            "origination_rate_change_pts"
        ),
        F.when(has_prior, 100.0 * (F.col("denial_rate") - F.col("prior_denial_rate"))).alias(
            "denial_rate_change_pts"
        ),
        F.concat(F.col("current_year").cast("string"), F.lit(" vs "),
                 (F.col("current_year") - 1).cast("string")).alias("label"),
    )


def record_labels(view: DataFrame) -> DataFrame:
    """Each valid record's report labels."""
    return view.select(
        "source_file", "source_row",
        L.action_label("action_taken").alias("action_label"),
        L.purpose_label("loan_purpose").alias("purpose_label"),
        L.sex_label("applicant_sex").alias("sex_label"),
        L.race_label().alias("race_label"),
        L.income_band("income").alias("income_band"),
        L.income_band_key("income").alias("income_band_key"),
        L.county_label("state", "county").alias("county_label"),
    )


def labelled_view(view: DataFrame) -> DataFrame:
    """The lending view with the report labels added (for grouped reports)."""
    return view.withColumns({
        "purpose_label": L.purpose_label("loan_purpose"),
        "sex_label": L.sex_label("applicant_sex"),
        "race_label": L.race_label(),
        "income_band": L.income_band("income"),
        "income_band_key": L.income_band_key("income"),
        "county_label": L.county_label("state", "county"),
    })


SEGMENT_MIXES: dict[str, tuple[str, str]] = {
    "purpose_by_state": ("state", "purpose_label"),
    "income_band_by_state": ("state", "income_band"),
    "purpose_by_income_band": ("income_band", "purpose_label"),
}


def segment_mix(view: DataFrame, mix: str = "purpose_by_state", f: Filters | None = None) -> DataFrame:
    """Each segment's share of its group's application volume."""
    group, segment = SEGMENT_MIXES[mix]
    v = labelled_view(apply_filters(view, f))
    cells = v.groupBy(F.col(group).alias("group_value"), F.col(segment).alias("segment")).agg(M.volume())
    w = Window.partitionBy("group_value")
    return cells.select(
        F.lit(mix).alias("mix"), "group_value", "segment", "volume",
        M.rate("volume", F.sum("volume").over(w)).alias("share"),
    )


def income_band_outcomes(view: DataFrame, f: Filters | None = None) -> DataFrame:
    v = labelled_view(apply_filters(view, f))
    agg = v.groupBy("income_band_key", "income_band").agg(
        M.volume(), M.decisions(), M.originations(), M.denials(), M.avg_originated_amount()
    )
    return agg.select(
        "income_band_key", "income_band", "volume", "decisions", *M.decision_rates(),
        "avg_originated_amount",
    )


def demographic_outcome_rates(view: DataFrame, f: Filters | None = None) -> DataFrame:
    """Decision rates by applicant race label and by applicant sex label."""
    v = labelled_view(apply_filters(view, f))
    base = v.groupBy("race_label", "sex_label").agg(M.decisions(), M.originations(), M.denials())

    def by(dim: str, c: str) -> DataFrame:
        return base.groupBy(F.col(c).alias("label")).agg(
            *[F.sum(x).alias(x) for x in ("decisions", "originations", "denials")]
        ).select(F.lit(dim).alias("dimension"), "label", "decisions", "originations", "denials")

    out = by("race", "race_label").unionByName(by("sex", "sex_label"))
    return out.select(
        "dimension", "label",
        *[F.col(c).cast("bigint").alias(c) for c in ("decisions", "originations", "denials")],
        *M.decision_rates(),
    )


def denial_rate_breakdown(view: DataFrame, f: Filters | None = None) -> DataFrame:
    """Denial rate over decisions by county label, purpose label and income band."""
    v = labelled_view(apply_filters(view, f))
    base = v.groupBy("county_label", "purpose_label", "income_band").agg(M.decisions(), M.denials())

    def by(dim: str, c: str) -> DataFrame:
        return base.groupBy(F.col(c).alias("value")).agg(
            F.sum("decisions").cast("bigint").alias("decisions"),
            F.sum("denials").cast("bigint").alias("denials"),
        ).select(F.lit(dim).alias("dimension"), "value", "decisions", "denials")

    out = by("county", "county_label").unionByName(by("purpose", "purpose_label")).unionByName(
        by("income_band", "income_band")
    )
    return out.withColumn("denial_rate", M.rate("denials", "decisions"))


def approx_income_quantiles(view: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate income quartiles per (year, state, purpose).

    `percentile_approx` keeps a bounded sketch per group (rank error about
    n / accuracy) and returns observed values.
    """
    v = view.filter(F.col("income").isNotNull())
    agg = v.groupBy("year", "state", "purpose").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("income", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return agg.select(
        "year", "state", "purpose", "n",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


def approx_distinct_lenders(view: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct lenders per (year, state, county) from an HLL
    sketch of bounded size (about 1.6% relative error at lgConfigK 12;
    small counts are kept exactly in the sketch's list mode)."""
    agg = view.groupBy("year", "state", "county").agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_estimate(F.hll_sketch_agg("lei", lg_config_k)).alias("approx_lenders"),
    )
    return agg.withColumn("approx_lenders", F.col("approx_lenders").cast("bigint"))


# --- older summaries ------------------------------------------------------

def _amount_income_sums() -> list[Column]:
    return [
        F.sum("loan_amount").alias("total_loan_amount"),
        F.avg("loan_amount").alias("avg_loan_amount"),
        F.sum("income").alias("total_income"),
        F.avg("income").alias("avg_income"),
    ]


def lending_overview(view: DataFrame) -> DataFrame:
    """Per year: records; sum, mean and median of amount and of income."""
    return view.groupBy("year").agg(
        M.records(),
        F.sum("loan_amount").alias("total_loan_amount"),
        F.avg("loan_amount").alias("avg_loan_amount"),
        M.median_of("loan_amount").alias("median_loan_amount"),
        F.sum("income").alias("total_income"),
        F.avg("income").alias("avg_income"),
        M.median_income(),
    )


BORROWER_COLUMNS: tuple[str, ...] = (
    *(f"applicant_race_{i}" for i in range(1, 6)),
    *(f"applicant_ethnicity_{i}" for i in range(1, 6)),
    "applicant_sex", "applicant_age", "applicant_credit_score_type",
)


def borrower_analysis(view: DataFrame) -> DataFrame:
    """Count, mean and median income per combination of 13 demographic
    columns (NULL is a value of its own)."""
    return view.groupBy(*BORROWER_COLUMNS).agg(M.records(), M.avg_income(), M.median_income())


def lender_performance(view: DataFrame) -> DataFrame:
    return view.groupBy("lei").agg(M.records(), *_amount_income_sums())


def geographic_analysis(view: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Per (state, county, tract) member: counts and amount/income sums with
    the tract attributes of the geography dimension."""
    agg = view.filter(F.col("state").isNotNull()).groupBy("state", "county", "tract").agg(
        M.records(), *_amount_income_sums()
    )
    attrs = dim_geography.select("state", "county", "tract", *[a for a, _ in schema.TRACT_ATTRIBUTES])
    return agg.join(attrs, ["state", "county", "tract"], "left").select(
        "state", "county", "tract", *[a for a, _ in schema.TRACT_ATTRIBUTES],
        "records", "total_loan_amount", "avg_loan_amount", "total_income", "avg_income",
    )


def legacy_kpis(view: DataFrame) -> DataFrame:
    """One row; approval and denial rates in percent over all records."""
    agg = view.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(M.is_action(1)).alias("originations"),
        F.count_if(M.is_action(1)).alias("approvals"),
        F.count_if(M.is_action(3)).alias("denials"),
        F.avg("loan_amount").alias("avg_loan_amount"),
        M.median_income(),
    )
    return agg.select(
        "total_records", "originations", "approvals", "denials",
        (100.0 * M.rate("approvals", "total_records")).alias("approval_rate"),
        (100.0 * M.rate("denials", "total_records")).alias("denial_rate"),
        "avg_loan_amount", "median_income",
    )


def share_of_total(view: DataFrame, by: str = "action") -> DataFrame:
    """Record count and percent of all records by outcome code or purpose."""
    value = {"action": F.col("action_taken").cast("string"), "purpose": F.col("purpose")}[by]
    cells = view.groupBy(value.alias("value")).agg(M.records())
    w = Window.partitionBy()  # over a handful of aggregated rows only
    return cells.select(
        F.lit(by).alias("dimension"), "value", "records",
        (100.0 * M.rate("records", F.sum("records").over(w))).alias("pct"),
    )


def denial_reason_slots(view: DataFrame) -> DataFrame:
    """Non-blank values in each denial-reason column, largest first."""
    from larkspur.functions.text import strip

    slots = [f"denial_reason_{i}" for i in range(1, 5)]
    agg = view.agg(*[
        F.count_if(F.col(s).isNotNull() & (strip(s) != "")).alias(s) for s in slots
    ])
    stack = ", ".join(f"'{s}', `{s}`" for s in slots)
    return agg.selectExpr(f"stack({len(slots)}, {stack}) as (slot, filled)").select(
        "slot", F.col("filled").cast("bigint")
    ).orderBy(F.desc("filled"), "slot")


def top_by_records(view: DataFrame, key: str = "county", k: int = 20) -> DataFrame:
    """Top k counties (by code alone) or lenders by record count, ties by key."""
    cells = view.groupBy(F.col(key).alias("key_value")).agg(M.records())
    top = cells.orderBy(F.desc("records"), F.asc("key_value")).limit(k)
    w = Window.orderBy(F.desc("records"), F.asc("key_value"))
    return top.select(F.row_number().over(w).alias("position"), "key_value", "records")
