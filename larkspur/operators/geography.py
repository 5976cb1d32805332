"""Geographic comparisons over the geography mart.

The mart holds one row per (year, state, county, lender); every function
here sums a filtered slice of it, so the work is proportional to the mart,
not to the records. Windows rank at most one row per county of one state
(or per state), a bounded set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur import schema
from larkspur.functions import labels as L
from larkspur.functions import measures as M
from larkspur.functions.text import strip

COUNT_COLUMNS = ("records", "volume", "decisions", "originations", "denials")
METRICS = ("volume", "origination_rate", "denial_rate")


class GazetteerError(ValueError):
    """Raised when the county reference fails a structural check."""


def _sum_counts() -> list:
    return [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS]


def _filtered(mart: DataFrame, year: int | None, lei: str | None) -> DataFrame:
    if year is not None:
        mart = mart.filter(F.col("year") == year)
    if lei is not None:
        mart = mart.filter(F.col("lei") == lei)
    return mart


def state_table(spark: SparkSession) -> DataFrame:
    """The five scope states: postal code, FIPS code and name."""
    rows = [(s, schema.STATE_FIPS[s], schema.STATE_NAMES[s]) for s in schema.SCOPE_STATES]
    return spark.createDataFrame(rows, "state string, code string, name string")


def county_reference(
    gazetteer: DataFrame,
    expected_counts: dict[str, int] | None = None,
    vintage: str = "2024",
) -> DataFrame:
    """Scope-state counties of the census gazetteer with parsed coordinates.

    Fails (producing nothing) when a state's county count differs from the
    expected one, a code is not 5 digits or repeats, or a field is missing.
    """
    expected = expected_counts or {"CA": 58, "FL": 67, "IL": 102, "NY": 62, "TX": 254}
    g = gazetteer.select(
        strip("usps").alias("state"), strip("geoid").alias("county_fips"), strip("name").alias("name"),
        strip("intptlat").alias("lat_text"), strip("intptlong").alias("lon_text"),
    ).filter(F.col("state").isin(*expected.keys()))
    from larkspur.functions.text import parse_double

    out = g.select(
        "county_fips", "state", "name",
        parse_double("lat_text").alias("latitude"), parse_double("lon_text").alias("longitude"),
        F.lit(vintage).alias("vintage"),
    )
    stats = out.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("county_fips").rlike(r"^[0-9]{5}$")).alias("bad_codes"),
        F.count_if(
            F.col("name").isNull() | (F.col("name") == "") | F.col("latitude").isNull()
            | F.col("longitude").isNull()
        ).alias("missing"),
        (F.count(F.lit(1)) - F.count_distinct("county_fips")).alias("repeats"),
    ).collect()
    seen = {r["state"]: r for r in stats}
    problems = []
    for state, n in expected.items():
        got = seen[state]["n"] if state in seen else 0
        if got != n:
            problems.append(f"{state}: {got} counties, expected {n}")
    for r in stats:
        if r["bad_codes"] or r["missing"] or r["repeats"]:
            problems.append(f"{r['state']}: {r['bad_codes']} bad codes, {r['missing']} incomplete rows, "
                            f"{r['repeats']} repeated codes")
    if problems:
        raise GazetteerError("county reference rejected: " + "; ".join(problems))
    return out


def gazetteer_checksum(gazetteer: DataFrame) -> DataFrame:
    """SHA-256 over the gazetteer's rows in code order (one row). The
    gazetteer has a fixed size (one row per U.S. county)."""
    line = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in gazetteer.columns])
    return gazetteer.agg(F.sort_array(F.collect_list(line)).alias("lines")).select(
        F.sha2(F.concat_ws("\n", "lines"), 256).alias("sha256")
    )


def county_names(mart: DataFrame, county_ref: DataFrame) -> DataFrame:
    """Label each (state, county) row: official name, 'County not reported'
    or 'Unmapped county (<code>)', with a mapped flag."""
    ref = F.broadcast(county_ref.select(
        F.col("county_fips").alias("county"), "state", F.col("name").alias("ref_name")
    ))
    j = mart.join(ref, ["county", "state"], "left")
    return j.withColumns({
        "name": F.when(F.upper("county") == "UNKNOWN", F.lit("County not reported"))
        .otherwise(F.coalesce("ref_name", F.concat(F.lit("Unmapped county ("), "county", F.lit(")")))),
        "mapped": F.col("ref_name").isNotNull(),
    }).drop("ref_name")


def county_comparison(
    mart: DataFrame, county_ref: DataFrame, state: str, year: int | None = None, lei: str | None = None
) -> DataFrame:
    """Per-county counts and rates within one state, largest volume first."""
    rows = _filtered(mart, year, lei).filter(F.col("state") == state)
    per = rows.groupBy("state", "county").agg(*_sum_counts()).filter(F.col("volume") > 0)
    named = county_names(per, county_ref)
    w = Window.orderBy(F.desc("volume"), F.asc("county"))
    return named.select(
        F.row_number().over(w).cast("int").alias("position"), F.col("county").alias("code"), "state", "name",
        "mapped", *COUNT_COLUMNS, *M.decision_rates(),
    )


def state_comparison(mart: DataFrame, year: int | None = None, lei: str | None = None) -> DataFrame:
    """Per-state counts and rates for the five scope states."""
    spark = mart.sparkSession
    per = _filtered(mart, year, lei).groupBy("state").agg(*_sum_counts()).filter(F.col("volume") > 0)
    j = per.join(F.broadcast(state_table(spark)), "state")
    w = Window.orderBy(F.desc("volume"), F.asc("code"))
    return j.select(
        F.row_number().over(w).cast("int").alias("position"), "code", "state", "name", *COUNT_COLUMNS,
        *M.decision_rates(),
    )


def scope_metrics(
    mart: DataFrame,
    county_ref: DataFrame,
    state: str | None = None,
    county: str | None = None,
    year: int | None = None,
    lei: str | None = None,
) -> DataFrame:
    """Counts and rates of the selected scope and its parent in one pass."""
    if county is not None and state is None:
        raise ValueError("a county scope needs a state")
    spark = mart.sparkSession
    rows = _filtered(mart, year, lei)

    def scope_of(level: str) -> tuple[str, str | None]:
        return {"national": ("US", None), "state": (state, state), "county": (county, state)}[level]

    level = "county" if county is not None else "state" if state is not None else "national"
    parent = {"county": "state", "state": "national", "national": "national"}[level]

    def in_scope(lv: str):
        if lv == "national":
            return F.lit(True)
        if lv == "state":
            return F.col("state") == state
        return (F.col("state") == state) & (F.col("county") == county)

    sums = rows.agg(*[
        F.coalesce(F.sum(F.when(in_scope(lv), F.col(c))), F.lit(0)).cast("bigint").alias(f"{role}_{c}")
        for role, lv in (("selected", level), ("parent", parent)) for c in COUNT_COLUMNS
    ])
    if level == "county":
        ref = county_ref.filter((F.col("county_fips") == county) & (F.col("state") == state))
        name_row = ref.select("name").limit(1).collect()
        county_name = (
            "County not reported" if county.upper() == "UNKNOWN"
            else name_row[0]["name"] if name_row else f"Unmapped county ({county})"
        )
    else:
        county_name = None
    names = {
        "national": "United States",
        "state": schema.STATE_NAMES.get(state or "", state),
        "county": county_name,
    }
    parts = []
    for role, lv in (("selected", level), ("parent", parent)):
        code, _ = scope_of(lv)
        parts.append(sums.select(
            F.lit(role).alias("role"), F.lit(lv).alias("level"), F.lit(code).alias("code"),
            F.lit(names[lv]).alias("scope_name"),
            *[F.col(f"{role}_{c}").alias(c) for c in COUNT_COLUMNS],
        ))
    out = parts[0].unionByName(parts[1])
    return out.select("*", *M.decision_rates(), (F.col("records") > 0).alias("has_data"))


def _metric_value(metric: str):
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    return F.col(metric).cast("double")


def rank_markets(rows: DataFrame, metric: str = "volume") -> DataFrame:
    """Rank by the metric descending (NULL last), then volume descending,
    then code; 1-based with no ties."""
    w = Window.orderBy(F.desc_nulls_last("metric_value"), F.desc("volume"), F.asc("code"))
    r = rows.withColumn("metric_value", _metric_value(metric))
    return r.select("code", "metric_value", F.row_number().over(w).cast("int").alias("rank"))


def metric_quintiles(rows: DataFrame, metric: str = "volume") -> DataFrame:
    """Colour bucket 0-4 from the metric's position among markets with a
    value: min(4, floor(5 (r - 1) / max(1, n - 1))), ties sharing r."""
    r = rows.select("code", _metric_value(metric).alias("metric_value"))
    valued = r.filter(F.col("metric_value").isNotNull())
    w = Window.orderBy("metric_value")
    ranked = valued.select(
        "code", F.rank().over(w).alias("r"), F.count(F.lit(1)).over(Window.partitionBy()).alias("n")
    )
    bucket = F.least(
        F.lit(4), F.floor(5.0 * (F.col("r") - 1) / F.greatest(F.lit(1), F.col("n") - 1))
    ).cast("int")
    return r.join(ranked.select("code", bucket.alias("bucket")), "code", "left").select(
        "code", "metric_value", "bucket"
    )


def market_observations(rows: DataFrame, metric: str = "volume") -> DataFrame:
    """Leader by the metric, top-three share of volume and the denial-rate
    spread among the ten markets with most decisions (as rows)."""
    spark = rows.sparkSession
    ranked = rank_markets(rows, metric).join(rows.select("code", "volume", "decisions", "denial_rate"), "code")
    leader = ranked.filter((F.col("rank") == 1) & F.col("metric_value").isNotNull()).select(
        F.lit("leader").alias("observation"), F.col("metric_value").alias("value"), "code",
        F.lit(None).cast("string").alias("other_code"),
    )
    by_volume = Window.orderBy(F.desc("volume"), F.asc("code"))
    vol = rows.select("code", "volume", F.row_number().over(by_volume).alias("vr"))
    top3 = vol.agg(
        F.sum(F.when(F.col("vr") <= 3, F.col("volume"))).alias("top"), F.sum("volume").alias("total")
    ).filter(F.col("total") > 0).select(
        F.lit("top3_share").alias("observation"),
        (100.0 * F.col("top").cast("double") / F.col("total").cast("double")).alias("value"),
        F.lit(None).cast("string").alias("code"), F.lit(None).cast("string").alias("other_code"),
    )
    by_decisions = Window.orderBy(F.desc("decisions"), F.desc("volume"), F.asc("code"))
    peers = rows.filter(F.col("denial_rate").isNotNull() & (F.col("decisions") > 0)).select(
        "code", "denial_rate", F.row_number().over(by_decisions).alias("dr")
    ).filter(F.col("dr") <= 10)
    high_w = Window.orderBy(F.desc("denial_rate"), F.asc("dr"))
    low_w = Window.orderBy(F.asc("denial_rate"), F.asc("dr"))
    marked = peers.select(
        "*", F.row_number().over(high_w).alias("hi"), F.row_number().over(low_w).alias("lo"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n"),
    )
    spread = marked.agg(
        F.max(F.when(F.col("hi") == 1, F.col("denial_rate"))).alias("high"),
        F.max(F.when(F.col("lo") == 1, F.col("denial_rate"))).alias("low"),
        F.max(F.when(F.col("hi") == 1, F.col("code"))).alias("code"),
        F.max(F.when(F.col("lo") == 1, F.col("code"))).alias("other_code"),
        F.max("n").alias("n"),
    ).filter(F.col("n") >= 2).select(
        F.lit("denial_spread").alias("observation"), (100.0 * (F.col("high") - F.col("low"))).alias("value"),
        "code", "other_code",
    )
    return leader.unionByName(top3).unionByName(spread)


def selection_observations(
    rows: DataFrame, scope: DataFrame, county: str, metric: str = "volume"
) -> DataFrame:
    """Rank among peer counties, share of the parent's volume and the
    denial-rate gap to the parent in points; undefined ones are omitted."""
    ranked = rank_markets(rows, metric)
    peers = rows.agg(F.count(F.lit(1)).alias("peers"))
    rank = ranked.filter((F.col("code") == county) & F.col("metric_value").isNotNull()).crossJoin(peers).select(
        F.lit("rank").alias("observation"), F.col("rank").cast("double").alias("value"),
        F.col("peers").cast("bigint").alias("detail"),
    )
    sel = scope.filter(F.col("role") == "selected").select(
        F.col("volume").alias("s_volume"), F.col("denial_rate").alias("s_rate")
    )
    par = scope.filter(F.col("role") == "parent").select(
        F.col("volume").alias("p_volume"), F.col("denial_rate").alias("p_rate")
    )
    both = sel.crossJoin(par)
    share = both.filter(F.col("p_volume") > 0).select(
        F.lit("share_of_parent").alias("observation"),
        (100.0 * F.col("s_volume").cast("double") / F.col("p_volume").cast("double")).alias("value"),
        F.lit(None).cast("bigint").alias("detail"),
    )
    gap = both.filter(F.col("s_rate").isNotNull() & F.col("p_rate").isNotNull()).select(
        F.lit("denial_gap_points").alias("observation"),
        (100.0 * (F.col("s_rate") - F.col("p_rate"))).alias("value"),
        F.lit(None).cast("bigint").alias("detail"),
    )
    return rank.unionByName(share).unionByName(gap)


def top_counties(county_mart: DataFrame, year: int | None = None, state: str | None = None,
                 purpose: str | None = None, k: int = 8) -> DataFrame:
    """The k counties with most volume under the filters, labelled."""
    rows = county_mart
    for c, v in (("year", year), ("state", state), ("purpose", purpose)):
        if v is not None:
            rows = rows.filter(F.col(c) == v)
    per = rows.groupBy("state", "county").agg(F.sum("volume").cast("bigint").alias("volume")).filter("volume > 0")
    order = [F.desc("volume"), F.asc("state"), F.asc("county")]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "state", "county",
        L.county_web_label("state", "county").alias("label"), "volume",
    )

