"""The star schema: staging, five dimensions, the application fact and the
thirteen warehouse checks.

Keys. New members get numbers above the largest key in use, one range of
numbers for each partition that writes them. So keys never collide, no task sees
all members, and existing members keep whatever key they already have.

Joins. The lender, geography, loan and action dimensions are bounded by
the register's domain (filers, census tracts, product codes, outcome
codes) and are broadcast after a row-count check. The applicant-profile
dimension grows with the data; it is joined with a shuffle join, which
adaptive execution splits when one profile (say, every field 'not
provided') holds a large share of the rows.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur import schema
from larkspur.functions.text import parse_double, parse_integer, strip
from larkspur.operators.ingest import canonical_geography_columns

# --- keys -------------------------------------------------------------------

def _extend(existing: DataFrame | None, members: DataFrame, key: str) -> DataFrame:
    """Existing members followed by the new ones, which get fresh values of `key`.

    Write the result once and read it back: another evaluation may number new members anew."""
    fresh = F.monotonically_increasing_id() + 1
    if existing is None:
        return members.select(fresh.alias(key), *members.columns)
    last = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("last_key"))
    new = members.crossJoin(F.broadcast(last)).select((F.col("last_key") + fresh).alias(key), *members.columns)
    return existing.select(*new.columns).unionByName(new)


# --- staging ------------------------------------------------------------------

def file_bases(records: DataFrame) -> DataFrame:
    """The first free row id of each source file, in name order (one row per file).

    A file takes as many ids as its last line's position needs, however long it is.
    """
    from pyspark.sql import Window

    before = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    lengths = records.groupBy("source_file").agg((F.max("source_row") + 1).alias("length"))
    return lengths.select("source_file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("file_base"))


def profile_hash(cols: Sequence[str] = schema.PROFILE_HASH_COLUMNS) -> Column:
    """Lower-case hex SHA-256 of the trimmed values joined by '|', NULL as ''."""
    return F.sha2(F.concat_ws("|", *[F.coalesce(strip(c), F.lit("")) for c in cols]), 256)


def stage_records(valid: DataFrame, loaded_at: dt.datetime, lines: DataFrame | None = None) -> DataFrame:
    """Staged records: the 98 staged source columns with a unique row id
    (increasing in (source_file, source_row) order), one load stamp and the
    applicant-profile hash.

    The row id is the file's base + source_row, so no global sort or window over
    records is needed; the bases have one row per file and are broadcast. They come from
    `lines` (source_file, source_row), if given: the lines that hold the records, as
    they were before parsing, so that each record is parsed once.
    """
    from larkspur.operators.columns import normalize_columns

    v = normalize_columns(valid)
    bases = F.broadcast(file_bases(v if lines is None else lines))
    staged_cols = [c for c in schema.STAGED_SOURCE_COLUMNS if c in v.columns]
    return v.join(bases, "source_file").select(
        (F.col("file_base") + F.col("source_row")).alias("stg_row_id"),
        "source_file", "source_row", *staged_cols,
        F.lit(loaded_at).cast("timestamp").alias("load_timestamp"),
        profile_hash().alias("profile_hash"),
    )


def canonical_geography(staging: DataFrame) -> DataFrame:
    geo = canonical_geography_columns()
    return staging.select("stg_row_id", geo["state"].alias("state"), geo["county"].alias("county"),
                          geo["tract"].alias("tract"))


def compare_files(delivery: DataFrame, staging: DataFrame) -> DataFrame:
    """Each delivered file (source_file, records) as 'new', 'changed' or
    'unchanged' against its staged rows.

    Two files are equal when they hold the same records as often, told by
    their number and the sums of two hashes; so no record is shuffled."""
    columns = ["source_row", *schema.STAGED_SOURCE_COLUMNS]
    missing = F.array(*[F.col(c).isNull() for c in columns])  # hashes pass over NULLs

    def digests(rows: DataFrame) -> DataFrame:
        sums = [F.sum(F.xxhash64(F.lit(i), *columns, missing).cast("decimal(20,0)")) for i in range(2)]
        return rows.groupBy("source_file").agg(F.struct(F.count(F.lit(1)).alias("records"), *sums).alias("digest"))

    loaded = digests(staging).withColumnRenamed("digest", "loaded")
    status = (
        F.when(F.col("loaded").isNull(), F.lit("new")).when(F.col("loaded") == F.col("digest"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return digests(delivery).join(loaded, "source_file", "left").select(
        "source_file", F.col("digest.records").alias("records"), status.alias("status")
    )


# --- dimensions -----------------------------------------------------------------

def dim_lender_build(staging: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Every unseen non-NULL LEI (as staged: case kept) with a fresh key and
    NULL name; existing members keep key and name."""
    leis = staging.select("lei").filter(F.col("lei").isNotNull()).distinct()
    if existing is not None:
        leis = leis.join(existing.select("lei"), "lei", "left_anti")
    return _extend(existing, leis.select("lei", F.lit(None).cast("string").alias("lender_name")), "lender_key")


GEO_KEY = ("state", "county", "tract")


def _tract_attribute(name: str, kind: str) -> Column:
    parsed = parse_double(name) if kind == "double" else parse_integer(name).try_cast(kind)
    return F.when(F.col("tract") != "UNKNOWN", parsed).alias(name)


def dim_geography_build(staging: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Unseen (state, county, tract) members with non-NULL state; the seven
    tract attributes come from the member's lowest stg_row_id row."""
    geo = canonical_geography_columns()
    rows = staging.select(
        "stg_row_id", geo["state"].alias("state"), geo["county"].alias("county"),
        geo["tract"].alias("tract"), *[a for a, _ in schema.TRACT_ATTRIBUTES],
    ).filter(F.col("state").isNotNull())
    attrs = rows.select("stg_row_id", *GEO_KEY, *[_tract_attribute(a, k) for a, k in schema.TRACT_ATTRIBUTES])
    members = attrs.groupBy(*GEO_KEY).agg(
        F.min_by(F.struct(*[a for a, _ in schema.TRACT_ATTRIBUTES]), "stg_row_id").alias("a")
    )
    if existing is not None:
        members = members.join(existing.select(*GEO_KEY), list(GEO_KEY), "left_anti")
    return _extend(existing, members.select(*GEO_KEY, "a.*"), "geo_key")


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def dim_loan_build(staging: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Unseen combinations of the seven product columns (first three
    non-NULL); NULLs compare equal for distinctness and matching."""
    cols = list(schema.LOAN_KEY_COLUMNS)
    combos = staging.select(*cols).filter(
        F.col("loan_type").isNotNull() & F.col("loan_purpose").isNotNull() & F.col("lien_status").isNotNull()
    ).distinct()
    if existing is not None:
        old = existing.select(*cols)
        combos = combos.join(old, _null_safe_on(combos, old, cols), "left_anti")
    return _extend(existing, combos, "loan_key")


def dim_applicant_profile_build(staging: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per unseen profile hash with its 33 values from the lowest
    stg_row_id row of that hash."""
    cols = list(schema.PROFILE_HASH_COLUMNS)
    members = staging.groupBy("profile_hash").agg(
        F.min_by(F.struct(*cols), "stg_row_id").alias("p")
    )
    if existing is not None:
        members = members.join(existing.select("profile_hash"), "profile_hash", "left_anti")
    return _extend(existing, members.select("profile_hash", "p.*"), "profile_key")


def dim_action_taken_build(staging: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    codes = staging.select(F.col("action_taken").cast("bigint").alias("action_taken")).filter(
        F.col("action_taken").isNotNull()
    ).distinct()
    if existing is not None:
        codes = codes.join(existing.select("action_taken"), "action_taken", "left_anti")
    return _extend(existing, codes, "action_key")


# --- fact -------------------------------------------------------------------------

FACT_COLUMNS = (
    "fact_key", "source_row_id", "lender_key", "geo_key", "loan_key", "profile_key", "action_key",
    "loan_amount", "income", "application_year", "load_timestamp",
)
FACT_KEYS = ("lender_key", "geo_key", "loan_key", "profile_key", "action_key")


def build_fact(staging: DataFrame, dims: dict[str, DataFrame], *, strict: bool = True) -> DataFrame:
    """One fact row per staged row with five dimension keys and the measures.

    With `strict`, a row whose lookup fails raises inside the plan, so the
    write that consumes this frame fails instead of dropping the row.
    """
    geo = canonical_geography_columns()
    s = staging.select(
        "stg_row_id", "lei", *schema.LOAN_KEY_COLUMNS, "profile_hash",
        F.col("action_taken").cast("bigint").alias("action_taken"),
        "loan_amount", "income", "activity_year", "load_timestamp",
        geo["state"].alias("g_state"), geo["county"].alias("g_county"), geo["tract"].alias("g_tract"),
    )
    lender = dims["dim_lender"].select("lei", "lender_key")
    geo_dim = dims["dim_geography"].select(
        F.col("state").alias("g_state"), F.col("county").alias("g_county"), F.col("tract").alias("g_tract"),
        "geo_key",
    )
    loan = dims["dim_loan"].select(
        *[F.col(c).alias(f"l_{c}") for c in schema.LOAN_KEY_COLUMNS], "loan_key"
    )
    action = dims["dim_action_taken"].select("action_taken", "action_key")
    profile = dims["dim_applicant_profile"].select("profile_hash", "profile_key")

    j = s.join(lender, "lei", "left")
    j = j.join(geo_dim, ["g_state", "g_county", "g_tract"], "left")
    loan_on = None
    for c in schema.LOAN_KEY_COLUMNS:
        e = j[c].eqNullSafe(loan[f"l_{c}"])
        loan_on = e if loan_on is None else loan_on & e
    j = j.join(loan, loan_on, "left")
    j = j.join(action, "action_taken", "left")
    j = j.join(profile, "profile_hash", "left")
    missing = None
    for k in FACT_KEYS:
        e = F.col(k).isNull()
        missing = e if missing is None else missing | e
    guard = (
        F.when(missing, F.raise_error(F.concat(
            F.lit("fact load aborted: no dimension member for staged row "),
            F.col("stg_row_id").cast("string"),
        )))
        if strict else F.lit(None)
    )
    return j.select(
        F.col("stg_row_id").alias("fact_key"),
        F.col("stg_row_id").alias("source_row_id"),
        *[F.coalesce(F.col(k), guard.cast("bigint")).alias(k) for k in FACT_KEYS],
        "loan_amount", "income",
        F.col("activity_year").alias("application_year"),
        "load_timestamp",
    )


# --- checks -------------------------------------------------------------------------

CHECK_NAMES = (
    "staging_count_equals_fact", "fact_count_equals_staging", "count_difference",
    "staging_not_empty", "duplicate_staging_rows", "duplicate_fact_source_rows",
    "null_foreign_keys", "orphan_foreign_keys", "invalid_action", "nonpositive_amount",
    "staging_without_fact", "fact_without_staging", "lineage_mismatch",
)


def _by_row_id(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """The counts of both tables, and how their rows match by row id, as one row.

    Both tables are shuffled once, as narrow rows, and grouped where they lie: first rows
    that agree in all compared values, then those of an id. Of an id with s staged
    rows and f facts, the s * f pairs less those that agree are mismatches."""
    any_null = functools.reduce(lambda a, b: a | b, [F.col(k).isNull() for k in FACT_KEYS])
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    nonpositive = F.coalesce(F.col("loan_amount") <= 0, F.lit(False))
    staged = staging.select(
        F.col("stg_row_id").alias("rid"), F.col("activity_year").alias("year"), "loan_amount", "income",
        one.alias("s"), zero.alias("f"), zero.alias("null_keys"), zero.alias("nonpositive"),
    )
    facts = fact.select(
        F.col("source_row_id").alias("rid"), F.col("application_year").alias("year"), "loan_amount", "income",
        zero.alias("s"), one.alias("f"), any_null.cast("bigint").alias("null_keys"), nonpositive.cast("bigint").alias("nonpositive"),
    )
    counts = ("s", "f", "null_keys", "nonpositive")
    alike = staged.unionByName(facts).repartition("rid").groupBy("rid", "year", "loan_amount", "income").agg(
        *[F.sum(c).alias(c) for c in counts]
    )
    ids = alike.groupBy("rid").agg(*[F.sum(c).alias(c) for c in counts], F.sum(F.col("s") * F.col("f")).alias("agreeing"))
    s, f = F.col("s"), F.col("f")
    measures = {
        "staging_rows": s, "fact_rows": f, "null_foreign_keys": F.col("null_keys"), "nonpositive_amount": F.col("nonpositive"),
        "duplicate_staging_rows": F.when(s > 1, s), "duplicate_fact_source_rows": F.when(f > 1, f - 1),
        "staging_without_fact": F.when(f == 0, s), "fact_without_staging": F.when(s == 0, f),
        "lineage_mismatch": s * f - F.col("agreeing"),
    }
    return ids.agg(*[F.coalesce(F.sum(value), zero).alias(name) for name, value in measures.items()])


def warehouse_checks(staging: DataFrame, fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The thirteen checks as rows (check, actual_count, expected_count,
    status)."""
    f = fact
    key_dims = {
        "lender_key": dims["dim_lender"], "geo_key": dims["dim_geography"], "loan_key": dims["dim_loan"],
        "profile_key": dims["dim_applicant_profile"], "action_key": dims["dim_action_taken"],
    }
    for k, d in key_dims.items():
        side = d.select(F.col(k), F.lit(True).alias(f"has_{k}"))
        if k == "action_key":
            side = d.select(F.col(k), F.lit(True).alias(f"has_{k}"), F.col("action_taken").alias("dim_action"))
        side = side.dropDuplicates([k])
        f = f.join(side, k, "left")
    orphan = None
    for k in FACT_KEYS:
        e = F.col(f"has_{k}").isNull()
        orphan = e if orphan is None else orphan | e
    fk = f.agg(
        F.count_if(orphan).alias("orphan_foreign_keys"),
        F.count_if(F.col("dim_action").isNotNull() & ~F.col("dim_action").between(1, 8)).alias("invalid_action"),
    )
    one = _by_row_id(staging, fact).crossJoin(fk)
    rows = [
        ("staging_count_equals_fact", "staging_rows", "fact_rows", "eq"),
        ("fact_count_equals_staging", "fact_rows", "staging_rows", "eq"),
        ("count_difference", "abs(staging_rows - fact_rows)", "0", "eq"),
        ("staging_not_empty", "staging_rows", "1", "ge"),
        ("duplicate_staging_rows", "duplicate_staging_rows", "0", "eq"),
        ("duplicate_fact_source_rows", "duplicate_fact_source_rows", "0", "eq"),
        ("null_foreign_keys", "null_foreign_keys", "0", "eq"),
        ("orphan_foreign_keys", "orphan_foreign_keys", "0", "eq"),
        ("invalid_action", "invalid_action", "0", "eq"),
        ("nonpositive_amount", "nonpositive_amount", "0", "eq"),
        ("staging_without_fact", "staging_without_fact", "0", "eq"),
        ("fact_without_staging", "fact_without_staging", "0", "eq"),
        ("lineage_mismatch", "lineage_mismatch", "0", "eq"),
    ]
    parts = ", ".join(
        f"'{name}', CAST({a} AS BIGINT), CAST({e} AS BIGINT), '{op}'" for name, a, e, op in rows
    )
    stacked = one.selectExpr(f"stack({len(rows)}, {parts}) AS (check, actual_count, expected_count, op)")
    status = F.when(
        F.when(F.col("op") == "ge", F.col("actual_count") >= F.col("expected_count"))
        .otherwise(F.col("actual_count") == F.col("expected_count")),
        F.lit("PASS"),
    ).otherwise(F.lit("FAIL"))
    return stacked.select("check", "actual_count", "expected_count", status.alias("status"))


class WarehouseCheckError(RuntimeError):
    """Raised when a warehouse check does not pass."""


def require_all_pass(checks: DataFrame) -> list[tuple[str, int, int, str]]:
    """Collect the check rows (13 rows) and raise unless every one passes."""
    rows = [(r["check"], r["actual_count"], r["expected_count"], r["status"]) for r in checks.collect()]
    if not rows:
        raise WarehouseCheckError("no warehouse check returned a row")
    failed = [r for r in rows if r[3] != "PASS"]
    if failed:
        raise WarehouseCheckError(f"warehouse checks failed: {failed}")
    return rows


# --- warehouse-level summaries ----------------------------------------------------

def field_quality(staging: DataFrame) -> DataFrame:
    """NULL and invalid counts of year, LEI, amount and income."""
    year, lei = F.col("activity_year"), F.col("lei")
    amount, income = F.col("loan_amount"), F.col("income")
    agg = staging.agg(
        F.count_if(year.isNull()).alias("y_n"), F.count_if(~year.between(2000, 2030)).alias("y_i"),
        F.count_if(lei.isNull()).alias("l_n"), F.count_if(strip(lei) == "").alias("l_i"),
        F.count_if(amount.isNull()).alias("a_n"), F.count_if(amount <= 0).alias("a_i"),
        F.count_if(income.isNull()).alias("i_n"), F.count_if(income < 0).alias("i_i"),
    )
    return agg.selectExpr(
        "stack(4, 'activity_year', y_n, y_i, 'lei', l_n, l_i, 'loan_amount', a_n, a_i, "
        "'income', i_n, i_i) AS (field, null_count, invalid_count)"
    )


def occupancy_mix(fact: DataFrame, staging: DataFrame) -> DataFrame:
    """Fact records per occupancy type, joined back to staging by row id."""
    from pyspark.sql import Window

    j = fact.select("source_row_id").join(
        staging.select(F.col("stg_row_id").alias("source_row_id"), "occupancy_type"), "source_row_id"
    )
    cells = j.groupBy("occupancy_type").agg(F.count(F.lit(1)).alias("records"))
    total = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    return cells.crossJoin(total).select(
        "occupancy_type", "records",
        (100.0 * F.try_divide(F.col("records").cast("double"), F.col("fact_rows").cast("double"))).alias("pct"),
    )


def fact_row_variance(fact: DataFrame, expected: int) -> DataFrame:
    return fact.agg(F.count(F.lit(1)).alias("records")).select(
        "records", F.lit(int(expected)).cast("bigint").alias("expected"),
        (F.col("records") - F.lit(int(expected))).alias("variance"),
    )


def load_calendar(fact: DataFrame) -> DataFrame:
    """Every day of the years spanned by the fact's load stamps, with the
    number of facts loaded that day."""
    per_day = fact.groupBy(F.to_date("load_timestamp").alias("date")).agg(F.count(F.lit(1)).alias("facts"))
    span = per_day.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)), F.make_date(F.year("hi"), F.lit(12), F.lit(31)),
    )).alias("date"))
    cal = days.join(per_day, "date", "left")
    return cal.select(
        "date", F.year("date").alias("year"), F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"), F.quarter("date").alias("quarter"),
        F.concat(F.lit("Qtr "), F.quarter("date").cast("string")).alias("quarter_label"),
        F.dayofmonth("date").alias("day"), F.coalesce("facts", F.lit(0)).cast("bigint").alias("facts"),
    )


DIMENSION_NAMES = ("dim_lender", "dim_geography", "dim_loan", "dim_applicant_profile", "dim_action_taken")
BUILDERS = {
    "dim_lender": dim_lender_build,
    "dim_geography": dim_geography_build,
    "dim_loan": dim_loan_build,
    "dim_applicant_profile": dim_applicant_profile_build,
    "dim_action_taken": dim_action_taken_build,
}
