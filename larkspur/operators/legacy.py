"""The older strict pipeline: type columns by name, decode coded fields
from lookup tables and apply nineteen field rules.

Everything is one projection over the records: typing and rules are
Column expressions, and decoding looks codes up in constant maps built
from the (small, fixed-size) lookup table, so there is one scan, no join,
and no record carries the maps along.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur import schema
from larkspur.functions.text import parse_double, parse_whole, strip

# Integer-coded columns of the older pipeline.
INTEGER_CODE_COLUMNS: tuple[str, ...] = (
    "action_taken", "purchaser_type", "preapproval", "loan_type", "loan_purpose", "lien_status",
    "reverse_mortgage", "open_end_line_of_credit", "business_or_commercial_purpose", "hoepa_status",
    "construction_method", "occupancy_type", "applicant_credit_score_type",
    "co_applicant_credit_score_type", "applicant_sex", "co_applicant_sex", "submission_of_application",
    "initially_payable_to_institution", "denial_reason_1", "denial_reason_2", "denial_reason_3",
    "denial_reason_4",
)
INTEGER_NUMERIC_COLUMNS: tuple[str, ...] = ("activity_year",)
EXPLICIT_NUMERIC_COLUMNS: tuple[str, ...] = ("income",)
# Name fragments that mark a numeric column.
NUMERIC_NAME_FRAGMENTS: tuple[str, ...] = (
    "_amount", "_value", "_ratio", "_rate", "_percent", "_income", "_score", "_age", "_year",
    "_limit", "_fee", "_cost", "_points", "_payment", "_penalty", "_period", "_units", "_population",
)
MISSING_TEXT = "NA"


def column_kind(name: str) -> str:
    """'integer_code', 'integer', 'numeric' or 'string' from the name."""
    if name in INTEGER_CODE_COLUMNS:
        return "integer_code"
    if name in EXPLICIT_NUMERIC_COLUMNS:
        return "numeric"
    if any(f in name.lower() for f in NUMERIC_NAME_FRAGMENTS):
        return "integer" if name in INTEGER_NUMERIC_COLUMNS else "numeric"
    return "string"


def coerce_by_name(df: DataFrame) -> DataFrame:
    """Type every column by its name; 'NA' and unparseable values become
    NULL; text columns are trimmed. Lineage columns pass through."""
    cols = []
    for c in df.columns:
        if c in schema.LINEAGE_COLUMNS:
            cols.append(F.col(c))
            continue
        kind = column_kind(c)
        if kind in ("integer_code", "integer"):
            cols.append(parse_whole(c).alias(c))
        elif kind == "numeric":
            cols.append(parse_double(c).alias(c))
        else:
            t = strip(c)
            cols.append(F.when(t != MISSING_TEXT, t).alias(c))
    return df.select(*cols)


# --- strict rules -------------------------------------------------------------------

STRICT_REQUIRED: tuple[str, ...] = ("activity_year", "lei", "census_tract", "loan_amount", "action_taken")


def _num(df: DataFrame, c: str) -> Column:
    dtype = dict(df.dtypes)[c]
    return F.col(c).cast("double") if dtype != "string" else parse_double(c)


def strict_rules(
    df: DataFrame,
    years: Sequence[int] = schema.SCOPE_YEARS,
    purposes: Sequence[int] = (1, 2, 3),
    liens: Sequence[int] = (1, 2, 3),
) -> list[tuple[str, Column]]:
    """The nineteen rules as (name, passes) in report order. NULL passes
    every rule but the first; an absent column passes, except for the
    required fields, purpose and lien status, which then fail every row."""
    cols = set(df.columns)
    yes, no = F.lit(True), F.lit(False)

    def ok(c: str, cond, absent=yes):
        return (F.col(c).isNull() | cond) if c in cols else absent

    def between(c: str, lo: float, hi: float, absent=yes):
        if c not in cols:
            return absent
        v = _num(df, c)
        return v.isNull() | ((v >= lo) & (v <= hi))

    def text(c: str) -> Column:
        return F.col(c).cast("string")

    def codes(c: str, allowed: Sequence[int], absent=yes):
        if c not in cols:
            return absent
        v = _num(df, c)
        return v.isNull() | v.isin(*[float(a) for a in allowed])

    required = yes
    for c in STRICT_REQUIRED:
        required = required & (F.col(c).isNotNull() if c in cols else no)
    return [
        ("required_not_null", required),
        ("activity_year", codes("activity_year", years)),
        ("lei", ok("lei", text("lei").rlike(r"^[A-Z0-9]{20}\z"))),
        ("state_code", ok("state_code", F.upper(text("state_code")).rlike(r"^[A-Z]{2}\z"))),
        ("county_code", ok("county_code", text("county_code").rlike(r"^[0-9]{5}\z"))),
        ("census_tract", ok("census_tract", text("census_tract").rlike(r"^[0-9]{11}\z"))),
        ("loan_amount", ok("loan_amount", _num(df, "loan_amount") > 0) if "loan_amount" in cols else yes),
        ("income", ok("income", _num(df, "income") >= 0) if "income" in cols else yes),
        ("applicant_age", between("applicant_age", 0, 110)),
        ("co_applicant_age", between("co_applicant_age", 0, 110)),
        ("loan_to_value_ratio", between("loan_to_value_ratio", 0, 500)),
        ("debt_to_income_ratio", between("debt_to_income_ratio", 0, 1000)),
        ("interest_rate", between("interest_rate", 0, 30)),
        ("rate_spread", between("rate_spread", -10, 30)),
        ("hoepa_status", codes("hoepa_status", (1, 2, 3))),
        ("action_taken", codes("action_taken", range(1, 9))),
        ("loan_type", codes("loan_type", (1, 2, 3, 4))),
        ("loan_purpose", codes("loan_purpose", purposes, absent=no)),
        ("lien_status", codes("lien_status", liens, absent=no)),
    ]


def tag_strict(df: DataFrame, **rule_options) -> DataFrame:
    """Add `failed` (failing rule names joined by '; ') and `is_valid`."""
    rules = strict_rules(df, **rule_options)
    failed = F.concat_ws("; ", *[F.when(~F.coalesce(passes, F.lit(False)), F.lit(name)) for name, passes in rules])
    return df.withColumn("failed", failed).withColumn("is_valid", F.col("failed") == "")


# --- lookups ---------------------------------------------------------------------------

# Columns that share the ethnicity, race and sex lookups.
SHARED_LOOKUP_COLUMNS: dict[str, str] = {
    **{f"{p}ethnicity_{i}": "ethnicity" for p in ("applicant_", "co_applicant_") for i in range(1, 6)},
    **{f"{p}race_{i}": "race" for p in ("applicant_", "co_applicant_") for i in range(1, 6)},
    "applicant_sex": "sex", "co_applicant_sex": "sex",
    "applicant_sex_observed": "sex", "co_applicant_sex_observed": "sex",
    "derived_ethnicity": "ethnicity", "derived_race": "race", "derived_sex": "sex",
}


def trimmed_lookups(lookups: DataFrame) -> DataFrame:
    return lookups.select(
        strip("lookup_name").alias("lookup_name"), strip("code").alias("code"),
        strip("description").alias("description"),
    )


def read_lookup_tables(lookups: DataFrame) -> DataFrame:
    """One row per (lookup, code) whose trimmed code has a single trimmed
    description; exact repeats collapse."""
    per_code = trimmed_lookups(lookups).groupBy("lookup_name", "code").agg(
        F.collect_set("description").alias("descriptions")
    )
    return per_code.filter(F.size("descriptions") == 1).select(
        "lookup_name", "code", F.col("descriptions")[0].alias("description")
    )


def lookup_violations(lookups: DataFrame) -> DataFrame:
    """Codes repeated within a lookup with different descriptions."""
    per_code = trimmed_lookups(lookups).groupBy("lookup_name", "code").agg(
        F.sort_array(F.collect_set("description")).alias("descriptions")
    )
    return per_code.filter(F.size("descriptions") > 1)


def lookup_for(column: str, available: set[str]) -> str | None:
    if column in available:
        return column
    shared = SHARED_LOOKUP_COLUMNS.get(column)
    return shared if shared in available else None


def decode_codes(df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add `<column>_description` for each coded column that has a lookup,
    matching the value as trimmed text. Unknown or NULL codes give NULL."""
    descriptions: dict[str, list[Column]] = {}
    for name, code, description in read_lookup_tables(lookups).collect():
        descriptions.setdefault(name, []).extend([F.lit(code), F.lit(description)])
    plan = {c: lookup_for(c, set(descriptions)) for c in df.columns}
    maps = {name: F.create_map(*descriptions[name]) for name in set(plan.values()) - {None}}
    texts = {c: strip(c) if kind == "string" else F.col(c).cast("string") for c, kind in df.dtypes}
    return df.select(
        *df.columns, *[F.try_element_at(maps[l], texts[c]).alias(f"{c}_description") for c, l in plan.items() if l is not None]
    )
