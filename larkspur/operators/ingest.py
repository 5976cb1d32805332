"""Ingest rules: typing, rejection tagging, the valid/rejected split and the
file-consistency checks that must pass before anything is published.

Every step is a narrow projection or filter over the scan except the
checks, which aggregate to a handful of rows per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur import schema
from larkspur.functions.text import normalize_state, parse_double, parse_integer, strip
from larkspur.sources.manifest import (
    conventional_file_name,
    file_state_of,
    file_year_of,
    is_multi_state_file,
)


def clean_records(raw: DataFrame) -> DataFrame:
    """Type year and action as integers and amount and income as doubles
    (unparseable text becomes NULL); trim the LEI and null its blank
    spellings. Every other column is unchanged text."""
    typed = {
        "activity_year": parse_integer("activity_year"),
        "action_taken": parse_integer("action_taken"),
        "loan_amount": parse_double("loan_amount"),
        "income": parse_double("income"),
    }
    lei = strip("lei")
    typed["lei"] = F.when(~lei.isin(*schema.BLANK_LEI_TOKENS), lei)
    present = {k: v for k, v in typed.items() if k in raw.columns}
    return raw.withColumns(present)


def rule_failures(df: DataFrame) -> list[tuple[str, Column]]:
    """The four ingest rules as (name, failing condition), in report order."""
    cols = set(df.columns)
    never = F.lit(False)
    year, lei = F.col("activity_year"), F.col("lei")
    action, amount = F.col("action_taken"), F.col("loan_amount")
    # Each typed column is referenced once, so the pushed-down filter parses
    # every field only one time per row.
    return [
        ("missing_activity_year", year.isNull() if "activity_year" in cols else never),
        ("missing_lei", lei.isNull() if "lei" in cols else never),
        (
            "invalid_action_taken",
            ~F.coalesce(action.isin(*schema.ACTION_CODES), F.lit(False)) if "action_taken" in cols else never,
        ),
        (
            "invalid_loan_amount",
            F.coalesce(amount <= 0, F.lit(False)) if "loan_amount" in cols else never,
        ),
    ]


def tag_rejections(clean: DataFrame) -> DataFrame:
    """Add `rejection_reason`: failing rule names joined by ';' (empty when
    every rule passes)."""
    reasons = [F.when(cond, F.lit(name)) for name, cond in rule_failures(clean)]
    return clean.withColumn("rejection_reason", F.concat_ws(";", *reasons))


def from_conventional_files(df: DataFrame) -> DataFrame:
    """Rows whose source file carries a conventional register file name."""
    return df.filter(conventional_file_name(F.col("source_file")))


def failing_any(df: DataFrame) -> Column:
    """True when at least one ingest rule fails (never NULL)."""
    out = None
    for _, cond in rule_failures(df):
        out = cond if out is None else out | cond
    return out


def valid_records(tagged: DataFrame) -> DataFrame:
    """Rows passing every rule, without the reason column; repeats kept.

    The filter tests the rules on the typed columns directly rather than
    comparing the joined reason text, which keeps the pushed-down predicate
    small."""
    return tagged.filter(~failing_any(tagged)).drop("rejection_reason")


def rejected_records(tagged: DataFrame) -> DataFrame:
    """Rows failing at least one rule, with their reasons; repeats kept."""
    return tagged.filter(failing_any(tagged))


def canonical_geography_columns() -> dict[str, Column]:
    """Canonical state, county and tract of a record.

    County is the reported code when present and non-blank, else the first
    five characters of the tract, else 'UNKNOWN'; tract is the reported
    value or 'UNKNOWN'.
    """
    county, tract = F.col("county_code"), F.col("census_tract")
    return {
        "state": normalize_state("state_code"),
        "county": (
            F.when(county.isNotNull() & (strip(county) != ""), county)
            .when(tract.isNotNull(), F.substring(tract, 1, 5))
            .otherwise(F.lit("UNKNOWN"))
        ),
        "tract": F.coalesce(tract, F.lit("UNKNOWN")),
    }


def lending_view(valid: DataFrame) -> DataFrame:
    """Valid records with the metric vocabulary: year, state, purpose,
    county and tract next to the typed fields."""
    geo = canonical_geography_columns()
    return valid.withColumns({
        "year": F.col("activity_year"),
        "state": geo["state"],
        "purpose": strip("loan_purpose"),
        "county": geo["county"],
        "tract": geo["tract"],
    })


def source_mismatches(clean: DataFrame, states: Sequence[str] = schema.SCOPE_STATES) -> DataFrame:
    """Records whose year or state contradicts their conventional file name.

    One row per (file_name, kind, observed value) with the failing row
    count; a multi-state file accepts any scope state. Any row aborts ingest.
    """
    conv = from_conventional_files(clean)
    name = F.col("source_file")
    year, state = F.col("activity_year"), normalize_state("state_code")
    file_year, file_state = file_year_of(name), file_state_of(name)
    year_bad = year.isNull() | (year != file_year)
    state_bad = state.isNull() | F.when(
        is_multi_state_file(name), ~state.isin(*states)
    ).otherwise(state != file_state)
    flagged = conv.select(
        name.alias("file_name"),
        F.when(year_bad, year.cast("string")).alias("bad_year"),
        year_bad.alias("year_bad"),
        F.when(state_bad, state).alias("bad_state"),
        state_bad.alias("state_bad"),
    ).filter(F.col("year_bad") | F.col("state_bad"))
    by_year = (
        flagged.filter("year_bad").groupBy("file_name", F.col("bad_year").alias("observed"))
        .agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit("year"))
    )
    by_state = (
        flagged.filter("state_bad").groupBy("file_name", F.col("bad_state").alias("observed"))
        .agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit("state"))
    )
    return by_year.unionByName(by_state).select("file_name", "kind", "observed", "rows")


def missing_states(clean: DataFrame, states: Sequence[str] = schema.SCOPE_STATES) -> DataFrame:
    """Scope states absent from each multi-state file (rejected rows count
    as present)."""
    multi = clean.filter(
        conventional_file_name(F.col("source_file")) & is_multi_state_file(F.col("source_file"))
    )
    seen = multi.select(
        F.col("source_file").alias("file_name"), normalize_state("state_code").alias("state")
    ).filter(F.col("state").isin(*states)).distinct()
    files = multi.select(F.col("source_file").alias("file_name")).distinct()
    wanted = files.crossJoin(
        F.broadcast(files.sparkSession.createDataFrame([(s,) for s in states], "state string"))
    )
    return wanted.join(seen, ["file_name", "state"], "left_anti")


def ingest_reconciliation(tagged: DataFrame, conventional: bool = True) -> DataFrame:
    """Total, valid and rejected rows overall and by file, year and state,
    plus failures per rule, over conventionally named files. With
    `conventional` off, files of any name count, and as their names tell no
    year or state, those levels are left out.

    The data is scanned once and reduced to one row per (file, state
    bucket); every level is then a re-aggregation of that small frame.
    """
    conv = from_conventional_files(tagged) if conventional else tagged
    name = F.col("source_file")
    rules = [r for r in schema.INGEST_RULES]
    reason = F.col("rejection_reason")
    state_bucket = F.when(is_multi_state_file(name), normalize_state("state_code")).otherwise(
        file_state_of(name)
    )
    base = (
        conv.select(
            name.alias("file_name"),
            file_year_of(name).cast("string").alias("year_bucket"),
            state_bucket.alias("state_bucket"),
            (reason == "").alias("is_valid"),
            *[
                F.array_contains(F.split(reason, ";"), r).alias(r) for r in rules
            ],
        )
        .groupBy("file_name", "year_bucket", "state_bucket")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if("is_valid").alias("valid_rows"),
            F.count_if(F.greatest(*rules)).alias("rejected_rows"),
            *[F.count_if(r).alias(r) for r in rules],
        )
    )

    def level(name_: str, bucket: Column) -> DataFrame:
        return base.groupBy(bucket.alias("bucket")).agg(
            F.sum("total_rows").alias("total_rows"),
            F.sum("valid_rows").alias("valid_rows"),
            F.sum("rejected_rows").alias("rejected_rows"),
        ).select(F.lit(name_).alias("level"), "*")

    overall = (
        base.agg(
            F.coalesce(F.sum("total_rows"), F.lit(0)).alias("total_rows"),
            F.coalesce(F.sum("valid_rows"), F.lit(0)).alias("valid_rows"),
            F.coalesce(F.sum("rejected_rows"), F.lit(0)).alias("rejected_rows"),
        ).select(F.lit("overall").alias("level"), F.lit("all").alias("bucket"), "*")
    )
    failures = base.agg(*[F.coalesce(F.sum(r), F.lit(0)).alias(r) for r in rules])
    stack = ", ".join(f"'{r}', `{r}`" for r in rules)
    per_rule = failures.selectExpr(f"stack({len(rules)}, {stack}) as (bucket, total_rows)").select(
        F.lit("rule").alias("level"), "bucket", F.col("total_rows").cast("bigint"),
        F.lit(0).cast("bigint").alias("valid_rows"), F.col("total_rows").cast("bigint").alias("rejected_rows"),
    )
    out = overall.unionByName(level("file", F.col("file_name"))).unionByName(per_rule)
    if conventional:
        out = out.unionByName(level("year", F.col("year_bucket"))).unionByName(level("state", F.col("state_bucket")))
    return out.select(
        "level", "bucket",
        *[F.col(c).cast("bigint").alias(c) for c in ("total_rows", "valid_rows", "rejected_rows")],
    )
