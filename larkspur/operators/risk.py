"""Risk and fair-lending measures over the labelled lending view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.measures import is_action, is_decision
from larkspur.functions.text import parse_double, strip

REASON_COLUMNS = tuple(f"denial_reason_{i}" for i in range(1, 5))
#: Output name and raw column of the averaged loan terms.
TERMS = {
    "avg_ltv": "loan_to_value_ratio",
    "avg_dti": "debt_to_income_ratio",
    "avg_interest_rate": "interest_rate",
    "avg_rate_spread": "rate_spread",
}
LARGEST_AREAS = 5


def denial_reasons(view: DataFrame) -> DataFrame:
    """How many denied applications of a year and state cite each reason.

    A record counts once per reason, in whichever slots it stands. `denied`
    also counts records that cite nothing.
    """
    cited = F.array_distinct(F.filter(F.array(*map(strip, REASON_COLUMNS)), lambda r: r != ""))
    # One more entry without a reason for every record gives the number of denials.
    entries = view.where(is_action(3)).select("year", "state", F.explode(F.concat(cited, F.array(F.lit(None)))).alias("reason"))
    counts = entries.groupBy("year", "state", "reason").agg(F.count("*").alias("records"))
    denied = F.max(F.when(F.col("reason").isNull(), F.col("records"))).over(Window.partitionBy("year", "state"))
    return counts.withColumn("denied", denied).where("reason is not null").withColumn("share", F.col("records") / F.col("denied"))


def denial_disparity(view: DataFrame) -> DataFrame:
    """Denials of each demographic group against those expected from like applications.

    Like applications share year, state, purpose and income band. A group expects the
    denial rate of its applications' likes; a ratio above 1 means more denials than that.
    """
    ethnicity, age = strip("derived_ethnicity"), strip("applicant_age")
    groups = {
        "race": F.col("race_label"), "sex": F.col("sex_label"),
        "ethnicity": F.when(ethnicity != "", ethnicity), "age": F.when(age != "", age),
    }
    like = ["year", "state", "purpose", "income_band"]
    counts = (
        view.where(is_decision()).select(*like, *(F.coalesce(c, F.lit("Unknown")).alias(n) for n, c in groups.items()), is_action(3).alias("denied"))
        .groupBy(*like, *groups).agg(F.count("*").alias("decisions"), F.count_if("denied").alias("denials"))
    )
    alike = Window.partitionBy(*like)
    expected = F.col("decisions") * F.sum("denials").over(alike) / F.sum("decisions").over(alike)
    return (
        counts.withColumn("expected", expected)
        .unpivot(["decisions", "denials", "expected"], list(groups), "dimension", "label")
        .groupBy("dimension", "label")
        .agg(F.sum("decisions").alias("decisions"), F.sum("denials").alias("denials"), F.sum("expected").alias("expected_denials"))
        .select(
            "dimension", "label", "decisions", "denials", (F.col("denials") / F.col("decisions")).alias("denial_rate"),
            "expected_denials", F.try_divide("denials", "expected_denials").alias("ratio"),
        )
    )


def portfolio_risk(view: DataFrame) -> DataFrame:
    """Mean loan terms, high-cost share and concentration in the largest metropolitan areas, by year and state.

    Terms that aren't plain numbers, such as ranges, are left out of the means. Records
    without an area count only in the whole amount.
    """
    area = strip("derived_msa_md")
    by_area = view.withColumns({name: parse_double(raw) for name, raw in TERMS.items()}).groupBy(
        "year", "state", F.when(area != "", area).alias("area")
    ).agg(
        F.count("*").alias("n"), F.count_if(strip("hoepa_status") == "1").alias("high_cost"), F.sum("loan_amount").alias("amount"),
        *(F.sum(name).alias(name) for name in TERMS), *(F.count(name).alias(f"{name}_n") for name in TERMS),
    )
    largest = Window.partitionBy("year", "state").orderBy(F.col("area").isNull(), F.desc_nulls_last("amount"), "area")
    top = F.when(F.col("area").isNotNull() & (F.col("place") <= LARGEST_AREAS), F.col("amount"))
    return by_area.withColumn("place", F.row_number().over(largest)).groupBy("year", "state").agg(
        F.sum("n").alias("records"),
        *(F.try_divide(F.sum(name), F.sum(f"{name}_n")).alias(name) for name in TERMS),
        (F.sum("high_cost") / F.sum("n")).alias("high_cost_share"),
        F.try_divide(F.coalesce(F.sum(top), F.lit(0.0)), F.sum("amount")).alias("top5_msa_share"),
    )
