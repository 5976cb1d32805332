"""How likely an application is to be originated, learned from past decisions.

A logistic regression over codes and value ranges. Every input is a category
(a code, or the range a number falls into), so past decisions are counted by
category first, and the model trains on those counts: its iterations take as long
for billions of records as for thousands.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.functions import measures as M
from larkspur.functions.text import strip
from larkspur.sources.store import stored

# Coded answers and numbers that are known when an application is made.
# Applicants' demographic details are left out on purpose.
CODES = ("loan_purpose", "loan_type", "lien_status", "occupancy_type", "construction_method", "preapproval")
NUMBERS = ("income", "loan_amount", "loan_to_income")
RANGES = 32


def _range_of(name: str, limits: list[float]) -> Column:
    """How many of the limits a number reaches; -1 when it is missing."""
    reached = sum((F.when(F.col(name) >= x, 1).otherwise(0) for x in limits), F.lit(0))
    return F.when(F.col(name).isNull(), F.lit(-1)).otherwise(reached).cast("string").alias(name)


def approval_probabilities(view: DataFrame) -> DataFrame:
    """Score the credit decisions of the latest year by those of all earlier years.

    Returns source_file, source_row, originated and probability, the chance of
    an origination. Missing and unknown values are categories of their own.
    Without earlier decisions there are no rows."""
    decisions = stored(
        view.filter(M.is_decision()).select(
            "source_file", "source_row", "year", M.is_action(1).alias("originated"), *[strip(c).alias(c) for c in CODES],
            "income", "loan_amount", F.try_divide("loan_amount", "income").alias("loan_to_income"),
        ),
        "credit-decisions",
    )
    latest = decisions.agg(F.max("year")).first()[0]
    past = decisions.filter(F.col("year") < F.lit(latest))
    if past.isEmpty():
        return past.select("source_file", "source_row", "originated", F.lit(0.0).alias("probability"))
    quantiles = past.approxQuantile(list(NUMBERS), [i / RANGES for i in range(1, RANGES)], 0.001)
    ranges = [_range_of(n, sorted(set(limits))) for n, limits in zip(NUMBERS, quantiles)]
    counted = past.select("originated", *CODES, *ranges).groupBy("originated", *CODES, *NUMBERS).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    hasher = FeatureHasher(inputCols=[*CODES, *NUMBERS], outputCol="features", numFeatures=4096)
    model = LogisticRegression(labelCol="label", weightCol="weight", regParam=0.003, standardization=False, maxIter=60).fit(
        hasher.transform(counted.withColumn("label", F.col("originated").cast("double")))
    )
    scored = decisions.filter(F.col("year") == latest).select("source_file", "source_row", "originated", *CODES, *ranges)
    return model.transform(hasher.transform(scored)).select(
        "source_file", "source_row", "originated", vector_to_array("probability")[1].alias("probability")
    )
