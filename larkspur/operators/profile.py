"""Column profiling over whole tables.

Per-column statistics come from counts of (column, value) pairs. Each task
counts the values of a column batch by batch in Arrow, so coded columns
collapse to a handful of rows before Spark sees a pair; the counts of all
batches are then added up by pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur import schema
from larkspur.functions.text import is_decimal_text, is_integer_text, strip

DEFAULT_TOP_VALUE_COLUMNS: tuple[str, ...] = (
    "action_taken", "loan_type", "loan_purpose", "lien_status", "state_code", "derived_race", "derived_sex",
)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counted = [column.value_counts() for column in batch.columns]
        names = [pa.repeat(name, len(counts)) for name, counts in zip(batch.schema.names, counted)]
        pairs = [names, [c.field("values") for c in counted], [c.field("counts") for c in counted]]
        yield pa.record_batch([pa.concat_arrays(part) for part in pairs], ["column_name", "value", "records"])


def _batch_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Records per (column_name, value) of each batch, values as text (NULL a value of its own)."""
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    return as_text.mapInArrow(_count_batches, "column_name string, value string, records long")


def value_counts(df: DataFrame, cols: Sequence[str], tokens: Sequence[str] = ()) -> DataFrame:
    """Rows per (column_name, value), NULL a value of its own.

    Source values that are one of `tokens` count as NULL."""
    lineage = F.col("column_name").isin(*schema.LINEAGE_COLUMNS)
    value = F.when(lineage | ~F.col("value").isin(*tokens), F.col("value"))
    return _batch_counts(df, cols).withColumn("value", value).groupBy("column_name", "value").agg(F.sum("records").alias("records"))


def profile_columns(df: DataFrame, tokens: Sequence[str] = ()) -> DataFrame:
    """Missing count and percentage and distinct non-NULL values per column."""
    counts = value_counts(df, df.columns, tokens)
    per = counts.groupBy("column_name").agg(
        F.sum("records").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("records"))), F.lit(0)).alias("missing"),
        F.count("value").alias("distinct_values"),
    )
    # An empty table has no counts, but its columns are still listed.
    columns = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    per = columns.join(F.broadcast(per), "column_name", "left").fillna(0, ["missing", "distinct_values", "rows"])
    return per.select(
        "column_name", F.col("missing").cast("bigint").alias("missing"),
        F.coalesce(100.0 * F.try_divide(F.col("missing").cast("double"), F.col("rows").cast("double")),
                   F.lit(0.0)).alias("missing_pct"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
    )


def key_uniqueness(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows against distinct combinations of `cols` (NULL equal to NULL).

    Rows are told apart by a SHA-256 digest of all values with their lengths, so 32 bytes
    a row are shuffled however many columns there are."""
    cols = list(cols or [c for c in schema.SOURCE_COLUMNS if c in df.columns])
    values = [F.col(c).cast("string") for c in cols]
    marked = [F.coalesce(F.concat(F.length(v), F.lit(":"), v), F.lit("-")) for v in values]
    digest = F.unhex(F.sha2(F.concat(*marked), 256))
    groups = df.groupBy(digest.alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    agg = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    )
    dup = F.col("rows") - F.col("distinct_keys")
    return agg.select("rows", "distinct_keys", dup.alias("duplicate_rows"), (dup == 0).alias("unique"))


def top_values(df: DataFrame, cols: Sequence[str] = DEFAULT_TOP_VALUE_COLUMNS, k: int = 5) -> DataFrame:
    """The k most frequent values per column (NULL counted), ties by value
    ascending with NULL first."""
    counts = value_counts(df, [c for c in cols if c in df.columns])
    w = Window.partitionBy("column_name").orderBy(F.desc("records"), F.asc_nulls_first("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("column_name", "rank", "value", F.col("records").cast("bigint"))


def infer_column_types(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """'integer', 'numeric' or 'string' per column from all its values,
    ignoring NULL, blank and 'NA'.

    Each different value of a batch is classified once (0 ignored, 1 integer,
    2 other number, 3 text) from its trimmed form, and the largest class per
    column is kept, so nothing but per-task partial maxima is shuffled.
    """
    cols = list(cols or [c for c in df.columns if c not in schema.LINEAGE_COLUMNS])
    trimmed = _batch_counts(df, cols).select("column_name", strip("value").alias("t"))
    t = F.col("t")
    klass = (
        F.when(t.isNull() | (t == "") | (t == "NA"), F.lit(0))
        .when(is_integer_text(t), F.lit(1))
        .when(is_decimal_text(t), F.lit(2))
        .otherwise(F.lit(3))
    )
    kinds = trimmed.groupBy("column_name").agg(F.max(klass).alias("k"))
    # An empty table has no values, but its columns are still listed.
    columns = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return columns.join(F.broadcast(kinds), "column_name", "left").select(
        "column_name",
        F.when(F.col("k") == 1, F.lit("integer")).when(F.col("k") == 2, F.lit("numeric"))
        .otherwise(F.lit("string")).alias("inferred"),
    )
