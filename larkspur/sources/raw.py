"""Reading raw register lines as text.

Two entry points give the same shape (source_file, source_row, then the
source columns as text):

* `read_raw_records` takes lines already landed in a table.
* `read_landing_csv` scans headered CSV files directly.

Missing-value markers become NULL by exact, case-sensitive match on the
untrimmed text; everything else stays byte for byte.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur import schema
from larkspur.sources.manifest import conventional_file_name

# Rows of one split never overrun the next split's first byte: a record line
# of the register has at least 98 separators and a newline, so a split of B
# bytes holds fewer than B lines. Adding the within-partition row counter to
# the split offset therefore gives a position that increases in file order.
_ROW_COUNTER_MASK = (1 << 33) - 1
# The parts of one file start this many positions apart, more than a part has bytes.
_PART_SPAN = 1 << 40


def null_tokens(c: str, tokens: Sequence[str] = schema.NULL_TOKENS) -> Column:
    """NULL when the value is exactly one of the missing-value markers."""
    v = F.col(c)
    return F.when(~v.isin(*tokens) | v.isNull(), v).alias(c)


def source_columns_of(df: DataFrame) -> list[str]:
    """Source columns present in `df`, in frame order (lineage excluded)."""
    return [c for c in df.columns if c not in schema.LINEAGE_COLUMNS]


def _sql_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_raw_records(lines: DataFrame, tokens: Sequence[str] = schema.NULL_TOKENS) -> DataFrame:
    """Raw lines as text with the missing-value markers turned into NULL.

    The projection is handed to Spark as SQL text in one call, so a
    hundred-column record costs one plan-building round trip.
    """
    cols = source_columns_of(lines)
    listed = ", ".join(_sql_text(t) for t in tokens)
    exprs = ["source_file", "CAST(source_row AS BIGINT) AS source_row"] + [
        f"CASE WHEN `{c}` IN ({listed}) THEN NULL ELSE `{c}` END AS `{c}`" for c in cols
    ]
    return lines.selectExpr(*exprs)


def csv_reader(spark: SparkSession, *, header: bool = True):
    """A CSV reader that keeps every value as text, byte for byte."""
    return (
        spark.read.option("header", header)
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )


def read_landing_csv(
    spark: SparkSession,
    paths: Sequence[str],
    header_names: Sequence[str],
    tokens: Sequence[str] = schema.NULL_TOKENS,
) -> DataFrame:
    """Scan headered register CSV files as text.

    `header_names` is the header shared by every file (see
    `operators.ingest.schema_violations`); each file's header is checked
    against it at scan time (`enforceSchema=False`), so a reordered file fails
    instead of silently swapping columns.
    """
    raw_schema = T.StructType([T.StructField(n, T.StringType()) for n in header_names])
    scanned = (
        csv_reader(spark).schema(raw_schema).option("enforceSchema", False).csv(list(paths))
    )
    return scanned_records(scanned, header_names, tokens)


def scanned_records(
    scanned: DataFrame, header_names: Sequence[str], tokens: Sequence[str] = schema.NULL_TOKENS
) -> DataFrame:
    """Raw lines of scanned CSV files, with column names in lower-case snake case.

    `source_file` is the file name and `source_row` a position that increases
    in file order. A register file may be a folder of that name with parts
    `part-<number>...`, as Spark writes it: one file for each number, in their order.
    """
    from larkspur.operators.columns import normalize_names

    name = F.col("_metadata.file_name")
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    is_part = name.rlike("^part-[0-9]+") & conventional_file_name(folder)
    part = F.when(is_part, F.regexp_extract(name, "^part-([0-9]+)", 1).cast("bigint")).otherwise(F.lit(0))
    positioned = scanned.select(
        F.when(is_part, folder).otherwise(name).alias("source_file"),
        (
            part * F.lit(_PART_SPAN)
            + F.col("_metadata.file_block_start")
            + (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_COUNTER_MASK)))
            + F.lit(1)
        ).alias("source_row"),
        *[F.col(f"`{n}`").alias(m) for n, m in zip(header_names, normalize_names(header_names))],
    )
    return read_raw_records(positioned, tokens)


def file_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """First line of each file, as (file_name, header array); that of its first part, if it is a folder.

    Files are opened for their first bytes only, whatever their length.
    """
    jvm, conf, rows = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        parts = [s.getPath() for s in fs.listStatus(p) if s.getLen() and s.getPath().getName()[0] not in "._"]
        first = min(parts, key=lambda part: part.getName(), default=p)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(first), "UTF-8"))
        rows.append((p.getName(), next(csv.reader([reader.readLine() or ""]), [])))
        reader.close()
    return spark.createDataFrame(rows, "file_name string, header array<string>")
