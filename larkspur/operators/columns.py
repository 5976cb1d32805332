"""Column-name normalisation (lower-case snake case)."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def normalize_name(name: str, collapse: bool = False) -> str:
    """Trim, lower-case and turn hyphens and spaces into '_'.

    With `collapse`, runs of '_' become one and edge underscores go.
    """
    out = name.strip().lower().replace("-", "_").replace(" ", "_")
    if collapse:
        out = re.sub(r"_+", "_", out).strip("_")
    return out


def normalize_names(names: Sequence[str], collapse: bool = False) -> list[str]:
    return [normalize_name(n, collapse) for n in names]


def colliding_names(names: Sequence[str], collapse: bool = False) -> list[str]:
    """Normalised names produced by two or more inputs."""
    counts = Counter(normalize_names(names, collapse))
    return sorted(n for n, k in counts.items() if k > 1)


def normalize_columns(df: DataFrame, collapse: bool = False) -> DataFrame:
    """Rename every column to its normalised name; refuses collisions."""
    clashes = colliding_names(df.columns, collapse)
    if clashes:
        raise ValueError(f"column names collide after normalising: {clashes}")
    return df.toDF(*normalize_names(df.columns, collapse))


def column_name_report(spark: SparkSession, names: Sequence[str], collapse: bool = False) -> DataFrame:
    """One row per column: position, original, normalised name, collision flag."""
    normalized = normalize_names(names, collapse)
    counts = Counter(normalized)
    rows = [
        (i + 1, n, m, counts[m] > 1) for i, (n, m) in enumerate(zip(names, normalized))
    ]
    out_schema = T.StructType([
        T.StructField("position", T.IntegerType()),
        T.StructField("original", T.StringType()),
        T.StructField("normalized", T.StringType()),
        T.StructField("collides", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, out_schema)
