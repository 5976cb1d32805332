"""Versioned Parquet datasets with all-or-nothing publication.

Writing Parquet over an existing folder is not transactional, so a
dataset is a folder of immutable versions plus markers:

    <root>/<table>/<version>/...      data of one version
    <root>/_published/<version>       marker written after every check passed

Readers take the newest marker. A failed or aborted run leaves only an
unpublished version folder, so the previously published tables stay the
current ones, and nothing is ever deleted or overwritten in place.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from larkspur.session import fresh_work_dir

MARKERS = "_published"


def new_version() -> str:
    """A version name that sorts by creation time."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"v{now}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_path(root: str, table: str, version: str) -> str:
    return os.path.join(root, table, version)


def write_version(df: DataFrame, root: str, table: str, version: str, partition_by: Iterable[str] = ()) -> str:
    """Write `df` as a new, unpublished version of `table`."""
    path = table_path(root, table, version)
    w = df.write.mode("errorifexists").option("compression", "snappy")
    cols = list(partition_by)
    if cols:
        w = w.partitionBy(*cols)
    w.parquet(path)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once as Parquet under the checkpoint folder and read it
    back, so that later steps start from the files."""
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make `version` the current one for every table written under it."""
    p, fs = _fs(spark, os.path.join(root, MARKERS, version))
    out = fs.create(p, False)
    out.write(bytearray(version.encode("utf-8")))
    out.close()


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """Published versions under `root`, oldest first."""
    p, fs = _fs(spark, os.path.join(root, MARKERS))
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isFile())


def current_version(spark: SparkSession, root: str) -> str | None:
    """Newest published version under `root`, or None."""
    names = published_versions(spark, root)
    return names[-1] if names else None


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def version_paths(spark: SparkSession, root: str, table: str) -> list[str]:
    """Folders of the published versions that wrote `table`, oldest first."""
    paths = [table_path(root, table, version) for version in published_versions(spark, root)]
    return [path for path in paths if exists(spark, path)]


def current_path(spark: SparkSession, root: str, table: str) -> str | None:
    """Folder of the newest published version that wrote `table`.

    A publication may carry only some tables (say, a renamed lender
    dimension); the other tables keep their earlier published versions.
    """
    for version in reversed(published_versions(spark, root)):
        path = table_path(root, table, version)
        if exists(spark, path):
            return path
    return None


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The published version of `table`, or None before its first publish."""
    path = current_path(spark, root, table)
    return spark.read.parquet(path) if path else None
