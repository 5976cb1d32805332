"""Lender rankings, display labels, search and name resolution.

Rankings run a window over per-lender aggregates, whose size is the number
of lenders (tens of thousands nationally), never over records. Name
resolution flattens the saved filer-list payloads with Spark's VARIANT
functions and resolves each LEI with one grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur import schema
from larkspur.functions import measures as M
from larkspur.functions.filters import Filters, apply_filters
from larkspur.functions.text import blank_to_null, collapse_spaces, parse_integer, strip, upper_trim
from larkspur.operators.ranking import numbered
from larkspur.sources.store import stored


# --- rankings over records --------------------------------------------------

def lender_volumes(view: DataFrame, f: Filters | None = None) -> DataFrame:
    return apply_filters(view, f).groupBy("lei").agg(M.volume())


def lender_rank(view: DataFrame, f: Filters | None = None) -> DataFrame:
    """Rank lenders with volume > 0 by volume descending, then LEI; no ties.

    The lenders are numbered in sorted ranges, so however many share a volume, no
    task sees more than a range of them."""
    volumes = stored(lender_volumes(view, f).filter(F.col("volume") > 0), "lender-volumes")
    ranked = numbered(volumes, [F.desc("volume"), F.asc("lei")], "rank").withColumn("rank", F.col("rank").cast("int"))
    return ranked.select(
        "lei", "volume", "rank",
        (F.col("rank") <= 10).alias("top10"), (F.col("rank") <= 15).alias("top15"),
    )


def top_members(view: DataFrame, n: int, f: Filters | None = None) -> DataFrame:
    """The top n lenders under the filters (lei, volume, rank)."""
    order = [F.desc("volume"), F.asc("lei")]
    top = lender_volumes(view, f).filter(F.col("volume") > 0).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


SEGMENTS = {"state": "state", "purpose": "purpose"}


def top_lender_segments(
    view: DataFrame, segment: str = "state", f: Filters | None = None, n: int = 10
) -> DataFrame:
    """Volume by segment for the top n lenders; membership is fixed on the
    filtered data before splitting into segments."""
    seg = SEGMENTS[segment]
    members = top_members(view, n, f)
    rows = apply_filters(view, f).join(F.broadcast(members.select("lei", F.col("volume").alias("lender_volume"))), "lei")
    cells = rows.groupBy("lei", F.col(seg).alias("segment"), "lender_volume").agg(M.volume())
    return cells.select("lei", "segment", "volume", M.rate("volume", "lender_volume").alias("share"))


def segment_reconciliation(view: DataFrame, segment: str = "state", n: int = 10) -> DataFrame:
    """Each top-n lender's segment volumes must sum to its total volume."""
    seg = SEGMENTS[segment]
    members = top_members(view, n)
    per_segment = view.join(F.broadcast(members.select("lei")), "lei").groupBy("lei", seg).agg(M.volume())
    sums = per_segment.groupBy("lei").agg(F.sum("volume").cast("bigint").alias("segment_sum"))
    out = members.select("lei", F.col("volume").alias("total_volume")).join(sums, "lei", "left")
    out = out.withColumn("segment_sum", F.coalesce("segment_sum", F.lit(0).cast("bigint")))
    diff = F.col("total_volume") - F.col("segment_sum")
    return out.select(
        "lei", "total_volume", "segment_sum", diff.alias("difference"),
        F.when(diff == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def top_lender_scorecard(
    view: DataFrame, display: DataFrame, f: Filters | None = None, n: int = 15
) -> DataFrame:
    """Volume, decision rates and average originated amount for the top n,
    plus a 'Total' row recomputed over those lenders' rows together."""
    members = top_members(view, n, f)
    rows = apply_filters(view, f).join(F.broadcast(members.select("lei")), "lei")
    agg = rows.rollup("lei").agg(
        F.grouping("lei").alias("g"), M.volume(), M.decisions(), M.originations(), M.denials(),
        M.avg_originated_amount(),
    )
    labelled = agg.join(F.broadcast(members.select("lei", "rank")), "lei", "left").join(
        display.select("lei", "label"), "lei", "left"
    )
    return labelled.select(
        F.when(F.col("g") == 0, F.col("rank")).alias("rank"),
        F.when(F.col("g") == 0, F.col("lei")).alias("lei"),
        F.when(F.col("g") == 1, F.lit("Total")).otherwise(F.coalesce("label", "lei")).alias("label"),
        "volume", *M.decision_rates(), "avg_originated_amount",
    )


# --- display labels -----------------------------------------------------------

def lender_display(dim_lender: DataFrame) -> DataFrame:
    """A unique label per lender: trimmed name, or the LEI when nameless;
    a name shared by several lenders of the whole dimension gets
    ' (<last 6 of LEI>)'."""
    name = strip("lender_name")
    named = dim_lender.select("lei", F.when(name != "", name).alias("name"))
    # Nameless lenders are groups of their own, so they don't meet in one task.
    same_name = Window.partitionBy("name", F.when(F.col("name").isNull(), F.col("lei")))
    shared = F.when(F.col("name").isNotNull(), F.count(F.lit(1)).over(same_name)).otherwise(F.lit(0))
    return named.select(
        "lei",
        F.when(shared >= 2, F.concat(F.col("name"), F.lit(" ("), F.substring(F.col("lei"), -6, 6), F.lit(")")))
        .otherwise(F.coalesce(F.col("name"), F.col("lei"))).alias("label"),
    )


def top_lenders(
    lender_mart: DataFrame, display: DataFrame, f: Filters | None = None, k: int = 8
) -> DataFrame:
    """The k lenders with most volume in the lender mart under the filters."""
    f = f or Filters()
    rows = apply_filters(lender_mart, f, ignore=("county",))
    vols = rows.groupBy("lei").agg(F.sum("volume").cast("bigint").alias("volume")).filter("volume > 0")
    top = vols.orderBy(F.desc("volume"), F.asc("lei")).limit(k)
    w = Window.orderBy(F.desc("volume"), F.asc("lei"))
    return top.join(display, "lei", "left").select(
        F.row_number().over(w).cast("int").alias("position"), "lei",
        F.coalesce("label", "lei").alias("label"), "volume",
    )


def search_lenders(geo_mart: DataFrame, dim_lender: DataFrame, q: str = "", k: int = 20) -> DataFrame:
    """Case-insensitive literal substring search on LEI or name.

    Order: exact LEI, exact name, name prefix, other; then volume
    descending, LEI. Volume is unfiltered; lenders without facts are left out.
    """
    q = (q or "").strip()[:80]
    ql = F.lower(F.lit(q))
    vols = geo_mart.groupBy("lei").agg(F.sum("volume").cast("bigint").alias("volume"))
    names = dim_lender.select("lei", strip("lender_name").alias("name"))
    rows = vols.join(names, "lei", "left")
    lei_l, name_l = F.lower(F.col("lei")), F.lower(F.col("name"))
    if q:
        rows = rows.filter(lei_l.contains(ql) | F.coalesce(name_l.contains(ql), F.lit(False)))
    tier = F.when(lei_l == ql, 0).when(name_l == ql, 1).when(name_l.startswith(ql), 2).otherwise(3)
    ranked = rows.withColumn("tier", tier)
    order = [F.asc("tier"), F.desc("volume"), F.asc("lei")]
    top = ranked.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "lei",
        F.coalesce(F.when(F.col("name") != "", F.col("name")), F.col("lei")).alias("label"),
        "volume",
    )


# --- names from filer payloads --------------------------------------------------

def _first_non_empty(item: Column, keys: Sequence[str]) -> Column:
    vals = [F.try_variant_get(item, f"$.{k}", "string") for k in keys]
    return F.coalesce(*[F.when(v != "", v) for v in vals])


def read_filer_records(payloads: DataFrame) -> DataFrame:
    """Flatten `body.institutions` into (payload_id, lei, lender_name,
    source_year), one row per object item; non-objects are skipped.

    A payload without an institutions list fails the job.
    """
    parsed = payloads.select(
        "payload_id", "requested_year", F.parse_json("body").alias("body")
    ).withColumn("items", F.try_variant_get("body", "$.institutions", "array<variant>"))
    checked = parsed.withColumn(
        "items",
        F.when(F.col("items").isNotNull(), F.col("items")).otherwise(
            F.raise_error(F.concat(F.lit("filer payload has no institutions list: "),
                                   F.col("payload_id").cast("string")))
        ),
    )
    items = checked.select("payload_id", "requested_year", F.explode("items").alias("item"))
    objects = items.filter(F.schema_of_variant("item").startswith("OBJECT"))
    lei = upper_trim(_first_non_empty(F.col("item"), ("lei", "LEI", "institutionId")))
    name = collapse_spaces(_first_non_empty(F.col("item"), ("name", "institutionName")))
    period = F.try_variant_get("item", "$.period", "bigint")
    year_text = F.try_variant_get("item", "$.year", "string")
    year = F.coalesce(
        F.when(period != 0, period), F.when(year_text != "", parse_integer(year_text)),
        F.col("requested_year").cast("bigint"),
    )
    return objects.select(
        "payload_id",
        F.when(lei != "", lei).alias("lei"),
        F.when(name != "", name).alias("lender_name"),
        year.try_cast("int").alias("source_year"),
    )


def warehouse_leis(dim_lender: DataFrame) -> DataFrame:
    """Distinct trimmed, upper-cased LEIs of the lender dimension."""
    lei = upper_trim("lei")
    return dim_lender.select(lei.alias("lei")).filter((F.col("lei").isNotNull()) & (F.col("lei") != "")).distinct()


def filers_in_warehouse(filers: DataFrame, dim_lender: DataFrame) -> DataFrame:
    return filers.filter(F.col("lei").isNotNull()).join(
        warehouse_leis(dim_lender), "lei", "left_semi"
    ).select("payload_id", "lei", "lender_name", "source_year")


def resolve_lender_names(
    dim_lender: DataFrame, filers: DataFrame, years: Sequence[int] = schema.NAME_YEAR_PRIORITY
) -> DataFrame:
    """One row per warehouse LEI: the first priority year with any record
    decides; one distinct name is 'matched', several
    'duplicate_name_conflict', none 'blank_name'; no record 'unmatched'."""
    prio = F.create_map(*[x for i, y in enumerate(years) for x in (F.lit(int(y)), F.lit(i))])
    per_year = (
        filers.withColumn("prio", F.try_element_at(prio, F.col("source_year")))
        .filter(F.col("prio").isNotNull())
        .groupBy("lei", "source_year", "prio")
        .agg(F.collect_set("lender_name").alias("names"))
    )
    chosen = per_year.groupBy("lei").agg(
        F.min_by(F.struct("source_year", "names"), "prio").alias("c")
    )
    names = F.col("c.names")
    status = (
        F.when(F.col("c").isNull(), F.lit("unmatched"))
        .when(F.size(names) == 1, F.lit("matched"))
        .when(F.size(names) > 1, F.lit("duplicate_name_conflict"))
        .otherwise(F.lit("blank_name"))
    )
    out = warehouse_leis(dim_lender).join(chosen, "lei", "left")
    return out.select(
        "lei",
        F.when(F.size(names) == 1, names[0]).alias("lender_name"),
        F.col("c.source_year").cast("int").alias("source_year"),
        F.lit(schema.FILER_SOURCE_LABEL).alias("source"),
        status.alias("status"),
    )


def apply_lender_names(dim_lender: DataFrame, resolved: DataFrame) -> DataFrame:
    """Overwrite names of matched LEIs only; keys and other names stay.
    Case variants of a resolved LEI receive the same name."""
    if "lender_name" not in dim_lender.columns:
        dim_lender = dim_lender.withColumn("lender_name", F.lit(None).cast("string"))
    matched = resolved.filter(F.col("status") == "matched").select(
        F.col("lei").alias("norm_lei"), F.col("lender_name").alias("new_name")
    )
    joined = dim_lender.withColumn("norm_lei", upper_trim("lei")).join(
        matched, "norm_lei", "left"
    )
    return joined.select(
        "lender_key", "lei", F.coalesce("new_name", "lender_name").alias("lender_name"),
    )


def cached_names(dim_lender: DataFrame, cache: DataFrame) -> DataFrame:
    """What a saved name cache says about each lender of the dimension.

    Lenders that the cache lacks have no status; only a matched one has a name."""
    known = cache.select(
        F.col("lei").alias("norm_lei"), F.when(F.col("status") == "matched", F.col("lender_name")).alias("lender_name"),
        "source_year", "status",
    )
    return dim_lender.select("lei", upper_trim("lei").alias("norm_lei")).join(known, "norm_lei", "left").select(
        "lei", "lender_name", "source_year", "status"
    )


def enrichment_summary(resolved: DataFrame, filers: DataFrame) -> DataFrame:
    """Matched, unmatched and blank counts, repeated filer records and the
    match percentage, as one row."""
    counts = resolved.agg(
        F.count(F.lit(1)).alias("total_leis"),
        F.count_if(F.col("status") == "matched").alias("matched"),
        F.count_if(F.col("status") != "matched").alias("unmatched"),
        F.count_if(F.col("status") == "blank_name").alias("blank_name"),
    )
    key = F.struct("source_year", "lei", "lender_name")
    dups = filers.select(key.alias("k")).agg(
        (F.count(F.lit(1)) - F.count_distinct("k")).alias("duplicate_records")
    )
    out = counts.crossJoin(dups)
    return out.select(
        "total_leis", "matched", "unmatched", "blank_name",
        F.col("duplicate_records").cast("bigint"),
        F.coalesce(100.0 * M.rate("matched", "total_leis"), F.lit(0.0)).alias("match_pct"),
    )


CACHE_COLUMNS = ("lei", "lender_name", "source_year", "source", "status")


def write_name_cache(resolved: DataFrame, path: str) -> None:
    """Write the five-column resolution cache as headered CSV."""
    (
        resolved.select(*CACHE_COLUMNS).write.mode("errorifexists")
        .option("header", True).option("escape", '"').option("encoding", "UTF-8")
        .csv(path)
    )


def read_name_cache(spark, path: str) -> DataFrame:
    """Read the cache back, re-normalising LEI and name, defaulting the
    source label and turning a blank status into 'unknown'."""
    cols = ", ".join(f"{c} string" for c in CACHE_COLUMNS)
    raw = (
        spark.read.option("header", True).option("escape", '"').option("encoding", "UTF-8")
        .schema(cols).csv(path)
    )
    name = collapse_spaces("lender_name")
    return raw.select(
        upper_trim("lei").alias("lei"),
        F.when(name != "", name).alias("lender_name"),
        parse_integer("source_year").try_cast("int").alias("source_year"),
        F.coalesce(blank_to_null("source"), F.lit(schema.FILER_SOURCE_LABEL)).alias("source"),
        F.coalesce(blank_to_null("status"), F.lit("unknown")).alias("status"),
    )
