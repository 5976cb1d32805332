"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents. A document's virtual finish
time is the number of words its source has sent once it is through, divided by
the source's weight; in the order of these times, sources take turns in
proportion to their weights for as long as they last. The mix is that order,
cut where the budget is spent.

A source may repeat its documents up to a limit. When it is through with its
last repetition, the others go on sharing by weight. The time of the cut follows from the
sources' sizes, so the cut is a filter and only what it leaves is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.ordering import running_totals
from larkspur.sources.store import stored
from larkspur.plans.tables import read_table

#: Weights of the sources in the order of their names, again from the start when used up.
WEIGHTS = (5, 2, 1)
#: Words in the mix, as a share of the words there are.
BUDGET = 1.5
#: How often the mix may take a document at most.
REPEATS = 2


def word_count(text: Column) -> Column:
    """Runs of anything but white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Weight and target of each source, from (mix_source, source_size).

    Targets share the budget by weight; one that would exceed REPEATS times
    its source's size stops there, and the rest is shared among the others.
    """
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("mix_source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1)
    by_end = Window.orderBy("through", F.col("mix_source").asc_nulls_last())
    spent = F.coalesce(F.sum("most").over(by_end.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(by_end.rowsBetween(0, Window.unboundedFollowing))
    timed = (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("most", (F.col("source_size") * REPEATS).cast("double"))
        .withColumn("through", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(every) * BUDGET)
        .withColumn("end", (F.col("budget") - spent) / sharing)
    )
    # A source's `end` is the time of the cut if just those before it are used up; when that
    # is true of fewer sources than assumed, it comes out too early, so the latest one holds.
    cut = F.coalesce(F.max(F.when(F.col("end") <= F.col("through"), F.col("end"))).over(every), F.max("through").over(every))
    return timed.withColumn("cut", cut).select(
        "mix_source", "source_size", "weight", F.least("most", F.col("weight") * F.col("cut")).alias("target")
    )


def mix_schedule(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document, and when.

    `docs` has doc_id, source and text; a null source is a source. Returns per row
    doc_id, size (words), source_size, target (of its source), copies (0 to
    REPEATS) and finish (virtual finish time of the first copy; each
    further one follows after source_size / weight, as `lap` tells). The document during
    which a source reaches its target is taken if at least half of it lies before.
    Documents without words take no room. The order is a hash of doc_id, so reruns agree.
    """
    sized = stored(
        docs.select(
            "doc_id", F.col("source").alias("mix_source"), word_count(F.col("text")).alias("size"),
            F.xxhash64(F.lit("mix"), "doc_id").alias("mix_order"),
        ),
        "mix-sizes",
    )
    targets = source_targets(sized.groupBy("mix_source").agg(F.sum("size").alias("source_size")))
    queued = running_totals(sized, "mix_source", "mix_order", "size").join(
        targets.withColumnRenamed("mix_source", "target_source"), F.col("mix_source").eqNullSafe(F.col("target_source"))
    )
    middle = F.col("running_total") - F.col("size") / 2
    copies = sum(
        (F.when(middle + F.col("source_size") * lap <= F.col("target"), 1).otherwise(0) for lap in range(REPEATS)), F.lit(0)
    )
    return queued.select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"),
        (F.col("running_total") / F.col("weight")).alias("finish"), (F.col("source_size") / F.col("weight")).alias("lap"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of `docs`, as often as they are taken, in the order of their finish times.

    Columns are unchanged. Rows that repeat a doc_id are taken as one document.
    """
    taken = mix_schedule(docs).where("copies > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(
        F.max("copies").alias("copies"), F.min("finish").alias("finish"), F.min("lap").alias("lap")
    )
    names = [f"`{c}`" for c in docs.columns]
    rows = docs.withColumn("mix_row", F.struct(*names)).select("mix_row", F.col("doc_id").alias("mix_id"))
    return (
        rows.join(taken, F.col("mix_id").eqNullSafe(F.col("taken_id")))
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .orderBy(F.col("finish") + F.col("lap") * F.col("turn"), "mix_id")
        .select("mix_row.*")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the mix takes of every document, beside its source's size and target."""
    return mix_schedule(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
