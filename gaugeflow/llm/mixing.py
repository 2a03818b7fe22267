"""Mix sources to target weights along a training curriculum.

A source's weight may change while training runs. Its share of all words is the integral of its
weight; its documents are read in a fixed random order, more than once if the share asks for it. A
read starts at the moment of training at which the source's cumulative demand reaches the words that
its earlier reads have supplied, and sorting all reads by that moment gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Mean weights, dealt in turn to the sources in code-point order.
WEIGHTS = (5, 2, 1)
#: For each weight, its factor at the start and at the end of training: heavy sources gain over time.
RAMPS = ((0.5, 1.5), (1.0, 1.0), (1.5, 0.5))


def _nth(values: tuple[float, ...], place: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (place % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_reads: int = 3) -> DataFrame:
    """Target words of each source, from (source, size) rows: source, place, source_size, target.

    The sources share all words by weight. No target exceeds ``max_reads`` times the source's size;
    what is over goes to the others by weight. That is one common level: each target is the smaller of
    its limit and level x weight, and with the sources ordered by limit / weight the level is the
    largest of (words left) / (weight left).
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    everything = Window.partitionBy(F.lit(0))
    ordered = everything.orderBy(F.col("source").asc_nulls_last())
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), "place")
    level = (F.col("all_words") - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) / F.sum("weight").over(
        by_limit.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        sources.withColumn("place", F.row_number().over(ordered) - 1)
        .withColumn("weight", _nth(weights, F.col("place")))
        .withColumn("limit", F.col("source_size") * max_reads)
        .withColumn("all_words", F.sum("source_size").over(everything))
        .withColumn("level", level)
        .withColumn("target", F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "place", "source_size", "target")
    )


def moment(share: Column, start: Column, end: Column) -> Column:
    """When a weight that runs evenly from ``start`` to ``end`` has brought ``share`` of its integral (0 to 1)."""
    mean = (start + end) / 2
    return 2 * share * mean / (start + F.sqrt(start * start + 2 * (end - start) * share * mean))


def _planned(docs: DataFrame, id_col: str, source_col: str, text_col: str, weights: tuple, ramps: tuple, max_reads: int, slice_rows: int, *carried: Column) -> DataFrame:
    """The rows of ``mix`` with the ``carried`` columns and ``positions``, the moments of all reads."""
    # Documents without an id are told apart by their text.
    order = F.when(F.col(id_col).isNull(), F.xxhash64(F.col(text_col), F.lit("mix"))).otherwise(F.xxhash64(F.col(id_col), F.lit("mix")))
    sizes = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        order.alias("order"),
        *carried,
    ).checkpoint()
    most = sizes.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    slices = most // slice_rows + 1
    sizes = sizes.withColumn("slice", F.floor((F.col("order") / F.lit(2.0**64) + 0.5) * slices)).withColumn("named", F.col("source").isNotNull())
    sizes = sizes.withColumn("source", F.coalesce("source", F.lit("")))

    targets = source_targets(sizes.select(F.when(F.col("named"), F.col("source")).alias("source"), "size"), weights, max_reads)
    targets = targets.withColumn("named", F.col("source").isNotNull()).withColumn("source", F.coalesce("source", F.lit("")))
    earlier = Window.partitionBy("source", "named").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sliced = (
        sizes.groupBy("source", "named", "slice")
        .agg(F.sum("size").alias("slice_size"))
        .withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
        .join(targets, ["source", "named"])
        .drop("slice_size")
    )
    within = Window.partitionBy("source", "named", "slice").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    words = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    start, end = (_nth(tuple(r[k] for r in ramps), F.col("place")) for k in (0, 1))

    def read_at(k: Column) -> Column:
        return moment(F.least((k * F.col("source_size") + F.col("start")) / F.col("target"), F.lit(1.0)), start, end)

    return (
        sizes.join(sliced, ["source", "named", "slice"])
        .withColumn("start", F.col("slice_start") + F.coalesce(F.sum("size").over(within), F.lit(0)))
        .withColumn("whole", whole)
        .withColumn("last", F.greatest(F.lit(0), F.least("size", words - F.col("whole") * F.col("source_size") - F.col("start"))))
        .withColumn("taken", F.col("size") * F.col("whole") + F.col("last"))
        .withColumn("reads", F.when(F.col("size") > 0, F.col("whole") + (F.col("last") > 0).cast("long")).otherwise(0))
        .withColumn("positions", F.when(F.col("reads") > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.col("reads") - 1), read_at)))
    )


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: tuple[float, ...] = WEIGHTS,
    ramps: tuple[tuple[float, float], ...] = RAMPS,
    max_reads: int = 3,
    slice_rows: int = 10_000,
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, reads, position.

    ``taken`` counts the words that the mix takes of the document over all its ``reads``; the last read
    of one document per source may stop early, so that a source gives its target to the word.
    ``position`` (0 to 1) is the moment of the first read, null for documents that are not read. Null
    and empty texts have size 0 and are not read. Null sources form one source, the last. Repeated
    rows count each time. An empty table gives an empty result.

    A source's running word count is taken in slices of its random order, so a source with many rows
    is spread over many tasks.
    """
    planned = _planned(docs, id_col, source_col, text_col, weights, ramps, max_reads, slice_rows)
    return planned.select("doc_id", "size", "source_size", "target", "taken", "reads", F.get("positions", F.lit(0)).alias("position"))


def in_training_order(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: tuple[float, ...] = WEIGHTS,
    ramps: tuple[tuple[float, float], ...] = RAMPS,
    max_reads: int = 3,
    slice_rows: int = 10_000,
) -> DataFrame:
    """The rows of ``docs`` as the mix reads them: repeated, or left out, and range-sorted by position.

    Texts are given whole, also where the mix stops within one. Rows without an id, or that share one,
    are read each by itself.
    """
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    planned = _planned(docs, id_col, source_col, text_col, weights, ramps, max_reads, slice_rows, row)
    return planned.select("doc_id", "row", F.explode("positions").alias("position")).orderBy("position", "doc_id").select("row.*")
