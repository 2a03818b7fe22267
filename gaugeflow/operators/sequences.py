"""Next row per key in an order, without one task per key.

A window partitioned only by the key would send every row of a busy sensor to one task. Here
rows are split into (key, bucket) groups, where buckets are contiguous slices of the order (for
example an hour of arrival). ``lead`` runs inside each group; the last row of a group takes its
successor from the first row of the key's next non-empty bucket, found by a second window over
one summary row per (key, bucket). Both come from one window pass over the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, key: str, order: list[str], bucket: Column, carry: list[str]) -> DataFrame:
    """Add ``next_<c>`` for each column in ``carry``: its value on the next row of the same key.

    ``bucket`` must be non-decreasing along ``order`` within a key, and ``key`` must not be NULL.
    Rows with no successor get NULL.
    """
    b = df.filter(F.col(key).isNotNull()).withColumn("_bucket", bucket).withColumn(
        "_row", F.struct(*[F.col(c).alias(f"_c_{c}") for c in df.columns]))
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    inner = b.select(*df.columns, "_bucket", *[F.lead(c).over(w).alias(f"_in_{c}") for c in carry],
                     F.first("_row").over(w).alias("_bfirst"),
                     F.lead(F.lit(1)).over(w).isNull().alias("_last_in_bucket"))
    # One summary row per group, taken from the same window pass (its last row carries the group's
    # first row). Both branches need the same window input, so its shuffle is shared.
    lasts = inner.filter(F.col("_last_in_bucket")).select(key, "_bucket", "_bfirst")
    wb = Window.partitionBy(key).orderBy("_bucket")
    nxt = lasts.select(key, "_bucket", F.lead("_bfirst").over(wb).alias("_nb"))
    j = inner.join(nxt, [key, "_bucket"], "left")
    at_end = F.col("_last_in_bucket") & F.col("_bfirst").isNotNull()
    outs = [F.when(at_end, F.col(f"_nb._c_{c}")).otherwise(F.col(f"_in_{c}")).alias(f"next_{c}") for c in carry]
    return j.select(*df.columns, *outs)
