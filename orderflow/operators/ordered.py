"""Order-dependent computations that stay parallel under skew.

A window partitioned by a hot key (one login writing a third of the log) or
by nothing at all (a running maximum over the whole log) runs in one task.
These helpers split the ordered sequence into buckets, do the work inside
each bucket in parallel, and stitch bucket boundaries together through a
small per-bucket summary table whose size is bounded by the bucket count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                      rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds ``out_col`` = max(value_col) over all rows with a smaller ``order_col``.

    ``order_col`` must be a distinct integral column.  Rows are bucketed by
    equal-width ranges of ``order_col`` sized so a bucket holds about
    ``rows_per_bucket`` rows; the running maximum inside a bucket is a
    window per bucket, and the maximum of all earlier buckets comes from a
    per-bucket table with one row per bucket.
    """
    stats = df.agg(F.struct(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                            F.count(F.lit(1)).alias("n")).alias("s")).scalar()
    lo, hi, n = stats.getField("lo"), stats.getField("hi"), stats.getField("n")
    buckets = F.greatest(F.lit(1), F.ceil(n / F.lit(rows_per_bucket)))
    width = F.greatest(F.lit(1), F.ceil((hi - lo + F.lit(1)) / buckets))
    b = df.withColumn("_bucket", F.floor((F.col(order_col) - lo) / width))
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in_bucket", F.max(value_col).over(within))
    per_bucket = b.groupBy("_bucket").agg(F.max(value_col).alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select("_bucket", F.max("_bucket_max").over(earlier).alias("_before_bucket"))
    out = b.join(per_bucket, "_bucket", "left")
    best = F.greatest("_in_bucket", "_before_bucket")
    return out.withColumn(out_col, best).drop("_bucket", "_in_bucket", "_before_bucket")


def next_in_order(df: DataFrame, partition_col: str, order_cols: list[str], bucket: Column,
                  carry: list[str], prefix: str = "next_") -> DataFrame:
    """Adds ``prefix + c`` for each ``c`` in ``carry``: the values of the next row
    of the same ``partition_col`` in ``order_cols`` order (null for the last).

    ``bucket`` must be non-decreasing along ``order_cols`` within a partition
    (for example the day of a timestamp ordered first).  The lead runs per
    (partition, bucket); each bucket's last row takes the first row of the
    next non-empty bucket of its partition from a per-bucket summary table.
    """
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(partition_col, "_bucket").orderBy(*order_cols)
    b = b.withColumns({prefix + c: F.lead(c).over(w) for c in carry})
    b = b.withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())
    firsts = b.groupBy(partition_col, "_bucket").agg(
        F.min_by(F.struct(*carry), F.struct(*order_cols)).alias("_first"))
    nb = Window.partitionBy(partition_col).orderBy("_bucket")
    follow = firsts.select(partition_col, "_bucket", F.lead("_first").over(nb).alias("_following"))
    out = b.join(follow.hint("merge"), [partition_col, "_bucket"], "left")
    return (out.withColumns({prefix + c: F.when(F.col("_is_last"), F.col(f"_following.{c}"))
                                         .otherwise(F.col(prefix + c)) for c in carry})
               .drop("_bucket", "_is_last", "_following"))


def prefix_sum_before(df: DataFrame, partition_col: str, order_col: str, values: dict[str, str],
                      bucket: Column) -> DataFrame:
    """For each ``out: value`` in ``values`` adds ``out`` = sum of ``value`` over
    rows of the same partition with a smaller ``order_col`` (0 when none).

    ``bucket`` must be non-decreasing in ``order_col`` (for example
    ``floor(order_col / width)``).  Running sums are computed per
    (partition, bucket), and the totals of earlier buckets come from a
    per-(partition, bucket) table, so a hot partition is spread over its
    buckets instead of landing in one task.
    """
    b = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(partition_col, "_bucket").orderBy(order_col) \
                   .rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumns({f"_in_{o}": F.coalesce(F.sum(v).over(within), F.lit(0)) for o, v in values.items()})
    totals = b.groupBy(partition_col, "_bucket").agg(*[F.sum(v).alias(f"_sum_{o}") for o, v in values.items()])
    earlier = Window.partitionBy(partition_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(partition_col, "_bucket",
                           *[F.coalesce(F.sum(f"_sum_{o}").over(earlier), F.lit(0)).alias(f"_before_{o}")
                             for o in values])
    out = b.join(totals.hint("merge"), [partition_col, "_bucket"], "left")
    out = out.withColumns({o: F.col(f"_in_{o}") + F.col(f"_before_{o}") for o in values})
    return out.drop("_bucket", *[f"_in_{o}" for o in values], *[f"_before_{o}" for o in values])


def previous_in_order(df: DataFrame, partition_col: str, order_col: str, carry: list[str], width: int,
                      prefix: str = "prev_") -> DataFrame:
    """Adds ``prefix + c``: the values of the previous row of the same partition
    in ``order_col`` (an integral column) order, bucketed by ``width``."""
    d = df.withColumn("_rev", -F.col(order_col))
    out = next_in_order(d, partition_col, ["_rev"], F.floor(F.col("_rev") / F.lit(width)), carry, prefix)
    return out.drop("_rev")


def last_before(df: DataFrame, partition_col: str, order_cols: list[str], value: Column, out_col: str,
                bucket: Column) -> DataFrame:
    """Adds ``out_col``: the last non-null ``value`` up to and including each row, in order within its partition.

    ``bucket`` must be non-decreasing along ``order_cols``; what earlier
    buckets leave behind comes from a table with one row per bucket.
    """
    b = df.withColumns({"_bucket": bucket, "_value": value})
    inside = Window.partitionBy(partition_col, "_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_inside", F.last("_value", ignorenulls=True).over(inside))
    left = b.groupBy(partition_col, "_bucket").agg(
        F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order_cols))).alias("_left"))
    earlier = Window.partitionBy(partition_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    left = left.select(partition_col, "_bucket", F.last("_left", ignorenulls=True).over(earlier).alias("_earlier"))
    return (b.join(left.hint("merge"), [partition_col, "_bucket"], "left").withColumn(out_col, F.coalesce("_inside", "_earlier"))
            .drop("_bucket", "_value", "_inside", "_earlier"))
