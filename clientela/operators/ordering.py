"""Exact global ranks and quantiles that never sort an unbounded set in one task.

Spark's ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a window without ``partitionBy`` sorts all rows in a
single task.  Both break once a metric has hundreds of millions of customers.
The operators here use distributed order statistics, at every input size:

1. range-partition the rows on (group keys, order keys) -- Spark samples the
   keys to pick balanced boundaries, so a group holding a third of all rows is
   spread over many partitions, and adaptive execution merges small ones;
2. sort inside each partition and give each row its position there;
3. count the rows of every block (one group's rows in one partition); a
   running sum over each group's blocks tells how many rows precede a block;
4. rank = rows before the block + position inside it.

The indexed rows are written as a Parquet table below the session's
checkpoint folder and read back, which cuts the lineage: the counts and the
rows they describe cannot drift apart if a task is re-run after an executor
is lost.  Sampling only affects balance; the result is always exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.session import materialize

_PID = "_pid"
_POS = "_pos"
_ALL = "_all"


def _range_indexed(df: DataFrame, keys: Sequence[str], buckets: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on ``keys``, with partition and position.

    Without ``buckets`` the session's shuffle partition count applies and
    adaptive execution may merge neighbouring small partitions.
    """
    spread = (df.repartitionByRange(buckets, *keys) if buckets
              else df.repartitionByRange(*keys))
    return materialize(spread.sortWithinPartitions(*keys)
                       .withColumn(_PID, F.spark_partition_id())
                       .withColumn(_POS, F.monotonically_increasing_id()), "range-index")


def _blocks(indexed: DataFrame, keys: Sequence[str], rows: Column) -> DataFrame:
    """Per (group, partition): first position, rows, rows of the group before it, group size."""
    group = Window.partitionBy(*keys)
    earlier = group.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return (indexed.groupBy(*keys, _PID).agg(rows.alias("_rows"), F.min(_POS).alias("_first"))
            .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
            .withColumn("_n", F.sum("_rows").over(group)))


def global_rank(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
                name: str = "rank", buckets: int | None = None) -> DataFrame:
    """1-based rank of each row within its group in ``order_cols`` order.

    ``order_cols`` must be unique within a group (end them with the row key)
    and group keys must be non-null; ranks then run 1..n without gaps.
    """
    keys = [*group_cols, _ALL]
    indexed = _range_indexed(df.withColumn(_ALL, F.lit(0)), [*keys, *order_cols], buckets)
    blocks = _blocks(indexed, keys, F.count(F.lit(1)))
    rank = (F.col(_POS) - F.col("_first") + F.col("_before") + 1).cast("long")
    return indexed.join(blocks, [*keys, _PID]).select(*df.columns, rank.alias(name))


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group_cols: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Type-7 (linearly interpolated) quantiles of ``value_col`` per group.

    With a group's n non-null values sorted as v[0..n-1] and h = p(n-1), the
    result is v[floor(h)] + (h - floor(h)) * (v[floor(h)+1] - v[floor(h)]),
    computed on doubles.  Returns ``(*group_cols, p, edge, n)`` for every
    group with at least one non-null value (n = its non-null count); group
    keys must be non-null.

    Values are first collapsed to a (value, count) histogram, so repeated
    values cost nothing, and only the blocks that hold a wanted rank are read
    again.
    """
    keys = [*group_cols, _ALL]
    hist = (df.where(F.col(value_col).isNotNull())
            .select(*group_cols, F.lit(0).alias(_ALL), F.col(value_col).cast("double").alias("_v"))
            .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    indexed = _range_indexed(hist, [*keys, "_v"], buckets)

    def within(rank: Column, start: Column, end: Column) -> Column:
        return (rank >= start) & (rank < end)

    wanted = []
    for p in probs:
        h = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        low = F.floor(h).cast("long")
        wanted.append((float(p), low, F.least(low + 1, F.col("_n") - 1), h - low.cast("double")))
    block_end = F.col("_before") + F.col("_rows")
    holds_any = reduce(or_, [within(rank, F.col("_before"), block_end)
                             for _, low, high, _ in wanted for rank in (low, high)])
    near = indexed.join(_blocks(indexed, keys, F.sum("_c")).where(holds_any), [*keys, _PID])

    running = (Window.partitionBy(*keys, _PID).orderBy("_v")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.col("_end")
    start = end - F.col("_c")
    marks = F.array(*[F.struct(F.lit(p).alias("p"), within(low, start, end).alias("lo"),
                               within(high, start, end).alias("hi"), frac.alias("frac"))
                      for p, low, high, frac in wanted])
    hits = (near.withColumn("_end", F.col("_before") + F.sum("_c").over(running))
            .select(*keys, "_v", "_n", F.explode(marks).alias("m"))
            .where(F.col("m.lo") | F.col("m.hi")))
    found = hits.groupBy(*keys, F.col("m.p").alias("p")).agg(
        F.max(F.when(F.col("m.lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("m.hi"), F.col("_v"))).alias("_vhi"),
        F.max("m.frac").alias("_frac"), F.max("_n").alias("n"))
    edge = F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))
    return found.select(*group_cols, "p", edge.alias("edge"), "n")
