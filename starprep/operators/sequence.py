"""The next row of the same group in a given order, computed without one task per group.

A ``lead`` window partitioned by the group puts all rows of one group into one
task, so a group holding a third of the table becomes a third of the job.  Here
the rows are range-partitioned on (group, order) instead -- the sampled
boundaries fall inside a large group as well -- and ``lead`` runs within each
range partition.  The last row of a partition takes the first row of the next
non-empty partition, from a table with one row per partition.  Tables proven
small by a bounded count use the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starprep.session import cut_lineage

SMALL_TABLE_ROWS = 100_000


def next_in_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "next_",
    small_rows: int = SMALL_TABLE_ROWS,
) -> DataFrame:
    """Add ``prefix + v`` for each ``v`` in ``values``: the value on the following row of
    the same ``group`` in ascending ``order`` (NULL on a group's last row).

    The ``group`` + ``order`` columns should identify a row.  A NULL group is a group like any other.
    """
    group, order, values = list(group), list(order), list(values)
    columns = df.columns
    if df.limit(small_rows + 1).count() <= small_rows:
        w = Window.partitionBy(*group).orderBy(*order)
        return df.select(*columns, *[F.lead(v).over(w).alias(prefix + v) for v in values])

    keys = group + order
    carried = list(dict.fromkeys(group + values))
    ranged = cut_lineage(df.orderBy(*keys).withColumn("__pid", F.spark_partition_id()))
    w = Window.partitionBy("__pid").orderBy(*keys)
    inner = ranged.select("*", F.lead(F.struct(*[F.col(c) for c in carried])).over(w).alias("__in"))
    heads = ranged.groupBy("__pid").agg(F.min(F.struct(*[F.col(c) for c in keys + [v for v in carried if v not in keys]])).alias("__h"))
    following = heads.select(
        "__pid", F.lead("__h").over(Window.orderBy("__pid")).alias("__nh")
    )
    joined = inner.join(F.broadcast(following), "__pid", "left")
    candidate = F.when(F.col("__in").isNotNull(), F.struct(*[F.col(f"__in.{c}").alias(c) for c in carried])).otherwise(
        F.struct(*[F.col(f"__nh.{c}").alias(c) for c in carried])
    )
    staged = joined.withColumn("__c", candidate)
    same = None
    for g in group:
        cond = F.col(f"__c.{g}").eqNullSafe(F.col(g))
        same = cond if same is None else same & cond
    return staged.select(*columns, *[F.when(same, F.col(f"__c.{v}")).alias(prefix + v) for v in values])
