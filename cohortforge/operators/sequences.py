"""Consecutive rows within a key, in key order, without gathering a key's rows in one task.

``Window.partitionBy(key)`` would send every row of a key to one task. A key holding a large
share of the table (one patient with very many stays, say) would then bound the whole job by a
single task. Here rows are range-partitioned on (key, order...) instead, so a large key spreads
over as many partitions as its size needs; each partition finds the row before each of its rows
locally, and the first row of a partition takes the last row of the nearest earlier non-empty
partition, from a table with one row per partition. The partitioned rows are checkpointed, so
both reads see the same partition of every row.

Ordering is ascending with nulls first throughout, the default of Spark's sorts and of struct
comparison, so the range partitioning, the in-partition order and the partition edges agree.
``order`` should make rows unique within a key (end it with a unique id) for a fixed answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortforge.session import shared_root


def previous_in_key(df: DataFrame, key: str, order: tuple[str, ...], carry: tuple[str, ...],
                    partitions: int | None = None, prefix: str = "previous_") -> DataFrame:
    """``df`` with ``prefix + c`` for each ``c`` in ``carry``: that column of the row before, within ``key``.

    The first row of each key gets nulls. ``partitions`` sets the range partition count (default:
    the session's shuffle partition count); each task holds about ``rows / partitions`` rows
    whatever the key sizes.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [key, *order]
    # The partitioned rows are read twice below. Two plans of one range partitioning may sample
    # different bounds, so the rows and their partition ids are fixed once, in the shared
    # checkpoint folder, which also survives the loss of executors.
    shared_root(spark)
    ranged = df.repartitionByRange(n, *sort_cols).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    row = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(sort_cols)],
                   *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)])

    # The row before, inside the same range partition (any key).
    local = ranged.withColumn("_row", row).withColumn(
        "_before", F.lag("_row").over(Window.partitionBy("_part").orderBy(*sort_cols))
    )
    # The last row of each non-empty partition, and for each partition the last row of the one before it.
    # One row per partition: a table bounded by the partition count, never by the data.
    last = ranged.groupBy("_part").agg(F.max(row).alias("_last"))
    edges = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_carry_in"))

    joined = local.join(F.broadcast(edges), "_part", "left")
    before = F.coalesce(F.col("_before"), F.col("_carry_in"))
    same_key = before["k0"].eqNullSafe(F.col(key))
    prev = F.when(same_key, before)
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[prev[f"c{i}"].alias(prefix + c) for i, c in enumerate(carry)],
    )


def number_in_key(df: DataFrame, keys: tuple[str, ...], order: tuple[str, ...], partitions: int | None = None) -> DataFrame:
    """``df`` with ``number``: the row's place within its keys, from 1, in ascending ``order``. Keys must not be null.

    As above, a large key is spread over range partitions. Each counts its own rows, and the places go on from the counts of earlier ones.
    """
    shared_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(*keys, "_part").agg(F.count("*").alias("_n"))
    starts = counts.select(*keys, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    here = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order))
    rows = ranged.withColumn("_here", here).join(starts, [*keys, "_part"])
    return rows.select(*df.columns, (F.col("_start") + F.col("_here")).alias("number"))
