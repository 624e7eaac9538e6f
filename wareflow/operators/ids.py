"""Dense, ordered surrogate keys without a single-partition window.

A global ``row_number()`` pulls every row into one task.  Instead:

1. range-partition the rows on the order columns and sort each partition,
   so partition ``p`` holds a contiguous slice of the global order;
2. number rows inside each partition (position in the sorted partition);
3. count rows per partition, turn the counts into a table of starting offsets
   (one small row per partition), and join it back.

The range-partitioned rows are checkpointed before counting, so the counts
and the numbering see exactly the same partitions.  The work and memory per
task stay bounded by the partition size, whatever the total row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareflow.session import ensure_checkpoint_dir

_POSITION_MASK = (1 << 33) - 1  # monotonically_increasing_id keeps the in-partition row index in its low 33 bits


def assign_ids(df: DataFrame, order_by: Sequence[Column | str], start: int,
               id_col: str = "id", num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... in ``order_by`` order, with no gaps.

    ``order_by`` should identify rows uniquely (ties are numbered in an
    arbitrary but consistent order).  Returns ``df``'s columns plus the id.
    """
    return assign_ids_counted(df, order_by, start, id_col, num_partitions)[0]


def assign_ids_counted(df: DataFrame, order_by: Sequence[Column | str], start: int,
                       id_col: str = "id",
                       num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """``assign_ids`` that also returns how many ids were handed out."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (df.repartitionByRange(max(1, n), *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK)))
              .checkpoint(eager=True))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).sort("_pid").collect()
    ends = list(accumulate((r["n"] for r in counts), initial=0))
    offsets = spark.createDataFrame([(r["_pid"], before) for r, before in zip(counts, ends)], "_pid int, _before bigint")
    ident = F.lit(start).cast("bigint") + F.col("_before") + F.col("_pos") + F.lit(1)
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(id_col, ident)
    return numbered.select(*df.columns, id_col), ends[-1]
