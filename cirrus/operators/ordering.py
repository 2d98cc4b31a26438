"""Order-dependent building blocks: first row per key, positions, top-k.

``first_per_key`` is an aggregate (``min_by`` over a struct sort key), so each
map task reduces its rows to one per key before the shuffle; a key that holds
a large share of all rows never lands whole in one task.

``with_position`` numbers rows in a total order without an unpartitioned
window: rows are range-partitioned on the order, each partition is sorted
locally, and a per-partition offset (a table with one row per partition, a
proven bound) is added to the local row number. The partitioned rows are
stored first: range bounds are sampled anew each time a plan runs, and the
offsets must belong to the very partitions that the rows are in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def desc_instant(ts) -> Column:
    """Ascending sort component that orders a timestamp newest first."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return -F.unix_micros(c)


def first_per_key(df: DataFrame, keys: list[str], order: list[Column],
                  columns: list[str] | None = None) -> DataFrame:
    """For each key, the row that comes first when sorted by ``order`` ascending.

    ``order`` components must be non-null and, together with the keys,
    unique, so the choice is deterministic.
    """
    columns = columns or df.columns
    rank = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)])
    row = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.min_by(row, rank).alias("row"))
    return picked.select(*[F.col(f"row.{c}").alias(c) for c in columns])


def with_position(df: DataFrame, order: list[Column], name: str = "pos",
                  partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in the total order ``order``.

    ``order`` must be a total order (end with a unique tie-break).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
              .checkpoint())
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 0-based position.

    A distributed top-k (each task keeps its own k best) followed by a
    window over at most ``k`` rows; ties at the cut are cut.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))


def position_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "pos") -> DataFrame:
    """0-based position of each row within its key, in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("bigint"))
