"""Connected components of a distributed list of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.common import ROWS_PER_TASK, persisted

# As many links as one task connects in memory. More are first contracted by joins.
LINKS_PER_TASK = 500_000


def _connected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, component`` for all links ``u, v`` of one task."""
    held = list(batches)
    if not held:
        return
    links = pa.Table.from_batches(held)
    nodes = pc.unique(pa.chunked_array([*links["u"].chunks, *links["v"].chunks]))
    nodes = nodes.take(pc.sort_indices(nodes))
    above = list(range(len(nodes)))

    def top(at: int) -> int:
        while above[at] != at:
            above[at] = at = above[above[at]]
        return at

    for u, v in zip(*(pc.index_in(links[end], nodes).to_pylist() for end in "uv")):
        low, high = sorted((top(u), top(v)))
        above[high] = low
    yield pa.RecordBatch.from_arrays([nodes, nodes.take(pa.array(map(top, range(len(nodes)))))],
                                     names=["node", "component"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``links`` (``a``, ``b``).

    The component is named after its smallest node. Each turn points every
    node at the smallest node among its neighbours and the neighbours at the
    same one, first upwards and then downwards, until all links of a component
    end in one node. The turns needed grow with the logarithm of the longest
    chain; the minimum of a node's neighbours is an ordinary aggregate, so a
    node with very many links is no burden for one task. As soon as no more
    than ``LINKS_PER_TASK`` links are left, one task connects them.
    """
    edges = persisted(links.where("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    size = edges.count()
    edges = edges.coalesce(size // ROWS_PER_TASK + 1)
    while True:
        if size <= LINKS_PER_TASK or edges.count() <= LINKS_PER_TASK:
            kind = edges.schema["u"].dataType.simpleString()
            return edges.coalesce(1).mapInArrow(_connected, f"node {kind}, component {kind}")
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        upward = (both.where("v > u").join(low, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")))
        upward = persisted(upward.where("u != v").distinct(), 2 * size)
        low = upward.groupBy("u").agg(F.min("v").alias("m"))
        downward = upward.join(low, "u")
        after = persisted(
            downward.select("u", F.col("m").alias("v"))
            .unionByName(downward.select(F.col("v").alias("u"), F.col("m").alias("v")))
            .where("u != v").distinct(), 2 * size)
        ends = after.select(F.col("v").alias("u")).distinct()
        if after.join(ends, "u", "left_semi").isEmpty() and \
                after.groupBy("u").count().where("count > 1").isEmpty():
            break
        edges = after
    names = after.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return names.unionByName(after.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
