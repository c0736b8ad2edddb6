"""Connected components of a graph too large for one machine.

Links are rewritten until every node points at the smallest node it can reach. A round has
two steps: each node hands its smallest neighbour to its larger neighbours, then to its
smaller ones. Both keep the components, and their number of rounds grows with the logarithm
of the longest chain. Before the first round every task replaces the links it holds by as
few that connect the same nodes.

Every step joins two saved tables, so Spark can split the partition of a node with very many
links, and a lost executor costs no more than one step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) of every node that has a link.

    ``links`` has two long columns, one row per undirected link; repeated links, links of a
    node with itself and links with a null end change nothing.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("node"), F.col(b).alias("near")).where("node <> near")
    links = links.mapInArrow(_spanning_links, "node long, near long")
    stars, before = materialize(links.distinct(), "links"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)")))
        state = tuple(state.first())
        if state == before:
            break
        before = state
        stars = _to_smallest(_to_smallest(stars, larger=True), larger=False)
    roots = stars.select("near").distinct().select(F.col("near").alias("node"), "near")
    return stars.unionByName(roots).withColumnRenamed("near", "root")


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest of all (or of these)."""
    turned = links.select(F.col("near").alias("node"), F.col("node").alias("near"))
    both = links.unionByName(turned)
    some = both.where("near > node" if larger else "near < node")
    least = materialize(
        (both if larger else some)
        .groupBy("node")
        .agg(F.min("near").alias("least"))
        .select("node", F.least("node", "least").alias("least")),
        "least",
    )
    moved = some.join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("near"))
    own = least.select("node", F.col("least").alias("near"))
    rows = moved if larger else moved.unionByName(own)
    return materialize(rows.where("node <> near").distinct(), "links")


def _spanning_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One link to the smallest known node for every other node of the task's links."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    yield pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array(np.array([root(x) for x in nodes], dtype=np.int64))],
        ["node", "near"],
    )
