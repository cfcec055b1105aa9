"""Connected components by alternating star contractions (Kiveris et al. 2014).

Edges point from a child to a parent with a smaller id. Each iteration first reattaches every child to its parent's
smallest parent (pointer jumping), then contracts buckets of edges in memory. Edges are bucketed by a hash of the
child, so even a very large component is distributed across all buckets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from touchline.llm.tables import join_aggregate, materialize, get_parallelism

LINKS_PER_BUCKET = 500_000


def connected_components(
    links: DataFrame, links_per_bucket: int = LINKS_PER_BUCKET
) -> DataFrame:
    """Find the connected components of an edge list with two integer columns.

    Returns ``node`` and ``component``, the smallest node reachable from it. The smallest node of each component
    has no row of its own. Self-loops and edges with a null endpoint are ignored.
    """
    valid_links = links.toDF("one", "other").filter(col("one") != col("other"))
    links = valid_links.select(
        greatest("one", "other").alias("child"), least("one", "other").alias("parent")
    )
    links = materialize(links.distinct(), "links")
    n_buckets = max(get_parallelism(links), links.count() // links_per_bucket + 1)
    while not _is_star_forest(links):
        grandparents = links.groupBy(col("child").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        reparented = join_aggregate(links, grandparents, "parent", "left").select(
            "child",
            coalesce("grandparent", "parent").alias("parent"),
            pmod(xxhash64("child"), lit(n_buckets)).alias("bucket"),
        )
        links = materialize(
            reparented.groupBy("bucket").applyInArrow(
                contract, "child long, parent long"
            ),
            "links",
        )
    return links.toDF("node", "component")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = links.selectExpr("stack(2, child, 1, parent, 0) AS (node, is_child)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return degrees.filter("is_child = 1 AND links > 1").count() == 0


def contract(links: pa.Table) -> pa.Table:
    """Contract each component to a star in which all other nodes point directly to the smallest node."""
    endpoints = np.concatenate(
        [links["child"].to_numpy(), links["parent"].to_numpy()]
    ).astype(np.int64)
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    is_child = root != np.arange(len(nodes))
    return pa.table({"child": nodes[is_child], "parent": nodes[root[is_child]]})
