"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup, with_group_aggregates
from tallyhouse.sources.scratch import materialize

# Maximum number of Arrow batches a task processes at once, which bounds its memory usage.
MAX_BUFFERED_BATCHES = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's smallest node, `root`. Root nodes have no output row.

    `edges` has two id columns. Alternating large-star and small-star (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) turns every component into a star, in a number of
    passes that is polylogarithmic in its size. Adjacency lists are never collected, so a
    high-degree node costs no more than its edges.
    """
    src, dst = edges.columns
    oriented_edges = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        oriented_edges = materialize(
            _contract_local_components(oriented_edges.distinct())
        )
        if _is_star_forest(oriented_edges):
            return oriented_edges
        oriented_edges = _small_star(materialize(_large_star(oriented_edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = lookup(edges, min_neighbours.withColumnRenamed("node", "root"), ["root"])
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    with_min_neighbour = with_group_aggregates(edges, ["node"], lowest=F.min("root"))
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min_neighbour.select(
        source.alias("node"), F.col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_leaf") == 1) & (F.col("links") > 1)).isEmpty()


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Contract partition-local components into stars, which saves passes without a shuffle."""

    def contract_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, MAX_BUFFERED_BATCHES)):
            endpoints = np.concatenate(
                [batch[side] for side in (0, 1) for batch in buffered]
            )
            ids, index = np.unique(endpoints, return_inverse=True)
            left, right = index.reshape(2, -1)
            root = np.arange(len(ids))
            while (root[left] != root[right]).any():
                pairs = np.stack([root[left], root[right]])
                np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
            is_leaf = ids[root] != ids
            yield pa.record_batch({"node": ids[is_leaf], "root": ids[root][is_leaf]})

    return edges.mapInArrow(contract_components, "node bigint, root bigint")
