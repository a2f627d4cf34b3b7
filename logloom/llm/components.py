"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from logloom.llm.frames import LookupTable, packed

EDGES_PER_TASK = 1_000_000

_EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with the smallest node of its component as ``root``. Root nodes themselves are omitted.

    ``edges_df`` has two non-null bigint columns. Each iteration repartitions the edges by their larger endpoint,
    contracts each partition into stars, and attaches every leaf to its root's smallest neighbour. This subsumes the
    small-star and large-star operations of Kiveris et al. (2014), so even long chains converge in a few iterations.
    Each batch is also contracted before the shuffle, so a high-degree node sends its task only one edge per batch.
    """
    edges = packed(edges_df.toDF("node", "root"))
    num_partitions = edges.count() // links_per_task + 1
    while True:
        partitioned = edges.mapInArrow(_contract_each_batch, _EDGE_SCHEMA).repartition(
            num_partitions, "node"
        )
        stars = packed(partitioned.mapInArrow(_contract_to_stars, _EDGE_SCHEMA))
        parents = LookupTable(
            stars.groupBy("node").agg(F.min("root").alias("parent")), "node"
        )
        if _are_stars_disjoint(stars, parents):
            return parents.rows.toDF("node", "root")
        with_parents = parents.onto(stars.toDF("leaf", "node"), "leaf", "left")
        edges = with_parents.select("leaf", coalesce("parent", "node")).toDF(
            "node", "root"
        )


def _contract_each_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _contract_to_stars([batch])


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.column_stack([batch["node"], batch["root"]]) for batch in batches]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = node_indices.reshape(-1, 2)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    is_leaf = roots != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _are_stars_disjoint(stars: DataFrame, parents: LookupTable) -> bool:
    """Check that no endpoint has a parent other than its edge's root, so leaves have one parent and roots none."""
    endpoints = stars.toDF("leaf", "root").withColumn(
        "node", explode(array("leaf", "root"))
    )
    return (
        parents.onto(endpoints, "leaf").filter(col("parent") != col("root")).count()
        == 0
    )
