"""Group customers who are linked through shared cards.

Connected components are found with the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014), which contract a path of any length in a
logarithmic number of iterations. The small-star step is extended to run union-find over all the
edges a task holds, rather than one node's edges at a time, which eliminates most iterations.
"""

from collections.abc import Iterator
from decimal import Decimal
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import is_high_value
from tillhouse.model import HIGH_VALUE_THRESHOLD
from tillhouse.operators.skew import join_salted, with_group_totals
from tillhouse.scratch import materialize
from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

_EDGE_SCHEMA = "node long, parent long"

# Bounds a task's memory: two million edges at Spark's default Arrow batch size.
_ARROW_BATCHES_PER_COLLAPSE = 200


def card_sharing_groups(
    silver: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return each customer's group id (minimum user id), group size and group high-value count."""
    identified = silver.filter("user_id IS NOT NULL")
    cardholders = (
        identified.filter("credit_card != ''")
        .select("credit_card", "user_id")
        .distinct()
    )
    # Linking to the card's minimum user id needs one edge per cardholder instead of one per pair.
    edges = with_group_totals(
        cardholders, ["credit_card"], "user_id", {"least": (F.min, "user_id")}
    )
    roots = connected_components(edges.select("user_id", "least")).toDF(
        "user_id", "root"
    )
    members = (
        identified.groupBy("user_id")
        .agg(F.count_if(is_high_value(threshold=threshold)).alias("high_values"))
        .join(roots, "user_id", "left")
        .withColumn("group_id", F.coalesce("root", "user_id"))
    )
    aggregates = {
        "group_size": (F.sum, F.lit(1)),
        "group_high_value_count": (F.sum, "high_values"),
    }
    grouped = with_group_totals(members, ["group_id"], "user_id", aggregates)
    return grouped.select("user_id", "group_id", *aggregates)


def connected_components(pairs: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge list as ``(node, parent)`` rows.

    ``parent`` is the minimum id in the node's component. That root has no row of its own.
    """
    edges = (
        pairs.toDF("a", "b")
        .filter("a != b")
        .selectExpr("bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS parent")
    )
    while True:
        edges = materialize(_small_star(edges), "edges")
        if _is_star_forest(edges):
            return edges
        edges = _large_star(edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    joined = join_salted(edges, min_neighbours, "parent", "node")
    return joined.selectExpr("node", "coalesce(least, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to an id no greater than any of them.

    A map-side combine before the shuffle leaves even high-degree nodes about one edge per task.
    """
    combined = edges.mapInArrow(_collapse_edges, _EDGE_SCHEMA)
    return (
        combined.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(_collapse_edges, _EDGE_SCHEMA)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    nodes = endpoints.groupBy("id").agg(
        F.expr("bool_or(has_parent) AND count(*) > 1 AS is_tangled")
    )
    return nodes.filter("is_tangled").isEmpty()


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on the pairs and return each element's root (its set's minimum)."""
    while (disjoint := roots[left] != roots[right]).any():
        left = left[disjoint]
        right = right[disjoint]
        roots = roots.copy()
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _collapse_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node directly to its local root without increasing the number of edges."""
    # Carry the last edge forward so a node whose edges span two chunks stays connected.
    carryover = np.empty((2, 0), np.int64)
    for chunk in batched(batches, _ARROW_BATCHES_PER_COLLAPSE):
        columns = [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        ids, endpoints = np.unique(np.hstack([carryover, columns]), return_inverse=True)
        indices = np.arange(len(ids))
        roots = union_sets(indices, *endpoints.reshape(2, -1))
        collapsed, carryover = np.hsplit(
            np.stack([ids, ids[roots]])[:, roots != indices], [-1]
        )
        yield pa.record_batch(list(collapsed), ["node", "parent"])
    yield pa.record_batch(list(carryover), ["node", "parent"])
