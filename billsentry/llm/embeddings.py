"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Vectors are sorted into cells of bounded size, and a cover tree is built for each cell. Spark
traverses the levels above the tree roots, pruning pairs with the same radius bound as the trees.
Each remaining pair of cells is then processed by one dual-tree traversal.
"""

import io
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    lit,
    min_by,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from billsentry.llm.arrays import Batches, rebatch_by_group
from billsentry.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    chord_distance,
    find_linked_nodes,
)
from billsentry.operators.components import component_members, union_sets
from billsentry.operators.joins import lookup_join, spread
from billsentry.operators.ordering import with_row_number
from billsentry.session import stage_table

_FANOUT = 32
# A cell is serialized as one row, so cap its total values (vector count times dimension).
_MAX_CELL_VALUES = 1 << 21
# Composite key made of two independent hashes of a vector and its block.
_VECTOR_KEY_COLUMNS = ("name_high", "name_low")


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float,
    block: str | None = None,
    cell_rows: int = 16_384,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two rows are linked when the double-precision cosine similarity of their ``embedding`` is at
    least ``threshold`` and, if a ``block`` column is given, they have the same value in it.
    ``n_links`` is the row's degree, ``component_id`` is the smallest ID in its connected component,
    and ``kept`` marks the rows with that ID. Duplicate rows are linked to each other.

    A row has no links if its block is null, or if its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Other columns are ignored,
    and empty input returns no rows. A task holds two cells of at most ``cell_rows`` distinct
    vectors at a time, and counts their links without materializing them.
    """
    keyed_vectors = _with_vector_keys(vectors, col(block) if block else lit(0))
    orthant = aggregate(
        F.slice("vector", 1, 62),
        lit(0).cast("long"),
        lambda acc, x: 2 * acc + (x > 0).cast("int"),
    )
    points = (
        keyed_vectors.filter(col("name_low").isNotNull())
        .groupBy(*_VECTOR_KEY_COLUMNS, "space", "vector")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("orthant", orthant)
    )
    points = with_row_number(
        stage_table(points, "vectors"),
        ["space", "orthant", *_VECTOR_KEY_COLUMNS],
        "point",
    )
    trees = stage_table(_build_cell_trees(points, cell_rows), "cover-trees")
    links = stage_table(
        _traverse_cell_pairs(
            trees, _find_candidate_cell_pairs(trees, threshold), threshold
        ),
        "vector-links",
    )

    degrees = links.groupBy("point").agg(F.sum("links").alias("links"))
    members = component_members(links.select("point", "peer")).toDF(
        "point", "component"
    )
    points = (
        points.drop("vector", "orthant")
        .join(degrees, "point", "left")
        .join(members, "point", "left")
        .withColumn("component", coalesce("component", "point"))
    )
    representatives = points.groupBy("component").agg(F.min("first_id").alias("leader"))
    n_links = coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))
    component_id = coalesce("leader", "vec_id")
    return lookup_join(
        keyed_vectors.select("vec_id", *_VECTOR_KEY_COLUMNS),
        lookup_join(points, representatives, ["component"]),
        _VECTOR_KEY_COLUMNS,
        "left",
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


class _Cell(NamedTuple):
    """A cover ``tree`` with the ``vectors``, ``ids`` and ``copies`` of its points, in tree order."""

    tree: CoverTree
    vectors: np.ndarray
    ids: np.ndarray
    copies: np.ndarray

    @classmethod
    def build(cls, batch: pa.RecordBatch) -> "_Cell":
        vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
        tree = CoverTree.build(_normalize_vectors(vectors))
        columns = (vectors, batch["point"].to_numpy(), batch["copies"].to_numpy())
        return cls(tree, *(column[tree.order] for column in columns))

    @classmethod
    def load(cls, serialized: bytes) -> "_Cell":
        arrays = dict(np.load(io.BytesIO(serialized)))
        vectors, ids, copies = map(arrays.pop, ("vectors", "ids", "copies"))
        return cls(
            CoverTree(_normalize_vectors(vectors), **arrays), vectors, ids, copies
        )

    def dump(self) -> bytes:
        """Serialize the cell with raw vectors, which in float32 are half the normalized size."""
        node_arrays = {
            name: array for name, array in vars(self.tree).items() if name != "points"
        }
        buffer = io.BytesIO()
        np.savez(
            buffer,
            vectors=self.vectors,
            ids=self.ids,
            copies=self.copies,
            **node_arrays,
        )
        return buffer.getvalue()


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    points = vectors.astype(np.float64)
    # Scaling by a power of two is exact, and keeps the squares within the range of a double.
    points = np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _with_vector_keys(vectors: DataFrame, block: Column) -> DataFrame:
    """Add each vector's comparison ``space`` and its hash key, which is null for invalid rows."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    is_valid = block.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    return vectors.select(
        "vec_id",
        vector.alias("vector"),
        concat_ws(":", size(vector), block.cast("string")).alias("space"),
        *(
            when(is_valid, xxhash64(lit(name), block, vector)).alias(name)
            for name in _VECTOR_KEY_COLUMNS
        ),
    )


def _build_cell_trees(points: DataFrame, cell_rows: int) -> DataFrame:
    """Return one row per cell, with its serialized tree and the root's ``centre`` and ``radius``."""
    capacity = f"least({cell_rows}, greatest(1, {_MAX_CELL_VALUES} div size(vector)))"
    cells = points.withColumn("cell", expr(f"point div {capacity}")).withColumn(
        "tree_id", xxhash64("space", "cell")
    )
    return (
        spread(cells.drop(*_VECTOR_KEY_COLUMNS, "first_id", "orthant"), "tree_id")
        .sortWithinPartitions("tree_id", "point")
        .mapInArrow(
            _build_tree_batches,
            "space string, cell long, centre array<double>, radius double, tree binary",
        )
    )


def _build_tree_batches(batches: Batches) -> Batches:
    for batch in rebatch_by_group(batches, "tree_id"):
        cell = _Cell.build(batch)
        yield pa.record_batch(
            {"space": batch["space"][:1], "cell": batch["cell"][:1]}
            | {"centre": [cell.tree.points[0]], "radius": cell.tree.radius[:1]}
            | {"tree": [cell.dump()]}
        )


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = zip_with(left_col, right_col, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _find_candidate_cell_pairs(trees: DataFrame, threshold: float) -> DataFrame:
    """Return the cell pairs, with ``left <= right``, that may contain linked vectors."""
    max_node_id = trees.agg(F.max("cell")).first()[0] or 0
    levels = [trees.select("space", col("cell").alias("node"), "centre", "radius")]
    while max_node_id := max_node_id // _FANOUT:
        levels.append(stage_table(_build_parent_level(levels[-1]), "cover-level"))

    pairs = levels[-1].selectExpr("space", "0L AS left", "0L AS right").distinct()
    max_distance = (
        float(chord_distance(threshold))
        + TOLERANCE
        + col("left_radius")
        + col("right_radius")
    )
    for nodes in reversed(levels):
        for side in ("left", "right"):
            first_child = col(side) * _FANOUT
            children = explode(sequence(first_child, first_child + _FANOUT - 1))
            node_bounds = nodes.toDF("space", side, f"{side}_centre", f"{side}_radius")
            pairs = pairs.withColumn(side, children).join(node_bounds, ["space", side])
        distance = _euclidean_distance("left_centre", "right_centre")
        is_candidate = (col("left") <= col("right")) & (distance <= max_distance)
        pairs = spread(
            pairs.filter(is_candidate).select("space", "left", "right"),
            "space",
            "left",
            "right",
        )
    return pairs


def _build_parent_level(nodes: DataFrame) -> DataFrame:
    """Group consecutive nodes into parents, each a bounding ball centred on its first child."""
    children = nodes.withColumn("parent", expr(f"node div {_FANOUT}"))
    centres = children.groupBy("space", "parent").agg(
        min_by("centre", "node").alias("middle")
    )
    return (
        children.join(centres, ["space", "parent"])
        .groupBy("space", "parent")
        .agg(
            first("middle"),
            F.max(_euclidean_distance("centre", "middle") + col("radius")),
        )
        .toDF(*nodes.columns)
    )


def _traverse_cell_pairs(
    trees: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    """Return each linked ``point`` per cell pair, with its ``links`` count and a connected ``peer``."""
    pair_cells = pairs.select(
        "space",
        xxhash64("space", "left", "right").alias("pair"),
        explode(array_distinct(F.array("left", "right"))).alias("cell"),
    )
    pair_trees = pair_cells.join(trees.hint("merge"), ["space", "cell"]).select(
        "pair", "cell", "tree"
    )
    return (
        spread(pair_trees, "pair")
        .sortWithinPartitions("pair", "cell")
        .mapInArrow(
            partial(_traverse_batches, threshold), "point long, links long, peer long"
        )
    )


def _traverse_batches(threshold: float, batches: Batches) -> Batches:
    for pair in rebatch_by_group(batches, "pair"):
        yield _find_cell_links(
            [_Cell.load(tree) for tree in pair["tree"].to_pylist()], threshold
        )


def _find_cell_links(cells: list[_Cell], threshold: float) -> pa.RecordBatch:
    """Count links within one cell or between two by node, then propagate the counts to points.

    The points of both cells share one index space. All points under two linked nodes are connected,
    so it is enough to union the two centres, and each point with the centre of its node.
    """
    left, right = cells[0], cells[-1]
    ids = np.concatenate([cell.ids for cell in cells])
    cell_offsets = (0, len(ids) - len(right.ids))
    left_row_counts, right_row_counts = (
        cell.tree.sums_below(cell.copies) for cell in (left, right)
    )
    link_counts = np.zeros_like(left_row_counts), np.zeros_like(right_row_counts)
    self_linked = np.zeros_like(left_row_counts)
    roots = np.arange(len(ids))
    for left_nodes, right_nodes in find_linked_nodes(left.tree, right.tree, threshold):
        np.add.at(link_counts[0], left_nodes, right_row_counts[right_nodes])
        np.add.at(link_counts[1], right_nodes, left_row_counts[left_nodes])
        roots = union_sets(
            roots,
            np.array(
                [
                    left.tree.start[left_nodes],
                    cell_offsets[1] + right.tree.start[right_nodes],
                ]
            ),
        )
        if left is right:
            self_linked[left_nodes[left_nodes == right_nodes]] = 1

    links_by_cell = []
    for cell, offset, node_counts in zip(cells, cell_offsets, link_counts):
        links_by_cell.append(cell.tree.sums_above(node_counts))
        roots = union_sets(
            roots, offset + cell.tree.spokes(np.flatnonzero(node_counts))
        )
    links_by_cell[0] -= left.copies * left.tree.sums_above(self_linked)
    links = np.concatenate(links_by_cell)
    return pa.record_batch({"point": ids, "links": links, "peer": ids[roots]}).filter(
        links > 0
    )
