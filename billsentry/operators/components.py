"""Connected components for graphs whose edges do not fit on a single machine."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from billsentry.operators.joins import lookup_join
from billsentry.session import stage_table

MAX_EDGES_PER_TASK = 500_000


def component_members(
    links: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each linked id (``member``) to the minimum id of its component (``smallest``).

    The minimum id itself gets no row. ``links`` has two columns of the same type. Self-loops and
    edges with a null endpoint are ignored.

    Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The iteration count is polylogarithmic in path
    length, the edge count never grows, and no node's neighbours have to fit in one task. Before
    each iteration, tasks compress paths locally, ``task_links`` edges at a time. Edges always
    point from the larger id to the smaller.
    """
    edges = (
        links.toDF("one", "other")
        .filter(col("one") != col("other"))
        .select(
            greatest("one", "other").alias("high"), least("one", "other").alias("low")
        )
    )
    while True:
        edges = stage_table(edges.distinct(), "links")
        num_tasks = max(1, ceil(edges.count() / task_links))
        # Path compression depends on row order, so stage its output before a shuffle could mix
        # results from different attempts of the same task.
        edges = stage_table(
            _compress_paths_locally(edges.coalesce(num_tasks), task_links), "links"
        )
        if num_tasks == 1 or _is_star_forest(edges):
            return edges.toDF("member", "smallest")
        edges = _small_star(_large_star(edges))


def union_sets(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Union the sets connected by the edges in the two-row ``endpoints`` array.

    ``roots`` maps each node to the smallest node in its set. Returns an updated copy.
    """
    roots = roots.copy()
    while ((endpoint_roots := roots[endpoints])[0] != endpoint_roots[1]).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return lookup_join(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    source = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return lookup_join(edges, min_neighbours, ["high"]).select(
        source.alias("high"), col("least").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    return (
        edges.select(posexplode(array("low", "high")).alias("points", "id"))
        .groupBy("id")
        .agg(((F.max("points") == 1) & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _compress_paths_locally(edges: DataFrame, task_links: int) -> DataFrame:
    """Compress paths within each chunk of edges, like a map-side combiner, to save iterations."""

    def build_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = pa.concat_batches(buffer).columns
        ids = pc.unique(pa.concat_arrays(columns)).sort()
        endpoints = np.array(
            [pc.index_in(column, ids).to_numpy() for column in columns]
        )
        roots = union_sets(np.arange(len(ids)), endpoints)
        non_roots = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.record_batch(
            [ids.take(non_roots), ids.take(roots[non_roots])], names=["high", "low"]
        )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= task_links:
                yield build_stars(buffer)
                buffer = []
        if buffer:
            yield build_stars(buffer)

    id_type = edges.schema["low"].dataType.simpleString()
    return edges.mapInArrow(compress_partition, f"high {id_type}, low {id_type}")
