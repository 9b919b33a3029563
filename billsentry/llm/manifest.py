"""Merkle manifests: a root hash that commits to a dataset, and an inclusion proof for each row.

Every hash is the lower-case hex SHA-256 of its concatenated inputs. Each source's leaves are
sorted by id. Groups of ``fan_out`` consecutive nodes, including a shorter final group, are hashed
into parent nodes until one node remains: the source's *subroot*. The subroots, sorted by source,
are reduced the same way to produce the *root*.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    left,
    lit,
    map_from_entries,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    substr,
    transform,
)

from billsentry.llm.bitmap_rank import build_bitmap_index, with_ranks
from billsentry.operators.joins import lookup_join, spread
from billsentry.operators.ordering import with_row_number
from billsentry.session import stage_table

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_HASH_CHARS = 64
_NODE_KEY_COLUMNS = ("tree", "rank")


def leaf_hash(*fields: Column | str) -> Column:
    """Hash the fields, encoding each as ``<bytes>:<value>``, or as ``-`` if null."""
    parts = []
    for field in fields:
        value = (col(field) if isinstance(field, str) else field).cast("string")
        length_prefix = concat(octet_length(value).cast("string"), lit(":"))
        parts += [coalesce(length_prefix, lit("-")), value]
    return _hash(*parts)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from ``leaf`` and its proof. Only the original leaf gives a match."""
    return aggregate(proof, leaf, lambda acc, step: _hash(step.left, acc, step.right))


def proof_hash(proof: Column | str) -> Column:
    """Hash all siblings in a proof, ordered from leaf to root and from left to right."""
    return _hash(transform(proof, lambda step: concat(step.left, step.right)))


@dataclass(frozen=True)
class Forest:
    """Merkle trees stored as one DataFrame per level, starting with the leaves.

    Each node has a ``tree`` id, a ``rank`` among the ``width`` nodes at that level of its tree, and
    a ``hash``. Leaves also have ``content``, and internal nodes have ``children``.
    """

    levels: list[DataFrame]
    fan_out: int

    @classmethod
    def grow(cls, leaves: DataFrame, max_leaves: int, fan_out: int) -> "Forest":
        """Build levels bottom-up until the largest tree, with ``max_leaves`` leaves, has a root."""
        levels = [leaves]
        child = struct("hash", "content")
        children_by_slot = map_from_entries(
            collect_list(struct(col("rank") % fan_out, child))
        )
        slot_indices = sequence(lit(0), size("slots") - 1)
        while fan_out ** (len(levels) - 1) < max_leaves:
            sibling_groups = (
                levels[-1]
                .filter("width > 1")
                .groupBy(
                    "tree",
                    expr(f"rank div {fan_out}").alias("parent"),
                    expr(f"(width + {fan_out - 1}) div {fan_out}").alias("parents"),
                )
            )
            parents = sibling_groups.agg(children_by_slot.alias("slots")).select(
                "tree",
                col("parent").alias("rank"),
                col("parents").alias("width"),
                transform(slot_indices, lambda slot: col("slots")[slot]).alias(
                    "children"
                ),
                lit(None).cast(leaves.schema["content"].dataType).alias("content"),
            )
            parents = parents.withColumn("hash", _hash(col("children.hash")))
            levels.append(stage_table(parents, "manifest-level"))
        return cls(levels, fan_out)

    def tops(self) -> DataFrame:
        """Return the root node of each tree, with its ``height`` above the leaves."""
        roots_by_level = (
            level.filter("width = 1").select(
                *_NODE_KEY_COLUMNS, "hash", "content", lit(height).alias("height")
            )
            for height, level in enumerate(self.levels)
        )
        return reduce(lambda acc, df: acc.union(df), roots_by_level)

    def descend(self, roots: DataFrame) -> DataFrame:
        """Return the leaves under ``roots``, extending each root's ``proof`` down to the leaf.

        Extra columns are passed through unchanged. Proofs are shuffled once per group of sibling
        leaves and expanded per leaf only after the last shuffle.
        """
        nodes = roots.filter(lit(False)).drop("height")
        passthrough_columns = nodes.drop("rank", "hash", "content", "proof").columns
        child_hashes = col("run")
        hash_offset = _HASH_CHARS * col("slot")
        proof_step = struct(
            left(child_hashes, hash_offset).alias("left"),
            substr(child_hashes, hash_offset + _HASH_CHARS + 1).alias("right"),
        )
        for height, level in reversed(list(enumerate(self.levels))):
            nodes = nodes.unionByName(
                roots.filter(col("height") == height).drop("height")
            )
            if height:
                # Force a sort-merge join: Spark underestimates proof growth and could broadcast.
                parents = spread(
                    level.select(*_NODE_KEY_COLUMNS, "children"), *_NODE_KEY_COLUMNS
                )
                nodes = (
                    parents.join(
                        nodes.drop("hash", "content").hint("merge"),
                        list(_NODE_KEY_COLUMNS),
                    )
                    .withColumn("run", concat_ws("", "children.hash"))
                    .select("*", posexplode("children").alias("slot", "child"))
                    .select(
                        *passthrough_columns,
                        (col("rank") * self.fan_out + col("slot")).alias("rank"),
                        "child.*",
                        array_prepend("proof", proof_step).alias("proof"),
                    )
                )
        return nodes


@dataclass(frozen=True)
class Manifest:
    """The materialized per-source trees, and the top-level tree (``crown``) over their subroots."""

    sources: Forest
    crown: Forest

    def root(self) -> str | None:
        """Return the root hash that commits to all rows, or None if the dataset is empty."""
        root_row = self.crown.tops().first()
        return root_row and root_row.hash

    def subroots(self) -> DataFrame:
        """Return each ``source`` with its number of ``rows`` and its ``subroot``."""
        return self.crown.levels[0].selectExpr(
            "content.source", "content.rows", "hash AS subroot"
        )

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``note``, ``source``, ``leaf``, ``subroot`` and ``root``.

        The ``proof`` column lists the ``left`` and ``right`` siblings at each level up to the root.
        """
        empty_proof = array().cast("array<struct<left: string, right: string>>")
        root = self.crown.tops().withColumns(
            {"root": col("hash"), "proof": empty_proof}
        )
        subroots = self.crown.descend(root).selectExpr(
            "content.top.*", "content.source", "hash AS subroot", "root", "proof"
        )
        leaves = self.sources.descend(stage_table(subroots, "manifest-tops"))
        return leaves.selectExpr(
            "content.*", "source", "hash AS leaf", "subroot", "root", "proof"
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    fan_out: int = 16,
    note: Column | None = None,
) -> Manifest:
    """Build a manifest with one leaf per row of ``docs``: the :func:`leaf_hash` of ``fields``.

    ``note`` is an optional per-row value returned with the proof; it is not hashed. Texts are read
    once and never shuffled, regardless of length. Leaf positions come from rank queries on each
    source's id bitmap, so no source has to be sorted or fit in a single task.

    Null is treated as a separate source and sorts first, as do null ids within a source. Null and
    empty texts hash differently. Rows with the same id are ordered by leaf hash, and duplicate rows
    produce duplicate leaves. Other columns are ignored. An empty input has no root and no proofs.

    Raises:
        ValueError: If ``fan_out`` is less than two.
    """
    if fan_out < 2:
        raise ValueError("A node needs room for at least two children.")
    leaves = docs.select(
        col("source").cast("string"),
        col("doc_id").cast("long"),
        leaf_hash(*fields).alias("hash"),
        (lit(None).cast("string") if note is None else note).alias("note"),
    )
    leaves = stage_table(leaves, "manifest-leaves")
    bitmap_index = build_bitmap_index(leaves, "source", "doc_id")
    trees = bitmap_index.groupBy("source").agg(F.sum("rows").alias("width"))
    trees = stage_table(with_row_number(trees, ["source"], "tree"), "manifest-sources")
    n_trees, max_leaves = trees.agg(count("*"), F.max("width")).first()

    ranked_leaves = lookup_join(
        with_ranks(leaves, bitmap_index, "source", "doc_id", "hash"), trees, ["source"]
    )
    ranked_leaves = ranked_leaves.select(
        *_NODE_KEY_COLUMNS, "width", "hash", struct("doc_id", "note").alias("content")
    )
    source_forest = Forest.grow(
        stage_table(ranked_leaves, "manifest-level"), max_leaves or 0, fan_out
    )

    source_roots = (
        source_forest.tops()
        .select("tree", struct("*").alias("top"))
        .join(trees, "tree")
    )
    subroots = source_roots.select(
        lit(0).alias("tree"),
        col("tree").alias("rank"),
        lit(n_trees).cast("long").alias("width"),
        "top.hash",
        struct("top", "source", col("width").alias("rows")).alias("content"),
    )
    return Manifest(
        source_forest, Forest.grow(stage_table(subroots, "subroots"), n_trees, fan_out)
    )


def _hash(*parts: Column) -> Column:
    """Return the SHA-256 of the concatenated strings and string arrays, skipping nulls."""
    return sha2(concat_ws("", *parts), 256)
