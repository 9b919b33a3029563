"""Fixity audit of WARC replicas that locates corruption by comparing their Merkle trees top-down.

Records are the leaves. The levels above are offset ranges, spans of ranges, files, hash buckets of
files (``shelf``) and one root per replica. A node's hash covers the ordered keys and hashes of its
children, so two replicas have identical subtrees if and only if the node's hashes match.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from billsentry.llm.warc import MAX_WHOLE_FILE_BYTES, scan_warc
from billsentry.operators.joins import lookup_join
from billsentry.session import stage_table

# Node key columns, from the root down. A node at depth d is identified by the first d + 1.
TREE_PATH_COLUMNS = ("root", "shelf", "file", "span", "range", "offset")
_NUM_FILE_BUCKETS = 4096
_RANGES_PER_SPAN = 128


def audit_replicas(
    spark: SparkSession,
    folders: Mapping[str, str],
    range_bytes: int = 1 << 16,
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return every byte range that is not identical at the same file and offset in all replicas.

    ``folders`` maps replica names to folders. Each row has ``file``, ``offset``, ``length``,
    ``sha256``, ``target_uri``, the replicas containing the range (``held_by``), and a ``finding``:

    - ``corrupt``: the bytes are not an intact record.
    - ``missing``: the record is intact, but absent from that file in the ``lacking`` replicas.
      It was lost, corrupted or replaced there, and this row identifies a copy to restore from.
    - ``moved``: all replicas have the record, but at different offsets.

    Identical replicas return no rows, even if all have the same corruption; use :func:`scan_warc`
    to detect that. An empty folder is missing every record. ``whole_bytes`` is passed to the scan.
    """
    scans = [
        scan_warc(spark, folder, whole_bytes).withColumn("replica", lit(name))
        for name, folder in folders.items()
    ]
    records = reduce(lambda acc, df: acc.unionByName(df), scans)
    mismatched_leaves = find_mismatched_leaves(
        build_merkle_levels(records, range_bytes), len(folders)
    )

    replica_names = sort_array(collect_set("replica"))
    replicas_by_record = mismatched_leaves.groupBy("file", "sha256").agg(
        replica_names.alias("found_in")
    )
    versions = (
        mismatched_leaves.groupBy(
            "file", "offset", "length", "sha256", "target_uri", "intact"
        )
        .agg(replica_names.alias("held_by"))
        .filter(size("held_by") < len(folders))
    )
    finding = (
        when(~col("intact"), "corrupt")
        .when(size("lacking") > 0, "missing")
        .otherwise("moved")
    )
    missing_from = when(col("intact"), array_except(lit(sorted(folders)), "found_in"))
    return (
        lookup_join(versions, replicas_by_record, ["file", "sha256"])
        .withColumn("lacking", coalesce(missing_from, array()))
        .withColumn("finding", finding)
        .drop("intact", "found_in")
    )


def build_merkle_levels(
    records: DataFrame, range_bytes: int = 1 << 16
) -> list[DataFrame]:
    """Build a Merkle tree per ``replica``, returning one staged table per level, roots first.

    Nodes are keyed by byte offset rather than record index, so a missing record does not affect
    other branches. Nodes are clustered by ``shelf``, so a traversal can skip the data pages of
    buckets that match across replicas.
    """
    leaves = records.withColumns(
        {
            "root": lit(0),
            "shelf": pmod(xxhash64("file"), lit(_NUM_FILE_BUCKETS)),
            "span": expr(f"offset div {range_bytes * _RANGES_PER_SPAN}"),
            "range": expr(f"offset div {range_bytes}"),
        }
    )
    levels = [stage_table(leaves, "merkle-leaves")]
    for depth in range(len(TREE_PATH_COLUMNS) - 1, 0, -1):
        children_json = to_json(
            sort_array(collect_list(struct(TREE_PATH_COLUMNS[depth], "sha256")))
        )
        digest = sha2(children_json, 256).alias("sha256")
        parents = levels[0].groupBy("replica", *TREE_PATH_COLUMNS[:depth]).agg(digest)
        levels.insert(
            0,
            stage_table(
                parents.sortWithinPartitions(*TREE_PATH_COLUMNS[:depth]), "merkle-level"
            ),
        )
    return levels


def find_mismatched_leaves(levels: list[DataFrame], replicas: int) -> DataFrame:
    """Return the leaves reachable from the root through nodes that differ between replicas."""
    is_mismatch = (count("*") < replicas) | (F.min("sha256") != F.max("sha256"))
    nodes = levels[0]
    in_mismatched_bucket = lit(True)
    for depth, children in enumerate(levels[1:], 1):
        path_columns = list(TREE_PATH_COLUMNS[:depth])
        mismatches = (
            nodes.groupBy(path_columns)
            .agg(is_mismatch.alias("differs"))
            .filter("differs")
            .select(path_columns)
        )
        mismatches = stage_table(mismatches, "merkle-branches")
        if depth == 1 and mismatches.isEmpty():
            return levels[-1].filter(lit(False))
        if path_columns[-1] == "shelf":
            in_mismatched_bucket = col("shelf").isin(
                [row.shelf for row in mismatches.collect()]
            )
        nodes = children.filter(in_mismatched_bucket).join(
            mismatches, path_columns, "left_semi"
        )
    return nodes
