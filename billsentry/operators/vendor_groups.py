"""Group linked vendor ids into connected components, one per business."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, count, explode

from billsentry.operators.components import MAX_EDGES_PER_TASK, component_members
from billsentry.operators.joins import lookup_join
from billsentry.schema import VENDOR


def find_group_members(
    links: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map linked vendor ids to ``group_vendor_id``, the smallest id in their group.

    The smallest id does not get a row of its own.
    """
    members = component_members(
        links.select(VENDOR, "same_as_vendor_id"), max_edges_per_task
    )
    return members.toDF(VENDOR, "group_vendor_id")


def linked_vendor_groups(headers: DataFrame, links: DataFrame) -> DataFrame:
    """Return every vendor id in the headers or links with its group's smallest id and size."""
    linked_ids = links.select(explode(array(VENDOR, "same_as_vendor_id")).alias(VENDOR))
    vendor_ids = headers.select(VENDOR).union(linked_ids).dropna().distinct()
    members = find_group_members(links)
    group_sizes = members.groupBy("group_vendor_id").agg(
        (count("*") + 1).alias("group_size")
    )
    grouped = vendor_ids.join(members, VENDOR, "left").withColumn(
        "group_vendor_id", coalesce("group_vendor_id", VENDOR)
    )
    return lookup_join(grouped, group_sizes, ["group_vendor_id"], "left").fillna(
        {"group_size": 1}
    )


def replace_with_group_ids(df: DataFrame, members: DataFrame) -> DataFrame:
    """Replace vendor ids with group ids, using the mapping from :func:`find_group_members`."""
    return (
        lookup_join(df, members, [VENDOR], "left")
        .withColumn(VENDOR, coalesce("group_vendor_id", VENDOR))
        .drop("group_vendor_id")
    )
