"""Chains of bills that keep a beat, found by joins, windows and connected components.

On every beat the links of :mod:`billsentry.models.beats` are matched, best first, so that a bill
has at most one before it and one after it. The paths that result are the chains. One that chance
cannot explain becomes a series, unless clearer chains on other beats claim its bills.

A bill has dozens of links, and few of them are matched. So a vendor with few bills is chained in
the task that scores its links. A busier one is scored in many tiles, which pass on only their best
links. Its chains are put together in pieces, by regions of price, and only the ends of these pieces
are connected across tasks. No step sees more of it than a region or the bills of one chain.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    desc,
    element_at,
    exp,
    explode,
    expr,
    getbit,
    greatest,
    lead,
    least,
    lit,
    log,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from billsentry.models.beats import (
    CADENCES,
    BILL_COLUMNS,
    build_bill_tiles,
    cadence_field,
    price_region_key,
    build_price_tiles,
    score_links,
    score_tile_links,
    with_band_density,
)
from billsentry.operators.components import component_members, union_sets
from billsentry.operators.joins import lookup_join
from billsentry.operators.tiles import repartition_by_tile, rebatch_by_tile
from billsentry.schema import VENDOR
from billsentry.session import stage_table

# How likely the next bill is to come after one, two or three beats. A longer pause ends a series.
STEP_PROBABILITIES = (0.88, 0.09, 0.03)
# Log odds that a chain must have beyond the number of chains that chance has to choose from.
MIN_EVIDENCE = 1.0
# What a bill is worth to a chain beyond its scores, since one that strays spoils two links.
BILL_ALLOWANCE = 1.5
# The share of its bills that a chain must keep against clearer ones.
MIN_RETAINED_FRACTION = 2 / 3
# A vendor with more bills is chained by many tasks.
MAX_BILLS_PER_TASK = 4096

_MATCHING_PASSES = 3
_BEST_LINK_SCHEMA = (
    "earlier long, later long, steps int, score double, change double, "
    "likes long, vendor_bills long, region long"
)
_PATH_SEGMENT_SCHEMA = (
    "start long, later long, score double, likes long, vendor_bills long, "
    "is_first boolean, is_last boolean"
)
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def find_series_members(
    bills: DataFrame, searches: int = 2, task_bills: int = MAX_BILLS_PER_TASK
) -> DataFrame:
    """The ``bills`` that are in a series, each with the number of its ``series`` and ``beat``.

    Each search looks at the bills that are left, among which a sparse series stands out better.
    A vendor without any series is searched once, as the same bills would yield none again.
    ``task_bills`` does not change the result.
    """
    members = None
    left = stage_table(with_band_density(bills), "unchained-bills")
    for _ in range(searches):
        claims = _select_best_chains(_trim_chains(_build_chains(left, task_bills)))
        judged = left.select(bills.columns).join(claims, "bill", "left")
        judged = stage_table(judged, "judged-bills")
        found = judged.filter("series IS NOT NULL").select(
            "series", "beat", *BILL_COLUMNS
        )
        left = judged.filter("series IS NULL").select(bills.columns)
        if members is None:
            members = found
            left = lookup_join(left, found.select(VENDOR).distinct(), [VENDOR])
        else:
            members = members.union(found)
        left = stage_table(with_band_density(left), "unchained-bills")
        strays = stage_table(_match_remaining_bills(members, left), "stray-bills")
        members = members.union(strays)
        left = left.join(strays, "bill", "left_anti")
    return members


def expected_next_bills() -> Column:
    """What a search expects of any bill: a next one on each beat, after each number of steps."""
    kinds = (
        f"({number} AS beat, {steps} AS steps, {chance}D AS chance, {beat.slack_days} AS reach)"
        for number, beat in enumerate(CADENCES)
        for steps, chance in enumerate(STEP_PROBABILITIES, 1)
    )
    return expr(f"array({', '.join(kinds)})")


def _build_chains(bills: DataFrame, task_bills: int) -> DataFrame:
    """The bills of each ``series`` that links form, with the link that leads to each."""
    bills = bills.withColumn("vendor_bills", element_at("likes", -1))
    is_busy = col("vendor_bills") >= task_bills
    chains = build_bill_tiles(
        bills.filter(~is_busy), [VENDOR], expected_next_bills()
    ).mapInArrow(
        _build_chains_locally,
        "series long, bill long, score double, likes long, vendor_bills long",
    )
    if not bills.filter(is_busy).isEmpty():
        chains = chains.unionByName(_build_chains_distributed(bills.filter(is_busy)))
    return chains.withColumn("beat", (col("series") % len(CADENCES)).cast("int"))


def _build_chains_distributed(bills: DataFrame) -> DataFrame:
    """:func:`_chains` by windows and connected components, for vendors of any size."""
    bills = bills.withColumn("region", price_region_key())
    links = stage_table(
        _find_mutual_best_links(bills.withColumn("taken", lit(0))), "bill-links"
    )
    for _ in range(1, _MATCHING_PASSES):
        taken = (
            links.select(posexplode(array("earlier", "later")).alias("side", "node"))
            .groupBy(expr(f"node div {len(CADENCES)} AS bill"))
            .agg(
                expr(
                    f"bit_or(shiftleft(1, int(2 * (node % {len(CADENCES)}) + side))) AS taken"
                )
            )
        )
        marked = bills.join(taken, "bill", "left").fillna({"taken": 0})
        links = links.union(stage_table(_find_mutual_best_links(marked), "bill-links"))
    return _find_paths(links)


def _find_paths(links: DataFrame) -> DataFrame:
    """The bills on each path of matched links, whose first node numbers their ``series``.

    Connected components shuffle their edges many times over. So each region first joins its own
    links into pieces, and an edge is needed only where one piece ends on the start of another.
    """
    tile = xxhash64("region", col("later") % len(CADENCES))
    regions = repartition_by_tile(links.withColumn("tile", tile).drop("region"))
    pieces = stage_table(
        regions.mapInArrow(_find_path_segments, _PATH_SEGMENT_SCHEMA), "chain-pieces"
    )
    starts = pieces.filter("is_first").select(col("start").alias("later"))
    joints = (
        pieces.filter("is_last")
        .select("start", "later")
        .join(starts, "later", "left_semi")
    )
    continued = component_members(joints).toDF("start", "origin")
    opens_path = col("is_first") & col("origin").isNull()
    nodes = when(opens_path, array("start", "later")).otherwise(array("later"))
    is_led_to = col("node") == col("later")
    return (
        pieces.join(continued, "start", "left")
        .withColumn("node", explode(nodes))
        .select(
            coalesce("origin", "start").alias("series"),
            expr(f"node div {len(CADENCES)} AS bill"),
            *(when(is_led_to, col(name)).alias(name) for name in ("score", "likes")),
            "vendor_bills",
        )
    )


def _find_path_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each link with the ``start`` of its path within these tiles, and whether it is at an end."""
    for links in rebatch_by_tile(batches):
        earlier = links["earlier"].to_numpy()
        later = links["later"].to_numpy()
        nodes, ends = np.unique([earlier, later], return_inverse=True)
        # Bills are numbered by date, so the smallest node of a path is its first.
        start = nodes[union_sets(np.arange(len(nodes)), ends)[ends[0]]]
        yield pa.record_batch(
            {"start": start}
            | {
                name: links[name]
                for name in ("later", "score", "likes", "vendor_bills")
            }
            | {"is_first": earlier == start, "is_last": ~np.isin(ends[1], ends[0])}
        )


def _find_mutual_best_links(bills: DataFrame) -> DataFrame:
    """One pass of matching. A bill's bits in ``taken`` close each of its two ends on each beat.

    Scoring the links anew in each pass costs less than shuffling them once. All links to a bill
    lie in one tile, so only those from a bill have to be compared between tiles.
    """
    still_open = F.filter(
        expected_next_bills(), lambda kind: getbit("taken", 2 * kind["beat"]) == 0
    )
    tiles = build_price_tiles(
        bills, still_open, bills, "taken", "vendor_bills", "region"
    )
    at_start = Window.partitionBy("earlier").orderBy(*_link_sort_order(["earlier"]))
    return (
        tiles.mapInArrow(_find_best_open_links, _BEST_LINK_SCHEMA)
        # The window's own shuffle would carry its sort keys too, which do not compress.
        .repartition("earlier")
        .withColumn("merit", col("score") - BILL_ALLOWANCE * col("steps"))
        .withColumn("at_start", row_number().over(at_start))
        .filter("at_start = 1 AND likes IS NOT NULL")
        .select("earlier", "later", "score", "likes", "vendor_bills", "region")
    )


class _TaskLinks:
    """Links among the bills that a task holds. Their two rows of ``ends`` point into ``nodes``."""

    def __init__(self, numbers: np.ndarray, links: pa.RecordBatch):
        own = {name: links[name].to_numpy() for name in links.column_names}
        self.nodes = (
            numbers[:, None] * len(CADENCES) + np.arange(len(CADENCES))
        ).ravel()
        self.ends = (
            numbers.searchsorted([own["earlier"], own["later"]]) * len(CADENCES)
            + own["beat"]
        )
        self._merit = own["score"] - BILL_ALLOWANCE * own["steps"]
        self._change = own["change"]

    def best(self, is_taken: np.ndarray) -> Iterator[np.ndarray]:
        """For either end, the open links that are best there by :func:`_best_first`."""
        is_open = ~is_taken[self.ends[0], 0] & ~is_taken[self.ends[1], 1]
        for end in self.ends:
            links = np.flatnonzero(is_open)
            links = self._least(links, end, -self._merit[links])
            links = self._least(links, end, self._change[links])
            yield self._least(links, end, _xxhash64(self.nodes[self.ends[:, links]]))

    def _least(
        self, links: np.ndarray, end: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        lowest = np.full(len(self.nodes), values.max(initial=0))
        np.minimum.at(lowest, end[links], values)
        return links[values == lowest[end[links]]]


def _find_best_open_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """The best open link from each node within its tiles. A bill is a node on every beat.

    A link that is not also the best to its later node can only defeat others, and has no ``likes``.
    """

    def leading(
        links: pa.RecordBatch, numbers: np.ndarray, taken: np.ndarray
    ) -> pa.RecordBatch:
        return links.take(np.union1d(*_TaskLinks(numbers, links).best(taken)))

    for bills in rebatch_by_tile(batches):
        numbers, rows = np.unique(bills["bill"].to_numpy(), return_index=True)
        bits = bills["taken"].to_numpy()[rows, None] >> np.arange(2 * len(CADENCES))
        is_taken = (bits & 1).astype(bool).reshape(-1, 2)
        found = [leading(links, numbers, is_taken) for links in score_tile_links(bills)]
        if not found:
            continue
        scored = pa.concat_batches(found)
        links = _TaskLinks(numbers, scored)
        at_start, at_end = links.best(is_taken)
        (earlier, later), best = links.ends[:, at_start], scored.take(at_start)
        is_beaten, row = ~np.isin(at_start, at_end), rows[later // len(CADENCES)]
        yield pa.record_batch(
            {"earlier": links.nodes[earlier], "later": links.nodes[later]}
            | {name: best[name] for name in ("steps", "score", "change")}
            | {"likes": pa.array(best["likes"].to_numpy(), mask=is_beaten)}
            | {name: bills[name].take(row) for name in ("vendor_bills", "region")}
        )


def _build_chains_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """:func:`_chains` where each tile is a whole vendor, less those too short for their beat."""
    for bills in rebatch_by_tile(batches):
        numbers, rows = np.unique(bills["bill"].to_numpy(), return_index=True)
        scored = pa.concat_batches(list(score_tile_links(bills)))
        links = _TaskLinks(numbers, scored)
        nodes, ends = links.nodes, links.ends
        is_taken = np.zeros((len(nodes), 2), bool)
        leading = np.full(len(nodes), -1)
        for _ in range(_MATCHING_PASSES):
            matched = np.intersect1d(*links.best(is_taken), assume_unique=True)
            is_taken[ends[0, matched], 0] = is_taken[ends[1, matched], 1] = True
            leading[ends[1, matched]] = matched

        first = union_sets(np.arange(len(nodes)), ends[:, leading[leading >= 0]])
        min_bills = np.tile([beat.min_bills for beat in CADENCES], len(numbers))
        kept = np.flatnonzero(np.bincount(first)[first] >= min_bills)
        link = pa.array(leading[kept], mask=leading[kept] < 0)
        row = rows[kept // len(CADENCES)]
        likes = bills["likes"].flatten().to_numpy().reshape(len(bills), -1)
        yield pa.record_batch(
            {
                "series": nodes[first[kept]],
                "bill": bills["bill"].take(row),
                "score": scored["score"].take(link),
                "likes": scored["likes"].take(link),
                "vendor_bills": likes[row, -1],
            }
        )


def _xxhash64(columns: np.ndarray) -> np.ndarray:
    """``F.xxhash64`` of columns of longs, so that ties fall alike in a task and in a window."""

    def rotated(bits: np.ndarray, by: int) -> np.ndarray:
        return (bits << by) | (bits >> (64 - by))

    p1, p2, p3, p4, p5 = _XXH64_PRIMES
    state = np.full(columns.shape[1], 42, np.uint64)
    for column in columns.astype(np.uint64):
        state = (
            rotated((state + p5 + 8) ^ (rotated(column * p2, 31) * p1), 27) * p1 + p4
        )
        state = (state ^ (state >> 33)) * p2
        state = (state ^ (state >> 29)) * p3
        state ^= state >> 32
    return state.astype(np.int64)


def _link_sort_order(start: list[str]) -> tuple[Column, ...]:
    """The order of links that compete for one end."""
    return desc("merit"), col("change"), xxhash64(*start, "later")


def _filter_mutual_best(links: DataFrame, start: list[str]) -> DataFrame:
    """The links that are the best at both ends."""
    best_first = _link_sort_order(start)
    at_start, at_end = (
        Window.partitionBy(*end).orderBy(*best_first) for end in (start, ["later"])
    )
    return (
        links.withColumn("at_end", row_number().over(at_end))
        .withColumn("at_start", row_number().over(at_start))
        .filter("at_start = 1 AND at_end = 1")
        .drop("at_start", "at_end", "merit", "change")
    )


def _trim_chains(chains: DataFrame) -> DataFrame:
    """The stretch of each chain whose links add up highest, each with its ``evidence``.

    Beside its score a link gains from the share of like bills that the chain itself explains.
    """
    whole = Window.partitionBy("series")
    so_far = whole.orderBy("bill")
    explained = least(count("score").over(whole) / col("likes"), lit(1.0))
    total = coalesce(F.sum(col("evidence") + BILL_ALLOWANCE).over(so_far), lit(0.0))
    stretch = expr("(total - low.total AS gain, low.bill AS first, bill)")
    return (
        chains.withColumn("evidence", col("score") + explained / (2 - explained))
        .withColumn("total", total)
        .withColumn("low", F.min(struct("total", "bill")).over(so_far))
        .withColumn("best", F.max(stretch).over(whole))
        .filter(col("bill").between(col("best.first"), col("best.bill")))
        .withColumn("evidence", when(col("bill") > col("best.first"), col("evidence")))
    )


def _select_best_chains(chains: DataFrame) -> DataFrame:
    """The chains with enough evidence, each bill in the clearest of those that claim it.

    By total evidence two monthly series would pass for a fortnightly one, and by evidence per bill
    the luckiest third of a monthly one for a quarterly one. Clarity lies between the two.
    """
    whole = Window.partitionBy("series")
    needed = log((col("vendor_bills") + 1) * len(CADENCES)) + MIN_EVIDENCE
    clearest = Window.partitionBy("bill").orderBy(desc("clarity"), "series")
    return (
        chains.withColumn("bills", count("*").over(whole))
        .withColumn("clarity", (F.sum("evidence").over(whole) - needed) / sqrt("bills"))
        .filter((col("clarity") >= 0) & (col("bills") >= cadence_field("min_bills")))
        .withColumn("claim", row_number().over(clearest))
        .filter("claim = 1")
        .withColumn("kept", count("*").over(whole))
        .filter(
            col("kept")
            >= greatest(
                MIN_RETAINED_FRACTION * col("bills"), cadence_field("min_bills")
            )
        )
        .select("series", "beat", "bill")
    )


def _match_remaining_bills(members: DataFrame, left: DataFrame) -> DataFrame:
    """The bills ``left`` that fill a beat of a series, though very late or at an odd price.

    That has to be likelier than that the series skipped the beat and the bill came by chance.
    """
    in_order = Window.partitionBy("series").orderBy("bill")
    days = cadence_field("days")
    pause = F.round(
        datediff(lead("invoice_date").over(in_order), "invoice_date") / days
    )
    before_holes = members.withColumn("pause", coalesce(pause.cast("int"), lit(2)))
    reach = least(3 * cadence_field("slack_days"), (days / 2).cast("int")).alias(
        "reach"
    )
    holes = transform(
        sequence(lit(1), col("pause") - 1),
        lambda steps: struct(
            "beat", steps.alias("steps"), lit(1.0).alias("chance"), reach
        ),
    )
    links = score_links(before_holes.filter("pause > 1"), holes, left)
    links = links.filter(
        exp("score") * STEP_PROBABILITIES[0] > 1 - STEP_PROBABILITIES[0]
    )
    return (
        _filter_mutual_best(
            links.withColumn("merit", col("score")), ["earlier", "steps"]
        )
        .join(members.select(col("bill").alias("earlier"), "series"), "earlier")
        .select("series", "beat", col("later").alias("bill"))
        .join(left, "bill")
        .select("series", "beat", *BILL_COLUMNS)
    )
