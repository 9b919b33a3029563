"""Billing cadences, and scoring of candidate links between consecutive bills in a series.

A link's score is the log likelihood ratio of its later bill being the next in a series rather than
a random bill from the same vendor, based on date, amount and item. The more similar bills there
are, the closer in price a bill must be to reach a given score. Each bill is therefore a candidate
only within the price band where a link can reach the minimum score, which bounds the number of
candidates regardless of the vendor's volume.

Bills are compared within tiles keyed by vendor and price cell. Tile size is bounded by the date
range, because a band is used only while it has few bills per day.
"""

from collections.abc import Iterator
from math import exp
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_set,
    count,
    date_add,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    log,
    sequence,
    shiftright,
    unix_date,
    when,
    xxhash64,
)

from billsentry.operators.joins import lookup_join
from billsentry.operators.tiles import (
    repartition_by_tile,
    iter_range_pairs,
    rebatch_by_tile,
)
from billsentry.schema import ITEM, VENDOR


class Cadence(NamedTuple):
    """A billing interval, its tolerance in days, and the number of bills needed to establish it."""

    cadence: str
    months: int
    days: int
    slack_days: int
    min_bills: int


CADENCES = (
    Cadence("weekly", months=0, days=7, slack_days=2, min_bills=5),
    Cadence("fortnightly", months=0, days=14, slack_days=3, min_bills=4),
    Cadence("monthly", months=1, days=30, slack_days=6, min_bills=3),
    Cadence("quarterly", months=3, days=91, slack_days=10, min_bills=3),
    Cadence("half-yearly", months=6, days=182, slack_days=12, min_bills=3),
    Cadence("yearly", months=12, days=365, slack_days=15, min_bills=3),
)
# Fractions of bills that arrive exactly on the due date, and uniformly over the period. The rest
# deviate from the due date by a third of ``slack_days`` on average.
PUNCTUAL, ERRATIC = 0.45, 0.05
# Price bands, narrowest first: the exact amount, log-amount cells of these widths plus their two
# neighbours, and all amounts. They model flat, drifting, metered and volatile prices, and spikes.
PRICE_CELL_WIDTHS = (0.02, 0.1, 0.3)
BAND_PROBABILITIES = (0.45, 0.15, 0.22, 0.13, 0.05)
# Likelihood of a series changing its main item, relative to keeping it.
ITEM_CHANGE_PROBABILITY = 0.3
# Links that score below this threshold are discarded.
MIN_LINK_SCORE = -5.0

# ``copy`` is a bill's sequence number among those with the same vendor, date, amount and item.
BILL_COLUMNS = ("bill", VENDOR, "invoice_date", "amount", ITEM, "copy")
LINK_SCHEMA = "earlier long, later long, beat int, steps int, score double, change double, likes long"

_BANDS = range(len(BAND_PROBABILITIES))
_WIDEST_BAND = _BANDS[-1]
# Exceeds the number of days between any two dates, so a cell and a day pack into one sort key.
_CELL_KEY_STRIDE = 1 << 33
# Cells in the same region differ only in this many low-order bits.
_REGION_BITS = 4


def cadence_field(field: str) -> Column:
    """Look up a field of the cadence whose index is in the ``beat`` column."""
    return expr(f"array{tuple(getattr(cadence, field) for cadence in CADENCES)}[beat]")


def add_cadence_steps(day: Column | str, steps: Column | int) -> Column:
    """Add ``steps`` periods of the row's cadence to ``day``, in calendar months if month-based."""
    by_months = add_months(day, cadence_field("months") * steps)
    return when(cadence_field("months") > 0, by_months).otherwise(
        date_add(day, cadence_field("days") * steps)
    )


def with_band_density(bills: DataFrame) -> DataFrame:
    """Add per-band arrays of the vendor's other-bill counts (``likes``) and link ``odds``.

    Each band's odds apply to a link for which it is the narrowest shared band, before timing is
    factored in. ``bills`` must also have ``span``, the length of the vendor's history in days.
    """
    cells = {f"cell_{band}": _band_cells()[band] for band in _BANDS[1:]}
    bills = bills.withColumns(cells)
    neighbour_windows = (
        Window.partitionBy(VENDOR).orderBy(cell).rangeBetween(-1, 1) for cell in cells
    )
    band_counts = (
        bills.groupBy(VENDOR, *cells)
        .count()
        .select(
            VENDOR,
            *cells,
            array(*map(F.sum("count").over, neighbour_windows)).alias("crowds"),
        )
    )
    band_sizes = [col("equals"), *(col("crowds")[band - 1] for band in _BANDS[1:])]
    odds_terms = [
        prob * col("span") / col("likes")[band]
        for band, prob in enumerate(BAND_PROBABILITIES)
    ]
    return (
        lookup_join(bills, band_counts, [VENDOR, *cells])
        .withColumn(
            "equals", count("*").over(Window.partitionBy(VENDOR, "amount", "copy"))
        )
        .withColumn(
            "likes", array(*(greatest(size - 1, lit(1)) for size in band_sizes))
        )
        .withColumn("odds", array(*(sum(odds_terms[band:]) for band in _BANDS)))
        .drop(*cells, "crowds", "equals")
    )


def score_links(earlier: DataFrame, expected: Column, later: DataFrame) -> DataFrame:
    """Return all links from ``earlier`` to ``later`` bills that score at least ``MIN_LINK_SCORE``.

    For each earlier bill, ``expected`` lists when the next may be due: the cadence index
    (``beat``), the number of ``steps``, the probability (``chance``) and the search radius in days
    (``reach``). ``later`` comes from :func:`with_band_density`. The two sides are joined on the
    price cell of the later bill's widest viable band.

    Each link has both bill ids, ``beat``, ``steps``, ``score``, the log-price ``change``, and the
    later bill's ``likes`` in the narrowest band that contains both bills.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_tile(batches):
            yield from score_tile_links(batch)

    return build_price_tiles(earlier, expected, later).mapInArrow(
        score_partition, LINK_SCHEMA
    )


def build_price_tiles(
    earlier: DataFrame, expected: Column, later: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build the tiles for :func:`score_links`.

    Each later bill is assigned to one tile. Each earlier bill is replicated to all nearby tiles.
    """
    later = later.withColumn("band", _widest_viable_band()).filter(col("band") >= 0)
    cell = _band_cells()[col("band")]
    candidates = later.select(
        *BILL_COLUMNS, *extra_cols, "odds", "likes", "band", cell.alias("cell")
    )
    vendor_bands = later.groupBy(VENDOR).agg(collect_set("band").alias("bands"))
    probes = (
        lookup_join(earlier.drop("odds", "likes"), vendor_bands, [VENDOR])
        .withColumn("band", explode("bands"))
        .withColumn("cell", cell)
        .withColumn("cell", _explode_neighbour_cells())
    )
    combined = probes.unionByName(candidates, allowMissingColumns=True)
    expected = when(col("odds").isNull(), expected)
    return build_bill_tiles(combined, [VENDOR, "band", "cell"], expected, *extra_cols)


def price_region_key() -> Column:
    """Return a key shared by the later bills of a few adjacent tiles. Few links cross regions."""
    band = _widest_viable_band()
    return xxhash64(VENDOR, band, shiftright(get(_band_cells(), band), _REGION_BITS))


def build_bill_tiles(
    bills: DataFrame, keys: list[str], expected: Column, *extra_cols: str
) -> DataFrame:
    """Build the input of :func:`score_tile_links`, with one tile per distinct value of ``keys``."""
    return repartition_by_tile(
        bills.withColumn("tile", xxhash64(*keys)), "bill"
    ).select(
        "tile",
        "bill",
        unix_date("invoice_date").cast("long").alias("day"),
        log("amount").alias("price"),
        xxhash64(ITEM).alias("item"),
        _band_cells().alias("cells"),
        "odds",
        "likes",
        expected.alias("expected"),
        *extra_cols,
    )


def score_tile_links(bills: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Score the links within complete tiles, from bills with ``expected`` to bills with ``odds``.

    The further a bill is from a due date, the closer in price it must be. Bands are therefore
    searched from widest to narrowest, each covering only the additional day offsets at which its
    best odds can still reach ``MIN_LINK_SCORE``.
    """
    later = bills.filter(bills["odds"].is_valid())
    earlier = bills.filter(pc.is_in(bills["tile"], later["tile"]))
    query_rows = earlier["expected"].value_parent_indices().to_numpy()
    if not len(query_rows):
        return
    left = _to_feature_arrays(earlier)
    right = _to_feature_arrays(later, "odds", "likes")
    query_fields = map(
        earlier["expected"].flatten().field, ("beat", "steps", "chance", "reach")
    )
    cadence_idx, steps, prob, max_offset = (field.to_numpy() for field in query_fields)
    due_day = _compute_due_days(left["day"][query_rows], cadence_idx, steps)
    timing = _timing_likelihoods(max_offset.max())
    searched_radius = np.full(len(query_rows), -1)
    for band in reversed(_BANDS):
        candidate_rows, sort_keys, cell, best_odds = _index_band_candidates(
            left, right, band
        )
        radius = np.minimum(
            max_offset,
            _max_viable_offset_days(timing, cadence_idx, prob * best_odds[query_rows]),
        )
        pending = np.flatnonzero(radius > searched_radius)
        due_keys = cell[query_rows[pending]] * _CELL_KEY_STRIDE + due_day[pending]
        starts = np.searchsorted(sort_keys, due_keys - radius[pending])
        stops = np.searchsorted(sort_keys, due_keys + radius[pending], side="right")
        for range_idx, position in iter_range_pairs(starts, stops):
            query_idx = pending[range_idx]
            right_idx = candidate_rows[position]
            left_idx = query_rows[query_idx]
            offset_days = np.abs(right["day"][right_idx] - due_day[query_idx])
            # Bands are nested, so the narrowest shared band's index is the count of unshared bands.
            narrowest_band = (
                left["cells"][0][left_idx] != right["cells"][0][right_idx]
            ).astype(np.int8)
            for left_cells, right_cells in zip(
                left["cells"][1:_WIDEST_BAND], right["cells"][1:_WIDEST_BAND]
            ):
                narrowest_band += (
                    np.abs(left_cells[left_idx] - right_cells[right_idx]) > 1
                )
            item_factor = np.where(
                left["item"][left_idx] == right["item"][right_idx],
                1.0,
                ITEM_CHANGE_PROBABILITY,
            )
            odds = right["odds"][narrowest_band, right_idx]
            score = np.log(
                prob[query_idx]
                * timing[cadence_idx[query_idx], offset_days]
                * odds
                * item_factor
            )
            valid_idx = np.flatnonzero(
                (score >= MIN_LINK_SCORE) & (offset_days > searched_radius[query_idx])
            )
            query_idx = query_idx[valid_idx]
            left_idx = left_idx[valid_idx]
            right_idx = right_idx[valid_idx]
            yield pa.record_batch(
                {
                    "earlier": left["bill"][left_idx],
                    "later": right["bill"][right_idx],
                    "beat": cadence_idx[query_idx],
                    "steps": steps[query_idx],
                    "score": score[valid_idx],
                    "change": np.abs(
                        left["price"][left_idx] - right["price"][right_idx]
                    ),
                    "likes": right["likes"][narrowest_band[valid_idx], right_idx],
                }
            )
        searched_radius = np.maximum(searched_radius, radius)


def _band_cells() -> Column:
    """Return a bill's cell in each band. The first includes ``copy`` to separate duplicates."""
    price_cells = (floor(log("amount") / width) for width in PRICE_CELL_WIDTHS)
    return array(xxhash64("amount", "copy"), *price_cells, lit(0).cast("long"))


def _widest_viable_band() -> Column:
    """Return the widest band whose ``odds`` let a link reach ``MIN_LINK_SCORE``, or -1 if none."""
    return F.size(F.filter("odds", lambda odds: odds >= exp(MIN_LINK_SCORE))) - 1


def _explode_neighbour_cells() -> Column:
    radius = col("band").between(1, len(PRICE_CELL_WIDTHS)).cast("int")
    return explode(sequence(col("cell") - radius, col("cell") + radius))


def _to_feature_arrays(bills: pa.RecordBatch, *band_cols: str) -> dict[str, np.ndarray]:
    """Convert columns to NumPy arrays, giving ``cells`` and ``band_cols`` one row per band."""
    features = {
        name: bills[name].to_numpy()
        for name in ("tile", "bill", "day", "price", "item")
    }
    for name in ("cells", *band_cols):
        features[name] = (
            bills[name].flatten().to_numpy().reshape(-1, len(_BANDS)).T.copy()
        )
    return features


def _index_band_candidates(
    left: dict, right: dict, band: int
) -> tuple[np.ndarray, ...]:
    """Index the ``right`` bills by (cell, day) for a band, replicating them to neighbouring cells.

    Returns the sorted candidates' row indices, their sort keys, the cell id of each ``left`` bill,
    and the best candidate odds in that cell.
    """
    cell_offsets = np.array([-1, 0, 1] if 0 < band < _WIDEST_BAND else [0])
    candidate_rows = np.repeat(np.arange(len(right["bill"])), len(cell_offsets))
    cells = np.append(right["cells"][band][:, None] + cell_offsets, left["cells"][band])
    tiles = np.append(right["tile"][candidate_rows], left["tile"])
    cells = _dense_ranks(_dense_ranks(tiles) * len(cells) + _dense_ranks(cells))
    right_cells, left_cells = np.split(cells, [len(candidate_rows)])
    best_odds = np.zeros(len(cells))
    np.maximum.at(best_odds, right_cells, right["odds"][band][candidate_rows])
    sort_keys = right_cells * _CELL_KEY_STRIDE + right["day"][candidate_rows]
    order = np.argsort(sort_keys)
    return candidate_rows[order], sort_keys[order], left_cells, best_odds[left_cells]


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _compute_due_days(
    day: np.ndarray, cadence_idx: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """NumPy equivalent of :func:`add_cadence_steps`, for days since the Unix epoch."""
    months, days = (
        np.array([(cadence.months, cadence.days) for cadence in CADENCES])[
            cadence_idx
        ].T
        * steps
    )
    month = day.astype("datetime64[D]").astype("datetime64[M]").astype(np.int64)
    calendar = np.arange(month.min(), (month + months).max() + 2).astype(
        "datetime64[M]"
    )
    month_starts = calendar.astype("datetime64[D]").astype(np.int64)
    month = month - month.min()
    same_day = month_starts[month + months] + day - month_starts[month]
    return np.where(
        months > 0,
        np.minimum(same_day, month_starts[month + months + 1] - 1),
        day + days,
    )


def _timing_likelihoods(max_offset: int) -> np.ndarray:
    """Return, per cadence, the likelihood of a bill 0 to ``max_offset`` days from its due date."""
    offset_days = np.arange(max_offset + 1)
    scale, days = np.array(
        [(cadence.slack_days / 3, cadence.days) for cadence in CADENCES]
    ).T[:, :, None]
    jitter_likelihood = (
        (1 - PUNCTUAL - ERRATIC) * np.exp(-offset_days / scale) * np.tanh(0.5 / scale)
    )
    return PUNCTUAL * (offset_days == 0) + jitter_likelihood + ERRATIC / days


def _max_viable_offset_days(
    timing: np.ndarray, cadence_idx: np.ndarray, odds: np.ndarray
) -> np.ndarray:
    """Return the largest day offset at which these odds can reach ``MIN_LINK_SCORE``, or -1.

    A small tolerance makes floating-point rounding err towards the larger offset.
    """
    max_offset = np.empty(len(cadence_idx), np.int64)
    for i, required_odds in enumerate(exp(MIN_LINK_SCORE - 1e-9) / timing):
        mask = cadence_idx == i
        max_offset[mask] = np.searchsorted(required_odds, odds[mask], side="right") - 1
    return max_offset
