"""Extract the main text of web pages by text-to-tag ratio (after Weninger et al., "CETR", 2010)."""

from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from billsentry.llm.arrays import Batches, rebatch_by_text_size
from billsentry.llm.documents import sanitize_text
from billsentry.llm.furniture import get_container, count_boilerplate_signals
from billsentry.llm.html_lines import CONTAINER_TAGS, Element, Line, parse_html_lines

# Cap on characters per tag. A line at this ratio is prose, so higher values add no information.
PROSE_RATIO = 120
# A line's ratio is divided by this once per boilerplate signal.
SIGNAL_DIVISOR = 25

_HEADLINE_LINES = 4
_ROOT_TAGS = ("", "html", "body")


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Return ``page_id``, ``url`` and the :func:`main_text` as ``text`` for each row of ``pages``.

    Null or empty ``html`` produces empty text. Null ids, null URLs and duplicate rows are
    preserved. If regions tie, the first is chosen as the article. Pages are never truncated.
    Other columns are ignored, and an empty input returns no rows.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            texts = [main_text(html, sigma) for html in batch["text"].to_pylist()]
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    pages = pages.select("page_id", "url", sanitize_text("html").alias("text"))
    return pages.mapInArrow(extract_batches, pages.schema.toNullable())


def main_text(html: str, sigma: float = 1.0) -> str:
    """Return the article text of a page, with blocks joined by single spaces.

    Each line is scored by its ratio of non-link characters to tags, with a penalty per boilerplate
    signal. The ratios are smoothed with a Gaussian of ``sigma`` lines and clustered into high and
    low. Low-scoring boilerplate splits the page into regions, and the region with the most text in
    high-scoring lines is the article. The selection is expanded to the enclosing element to retain
    the headline and short paragraphs. A line with more signals than most of the article is kept
    only if it scores high.
    """
    lines, elements = parse_html_lines(html)
    if not lines:
        return ""
    signals = count_boilerplate_signals(lines, elements)
    prose_chars = np.array([len(line.text) - line.link_chars for line in lines])
    ratios = (
        np.minimum(prose_chars / [line.tags for line in lines], PROSE_RATIO)
        / SIGNAL_DIVISOR**signals
    )
    if not ratios.any():
        return ""
    high_mask, content_mask = classify_content_lines(ratios, sigma)
    region_ids = np.cumsum(~high_mask & (signals > 0))
    selected = np.flatnonzero(
        content_mask
        & (region_ids == np.bincount(region_ids, prose_chars * content_mask).argmax())
    )
    keep_mask = content_mask | (
        signals <= np.bincount(signals[selected], prose_chars[selected]).argmax()
    )
    article_range = _expand_to_article(
        lines, elements, keep_mask, selected[0], selected[-1] + 1
    )
    return " ".join(lines[i].text for i in article_range if keep_mask[i])


def classify_content_lines(
    ratios: np.ndarray, sigma: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the lines that score high after smoothing and of the content lines.

    Content excludes lines that score high only because of a neighbour, and always includes the
    line with the highest ratio. Clustering uses square roots so that long paragraphs do not push
    ordinary ones into the low cluster.
    """
    smoothed = gaussian_smooth(ratios, sigma)
    high_mask = high_cluster(np.sqrt(smoothed))
    threshold = (
        smoothed[high_mask].min()
        + smoothed[~high_mask].max(initial=-smoothed[high_mask].min())
    ) / 2
    return high_mask, high_mask & (ratios >= threshold) | (ratios == ratios.max())


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve ``values`` with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def high_cluster(values: np.ndarray) -> np.ndarray:
    """Return a mask of the upper of two clusters that minimize within-cluster variance.

    A zero is appended so that a page containing only content still has a lower cluster.
    """
    sorted_values = np.sort(np.append(values, 0))
    lower_sizes = np.arange(1, len(sorted_values))
    centered_sums = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return (
        values
        >= sorted_values[
            1
            + np.argmax(
                centered_sums
                * centered_sums
                / (lower_sizes * (len(sorted_values) - lower_sizes))
            )
        ]
    )


def _expand_to_article(
    lines: list[Line],
    elements: list[Element],
    keep_mask: np.ndarray,
    start: int,
    stop: int,
) -> range:
    """Expand the line range from ``start`` to ``stop`` to cover its enclosing container."""
    enclosing = [
        element
        for element in _ancestors(lines[start].block)
        if element.tag in CONTAINER_TAGS
        and element.stop >= stop
        and len(element.lines) > 1
    ]
    container = next(
        (element for element in enclosing if element.tag == "article"),
        [*enclosing, elements[0]][0],
    )
    if container.tag in _ROOT_TAGS:
        start -= _count_sibling_lines(lines[start::-1])
        stop += _count_sibling_lines(lines[stop - 1 :])
    else:
        sections = [
            element for element in elements if _are_sibling_sections(element, container)
        ]
        start, stop = sections[0].first, sections[-1].stop
    # The headline may be a few lines above the container, separated by a byline or lead paragraph.
    headline_candidates = takewhile(
        keep_mask.item, range(start, max(-1, start - _HEADLINE_LINES), -1)
    )
    return range(
        next((i for i in headline_candidates if lines[i].block.tag == "h1"), start),
        stop,
    )


def _ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _are_sibling_sections(element: Element, other: Element) -> bool:
    """Return whether two elements are sections of one article, e.g. siblings of the same class."""
    is_matching_sibling = (element.parent, element.tag, element.classes) == (
        other.parent,
        other.tag,
        other.classes,
    )
    is_section = element.tag == "section" or (
        element.tag != "article" and bool(element.classes)
    )
    return element is other or (is_matching_sibling and is_section)


def _count_sibling_lines(lines: list[Line]) -> int:
    """Count the consecutive lines after the first that share its container."""
    return (
        len(
            list(
                takewhile(
                    lambda line: get_container(line) is get_container(lines[0]), lines
                )
            )
        )
        - 1
    )
