"""Boilerplate signals for the lines of a page. Each only lowers a line's text-to-tag ratio."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np

from billsentry.llm.arrays import lengths_to_offsets
from billsentry.llm.html_lines import CONTAINER_TAGS, HEADING_TAGS, Element, Line
from billsentry.llm.html_names import is_boilerplate_heading

_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
_ENTRY_TAGS = frozenset("dd dt li td th".split())
# A div with a link, placed among paragraphs, is a teaser below this many characters per tag.
_TEASER_RATIO = 20
# Minimum length of an article's opening paragraph. Bylines are shorter than this.
_PARAGRAPH_CHARS = 80


def count_boilerplate_signals(lines: list[Line], elements: list[Element]) -> np.ndarray:
    """Return the number of boilerplate signals for each line.

    A line gets one signal each for being marked as boilerplate, being a link line, lying outside
    the main article, looking like a user comment, and being inside a link-heavy container.
    """
    prose_chars = np.array(
        [len(line.text) - line.link_chars for line in lines], np.int64
    )
    link_mask = _link_line_mask(lines, elements)
    signals = (
        _element_line_mask(
            _find_marked_boilerplate(lines, elements, prose_chars), len(lines)
        ).astype(np.int64)
        + link_mask
    )
    unflagged = np.flatnonzero(signals == 0)
    headline_idx = next(
        (i for i in unflagged if lines[i].block.tag == "h1" and prose_chars[i]), 0
    )
    opening_idx = next(
        (
            i
            for i in unflagged
            if i >= headline_idx and prose_chars[i] >= _PARAGRAPH_CHARS
        ),
        None,
    )
    if opening_idx is not None:
        signals += _element_line_mask(
            _find_replies(lines, elements, opening_idx), len(lines)
        )
    signals += _outside_article_mask(
        lines,
        elements,
        prose_chars * (signals == 0),
        headline_idx if opening_idx is not None else 0,
    )
    return signals + _element_line_mask(
        _find_link_containers(lines, elements, link_mask, prose_chars * (signals == 0)),
        len(lines),
    )


def make_line_summer(line_values: np.ndarray) -> Callable[[Element], int]:
    """Return a function that sums ``line_values`` over the lines of an element."""
    prefix_sums = lengths_to_offsets(line_values).tolist()
    return lambda element: prefix_sums[element.stop] - prefix_sums[element.first]


def get_container(line: Line) -> Element:
    """Return the element that contains this line and its sibling lines."""
    return (
        line.block
        if line.block.tag in CONTAINER_TAGS
        else line.block.parent or line.block
    )


def _element_line_mask(elements: Iterable[Element], n_lines: int) -> np.ndarray:
    depth_deltas = np.zeros(n_lines + 1, np.int64)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.stop] -= 1
    return np.cumsum(depth_deltas)[:-1] > 0


def _link_line_mask(lines: list[Line], elements: list[Element]) -> np.ndarray:
    """Return a mask of the lines that mainly serve as links, such as menu entries and teasers.

    A list or table entry counts only if most of the neighbouring lines are also link-only.
    """
    blocks_with_links = {element.block for element in elements if element.in_link}
    paragraph_parents = {line.block.parent for line in lines if line.block.tag == "p"}
    count_link_only_lines = make_line_summer(
        np.array([line.only_links for line in lines], bool)
    )

    def is_link_line(line: Line) -> bool:
        block = line.block
        if block.tag in _ENTRY_TAGS:
            is_menu = any(
                2 * count_link_only_lines(element) > len(element.lines) > 1
                for element in (block, block.parent)
            )
            return line.only_links and is_menu
        is_inset = (
            block.tag == "div"
            and len(block.lines) == 1
            and block.parent in paragraph_parents
        )
        is_teaser = (
            is_inset
            and block in blocks_with_links
            and len(line.text) < _TEASER_RATIO * line.tags
        )
        return is_teaser or (line.only_links and block.tag not in _PROSE_TAGS)

    return np.fromiter(map(is_link_line, lines), bool)


def _find_marked_boilerplate(
    lines: list[Line], elements: list[Element], prose_chars: np.ndarray
) -> Iterator[Element]:
    """Yield the blocks whose markup or heading identifies them as boilerplate.

    An element with most of the text and an ``h1`` or ``main`` is treated as a page wrapper and
    skipped, however it is marked.
    """
    landmark_lines = [
        element.first for element in elements if element.tag in ("h1", "main")
    ]
    count_prose_chars = make_line_summer(prose_chars)
    count_landmarks = make_line_summer(
        np.bincount(np.array(landmark_lines, int), minlength=len(prose_chars))
    )
    for element in elements:
        if (
            element.block is element
            and element.lines
            and element.tag not in ("html", "body")
        ):
            first_line = lines[element.first]
            has_heading = (
                first_line.block.parent is element
                and first_line.block.tag in HEADING_TAGS - {"h1"}
            )
            if element.furniture or (
                has_heading and is_boilerplate_heading(first_line.text)
            ):
                if not (
                    count_landmarks(element)
                    and 2 * count_prose_chars(element) > count_prose_chars(elements[0])
                ):
                    yield element


def _find_replies(
    lines: list[Line], elements: list[Element], opening_idx: int
) -> Iterator[Element]:
    """Yield the elements after the article's opening line that look like user comments.

    By HTML convention, a nested ``article`` is a comment on the outer one. Outside the article's
    container, comments are siblings that share a tag structure and each start with a byline.
    """
    count_titles = make_line_summer(
        np.array([line.block.tag in ("h1", "h2") for line in lines])
    )
    container = get_container(lines[opening_idx])
    threads = defaultdict(list)
    article_stop = (
        opening_idx + 1 if container.tag in ("", "html", "body") else container.stop
    )
    articles = [element for element in elements if element.tag == "article"]
    main_article = next(
        (article for article in reversed(articles) if opening_idx in article.lines),
        None,
    )
    yield from (
        article
        for article in articles
        if main_article
        and opening_idx < article.first
        and article.stop <= main_article.stop
    )
    for i, element in enumerate(elements):
        is_container = element.tag in CONTAINER_TAGS or element.tag == "li"
        if is_container and element.first >= article_stop and len(element.lines) > 1:
            if _is_byline(lines[element.first]) and not count_titles(element):
                tag_signature = tuple(node.tag for node in elements[i : i + 3])
                threads[element.parent, tag_signature].append(element)
    for (parent, _), thread in threads.items():
        if len(thread) > 1:
            yield from [parent] if parent.first >= article_stop else thread


def _is_byline(line: Line) -> bool:
    is_sentence = line.text.endswith((".", "!", "?"))
    return (
        len(line.text) < _PARAGRAPH_CHARS and not is_sentence and line.block.tag != "h3"
    )


def _outside_article_mask(
    lines: list[Line],
    elements: list[Element],
    prose_chars: np.ndarray,
    headline_idx: int,
) -> np.ndarray:
    """Return a mask of the lines outside the ``article`` elements that contain a headline.

    If no such article has more than one line, fall back to the lines above the headline, unless
    they hold at least two thirds of the prose.
    """
    count_headlines = make_line_summer(
        np.array([line.block.tag == "h1" for line in lines]) & (prose_chars > 0)
    )
    articles = [
        element
        for element in elements
        if element.tag == "article" and count_headlines(element)
    ]
    if any(len(article.lines) > 1 for article in articles):
        return ~_element_line_mask(articles, len(lines))
    headline_starts_article = (
        prose_chars[:headline_idx].sum() < 2 * prose_chars[headline_idx:].sum()
    )
    return headline_starts_article & (np.arange(len(lines)) < headline_idx)


def _find_link_containers(
    lines: list[Line],
    elements: list[Element],
    link_mask: np.ndarray,
    prose_chars: np.ndarray,
) -> Iterator[Element]:
    """Yield unmarked sidebars and footers: mostly links, no headline and under half the text."""
    count_link_lines = make_line_summer(link_mask)
    count_prose_chars = make_line_summer(prose_chars)
    count_headlines = make_line_summer(
        np.array([line.block.tag == "h1" for line in lines])
    )
    for element in elements:
        if element.tag in CONTAINER_TAGS and 2 * count_link_lines(element) > len(
            element.lines
        ):
            if not count_headlines(element) and 2 * count_prose_chars(
                element
            ) < count_prose_chars(elements[0]):
                yield element
