"""Parse an HTML page into lines of text with the standard library's event-based parser."""

import re
from collections import Counter
from contextlib import suppress
from dataclasses import dataclass
from html.parser import HTMLParser

from billsentry.llm.html_names import BOILERPLATE_WORDS, role_of

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that begin and end a line.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
# Elements that can contain a whole article, rather than a single paragraph, list or quotation.
CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is not rendered as prose.
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
# Elements and ARIA roles that explicitly mark boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Used to truncate numeric character references: int() rejects strings with thousands of digits,
# and eight digits already exceed the Unicode range.
_LONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the line indices from ``first`` to ``stop`` (exclusive)."""

    tag: str
    parent: "Element | None"
    first: int
    stop: int = 0
    classes: str | None = None
    furniture: bool = False
    unseen: bool = False
    in_link: bool = False
    block: "Element | None" = None

    @property
    def lines(self) -> range:
        return range(self.first, self.stop)


@dataclass(frozen=True, slots=True)
class Line:
    """The text between two block boundaries, with the count of start tags since the previous line.

    Inline boilerplate, such as a share button, counts as a link.
    """

    text: str
    tags: int
    link_chars: int
    only_links: bool
    block: Element


def parse_html_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its elements in pre-order (parents before children).

    Malformed HTML is accepted: elements may be left unclosed, and unmatched end tags are ignored.
    """
    parser = _LineParser()
    parser.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._current = Element("", None, 0)
        self._current.block = self._current
        self.elements = [self._current]
        self.lines: list[Line] = []
        self._open = Counter()
        self._parts: list[str] = []
        self._tags = self._link_chars = 0
        self._has_own_words = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            while (
                tag in _IMPLICITLY_CLOSED_BY.get(self._current.block.tag, ())
                and self._ends_implicitly()
            ):
                self.handle_endtag(self._current.block.tag)
            self._end_line()
        self._tags += 1
        if tag in VOID_TAGS:
            return
        parent, attr_map = self._current, dict(attrs)
        element = Element(tag, parent, len(self.lines), classes=attr_map.get("class"))
        element.furniture = self._is_furniture(tag, attr_map)
        element.block = element if tag in BLOCK_TAGS else parent.block
        is_link = (tag == "a" and "href" in attr_map) or (
            element.furniture and tag not in BLOCK_TAGS
        )
        element.in_link = parent.in_link or is_link
        element.unseen = (
            parent.unseen
            or tag in INVISIBLE_TAGS
            or (bool(attr_map) and tag not in ("html", "body") and _is_hidden(attr_map))
        )
        self.elements.append(element)
        self._open[tag] += 1
        self._current = element

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        if self._open[tag]:
            while self._close_current() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._parts.append(data)
            if self._current.in_link:
                self._link_chars += len(data.strip())
            elif not self._has_own_words:
                self._has_own_words = any(map(str.isalpha, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse an unknown ``<![...]>`` as a comment, as browsers do, instead of raising."""
        with suppress(AssertionError):
            return super().parse_marked_section(i, report)
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._current:
            self._close_current()

    def _ends_implicitly(self) -> bool:
        """Return whether the current block can be closed implicitly.

        A block inside an invisible element, such as a button, does not close the outer paragraph.
        """
        return self._current.unseen == self._current.block.unseen

    def _close_current(self) -> str:
        element = self._current
        if element.block is element:
            self._end_line()
        element.stop = len(self.lines)
        self._open[element.tag] -= 1
        self._current = element.parent
        return element.tag

    def _end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_chars = min(self._link_chars, len(text))
                block = self._current.block
                only_links = link_chars > 0 and not self._has_own_words
                self.lines.append(
                    Line(text, max(1, self._tags), link_chars, only_links, block)
                )
                self._tags = 0
            self._parts, self._link_chars, self._has_own_words = [], 0, False

    def _is_furniture(self, tag: str, attrs: dict[str, str | None]) -> bool:
        # Classes and ids on headings and highlighted code describe their subject, not their role.
        use_names = (
            attrs
            and tag not in HEADING_TAGS
            and not (self._open["pre"] or self._open["code"])
        )
        names = (
            f"{attrs.get('class') or ''} {attrs.get('id') or ''}" if use_names else ""
        )
        role_words = set(map(role_of, names.split()))
        # An article header contains the headline, whereas a page header is boilerplate.
        in_article = self._open["article"] or self._open["main"]
        return (
            tag in BOILERPLATE_TAGS
            or attrs.get("role") in BOILERPLATE_ROLES
            or not role_words.isdisjoint(BOILERPLATE_WORDS)
            or (not in_article and "header" in {tag, *role_words})
        )


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    )
