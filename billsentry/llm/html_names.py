"""Heuristics that infer an HTML element's role from its classes, id or heading."""

import re

# Words that identify page elements outside the main content.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Words that describe only layout or position, so the role comes from the preceding word.
LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content icons inner item"
    " items left links list outer panel posts right section slot stories text thread top unit wrap"
    " wrapper".split()
)
# Words indicating that a name describes an element's state or topic rather than its role.
QUALIFIERS = frozenset("category has no tag topic with without".split())

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def role_of(name: str) -> str | None:
    """Return the role word of a class name or id, or None if it has none or contains a qualifier.

    The role is the last non-layout word, like the head noun of an English compound. For example,
    ``related-posts`` is boilerplate, while ``related-work`` and ``has-sidebar`` are not.
    """
    words = [word.lower() for word in _WORD_PATTERN.findall(name)]
    if not QUALIFIERS.isdisjoint(words):
        return None
    return next((word for word in reversed(words) if word not in LAYOUT_WORDS), None)


def is_boilerplate_heading(heading: str) -> bool:
    """Return whether a heading is just a label such as "3 comments" or "Related articles"."""
    words = {word.lower() for word in _WORD_PATTERN.findall(heading)} - LAYOUT_WORDS
    return bool(words) and words <= {
        "advertisement",
        "comment",
        "comments",
        "related",
        "replies",
    }
