"""Random synthetic web pages. Each word's prefix marks it as article text or boilerplate."""

import re
from random import Random

ARTICLE_WORD_PATTERN = re.compile(r"story\d+")


class PageBuilder:
    """Builds pages in a given markup style: ``tags``, ``names``, ``numbers`` or ``nothing``."""

    def __init__(self, seed: int, markup_style: str):
        self.random = Random(seed)
        self.marks = markup_style

    def page(self) -> str:
        notice = self.box(
            "div", "cookie-notice", f"<p>{self.words(15, 45)}</p><button>OK</button>"
        )
        masthead = f'<a href="/">{self.words(1, 2)}</a><p>{self.words(3, 7)}</p>'
        header = self.box(
            "header", "header", masthead + self.box("nav", "menu", self.links(7))
        )
        about = f"<h3>{self.words(1, 2)}</h3><p>{self.words(15, 50)}</p>{self.links(6)}"
        sidebar = self.maybe(self.box("aside", "sidebar", about))
        footer = self.box(
            "footer", "footer", f"{self.links(4)}<p>{self.words(5, 30)}</p>"
        )
        layout = self.random.choice(
            ["{}{}", "<div>{}{}</div>", "<div><div>{}</div>{}</div>"]
        )
        content = layout.format(self.article() + self.maybe(self.comments()), sidebar)
        return (
            f"<html><body>{self.maybe(notice)}{header}{content}{footer}</body></html>"
        )

    def article(self) -> str:
        blocks = [
            f"<h1>{self.words(3, 9, 'story')}</h1>",
            f"<p>{self.words(30, 90, 'story')}</p>",
        ]
        for _ in range(self.random.choice([0, 1, 3, 7, 19])):
            ad_html = (
                f'<span>ad</span><a href="/"><img></a> <span>{self.words(3, 8)}</span>'
            )
            optional_blocks = [
                f"<h2>{self.words(2, 6, 'story')}</h2>",
                f"<ul><li>{self.words(2, 12, 'story')}<li>{self.words(2, 12, 'story')}</ul>",
                f"<blockquote>{self.paragraph()}</blockquote>",
                self.box("aside", "ad", ad_html),
            ]
            blocks += [self.random.choice(optional_blocks + [""] * 8), self.paragraph()]
        return self.box("article", "post", "".join(blocks))

    def paragraph(self) -> str:
        words = self.words(
            *self.random.choice([(3, 10), (15, 40), (40, 120)]), "story"
        ).split()
        styles = ["{}"] * 40 + ["<b>{}</b>", '<a href="/">{}</a>']
        return f"<p>{' '.join(self.random.choice(styles).format(word) for word in words)}</p>"

    def comments(self) -> str:
        author = self.random.choice(['<a href="/">{}</a>', "<b>{}</b>"])
        posts = []
        for _ in range(self.random.choice([2, 5, 15])):
            byline = f"<div>{author.format(self.words(1, 2))} <span>{self.words(2, 2)}</span></div>"
            posts.append(
                self.box("div", "comment", f"{byline}<p>{self.words(5, 60)}</p>")
            )
        return self.box(
            "div", "comments", f"<h3>{self.words(1, 2)}</h3>{''.join(posts)}"
        )

    def box(self, tag: str, class_name: str, inner_html: str) -> str:
        if self.marks == "tags" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        class_name = (
            f"c{self.random.randrange(9999)}" if self.marks == "numbers" else class_name
        )
        attributes = "" if self.marks == "nothing" else f' class="{class_name}"'
        return f"<div{attributes}>{inner_html}</div>"

    def links(self, count: int) -> str:
        items = (f'<li><a href="/">{self.words(1, 6)}</a></li>' for _ in range(count))
        return f"<ul>{''.join(items)}</ul>"

    def words(self, min_words: int, max_words: int, prefix: str = "other") -> str:
        count = self.random.randint(min_words, max_words)
        return " ".join(f"{prefix}{self.random.randrange(10)}" for _ in range(count))

    def maybe(self, html: str) -> str:
        return self.random.choice([html, ""])
