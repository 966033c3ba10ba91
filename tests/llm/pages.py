"""Synthetic web pages with known article text, randomly assembled from common page sections."""

from __future__ import annotations

import random

from tests.llm.corpus import make_random_text

# The HTML tag and CSS class for each page section.
PAGE_SECTIONS = {
    "page": ("div", "wrapper"),
    "top": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("div", "cookie-notice"),
    "columns": ("div", "row"),
    "main": ("main", "main"),
    "article": ("article", "post"),
    "body": ("div", "entry-content"),
    "advert": ("div", "ad"),
    "side": ("aside", "sidebar"),
    "thread": ("section", "comments"),
    "comment": ("div", "comment"),
    "bottom": ("footer", "footer"),
}
MARKUP_STYLES = ("landmarks", "class names", "meaningless names", "no names")


class RandomPage:
    """A random page with `html` in one of the `MARKUP_STYLES` and its expected `article` text."""

    def __init__(self, style: str, seed: int):
        self._style = style
        self._chance = random.Random(seed)
        self._blocks = []
        self.html = f"<!DOCTYPE html><html><body>{self._page()}</body></html>"
        self.article = " ".join(self._blocks)

    def _page(self) -> str:
        title_template = self._choose(
            "<h1>{}</h1>", '<h1><a href="/">{}</a></h1>', "<p>{}</p>"
        )
        header = self._part(
            "top", title_template.format(self._words(2)) + self._maybe(self._menu())
        )
        notice = self._part("notice", f"<p>{self._sentences(2)}</p><button>OK</button>")
        about = self._maybe(f"<p>{self._sentences(2)}</p>")
        sidebar = self._part("side", f"<h3>{self._words(2)}</h3>{about}{self._links()}")
        main = self._article() + self._maybe(self._thread())
        columns = [self._choose(main, self._part("main", main)), self._maybe(sidebar)]
        self._chance.shuffle(columns)
        content = self._choose(
            "".join(columns), self._part("columns", "".join(columns))
        )
        footer = self._part(
            "bottom", f"<p>{self._sentences(1)}</p>{self._maybe(self._links())}"
        )
        html = (
            header
            + self._menu()
            + self._maybe(notice)
            + self._advert()
            + content
            + footer
        )
        return self._choose(html, self._part("page", html))

    def _article(self) -> str:
        headline = self._block(self._choose("h1", "h1", "h2"), self._words(6))
        body = self._block("p", self._sentences(4))
        for _ in range(self._chance.randint(1, 8)):
            tag = self._choose("p", "p", "p", "h2", "ul", "blockquote", "table")
            if tag == "h2":
                body += self._block("h2", self._words(3))
            elif tag == "ul":
                body += f"<ul>{''.join(self._block('li', self._words(3)) for _ in range(3))}</ul>"
            elif tag == "blockquote":
                body += (
                    f"<blockquote>{self._block('p', self._sentences(1))}</blockquote>"
                )
            elif tag == "table":
                body += f"<table><tr>{self._block('td', 'a')}{self._block('td', '1')}</tr></table>"
            body += self._block("p", self._sentences(self._chance.randint(1, 5)))
        return self._part(
            "article", headline + self._choose(body, self._part("body", body))
        )

    def _thread(self) -> str:
        comments = (
            self._part("comment", f"<b>{self._words(1)}</b><p>{self._sentences(3)}</p>")
            for _ in range(self._chance.randint(1, 10))
        )
        return self._part("thread", f"<h3>{self._words(2)}</h3>{''.join(comments)}")

    def _advert(self) -> str:
        return self._maybe(self._part("advert", self._sentences(1)))

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _links(self) -> str:
        items = (f'<li><a href="/{i}">{self._words(2)}</a></li>' for i in range(5))
        return f"<ul>{''.join(items)}</ul>"

    def _part(self, section: str, inner_html: str) -> str:
        tag, class_name = PAGE_SECTIONS[section]
        if self._style == "landmarks" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        if self._style == "meaningless names":
            class_name = f"x{list(PAGE_SECTIONS).index(section)}"
        class_attr = "" if self._style == "no names" else f' class="{class_name}"'
        return f"<div{class_attr}>{inner_html}</div>"

    def _block(self, tag: str, text: str) -> str:
        self._blocks.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _sentences(self, count: int) -> str:
        return " ".join(
            f"{self._words(5).capitalize()}, {self._words(7)}." for _ in range(count)
        )

    def _words(self, count: int) -> str:
        return make_random_text(self._chance.random(), count)

    def _maybe(self, html: str) -> str:
        return self._choose(html, "")

    def _choose(self, *options: str) -> str:
        return self._chance.choice(options)


class SplitArticlePage(RandomPage):
    """A page whose article is split into plain divs, with optional subheadings and ads in between."""

    def _article(self) -> str:
        html = self._block("h1", self._words(5))
        for _ in range(self._chance.randint(2, 5)):
            section = (
                self._block("h2", self._words(3)) if self._chance.random() < 0.5 else ""
            )
            for _ in range(self._chance.randint(1, 4)):
                section += self._block("p", self._sentences(self._chance.randint(1, 6)))
            html += f"<div>{section}</div>{self._advert()}"
        return self._part("article", html)


class PageWithComments(RandomPage):
    """A page with reader comments nested inside the article element."""

    def _article(self) -> str:
        html = self._block("h1", self._words(5))
        for _ in range(self._chance.randint(2, 8)):
            html += self._block("p", self._sentences(4))
        return self._part("article", html + self._thread())
