"""The built-in training set of the main-text extractor: labelled pages in many layouts.

Pages are composed by rule from the parts that web pages are made of. Each part
knows which of its blocks belong to the main text, so every block has its label.
The words are meaningless; layout and text shape carry the lesson.
"""

from __future__ import annotations

import random

MAIN_HOLDERS = (
    ("<article>", "</article>"), ("<article>", "</article>"), ("<main><article>", "</article></main>"), ("<main>", "</main>"),
    ('<div class="post-content">', "</div>"), ('<div id="content"><div class="entry">', "</div></div>"),
    ('<section class="story-body">', "</section>"), ('<div class="article-text">', "</div>"), ("<div>", "</div>"),
)
SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi zo an er is on".split()


class PageWriter:
    """Writes one page part by part, keeping the label of each block (1: main text)."""

    def __init__(self, rng: random.Random):
        self.rng = rng
        self.html: list[str] = []
        self.labels: list[int] = []

    def words(self, low: int, high: int) -> str:
        return " ".join("".join(self.rng.choices(SYLLABLES, k=self.rng.randint(1, 4)))
                        for _ in range(self.rng.randint(low, high)))

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(4, 18).capitalize() + self.rng.choice("...?!") for _ in range(self.rng.randint(low, high)))

    def block(self, tag: str, text: str, label: int, link: bool = False) -> None:
        inner = f'<a href="/{self.words(1, 1)}">{text}</a>' if link else text
        self.html.append(f"<{tag}>{inner}</{tag.split()[0]}>")
        self.labels.append(label)

    def wrap(self, start: str, parts, end: str) -> None:
        self.html.append(start)
        for part in parts:
            part()
        self.html.append(end)

    def menu(self) -> None:
        holder = self.rng.choice(("nav", 'div class="menu"', 'div id="navigation"', 'div class="breadcrumb"'))
        items = [lambda: self.block("li", self.words(1, 3), 0, link=True)] * self.rng.randint(2, 9)
        self.wrap(f"<{holder}><ul>", items, f"</ul></{holder.split()[0]}>")

    def header(self) -> None:
        holder = self.rng.choice(("header", 'div class="site-header"', 'div id="masthead"'))
        self.wrap(f"<{holder}>", [lambda: self.block(self.rng.choice(("h1", "div", "p")), self.words(1, 6), 0)],
                  f"</{holder.split()[0]}>")

    def notice(self) -> None:
        name = self.rng.choice(("cookie-notice", "consent", "alert", "newsletter", "notice", "modal popup"))
        self.wrap(f'<div class="{name}">', [lambda: self.block("p", self.sentences(1, 3), 0)], "</div>")

    def advert(self) -> None:
        name = self.rng.choice(("ad", "ads", "advert", "sponsored", "promo", "banner"))
        text = self.sentences(1, 3)
        if self.rng.random() < 0.5:
            self.block(f'div class="{name}"', text, 0)
        else:
            self.wrap(f'<div class="{name}">', [lambda: self.block("p", text, 0)], "</div>")

    def sidebar(self) -> None:
        holder = self.rng.choice(("aside", 'div class="sidebar"', 'div class="related"', 'div class="widget"'))
        heading = self.rng.choice(("h2", "h3", "h4", "div", "p"))
        if self.rng.random() < 0.3:
            self.block(holder, self.words(1, 6), 0)
            return
        parts = [lambda: self.block(heading, self.words(1, 4), 0), lambda: self.block("p", self.sentences(1, 4), 0),
                 *[lambda: self.block("li", self.words(2, 8), 0, link=True)] * self.rng.randint(0, 5)]
        self.wrap(f"<{holder}>", parts, f"</{holder.split()[0]}>")

    def form(self) -> None:
        parts = [lambda: self.block("label", self.words(1, 4), 0), lambda: self.block("p", self.sentences(1, 2), 0),
                 lambda: self.block("button", self.words(1, 2), 0)]
        self.wrap("<form>", parts[:self.rng.randint(1, 3)], "</form>")

    def comments(self) -> None:
        holder = self.rng.choice(('div class="comments"', 'section id="comments"', 'ol class="comment-list"', 'div id="discussion"'))
        heading = self.rng.choice(("h2", "h3", "h4", "div", "p"))
        inner = self.rng.choice(("p", 'div class="comment"', "li", "article"))
        self.wrap(f"<{holder}>", [lambda: self.block(heading, self.words(1, 3), 0),
                                  *[lambda: self.block(inner, self.sentences(1, 5), 0)] * self.rng.randint(1, 5)],
                  f"</{holder.split()[0]}>")

    def footer(self) -> None:
        holder = self.rng.choice(("footer", 'div class="footer"', 'div id="site-footer"'))
        text = self.rng.choice(("&copy; ", "")) + self.rng.choice((self.words(2, 8), self.sentences(1, 2)))
        if self.rng.random() < 0.5:
            self.block(holder, text, 0)
        else:
            self.wrap(f"<{holder}>", [lambda: self.block("p", text, 0)], f"</{holder.split()[0]}>")

    def story(self) -> None:
        start, end = self.rng.choice(MAIN_HOLDERS)
        self.html.append(start)
        if self.rng.random() < 0.8:
            self.block(self.rng.choice(("h1", "h1", "h2")), self.words(2, 12), 1)
        for _ in range(self.rng.randint(1, 12)):
            kind = self.rng.random()
            if kind < 0.6:
                text = self.rng.choice((self.words(1, 9), self.words(1, 4) + ".", self.sentences(1, 9), self.sentences(1, 9)))
                self.block(self.rng.choice(("p", "p", "p", "p", "div")), text, 1)
            elif kind < 0.7:
                self.block("h2", self.words(1, 7), 1)
            elif kind < 0.76:
                self.wrap("<ul>", [lambda: self.block("li", self.words(2, 14), 1)] * self.rng.randint(1, 4), "</ul>")
            elif kind < 0.8:
                self.block("blockquote", self.sentences(1, 3), 1)
            else:
                self.rng.choice((self.advert, self.sidebar, self.form, self.notice))()
        if self.rng.random() < 0.2:
            self.comments()
        self.html.append(end)


def labelled_pages(count: int = 300, seed: int = 1) -> list[tuple[str, list[int]]]:
    """(html, label of each leaf block) of ``count`` pages; the same for the same seed."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        page = PageWriter(rng)
        before = rng.sample((page.menu, page.header, page.notice, page.advert, page.sidebar, page.form), rng.randint(0, 4))
        after = rng.sample((page.comments, page.sidebar, page.advert, page.form, page.notice, page.footer, page.menu),
                           rng.randint(0, 4))
        for part in (*before, page.story, *after):
            part()
        pages.append((f"<html><body>{''.join(page.html)}</body></html>", page.labels))
    return pages
