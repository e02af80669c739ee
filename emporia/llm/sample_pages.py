"""Labelled pages in common layouts, to train the main-text extractor on.

Pages are put together from sections as web sites use them. Their words are
made up; only markup, class names, lengths and punctuation matter.
"""

from __future__ import annotations

import random

#: Ways to wrap the main text.
MAIN = (
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="content">{}</div>',
    '<div id="main-content">{}</div>', '<div class="post-body">{}</div>', '<div class="entry">{}</div>', '<section class="story">{}</section>',
    '<article class="post">{}</article>', '<div class="article-text">{}</div>', "<div>{}</div>",
)
#: Sections around the main text: wrapper, and what stands in it.
AROUND = {
    "before": [
        ("<nav>{}</nav>", "links"), ('<div class="menu">{}</div>', "links"), ("<header>{}</header>", "short"), ('<div class="header">{}</div>', "short"),
        ('<div class="navbar">{}</div>', "links"), ('<div class="breadcrumbs">{}</div>', "links"), ('<div class="cookie-notice">{}</div>', "prose"),
        ('<div class="notice">{}</div>', "prose"), ('<div class="banner">{}</div>', "short"), ('<div class="ad">{}</div>', "prose"),
        ('<div class="advert">{}</div>', "prose"), ('<div id="consent">{}</div>', "prose"), ('<form class="search">{}</form>', "short"),
    ],
    "within": [
        ('<div class="ad">{}</div>', "prose"), ('<div class="promo">{}</div>', "prose"), ('<aside>{}</aside>', "prose"), ('<div class="share">{}</div>', "links"),
        ('<form>{}</form>', "short"), ('<div class="newsletter">{}</div>', "prose"), ('<nav class="toc">{}</nav>', "links"),
    ],
    "after": [
        ("<aside>{}</aside>", "prose"), ('<div class="sidebar">{}</div>', "prose"), ('<div class="related">{}</div>', "links"),
        ('<div class="comments">{}</div>', "comments"), ('<section id="comments">{}</section>', "comments"), ('<div class="comment-list">{}</div>', "comments"),
        ("<footer>{}</footer>", "short"), ('<div class="footer">{}</div>', "short"), ('<div class="sponsored">{}</div>', "prose"),
        ('<form class="subscribe">{}</form>', "short"), ('<div class="widget">{}</div>', "links"), ('<div class="disqus responses">{}</div>', "comments"),
        ('<div class="popup modal">{}</div>', "prose"), ('<div class="copyright legal">{}</div>', "short"),
    ],
}
#: Marks blocks of the main text.
MARK = "⁣"


def labelled_pages(count: int = 400, seed: int = 0) -> list[str]:
    """Pages whose main-text blocks begin with ``MARK``."""
    chance = random.Random(seed)

    def words(low: int, high: int) -> str:
        text = " ".join("".join(chance.choices("abcdefghilmnoprstu", k=chance.randint(2, 9))) for _ in range(chance.randint(low, high)))
        return text.capitalize() + chance.choice((".", ".", ".", "", "!", ","))

    def filling(kind: str) -> str:
        if kind == "links":
            return "<ul>" + "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(chance.randint(2, 8))) + "</ul>"
        if kind == "short":
            return chance.choice(("{}", "<p>{}</p>", "<span>{}</span>")).format(chance.choice(("&copy; ", "", "")) + words(1, 12))
        if kind == "comments":
            return "".join(f'<div class="{chance.choice(("comment", "reply"))}"><p>{words(3, 60)}</p></div>' for _ in range(chance.randint(1, 6)))
        return chance.choice(("{}", "<p>{}</p>", "<h3>{}</h3>")).format(words(3, 40))

    def around(place: str, most: int) -> list[str]:
        return [wrapper.format(filling(kind)) for wrapper, kind in chance.sample(AROUND[place], chance.randint(0, most))]

    def main_block() -> str:
        tag = chance.choices(("p", "li", "h2", "blockquote", "td", "pre"), (20, 2, 2, 1, 1, 1))[0]
        shown = MARK + words(1, chance.choice((8, 60, 300)))
        return {"li": f"<ul><li>{shown}</li></ul>", "td": f"<table><tr><td>{shown}</td></tr></table>"}.get(tag, f"<{tag}>{shown}</{tag}>")

    pages = []
    for _ in range(count):
        main = [f"<h1>{MARK}{words(2, 12)}</h1>"] * chance.randint(0, 1) + [main_block() for _ in range(chance.randint(1, 12))]
        for section in around("within", 2):
            main.insert(chance.randint(1, len(main)), section)
        pages.append("<html><body>" + "".join(around("before", 4)) + chance.choice(MAIN).format("".join(main)) + "".join(around("after", 5)) + "</body></html>")
    return pages
