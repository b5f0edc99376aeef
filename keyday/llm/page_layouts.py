"""Labelled pages to train the main-text model: common page layouts filled with made-up words.

Each page mixes an article with the parts around it that real sites have. Names of classes and tags
are drawn anew for each page, so that no single one decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

ARTICLE = ("article", "main", 'div class="content"', 'div id="content"', 'div class="post-body"', 'div class="entry-content"',
           'section class="story"', 'div class="article-text"', 'div role="main"', "div")
MENUS = ("nav", 'div class="menu"', 'ul class="navigation"', 'div id="nav"', 'div class="breadcrumbs"', "header")
SIDES = ("aside", 'div class="sidebar"', 'div id="sidebar"', 'div class="widget related"', 'section class="related"')
ADVERTS = ('div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="banner sponsored"', 'aside class="promo"',
           'div class="advertisement"')
NOTICES = ('div class="cookie-notice"', 'div id="consent"', 'div class="notice"', 'div role="alert"', 'div class="newsletter"')
COMMENTS = ('div id="comments"', 'section class="comments"', 'div class="comment-list"', 'ol class="commentlist"',
            'div class="comment"', 'div class="replies"', 'div id="disqus_thread"', 'div class="reader-comments"',
            'section id="respond"', 'div class="discussion"', 'div class="user-reviews"')
FOOTERS = ("footer", 'div class="footer"', 'div id="footer"', 'div class="copyright"')
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def labelled_pages(n: int, seed: int = 7) -> Iterator[tuple[str, set[str]]]:
    """``n`` pages, each with the texts of its article blocks."""
    draw = Random(seed)

    def words(low: int, high: int, stop: str = ".") -> str:
        text = " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(draw.randint(low, high)))
        return text.capitalize() + stop

    def inside(opening: str, *parts: str) -> str:
        return f"<{opening}>{''.join(parts)}</{opening.split(' ', 1)[0]}>"

    def links(tag: str = "li") -> str:
        return "".join(inside(tag, f'<a href="/{i}">{words(1, 3, draw.choice((".", "")))}</a>') for i in range(draw.randint(2, 7)))

    def paragraphs(low: int, high: int) -> str:
        return "".join(inside("p", words(1, draw.choice((4, 20, 90)))) for _ in range(draw.randint(low, high)))

    for _ in range(n):
        main: set[str] = set()

        def article() -> Iterator[str]:
            heading = words(2, 10, draw.choice((".", "")))
            main.add(heading)
            title = inside(draw.choice(("h1", "h1", "h2")), heading)
            yield inside("header", title) if draw.random() < 0.15 else title
            for _ in range(draw.randint(1, 9)):
                text = words(1, draw.choice((3, 15, 90)), draw.choice((".", ".", ".", "")))
                main.add(text)
                yield inside(draw.choice(("p", "p", "p", "p", "p", "li", "blockquote", "h3", "div", "td", "pre")), text)
                if draw.random() < 0.08:
                    yield inside(draw.choice(ADVERTS), words(2, 14))
            if draw.random() < 0.1:
                yield inside(draw.choice(('div class="share"', 'div class="social"', 'div class="tags"')), links("span"))
            if draw.random() < 0.25:
                yield inside(draw.choice(COMMENTS), paragraphs(1, 5))

        around = [inside(draw.choice(MENUS), links()), inside(draw.choice(ADVERTS), words(2, 20)),
                  inside(draw.choice(NOTICES), paragraphs(1, 2)), inside("form", inside("label", words(1, 4, "")), inside("p", words(2, 9)),
                                                                        inside("button", words(1, 2, "")))]
        after = [inside(draw.choice(COMMENTS), paragraphs(1, 6)), inside(draw.choice(SIDES), inside("h3", words(1, 4, "")), links()),
                 inside(draw.choice(SIDES), paragraphs(1, 3)), inside(draw.choice(ADVERTS), paragraphs(1, 2)),
                 inside("form", inside("p", words(2, 9)))]
        before = [part for part in around if draw.random() < 0.5]
        below = [part for part in after if draw.random() < 0.4]
        foot = inside(draw.choice(FOOTERS), draw.choice(("© ", "")) + words(2, 16)) if draw.random() < 0.8 else ""
        yield f"<html><body>{''.join(before)}{inside(draw.choice(ARTICLE), *article())}{''.join(below)}{foot}</body></html>", main
