"""Made-up web pages with known main text, to train the text extractor on.

Pages combine the parts that sites commonly have, under the names that authors
commonly give them. Part names are grouped by what the part is for."""

from __future__ import annotations

import random

MAIN = ("article", "content", "main", "post", "entry", "story", "body", "text", "blog", "news", "page", "single")
BOILERPLATE = {
    "nav": ("nav", "menu", "navbar", "navigation", "breadcrumb", "breadcrumbs", "toc", "pagination", "tabs"),
    "header": ("header", "masthead", "topbar", "banner", "site", "logo", "branding"),
    "footer": ("footer", "copyright", "legal", "colophon", "bottom", "imprint"),
    "aside": ("sidebar", "aside", "widget", "related", "recommended", "popular", "trending", "tags", "categories", "author", "bio"),
    "notice": ("cookie", "consent", "notice", "alert", "gdpr", "popup", "modal", "subscribe", "newsletter", "paywall", "disclaimer"),
    "advert": ("ad", "ads", "advert", "advertisement", "sponsored", "sponsor", "promo", "promotion", "adsense"),
    "comments": ("comments", "comment", "discussion", "replies", "reply", "respond", "disqus", "thread", "feedback"),
    "share": ("share", "social", "sharing", "follow", "buttons", "toolbar"),
}
TAGS = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside"}
OPEN, CLOSE = "\x01", "\x02"  # surround main text in the made-up pages


def _words(rng: random.Random, low: int, high: int) -> str:
    out = ["".join(rng.choice("aeinorst" "lmdu") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
    marks = [w + rng.choice(("", "", "", "", "", ",", ".")) for w in out]
    return " ".join(marks).capitalize() + rng.choice((".", ".", "", "!"))


def _attributes(rng: random.Random, names: tuple) -> str:
    chosen = rng.choice(names) + rng.choice(("", "", "-" + rng.choice(("wrap", "box", "inner", "area", "list", "1"))))
    return rng.choice((f' class="{chosen}"', f' id="{chosen}"', f' class="{chosen} {rng.choice(("row", "col", "left", "wide"))}"', ""))


def _links(rng: random.Random) -> str:
    items = [f'<li><a href="/{i}">{_words(rng, 1, 4)}</a>' + rng.choice(("</li>", "")) for i in range(rng.randint(2, 9))]
    return "<ul>" + "".join(items) + "</ul>"


def _boilerplate(rng: random.Random, kind: str) -> str:
    tag = TAGS.get(kind, "div") if rng.random() < 0.7 else rng.choice(("div", "section", "div"))
    attributes = _attributes(rng, BOILERPLATE[kind])
    if tag == "div" and not attributes:
        attributes = f' class="{rng.choice(BOILERPLATE[kind])}"'
    if kind == "comments":
        body = f"<h3>{_words(rng, 1, 3)}</h3>" + "".join(
            f'<{t}{_attributes(rng, BOILERPLATE[kind])}><p>{_words(rng, 4, 60)}</p></{t}>'
            for t in rng.choices(("div", "li", "article"), k=rng.randint(1, 7)))
    elif kind in ("nav", "share") or rng.random() < 0.3:
        body = _links(rng)
    else:
        body = rng.choice(("", f"<h4>{_words(rng, 1, 4)}</h4>")) + rng.choice(
            (_words(rng, 2, 40), f"<p>{_words(rng, 3, 45)}</p>", f"<p>{_words(rng, 3, 20)} <a href='/x'>{_words(rng, 1, 3)}</a></p>" + _links(rng)))
    if rng.random() < 0.1:
        body = f'<form action="/send"><label>{_words(rng, 1, 3)}</label><input name="q">{body}<button>{_words(rng, 1, 2)}</button></form>'
    return f"<{tag}{attributes}>{body}</{tag}>"


def _main(rng: random.Random) -> str:
    def text(low, high):
        return OPEN + _words(rng, low, high) + CLOSE

    parts = [f"<h1>{text(2, 14)}</h1>"] if rng.random() < 0.85 else []
    for _ in range(rng.choice((1, 2, 3, 5, 8, 12, 20))):
        parts.append(rng.choice((
            f"<p>{text(1, 120)}</p>", f"<p>{text(1, 120)}</p>", f"<p>{text(1, 60)}</p>", f"<p>{text(1, 8)}</p>", f"<p><b>{text(1, 90)}<br>", f"<p>{text(5, 60)}",
            f"<h2>{text(1, 7)}</h2>", f"<ul><li>{text(2, 20)}</li><li>{text(1, 20)}</li></ul>",
            f"<blockquote><p>{text(5, 50)}</p></blockquote>", f"<p>{text(2, 9)}<a href='/y'>{text(1, 3)}</a></p>",
            f"<pre>{text(5, 40)}</pre>", f"<table><tr><td>{text(1, 6)}</td><td>{text(1, 6)}</td></tr></table>",
            f"<div>{text(8, 80)}</div>")))
        if rng.random() < 0.05:
            parts.append(_boilerplate(rng, rng.choice(("advert", "share", "aside", "notice"))))
    tag = rng.choice(("article", "article", "main", "div", "div", "section", "td"))
    attributes = _attributes(rng, MAIN)
    inner = f"<{tag}{attributes}>{''.join(parts)}</{tag}>"
    return f"<table><tr>{inner}</tr></table>" if tag == "td" else inner


def made_up_page(rng: random.Random) -> str:
    before = [_boilerplate(rng, k) for k in ("notice", "header", "nav", "advert", "aside", "share") if rng.random() < 0.45]
    after = [_boilerplate(rng, k) for k in ("share", "comments", "aside", "advert", "nav", "footer", "notice") if rng.random() < 0.45]
    page = "".join(before) + (_main(rng) if rng.random() < 0.97 else "") + "".join(after)
    for _ in range(rng.randint(0, 2)):
        page = f"<div{_attributes(rng, ('wrapper', 'container', 'page', 'site', 'layout', 'root'))}>{page}</div>"
    if rng.random() < 0.2:  # some frameworks put the whole page in one form
        page = f'<form method="post" action="/page"><input type="hidden" name="state">{page}</form>'
    return f"<html><head><title>{_words(rng, 2, 9)}</title></head><body>{page}</body></html>"
