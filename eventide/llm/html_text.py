"""Main text of web pages, by boosted trees over the nodes of the page.

Every element and every block of text is a node with features: how much text
and how many links lie below it, the words in its attributes, its depth and its
siblings. The trees give each node the odds of leading to main text. Decoding
then picks the most likely set of nodes in which no kept node lies below a
dropped one.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.llm.boosted_trees import BoostedTrees
from eventide.llm.page_layouts import CLOSE, OPEN, made_up_page

# Content that never is text of the page.
HIDDEN = frozenset("head title script style noscript template button select textarea svg iframe object canvas".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img br input meta link source track embed col area base "
                   "param".split())
VOID = frozenset("img br input meta link source track embed col area base param wbr hr".split())
# An element that ends when one of the listed ones begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
# Elements that end an unclosed one around them, since it can't hold them: all but the
# listed ones for a head or select, the listed ones for a button.
HOLDS = {"head": frozenset("title style script noscript template object".split()) | VOID,
         "select": frozenset("option optgroup hr".split()) | INLINE}
BUTTON_ENDS = frozenset("button form p h1 h2 h3 h4 h5 h6 ul ol dl li dt dd table tr td th article section main nav aside "
                        "header footer blockquote pre".split())
TEXT = "#text"
# Log-odds added to every node: losing a paragraph is worse than keeping a line too many.
LENIENCE = 1.0


class Page(HTMLParser):
    """Elements and text blocks of a page in order. Inline elements belong to
    the text around them; unclosed elements, hidden ones too, end with their parent."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tag, self.names, self.parent, self.text, self.linked = ["#page"], [()], [-1], [""], [0]
        self.open, self.pieces, self.links, self.in_link, self.hidden = [0], [], 0, False, []
        self.feed(html)
        self.close()
        self._end_block()

    def _add(self, tag: str, names: tuple, text: str = "", linked: int = 0) -> int:
        self.tag.append(tag)
        self.names.append(names)
        self.parent.append(self.open[-1])
        self.text.append(text)
        self.linked.append(linked)
        return len(self.tag) - 1

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self._add(TEXT, (), text, self.links)
        self.pieces, self.links = [], 0

    def updatepos(self, i, j):
        return j  # line numbers aren't needed

    def parse_marked_section(self, i, report=1):
        """``<![...`` is a comment up to the next ``>`` or the end, as browsers read it."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_starttag(self, tag, attrs):
        if self.hidden:
            top = self.hidden[-1]
            if tag in BUTTON_ENDS if top == "button" else top in HOLDS and tag not in HOLDS[top]:
                self.hidden.pop()
        if self.hidden:
            if tag not in INLINE and tag not in VOID and self.hidden[-1] != "select":
                self.hidden.append(tag)
            return
        if tag in HIDDEN:
            self.hidden.append(tag)
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.pieces.append(" ")
        elif tag not in INLINE:
            self._end_block()
            self.in_link = False
            top = self.tag[self.open[-1]]
            while top == "p" or tag in ENDED_BY.get(top, ()):
                self.open.pop()
                top = self.tag[self.open[-1]]
            names = tuple(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(
                v for k, v in attrs if v and k in ("class", "id", "role"))).lower())) if attrs else ()
            node = self._add(tag, names)
            if tag not in VOID:
                self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        if tag not in HIDDEN and "svg" not in self.hidden:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in self.hidden:
            while self.hidden.pop() != tag:
                pass
            return
        if self.hidden and tag not in INLINE and any(self.tag[n] == tag for n in self.open):
            self.hidden.clear()  # the parent ends
        if self.hidden:
            return
        if tag == "a":
            self.in_link = False
        elif tag not in INLINE:
            self._end_block()
            for depth in range(len(self.open) - 1, 0, -1):
                if self.tag[self.open[depth]] == tag:
                    del self.open[depth:]
                    break

    def handle_data(self, data):
        if not self.hidden:
            self.pieces.append(data)
            if self.in_link:
                self.links += len(data)


class MainTextModel:
    """Odds of names from the training pages, and trees over node features."""

    def features(self, page: Page) -> np.ndarray:
        n, parent = len(page.tag), page.parent
        chars, linked, blocks, nodes = [len(t) for t in page.text], list(page.linked), [int(t == TEXT) for t in page.tag], [1] * n
        children = defaultdict(int)
        for i in range(n - 1, 0, -1):
            p = parent[i]
            chars[p] += chars[i]
            linked[p] += linked[i]
            blocks[p] += blocks[i]
            nodes[p] += nodes[i]
            children[p] += 1
        rows, depth, above, lowest, seen, before = [], [0] * n, [0.0] * n, [0.0] * n, defaultdict(int), 0
        for i in range(n):
            p = parent[i]
            tag_odds = self.odds.get(page.tag[i], 0.0)
            names = [self.odds[w] for w in page.names[i] if w in self.odds]
            name_odds = max(names, key=abs) if names else 0.0
            if p >= 0:
                depth[i] = depth[p] + 1
                above[i] = above[p] + name_odds + tag_odds
                lowest[i] = min(lowest[p], name_odds, tag_odds)
            text = page.text[i]
            rows.append((tag_odds, name_odds, above[i], lowest[i], self.odds.get(page.tag[p], 0.0) if p >= 0 else 0.0,
                         depth[i], chars[i], linked[i] / (chars[i] + 1), chars[i] / nodes[i], blocks[i],
                         chars[i] / (chars[0] + 1), chars[i] / (chars[p] + 1), linked[p] / (chars[p] + 1), before / (chars[0] + 1),
                         seen[p], children[p], children[i], text.count(",") + text.count("."), page.tag[i] == TEXT))
            seen[p] += 1
            before += len(text)
        return np.array(rows, np.float64)

    def fit(self, pages: int = 600, seed: int = 11) -> MainTextModel:
        rng = random.Random(seed)
        parsed = [Page(made_up_page(rng)) for _ in range(pages)]
        labels, counts = [], defaultdict(lambda: [1.0, 1.0])
        for page in parsed:
            main = [OPEN in t for t in page.text]
            page.text = [t.replace(OPEN, "").replace(CLOSE, "") for t in page.text]
            for i in range(len(main) - 1, 0, -1):
                main[page.parent[i]] |= main[i]
            for tag, names, yes in zip(page.tag, page.names, main):
                for name in {tag, *names}:
                    counts[name][yes] += 1
            labels.append(main)
        self.odds = {w: float(np.log(yes / no)) for w, (no, yes) in counts.items() if yes + no >= 12}
        self.trees = BoostedTrees().fit(np.concatenate([self.features(p) for p in parsed]), np.concatenate(labels).astype(float))
        return self

    @staticmethod
    def decode(page: Page, log_odds: np.ndarray) -> str:
        """Texts of the likeliest choice. A node's gain is its own log-odds plus
        what its children can add; dropping it drops all below and gains 0."""
        gain = (log_odds + LENIENCE).tolist()
        for i in range(len(gain) - 1, 0, -1):
            if gain[i] > 0:
                gain[page.parent[i]] += gain[i]
        kept, out = [gain[0] > 0], []
        for i in range(1, len(gain)):
            kept.append(kept[page.parent[i]] and gain[i] > 0)
            if kept[i] and page.text[i]:
                out.append(page.text[i])
        return "\n".join(out)

    def extract(self, pages: list[str | None]) -> list[str]:
        out = []
        for at in range(0, len(pages), 128):
            parsed = [Page(html or "") for html in pages[at:at + 128]]
            features = [self.features(p) for p in parsed]
            odds = np.split(self.trees.log_odds(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
            out += [self.decode(p, o) for p, o in zip(parsed, odds)]
        return out


def main_text(model: MainTextModel, html: str | Column = "html") -> Column:
    """Column with the main text of each page: its blocks in page order, one per
    line, white space within a block reduced to single spaces. Menus, headers,
    footers, sidebars, notices, adverts, form controls, scripts and comments are
    left out. A null or empty page, or one without main text, gives an empty string."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series(model.extract(pages.tolist()), dtype=object)

    return extract(html)
