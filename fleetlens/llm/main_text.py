"""Main text of web pages: gradient-boosted trees over DOM nodes and a hierarchical decoding.

Every block element gets a log-odds of belonging to the article from its tag,
attribute tokens, depth, siblings and the density of its subtree.  A node can
be kept only inside a kept parent, and the best such choice for the whole page
is found from the leaves up.  The trees are trained on page layouts that
``training_pages`` composes.  Null and empty pages have an empty text.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from fleetlens.llm.rows import map_rows

_TAG_START = re.compile("</?[a-zA-Z]")
# A quote opens a value only right after the equals sign.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)*+)>""")
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names that say what a block is about or goes with, not what it is.
_ABOUT = re.compile(r"(?:category|tag|topic|has|with|without|no|is)[-_]", re.I)
_HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "select", "title", "button"}
# What these hold is no markup: it ends at the first closing tag of the same name.
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|\Z)", re.I) for tag in ("script", "style", "noscript", "iframe", "textarea", "title")}
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img input ins kbd label link mark meta q s samp small span strike strong"
              " sub sup time tt u var wbr br picture source".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_GOOD_TAGS, _BAD_TAGS = {"article", "main"}, {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
_TEXT_TAGS, _HEADINGS = {"p", "blockquote", "pre", "figcaption"}, {"h1", "h2", "h3", "h4", "h5", "h6"}
_NO_BLOCKS_INSIDE, _NOT_NESTED = _HEADINGS | {"p"}, {"li", "tr", "td", "th", "dd", "dt", "option"}
_GOOD_WORDS = set("article content main post entry story body text prose".split())
_BAD_WORDS = set("ad ads advert advertisement sponsor sponsored promo banner nav navigation menu breadcrumb breadcrumbs header footer sidebar"
                 " comment comments reply replies disqus cookie cookies consent notice alert popup modal newsletter subscribe share social"
                 " related recommended widget form search login toolbar pagination navbar masthead complementary contentinfo".split())


class Node:
    __slots__ = ("tag", "good", "bad", "parent", "children", "parts", "chars", "links", "stops", "nodes", "depth")

    def __init__(self, tag: str, attributes: str, parent: Node | None) -> None:
        self.tag, self.parent, self.children, self.parts = tag, parent, [], []
        self.good = self.bad = False  # what the names say
        for name in " ".join(n.strip("\"'") for n in _NAMES.findall(attributes)).split() if attributes else ():
            if not _ABOUT.match(name):
                words = {w.lower() for w in _NAME_WORD.findall(name)}
                bad = bool(words & _BAD_WORDS)
                self.bad |= bad
                self.good |= not bad and bool(words & _GOOD_WORDS)
        self.chars = self.links = self.stops = 0
        self.nodes, self.depth = 1, parent.depth + 1 if parent else 0


def _tokens(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it closes, lower-case tag name and attributes of each tag; a comment has no name.

    An element that holds no markup ends behind its closing tag.  A tag that
    never ends reaches to the end of the page.
    """
    at = html.find("<")
    while at >= 0:
        end = at + 1
        if html.startswith("<!--", at):
            close = html.find("-->", at + 2)
            end = close + 3 if close >= 0 else len(html)
            yield at, end, False, "", ""
        elif html[end:end + 1] in ("!", "?"):
            end = html.find(">", at) + 1 or len(html)
            yield at, end, False, "", ""
        elif m := _TAG.match(html, at):
            tag, end = m[2].lower(), m.end()
            if tag in _RAW_END and not m[1] and not m[3].endswith("/"):
                close = _RAW_END[tag].search(html, end)
                end = close.end() if close else len(html)
            yield at, end, bool(m[1]), tag, m[3]
        elif _TAG_START.match(html, at):
            yield at, len(html), False, "", ""
            return
        at = html.find("<", end)


def parse(html: str) -> list[Node]:
    """The block elements in page order, parents first; a node's ``parts`` are texts and child nodes."""
    root = node = Node("html", "", None)
    nodes, at, link, skip = [root], 0, 0, ""
    opened: Counter[str] = Counter()  # elements around the current place

    def leave(n: Node) -> Node:
        opened[n.tag] -= 1
        return n.parent

    for start, end, closes, tag, attributes in _tokens(html):
        if skip:
            if closes and tag == skip:
                skip, at = "", end
            continue
        if start > at:
            _add(node, html[at:start], link)
        at = end
        if not tag:
            continue
        if tag in _HIDDEN:
            skip = "" if closes or attributes.endswith("/") or tag in _RAW_END else tag
        elif tag in _INLINE:
            link = (0 if closes else 1) if tag == "a" else link
            if tag == "br":
                node.parts.append(" ")
        elif closes:
            if opened[tag]:
                while node.tag != tag:
                    node = leave(node)
                node = leave(node)
        elif tag not in ("html", "body"):
            while node.parent and (node.tag in _NO_BLOCKS_INSIDE or node.tag == tag and tag in _NOT_NESTED):
                node = leave(node)
            child = Node(tag, attributes, node)
            node.children.append(child)
            node.parts.append(child)
            nodes.append(child)
            if tag not in _VOID:
                node = child
                opened[tag] += 1
    if not skip and at < len(html):
        _add(node, html[at:], link)
    for n in reversed(nodes):
        if n.parent:
            for name in ("chars", "links", "stops", "nodes"):
                setattr(n.parent, name, getattr(n.parent, name) + getattr(n, name))
    return nodes


def _add(node: Node, text: str, link: int) -> None:
    text = unescape(text) if "&" in text else text
    node.parts.append(text)
    if size := len(text.strip()):
        node.chars += size
        node.links += size * link
        node.stops += text.count(".") + text.count(",")


def features(nodes: list[Node]) -> np.ndarray:
    total, rows, place = max(1, nodes[0].chars), [], {}
    for n in nodes:
        for i, c in enumerate(n.children):
            place[id(c)] = i
    # Around and including a node: something good, what the innermost name or tag says, and the text share of the innermost bad element.
    around: dict[int, tuple[bool, int, float]] = {0: (False, 0, 2.0)}
    for n in nodes:
        good, says, share = around[id(n.parent) if n.parent else 0]
        is_good, is_bad = n.good or n.tag in _GOOD_TAGS, n.bad or n.tag in _BAD_TAGS
        good, says, share = around[id(n)] = (good or is_good, is_good - is_bad if is_good or is_bad else says, n.chars / total if is_bad else share)
        siblings = len(n.parent.children) if n.parent else 1
        at = place.get(id(n), 0)
        rows.append((good, says, share, n.tag in _GOOD_TAGS, n.tag in _BAD_TAGS, n.tag in _TEXT_TAGS, n.tag in _HEADINGS, n.tag in ("ul", "ol", "li"),
                     n.good, n.bad, n.depth, math.log1p(n.chars), n.links / max(1, n.chars),
                     n.chars / n.nodes, n.chars / total, n.stops / max(1, n.chars), siblings, at / siblings, len(n.children)))
    return np.array(rows, dtype=np.float32)


def training_pages(pages: int, seed: int = 7) -> Iterator[str]:
    """Composed layouts with invented words; the text of an article block starts with @.

    Names are as mixed as on real pages: articles and whole pages may carry a
    name that suits a menu, and lists of links a name that says nothing.
    """
    rng = random.Random(seed)
    good, bad = sorted(_GOOD_WORDS), sorted(_BAD_WORDS)
    plain = ["", "", "page", "wrapper", "rail", "box", "left", "col-4", "inner", "row", "module"]

    def say(n: int, mark: str = "") -> str:
        return mark + " ".join("".join(rng.choices("abcdeinorst", k=rng.randint(2, 9))) + rng.choice(["", "", "", ",", "."]) for _ in range(n))

    def links() -> str:
        return "<ul>" + "".join(f'<li><a href="/">{say(rng.randint(1, 8))}</a></li>' for _ in range(rng.randint(2, 12))) + "</ul>"

    def texts() -> str:
        return "".join(f"<p>{say(rng.randint(3, 50))}</p>" for _ in range(rng.randint(1, 5)))

    def comments() -> str:
        return "".join(f'<{t} class="comment"><div class="{rng.choice(["comment-body", "content", "text", ""])}">{texts()}</div></{t}>'
                       for t in rng.choices(["div", "li", "article"], k=rng.randint(1, 5)))

    def boilerplate() -> str:
        kind = rng.random()
        if kind < 0.15:
            return f'<div class="{rng.choice(plain)}">{links()}</div>'
        if kind < 0.25:
            return f'<section id="comments">{comments()}</section>'
        tag = rng.choice(["div", "section", "nav", "aside", "footer", "header", "form"])
        name = rng.choice(["", "site-", "post-"]) + rng.choice(bad) if tag in ("div", "section") or rng.random() < 0.3 else ""
        return f'<{tag} class="{name}">{rng.choice([links, texts, lambda: say(rng.randint(2, 40))])()}</{tag}>'

    def paragraph() -> str:
        text = say(rng.randint(1, 150), "@")
        return f'<p>{text} <a href="/">{say(2)}</a> {say(5)}</p>' if rng.random() < 0.2 else f"<p>{text}</p>"

    for _ in range(pages):
        blocks = [f"<h1>{say(6, '@')}</h1>"]
        for _ in range(rng.randint(1, 12)):
            blocks.append(rng.choice([paragraph] * 6 + [
                lambda: f"<h2>{say(3, '@')}</h2>", lambda: f"<ul><li>{say(9, '@')}</li><li>{say(5, '@')}</li></ul>",
                lambda: f"<blockquote>{say(20, '@')}</blockquote>", lambda: f'<div class="{rng.choice(plain)}">{paragraph()}{paragraph()}</div>', boilerplate])())
        tag = rng.choice(["article", "main", "div", "div"])
        names = [rng.choice(good)] if tag == "div" or rng.random() < 0.3 else []
        names += [rng.choice(bad)] if rng.random() < 0.2 else []
        body = f'<{tag} class="{" ".join(names)}">{"".join(blocks)}</{tag}>'
        around = [boilerplate() for _ in range(rng.randint(1, 6))]
        around.insert(rng.randint(0, len(around)), body)
        html = "".join(around)
        wrap = rng.random()
        if wrap < 0.2:
            html = f'<form id="{rng.choice(["form1", "page", ""])}">{html}</form>'
        elif wrap < 0.6:
            html = f"<div class='{rng.choice(plain) if wrap < 0.5 else rng.choice(bad)}'>{html}</div>"
        yield f"<body>{html}</body>"


def _marked(node: Node) -> bool:
    return any(_marked(p) if isinstance(p, Node) else p.lstrip().startswith("@") for p in node.parts)


class Trees:
    """Gradient-boosted regression trees on the logistic loss."""

    def __init__(self, count: int = 30, depth: int = 3, rate: float = 0.3) -> None:
        self.count, self.depth, self.rate, self.trees = count, depth, rate, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> Trees:
        cuts = [np.unique(np.quantile(c, np.linspace(0.02, 0.98, 32))) for c in x.T]
        score = np.zeros(len(y))
        for _ in range(self.count):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(x, y - p, p * (1 - p), cuts, self.depth)
            self.trees.append(tree)
            score += self._apply(tree, x)
        return self

    def _grow(self, x: np.ndarray, g: np.ndarray, h: np.ndarray, cuts: list, depth: int) -> tuple | float:
        def worth(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return a * a / (b + 1)

        best, total_g, total_h = (1e-3, None, None), g.sum(), h.sum()
        for f in range(x.shape[1] if depth and len(g) > 20 else 0):
            at = np.searchsorted(cuts[f], x[:, f])
            left_g = np.bincount(at, g, minlength=len(cuts[f]) + 1).cumsum()[:-1]
            left_h = np.bincount(at, h, minlength=len(cuts[f]) + 1).cumsum()[:-1]
            gain = worth(left_g, left_h) + worth(total_g - left_g, total_h - left_h) - worth(total_g, total_h)
            k = int(gain.argmax())
            if gain[k] > best[0]:
                best = (gain[k], f, cuts[f][k])
        if best[1] is None:
            return float(self.rate * total_g / (total_h + 1))
        low = x[:, best[1]] <= best[2]
        return best[1], best[2], self._grow(x[low], g[low], h[low], cuts, depth - 1), self._grow(x[~low], g[~low], h[~low], cuts, depth - 1)

    def _apply(self, tree: tuple | float, x: np.ndarray) -> np.ndarray:
        if isinstance(tree, float):
            return np.full(len(x), tree)
        low = x[:, tree[0]] <= tree[1]
        out = np.empty(len(x))
        out[low], out[~low] = self._apply(tree[2], x[low]), self._apply(tree[3], x[~low])
        return out

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return sum((self._apply(t, x) for t in self.trees), np.zeros(len(x)))


def train(pages: int = 600) -> Trees:
    parsed = [parse(html) for html in training_pages(pages)]
    labels = [float(_marked(n)) for nodes in parsed for n in nodes]
    return Trees().fit(np.vstack([features(n) for n in parsed]), np.array(labels))


def kept_blocks(nodes: list[Node], odds: np.ndarray) -> list[str]:
    """Texts of the best set of nodes that holds every kept node's parent."""
    value = {id(n): float(o) for n, o in zip(nodes, odds, strict=True)}
    for n in reversed(nodes):
        if n.parent:
            value[id(n.parent)] += max(0.0, value[id(n)]) if n.chars else 0.0
    blocks, run = [], []

    def close() -> None:
        if text := " ".join("".join(run).split()):
            blocks.append(text)
        run.clear()

    stack: list = [nodes[0]] if value[id(nodes[0])] > 0 else []
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            run.append(part)
        elif part is None:
            close()
        elif value[id(part)] > 0:
            close()
            stack += [None, *reversed(part.parts)]
        else:
            close()
    close()
    return blocks


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    trees = pages.sparkSession.sparkContext.broadcast(train())

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = []
            for start in range(0, len(frame), 100):
                parsed = [parse(h or "") for h in frame["html"].iloc[start:start + 100]]
                odds = trees.value.log_odds(np.vstack([features(n) for n in parsed]))
                ends = np.cumsum([len(n) for n in parsed])
                texts += ["\n\n".join(kept_blocks(n, o)) for n, o in zip(parsed, np.split(odds, ends[:-1]), strict=True)]
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return map_rows(pages.select("page_id", "url", "html"), run, "url string, text string, n_chars long", key="page_id")
