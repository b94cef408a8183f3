"""Main text of web pages by tag-path ratios."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlake.llm.staging import text_batches

#: Attributes as browsers read them: quotes count only at the start of a value, and a tag left open at the end of the page ends there.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+"""
TOKEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|noscript|textarea|iframe|svg|title)\b" + ATTRIBUTES + r"(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|[!?][^>]*+(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)(" + ATTRIBUTES + r")(?:>|\Z))", re.S | re.I)
NAMED = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements of running text, which are only part of an article.
TEXTUAL = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "pre", "blockquote", "figure", "figcaption"}
#: Elements and names of elements that never hold the article.
OUTSIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "object", "canvas"}
OUTSIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "disqus", "footer", "gdpr", "header",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo",
    "promoted", "replies", "sidebar", "sponsor", "sponsored", "subscribe"}
#: Names that parts of an article have as well, as in share-price: such elements go only if their text reads like a menu.
DOUBTFUL_NAMES = {"related", "search", "share", "sharing", "signup", "social", "toolbar", "widget"}
#: A start tag that ends these open elements first, as browsers do.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
MARKS = re.compile(r"[.,;:!?…。，；：！？]")
#: Share of the strongest smoothed ratio from which a path counts as content.
THRESHOLD = 0.1


def _blocks(page: str) -> tuple[list[tuple[int, int, bool, str]], list[int], set[int]]:
    """Blocks as (tag path, innermost container, doubtful, text), the parent of each container,
    and the containers that are article or main elements. Time grows with the length of the page."""
    # Open elements: tag, tag path, container, outside the article, doubtful.
    opened: list[tuple[str, int, int, bool, bool]] = [("", 0, 0, False, False)]
    held, paths = Counter(), {}
    parents, articles, blocks, words, at = [0], set(), [], [], 0

    def flush() -> None:
        if words and (text := " ".join("".join(words).split())):
            _, path, container, _, doubtful = opened[-1]
            blocks.append((path, container, doubtful, text))
        words.clear()

    def say(raw: str) -> None:
        if raw and not opened[-1][3]:
            words.append(unescape(raw) if "&" in raw else raw)

    def close(i: int) -> None:
        held.subtract(x[0] for x in opened[i:])
        del opened[i:]

    for token in TOKEN.finditer(page):
        say(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        if token[2]:
            if held[tag] > 0:
                close(next(i for i in range(len(opened) - 1, 0, -1) if opened[i][0] == tag))
        elif tag in VOID:
            words.append(" " if tag == "br" else "")
        else:
            ended = ENDS.get(tag, {"p"})
            if tag not in INLINE and any(held[t] > 0 for t in ended):
                for i in range(len(opened) - 1, 0, -1):
                    if opened[i][0] in ended:
                        close(i)
                    elif opened[i][0] not in INLINE:
                        break
            if token[4].endswith("/") and tag not in INLINE:
                continue
            _, path, container, outside, doubtful = opened[-1]
            names = NAMED.findall(token[4]) if token[4] else []
            if tag not in ("html", "body", "main", "article"):
                tokens = {w for n in names for w in re.split(r"[^a-z]+", (n[1] or n[2] or n[3]).lower())}
                outside = outside or tag in OUTSIDE or bool(tokens & OUTSIDE_NAMES or HIDDEN.search(token[4]))
                doubtful = doubtful or bool(tokens & DOUBTFUL_NAMES)
            if tag not in INLINE:
                kind = next((n[1] or n[2] or n[3] for n in names if n[0].lower() == "class"), "")
                path = paths.setdefault((path, tag, kind), len(paths) + 1)
                if tag not in TEXTUAL:
                    parents.append(container)
                    container = len(parents) - 1
                    if tag in ("article", "main"):
                        articles.add(container)
            held[tag] += 1
            opened.append((tag, path, container, outside, doubtful))
    say(page[at:])
    flush()
    return blocks, parents, articles


def main_text(page: str | None, threshold: float = THRESHOLD) -> str:
    """Blocks of the article, one a line.

    Each tag path has a mean text length and a mean number of punctuation marks; both are
    smoothed over neighbouring paths in page order and multiplied. Paths above a share of the
    strongest are content. The innermost article or main element that holds nearly all content is
    the article; without one, it is the innermost container of all content. All of its blocks
    stay, but for those under a doubtful name whose path, taken alone, is below the threshold."""
    blocks, parents, articles = _blocks(page or "")
    if not blocks:
        return ""
    paths: dict[int, list[int]] = defaultdict(list)
    for i, block in enumerate(blocks):
        paths[block[0]].append(i)
    size = np.array([len(b[3]) for b in blocks], float)
    marks = np.array([len(MARKS.findall(b[3])) for b in blocks], float)
    alone = np.array([[size[i].mean(), marks[i].mean() + 1] for i in paths.values()])
    ratios = alone
    if len(ratios) > 2:
        near = np.vstack([ratios[:1], ratios, ratios[-1:]])
        ratios = 0.25 * near[:-2] + 0.5 * near[1:-1] + 0.25 * near[2:]
    fused = ratios.prod(axis=1)
    least = threshold * fused.max()
    strong = {path for path, own in zip(paths, alone.prod(axis=1)) if own >= least}
    blocks = [(path, container, doubtful and path not in strong, text) for path, container, doubtful, text in blocks]
    content = [i for f, own in zip(fused, paths.values()) if f >= least for i in own if not blocks[i][2]]
    if not content:
        return ""

    # Containers are numbered in page order, so each comes after its parent.
    held = np.zeros(len(parents))
    for i in content:
        held[blocks[i][1]] += size[i]
    for c in range(len(parents) - 1, 0, -1):
        held[parents[c]] += held[c]
    around = [blocks[max(content, key=lambda i: size[i])][1]]
    while around[-1]:
        around.append(parents[around[-1]])
    root = next((c for c in around if c in articles and held[c] >= 0.8 * held[0]), None)
    if root is None:
        root = next(c for c in around if held[c] == held[0])
    inside = [c == root for c in range(len(parents))]
    for c in range(1, len(parents)):
        inside[c] = inside[c] or inside[parents[c]]
    return "\n".join(text for _, container, dropped, text in blocks if inside[container] and not dropped)


def extract(df: DataFrame, html: str = "html") -> DataFrame:
    """Adds `text`: the article without menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles, markup and reader comments.

    Character references are decoded and white space inside a block becomes one space. NULL,
    empty and text-free pages have an empty text. Pages stand alone, so repeated rows and other
    columns change nothing; an empty table gives no rows."""
    read = F.pandas_udf(lambda s: pd.Series([main_text(p) for p in s], dtype=object), "string")
    return text_batches(df).withColumn("text", read(F.col(html)))
