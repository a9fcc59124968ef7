"""Main text of web pages by maximum-scoring subsequence.

A page is a sequence of words and tags. Words score positive and tags
negative, by weights learned from pages whose article is marked up; words in a
marked-up article score more, and its edges cost. Parts that are never content
(menus, adverts, comments and the like) are left out, but not a layout wrapper
or form around the article. A linear scan finds the contiguous region with the
highest total, which is the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.llm.columns import add_columns

# Pages that the weights are learned from, on average.
LABELLED_PAGES = 3000

# Elements that are never part of the main text.
NEVER = frozenset("head script style template noscript iframe svg canvas object nav aside footer "
                  "select button textarea dialog menu".split())
# Words in a class, id or role that mark such a part, unless it has the main text inside.
MARKS = frozenset("ad ads advert advertisement adverts advertising sponsored promo promotion banner cookie cookies "
                  "consent notice notices alert sidebar menu nav navbar navigation breadcrumb breadcrumbs footer "
                  "comment comments disqus replies share sharing social related recommended newsletter subscribe "
                  "signup login popup modal complementary contentinfo search pagination".split())
# Within an article these words count only next to words for a layout box, so "related-links" goes and
# "related-work" stays.
BOXES = frozenset("area articles bar block body box button buttons card cards container content form group header inner "
                  "item items left link links list module outer panel posts right section slot stories top unit widget "
                  "wrap wrapper".split())
# Marks too, but only outside an article, where a heading may be in a header.
PAGE_MARKS = frozenset("header masthead".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
ARTICLE = ("article", "main")
# Keys of weights that belong to no tag: a word in an article, an article's edge; and of the number of pages.
IN_ARTICLE, EDGE, PAGES = "#word", "#edge", "#pages"
# Cost of a tag within an article.
WITHIN = -0.01
# A start tag of a block ends an open element of this kind.
_CLOSED_BY_BLOCK = "p"

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)", re.I)


def _marked(name: str, attributes: str, in_article: bool) -> bool:
    if name == "form" or (name == "header" and not in_article):
        return True
    if name in ("html", "body", *ARTICLE) or not attributes:
        return False
    names = [{w.lower() for w in _PART.findall(name)} for m in _NAMES.finditer(attributes)
             for name in (m[1] or m[2] or m[3] or "").split()]
    if in_article:
        return any(words & MARKS and words <= MARKS | BOXES for words in names)
    return any(words & (MARKS | PAGE_MARKS) for words in names)


def _dropped(found: list[tuple[str, str, int, int]], parents: list[int], homes: list[int]) -> list[bool]:
    """Which marked parts to leave out; part 0 is the page. ``homes`` has the part each article lies in."""
    words, articles = [0] * len(parents), [0] * len(homes)
    for name, text, article, part in found:
        if not name:
            n = len(text.split())
            words[part] += n
            articles[article] += n
    plain, articles[0] = words[0], 0
    for part in range(len(parents) - 1, 0, -1):
        words[parents[part]] += words[part]
    largest = max(range(len(articles)), key=articles.__getitem__)
    around, part = set(), homes[largest]
    while part:
        around.add(part)
        part = parents[part]
    dropped = [False] * len(parents)
    for part in range(1, len(parents)):
        # Most of the page's words are the main text, but not if they are comments on an article elsewhere.
        most = 2 * words[part] > words[0] and (part in around or 10 * articles[largest] < words[part])
        dropped[part] = dropped[parents[part]] or not (most or (part in around and articles[largest] > plain))
    return dropped


def tokens(page: str) -> list[tuple[str, str, int]]:
    """Tags and texts of a page in order, without unwanted parts: tag name
    (empty for a text), text, and the number of the marked-up article it lies in (0: none)."""
    found: list[tuple[str, str, int, int]] = []
    parents, homes = [0], [0]
    stack: list[tuple[str, bool, int, int]] = [("", False, 0, 0)]  # name, unwanted, article, marked part
    at, depths = 0, Counter()  # open elements by name
    for m in _TOKEN.finditer(page):
        _, unwanted, article, part = stack[-1]
        if m.start() > at and not unwanted:
            found.append(("", page[at:m.start()], article, part))
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if m[2]:
            while depths[name]:
                closed = stack.pop()[0]
                depths[closed] -= 1
                if closed == name:
                    break
        else:
            if name not in INLINE and name not in VOID and depths[_CLOSED_BY_BLOCK]:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == _CLOSED_BY_BLOCK:
                        depths.subtract(s[0] for s in stack[depth:])
                        del stack[depth:]
                        break
                    if stack[depth][0] not in INLINE:
                        break
                _, unwanted, article, part = stack[-1]
            unwanted = unwanted or name in NEVER or (
                name not in ("html", "body", *ARTICLE) and bool(_HIDDEN.search(m[4])))
            if not unwanted and _marked(name, m[4], article > 0):
                parents.append(part)
                part = len(parents) - 1
            if name not in VOID and not m[4].endswith("/"):
                inner = article
                if name in ARTICLE and not article and not unwanted:
                    homes.append(part)
                    inner = len(homes) - 1
                stack.append((name, unwanted, inner, part))
                depths[name] += 1
        if not unwanted:
            found.append((name, "", article, part))
    if at < len(page) and not stack[-1][1]:
        found.append(("", page[at:], *stack[-1][2:]))
    dropped = _dropped(found, parents, homes)
    return [(name, text, article) for name, text, article, part in found if not dropped[part]]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for page in batch.column(0).to_pylist():
            counts[PAGES, True] += 1
            for name, text, article in tokens(page):
                counts[name, article > 0] += len(text.split()) if not name else 1
    rows = [(name, article, n) for (name, article), n in counts.items()]
    name, article, n = zip(*rows) if rows else ((), (), ())
    yield pa.RecordBatch.from_arrays([pa.array(name, pa.string()), pa.array(article, pa.bool_()),
                                      pa.array(n, pa.int64())], ["name", "article", "n"])


def learn_weights(pages: DataFrame, html_column: str = "html", labelled: int = LABELLED_PAGES) -> dict[str, float]:
    """Score of a word (key ``''``, 1) and of each tag (negative).

    Learned from pages with exactly one ``<article>``, about ``labelled`` of
    them, chosen by a hash of the page. A tag costs the more the more often it
    lies outside articles. Unknown tags cost as much as evenly spread ones. A
    word in an article scores the more, the fewer words lie outside; an edge of
    an article costs more than a teaser or the words usually found outside are worth.
    """
    body = F.col(html_column).cast("string")
    marked = pages.select(body.alias("html")).where(F.regexp_count("html", F.lit("(?i)<article[ >]")) == 1)
    n = marked.count()
    draw = F.pmod(F.xxhash64("html"), F.lit(1_000_000)) / 1e6
    rows = marked.where(draw < min(1.0, labelled / max(n, 1))).mapInArrow(
        _count_tokens, "name string, article boolean, n long").groupBy("name", "article").agg(F.sum("n").alias("n"))
    counts: dict[str, list[float]] = {}
    for r in rows.collect():
        counts.setdefault(r["name"], [1.0, 1.0])[int(r["article"])] += r["n"]
    n_pages = counts.pop(PAGES, [1.0, 1.0])[1]
    outside, inside = counts.get("", [1.0, 1.0])
    bonus = 1.0 + inside / (inside + outside)
    special = {IN_ARTICLE: bonus, EDGE: -max(bonus * inside / 4, 2.0 * outside) / n_pages}
    weights = {name: -0.01 - 2.0 * outside / (outside + inside) for name, (outside, inside) in counts.items()}
    # What opens and closes every article is no sign against the words next to it.
    return weights | special | {"": 1.0} | {name: -0.01 for name in (*ARTICLE, "br", "h1", "p")}


def main_text(page: str, weights: dict[str, float]) -> str:
    """Main text of one page: blocks joined by single spaces."""
    blocks: list[str] = []
    scores: list[float] = []
    parts: list[str] = []
    score = 0.0
    inside = 0

    def close() -> None:
        nonlocal score
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        blocks.append(text)
        scores.append(score + weights[IN_ARTICLE if inside else ""] * (text.count(" ") + 1 if text else 0))
        score = 0.0

    for name, text, article in tokens(page):
        if article != inside:
            close()
            score += weights[EDGE] * ((inside > 0) + (article > 0))
            close()
            inside = article
        if not name:
            parts.append(text)
        else:
            if name not in INLINE:
                close()
            # Within an article, lists and tables are text like any other.
            score += WITHIN if article else weights.get(name, -1.0)
    close()
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    for i, s in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += s
        if total > best:
            best, best_range = total, (start, i + 1)
    return " ".join(b for b in blocks[slice(*best_range)] if b)


def extract_text(pages: DataFrame, weights: dict[str, float], html_column: str = "html",
                 keep: list[str] | None = None) -> DataFrame:
    """``pages`` plus ``text``, the main text of every whole page.

    Character references are decoded and white space within a block becomes
    one space. Null and empty pages, and pages without content, give ''.
    """
    columns = [c for c in (pages.columns if keep is None else keep)]

    def make():
        return lambda texts: [pa.array([main_text(t or "", weights) for t in texts.to_pylist()], pa.string())]
    return add_columns(pages, html_column, make, "text string", columns)
