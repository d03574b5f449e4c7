"""Main text of web pages by the best-scoring run of their words and tags.

Words score positive and tags negative, by weights learned from pages that mark
their article themselves.  The run of words and tags with the highest sum, found
in one pass over the page, is the article.  Parts that name themselves as menus,
adverts, forms, comments and the like are left out wherever they stand, and have
no score, so that the run can pass over them.  A name alone is weak evidence, as
layouts name elements after what stands beside them: a part that holds most of
the page's words stays, unless it calls itself an advert, a notice or comments.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Attributes up to the end of a tag; quotes count only behind an equals sign.
_REST = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+"
_TOKENS = re.compile(
    rf"<!--.*?(?:-->|$)|<(script|style|textarea|title|iframe)(?=[\s/>]){_REST}>.*?(?:</\1\s*>|$)"
    rf"|<(/?)([a-z][^\s/>]*)({_REST})>|<[!?][^>]*>|([^<]+|<)",
    re.I | re.S,
)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup html legend li main ol option p pre section summary table tbody td tfoot th thead tr ul".split())
ASIDE = frozenset("nav footer aside head button menu dialog svg math select object noscript template".split())
# Words in class, id or role that name a part which is not the article.
_NAMED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|respond|replies|disqus|sidebar|side-bar|widget|nav\w*|menu|breadcrumbs?|footer|header|masthead"
    r"|cookies?|consent|notice|alert|popup|modal|overlay|newsletter|subscribe|signup|login|search|share|sharing|social|related|recommended|pagination|pager|toolbar|complementary|contentinfo)(?:$|[\s_-])",
    re.I,
)
# Names of an article's own heading, and names that only tell what stands beside an element.
_HARMLESS = re.compile(r"(?<![\w-])(?:(?:entry|post|article|story)[_-]+header|(?:has|no|with|without)[_-][\w-]+|[\w-]+[_-](?:open|opened|closed|collapsed|hidden|visible))(?![\w-])", re.I)
# Names that leave no doubt.
_SURE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|comments?|respond|replies|disqus|cookies?|consent)(?:$|[\s_-])", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_MARKS = frozenset(("article", "main"))


def _aside(tag: str, attributes: str, within: int) -> int:
    """2 for a part that is left out, 1 for one left out unless it holds most of the page's words, else 0."""
    if tag in ASIDE:
        return 2
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if "=" in attributes else ""
    if tag == "form" or tag == "header" and not within and not _HARMLESS.search(names):
        return 1
    if re.search(r"(?:^|\s)hidden(?:\s|/|$)", attributes):
        return 2
    if tag in _MARKS or tag in ("html", "body") or not names:
        return 0
    names = _HARMLESS.sub(" ", names)
    return 2 if _SURE.search(names) else int(bool(_NAMED.search(names)))


def tokens(page: str) -> list[tuple[str, str, bool, bool]]:
    """(kind, text, marked, aside) of the page's pieces in order.

    ``kind`` is ``word`` for text of the page, ``link`` for linked text, and
    otherwise the name of a tag.  ``marked`` says whether the page itself places
    the piece in an article, ``aside`` whether it belongs to a part left out.
    """
    found, stack, parts = [], [], []  # open elements: name, aside, mark, place, words before; parts: aside, first, last, words
    marks = links = words = 0

    def close() -> str:
        nonlocal marks, links
        name, aside, mark, place, before = stack.pop()
        marks, links = marks - mark, links - (name == "a")
        if aside:
            parts.append((aside, place, len(found), words - before))
        return name

    for match in _TOKENS.finditer(page):
        _, closing, tag, attributes, text = match.groups()
        if text is not None:
            words += len(text.split())
            found.append(("link" if links else "word", text, marks > 0))
        elif tag:
            tag, marked = tag.lower(), marks > 0
            if not closing:
                if tag == "p" and stack and stack[-1][0] == "p":
                    close()
                if tag not in VOID and not attributes.endswith("/"):
                    mark = tag in _MARKS
                    stack.append((tag, _aside(tag, attributes, marks), mark, len(found), words))
                    marks, links = marks + mark, links + (tag == "a")
                    marked = marks > 0
            elif any(tag == entry[0] for entry in stack):
                while close() != tag:
                    pass
                marked = marks > 0
            found.append((tag, "", marked))
    while stack:
        close()
    depth = [0] * (len(found) + 2)
    for aside, first, last, held in parts:
        if aside == 2 or 2 * held <= words:
            depth[first] += 1
            depth[last + 1] -= 1
    return [(*piece, level > 0) for piece, level in zip(found, accumulate(depth))]


def _size(kind: str, text: str) -> int:
    return len(text.split()) if kind in ("word", "link") else 1


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best run: white space within a block is one space, blocks are two line feeds apart."""
    parts = tokens(page or "")
    best, total, start, run = 0.0, 0.0, 0, (0, 0)
    for i, (kind, text, _, aside) in enumerate(parts):
        if total <= 0:
            total, start = 0.0, i
        if not aside:
            total += weights.get(kind, weights["other"]) * _size(kind, text)
        if total > best:
            best, run = total, (start, i + 1)
    blocks, block = [], []
    for kind, text, _, aside in [*parts[slice(*run)], ("end", "", False, False)]:
        if kind in ("word", "link"):
            block.append("" if aside else text)
        elif kind in ("br", "wbr", "img"):
            block.append(" " if kind == "br" else "")
        elif kind not in INLINE:
            blocks.append(" ".join(html.unescape("".join(block)).split()))
            block = []
    return "\n\n".join(b for b in blocks if b)


def learn_weights(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", max_pages: int = 2_000) -> dict[str, float]:
    """Weights of words and tags from at most ``max_pages`` pages that mark their article (lowest id hashes).

    A weight is the log-ratio of a piece's frequency inside and outside of marked
    articles.  Words of the page never fall below a small gain, tags never above
    a small loss.  Without marked pages those bounds are the weights.
    """
    marked = pages.where(F.lower(html_column).rlike("<(article|main)[ >]"))
    chosen = marked.select(id_column).orderBy(F.xxhash64(id_column), id_column).limit(max_pages)
    sample = marked.join(F.broadcast(chosen), id_column, "left_semi").select(F.col(html_column).alias("html"))

    known = INLINE | VOID | BLOCKS | ASIDE | {"word", "link", "form"}

    def count(batches):
        for rows in batches:
            counts: Counter = Counter()
            for page in rows["html"]:
                for kind, text, inside, aside in tokens(page):
                    if not (aside and text):  # words left out are not words of the page
                        counts[kind if kind in known else "other", inside] += _size(kind, text)
            yield pd.DataFrame([(k, i, n) for (k, i), n in counts.items()], columns=["kind", "inside", "n"])

    sums = sample.mapInPandas(count, "kind string, inside boolean, n long").groupBy("kind", "inside").agg(F.sum("n").alias("n"))
    counts = {(r["kind"], r["inside"]): r["n"] for r in sums.collect()}  # at most two rows per known tag
    weights = {"word": 0.5, "link": 0.1, "other": -0.5}
    for kind in {k for k, _ in counts} - {"other"}:
        ratio = float(np.log((counts.get((kind, True), 0) + 1) / (counts.get((kind, False), 0) + 1)))
        low, high = {"word": (0.5, 3.0), "link": (0.1, 1.0)}.get(kind, (-4.0, -0.05))
        weights[kind] = min(max(ratio, low), high)
    return weights


def extract_text(df: DataFrame, weights: dict[str, float], html_column: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of each whole page; missing pages and pages without text give an empty one.

    A column already named ``out`` is replaced.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: main_text(page, weights))

    return df.withColumn(out, extract(df[html_column]))
