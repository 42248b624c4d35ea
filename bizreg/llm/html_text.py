"""Main-text extraction from web pages by line-block distribution.

Markup is stripped so that every block element stands on a line of its own and
elements that never hold an article (menus, footers, adverts, forms, comments
and the like) leave a gap. Text lengths are summed over sliding windows of
lines. The text between a surge, where a window's sum leaves zero, and the next
dive, where it falls back to zero, is one run. On pages that mark their article
all runs inside it are kept; elsewhere the densest run and those near its density.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WINDOW_LINES = 3
DENSE_SHARE = 0.2
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|"
                  r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>?", re.S)
_RAW = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "title", "math", "object"}
_SKIPPED = {"nav", "footer", "aside", "form", "menu", "dialog", "select", "button", "head"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
           "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BOILERPLATE = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
                "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu",
                "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies",
                "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _SKIPPED or (tag == "header" and not in_article):
        return True
    if tag in {"body", "html", "article", "main"} or "=" not in attributes:
        return False
    names = {n for m in _NAMES.findall(attributes) for n in re.split(r"[^a-z]+", "".join(m).lower())}
    return bool(names & _BOILERPLATE)


def text_lines(page: str) -> tuple[list[str], list[bool]]:
    """The page's text, a block per line, with gaps for boilerplate; and which lines lie inside an article."""
    lines, inside = [], []
    piece: list[str] = []
    at = depth = articles = 0
    skipping = ""

    def end_line() -> None:
        lines.append(" ".join(html.unescape("".join(piece)).split()))
        inside.append(articles > 0)
        piece.clear()

    while at < len(page):
        found = _TAG.search(page, at)
        start = found.start() if found else len(page)
        if not skipping:
            piece.append(page[at:start])
        if not found:
            break
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        closing, attributes = found[1] or found[4], found[3] or found[6] or ""
        if not tag:
            continue
        if tag in _RAW and not closing and not attributes.endswith("/"):
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if skipping:
            if tag == skipping:
                depth += -1 if closing else 1
            if depth == 0 or tag in {"article", "main", "body"} and articles == 0:
                skipping = ""
                for _ in range(WINDOW_LINES):
                    end_line()
            if skipping or tag not in {"article", "main"}:
                continue
        if not closing and tag not in _VOID and _is_boilerplate(tag, attributes, articles > 0):
            end_line()
            skipping, depth = tag, 1
        elif tag in {"article", "main"}:
            end_line()
            articles = max(0, articles + (-1 if closing else 1))
        elif tag not in _INLINE:
            end_line()
    end_line()
    return lines, inside


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by single spaces; empty if the page has no text."""
    lines, inside = text_lines(page or "")
    lengths = np.array([len(x) for x in lines])
    if any(inside):
        lengths[~np.array(inside)] = 0
    if not lengths.any():
        return ""
    full = np.flatnonzero(lengths)
    # Windows over lines that hold no text are zero: a gap that wide ends a run.
    breaks = np.flatnonzero(np.diff(full) > WINDOW_LINES) + 1
    runs = np.split(full, breaks)
    if not any(inside):
        sums = np.convolve(lengths, np.ones(WINDOW_LINES, dtype=int))
        peaks = [sums[r[0]: r[-1] + WINDOW_LINES].max() for r in runs]
        runs = [r for r, peak in zip(runs, peaks, strict=True) if peak >= DENSE_SHARE * max(peaks)]
    return " ".join(lines[i] for r in runs for i in r)


@F.pandas_udf(StringType())
def extract_main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text: ``page_id, url, text, n_chars``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return (pages.select("page_id", "url", extract_main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
