"""The main text of web pages, without the templates of their sites.

Every element of a page is hashed with all it holds. Spark counts in how many
different articles of one host each of these subtrees stands; those that many
articles share belong to the site, not to an article, and are deleted. What
menus, adverts and the like say differs from page to page on some sites, so
elements of these kinds are left out by name before (see ``html_blocks``).

Paragraphs, headings and other prose inside an ``article`` element are the
author's text: they stay, even where many articles quote the same passage.
Copies of one article on a host are no template: an article is known by
the least hash of its five-word shingles, which copies and edited copies share.

Defined results for odd input: a null page is empty; a page whose url is null or
has no host is judged without templates; equal rows count once and each
returns; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawhouse.llm.hot_keys import join_per_key
from pawhouse.llm.html_blocks import read_page
from pawhouse.llm.words import mix, word_hashes

#: A template stands in at least this many articles of a host, and in this share of them.
MIN_ARTICLES = 5
MIN_SHARE = 0.1
#: Of the pages that hold a template, at least this share differ in their article.
MIN_DIFFERENT = 0.3

_SHINGLE = 5
_STEP = np.uint64(0x2545F4914F6CDD1D)


def host(url: Column | str) -> Column:
    """The lower-case host name of an absolute URL, null if it has none."""
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    return F.when(found != "", found)


def _article_keys(texts: list[str]) -> list[int]:
    """The least shingle hash of every text (0 for one without words)."""
    hashes, offsets = word_hashes(pa.array(texts, pa.string()))
    keys = []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        size = min(_SHINGLE, b - a)
        found = np.zeros(b - a - size + 1 if size else 1, np.uint64)
        for k in range(size):
            found = found * _STEP + hashes[a + k:a + k + len(found)]
        keys.append(int(mix(found).min().view(np.int64)) if size else 0)
    return keys


def _subtree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, subtree, article) for every element with text, and subtree 0 for the page itself."""
    for batch in batches:
        hosts, found, texts = [], [], []
        for name, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            page = read_page(html.as_py() or "")
            hosts.append(name)
            found.append(np.unique(np.array([0] + [h for _, h in page.elements], np.uint64)).view(np.int64))
            texts.append(" ".join(text for text, _ in page.blocks))
        sizes = [len(f) for f in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(hosts, object), sizes), pa.string()), pa.array(np.concatenate([*found, np.zeros(0, np.int64)])),
             pa.array(np.repeat(np.array(_article_keys(texts), np.int64), sizes))], names=["host", "subtree", "article"])


def site_templates(pages: DataFrame, min_articles: int = MIN_ARTICLES, min_share: float = MIN_SHARE) -> DataFrame:
    """The subtrees that recur across articles of a host: (host, templates array, n_pages).

    A host has few of them, as each stands in a good share of its pages.
    """
    rows = (pages.select(host(F.col("url")).alias("host"), "html").where("host is not null")
            .mapInArrow(_subtree_rows, "host string, subtree bigint, article bigint"))
    counted = (rows.groupBy(F.xxhash64("host").alias("site"), "subtree", "article").agg(F.count("*").alias("n"), F.min("host").alias("host"))
               .groupBy("site", "subtree").agg(F.sum("n").alias("n_pages"), F.count("*").alias("n_articles"), F.min("host").alias("host"))
               .where((F.col("subtree") == 0) | ((F.col("n_articles") >= min_articles) & (F.col("n_articles") >= MIN_DIFFERENT * F.col("n_pages")))))
    per_host = counted.groupBy("host").agg(
        F.max(F.when(F.col("subtree") == 0, F.col("n_articles"))).alias("articles"),
        F.max(F.when(F.col("subtree") == 0, F.col("n_pages"))).alias("n_pages"),
        F.collect_list(F.when(F.col("subtree") != 0, F.struct("subtree", "n_articles"))).alias("shared"))
    shared = F.filter("shared", lambda s: s.n_articles >= min_share * F.col("articles"))
    return per_host.select("host", F.transform(shared, lambda s: s.subtree).alias("templates"), "n_pages")


def article_text(html: str | None, templates: set[int]) -> str:
    """The blocks of a page outside the subtrees in ``templates``, one per line."""
    page = read_page(html or "")
    if not templates:
        return "\n".join(text for text, _ in page.blocks)
    dropped = []
    for parent, subtree in page.elements:
        dropped.append(subtree in templates or (parent >= 0 and dropped[parent]))
    return "\n".join(text for text, at in page.blocks if not dropped[at])


def _text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known = [set(np.array(t, np.int64).view(np.uint64).tolist()) if t else set() for t in batch.column("templates").to_pylist()]
        texts = [article_text(html.as_py(), t) for html, t in zip(batch.column("html"), known, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html): page_id, url, text."""
    templates = site_templates(pages)
    keyed = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host(F.col("url")).alias("host"))
    found = join_per_key(keyed, templates, "host", "n_pages")
    kind = pages.schema["page_id"].dataType.simpleString()
    return found.select("page_id", "url", "html", "templates").mapInArrow(_text_rows, f"page_id {kind}, url string, text string")
