"""Extract the main text of web pages, using a per-host vote on the DOM path that contains it.

A single page can mislead: a short article may appear next to a long notice. But a host's pages
share a template, so the path with the most page-specific text on most of them is the article's.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    inline,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    struct,
)

from dishledger.llm.batches import map_batches, get_texts
from dishledger.llm.html_page import CONTAINER_TAGS, Element, Page
from dishledger.operators.joins import lookup
from dishledger.scratch import pin

_PATH_SEPARATOR = " > "
# Fraction of a container's score that propagates to its parent.
_SCORE_DECAY = 1 / 3
# Maximum number of paths a page can vote for.
_MAX_CANDIDATE_PATHS = 3
# Maximum combined size of a host and its path in the broadcast table.
_BROADCAST_ROW_BYTES = 1024


def extract_main_text(
    pages: DataFrame, paths: DataFrame | None = None, *, busy_hosts: int = 50_000
) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text`, and the `path` it was extracted from.

    The path is looked up by host in `paths`, which defaults to `infer_host_paths(pages)`. A page
    without a host, or without that path, falls back to its highest-scoring container. Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are removed,
    even inside the article. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined with newlines.

    Paths for the top `busy_hosts` hosts by page count are broadcast, so their pages avoid a
    shuffle. Only the remaining pages use a shuffle join, which therefore has no hot keys.

    Pages are never truncated. A page whose `html` is null or has no article gets an empty text.
    Every input row produces an output row, including duplicates and rows with a null ID or URL.
    """

    def extract_batch(batch: pa.RecordBatch) -> list:
        texts, used_paths = zip(
            *map(_extract_page_text, get_texts(batch), batch["path"].to_pylist())
        )
        return [batch["page_id"], batch["url"], texts, used_paths]

    paths = pin(infer_host_paths(pages)) if paths is None else paths
    with_host = pages.select(
        "page_id", "url", col("html").alias("text"), _extract_host()
    )
    with_path = _with_host_paths(with_host, paths.select("host", "path"), busy_hosts)
    return map_batches(
        with_path, extract_batch, "page_id long, url string, text string, path string"
    )


def infer_host_paths(pages: DataFrame) -> DataFrame:
    """Return each `host` with its top-voted `path` and that path's `votes`.

    Each page splits one vote among its best paths in proportion to their scores. Votes are
    deduplicated by the text at each path, so boilerplate and duplicate pages gain no extra weight.
    Ties go to the lexicographically smallest path.
    """

    def compute_votes(batch: pa.RecordBatch) -> list:
        return [
            batch["host"],
            [_compute_path_votes(Page(html)) for html in get_texts(batch)],
        ]

    page_votes = map_batches(
        pages.select(_extract_host(), col("html").alias("text")).dropna(),
        compute_votes,
        "host string, ballot array<struct<path: string, digest: binary, share: double>>",
    )
    # Decimal sums are order-independent, so reruns select the same path.
    return (
        page_votes.select("host", inline("ballot"))
        .groupBy("host", "path", "digest")
        .agg(F.max("share").cast("decimal(7, 6)").alias("share"))
        .groupBy("host", "path")
        .agg(F.sum("share").alias("votes"))
        .groupBy("host")
        .agg(F.min(struct(-col("votes"), "path", "votes")).alias("winner"))
        .select("host", "winner.path", "winner.votes")
    )


def _with_host_paths(pages: DataFrame, paths: DataFrame, busy_hosts: int) -> DataFrame:
    """Join each page to its host's `path`. Null hosts are treated as one host with no path."""
    pages = pages.fillna("", "host")
    host_counts = lookup(pages.groupBy("host").count(), paths, "host")
    broadcastable = host_counts.filter(
        octet_length(concat_ws("", "host", "path")) <= _BROADCAST_ROW_BYTES
    )
    hot_hosts = broadcast(
        pin(
            broadcastable.orderBy(desc("count"), "host").limit(busy_hosts).drop("count")
        )
    )
    remaining_pages = lookup(pages.join(hot_hosts, "host", "left_anti"), paths, "host")
    return pages.join(hot_hosts, "host").unionByName(remaining_pages)


def _extract_host() -> Column:
    host = regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return nullif(lower(host), lit("")).alias("host")


def _compute_path_votes(page: Page) -> list[tuple[str, bytes, float]]:
    """Return votes keyed by each path's longest block, so a wrapped notice still deduplicates."""
    candidates = _find_best_paths(page)
    total = sum(score for _, score in candidates)
    longest_blocks = (
        max(_get_blocks_at_path(page, path), key=len, default="")
        for path, _ in candidates
    )
    return [
        (path, xxhash.xxh3_64_digest(block.encode()), score / total)
        for (path, score), block in zip(candidates, longest_blocks)
    ]


def _extract_page_text(html: str, path: str | None) -> tuple[str, str | None]:
    page = Page(html)
    if path is not None and (blocks := _get_blocks_at_path(page, path)) is not None:
        return "\n".join(blocks), path
    if candidates := _find_best_paths(page):
        fallback_path, _ = candidates[0]
        return "\n".join(_get_blocks_at_path(page, fallback_path)), fallback_path
    return "", None


def _score_elements(page: Page) -> dict[Element, float]:
    """Score each element by the amount of non-link text it contains.

    Text counts fully for its nearest container and decays with each enclosing one. No decay applies
    to unnamed sections, or to anything inside an article or the headline's container.
    """
    scores: dict[Element, float] = defaultdict(float)
    for run in page.runs:
        scores[run.element] += 0 if run.element.linked else len(run.text.strip())
    root, *elements = page.elements
    in_article = {e.parent for e in elements if e.tag == "h1" and not e.furniture} - {
        root
    }
    for element in elements:
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
    for element in reversed(elements):
        skip_decay = element.step == "section" or element.parent in in_article
        decay = _SCORE_DECAY if element.tag in CONTAINER_TAGS and not skip_decay else 1
        scores[element.parent] += scores[element] * decay
    return scores


def _find_best_paths(page: Page) -> list[tuple[str, float]]:
    """Return the highest-scoring container paths, best first, with none nested in another."""
    scores, (root, *elements) = _score_elements(page), page.elements
    # The first element with a given path is the canonical element for that path.
    canonical = {None: None}
    by_step = {}
    scores_by_path = defaultdict(list)
    for element in page.elements:
        canonical[element] = by_step.setdefault(
            (canonical[element.parent], element.step), element
        )
        if scores[element] and (element.tag in CONTAINER_TAGS or element is root):
            scores_by_path[canonical[element]].append(scores[element])
    # Penalize repeated elements, which are more often comments or teasers than an article.
    totals = Counter(
        {
            first: (
                sum(path_scores) / len(path_scores) ** 0.5
                if first.is_named
                else max(path_scores)
            )
            for first, path_scores in scores_by_path.items()
        }
    )

    candidates = []
    while totals and len(candidates) < _MAX_CANDIDATE_PATHS:
        ((best, score),) = totals.most_common(1)
        ancestors, descendants = [best], {best}
        while ancestors[-1] is not root:
            ancestors.append(canonical[ancestors[-1].parent])
        for element in elements:
            if canonical[element.parent] in descendants:
                descendants.add(canonical[element])
        for overlapping in descendants.union(ancestors):
            totals.pop(overlapping, None)
        candidates.append(
            (
                _PATH_SEPARATOR.join(element.step for element in reversed(ancestors)),
                score,
            )
        )
    return candidates


def _get_blocks_at_path(page: Page, path: str) -> list[str] | None:
    """Return the text blocks inside the elements matching `path`, or None if none match.

    A path cannot distinguish unnamed siblings, so only the highest-scoring one is used.
    """
    steps = path.split(_PATH_SEPARATOR)
    match_depths: dict[Element | None, int] = {None: 0}
    for element in page.elements:
        depth = match_depths.get(element.parent, len(steps))
        if depth < len(steps) and element.step == steps[depth]:
            match_depths[element] = depth + 1
    matches = [
        element for element, depth in match_depths.items() if depth == len(steps)
    ]
    if not matches:
        return None
    if len(matches) > 1 and not matches[0].is_named:
        matches = [max(matches, key=_score_elements(page).__getitem__)]

    descendants = set(matches)
    for element in page.elements:
        if element.parent in descendants:
            descendants.add(element)
    text_runs = (run for run in page.runs if run.element in descendants)
    blocks = (
        "".join(run.text for run in runs)
        for _, runs in groupby(text_runs, lambda r: r.block)
    )
    return list(filter(None, (" ".join(block.split()) for block in blocks)))
