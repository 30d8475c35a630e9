"""Main text extraction from web pages using tag-path ratios.

Article paragraphs share a tag path and contain long, punctuated text, while boilerplate is spread
over many paths with little text each. The method follows Wu, Li, Hu and Wu, "Web News Extraction
via Path Ratios" (2013), with semantic markup as a prior.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from redletter.llm.batches import Columns, with_text_columns
from redletter.llm.columns import text_or_empty
from redletter.llm.html_blocks import HEADINGS, PROSE_TAGS, Block, TagPath, parse_blocks

PUNCTUATION = ".,;:!?。，、"

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disqus "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)

_OUTSIDE_ARTICLE_PRIOR = 0.05
_FAR_FROM_HEADLINE_PRIOR = 0.3
_DECAY_PER_LEVEL = 0.25
_CONTEXT_SHARE = 2 / 3

Scores = Mapping[TagPath, float]


def extract_main_text(pages: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Extract the article from each row's full ``html`` into ``text``, without a shuffle.

    A path counts as content if its smoothed score is at least ``threshold`` times the page maximum;
    ties are all included. Content blocks have whitespace collapsed and character references
    decoded, and are joined by blank lines in document order. Null, empty or boilerplate-only HTML
    yields empty text. Malformed HTML is parsed best-effort. Rows are processed independently.
    """

    def extract_batch(markup: pa.Array) -> Columns:
        return {
            "text": [_extract_page_text(html, threshold) for html in markup.to_pylist()]
        }

    return with_text_columns(pages, text_or_empty("html"), extract_batch, "text STRING")


def _extract_page_text(html: str, threshold: float) -> str:
    paths, blocks = parse_blocks(html)
    by_path = defaultdict(list)
    for block in blocks:
        by_path[block.path].append(block)

    priors = _compute_priors(paths, by_path)
    raw_scores = {
        p: priors[p] * _content_score(by_path[p]) for p in by_path if priors[p]
    }
    scores = _smooth_scores(paths, raw_scores)
    candidates = [block for block in blocks if block.path in scores]
    for next_block, block in pairwise(reversed(candidates)):
        if block.path.tag in HEADINGS:
            scores[block.path] = max(scores[block.path], scores[next_block.path])

    min_score = threshold * max(scores.values(), default=0)
    return "\n\n".join(
        block.text for block in candidates if scores[block.path] >= min_score
    )


def _content_score(blocks: Sequence[Block]) -> float:
    """Return the geometric mean of total and per-block non-link text and punctuation counts."""
    text = "".join(block.text for block in blocks)
    n_chars = len(text) - sum(block.link_chars for block in blocks)
    n_punct = sum(map(text.count, PUNCTUATION))
    return (
        n_chars * (n_chars / len(blocks)) * (1 + n_punct) * (1 + n_punct / len(blocks))
    ) ** 0.25


def _smooth_scores(
    paths: Sequence[TagPath], raw_scores: Scores
) -> dict[TagPath, float]:
    """Blend each score with the best nearby score to retain an article's short lists and quotes.

    A score propagates to its container in full, then decays with each further level, except into an
    ``article``. It also propagates back down to all descendants, but from the root only to prose.
    """
    context = dict.fromkeys(paths, 0.0) | dict(raw_scores)
    for path in reversed(paths[1:]):
        decay = (
            1
            if path.parent.tag == "article" or path.tag in PROSE_TAGS
            else _DECAY_PER_LEVEL
        )
        context[path.parent] = max(
            context[path.parent], raw_scores.get(path, 0), decay * context[path]
        )
    for path in paths[1:]:
        if path.parent.parent or path.tag in PROSE_TAGS:
            context[path] = max(context[path], context[path.parent])
    return {
        path: _CONTEXT_SHARE * context[path] + (1 - _CONTEXT_SHARE) * score
        for path, score in raw_scores.items()
    }


def _compute_priors(
    paths: Sequence[TagPath], by_path: Mapping[TagPath, Sequence[Block]]
) -> Scores:
    """Assign priors: 0 to boilerplate and link lists, 1 to the article, a low value elsewhere."""
    char_counts = Counter(
        {
            path: sum(len(b.text) - b.link_chars for b in blocks)
            for path, blocks in by_path.items()
        }
    )
    boilerplate = _find_boilerplate_paths(paths, _subtree_totals(paths, char_counts))
    boilerplate |= {
        path
        for path, blocks in by_path.items()
        if path.tag != "h1"
        and char_counts[path] < sum(block.link_chars for block in blocks)
    }
    content_chars = _subtree_totals(
        paths, Counter({p: n for p, n in char_counts.items() if p not in boilerplate})
    )

    default_prior = _OUTSIDE_ARTICLE_PRIOR
    headline = next(
        (path for path in paths if path.tag == "h1" and content_chars[path]), None
    )
    containers = [
        p for p in _ancestors(headline) if content_chars[p] > content_chars[headline]
    ]
    article_paths = set(islice(filter(_is_article, containers), 1))
    article_paths = article_paths or {
        p for p in paths if _is_article(p) and content_chars[p]
    }
    if not article_paths:
        article_paths, default_prior = (
            set(containers[:1] or paths[:1]),
            _FAR_FROM_HEADLINE_PRIOR,
        )
    for path in paths:
        if path.parent in article_paths:
            article_paths.add(path)
    return {
        p: 0 if p in boilerplate else 1 if p in article_paths else default_prior
        for p in paths
    }


def _find_boilerplate_paths(
    paths: Sequence[TagPath], subtree_chars: Counter
) -> set[TagPath]:
    """Return paths marked as boilerplate and their descendants, exempting article wrappers."""
    landmarks = _subtree_totals(
        paths, Counter(p for p in paths if p.tag in ("h1", "main"))
    )
    boilerplate = set()
    for path in paths[1:]:
        markers = (BOILERPLATE_TAGS & {path.tag}) | (BOILERPLATE_NAMES & path.names)
        if path.tag in PROSE_TAGS or (landmarks[path] and _is_article(path.parent)):
            markers -= {"header"}
        has_most_text = 2 * subtree_chars[path] > subtree_chars[paths[0]]
        wraps_article = landmarks[path] and (has_most_text or _is_article(path))
        if path.parent in boilerplate or (markers and not wraps_article):
            boilerplate.add(path)
    return boilerplate


def _ancestors(path: TagPath | None) -> Iterator[TagPath]:
    while path and (path := path.parent):
        yield path


def _is_article(path: TagPath) -> bool:
    return path.tag in ("article", "main")


def _subtree_totals(paths: Sequence[TagPath], counts: Counter) -> Counter:
    totals = counts.copy()
    for path in reversed(paths[1:]):
        if path in totals:
            totals[path.parent] = totals.get(path.parent, 0) + totals[path]
    return totals
