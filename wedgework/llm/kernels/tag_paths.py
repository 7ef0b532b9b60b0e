"""Main content extraction using tag-path ratios (based on Wu et al., CIKM 2013).

Content blocks share a few root-to-leaf tag paths and have long, punctuated text, while boilerplate
is short, link-heavy or unpunctuated. Scoring whole paths rather than individual blocks keeps a
one-word paragraph along with its longer siblings.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from wedgework.llm.kernels.html_blocks import HEADING_TAGS, Block, Element

# Tags, and words in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies discussion disqus footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    respond share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)
_CONTENT_TAGS = frozenset(["article", "main"])
# Structural tags within a body of text, treated as part of the same content as their parent.
_INNER_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figure li ol p pre section table tbody thead tr ul".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?。、，；：！？،؟।]")

# Decay factors for propagating a path's ratios one level out of or into a container.
_OUTWARD, _INWARD = 0.15, 0.9
# Score multiplier inside <article> or <main>. As long as the threshold is at most its reciprocal,
# the path with the best ratios is still selected.
_ARTICLE_BONUS = 2


@dataclass(eq=False, slots=True)
class _TagPath:
    """A tag path with aggregate statistics for its own blocks and for its subtree."""

    tag: str
    words: frozenset[str]
    parent: _TagPath | None
    n_blocks: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_marks: int = 0
    n_chars_below: int = 0
    holds_headline: bool = False
    in_article: bool = False
    is_furniture: bool = False


def select_content(
    elements: Sequence[Element], blocks: Sequence[Block], threshold: float
) -> list[str]:
    """Return the text of blocks whose path scores at least `threshold` times the page's top score.

    Scores inside `<article>` or `<main>` are boosted. Boilerplate and link lists are always
    dropped, and any other heading directly before content is always kept.
    """
    paths, block_paths = _aggregate_by_path(elements, blocks)
    _mark_boilerplate(paths)
    candidates = [
        p for p in paths if p.n_blocks and not p.is_furniture and p.tag != "a"
    ]
    text_ratios = _smooth_ratios(
        paths, {p: _path_ratio(p.n_chars - p.n_link_chars, p) for p in candidates}
    )
    punct_ratios = _smooth_ratios(
        paths, {p: _path_ratio(p.n_marks, p) for p in candidates}
    )
    scores = {
        p: math.sqrt((1 + text_ratios[p]) * (1 + punct_ratios[p])) for p in candidates
    }
    scores = {
        p: score * (_ARTICLE_BONUS if p.in_article else 1)
        for p, score in scores.items()
    }
    cutoff = threshold * max(scores.values(), default=0)

    content, precedes_content = [], False
    for block, path in zip(reversed(blocks), reversed(block_paths)):
        if not path.is_furniture:
            is_content_heading = precedes_content and path.tag in HEADING_TAGS
            if precedes_content := is_content_heading or scores.get(path, -1) >= cutoff:
                content.append(block.text)
    return content[::-1]


def _aggregate_by_path(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> tuple[list[_TagPath], list[_TagPath]]:
    """Aggregate block statistics by tag path, ignoring digits in class, id and role names.

    Returns the distinct paths, parents first, and the path of each block.
    """
    paths_by_key: dict[tuple, _TagPath] = {}

    def get_or_create_path(*key: object) -> _TagPath:
        return paths_by_key.get(key) or paths_by_key.setdefault(key, _TagPath(*key))

    element_paths: dict[Element, _TagPath] = {}
    for elem in elements:
        words = frozenset(word.lower() for word in _NAME_WORD.findall(elem.names))
        element_paths[elem] = get_or_create_path(
            elem.tag, words, element_paths.get(elem.parent)
        )
    block_paths = []
    for block in blocks:
        path = element_paths[block.element]
        # Blocks with high link density get a separate path that is never selected as content.
        if 2 * block.n_link_chars > len(block.text) and path.tag not in ("h1", "p"):
            path = get_or_create_path("a", frozenset(), path)
        path.n_blocks += 1
        path.n_chars += len(block.text)
        path.n_link_chars += block.n_link_chars
        path.n_marks += len(_PUNCTUATION.findall(block.text))
        block_paths.append(path)
    return list(paths_by_key.values()), block_paths


def _mark_boilerplate(paths: Sequence[_TagPath]) -> None:
    """Flag paths inside boilerplate (menus, notices, etc.) and paths inside an article."""
    for path in reversed(paths):
        path.n_chars_below += path.n_chars
        if path.parent:
            path.parent.n_chars_below += path.n_chars_below
            path.parent.holds_headline |= path.holds_headline or path.tag in (
                "h1",
                "main",
            )
    for path in paths[1:]:
        markers = path.words & _BOILERPLATE_WORDS | {path.tag} & _BOILERPLATE_TAGS
        if path.parent.in_article:
            markers -= {"header"}
        # Some layouts wrap the whole page in a form or a container named like "with-sidebar".
        is_large = (
            path.tag == "article" or 2 * path.n_chars_below > paths[0].n_chars_below
        )
        wraps_page = path.tag in ("html", "body", "main") or (
            path.holds_headline and is_large
        )
        path.is_furniture = path.parent.is_furniture or (
            bool(markers) and not wraps_page
        )
        path.in_article = path.parent.in_article or path.tag in _CONTENT_TAGS


def _path_ratio(total: int, path: _TagPath) -> float:
    """Return the geometric mean of a path's total and its per-block average."""
    return total / math.sqrt(path.n_blocks)


def _smooth_ratios(
    paths: Sequence[_TagPath], ratios: dict[_TagPath, float]
) -> dict[_TagPath, float]:
    """Propagate ratios through the path tree with decay, keeping the maximum at each path.

    Headings, lists and tables thus score close to their sibling paragraphs, while ratios decay
    sharply outside their common container.
    """
    smoothed = {path: ratios.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        is_within_text = path.tag in _INNER_TAGS or path.parent.tag == "article"
        propagated = smoothed[path] * (1 if is_within_text else _OUTWARD)
        smoothed[path.parent] = max(smoothed[path.parent], propagated)
    for path in paths[1:]:
        is_page_region = (
            path.parent.tag in ("", "html", "body") and path.tag not in _INNER_TAGS
        )
        propagated = smoothed[path.parent] * (_OUTWARD if is_page_region else _INWARD)
        smoothed[path] = max(smoothed[path], propagated)
    return smoothed
