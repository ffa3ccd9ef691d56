"""Detect boilerplate that tags and attributes do not identify: teasers, comments and menus."""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np

from tallyhouse.llm.html_lines import Line, Region
from tallyhouse.llm.ranges import coverage_mask

# Minimum non-link characters for a line to count as prose without sentence-ending punctuation.
MIN_PROSE_CHARACTERS = 80
# Minimum number of consecutive link-only lines that count as a menu.
MIN_MENU_LINES = 3

# Tags that introduce a section, list or figure, and so are never treated as bylines.
_LEADING_BLOCK_TAGS = frozenset("caption dt figcaption h1 h2 h3 h4 h5 h6 li th".split())
_SENTENCE_ENDS = tuple(".!?…。")
# Typical byline text besides the author's name: a reporting verb, "ago", a date or a time of day.
_BYLINE_PATTERN = re.compile(
    r"\b(?:ago|commented|replied|said|says|writes|wrote)\b|\d+[-/.]\d+[-/.]\d+|\d:\d\d"
)


def find_asides(lines: list[Line]) -> np.ndarray:
    """Return a boolean mask of the lines that the page structure places outside the article."""
    regions = [*_find_teasers(lines), *_find_comment_regions(lines)]
    spans = [(region.first_line, region.end_line) for region in regions]
    spans += [*_find_menus(lines), *_find_ranges_outside_article(lines)]
    starts, ends = np.array(spans, np.intp).reshape(-1, 2).T
    return coverage_mask(len(lines), starts, ends)


def are_matching_siblings(left: Region, right: Region) -> bool:
    """Return whether two regions have the same parent, tag and class."""
    return _markup_key(left) == _markup_key(right)


def is_prose(line: Line) -> bool:
    """Return whether a line has non-link content that is long enough or ends a sentence."""
    is_sentence = line.own_characters > 0 and line.text.endswith(_SENTENCE_ENDS)
    return is_sentence or line.own_characters >= MIN_PROSE_CHARACTERS


def _find_teasers(lines: list[Line]) -> set[Region]:
    """Find articles that start with a link and have less text than a region with a headline."""
    sizes: Counter[Region] = Counter()
    for line in lines:
        sizes[line.region] += line.own_characters * (not line.is_headline)
    main_size = max(
        (sizes[line.region] for line in lines if line.is_headline), default=0
    )
    shorter = {
        line.region
        for line in lines
        if line.claim == 2 and sizes[line.region] < main_size
    }
    return {region for region in shorter if lines[region.first_line].is_mostly_links}


def _find_ranges_outside_article(lines: list[Line]) -> Iterator[tuple[int, int]]:
    """Yield the line ranges before and after the article whose headline matches the page title.

    Everything above the headline is excluded. If one element contains the headline and several
    paragraphs, everything below it is excluded too, unless a continuation or a full body follows.
    """
    if (headline_index := _find_title_headline(lines)) is None:
        return
    prose_indices = [
        i for i in range(headline_index + 1, len(lines)) if is_prose(lines[i])
    ]
    if not prose_indices:
        return
    yield 0, headline_index
    article = lines[headline_index].region.widened_to(prose_indices[0])
    num_paragraphs = sum(map(article.holds, prose_indices))
    trailing_counts = Counter(lines[i].region for i in prose_indices[num_paragraphs:])
    if trailing_counts and num_paragraphs >= max(2, *trailing_counts.values()):
        next_region = next(iter(trailing_counts))
        if trailing_counts[next_region] == 1 and not _continues_article(
            next_region, article
        ):
            yield article.end_line, len(lines)


def _find_title_headline(lines: list[Line]) -> int | None:
    """Return the index of the only line matching the page title, unless it may be the site name."""
    title_indices = [
        i for i, line in enumerate(lines) if line.is_title and not line.is_furniture
    ]
    if len(title_indices) != 1:
        return None
    [index] = title_indices
    has_competing_line = any(
        line.own_characters
        and (line.claim > lines[index].claim or line.is_headline and i > index)
        for i, line in enumerate(lines)
    )
    sizes = [line.own_characters for line in lines]
    may_be_footer = lines[index].block != "h1" and sum(sizes[:index]) > sum(
        sizes[index:]
    )
    return None if has_competing_line or may_be_footer else index


def _continues_article(region: Region, article: Region) -> bool:
    return are_matching_siblings(region, article) and (
        article.tag == "section" or bool(article.style)
    )


def _find_comment_regions(lines: list[Line]) -> Iterator[Region]:
    """Yield the regions holding reader comments on an article (a headline followed by prose).

    A byline alone is not enough, since a section or article body can have one too. Outside the
    article's region, a comment must have matching siblings or follow more than a lead paragraph.
    Inside it, a comment must have matching siblings and a byline that matches `_BYLINE_PATTERN`.
    """
    candidates = list(_find_byline_regions_after_prose(lines))
    sibling_counts = Counter(_markup_key(region) for region, _, _ in candidates)
    for region, article, num_paragraphs in candidates:
        is_repeated = sibling_counts[_markup_key(region)] > 1
        if article.holds(region.first_line):
            if is_repeated and _BYLINE_PATTERN.search(lines[region.first_line].text):
                yield region
        elif (is_repeated or num_paragraphs > 1) and not _continues_article(
            region, article
        ):
            yield region


def _find_byline_regions_after_prose(
    lines: list[Line],
) -> Iterator[tuple[Region, Region, int]]:
    """Find regions that start with a byline and contain no headline.

    Yields tuples of (region, preceding article, number of article paragraphs seen so far).
    """
    headlines_before = np.cumsum([0, *(line.is_headline for line in lines)])
    headline, article, num_paragraphs = None, None, 0
    for index, line in enumerate(lines):
        if line.is_headline and not line.is_furniture:
            headline, article, num_paragraphs = line, None, 0
        elif headline and is_prose(line):
            article = article or headline.region.widened_to(index)
            num_paragraphs += article.holds(index)
        elif article and index + 1 < len(lines) and _is_byline(line):
            region = line.region.widened_to(index + 1)
            has_headline = headlines_before[region.end_line] > headlines_before[index]
            if (
                region.first_line == index
                and not has_headline
                and line.claim <= headline.claim
            ):
                yield region, article, num_paragraphs


def _is_byline(line: Line) -> bool:
    return (
        len(line.text) < MIN_PROSE_CHARACTERS and line.block not in _LEADING_BLOCK_TAGS
    )


def _find_menus(lines: list[Line]) -> Iterator[tuple[int, int]]:
    """Yield a range for each link line in a long run, or directly in a div (typical of ads)."""
    for is_link, indices in groupby(range(len(lines)), lambda i: _is_link(lines[i])):
        run = list(indices) if is_link else []
        for index in run:
            if len(run) >= MIN_MENU_LINES or lines[index].block == "div":
                yield index, index + 1


def _is_link(line: Line) -> bool:
    return 10 * line.link_characters >= 9 * len(line.text) and not line.is_headline


def _markup_key(region: Region) -> tuple[Region | None, str, str]:
    return region.parent, region.tag, region.style
