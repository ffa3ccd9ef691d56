"""Extract the main text of web pages using text-to-tag ratios.

This follows Weninger et al., "CETR: Content Extraction via Tag Ratios" (2010). Lines end at block
boundaries instead of line breaks, so minified pages work too. Lines with high text density are used
to select whole regions of the page, which preserves an article's headings and short paragraphs.
"""

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.documents import to_utf8, with_row_results
from tallyhouse.llm.html_asides import are_matching_siblings, find_asides, is_prose
from tallyhouse.llm.html_lines import Line, Region, parse_lines


def extract_text(pages_df: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add `text`, the main text of each full page in `html`, and `n_chars`, its code point count.

    Blocks are joined by one space, with whitespace collapsed and character references decoded.
    `sigma` is the smoothing width in lines. A null or empty page, or one without content, produces
    an empty string. If two regions are equally dense, the first is selected. Rows are processed
    independently, so duplicate rows produce duplicate results. Existing `text` and `n_chars`
    columns are overwritten; all others pass through unchanged, including nulls.
    """

    def extract_page(html: bytes) -> tuple[str, int]:
        text = extract_main_text(html.decode(errors="replace"), sigma)
        return text, len(text)

    return with_row_results(
        pages_df, extract_page, [to_utf8("html")], "text string, n_chars long"
    )


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text from a single HTML page."""
    lines = parse_lines(html)
    for index in np.flatnonzero(find_asides(lines)):
        lines[index] = lines[index]._replace(is_furniture=True)
    ratios = tag_ratios(lines)
    if not ratios.any():
        return ""
    candidates = np.flatnonzero(ratios)
    smoothed = gaussian_smooth(ratios, sigma)
    threshold = min(cluster_threshold(smoothed), smoothed[candidates].max())

    region_scores: Counter[Region] = Counter()
    for index in candidates[smoothed[candidates] >= threshold]:
        region_scores[_get_scoring_region(lines[index])] += len(lines[index].text)
    return " ".join(line.text for line in _select_content_lines(lines, region_scores))


def tag_ratios(lines: list[Line]) -> np.ndarray:
    """Compute the ratio of non-link characters to tags for each line.

    The ratio is zero for boilerplate, or if the markup places the main content elsewhere.
    """
    sizes = [line.own_characters for line in lines]
    max_priority = max(
        (line.claim for line, size in zip(lines, sizes) if size > 0), default=0
    )
    return np.array(
        [
            size * (line.claim == max_priority) / max(line.tags, 1)
            for line, size in zip(lines, sizes)
        ]
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted mean of each value's neighbourhood."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weighted = np.convolve(values, kernel)
    weights = np.convolve(np.ones(len(values)), kernel)
    return (weighted / weights)[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the threshold of the best two-cluster split, with the lower centroid fixed at zero."""
    sums = np.cumsum(np.sort(values)[::-1])
    means = sums / np.arange(1, len(values) + 1)
    return float(means[np.argmax(sums * means)] / 2)


def _get_scoring_region(line: Line) -> Region:
    """Return the region a line is scored under, treating single-line wrappers as paragraphs."""
    region = line.region
    while region.end_line - region.first_line == 1 and region.parent:
        if region.tag in ("article", "main") or region.parent.is_page:
            break
        region = region.parent
    return region


def _select_content_lines(
    lines: list[Line], region_scores: Counter[Region]
) -> list[Line]:
    """Select the lines of the top-scoring region, the siblings that continue it, and the intro."""
    best = max(region_scores, key=region_scores.get)
    headline_index = _find_preceding_headline(lines, best)
    # Matching divs with no class are a weak signal unless they share a container with the headline.
    shares_container = (
        headline_index is not None and not best.widened_to(headline_index).is_page
    )

    def is_continuation(region: Region) -> bool:
        has_markup_hint = (
            best.tag == "section" or best.tag == "div" and bool(best.style)
        )
        has_related_prose = (
            shares_container and region.has_paragraph and region in region_scores
        )
        return are_matching_siblings(region, best) and (
            has_markup_hint or has_related_prose
        )

    def is_content(line: Line) -> bool:
        return not line.is_furniture and (
            line.region is best or not line.is_mostly_links
        )

    parts = [best, *filter(is_continuation, {line.region for line in lines})]
    start = min(part.first_line for part in parts)
    end = max(part.end_line for part in parts)
    body = [line for line in lines[start:end] if is_content(line)]
    if (
        headline_index is None
        or headline_index >= start
        or any(line.is_headline for line in body)
    ):
        return body
    return [
        *_select_intro_lines(lines[headline_index:start], best, shares_container),
        *body,
    ]


def _find_preceding_headline(lines: list[Line], region: Region) -> int | None:
    """Return the index of the last headline before a region, if there is one."""
    indices = reversed(range(region.first_line))
    return next(
        (i for i in indices if lines[i].is_headline and lines[i].own_characters), None
    )


def _select_intro_lines(
    lines: list[Line], body: Region, shares_container: bool
) -> list[Line]:
    """Select the headline (the first of `lines`) and its lead paragraphs, if they introduce `body`.

    Without a shared container, other text in between indicates that the headline belongs to the
    site rather than the article.
    """
    headline, *rest = lines

    def is_lead_paragraph(line: Line) -> bool:
        in_related_region = line.region is headline.region or line.region.holds(
            body.first_line
        )
        return in_related_region and line.block == "p" and is_prose(line)

    if shares_container:
        return [headline, *filter(is_lead_paragraph, rest)]
    return (
        [headline]
        if all(line.is_furniture or line.is_mostly_links for line in rest)
        else []
    )
