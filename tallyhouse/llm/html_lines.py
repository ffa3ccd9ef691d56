"""Convert streaming HTML parser events into lines of text with tag counts."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by their HTML semantics.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table th tr ul".split()
)
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select "
    "style svg template textarea title video".split()
)
# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Attribute keywords that mark boilerplate. Layout words also appear on full-page wrappers, such as
# "layout-sidebar", so a nested article overrides them.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adsense adslot adunit advert adverts advertisement advertising alertdialog "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies dialog disqus gdpr modal newsletter pagination popup promo recommended related "
    "replies reply respond responses share sharing signup social sponsor sponsored "
    "subscribe".split()
)
_LAYOUT_WORDS = frozenset(
    "alert aside banner copyright foot footer header masthead menu nav navbar navigation notice "
    "search side sidebar toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
# Modifier names, which describe an element's features or state rather than its role.
_MODIFIER_NAME_PATTERN = re.compile(
    r"\b(?:has|with|without|no|tag|category)[-_]|[-_](?:disabled|enabled|free|supported)$"
    r"|^comments[-_](?:closed|open)$"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Headings that introduce a comments section.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"\d* ?(?:(?:reader )?comments?|comentarios|commentaires|kommentare|leave a (?:comment|reply))"
    r"[ :(\d)]*",
    re.IGNORECASE,
)

# Separators between the headline and the site name in a page title.
_TITLE_SEPARATOR_PATTERN = re.compile(r" (?:[-|–—·»]|::) ")

_FEED_CHARACTERS = 1 << 16


@dataclass(eq=False)
class Region:
    """A container element that groups lines. Everything inside an article is one region."""

    tag: str = ""
    style: str = ""
    parent: "Region | None" = field(default=None, repr=False)
    first_line: int = 0
    end_line: int = 0
    has_paragraph: bool = False

    def holds(self, index: int) -> bool:
        """Return whether the region contains the line at `index`, at any depth."""
        return self.first_line <= index < self.end_line

    def widened_to(self, index: int) -> "Region":
        """Return the nearest region, this one or an ancestor, that contains the line at `index`."""
        region = self
        while not region.holds(index):
            region = region.parent
        return region

    @property
    def is_page(self) -> bool:
        """Whether the region is the whole page, and so does not imply its lines are related."""
        return self.tag in ("", "body")


class Line(NamedTuple):
    """The text between two block boundaries.

    `block` is the enclosing block tag. `claim` is the content priority: 2 inside an article, 1
    elsewhere in the main element, and 0 outside both. `is_furniture` marks boilerplate, and
    `is_title` marks a line that matches the page title.
    """

    text: str
    tags: int
    link_characters: int
    is_furniture: bool
    is_title: bool
    claim: int
    block: str
    region: Region

    @property
    def is_headline(self) -> bool:
        """Whether the line is an `h1` or matches the page title."""
        return self.block == "h1" or self.is_title

    @property
    def own_characters(self) -> int:
        """The number of non-link characters, or 0 for a boilerplate line."""
        return 0 if self.is_furniture else max(len(self.text) - self.link_characters, 0)

    @property
    def is_mostly_links(self) -> bool:
        """Whether links make up more than half of the text."""
        return 2 * self.link_characters > len(self.text)


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str
    block: str
    region: Region
    excluded: bool = False
    in_layout: bool = False
    in_link: bool = False
    in_story: bool = False
    claim: int = 0


def parse_lines(html: str) -> list[Line]:
    """Parse a page into non-empty text lines, in document order. Tolerates malformed markup."""
    parser = _LineParser()
    for start in range(0, len(html), _FEED_CHARACTERS):
        parser.feed(html[start : start + _FEED_CHARACTERS])
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = [_Element("", "", Region())]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._tags = self._link_characters = 0
        self._first: _Element | None = None
        self._title: list[str] = []
        self._headlines: set[str] = set()

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block, ()):
                self._close(self._open[-1].block)
            self._end_line()
        elif tag == "br":
            self.handle_data(" ")
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if self._open_tags[tag] and (tag in _BLOCK_TAGS or self._may_close_inline(tag)):
            self._close(tag)
        if tag in _BLOCK_TAGS:
            self._end_line()
        elif tag == "title":
            self._headlines = self._headlines or _extract_title_headlines(
                "".join(self._title)
            )
            self._title = []

    def handle_data(self, data):
        element = self._open[-1]
        if element.tag == "title":
            self._title.append(data)
        if element.excluded:
            return
        if self._first is None or self._first.in_layout and not element.in_layout:
            if data.isspace():
                return
            self._end_line()
            self._first = element
        if element.in_layout == self._first.in_layout:
            self._text.append(data)
            self._link_characters += len(data.strip()) * element.in_link

    def close(self):
        super().close()
        self._end_line()
        for element in self._open:
            element.region.end_line = len(self.lines)

    def parse_marked_section(self, i, report=True):
        """Parse `<![...]>` as a comment, as browsers do. The base class raises on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def _end_line(self) -> None:
        """Flush the current line. If it has no text, its tag count carries over to the next."""
        if (first := self._first) is None:
            return
        text = " ".join("".join(self._text).split())
        counts = self._tags, self._link_characters
        roles = (
            first.in_layout,
            text in self._headlines and not self._link_characters,
            first.claim,
        )
        self.lines.append(Line(text, *counts, *roles, first.block, first.region))
        first.region.has_paragraph |= first.block == "p" and not first.in_layout
        self._text, self._tags, self._link_characters, self._first = [], 0, 0, None
        if first.block in ("h2", "h3", "h4") and _COMMENTS_HEADING_PATTERN.fullmatch(
            text
        ):
            self._open[-1] = self._open[-1]._replace(excluded=True)

    def _may_close_inline(self, tag: str) -> bool:
        """Return whether an inline end tag can be applied.

        A misnested `</b>` must not close the blocks opened after its start tag.
        """
        return (
            tag not in ("b", "em", "font", "i", "strong", "u")
            or self._open[-1].tag == tag
        )

    def _close(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in _BLOCK_TAGS:
                self._end_line()
            if element.region is not self._open[-1].region:
                element.region.end_line = len(self.lines)
            if element.tag == tag:
                return

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        words = (
            _extract_name_words(attributes)
            if attributes and tag not in ("html", "body")
            else set()
        )
        role = attributes.get("role") or tag
        priority = {"article": 2, "main": 1}.get(role, 0)

        is_decorative = tag in _BLOCK_TAGS and attributes.get("aria-hidden") == "true"
        if priority or tag == "h1" and parent.in_story:
            in_layout = False
        elif (
            tag in ("header", "form")
            or words & _LAYOUT_WORDS
            or is_decorative
            and parent.in_story
        ):
            in_layout = True
        else:
            in_layout = parent.in_layout and not (
                parent.tag == "form" and words & _CONTENT_WORDS
            )

        region = parent.region
        if tag in _CONTAINER_TAGS and parent.claim < 2:
            region = Region(tag, attributes.get("class") or "", region, len(self.lines))

        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        excluded = (
            parent.excluded
            or tag in _NON_CONTENT_TAGS
            or words & _BOILERPLATE_WORDS
            or hidden
        )
        # HTML represents reader comments as articles nested in the article they respond to.
        is_comment = priority == parent.claim == 2 and region.has_paragraph
        return _Element(
            tag=tag,
            block=tag if tag in _BLOCK_TAGS else parent.block,
            region=region,
            excluded=bool(excluded) or is_comment,
            in_layout=in_layout,
            in_link=parent.in_link or tag == "a" and "href" in attributes,
            in_story=parent.in_story or bool(priority or words & _ARTICLE_WORDS),
            claim=max(priority, parent.claim),
        )


def _extract_title_headlines(title: str) -> set[str]:
    """Return candidate headlines: the full title, and the title without the site name.

    Single-word candidates are assumed to be the site name and are dropped.
    """
    full_title = " ".join(title.split())
    longest_part = max(_TITLE_SEPARATOR_PATTERN.split(full_title), key=len)
    return {text for text in (full_title, longest_part) if " " in text}


def _extract_name_words(attributes: dict[str, str | None]) -> set[str]:
    """Tokenize an element's identifying attributes into lowercase words.

    Modifiers such as "has-sidebar" and multi-word ARIA labels are ignored.
    """
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "itemprop", "role")
    )
    if (label := attributes.get("aria-label") or "").isalpha():
        names += f" {label}"
    filtered = " ".join(
        name for name in names.split() if not _MODIFIER_NAME_PATTERN.search(name)
    )
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(filtered)}
