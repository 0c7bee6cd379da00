"""Parse HTML into a flat list of text blocks with shallow features for boilerplate detection."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "in_furniture",
    "page_marks_content",
    "outside_marked_content",
    "container_share",
)

# Inline tags don't end a block, void tags have no end tag, and non-text tags never render as prose.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements implicitly closed by a sibling with the same tag, and containers that group paragraphs.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form main nav section td".split()
)

# Boilerplate is detected by tag, and by keywords in the class, id and role attributes.
_BOILERPLATE_TAGS = frozenset("aside dialog footer label menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs "
    "byline comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer discussion disqus foot footer gdpr legal login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_CONTENT_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
# Ignore modifier classes like "has-sidebar" or "tag-cookies", which don't indicate an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class _ElementContext(NamedTuple):
    """Properties that text inherits from its enclosing elements."""

    tag: str = ""
    container: int = 0
    content_level: int = 0
    is_unseen: bool = False
    is_link: bool = False
    is_heading: bool = False
    is_furniture: bool = False
    in_header: bool = False
    in_form: bool = False


@dataclass(frozen=True)
class PageBlocks:
    """A page's block texts in document order, with one row of :data:`FEATURES` per block."""

    texts: list[str]
    features: np.ndarray


def extract_blocks(html: str) -> PageBlocks:
    """Split a page into blocks at non-inline tags, decoding entities and collapsing whitespace.

    ``container_share`` is the non-link word count of a block's container element, divided by the
    highest such count on the page.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    if not parser.texts:
        return PageBlocks([], np.zeros((0, len(FEATURES))))
    (
        word_counts,
        link_density,
        is_heading,
        is_boilerplate,
        content_level,
        container_ids,
    ) = np.array(parser.rows).T
    container_ids = container_ids.astype(np.int64)
    max_content_level = (content_level * (1 - is_boilerplate)).max()
    outside_content = content_level < max_content_level
    container_words = np.bincount(
        container_ids,
        word_counts * (1 - link_density) * (1 - is_boilerplate) * ~outside_content,
    )
    features = np.zeros((len(word_counts), len(FEATURES)))
    features[:, 0], features[:, 1] = word_counts, link_density
    features[1:, 2:4], features[:-1, 4:6] = features[:-1, :2], features[1:, :2]
    features[:, 6], features[:, 7], features[:, 8] = (
        is_heading,
        is_boilerplate,
        max_content_level > 0,
    )
    features[:, 9], features[:, 10] = outside_content, container_words[
        container_ids
    ] / max(container_words.max(), 1)
    return PageBlocks(parser.texts, features)


class _BlockParser(HTMLParser):
    """HTML parser that collects text blocks and auto-closes unclosed elements like a browser."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.texts, self.rows = [], []
        self._places = [_ElementContext()]
        self._open = Counter()
        self._parts: list[tuple[str, _ElementContext]] = []
        self._containers = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            self._end_block()
            if (
                tag not in _VOID_TAGS
                and self._open["p"]
                and not self._places[-1].is_unseen
            ):
                self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._places[-1].tag == tag:
            self._close(tag)
        if tag not in _VOID_TAGS:
            self._places.append(self._enter(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            self._end_block()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._places[-1].is_unseen:
            self._parts.append((data, self._places[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard any buffered tag or comment that was truncated by the end of the input.
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._places = [_ElementContext()]
        self._end_block()

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._places.pop().tag
            self._open[closed_tag] -= 1

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> _ElementContext:
        parent = self._places[-1]
        keywords = (
            _extract_attribute_words(attributes)
            if attributes and tag not in ("html", "body")
            else frozenset()
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or not keywords.isdisjoint(
            _BOILERPLATE_KEYWORDS
        )
        is_content = tag == "main" or not keywords.isdisjoint(_CONTENT_KEYWORDS)
        content_level = 2 if tag == "article" else int(is_content)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_header = tag == "header" or "header" in keywords
        self._containers += tag in _CONTAINER_TAGS
        return _ElementContext(
            tag,
            self._containers if tag in _CONTAINER_TAGS else parent.container,
            (
                parent.content_level
                if tag in _INLINE_TAGS or is_header
                else max(content_level, parent.content_level)
            ),
            parent.is_unseen or tag in _NON_TEXT_TAGS or bool(is_hidden),
            parent.is_link or (tag == "a" and "href" in attributes),
            parent.is_heading or tag in _HEADING_TAGS,
            tag != "main" and (parent.is_furniture or is_boilerplate),
            parent.in_header or is_header,
            tag == "form" or (parent.in_form and not content_level),
        )

    def _end_block(self) -> None:
        if not self._parts or self._places[-1].is_unseen:
            return
        parts, self._parts = self._parts, []
        words = "".join(data for data, _ in parts).split()
        if not words:
            return
        lengths = [len(data.strip()) for data, _ in parts]
        link_chars = sum(
            length for length, (_, context) in zip(lengths, parts) if context.is_link
        )
        _, context = parts[lengths.index(max(lengths))]
        is_headline = context.is_heading and context.content_level > 0
        is_boilerplate = (
            context.is_furniture
            or context.in_form
            or (context.in_header and not is_headline)
        )
        self.texts.append(" ".join(words))
        self.rows.append(
            (
                len(words),
                link_chars / sum(lengths),
                context.is_heading,
                is_boilerplate,
                context.content_level,
                context.container,
            )
        )


def _extract_attribute_words(attributes: dict[str, str | None]) -> frozenset[str]:
    """Return the lowercased words in an element's class, id, role and itemprop attributes."""
    attribute_text = " ".join(
        filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
    )
    if not attribute_text:
        return frozenset()
    return frozenset(
        map(
            str.lower,
            _ATTRIBUTE_WORD_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", attribute_text)
            ),
        )
    )
