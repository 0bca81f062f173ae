"""Extract the main text of web pages by scoring their element trees.

Boilerplate is pruned by tag, role and class. Each remaining paragraph is scored by length and comma count, and its
score is propagated to its ancestors with decreasing weight. A container's score is discounted by its link density.
The highest-scoring container is kept, along with any siblings that belong to the same article.

Pages are independent, so extraction is a single map over the scan, with one tree in memory at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.storage import use_small_batches
from tallyward.llm.text import text_or_empty

# HTML tag names by category.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_GROUPING_TAGS = frozenset(
    "blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
_SECTION_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav".split()
)
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS | _GROUPING_TAGS | _SECTION_TAGS | {"hr", "section", "td", "th"}
)
_WRAPPER_TAGS = frozenset(("html", "head", "body"))
_MAIN_CONTENT_TAGS = frozenset(("article", "main"))

# Open elements that each start tag implicitly closes, where HTML makes the end tag optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate, followed by keywords that indicate content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies foot
    footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply share side sidebar social sponsor sponsored subscribe toolbar widget
    """.split())
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_FACTOR = 2
_CANDIDATE_SCORE_RATIO = 0.75
_SIBLING_SCORE_RATIO = 0.2
_SIBLING_PARAGRAPH_CHARS = 80
_MAX_LINK_DENSITY = 0.5


def main_text(html: Column | str) -> Column:
    """Extract the text blocks of the page's main content in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed. A single `<br>` counts as whitespace
    and two end the block. Null, empty and boilerplate-only pages return an empty string. Malformed HTML never raises,
    and runtime is linear in page length regardless of nesting depth. Ties go to the first container.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array([_main_text(page.as_py()) for page in pages], pa.string())

    return F.arrow_udf(extract_batch, "string")(text_or_empty(html))


def extract_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Replace the HTML column with the text extracted by `main_text`.

    Returns one row per input row, including duplicates. An existing `text_column` is overwritten; other columns are
    preserved.
    """
    use_small_batches(pages.sparkSession)
    extracted = pages.withColumn(text_column, main_text(html_column))
    return extracted if html_column == text_column else extracted.drop(html_column)


class _Element:
    """An HTML element with text statistics for its subtree, which spans indices `number` through `last`."""

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: _Element | None, number: int
    ):
        self.tag = tag
        self.parent = parent
        self.number = number
        self.last = number
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block
        self.chars = self.link_chars = self.points = 0

        keywords = set(
            re.findall(
                "[a-z]+", f"{attributes.get('class', '')} {attributes.get('id', '')}"
            )
        )
        is_main_content = (
            tag in _MAIN_CONTENT_TAGS or attributes.get("role") in _MAIN_CONTENT_TAGS
        )
        self.story = self if is_main_content else parent and parent.story
        self.in_link = (tag == "a" and "href" in attributes) or bool(
            parent and parent.in_link
        )
        self.named_content = is_main_content or not keywords.isdisjoint(_CONTENT_WORDS)

        # Forms and class names are weak signals: a form or a "with-sidebar" element may wrap the whole page.
        is_page_header = (
            not self.story
            and (tag == "header" or "header" in keywords)
            and not self.named_content
        )
        self.suspect = (
            tag == "form"
            or is_page_header
            or not keywords.isdisjoint(_BOILERPLATE_WORDS)
        )
        self.pruned = bool(
            (parent and parent.pruned)
            or (self.suspect and tag not in _BLOCK_TAGS and self.block.tag != "pre")
            or tag in _BOILERPLATE_TAGS
            or attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        return (
            self.points
            * (1 - self.link_density)
            * (_CONTENT_FACTOR if self.named_content else 1)
        )

    def holds(self, other: _Element) -> bool:
        return self.number <= other.number <= self.last


class _Paragraph(NamedTuple):
    element: _Element
    text: str
    link_chars: int


def _tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ("text", text, ""), ("start", tag, attributes) and ("end", tag, ""). Skip comments, scripts and styles."""
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            yield "text", html[position : markup.start()], ""
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in _RAW_TEXT_END and not markup["end"]:
            if not markup["attributes"].endswith("/"):
                position = _RAW_TEXT_END[tag].search(html, position).end()
        elif tag and tag not in _WRAPPER_TAGS:
            yield "end" if markup["end"] else "start", tag, markup["attributes"]
    yield "text", html[position:], ""


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python cannot parse integers with thousands of digits. Code points over seven digits are out of range anyway.
        return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


class _Page:
    """A parsed page, with its elements and paragraphs in document order."""

    def __init__(self, html: str):
        self.elements = [_Element("body", {}, None, 0)]
        self.paragraphs: list[_Paragraph] = []
        self._current = self.elements[0]
        self._open: dict[str, list[_Element]] = {}
        self._pieces: list[str] = []
        self._link_chars = self._breaks = 0
        for token_type, value, attributes in _tokens(html):
            if token_type == "text":
                self._add_text(_decode_entities(value))
            elif token_type == "start":
                self._start(value, attributes)
            else:
                self._end(value)
        self._end_paragraph()
        for element in reversed(self.elements[1:]):
            element.parent.last = max(element.parent.last, element.last)

    def _add_text(self, text: str) -> None:
        if not self._current.pruned:
            self._pieces.append(text)
            self._link_chars += (
                len(" ".join(text.split())) if self._current.in_link else 0
            )
            self._breaks = self._breaks if text.isspace() else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
            self._breaks += 1
        if tag in _BLOCK_TAGS or self._breaks > 1:
            self._end_paragraph()
        if tag == "a":
            self._end(tag)
        while tag in _BLOCK_TAGS and (
            self._current.block.tag == "p"
            or self._current.block.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._end(self._current.block.tag)
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            parsed_attributes = {
                name: value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(attributes.lower())
            }
            self._current = _Element(
                tag, parsed_attributes, self._current, len(self.elements)
            )
            self._open.setdefault(tag, []).append(self._current)
            self.elements.append(self._current)

    def _end(self, tag: str) -> None:
        """Close the element and its open descendants. An inline element cannot close a block."""
        element = self._open[tag][-1] if self._open.get(tag) else None
        if element and (
            tag in _BLOCK_TAGS or element.pruned or element.block is self._current.block
        ):
            while self._current is not element.parent:
                if self._current.tag in _BLOCK_TAGS:
                    self._end_paragraph()
                self._current = self._open[self._current.tag].pop().parent

    def _end_paragraph(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.paragraphs.append(
                _Paragraph(self._current.block, text, self._link_chars)
            )
        self._pieces, self._link_chars, self._breaks = [], 0, 0


def _main_text(html: str) -> str:
    page = _Page(html)
    _prune_boilerplate(page)
    paragraphs = [
        paragraph for paragraph in page.paragraphs if not paragraph.element.pruned
    ]
    _score_elements(page.elements, paragraphs)
    best = _find_best_container(page.elements)
    content_elements = {
        best,
        *(element for element in page.elements if _is_related_sibling(element, best)),
    }
    for element in page.elements:
        if element.parent in content_elements and not _is_link_list(element):
            content_elements.add(element)
    return "\n".join(
        paragraph.text
        for paragraph in paragraphs
        if paragraph.element in content_elements
    )


def _prune_boilerplate(page: _Page) -> None:
    """Prune what looks like furniture, unless it wraps the page's main element, or its headline and its story."""
    main_element = next(
        (element for element in page.elements if element.tag == "main"), None
    )
    headlines = [
        paragraph.element
        for paragraph in page.paragraphs
        if paragraph.element.tag == "h1"
    ]
    content_chars = dict.fromkeys(page.elements, 0)
    for element, text, link_chars in page.paragraphs:
        content_chars[element] += (
            0 if element.tag in _HEADING_TAGS else len(text) - link_chars
        )
    for element in reversed(page.elements[1:]):
        content_chars[element.parent] += content_chars[element]
    for element in page.elements[1:]:
        has_content = (
            element.named_content
            or 2 * content_chars[element] > content_chars[page.elements[0]]
        )
        wraps_article = has_content and headlines and element.holds(headlines[-1])
        is_wrapper = element.tag != "header" and (
            wraps_article or (main_element and element.holds(main_element))
        )
        element.pruned |= element.parent.pruned or (
            element.suspect and element.tag in _BLOCK_TAGS and not is_wrapper
        )


def _score_elements(elements: list[_Element], paragraphs: list[_Paragraph]) -> None:
    for element, text, link_chars in paragraphs:
        element.chars += len(text)
        element.link_chars += link_chars
        paragraph_score = 1 + sum(map(text.count, ",،、，")) + min(len(text) / 100, 3)
        ancestor = element.parent.block if element.tag in _PARAGRAPH_TAGS else element
        for weight in _ANCESTOR_SCORE_WEIGHTS:
            ancestor.points += weight * paragraph_score
            if ancestor.parent is None:
                break
            ancestor = ancestor.parent.block
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _find_best_container(elements: list[_Element]) -> _Element:
    """Find the top-scoring element and expand to its article or an ancestor covering similarly scored candidates."""
    best = max(elements, key=lambda element: element.score)
    if best.story and best.story.tag == "article":
        return best.story
    candidates = [
        element
        for element in elements
        if element.score >= _CANDIDATE_SCORE_RATIO * best.score > 0
    ]
    candidates = [
        element
        for element in candidates
        if not element.holds(best) and not best.holds(element)
    ]
    while best.parent and (
        best.tag in _GROUPING_TAGS
        or best.tag in _PARAGRAPH_TAGS
        or (best.story is not best and best.parent.chars == best.chars)
        or (
            len(candidates) > 1
            and not (best.holds(candidates[0]) and best.holds(candidates[-1]))
        )
    ):
        best = best.parent
    return best


def _is_related_sibling(element: _Element, best: _Element) -> bool:
    """Return whether the element is a sibling of the best container with its heading or more of its content."""
    if element.parent is not best.parent or element.link_density > _MAX_LINK_DENSITY:
        return False
    if best.story is best:
        return (
            element.tag == best.tag
            and element.score >= _SIBLING_SCORE_RATIO * best.score
        )
    if element.tag in _HEADING_TAGS or element.tag == "header":
        return element.number < best.number
    if element.tag in _PARAGRAPH_TAGS:
        return element.chars >= _SIBLING_PARAGRAPH_CHARS
    if element.tag == best.tag == "section":
        return True
    return (
        element.score >= _SIBLING_SCORE_RATIO * best.score
        and element.named_content >= best.named_content
    )


def _is_link_list(element: _Element) -> bool:
    return (
        element.tag in _BLOCK_TAGS
        and element.tag not in _PARAGRAPH_TAGS
        and element.link_density > _MAX_LINK_DENSITY
    )
