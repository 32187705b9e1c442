"""Split an HTML page into a flat list of text blocks and extract features from each block and its neighbours."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import compress
from typing import NamedTuple

import numpy as np

# Block-level tags, which delimit text blocks. All other tags are treated as inline.
_CONTAINERS = {
    "article",
    "aside",
    "body",
    "center",
    "div",
    "footer",
    "form",
    "html",
    "main",
    "nav",
    "td",
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPHS = {
    "blockquote",
    "caption",
    "dd",
    "dt",
    "figcaption",
    "li",
    "p",
    "pre",
    "td",
    "th",
}
_GROUPS = {
    "address",
    "details",
    "dialog",
    "dl",
    "fieldset",
    "figure",
    "header",
    "hgroup",
    "hr",
    "legend",
    "menu",
}
_GROUPS |= {"ol", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
_BLOCKS = _CONTAINERS | _HEADINGS | _PARAGRAPHS | _GROUPS
# Void tags have no content, skipped tags hold no page text, and auto-close tags end at the next tag of the same name.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_SKIPPED_TAGS = {
    "audio",
    "button",
    "canvas",
    "iframe",
    "noscript",
    "object",
    "script",
    "select",
    "style",
    "svg",
}
_SKIPPED_TAGS |= {"template", "textarea", "title", "video"}
_AUTO_CLOSE_TAGS = {"a", "dd", "dt", "li", "td", "th", "tr"}

# Tags, and keywords in class, id and role attributes, that distinguish boilerplate from content.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "header", "menu", "nav"}
_BOILERPLATE_WORDS = re.compile(
    r"\b(?:ads?|advert|advertisement|banner|breadcrumbs?|byline|comments?|complementary|contentinfo|disqus|footer"
    r"|masthead|modal|nav|navbar|pager|pagination|paywall|popup|sidebar|signup|toolbar|topbar)\b"
)
# Ambiguous keywords, as likely to name a section's topic as boilerplate, and prefixes that only describe a state.
_SUSPECT_WORDS = re.compile(
    r"\b(?:advertising|alert\w*|consent|cookies?|copyright|discussion|foot|gdpr|header|login|menu\w*|navigation"
    r"|newsletter|notice|promo\w*|recommend\w*|related|replies|reply|responses|search|share|sharing|side|social"
    r"|sponsor\w*|subscri\w*|widgets?)\b"
)
_STATE_NAME = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with|without)[-_A-Z]\S*")
# Patterns for comment section titles and copyright notices.
_COMMENTS = (
    r"(?:comments?|commentaires?|commenti|comentarios?|kommentare?|repl(?:y|ies))"
)
_COMMENTS_TITLE = re.compile(
    rf"(?:(?:\d+|add a|leave a|no|one|readers?'?) )?{_COMMENTS}(?: ?\(\d+\))?:?|\d+ (?:responses?|thoughts? on .*)",
    re.IGNORECASE,
)
_COPYRIGHT_NOTICE = re.compile(
    r"©|\A(?:copyright |\(c\) )+\d{4}|all rights reserved", re.IGNORECASE
)
_MAX_COPYRIGHT_WORDS = 30
_CONTENT_WORDS = re.compile(r"\b(?:article|content|entry|main|post|story)\b")

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A decimal character reference over seven digits is out of range, and Python won't parse one with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# When selecting the main container, each article signal multiplies a container's word count by this factor.
_ARTICLE_BONUS = 5
# The lead is the first block after the headline with at least this many unlinked words.
_LEAD_WORDS = 10

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "least_neighbour_link_density",
    "most_neighbour_link_density",
    "in_furniture",
    "has_doubtful_name",
    "doubtful_link_density",
    "doubtful_words",
    "follows_comments_title",
    "is_imprint",
    "in_marked_content",
    "page_marks_content",
    "in_main_container",
    "page_is_flat",
    "is_wrapped_unlike_lead",
    "precedes_headline",
    "is_headline",
    "is_heading",
    "is_paragraph",
    "ends_sentence",
)


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element, with state inherited from its ancestors and counts aggregated from its descendants."""

    tag: str
    parent: "_Element | None" = field(default=None, repr=False)
    names: str = ""
    is_link: bool = False
    is_hidden: bool = False
    block_depth: int = 0
    first_block: int = 0
    n_blocks: int = 0
    n_linked_blocks: float = 0
    plain_words: float = 0
    holds_headline: bool = False
    is_furniture: bool = False
    doubtful: "_Element | None" = field(default=None, repr=False)
    container: "_Element | None" = field(default=None, repr=False)
    content: "_Element | None" = field(default=None, repr=False)


class Block(NamedTuple):
    """A run of text between block-level tags, with entities decoded and whitespace collapsed."""

    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def plain_words(self) -> float:
        """The estimated number of words outside links."""
        return self.words * (1 - self.link_density)


class _PageParser:
    """Single-pass HTML parser that, like a browser, tolerates unclosed tags and unmatched closing tags."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = [_Element("html")]
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._parts, self._linked = [], []
        position, unclosed_tags = 0, set()
        while match := _MARKUP.search(html, position):
            self._add_text(html[position : match.start()])
            position, (slash, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if slash:
                self._close(tag)
            elif tag not in _SKIPPED_TAGS:
                self._start(tag, attributes)
            elif tag not in unclosed_tags and not attributes.endswith("/"):
                if end_match := re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(
                    html, position
                ):
                    position = end_match.end()
                elif tag in ("script", "style"):
                    position = len(html)
                else:
                    unclosed_tags.add(tag)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_hidden:
            self._parts.append(
                unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
            if self._open[-1].is_link:
                self._linked.append(self._parts[-1])

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            element = self._open[self._open[-1].block_depth]
            link_density = sum(map(len, "".join(self._linked).split())) / (
                len(text) - len(words) + 1
            )
            self.blocks.append(Block(text, len(words), link_density, element))
            element.n_blocks += 1
            element.n_linked_blocks += link_density
            element.plain_words += self.blocks[-1].plain_words
        self._parts, self._linked = [], []

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        enclosing_tag = self._open[
            self._open[-1].block_depth if tag in _BLOCKS else -1
        ].tag
        if (
            enclosing_tag == "p"
            and tag in _BLOCKS
            or enclosing_tag == tag
            and tag in _AUTO_CLOSE_TAGS
        ):
            self._close(enclosing_tag)
        if not tag or tag in _VOID_TAGS:
            self._add_text(" " * (tag == "br"))
            return
        parent = self._open[-1]
        depth = len(self._open) if tag in _BLOCKS else parent.block_depth
        element = _Element(
            tag, parent, "", parent.is_link, parent.is_hidden, depth, len(self.blocks)
        )
        if raw_attributes:
            attributes = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(raw_attributes)
            }
            element.names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            ).strip()
            element.is_link |= tag == "a" and "href" in attributes
            is_hidden = "hidden" in attributes or bool(
                _INVISIBLE.search(attributes.get("style", ""))
            )
            element.is_hidden |= is_hidden and tag not in ("html", "body")
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        while self._open_tags[tag] and (
            tag in _BLOCKS or self._open[-1].tag not in _BLOCKS
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break


def _assign_roles(elements: list[_Element]) -> None:
    """Flag boilerplate elements and resolve each element's enclosing container and content element.

    A wrapper containing the headline and most of the page's words is not flagged for its name or for being a form.
    An element with a single block is treated as a paragraph of the enclosing container, not as a container itself.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        element.holds_headline |= element.tag == "h1"
        element.parent.holds_headline |= element.holds_headline or element.tag == "main"
        element.parent.n_blocks += element.n_blocks
        element.parent.n_linked_blocks += element.n_linked_blocks
        element.parent.plain_words += element.plain_words
    root.container = root
    for element in descendants:
        parent, tag = element.parent, element.tag
        is_named = element.names and tag not in ("html", "body")
        names = (
            " ".join(_NAME_PART.findall(_STATE_NAME.sub("", element.names))).lower()
            if is_named
            else ""
        )
        is_wrapper = (
            element.holds_headline and 2 * element.plain_words > root.plain_words
        )
        has_boilerplate_hint = not is_wrapper and (
            tag == "form" or bool(names and _BOILERPLATE_WORDS.search(names))
        )
        element.is_furniture = (
            parent.is_furniture or tag in _BOILERPLATE_TAGS or has_boilerplate_hint
        )
        element.doubtful = (
            element
            if names and not is_wrapper and _SUSPECT_WORDS.search(names)
            else parent.doubtful
        )
        element.container = (
            element if tag in _CONTAINERS and element.n_blocks > 1 else parent.container
        )
        is_content = (
            tag == "article"
            or not parent.content
            and (tag == "main" or _CONTENT_WORDS.search(names))
        )
        element.content = (
            element if is_content and not element.is_furniture else parent.content
        )


def _find_comments(blocks: list[Block]) -> list[bool]:
    """Return whether each block is in a comment section.

    A comment section starts at a comments title that follows some prose, and ends with its container or section.
    """
    end = 0
    title = None
    has_prose = False
    is_comment = []
    for position, block in enumerate(blocks):
        tag = block.element.tag
        container = block.element.container
        if (
            has_prose
            and not block.link_density
            and _COMMENTS_TITLE.fullmatch(block.text)
        ):
            end = container.first_block + container.n_blocks
            title = block.element
        elif (
            end
            and block.element.parent is title.parent
            and {tag, title.tag} <= _HEADINGS
            and tag <= title.tag
        ):
            end = 0
        has_prose |= block.plain_words >= _LEAD_WORDS and tag not in _HEADINGS
        is_comment.append(position < end)
    return is_comment


def _find_headline(blocks: list[Block]) -> int:
    """Return the index of the `h1` most likely to be the headline, or -1 if there is none.

    Headings that are linked, short or inside boilerplate are penalized, as they are often the site name.
    """
    scores = (
        (
            bool(block.element.content),
            not block.element.is_furniture,
            block.words,
            -position,
        )
        for position, block in enumerate(blocks)
        if block.element.tag == "h1"
        and (
            block.element.content
            or not block.element.is_furniture
            and block.link_density < 1
        )
    )
    return -max(scores, default=(1,))[-1]


def _find_main_block(prose_blocks: list[Block], lead: Block | None) -> Block | None:
    """Return a block from the container with the most unlinked words, boosting those near the lead or in an article."""
    scores, first_blocks = Counter(), {}
    for block in prose_blocks:
        container, content = group_key = block.element.container, block.element.content
        signals = [
            lead and lead.element.container in (container, container.parent),
            content and content.holds_headline,
        ]
        signals += [content, content and content.tag == "article"]
        scores[group_key] += block.plain_words * _ARTICLE_BONUS ** sum(
            map(bool, signals)
        )
        first_blocks.setdefault(group_key, block)
    return first_blocks.get(max(scores, key=scores.get, default=None))


def _share_container(block: Block, other: Block) -> bool:
    """Return whether two blocks are in the same container, or in sibling containers with the same non-empty names."""
    left = block.element.container
    right = other.element.container
    return (
        left is right or left.parent is right.parent and left.names == right.names != ""
    )


def _is_main(block: Block, anchors: list[Block]) -> bool:
    """Return whether a block shares an anchor block's container, excluding boilerplate outside content elements."""
    is_excluded = block.element.is_furniture and block.element.content is None
    return not is_excluded and any(
        _share_container(block, anchor) for anchor in anchors
    )


def _is_wrapped(block: Block) -> bool:
    """Return whether a block has its own wrapper element, as is typical of ads and notices."""
    element = block.element
    return any(
        node and node.tag in _CONTAINERS and node.n_blocks == 1
        for node in (element, element.parent)
    )


def _get_suspect_features(element: _Element | None) -> tuple[bool, float, float]:
    """Return whether a block is in a suspected boilerplate element, plus its link density and unlinked word count."""
    return (
        (True, element.n_linked_blocks / element.n_blocks, element.plain_words)
        if element
        else (False, 0, 0)
    )


def describe_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Return a page's block texts in document order and a matrix with one row of `FEATURES` per block."""
    page = _PageParser(html)
    _assign_roles(page.elements)
    blocks = page.blocks
    headline_index = _find_headline(page.blocks)
    is_comment = _find_comments(blocks)
    is_prose = [
        not (
            in_comments or block.element.is_furniture or block.element.tag in _HEADINGS
        )
        for block, in_comments in zip(blocks, is_comment)
    ]
    lead_candidates = (
        compress(blocks[headline_index:], is_prose[headline_index:])
        if headline_index >= 0
        else ()
    )
    lead = next(
        (block for block in lead_candidates if block.plain_words >= _LEAD_WORDS), None
    )
    main_block = _find_main_block(
        list(compress(blocks, is_prose)) or blocks[headline_index:][:1], lead
    )
    content = main_block and main_block.element.content
    reference_block = lead or main_block
    anchors = [block for block in (main_block, lead) if block]
    if (
        headline_index >= 0
        and main_block.element.container.parent
        is blocks[headline_index].element.container
    ):
        anchors.append(blocks[headline_index])
    is_flat = content is None and len({block.element.parent for block in blocks}) == 1
    padded_stats = [
        (0, 0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0),
    ]
    rows = [
        (
            *padded_stats[position + 1],
            *padded_stats[position],
            *padded_stats[position + 2],
            *sorted((padded_stats[position][1], padded_stats[position + 2][1])),
            block.element.is_furniture,
            *_get_suspect_features(block.element.doubtful),
            is_comment[position],
            block.words <= _MAX_COPYRIGHT_WORDS
            and bool(_COPYRIGHT_NOTICE.search(block.text)),
            content is not None and block.element.content is content,
            content is not None,
            _is_main(block, anchors),
            is_flat,
            _is_wrapped(block) and not _is_wrapped(reference_block or block),
            position < headline_index,
            position == headline_index,
            block.element.tag in _HEADINGS,
            block.element.tag in _PARAGRAPHS,
            block.text[-1] in '.!?。"”»)',
        )
        for position, block in enumerate(blocks)
    ]
    return [block.text for block in blocks], np.array(rows, np.float64).reshape(
        -1, len(FEATURES)
    )
