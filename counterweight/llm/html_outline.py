"""Lenient single-pass parsing of HTML into text blocks and nested containers."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from html import unescape

import xxhash


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tag categories.
_CONTAINER_TAGS = _name_set(
    "article aside blockquote center details dialog div dl fieldset figure footer form header"
    " hgroup main menu nav ol section table tbody td tfoot thead tr ul"
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _name_set(
    "address caption dd dt figcaption legend li p pre summary th"
)
_NON_TEXT_TAGS = _name_set("iframe noscript script style textarea title")
_NO_CONTENT_TAGS = _NON_TEXT_TAGS | _name_set(
    "area base body br col embed head hr html img input link meta source track wbr"
)
# Maps a start tag to the open elements it implicitly closes. Any block also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Boilerplate is detected by tag, or by keywords in the class, id or role attribute.
_BOILERPLATE_TAGS = _name_set(
    "aside button dialog footer form header menu nav object select svg template"
)
_BOILERPLATE_KEYWORDS = _name_set(
    "ad ads adv advert advertisement advertising adverts alert banner breadcrumb breadcrumbs"
    " comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer"
    " discussion foot footer gdpr header masthead menu modal nav navbar navigation newsletter"
    " notice pager pagination popup promo recommended related replies reply respond search share"
    " sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
_ARTICLE_KEYWORDS = _name_set("article body content entry main post story text")

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display:\s*none|visibility:\s*hidden")
# State and topic classes, which vary between pages that share a template.
_MODIFIER_PATTERN = re.compile(r"(?:author|category|has|is|no|tag|with)[-_]")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Stripped from names in a path: page-specific numbers, as in "post-1234", and the path separator.
_PAGE_SPECIFIC_PATTERN = re.compile(r"[-_]\d{3,}|>")

# Score multipliers for a container's contribution to its parent, and for link text.
PARENT_SCORE_WEIGHT = 0.6
LINK_TEXT_WEIGHT = 0.1


class Element:
    """An open or closed HTML element, with statistics about the text it contains."""

    score = 0.0
    n_characters = n_linked = n_links = 0
    has_title = has_blocks = holds_article = False

    def __init__(self, tag: str, attributes: str, parent: Element | None) -> None:
        self.tag, self.parent = tag, parent
        self.step, self.is_clutter, self.looks_like_article = _classify_element(
            tag, attributes
        )
        self.is_link = tag == "a" and "href" in attributes.lower()
        self.block = self if parent is None or _is_block(tag) else parent.block
        # Inside <pre>, classes such as "comment" are syntax highlighting, not boilerplate.
        self.is_clutter &= self.block is self or self.block.tag != "pre"
        self.article = self if tag == "article" else parent and parent.article
        self.path_id = 0 if parent is None else parent.path_id
        if tag in _CONTAINER_TAGS:
            self.path_id = _extend_path_hash(self.path_id, self.step)


def _extend_path_hash(path_id: int, step: str) -> int:
    """Extend a path hash by one step. Storing every full path could take quadratic memory."""
    return xxhash.xxh64_intdigest(step, path_id) >> 1


def _hash_path(path: str) -> int:
    return reduce(_extend_path_hash, filter(None, path.split(">")), 0)


def _is_block(tag: str) -> bool:
    return tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return an element's normalised path step, boilerplate flag and article flag."""
    if not attributes:
        return tag, tag in _BOILERPLATE_TAGS, tag in _ARTICLE_KEYWORDS
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = [
        name
        for name in attrs.get("class", "").split()
        if not _MODIFIER_PATTERN.match(name)
    ]
    # Ignore heading ids, which repeat the heading text and do not indicate its role.
    element_id = "" if tag in _HEADING_TAGS else attrs.get("id", "")
    identifiers = " ".join([*classes, element_id, attrs.get("role", "")])
    words = set(map(str.lower, _WORD_PATTERN.findall(identifiers)))
    hidden = (
        "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")) is not None
    )
    names = {
        _PAGE_SPECIFIC_PATTERN.sub("", name.lower())
        for name in classes or element_id.split()
    }
    step = ".".join([tag, *sorted(names)])
    is_boilerplate = (
        hidden
        or tag in _BOILERPLATE_TAGS
        or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
    return (
        step,
        is_boilerplate,
        tag in _ARTICLE_KEYWORDS or not words.isdisjoint(_ARTICLE_KEYWORDS),
    )


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_end_tag, tag, attributes)`` for each text run and the markup after it.

    The tag is empty for comments and at the end of the input. The content of non-text elements,
    such as scripts, is skipped.
    """
    position = 0
    while markup := _MARKUP_PATTERN.search(html, position):
        slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        yield html[position : markup.start()], bool(slash), tag, attributes
        position = markup.end()
        if tag in _NON_TEXT_TAGS and not slash and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                html, position
            )
            position = end_tag.start() if end_tag else len(html)
    yield html[position:], False, "", ""


class _TreeBuilder:
    """Collects elements in document order and text blocks as ``(element, text runs)`` pairs."""

    def __init__(self) -> None:
        self.elements = [Element("", "", None)]
        self.blocks: list[tuple[Element, list[tuple[Element, str]]]] = []
        self._open = self.elements.copy()
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._in_block = False

    def add_text(self, text: str) -> None:
        current = self._open[-1]
        if not self._in_block:
            self.blocks.append((current.block, []))
            self._in_block = True
        self.blocks[-1][1].append((current, text))
        current.n_characters += len(text.strip())

    def end_block(self) -> None:
        self._in_block = False

    def open(self, tag: str, attributes: str) -> None:
        if _is_block(tag):
            for tag_to_close in ["p", *_IMPLIED_END_TAGS.get(tag, "").split()]:
                if self._open[-1].block.tag == tag_to_close:
                    self.close(tag_to_close)
        elif attributes.endswith("/") and "href" not in attributes:
            return
        self._depths[tag].append(len(self._open))
        self._open.append(Element(tag, attributes, self._open[-1]))
        self.elements.append(self._open[-1])

    def close(self, tag: str) -> None:
        """Close the innermost matching element, unless it is inline and contains an open block."""
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if _is_block(tag) or self._open[depth].block is self._open[-1].block:
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()


class PageOutline:
    """The parsed elements and text blocks of a page. Tolerates unclosed and unmatched tags."""

    def __init__(self, html: str) -> None:
        builder = _TreeBuilder()
        for text, is_end_tag, tag, attributes in _tokenize_html(html):
            if text or tag == "br":
                builder.add_text(unescape(text) + " " * (tag == "br"))
            if tag == "hr" or _is_block(tag):
                builder.end_block()
            if is_end_tag:
                builder.close(tag)
            elif tag and tag not in _NO_CONTENT_TAGS:
                builder.open(tag, attributes)
        self._elements = builder.elements
        self._blocks = builder.blocks
        self._weigh()

    def best_path(self) -> str | None:
        """Return the highest-scoring container's tag-class path, or None if there is no text."""
        best = max(self._containers(), key=_score_container)
        if best.score <= 0:
            return None
        element, steps = best.article or best, []
        while element.parent is not None:
            if element.tag in _CONTAINER_TAGS:
                steps.append(element.step)
            element = element.parent
        return ">".join(reversed(steps))

    def ballot(self) -> list[tuple[int, str | None]]:
        """Return ``(path_id, path)`` per candidate path, with ``path`` set only for the best."""
        paths_by_id = dict.fromkeys(element.path_id for element in self._containers())
        if (best_path := self.best_path()) is not None:
            paths_by_id[_hash_path(best_path)] = best_path
        return list(paths_by_id.items())

    def text_at(self, path: str) -> str | None:
        """Return the text at ``path`` without boilerplate, or None if no container matches."""
        path_id = _hash_path(path)
        selected = {
            element for element in self._containers() if element.path_id == path_id
        }
        best = max(
            (e for e in self._elements if e in selected),
            key=_score_container,
            default=None,
        )
        # Layout containers with no class or id share a path, so keep only the highest-scoring one.
        if best and best.step in ("div", "td") and best.has_blocks:
            selected = {best}
        for element in self._elements:
            if element.parent in selected and not element.is_clutter:
                selected.add(element)
        block_texts = (
            " ".join(
                "".join([text for element, text in runs if element in selected]).split()
            )
            for block, runs in self._blocks
            if block in selected
        )
        return "\n\n".join(filter(None, block_texts)) if selected else None

    def _containers(self) -> list[Element]:
        """Return the candidate content containers, with the root element last."""
        root, *descendants = self._elements
        return [
            *(e for e in descendants if e.tag in _CONTAINER_TAGS and not e.is_clutter),
            root,
        ]

    def _weigh(self) -> None:
        """Aggregate text and link statistics bottom-up, then propagate boilerplate flags down."""
        total_chars = sum(element.n_characters for element in self._elements)
        for element in self._elements:
            element.score = element.n_characters
        for element in self._elements[:0:-1]:
            tag, parent = element.tag, element.parent
            if element.is_link:
                element.score *= LINK_TEXT_WEIGHT
                element.n_linked, element.n_links = element.n_characters, 1
            elif tag == "h1":
                element.has_title, element.holds_article = (
                    True,
                    element.article is not None,
                )
            # An element that wraps the article is never boilerplate, regardless of tag or class.
            if element.holds_article or tag == "main":
                element.is_clutter, parent.holds_article = False, True
            elif element.has_title and 2 * element.n_characters > total_chars:
                element.is_clutter = False
            elif (
                tag in _CONTAINER_TAGS
                and element.n_links >= 3
                and not element.has_title
            ):
                element.is_clutter |= element.n_linked > 0.8 * element.n_characters
            if not element.is_clutter:
                parent.score += element.score * (
                    PARENT_SCORE_WEIGHT if tag in _CONTAINER_TAGS else 1
                )
                parent.n_characters += element.n_characters
                parent.n_linked += element.n_linked
                parent.n_links += element.n_links
                parent.has_title |= element.has_title
                parent.has_blocks |= element.block is element
        for element in self._elements[1:]:
            element.is_clutter |= element.parent.is_clutter


def _score_container(container: Element) -> float:
    """Return a container's score, boosted if it has the title or matches an article keyword."""
    has_title = container.has_title and container.parent is not None
    return container.score * (1 + has_title) * (1 + container.looks_like_article / 2)


def extract_page_text(html: str, paths: Sequence[str]) -> tuple[str, str | None]:
    """Return ``(text, path)`` for the first matching path, falling back to the page's best path."""
    outline = PageOutline(html)
    for path in paths:
        if (text := outline.text_at(path)) is not None:
            return text, path
    path = outline.best_path()
    return "" if path is None else outline.text_at(path), path
