"""Parse a page into text blocks within scored containers. Any string is accepted as HTML."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from operator import attrgetter

import xxhash

# Standard HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_CONTAINER_TAGS = set("article center div main section td".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption p pre td th".split()
)
_LABEL_TAGS = _HEADING_TAGS | set("caption dt summary td th".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTROL_TAGS = set("audio button canvas object select svg template video".split())
_BLOCK_TAGS = _CONTAINER_TAGS | _PROSE_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= set(
    "address br details dl fieldset figure hgroup hr li ol summary table tr ul".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Classes with these words describe a layout or topic, as in "has-sidebar" or "tag-cookies".
_MODIFIER_WORDS = set("category has layout no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d+|\d{3,}")
_HASH_PATTERN = re.compile(r"\d[a-zA-Z]")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Fraction of a container's score that propagates to its parent container. The larger value applies
# when the parent is only a wrapper with no other content.
_INHERITED, _WRAPPED = 0.7, 0.99

# Score multipliers for semantic tags, and for the container that groups a title with other text.
_TAG_BONUS = {"article": 3.0, "main": 1.5}
_TITLE_BONUS = 1.6


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``path`` identifies it by the tags and classes of its ancestor containers.

    Within a container, each block with a class or id adds its own path segment.
    """

    tag: str
    parent: Element | None = None
    name: str = ""
    furniture: bool = False
    header: bool = False
    depth: int = 0
    block: Element | None = None
    container: Element | None = None
    path: str = ""
    score: float = 0.0
    titled: bool = False

    @property
    def is_marked(self) -> bool:
        return self.furniture or self.header


class Page:
    """A parsed page: its content blocks in document order and its candidate article containers."""

    def __init__(self, html: str):
        self._elements, blocks = _parse(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html))
        _mark_boilerplate(self._elements)
        self._blocks = [block for block in blocks if _is_content(*block)]
        self.containers = _score_containers(self._elements, self._blocks)

    def best(self, paths: Sequence[str] = ()) -> Element | None:
        """Return the top-scoring container at the first matching path, or overall if none match."""

        def sort_key(container: Element) -> tuple[int, float]:
            path_rank = (
                paths.index(container.path) if container.path in paths else len(paths)
            )
            return path_rank, -container.score

        return min(self.containers, key=sort_key, default=None)

    def text(self, container: Element, boilerplate: Collection[int] = ()) -> str:
        """Return the article text, excluding nested blocks whose digests are in ``boilerplate``."""
        blocks = self._article(container)
        digests = _hash_nested_blocks(container, blocks) if boilerplate else {}
        lines = (
            text
            for element, text in blocks
            if digests.get(element.path) not in boilerplate
        )
        return "\n".join(lines)

    def digests(self, container: Element) -> tuple[int, list[int]]:
        """Hash the article's headline (or its full text if it has none) and its nested blocks."""
        blocks = self._article(container)
        headlines = [block for block in blocks if block[0].tag == "h1"]
        article_digest = _hash_lines(*(text for _, text in headlines or blocks))
        return article_digest, list(_hash_nested_blocks(container, blocks).values())

    def _article(self, root: Element) -> list[tuple[Element, str]]:
        """Return the blocks under ``root`` and, for a multi-part article, its matching siblings."""
        is_part = root.tag == "section" or root.name and not root.titled
        key = attrgetter("parent", "tag", "name")
        included = {
            root,
            *(part for part in self.containers if is_part and key(part) == key(root)),
        }
        for element in self._elements:
            if element.parent in included:
                included.add(element)
        return [
            (element, text) for element, text, _ in self._blocks if element in included
        ]


def _hash_nested_blocks(
    container: Element, blocks: list[tuple[Element, str]]
) -> dict[str, int]:
    """Map each nested path within an article to a digest of that path and its text.

    Headings and table labels legitimately repeat, so paths containing only those are skipped.
    """
    texts, tags = defaultdict(list), defaultdict(set)
    for element, text in blocks:
        if element.path != container.path:
            texts[element.path].append(text)
            tags[element.path].add(element.tag)
    paths = (
        path
        for path, tag_set in tags.items()
        if tag_set - _LABEL_TAGS and "h1" not in tag_set
    )
    return {path: _hash_lines(path, *texts[path]) for path in paths}


def _hash_lines(*lines: str) -> int:
    """Hash the lines to 63 bits, so that the result fits in a signed bigint column."""
    return xxhash.xxh3_64_intdigest("\n".join(lines).encode()) >> 1


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is closing, name, attributes) for each tag, then a final ``br``."""
    position = 0
    while markup := _MARKUP_PATTERN.search(html, position):
        closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        text = html[position : markup.start()]
        position = markup.end()
        if tag in _RAW_TEXT_TAGS and not closing_slash and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        is_ignored = tag in _RAW_TEXT_TAGS or tag in ("html", "head", "body")
        yield text, bool(closing_slash), "" if is_ignored else tag, attributes
    yield html[position:], False, "br", ""


def _parse(html: str) -> tuple[list[Element], list[tuple[Element, str, int]]]:
    """Return all elements in document order, and (element, text, link text length) per block."""
    root = Element("body", path="body")
    root.block = root.container = root
    elements = [root]
    stack = [root]
    open_by_tag = defaultdict(list)
    blocks, fragments, link_chars = [], [], 0

    def close_element(element: Element) -> None:
        while len(stack) > element.depth:
            open_by_tag[stack.pop().tag].pop()

    for text, is_closing, tag, attributes in _tokenize_html(html):
        current = stack[-1]
        if text and not (current.furniture and current is not current.block):
            fragments.append(text := unescape(text))
            link_chars += len(text) if open_by_tag["a"] else 0
        if tag in _BLOCK_TAGS and fragments:
            if words := "".join(fragments).split():
                blocks.append((current.block, " ".join(words), link_chars))
            fragments, link_chars = [], 0
        if is_closing:
            if opened := open_by_tag[tag]:
                if (
                    tag in _BLOCK_TAGS
                    or opened[-1].furniture
                    or opened[-1].depth > current.block.depth
                ):
                    close_element(opened[-1])
        elif tag:
            while tag in _IMPLICITLY_CLOSED_BY.get(stack[-1].block.tag, ()):
                close_element(stack[-1].block)
            if tag not in _VOID_TAGS and (
                tag in _BLOCK_TAGS or not attributes.endswith("/")
            ):
                elements.append(_open_element(tag, attributes, stack[-1]))
                stack.append(elements[-1])
                open_by_tag[tag].append(elements[-1])
    return elements, blocks


def _open_element(tag: str, attributes: str, parent: Element) -> Element:
    element = Element(tag, parent, depth=parent.depth + 1, header=tag == "header")
    element.block = element if tag in _BLOCK_TAGS else parent.block
    element.container = element if tag in _CONTAINER_TAGS else parent.container
    element.furniture = tag != "header" and (
        tag in _BOILERPLATE_TAGS or tag in _CONTROL_TAGS
    )
    element.furniture |= parent.furniture and parent is not parent.block
    if attributes:
        _apply_attributes(
            element,
            {
                k.lower(): v.strip("\"'")
                for k, v in _ATTRIBUTE_PATTERN.findall(attributes)
            },
        )
    element.path = parent.path
    if tag in _CONTAINER_TAGS or element.name and tag in _BLOCK_TAGS:
        segment = (
            f"{tag}.{_SERIAL_NUMBER_PATTERN.sub('#', element.name)}"
            if element.name
            else tag
        )
        ancestor = parent.container if tag in _CONTAINER_TAGS else parent
        # Keep only the end of the path so that memory stays linear for deeply nested markup.
        element.path = f"{ancestor.path}>{segment}"[-1000:]
    return element


def _apply_attributes(element: Element, attributes: dict[str, str]) -> None:
    classes, ids, roles = (
        attributes.get(name, "").split() for name in ("class", "id", "role")
    )
    element.name = ".".join(sorted(classes) or ids)
    for name in (*classes, *ids, *roles):
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        if words.isdisjoint(_MODIFIER_WORDS) and not (
            name.isalnum() and _HASH_PATTERN.search(name)
        ):
            element.furniture |= not words.isdisjoint(_BOILERPLATE_WORDS)
            element.header |= "header" in words and element.tag not in _HEADING_TAGS
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        element.furniture = True


def _find_titled_article(
    elements: list[Element], title_ancestors: set[Element]
) -> set[Element]:
    """Find the first article with a title, or else the first element with a title and paragraphs."""
    paragraph_counts = Counter(
        element.parent for element in elements if element.tag == "p"
    )
    candidates = [element for element in elements[1:] if element in title_ancestors]
    articles = [node for node in candidates if node.tag == "article"]
    articles += [
        node for node in candidates if paragraph_counts[node] > 1 and not node.is_marked
    ]
    return set(articles[:1])


def _mark_boilerplate(elements: list[Element]) -> None:
    """Clear boilerplate and header flags on article wrappers; propagate the rest to descendants."""
    title_ancestors = set()
    for element in reversed(elements):
        if element.tag == "h1" or element in title_ancestors:
            element.furniture &= element.tag != "form"
            title_ancestors.add(element.parent)
    article_elements = _find_titled_article(elements, title_ancestors)
    wrappers = set(article_elements)
    for element in reversed(elements):
        if element.tag == "main" or element in wrappers:
            element.furniture &= (
                element.tag in _BOILERPLATE_TAGS and element.tag != "form"
            )
            element.header &= element.tag == "header"
            wrappers.add(element.parent)
    for element in elements[1:]:
        if element.tag in _TAG_BONUS or element.parent in article_elements:
            article_elements.add(element)
        element.header |= element.parent.header
        element.furniture |= element.parent.furniture
        element.furniture |= element.header and element not in article_elements


def _is_content(element: Element, text: str, link_chars: int) -> bool:
    """Return whether a block is content rather than boilerplate.

    Only headings are kept from an article's header. Non-prose blocks with high link density are
    treated as navigation.
    """
    if element.furniture or element.header and element.tag not in _HEADING_TAGS:
        return False
    return element.tag in _PROSE_TAGS or link_chars < 0.8 * len(text)


def _score_containers(
    elements: list[Element], blocks: list[tuple[Element, str, int]]
) -> list[Element]:
    """Score containers by non-link text length, and return those that contain any text."""
    containers = [element for element in elements if element is element.container]
    child_counts: Counter[Element] = Counter()
    for element, text, link_chars in blocks:
        weight = 1 if element.tag in _PROSE_TAGS else 0.5
        element.container.score += weight * max(len(text) - link_chars, 1)
        element.container.titled |= element.tag == "h1"
        child_counts[element.container] += 1
    for container in reversed(containers[1:]):
        child_counts[container.parent.container] += child_counts[container] > 0
    for container in reversed(containers[1:]):
        parent = container.parent.container
        parent.score += container.score * (
            _INHERITED if child_counts[parent] > 1 else _WRAPPED
        )
        container.score *= _TAG_BONUS.get(container.tag, 1)
        if container.titled and child_counts[container] > 1:
            container.score *= _TITLE_BONUS
        else:
            parent.titled |= container.titled
    return [container for container in containers if container.score]
