"""A lenient, single-pass, non-recursive parser that converts HTML into a tree of block elements."""

import re
from collections import Counter
from collections.abc import Callable
from html import unescape

# Elements that do not interrupt the flow of text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
# Elements with no content or end tag, and the subset that causes a line break.
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
# Elements whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Document-level elements, which are implied even when their tags are omitted.
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
_HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Maps a start tag to the open elements it implicitly closes. Unlisted block tags close an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "option": {"option"},
    "button": set(),
    "select": set(),
    "svg": set(),
} | dict.fromkeys(_HEADING_TAGS, {"p", *_HEADING_TAGS})

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*(?:>|\Z))",
    re.DOTALL,
)
_RAW_END = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python's integer string conversion limit rejects numbers with thousands of digits.
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Class names and ids that describe an element's topic or state rather than its role.
_QUALIFIER = re.compile(
    r"(?<!\S)(?:category|has|no|tag|topic|with|without)[-_]\S*", re.IGNORECASE
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class name tokens that identify an advert, even in the middle of a paragraph.
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts sponsor sponsored".split()
)


class Node:
    """A block element, or a text node if `tag` is empty. Inline elements are merged into their text node."""

    def __init__(
        self, tag: str, parent: "Node | None", attributes: dict[str, str]
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.attributes = attributes
        self.children: list[Node] = []
        self.text = ""
        self.link_chars = self.links = 0

    @property
    def is_heading(self) -> bool:
        return self.tag in _HEADING_TAGS

    @property
    def is_main(self) -> bool:
        return self.tag == "main" or self.attributes.get("role", "").lower() == "main"

    @property
    def own_text(self) -> str:
        return " ".join(child.text for child in self.children if child.text)


def select_with_descendants(
    nodes: list[Node], predicate: Callable[[Node], bool]
) -> set[Node]:
    """Return the nodes matching `predicate` and their descendants. `nodes` must be in document order."""
    selected = set()
    for node in nodes:
        if node.parent in selected or predicate(node):
            selected.add(node)
    return selected


def select_with_ancestors(
    nodes: list[Node], predicate: Callable[[Node], bool]
) -> set[Node]:
    """Return the nodes matching `predicate` and their ancestors. `nodes` must be in document order."""
    selected = set()
    for node in reversed(nodes):
        if node in selected or predicate(node):
            selected.update((node, node.parent))
    return selected - {None}


def find_nodes_containing_tag(nodes: list[Node], tag: str) -> set[Node]:
    """Return the nodes with the given tag and their ancestors."""
    return select_with_ancestors(nodes, lambda node: node.tag == tag)


def tokenize_names(names: str) -> set[str]:
    """Split class names or ids into lowercase tokens, e.g. `sideBar` into 'side', 'bar' and 'sidebar'."""
    names = _QUALIFIER.sub("", names)
    return {word.lower() for word in _NAME_WORD.findall(f"{names} {names.lower()}")}


def is_hidden(attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden by its `hidden` attribute or inline style."""
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )


def _is_hidden_or_advert(attributes: dict[str, str]) -> bool:
    """Return whether an inline element is hidden or an advert, and so must be split from the surrounding text."""
    return is_hidden(attributes) or (
        "class" in attributes
        and bool(ADVERT_WORDS & tokenize_names(attributes["class"]))
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.current = Node("body", None, {})
        self.nodes = [self.current]
        self._open = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._links = 0
        self._link_parent: Node | None = None

    def _add(self, tag: str, attributes: dict[str, str]) -> Node:
        node = Node(tag, self.current, attributes)
        self.current.children.append(node)
        self.nodes.append(node)
        return node

    def _close(self) -> str:
        self.end_run()
        closed, self.current = self.current, self.current.parent
        self._open[closed.tag] -= 1
        if closed is self._link_parent:
            self._link_parent = None
        return closed.tag

    def end_run(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            node = self._add("", {})
            node.text, node.link_chars, node.links = (
                text,
                min(self._link_chars, len(text)),
                self._links,
            )
        self._pieces, self._link_chars, self._links = [], 0, 0

    def text(self, raw_text: str) -> None:
        self._pieces.append(unescape(_OVERLONG_CHAR_REF.sub("\ufffd", raw_text)))
        if self._link_parent:
            self._link_chars += len(self._pieces[-1].strip())
            self._links = self._links or 1

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in _BREAK_TAGS:
                self.end_run()
                self._add(tag, {})
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        if (
            tag in _INLINE_TAGS
            and not _is_hidden_or_advert(attributes)
            and not self._open[tag]
        ):
            if tag == "a" and "href" in attributes:
                self._link_parent, self._links = self.current, self._links + 1
            return
        while tag not in _INLINE_TAGS and self.current.tag in _IMPLIED_END_TAGS.get(
            tag, {"p"}
        ):
            self._close()
        self.end_run()
        self.current = self._add(tag, attributes)
        self._open[tag] += 1
        if raw_attributes.endswith("/") and self._open["svg"]:
            self._close()

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_parent = None
        if self._open[tag]:
            while self._close() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self.end_run()


def parse_blocks(html: str) -> list[Node]:
    """Parse HTML into a list of nodes in document order, starting with the body.

    Character references are decoded and whitespace is collapsed. An end tag also closes any elements still open
    inside its element. Unmatched end tags are ignored.
    """
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            builder.text(html[pos : markup.start()])
        pos = markup.end()
        closing_slash, name, attributes = markup.groups()
        if name is None or (tag := name.lower()) in _DOCUMENT_TAGS:
            continue
        if tag in _RAW_TEXT_TAGS:
            pos = (
                pos
                if closing_slash or attributes.endswith("/")
                else _RAW_END[tag].search(html, pos).start()
            )
        elif closing_slash:
            builder.end(tag)
        else:
            builder.start(tag, attributes)
    builder.text(html[pos:])
    builder.end_run()
    return builder.nodes
