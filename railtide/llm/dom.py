"""Lenient HTML parser that builds a tree of block elements with visible text in the leaf nodes.

Parsing is linear in the page size regardless of markup, and no input is rejected. Elements identified as boilerplate
by tag, role, class or id are removed here. Boilerplate that can only be detected by comparing pages is kept.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | {
    TEXT,
    *"p pre blockquote ul ol li dl dt dd figure figcaption caption tr summary".split(),
}

_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_CONTAINER_TAGS = "div main article section table thead tbody tfoot td th center details fieldset address hgroup"
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | frozenset(_CONTAINER_TAGS.split())
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset("button select template svg canvas object audio video".split())
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe noframes".split()
}
# Open elements that a start tag implicitly closes, in addition to paragraphs and headings.
_TERMS, _CELLS = ("dt", "dd"), ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": (*_CELLS, "tr"),
}
# Keywords in a role, class or id that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer contentinfo sidebar
    complementary widget related share social cookie cookies consent notice alert dialog popup modal newsletter
    subscribe ad ads advert adverts advertisement sponsor sponsored promo
    comment comments reply replies disqus""".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?: "[^"]*+"? | '[^']*+'? )? )*+) >?
          | !-- (?: -?> | .*? (?: --> | \Z ) )
          | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Modifier classes such as has-sidebar or tag-social do not identify the element's own role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_LETTERS = re.compile(r"[a-z]+")


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a leaf holding the text between two block boundaries, numbered in document order.

    ``article`` is the nearest enclosing ``<article>`` element.
    """

    tag: str
    label: str
    depth: int = 0
    is_furniture: bool = False
    in_main: bool = False
    article: "Node | None" = None
    is_headline: bool = False
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    linked_chars: int = 0
    order: int = 0


def parse_html(html: str, max_depth: int = 100) -> Node:
    """Parse HTML into a tree without boilerplate or empty elements, flattening any nesting beyond ``max_depth``."""
    builder, position = _TreeBuilder(max_depth), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if tag is None or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if tag in ("br", "hr"):
            builder.add_text(" ")
        elif is_end_tag:
            builder.close(tag)
        elif tag in _RAW_TEXT_ENDS:
            position = _RAW_TEXT_ENDS[tag].search(html, position).end()
        elif tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/"):
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_leaf()
    _prune_boilerplate(builder.root, builder.n_chars)
    return builder.root


class _TreeBuilder:
    """Builds the tree using a stack of open elements, each a ``(tag, enclosing block, is hidden, is in a link)``."""

    def __init__(self, max_depth: int):
        self.root, self.n_chars = Node("html", "html"), 0
        self._max_depth = max_depth
        self._open = [("html", self.root, False, False)]
        self._open_tags = Counter()
        self._pieces, self._linked_chars = [], 0

    def add_text(self, raw: str) -> None:
        _, _, in_hidden, in_link = self._open[-1]
        if not in_hidden:
            self._pieces.append(_decode_entities(raw) if "&" in raw else raw)
            self._linked_chars += len(raw.strip()) if in_link else 0

    def end_leaf(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            block = self._open[-1][1]
            leaf = Node(
                TEXT,
                TEXT,
                in_main=block.in_main,
                article=block.article,
                text=text,
                order=self.n_chars,
            )
            leaf.linked_chars, leaf.is_headline = (
                min(self._linked_chars, len(text)),
                block.tag == "h1",
            )
            block.children.append(leaf)
            self.n_chars += len(text)
        self._pieces, self._linked_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        keywords, is_hidden = (
            _read_attributes(attributes) if attributes else ((), False)
        )
        if tag in _BLOCK_TAGS:
            self.end_leaf()
            while (
                (open_tag := self._open[-1][1].tag) == "p"
                or open_tag in HEADINGS
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close(open_tag)
        _, block, in_hidden, in_link = self._open[-1]
        is_boilerplate = _is_boilerplate(tag, keywords, block)
        if tag in _BLOCK_TAGS and block.depth < self._max_depth:
            node = Node(
                tag, " ".join((tag, *keywords)), block.depth + 1, is_boilerplate
            )
            node.in_main, node.article = block.in_main or tag == "main", (
                node if tag == "article" else block.article
            )
            block.children.append(node)
            block = node
        else:
            is_hidden |= is_boilerplate or tag in _HIDDEN_TAGS
        is_link = tag == "a" and "href" in attributes.lower()
        self._open.append((tag, block, in_hidden or is_hidden, in_link or is_link))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_leaf()
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            if self._open[-1][0] in _BLOCK_TAGS:
                self.end_leaf()
            self._open_tags[self._open.pop()[0]] -= 1


def _is_boilerplate(tag: str, keywords: list[str], parent: Node) -> bool:
    """Return whether an element's tag or attribute keywords mark it as boilerplate.

    Headings are exempt because their ids only repeat their text, as are elements in code blocks, whose classes are for
    syntax highlighting. An article's own header counts as content.
    """
    hints = _BOILERPLATE_KEYWORDS.intersection(keywords) | (_BOILERPLATE_TAGS & {tag})
    if parent.article or parent.in_main or not _ARTICLE_KEYWORDS.isdisjoint(keywords):
        hints -= {"header"}
    return bool(hints) and tag not in HEADINGS and parent.tag != "pre"


def _decode_entities(raw: str) -> str:
    """Decode HTML character references.

    Oversized numeric references are replaced first: they are invalid, and Python rejects integers with thousands of
    digits.
    """
    return unescape(re.sub(r"&#[0-9]{100,};?", "�", raw))


def _read_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the keywords in an element's role, class and id, and whether the element is hidden."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(values[name] for name in ("role", "class", "id") if name in values)
    is_marked_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    is_hidden = is_marked_hidden or _HIDDEN_STYLE.search(values.get("style", ""))
    return _LETTERS.findall(_DESCRIPTIVE_CLASS.sub("", names)), bool(is_hidden)


def _prune_boilerplate(node: Node, page_chars: int) -> tuple[int, bool]:
    """Prune boilerplate subtrees in place, unless they contain a landmark (h1 or main) and most of the page's text.

    Return the subtree's character count before pruning and whether it contains a landmark.
    """
    n_chars = len(node.text)
    has_landmark = node.tag in ("h1", "main")
    for child in node.children:
        child_chars, child_has_landmark = _prune_boilerplate(child, page_chars)
        n_chars = n_chars + child_chars
        has_landmark = has_landmark or child_has_landmark
    should_prune = node.is_furniture and not (has_landmark and 2 * n_chars > page_chars)
    node.children = (
        []
        if should_prune
        else [child for child in node.children if child.text or child.children]
    )
    return n_chars, has_landmark
