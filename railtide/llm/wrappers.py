"""Wrapper induction: learn a site's template from a sample of its pages and use it to extract their main content.

DOM trees are merged one at a time into a tree of *slots* using simple tree matching (Yang, 1991). Unmatched nodes are
inserted as in partial tree alignment (Zhai and Liu, 2005). Text that is constant within a slot is treated as template.
"""

from collections import Counter, defaultdict
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

from railtide.llm.dom import HEADINGS, PROSE_TAGS, Node, parse_html

CONSTANT_SHARE = 0.8
# Minimum distinct pages sharing a text for it to be template. Higher in content regions, since articles share lines.
PAGES_TO_AGREE, PAGES_TO_AGREE_AMID_CONTENT = 3, 5
MAX_LINK_SHARE = 0.5
MAIN_REGION_SHARE = 0.6
# An article element without a headline is treated as a teaser if it has less than this fraction of the page's text.
TEASER_SHARE = 0.2
# Above this count, siblings are treated as a list of records and aligned by tag only.
_MAX_SIBLINGS = 32
# Overhead per slot or leaf, in characters, added to its text length when estimating tree size.
_NODE_CHARS = 50


@dataclass(slots=True, eq=False)
class Slot:
    """A node in the site's layout tree, with its aligned ``(page, leaf)`` pairs and a hash of its subtree's labels."""

    tag: str
    label: str
    children: list["Slot"]
    fillers: list[tuple[int, Node]]
    shape: int = field(init=False)

    def __post_init__(self):
        self.set_children(self.children)

    def set_children(self, children: list["Slot"]) -> None:
        """Replace the child slots and recompute the ``shape`` hash."""
        self.children, self.shape = children, hash(
            (self.label, *(child.shape for child in children))
        )

    def all_fillers(self) -> Iterator[tuple[int, Node]]:
        """Iterate over the ``(page, leaf)`` pairs of this slot and its descendants."""
        return (filler for slot in self.descendants() for filler in slot.fillers)

    def descendants(self) -> list["Slot"]:
        """Return this slot and its descendants in breadth-first order."""
        slots = [self]
        for slot in slots:
            slots.extend(slot.children)
        return slots


class ParsedPage:
    """A page's ``layout`` tree, its ``size`` in characters, and a visible-text hash (``shown``) for deduplication."""

    def __init__(self, html: str):
        root = parse_html(html)
        leaves = list(_iter_leaves(root))
        self.shown = _hash_int64("\n".join(leaf.text for leaf in leaves))
        self.layout = _build_layout([root], "html", self.shown)
        labels = [slot.label for slot in self.layout.descendants()]
        self.size = sum(
            len(text) + _NODE_CHARS
            for text in (*labels, *(leaf.text for leaf in leaves))
        )

    def places(self) -> Iterator[tuple[int, int, Node]]:
        """For each leaf, yield the hash of its slot's label path, the hash of that path and its text, and the leaf."""
        queue = [(0, self.layout)]
        for path_hash, slot in queue:
            queue.extend(
                (_hash_int64(child.label, path_hash), child) for child in slot.children
            )
            for _, leaf in slot.fillers:
                yield path_hash, _hash_int64(leaf.text, path_hash), leaf


def extract_site_texts(pages: Sequence[str]) -> list[str]:
    """Extract the main content of each page of a site, joining its blocks with spaces in document order."""
    return extract_aligned_texts([ParsedPage(html) for html in pages])


def extract_aligned_texts(
    pages: Sequence[ParsedPage], template_hashes: Container[int] = ()
) -> list[str]:
    """Like ``extract_site_texts``, but for parsed pages, whose layouts are mutated and cannot be reused.

    ``template_hashes`` holds the path-and-text hashes of known template leaves. Pages are deduplicated by visible
    text so that an article is not mistaken for template because of its copies.
    """
    wrapper = Slot("html", "html", [], [])
    seen_pages = set()
    template_leaves = set()
    for page in pages:
        if page.shown not in seen_pages:
            seen_pages.add(page.shown)
            if template_hashes:
                template_leaves.update(
                    leaf
                    for _, text_hash, leaf in page.places()
                    if text_hash in template_hashes
                )
            _merge_layout(wrapper, page.layout, {})

    _clear_template(wrapper, template_leaves)
    content = _extract_content_by_page(wrapper)
    return [
        " ".join(leaf.text for leaf in content.get(page.shown, ())) for page in pages
    ]


def count_tree_matches(a: Slot, b: Slot, dp_tables: dict) -> int:
    """Return the maximum number of same-label node pairs preserving parents and sibling order (simple tree matching).

    Dynamic programming tables are memoized by shape in ``dp_tables``, so a repeated structure is compared only once.
    """
    if a.label != b.label:
        return 0
    if (a.shape, b.shape) not in dp_tables:
        dp_tables[a.shape, b.shape] = table = [[0] * (len(b.children) + 1)]
        for a_child in a.children:
            previous_row, row = table[-1], [0]
            for j, b_child in enumerate(b.children):
                row.append(
                    max(
                        row[j],
                        previous_row[j + 1],
                        previous_row[j]
                        + count_tree_matches(a_child, b_child, dp_tables),
                    )
                )
            table.append(row)
    return dp_tables[a.shape, b.shape][-1][-1] + 1


def _hash_int64(text: str, seed: int = 0) -> int:
    """Hash text to a signed 64-bit integer that fits Spark's ``bigint`` type."""
    return xxh3_64_intdigest(f"{seed} {text}".encode(errors="surrogatepass")) - 2**63


def _iter_leaves(root: Node) -> Iterator[Node]:
    stack = [root]
    while stack:
        node = stack.pop()
        stack.extend(reversed(node.children))
        if node.text:
            yield node


def _build_layout(nodes: Sequence[Node], label: str, page: int) -> Slot:
    """Build a layout tree, collapsing repeated nodes such as paragraphs so article length does not affect it."""
    children = [child for node in nodes for child in node.children]
    groups: dict = {}
    for child in children:
        groups.setdefault(
            (child.label, None if child.tag in PROSE_TAGS else child), []
        ).append(child)
    if len(groups) > _MAX_SIBLINGS:
        groups = {}
        for child in children:
            groups.setdefault((child.tag, None), []).append(child)
    slots = [
        _build_layout(group, group_label, page)
        for (group_label, _), group in groups.items()
    ]
    return Slot(
        nodes[0].tag, label, slots, [(page, node) for node in nodes if node.text]
    )


def _merge_layout(slot: Slot, layout: Slot, dp_tables: dict) -> None:
    """Backtrack through the optimal matching, merging matched slots and inserting unmatched ones."""
    slot.fillers += layout.fillers
    count_tree_matches(slot, layout, dp_tables)
    table = dp_tables[slot.shape, layout.shape]
    existing = slot.children
    incoming = layout.children
    merged = []
    while existing and incoming:
        i = len(existing)
        j = len(incoming)
        n_matches = count_tree_matches(existing[-1], incoming[-1], dp_tables)
        if n_matches and table[i][j] == table[i - 1][j - 1] + n_matches:
            _merge_layout(existing[-1], incoming.pop(), dp_tables)
            merged.append(existing.pop())
        else:
            merged.append(
                (existing if table[i][j] == table[i - 1][j] else incoming).pop()
            )
    slot.set_children(existing + incoming + merged[::-1])


def _clear_template(wrapper: Slot, template_leaves: Container[Node]) -> None:
    """Remove constant text and clear slots with high link density, which are navigation even if their text varies."""
    for parent in wrapper.descendants():
        for slot in (child for child in parent.children if child.fillers):
            n_pages = len({page for page, _ in slot.fillers})
            page_counts = Counter(
                text for _, text in {(page, leaf.text) for page, leaf in slot.fillers}
            )
            is_content_slot = (
                slot.fillers[0][1].article
                or min(page_counts.values()) < CONSTANT_SHARE * n_pages
            )
            template_threshold = max(
                PAGES_TO_AGREE_AMID_CONTENT if is_content_slot else PAGES_TO_AGREE,
                CONSTANT_SHARE * n_pages,
            )
            variable_fillers = (
                (page, leaf)
                for page, leaf in slot.fillers
                if page_counts[leaf.text] < template_threshold
            )
            slot.fillers = [
                (page, leaf)
                for page, leaf in variable_fillers
                if leaf not in template_leaves
            ]
            linked_chars = sum(leaf.linked_chars for _, leaf in slot.fillers)
            if (
                parent.tag not in HEADINGS
                and linked_chars > MAX_LINK_SHARE * _slot_text_length(slot)
            ):
                slot.fillers = []


def _extract_content_by_page(wrapper: Slot) -> dict[int, list[Node]]:
    """Select each page's content by semantic markup, falling back to the wrapper's main region for each layout."""
    leaves_by_page = defaultdict(list)
    for page, leaf in sorted(wrapper.all_fillers(), key=lambda filler: filler[1].order):
        leaves_by_page[page].append(leaf)
    content = {
        page: semantic_leaves
        for page, leaves in leaves_by_page.items()
        if (semantic_leaves := _find_semantic_content(leaves))
    }
    while len(content) < len(leaves_by_page):
        for slot in wrapper.descendants():
            slot.fillers = [
                (page, leaf) for page, leaf in slot.fillers if page not in content
            ]
        main_fillers = set(_find_main_slot(wrapper).all_fillers())
        for page in {page for page, _ in main_fillers}:
            content[page] = [
                leaf
                for leaf in leaves_by_page[page]
                if leaf.is_headline or (page, leaf) in main_fillers
            ]
    return content


def _find_semantic_content(leaves: Sequence[Node]) -> list[Node]:
    """Return the leaves of ``article`` elements with a headline, else the longest non-teaser article, else ``main``."""
    article_sizes = Counter()
    for leaf in leaves:
        article_sizes[leaf.article] += len(leaf.text)
    min_size = TEASER_SHARE * article_sizes.total()
    candidate_articles = [
        article
        for article, size in article_sizes.most_common()
        if article and size >= min_size
    ]
    articles = {
        leaf.article for leaf in leaves if leaf.article and leaf.is_headline
    } or set(candidate_articles[:1])
    article_leaves = [
        leaf
        for leaf in leaves
        if leaf.article in articles or leaf.is_headline and leaf.in_main
    ]
    return article_leaves if articles else [leaf for leaf in leaves if leaf.in_main]


def _find_main_slot(wrapper: Slot) -> Slot:
    """Find the innermost container that holds most of the non-template text without splitting an article."""
    region = wrapper
    while region.children:
        largest_child = max(region.children, key=_slot_text_length)
        has_paragraph_text = any(
            child.tag == "p" and _slot_text_length(child) for child in region.children
        )
        n_same_label = sum(
            child.label == largest_child.label for child in region.children
        )
        is_repeated_section = n_same_label > 1 and largest_child.label not in (
            "div",
            "td",
        )
        is_container = (
            largest_child.tag not in PROSE_TAGS
            or largest_child.tag == "tr"
            and len(largest_child.children) < 5
        )
        if (
            has_paragraph_text
            or is_repeated_section
            or not is_container
            or _slot_text_length(largest_child)
            < MAIN_REGION_SHARE * _slot_text_length(region)
        ):
            break
        region = largest_child
    return region


def _slot_text_length(slot: Slot) -> int:
    return sum(len(leaf.text) for _, leaf in slot.all_fillers())
