"""Parse HTML into a tree of block-level elements with text blocks as the leaves."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"
# Element kinds inferred from markup. FURNITURE marks boilerplate; most elements are PLAIN.
ARTICLE = "article"
HEADER = "header"
FURNITURE = "furniture"
PLAIN = ""

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary table
    td th tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
# Keywords in a class, id or role that indicate boilerplate around an article.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"ads?|advert\w*|alert|aside|banner|breadcrumbs?|comments?|complementary|consent|contentinfo"
    r"|cookies?|dialog|disqus|foot|footer|login|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|pager|pagination|popup|promo\w*|related|replies|reply|search|share"
    r"|sharing|side|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget"
)
# Modifier classes such as "has-sidebar" describe an element without identifying its kind.
_MODIFIER_CLASS_PATTERN = re.compile(r"(has|with|no|tag|category)[-_]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"tr", "td", "th"},
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# Match everything except page text: raw-text elements, comments, declarations and tags (capturing
# the slash, name and attributes). Any of these may be truncated at the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""<(?: (script|style|textarea|title) (?![^\s/>]) (?: [^<]++ | <(?!/\1) )*+ [^>]*+ >?
           | !-- .*? (?: --> | \Z )
           | [!?] [^>]*+ >?
           | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | = \s*+ (?: "[^"]*+" | '[^']*+' )?+ )*+) >? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
_MAX_DEPTH = 64

# An element's tag, its first class with numeric ids stripped, and its kind.
Label = tuple[str, str, str]


@dataclass(slots=True)
class TextBlock:
    """A rendered block of text, with its index in the page and its link character count."""

    number: int
    text: str
    link_chars: int


@dataclass(slots=True)
class Node:
    """An element containing text, or a slot (a leaf with the text blocks at one tree position)."""

    label: Label
    children: list["Node"] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)
    shape: tuple = ()

    def slots(self, skipping: str | None = None) -> Iterator["Node"]:
        """Yield the leaves in document order, excluding subtrees whose kind is ``skipping``."""
        if self.blocks:
            yield self
        elif self.label[2] != skipping:
            for child in self.children:
                yield from child.slots(skipping)


def parse_page(html: str) -> Node:
    """Parse HTML into a tree, tolerating malformed markup.

    A single ``<br>`` is treated as whitespace; two in a row end a block.

    Among siblings with the same shape, all but the first and last are merged into one node, so
    pages that differ only in their number of paragraphs or menu items have the same ``shape``.
    """
    builder = _TreeBuilder()
    leading_text, *tokens = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
    builder.add_text(leading_text)
    for slash, tag, attributes, text in zip(
        *(tokens[group::5] for group in range(1, 5))
    ):
        if slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    _collapse_repeated_siblings(builder.root)
    return builder.root


@dataclass(slots=True)
class _OpenElement:
    tag: str
    node: Node
    depth: int
    block: int
    hidden: bool = False
    in_link: bool = False


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Node(("html", "", PLAIN))
        self._stack = [_OpenElement("", self.root, depth=0, block=0)]
        self._open_tags: Counter[str] = Counter()
        self._labels: dict[tuple, Label] = {}
        self._pieces: list[str] = []
        self._link_chars = self._blocks = 0
        self._ends_in_line_break = False

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._break()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, set()) | {"p"}
            while (open_tag := self._stack[self._stack[-1].block].tag) in tags_to_close:
                self.close(open_tag)
        if tag == "br":
            if self._ends_in_line_break:
                self._break()
            self.add_text(" ")
            self._ends_in_line_break = True
        if tag in _VOID_TAGS or tag in ("html", "head"):
            return
        if tag in _NON_TEXT_TAGS and raw_attributes.endswith("/"):
            return
        matches = _ATTRIBUTE_PATTERN.findall(raw_attributes) if raw_attributes else ()
        attributes = {name.lower(): value.strip("\"'") for name, value in matches}
        label_key = (tag, *map(attributes.get, ("class", "id", "role")))
        parent = self._stack[-1]
        label = self._labels.get(label_key) or self._labels.setdefault(
            label_key, _build_label(*label_key)
        )
        is_hidden = tag in _NON_TEXT_TAGS or bool(attributes) and _is_hidden(attributes)
        # Exempt <pre> content, because syntax highlighting also uses classes such as "comment".
        is_hidden |= (
            tag not in _BLOCK_TAGS
            and label[2] == FURNITURE
            and not self._open_tags["pre"]
        )
        element = _OpenElement(
            tag, parent.node, parent.depth, parent.block, parent.hidden or is_hidden
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        if tag in _BLOCK_TAGS or is_hidden:
            element.block = len(self._stack)
        if tag in _BLOCK_TAGS and parent.depth < _MAX_DEPTH:
            element.node, element.depth = Node(label), parent.depth + 1
            parent.node.children.append(element.node)
        self._stack.append(element)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._break()
        while self._open_tags[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._break()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def add_text(self, text: str) -> None:
        if not self._stack[-1].hidden:
            self._pieces.append(unescape(text))
            self._ends_in_line_break &= text.isspace()
            self._link_chars += len(text.strip()) if self._stack[-1].in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = TextBlock(self._blocks, text, min(self._link_chars, len(text)))
            self._stack[-1].node.children.append(
                Node((TEXT_TAG, "", PLAIN), blocks=[block])
            )
            self._blocks += 1
        self._pieces, self._link_chars = [], 0

    def _break(self) -> None:
        if self._pieces and not self._stack[-1].hidden:
            self.end_block()


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _build_label(
    tag: str, class_list: str | None, element_id: str | None, role: str | None
) -> Label:
    classes = (class_list or "").split()
    first_class = re.sub(r"\d{3,}", "", classes[0]) if classes else ""
    words = [
        word.lower()
        for name in (*classes, element_id, role)
        if name and not _MODIFIER_CLASS_PATTERN.match(name)
        for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
    ]
    # A heading's id is usually derived from its text, so it does not indicate the element's kind.
    use_keywords = tag not in HEADING_TAGS and tag not in ("body", "main")
    if (
        tag in _BOILERPLATE_TAGS
        or use_keywords
        and any(map(_BOILERPLATE_NAME_PATTERN.fullmatch, words))
    ):
        return tag, first_class, FURNITURE
    if tag == "header" or use_keywords and "header" in words:
        return tag, first_class, HEADER
    return tag, first_class, ARTICLE if "article" in (tag, role) else PLAIN


def _collapse_repeated_siblings(node: Node) -> None:
    children_by_shape = defaultdict(list)
    for child in node.children:
        _collapse_repeated_siblings(child)
        if child.children or child.blocks:
            children_by_shape[child.shape].append(child)
    retained_ids = set()
    for siblings in children_by_shape.values():
        retained_ids.update(map(id, (*siblings[:2], siblings[-1])))
        for sibling in siblings[2:-1]:
            for target_slot, source_slot in zip(siblings[1].slots(), sibling.slots()):
                target_slot.blocks += source_slot.blocks
    node.children = [child for child in node.children if id(child) in retained_ids]
    node.shape = (node.label, *(child.shape for child in node.children))
