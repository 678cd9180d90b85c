"""Parse HTML, including malformed markup, into a tree of block elements and their text."""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# A tree is (label, children). A label is a tag, followed by "." and a name if the element has one.
# It is prefixed with BOILERPLATE if the markup indicates the element is not part of an article.
Tree = tuple[str, tuple]
BOILERPLATE = "-"
ROOT = "html"

# Text in more deeply nested elements is assigned to the ancestor at this depth.
_MAX_DEPTH = 80
# Identical non-adjacent containers stay separate nodes until the parent has this many child nodes.
_MAX_PARTS = 24
_CACHED_ATTRIBUTE_CHARS = 200

# Elements that do not split a text block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Void elements, and structural elements common to every page.
_NON_NODE_TAGS = frozenset(
    "area base body col embed head hr html input link meta param source track".split()
)
# Prose elements, as opposed to containers.
PROSE_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_SUBHEADING_TAGS = ("h2", "h3", "h4", "h5", "h6")
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
# Tags and class, id or role keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies share "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Modifier classes such as "has-sidebar" and "tag-social" do not identify an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:has|no|with|without|tag|category)[-_]|.*-(?:with|and)-"
)
# Headings that identify a boilerplate container when its markup has no descriptive name.
_BOILERPLATE_HEADING = re.compile(
    r"\W*\d*\s*(?:(?:reader |user )?comments?|replies|leave a (?:comment|reply)|advertisement"
    r"|sponsored|related(?: articles| posts| stories)?)[\W\d]*",
    re.IGNORECASE,
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# Python rejects character references with thousands of digits, which are not valid characters anyway.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,}")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class TextBlock(NamedTuple):
    """A run of text with its preorder ``node`` index and its count of ``linked`` characters."""

    node: int
    text: str
    linked: int


class _Element:
    __slots__ = ("label", "children", "tree", "size", "offset", "node")

    def __init__(self, label: str):
        self.label, self.children = label, []


def parse_page(page: str) -> tuple[Tree, list[TextBlock]]:
    """Return a page's tree and its non-boilerplate text blocks in document order.

    Repeated siblings collapse into one node, so pages that share a template produce few distinct
    trees regardless of length. Character references are decoded and whitespace is collapsed.
    """
    builder = _TreeBuilder()
    parts = _MARKUP.split(page.removeprefix("\ufeff"))
    builder.text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        *(parts[start::5] for start in range(2, 6))
    ):
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    builder.end_block()
    _collapse_repeated_siblings(builder.root)
    _assign_preorder_ids(builder.root, 0, False)
    blocks = [
        TextBlock(element.node, text, linked)
        for element, text, linked in builder.blocks
        if element.node >= 0
    ]
    return builder.root.tree, blocks


def get_tag(label: str) -> str:
    """Return the tag name from a label."""
    return label.removeprefix(BOILERPLATE).partition(".")[0]


class _TreeBuilder:
    """Build an element tree from tags, implicitly closing unclosed elements."""

    def __init__(self):
        self.root = _Element(ROOT)
        self.blocks: list[tuple[_Element, str, int]] = []
        self._open = [(ROOT, self.root)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False

    def text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REF.sub("&#0", text))
        self._pieces.append(text)
        if self._in_link:
            self._linked += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._pieces.append(" ")
        elif tag in ("img", "wbr"):
            return
        elif tag in _INLINE_TAGS:
            if self._open_tags[tag] or _label(tag, attributes, True).startswith(
                BOILERPLATE
            ):
                self._push(tag, BOILERPLATE + tag)
        elif tag in _NON_NODE_TAGS or (
            attributes.endswith("/") and tag not in PROSE_TAGS
        ):
            self.end_block()
        else:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._open[-1][0] in tags_to_close:
                self.end(self._open[-1][0])
            label = _label(tag, attributes, self._open_tags["article"] > 0)
            if label in ("main", "article", "h1"):
                self._acquit_ancestors(only_forms=label != "main")
            self._push(tag, label)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self.end_block()
            self._in_link, closed_tag = False, None
            while closed_tag != tag:
                closed_tag, _ = self._open.pop()
                self._open_tags[closed_tag] -= 1
        elif tag not in _INLINE_TAGS:
            self.end_block()

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    (self._open[-1][1], text, min(self._linked, len(text)))
                )
                if self._open[-1][0] in _SUBHEADING_TAGS:
                    self._judge_by_heading(text)
            self._pieces, self._linked = [], 0

    def _push(self, tag: str, label: str) -> None:
        self.end_block()
        element = self._open[-1][1]
        starts_boilerplate = label.startswith(
            BOILERPLATE
        ) and not element.label.startswith(BOILERPLATE)
        if len(self._open) < _MAX_DEPTH or starts_boilerplate:
            element.children.append(element := _Element(label))
        self._open.append((tag, element))
        self._open_tags[tag] += 1

    def _judge_by_heading(self, text: str) -> None:
        (tag, container), (_, heading) = self._open[-2:]
        starts_container = tag in ("div", "section", "td") and container.children[
            :1
        ] == [heading]
        if starts_container and len(text) < 40 and _BOILERPLATE_HEADING.fullmatch(text):
            container.label = BOILERPLATE + container.label.removeprefix(BOILERPLATE)

    def _acquit_ancestors(self, only_forms: bool) -> None:
        """Clear the boilerplate prefix from open ancestors, or just from forms if ``only_forms``.

        Some sites wrap the whole page in a form, or in an element named after its sidebar.
        """
        for tag, element in self._open[:_MAX_DEPTH]:
            if tag == "form" or not only_forms:
                element.label = element.label.removeprefix(BOILERPLATE)


def _label(tag: str, attributes: str, in_article: bool) -> str:
    label_fn = (
        _cached_label if len(attributes) <= _CACHED_ATTRIBUTE_CHARS else _build_label
    )
    return label_fn(tag, attributes, in_article)


def _build_label(tag: str, attributes: str, in_article: bool) -> str:
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    if tag == "main" or attrs.get("role") == "main":
        return "main"
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    identifying_names = " ".join(
        name for name in names if not _MODIFIER_CLASS_PATTERN.match(name)
    )
    words = set(re.findall("[a-z]+", identifying_names))
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or not words.isdisjoint(_BOILERPLATE_WORDS)
        or ("header" in (tag, *words) and not in_article)
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    )
    # Strip digits from names, since they identify individual pages rather than page sections.
    name = (
        "." + re.sub(r"\d", "", names[0])[:40]
        if names and tag not in ("article", "h1")
        else ""
    )
    return (BOILERPLATE if is_boilerplate else "") + tag[:40] + name


_cached_label = lru_cache(maxsize=4096)(_build_label)


def _collapse_repeated_siblings(element: _Element) -> None:
    """Collapse repeated siblings and set each element's tree, size and relative preorder offset."""
    trees, offsets, size = [], {}, 1
    for child in element.children:
        _collapse_repeated_siblings(child)
        is_duplicate = child.tree in offsets and (
            child.tree == trees[-1]
            or get_tag(child.label) in PROSE_TAGS
            or len(trees) >= _MAX_PARTS
        )
        if not is_duplicate:
            trees.append(child.tree)
            offsets[child.tree] = size
            size += child.size
        child.offset = offsets[child.tree]
    element.tree, element.size = (element.label, tuple(trees)), size


def _assign_preorder_ids(element: _Element, node_id: int, in_boilerplate: bool) -> None:
    in_boilerplate = in_boilerplate or element.label.startswith(BOILERPLATE)
    element.node = -1 if in_boilerplate else node_id
    for child in element.children:
        _assign_preorder_ids(child, node_id + child.offset, in_boilerplate)
