"""Parse an HTML page into an outline: a tree of container elements and their text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Matches a comment, a non-content element, a tag or a declaration. If unterminated, each runs to the end of the page.
MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    |[!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|style|hidden", re.IGNORECASE)
SELF_CLOSING_PATTERN = re.compile(r"""(?<![^\s"'])/\Z""")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
# Without a class, id or role, these become text blocks of their container rather than separate nodes.
TEXT_BLOCK_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote address caption figcaption summary".split()
)
CONTAINER_TAGS = frozenset(
    """div section article main nav aside header footer form fieldset dialog details figure center hgroup menu
    ul ol dl table thead tbody tfoot tr td th""".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS | {"hr"}
# Elements that a start tag implicitly closes in addition to an open paragraph, innermost first.
IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}
# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form dialog menu button select svg".split()
)
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer contentinfo sidebar
    complementary ad ads advert advertisement sponsor sponsored promo cookie cookies consent notice newsletter
    subscribe share social related popup modal comment comments commentlist responses replies""".split()
)
# Words allowed next to a boilerplate word in a name. Others change its meaning, as in "related-work" or "has-sidebar".
LAYOUT_WORDS = frozenset(
    """site page main global primary secondary top bottom left right side sub mobile inline area bar block box button
    buttons container form icons item items link links list panel signup slot unit widget wrap wrapper post posts
    articles stories reader user""".split()
)


@dataclass
class Node:
    """A container element in the outline.

    ``kind`` is its tag plus class words, ``number`` is its position among siblings of that kind, and ``style`` lists
    its children's kinds. ``aside`` is set if it is marked as boilerplate, ``no_story`` if it is hidden or a ``nav``,
    and ``titled`` if it contains a headline.
    """

    parent: int
    kind: str
    number: int = 1
    aside: bool = False
    no_story: bool = False
    titled: bool = False
    style: list[str] = field(default_factory=list)


class _Element(NamedTuple):
    """An open element, with the node that owns its text and the tag of the innermost enclosing block."""

    tag: str
    node: int
    block: str
    muted: bool


def _parse_attributes(attributes: str) -> tuple[set[str], set[str], bool]:
    """Return an element's class, id and role words, the boilerplate markers among them, and whether it is hidden."""
    values = dict(ATTRIBUTE_PATTERN.findall(attributes.lower()))
    tokens = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    word_sets = [set(re.findall("[a-z]+", token)) for token in tokens]
    markers = set().union(
        *(
            words & BOILERPLATE_WORDS
            for words in word_sets
            if words - BOILERPLATE_WORDS <= LAYOUT_WORDS
        )
    )
    return (
        set().union(*word_sets),
        markers,
        "hidden" in values
        or bool(HIDDEN_STYLE_PATTERN.search(values.get("style", ""))),
    )


class Outline:
    """A parsed page, with ``nodes`` in document order (root first) and ``blocks`` as (node index, text) pairs.

    Malformed HTML is handled much as in a browser: unmatched end tags are ignored, and unclosed elements end with
    their parent. Inline elements that are hidden or marked as boilerplate are excluded from their block's text.
    """

    def __init__(self, html: str):
        self.nodes, self.blocks = [Node(-1, "")], []
        self._open = [_Element("", 0, "", False)]
        self._depths = defaultdict(int)
        self._siblings = defaultdict(int)
        self._pending = []
        self._found_main = False
        parts = MARKUP_PATTERN.split(html) + [None] * 4
        for text, closing, tag, attributes in zip(
            parts[0::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text and not self._open[-1].muted:
                self._pending.append(unescape(text))
            if tag and closing:
                self._end(tag.lower())
            elif tag and tag.lower() not in IGNORED_TAGS:
                self._start(tag.lower(), attributes)
        self._flush()

    def _flush(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            self.blocks.append((self._open[-1].node, text))
            self._note_child(self._open[-1].node, self._open[-1].block)
        self._pending.clear()

    def _note_child(self, node: int, kind: str) -> None:
        """Append a child's kind to a node's style, collapsing repeated list items so list length has no effect."""
        if kind.partition(".")[0] != "li" or self.nodes[node].style[-1:] != [kind]:
            self.nodes[node].style.append(kind)

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._flush()
            for implied_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._open[-1].block == implied_tag:
                    self._end(implied_tag)
        if tag in ("br", "hr"):
            self._pending.append(" ")
            return
        if not is_block and SELF_CLOSING_PATTERN.search(attributes):
            return
        _, node, block_tag, skip_text = self._open[-1]
        if tag == "main" or (tag == "h1" and self._depths["article"]):
            self._clear_wrappers(node)
        words, markers, is_hidden = (
            _parse_attributes(attributes)
            if RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
            else (set(), set(), False)
        )
        # Inside code blocks, classes are for syntax highlighting and don't indicate boilerplate.
        use_markers = not (tag == "main" or self._depths["pre"] or self._depths["code"])
        markers = (markers if use_markers else set()) | ({tag} & BOILERPLATE_TAGS)
        # A header inside an article contains the headline, so it isn't boilerplate.
        is_boilerplate = is_hidden or bool(
            markers - {"header"} if self._depths["article"] else markers
        )
        if is_block and (is_boilerplate or words or tag in CONTAINER_TAGS):
            kind = ".".join([tag, *sorted(words)])
            self._note_child(node, kind)
            self._siblings[node, kind] += 1
            self.nodes.append(
                Node(
                    node,
                    kind,
                    self._siblings[node, kind],
                    is_boilerplate,
                    is_hidden or tag == "nav",
                )
            )
            node = len(self.nodes) - 1
        if tag == "h1":
            self.nodes[node].titled = True
        self._open.append(
            _Element(tag, node, tag, skip_text)
            if is_block
            else _Element(tag, node, block_tag, skip_text or is_boilerplate)
        )
        self._depths[tag] += 1

    def _clear_wrappers(self, node: int) -> None:
        """Clear the boilerplate flags on the ancestors of the page's first main content element.

        These are layout wrappers, even if they are forms or have a class such as "has-sidebar".
        """
        while node > 0 and not self._found_main:
            self.nodes[node].aside = self.nodes[node].no_story = False
            node = self.nodes[node].parent
        self._found_main = True

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._flush()
        target_depth = self._depths[tag] - 1
        # An inline end tag doesn't close a block element nested inside it.
        while self._depths[tag] > target_depth >= 0 and (
            tag in BLOCK_TAGS or self._open[-1].tag not in BLOCK_TAGS
        ):
            self._depths[self._open.pop().tag] -= 1
