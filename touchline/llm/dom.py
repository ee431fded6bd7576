"""Parse HTML into a tree with text blocks as leaves, and extract features for each node."""

import re
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary td th".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "article blockquote body center details div dl fieldset figure form hgroup hr main ol section"
        " table tbody tfoot thead tr ul".split()
    )
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset("b em font head html i strong u".split())
# Start tag -> (open tags it implicitly closes, container tags that stop the search for them).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# ARIA roles and class/id tokens that commonly indicate content or boilerplate.
ARTICLE_ROLES = frozenset("article main".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation"
    " search".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())
# Tokens for non-article text such as ads, comments and consent prompts.
INSERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts comment comments consent cookie"
    " cookies disqus gdpr newsletter promo replies reply signup sponsor sponsored subscribe".split()
)
# Tokens for page chrome. These also occur as ordinary words, as in "side-effects".
PAGE_CHROME_NAMES = frozenset(
    "alert aside banner breadcrumb breadcrumbs copyright discussion foot footer header login"
    " masthead menu modal nav navbar navigation notice pager pagination popup related share sharing"
    " side sidebar social toolbar topbar widget".split()
)

FEATURES = (
    "article_markup",
    "content_name",
    "clutter_markup",
    "insert_name",
    "furniture_name",
    "furniture_word",
    "titled_section",
    "core",
    "around_core",
    "outside_article",
    "other_article",
    "link_list",
    "headline",
    "prose",
    "bulk",
)
# Class/id tokens are hashed into this many additional features.
NAME_FEATURES = 1024
# Tokens on more than this many elements of a page are not discriminative and are skipped.
NAME_REPEATS = 12
PROSE_CHARS = 60

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Node:
    """A block element, or a leaf if ``text`` is set. Counts cover the whole subtree."""

    parent: int
    depth: int
    tag: str = ""
    names: frozenset[str] = frozenset()
    article_markup: bool = False
    clutter_markup: bool = False
    insert_name: bool = False
    furniture_name: bool = False
    article_tag: bool = False
    text: str | None = None
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    holds_headline: bool = False
    # Number of characters inside ``article`` elements at or below this node.
    article_chars: int = 0

    def absorb(self, child: "Node") -> None:
        """Merge an only child into this node, taking its tag and combining names and flags."""
        self.tag, self.names = child.tag, self.names | child.names
        self.article_markup |= child.article_markup
        self.clutter_markup |= child.clutter_markup
        self.insert_name |= child.insert_name
        self.furniture_name |= child.furniture_name
        self.article_tag |= child.article_tag


class _OpenElement(NamedTuple):
    tag: str
    node: int
    is_block: bool
    hidden: bool
    linked: bool


def _is_page_chrome_label(label: str) -> bool:
    """Check if any class or id has only page chrome tokens ("social-share", not "tag-social")."""
    token_sets = ({*map(str.lower, _NAME.findall(name))} for name in label.split())
    return any(tokens and tokens <= PAGE_CHROME_NAMES for tokens in token_sets)


class _TreeBuilder(HTMLParser):
    """Builds nodes in document order, closing elements left open by malformed HTML."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(parent=-1, depth=0)]
        self._stack = [_OpenElement("", 0, True, False, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = self._links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_implied(tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()
        if tag in VOID_TAGS or tag in IGNORED_TAGS:
            return
        enclosing, attr_map = self._stack[-1], dict(attrs)
        hidden = enclosing.hidden or tag in NON_TEXT_TAGS or "hidden" in attr_map
        names = frozenset()
        if "style" in attr_map:
            hidden = hidden or bool(_HIDDEN_STYLE.search(attr_map["style"] or ""))
        if "class" in attr_map or "id" in attr_map:
            label = f"{attr_map.get('class') or ''} {attr_map.get('id') or ''}"
            names = frozenset(map(str.lower, _NAME.findall(label)))
        parent = self.nodes[enclosing.node]
        role = attr_map.get("role")
        is_insert = tag == "form" or not names.isdisjoint(INSERT_NAMES)
        maybe_boilerplate = is_insert or not names.isdisjoint(PAGE_CHROME_NAMES)
        is_block = not hidden and (
            tag in BLOCK_TAGS or maybe_boilerplate and parent.tag not in PARAGRAPH_TAGS
        )
        node_idx = enclosing.node
        if is_block:
            self._end_block()
            is_article = tag in ARTICLE_ROLES or role in ARTICLE_ROLES
            is_boilerplate = tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES
            is_chrome = bool(names) and _is_page_chrome_label(label)
            flags = (is_article, is_boilerplate, is_insert, is_chrome, tag == "article")
            node_idx = len(self.nodes)
            self.nodes.append(
                Node(enclosing.node, parent.depth + 1, tag, names, *flags)
            )
        self._links += tag == "a"
        self._places[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag, node_idx, is_block, hidden, enclosing.linked or tag == "a"
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if self._places[tag]:
            self._close(self._places[tag][-1])
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._pieces.append(data)
            self._link_chars += len(data) * self._stack[-1].linked

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do; the base class may raise."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._places[tag][-1] for tag in tags if self._places[tag]), default=0
        )

    def _end_implied(self, tag: str) -> None:
        # A block inside a non-text element (e.g. a button) does not close the enclosing paragraph.
        scope_start = (
            self._innermost(tuple(NON_TEXT_TAGS)) if self._stack[-1].hidden else 0
        )
        if self._places["p"] and self._places["p"][-1] > scope_start:
            self._close(self._places["p"][-1])
        if tag in IMPLIED_END_TAGS:
            item_idx, container_idx = map(self._innermost, IMPLIED_END_TAGS[tag])
            if item_idx > container_idx:
                self._close(item_idx)

    def _close(self, stack_idx: int) -> None:
        while len(self._stack) > stack_idx:
            if self._stack[-1].is_block:
                self._end_block()
            self._places[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            parent = self._stack[-1].node
            totals = {
                "chars": len(text),
                "link_chars": self._link_chars,
                "links": self._links,
            }
            self.nodes.append(
                Node(parent, self.nodes[parent].depth + 1, text=text, **totals)
            )
        self._pieces, self._link_chars, self._links = [], 0, 0


def _collapse_chains(nodes: list[Node]) -> list[Node]:
    """Drop elements without text and merge each only child into its parent.

    This makes the result independent of how deeply a page nests its wrappers.
    """
    collapsed, index_map = nodes[:1], {0: 0}
    for idx, node in enumerate(nodes[1:], 1):
        if not node.chars:
            continue
        parent = index_map[node.parent]
        if parent and node.text is None and node.chars == collapsed[parent].chars:
            collapsed[parent].absorb(node)
            index_map[idx] = parent
        else:
            node.parent, node.depth, index_map[idx] = (
                parent,
                collapsed[parent].depth + 1,
                len(collapsed),
            )
            collapsed.append(node)
    return collapsed


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes, tolerating malformed markup. Parents precede their children."""
    builder = _TreeBuilder()
    builder.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff")))
    builder.close()
    nodes = builder.nodes
    for node in nodes[:0:-1]:
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.links += node.links
        node.article_chars = node.chars if node.article_tag else node.article_chars
        parent.article_chars += node.article_chars
        node.holds_headline |= node.tag == "h1"
        parent.holds_headline |= node.holds_headline and not node.clutter_markup
    return _collapse_chains(nodes)


def _compute_node_context(nodes: list[Node]) -> tuple[list[float], list[int]]:
    """Return each node's content confidence and the index of its enclosing article (0 if none).

    A class such as ``has-sidebar`` may be on a page-wide wrapper, so names only lower confidence
    and never exclude text. An article nested in an ``article`` element is treated as a comment
    unless it contains the headline.
    """
    confidence = [1.0] * len(nodes)
    article_of = [0] * len(nodes)
    for idx, node in enumerate(nodes[1:], 1):
        weight = (
            0.001 if node.insert_name else 0.1 if node.names & PAGE_CHROME_NAMES else 1
        )
        weight = 1 if node.holds_headline else weight
        confidence[idx] = 0 if node.clutter_markup else confidence[node.parent] * weight
        is_nested = nodes[article_of[node.parent]].article_tag
        starts_article = (
            node.article_markup
            and confidence[idx]
            and (node.holds_headline or not is_nested)
        )
        article_of[idx] = idx if starts_article else article_of[node.parent]
    return confidence, article_of


def _find_main_container(
    nodes: list[Node], confidence: list[float], article_of: list[int]
) -> int | None:
    """Find the article, or fallback container, with the most confidence-weighted non-link text."""
    scores: dict[int, float] = defaultdict(float)
    has_article = any(
        article_idx and conf == 1 for article_idx, conf in zip(article_of, confidence)
    )
    for idx, node in enumerate(nodes):
        if node.text and confidence[idx] and node.chars > node.link_chars:
            block = nodes[node.parent]
            container = (
                block.parent
                if block.chars == node.chars and node.parent
                else node.parent
            )
            weight = confidence[idx] * (node.chars - node.link_chars)
            if article_of[idx]:
                scores[article_of[idx]] += weight
            else:
                weight *= 0.01 if has_article else 1
                scores[container] += weight
                scores[max(nodes[container].parent, 0)] += weight / 2 * bool(container)
    boosted = {
        i: score * (20 if nodes[i].holds_headline else 1) for i, score in scores.items()
    }
    return max(boosted, key=boosted.get, default=None)


def _heading_words(nodes: list[Node], node_idx: int) -> set[str]:
    """Return the lowercased heading words if the element is a heading or starts with one."""
    for idx in range(node_idx, min(node_idx + 2, len(nodes) - 1)):
        if nodes[idx].tag in HEADING_TAGS:
            return {*map(str.lower, _NAME.findall(nodes[idx + 1].text or ""))}
    return set()


def extract_features(nodes: list[Node]) -> list[tuple[int, int]]:
    """Return (node, feature) index pairs for active features, numbered as in ``FEATURES``."""
    confidence, article_of = _compute_node_context(nodes)
    main_idx = current = _find_main_container(nodes, confidence, article_of)
    ancestors = set()
    while current:
        ancestors.add(current := nodes[current].parent)
    has_article = main_idx is not None and article_of[main_idx] > 0
    name_counts = Counter(name for node in nodes for name in node.names)
    in_other_article, pairs = [False] * len(nodes), []
    for idx, node in enumerate(nodes):
        outside_article = not article_of[idx] and idx not in ancestors
        off_main_path = idx != main_idx and idx not in ancestors
        is_other_article = off_main_path and 2 * node.article_chars > node.chars
        # Comments also look like articles; many of them must not outweigh their section's signal.
        in_other_article[idx] = is_other_article or in_other_article[node.parent]
        is_candidate = (
            confidence[idx] >= confidence[main_idx or 0] and not in_other_article[idx]
        )
        heading = _heading_words(nodes, idx) if node.names else set()
        is_prose = node.link_chars <= 0.3 * node.chars and (
            node.chars >= PROSE_CHARS or bool(heading)
        )
        has_chrome_token = not node.names.isdisjoint(PAGE_CHROME_NAMES)
        flags = (
            is_candidate and node.article_markup,
            is_candidate and not node.names.isdisjoint(CONTENT_NAMES),
            node.clutter_markup,
            node.insert_name and not node.holds_headline,
            has_chrome_token
            and not node.holds_headline
            and (node.furniture_name or not is_prose),
            has_chrome_token,
            is_prose and len(node.names & heading) > 1,
            idx == main_idx,
            idx in ancestors,
            outside_article and has_article,
            is_other_article,
            off_main_path and node.links > 2 and node.link_chars > 0.6 * node.chars,
            is_candidate and node.tag == "h1",
            is_candidate
            and node.text is not None
            and node.chars - node.link_chars >= PROSE_CHARS,
            is_candidate
            and node.text is None
            and node.chars > 0.95 * nodes[max(node.parent, 0)].chars,
        )
        if True in flags:
            pairs += [
                (idx, feature) for feature, present in enumerate(flags) if present
            ]
        for name in (name for name in node.names if name_counts[name] <= NAME_REPEATS):
            pairs.append(
                (idx, len(FEATURES) + zlib.crc32(name.encode()) % NAME_FEATURES)
            )
    return pairs
