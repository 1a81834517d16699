"""Parse HTML pages into trees of block elements with text blocks as leaves, and compute node features."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np

from rotorwatch.llm.arrays import run_starts

# Tags grouped by parsing behaviour: raw text (content is not markup), void (no content) and inline.
RAW_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
PAGE_TAGS = frozenset(["body", "head", "html"])

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLICITLY_CLOSED_BY = {
    "dd": "dd dt",
    "dt": "dd dt",
    "li": "li",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Node kinds and the tags that map to each.
TEXT, OTHER, ARTICLE, FURNITURE, PARAGRAPH, TITLE, HEADING, LIST, TABLE = KINDS = range(
    9
)
TAG_KINDS = {
    tag: kind
    for kind, tags in {
        ARTICLE: "article main",
        FURNITURE: "aside button dialog footer form header label menu nav select svg",
        PARAGRAPH: "blockquote p pre",
        TITLE: "h1",
        HEADING: "h2 h3 h4 h5 h6",
        LIST: "dd dl dt li ol ul",
        TABLE: "table tbody td th thead tr",
    }.items()
    for tag in tags.split()
}

# Keywords in a class, id or role attribute that suggest article content or boilerplate.
ARTICLE_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr header legal login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)

# Class names with these prefixes describe an element's state or topic rather than its role.
MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

TOKEN_PATTERN = re.compile(
    r"""([^<]+|<(?![A-Za-z/!?]))|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[^>]*>?",
    re.DOTALL,
)
RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*+=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
NOTICE_PATTERN = re.compile(
    "©|rights reserved|cookies|privacy policy|sign in|subscribe|advertisement|sponsored"
)

# Numeric character references too long to be valid code points, which Python would refuse to parse.
OVERSIZED_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass(frozen=True, eq=False)
class ParsedPages:
    """Parsed nodes in document order. Roots have ``parent`` -1; ``levels`` groups the other nodes by depth."""

    page: np.ndarray
    parent: np.ndarray
    kind: np.ndarray
    levels: list[np.ndarray]
    texts: list[str]
    features: np.ndarray


def _parse_attribute_hints(attributes: str) -> tuple[bool, bool]:
    """Return whether the attributes suggest an article, and whether they suggest boilerplate or hide the element."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    hint_text = " ".join(
        name for name in names if not name.startswith(MODIFIER_PREFIXES)
    )
    words = set(map(str.lower, NAME_WORD_PATTERN.findall(hint_text)))
    hidden = (
        "hidden" in attrs
        or "hidden" in names
        or attrs.get("aria-hidden", "").lower() == "true"
    )
    hidden = hidden or HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    return bool(words & ARTICLE_WORDS), bool(words & BOILERPLATE_WORDS or hidden)


class _TreeBuilder:
    """Parses HTML into one row per node, tolerating malformed markup as a browser does."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self.texts: list[str] = []

    def _add(
        self,
        kind: int,
        flags: tuple[bool, ...] = (False,) * 4,
        text: str = "",
        linked: int = 0,
    ) -> int:
        parent = self._open[-1][1] if self._open else -1
        is_notice = len(text) < 300 and bool(NOTICE_PATTERN.search(text.lower()))
        n_punct = text.count(".") + text.count(",")
        self.rows.append(
            (
                parent,
                len(self._open),
                kind,
                *flags,
                len(text),
                linked,
                n_punct,
                is_notice,
            )
        )
        self.texts.append(text)
        return len(self.rows) - 1

    def _end_block(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._add(TEXT, text=text, linked=min(self._linked, len(text)))
            self._run, self._linked = [], 0

    def _close(self, tag: str) -> None:
        self._end_block()
        while True:
            closed_tag, _ = self._open.pop()
            self._times_open[closed_tag] -= 1
            if closed_tag == tag:
                break
        if len(self._open) < self._link_depth:
            self._link_depth = 0

    def _start(self, tag: str, attributes: str) -> None:
        hints = _parse_attribute_hints(attributes) if attributes else (False, False)
        if tag in INLINE_TAGS and not hints[1] and not self._times_open[tag]:
            return
        self._end_block()
        if tag not in INLINE_TAGS:
            while self._open[-1][0] in (
                "p",
                *IMPLICITLY_CLOSED_BY.get(tag, "").split(),
            ):
                self._close(self._open[-1][0])
        self._open.append(
            (
                tag,
                self._add(
                    TAG_KINDS.get(tag, OTHER), (*hints, tag == "header", tag == "form")
                ),
            )
        )
        self._times_open[tag] += 1

    def read(self, page: str) -> None:
        self._open, self._times_open, self._run, self._linked, self._link_depth = (
            [],
            Counter(),
            [],
            0,
            0,
        )
        self._open.append(("", self._add(OTHER)))
        pos = 0
        while token := TOKEN_PATTERN.match(page, pos):
            text, closing, tag, attributes = token.groups()
            pos, tag = token.end(), tag and tag.lower()
            if text:
                self._run.append(
                    html.unescape(OVERSIZED_CHAR_REF_PATTERN.sub("�", text))
                    if "&" in text
                    else text
                )
                self._linked += len(text) if self._link_depth else 0
            elif tag in VOID_TAGS:
                self._run.append(" " if tag in ("br", "hr") else "")
            elif tag in RAW_END_PATTERNS and not closing:
                pos = RAW_END_PATTERNS[tag].search(page, pos).end()
            elif tag and tag not in PAGE_TAGS:
                if tag == "a":
                    self._link_depth = 0 if closing else len(self._open)
                if not closing:
                    self._start(tag, attributes)
                if self._times_open[tag] and (
                    closing or tag == "svg" and attributes.endswith("/")
                ):
                    self._close(tag)
        self._end_block()


def group_nodes_by_depth(depth: np.ndarray) -> list[np.ndarray]:
    """Group non-root node indices by depth, shallowest first."""
    order = np.argsort(depth, kind="stable")
    return np.split(order, run_starts(depth[order]))[2:]


def summed_up(
    values: np.ndarray, parent: np.ndarray, levels: list[np.ndarray]
) -> np.ndarray:
    """Sum ``values`` over each node's subtree, including the node itself."""
    totals = values.astype(np.float64)
    for nodes in reversed(levels):
        np.add.at(totals, parent[nodes], totals[nodes])
    return totals


def _propagate_to_descendants(
    flags: np.ndarray, parent: np.ndarray, levels: list[np.ndarray]
) -> np.ndarray:
    flags = flags.copy()
    for nodes in levels:
        flags[nodes] |= flags[parent[nodes]]
    return flags


def parse_pages(pages: Iterable[str]) -> ParsedPages:
    """Parse one or more complete pages and compute markup, context and text features for each node."""
    builder = _TreeBuilder()
    for page in pages:
        builder.read(page)
    parent, depth, kind, *flags, own_chars, own_link_chars, n_punct, n_notices = (
        np.array(builder.rows).T
    )
    article_hint, boilerplate_hint, is_header, is_form = np.array(flags, bool)
    levels = group_nodes_by_depth(depth)
    page = np.cumsum(parent < 0) - 1
    roots = np.flatnonzero(parent < 0)
    root = roots[page]
    parent_or_root = np.maximum(parent, root)
    sum_subtree, propagate = (
        partial(fn, parent=parent, levels=levels)
        for fn in (summed_up, _propagate_to_descendants)
    )

    n_chars, n_punct, n_notices, n_blocks, n_titles = map(
        sum_subtree, (own_chars, n_punct, n_notices, kind == TEXT, kind == TITLE)
    )
    non_link_chars = n_chars - sum_subtree(own_link_chars)
    text_ratio = non_link_chars / np.maximum(non_link_chars[root], 1)

    # An element containing the title is not boilerplate if it is inside an article or holds most of the text,
    # regardless of its tag or attributes.
    is_wrapper = (n_titles > 0) & (
        propagate(kind == ARTICLE) | (text_ratio > 0.5) & (n_blocks > 2)
    )
    # An h2-h6 heading likewise exempts the header of an untitled article, and a form that wraps the page.
    is_article_header = (
        is_header & (kind[parent_or_root] == ARTICLE) & (n_titles[parent_or_root] == 0)
    )
    is_wrapper |= (sum_subtree(kind == HEADING) > 0) & (
        is_article_header | is_form & (text_ratio > 0.9) & (n_blocks > 2)
    )
    is_boilerplate = ((kind == FURNITURE) | boilerplate_hint) & ~is_wrapper
    is_candidate = ~propagate(is_boilerplate)
    is_article = (
        ((kind == ARTICLE) | article_hint) & is_candidate & (non_link_chars > 0)
    )
    in_article = propagate(is_article)
    n_articles = sum_subtree(is_article)
    link_density = sum_subtree(own_link_chars * is_candidate) / np.maximum(
        sum_subtree(own_chars * is_candidate), 1
    )

    # Treat the node right after a title as its article body. The offset of 2 skips the title's own text node.
    is_title = (kind == TITLE) & is_candidate
    is_heading = (kind == HEADING) & is_candidate
    after_title = np.roll(is_title, 2) & (np.arange(len(parent)) >= root + 2)

    # Density measures the text in an element's single-block children. It is boosted by a heading, and
    # penalised for links, notices and text directly under the page body.
    density = np.bincount(
        parent_or_root,
        non_link_chars
        * ((n_blocks == 1) & is_candidate & ~is_title)
        / (1 + 9 * n_notices),
        len(parent),
    )
    density *= np.where(parent < 0, 0.25, (1 - link_density) ** 2) * np.where(
        after_title & (n_blocks > 1), 8, 1
    )
    density[np.unique(parent_or_root[is_title])] *= 8
    density[np.unique(parent_or_root[is_heading])] *= 2
    is_densest = (density == np.maximum.reduceat(density, roots)[page]) & (density > 0)
    contains_densest = sum_subtree(is_densest) > 0

    # The core is the innermost element containing both the densest element and a headline, if the page has one.
    n_headlines = np.where(
        sum_subtree(is_title)[root] > 0, sum_subtree(is_title), sum_subtree(is_heading)
    )
    contains_core = contains_densest & ((n_headlines > 0) | (n_headlines[root] == 0))
    outside_core = ~contains_core & ~propagate(sum_subtree(contains_core) == 1)

    markup_features = [
        *(kind == k for k in KINDS),
        is_boilerplate,
        ~is_candidate,
        is_article,
        in_article,
        n_articles > 0,
        n_titles > 0,
    ]
    context_features = [
        (n_articles[root] > 0) & (n_articles == 0) & ~in_article,
        propagate(is_densest),
        contains_densest,
        is_densest[parent_or_root],
        propagate(after_title),
        outside_core & (n_headlines[root] > 0),
        outside_core & ~in_article,
    ]
    text_features = [
        link_density,
        link_density[parent_or_root],
        np.minimum(np.log1p(n_chars / np.maximum(n_blocks, 1)), 6) / 3,
        np.minimum(20 * n_punct / np.maximum(n_chars, 1), 1),
        n_notices / np.maximum(n_blocks, 1) * ~in_article,
        text_ratio,
        n_chars == 0,
    ]
    features = np.column_stack(
        [*markup_features, *context_features, *text_features]
    ).astype(np.float32)
    return ParsedPages(page, parent, kind, levels, builder.texts, features)
