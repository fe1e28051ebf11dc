"""Parse web pages into trees of block elements with text leaves, and extract features for each node."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Flags derived from an element's tag, role or attributes. A node may have several cues.
CUES = "text root headline heading paragraph list article main article_name chrome chrome_name form hidden".split()
# Cues that mark an element as boilerplate.
BOILERPLATE_CUES = ("chrome", "chrome_name", "form", "hidden")
# Features derived from a node's text and its position in the page.
STRUCTURAL_FEATURES = (
    "link_share short_text long_text core around_core beside_article in_aside".split()
)
FEATURES = CUES + STRUCTURAL_FEATURES
CUE_BITS = {name: 1 << bit for bit, name in enumerate(CUES)}

_TAG_CUES = {
    **dict.fromkeys(("h2", "h3", "h4", "h5", "h6"), "heading"),
    **dict.fromkeys(("p", "pre", "blockquote"), "paragraph"),
    **dict.fromkeys(("ul", "ol", "dl"), "list"),
    **dict.fromkeys(
        ("nav", "header", "footer", "aside", "menu", "dialog", "search"), "chrome"
    ),
    **dict.fromkeys(("form", "fieldset"), "form"),
    **dict.fromkeys(
        ("button", "select", "svg", "template", "object", "video", "audio", "canvas"),
        "hidden",
    ),
    "h1": "headline",
    "article": "article",
    "main": "main",
}
_BLOCK_TAGS = frozenset(_TAG_CUES) | frozenset(
    "address caption center dd details div dt figcaption figure hgroup legend li section summary table tbody td tfoot "
    "th thead tr".split()
)
# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_TAGS = ("script", "style", "title", "textarea", "noscript", "iframe")
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
}
# Keywords matched against class names, ids and roles.
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SHORT_CHARS, _LONG_CHARS = 30, 100
_MAX_DEPTH = 128


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each markup token. ``tag`` is empty for non-tags."""
    position = 0
    while match := _MARKUP_PATTERN.search(page, position):
        end_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        yield page[position : match.start()], bool(end_slash), tag, attributes
        position = match.end()
        if (
            tag in _RAW_TEXT_END_PATTERNS
            and not end_slash
            and not attributes.endswith("/")
        ):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(page, position)
            position = end_match.end() if end_match else len(page)
    yield page[position:], False, "", ""


def _element_cues(tag: str, attributes: str, in_article: bool) -> int:
    cues = CUE_BITS.get(_TAG_CUES.get(tag), 0)
    words = set()
    for name, *values in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role", "itemprop"):
            words.update(map(str.lower, _NAME_WORD_PATTERN.findall(value)))
        if name == "role" and value in ("main", "article"):
            cues |= CUE_BITS[value]
        if (
            name == "hidden"
            or (name, value) == ("aria-hidden", "true")
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            cues |= CUE_BITS["hidden"]
    if in_article:
        # A header inside an article contains its headline, so it is not boilerplate.
        words.discard("header")
        cues &= ~CUE_BITS["chrome"] if tag == "header" else ~0
    if words & _BOILERPLATE_WORDS:
        return cues & ~CUE_BITS["article"] | CUE_BITS["chrome_name"]
    return cues | CUE_BITS["article_name"] if words & _ARTICLE_WORDS else cues


class _OpenElement(NamedTuple):
    """An element that has not been closed yet. ``cues`` includes the cues of its ancestors."""

    tag: str
    node: int
    depth: int
    cues: int


class PageForest:
    """The nodes of several pages, in document order.

    Inline elements are merged into their text node, and malformed markup is tolerated.
    """

    def __init__(self, pages: Iterable[str]):
        self._nodes: list[tuple[int, int, int, int, int]] = []
        self.texts: list[str] = []
        for page in pages:
            self._parse(page)
        self.parent, depth, self.cues, self._chars, self._link_chars = (
            np.array(self._nodes, np.int64).reshape(-1, 5).T
        )
        self.page = np.cumsum(depth == 0) - 1
        self.roots, *self.levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )
        # A form tag or a class name like "with-sidebar" does not make a page wrapper boilerplate.
        self.cues[self._wrappers()] &= ~(CUE_BITS["chrome_name"] | CUE_BITS["form"])

    def has(self, *cues: str) -> np.ndarray:
        return self.cues & sum(CUE_BITS[cue] for cue in cues) > 0

    def below(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the selected nodes and all their descendants."""
        mask = mask.copy()
        for level in self.levels:
            mask[level] |= mask[self.parent[level]]
        return mask

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per node and one column per name in ``FEATURES``.

        Features that indicate prose are suppressed inside boilerplate elements.
        """
        chars = self.subtree_sums(self._chars)
        link_chars = self.subtree_sums(self._link_chars)
        in_boilerplate = self.below(self.has(*BOILERPLATE_CUES))
        is_text = self.has("text") & ~in_boilerplate
        is_article = self.has("article", "main") & ~in_boilerplate
        in_article = self.below(is_article)
        contains_article = self.subtree_sums(is_article) > 0
        page_has_article = self._of_root(contains_article)
        is_article_prose = self.below(
            self.has("paragraph", "heading", "headline") & in_article
        )

        # The core is the innermost container with more than two thirds of the page's prose.
        prose_chars = self.subtree_sums(
            (self._chars - self._link_chars) * ~in_boilerplate
        )
        has_most_prose = (
            3 * prose_chars > 2 * self._of_root(prose_chars)
        ) & ~self.below(self.has("text", "paragraph", "list"))
        is_core = has_most_prose & (self.subtree_sums(has_most_prose) == 1)
        structural_features = {
            "link_share": link_chars / np.maximum(chars, 1) * ~is_article_prose,
            "short_text": is_text & (chars < _SHORT_CHARS),
            "long_text": is_text & (chars >= _LONG_CHARS),
            "core": is_core & ~page_has_article,
            "around_core": has_most_prose & ~is_core & ~in_article,
            "beside_article": page_has_article & ~contains_article & ~in_article,
            "in_aside": in_boilerplate,
        }
        cue_features = [
            self.has(name) & (~in_boilerplate | (name in ("text", *BOILERPLATE_CUES)))
            for name in CUES
        ]
        return np.column_stack(
            cue_features + [structural_features[name] for name in STRUCTURAL_FEATURES]
        )

    def _wrappers(self) -> np.ndarray:
        """Return a mask of the elements that contain most of a page's prose and its first article.

        For pages without an article, the first heading is used instead.
        """
        is_content = ~self.below(self.has("chrome", "hidden"))
        prose_chars = self.subtree_sums((self._chars - self._link_chars) * is_content)
        is_article = self.has("article", "main") & is_content
        page_has_article = self._of_root(self.subtree_sums(is_article) > 0)
        is_landmark = np.where(
            page_has_article, is_article, self.has("heading", "headline") & is_content
        )
        contains_first_landmark = (
            self.subtree_sums(is_landmark & (self._running_count(is_landmark) == 1)) > 0
        )
        return contains_first_landmark & (2 * prose_chars > self._of_root(prose_chars))

    def _of_root(self, values: np.ndarray) -> np.ndarray:
        return values[self.roots][self.page]

    def _running_count(self, mask: np.ndarray) -> np.ndarray:
        counts = np.cumsum(mask)
        return counts - self._of_root(counts)

    def _add(
        self, parent: int, depth: int, cues: int, text: str = "", link_chars: int = 0
    ) -> int:
        self._nodes.append((parent, depth, cues, len(text), min(link_chars, len(text))))
        self.texts.append(text)
        return len(self._nodes) - 1

    def _open(self, parent: _OpenElement, tag: str, cues: int) -> _OpenElement:
        """Open a child element. To limit tree depth, one past ``_MAX_DEPTH`` with no new cue reuses its parent's node."""
        if parent.depth >= _MAX_DEPTH and not cues & ~parent.cues:
            return parent._replace(tag=tag)
        return _OpenElement(
            tag,
            self._add(parent.node, parent.depth + 1, cues),
            parent.depth + 1,
            parent.cues | cues,
        )

    def _parse(self, page: str) -> None:
        stack, open_tags = [
            _OpenElement("", self._add(-1, 0, CUE_BITS["root"]), 0, 0)
        ], Counter()
        text_buffer, link_chars, in_link = [], 0, False

        def flush_text() -> None:
            nonlocal link_chars
            if text_buffer and (text := " ".join("".join(text_buffer).split())):
                self._add(
                    stack[-1].node,
                    stack[-1].depth + 1,
                    CUE_BITS["text"],
                    text,
                    link_chars,
                )
            text_buffer.clear()
            link_chars = 0

        def close_element(
            tags: tuple[str, ...], boundary_tags: tuple[str, ...] = ()
        ) -> None:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in boundary_tags:
                    return
                if stack[depth].tag in tags:
                    while len(stack) > depth:
                        open_tags[stack.pop().tag] -= 1
                    return

        for text, is_end_tag, tag, attributes in _tokenize_html(page):
            if text:
                text_buffer.append(_unescape_html(text))
                link_chars += len(text) * in_link
            if tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()
            elif tag in ("br", "hr"):
                text_buffer.append(" ")
            elif tag in _BLOCK_TAGS:
                flush_text()
                if is_end_tag:
                    if open_tags[tag]:
                        close_element((tag,))
                    in_link = False
                    continue
                cues = _element_cues(tag, attributes, open_tags["article"] > 0)
                if open_tags["p"] and _TAG_CUES.get(tag) != "hidden":
                    close_element(("p",))
                if tag in _IMPLIED_END_TAGS and any(
                    open_tags[name] for name in _IMPLIED_END_TAGS[tag][0]
                ):
                    close_element(*_IMPLIED_END_TAGS[tag])
                if not (tag == "svg" and attributes.endswith("/")):
                    stack.append(self._open(stack[-1], tag, cues))
                    open_tags[tag] += 1
        flush_text()


def _unescape_html(text: str) -> str:
    """Decode HTML character references, replacing overlong numeric references with U+FFFD."""
    return (
        html.unescape(re.sub(r"&#[0-9]{64,};?", "\ufffd", text))
        if "&" in text
        else text
    )
