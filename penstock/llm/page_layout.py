"""Parse HTML into nested containers of text blocks and score them for main content extraction."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Elements that contain text blocks, elements that only delimit them, and void elements.
CONTAINER_TAGS = _word_set(
    "article aside audio blockquote canvas center details dialog div dl fieldset figure footer form"
    " header main menu nav object ol section table td template th ul video"
)
HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | _word_set(
        "address body caption dd dt figcaption hgroup hr html legend li p pre summary tr"
    )
)
VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
# Containers used for text structure rather than page layout.
TEXT_TAGS = _word_set("blockquote details dl figure ol section ul")
# Elements that each start tag implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": _word_set("li"),
    "dd": _word_set("dd dt"),
    "dt": _word_set("dd dt"),
    "td": _word_set("td th"),
    "th": _word_set("td th"),
    "tr": _word_set("td th tr"),
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate, then keywords for content.
BOILERPLATE_TAGS = _word_set(
    "aside audio button canvas dialog footer header menu nav object select svg template video"
)
BOILERPLATE_ROLES = _word_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
BOILERPLATE_WORDS = _word_set(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb"
    " breadcrumbs comment commentlist comments consent cookie cookies copyright disqus foot footer"
    " gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo recommended related replies reply respond share sharing side sidebar signup social"
    " sponsor sponsored subscribe toolbar topbar widget"
)
CONTENT_WORDS = _word_set(
    "article articlebody content entry main post prose story text"
)
# A modifier class such as ``has-sidebar`` describes a wrapper and does not make it boilerplate.
STATE_WORDS = _word_set("category has layout no tag with without")

# Fraction of a layout container's text weight that propagates to its parent.
WRAPPER_SHARE = 0.55
# Score multiplier for containers inside suspected boilerplate.
SUSPECT_SHARE = 0.05
# Score multipliers for articles, containers with content hints, and containers with a headline.
ARTICLE_BONUS = 3.0
CONTENT_BONUS = 1.25
HEADLINE_BONUS = 2.5

_ATTRIBUTES = r"""(?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python limits the digits in int conversion, and eight digits already exceed every code point.
_LONG_NUMBER = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class _TagTraits(NamedTuple):
    """Features of a start tag: its DOM path segment and its boilerplate and content signals."""

    step: str
    is_furniture: bool = False
    is_suspect: bool = False
    is_header: bool = False
    bonus: float = 1.0


def _classify_tag(tag: str, raw_attrs: str) -> _TagTraits:
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    classes = attributes.get("class", "").split()
    role = attributes.get("role", "").lower()
    names = [*classes, attributes.get("id", ""), attributes.get("itemprop", "")]
    word_lists = [[word.lower() for word in _NAME_WORD.findall(name)] for name in names]
    word_lists = [
        words for words in word_lists if words and STATE_WORDS.isdisjoint(words[:-1])
    ]
    words = {word for word_list in word_lists for word in word_list}

    is_hidden = "hidden" in attributes or bool(
        _INVISIBLE.search(attributes.get("style", ""))
    )
    is_header = tag == "header" or "header" in words and tag in CONTAINER_TAGS
    is_article = "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
    is_content = "main" in (tag, role) or not words.isdisjoint(CONTENT_WORDS)
    return _TagTraits(
        # Use only the first name, without digits; the rest tends to vary within a page template.
        step=".".join([tag, *word_lists[0]]) if word_lists else tag,
        is_furniture=tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or is_hidden,
        is_suspect=tag == "form"
        or is_header
        or not words.isdisjoint(BOILERPLATE_WORDS),
        is_header=is_header and not is_hidden,
        bonus=ARTICLE_BONUS if is_article else CONTENT_BONUS if is_content else 1.0,
    )


@dataclass(slots=True, eq=False)
class Container:
    """An element that contains text blocks. ``path`` is the hash of its DOM path from the root."""

    tag: str
    traits: _TagTraits
    parent: Container | None = None
    path: int = 0
    standing: float = 1.0
    weight: float = 0.0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    has_headline: bool = False
    has_prose: bool = False
    has_clutter: bool = False

    def child(self, tag: str, traits: _TagTraits) -> Container:
        """Create a child container."""
        path = xxh64_intdigest(traits.step.encode(), self.path) >> 1
        multiplier = (
            0.0 if traits.is_furniture else SUSPECT_SHARE if traits.is_suspect else 1.0
        )
        return Container(tag, traits, self, path, self.standing * multiplier)

    def whole(self) -> Container:
        """Return the content root: the nearest ancestor (or self) with a content hint.

        The search stops at boilerplate. If it finds nothing, ``TEXT_TAGS`` elements return their
        parent, and layout containers return themselves because their siblings are unrelated areas.
        """
        ancestor = self
        while ancestor is not None and not ancestor.is_clutter:
            if ancestor.traits.bonus > 1:
                return ancestor
            ancestor = ancestor.parent
        return self.parent if self.tag in TEXT_TAGS else self

    @property
    def is_clutter(self) -> bool:
        """Whether this is marked as boilerplate, is mostly links, or only captions such elements."""
        if self.traits.is_furniture or self.traits.is_header:
            return True
        if self.has_headline and self.traits.bonus > 1:
            return False
        is_menu = self.links >= 3 and self.link_chars >= 0.8 * self.chars
        is_caption = self.has_clutter and not self.has_prose and not self.has_headline
        return self.traits.is_suspect or is_menu or is_caption

    @property
    def score(self) -> float:
        """Main content score, based on nearby non-link text and boosted by content hints."""
        has_content_hint = self.traits.bonus > 1 or self.has_headline
        if self.is_clutter or (self.standing < 1 and not has_content_hint):
            return 0.0
        bonus = self.traits.bonus * (HEADLINE_BONUS if self.has_headline else 1)
        return self.weight * self.standing * bonus


class _Block(NamedTuple):
    container: Container
    source: str
    is_heading: bool


class Page:
    """A parsed page, with containers and text blocks in document order. Accepts malformed HTML."""

    def __init__(self, html: str) -> None:
        self.containers = [Container("", _TagTraits(""))]
        self._blocks: list[_Block] = []
        self._open = self.containers[:]
        self._open_tags: dict[str, int] = {}
        self._pieces: list[str] = []
        self._in_link = self._in_heading = False
        self._hidden_by: str | None = None

        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for is_end, tag, raw_attrs, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if is_end:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
            if text:
                self._add_text(text)
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def _add_text(self, text: str) -> None:
        if self._hidden_by is None:
            self._pieces.append(text)
            container = self._open[-1]
            num_chars = len(text.strip())
            container.chars += num_chars
            container.weight += num_chars / 10 if self._in_link else num_chars
            container.link_chars += num_chars * self._in_link
            container.has_prose |= num_chars > 0 and not self._in_heading

    def _end_block(self) -> None:
        if self._pieces:
            self._blocks.append(
                _Block(self._open[-1], "".join(self._pieces), self._in_heading)
            )
            self._pieces = []
        self._hidden_by = None

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag not in BLOCK_TAGS:
            self._start_inline(tag, raw_attrs)
            return
        self._end_block()
        self._in_heading = tag in HEADING_TAGS
        while self._open[-1].tag == "p" or self._open[-1].tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        parent = self._open[-1]
        if tag == "h1" and parent.parent is not None:
            parent.has_headline = True
        if tag in CONTAINER_TAGS or (raw_attrs and tag not in ("body", "hr", "html")):
            traits = _classify_tag(tag, raw_attrs)
            if tag in CONTAINER_TAGS or traits.is_furniture or traits.is_suspect:
                self.containers.append(parent.child(tag, traits))
                self._open.append(self.containers[-1])
                self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def _start_inline(self, tag: str, raw_attrs: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag == "a":
            self._in_link = "href" in raw_attrs.lower()
            self._open[-1].links += self._in_link
        elif tag in VOID_TAGS or raw_attrs.endswith("/") or self._hidden_by:
            return
        elif tag in BOILERPLATE_TAGS or (
            raw_attrs and _classify_tag(tag, raw_attrs).is_furniture
        ):
            self._hidden_by = tag

    def _end(self, tag: str) -> None:
        if tag == self._hidden_by:
            self._hidden_by = None
        elif tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS:
            self._end_block()
            self._in_link = self._in_heading = False
            if self._open_tags.get(tag):
                while self._close().tag != tag:
                    pass

    def _close(self) -> Container:
        closed, parent = self._open.pop(), self._open[-1]
        self._open_tags[closed.tag] -= 1
        if closed.traits.is_header and parent.traits.bonus > 1:
            parent.has_headline |= closed.has_headline
        if closed.is_clutter:
            parent.has_clutter = True
        else:
            parent.has_prose |= closed.has_prose
            parent.weight += closed.weight * (
                1 if closed.tag in TEXT_TAGS else WRAPPER_SHARE
            )
            parent.chars += closed.chars
            parent.link_chars += closed.link_chars
            parent.links += closed.links
        return closed

    def best_path(self) -> int | None:
        """Return the path of the first highest-scoring container, or None if all scores are 0."""
        best = max(self.containers, key=lambda container: container.score)
        return best.path if best.score > 0 else None

    def find(self, path: int | None) -> list[Container]:
        """Return the non-boilerplate containers at ``path``.

        Matches without a class or id must be within the content root of the highest-scoring match.
        """
        matches = [c for c in self.containers if c.path == path and not c.is_clutter]
        if len(matches) < 2 or matches[0].traits.step != matches[0].tag:
            return matches
        subtree = {max(matches, key=lambda container: container.score).whole()}
        for container in self.containers:
            if container.parent in subtree and not container.is_clutter:
                subtree.add(container)
        return [container for container in matches if container in subtree]

    def text_of(self, roots: list[Container]) -> str:
        """Extract the text under ``roots``, dropping boilerplate but keeping article headings."""
        included, headers = set(roots), set()
        for container in self.containers:
            if container.parent in included and not container.is_clutter:
                included.add(container)
            elif container.parent in headers and not container.is_clutter:
                headers.add(container)
            elif container.parent in included and container.traits.is_header:
                # Unless the parent has a content hint, the heading is the site name, not a title.
                if container.parent.traits.bonus > 1:
                    headers.add(container)
        texts = (
            " ".join(unescape(_LONG_NUMBER.sub(r"&#\1", block.source)).split())
            for block in self._blocks
            if block.container in included
            or (block.is_heading and block.container in headers)
        )
        return "\n\n".join(filter(None, texts))
