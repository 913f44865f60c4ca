"""Parse HTML into a tree of containers and text blocks, and score each container as an article candidate."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

# HTML tags grouped by their role in text extraction.
_CONTAINER_TAGS = frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header main menu nav ol "
    "section table td th ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords in class names, ids and roles that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_RE = re.compile(
    r"([^<]++)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\2\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/<>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|(<)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

_INHERITED_SHARE = 0.6
_BOILERPLATE_DISCOUNT = 0.02
_TITLE_BONUS = 3.0


@dataclass(slots=True, eq=False)
class Element:
    """A block-level HTML element and its text statistics.

    ``chars`` and ``prose`` count non-link characters, and ``prose`` also excludes headings. Boilerplate
    descendants (``is_furniture``) contribute to neither count.
    """

    tag: str
    label: str
    is_furniture: bool
    parent: Element | None
    depth: int = 0
    discount: float = 1.0
    score: float = 0.0
    chars: int = 0
    prose: int = 0
    link_chars: int = 0
    n_links: int = 0
    has_title: bool = False

    @property
    def merit(self) -> float:
        has_title_bonus = self.has_title or self.tag == "article"
        return self.score * self.discount * (_TITLE_BONUS if has_title_bonus else 1)

    def path(self) -> list[str]:
        labels, element = [], self
        while element:
            labels.append(element.label)
            element = element.parent
        return labels[::-1]


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return the element's label (tag plus classes or id, without page-specific digits) and a boilerplate flag."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = attrs.get("class", "").split() or attrs.get("id", "").split()
    label = ".".join(
        [tag, *sorted({re.sub(r"\d+", "", name.lower()) for name in names})]
    )
    # Ignore names such as "has-sidebar" and "tag-cookies", which describe the content rather than the container.
    hints = f"{attrs.get('class', '')} {attrs.get('id', '') if tag not in _HEADING_TAGS else ''} {attrs.get('role', '')}"
    hints = re.sub(r"(?i)\b(?:has|with|no|tag|category)[-_]\S+", "", hints)
    has_boilerplate_hint = not _BOILERPLATE_KEYWORDS.isdisjoint(
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", hints)
    )
    is_hidden = "hidden" in attrs or re.search(
        r"display:\s*none|visibility:\s*hidden", attrs.get("style", "")
    )
    return label, bool(
        tag in _BOILERPLATE_TAGS
        or has_boilerplate_hint
        or is_hidden
        or attrs.get("aria-hidden") == "true"
    )


class Outline:
    """The block structure of a parsed HTML page.

    Unclosed and unmatched tags are tolerated: an end tag also closes any open descendants of its element.
    """

    def __init__(self, page: str):
        self.elements = [Element("body", "body", False, None)]
        self.blocks: list[tuple[Element, str]] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._read(page)
        self._add_up()

    def best(self) -> Element | None:
        """Return the highest-scoring container, expanded to include its heading or enclosing ``<article>``."""
        best = max(
            (
                element
                for element in self.elements
                if element.tag not in _PARAGRAPH_TAGS
            ),
            key=lambda e: e.merit,
        )
        if not best.merit:
            return None
        ancestor = best
        while (
            ancestor.tag != "article" and ancestor.parent and not ancestor.is_furniture
        ):
            ancestor = ancestor.parent
            if ancestor.tag == "article" or (
                ancestor.prose == best.prose
                and ancestor.has_title
                and not best.has_title
            ):
                best = ancestor
        return best

    def at_path(self, path: Sequence[str]) -> list[Element]:
        """Return the best non-empty container at ``path``, plus same-label siblings if the path ends in a class."""
        on_path: set[Element | None] = {None}
        matches = []
        for element in self.elements:
            if (
                element.parent in on_path
                and element.depth < len(path)
                and element.label == path[element.depth]
            ):
                on_path.add(element)
                if element.depth == len(path) - 1 and element.chars:
                    matches.append(element)
        best = max(matches, key=lambda element: element.merit, default=None)
        if (
            best
            and "." in best.label
            and best.tag != "article"
            and not best.is_furniture
        ):
            return [
                element
                for element in matches
                if element.parent is best.parent and not element.is_furniture
            ]
        return [best] if best else []

    def text_in(self, containers: Sequence[Element]) -> str:
        """Return the text blocks in ``containers``, one per line, excluding nested boilerplate."""
        included = set(containers)
        for element in self.elements:
            if element.parent in included and not element.is_furniture:
                included.add(element)
        return "\n".join(text for element, text in self.blocks if element in included)

    def _read(self, page: str) -> None:
        in_link, skipped_tag = False, ""
        for text, _, closing, tag, attributes, literal_bracket in _TOKEN_RE.findall(
            page
        ):
            if not tag:
                if not skipped_tag:
                    self._add_text(html.unescape(text or literal_bracket), in_link)
                continue
            tag = tag.lower()
            if tag in _CONTAINER_TAGS or tag in _PARAGRAPH_TAGS:
                if skipped_tag not in _NON_TEXT_TAGS:
                    self._end_block()
                    in_link, skipped_tag = in_link and not closing, ""
                    self._close(tag) if closing else self._start(tag, attributes)
            elif skipped_tag:
                skipped_tag = "" if closing and tag == skipped_tag else skipped_tag
            elif tag in ("br", "hr"):
                self._end_block()
            elif tag == "a":
                in_link = not closing
                self._current.n_links += in_link
            elif (
                not closing
                and tag not in _VOID_TAGS
                and tag not in ("html", "body")
                and not attributes.endswith("/")
            ):
                skipped_tag = (
                    tag
                    if tag in _NON_TEXT_TAGS
                    or (attributes and _classify_element(tag, attributes)[1])
                    else ""
                )
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        while self._current.tag == "p" or (
            self._current.tag == tag and tag in ("li", "dd", "dt", "td", "th", "tr")
        ):
            self._close(self._current.tag)
        label, is_boilerplate = _classify_element(tag, attributes)
        if tag == "header" and self._open["article"]:
            is_boilerplate = False
        self._current = Element(
            tag, label, is_boilerplate, self._current, self._current.depth + 1
        )
        self._open[tag] += 1
        self.elements.append(self._current)

    def _close(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > max(remaining, 0):
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _add_text(self, text: str, in_link: bool) -> None:
        self._pieces.append(text)
        is_link_separator = self._link_chars and not any(map(str.isalnum, text))
        if in_link or is_link_separator:
            self._link_chars += len(text.strip()) + 2 * is_link_separator

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._current
            non_link_chars = max(len(text) - self._link_chars, 0)
            self.blocks.append((element, text))
            element.score += non_link_chars
            element.chars += non_link_chars
            element.prose += 0 if element.tag in _HEADING_TAGS else non_link_chars
            element.link_chars += len(text) - non_link_chars
            element.has_title |= element.tag == "h1"
        self._pieces, self._link_chars = [], 0

    def _add_up(self) -> None:
        """Aggregate scores and text statistics bottom-up, then propagate boilerplate discounts top-down.

        A container receives the full score of its own paragraphs and a fraction of its child containers' scores.
        """
        for element in reversed(self.elements[1:]):
            is_container = element.tag in _CONTAINER_TAGS
            is_menu = (
                element.n_links >= 3
                and element.link_chars > 4 * element.chars
                and not element.has_title
            )
            element.is_furniture |= is_container and is_menu
            if not element.is_furniture:
                parent = element.parent
                parent.score += element.score * (
                    _INHERITED_SHARE if is_container else 1
                )
                parent.chars += element.chars
                parent.prose += element.prose
                parent.link_chars += element.link_chars
                parent.n_links += element.n_links
                parent.has_title |= element.has_title
        for element in self.elements[1:]:
            element.discount = element.parent.discount * (
                _BOILERPLATE_DISCOUNT if element.is_furniture else 1
            )
