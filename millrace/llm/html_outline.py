"""Parse an HTML page into flat lists of text fragments and the elements that span them, each with a subtree hash."""

import re
from collections import Counter
from collections.abc import Callable, Container
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import xxhash

# Standard HTML tags, grouped by their role in a page.
PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
LISTING_TAGS = set("dl figure ol table tr ul".split())
LAYOUT_TAGS = LISTING_TAGS | set(
    "address article center details div hgroup main section summary".split()
)
BOILERPLATE_TAGS = set("aside dialog fieldset footer form header menu nav".split())
NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
NO_SUBTREE_TAGS = set(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
CONTAINER_TAGS = set("article center div form main section table tbody td tr".split())
BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS | BOILERPLATE_TAGS
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the text fragments `pieces[first:end]`. Counts and flags cover its whole subtree."""

    tag: str
    names: str = ""
    first: int = 0
    end: int = 0
    digest: int = 0
    unseen: bool = False
    furniture: bool = False
    # 2 if the tag or role is "article", 1 if it is "main", otherwise 0.
    landmark: int = 0
    in_landmark: bool = False
    has_landmark: bool = False
    has_headline: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    children: list["Element"] = field(default_factory=list)
    content: list[str] = field(default_factory=list)

    @property
    def is_menu(self) -> bool:
        """Whether this is a layout element with multiple links and little other text."""
        non_link_chars = self.chars - self.link_chars
        return (
            self.tag in LAYOUT_TAGS
            and self.links > 1
            and non_link_chars < min(50, 0.3 * self.chars)
        )

    def holds(self, other: "Element") -> bool:
        return self.first <= other.first and other.end <= self.end


class Outline(HTMLParser):
    """A non-recursive HTML parser that accepts any text and, like a browser, tolerates missing or stray end tags."""

    def __init__(self, html: str):
        super().__init__()
        self.pieces = [" "]
        self.elements: list[Element] = []
        self._page = Element("")
        self._open = [self._page]
        self._open_tags = Counter()
        # HTMLParser fails on overlong character references and on marked sections, which browsers treat as comments.
        self.feed(OVERLONG_CHARREF_PATTERN.sub("\ufffd", html).replace("<![", "<!-["))
        self.close()
        while len(self._open) > 1:
            self._end_element()
        self._page.end = len(self.pieces)
        self.root = self._find_root()

    def is_prose(self, element: Element) -> bool:
        """Return true for a prose or listing tag with no class, id or role, or for part of an article landmark root."""
        is_plain_prose = (
            element.tag in PROSE_TAGS or element.tag in LISTING_TAGS
        ) and not element.names
        return is_plain_prose or (self.root.landmark == 2 and self.root.holds(element))

    def subtrees(self) -> list[Element]:
        """Return block elements with text. Inline elements are skipped so repeated words don't count as templates."""
        return [
            element
            for element in self.elements
            if element.chars and element.tag in BLOCK_TAGS
        ]

    def text(self, template_keys: Container[int] = ()) -> str:
        """Extract the article text, excluding boilerplate and subtrees whose `key` is in `template_keys`."""
        fragments = self.pieces.copy()
        skip_until = self.root.first
        for element in self.elements:
            if skip_until <= element.first < self.root.end and not element.holds(
                self.root
            ):
                if self._is_furniture(element) or self.key(element) in template_keys:
                    fragments[element.first : element.end] = [""] * (
                        element.end - element.first
                    )
                    skip_until = element.end
        article = self.root
        if article.landmark < 2:
            offsets = [0, *accumulate(len(fragment.strip()) for fragment in fragments)]
            article = _find_headline_container(
                article, lambda element: offsets[element.end] - offsets[element.first]
            )
        return " ".join("".join(fragments[article.first : article.end]).split())

    def key(self, element: Element) -> int:
        """Return the subtree hash with a prose flag appended as the lowest bit."""
        return element.digest << 1 | self.is_prose(element)

    def _is_furniture(self, element: Element) -> bool:
        """Detect boilerplate. Markup is trusted unless it wraps the article or headline, as a page-wide form does."""
        if element.furniture or element.is_menu:
            has_most_text = 2 * element.chars > self._page.chars
            if element.has_headline:
                return element.unseen or not (
                    has_most_text or element.has_landmark or element.in_landmark
                )
            is_outermost_landmark = element.landmark and not element.in_landmark
            wraps_article = is_outermost_landmark or (
                element.has_landmark and not self._page.has_headline
            )
            return element.unseen or not (has_most_text and wraps_article)
        return element.unseen

    def _find_root(self) -> Element:
        """Return the landmark with the headline or most of the text, preferring an article; fall back to the page."""
        landmarks = []
        skip_until = 0
        boilerplate_chars = 0
        for element in self.elements:
            if element.first < skip_until:
                continue
            if self._is_furniture(element):
                skip_until = element.end
                boilerplate_chars = boilerplate_chars + element.chars
            elif element.landmark:
                landmarks.append(element)
        content_chars = self._page.chars - boilerplate_chars
        candidates = [
            element
            for element in landmarks
            if element.has_headline or 2 * element.chars >= content_chars
        ]
        return max(
            candidates,
            key=lambda c: (c.has_headline, c.landmark, c.chars),
            default=self._page,
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag == "hr":
            self.handle_endtag("p")
            while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, "").split():
                self._end_element()
        elif tag in ("a", "br"):
            self.handle_endtag(tag)
        if tag in NO_SUBTREE_TAGS:
            return
        element = _build_element(tag, {name: value or "" for name, value in attrs})
        parent = self._open[-1]
        element.first, element.in_landmark = len(
            self.pieces
        ), parent.in_landmark or bool(parent.landmark)
        element.unseen |= parent.unseen
        # Following the HTML standard, treat a nested <article> as a comment on the outer one.
        element.furniture |= tag == "article" and self._open_tags[tag] > 0
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._end_element().tag != tag:
                continue
        if tag in BLOCK_TAGS or tag == "br":
            self.pieces.append(" ")

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self.pieces.append(data)
            if normalized_text := " ".join(data.split()):
                element.content.append(normalized_text)
                element.chars += len(normalized_text)

    def _end_element(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.end = len(self.pieces)
        element.digest = (
            xxhash.xxh3_64_intdigest(
                "\n".join([element.tag, *element.content]).encode()
            )
            >> 2
        )
        if element.tag in BLOCK_TAGS:
            self.pieces.append(" ")
        parent = self._open[-1]
        if element.chars:
            parent.children.append(element)
            parent.content.append(str(element.digest))
            parent.chars += element.chars
            parent.links += 1 if element.tag == "a" else element.links
            parent.link_chars += (
                element.chars if element.tag == "a" else element.link_chars
            )
            parent.has_headline |= element.has_headline
            parent.has_landmark |= element.has_landmark
        return element


def _find_headline_container(
    node: Element, text_len: Callable[[Element], int]
) -> Element:
    """Descend into the largest child while it has the headline and all its siblings are containers of other kinds."""
    while children := [child for child in node.children if text_len(child)]:
        *siblings, largest = sorted(children, key=text_len)
        is_distinct = all(
            s.tag in CONTAINER_TAGS and (s.tag, s.names) != (largest.tag, largest.names)
            for s in siblings
        )
        if not (
            is_distinct and largest.has_headline and largest.tag in CONTAINER_TAGS
        ) or sum(map(text_len, children)) < text_len(node):
            break
        node = largest
    return node


def _build_element(tag: str, attributes: dict[str, str]) -> Element:
    """Create an element with flags derived from its own tag and attributes."""
    element = Element(
        tag,
        unseen=tag in NON_TEXT_TAGS,
        furniture=tag in BOILERPLATE_TAGS,
        has_headline=tag == "h1",
    )
    role = attributes.get("role", tag)
    if attributes:
        element.names = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        element.furniture |= not BOILERPLATE_KEYWORDS.isdisjoint(
            map(str.lower, NAME_TOKEN_PATTERN.findall(element.names))
        )
        element.unseen |= "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
    element.landmark = (
        2 if "article" in (tag, role) else 1 if "main" in (tag, role) else 0
    )
    element.has_landmark = element.landmark > 0
    return element
