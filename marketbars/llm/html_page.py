"""Parse an HTML page into a flat list of elements, each scored by its non-link text."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

# Matches a comment, declaration, non-rendered element or tag, any of which may be truncated.
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(script|style|title|textarea)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)"
    r"""(?P<rest>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article body center div html main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr li menu nav ol p pre summary table tbody tfoot "
    "th thead tr ul".split()
)
# Open blocks that a start tag implicitly closes. Every block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "body": ("head",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select "
    "svg template video".split()
)
# Tokens in a class, id or role that mark an element as boilerplate or as article content.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sharing sidebar social sponsor sponsored subscribe widget".split()
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
# Classes with these prefixes describe an element's state or topic rather than its role.
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "is-", "tag-", "category-")
_LANDMARK_TAGS = ("article", "main", "h1")

# Fraction of a container's score propagated to its parent, so the innermost one around the text wins.
_PARENT_SCORE_DECAY = 0.6
_SCORE_BOOST = 1.5


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: "Element | None" = None
    classes: str = ""
    is_noise: bool = False
    in_link: bool = False
    bonus: float = 1.0
    score: float = 0.0
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent

    def path(self, max_steps: int = 8) -> str:
        """Return the tag and class path to this element, without page-specific digits or modifiers."""
        steps = []
        for element, _ in zip(self.lineage(), range(max_steps)):
            names = re.sub(r"[0-9]+", "", element.classes.lower()).split()
            stable_classes = sorted(
                {name for name in names if not name.startswith(_MODIFIER_PREFIXES)}
            )
            steps.append(".".join([element.tag, *stable_classes]))
        return ">".join(reversed(steps))


class Page:
    """An HTML page, parsed in linear time. Tolerates missing, unmatched and truncated tags."""

    def __init__(self, source: str) -> None:
        root = Element("html")
        self._elements, self._pieces = [root], []
        self._open = [root]
        self._open_blocks = [0]
        self._depths = defaultdict(list)
        offset = 0
        for markup in _MARKUP_PATTERN.finditer(source):
            self._add_text(source[offset : markup.start()])
            offset = markup.end()
            if tag := (markup["tag"] or "").lower():
                if tag in _BLOCK_TAGS or tag == "br":
                    self._pieces.append((None, " "))
                if markup["end"]:
                    self._end(tag)
                else:
                    self._start(tag, markup["rest"])
        self._add_text(source[offset:])
        self._containers = self._score()

    def best_container(self) -> Element | None:
        """Return the top-scoring container or its enclosing article, or None if there is no content."""
        best = max(self._containers, key=lambda element: element.score * element.bonus)
        articles = (element for element in best.lineage() if element.tag == "article")
        return next(articles, best) if best.score else None

    def main_text(self, paths: Sequence[str] = ()) -> str:
        """Return the text at the first matching path, falling back to the best container."""
        for path in paths:
            tag = path.rpartition(">")[2].partition(".")[0]
            matches = {
                element
                for element in self._containers
                if element.tag == tag and element.path() == path
            }
            if matches:
                return self._text_of(matches)
        best = self.best_container()
        return self._text_of({best}) if best else ""

    def _text_of(self, containers: set[Element]) -> str:
        included = set(containers)
        for element in self._elements:
            if element.parent in included and not element.is_noise:
                included.add(element)
        fragments = (
            text for owner, text in self._pieces if owner is None or owner in included
        )
        return " ".join("".join(fragments).split())

    def _add_text(self, raw: str) -> None:
        if not raw:
            return
        # Truncate numeric references: int() rejects thousands of digits, and eight are already out of range.
        text = html.unescape(
            _NUMERIC_CHARREF_PATTERN.sub(r"&#\1", raw) if "&#" in raw else raw
        )
        owner, n_chars = self._open[-1], len(text.strip())
        self._pieces.append((owner, text))
        owner.n_chars += n_chars
        if owner.in_link:
            owner.n_link_chars += n_chars
        else:
            owner.score += n_chars

    def _start(self, tag: str, raw_attributes: str) -> None:
        tags_to_close = (
            ("p", *_IMPLIED_END_TAGS.get(tag, ())) if tag in _BLOCK_TAGS else ()
        )
        while self._open[self._open_blocks[-1]].tag in tags_to_close:
            self._close_from(self._open_blocks[-1])
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        element = self._describe(tag, raw_attributes)
        self._depths[tag].append(len(self._open))
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(len(self._open))
        self._open.append(element)
        self._elements.append(element)

    def _end(self, tag: str) -> None:
        if self._depths[tag]:
            depth = self._depths[tag][-1]
            # A misnested formatting end tag must not close blocks opened inside that element.
            is_formatting = (
                tag not in _BLOCK_TAGS and tag != "a" and not self._open[depth].is_noise
            )
            if not is_formatting or depth > self._open_blocks[-1]:
                self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        while self._open_blocks[-1] >= depth:
            self._open_blocks.pop()

    def _describe(self, tag: str, raw_attributes: str) -> Element:
        """Create a child of the current open element, classified by its tag and attributes."""
        parent = self._open[-1]
        attribute_pairs = (
            ()
            if tag in ("html", "body")
            else _ATTRIBUTE_PATTERN.findall(raw_attributes)
        )
        attributes = {
            name.lower(): value.strip("\"'") for name, value in attribute_pairs
        }
        labels = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        ).split()
        semantic_labels = " ".join(
            label for label in labels if not label.startswith(_MODIFIER_PREFIXES)
        )
        tokens = {part.lower() for part in _NAME_PART_PATTERN.findall(semantic_labels)}
        is_article = tag in _ARTICLE_NAMES or bool(tokens & _ARTICLE_NAMES)
        boilerplate_markers = (tokens & _BOILERPLATE_NAMES) | (
            {tag} & _BOILERPLATE_TAGS
        )
        # An article header contains the title; only the page header is boilerplate.
        if (
            self._depths["article"]
            or self._depths["main"]
            or tokens & (_ARTICLE_NAMES - {"main"})
        ):
            boilerplate_markers.discard("header")
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        is_link = tag == "a" and "href" in attributes
        if tag == "h1":
            parent.bonus = _SCORE_BOOST
        return Element(
            tag,
            parent,
            attributes.get("class") or attributes.get("id", ""),
            is_noise=bool(boilerplate_markers or is_hidden),
            in_link=parent.in_link or is_link,
            bonus=_SCORE_BOOST if is_article else 1.0,
            n_links=is_link,
        )

    def _score(self) -> list[Element]:
        """Aggregate text scores bottom-up and return the containers outside any boilerplate."""
        root, *descendants = self._elements
        for element in reversed(descendants):
            is_menu = (
                element.n_links > 1 and element.n_link_chars > 0.8 * element.n_chars
            )
            element.is_noise |= is_menu and element.tag in (
                "div",
                "ol",
                "section",
                "ul",
            )
            element.parent.n_chars += element.n_chars
            if not element.is_noise:
                element.parent.n_link_chars += element.n_link_chars
                element.parent.n_links += element.n_links
        self._spare_wrappers()
        for element in reversed(descendants):
            if not element.is_noise:
                decay = _PARENT_SCORE_DECAY if element.tag in _CONTAINER_TAGS else 1
                element.parent.score += decay * element.score
        return [
            element
            for element in self._outside_noise()
            if element.tag in _CONTAINER_TAGS
        ]

    def _outside_noise(self) -> list[Element]:
        content_elements = {self._elements[0]: True}
        for element in self._elements:
            if element.parent in content_elements and not element.is_noise:
                content_elements[element] = True
        return list(content_elements)

    def _spare_wrappers(self) -> None:
        """Clear ``is_noise`` on wrappers (a form, a "sidebar-layout") of the only article and most text."""
        if any(element.tag in _LANDMARK_TAGS for element in self._outside_noise()):
            return
        landmark = next(
            (element for element in self._elements if element.tag in _LANDMARK_TAGS),
            None,
        )
        for element in landmark.lineage() if landmark else ():
            can_wrap = element.tag == "form" or element.tag in _CONTAINER_TAGS
            if can_wrap and 2 * element.n_chars > self._elements[0].n_chars:
                element.is_noise = False
