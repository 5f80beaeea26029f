"""Single-pass HTML parser that finds a page's text blocks and scores their containers.

Boilerplate (``Element.furniture``) is what surrounds an article: menus, headers, footers, sidebars, notices, ads,
forms and comments. It is detected by tag, role, class, id or link density.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

# Elements that are never rendered as text, and whose content is not markup.
RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|template"
TOKEN_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <({RAW_TEXT_TAGS})(?![\w:-])(?![^<>]*/>).*?(?:</\1\b[^>]*>|\Z) | <[!?][^>]*>?
    | <(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>=]++|=)*+)>? | ([^<]++|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Tags grouped by their role in text layout.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = set("article body center div main section td".split())
TEXT_BREAK_TAGS = CONTAINER_TAGS | set(
    "address aside blockquote br caption dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li menu nav ol p pre summary table th tr ul".split()
)
AUTO_CLOSE_TAGS = {"a", "dd", "dt", "li", "option", "p", "td", "th", "tr"}
WRAPPER_TAGS = {"article", "div", "form", "section", "td"}
MENU_TAGS = {"div", "ol", "p", "section", "td", "ul"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Tags, ARIA roles and class/id keywords that indicate boilerplate, followed by keywords that indicate an article.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header label menu nav select svg video".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_KEYWORD_PATTERN = re.compile(
    r"\b(ads?|advert\w*|banner|breadcrumbs?|comments?|comment(list|form)|consent|cookies?|copyright|disqus|foot(er)?"
    r"|gdpr|header|masthead|menu|modal|nav(bar|igation)?|newsletter|notices?|pager|pagination|popup|promo\w*|related"
    r"|repl(y|ies)|shar(e|ing)|side(bar)?|signup|social|sponsor\w*|subscribe|toolbar|topbar|widget)\b"
)
ARTICLE_KEYWORD_PATTERN = re.compile(r"\b(article|content|entry|main|post|story)\b")
# Boilerplate that may contain the site name as a title. Any other flagged wrapper with a title is a false positive.
HEADER_NAV_KEYWORDS = set(
    "banner header masthead menu nav navbar navigation topbar".split()
)
# Classes that describe a page's state or topic rather than the element's purpose.
IGNORED_CLASS_PATTERN = re.compile(
    r"(has|is|no|with|tag|category)[-_]|(active|current|even|odd|first|last)$"
)
# Numbers and hashes that vary between pages. A single digit, as in "col2", is kept because it distinguishes elements.
GENERATED_ID_PATTERN = re.compile(r"(?=[a-f]*\d)[0-9a-f]{6,}|(?<=[-_])\d+|\d{2,}")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

MAX_PATH_SEGMENTS = 8
SCORE_DECAY = 0.5
ARTICLE_TAG_BOOST = 5.0
ARTICLE_KEYWORD_BOOST = 1.3
TITLE_BOOST = 2.2
MENU_LINK_DENSITY = 0.8
MAX_CACHED_LENGTH = 500


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    path: tuple[str, ...] = ()
    furniture: str = ""
    boost: float = 1.0
    children: list["Element | str"] = field(default_factory=list)
    plain_chars: int = 0
    link_chars: int = 0
    n_links: int = 0
    has_main: bool = False
    has_title: bool = False
    has_parts: bool = False
    weight: float = 0.0

    @property
    def score(self) -> float:
        """Non-link character count, decayed per level of container nesting and boosted for article markup."""
        return self.weight * self.boost


def parse_html(html: str) -> Element:
    """Parse HTML into an element tree in linear time, tolerating malformed markup."""
    stack = [Element("body", ("",))]
    open_tags = Counter()

    def close_tag(tag: str | None) -> None:
        while len(stack) > 1:
            element = stack.pop()
            open_tags[element.tag] -= 1
            _finalize_element(element, stack[-1])
            if element.tag == tag:
                return

    for _, closing, tag, attributes, text in TOKEN_PATTERN.findall(html):
        if text:
            element, length = stack[-1], len(text.strip())
            element.children.append(text)
            if open_tags["a"]:
                element.link_chars += length
            else:
                element.plain_chars += length
                element.weight += length
        elif (tag := tag.lower()) and tag not in ("html", "head"):
            if (
                closing
                or tag in VOID_TAGS
                or attributes.endswith("/")
                and tag not in TEXT_BREAK_TAGS
                and tag != "a"
            ):
                if closing and open_tags[tag]:
                    close_tag(tag)
                elif tag in TEXT_BREAK_TAGS:
                    stack[-1].children.append(" ")
                continue
            if tag == "a" and "href" not in attributes.lower():
                continue
            if tag in TEXT_BREAK_TAGS and open_tags["p"]:
                close_tag("p")
            if tag in AUTO_CLOSE_TAGS and stack[-1].tag == tag:
                close_tag(tag)
            classify = (
                _classify_tag
                if len(attributes) > MAX_CACHED_LENGTH
                else _classify_tag_cached
            )
            segment, boilerplate_type, boost = classify(
                tag, "" if open_tags["pre"] else attributes
            )
            has_path = tag in CONTAINER_TAGS or tag in ("p", "ul") and segment != tag
            path = (
                stack[-1].path[1 - MAX_PATH_SEGMENTS :] + (segment,)
                if has_path
                else stack[-1].path
            )
            stack[-1].children.append(
                element := Element(tag, path, boilerplate_type, boost)
            )
            stack.append(element)
            open_tags[tag] += 1
    close_tag(None)
    return stack[0]


def iter_containers(root: Element) -> Iterator[tuple[Element, int]]:
    """Yield (container, depth) for each container outside boilerplate, in document order."""
    stack = [(root, 0)]
    while stack:
        element, depth = stack.pop()
        if element.tag in CONTAINER_TAGS:
            yield element, depth
        children = (
            child for child in reversed(element.children) if isinstance(child, Element)
        )
        stack += [
            (child, depth + (element.tag in CONTAINER_TAGS))
            for child in children
            if not child.furniture
        ]


def iter_leaf_blocks(container: Element) -> Iterator[Element]:
    """Yield a container's innermost descendants that have their own path, such as a notice within an article."""
    stack = [container]
    while stack:
        parent = stack.pop()
        for child in parent.children:
            if isinstance(child, Element) and not child.furniture:
                if child.has_parts:
                    stack.append(child)
                elif child.path is not parent.path and child.tag != "td":
                    yield child


def extract_text(elements: list[Element]) -> str:
    """Return non-boilerplate text with character references decoded and single spaces between words and blocks."""
    fragments, stack = [], elements[::-1]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            fragments.append(_safe_unescape(node))
        elif not node.furniture:
            separator = [" "] if node.tag in TEXT_BREAK_TAGS else []
            stack += separator + node.children[::-1] + separator
        elif node.tag in TEXT_BREAK_TAGS:
            fragments.append(" ")
    return " ".join("".join(fragments).split())


def _finalize_element(element: Element, parent: Element) -> None:
    """Decide whether a closed element is boilerplate and, if not, propagate its statistics to its parent."""
    if element.furniture == "header" and parent.boost > 1:
        element.children = [
            child
            for child in element.children
            if getattr(child, "tag", "") in HEADING_TAGS
        ]
        element.furniture = ""
    contains_article = (
        element.has_main
        or element.has_title
        and element.furniture not in HEADER_NAV_KEYWORDS
    )
    if contains_article and element.tag in WRAPPER_TAGS:
        element.furniture = ""
    is_link_list = (
        element.tag in MENU_TAGS
        and element.n_links > 1 + (element.tag == "p")
        and element.boost == 1
    )
    if is_link_list and element.link_chars > MENU_LINK_DENSITY * (
        element.link_chars + element.plain_chars
    ):
        element.furniture = "links"
    if element.furniture:
        return
    if element.tag == "h1" and not parent.has_title and parent.tag != "body":
        parent.boost *= TITLE_BOOST
    parent.plain_chars += element.plain_chars
    parent.link_chars += element.link_chars
    parent.n_links += element.n_links + (element.tag == "a")
    parent.weight += element.weight * (
        SCORE_DECAY if element.tag in CONTAINER_TAGS else 1
    )
    parent.has_main |= element.has_main or element.tag == "main"
    parent.has_title |= element.has_title or element.tag == "h1"
    parent.has_parts |= element.has_parts or element.path is not parent.path


def _classify_tag(tag: str, attributes: str) -> tuple[str, str, float]:
    """Return a start tag's path segment (with numbers normalized), boilerplate type (if any) and score boost."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = [
        name
        for name in attrs.get("class", "").split()
        if not IGNORED_CLASS_PATTERN.match(name)
    ]
    words = re.sub(
        r"[\W\d_]+|(?<=[a-z])(?=[A-Z])", " ", " ".join([*classes, attrs.get("id", "")])
    ).lower()
    names = sorted(
        {
            GENERATED_ID_PATTERN.sub("0", name[:80])
            for name in classes or attrs.get("id", "").split()
        }
    )
    role = attrs.get("role", "").lower()

    hidden = "hidden" in attrs or HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    keyword = (
        tag not in HEADING_TAGS
        and tag not in ("body", "main")
        and BOILERPLATE_KEYWORD_PATTERN.search(words)
    )
    signals = (
        hidden and "hidden",
        tag in BOILERPLATE_TAGS and tag,
        role in BOILERPLATE_ROLES and role,
        keyword and keyword[0],
    )
    if tag == "article" or attrs.get("itemprop") == "articleBody":
        boost = ARTICLE_TAG_BOOST
    else:
        boost = (
            ARTICLE_KEYWORD_BOOST
            if "main" in (tag, role)
            or tag != "body"
            and ARTICLE_KEYWORD_PATTERN.search(words)
            else 1.0
        )
    return ".".join([tag, *names]), next(filter(None, signals), ""), boost


_classify_tag_cached = lru_cache(maxsize=4096)(_classify_tag)


def _safe_unescape(text: str) -> str:
    """Decode character references, first replacing oversized numeric ones that could make ``unescape`` raise."""
    return (
        unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
