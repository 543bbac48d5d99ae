"""Parse HTML into a tree of block-level elements, with runs of visible text as leaves."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Bit flags for node properties derived from the markup.
(
    TEXT,
    PARAGRAPH,
    HEADING,
    HEADLINE,
    LANDMARK,
    NAMED_CONTENT,
    CHROME,
    HEADER,
    LINK,
    HIDDEN,
) = (1 << n for n in range(10))

# Matches a tag, comment or declaration. As in a browser, an unclosed one extends to the end of the page, so no
# match is ever retried. The standard library's parser takes quadratic time on such pages.
MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
# Truncate to eight digits: that already exceeds the Unicode range, and Python rejects thousands of digits.
NUMERIC_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = "audio button canvas iframe noscript object script select style svg template textarea title video".split()
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
BOILERPLATE_TAGS = "aside dialog footer form menu nav".split()
PARAGRAPH_TAGS = "address blockquote caption dd dt figcaption li p pre summary".split()
HEADING_TAGS = "h1 h2 h3 h4 h5 h6".split()
CONTAINER_TAGS = """
    article body center details div dl fieldset figure header hgroup html legend main ol section table tbody td tfoot
    th thead tr ul
""".split()
BLOCK_TAGS = frozenset(
    [*BOILERPLATE_TAGS, *PARAGRAPH_TAGS, *HEADING_TAGS, *CONTAINER_TAGS]
)
TAG_FLAGS = {
    **dict.fromkeys(HIDDEN_TAGS, HIDDEN),
    **dict.fromkeys(BOILERPLATE_TAGS, CHROME),
    **dict.fromkeys(PARAGRAPH_TAGS, PARAGRAPH),
    **dict.fromkeys(HEADING_TAGS, HEADING),
    **{
        "h1": HEADING | HEADLINE,
        "article": LANDMARK,
        "main": LANDMARK,
        "header": HEADER,
    },
}
# Maps a start tag to the open elements it implicitly closes, in addition to an open paragraph.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Keywords that conventionally indicate boilerplate or main content in a class, id, role or itemprop.
BOILERPLATE_WORDS = frozenset("""
    ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr
    legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe tags
    toolbar topbar trending widget
    """.split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
NAMING_ATTRIBUTES = frozenset(["class", "id", "itemprop", "role"])
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "has-sidebar" or "category-social" describe the page, not the element.
DESCRIPTIVE_NAME_PATTERN = re.compile(
    r"(?<![^\s_-])(?:category|has|no|tag|with|without)[-_]\S+"
)
# Headings that introduce reader comments or related links. Content from one to the next heading is boilerplate.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\d\W]*(?:(?:reader |readers' )?comments?|responses|replies|leave a (?:comment|reply)|kommentare|commentaires"
    r"|comentarios|related(?: articles| posts| stories)?|most (?:popular|read)|you m\w+ also like|share this)[\d\W]*",
    re.IGNORECASE,
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node(NamedTuple):
    """A tree node. ``parent`` indexes the page's node list; the root is its own parent. Only leaves have text."""

    parent: int
    depth: int
    marks: int
    text: str = ""
    link_length: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block: int
    inherited: int


def _get_attribute_flags(tag: str, attributes: str) -> int:
    flags = 0
    for name, value in (
        (name.lower(), value.strip("\"'"))
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    ):
        if name == "href" and tag == "a":
            flags |= LINK
        elif name == "hidden" or (
            name == "style" and HIDDEN_STYLE_PATTERN.search(value)
        ):
            flags |= HIDDEN
        elif name in NAMING_ATTRIBUTES:
            words = {
                word.lower()
                for word in NAME_TOKEN_PATTERN.findall(
                    DESCRIPTIVE_NAME_PATTERN.sub("", value)
                )
            }
            flags |= CHROME * bool(words & BOILERPLATE_WORDS) | NAMED_CONTENT * bool(
                words & CONTENT_WORDS
            )
            flags |= HEADER * ("header" in words)
            flags |= LANDMARK * (
                (name, value) in (("role", "main"), ("role", "article"))
            )
    return flags


class _BlockParser:
    """Non-recursive, linear-time parser that tolerates unclosed and unmatched tags."""

    def __init__(self) -> None:
        self.nodes = [Node(parent=0, depth=0, marks=0)]
        self.open = [_OpenElement("", 0, 0)]
        self.open_counts: Counter[str] = Counter()
        self.run: list[str] = []
        self.link_length = 0
        self.after_line_break = False
        self.under_chrome_heading: set[int] = set()

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            if tag == "hr" or (tag == "br" and self.after_line_break):
                self.end_run()
            elif tag == "br":
                self.add_text(" ")
                self.after_line_break = True
            return
        flags = TAG_FLAGS.get(tag, 0) | (
            _get_attribute_flags(tag, attributes) if tag not in ("html", "body") else 0
        )
        if tag in BLOCK_TAGS:
            self._open_block(tag, flags)
        elif flags & (LINK | HIDDEN | CHROME) or self.open_counts[tag]:
            # Count inline boilerplate, such as a share label, as link text so it penalises its block the same way.
            self._push(tag, self.open[-1].block, flags | LINK * bool(flags & CHROME))

    def end_tag(self, tag: str) -> None:
        if self.open_counts[tag]:
            while self._pop() != tag:
                pass

    def add_text(self, data: str) -> None:
        inherited_flags = self.open[-1].inherited
        if not inherited_flags & HIDDEN:
            self.run.append(data)
            self.after_line_break &= data.isspace()
            self.link_length += len(data.strip()) if inherited_flags & LINK else 0

    def end_run(self) -> None:
        if text := " ".join("".join(self.run).split()):
            block_index = self.open[-1].block
            block = self.nodes[block_index]
            flags = TEXT | block.marks & (PARAGRAPH | HEADING | HEADLINE)
            if flags & (
                HEADING | HEADLINE
            ) == HEADING and BOILERPLATE_HEADING_PATTERN.fullmatch(text):
                self.under_chrome_heading.add(block.parent)
                flags |= CHROME
            self.nodes.append(
                Node(
                    block_index,
                    block.depth + 1,
                    flags,
                    text,
                    min(self.link_length, len(text)),
                )
            )
        self.run, self.link_length = [], 0

    def _open_block(self, tag: str, flags: int) -> None:
        self.end_run()
        while self.open[-1].tag == "p" or self.open[-1].tag in IMPLICITLY_CLOSED_BY.get(
            tag, ()
        ):
            self._pop()
        parent = self.open[-1].block
        if flags & HEADING:
            self.under_chrome_heading.discard(parent)
        elif parent in self.under_chrome_heading:
            flags |= CHROME
        self.nodes.append(Node(parent, self.nodes[parent].depth + 1, flags))
        self._push(tag, len(self.nodes) - 1, flags)

    def _push(self, tag: str, block_index: int, flags: int) -> None:
        self.open.append(
            _OpenElement(
                tag, block_index, self.open[-1].inherited | flags & (LINK | HIDDEN)
            )
        )
        self.open_counts[tag] += 1

    def _pop(self) -> str:
        tag = self.open[-1].tag
        if tag in BLOCK_TAGS:
            self.end_run()
        self.open.pop()
        self.open_counts[tag] -= 1
        return tag


def parse_blocks(html: str) -> list[Node]:
    """Parse a page into nodes in document order, decoding character references and collapsing whitespace."""
    parser, position = _BlockParser(), 0
    while position < len(html):
        markup = MARKUP_PATTERN.search(html, position)
        if text := html[position : markup and markup.start()]:
            parser.add_text(
                unescape(NUMERIC_REFERENCE_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
        if not markup:
            break
        position = markup.end()
        tag = (markup[2] or "").lower()
        if markup[1]:
            parser.end_tag(tag)
        elif tag and not (tag in HIDDEN_TAGS and markup[3].endswith("/")):
            parser.start_tag(tag, markup[3])
            if tag in RAW_TEXT_END_PATTERNS:
                position = RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    parser.end_run()
    return parser.nodes
