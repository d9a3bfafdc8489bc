"""Parse HTML into lines of visible text, one per block, annotated with markup metadata."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from zlib import crc32

# HTML tags, grouped by their role in text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe label noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header "
    "masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
# Keywords that indicate the article or its wrapper. They make a boilerplate keyword on the same element ambiguous.
CONTENT_WORDS = frozenset(
    "article container content entry layout main page post story wrap wrapper".split()
)
# Boilerplate keywords that are also common in section titles, and widget keywords that confirm them as boilerplate.
TOPIC_WORDS = frozenset(
    "alert consent copyright menu notice recommended related search share sharing social".split()
)
WIDGET_WORDS = frozenset(
    "area articles bar box buttons content form links list posts section stories".split()
)
# Classes with these prefixes describe a layout or topic rather than the element, e.g. "has-sidebar", "tag-social".
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Generated class names, such as "x4ad9", only match keywords by accident.
_GENERATED_CLASS = re.compile(r"(?<![^\W_])[^\W_]*\d[a-zA-Z][^\W_]*")
_UNFINISHED_MARKUP = re.compile(r"<[a-zA-Z/!?]")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, repr=False)
class Element:
    """A block element. ``slot`` is a hash of its tag and class path, shared by pages with the same template."""

    tag: str
    parent: "Element | None"
    slot: int
    is_furniture: bool = False
    is_doubtful: bool = False
    is_article: bool = False
    is_main: bool = False
    is_named: bool = False


@dataclass(eq=False)
class Line:
    """A line of visible text.

    ``prose`` counts the characters outside links and inline boilerplate, or is 0 if those make up most of the line.
    """

    text: str
    element: Element
    prose: int


@dataclass
class Page:
    """A parsed page. ``elements`` are in document order, so a parent precedes its children."""

    title: str = ""
    elements: list[Element] = field(default_factory=list)
    lines: list[Line] = field(default_factory=list)


def parse_page(html: str) -> Page:
    parser = _LineParser()
    # Browsers treat marked sections as comments, whereas Python's parser may reject them.
    parser.feed(html.replace("<![", "<!-["))
    # A truncated page may leave an incomplete tag or comment in the buffer, which must not be flushed as text.
    if not _UNFINISHED_MARKUP.match(parser.rawdata):
        parser.close()
    parser.end_line()
    return parser.page


def _extract_name_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Extract keywords from an element's id, class and role.

    Heading ids are ignored and section ids are filtered, since they may just repeat the title.
    """

    def tokenize_attribute(name: str) -> set[str]:
        if name not in attributes:
            return set()
        cleaned = _GENERATED_CLASS.sub("", _DESCRIPTIVE_CLASS.sub("", attributes[name]))
        return set(map(str.lower, _NAME_WORD.findall(cleaned)))

    id_words = set() if tag in HEADING_TAGS else tokenize_attribute("id")
    if tag == "section" and id_words - BOILERPLATE_WORDS - WIDGET_WORDS:
        id_words -= TOPIC_WORDS
    return id_words | tokenize_attribute("class") | tokenize_attribute("role")


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = _HIDING_STYLE.search(attributes.get("style", "")) is not None
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page(elements=[Element("", None, 0)])
        # Stack of open tags, as (tag, block containing its text, is_invisible, is_prose).
        self._open = [("", self.page.elements[0], False, True)]
        self._open_counts: Counter[str] = Counter()
        self._parts: list[str] = []
        self._prose = self._other = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS and not self._inside_unseen_element():
            self.end_line()
            while (
                block_tag := self._open[-1][1].tag
            ) == "p" or block_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block_tag)
        elif tag == "a":
            self.handle_endtag(tag)
        elif tag == "br":
            self._break()
        if tag in VOID_TAGS:
            return

        _, block, is_invisible, is_prose = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        words = _extract_name_words(tag, attributes) if attributes else set()
        has_boilerplate_word = tag != "a" and not BOILERPLATE_WORDS.isdisjoint(words)
        if tag in BLOCK_TAGS:
            classes = attributes.get("class", "")
            block = Element(
                tag,
                block,
                slot=crc32(f"{tag}.{classes}".encode(), block.slot),
                is_furniture=tag in BOILERPLATE_TAGS
                or (has_boilerplate_word and tag not in ("html", "body")),
                is_doubtful=tag == "article"
                or (
                    tag not in BOILERPLATE_TAGS and not CONTENT_WORDS.isdisjoint(words)
                ),
                is_article=tag == "article"
                or attributes.get("itemprop") == "articleBody",
                is_main=tag == "main" or attributes.get("role") == "main",
                is_named=bool(classes) or tag == "div",
            )
            self.page.elements.append(block)
        elif has_boilerplate_word or (tag == "a" and "href" in attributes):
            is_prose = False
        is_hidden = (
            bool(attributes) and tag not in ("html", "body") and _is_hidden(attributes)
        )
        is_inline_advert = tag not in BLOCK_TAGS and not ADVERT_WORDS.isdisjoint(words)
        is_invisible = (
            is_invisible or is_hidden or is_inline_advert or tag in NON_TEXT_TAGS
        )
        self._open.append((tag, block, is_invisible, is_prose))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag):
        if tag in HEADING_TAGS and self._open[-1][1].tag in HEADING_TAGS:
            tag = self._open[-1][1].tag
        if not self._open_counts[tag]:
            return
        while True:
            closed_tag, _, is_invisible, _ = self._open[-1]
            if closed_tag in BLOCK_TAGS and not is_invisible:
                self.end_line()
            self._open.pop()
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data):
        tag, _, is_invisible, is_prose = self._open[-1]
        if tag == "title":
            self.page.title = self.page.title or data
        elif not is_invisible:
            self._parts.append(data)
            num_chars = len(data.strip())
            self._after_break &= not num_chars
            self._prose += num_chars * is_prose
            self._other += num_chars * (not is_prose)

    def end_line(self) -> None:
        if self._prose or self._other:
            text = " ".join("".join(self._parts).split())
            self.page.lines.append(
                Line(
                    text,
                    self._open[-1][1],
                    self._prose if self._prose >= self._other else 0,
                )
            )
        self._parts, self._prose, self._other, self._after_break = [], 0, 0, False

    def _break(self) -> None:
        """Treat a single <br> as whitespace, and start a new line on a second consecutive one."""
        if self._after_break:
            self.end_line()
        self._parts.append(" ")
        self._after_break = True

    def _inside_unseen_element(self) -> bool:
        return self._open[-1][2] and any(
            self._open_counts[tag] for tag in NON_TEXT_TAGS
        )
