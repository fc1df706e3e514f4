"""Tokenize possibly malformed HTML into a balanced stream of block tags and texts in linear time.

Inline elements are merged into the surrounding text. Content a browser would not render is dropped.
"""

import html
import re
from dataclasses import dataclass, field
from functools import lru_cache

TEXT, END = "#", "/"
# Label suffix for an element whose tag, role or name identifies it as boilerplate.
BOILERPLATE_MARKER = "!"
# Deeper elements only produce line breaks. This bounds recursion depth without losing any text.
MAX_DEPTH = 60

# Element categories from the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre "
    "section summary table td th tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAG_PATTERN = "iframe|noscript|script|style|textarea|title"
_GENERIC_CONTAINER_TAGS = frozenset({"div", "section", "td"})
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ROOT_TAGS = frozenset({"html", "body"})
_ARTICLE_START_TAGS = frozenset({"article", "main", "h1"})
_CODE_TAGS = frozenset({"code", "pre"})
# Only these tags can be a page header. On others, "header" means a heading or a table header row.
_HEADER_CANDIDATE_TAGS = frozenset("center div p section table ul".split())
# Maps a start tag to the open siblings it implicitly closes and the parents that limit that scope.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Keywords in a class, id or role that indicate boilerplate, such as menus, notices, ads or comments.
_BOILERPLATE_NAME_RE = re.compile(
    r"(?<![a-z])(?:main|page|site|top)?"
    r"(?:ads?|adsbygoogle|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent"
    r"|contentinfo|cookies?|discussion|disqus|footer|header|masthead|menu|modal|nav|navigation"
    r"|newsletter|notice|pagination|popup|promo|related|replies|share|side-?bar|social|sponsor\w*"
    r"|subscribe|widget)"
    r"(?:area|bar|box|links|list|slot|unit|wrap)?(?![a-z])"
)
# Names like ``has-sidebar`` or ``tag-social`` describe a nearby element or a topic, not this element.
_MODIFIER_NAME_RE = re.compile(
    r"(?<![a-z])(?:has|no|with|without)[-_]\S*|(?<!\S)(?:above|below|category|tag)[-_][a-z]*"
)
_CAMEL_CASE_BOUNDARY_RE = re.compile("(?<=[a-z])(?=[A-Z])")
_MARKUP_RE = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({_RAW_TEXT_TAG_PATTERN})(?=[\s/>])(?!/>|[^>]*+(?<=["'\s]/))
              .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
            | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
            | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_RELEVANT_ATTRIBUTE_RE = re.compile("class|id|role|hidden|none", re.IGNORECASE)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# A numeric character reference longer than any valid code point, which Python may refuse to parse.
_LONG_CHAR_REF_RE = re.compile(r"&#0*+(\d{0,8}+)\d*+(?<=\d{9})")
# Digits in names like ``post-7`` vary between pages, but those in classes like ``col2`` are stable.
_INVALID_LABEL_CHAR_RE = re.compile("[^a-z_-]")
_NUMBERED_CLASS_RE = re.compile("[a-z]+[0-9]{1,2}")
_MAX_LABEL_LENGTH = 40
_NAME_CACHE_SIZE = 4_096


@dataclass
class TokenizedPage:
    """``tokens`` holds element labels, `END` and `TEXT`. The other lists have one item per `TEXT`."""

    tokens: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)


def tokenize(source: str | None) -> TokenizedPage:
    """Tokenize a page into blocks, decoding character references and collapsing whitespace."""
    parser = _PageParser()
    parts = _MARKUP_RE.split((source or "").removeprefix("\ufeff"))
    parser.text(parts[0])
    for is_end_tag, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    return parser.finish()


def get_tag(label: str) -> str:
    """Return the tag name from a label such as ``div.sidebar!``."""
    return label.removesuffix(BOILERPLATE_MARKER).partition(".")[0]


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return an element's label name, whether it is boilerplate, and whether it is hidden."""
    if tag in _ROOT_TAGS or not _RELEVANT_ATTRIBUTE_RE.search(attributes):
        return "", False, False
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_RE.search(attrs.get("style", "").lower())
    )
    return (
        *_parse_element_names(
            tag, *(attrs.get(key, "") for key in ("role", "class", "id"))
        ),
        is_hidden,
    )


@lru_cache(_NAME_CACHE_SIZE)
def _parse_element_names(
    tag: str, role: str, classes: str, own_id: str
) -> tuple[str, bool]:
    """Return the first name without page-specific parts, and whether any name marks boilerplate."""
    # A heading's id is usually a slug of its text, such as ``related-work``.
    if tag in HEADING_TAGS and not _BOILERPLATE_NAME_RE.fullmatch(own_id.lower()):
        own_id = ""
    names = f"{role} {classes} {own_id}"
    label_name = "".join(names.lower().split()[:1])
    if not (classes and _NUMBERED_CLASS_RE.fullmatch(label_name)):
        label_name = _INVALID_LABEL_CHAR_RE.sub("", label_name)
    normalized_names = _MODIFIER_NAME_RE.sub(
        "", _CAMEL_CASE_BOUNDARY_RE.sub("-", names).lower()
    )
    if tag not in _HEADER_CANDIDATE_TAGS:
        normalized_names = normalized_names.replace("header", "")
    return label_name[:_MAX_LABEL_LENGTH], bool(
        _BOILERPLATE_NAME_RE.search(normalized_names)
    )


class _PageParser:
    """Collect a page's tokens and texts, repairing common tag nesting errors as browsers do."""

    def __init__(self):
        self._page = TokenizedPage()
        self._open: list[tuple[str, bool]] = []
        self._places: dict[str, list[int]] = {}
        self._depth = 0
        self._hidden_from: int | None = None
        self._hidden_by_name = False
        self._line: list[str] = []
        self._lines: list[str] = []
        self._link_chars = 0

    def text(self, text: str) -> None:
        if self._hidden_from is None:
            if "&" in text:
                text = html.unescape(_LONG_CHAR_REF_RE.sub(r"&#0\1", text))
            self._line.append(text)
            if self._places.get("a"):
                self._link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or tag == "a":
            self._end_implied(tag)
        elif tag in _VOID_TAGS or attributes.endswith("/"):
            if tag in ("br", "hr"):
                self._break_line()
            return
        # An unclosed inline ad must not hide the article that follows it.
        if self._hidden_by_name and tag in _ARTICLE_START_TAGS:
            self._hidden_from = None
        name, is_boilerplate, is_hidden = _classify_element(tag, attributes)
        if self._hidden_from is None and is_block:
            self._end_text()
        # Syntax highlighters use class names such as "comment", so ignore names inside code.
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or is_boilerplate
            and self._innermost(_CODE_TAGS) < 0
        )
        should_emit = (
            is_block
            and self._depth < MAX_DEPTH
            and self._hidden_from is None
            and not is_hidden
        )
        if should_emit:
            self._emit(
                (f"{tag}.{name}" if name else tag) + BOILERPLATE_MARKER * is_boilerplate
            )
            self._depth += 1
        elif self._hidden_from is None and (
            is_hidden or is_boilerplate or tag in _NON_TEXT_TAGS
        ):
            self._hidden_from = len(self._open)
            self._hidden_by_name = not (is_hidden or tag in _NON_TEXT_TAGS)
        self._places.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, should_emit))

    def end(self, tag: str) -> None:
        stack_indices = self._places.get(tag)
        if not stack_indices:
            if tag in ("p", "br"):
                self._break_line()
        elif (
            tag in _BLOCK_TAGS
            or tag == "a"
            or stack_indices[-1] in (len(self._open) - 1, self._hidden_from)
        ):
            self._close_from(stack_indices[-1])

    def finish(self) -> TokenizedPage:
        self._close_from(0)
        self._end_text()
        return self._page

    def _emit(self, token: str) -> None:
        """Append a token. Unnamed containers are labeled by their first child to tell them apart."""
        tokens = self._page.tokens
        if tokens and tokens[-1] in _GENERIC_CONTAINER_TAGS:
            tokens[-1] += f".:{get_tag(token)}"
        tokens.append(token)

    def _innermost(self, tags) -> int:
        return max(
            (self._places[tag][-1] for tag in tags if self._places.get(tag)), default=-1
        )

    def _end_implied(self, tag: str) -> None:
        if stack_indices := self._places.get("a" if tag == "a" else "p"):
            self._close_from(max(stack_indices[-1], self._shielded()))
        if tag in _IMPLIED_END_TAGS:
            sibling_index, parent_index = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if sibling_index > parent_index:
                self._close_from(max(sibling_index, self._shielded()))

    def _shielded(self) -> int:
        """Count the open elements that tags inside a template or similar cannot implicitly close."""
        return 0 if self._hidden_from is None else self._innermost(_NON_TEXT_TAGS) + 1

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            tag, was_emitted = self._open.pop()
            self._places[tag].pop()
            if self._hidden_from is None and tag in _BLOCK_TAGS:
                self._end_text()
            if was_emitted:
                self._page.tokens.append(END)
                self._depth -= 1
            if self._hidden_from == len(self._open):
                self._hidden_from = None

    def _break_line(self) -> None:
        if self._line and self._hidden_from is None:
            if line := " ".join("".join(self._line).split()):
                self._lines.append(line)
            self._line.clear()

    def _end_text(self) -> None:
        self._break_line()
        if self._lines:
            self._emit(TEXT)
            self._page.texts.append("\n".join(self._lines))
            self._page.link_chars.append(self._link_chars)
            self._lines.clear()
            self._link_chars = 0
