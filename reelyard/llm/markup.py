"""Parse possibly malformed HTML into a flat token sequence of block-level tags and the text blocks between them.

Each token hashes the tag or text together with its DOM path, so identical strings in different contexts differ.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from enum import IntEnum
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Void elements, inline elements, and block elements that structure text rather than page layout.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby
    s samp small span strike strong sub sup time tt u var""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_FLOW_TAGS = HEADING_TAGS | frozenset(
    "html body p pre blockquote ul ol li dl dt dd figure figcaption caption tbody thead tfoot tr th".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags and class, id or role keywords that mark an element as an aside (boilerplate outside the main content).
ASIDE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
ASIDE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies share sharing sidebar social sponsor sponsored subscribe widget""".split()
)
ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile("[0-9]{3,}")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S*")


class TokenKind(IntEnum):
    """The type of a token. `TEXT`, `HEADLINE` and `ASIDE` are text blocks."""

    NAMED_BOX = 0
    BARE_BOX = 1
    BOX_END = 2
    TAG = 3
    TEXT = 4
    HEADLINE = 5
    ASIDE = 6


@dataclass
class ParsedPage:
    """Parallel lists with one entry per token. `prose` counts the characters outside links and asides."""

    tokens: list[int] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    prose: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)

    def add(
        self, token: int, kind: TokenKind, prose_chars: int = 0, text: str = ""
    ) -> None:
        self.tokens.append(token)
        self.kinds.append(kind)
        self.prose.append(prose_chars)
        self.texts.append(text)


def read_page(html: str | None) -> ParsedPage:
    """Tokenise an HTML page, dropping comments, scripts and styles. Unclosed elements are closed with their parent."""
    parser = _PageParser()
    html = html or ""
    position = 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        if match["end"]:
            parser.end(match["tag"].lower())
        elif match["tag"]:
            parser.begin(match["tag"].lower(), match["attributes"])
    parser.text(html[position:])
    return parser.finish()


class _Element(NamedTuple):
    """An open element. `token` and `block_depth` refer to the nearest block, which may be the element itself."""

    tag: str = ""
    token: int = 0
    block_depth: int = 0
    kind: TokenKind | None = None
    aside_from: int | None = None
    in_article: bool = False
    in_link: bool = False
    muted: bool = False


class _PageParser:
    def __init__(self):
        self._page = ParsedPage()
        self._open = [_Element()]
        self._depths = defaultdict(list)
        self._pieces = []
        self._linked = 0
        self._asides = []

    def text(self, raw_text: str) -> None:
        if not self._open[-1].muted:
            self._pieces.append(unescape(raw_text))
            self._linked += (
                len(self._pieces[-1].strip()) if self._open[-1].in_link else 0
            )

    def begin(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        if (
            tag in VOID_TAGS
            or tag == "head"
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        name, is_aside = _classify_element(
            tag, attributes, self._open[-1].in_article or bool(self._depths["main"])
        )
        if tag in INLINE_TAGS:
            parent = self._open[-1]
            in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
            skip_text = parent.muted or is_aside
            element = parent._replace(
                tag=tag, kind=None, aside_from=None, in_link=in_link, muted=skip_text
            )
        else:
            element = self._begin_block(tag, name, is_aside)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def end(self, tag: str) -> None:
        depths = self._depths[tag]
        if depths and (
            tag not in INLINE_TAGS or depths[-1] > self._open[-1].block_depth
        ):
            self._close_from(depths[-1])
        elif tag in ("p", "br"):
            self._end_block()

    def finish(self) -> ParsedPage:
        self._close_from(1)
        self._end_block()
        page, last_end = self._page, 0
        prose_threshold = sum(page.prose) / 2
        for start, end in sorted(self._asides):
            # An aside containing the headline and most of the prose is really a page wrapper, so keep its content.
            if start >= last_end and not (
                TokenKind.HEADLINE in page.kinds[start:end]
                and sum(page.prose[start:end]) > prose_threshold
            ):
                page.kinds[start:end] = [
                    TokenKind.ASIDE if kind >= TokenKind.TEXT else kind
                    for kind in page.kinds[start:end]
                ]
                page.prose[start:end], last_end = [0] * (end - start), end
        return page

    def _begin_block(self, tag: str, name: str, is_aside: bool) -> _Element:
        self._end_block()
        while self._open[depth := self._open[-1].block_depth].tag in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close_from(depth)
        parent = self._open[-1]
        if (
            parent.in_article
            or tag in TEXT_FLOW_TAGS
            or (tag == "section" and not name)
        ):
            kind = TokenKind.TAG
        else:
            kind = TokenKind.NAMED_BOX if name else TokenKind.BARE_BOX
        token = _hash_token(f"<{tag} {name}", parent.token)
        aside_from = len(self._page.tokens) if is_aside else None
        self._page.add(token, kind)
        in_article = parent.in_article or tag == "article"
        return _Element(
            tag,
            token,
            len(self._open),
            kind,
            aside_from,
            in_article,
            parent.in_link,
            parent.muted,
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            if element.kind is not None:
                self._end_block()
                if element.kind != TokenKind.TAG:
                    self._page.add(_hash_token("/", element.token), TokenKind.BOX_END)
                if element.aside_from is not None:
                    self._asides.append((element.aside_from, len(self._page.tokens)))
            self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        link_chars = self._linked
        self._pieces, self._linked = [], 0
        if text:
            block = self._open[self._open[-1].block_depth]
            token = _hash_token(f">{text}", block.token)
            if (
                2 * link_chars > len(text)
                and block.tag != "p"
                and block.tag not in HEADING_TAGS
            ):
                self._page.add(token, TokenKind.ASIDE)
            else:
                kind = TokenKind.HEADLINE if block.tag == "h1" else TokenKind.TEXT
                self._page.add(token, kind, max(len(text) - link_chars, 0), text)


def _classify_element(tag: str, attributes: str, in_content: bool) -> tuple[str, bool]:
    """Return an element's name, derived from its first class and its id, and whether it is an aside."""
    name, words, is_hidden = "", set(), False
    if attributes and tag not in ("html", "body"):
        attr_values = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        # Ignore heading ids: they mirror the heading text, which could match an aside keyword by accident.
        keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
        names = _STATE_CLASS.sub(
            "", " ".join(attr_values.get(key, "") for key in keys)
        ).split()
        name = _SERIAL_NUMBER.sub(
            "",
            " ".join([*names[:1], attr_values.get("id", "") if tag == "div" else ""]),
        ).strip()
        words = {word.lower() for word in _WORD.findall(" ".join(names))}
        is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
            "style", ""
        ).replace(" ", "")
    is_page_header = (
        (tag == "header" or "header" in words)
        and not in_content
        and not words & ARTICLE_WORDS
    )
    return name, is_hidden or is_page_header or tag in ASIDE_TAGS or bool(
        words & ASIDE_WORDS
    )


def _hash_token(content: str, parent_hash: int) -> int:
    return xxh3_64_intdigest(content.encode(), parent_hash) >> 2
