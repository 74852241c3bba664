"""Tokenization of HTML into a tree of block-level elements and plain text nodes."""

import html
import re
import zlib

from tidemark.llm.wrappers import TEXT_LABEL, Term

# Label prefix for elements whose markup identifies them as boilerplate.
BOILERPLATE_MARKER = "!"

# Block-level HTML elements: those that are boilerplate by definition, and those that may hold article text.
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav search template".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | frozenset(
    "address article blockquote caption center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li main "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Inline elements whose content is not prose.
_CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())
# Open elements that each start tag implicitly closes. Any block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "tbody": {"thead", "tbody", "tr", "td", "th"},
}
# Class, id and role keywords that indicate boilerplate, and modifiers that only describe layout (as in "has-sidebar").
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe toolbar topbar".split()
)
_LAYOUT_WORDS = frozenset(("has", "no", "with", "without"))

_MAX_DEPTH = 64
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


def tokenize_page(markup: str) -> tuple[Term, int]:
    """Return a page's token tree and a digest of its non-boilerplate text, used to detect duplicate pages.

    Scripts, styles, comments and inline tags are stripped. Character references are decoded and whitespace is
    collapsed. Missing end tags are inferred and unmatched ones ignored; nesting beyond 64 levels is flattened.
    """
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split(markup)
    parser.add_text(parts[0])
    for is_end_tag, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_text()
    return parser.close_from(0), parser.digest


class _PageParser:
    """Tracks the stack of open elements and buffers the text seen since the last block-level tag."""

    def __init__(self) -> None:
        self.open = [Term("page")]
        self.tags = ["page"]
        self.pieces = []
        self.digest = self.link_chars = self.too_deep = 0
        self.in_link, self.muted_by = False, None

    def add_text(self, raw_text: str) -> None:
        if not self.muted_by:
            self.pieces.append(html.unescape(raw_text))
            self.link_chars += len(self.pieces[-1].strip()) if self.in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_text()
            while self.tags[-1] == "p" or self.tags[-1] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.close_from(-1)
            if len(self.open) >= _MAX_DEPTH:
                self.too_deep += tag != "p"
                return
            if tag == "main":
                # Ancestors of the main content, such as a form around the whole page, are not boilerplate.
                for ancestor in self.open:
                    ancestor.label = ancestor.label.removeprefix(BOILERPLATE_MARKER)
            element = Term(_element_label(tag, attributes, "article" in self.tags))
            self.open[-1].children.append(element)
            self.open.append(element)
            self.tags.append(tag)
        elif tag in ("br", "hr"):
            self.end_text()
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        elif (
            not self.muted_by
            and not attributes.endswith("/")
            and tag not in ("html", "body")
        ):
            if (
                tag in _CONTROL_TAGS
                or tag in ("span", "ins")
                and _element_label(tag, attributes, True)[0] == BOILERPLATE_MARKER
            ):
                self.muted_by = tag

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_text()
            self.in_link = False
            if self.too_deep:
                self.too_deep -= tag != "p"
            elif tag in self.tags:
                self.close_from(-1 - self.tags[::-1].index(tag))
        elif tag == "a":
            self.in_link = False
        elif tag == self.muted_by:
            self.muted_by = None

    def end_text(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            digest = zlib.crc32(text.encode())
            self.open[-1].children.append(
                Term(
                    TEXT_LABEL,
                    digest,
                    len(text),
                    min(self.link_chars, len(text)),
                    text=text,
                )
            )
            if not any(element.label[0] == BOILERPLATE_MARKER for element in self.open):
                self.digest = hash((self.digest, digest))
        self.pieces, self.link_chars, self.muted_by = [], 0, None

    def close_from(self, depth: int) -> Term:
        elements_to_close = self.open[depth:]
        for element in reversed(elements_to_close):
            element.chars = sum(child.chars for child in element.children)
            element.digest = hash(tuple(child.digest for child in element.children))
        del self.open[depth:], self.tags[depth:]
        return elements_to_close[0]


def _element_label(tag: str, attributes: str, in_article: bool) -> str:
    """Build a label from the tag and its first class, id or role, with digits removed and boilerplate marked.

    A header inside an article holds the headline, so it is not treated as boilerplate.
    """
    is_boilerplate, name = (
        tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article),
        "",
    )
    if attributes:
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        names = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
        for words in (
            {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
            for name in names
        ):
            is_boilerplate |= (
                bool(words & _BOILERPLATE_WORDS) and not words & _LAYOUT_WORDS
            )
            is_boilerplate |= (
                "header" in words
                and words <= {"header", "site", "page"}
                and not in_article
            )
        is_boilerplate |= "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        name = re.sub(r"\d+", "", names[0])[:40] if names else ""
    return BOILERPLATE_MARKER * (is_boilerplate and tag != "main") + (
        f"{tag}.{name}" if name else tag
    )
