"""Parse an HTML page into text blocks and the roles of the elements that contain them."""

import html
import re
from dataclasses import dataclass
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Elements nested deeper than this share the role of their ancestor at this depth.
MAX_DEPTH = 100

# Tags used for prose, followed by all other tags that start a new block.
PROSE_TAGS = frozenset("""
    p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption
    table caption thead tbody tfoot tr th td
    """.split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BLOCK_TAGS = PROSE_TAGS.union(
    _BOILERPLATE_TAGS,
    "div section article main address center details summary fieldset".split(),
)
# Void elements and elements that wrap the whole page.
_NEVER_HIDDEN_TAGS = frozenset(
    "area base col embed img input link meta source track wbr html body".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in classes, ids and ARIA roles that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer
    contentinfo sidebar complementary related share social newsletter subscribe cookie cookies
    consent notice popup modal ad ads advert advertisement sponsor sponsored promo comment comments
    reply replies discussion topbar toolbar gdpr disclaimer copyright advertising
    """.split())

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|noscript|template|textarea|select|button|iframe|svg)(?=[\s>])"
    r"(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))"
    r"|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])[0-9]+\b|[0-9]{4,}\b")
_NAME_WORD = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*|[a-z0-9]+")


@dataclass(eq=False)
class Role:
    """All elements of a page that have the same path of tags, classes and ids from the root.

    ``token`` is a hash of the path and the host, ``first`` is the source offset of the first such
    element, and ``count`` is the number of elements. ``is_furniture`` indicates whether the markup
    identifies them as boilerplate, such as a menu or advert.
    """

    token: int
    parent: "Role | None"
    tag: str
    names: str = ""
    is_furniture: bool = False
    first: int = -1
    count: int = 0

    def lineage(self) -> list["Role"]:
        """Return this role and its ancestors, innermost first."""
        roles = [self]
        while roles[-1].parent:
            roles.append(roles[-1].parent)
        return roles


class Block(NamedTuple):
    """Text between two block boundaries. ``token`` is a hash of the text and its role."""

    token: int
    role: Role
    first: int
    text: str
    unlinked_chars: int


class Page:
    """A page parsed into ``roles`` (root first) and ``blocks``. Tolerates malformed HTML."""

    def __init__(self, host: str, source: str):
        root = Role(_hash_token(0, host), None, "html", count=1)
        self.roles, self.blocks = [root], []
        self._open, self._children = [root], {}
        self._parts = []
        self._unlinked = 0
        self._in_link = False
        self._muted_by = []
        position = 0
        for match in _MARKUP.finditer(source):
            if match.start() > position:
                self._add_text(source[position : match.start()])
            position = match.end()
            if match[3]:
                self._add_tag(match[3].lower(), bool(match[2]), match[4], match.start())
        self._add_text(source[position:])
        self._end_block(len(source))

    def _add_text(self, escaped_text: str) -> None:
        if not self._muted_by:
            self._parts.append(html.unescape(escaped_text))
            self._unlinked += 0 if self._in_link else len(self._parts[-1].strip())

    def _end_block(self, position: int) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            role = self._open[-1]
            unlinked_chars = min(self._unlinked, len(text))
            self.blocks.append(
                Block(
                    _hash_token(role.token, text),
                    role,
                    position - 1,
                    text,
                    unlinked_chars,
                )
            )
        self._parts, self._unlinked = [], 0

    def _add_tag(
        self, tag: str, is_end_tag: bool, attributes: str, position: int
    ) -> None:
        if tag in ("br", "hr"):
            self._end_block(position)
        elif tag not in _BLOCK_TAGS:
            self._add_inline(tag, is_end_tag, attributes)
        else:
            self._end_block(position)
            self._muted_by = []
            if is_end_tag:
                self._close(tag)
            else:
                self._start(tag, attributes, position)

    def _add_inline(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag
        if is_end_tag:
            if tag in self._muted_by[-1:]:
                self._muted_by.pop()
        elif self._muted_by:
            self._muted_by += [tag] * (tag == self._muted_by[-1])
        elif tag not in _NEVER_HIDDEN_TAGS and _classify_element(tag, attributes)[1]:
            self._muted_by = [tag]

    def _start(self, tag: str, attributes: str, position: int) -> None:
        while self._open[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._open.pop()
        if len(self._open) < MAX_DEPTH:
            parent, (names, is_boilerplate) = self._open[-1], _classify_element(
                tag, attributes
            )
            if not (role := self._children.get((parent, tag, names))):
                token = _hash_token(parent.token, f"\n{tag} {names}")
                role = Role(token, parent, tag, names, is_boilerplate, position)
                self._children[parent, tag, names] = role
                self.roles.append(role)
            role.count += 1
            self._open.append(role)
        if tag in ("main", "h1"):
            self._clear_wrappers()

    def _clear_wrappers(self) -> None:
        """Clear the boilerplate flag on wrappers of the main content or an article with a headline.

        This overrides any classification based on their names.
        """
        wraps_content = False
        for role in reversed(self._open):
            wraps_content |= role.tag in ("main", "article")
            role.is_furniture &= not wraps_content and role.tag != "form"

    def _close(self, tag: str) -> None:
        self._in_link = False
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return the classes, id and ARIA role with serial numbers removed, and a boilerplate flag."""
    if not attributes:
        return "", tag in _BOILERPLATE_TAGS
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = _SERIAL_NUMBER.sub(
        "", " ".join(values[key] for key in ("class", "id", "role") if key in values)
    )
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
        return f"{names} [hidden]", True
    has_boilerplate_name = not _BOILERPLATE_NAMES.isdisjoint(_NAME_WORD.findall(names))
    return names, tag in _BOILERPLATE_TAGS or has_boilerplate_name


def _hash_token(seed: int, text: str) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1
