"""Parse the visible block structure of an HTML page into a flat list of nodes in document order."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Groups of HTML elements, ARIA roles, and class or id keywords that commonly indicate boilerplate.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template title video".split()
)
_NEVER_SKIPPED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_INLINE_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement hidden promo sponsor sponsored".split()
)
_BOILERPLATE_NAMES = _INLINE_BOILERPLATE_NAMES - {"hidden"} | frozenset(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header masthead menu nav navbar "
    "navigation newsletter notice popup related replies reply share sidebar social subscribe widget".split()
)
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Matches text, a comment or declaration, a raw text element, or a tag. Unterminated tokens extend to the end of the
# page, so that no input is scanned twice.
_TOKEN = re.compile(
    r"""(?P<text>(?:[^<]++|<(?![a-z!?/]))++)
    | <!--.*?(?:-->|\Z) | <(?:[!?]|/(?![a-z]))[^>]*+>?
    | <(?P<raw>script|style|textarea)(?![^\s>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
    | <(?P<closing>/?)(?P<tag>[^\s/>]++)(?P<attrs>(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)|[^>=]++|=)*+)>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
# Python rejects integer strings with thousands of digits. Eight are enough to detect an out-of-range code point.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(HEADINGS, HEADINGS)


@dataclass
class Node:
    """A block element or a run of `text`. Counts cover its subtree, which spans from the node to `end` (exclusive).

    `names` holds its CSS classes, and `marks` holds its boilerplate markers.
    """

    tag: str
    parent: int
    names: str = ""
    marks: frozenset[str] = frozenset()
    text: str = ""
    end: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0


class Page(NamedTuple):
    """A parsed page's `title` and `nodes`. The first node is the body."""

    title: str
    nodes: list[Node]


def parse_page(html: str) -> Page:
    """Parse a page into blocks, flattening inline markup to text and tolerating malformed nesting."""
    builder = _BlockBuilder()
    for text, _, closing, tag, raw_attrs in (
        token.groups() for token in _TOKEN.finditer(html)
    ):
        if text:
            builder.add_text(
                unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
                if "&" in text
                else text
            )
        elif closing:
            builder.end_tag(tag.lower())
        elif tag:
            attrs = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(raw_attrs)
            }
            builder.start_tag(tag.lower(), attrs)
            if raw_attrs.endswith("/") and tag.lower() != "a":
                builder.end_tag(tag.lower())
    builder.close()
    return Page(" ".join("".join(builder.title).split()), builder.nodes)


class _BlockBuilder:
    def __init__(self) -> None:
        self.title: list[str] = []
        self.nodes = [Node("body", -1)]
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._run_links = self._run_link_chars = 0
        self._in_link = False
        # The tag whose content is being skipped, and counts of the open tags in that subtree.
        self._skipping = ""
        self._skipped_tags: Counter[str] = Counter()

    def start_tag(self, tag: str, attrs: dict[str, str]) -> None:
        if self._skipping:
            self._skipped_tags[tag] += 1
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, attrs)
        elif tag in ("br", "hr"):
            self._end_run()
        elif (
            tag in _INVISIBLE_TAGS
            or attrs
            and tag not in _NEVER_SKIPPED_TAGS
            and _extract_markers(attrs) & _INLINE_BOILERPLATE_NAMES
        ):
            self._skipping, self._skipped_tags = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in attrs
            self._run_links += self._in_link

    def end_tag(self, tag: str) -> None:
        if self._skipping and self._skipped_tags[tag]:
            self._skipped_tags[tag] -= 1
            self._skipping = (
                self._skipping if self._skipped_tags[self._skipping] else ""
            )
        elif self._open_tags[tag]:
            self._skipping = ""
            while self._end_block() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self._end_run()

    def add_text(self, text: str) -> None:
        if self._skipping == "title":
            self.title.append(text)
        elif not self._skipping:
            self._run.append(text)
            self._run_link_chars += len(text) if self._in_link else 0

    def close(self) -> None:
        while self._open:
            self._end_block()

    def _start_block(self, tag: str, attrs: dict[str, str]) -> None:
        self._end_run()
        while (
            innermost := self.nodes[self._open[-1]].tag
        ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
            self._end_block()
        markers = _BOILERPLATE_TAGS & {tag} | _extract_markers(attrs)
        self.nodes.append(Node(tag, self._open[-1], attrs.get("class", ""), markers))
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def _end_block(self) -> str:
        self._end_run()
        self._in_link = False
        node = self.nodes[self._open.pop()]
        self._open_tags[node.tag] -= 1
        self._finish(node)
        return node.tag

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            node = Node(
                TEXT,
                self._open[-1],
                text=text,
                chars=len(text),
                tags=self._run_links,
                links=self._run_links,
            )
            node.link_chars = min(self._run_link_chars, node.chars)
            self.nodes.append(node)
            self._finish(node)
        self._run, self._run_links, self._run_link_chars = [], 0, 0

    def _finish(self, node: Node) -> None:
        node.end = len(self.nodes)
        if node.parent >= 0:
            parent = self.nodes[node.parent]
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + (node.tag != TEXT)
            parent.links += node.links


def _extract_markers(attrs: dict[str, str]) -> frozenset[str]:
    if attrs.keys() <= {"href"}:
        return frozenset()
    parts = _NAME_PART.findall(f"{attrs.get('class')} {attrs.get('id')}")
    markers = _BOILERPLATE_NAMES & {part.lower().rstrip("0123456789") for part in parts}
    markers |= _BOILERPLATE_ROLES & {attrs.get("role")}
    return (
        markers | {"hidden"}
        if "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style", ""))
        else markers
    )
