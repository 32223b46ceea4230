"""Parse an HTML page into text blocks and hashes of the element subtrees that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh3_64_intdigest

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, roles and class-name keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog footer header masthead menu menubar modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies search share sidebar social sponsor sponsored "
    "subscribe".split()
)
# Modifier classes describe an element's content or context rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Inside an article, shorter subtrees are headings and table cells that are expected to repeat.
_LEAST_ARTICLE_SUBTREE_CHARS = 30

OUTLINE_SCHEMA = """
    blocks array<string>, content array<int>, content_hash long,
    subtrees array<struct<hash: long, first: int, last: int, in_article: boolean>>
"""


def outline(html: str) -> dict:
    """Parse a page into a record matching :data:`OUTLINE_SCHEMA`, tolerating malformed markup.

    ``content`` holds the indices of blocks not excluded by markup alone, and ``content_hash`` is a
    hash of those blocks. A subtree's hash covers its tags and text, but not attributes.
    """
    parser = _OutlineParser()
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    content_indices = parser.content()
    return {
        "blocks": parser.blocks,
        "content": content_indices,
        "content_hash": _hash(*(parser.blocks[index] for index in content_indices)),
        "subtrees": parser.subtrees,
    }


def _hash(*parts: object) -> int:
    return xxh3_64_intdigest("\0".join(map(str, parts)).encode()) >> 1


@dataclass(slots=True)
class _Element:
    tag: str
    role: str | None
    first_block: int
    children: list[int] = field(default_factory=list)
    has_title: bool = False


class _OutlineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[str] = []
        self.subtrees: list[tuple[int, int, int, bool]] = []
        self._open: list[tuple[str, bool]] = []
        self._elements = [_Element("", None, 0)]
        self._depth: Counter = Counter()
        self._unseen = self._in_article = self._linked_chars = 0
        self._pending: list[str] = []
        self._chars_before = [0]
        self._link_blocks: set[int] = set()
        self._regions: list[tuple[_Element, range]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._unseen:
            while (
                parent := self._elements[-1].tag
            ) == "p" or parent in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(parent)
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        self._unseen += tag in _NON_TEXT_TAGS
        role = None if self._unseen else self._role(tag, dict(attrs))
        is_element = bool(role) or tag in _BLOCK_TAGS and not self._unseen
        if is_element:
            self._end_block()
            has_title = tag == "h1" or role == "main"
            self._elements.append(
                _Element(tag, role, len(self.blocks), has_title=has_title)
            )
            self._in_article += role in ("article", "main")
        self._open.append((tag, is_element))
        self._depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._depth[tag] and (tag in _BLOCK_TAGS or tag == "br"):
            self.handle_data(" ")
        target_depth = self._depth[tag] - 1
        while self._depth[tag] > target_depth >= 0:
            self._close_innermost()

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pending.append(data)
            self._linked_chars += len(data.strip()) if self._depth["a"] else 0

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()
        self._end_block()

    def content(self) -> list[int]:
        """Return non-boilerplate block indices: articles, else main, else all non-link blocks."""
        blocks_by_role: dict[str, set[int]] = {
            "furniture": set(),
            "article": set(),
            "main": set(),
        }
        for element, blocks in self._regions:
            wraps_page = (
                element.has_title and 2 * self._chars(blocks) > self._chars_before[-1]
            )
            is_mislabelled = wraps_page and element.tag not in _BOILERPLATE_TAGS - {
                "form"
            }
            if element.role != "furniture" or not is_mislabelled:
                blocks_by_role[element.role].update(blocks)
        candidate_blocks = set(range(len(self.blocks))) - blocks_by_role["furniture"]
        for role in ("article", "main"):
            if blocks_by_role[role] & candidate_blocks:
                return sorted(blocks_by_role[role] & candidate_blocks)
        return sorted(candidate_blocks - self._link_blocks)

    def _role(self, tag: str, attributes: dict[str, str | None]) -> str | None:
        if tag in ("html", "body"):
            return None
        if "main" in (tag, attributes.get("role")):
            return "main"
        boilerplate_markers = {tag} & _BOILERPLATE_TAGS
        if attributes and not (
            tag in _HEADING_TAGS or self._depth["pre"] or self._depth["code"]
        ):
            names = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            words = _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
            boilerplate_markers |= _BOILERPLATE_WORDS.intersection(
                map(str.lower, words)
            )
        if self._in_article:
            boilerplate_markers.discard("header")
        style = (attributes.get("style") or "").replace(" ", "")
        if boilerplate_markers or "hidden" in attributes or "display:none" in style:
            return "furniture"
        return "article" if "article" in (tag, attributes.get("role")) else None

    def _chars(self, blocks: range) -> int:
        return self._chars_before[blocks.stop] - self._chars_before[blocks.start]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            if self._linked_chars >= 0.7 * len(text):
                self._link_blocks.add(len(self.blocks))
            self.blocks.append(text)
            self._chars_before.append(self._chars_before[-1] + len(text))
            self._add_subtree(_hash(self._elements[-1].tag, text), len(self.blocks) - 1)
        self._pending, self._linked_chars = [], 0

    def _close_innermost(self) -> None:
        tag, is_element = self._open.pop()
        self._depth[tag] -= 1
        self._unseen -= tag in _NON_TEXT_TAGS
        if not is_element:
            return
        self._end_block()
        element = self._elements.pop()
        self._elements[-1].has_title |= element.has_title
        if len(element.children) > 1:
            self._add_subtree(_hash(tag, *element.children), element.first_block)
        else:
            self._elements[-1].children += element.children
        if element.role:
            self._regions.append(
                (element, range(element.first_block, len(self.blocks)))
            )
            self._in_article -= element.role in ("article", "main")

    def _add_subtree(self, digest: int, first_block: int) -> None:
        self._elements[-1].children.append(digest)
        blocks = range(first_block, len(self.blocks))
        if not self._in_article or self._chars(blocks) >= _LEAST_ARTICLE_SUBTREE_CHARS:
            self.subtrees.append(
                (digest, first_block, blocks[-1], self._in_article > 0)
            )
