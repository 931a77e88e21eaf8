"""Parse HTML into text blocks and select the blocks that make up the main article."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape
from typing import NamedTuple

# Bit flags derived from a block's markup. FURNITURE marks boilerplate such as menus and ads.
FURNITURE = 1
IN_ARTICLE = 2
HEADLINE = 4
MOSTLY_LINKS = 8

# HTML tags grouped by their role in the page.
_CONTAINER_TAGS = {"article", "div", "main", "section", "td"}
_PROSE_TAGS = set("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split())
_OTHER_BLOCK_TAGS = set(
    "address body caption center details dl fieldset figure hgroup html ol summary table "
    "tbody tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PROSE_TAGS | _OTHER_BLOCK_TAGS | _BOILERPLATE_TAGS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tokens in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies dialog footer header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply share sidebar signup social sponsor sponsored "
    "subscribe topbar widget".split()
)

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""(?P<text>(?:[^<]++|<(?![a-z/!?]))++)
    | <!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}
        (?:(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?
    | <[^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Names such as "has-sidebar" or "tag-social" describe the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|and|tag|category)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A text block with its element's ``label`` (tag and class) and container ID (``division``).

    Elements are numbered in opening order, so a container's descendants have IDs up to
    ``division_end``. Containers with the same tag and class share a ``division_kind``.
    """

    label: str
    text: str
    division: int
    flags: int
    division_end: int = 0
    division_kind: int = 0


class _Element(NamedTuple):
    """An open element and the state inherited by its text and child elements."""

    tag: str = ""
    label: str = "body"
    division: int = 0
    inner_division: int = 0
    furniture: int = 0
    flags: int = 0


def parse_blocks(html: str) -> list[Block]:
    """Return text blocks in document order, with entities decoded and whitespace collapsed.

    Accepts any string: unmatched end tags are skipped, and unclosed elements end with the input.
    """
    parser = _BlockParser()
    for text, _, end, tag, attributes in _TOKEN_PATTERN.findall(html):
        if text:
            parser.add_text(text)
        elif end:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    return parser.finish()


def select_article_blocks(
    blocks: Sequence[Block], is_repeated: Sequence[bool]
) -> list[int]:
    """Return the indices of the blocks that belong to the article.

    ``is_repeated`` flags blocks that also appear on other pages of the same host. Unique blocks are
    kept and repeated blocks are dropped, with two exceptions. Comments, ads and link lists are
    dropped even if unique. Prose in the article's container is kept even if repeated, because
    articles quote and mirror each other.
    """
    candidates = [i for i, block in enumerate(blocks) if not block.flags & FURNITURE]
    prose = [i for i in candidates if not blocks[i].flags & MOSTLY_LINKS]
    unique = [i for i in prose if not is_repeated[i]]
    in_article = {i for i in candidates if blocks[i].flags & IN_ARTICLE}
    headlines = {i for i in candidates if blocks[i].flags & HEADLINE}
    min_length = _total_text_length(blocks, unique) / 2
    if in_article and (
        in_article & headlines
        or not headlines
        or _total_text_length(blocks, in_article) >= min_length
    ):
        region = (
            in_article
            if in_article & headlines
            else in_article | headlines.intersection(unique)
        )
    else:
        region = _infer_article_region(blocks, unique)
    candidates, prose, unique = (
        [i for i in indices if i in region] for indices in (candidates, prose, unique)
    )

    article_containers = {blocks[i].division for i in in_article & headlines}
    article_containers.add(_largest_container(blocks, unique or prose))
    largest = _largest_container(blocks, prose)
    if any(blocks[i].division == largest for i in headlines):
        article_containers.add(largest)
    is_flat = not in_article and len({block.division for block in blocks}) == 1
    first, last = (unique[0], unique[-1]) if unique else (0, len(blocks))
    representative = unique or sorted(prose, key=lambda i: len(blocks[i].text))[-1:]
    content_labels = (
        _PROSE_TAGS | {"article"} | {blocks[i].label for i in representative}
    )

    def should_keep(index: int) -> bool:
        block = blocks[index]
        is_link = blocks[index].flags & MOSTLY_LINKS
        if bool(is_link) == is_repeated[index]:
            return not is_link
        # A page-wide container gives no signal, so use the range of unique blocks as the bounds.
        in_bounds = block.division and not is_flat or first <= index <= last
        return (
            block.division in article_containers
            and block.label in content_labels
            and in_bounds
        )

    return list(filter(should_keep, candidates))


def _infer_article_region(blocks: Sequence[Block], unique: list[int]) -> set[int]:
    """Return candidate block indices for an article that the markup does not identify.

    The region spans from the headline to the end of the body container, and includes other
    containers of the same kinds. Falls back to all blocks if no container is clearly the body.
    """
    first_headline = [i for i in unique if blocks[i].flags & HEADLINE][:1]
    after_headline = [i for i in unique if i > max(first_headline, default=-1)]
    body_container = _largest_container(blocks, after_headline)
    body = [i for i in after_headline if blocks[i].division == body_container]
    body_ratio = _total_text_length(blocks, body) / max(
        _total_text_length(blocks, after_headline), 1
    )
    if body_ratio < (1 / 4 if len(body) > 2 else 1 / 2):
        return set(range(len(blocks)))
    end = blocks[body[0]].division_end
    last = max(
        i for i, block in enumerate(blocks) if body_container <= block.division <= end
    )
    kinds = {
        block.division_kind for block in blocks[min(first_headline + body) : last + 1]
    }
    return {i for i, block in enumerate(blocks) if block.division_kind in kinds}


def _total_text_length(blocks: Sequence[Block], indices) -> int:
    return sum(len(blocks[i].text) for i in indices)


def _largest_container(blocks: Sequence[Block], indices: list[int]) -> int | None:
    lengths = Counter()
    for i in indices:
        lengths[blocks[i].division] += len(blocks[i].text)
    return max(lengths, key=lengths.get, default=None)


class _BlockParser:
    """Track open elements and end the current block when a block-level element opens or closes."""

    def __init__(self):
        self._stack = [_Element()]
        self._open = Counter()
        self._opened = 0
        self._parts, self._linked = [], 0
        self._blocks: list[tuple[Block, int]] = []
        self._labels, self._ends = {0: "body"}, {}

    def add_text(self, text: str) -> None:
        self._parts.append(unescape(text))
        if self._open["a"]:
            self._linked += len(self._parts[-1].strip())

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _VOID_TAGS or (raw_attrs.endswith("/") and tag == "svg"):
            if tag in ("br", "hr"):
                self._parts.append(" ")
            return
        if tag in _BLOCK_TAGS:
            self.close("p", is_implied=True)
        while self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close(self._stack[-1].tag)
        _, label, container_id, inner_container_id, boilerplate_id, flags = self._stack[
            -1
        ]
        self._opened += 1
        attrs = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
        }
        is_boilerplate = self._is_furniture(tag, attrs)
        if is_boilerplate or tag in _BLOCK_TAGS:
            self._end_block()
            label = ".".join([tag, *attrs.get("class", "").split()])
            container_id = inner_container_id
            if tag in _CONTAINER_TAGS:
                inner_container_id, self._labels[self._opened] = self._opened, label
            boilerplate_id = (
                self._opened
                if is_boilerplate
                else 0 if tag == "main" else boilerplate_id
            )
            if tag == "article" or attrs.get("itemprop") == "articlebody":
                flags = flags | IN_ARTICLE
                container_id = inner_container_id
            flags |= HEADLINE * (tag == "h1")
        self._stack.append(
            _Element(
                tag, label, container_id, inner_container_id, boilerplate_id, flags
            )
        )
        self._open[tag] += 1

    def close(self, tag: str, is_implied: bool = False) -> None:
        if not self._open[tag]:
            if tag in ("p", "br") and not is_implied:
                self._parts.append(" ")
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._stack[-1].tag
            if (
                closed_tag in _BLOCK_TAGS
                or self._stack[-1].furniture != self._stack[-2].furniture
            ):
                self._end_block()
            if closed_tag in _CONTAINER_TAGS:
                self._ends[self._stack[-1].inner_division] = self._opened
            self._open[self._stack.pop().tag] -= 1

    def finish(self) -> list[Block]:
        self._end_block()
        lengths = Counter()
        for block, boilerplate_id in self._blocks:
            lengths[boilerplate_id] += (
                0 if block.flags & MOSTLY_LINKS else len(block.text)
            )
        # A form or misleadingly named element that contains the headline and most of the text is
        # a page wrapper, not boilerplate.
        ids_with_headline = {
            boilerplate_id
            for block, boilerplate_id in self._blocks
            if block.flags & HEADLINE
        }
        has_content_headline = 0 in ids_with_headline
        wrapper_ids = {0} | {
            n
            for n in ids_with_headline
            if not has_content_headline and lengths[n] > 0.6 * lengths.total()
        }
        kind_by_label = {
            label: container_id for container_id, label in self._labels.items()
        }
        return [
            block._replace(
                flags=block.flags | FURNITURE * (boilerplate_id not in wrapper_ids),
                division_end=self._ends.get(block.division, self._opened),
                division_kind=kind_by_label[self._labels[block.division]],
            )
            for block, boilerplate_id in self._blocks
        ]

    def _is_furniture(self, tag: str, attrs: dict[str, str]) -> bool:
        in_content = self._open["article"] or self._open["main"]
        if tag in _BOILERPLATE_TAGS:
            return tag != "header" or not in_content
        if tag == "article" and self._open["article"]:
            return True
        if not attrs or tag in ("html", "body", "main"):
            return False
        if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
            return True
        # Heading ids are generated from the heading text, so they describe the topic, not the role.
        keys = ("class", "role") if tag in _PROSE_TAGS else ("class", "role", "id")
        attr_text = _MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(attrs.get(key, "") for key in keys)
        )
        tokens = set(re.findall("[a-z]+", attr_text))
        if in_content or tokens & {"article", "entry", "post"}:
            tokens.discard("header")
        return not tokens.isdisjoint(_BOILERPLATE_NAMES)

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._stack[-1]
            flags = element.flags | MOSTLY_LINKS * (2 * self._linked > len(text))
            block = Block(element.label, text, element.division, flags)
            self._blocks.append((block, element.furniture))
        self._parts, self._linked = [], 0
