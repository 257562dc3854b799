"""Assign each block of a page a layout role relative to the main article.

Semantic markup is trusted when present. Otherwise, the article is located from the headline and
the container with the most body text (`html_region`).
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from enum import Enum, auto

from arrearflow.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    ContentHint,
    Element,
    Page,
    parse_page,
)
from arrearflow.llm.html_region import (
    PARAGRAPH_CHARS,
    TEXT_TAGS,
    BlockPrefixSum,
    find_declared_region,
    find_main_region,
)

_MAX_LEAD_BLOCKS = 3


class BlockRole(Enum):
    """A block's role in the page layout."""

    HEADLINE = auto()
    REGION = auto()
    # Between the headline and the main region, e.g. a summary or byline.
    LEAD = auto()
    # In the main region, but in a single-block div among paragraphs.
    INSERT = auto()
    # In the main region, but in a list of items with bylines, e.g. a comment thread.
    THREAD = auto()
    OUTSIDE = auto()
    # Marked as boilerplate, e.g. a menu, ad or comment.
    SET_APART = auto()


@dataclass(frozen=True)
class PageLayout:
    """A page's blocks and their roles. `is_declared` is true if markup identifies the article."""

    blocks: list[Block]
    places: list[BlockRole]
    is_declared: bool

    @classmethod
    def of(cls, html: str) -> PageLayout:
        """Parse a page and assign a role to each block."""
        page = parse_page(html)
        blocks = page.blocks
        headline_mask = _detect_headlines(page)
        boilerplate = _find_boilerplate_elements(page, BlockPrefixSum(headline_mask))
        keep_mask = [
            block.element not in boilerplate and block.extra_share <= 0.8
            for block in blocks
        ]
        text_chars = BlockPrefixSum(
            [block.plain_chars * keep for block, keep in zip(blocks, keep_mask)]
        )
        headlines = BlockPrefixSum(
            [
                is_headline and keep
                for is_headline, keep in zip(headline_mask, keep_mask)
            ]
        )

        candidates = [
            element
            for element in page.elements
            if text_chars[element] or headlines[element]
        ]
        declared_region = find_declared_region(candidates, text_chars, headlines)
        roles = [BlockRole.OUTSIDE] * len(blocks)
        _assign_role(
            roles,
            find_main_region(
                blocks, candidates, text_chars, headlines, declared_region
            ),
            BlockRole.REGION,
        )
        if BlockRole.REGION in roles:
            _mark_threads(roles, _find_items_with_byline(page, headlines), text_chars)
            _mark_inserts(roles, blocks, text_chars)
            _mark_headline(roles, headlines)
        roles = [
            role if keep else BlockRole.SET_APART
            for role, keep in zip(roles, keep_mask)
        ]
        return cls(blocks, roles, declared_region is not None)


def _detect_headlines(page: Page) -> list[bool]:
    """Flag `h1` blocks and headings that make up more than a third of the page title."""

    def is_headline(block: Block) -> bool:
        matches_title = (
            3 * len(block.text) > len(page.title) and block.text in page.title
        )
        return block.element.tag == "h1" or (
            block.element.tag in HEADING_TAGS and matches_title
        )

    return [is_headline(block) for block in page.blocks]


def _find_boilerplate_elements(page: Page, headlines: BlockPrefixSum) -> set[Element]:
    """Return boilerplate and layout elements, excluding the article's own header and wrappers."""

    def filter_by_hint(*hints: ContentHint) -> set[Element]:
        return {element for element in page.elements if element.cue in hints}

    def with_descendants(roots: set[Element]) -> set[Element]:
        selected = set()
        for element in page.elements:
            if element in roots or element.parent in selected:
                selected.add(element)
        return selected

    plain_chars = BlockPrefixSum([block.plain_chars for block in page.blocks])

    def contains_article(element: Element) -> bool:
        return (
            headlines[element] == headlines.total > 0
            and 2 * plain_chars[element] > plain_chars.total
        )

    boilerplate = with_descendants(
        {
            element
            for element in filter_by_hint(ContentHint.EXTRA)
            if not contains_article(element)
        }
    )
    article_elements = (
        with_descendants(filter_by_hint(ContentHint.ARTICLE, ContentHint.MAIN))
        - boilerplate
    )
    content_elements = (
        article_elements
        or with_descendants(filter_by_hint(ContentHint.CONTENT)) - boilerplate
    )
    candidates = content_elements or set(page.elements) - boilerplate
    text_chars = BlockPrefixSum(
        [block.plain_chars * (block.element in candidates) for block in page.blocks]
    )

    def is_exempt(element: Element) -> bool:
        if element.tag in ("nav", "footer"):
            return False
        if headlines[element] and element.parent in content_elements:
            return True
        is_page_form = element.tag == "form" and element.stop - element.start > 2
        has_most_text = (content_elements or is_page_form) and 2 * plain_chars[
            element
        ] > plain_chars.total
        is_wrapper = (
            text_chars[element] > 0.9 * text_chars.total
            and element not in article_elements
        )
        return (
            is_wrapper
            and element.tag != "header"
            and bool(headlines[element] or has_most_text)
        )

    return boilerplate | with_descendants(
        {
            element
            for element in filter_by_hint(ContentHint.LAYOUT)
            if not is_exempt(element)
        }
    )


def _find_items_with_byline(page: Page, headlines: BlockPrefixSum) -> list[Element]:
    """Return siblings with the same tag and classes that all start with a byline.

    A byline is a short line that is neither a major heading nor a sentence.
    """

    def has_byline(item: Element) -> bool:
        first = page.blocks[item.start]
        is_name = len(first.text) < PARAGRAPH_CHARS and first.element.tag not in (
            "h1",
            "h2",
            "h3",
        )
        is_sentence = (
            first.element.tag == "p"
            and first.text[-1] in ".!?"
            and not first.link_share
        )
        return (
            item.stop - item.start > 1
            and is_name
            and not is_sentence
            and not headlines[item]
        )

    sibling_groups = defaultdict(list)
    for element in page.elements:
        if element.tag in ("article", "div"):
            sibling_groups[element.parent, element.tag, element.classes].append(element)
    threads = (
        items
        for items in sibling_groups.values()
        if len(items) > 1 and all(map(has_byline, items))
    )
    return [item for items in threads for item in items]


def _count_region_chars(text_chars: BlockPrefixSum, roles: list[BlockRole]) -> int:
    return sum(
        n_chars
        for n_chars, role in zip(text_chars.amounts, roles)
        if role is BlockRole.REGION
    )


def _assign_role(
    roles: list[BlockRole], elements: list[Element], role: BlockRole
) -> None:
    for element in elements:
        roles[element.start : element.stop] = [role] * (element.stop - element.start)


def _mark_threads(
    roles: list[BlockRole], items: list[Element], text_chars: BlockPrefixSum
) -> None:
    """Mark items with bylines as a thread if they follow all other paragraphs in the region."""
    tentative_roles = roles.copy()
    _assign_role(tentative_roles, items, BlockRole.THREAD)
    paragraph_indices = [
        index
        for index, (role, n_chars) in enumerate(
            zip(tentative_roles, text_chars.amounts)
        )
        if role is BlockRole.REGION and n_chars >= PARAGRAPH_CHARS
    ]
    last_index = max(paragraph_indices, default=len(roles))
    trailing_items = [
        item
        for item in items
        if item.start > last_index and roles[item.start] is BlockRole.REGION
    ]
    _assign_role(roles, trailing_items, BlockRole.THREAD)


def _mark_inserts(
    roles: list[BlockRole], blocks: list[Block], text_chars: BlockPrefixSum
) -> None:
    text_tag_chars = [
        n * (b.element.tag in TEXT_TAGS) for b, n in zip(blocks, text_chars.amounts)
    ]
    if 3 * _count_region_chars(
        BlockPrefixSum(text_tag_chars), roles
    ) > 2 * _count_region_chars(text_chars, roles):
        for index, block in enumerate(blocks):
            is_single_block_div = (
                block.element.tag == "div"
                and block.element.stop - block.element.start == 1
            )
            if is_single_block_div and roles[index] is BlockRole.REGION:
                roles[index] = BlockRole.INSERT


def _mark_headline(roles: list[BlockRole], headlines: BlockPrefixSum) -> None:
    """Mark the first headline in the region, falling back to the nearest one just above it."""
    headline_indices = [
        index for index, is_headline in enumerate(headlines.amounts) if is_headline
    ]
    region_start = next(
        index for index, role in enumerate(roles) if role is not BlockRole.OUTSIDE
    )
    if in_region := [
        index for index in headline_indices if roles[index] is BlockRole.REGION
    ]:
        roles[in_region[0]] = BlockRole.HEADLINE
    elif preceding := [
        index
        for index in headline_indices
        if region_start - _MAX_LEAD_BLOCKS <= index + 1 <= region_start
    ]:
        roles[preceding[-1] : region_start] = [BlockRole.HEADLINE] + [
            BlockRole.LEAD
        ] * (region_start - preceding[-1] - 1)
