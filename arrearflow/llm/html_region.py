"""Find the elements that make up a page's main article."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

from arrearflow.llm.html_blocks import HEADING_TAGS, Block, ContentHint, Element

# Tags that are part of the body text rather than containers for it.
TEXT_TAGS = HEADING_TAGS | {
    "blockquote",
    "dd",
    "dl",
    "dt",
    "li",
    "ol",
    "p",
    "pre",
    "ul",
}

# Minimum paragraph count and length for a headline's container to be an article, not just a header.
_ARTICLE_PARAGRAPHS, PARAGRAPH_CHARS = 2, 80

# Score multipliers for a container that has a content hint or follows the headline.
_CUE_BONUS, _HEADLINE_BONUS = 2, 4


class BlockPrefixSum:
    """Prefix sums of per-block values, giving the total for any element in constant time."""

    def __init__(self, values: list[int]):
        self.amounts = values
        self._before = [0, *accumulate(values)]
        self.total = self._before[-1]

    def __getitem__(self, element: Element) -> int:
        return self._before[element.stop] - self._before[element.start]


def find_declared_region(
    candidates: list[Element], text_chars: BlockPrefixSum, headlines: BlockPrefixSum
) -> Element | None:
    """Return the top-ranked article, or the main element if there is none or it is a teaser card."""

    def find_best_candidate(hint: ContentHint) -> Element | None:
        matches = (element for element in candidates if element.cue is hint)
        return max(
            matches, key=lambda e: (headlines[e] > 0, text_chars[e]), default=None
        )

    article = find_best_candidate(ContentHint.ARTICLE)
    main = find_best_candidate(ContentHint.MAIN)
    total_chars = text_chars[main] if main else text_chars.total
    return (
        article
        if article and (headlines[article] or 3 * text_chars[article] >= total_chars)
        else main
    )


def find_main_region(
    blocks: list[Block],
    candidates: list[Element],
    text_chars: BlockPrefixSum,
    headlines: BlockPrefixSum,
    declared_region: Element | None,
) -> list[Element]:
    """Return the declared article or infer one, preferring the main element if there is one."""
    is_article = (
        declared_region is not None and declared_region.cue is ContentHint.ARTICLE
    )
    if is_article and headlines[declared_region]:
        return [declared_region]
    containers = _Containers(blocks, candidates, text_chars, headlines)
    if declared_region is None or containers.has_story_outside(declared_region):
        return containers.article()
    return (
        [declared_region] if is_article else containers.article_within(declared_region)
    )


class _Containers:
    """Text statistics per container, i.e. a block's nearest ancestor that groups several blocks."""

    def __init__(
        self,
        blocks: list[Block],
        candidates: list[Element],
        text_chars: BlockPrefixSum,
        headlines: BlockPrefixSum,
    ):
        container_by_element: dict[Element, Element] = {}
        for element in candidates:
            is_wrapper = (
                element.stop - element.start == 1 and element.cue is ContentHint.NONE
            )
            inherits_container = element.parent and (
                element.tag in TEXT_TAGS or is_wrapper
            )
            container_by_element[element] = (
                container_by_element[element.parent] if inherits_container else element
            )

        self._candidates = candidates
        self._prose = text_chars
        self._chars = Counter()
        self._unwrapped = Counter()
        self._paragraphs = Counter()
        self._headed = self._after_headline = None
        for block, n_chars, is_headline in zip(
            blocks, text_chars.amounts, headlines.amounts
        ):
            element = block.element
            container = container_by_element.get(block.element)
            if is_headline and not self._is_article(self._headed):
                self._headed = container
                self._after_headline = None
            elif n_chars and not is_headline:
                self._chars[container] += n_chars
                self._unwrapped[
                    element.parent if element.tag in TEXT_TAGS else element
                ] += n_chars
                self._paragraphs[container] += n_chars >= PARAGRAPH_CHARS
                if (
                    self._headed
                    and not self._after_headline
                    and n_chars >= PARAGRAPH_CHARS
                ):
                    self._after_headline = container

    def has_story_outside(self, element: Element) -> bool:
        """Return whether a headline with its own paragraphs exists outside `element`."""
        return self._is_article(self._headed) and not element.holds(self._headed)

    def article(self) -> list[Element]:
        """Return the headline's container, the highest-scoring container, or both."""
        headline_container = self._headed
        best = max(
            (e for e in self._chars if e is not headline_container),
            key=self._merit,
            default=None,
        )
        if best and not self._chars[headline_container]:
            return self._with_its_like(best)
        if (
            best
            and headline_container.holds(best)
            and self._merit(best) > self._merit(headline_container)
        ):
            return self._with_its_like(best)
        body = (
            self._with_its_like(best)
            if best and self._continues(headline_container, best)
            else []
        )
        return (
            self._with_its_like(headline_container) + body if headline_container else []
        )

    def article_within(self, main: Element) -> list[Element]:
        """Return the content of `main`, excluding lists of wrapped items next to a full article."""
        headline_container = self._headed
        if (
            not self._is_article(headline_container)
            or headline_container is main
            or not main.holds(headline_container)
        ):
            return [main]
        candidates = (
            e
            for e in self._candidates
            if main.depth < e.depth <= headline_container.depth
        )
        body_elements = [
            e for e in candidates if main.holds(e) and self._is_running_text(e)
        ]
        return self._with_its_like(headline_container) + body_elements

    def _merit(self, container: Element) -> int:
        has_hint = container.cue in (ContentHint.ARTICLE, ContentHint.CONTENT)
        follows_headline = container is self._after_headline
        return (
            self._chars[container]
            * _CUE_BONUS**has_hint
            * _HEADLINE_BONUS**follows_headline
        )

    def _is_article(self, container: Element | None) -> bool:
        return self._paragraphs[container] >= _ARTICLE_PARAGRAPHS

    def _is_running_text(self, element: Element) -> bool:
        return (
            element.tag in TEXT_TAGS
            or 2 * self._unwrapped[element] >= self._prose[element]
        )

    def _continues(self, header: Element, body: Element) -> bool:
        """Return whether `body` continues a `header` that is not a full article on its own."""
        gap = body.start - header.stop
        is_adjacent = (
            body is self._after_headline or body is header.parent or 0 <= gap <= 2
        )
        is_body_candidate = body.parent is header.parent or self._is_article(body)
        return (
            is_adjacent
            and is_body_candidate
            and not self._is_article(header)
            and self._is_running_text(body)
        )

    def _with_its_like(self, element: Element) -> list[Element]:
        """Return `element` and body-text siblings with the same tag and classes, e.g. sections."""
        if not element.classes and element.tag != "section":
            return [element]
        sibling_key = element.parent, element.tag, element.classes
        siblings = (
            e for e in self._candidates if (e.parent, e.tag, e.classes) == sibling_key
        )
        return [e for e in siblings if e is element or self._is_running_text(e)]
