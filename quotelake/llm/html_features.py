"""Text, markup and page-region features for classifying HTML blocks as article content or boilerplate."""

import math
import re
from collections import Counter, defaultdict
from itertools import dropwhile
from typing import NamedTuple

from quotelake.llm.html_blocks import Block, Element

PROSE_TAGS = frozenset({"p", "blockquote", "pre"})
LIST_TAGS = frozenset({"ul", "ol", "dl", "blockquote", "tr", "tbody", "thead", "table"})
BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "header", "menu", "nav", "search"}
)
# Tokens in a class, id or role attribute that mark an element as content or boilerplate.
CONTENT_NAMES = frozenset("article articlebody content entry main post story".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright cta dialog disclaimer "
    "discussion disqus foot footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice "
    "overlay pager pagination paywall popular popup promo promotion rail recommended related replies reply respond "
    "search share sharing side sidebar signup skip social sponsor sponsored subscribe subscription tags teaser "
    "toolbar topbar trending widget widgets".split()
)
# Boilerplate markers that also appear on layout wrappers, which may contain the article.
LAYOUT_MARKERS = frozenset("form rail side sidebar widget widgets".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-sidebar" or "tag-social" describe an element's context or topic, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|no|tag|category)[-_]\S+|\S+[-_](?:open|closed|enabled|free)(?!\S)"
)
_NOTICE_PATTERN = re.compile(
    r"©|\b(?:all rights reserved|cookies|privacy policy|terms of (?:use|service)|advertisement|sponsored|subscribe"
    r"|newsletter|sign (?:in|up)|log in|share this|read more|leave a (?:reply|comment)|powered by)\b"
)
# Headings that end the article: the rest of their container is not article content.
_CLOSING_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:(?:reader |user )?comments?|responses|replies|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|leave a (?:reply|comment)|related (?:articles|posts|stories)|you m(?:ay|ight) also like"
)
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
ENTRY_TAGS = frozenset({"article", "div", "li"})
LABEL_LENGTH = 50
NOTICE_LENGTH = 240
SENTENCE_ENDS = tuple('.!?…。！？"”»')


class Features(NamedTuple):
    """A block's feature vector, or the corresponding weights of a linear classifier."""

    constant: float
    length: float
    """Log-scaled text length, from 0 to 4."""
    link_share: float
    ends_sentence: float
    is_paragraph: float
    is_title: float
    is_notice: float
    """A short block that matches a legal notice or call-to-action phrase."""
    in_furniture: float
    in_discussion: float
    """After a heading such as "3 comments", or in one of several similar entries that each start with a byline."""
    in_main_region: float
    beside_main_region: float
    """In a sibling of the main region that has the same tag and names."""


def extract_features(elements: list[Element], blocks: list[Block]) -> list[Features]:
    """Return the feature vector for each block of a page."""
    name_tokens = {
        element: _tokenize_names(element) for element in elements if element.names
    }
    boilerplate = _find_boilerplate(elements, blocks, name_tokens)
    discussion = _find_comment_entries(elements, blocks) | _find_trailing_sections(
        elements, blocks
    )
    excluded = boilerplate | discussion
    main, siblings = _find_main_region(
        elements,
        [block for block in blocks if block.element not in excluded],
        name_tokens,
    )
    # If the main region has its own h1, treat any other h1 as the site name.
    titles = {block.element for block in blocks if block.element.tag == "h1"}
    titles = titles & main or titles
    return [
        Features(
            constant=1,
            length=min(4, math.log2(1 + len(block.text) / 40)),
            link_share=block.link_share,
            ends_sentence=block.text.endswith(SENTENCE_ENDS),
            is_paragraph=block.element.tag in PROSE_TAGS,
            is_title=block.element in titles,
            is_notice=len(block.text) <= NOTICE_LENGTH
            and bool(_NOTICE_PATTERN.search(block.text.lower())),
            in_furniture=block.element in boilerplate,
            in_discussion=block.element in discussion,
            in_main_region=block.element in main,
            beside_main_region=block.element in siblings,
        )
        for block in blocks
    ]


def _tokenize_names(element: Element) -> set[str]:
    return {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", element.names)
        )
    }


def _prose_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _subtree_totals(
    elements: list[Element], values: list[tuple[Element, float]]
) -> dict[Element, float]:
    """Sum the values over each element and its descendants."""
    totals = dict.fromkeys(elements, 0.0)
    for element, value in values:
        totals[element] += value
    for element in reversed(elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _with_descendants(elements: list[Element], roots: list[Element]) -> set[Element]:
    found = set(roots)
    for element in elements if found else ():
        if element.parent in found:
            found.add(element)
    return found


def _find_boilerplate(
    elements: list[Element], blocks: list[Block], name_tokens: dict[Element, set[str]]
) -> set[Element]:
    """Return the elements inside menus, ads, comments and other boilerplate identified by markup."""
    prose_lengths = _subtree_totals(
        elements, [(block.element, _prose_length(block)) for block in blocks]
    )
    h1_or_main_counts = _subtree_totals(
        elements,
        [(element, 1) for element in elements if element.tag in ("h1", "main")],
    )
    articles = [element for element in elements if element.tag in ("article", "main")]
    in_article = _with_descendants(elements, articles)
    content_counts = _subtree_totals(
        elements,
        [
            (element, 1)
            for element, tokens in name_tokens.items()
            if tokens & CONTENT_NAMES
        ],
    )

    def is_boilerplate(element: Element) -> bool:
        markers = (
            name_tokens.get(element, set()) & BOILERPLATE_NAMES
            | {element.tag} & BOILERPLATE_TAGS
        )
        if not markers or element.tag in ("html", "body", "main"):
            return False
        prose_share = prose_lengths[element] / max(prose_lengths[elements[0]], 1)
        is_content = element in in_article or name_tokens.get(element, set()) & (
            CONTENT_NAMES - {"main"}
        )
        has_article = h1_or_main_counts[element] or (
            content_counts[element] and markers <= LAYOUT_MARKERS and not articles
        )
        is_page_wrapper = (
            has_article
            and prose_share > 0.5
            and element.tag not in BOILERPLATE_TAGS - LAYOUT_MARKERS
        )
        return not (is_page_wrapper or (markers == {"header"} and is_content))

    candidates = (
        element
        for element in elements
        if element.names or element.tag in BOILERPLATE_TAGS
    )
    return _with_descendants(elements, list(filter(is_boilerplate, candidates)))


def _find_trailing_sections(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    headings = {
        block.element
        for block in blocks
        if block.element.tag in HEADING_TAGS - {"h1"}
        and _CLOSING_HEADING_PATTERN.fullmatch(block.text.lower())
    }
    heading_parents, trailing = set(), []
    for element in elements if headings else ():
        if element in headings:
            heading_parents.add(element.parent)
        if element.parent in heading_parents:
            trailing.append(element)
    return _with_descendants(elements, trailing)


def _find_comment_entries(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return the elements inside repeated byline-plus-text siblings, scanning from the first long prose block."""
    blocks_by_entry = defaultdict(list)
    for block in dropwhile(lambda block: _prose_length(block) <= NOTICE_LENGTH, blocks):
        for container in (block.element, block.element.parent):
            if container and container.tag in ENTRY_TAGS:
                blocks_by_entry[container].append(block)

    def has_byline(entry: Element) -> bool:
        first, *rest = blocks_by_entry[entry]
        is_label = len(first.text) <= LABEL_LENGTH and not first.text.endswith(
            SENTENCE_ENDS
        )
        return (
            is_label
            and first.element.tag not in HEADING_TAGS
            and any(other.element.tag == "p" for other in rest)
        )

    siblings = defaultdict(list)
    for entry in blocks_by_entry:
        siblings[_sibling_key(entry)].append(entry)
    threads = (
        entries
        for entries in siblings.values()
        if len(entries) > 1 and all(map(has_byline, entries))
    )
    return _with_descendants(
        elements, [entry for entries in threads for entry in entries]
    )


def _sibling_key(element: Element) -> tuple:
    return element.parent, element.tag, element.names


def _find_main_region(
    elements: list[Element], blocks: list[Block], name_tokens: dict[Element, set[str]]
) -> tuple[set[Element], set[Element]]:
    """Return the elements inside the container with the highest prose score, and those inside its unnamed siblings."""
    block_counts = Counter(block.element for block in blocks)
    single_block_counts = Counter(
        _sibling_key(element) for element, count in block_counts.items() if count == 1
    )

    def is_paragraph(element: Element) -> bool:
        """Return whether an element acts as a paragraph among its siblings rather than as a text container."""
        if element.tag == "div":
            return block_counts[element] == 1 < single_block_counts[
                _sibling_key(element)
            ] and element.parent.tag not in ("html", "body")
        return element.tag not in ("td", "article", "main", "section", "body", "html")

    prose_scores: Counter[Element] = Counter()
    for block in blocks:
        container = (
            block.element.parent if is_paragraph(block.element) else block.element
        )
        while (
            container
            and container.tag in LIST_TAGS
            and block.element.depth - container.depth < 4
        ):
            container = container.parent
        for weight in (1, 0.5):
            if container:
                prose_scores[container] += weight * _prose_length(block)
                container = container.parent
    if not prose_scores:
        return set(), set()

    title_parents = {
        block.element.parent for block in blocks if block.element.tag == "h1"
    }
    in_article = _with_descendants(
        elements,
        [element for element in elements if element.tag in ("article", "main")],
    )

    def score_container(element: Element) -> float:
        signals = (
            (element in title_parents)
            + (element in in_article)
            + bool(name_tokens.get(element, set()) & CONTENT_NAMES)
        )
        return prose_scores[element] * 3**signals

    best = max(prose_scores, key=score_container)
    ancestor = best
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor:
        return _with_descendants(elements, [ancestor]), set()
    if (
        best not in title_parents
        and best.parent in title_parents
        and best.parent.tag not in ("html", "body")
    ):
        best = best.parent

    matching_siblings = [
        other for other in elements if _sibling_key(other) == _sibling_key(best)
    ]
    if best.names or best.tag == "section":
        return _with_descendants(elements, matching_siblings), set()
    main = _with_descendants(elements, [best])
    return main, _with_descendants(elements, matching_siblings) - main
