"""Extract ancestor, text and position features for each leaf block of an HTML page."""

import re
from bisect import bisect
from dataclasses import dataclass

from foliolake.llm.html_blocks import Block, Page

# Keywords in tags, classes, ids and roles that commonly indicate an element's purpose. Grouping
# them lets a model generalise from one keyword to the others in its group.
_HINTS = {
    "aside": (
        "ad ads adv advert advertisement advertising adsense alert aside author banner breadcrumb"
        " breadcrumbs button byline comment comments complementary consent contentinfo cookie"
        " cookies copyright dialog disclaimer discussion disqus feedback foot footer gdpr hidden"
        " label legal login menu meta modal nav navbar navigation newsletter notice pager"
        " pagination popular popup promo promoted promotion rail recommended related replies reply"
        " respond responses search share sharing side sidebar signup skip social sponsor sponsored"
        " subscribe tags teaser toolbar topbar trending widget"
    ),
    "header": "head header masthead",
    "form": "form",
    "content": "article content entry main post prose story",
}
_HINT_OF_WORD = {word: hint for hint, words in _HINTS.items() for word in words.split()}
# Text content elements, as opposed to layout containers.
_TEXT_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody tfoot"
    " th thead tr ul".split()
)
# Headings of non-article sections, and boilerplate phrases found in notices and footers.
_ASIDE_LABEL = re.compile(
    r"(?i)\W*(\d+ |reader |leave a )?(comments?|responses|repl(y|ies)|advertisement|sponsored"
    r"|related( \w++)?|most read|share( this)?|newsletter)[\W\d]*"
)
_BOILERPLATE_PATTERN = re.compile(
    "©|copyright|rights reserved|cookies|privacy policy|subscribe|sign up"
)
_BOILERPLATE_MAX_CHARS = 300
_BYLINE_CHARS = 40
# A longer title indicates an unclosed tag or keyword stuffing rather than a headline.
_TITLE_CHARS = 1000
_PAGE_TAGS = ("document", "html", "body")
_MAX_ANCESTOR_TAGS = 12
_NAMES_PER_BLOCK = 4
_RATIO_BIN_EDGES = (0.05, 0.15, 0.3, 0.5, 0.7, 0.9)


@dataclass(slots=True)
class _ElementContext:
    """Tags, hints and nearest layout container, derived from an element and its ancestors."""

    tags: tuple[str, ...]
    hints: tuple[str, ...]
    container: int


@dataclass(frozen=True)
class _Landmarks:
    """Likely locations of the main content. Each range holds the element indices of a subtree."""

    headline: int | None
    under_headline: range
    article: range
    body: range


def extract_block_features(page: Page) -> list[list[str]]:
    """Return the feature names for each block."""
    text_lengths = [0.0] * len(page.elements)
    subtree_ends = list(range(1, len(page.elements) + 1))
    for block in page.blocks:
        text_lengths[block.element] += _non_link_text_length(block)
    for index in range(len(page.elements) - 1, 0, -1):
        parent = page.elements[index].parent
        text_lengths[parent] += text_lengths[index]
        subtree_ends[parent] = max(subtree_ends[parent], subtree_ends[index])
    subtrees = [range(index, end) for index, end in enumerate(subtree_ends)]
    contexts = _build_contexts(page, subtrees)
    landmarks = _find_landmarks(page, contexts, subtrees, text_lengths)

    features = []
    for index, block in enumerate(page.blocks):
        element, context = page.elements[block.element], contexts[block.element]
        parent, is_link = page.elements[element.parent], block.linked > 0.5
        before_headline = landmarks.headline is not None and index < landmarks.headline
        in_article, under_headline, in_body = (
            block.element in subtree if subtree else None
            for subtree in (landmarks.article, landmarks.under_headline, landmarks.body)
        )
        features.append(
            [
                "block",
                f"tag={element.tag},{is_link}",
                f"parent={parent.tag},{is_link}",
                *(f"ancestor={tag},{is_link}" for tag in context.tags),
                *(f"hint={hint}" for hint in context.hints),
                *(
                    f"name={name}"
                    for name in (element.names or parent.names)[:_NAMES_PER_BLOCK]
                ),
                f"hints={'>'.join(context.hints)}",
                f"article={in_article}",
                f"headline={under_headline},{before_headline},{index == landmarks.headline}",
                f"body={in_body},{context.container == landmarks.body.start}",
                f"place={in_article},{under_headline},{in_body},{'aside' in context.hints}",
                f"share={bisect(_RATIO_BIN_EDGES, text_lengths[context.container] / max(text_lengths[0], 1))}",
                *_text_features(block, page.title),
            ]
        )
    return features


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.linked)


def _find_landmarks(
    page: Page,
    contexts: list[_ElementContext],
    subtrees: list[range],
    text_lengths: list[float],
) -> _Landmarks:
    """Find the first headline, its section, the main article and the container with most text."""
    container_lengths = [0.0] * len(page.elements)
    headline = None
    for index, block in enumerate(page.blocks):
        context = contexts[block.element]
        if "aside" not in context.hints and context.hints != ("header",):
            container_lengths[context.container] += _non_link_text_length(block)
            if (
                headline is None
                and page.elements[block.element].tag == "h1"
                and block.linked < 1
            ):
                headline = index

    h1_idx, under_headline = 0, range(0)
    if headline is not None:
        h1_idx = section = page.blocks[headline].element
        while section and text_lengths[section] - text_lengths[h1_idx] < _BYLINE_CHARS:
            section = page.elements[section].parent
        under_headline = subtrees[section]
    articles = (
        subtrees[index]
        for index, element in enumerate(page.elements)
        if element.tag == "article" and "aside" not in contexts[index].hints
    )
    article = max(
        articles, key=lambda a: (h1_idx in a, text_lengths[a.start]), default=range(0)
    )
    body = max(article or subtrees[0], key=container_lengths.__getitem__)
    return _Landmarks(headline, under_headline, article, subtrees[body])


def _build_contexts(page: Page, subtrees: list[range]) -> list[_ElementContext]:
    tags = [element.tag for element in page.elements]
    landmark = next((tags.index(tag) for tag in ("main", "h1") if tag in tags), 0)
    labelled_asides = _find_labelled_asides(page)
    contexts = [_ElementContext((), (), 0)]
    for index, element in enumerate(page.elements[1:], 1):
        parent_context = contexts[element.parent]
        words = () if element.tag in _PAGE_TAGS else (element.tag, *element.names)
        matched_hints = {_HINT_OF_WORD.get(word) for word in words}
        if words and index in labelled_asides:
            matched_hints.add("aside")
        # A wrapper like <div class="with-sidebar"> around the main content is not itself a sidebar.
        if landmark in subtrees[index][1:-1]:
            matched_hints.discard("aside")
        hint = next((hint for hint in _HINTS if hint in matched_hints), None)
        is_text = element.tag in _TEXT_TAGS or len(subtrees[index]) == 1
        contexts.append(
            _ElementContext(
                _append_ancestor_tag(parent_context.tags, element.tag),
                (
                    _append_ancestor_tag(parent_context.hints, hint)
                    if hint
                    else parent_context.hints
                ),
                parent_context.container if is_text else index,
            )
        )
    return contexts


def _find_labelled_asides(page: Page) -> set[int]:
    """Find elements whose first child is an aside label, such as ``<h3>Comments</h3>``."""
    labels = (
        block.element for block in page.blocks if _ASIDE_LABEL.fullmatch(block.text)
    )
    return {
        label - 1
        for label in labels
        if label > 1 and page.elements[label].parent == label - 1
    }


def _append_ancestor_tag(ancestors: tuple[str, ...], tag: str) -> tuple[str, ...]:
    return (*(ancestor for ancestor in ancestors if ancestor != tag), tag)[
        -_MAX_ANCESTOR_TAGS:
    ]


def _text_features(block: Block, title: str) -> list[str]:
    text = block.text
    features = [
        f"words={min((text.count(' ') + 1).bit_length(), 7)}",
        f"linked={bisect((0.01, 0.3, 0.6, 0.9), block.linked)}",
        f"is_sentence={text[-1] in '.!?'}",
    ]
    if len(text) < _BOILERPLATE_MAX_CHARS and _BOILERPLATE_PATTERN.search(text.lower()):
        features.append("small_print")
    if 0 < len(title) < _TITLE_CHARS and (text in title or title in text):
        features.append("like_title")
    return features
