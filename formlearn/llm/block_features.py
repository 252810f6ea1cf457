"""Feature extraction for the text block classifier.

Word counts and link densities of a block and its neighbours distinguish prose from navigation
(Kohlschütter et al., "Boilerplate detection using shallow text features", 2010). Neighbours are the
previous block, the next block, and all blocks in the same container. The remaining features
describe the enclosing elements and how often their names indicated boilerplate in labelled pages.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from formlearn.llm.html_blocks import Block, Element, Page


class _AncestorFeatures(NamedTuple):
    """Features of a block's ancestor elements. Those that wrap an `h1` are scored separately."""

    in_article: bool = False
    in_header: bool = False
    name_suspicion: float = 0.0
    word_suspicion: float = 0.0
    wrapper_suspicion: float = 0.0


NEIGHBOUR_FEATURES = (
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "box_words",
    "box_link_density",
    "box_first_words",
    "box_share_of_words",
    "outer_box_share_of_blocks",
)
FEATURES = (
    "words",
    "link_density",
    *NEIGHBOUR_FEATURES,
    "box_tag_rank",
    "tag_rank",
    "beside_article",
    *_AncestorFeatures._fields,
)

# Tags ranked by how strongly they indicate body text; all others rank 0.
_TAG_RANKS = {
    **dict.fromkeys("caption dd dt figcaption li td th".split(), 1),
    **dict.fromkeys("blockquote p pre".split(), 2),
    **dict.fromkeys("h2 h3 h4 h5 h6".split(), 3),
    "h1": 4,
}
# Elements that the HTML standard intends for material outside the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Page layout elements, as opposed to content elements such as paragraphs and lists.
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article center div header main section td".split()
)
_NAMING_ATTRIBUTES = ("class", "id", "role")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Name tokens are truncated to this length, so `comment`, `comments` and `commentlist` share a stem.
_STEM_LETTERS = 7
# Used to estimate word counts for scripts that are written without spaces.
_CHARACTERS_PER_WORD = 16


def block_features(
    page: Page, stem_scores: Mapping[str, float]
) -> list[tuple[float, ...]]:
    """Compute `FEATURES` for each block, padding the first and last with an empty neighbour.

    `stem_scores` maps name stems to boilerplate scores from 0 to 1. Unknown stems score 0.
    """
    shallow = [
        (0, 0.0),
        *((_n_words(b), b.link_density) for b in page.blocks),
        (0, 0.0),
    ]
    ancestor_features = _ancestor_features(page, stem_scores)
    has_article = any(ancestors.in_article for ancestors in ancestor_features)
    rows = zip(
        shallow[1:],
        shallow,
        shallow[2:],
        _container_features(page),
        page.blocks,
        ancestor_features,
    )
    return [
        (
            *current,
            *prev,
            *next_,
            *container,
            _tag_rank(block),
            has_article and not ancestors.in_article,
            *ancestors,
        )
        for current, prev, next_, container, block, ancestors in rows
    ]


def label_name_stems(
    page: Page, main_blocks: Iterable[Block]
) -> Iterator[tuple[str, bool]]:
    """Yield (stem, is_boilerplate) for each distinct name stem of each element that contains text.

    An element counts as boilerplate if it contains none of `main_blocks`.
    """
    main_block_counts = _count_descendant_blocks(page, main_blocks)
    for element in _count_descendant_blocks(page, page.blocks):
        for stem in {stem for name in _name_stems(element) for stem in name}:
            yield stem, element not in main_block_counts


def _n_words(block: Block) -> int:
    return max(block.text.count(" ") + 1, len(block.text) // _CHARACTERS_PER_WORD)


def _tag_rank(block: Block) -> int:
    return _TAG_RANKS.get(block.box.name, 0)


def _name_stems(element: Element) -> list[list[str]]:
    """Return the stems of each class, id and role, plus the tag if it is a boilerplate tag."""
    names = " ".join(
        element.attributes.get(key, "") for key in _NAMING_ATTRIBUTES
    ).split()
    stems = (
        [word[:_STEM_LETTERS].lower() for word in _NAME_WORD.findall(name)]
        for name in names
    )
    return [
        *filter(None, stems),
        *[[f"<{element.name}>"]] * (element.name in _BOILERPLATE_TAGS),
    ]


def _count_descendant_blocks(page: Page, blocks: Iterable[Block]) -> Counter:
    """Count how many of the given blocks each element contains, at any depth."""
    counts = Counter(block.box for block in blocks)
    for element in reversed(page.elements[1:]):
        if element in counts:
            counts[element.box] += counts[element]
    return counts


def _container_features(page: Page) -> list[tuple[float, ...]]:
    """Compute features of each block's container: its innermost multi-block layout element."""
    n_blocks = _count_descendant_blocks(page, page.blocks)
    root = page.elements[0]
    containers = {root: root}
    blocks_by_container = defaultdict(list)
    for element in filter(n_blocks.__contains__, page.elements[1:]):
        is_container = element.name in _CONTAINER_TAGS and n_blocks[element] > 1
        containers[element] = element if is_container else containers[element.box]
    for block in page.blocks:
        blocks_by_container[containers[block.box]].append(block)
    page_words = sum(map(_n_words, page.blocks))

    def compute_features(container: Element, blocks: list[Block]) -> tuple[float, ...]:
        n_words = list(map(_n_words, blocks))
        density = sum(
            n * block.link_density for n, block in zip(n_words, blocks)
        ) / sum(n_words)
        ratios = sum(n_words) / page_words, n_blocks[
            containers[container.box or root]
        ] / len(page.blocks)
        return sum(n_words), density, n_words[0], *ratios, max(map(_tag_rank, blocks))

    features = {
        c: compute_features(c, blocks) for c, blocks in blocks_by_container.items()
    }
    return [features[containers[block.box]] for block in page.blocks]


def _ancestor_features(
    page: Page, stem_scores: Mapping[str, float]
) -> list[_AncestorFeatures]:
    h1_wrappers = _count_descendant_blocks(
        page, (block for block in page.blocks if block.box.name == "h1")
    )
    features = {page.elements[0]: _AncestorFeatures()}
    for element in filter(
        _count_descendant_blocks(page, page.blocks).__contains__, page.elements[1:]
    ):
        scores = [
            [stem_scores.get(stem, 0.0) for stem in name]
            for name in _name_stems(element)
        ]
        name_score = max((sum(name) / len(name) for name in scores), default=0.0)
        word_score = max(map(max, scores), default=0.0)
        tag = element.name
        own_scores = (
            (0, 0, name_score)
            if element in h1_wrappers
            else (name_score, word_score, 0)
        )
        own_features = (tag in ("article", "main"), tag == "header", *own_scores)
        # The HTML standard only allows wrappers around `main`, so it inherits no features.
        inherited = _AncestorFeatures() if tag == "main" else features[element.box]
        features[element] = _AncestorFeatures(*map(max, own_features, inherited))
    return [features[block.box] for block in page.blocks]
