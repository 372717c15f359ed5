"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with decreasing weight.
An element's score is discounted by its link density. A class name or id that suggests boilerplate down-weights the
subtree instead of removing it, so a misnamed wrapper cannot cause the article to be dropped. The best container is
kept along with siblings that score well or look like prose, and any boilerplate inside them is removed.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from racelake.llm.html_tree import HEADING_TAGS, PARAGRAPH_TAGS, Element, parse_html
from racelake.llm.tasks import decode_texts

# Tags and ARIA roles that explicitly mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header label menu nav select svg template".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Class name and id tokens that indicate layout elements, non-article content and the article itself.
LAYOUT_WORDS = frozenset(
    "footer header masthead menu modal nav navbar navigation sidebar widget".split()
)
NON_CONTENT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies discussion disqus gdpr newsletter notice pager pagination popup promo related replies "
    "responses share sharing social sponsor sponsored subscribe".split()
)
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# Generic suffixes that do not change a name's meaning, such as "list" in "comment-list".
GENERIC_WORDS = ARTICLE_WORDS | frozenset(
    "area articles bar block bottom box buttons container form icons inner item items left links list outer panel "
    "posts right section signup slot stories thread top unit wrap wrapper".split()
)

# Fraction of a paragraph's score added to each ancestor, nearest first. The enclosing article gets the full score.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10
# A layout element with at least this fraction of its article's or page's score is treated as a content wrapper.
WRAPPER_RATIO = 0.8

_TEXT_STRUCTURE_TAGS = PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure ol table tbody tfoot thead tr ul".split()
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CONTENT_MODIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*|[-_](?:and|has|no|with)[-_]\S*"
)


class MarkupPenalty(float, Enum):
    """Score multiplier for an element's subtree, based on how strongly its markup indicates boilerplate."""

    NONE = 1.0
    HINTED = 0.5
    LAYOUT = 0.2
    FOREIGN = 0.02
    DECLARED = 0.0


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html`` and its ``n_chars`` for each row, without a shuffle.

    Null or empty HTML and pages with only explicit boilerplate produce empty text. Malformed markup is parsed on a
    best-effort basis, with no length or depth limit. Ties go to the first container. Null ids and urls pass through,
    duplicate rows are preserved, and empty input returns no rows.
    """

    @arrow_udf("string")
    def main_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(map(main_text, decode_texts(html)), pa.string())

    extracted_df = pages_df.select(
        "page_id", "url", main_text_udf("html").alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_text(page: str) -> str:
    """Return the article text in document order, with character references decoded and whitespace collapsed."""
    tree = ScoredTree(page)
    if not tree.blocks:
        return ""
    content_elements = tree.with_siblings(tree.best_container())
    for element in tree.elements:
        if element.parent in content_elements and not tree.is_furniture(element):
            content_elements.add(element)
    return " ".join(
        block.text for block in tree.blocks if block.owner in content_elements
    )


@dataclass
class _Block:
    owner: Element
    text: str
    link_chars: int
    points: float

    @classmethod
    def of(cls, runs: list[tuple[Element, str]]) -> "_Block | None":
        text = " ".join("".join(text for _, text in runs).split())
        if not text:
            return None
        link_chars = sum(
            len(" ".join(text.split())) for element, text in runs if element.in_link
        )
        score = min(len(text) / 25, 1) * (
            1 + sum(map(text.count, ",،、，")) + min(len(text) / 100, 3)
        )
        return cls(runs[0][0].block or runs[0][0], text, link_chars, score)

    def prose_points(self) -> float:
        return self.points * (1 - self.link_chars / len(self.text))


class ScoredTree:
    """A page's elements and text blocks, with character counts, link character counts and scores per subtree."""

    def __init__(self, page: str):
        self.elements, all_runs = parse_html(page)
        self._article_of: dict[Element | None, Element | None] = {None: None}
        self._marks, excluded = {}, set()
        for element in self.elements:
            parent_article = self._article_of[element.parent]
            self._article_of[element] = (
                element if element.tag == "article" else parent_article
            )
            self._marks[element] = _get_markup_penalty(
                element, in_article=parent_article is not None
            )
            if element.block and (
                element.parent in excluded
                or self._marks[element] < MarkupPenalty.HINTED
            ):
                excluded.add(element)
        self.blocks = [
            block
            for runs in all_runs
            if (block := _Block.of([run for run in runs if run[0] not in excluded]))
        ]
        self._clear_landmarks()
        self._clear_wrappers()

        self._weights = self._weights_under(self._marks)
        self.blocks = [block for block in self.blocks if self._weights[block.owner]]
        self.chars = self._totals(lambda block: len(block.text))
        self.link_chars = self._totals(lambda block: block.link_chars)
        self.points = Counter()
        for block in self.blocks:
            for container, weight in self._shares_above(block.owner).items():
                self.points[container] += (
                    weight * block.points * self._weights[block.owner]
                )

    def link_density(self, element: Element) -> float:
        """Return the fraction of an element's characters that are inside links."""
        return self.link_chars[element] / max(self.chars[element], 1)

    def score(self, element: Element) -> float:
        """Return an element's score, including any article hint bonus, discounted by link density."""
        bonus = ARTICLE_BONUS * _has_article_hint(element) * self._weights[element]
        return (self.points[element] + bonus) * (1 - self.link_density(element))

    def is_furniture(self, element: Element) -> bool:
        """Check if an element in or beside the best container is boilerplate. A hint alone does not exclude prose."""
        penalty = self._marks[element]
        link_density = self.link_density(element)
        if penalty is MarkupPenalty.HINTED and not element.block:
            return (
                link_density > 0.25
                or element.tag != "section"
                and self.chars[element] < 200
            )
        return (
            penalty < MarkupPenalty.HINTED
            or element.tag in ("div", "dl", "ol", "section", "table", "ul")
            and link_density > 0.6
        )

    def best_container(self) -> Element:
        """Return the highest-scoring container, expanded to include wrappers with no other text."""
        best = max(
            (element for element in self.elements if element in self.points),
            key=self.score,
        )
        while best.parent and (
            best.tag in _TEXT_STRUCTURE_TAGS
            or self.chars[best.parent] == self.chars[best]
        ):
            best = best.parent
        # A descendant that holds all of the container's text is not boilerplate.
        wrappers = {best}
        for element in self.elements:
            if element.parent in wrappers and self.chars[element] == self.chars[best]:
                wrappers.add(element)
                self._marks[element] = MarkupPenalty.NONE
        return best

    def with_siblings(self, best: Element) -> set[Element]:
        """Return the container and any siblings that score well, share its signature, or are headings or paragraphs."""
        min_score = max(
            MIN_SIBLING_SCORE * self._weights[best.parent],
            SIBLING_SCORE_RATIO * self.score(best),
        )

        def should_include(sibling: Element) -> bool:
            same_signature = _get_element_signature(sibling) == _get_element_signature(
                best
            ) and (sibling.attributes.get("class") or sibling.tag == "section")
            if self._marks[sibling] < _get_markup_penalty(
                best, in_article=False
            ) and self.is_furniture(sibling):
                return False
            is_prose = (
                sibling.tag in HEADING_TAGS
                or sibling.tag == "p"
                and best.tag not in ("article", "main")
            )
            return (
                self.score(sibling) >= min_score
                or bool(same_signature or is_prose)
                and self.link_density(sibling) < 0.25
            )

        siblings = (
            element
            for element in self.elements
            if element.parent is best.parent and self.chars[element]
        )
        return {best, *filter(should_include, siblings)}

    def _clear_landmarks(self) -> None:
        """Clear penalties on ``main``, articles with a headline, their ancestors, and the headline's header."""
        exempt = set()
        for element in self.elements:
            headline_article = element.tag == "h1" and self._article_of[element]
            content = element if element.tag == "main" else headline_article or None
            while content and content not in exempt:
                exempt.add(content)
                content = content.parent
            if headline_article and "header" in (
                element.parent.tag,
                *sum(_names(element.parent), ()),
            ):
                exempt.add(element.parent)
        # Sibling sections with ids derived from their headings can resemble boilerplate, e.g. a paper's "discussion".
        sections_by_parent = defaultdict(list)
        for section, heading in zip(self.elements, self.elements[1:]):
            if (
                section.tag == "section"
                and "id" in section.attributes
                and heading.tag in HEADING_TAGS
            ):
                sections_by_parent[section.parent].append(section)
        exempt.update(
            sibling
            for siblings in sections_by_parent.values()
            for sibling in siblings[:-1]
            if self._marks[siblings[-1]] is MarkupPenalty.NONE
        )
        self._marks |= dict.fromkeys(exempt, MarkupPenalty.NONE)

    def _clear_wrappers(self) -> None:
        """Clear penalties on layout elements that wrap most of a page or, grouped by signature, most of an article."""
        candidates = [
            element
            for element, penalty in self._marks.items()
            if penalty in (MarkupPenalty.HINTED, MarkupPenalty.LAYOUT)
        ]
        if not candidates:
            return
        weights = self._weights_under(
            self._marks | dict.fromkeys(candidates, MarkupPenalty.NONE)
        )
        scores = self._totals(lambda block: block.prose_points() * weights[block.owner])
        article_block_counts = self._totals(
            lambda block: bool(self._article_of[block.owner])
            * (weights[block.owner] == 1)
        )
        penalized_weights = self._weights_under(self._marks)
        penalized_scores = self._totals(
            lambda block: block.prose_points() * penalized_weights[block.owner]
        )
        signature_scores = Counter()
        root = self.elements[0]
        for candidate in candidates:
            signature_scores[
                self._article_of[candidate.parent], _get_element_signature(candidate)
            ] += scores[candidate]
        for candidate in candidates:
            if article := self._article_of[candidate.parent]:
                is_wrapper = (
                    candidate.tag != "article"
                    and signature_scores[article, _get_element_signature(candidate)]
                    >= WRAPPER_RATIO * scores[article]
                )
            else:
                inside_score = scores[candidate] * penalized_weights[candidate.parent]
                outside_score = penalized_scores[root] - penalized_scores[candidate]
                is_wrapper = (
                    inside_score >= WRAPPER_RATIO * (inside_score + outside_score)
                    and article_block_counts[candidate] == article_block_counts[root]
                )
            if is_wrapper:
                self._marks[candidate] = MarkupPenalty.NONE

    def _weights_under(
        self, penalties: dict[Element, MarkupPenalty]
    ) -> dict[Element | None, float]:
        weights = {None: 1.0}
        for element in self.elements:
            weights[element] = weights[element.parent] * penalties[element]
        return weights

    def _totals(self, metric: Callable[[_Block], float]) -> Counter:
        totals = Counter()
        for block in self.blocks:
            totals[block.owner] += metric(block)
        for element in reversed(self.elements[1:]):
            totals[element.parent] += totals[element]
        return totals

    def _shares_above(self, owner: Element) -> dict[Element, float]:
        weights = {}
        container = _get_parent_block(owner) if owner.tag in PARAGRAPH_TAGS else owner
        for weight in ANCESTOR_WEIGHTS:
            if container:
                weights[container], container = weight, _get_parent_block(container)
        return weights | (
            {self._article_of[owner]: 1} if self._article_of[owner] else {}
        )


def _get_parent_block(element: Element) -> Element | None:
    """Return the nearest enclosing block element."""
    return element.parent and (element.parent.block or element.parent)


def _get_element_signature(element: Element) -> tuple[str, str]:
    """Return the tag and first class name. Additional class names are often instance-specific."""
    return element.tag, element.attributes.get("class", "").strip().partition(" ")[0]


def _names(element: Element) -> list[tuple[str, ...]]:
    """Tokenize each class name and the id, ignoring content modifiers such as ``has-sidebar``."""
    if not element.attributes:
        return []
    names = _CONTENT_MODIFIER_PATTERN.sub(
        "", f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}"
    )
    return [
        tuple(word.lower() for word in _NAME_TOKEN_PATTERN.findall(name))
        for name in names.split()
    ]


def _has_article_hint(element: Element) -> bool:
    return element.tag in ARTICLE_WORDS or any(
        not ARTICLE_WORDS.isdisjoint(name) for name in _names(element)
    )


def _get_markup_penalty(element: Element, in_article: bool) -> MarkupPenalty:
    attributes = element.attributes
    if (
        element.tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in attributes.get("style", "").replace(" ", "")
    ):
        return MarkupPenalty.DECLARED
    # Ignore class names and ids inside code, since they come from a syntax highlighter.
    if element.block and (element.block.tag == "pre" or element.parent.tag == "code"):
        return MarkupPenalty.NONE
    tag_penalty = (
        MarkupPenalty.LAYOUT
        if element.tag == "form" or element.tag == "article" and in_article
        else MarkupPenalty.NONE
    )
    return min([tag_penalty, *map(_get_name_penalty, _names(element))])


def _get_name_penalty(words: tuple[str, ...]) -> MarkupPenalty:
    """Classify a name by its last non-generic word: ``social-share`` is boilerplate, ``social-impact`` may not be."""
    head_word = next(
        (word for word in reversed(words) if word not in GENERIC_WORDS), ""
    )
    if head_word in NON_CONTENT_WORDS or head_word in LAYOUT_WORDS:
        return (
            MarkupPenalty.LAYOUT
            if NON_CONTENT_WORDS.isdisjoint(words)
            else MarkupPenalty.FOREIGN
        )
    return (
        MarkupPenalty.NONE
        if NON_CONTENT_WORDS.isdisjoint(words) and LAYOUT_WORDS.isdisjoint(words)
        else MarkupPenalty.HINTED
    )
