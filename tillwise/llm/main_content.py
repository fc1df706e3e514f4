"""Main content extraction: select the slots of a matched wrapper that contain a page's article.

Boilerplate is removed first. The article is the innermost element that contains most of the
remaining text along with its headline. Link lists and static template text in it are also dropped.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

from tillwise.llm.html_tokens import BOILERPLATE_MARKER, HEADING_TAGS, TEXT, get_tag
from tillwise.llm.wrappers import GROUP, Slot, Term

# Text counts as template text if it is identical on at least this number and fraction of pages.
# Wrappers count duplicate pages once, so duplicates do not turn their content into template text.
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.2
# Fraction of its parent's text an element needs to be the article, with and without a headline.
HEADLINED_SHARE, MAJOR_SHARE = 0.2, 0.6
# A block with more than this fraction of its text in links is treated as navigation.
LINK_DENSITY_THRESHOLD = 0.9

_BOX_TAGS = frozenset({"div", "section", "ul"})
_CONTAINER_TAGS = frozenset("article center div form main section table td tr".split())
_LANDMARK_TAGS = frozenset({"article", "main"})
_ARTICLE_NAME_RE = re.compile("article|content|entry|main|post|story")


@dataclass
class _Part:
    """An element or text node, with its slots and the tags whose content varies between pages.

    ``lists_records`` is true if it has repeated child containers, as a comment thread does.
    """

    label: str
    children: list["_Part"]
    slots: list[Slot]
    changing: set[str]
    lists_records: bool = False

    @property
    def tag(self) -> str:
        return get_tag(self.label)

    @property
    def is_thread(self) -> bool:
        """Whether this node is a list of records under a static caption."""
        return self.lists_records and not self.children[0].changing

    @cached_property
    def weight(self) -> float:
        return _weight(self.slots)

    @property
    def body_weight(self) -> float:
        """The text weight excluding the headline."""
        if self.tag == "h1":
            return 0.0
        return (
            sum(child.body_weight for child in self.children)
            if self.children
            else self.weight
        )


def select_content_indices(matched_term: Term) -> list[int]:
    """Return the sorted indices of the text nodes that make up the page's article."""
    n_pages = max((slot.pages for slot in _get_filled_slots(matched_term)), default=0)
    matched_term = _clear_rare_constants(
        matched_term, max(TEMPLATE_PAGES, TEMPLATE_SHARE * n_pages)
    )
    article = _remove_boilerplate(
        matched_term, _weight(_get_filled_slots(matched_term)), in_article=False
    )
    while narrowed := _narrow_to_article(article):
        article = narrowed
    return sorted(_places(article, drop_template=bool(article.changing)))


def _get_filled_slots(term: Term) -> list[Slot]:
    return [
        subterm.slot for subterm in term.walk() if subterm.slot and subterm.slot.places
    ]


def _clear_rare_constants(term: Term, min_pages: float) -> Term:
    """Clear ``constant`` on slots seen on too few pages to count as template text."""
    if term.slot and term.slot.pages < min_pages:
        return term._replace(slot=term.slot._replace(constant=0))
    parts = (_clear_rare_constants(part, min_pages) for part in term.parts)
    return term._replace(parts=tuple(parts))


def _weight(slots: list[Slot]) -> float:
    """Return the average non-link character count per page. Template text only breaks ties."""
    return sum(
        max(slot.chars - slot.link_chars, 1)
        / slot.pages
        * (1e-6 if slot.constant else 1)
        for slot in slots
    )


def _remove_boilerplate(term: Term, page_weight: float, in_article: bool) -> _Part:
    if term.label == TEXT:
        slots = [term.slot] if term.slot.places else []
        return _Part(TEXT, [], slots, set() if term.slot.constant else {TEXT})
    tag, child_terms = get_tag(term.label), term.children()
    if term.label.endswith(BOILERPLATE_MARKER):
        if "header" in term.label and in_article:
            child_terms = list(_iter_headings(term))
        elif not _wraps_main_content(term, page_weight):
            child_terms = []
    in_article = in_article or bool(_ARTICLE_NAME_RE.search(term.label))
    parts = (
        _remove_boilerplate(child, page_weight, in_article) for child in child_terms
    )
    children = [part for part in parts if part.slots]
    variable_tags = set().union(*(child.changing for child in children))
    slots = [slot for child in children for slot in child.slots]
    return _Part(
        term.label,
        children,
        slots,
        variable_tags and variable_tags | {tag},
        _is_record_list(term),
    )


def _is_record_list(term: Term) -> bool:
    """Check whether an element repeats a container, as a group or a fixed number of times."""
    grouped = [
        member for part in term.parts if part.label == GROUP for member in part.parts
    ]
    repeated = [
        left for left, right in pairwise(term.parts) if left.label == right.label
    ]
    return any(
        get_tag(subterm.label) in _CONTAINER_TAGS for subterm in grouped + repeated
    )


def _iter_headings(term: Term) -> Iterator[Term]:
    """Yield an element's outermost headings, skipping nested boilerplate other than headers."""
    for child in term.children():
        if get_tag(child.label) in HEADING_TAGS:
            yield child
        elif "header" in child.label or not child.label.endswith(BOILERPLATE_MARKER):
            yield from _iter_headings(child)


def _wraps_main_content(term: Term, page_weight: float) -> bool:
    """Check whether suspected boilerplate, such as a page-wide form, contains the article."""
    tag = get_tag(term.label)
    subtree_tags = {get_tag(subterm.label) for subterm in term.walk()}
    has_article = (
        {"h1", "main"} & subtree_tags
        or tag == "form"
        and {"h2", "p"} <= _find_variable_tags(term)
    )
    if tag not in _CONTAINER_TAGS or not has_article:
        return False
    return tag in _LANDMARK_TAGS or _weight(_get_filled_slots(term)) > page_weight / 2


def _find_variable_tags(term: Term) -> set[str]:
    """Return the tags within an element whose direct text is known to vary between pages."""
    return {
        get_tag(element.label)
        for element in term.walk()
        for child in element.children()
        if child.slot and child.slot.pages >= TEMPLATE_PAGES and not child.slot.constant
    }


def _narrow_to_article(part: _Part) -> _Part | None:
    """Narrow to the child, or headline and child, containing the whole article, or return None."""
    if part.tag == "article":
        return None
    containers = [child for child in part.children if child.tag in _CONTAINER_TAGS]
    if len(part.children) == 1:
        return _single_or_none(containers)

    # A thread next to content with its own heading is a comment section, regardless of its length.
    non_threads = [
        child
        for child in part.children
        if not (child.tag in _BOX_TAGS and child.is_thread)
    ]
    has_heading = "h1" not in part.changing and any(
        "h2" in child.changing for child in non_threads
    )
    if has_heading and len(non_threads) < len(part.children):
        slots = [slot for child in non_threads for slot in child.slots]
        return replace(part, children=non_threads, slots=slots)

    def find_dominant(children: list[_Part], min_fraction: float) -> _Part | None:
        return _single_or_none(
            [
                child
                for child in children
                if child.body_weight > min_fraction * part.weight
            ]
        )

    landmarks = [
        child for child in containers if _LANDMARK_TAGS & {child.tag, *child.changing}
    ]
    headline_parts = [child for child in part.children if "h1" in child.changing]
    landmark = _single_or_none(landmarks)
    if landmark and (landmark.tag == "main" or "h1" in landmark.changing):
        return landmark
    if headline_part := find_dominant(headline_parts, HEADLINED_SHARE):
        return headline_part
    if (
        landmark
        and find_dominant(landmarks, HEADLINED_SHARE)
        and len(part.children) > len(headline_parts) + 1
    ):
        return replace(part, children=[*headline_parts, landmark])
    has_prose = any(
        child.changing and child.tag in HEADING_TAGS | {"p"} for child in part.children
    )
    return (
        None if headline_parts or has_prose else find_dominant(containers, MAJOR_SHARE)
    )


def _single_or_none(parts: list[_Part]) -> _Part | None:
    return parts[0] if len(parts) == 1 else None


def _places(part: _Part, drop_template: bool) -> list[int]:
    if part.label == TEXT:
        return list(part.slots[0].places)
    content_parts = (
        child
        for child in part.children
        if not _is_boilerplate_block(child, drop_template)
    )
    return [index for child in content_parts for index in _places(child, drop_template)]


def _is_boilerplate_block(part: _Part, drop_template: bool) -> bool:
    """Check whether a block is a link list, static text, or records under a static caption."""
    is_named_paragraph = part.tag == "p" and part.label != "p"
    if not (part.tag in _BOX_TAGS or is_named_paragraph) or "h1" in part.changing:
        return False
    total_chars = sum(slot.chars for slot in part.slots)
    is_link_list = (
        sum(slot.link_chars for slot in part.slots)
        > LINK_DENSITY_THRESHOLD * total_chars
    )
    return is_link_list or drop_template and (part.is_thread or not part.changing)
