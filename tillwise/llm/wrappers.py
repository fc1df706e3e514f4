"""Wrapper induction: infer a union-free regular expression that matches a site's pages.

One page's token stream is the initial wrapper. Aligning it with another resolves each mismatch:
differing texts become a slot, and unmatched elements become a repeated group if they repeat the
preceding terms, or optional otherwise (Crescenzi, Mecca and Merialdo, 2001). Two wrappers align
the same way, so a site's pages can be reduced in any number of partitions and then merged.
"""

import hashlib
import json
import zlib
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import count, starmap
from typing import NamedTuple

from tillwise.llm.html_tokens import END, TEXT

ROOT, GROUP = "page", "+"
# Maximum lookback, in alignment steps, for the group that an unmatched element repeats.
_MAX_GROUP_LENGTH = 8


class Slot(NamedTuple):
    """Statistics for one text position. ``constant`` is the text's hash if it never varies, else 0.

    ``places`` holds text indices of the page being matched, which does not affect the statistics.
    """

    pages: int = 0
    chars: int = 0
    link_chars: int = 0
    constant: int = 0
    places: tuple[int, ...] = ()

    def merged(self, other: "Slot", same_pages: bool = False) -> "Slot":
        """Merge two slots from different pages, or from two positions in the same pages."""
        constants = {slot.constant for slot in (self, other) if slot.pages}
        return Slot(
            max(self.pages, other.pages) if same_pages else self.pages + other.pages,
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            constants.pop() if len(constants) == 1 else 0,
            self.places + other.places,
        )


class Term(NamedTuple):
    """A tree node: an element containing ``parts``, a `GROUP` repeating them, or a `TEXT` slot."""

    label: str
    parts: tuple["Term", ...] = ()
    optional: bool = False
    slot: Slot | None = None

    def members(self) -> tuple["Term", ...]:
        """Return the parts if this term is a group, otherwise just the term itself."""
        return self.parts if self.label == GROUP else (self,)

    def children(self) -> list["Term"]:
        """Return the direct child elements and texts, flattening repeated groups."""
        return [member for part in self.parts for member in part.members()]

    def walk(self) -> Iterator["Term"]:
        """Yield this term and all of its descendants."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.parts

    def expression(self) -> str:
        """A readable form, such as ``<ul>(<li>#slot</>)+</>``."""
        body = "".join(part.expression() for part in self.parts)
        if self.label == GROUP:
            return f"({body}){'*' if self.optional else '+'}"
        if self.label == TEXT:
            body = "#fixed" if self.slot.constant else "#slot"
        else:
            body = f"<{self.label}>{body}</>"
        return f"({body})?" if self.optional else body


def build_literal_wrapper(tokens: Iterable[str], slots: Iterable[Slot]) -> Term:
    """Build a wrapper that matches exactly this balanced token stream, with one slot per text."""
    slots = iter(slots)
    label_stack = []
    parts_stack = [[]]
    for token in tokens:
        if token == TEXT:
            parts_stack[-1].append(Term(TEXT, slot=next(slots)))
        elif token == END:
            children = tuple(parts_stack.pop())
            parts_stack[-1].append(Term(label_stack.pop(), children))
        else:
            label_stack.append(token)
            parts_stack.append([])
    return Term(ROOT, tuple(parts_stack[0]))


def generalize(left: Term, right: Term, same_pages: bool = False) -> Term:
    """Merge two terms with the same label into one that matches anything either matches."""
    optional = left.optional or right.optional
    if left.label == TEXT:
        return Term(TEXT, (), optional, left.slot.merged(right.slot, same_pages))
    return Term(
        left.label, _align_siblings(left.parts, right.parts, same_pages), optional
    )


def generalize_all(terms: Sequence[Term]) -> Term:
    """Merge one or more wrappers from different pages into one that covers them all."""
    return _tree_generalize(terms, same_pages=False)


def encode(wrapper: Term) -> bytes:
    """Serialize a wrapper to compressed JSON for storage."""
    return _serialize(wrapper)


def decode(encoded: bytes) -> Term:
    """Deserialize a wrapper produced by `encode`."""

    def build_term(label: str, parts: list, optional: bool, slot: list | None) -> Term:
        return Term(
            label,
            tuple(starmap(build_term, parts)),
            optional,
            slot and Slot(*slot[:-1]),
        )

    return build_term(*_deserialize(encoded))


def hash_label_paths(tokens: Iterable[str]) -> list[bytes]:
    """Return a hash of each distinct root-to-token label path in a balanced token stream."""
    path_stack, seen = [b""], set()
    for token in tokens:
        if token == END:
            path_stack.pop()
        else:
            seen.add(path := _path(path_stack[-1], token))
            if token != TEXT:
                path_stack.append(path)
    return sorted(seen)


def split(wrapper: Term, max_terms: int) -> tuple[bytes, dict[bytes, bytes]]:
    """Split a wrapper into a trunk of up to ``max_terms`` of the most common terms, and branches.

    Branches are keyed as in `hash_label_paths`. Each term is stored by ID, with its parent's ID.
    """
    branches = defaultdict(dict)
    page_counts = Counter()
    id_counter = count(1)

    def visit(term: Term, path: bytes, parent_id: int) -> int:
        term_id = next(id_counter)
        max_pages = term.slot.pages if term.slot else 0
        branches[path][term_id] = parent_id, term._replace(parts=())
        for part in term.parts:
            container_id = next(id_counter) if part.label == GROUP else term_id
            for member in part.members():
                child_path = _path(path, member.label)
                if part.label == GROUP:
                    branches[child_path][container_id] = term_id, part._replace(
                        parts=()
                    )
                max_pages = max(max_pages, visit(member, child_path, container_id))
        page_counts[path] = max(page_counts[path], max_pages)
        return max_pages

    visit(wrapper, b"", 0)
    trunk = branches.pop(b"")
    # The sort is stable, so a parent path always precedes its children.
    for path in sorted(branches, key=lambda path: -page_counts[path]):
        if page_counts[path] < 2 or len(trunk) + len(branches[path]) > max_terms:
            break
        trunk |= branches.pop(path)
    return _serialize(trunk), {
        path: _serialize(branch) for path, branch in branches.items()
    }


def attach_branches(trunk: bytes, *branches: bytes) -> Term:
    """Rebuild a wrapper from the trunk returned by `split` and the given branches."""
    terms = {
        int(key): term
        for blob in (trunk, *branches)
        for key, term in _deserialize(blob).items()
    }
    children_by_parent = defaultdict(list)
    for term_id in sorted(terms, reverse=True):
        parent_id, (label, _, optional, slot) = terms[term_id]
        parts = tuple(reversed(children_by_parent.pop(term_id, ())))
        children_by_parent[parent_id].append(
            Term(label, parts, optional, slot and Slot(*slot[:-1]))
        )
    return children_by_parent[0][0]


def _path(parent: bytes, label: str) -> bytes:
    return hashlib.blake2b(parent + label.encode(), digest_size=16).digest()


def _serialize(value: tuple | dict) -> bytes:
    return zlib.compress(json.dumps(value).encode())


def _deserialize(encoded: bytes) -> list | dict:
    return json.loads(zlib.decompress(encoded))


def _member_labels(term: Term) -> set[str]:
    return {member.label for member in term.members()}


class _AlignmentStep:
    """The left and right terms that are merged into a single output term."""

    def __init__(self):
        self.sides: tuple[list[Term], list[Term]] = ([], [])
        self.labels: set[str] = set()
        self.repeats = False

    def take(self, side: int, term: Term) -> None:
        self.repeats |= term.label == GROUP or bool(self.sides[side])
        self.sides[side].append(term)
        self.labels |= _member_labels(term)

    def term(self, same_pages: bool) -> Term:
        optional = any(all(term.optional for term in side) for side in self.sides)
        if self.repeats:
            bodies = [_build_group_body(side) for side in self.sides if side]
            return Term(
                GROUP,
                _build_group_body([Term(GROUP, body) for body in bodies], same_pages),
                optional,
            )
        terms = [*self.sides[0], *self.sides[1]]
        return _tree_generalize(terms, same_pages)._replace(optional=optional)


def _align_siblings(
    left: Sequence[Term], right: Sequence[Term], same_pages: bool
) -> tuple[Term, ...]:
    """Align two sibling lists, merging matches and making mismatches repeated or optional."""
    if len(left) == len(right) and all(
        a.label == b.label != GROUP for a, b in zip(left, right)
    ):
        return tuple(generalize(a, b, same_pages) for a, b in zip(left, right))

    queues, steps = (deque(left), deque(right)), []
    remaining = [
        Counter(label for term in side for label in _member_labels(term))
        for side in queues
    ]

    def advance(side: int) -> None:
        remaining[side].subtract(_member_labels(queues[side][0]))
        steps[-1].take(side, queues[side].popleft())

    while any(queues):
        heads = {
            side: _member_labels(queue[0]) for side, queue in enumerate(queues) if queue
        }
        group_labels = steps[-1].labels if steps and steps[-1].repeats else set()
        repeating_sides = [side for side in heads if heads[side] & group_labels]
        if repeating_sides:
            advance(repeating_sides[0])
        elif len(heads) == 2 and heads[0] & heads[1]:
            steps.append(_AlignmentStep())
            advance(0)
            advance(1)
        else:
            matches_later = {
                side: any(remaining[1 - side][label] for label in heads[side])
                for side in heads
            }
            unmatched_side = min(
                heads, key=lambda side: (matches_later[side], -len(queues[side]))
            )
            _open_repeat_step(steps, heads[unmatched_side])
            advance(unmatched_side)
    return tuple(step.term(same_pages) for step in steps)


def _open_repeat_step(steps: list[_AlignmentStep], labels: set[str]) -> None:
    """Merge trailing ``steps`` into the group an unmatched term repeats, or append a new step."""
    lookback = range(max(len(steps) - _MAX_GROUP_LENGTH, 0), len(steps))
    group_start = max((i for i in lookback if steps[i].labels & labels), default=None)
    if group_start is None:
        steps.append(_AlignmentStep())
        return
    group_labels = set().union(*(step.labels for step in steps[group_start:]))
    while group_start and steps[group_start - 1].labels <= group_labels:
        group_start -= 1
    for step in steps[group_start + 1 :]:
        for side, terms in enumerate(step.sides):
            for term in terms:
                steps[group_start].take(side, term)
    del steps[group_start + 1 :]
    steps[group_start].repeats = True


def _build_group_body(
    terms: Sequence[Term], same_pages: bool = True
) -> tuple[Term, ...]:
    """Merge terms into one group part per label, marked optional if there are several labels."""
    by_label: dict[str, list[Term]] = {}
    for term in terms:
        for member in term.members():
            by_label.setdefault(member.label, []).append(member)
    members = (
        _tree_generalize(label_terms, same_pages) for label_terms in by_label.values()
    )
    return tuple(member._replace(optional=len(by_label) > 1) for member in members)


def _tree_generalize(terms: Sequence[Term], same_pages: bool) -> Term:
    """Generalize terms with a tree reduction to avoid quadratic time on long lists."""
    if len(terms) > 2:
        terms = [_tree_generalize(terms[half::2], same_pages) for half in (0, 1)]
    return reduce(lambda left, right: generalize(left, right, same_pages), terms)
