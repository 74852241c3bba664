"""Wrapper induction: infer union-free regular expressions over page tokens (after Crescenzi et al., VLDB 2001).

Each page starts as its own most specific wrapper. Aligning a wrapper with another page or wrapper generalises it just
enough to match both: differing text becomes a slot, a missing or extra element becomes optional, and recurring
elements become a repeated group. Tags are balanced, so each nesting level is aligned independently.
"""

import json
import math
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import accumulate, groupby, pairwise

TEXT_LABEL = "#text"

_MAX_CHILDREN = 48
_MAX_PAGE_DIGESTS = 3
_MAX_GROUP_LENGTH = 4
_REPEAT_DISSIMILARITY_THRESHOLD = 0.5
_DISSIMILAR_LENGTH_RATIO = 16

# Alignment cost of each edit operation, and the beam width as a cost margin over the best alignment.
_NEW_OPTIONAL = 1.1
_MADE_OPTIONAL = 1.0
_NEW_GROUP = 0.8
_POOR_FIT = 1.0
_SAME_TEXT = -0.5
_BEAM = 4.0


@dataclass(slots=True, eq=False)
class Term:
    """A text node or element subtree, with the statistics observed at its position.

    ``groups`` holds the first and last child index of each repeated group. While the term's full text is constant,
    ``digest`` is its hash and ``witnesses`` identifies a few distinct pages containing it. Only pages keep ``text``.
    ``weight`` and ``signposts`` are populated by consumers of the wrapper.
    """

    label: str
    digest: int | None = None
    chars: int = 0
    link_chars: int = 0
    count: int = 1
    optional: bool = False
    witnesses: tuple[int, ...] = ()
    groups: tuple[tuple[int, int], ...] = ()
    children: list["Term"] = field(default_factory=list)
    text: str = ""
    weight: float = 0.0
    signposts: frozenset[str] = frozenset()

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    @property
    def is_plain(self) -> bool:
        """Whether the term contains at most one text node and no child elements."""
        return not self.children or (
            len(self.children) == 1
            and self.children[0].label == TEXT_LABEL
            and not self.groups
        )

    @property
    def is_wildcard(self) -> bool:
        """Whether the term represents the rare classes of its tag."""
        return self.label.endswith(".*")

    @property
    def is_landmark(self) -> bool:
        """Whether the term's text is identical across multiple distinct pages."""
        return len(self.witnesses) > 1

    def expression(self) -> str:
        """Return a human-readable expression, where ``#slot`` is variable text and ``#text`` is constant text."""
        if self.label == TEXT_LABEL:
            return "#slot" if self.digest is None else TEXT_LABEL
        parts = [
            f"({child.expression()})?" if child.optional else child.expression()
            for child in self.children
        ]
        for first, last in self.groups:
            parts[first] = f"({parts[first]}"
            parts[last] = f"{parts[last]})+"
        return f"<{self.label}>{''.join(parts)}</{self.tag}>"

    def to_json(self) -> str:
        def encode_term(term: Term) -> list:
            stats = [
                term.digest,
                term.chars,
                term.link_chars,
                term.count,
                term.optional,
                term.witnesses,
            ]
            return [term.label, *stats, term.groups, term.children]

        return json.dumps(self, default=encode_term, separators=(",", ":"))

    @staticmethod
    def from_json(text: str) -> "Term":
        def decode_term(fields: list) -> Term:
            *scalar_fields, witnesses, groups, children = fields
            return Term(
                *scalar_fields,
                tuple(witnesses),
                tuple(map(tuple, groups)),
                [*map(decode_term, children)],
            )

        return decode_term(json.loads(text))


def page_to_wrapper(page: Term, page_digest: int) -> Term:
    """Convert a page to a wrapper in place. Very long child lists are collapsed up front to bound alignment cost."""
    page.text, page.witnesses = "", (page_digest,)
    for child in page.children:
        page_to_wrapper(child, page_digest)
    if len(page.children) > _MAX_CHILDREN:
        _collapse_repeats(page)
    return page


def generalise(wrapper: Term, other: Term) -> Term:
    """Extend ``wrapper`` in place to also accept everything ``other`` does. ``other`` must not be reused afterwards."""
    wrapper.count += other.count
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    wrapper.optional |= other.optional
    if wrapper.digest != other.digest:
        wrapper.digest, wrapper.witnesses = None, ()
    elif wrapper.digest is not None:
        wrapper.witnesses = tuple(
            sorted({*wrapper.witnesses, *other.witnesses})[:_MAX_PAGE_DIGESTS]
        )
    if _is_single_match(wrapper, other.children) and not other.groups:
        generalise(wrapper.children[0], other.children[0])
    elif wrapper.children or other.children:
        _generalise_children(wrapper, other)
    return wrapper


def align(wrapper: Term, tokens: list[Term]) -> list[int | None]:
    """Return each token's matching child index in ``wrapper``, or None, using beam search for the lowest edit cost."""
    if tokens is wrapper.children or _is_single_match(wrapper, tokens):
        return list(range(len(tokens)))
    terms = wrapper.children
    positions = defaultdict(list)
    for pos, term in enumerate(terms):
        positions[term.label].append(pos)
    skip_costs = list(
        accumulate(
            (0.0 if term.optional else _MADE_OPTIONAL for term in terms), initial=0.0
        )
    )
    group_start = {
        pos: first for first, last in wrapper.groups for pos in range(first, last + 1)
    }

    token_digests = {token.digest for token in tokens} - {None}
    beam: dict[int, tuple[float, tuple]] = {-1: (0.0, ())}
    for token in tokens:
        candidates = {
            prev: (cost + _NEW_OPTIONAL, (backpointer, None))
            for prev, (cost, backpointer) in beam.items()
        }
        for pos in positions.get(token.label) or (
            positions.get(_wildcard_label(token), ()) if token.count == 1 else ()
        ):
            match_cost = _fit(terms[pos], token, token_digests)
            for prev, (cost, backpointer) in beam.items():
                if pos > prev:
                    cost += match_cost + skip_costs[pos] - skip_costs[prev + 1]
                else:
                    cost += match_cost + (
                        0 if group_start.get(prev, len(terms)) <= pos else _NEW_GROUP
                    )
                if pos not in candidates or cost < candidates[pos][0]:
                    candidates[pos] = cost, (backpointer, pos)
        min_cost = min(cost for cost, _ in candidates.values())
        beam = {
            pos: state
            for pos, state in candidates.items()
            if state[0] <= min_cost + _BEAM
        }

    path, (_, backpointer) = (
        [],
        beam[min(beam, key=lambda pos: beam[pos][0] - skip_costs[pos + 1])],
    )
    while backpointer:
        backpointer, pos = backpointer
        path.append(pos)
    return path[::-1]


def _is_single_match(wrapper: Term, tokens: list[Term]) -> bool:
    return (
        len(wrapper.children) == 1 == len(tokens)
        and wrapper.children[0].label == tokens[0].label
    )


def _wildcard_label(term: Term) -> str:
    return TEXT_LABEL if term.label == TEXT_LABEL else f"{term.tag}.*"


def _fit(term: Term, token: Term, token_digests: set[int]) -> float:
    """Return the match cost. Constant text favours an exact match, especially if one exists in ``token_digests``."""
    if term.digest is not None and term.digest == token.digest:
        return _SAME_TEXT
    is_constant = term.is_landmark or token.is_landmark or term.digest in token_digests
    return _POOR_FIT * max(is_constant, _dissimilarity(term, token))


def _dissimilarity(reference: Term, other: Term) -> float:
    """Return 0 for two plain terms; otherwise up to 1 for differing child labels plus up to 1 for differing length."""
    if reference.is_plain and other.is_plain:
        return 0.0
    labels, other_labels = (
        {child.label for child in term.children} for term in (reference, other)
    )
    frequent = {
        child.label
        for term in (reference, other)
        for child in term.children
        if 2 * child.count > term.count
    }
    log_ratio = abs(
        math.log(
            (reference.chars / reference.count + 1) / (other.chars / other.count + 1),
            _DISSIMILAR_LENGTH_RATIO,
        )
    )
    return len(frequent - (labels & other_labels)) / max(1, len(frequent)) + min(
        1, log_ratio
    )


def _generalise_children(wrapper: Term, other: Term) -> None:
    existing = wrapper.children
    loops = _remap_loops(wrapper.groups, wrapper.children)
    old_structure = [term.optional for term in existing], wrapper.groups
    targets, added, prev = [], defaultdict(list), -1
    for token, pos in zip(other.children, align(wrapper, other.children), strict=True):
        if pos is None:
            token.optional = True
            added[prev].append(token)
            targets.append(token)
        else:
            targets.append(generalise(existing[pos], token))
            prev = pos
    wrapper.children = added[-1] + [
        term
        for pos, child in enumerate(existing)
        for term in (child, *added.get(pos, ()))
    ]
    _extend_to_accept_path(
        wrapper, targets, loops + _remap_loops(other.groups, targets)
    )
    if old_structure != ([term.optional for term in wrapper.children], wrapper.groups):
        _collapse_repeats(wrapper)
    if any(term.is_wildcard for term in wrapper.children):
        _merge_rare_classes(wrapper)


def _remap_loops(
    groups: tuple[tuple[int, int], ...], targets: list[Term]
) -> list[tuple[Term, Term]]:
    return [(targets[last], targets[first]) for first, last in groups]


def _extend_to_accept_path(
    wrapper: Term, path: list[Term], loops: list[tuple[Term, Term]]
) -> None:
    """Extend ``wrapper`` to accept ``path`` and ``loops``: back edges form groups, skipped terms become optional."""
    terms = wrapper.children
    positions = {term: pos for pos, term in enumerate(terms)}
    edges = {
        *pairwise([-1, *map(positions.get, path), len(terms)]),
        *((positions[src], positions[dst]) for src, dst in loops),
    }
    groups: list[tuple[int, int]] = []
    for first, last in sorted((dst, src) for src, dst in edges if dst <= src):
        if groups and first <= groups[-1][1]:
            first = groups[-1][0]
            last = max(last, groups.pop()[1])
        groups.append((first, last))
    wrapper.groups = tuple(groups)
    for src, dst in edges:
        skipped = terms[src + 1 : dst]
        if dst <= src:
            first, last = next(group for group in groups if group[1] >= src)
            skipped = terms[src + 1 : last + 1] + terms[first:dst]
        for term in skipped:
            term.optional = True


def _collapse_repeats(wrapper: Term) -> None:
    """Merge similar children into repeated groups once their count is known to vary.

    If too many remain, e.g. when classes differ between pages, a tag's rare classes are merged into a wildcard while
    each recurring class keeps its own term. This keeps the wrapper from growing with the number of pages.
    """
    while _merge_into_targets(wrapper, _find_merge_targets(wrapper)):
        pass
    if len(wrapper.children) > _MAX_CHILDREN:
        _merge_rare_classes(wrapper)
    if len(wrapper.children) > _MAX_CHILDREN:
        first_by_label: dict[str, Term] = {}
        _merge_into_targets(
            wrapper,
            [first_by_label.setdefault(term.label, term) for term in wrapper.children],
        )


def _merge_rare_classes(wrapper: Term) -> None:
    """Merge classes seen only once, or on a very small fraction of pages, into their tag's wildcard.

    A tag that occurs once per page, usually with a rare class, is treated as one element and all its classes are merged.
    """
    terms = wrapper.children
    label_counts = Counter()
    tag_counts = Counter()
    first_by_label = {}
    for term in terms:
        label_counts[term.label] += term.count
        tag_counts[term.tag] += term.count
    for term in terms:
        is_alias = (
            tag_counts[term.tag]
            == wrapper.count
            < 2 * label_counts[_wildcard_label(term)]
        )
        if term.label != term.tag and (
            is_alias
            or label_counts[term.label] <= max(1, wrapper.count / _MAX_CHILDREN)
        ):
            term.label = _wildcard_label(term)
    _merge_into_targets(
        wrapper,
        [
            first_by_label.setdefault(term.label, term) if term.is_wildcard else term
            for term in terms
        ],
    )


def _find_merge_targets(wrapper: Term) -> list[Term]:
    """Map each child to a nearby preceding sibling that it repeats, or to itself. Groups never span a landmark."""
    terms = wrapper.children
    varying = {
        term for first, last in wrapper.groups for term in terms[first : last + 1]
    }
    varying.update(
        term for term in terms if term.optional or len(terms) > _MAX_CHILDREN
    )
    targets, recent = [], []
    for term in terms:
        matches = [
            prev
            for prev in recent
            if prev.label == term.label and (prev in varying or term in varying)
        ]
        matches = [
            prev
            for prev in matches
            if not term.is_landmark
            and _dissimilarity(prev, term) < _REPEAT_DISSIMILARITY_THRESHOLD
        ]
        targets.append(matches[-1] if matches else term)
        if not matches:
            recent = [] if term.is_landmark else [*recent, term][-_MAX_GROUP_LENGTH:]
    return targets


def _merge_into_targets(wrapper: Term, targets: list[Term]) -> bool:
    """Merge each child into its target and return whether any were merged."""
    merges = [
        (target, term)
        for target, term in zip(targets, wrapper.children, strict=True)
        if target is not term
    ]
    is_interleaved = sum(1 for _ in groupby(targets)) > len(set(targets))
    for target, term in merges:
        # When only adjacent siblings merge, a missing repeat just means one fewer iteration, not an optional term.
        term.optional &= is_interleaved
        generalise(target, term)
    if merges:
        wrapper.children = list(dict.fromkeys(targets))
        _extend_to_accept_path(wrapper, targets, _remap_loops(wrapper.groups, targets))
    return bool(merges)
