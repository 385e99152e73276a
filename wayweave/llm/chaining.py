"""Chain and align the matches between two documents (based on Abouelhoda and Ohlebusch 2005)."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, product
from typing import NamedTuple

# Consecutive matching words needed to resynchronize two texts after a mismatch, and the skip offsets to try.
MIN_MATCH_WORDS = 3
_SKIPS = sorted(
    product(range(4), repeat=2), key=lambda skip: (max(skip), abs(skip[0] - skip[1]))
)[1:]


class Match(NamedTuple):
    """An exact match of ``length`` words, starting at ``x`` in a document and at ``y`` in its source."""

    x: int
    y: int
    length: int


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    n_edits: int


def find_collinear_chains(
    matches: Sequence[Match], gap_cost: float
) -> list[list[Match]]:
    """Partition matches into collinear chains, highest-scoring chain first.

    A chain's score is its matched word count minus ``gap_cost`` for each gap word in either text. The gap
    penalty decomposes into one term for each of the two matches, so a sweep over x finds the best
    predecessor as a prefix maximum over y.
    """
    y_ends = sorted({y + length for _, y, length in matches})
    score_tree = _MaxFenwickTree(len(y_ends))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    end_events = [(x + length, False, i) for i, (x, _, length) in enumerate(matches)]
    for _, is_start, i in sorted(
        end_events + [(match.x, True, i) for i, match in enumerate(matches)]
    ):
        x, y, length = matches[i]
        if is_start:
            best_score, predecessor = score_tree.among_first(bisect_right(y_ends, y))
            gain = best_score - gap_cost * (x + y)
            scores[i], predecessors[i] = (
                (length + gain, predecessor) if gain > 0 else (length, -1)
            )
        else:
            score_tree.offer(
                bisect_right(y_ends, y + length),
                (scores[i] + gap_cost * (x + y + 2 * length), i),
            )

    chains, is_unassigned = [], [True] * len(matches)
    for i in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while i >= 0 and is_unassigned[i]:
            chain.append(matches[i])
            is_unassigned[i], i = False, predecessors[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def extend_to_maximal_matches(
    a: Sequence[int], b: Sequence[int], chain: Sequence[Match]
) -> list[Match]:
    """Extend each match of a chain in both directions to a maximal exact match."""
    extended: list[Match] = []
    for x, y, length in chain:
        if (
            not extended
            or extended[-1].x - extended[-1].y != x - y
            or extended[-1].x + extended[-1].length < x
        ):
            n_left = _match_length(a, b, x - 1, y - 1, -1)
            extended.append(
                Match(
                    x - n_left,
                    y - n_left,
                    n_left + length + _match_length(a, b, x + length, y + length, 1),
                )
            )
    return extended


def align(
    a: Sequence[int],
    b: Sequence[int],
    matches: Sequence[Match],
    max_edit_rate: float,
    max_gap_edits: int,
) -> Iterator[Alignment]:
    """Extend maximal matches past small edits at both ends, and merge them across gaps within the edit limits.

    Each match is fully contained in one alignment, and no alignment exceeds ``max_edit_rate`` edits per word.
    """
    first, last = matches[0], matches[-1]
    left_matches = [*_iter_nearby_matches(a, b, first.x - 1, first.y - 1, -1)][::-1]
    current = None
    for x, y, length in (
        *left_matches,
        *matches,
        *_iter_nearby_matches(a, b, last.x + last.length, last.y + last.length, 1),
    ):
        if current:
            overlap = max(current.end - x, current.source_end - y, 0)
            edit_budget = min(
                max_gap_edits,
                int(max_edit_rate * (x + length - current.start)) - current.n_edits,
            )
            gap = a[current.end : x + overlap], b[current.source_end : y + overlap]
            if (
                current.start <= x
                and overlap < length
                and (n_edits := edit_distance(*gap, edit_budget)) is not None
            ):
                current = current._replace(
                    end=x + length,
                    source_end=y + length,
                    n_edits=current.n_edits + n_edits,
                )
                continue
            yield current
        current = Alignment(x, x + length, y, y + length, 0)
    yield current


def find_longest_alignments(
    a: list[int],
    b: list[int],
    matches: Sequence[Match],
    max_edit_rate: float,
    max_gap_edits: int,
) -> Iterator[Alignment]:
    """Yield the longest alignment within the edit limits through each maximal match not already covered.

    Unlike :func:`align`, this applies the edit rate only to the full alignment, so edits may cluster at either end.
    """
    covered_end = 0
    for x, y, length in matches:
        if x + length > covered_end:
            left_extensions = _find_gap_extensions(
                a, b, x - 1, y - 1, -1, max_edit_rate, max_gap_edits
            )
            right_extensions = _find_gap_extensions(
                a, b, x + length, y + length, 1, max_edit_rate, max_gap_edits
            )
            # Suffix minimum, over the right extensions, of the edits in excess of the allowed rate.
            min_excess = [
                *accumulate(
                    (
                        n - max_edit_rate * span
                        for n, span, _ in reversed(right_extensions)
                    ),
                    min,
                )
            ][::-1]
            best = Alignment(x, x + length, y, y + length, 0)
            for n_edits, left_a, left_b in left_extensions:
                n_feasible = bisect_right(
                    min_excess, max_edit_rate * (left_a + length) - n_edits + 1e-9
                )
                right_edits, right_a, right_b = right_extensions[max(n_feasible - 1, 0)]
                n_words = left_a + length + right_a
                n_edits = n_edits + right_edits
                if (
                    n_words > best.end - best.start
                    and n_edits <= max_edit_rate * n_words
                ):
                    best = Alignment(
                        x - left_a,
                        x + length + right_a,
                        y - left_b,
                        y + length + right_b,
                        n_edits,
                    )
            covered_end = best.end
            yield best


def find_all_alignments(
    a: Sequence[int],
    b: Sequence[int],
    min_words: int,
    max_edit_rate: float,
    max_gap_edits: int,
) -> Iterator[Alignment]:
    """Yield every span of ``a`` that a chain of maximal matches aligns within the limits, omitting nested spans.

    Each match tracks the chains ending in it. Dominated chains, which start later and have no larger
    remaining edit budget, are pruned.
    """
    matches = sorted(_find_all_maximal_matches(a, b))
    if (
        not matches
        or max(x + length for x, _, length in matches) - matches[0].x < min_words
    ):
        return
    by_diagonal = defaultdict(list)
    alignments = []
    max_gap = max_gap_words(max_gap_edits)
    shifts = sorted(range(-max_gap_edits, max_gap_edits + 1), key=abs)

    def dominates(chain: tuple, other: tuple) -> bool:
        return chain[0] <= other[0] and chain[2] - other[2] <= max_edit_rate * (
            other[0] - chain[0]
        )

    def extend_and_prune(
        prev_chains: list[tuple], extra_edits: int, frontier: list[tuple]
    ) -> list[tuple]:
        extended = (
            (start, source_start, n_edits + extra_edits)
            for start, source_start, n_edits in prev_chains
        )
        return [
            chain
            for chain in extended
            if not any(dominates(other, chain) for other in frontier)
        ]

    for x, y, length in matches:
        chains = [(x, y, 0)]
        for shift in shifts:
            for prev_match, prev_chains in reversed(by_diagonal.get(x - y + shift, ())):
                end = prev_match.x + prev_match.length
                source_end = prev_match.y + prev_match.length
                if max(x - end, y - source_end) > max_gap:
                    break
                overlap = max(end - x, source_end - y, 0)
                if overlap >= min(length, prev_match.length) or not extend_and_prune(
                    prev_chains, max(abs(shift), 1), chains
                ):
                    continue
                n_edits = edit_distance(
                    a[end : x + overlap], b[source_end : y + overlap], max_gap_edits
                )
                for chain in (
                    ()
                    if n_edits is None
                    else extend_and_prune(prev_chains, n_edits, chains)
                ):
                    chains = [
                        chain,
                        *(other for other in chains if not dominates(chain, other)),
                    ]
        by_diagonal[x - y].append((Match(x, y, length), chains))
        for start, source_start, n_edits in chains:
            if x + length - start >= min_words and n_edits <= max_edit_rate * (
                x + length - start
            ):
                alignments.append(
                    Alignment(start, x + length, source_start, y + length, n_edits)
                )

    covered_end = 0
    for alignment in sorted(
        alignments,
        key=lambda candidate: (candidate.start, -candidate.end, candidate.n_edits),
    ):
        if alignment.end > covered_end:
            covered_end = alignment.end
            yield alignment


def max_gap_words(n_edits: int) -> int:
    """Return the longest gap between matches, in words, that ``n_edits`` edits can produce."""
    return MIN_MATCH_WORDS * (n_edits - 1) + 1


def edit_distance(a: Sequence[int], b: Sequence[int], limit: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``limit`` (Ukkonen 1985)."""
    target_diagonal = len(a) - len(b)
    furthest = {0: -1}
    for n_edits in range(limit + 1):
        remaining = limit - n_edits
        previous = furthest
        furthest = {}
        for diagonal in range(
            max(-n_edits, -len(b), target_diagonal - remaining),
            min(n_edits, len(a), target_diagonal + remaining) + 1,
        ):
            x = max(
                previous.get(diagonal - 1, -2) + 1,
                previous.get(diagonal, -2) + 1,
                previous.get(diagonal + 1, -1),
            )
            x = min(x, len(a), len(b) + diagonal)
            furthest[diagonal] = x + _match_length(a, b, x, x - diagonal, 1)
        if furthest.get(target_diagonal) == len(a):
            return n_edits
    return None


def _find_gap_extensions(
    a: list[int],
    b: list[int],
    x: int,
    y: int,
    step: int,
    max_edit_rate: float,
    max_gap_edits: int,
) -> list[tuple[int, int, int]]:
    """Return ``(edits, words in a, words in b)`` for gapped extensions in direction ``step`` that end in a match.

    Each additional edit advances the furthest-reaching point on every diagonal. Diagonals that fall far behind
    are pruned, which keeps the search banded.
    """
    extensions = [(0, 0, 0)]
    band_width = max_gap_words(max_gap_edits) + MIN_MATCH_WORDS
    slice_a, slice_b = (
        (
            slice(pos, pos + band_width)
            if step > 0
            else slice(max(pos + 1 - band_width, 0), pos + 1)
        )
        for pos in (x, y)
    )
    if set(_iter_kmers(a[slice_a])).isdisjoint(_iter_kmers(b[slice_b])):
        return extensions
    remaining_a, remaining_b = (len(a) - x, len(b) - y) if step > 0 else (x + 1, y + 1)
    furthest, n_edits = {0: 0}, 0
    while (
        furthest
        and n_edits
        < min(extensions[-1][0], max_edit_rate * extensions[-1][1] + max_gap_edits)
        + max_gap_edits
    ):
        previous = furthest
        furthest = {}
        n_edits = n_edits + 1
        cutoff = max(previous.values()) - band_width
        for diagonal in range(min(previous) - 1, max(previous) + 2):
            i = max(
                previous.get(diagonal - 1, -2) + 1,
                previous.get(diagonal, -2) + 1,
                previous.get(diagonal + 1, -1),
            )
            if (
                max(cutoff, diagonal, 0)
                <= i
                <= min(remaining_a, remaining_b + diagonal)
            ):
                n_matched = _match_length(
                    a, b, x + step * i, y + step * (i - diagonal), step
                )
                furthest[diagonal] = i = i + n_matched
                if n_matched >= MIN_MATCH_WORDS and i > extensions[-1][1]:
                    extensions.append((n_edits, i, i - diagonal))
    return extensions


def _iter_kmers(words: Sequence[int]) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(MIN_MATCH_WORDS)))


def _find_all_maximal_matches(a: Sequence[int], b: Sequence[int]) -> Iterator[Match]:
    """Yield all maximal matches of at least ``MIN_MATCH_WORDS`` words. Each starts where the preceding words differ."""
    kmers_a = [*_iter_kmers(a)]
    kmers_b = [*_iter_kmers(b)]
    positions = {kmer: defaultdict(list) for kmer in set(kmers_a).intersection(kmers_b)}
    for y, kmer in enumerate(kmers_b):
        if kmer in positions:
            positions[kmer][b[y - 1] if y else None].append(y)
    for x, kmer in enumerate(kmers_a):
        for prev_word, starts in positions[kmer].items() if kmer in positions else ():
            if not x or prev_word != a[x - 1]:
                yield from (Match(x, y, _match_length(a, b, x, y, 1)) for y in starts)


def _iter_nearby_matches(
    a: Sequence[int], b: Sequence[int], x: int, y: int, step: int
) -> Iterator[Match]:
    """Yield successive matches in direction ``step`` from a mismatch, skipping at most a few words before each."""
    while True:
        for skip_x, skip_y in _SKIPS:
            if (
                length := _match_length(
                    a, b, x + step * skip_x, y + step * skip_y, step
                )
            ) >= MIN_MATCH_WORDS:
                break
        else:
            return
        x = x + step * (skip_x + length)
        y = y + step * (skip_y + length)
        yield (
            Match(x - length, y - length, length)
            if step > 0
            else Match(x + 1, y + 1, length)
        )


def _match_length(a: Sequence[int], b: Sequence[int], x: int, y: int, step: int) -> int:
    start = x
    while 0 <= x < len(a) and 0 <= y < len(b) and a[x] == b[y]:
        x, y = x + step, y + step
    return abs(x - start)


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over ``(score, match)`` entries, indexed from 1 to n."""

    _NOTHING = (float("-inf"), -1)

    def __init__(self, size: int):
        self._best = [self._NOTHING] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        while index < len(self._best):
            self._best[index] = max(self._best[index], entry)
            index += index & -index

    def among_first(self, prefix_length: int) -> tuple[float, int]:
        best = self._NOTHING
        while prefix_length:
            best = max(best, self._best[prefix_length])
            prefix_length &= prefix_length - 1
        return best
