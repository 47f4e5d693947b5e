"""Plan how to pack pieces into sequences using only a histogram of piece lengths.

Pieces of equal length are interchangeable, so a plan lists patterns and how often each is used.
Its size depends on the capacity of a sequence, and not on the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice, repeat
from operator import attrgetter


@dataclass(frozen=True)
class Pattern:
    """A layout used by ``n_sequences``: piece counts in ``lengths``, free capacity in ``room``."""

    lengths: Counter[int]
    n_sequences: int
    room: int

    def extended(self, length: int, n_pieces: int, n_sequences: int) -> "Pattern":
        """Return a pattern for ``n_sequences``, each with ``n_pieces`` more of this length."""
        lengths = self.lengths + Counter({length: n_pieces})
        return Pattern(lengths, n_sequences, self.room - length * n_pieces)


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns covering all pieces: provably optimal ones first, then best-fit ones."""
    fixed, remaining = fix_dominant_sets(counts, capacity)
    return fixed + best_fit_decreasing(remaining, capacity)


def fix_dominant_sets(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], Counter[int]]:
    """Return provably optimal patterns of up to three pieces, and the remaining piece counts.

    A set dominates another if the other's pieces can be grouped to fit into its own pieces. If
    one set dominates all others containing a given piece, some optimal packing uses it. Removing
    pieces only eliminates competing sets, so it is reused until its pieces run out. See
    Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
    """
    remaining, fixed = _RemainingPieces(counts), []
    while True:
        n_fixed = len(fixed)
        for length in remaining.lengths[::-1]:
            while remaining.counts[length] and (
                dominant := _find_dominant_set(remaining, length, capacity)
            ):
                lengths = Counter(dominant)
                fixed.append(
                    Pattern(
                        lengths, remaining.take_all(lengths), capacity - sum(dominant)
                    )
                )
        if len(fixed) == n_fixed:
            return fixed, +remaining.counts


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign each piece, longest first, to the sequence where it leaves the least free capacity."""
    get_room = attrgetter("room")
    patterns = [Pattern(Counter(), sum(counts.values()), capacity)]
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            # A sequence remains the best fit until no more pieces of this length fit in it.
            best_fit = patterns.pop(bisect_left(patterns, length, key=get_room))
            n_per_sequence = min(best_fit.room // length, n_remaining)
            n_filled = min(best_fit.n_sequences, n_remaining // n_per_sequence)
            n_remaining -= n_per_sequence * n_filled
            insort(
                patterns,
                best_fit.extended(length, n_per_sequence, n_filled),
                key=get_room,
            )
            if n_unchanged := best_fit.n_sequences - n_filled:
                insort(
                    patterns, best_fit.extended(length, 0, n_unchanged), key=get_room
                )
    return [pattern for pattern in patterns if pattern.lengths]


class _RemainingPieces:
    """A multiset of the lengths of pieces not yet assigned to a sequence."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self.lengths = sorted(self.counts)

    def shortest(
        self, n_pieces: int, exclude: list[int], longer_than: int = 0
    ) -> list[int]:
        """Return up to ``n_pieces`` of the shortest pieces whose length exceeds ``longer_than``."""
        indices = range(bisect_right(self.lengths, longer_than), len(self.lengths))
        return list(islice(self._pieces(indices, exclude, n_pieces), n_pieces))

    def downward(self, max_length: int, exclude: list[int]) -> Iterator[int]:
        """Iterate over the available lengths up to ``max_length`` in descending order."""
        return self._pieces(
            range(bisect_right(self.lengths, max_length))[::-1], exclude, 1
        )

    def longest(self, max_length: int, exclude: list[int]) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        return next(self.downward(max_length, exclude), 0)

    def take_all(self, lengths: Counter[int]) -> int:
        """Remove as many copies of a set of pieces as possible, and return the number of copies."""
        n_copies = min(
            self.counts[length] // n_pieces for length, n_pieces in lengths.items()
        )
        for length, n_pieces in lengths.items():
            self.counts[length] -= n_copies * n_pieces
            if not self.counts[length]:
                self.lengths.remove(length)
        return n_copies

    def _pieces(
        self, indices: range, exclude: list[int], max_copies: int
    ) -> Iterator[int]:
        for length in map(self.lengths.__getitem__, indices):
            yield from repeat(
                length, min(max_copies, self.counts[length] - exclude.count(length))
            )


def _find_dominant_set(
    remaining: _RemainingPieces, piece: int, capacity: int
) -> list[int]:
    """Return a set of up to three pieces that dominates all others containing ``piece``, or []."""
    room = capacity - piece
    second = remaining.longest(room, [piece])
    if not second:
        return [piece]
    if second == room:
        return [piece, second]

    def can_fit(n_pieces: int, longer_than: int = 0) -> bool:
        shortest = remaining.shortest(n_pieces, [piece], longer_than)
        return len(shortest) == n_pieces and sum(shortest) <= room

    if not can_fit(2):
        return [piece, second]
    if can_fit(3):
        return []
    # A competing pair is dominated if its shorter piece fits in `third`, or both fit in `second`.
    third = remaining.longest(room - second, [piece, second])
    if can_fit(2, longer_than=third):
        for longer in remaining.downward(second, [piece]):
            shorter = remaining.longest(min(longer, room - longer), [piece, longer])
            if shorter > third and longer + shorter > second:
                return []
    return [piece, second, third] if third else [piece, second]
