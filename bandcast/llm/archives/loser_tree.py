"""K-way merge using a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")


def merge_sorted(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Lazily merge sorted runs, breaking ties by run order. Items must not be None.

    Run ``r`` is leaf ``k + r`` of a binary tree, and each internal node stores the run that lost
    the comparison there. Replacing the winner takes one comparison per level, from leaf to root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(runs)
    if not k:
        return

    def precedes(run: int, other: int) -> bool:
        if heads[run] is None or heads[other] is None:
            return heads[other] is None
        return heads[run] <= heads[other] if run < other else heads[run] < heads[other]

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in reversed(range(1, k)):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (k + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
