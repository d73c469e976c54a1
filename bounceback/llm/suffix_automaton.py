"""Periodic run detection in word sequences, using a suffix automaton whose suffix links form a link-cut tree.

The suffixes of the input so far lie on one path of suffix links. Each state's colour is the end position of its last
occurrence, and states of one colour form a preferred path, stored as a splay tree (Sleator and Tarjan, 1983).
Appending a word accesses and recolours the new path, which visits amortized O(log n) preferred paths.
"""

from collections.abc import Hashable, Iterable, Iterator

_NONE, _ROOT = 0, 1


def find_periodic_runs(
    words: Iterable[Hashable], min_length: int, min_periods: int
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each maximal run meeting both minimums, sorted by start and period.

    A suffix completes a square if the distance to its previous end position is at most its length, and that distance
    is the period. Using the longest suffix with that previous end extends the square to the left. Each later word that
    yields the same start and period extends it to the right.
    """
    automaton, run_lengths = SuffixAutomaton(), {}
    for end, word in enumerate(words, start=1):
        for previous_end, match_length in automaton.append(word):
            period = end - previous_end
            length = match_length + period
            if length >= min_periods * period and length >= min_length:
                run_lengths[end - length, period] = length
    return [
        (start, length, period)
        for (start, period), length in sorted(run_lengths.items())
    ]


class SuffixAutomaton:
    """An online suffix automaton whose states index parallel lists. A preferred path's colour is at its splay root."""

    def __init__(self):
        self._last = _ROOT
        self._moves: list[dict[Hashable, int]] = [{}, {}]
        self._length = [0, 0]
        self._link = [_NONE] * 2
        self._colour = [0, 0]
        # Left child, right child and parent in the splay tree. For a splay root, ``_above`` is the path-parent pointer.
        self._shorter = [_NONE] * 2
        self._longer = [_NONE] * 2
        self._above = [_NONE] * 2

    def append(self, word: Hashable) -> list[tuple[int, int]]:
        """Append a word. Return each position where a suffix last ended, with the length of the longest such suffix."""
        transitions = self._moves
        length = self._length
        link = self._link
        state = self._last
        new_state = self._new_state(length[self._last] + 1, {})
        while state and word not in transitions[state]:
            transitions[state][word] = new_state
            state = link[state]
        suffix = transitions[state][word] if state else _ROOT
        if state and length[suffix] > length[state] + 1:
            original = suffix
            suffix = self._split(suffix, length[state] + 1)
            while state and transitions[state][word] == original:
                transitions[state][word] = suffix
                state = link[state]
        link[new_state] = self._above[new_state] = suffix
        self._last = new_state
        return list(self._access(new_state))

    def _new_state(self, length: int, transitions: dict[Hashable, int]) -> int:
        for fields in (
            self._link,
            self._colour,
            self._shorter,
            self._longer,
            self._above,
        ):
            fields.append(_NONE)
        self._length.append(length)
        self._moves.append(transitions)
        return len(self._moves) - 1

    def _split(self, state: int, length: int) -> int:
        """Move a state's suffixes of up to ``length`` words into a clone, inserted just before it on its preferred path."""
        clone = self._new_state(length, self._moves[state].copy())
        self._link[clone], self._link[state] = self._link[state], clone
        self._splay(state)
        left_child = self._shorter[state]
        self._shorter[clone], self._above[left_child] = left_child, clone
        self._shorter[state], self._above[clone] = clone, state
        return clone

    def _access(self, new_state: int) -> Iterator[tuple[int, int]]:
        """Merge the path from a new state to the root into one preferred path, yielding each part's colour and length."""
        splay_root = new_state
        colour = self._colour
        right = self._longer
        while state := self._above[splay_root]:
            self._splay(state)
            yield colour[state], self._length[state]
            colour[right[state]] = colour[state]
            right[state], splay_root = splay_root, state
        colour[splay_root] = self._length[new_state]
        self._splay(new_state)

    def _splay(self, state: int) -> None:
        left = self._shorter
        right = self._longer
        parents = self._above
        while left[parent := parents[state]] == state or right[parent] == state:
            grandparent = parents[parent]
            if left[grandparent] == parent or right[grandparent] == parent:
                self._rotate(
                    parent
                    if (left[grandparent] == parent) == (left[parent] == state)
                    else state
                )
            self._rotate(state)

    def _rotate(self, state: int) -> None:
        left = self._shorter
        right = self._longer
        parents = self._above
        parent = parents[state]
        grandparent = parents[parent]
        if left[grandparent] == parent:
            left[grandparent] = state
        elif right[grandparent] == parent:
            right[grandparent] = state
        same_side, opposite_side = (
            (left, right) if left[parent] == state else (right, left)
        )
        inner_child = same_side[parent] = opposite_side[state]
        opposite_side[state] = parents[inner_child] = parent
        parents[parent], parents[state] = state, grandparent
        self._colour[state] = self._colour[parent]
