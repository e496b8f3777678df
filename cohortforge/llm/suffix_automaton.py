"""A suffix automaton over many word sequences that knows the first document of every subsequence."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """All subsequences of the added passages, each with the smallest id of a passage that holds it.

    A state stands for subsequences that end in the same places; its suffix link leads to the longest
    shorter ending that also occurs elsewhere. States number at most twice the words added.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[bytes]]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [float("inf")]
        for owner, words in passages:
            state = 0
            for word in words:
                state = self._append(state, word)
                self.first[state] = min(self.first[state], owner)
        # A subsequence occurs wherever a longer one ending with it does.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            up = self.link[state]
            self.first[up] = min(self.first[up], self.first[state])

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.first.append(float("inf"))
        return len(self.link) - 1

    def _split(self, parent: int, word: bytes, target: int) -> int:
        """Give the target's subsequences that follow on from ``parent`` a state of their own."""
        copy = self._state(self.length[parent] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while parent >= 0 and self.next[parent].get(word) == target:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _append(self, last: int, word: bytes) -> int:
        target = self.next[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new, parent = self._state(self.length[last] + 1, {}, 0), last
        while parent >= 0 and word not in self.next[parent]:
            self.next[parent][word] = new
            parent = self.link[parent]
        if parent >= 0:
            target = self.next[parent][word]
            fits = self.length[target] == self.length[parent] + 1
            self.link[new] = target if fits else self._split(parent, word, target)
        return new

    def first_owners(self, words: Sequence[bytes], size: int) -> dict[int, int]:
        """The smallest owner of each window of ``size`` words that the automaton knows, by the window's start.

        Walks the words once, keeping the longest ending that occurs in the automaton (the matching statistic).
        """
        state, matched, found = 0, 0, {}
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while matched >= size and self.length[self.link[state]] >= size:
                state = self.link[state]
                matched = self.length[state]
            if matched >= size:
                found[end - size] = self.first[state]
        return found
