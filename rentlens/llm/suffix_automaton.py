"""Suffix automaton (Blumer et al., 1985) for computing matching statistics over one shard of passages."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """Generalised suffix automaton that indexes the word substrings of a set of passages and tracks which ones repeat.

    Each passage is paired with its occurrence count. Substrings never cross passage boundaries.
    """

    def __init__(self, passages: Iterable[tuple[Sequence[int], int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        passage_states = [(self._add(words), count) for words, count in passages]
        self._longest_repeat = self._longest_repeats(passage_states)

    def matching_statistics(self, words: Iterable[int]) -> list[int]:
        """Return, per word, the length of the longest substring ending there that repeats in the indexed passages."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        longest_repeat = self._longest_repeat
        state, match_length, statistics = 0, 0, []
        for word in words:
            while (target := transitions[state].get(word)) is None and state:
                state = suffix_links[state]
                match_length = lengths[state]
            if target is not None:
                state, match_length = target, match_length + 1
            repeat_length = longest_repeat[state]
            statistics.append(
                match_length if match_length < repeat_length else repeat_length
            )
        return statistics

    def _add(self, words: Sequence[int]) -> list[int]:
        """Add a passage to the automaton and return the state of each of its prefixes."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        last_state, prefix_states = 0, []
        for word in words:
            if word in transitions[last_state]:
                last_state = self._state_after(last_state, word)
            else:
                new_state, state = len(transitions), last_state
                transitions.append({})
                suffix_links.append(0)
                lengths.append(lengths[last_state] + 1)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = new_state
                    state = suffix_links[state]
                if state >= 0:
                    suffix_links[new_state] = self._state_after(state, word)
                last_state = new_state
            prefix_states.append(last_state)
        return prefix_states

    def _state_after(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        return clone

    def _longest_repeats(
        self, passage_states: list[tuple[list[int], int]]
    ) -> list[int]:
        """Return the length of each state's longest repeated suffix.

        Occurrence counts are summed up the suffix link tree, then repeat lengths are propagated back down.
        """
        suffix_links, lengths = self._links, self._lengths
        occurrences = [0] * len(suffix_links)
        longest_repeat = [0] * len(suffix_links)
        for states, count in passage_states:
            for state in states:
                occurrences[state] += count
        states_by_length = sorted(range(1, len(suffix_links)), key=lengths.__getitem__)
        for state in reversed(states_by_length):
            occurrences[suffix_links[state]] += occurrences[state]
        for state in states_by_length:
            longest_repeat[state] = (
                lengths[state]
                if occurrences[state] > 1
                else longest_repeat[suffix_links[state]]
            )
        return longest_repeat
