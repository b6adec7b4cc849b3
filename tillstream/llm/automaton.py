"""A word-level suffix automaton (Blumer et al., 1985) for one shard of reference passages."""

from collections.abc import Iterator, Mapping, Sequence


class SuffixAutomaton:
    """Index of every word sequence in a set of passages, tracking which occur more than once.

    A state represents sequences with the same end positions. The longest has `lengths[state]`
    words. `links[state]` is the suffix link: the state of the longest suffix that also ends at
    other positions.
    """

    def __init__(self, passages: Mapping[str, int]):
        """Build from `passages`, which maps single-space-delimited text to its occurrence count."""
        self.moves: list[dict[str, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        interned: dict[str, str] = {}
        duplicate_states, state = [], 0
        for index, (passage, count) in enumerate(passages.items()):
            words = passage.split(" ")
            # Words never contain a space, so no match can span this separator.
            end_states = self._extend(
                state, [f" {index}", *map(interned.setdefault, words, words)]
            )
            state = end_states[-1]
            if count > 1:
                duplicate_states += end_states
        self.repeated = bytearray(len(self.links))
        for state in (0, *self.links[1:], *duplicate_states):
            self.repeated[state] = True

    def matching_statistics(self, words: Sequence[str]) -> Iterator[int]:
        """Yield the length of the longest repeated sequence ending at each word."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        repeated = self.repeated
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            yield length if repeated[state] else lengths[links[state]]

    def _extend(self, last: int, words: Sequence[str]) -> list[int]:
        """Extend the automaton with `words` from state `last` and return the state after each."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        end_states = []
        for word in words:
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            end_states.append(last)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
        return end_states
