"""A suffix automaton over the words of one reference shard (Blumer et al., 1985)."""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Iterator
from typing import NamedTuple


class Passage(NamedTuple):
    """Consecutive ``words`` of a document, beginning at word offset ``start``."""

    doc_id: int
    start: int
    words: list[bytes]


class SuffixAutomaton(NamedTuple):
    """Accepts every word-level substring of the indexed passages and tracks its first end position.

    Positions are word offsets into the concatenated passages. Passage ``i`` begins at
    ``places[i]``, and ``origins[i]`` holds its ``(doc_id, start)``.
    """

    moves: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    first_ends: list[int]
    origins: list[tuple[int, int]]
    places: list[int]

    @classmethod
    def build(cls, passages: Iterable[Passage]) -> SuffixAutomaton:
        """Build an automaton from non-overlapping passages sorted by ``doc_id`` and ``start``."""
        automaton = cls([{}], [-1], [0], [-1], [], [0])
        transitions, links, lengths, first_ends = automaton[:4]
        last = 0
        for doc_id, start, words in passages:
            # The empty word never occurs in text, so as a sentinel it stops cross-passage matches.
            for position, word in enumerate([*words, b""], automaton.places[-1]):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                first_ends.append(position)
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
                first_ends.append(first_ends[target])
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = links[state]
            automaton.origins.append((doc_id, start))
            automaton.places.append(automaton.places[-1] + len(words) + 1)
        return automaton

    def matching_statistics(self, passage: Passage) -> Iterator[int]:
        """Yield the length of the longest match ending at each word.

        Only indexed occurrences that come earlier in the corpus count as matches.
        """
        transitions, links, lengths, first_ends = self[:4]
        state = length = 0
        for word, limit in zip(passage.words, self._limits(passage)):
            while (target := transitions[state].get(word)) is None or first_ends[
                target
            ] >= limit:
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            else:
                state = target
                length += 1
            yield length

    def repeated_spans(self, passage: Passage, min_words: int) -> list[tuple[int, int]]:
        """Return the maximal ``(start, stop)`` spans covered by matches of ``min_words`` or more."""
        spans = []
        for stop, length in enumerate(
            self.matching_statistics(passage), passage.start + 1
        ):
            if length >= min_words:
                if spans and stop - length <= spans[-1][1]:
                    spans[-1][1] = stop
                else:
                    spans.append([stop - length, stop])
        return [tuple(span) for span in spans]

    def _limits(self, passage: Passage) -> list[int]:
        """Return, for each word, the number of indexed positions that precede it in the corpus."""
        doc_id = passage.doc_id
        start = passage.start
        stop = passage.start + len(passage.words)
        first = bisect.bisect_left(self.origins, (doc_id, start))
        if first and self.origins[first - 1][0] == doc_id:
            first -= 1
        last = bisect.bisect_left(self.origins, (doc_id, stop))
        limits = []
        for index in range(first, last):
            position = self.places[index]
            indexed_start = self.origins[index][1]
            indexed_stop = indexed_start + self.places[index + 1] - position - 1
            limits += [position] * (indexed_start - start - len(limits))
            offset = position - indexed_start
            limits += range(
                start + len(limits) + offset, min(indexed_stop, stop) + offset
            )
        return limits + [self.places[last]] * (stop - start - len(limits))
