"""Word-level suffix automaton (Blumer et al., 1985) that tracks each substring's first document."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from gradeflow.llm.kernels.spans import Span, merged

_PASSAGE_SEPARATOR = b""


class SuffixAutomaton(NamedTuple):
    """Accepts every word-level substring of a set of passages. State 0 is the initial state.

    Attributes:
        moves: each state's transitions, mapping a word to the next state.
        links: each state's suffix link, to its longest suffix that also ends at other positions.
        lengths: the length in words of each state's longest substring.
        first_docs: the lowest document ID in which each state's substrings occur.
    """

    moves: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    first_docs: list[int]


def build_automaton(passages: Iterable[tuple[int, Sequence[bytes]]]) -> SuffixAutomaton:
    """Build an automaton from ``(doc_id, words)`` passages given in ascending ``doc_id`` order."""
    transitions, links, lengths, first_docs = automaton = SuffixAutomaton(
        [{}], [-1], [0], [0]
    )

    def add_state(
        state_transitions: dict[bytes, int], link: int, length: int, first_doc: int
    ) -> int:
        transitions.append(state_transitions)
        links.append(link)
        lengths.append(length)
        first_docs.append(first_doc)
        return len(transitions) - 1

    last = 0
    for doc_id, words in passages:
        for word in (*words, _PASSAGE_SEPARATOR):
            state = last
            last = add_state({}, 0, lengths[last] + 1, doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state < 0:
                continue
            target = transitions[state][word]
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            length = lengths[state] + 1
            clone = add_state(
                transitions[target].copy(), links[target], length, first_docs[target]
            )
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
            links[last] = links[target] = clone
    return automaton


def find_duplicate_spans(
    automaton: SuffixAutomaton, doc_id: int, words: Sequence[bytes], min_words: int
) -> list[Span]:
    """Find and merge spans of at least ``min_words`` words that occur in a lower-ID document.

    ``match_length`` is the matching statistic: the length of the longest match in a lower-ID
    document that ends at the current word.
    """
    transitions, links, lengths, first_docs = automaton
    state, match_length, spans = 0, 0, []
    for end, word in enumerate(words, start=1):
        while True:
            next_state = transitions[state].get(word)
            if next_state is not None and first_docs[next_state] < doc_id:
                state, match_length = next_state, match_length + 1
                break
            if match_length >= min_words:
                spans.append((end - 1 - match_length, end - 1))
            if state == 0:
                break
            state = links[state]
            match_length = lengths[state]
    if match_length >= min_words:
        spans.append((len(words) - match_length, len(words)))
    return merged(spans)
