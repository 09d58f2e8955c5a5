"""A generalised suffix automaton: the minimal automaton matching every contiguous word sequence in a set of items."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT = 0


class Automaton(NamedTuple):
    """Tables indexed by state. A state represents the word sequences with the same end positions in the items.

    Attributes:
        moves: The transitions from each state, mapping a word to the next state.
        links: The suffix links, each pointing to the state of the longest suffix with more end positions.
        depths: The length of each state's longest sequence.
        windows: For each state that contains an item's window, the item names keyed by window length.
        alerts: The output links, each pointing to the nearest state in `windows` along the suffix links,
            including the state itself, or to the root if there is none.
    """

    moves: list[dict[int, int]]
    links: list[int]
    depths: list[int]
    windows: dict[int, dict[int, set[str]]]
    alerts: list[int]


def build_automaton(items: Sequence[tuple[str, Sequence[int], int]]) -> Automaton:
    """Build an automaton from (name, words, window length) tuples."""
    automaton = Automaton([{}], [-1], [0], {}, [])
    for _, words, _ in items:
        state = _ROOT
        for word in words:
            state = _extend(automaton, state, word)

    transitions, suffix_links, depths, windows, output_links = automaton
    for name, words, window_length in items:
        state = _ROOT
        for prefix_length, word in enumerate(words, 1):
            state = transitions[state][word]
            if prefix_length >= window_length:
                while depths[suffix_links[state]] >= window_length:
                    state = suffix_links[state]
                windows.setdefault(state, defaultdict(set))[window_length].add(name)

    output_links += [_ROOT] * len(transitions)
    for state in sorted(range(1, len(transitions)), key=depths.__getitem__):
        output_links[state] = (
            state if state in windows else output_links[suffix_links[state]]
        )
    return automaton


def find_windows(
    automaton: Automaton, words: Iterable[int]
) -> Iterator[tuple[int, int, int, set[str]]]:
    """Stream words through the automaton, tracking the longest match ending at each position.

    For each matching window, yield the position of its last word, its length, the length of the
    longest match at that position, and the names of the items that contain it.
    """
    transitions, suffix_links, depths, windows, output_links = automaton
    state = match_length = 0
    for position, word in enumerate(words):
        while state != _ROOT and word not in transitions[state]:
            state = suffix_links[state]
            match_length = depths[state]
        state = transitions[state].get(word, _ROOT)
        match_length = 0 if state == _ROOT else match_length + 1
        output_state = output_links[state]
        while output_state != _ROOT:
            for window_length, item_names in windows[output_state].items():
                if window_length <= match_length:
                    yield position, window_length, match_length, item_names
            output_state = output_links[suffix_links[output_state]]


def _extend(automaton: Automaton, state: int, word: int) -> int:
    """Append `word` to the sequence ending at `state` and return the state of the extended sequence."""
    transitions, suffix_links, depths, _, _ = automaton
    if word in transitions[state]:
        return _get_or_clone_successor(automaton, state, word)
    new_state = _add_state(automaton, {}, _ROOT, depths[state] + 1)
    while state >= _ROOT and word not in transitions[state]:
        transitions[state][word] = new_state
        state = suffix_links[state]
    if state >= _ROOT:
        suffix_links[new_state] = _get_or_clone_successor(automaton, state, word)
    return new_state


def _get_or_clone_successor(automaton: Automaton, state: int, word: int) -> int:
    """Return the state whose longest sequence is that of `state` plus `word`, cloning a deeper state if needed."""
    transitions, suffix_links, depths, _, _ = automaton
    target = transitions[state][word]
    if depths[target] == depths[state] + 1:
        return target
    clone = _add_state(
        automaton, dict(transitions[target]), suffix_links[target], depths[state] + 1
    )
    suffix_links[target] = clone
    while state >= _ROOT and transitions[state].get(word) == target:
        transitions[state][word] = clone
        state = suffix_links[state]
    return clone


def _add_state(
    automaton: Automaton, transitions: dict[int, int], suffix_link: int, depth: int
) -> int:
    automaton.moves.append(transitions)
    automaton.links.append(suffix_link)
    automaton.depths.append(depth)
    return len(automaton.moves) - 1
