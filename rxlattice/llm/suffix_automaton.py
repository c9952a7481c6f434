"""A word-level suffix automaton that recognizes every substring of a bounded set of passages.

See Blumer et al., "The smallest automaton recognizing the subwords of a text" (1985).
"""

from __future__ import annotations

import itertools
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxlattice.llm.arrays import sizes_to_offsets
from rxlattice.llm.words import TokenizedTexts

# Flat arrays keyed by name. Each state has a length and a suffix link. Its transitions (symbol and
# target, sorted by symbol) are stored in CSR layout from first[state] to first[state + 1]. Symbols
# index the vocabulary. For n words there are at most 2n states and 3n transitions.
Automaton = dict[str, pa.Array]


def build_automaton(words: TokenizedTexts) -> tuple[Automaton, np.ndarray]:
    """Return the passages' suffix automaton and their matching statistics against themselves.

    For each word, the statistics give the length of the longest sequence that ends at that word
    and also occurs at an earlier position. Sequences never cross passage boundaries.
    """
    encoded = words.strings().dictionary_encode()
    separators = len(encoded.dictionary) + np.arange(len(words.counts))
    symbols = np.insert(encoded.indices.to_numpy(), words.first[1:], separators)

    transitions, length, link = [{}], [0], [-1]
    last, match_lengths = 0, []
    for symbol in symbols.tolist():
        state, last = last, len(transitions)
        transitions.append({})
        length.append(length[state] + 1)
        link.append(0)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = link[state]
        if state >= 0:
            link[last] = next_state = transitions[state][symbol]
            if length[next_state] > length[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[next_state].copy())
                length.append(length[state] + 1)
                link.append(link[next_state])
                link[next_state] = link[last] = clone
                while state >= 0 and transitions[state][symbol] == next_state:
                    transitions[state][symbol] = clone
                    state = link[state]
        match_lengths.append(length[link[last]])

    arrays = {"length": length, "link": link, **_flatten_transitions(transitions)}
    automaton = {name: pa.array(values, pa.int32()) for name, values in arrays.items()}
    word_match_lengths = np.array(match_lengths)[symbols < len(encoded.dictionary)]
    return {"vocabulary": encoded.dictionary, **automaton}, word_match_lengths


def matching_statistics(automaton: Automaton, words: TokenizedTexts) -> np.ndarray:
    """Return the length of the longest match in the automaton that ends at each word."""
    length, link, offsets, symbols, target = (
        memoryview(automaton[name].to_numpy())
        for name in ("length", "link", "first", "symbol", "target")
    )
    encoded = (
        pc.index_in(words.strings(), automaton["vocabulary"]).fill_null(-1).to_numpy()
    )
    match_lengths = []
    for passage in np.split(encoded, words.first[1:-1]):
        state = match_length = 0
        for symbol in passage.tolist():
            while True:
                end = offsets[state + 1]
                transition_idx = bisect_left(symbols, symbol, offsets[state], end)
                if transition_idx < end and symbols[transition_idx] == symbol:
                    state = target[transition_idx]
                    match_length = match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            match_lengths.append(match_length)
    return np.array(match_lengths)


def _flatten_transitions(transitions: list[dict[int, int]]) -> dict[str, np.ndarray]:
    sizes = np.fromiter(map(len, transitions), np.int64)
    symbol = np.fromiter(itertools.chain.from_iterable(transitions), np.int64)
    target = np.fromiter(
        itertools.chain.from_iterable(map(dict.values, transitions)), np.int64
    )
    order = np.argsort(np.repeat(np.arange(len(transitions)), sizes) << 32 | symbol)
    return {
        "first": sizes_to_offsets(sizes),
        "symbol": symbol[order],
        "target": target[order],
    }
