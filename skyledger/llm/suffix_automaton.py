"""A byte-level suffix automaton for vectorized parsing of many text segments.

The construction follows Blumer et al., "The smallest automaton recognizing the subwords of a
text" (1985). It has fewer than two states and three transitions per input byte.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SuffixAutomaton:
    """A sparse transition table with one row per state and one column per symbol.

    ``places`` and ``targets`` hold the flat indices and values of the transitions. ``symbols`` maps
    the sample's bytes to ids starting at 1, and all other bytes to 0. The first rows, one per
    symbol, are restart states for a new phrase beginning with that symbol. Missing transitions
    default to these states, so parsing takes a single lookup per byte.
    """

    symbols: bytes
    n_rows: int
    places: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> "SuffixAutomaton":
        """Build the automaton that accepts exactly the substrings of ``sample``."""
        symbol_ids = {
            byte: symbol_id
            for symbol_id, byte in enumerate(sorted(set(sample)), start=1)
        }
        symbols = bytes(symbol_ids.get(byte, 0) for byte in range(256))
        states = _build_transitions(sample.translate(symbols))
        restart_states = [
            {},
            *(states[states[0][symbol]] for symbol in symbol_ids.values()),
        ]
        width = len(restart_states)
        rows = restart_states + states
        flat_indices = [
            row * width + symbol for row, edges in enumerate(rows) for symbol in edges
        ]
        targets = [
            (width + state) * width for edges in rows for state in edges.values()
        ]
        return cls(
            symbols,
            len(rows),
            np.array(flat_indices, np.int32),
            np.array(targets, np.int32),
        )

    def count_phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases (greedy longest matches to the sample) in each byte matrix column.

        A byte that does not occur in the sample counts as its own phrase.
        """
        width = max(self.symbols) + 1
        table = np.tile(np.arange(width, dtype=np.int32) * width, self.n_rows)
        table[self.places] = self.targets
        encoded = np.frombuffer(segments.tobytes().translate(self.symbols), np.uint8)
        states = np.zeros(segments.shape[1], np.int32)
        n_phrases = np.zeros_like(states)
        for symbols in encoded.reshape(segments.shape):
            states = table.take(states + symbols)
            n_phrases += states < width * width
        return n_phrases


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    """Build each state's mapping from symbol to next state. State 0 is the initial state."""
    edges, suffix_link, depth = [{}], [-1], [0]

    def add_state(state_edges: dict[int, int], link: int, state_depth: int) -> int:
        edges.append(state_edges)
        suffix_link.append(link)
        depth.append(state_depth)
        return len(edges) - 1

    current = 0
    for symbol in text:
        suffix = current
        current = add_state({}, 0, depth[current] + 1)
        while suffix >= 0 and symbol not in edges[suffix]:
            edges[suffix][symbol] = current
            suffix = suffix_link[suffix]
        if suffix < 0:
            continue
        target = edges[suffix][symbol]
        if depth[target] == depth[suffix] + 1:
            suffix_link[current] = target
            continue
        clone = add_state(dict(edges[target]), suffix_link[target], depth[suffix] + 1)
        suffix_link[target] = suffix_link[current] = clone
        while suffix >= 0 and edges[suffix].get(symbol) == target:
            edges[suffix][symbol] = clone
            suffix = suffix_link[suffix]
    return edges
