"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored as one flat array.

Each arc consumes a byte or the end-of-word marker and emits token ids. An id is emitted on the earliest
arc where all words passing through it share that output. States with identical arcs and outputs are then
merged, so words share suffixes as well as prefixes (Mihov and Maurel, "Direct construction of minimal
acyclic subsequential transducers", 2000).
"""

from collections.abc import Iterable
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from dockhouse.llm.arrays import to_binary_array, lengths_to_bounds, from_binary_array

_WORD_END = 256
_NUM_LABELS = 257

TokenIds = tuple[int, ...]


def compile_transducer(entries: Iterable[tuple[bytes, TokenIds]]) -> bytes:
    """Compile distinct words and their token ids into the binary format that ``Transducer`` memory-maps.

    The format is a sequence of little-endian 64-bit integers: the start state, the arc count, the arc keys
    (state and label), the arc targets, the bounds of each arc's output, and the concatenated outputs.
    """
    state_ids: dict[tuple, int] = {(): 0}
    path: list[list[tuple[int, int, TokenIds]]] = [[]]

    def register_state(arcs: list[tuple[int, int, TokenIds]], n_emitted: int) -> int:
        state = tuple(
            sorted((label, target, ids[n_emitted:]) for label, target, ids in arcs)
        )
        return state_ids.setdefault(state, len(state_ids))

    def minimize_path(word: bytes, depth: int) -> None:
        while len(path) > depth + 1:
            arcs = path.pop()
            output_prefix = commonprefix([ids for _, _, ids in arcs])
            path[-1].append(
                (
                    word[len(path) - 1],
                    register_state(arcs, len(output_prefix)),
                    output_prefix,
                )
            )

    previous_word = b""
    for word, ids in sorted(entries):
        minimize_path(previous_word, len(commonprefix([previous_word, word])))
        path += [[] for _ in range(len(word) + 1 - len(path))]
        path[-1].append((_WORD_END, 0, ids))
        previous_word = word
    minimize_path(previous_word, 0)
    start_state = register_state(path[0], 0)

    keys, targets, bounds, outputs = [], [], [0], []
    for state_id, arcs in enumerate(state_ids):
        for label, target, ids in arcs:
            keys.append(state_id * _NUM_LABELS + label)
            targets.append(target)
            outputs += ids
            bounds.append(len(outputs))
    return np.array(
        [start_state, len(keys), *keys, *targets, *bounds, *outputs], "<i8"
    ).tobytes()


class Transducer:
    """A compiled transducer, memory-mapped so that all tasks on a machine share one copy."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, "<i8", mode="r"))
        self.start, n_arcs = data[:2]
        self.keys, self.targets, bounds, outputs = np.split(
            data[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )
        self.outputs = to_binary_array(outputs, bounds)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of known words, their token ids and per-word id bounds, using a vectorized traversal."""
        byte_values, bounds = from_binary_array(words, "u1")
        labels = np.insert(byte_values.astype(np.int16), bounds[1:], _WORD_END)
        visited_arcs = np.zeros(len(labels), np.int32)
        is_known = np.zeros(len(words), bool)
        active_rows = np.arange(len(words) if len(self.keys) else 0)
        positions = bounds[active_rows] + active_rows
        states = np.full(len(active_rows), self.start)
        while len(active_rows):
            keys = states * _NUM_LABELS + labels[positions]
            visited_arcs[positions] = arcs = np.searchsorted(self.keys, keys).clip(
                max=len(self.keys) - 1
            )
            has_arc = self.keys[arcs] == keys
            is_word_end = labels[positions] == _WORD_END
            is_known[active_rows[has_arc & is_word_end]] = True
            is_active = has_arc & ~is_word_end
            active_rows = active_rows[is_active]
            positions = positions[is_active] + 1
            states = self.targets[arcs[is_active]]
        path_lengths = np.diff(bounds) + 1
        ids, id_bounds = from_binary_array(
            self.outputs.take(visited_arcs[np.repeat(is_known, path_lengths)]), "i8"
        )
        return is_known, ids, id_bounds[lengths_to_bounds(path_lengths[is_known])]
