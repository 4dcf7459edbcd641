"""A SentencePiece vocabulary as a weighted finite-state transducer from characters to piece ids.

The pieces form a trie whose final states emit an id and return to the root; an out-of-vocabulary
character takes the fallback arc. Composing the transducer with a text gives its segmentation
lattice, and the encoding is the shortest path in the tropical (min-plus) semiring.

In a unigram model, an arc's weight is its piece's negated score. BPE scores are only merge ranks,
so summing them would produce different ids from those the model was trained on. For BPE, the
lattice is also composed with a filter that gives infinite weight to adjacent pieces that the merge
rules could not have produced. Exactly one path then has finite weight, and it is the BPE encoding
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from closebook.llm.arrays import (
    strings_to_bytes,
    decode_code_points,
    to_list_array,
    find_sorted_positions,
)

_LABEL_BITS = 21
_NO_PIECE = -1
_PAIR_CACHE_SIZE = 1_000_003


class _PairTable:
    """A vectorized lookup table keyed by pairs of small integers."""

    def __init__(self, values: Mapping[tuple[int, int], float], default: float) -> None:
        pairs = sorted(values)
        self._keys = np.array(
            [first << _LABEL_BITS | second for first, second in pairs], np.int64
        )
        self._values = np.array([*(values[pair] for pair in pairs), default])

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << _LABEL_BITS | second
        return self._values[find_sorted_positions(self._keys, keys)]


class MergeFilter:
    """Checks which pieces can be adjacent in a BPE encoding.

    Each piece is compiled to its merge sequence and its first and last symbol at each step. Two
    pieces can be adjacent unless a merge across their boundary would take priority while those
    sequences are replayed.
    """

    def __init__(self, ids: Mapping[str, int], costs: np.ndarray) -> None:
        shape = (len(costs), max(map(len, ids)))
        self._next_merge = np.full(shape, np.inf, np.float32)
        self._first = np.zeros(shape, np.int32)
        self._last = np.zeros(shape, np.int32)
        cost_map = dict(zip(ids, costs[list(ids.values())].tolist(), strict=True))
        self.reachable = {
            piece: ids[piece] for piece in ids if self._trace(piece, ids, cost_map)
        }
        merges = {
            (ids[piece[:split]], ids[piece[split:]]): cost
            for piece, cost in cost_map.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._merge_cost = _PairTable(merges, np.inf)
        self._memory: np.ndarray | None = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each ``right`` piece can follow its ``left``, caching recent results."""
        if self._memory is None:
            self._memory = np.full(_PAIR_CACHE_SIZE, -1)
        pairs = left << _LABEL_BITS | right
        entries = self._memory[pairs % _PAIR_CACHE_SIZE]
        is_miss = entries >> 1 != pairs
        if is_miss.any():
            misses, inverse = np.unique(pairs[is_miss], return_inverse=True)
            computed = misses << 1 | self._stay_apart(
                *np.divmod(misses, 1 << _LABEL_BITS)
            )
            self._memory[misses % _PAIR_CACHE_SIZE], entries[is_miss] = (
                computed,
                computed[inverse],
            )
        return entries & 1 == 1

    def _trace(
        self, piece: str, ids: Mapping[str, int], cost_map: Mapping[str, float]
    ) -> bool:
        """Record a piece's merge sequence and return whether it produces that piece."""
        symbols, row = list(piece), ids[piece]
        for step in range(len(piece)):
            self._first[row, step], self._last[row, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            pairs = enumerate(map(str.__add__, symbols, symbols[1:]))
            merges = [
                (cost_map[pair], index, pair)
                for index, pair in pairs
                if pair in cost_map
            ]
            if not merges:
                break
            self._next_merge[row, step], index, pair = min(merges)
            symbols[index : index + 2] = [pair]
        return len(symbols) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay merges by lowest cost, then leftmost, and check that none crosses the boundary."""
        is_valid = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        next_merge = self._next_merge.ravel()
        max_steps = self._next_merge.shape[1]
        left, right = left * max_steps, right * max_steps
        while len(active_pairs):
            left_cost = next_merge[left]
            right_cost = next_merge[right]
            boundary_cost = self._merge_cost(
                self._last.ravel()[left], self._first.ravel()[right]
            )
            crosses_boundary = (boundary_cost < left_cost) & (
                boundary_cost <= right_cost
            )
            is_valid[active_pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & np.isfinite(
                np.minimum(left_cost, right_cost)
            )
            left = left + (left_cost <= right_cost)
            right = right + (left_cost > right_cost)
            active_pairs = active_pairs[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_valid


class Transducer:
    """A trie over the pieces in ``ids``, falling back to per-byte ids or a single unknown id."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Sequence[float],
        fallback: Sequence[int],
        is_bpe: bool,
    ) -> None:
        if not all(character in ids for piece in ids for character in piece):
            raise ValueError("every character of a piece must be a piece itself")
        costs = -np.array(scores, np.float32)
        self._filter = MergeFilter(ids, costs) if is_bpe else None
        self._weights = np.ones(len(costs)) if is_bpe else costs.astype(np.float64)
        self._fallback = np.array(fallback, np.int32)
        self._lengths = np.ones(len(costs) + 1, np.int64)
        arcs: dict[tuple[int, int], int] = {}
        outputs, bigrams = {}, {}
        for piece, piece_id in (
            self._filter.reachable if self._filter else ids
        ).items():
            labels, state = list(map(ord, piece)), 0
            for label in labels:
                state = arcs.setdefault((state, label), len(arcs) + 1)
            outputs[state], self._lengths[piece_id] = piece_id, len(piece)
            bigrams.update(dict.fromkeys(zip(labels, labels[1:], strict=False), True))
        self._next_state = _PairTable(arcs, 0)
        self._share_a_piece = _PairTable(bigrams, False)
        self._emitted = np.array(
            [outputs.get(state, _NO_PIECE) for state in range(len(arcs) + 1)]
        )

    def encode(self, strings: pa.Array) -> pa.Array:
        """Encode each normalised string as the piece ids on its shortest path."""
        data, bounds = strings_to_bytes(strings)
        is_char_start = data & 0xC0 != 0x80
        char_offsets = np.flatnonzero(is_char_start)
        labels = decode_code_points(data)
        is_boundary = np.ones(len(labels) + 1, bool)
        is_boundary[1:-1] = ~self._share_a_piece(labels[:-1], labels[1:])
        is_boundary[np.searchsorted(char_offsets, bounds)] = True
        pieces, on_path = self._shortest_paths(labels, is_boundary)

        char_indices = np.cumsum(is_char_start) - 1
        ids = pieces[char_indices].astype(np.int32)
        is_unknown = ids == _NO_PIECE
        emit_mask = is_unknown | (is_char_start & on_path[char_indices])
        ids[is_unknown] = self._fallback.take(data[is_unknown], mode="wrap")
        if len(self._fallback) == 1:
            continues_run = np.append(is_unknown & np.roll(is_unknown, 1), False)
            continues_run[bounds] = False
            emit_mask &= ~continues_run[:-1]
        return to_list_array(
            ids[emit_mask], np.searchsorted(np.flatnonzero(emit_mask), bounds)
        )

    def _shortest_paths(
        self, labels: np.ndarray, is_boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best piece ending at each character, and whether it is on the Viterbi path.

        No piece spans a boundary, so all segments are decoded in parallel, one character per step.
        Each hypothesis is a trie state together with the path that precedes the piece it is
        matching.
        """
        boundaries = np.flatnonzero(is_boundary)
        longest_first = np.argsort(-np.diff(boundaries), kind="stable")
        starts = boundaries[:-1][longest_first]
        ends = boundaries[1:][longest_first]
        distance = np.full(len(labels), np.inf)
        pieces = np.full(len(labels), _NO_PIECE)
        position, state = starts, np.zeros_like(starts)
        prefix_cost = np.zeros(len(starts))
        prev_piece = np.full(len(starts), _NO_PIECE)
        steps = np.arange(1, (ends - starts).max(initial=0) + 1)
        for step, n_unfinished in zip(
            steps, np.searchsorted(starts - ends, -steps), strict=True
        ):
            state = self._next_state(state, labels[position])
            arcs = np.flatnonzero(self._emitted[state] != _NO_PIECE)
            if self._filter:
                mask = prev_piece[arcs] != _NO_PIECE
                left = prev_piece[arcs[mask]]
                right = self._emitted[state[arcs[mask]]]
                mask[mask] = ~self._filter.allows(left, right)
                arcs = arcs[~mask]
            # Write the oldest hypothesis last to break ties in favour of the longer final piece.
            arcs = arcs[::-1]
            piece = self._emitted[state[arcs]]
            end = position[arcs]
            path_cost = prefix_cost[arcs] + self._weights[piece]
            np.minimum.at(distance, end, path_cost)
            is_best = path_cost == distance[end]
            pieces[end[is_best]] = piece[is_best]

            new_starts = starts[:n_unfinished] + step
            is_active = (state > 0) & ~is_boundary[position + 1]
            position = np.concatenate([position[is_active] + 1, new_starts])
            state = np.concatenate([state[is_active], np.zeros_like(new_starts)])
            prefix_cost = np.concatenate(
                [prefix_cost[is_active], distance[new_starts - 1]]
            )
            prev_piece = np.concatenate([prev_piece[is_active], pieces[new_starts - 1]])

        on_path = np.zeros(len(labels), bool)
        while len(ends):
            on_path[ends - 1] = True
            ends = ends - self._lengths[pieces[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        return pieces, on_path
