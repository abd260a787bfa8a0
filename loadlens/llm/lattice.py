"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from loadlens.llm.batches import (
    get_string_buffers,
    sizes_to_offsets,
    ranges,
    run_bounds,
)

# Force a piece boundary every this many characters, so probability products cannot underflow.
SEGMENT_LENGTH = 32

# Number of fallback pieces. Out-of-vocabulary characters map to one by Unicode block.
UNKNOWN_PIECES = 256

_CODE_POINT_BITS = 21


class Vocabulary:
    """A trie of pieces. Ids follow the input order, with the unknown pieces at the end."""

    def __init__(self, pieces: Sequence[str]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)} | {"": -1}
        self.known = len(pieces)
        self.size = len(pieces) + UNKNOWN_PIECES
        self._steps = pd.Index(
            [
                nodes[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
                for prefix in prefixes
            ]
        )
        self._pieces = np.full(len(prefixes) + 1, -1, np.int32)
        self._pieces[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def matches(self, chars: np.ndarray, max_lengths: np.ndarray) -> Iterator[tuple]:
        """Yield ``(length, starts, piece_ids)`` per length, up to ``max_lengths`` at each start."""
        starts = np.arange(len(chars))
        nodes = np.full(len(chars), -1)
        length = 0
        while len(starts):
            nodes = self._steps.get_indexer(
                nodes << _CODE_POINT_BITS | chars[starts + length]
            )
            length += 1
            piece_ids = self._pieces[nodes]
            if length == 1:
                piece_ids = np.where(
                    piece_ids < 0, self.known + (chars >> 7) % UNKNOWN_PIECES, piece_ids
                )
            yield length, starts[piece_ids >= 0], piece_ids[piece_ids >= 0]
            can_extend = (nodes >= 0) & (max_lengths[starts] > length)
            starts = starts[can_extend]
            nodes = nodes[can_extend]


class Lattice:
    """All segmentations of a batch of strings. Nodes are character boundaries; edges are pieces."""

    def __init__(self, vocabulary: Vocabulary, strings: pa.StringArray):
        utf32 = get_string_buffers(strings)[0].tobytes().decode().encode("utf-32-le")
        chars = np.frombuffer(utf32, "<i4")
        sizes = pc.utf8_length(strings).to_numpy()
        segment_counts = -(-sizes // SEGMENT_LENGTH)
        self.strings = len(strings)
        self._string = np.repeat(np.arange(len(strings)), segment_counts)
        lengths = np.minimum(
            sizes[self._string] - SEGMENT_LENGTH * ranges(0, segment_counts),
            SEGMENT_LENGTH,
        )
        bounds = sizes_to_offsets(lengths + 1)
        self._nodes = bounds[-1]
        self._firsts = bounds[:-1]
        self._lasts = bounds[1:] - 1
        segment_ids = np.repeat(np.arange(len(lengths)), lengths)
        positions = ranges(0, lengths)
        layers = []
        for length, starts, piece_ids in vocabulary.matches(
            chars, lengths[segment_ids] - positions
        ):
            order = np.argsort(positions[starts].astype(np.uint8), kind="stable")
            starts = starts[order]
            piece_ids = piece_ids[order]
            nodes = (starts + segment_ids[starts]).astype(np.int32)
            for lo, hi in pairwise(run_bounds(positions[starts])):
                layers.append(
                    (positions[starts[lo]], length, nodes[lo:hi], piece_ids[lo:hi])
                )
        # Edges in a layer start at the same position within their segments and share no nodes.
        self._layers = [
            layer[1:] for layer in sorted(layers, key=lambda layer: layer[0])
        ]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the marginal log-likelihood per string and column of piece ``probabilities``."""
        log_probs = np.log(self._forward(probabilities)[self._lasts])
        return np.column_stack(
            [np.bincount(self._string, col, self.strings) for col in log_probs.T]
        )

    def expected_counts(
        self, probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count when string ``n`` occurs ``frequencies[n]`` times."""
        forward = self._forward(probabilities)
        backward = np.zeros(self._nodes)
        backward[self._lasts] = frequencies[self._string] / forward[self._lasts]
        counts = np.zeros(len(probabilities))
        for length, nodes, piece_ids in reversed(self._layers):
            edge_backward = probabilities[piece_ids] * backward[nodes + length]
            backward[nodes] += edge_backward
            np.add.at(counts, piece_ids, forward[nodes] * edge_backward)
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._nodes, *probabilities.shape[1:]))
        forward[self._firsts] = 1
        for length, nodes, piece_ids in self._layers:
            forward[nodes + length] += forward.take(nodes, 0) * probabilities.take(
                piece_ids, 0
            )
        return forward
