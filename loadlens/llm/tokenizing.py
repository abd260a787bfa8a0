"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from loadlens.llm.batches import (
    to_list_array,
    to_string_array,
    get_string_buffers,
    list_offsets,
    sizes_to_offsets,
)
from loadlens.llm.words import WordCache

# Binary columns store token ids as little-endian unsigned 32-bit integers.
ID = np.dtype("<u4")

# UTF-8 lead bytes of control and whitespace characters.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)

_BLANKS, _PUNCTUATION = b" \t\n", b".,;:!?"
_BEFORE, _BETWEEN = 1, 2

# Small enough for a batch's encodings to fit in the CPU cache.
_TEXT_BATCH_SIZE = 64

_PROBE_TEXT = "It's the  END. Or,no!?\n\nend:\tof;\n\n the day ,\t 12 345 é ́x ?! ... 'll ΟΔΟΣ 漢 字 "


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a public vocabulary file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], "Encoder"]:
    """Broadcast the tokenizer definition and return a function that gets the worker's encoder.

    Only the driver needs access to ``path``. Python workers retain broadcast values between tasks,
    so the encoder and its word cache are reused.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Tokenizer.from_file(path).to_str()}
    )

    def get_encoder() -> Encoder:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], end_id)
        return state["encoder"]

    return get_encoder


class Encoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)`` and appends ``end_id``.

    Most tokenizers split at the whitespace before a word and at the punctuation after it. If a
    probe text confirms this behaviour, texts are split there and each distinct segment is encoded
    once, which is several times faster. Otherwise, texts are encoded without splitting.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._lexicon = WordCache(self._encode_each)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cuts = _build_split_table(added_tokens)
        probe = pa.array([_PROBE_TEXT])
        if self.encode(probe)[0][:-1].tolist() != self._encode_each(probe)[0].as_py():
            self._cuts[:] = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        data, offsets = get_string_buffers(texts)
        is_split = np.zeros(len(data) + 1, bool)
        split_types = self._cuts[data[:-1], data[1:]]
        is_split[:-2] = split_types == _BEFORE
        is_split[offsets - 1] = False  # Ignore byte pairs that span two texts
        is_split[1:-1] |= split_types == _BETWEEN
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        ids = self._lexicon.look_up(to_string_array(data, split_offsets, pa.string()))
        bounds = list_offsets(ids)[np.searchsorted(split_offsets, offsets)]
        terminated_ids = np.insert(
            ids.flatten().to_numpy().astype(ID), bounds[1:], self._end_id
        )
        return terminated_ids, bounds + np.arange(len(bounds))

    def _encode_each(self, strings: pa.StringArray) -> pa.ListArray:
        texts = strings.to_numpy(zero_copy_only=False).tolist()
        ids = []
        offsets = [0]
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = texts[start : start + _TEXT_BATCH_SIZE]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                offsets.append(len(ids))
        return to_list_array(np.array(ids, ID), np.array(offsets))


def _build_split_table(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of whether text can be split ``_BEFORE`` or ``_BETWEEN`` two bytes."""
    table = np.zeros((256, 256), np.uint8)
    table[list(_BLANKS)] = _BEFORE
    table[:, _WHITESPACE_LEAD_BYTES] = 0
    table[np.ix_(list(ascii_letters.encode()), list(_PUNCTUATION))] = _BETWEEN
    for token in map(str.encode, added_tokens):
        table[:, token[0]] = 0
        for pair in pairwise(token):
            table[pair] = 0
    return table
