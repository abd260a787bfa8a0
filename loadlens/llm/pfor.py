"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 128 values as deltas from the block minimum::

    minimum u32 | width u8 | exceptions u8 | patch u8
    the low ``width`` bits of all deltas, as ``width`` bit planes of 16 bytes
    the exception positions: one byte each, or a 16-byte bitmap if that is shorter
    the exceptions' remaining high bits, as ``patch`` bit planes with one bit per exception

``width`` is the smallest bit width that fits a chosen percentile of the deltas. Deltas that do not
fit are the exceptions.
"""

from collections.abc import Sequence

import numpy as np

BLOCK_SIZE = 128

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentiles: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode one or more full blocks of ``values``, returning the bytes and each block's size.

    Each block takes its bit width from whichever of the ``percentiles`` minimizes its size.
    """
    values = values.reshape(-1, BLOCK_SIZE)
    header = _select_best_headers(values, percentiles)
    deltas = values - header["minimum"]
    high_bits = deltas >> header["width"]
    is_exception = high_bits != 0
    is_patch_slot = np.arange(BLOCK_SIZE) < header["exceptions"]
    patches = np.zeros_like(high_bits)
    patches[is_patch_slot] = high_bits[is_exception]

    positions = np.packbits(is_exception, axis=1)
    is_sparse = header["exceptions"] <= _PLANE_BYTES
    positions[is_patch_slot[:, :_PLANE_BYTES] & is_sparse] = np.nonzero(
        is_exception & is_sparse
    )[1]

    low_planes = _to_bit_planes(deltas, header["width"].max())
    high_planes = _to_bit_planes(patches, header["patch"].max())
    padded_blocks = np.hstack(
        [header.view(np.uint8), low_planes, positions, high_planes]
    )
    return padded_blocks[_used_bytes_mask(header)], _block_sizes(header).ravel()


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts``. The blocks must cover all of ``data``."""
    header = data[starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)].view(
        _HEADER_DTYPE
    )
    used_mask = _used_bytes_mask(header)
    padded_blocks = np.zeros(used_mask.shape, np.uint8)
    padded_blocks[used_mask] = data
    section_sizes = [
        _HEADER_DTYPE.itemsize,
        _PLANE_BYTES * int(header["width"].max()),
        _PLANE_BYTES,
    ]
    _, low_planes, positions, high_planes = np.hsplit(
        padded_blocks, np.cumsum(section_sizes)
    )

    is_patch_slot = np.arange(BLOCK_SIZE) < header["exceptions"]
    is_sparse = header["exceptions"] <= _PLANE_BYTES
    is_exception = np.unpackbits(positions, axis=1).view(bool) & ~is_sparse
    block, slot = np.nonzero(is_patch_slot[:, :_PLANE_BYTES] & is_sparse)
    is_exception[block, positions[block, slot]] = True

    high_bits = np.zeros((len(header), BLOCK_SIZE), np.uint32)
    high_bits[is_exception] = _from_bit_planes(high_planes)[is_patch_slot]
    return (
        (_from_bit_planes(low_planes) | high_bits << header["width"])
        + header["minimum"]
    ).ravel()


def _select_best_headers(
    values: np.ndarray, percentiles: Sequence[float]
) -> np.ndarray:
    """Return a column vector of the headers that minimize each block's encoded size."""
    sorted_values = np.sort(values, axis=1)
    deltas = sorted_values - sorted_values[:, :1]
    ranks = np.maximum(
        np.ceil(np.multiply(percentiles, BLOCK_SIZE) / 100).astype(int) - 1, 0
    )
    candidates = np.zeros((len(values), len(ranks)), _HEADER_DTYPE)
    candidates["minimum"] = sorted_values[:, :1]
    candidates["width"] = _bit_length(deltas[:, ranks])
    candidates["patch"] = _bit_length(deltas[:, -1:]) - candidates["width"]
    for candidate in candidates.T:
        candidate["exceptions"] = np.count_nonzero(
            deltas >> candidate["width"][:, None], axis=1
        )
    return np.take_along_axis(
        candidates, _block_sizes(candidates).argmin(axis=1, keepdims=True), axis=1
    )


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _to_bit_planes(values: np.ndarray, num_bits: int) -> np.ndarray:
    planes = np.zeros((len(values), num_bits, _PLANE_BYTES), np.uint8)
    for bit in range(num_bits):
        if bit % 8 == 0:
            byte = (values >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(byte & (1 << bit % 8)).reshape(-1, _PLANE_BYTES)
    return planes.reshape(len(values), -1)


def _from_bit_planes(planes: np.ndarray) -> np.ndarray:
    value_bytes = np.zeros((4, len(planes) * BLOCK_SIZE), np.uint8)
    for bit, start in enumerate(range(0, planes.shape[1], _PLANE_BYTES)):
        value_bytes[bit // 8] |= (
            np.unpackbits(planes[:, start : start + _PLANE_BYTES]) << bit % 8
        )
    return np.column_stack(value_bytes).view("<u4").reshape(-1, BLOCK_SIZE)


def _unpack_header(header: np.ndarray) -> list[np.ndarray]:
    return [header[name].astype(np.int64) for name in ("width", "exceptions", "patch")]


def _block_sizes(header: np.ndarray) -> np.ndarray:
    width, num_exceptions, patch_width = _unpack_header(header)
    exception_bytes = np.minimum(num_exceptions, _PLANE_BYTES) + patch_width * (
        (num_exceptions + 7) // 8
    )
    return _HEADER_DTYPE.itemsize + width * _PLANE_BYTES + exception_bytes


def _used_bytes_mask(header: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes each block uses when padded to the maximum plane counts."""
    (width, num_exceptions, patch_width), byte_idx = _unpack_header(header), np.arange(
        _PLANE_BYTES
    )
    low_mask = np.repeat(np.arange(width.max()) < width, _PLANE_BYTES, axis=1)
    high_mask = (np.arange(patch_width.max()) < patch_width)[:, :, None] & (
        8 * byte_idx < num_exceptions
    )[:, None]
    header_mask = np.ones((len(header), _HEADER_DTYPE.itemsize), bool)
    return np.hstack(
        [
            header_mask,
            low_mask,
            byte_idx < num_exceptions,
            high_mask.reshape(len(header), -1),
        ]
    )
