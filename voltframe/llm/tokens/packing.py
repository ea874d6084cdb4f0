"""Fixed-width bit packing. Value i starts at bit i * width of a little-endian bit stream."""

from __future__ import annotations

import numpy as np

MAX_BIT_WIDTH = 32
# Eight values always fill a whole number of bytes, so each of the eight lanes has a fixed byte stride and bit shift.
_LANES = 8


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to store any token id in the vocabulary."""
    width = max((vocabulary_size - 1).bit_length(), 1)
    if width > MAX_BIT_WIDTH:
        raise ValueError(f"ids must fit in {MAX_BIT_WIDTH} bits")
    return width


def pack(token_ids: np.ndarray, width: int) -> bytes:
    """Pack token ids into `width` bits each, zero-padded to a byte boundary."""
    if len(token_ids) and (token_ids.min() < 0 or int(token_ids.max()) >> width):
        raise ValueError(f"an id doesn't fit in {width} bits")
    buffer = np.zeros(_padded_size(len(token_ids), width), np.uint8)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * width, 8)
        values = token_ids[lane::_LANES].astype(np.uint64) << shift
        for byte_index in range((shift + width + 7) // 8):
            buffer[byte_offset + byte_index :: width][: len(values)] |= (
                values >> 8 * byte_index
            ).astype(np.uint8)
    return buffer[: (len(token_ids) * width + 7) // 8].tobytes()


def unpack(packed: bytes, width: int, count: int) -> np.ndarray:
    """Unpack the first `count` token ids as uint32."""
    buffer = packed.ljust(_padded_size(count, width), b"\0")
    token_ids = np.empty(count, np.uint32)
    for lane in range(min(_LANES, count)):
        byte_offset, shift = divmod(lane * width, 8)
        words = np.ndarray(
            len(token_ids[lane::_LANES]), "<u8", buffer, byte_offset, (width,)
        )
        token_ids[lane::_LANES] = (words >> shift) & ((1 << width) - 1)
    return token_ids


def _padded_size(count: int, width: int) -> int:
    """Return a buffer size in bytes large enough to read a 64-bit word at any value's offset."""
    return count * width // 8 + 9
