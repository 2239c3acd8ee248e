"""Variable-byte encoding of unsigned 32-bit integers, with separate control and data streams.

Each value is stored as its one to four low-order bytes. A control byte packs the lengths (minus one) of four values,
two bits each, starting at the least significant bit (Lemire, Kurz and Rupp, "Stream VByte", 2018).
"""

from __future__ import annotations

import numpy as np

VALUES_PER_CONTROL_BYTE = 4

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)

# Maps each control byte to a mask of the stored bytes among the 16 little-endian bytes of its four values.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def control_size(count: int | np.ndarray) -> int | np.ndarray:
    """Return the number of control bytes needed for `count` values."""
    return (count + VALUES_PER_CONTROL_BYTE - 1) // VALUES_PER_CONTROL_BYTE


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode `values` into control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(
        control_size(len(values)) * VALUES_PER_CONTROL_BYTE, np.uint8
    )
    for threshold in (0xFF, 0xFFFF, 0xFFFFFF):
        length_codes[: len(values)] += (values > threshold).view(np.uint8)
    control = length_codes.reshape(-1, VALUES_PER_CONTROL_BYTE) @ (1 << _SHIFTS)
    return (
        control.tobytes(),
        values.view(np.uint8)
        .take(_stored_byte_indices(control, len(values)))
        .tobytes(),
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` values from arrays of control bytes and data bytes."""
    values = np.zeros(count, "<u4")
    values.view(np.uint8)[_stored_byte_indices(control, count)] = data
    return values


def _stored_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return _BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count].nonzero()[0]
