"""Small array routines for use inside tasks."""

import io
from collections.abc import Iterable

import numpy as np


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its stop, in a row."""
    sizes = stops - starts
    return np.repeat(stops - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def pack_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Several arrays as the value of one binary column."""
    packed = io.BytesIO()
    np.savez(packed, *arrays)
    return packed.getvalue()


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """The inverse of `pack_arrays`."""
    with np.load(io.BytesIO(packed)) as arrays:
        return list(arrays.values())
