"""NumPy arrays as small binary values, and runs of arrays."""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa

_LIBC = ctypes.CDLL(None)


def release_memory() -> None:
    """Give freed memory back to the system at the end of a task, as its Python worker stays for others."""
    pa.default_memory_pool().release_unused()
    if hasattr(_LIBC, "malloc_trim"):
        _LIBC.malloc_trim(0)


def pack(numbers: np.ndarray) -> bytes:
    """Compress an array, with bytes of equal rank next to each other."""
    planes = np.ascontiguousarray(numbers.reshape(-1, 1).view(np.uint8).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The array of type ``kind`` that ``pack`` made into ``data``."""
    planes = pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def ragged(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each of the runs of ``values`` that follow each other with the given lengths."""
    ends = np.cumsum(lengths)
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[ends] - total[ends - lengths]
