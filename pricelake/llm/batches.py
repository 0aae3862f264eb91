"""Views of Arrow batches as flat NumPy arrays, for code that runs in Python workers."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        keys = rows[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start:
            yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    yield from pending


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return zero-based positions within each run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of strings or binaries. Nulls are not allowed."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array that shares memory with ``data``; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of strings. Nulls are not allowed."""
    utf32_bytes = flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def code_point_table(predicate: str) -> np.ndarray:
    """Apply an Arrow string predicate, such as ``utf8_is_alpha``, to every code point."""
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    points[0xD800:0xE000] = 0xFFFD  # Surrogates cannot be encoded in UTF-8.
    data = np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = unflatten_bytes(data, character_offsets(data))
    return pc.call_function(predicate, [characters.cast(pa.large_string())]).to_numpy(
        False
    )


def character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the end offset of the last."""
    return np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
