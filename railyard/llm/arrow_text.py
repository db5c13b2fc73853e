"""Helpers for functions that Spark runs on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins (one offset more than texts).

    NULL counts as empty.
    """
    texts = pa.array(texts.fill_null(""), pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def sorted_distinct(*values: np.ndarray) -> np.ndarray:
    """The distinct values of all arrays in order, by sorting: far faster than ``np.unique`` on long arrays."""
    ranked = np.sort(np.concatenate(values))
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    return ranked[new]


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Deal the rows out anew into batches whose ``column`` holds about ``size`` bytes each.

    A longer text is a batch of its own; no row is lost or cut.
    """
    waiting, held = [], 0
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[start] + max(size - held, 1), "right")) - 1
            end = min(max(end, start + (not waiting)), batch.num_rows)
            if end > start:
                waiting.append(batch.slice(start, end - start))
                held += int(bounds[end] - bounds[start])
            if end < batch.num_rows or held >= size:
                yield _joined(waiting)
                waiting, held = [], 0
            start = end
    if waiting:
        yield _joined(waiting)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def space_cuts(data: np.ndarray) -> np.ndarray:
    """Positions of spaces that follow a character which surely isn't white space.

    Tokenizers that split texts by white space before anything else never build a token across such
    a position, so a text may be cut there.  After rarer characters, whose last bytes don't tell
    them from Unicode's other spaces, no cut is made.
    """
    at = np.flatnonzero(data == 0x20)
    at = at[at > 0]
    last, second = data[at - 1], data[np.maximum(at - 2, 0)]
    ascii_sign = (last > 0x20) & (last < 0x7F)
    # Two-byte characters from U+00C0: Latin, Greek, Cyrillic, Hebrew, Arabic.
    two_bytes = (last >= 0x80) & (second >= 0xC3) & (second <= 0xDF) & (at > 1)
    return at[ascii_sign | two_bytes]


def cut_at_spaces(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All texts cut before their words, and the number of the first piece of each text.

    ``data`` and ``bounds`` are those of ``text_bytes``.  An empty text has no piece.
    """
    edges = sorted_distinct(bounds, space_cuts(data))
    pieces = pa.Array.from_buffers(pa.large_string(), len(edges) - 1,
                                   [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
    return pieces, np.searchsorted(edges, bounds)


def pack(numbers: np.ndarray, width: int = 4) -> bytes:
    """Unsigned numbers of ``width`` bytes, compressed with equal bytes of all numbers side by side."""
    planes = np.ascontiguousarray(numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, width: int = 4) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], width * n, "zstd", asbytes=True), np.uint8).reshape(width, n)
    return np.ascontiguousarray(planes.T).view(f"<u{width}").reshape(-1)
