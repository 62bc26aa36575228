"""Columnar word splitting for the operators that read whole texts in Python.

Arrow splits and codes the words of a batch in native code, so the per-word
work of the operators (hashing, tokenising, looking up) is done once per
distinct word of a batch and spread to its occurrences with numpy.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 8 << 20
# Strings hashed together; their bytes take many times their size meanwhile.
HASHED_AT_ONCE = 1 << 15


@dataclass
class Words:
    """The words of some texts: ``codes`` index ``vocabulary``; text i owns
    ``codes[starts[i]:starts[i + 1]]``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def plain_texts(texts: pa.Array) -> pa.Array:
    """Large strings without NULLs in buffers of their own: Arrow's case
    functions misread the offsets of a slice."""
    if texts.offset:
        texts = texts.take(pa.array(np.arange(len(texts))))
    return pc.fill_null(texts.cast(pa.large_string()), "")


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Split at ASCII white space (space and U+0009 to U+000D); NULL has no
    words. ``lower`` folds A-Z only."""
    texts = plain_texts(texts)
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    blank = pc.index(coded.dictionary, "").as_py()
    if blank >= 0:
        kept = np.concatenate([[0], np.cumsum(codes != blank)])
        codes, starts = codes[codes != blank], kept[starts]
    return Words(codes, starts, coded.dictionary)


# Gives unused memory back to the system, where the C library can.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda keep: None)


def release_memory() -> None:
    """Workers live on after a task, so what they hold on to adds up over the steps of a job."""
    pa.default_memory_pool().release_unused()
    _trim(0)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece take about ``limit``
    bytes; a longer text is a piece of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        piece = np.cumsum(sizes, dtype=np.int64) // limit
        edges = np.flatnonzero(np.diff(piece)) + 1
        for a, b in zip([0, *edges], [*edges, batch.num_rows], strict=True):
            if b > a:
                yield batch.slice(a, b - a)
                release_memory()


def per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each text's range; 0 for a text without any."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 output function)."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)).astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """64-bit hashes of large strings; the same string hashes alike everywhere."""
    if len(strings) > HASHED_AT_ONCE:
        return np.concatenate([hash_strings(strings.slice(a, HASHED_AT_ONCE))
                               for a in range(0, len(strings), HASHED_AT_ONCE)])
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:strings.offset + len(strings) + 1]
    if not len(strings) or offsets[-1] == offsets[0]:
        return np.zeros(len(strings), np.uint64)
    raw = np.frombuffer(strings.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    starts = offsets - offsets[0]
    place = np.arange(len(raw), dtype=np.uint64) - np.repeat(starts[:-1], np.diff(starts)).astype(np.uint64)
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[raw] * mix(place), dtype=np.uint64)])
    return mix(total[starts[1:]] - total[starts[:-1]])


def runs_of_words(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that stay within one text, and the
    index of each run's first word."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    run = np.zeros(count, np.uint64)
    for k in range(size):
        run = mix(run ^ hashes[k:k + count])
    last = np.repeat(starts[1:], np.diff(starts))[:count] - size
    first = np.flatnonzero(np.arange(count) <= last)
    return run[first], first
