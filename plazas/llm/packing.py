"""Pack tokenised documents into training sequences of one length.

Best-fit decreasing: documents longer than the window are first cut into full
windows; the rest, longest first, goes where it leaves the least room. A
segment tree indexed by remaining capacity finds that window. Each task packs
the documents of its own input split, so no text or token is shuffled, and a
lost executor costs only its tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.llm.tokens import WordTokens
from plazas.llm.words import chunks, release_memory
from plazas.sources.tables import TableFolder

CHUNK = 4 << 20
PIECE = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
         "sequence_id long, offset long")


class OpenWindows:
    """Windows with room left, found by the smallest capacity that fits."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        self._change(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (capacity, window) of the tightest fit."""
        node = need + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._change(capacity, -1)
        return capacity, self.windows[capacity].pop()


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Best-fit decreasing: the items of each window."""
    room, windows = OpenWindows(size), []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        capacity, window = room.take(lengths[item]) or (size, len(windows))
        if window == len(windows):
            windows.append([])
        windows[window].append(item)
        if capacity > lengths[item]:
            room.add(capacity - lengths[item], window)
    return windows


def pack(lengths: list[int], size: int) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of (item, start within the item, length).

    A window left with more than a sixty-fourth of its room (in practice the
    last one) is cut at the largest power of two it holds, a length that
    needs no padding, and what is cut off is packed again."""
    work, done = [(i, 0, n) for i, n in enumerate(lengths)], []
    while work:
        rest = []
        for members in best_fit([n for _, _, n in work], size):
            parts = [work[i] for i in members]
            filled = sum(n for _, _, n in parts)
            keep = filled if size - filled <= size // 64 else 1 << (filled.bit_length() - 1)
            kept = []
            for item, start, n in parts:
                here = min(n, keep)
                if here:
                    kept.append((item, start, here))
                if here < n:
                    rest.append((item, start + here, n - here))
                keep -= here
            done.append(kept)
        work = rest
    return done


def _packed(doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray, size: int,
            first_sequence: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of some documents, in document order, and the sequences used."""
    lengths = np.diff(starts)
    whole, tail = lengths // size, lengths % size
    owner = np.repeat(np.arange(len(lengths)), whole)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(whole) - whole, whole)
    pieces = [np.stack([owner, nth * size, np.full(len(owner), size), np.arange(len(owner)),
                        np.zeros(len(owner), np.int64)], axis=1)]
    tails, used = np.flatnonzero(tail), len(owner)
    rows = []
    for parts in pack(tail[tails].tolist(), size):
        offset = 0
        for item, start, n in parts:
            doc = tails[item]
            rows.append((doc, whole[doc] * size + start, n, used, offset))
            offset += n
        used += 1
    pieces = np.concatenate([*pieces, np.array(rows, np.int64).reshape(-1, 5)])
    pieces = pieces[np.lexsort((pieces[:, 1], pieces[:, 0]))]
    doc, start, length, sequence, offset = pieces.T
    edges = np.concatenate([[0], np.cumsum(length)]) * 4
    tokens = pa.Array.from_buffers(pa.large_binary(), len(length), [
        None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(doc)), pa.array(start), pa.array(length), tokens.cast(pa.binary()),
         pa.array(lengths[doc]), pa.array(first_sequence + sequence), pa.array(offset)],
        names=["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"],
    ), used


def pack_documents(documents: DataFrame, size: int = 4096, end_id: int = 2,
                   tokenizer: str | None = None, buffer_tokens: int = 2_000_000) -> DataFrame:
    """Lay the tokens of all ``documents`` (``doc_id``, ``text``) out in
    sequences of at most ``size`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of
    the document before it), ``length``, ``token_ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there).
    ``end_id`` closes every document, so a NULL or empty text is one token.
    Rows that repeat are packed as often as they occur; other columns are
    ignored; an empty table gives no rows. A task packs after every
    ``buffer_tokens`` tokens, which bounds its memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens.load(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            counts = np.concatenate([n for _, _, n in held])
            batch, used = _packed(pa.concat_arrays([d for d, _, _ in held]),
                                  np.concatenate([i for _, i, _ in held]),
                                  np.concatenate([[0], np.cumsum(counts)]), size, sequence)
            sequence += used
            held.clear()
            return batch

        for batch in chunks(batches, limit=CHUNK):
            ids, starts = words.encode(batch["text"])
            held.append((batch["doc_id"], np.insert(ids, starts[1:], end_id), np.diff(starts) + 1))
            if sum(len(i) for _, i, _ in held) >= buffer_tokens:
                yield flush()
        if held:
            yield flush()
        release_memory()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, PIECE)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; of each piece's
    tokens, their CRC-32."""
    return pack_documents(TableFolder(spark, folder)["documents"]).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
