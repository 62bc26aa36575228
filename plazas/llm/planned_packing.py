"""Pack documents into the fewest sequences by planning over their lengths.

However many documents there are, they have at most as many lengths as a
sequence has tokens. So best-fit decreasing runs over the counts of the
lengths: pieces of one length enter all sequences with the same room at once.
The plan says which ranks within a length go to which sequences, and each
piece looks up its place by its length and rank. No text or token is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from plazas.llm.byte_tokens import END_OF_TEXT, byte_encoding
from plazas.llm.words import chunks
from plazas.session import materialise
from plazas.sources.tables import TableFolder

PIECE = "doc_id long, piece int, start long, length long, token_ids binary"
# Bits for a rank in the lookup key, below those of the length.
RANK_BITS = 48


def plan_slots(counts: Mapping[int, int], size: int) -> np.ndarray:
    """Best-fit decreasing over ``counts`` (length: number of pieces).

    Returns one row per run of slots, in order of length and rank: length,
    first rank, pieces of this length in each sequence of the run, first
    sequence, and where in a sequence they begin. Each length splits at most one
    run and opens at most two, so the plan depends on ``size`` alone."""
    runs: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
    slots, used = [], 0
    for length in sorted(counts, reverse=True):
        left, rank, room = counts[length], 0, length
        while left:
            while room < size and not runs[room]:
                room += 1
            if not runs[room]:
                # Nothing fits: open as many sequences as the rest needs.
                opened = -(-left // (size // length))
                runs[size].append((used, opened))
                used += opened
            first, number = runs[room].pop()
            each = room // length
            full = min(number, left // each)
            taken = [(first, full, each)] if full else []
            if full < number:
                some = left - full * each
                if some:
                    taken.append((first + full, 1, some))
                if number > full + bool(some):
                    runs[room].append((first + full + bool(some), number - full - bool(some)))
            for sequence, filled, pieces in taken:
                slots.append((length, rank, pieces, sequence, size - room))
                rank += filled * pieces
                left -= filled * pieces
                runs[room - pieces * length].append((sequence, filled))
    return np.array(sorted(slots), np.int64).reshape(-1, 5)


def cut_documents(documents: DataFrame, size: int = 1024, end_id: int = 2,
                  tokenizer: str | None = None) -> DataFrame:
    """The tokens of all ``documents`` (``doc_id``, ``text``) in pieces of at
    most ``size``: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length`` and ``token_ids`` (little-endian unsigned
    32-bit).

    ``end_id`` closes every document, so a NULL or empty text is one token. Only
    a longer document is cut; all its pieces but the first are full. Rows that
    repeat give pieces as often as they occur; other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(tokenizer)
        for batch in chunks(batches):
            row, piece, start, length, tokens = [], [], [], [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special={END_OF_TEXT}),
                                np.uint32(end_id)).astype("<u4")
                edges = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    tokens.append(ids[a:b].tobytes())
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array(length, pa.int64()), pa.array(tokens, pa.binary())],
                ["doc_id", "piece", "start", "length", "token_ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECE)


def place_pieces(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place there.

    ``pieces`` has ``length`` (1 to ``size``) and any other columns. They are
    written once as they are, so leave out what the result doesn't need, such as
    the token ids. Sequences are filled from 0 without gaps; an empty table gives
    no rows."""
    columns = pieces.columns
    written = materialise(pieces.withColumn("_row", F.monotonically_increasing_id())
                          .withColumn("_task", F.shiftright("_row", 33)))
    # Ranks within a length start anew in each task, after those of the tasks before it.
    shares = materialise(written.groupBy("length", "_task").agg(F.count("*").alias("_size")))
    counts = dict(shares.groupBy("length").agg(F.sum("_size")).collect())
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    bases = shares.select("length", "_task", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_base"))
    within = F.row_number().over(Window.partitionBy("length", "_task").orderBy("_row")) - 1
    ranked = written.join(bases, ["length", "_task"]).select(*columns, (F.col("_base") + within).alias("_rank"))
    slots = plan_slots(counts, size)
    keys = (slots[:, 0] << RANK_BITS) + slots[:, 1]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "_rank"))
            _, first, each, sequence, offset = slots[
                np.searchsorted(keys, (length << RANK_BITS) + rank, side="right") - 1].T
            nth = rank - first
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(sequence + nth // each), pa.array(offset + nth % each * length)],
                [*columns, "sequence_id", "offset"])

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.mapInArrow(look_up, schema)


def documents_in_fewest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few sequences of 1024 tokens as possible; of each
    piece's tokens, their CRC-32."""
    pieces = cut_documents(TableFolder(spark, folder)["documents"])
    return place_pieces(pieces.select("doc_id", "piece", "start", "length",
                                      F.crc32("token_ids").alias("ids_crc32")))
