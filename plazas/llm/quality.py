"""Document quality from statistics of the text, scored by boosted trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.llm.boosting import Trees, fit_trees
from plazas.llm.samples import fold, labelled_sample
from plazas.llm.words import chunks, plain_texts, split_words
from plazas.sources.tables import TableFolder

# Kinds of bytes that are counted; the last is everything else, non-ASCII text above all.
BYTE_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ",
              b"\n", b".", b",", b"!?", b"|<>{}[]()/\\_=", b"#$%&*@^~+-:;\"'`")
_KIND = np.full(256, len(BYTE_KINDS), np.uint8)
for _i, _bytes in enumerate(BYTE_KINDS):
    _KIND[list(_bytes)] = _i


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text: its size, the shares of byte kinds, and
    how varied its words, word pairs and lines are. NULL counts as empty."""
    texts = plain_texts(texts)
    words = split_words(texts, lower=False)
    length = pc.binary_length(words.vocabulary).to_numpy()[words.codes].astype(np.float32)
    kinds = len(BYTE_KINDS) + 1
    rows = np.zeros((len(texts), kinds + 10), np.float32)
    for i, text in enumerate(texts):
        raw = np.frombuffer(text.as_buffer(), np.uint8)
        a, b = words.starts[i], words.starts[i + 1]
        if a == b:
            continue
        own, sizes, n = words.codes[a:b], length[a:b], b - a
        _, counts = np.unique(own, return_counts=True)
        pairs = own[1:].astype(np.int64) * len(words.vocabulary) + own[:-1]
        lines = text.as_py().split("\n")
        rows[i, :kinds] = np.bincount(_KIND[raw], minlength=kinds) / len(raw)
        rows[i, kinds:] = (
            np.log(len(raw)), np.log(n), sizes.mean(), sizes.std(), len(counts) / n,
            counts.max() / n, (own[1:] == own[:-1]).sum() / n, len(np.unique(pairs)) / n,
            len(set(lines)) / len(lines), np.log(n / len(lines)))
    return rows


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = 8_000) -> Trees:
    """Train on about ``sample`` labelled documents of each class. ``labels``
    has ``doc_id`` and ``quality`` (1 good, 0 bad; other values are ignored).
    Repeated rows count each. Without any labelled text, all scores are 0.5."""
    chosen = labelled_sample(labels.filter("quality IN (0, 1)"), "doc_id", "quality", sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = statistics(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["quality"], pa.array([r.tobytes() for r in rows], pa.binary())], ["quality", "row"])

    rows = (documents.select("doc_id", "text")
            .join(F.broadcast(chosen.select("doc_id", F.col("quality").cast("int"))), "doc_id")
            .select("text", "quality").mapInArrow(run, "quality int, row binary").toArrow())
    if not rows.num_rows:
        return fit_trees(statistics(pa.array([""])), np.array([0.5]))
    x = np.frombuffer(b"".join(rows["row"].to_pylist()), np.float32).reshape(rows.num_rows, -1)
    return fit_trees(x, rows["quality"].to_numpy().astype(float))


def score_quality(documents: DataFrame, model: Trees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text,
    NULL and empty ones included; other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(model.predict(statistics(batch["text"])))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    tables = TableFolder(spark, folder)
    held_out = fold("doc_id", 5) == 0
    model = fit_quality(tables["documents"], tables["labels"].filter(~held_out))
    return score_quality(tables["documents"], model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
