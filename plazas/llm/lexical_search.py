"""Rank all documents for each of some search texts, without an index.

An Aho-Corasick automaton holds every term of the searches, with a blank on
either side so that only whole terms match. One scan of the documents counts the
terms in them; from these counts come the statistics of the corpus and then all
scores. A task keeps the best documents of each search alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plazas.llm.words import chunks, plain_texts
from plazas.session import materialise
from plazas.sources.tables import TableFolder

# Letters and digits of ASCII and all other characters make up terms.
BETWEEN_TERMS = r"[\x00-/:-@\[-`{-\x7f]+"
# How much a document's length counts, in percent.
LENGTH_PERCENT = 90
# Scores held at once.
CELLS = 1 << 17
SCANNED = "doc_id long, n long, terms array<int>, counts array<int>"


def spaced_terms(texts: pa.Array) -> pa.Array:
    """The terms of each text with A-Z folded, one blank between them."""
    return pc.utf8_trim(pc.replace_substring_regex(pc.ascii_lower(plain_texts(texts)), BETWEEN_TERMS, " "), " ")


@dataclass
class Searches:
    """The terms of some searches: term t is one of the searches
    ``items[starts[t]:starts[t + 1]]``, whose ids are ``ids``."""

    ids: pa.Array
    terms: list[str]
    items: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> Searches:
        holders: dict[str, list[int]] = {}
        for item, text in enumerate(spaced_terms(texts).to_pylist()):
            for term in set(text.split(" ")) - {""}:
                holders.setdefault(term, []).append(item)
        sizes = [len(own) for own in holders.values()]
        return cls(ids, list(holders), np.fromiter(chain(*holders.values()), np.int64, sum(sizes)),
                   np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f" {term} ", number)
        found.make_automaton()
        return found


def scan(documents: DataFrame, searches: Searches) -> DataFrame:
    """Of each document: ``n``, its terms with repeats, and which of the
    ``searches``' terms it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, number = searches.automaton(), len(searches.terms)
        for batch in chunks(batches):
            texts = spaced_terms(batch["text"])
            lengths = pc.utf8_length(texts).to_numpy()
            # Neighbours share the blank between them, and so do the last term of a text and the next text's first.
            hits = np.fromiter(chain.from_iterable(automaton.iter(f" {' '.join(texts.to_pylist())} ")), np.int64)
            last, term = hits.reshape(-1, 2).T
            text = np.searchsorted(np.cumsum(lengths + 1), last, side="left")
            found, counts = np.unique(text * number + term, return_counts=True)
            starts = pa.array(np.searchsorted(found, np.arange(len(texts) + 1) * number).astype(np.int32))
            size = np.where(lengths > 0, pc.count_substring(texts, " ").to_numpy() + 1, 0)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(size.astype(np.int64)),
                pa.ListArray.from_arrays(starts, pa.array((found % number).astype(np.int32))),
                pa.ListArray.from_arrays(starts, pa.array(counts.astype(np.int32)))],
                ["doc_id", "n", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCANNED)


def best_of_task(scanned: DataFrame, searches: Searches, weights: np.ndarray, documents: int, terms: int,
                 top: int) -> DataFrame:
    """The ``top`` documents of each search among those of a task."""
    def scores(n: np.ndarray, sizes: np.ndarray, term: np.ndarray, count: np.ndarray) -> np.ndarray:
        """A row per document and a column per search. Sums stay below 2**53, so doubles add them exactly."""
        length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * documents // terms
        part = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * np.repeat(length, sizes)))
        each = np.diff(searches.starts)[term]
        nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        item = searches.items[np.repeat(searches.starts[term], each) + nth]
        row = np.repeat(np.repeat(np.arange(len(n)), sizes), each)
        width = len(searches.ids)
        return np.bincount(row * width + item, np.repeat(part, each), len(n) * width).reshape(-1, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, CELLS // len(searches.ids))
        item, doc_id, score = (np.zeros(0, np.int64),) * 3
        least = np.ones(len(searches.ids))
        for batch in batches:
            for a in range(0, batch.num_rows, step):
                part = batch.slice(a, step)
                found = scores(part["n"].to_numpy(), pc.list_value_length(part["terms"]).to_numpy(),
                               *(pc.list_flatten(part[c]).to_numpy().astype(np.int64) for c in ("terms", "counts")))
                row, column = np.nonzero(found >= least)
                item = np.concatenate([item, column])
                doc_id = np.concatenate([doc_id, part["doc_id"].to_numpy()[row]])
                score = np.concatenate([score, found[row, column].astype(np.int64)])
                order = np.lexsort((doc_id, -score, item))
                item, doc_id, score = item[order], doc_id[order], score[order]
                place = np.arange(len(item)) - np.searchsorted(item, item)
                least[item[place == top - 1]] = score[place == top - 1]
                item, doc_id, score = (x[place < top] for x in (item, doc_id, score))
        yield pa.RecordBatch.from_arrays([searches.ids.take(pa.array(item)), pa.array(doc_id), pa.array(score)],
                                         ["item_id", "doc_id", "score"])

    return scanned.filter("doc_id IS NOT NULL").mapInArrow(run, "item_id long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, top: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """The ``top`` documents of each item: ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score`` (above 0; equal scores by rising ``doc_id``).

    A term weighs more the fewer documents hold it; its occurrences count less
    and less, and less in long documents. Weights are whole numbers, so the
    result is the same however the documents are dealt out.

    ``items`` (``item_id``, ``text``) are taken in blocks of about ``block_bytes``
    of text, each against all documents. Rows that share an ``item_id`` are one
    item. NULL and empty texts have no terms; a document without ``doc_id`` counts
    in the statistics but is not returned; repeated rows are documents of their
    own; other columns are ignored."""
    items = items.filter("text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    best = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).groupBy("item_id").agg(
            F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text")).toArrow().combine_chunks()
        searches = Searches.of(own["item_id"].combine_chunks(), own["text"].combine_chunks())
        if not searches.terms:
            continue
        scanned = materialise(scan(documents, searches))
        number, terms = scanned.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not terms:
            continue
        holding = np.zeros(len(searches.terms), np.int64)
        for term, count in scanned.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * number + 2) / (2 * df + 1))) for df in holding.tolist()])
        best = best.unionAll(best_of_task(scanned, searches, weights, number, terms, top))
    # Each task sent its best; slices of them are ranked before an item's come together.
    order = [F.desc("score"), "doc_id"]
    sliced = best.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(64))).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item_id", "slice").orderBy(*order))).filter(F.col("rank") <= top)
    return (sliced.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
            .filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest in wording to each benchmark item."""
    tables = TableFolder(spark, folder)
    return search(tables["documents"], tables["benchmark"])
