"""Find benchmark items inside training documents, edited copies included.

Word triples of the items are seeds. They are counted in the corpus, and the
most common ones of each item are left out. Where a document holds enough of the
rarer ones close together, the words around them are cut out as a region, and
each region is aligned with its item by Smith-Waterman, which tolerates
replaced, added and missing words. Both limits follow from the score that an
alignment must reach, so none that reaches it is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.llm.words import chunks, hash_strings, runs_of_words, split_words
from plazas.sources.tables import TableFolder

SEED_WORDS = 3
GAP = 1.0
CHUNK = 4 << 20
# Words of the regions aligned at once.
ALIGNED_WORDS = 1 << 15


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words without case and punctuation, and text starts."""
    words = split_words(texts)
    bare = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"[^\p{L}\p{N}]+", "")
    kept = (pc.binary_length(bare).to_numpy() > 0)[words.codes]
    before = np.concatenate([[0], np.cumsum(kept)])
    return hash_strings(bare)[words.codes[kept]], before[words.starts]


class Seeds:
    """The word triples of some benchmark items, sorted for lookup.

    An alignment of at least ``threshold`` leaves some triples of its item
    whole: each replaced, added or missing word costs a point and breaks three at
    most. So an item needs that many of its triples in a region, or fewer by as
    many as are left out of the search."""

    def __init__(self, items: pa.Table, threshold: float):
        self.ids = items["item_id"].to_numpy()
        self.words, self.starts = plain_words(items["text"].combine_chunks())
        self.needed = np.maximum(1, np.ceil(np.diff(self.starts) * (1.5 * threshold - 0.5) - 2 - 1e-9)).astype(np.int64)
        runs, first = runs_of_words(self.words, self.starts, SEED_WORDS)
        self._hold(runs, first, np.searchsorted(self.starts, first, side="right") - 1)

    def _hold(self, runs: np.ndarray, first: np.ndarray, item: np.ndarray) -> None:
        order = np.argsort(runs, kind="stable")
        self.runs, self.first, self.item = runs[order], first[order], item[order]

    def hits(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first of the equal seeds that each triple of some texts meets, and where."""
        runs, first = runs_of_words(words, starts, SEED_WORDS)
        low = np.searchsorted(self.runs, runs, side="left")
        hit = np.flatnonzero(self.runs[np.minimum(low, len(self.runs) - 1)] == runs)
        return low[hit], first[hit]

    def keep_rare(self, counts: np.ndarray) -> None:
        """Leave out half as many seeds of each item as it needs, those most
        common in the corpus (``counts``, by first equal seed)."""
        common = counts[np.searchsorted(self.runs, self.runs, side="left")]
        order = np.lexsort((self.first, -common, self.item))
        nth = np.arange(len(order)) - np.searchsorted(self.item[order], self.item[order])
        kept = order[nth >= self.needed[self.item[order]] // 2]
        self.needed = self.needed - self.needed // 2
        self._hold(self.runs[kept], self.first[kept], self.item[kept])

    def regions(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(text, item, words) of each stretch that may hold an item."""
        low, at = self.hits(words, starts)
        count = np.searchsorted(self.runs, self.runs[low], side="right") - low
        seed = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = np.repeat(at, count)
        text = np.searchsorted(starts, at, side="right") - 1
        item = self.item[seed]
        begin = at - (self.first[seed] - self.starts[item])
        order = np.lexsort((begin, item, text))
        text, item, begin, at = text[order], item[order], begin[order], at[order]
        length = np.diff(self.starts)[item]
        new = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(begin) > length[1:] // 2)
        stretch = np.concatenate([np.zeros(min(1, len(at)), np.int64), np.cumsum(new)])
        # A triple of the text counts once, however often the item repeats it.
        place = np.lexsort((at, stretch))
        once = np.ones(len(at), bool)
        once[1:] = (np.diff(stretch[place]) != 0) | (np.diff(at[place]) != 0)
        enough = np.flatnonzero(np.bincount(stretch[place][once]) >= self.needed[item[np.searchsorted(
            stretch, np.arange(stretch[-1] + 1))]]) if len(at) else []
        for a, b in zip(np.searchsorted(stretch, enough), np.searchsorted(stretch, enough, side="right"), strict=True):
            pad = int(length[a]) // 4 + 2
            yield (text[a], item[a], words[
                max(starts[text[a]], begin[a] - pad):min(starts[text[a] + 1], begin[b - 1] + length[a] + pad)])


def align(regions: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """Best local alignment of each region with its item: matched words less
    the words replaced, added or missing between them."""
    width, height = max(map(len, regions)), max(map(len, items))
    across = np.zeros((len(regions), width), np.uint64)
    down = np.ones((len(items), height), np.uint64)
    for i, (region, item) in enumerate(zip(regions, items, strict=True)):
        across[i, :len(region)], down[i, :len(item)] = region, item
    slope = GAP * np.arange(width + 1, dtype=np.float32)
    score, best = np.zeros((len(regions), width + 1), np.float32), np.zeros(len(regions), np.float32)
    for j in range(height):
        new = np.maximum(0, score - GAP)
        step = np.where(across == down[:, j:j + 1], np.float32(1), np.float32(-1))
        new[:, 1:] = np.maximum(new[:, 1:], score[:, :-1] + step)
        score = np.maximum.accumulate(new + slope, axis=1) - slope
        best = np.maximum(best, score.max(axis=1))
    return best


def contaminated(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.5,
                 items_per_block: int = 20_000) -> DataFrame:
    """``doc_id``, ``item_id`` and ``score`` (share of the item's words in the
    best alignment, at least ``threshold``) of documents that hold an item.

    ``benchmark`` (``item_id``, ``text``) is taken in blocks of about
    ``items_per_block`` items, each compared with all documents; only one block
    is ever held in one place. ``threshold`` is a third at least. A copy
    holds at least three words of its item in a row. Items of
    fewer than three words and NULL texts match nothing; other columns are
    ignored; repeated rows give one result per document and item.
    """
    items = benchmark.filter("text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = -(-items.count() // items_per_block)
    found = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, score double")
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found = found.unionAll(_contaminated_by(documents, Seeds(own.toArrow(), threshold), threshold))
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def seed_counts(documents: DataFrame, seeds: Seeds) -> np.ndarray:
    """How often the corpus holds each seed, by the first of equal ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(seeds.runs), np.int64)
        for batch in chunks(batches, limit=CHUNK):
            total += np.bincount(seeds.hits(*plain_words(batch["text"]))[0], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["seed", "n"])

    rows = documents.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n")).toArrow()
    counts = np.zeros(len(seeds.runs), np.int64)
    counts[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return counts


def _contaminated_by(documents: DataFrame, seeds: Seeds, threshold: float) -> DataFrame:
    if not len(seeds.runs):
        return documents.sparkSession.createDataFrame([], "doc_id long, item_id long, score double")
    seeds.keep_rare(seed_counts(documents, seeds))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=CHUNK):
            rows = sorted(seeds.regions(*plain_words(batch["text"])), key=lambda r: len(r[2]))
            # Regions of like length go together, so that little is padded.
            length = np.array([len(r[2]) for r in rows], np.int64)
            cut = np.flatnonzero(np.diff(np.cumsum(length) // ALIGNED_WORDS)
                                 | np.diff(np.log2(length).astype(np.int64))) + 1
            for a, b in zip([0, *cut], [*cut, len(rows)], strict=True):
                if a == b:
                    continue
                text, item, words = zip(*rows[a:b], strict=True)
                items = [seeds.words[seeds.starts[i]:seeds.starts[i + 1]] for i in item]
                share = align(words, items) / np.array([len(i) for i in items])
                kept = np.flatnonzero(share >= threshold)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(np.array(text)[kept])), pa.array(seeds.ids[np.array(item)[kept]]),
                     pa.array(share[kept].astype(float))], ["doc_id", "item_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, item_id long, score double")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited."""
    tables = TableFolder(spark, folder)
    return contaminated(tables["documents"], tables["benchmark"])
