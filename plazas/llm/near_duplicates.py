"""Group documents whose sets of word shingles have a Jaccard similarity of a
threshold or more.

Documents meet where they agree in both minimum hashes of one of twenty bands;
a pair at 0.8 misses all of them with a probability of 1e-9. A passage that many
documents share seldom holds both minima, so it doesn't bring them all together.
Most copies are linked to one hub first. What remains in a meeting is held in a signature tree, whose nodes
carry the combined bitmaps and the size range of their documents; a dual
traversal drops every node pair whose largest possible overlap is too small.
Pairs that survive are compared by their exact sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.llm.components import components
from plazas.llm.words import chunks, hash_strings, mix, runs_of_words, split_words
from plazas.operators.joins import sized_broadcast
from plazas.session import materialise
from plazas.sources.tables import TableFolder

BANDS = 20
# Groups grow over this many of the bands; the exhaustive pass takes all.
GROWTH_BANDS = 4
BITS = 4096
CHUNK = 4 << 20
FANOUT = 16
# Documents of a meeting that go to a task together; larger meetings are dealt over several tasks.
SLICE = 2048
_FACTORS = mix(np.arange(2 * BANDS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; a shorter
    text is one run, a text without words has none."""
    words = split_words(texts)
    hashes = hash_strings(words.vocabulary)[words.codes]
    runs, first = runs_of_words(hashes, words.starts, size)
    edges = np.searchsorted(first, words.starts)
    sets = []
    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        own = runs[a:b]
        if a == b:
            own = hashes[words.starts[i]:words.starts[i + 1]]
            for k in range(1, len(own)):
                own = np.append(mix(own[:1] ^ own[k]), own[1:])
            own = own[:1]
        sets.append(np.unique(own))
    return sets


def bitmap(own: np.ndarray) -> np.ndarray:
    flags = np.zeros(BITS, np.uint8)
    flags[own % np.uint64(BITS)] = 1
    return np.packbits(flags)


def minimum_hashes(own: np.ndarray) -> np.ndarray:
    """The low half of each minimum, taken block by block to bound the memory of long texts."""
    blocks = np.array_split(own, 1 + len(own) // 65536)
    return np.min([(b * _FACTORS[:, None]).min(axis=1) for b in blocks], axis=0).astype(np.uint32).view(np.int32)


def profiles(documents: DataFrame, size: int) -> DataFrame:
    """Of each text: the number of shingles, a key that equal sets share, the
    minimum hashes and a bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=CHUNK):
            sets = shingle_sets(batch["text"], size)
            keys = [np.array([len(s), mix(s).sum(), mix(~s).sum()], np.uint64).tobytes() for s in sets]
            mins = [minimum_hashes(s) if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(list(map(len, sets)), pa.int64()), pa.array(keys, pa.binary()),
                pa.array(mins, pa.list_(pa.int32())), pa.array([bitmap(s).tobytes() for s in sets], pa.binary())],
                ["doc_id", "n", "key", "mins", "bits"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n long, key binary, mins array<int>, bits binary")


class Tree:
    """Levels of nodes over documents: level 0 is the documents, each higher
    node covers ``FANOUT`` below it."""

    def __init__(self, bits: np.ndarray, n: np.ndarray):
        self.levels = [(bits, bits, n, n)]
        while len(self.levels[-1][2]) > FANOUT:
            some, every, low, high = self.levels[-1]
            cut = np.arange(0, len(low), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(some, cut), np.bitwise_and.reduceat(every, cut),
                                np.minimum.reduceat(low, cut), np.maximum.reduceat(high, cut)))

    def near(self, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs i < j of documents that may reach ``threshold``, and how many
        shingles they surely differ by."""
        share, step = threshold / (1 + threshold), np.arange(FANOUT)
        top = len(self.levels) - 1
        # A root pair above the top level, which holds at most FANOUT nodes.
        work, found = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))], []
        while work:
            level, i, j = work.pop()
            some, every, low, high = self.levels[level]
            x, y = i[:, None] * FANOUT + step, j[:, None] * FANOUT + step
            inside = (x[:, :, None] <= y[:, None]) & (y < len(low))[:, None]
            x, y = np.minimum(x, len(low) - 1), np.minimum(y, len(low) - 1)
            shared_i = _shared(every[x], some[y])
            shared_j = _shared(some[x], every[y]) if level else shared_i
            only_i = np.bitwise_count(every[x]).sum(axis=2, dtype=np.int64)[:, :, None] - shared_i
            only_j = np.bitwise_count(every[y]).sum(axis=2, dtype=np.int64)[:, None] - shared_j
            # |A and B| >= t (|A| + |B|) / (1 + t), so A has at most |A| minus that on its own.
            kept = (inside & (only_i <= high[x][:, :, None] - share * (high[x][:, :, None] + low[y][:, None]) + 1e-6)
                    & (only_j <= high[y][:, None] - share * (high[y][:, None] + low[x][:, :, None]) + 1e-6))
            pair, left, right = np.nonzero(kept)
            i, j = x[pair, left], y[pair, right]
            if not level:
                apart = (only_i + only_j)[kept]
                found.append((i[i < j], j[i < j], apart[i < j]))
                continue
            # A few node pairs at a time, so that their bitmaps stay in the processor's cache.
            work += [(level - 1, i[a:a + 8], j[a:a + 8]) for a in range(0, len(i), 8)]
        return tuple(np.concatenate(column) for column in zip(*found, strict=True)) if found else (
            np.zeros(0, np.int64),) * 3


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Common bits of every bitmap in ``a`` with every one in ``b``, per node pair."""
    return np.bitwise_count(a[:, :, None] & b[:, None]).sum(axis=3, dtype=np.uint16).astype(np.int64)


def linked(documents: DataFrame, pairs: DataFrame, size: int, threshold: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose exact sets reach ``threshold``."""
    pairs = materialise(pairs)
    ids = materialise(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=CHUNK):
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(
                [s.view(np.int64) for s in shingle_sets(batch["text"], size)], pa.list_(pa.int64()))], ["id", "words"])

    found = (documents.select(F.col("doc_id").cast("long"), "text")
             .join(sized_broadcast(ids, ids.count()), "doc_id", "left_semi")
             .select(F.col("doc_id").alias("id"), "text").mapInArrow(sets, "id long, words array<long>"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(found.select(F.col("id").alias("a"), F.col("words").alias("x")), "a")
            .join(found.select(F.col("id").alias("b"), F.col("words").alias("y")), "b")
            .filter(both + 1e-9 >= threshold * (F.size("x") + F.size("y") - both))
            .select("a", "b"))


def hub_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Each document with the hub, among those of its meetings, whose minimum
    hashes agree with its own most often."""
    mins = sets.select(F.col("doc_id").alias("id"), "mins")
    agree = F.size(F.filter(F.zip_with("mins", "hub_mins", lambda x, y: x == y), lambda same: same))
    return (members.filter("id <> hub").select("id", "hub").distinct()
            .join(mins, "id").join(mins.select(F.col("id").alias("hub"), F.col("mins").alias("hub_mins")), "hub")
            .select("id", "hub", agree.alias("agree")).filter(f"agree >= {BANDS}")
            .groupBy("id").agg(F.max_by("hub", F.struct("agree", "hub")).alias("b"))
            .withColumnRenamed("id", "a"))


def remaining_pairs(members: DataFrame, sets: DataFrame, found: DataFrame, threshold: float,
                    closest_only: bool) -> DataFrame:
    """Pairs in different components that meet and may reach ``threshold``;
    with ``closest_only``, just the pair that links each component of a meeting
    to its closest neighbour there."""
    own = members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = own.groupBy("k", "m", "component").agg(
        F.count("*").alias("size"), F.max(F.col("id") == F.col("hub")).alias("has_hub")
    ).groupBy("k", "m").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.sum("size").alias("all"),
        F.max_by("component", "has_hub").alias("main"), F.max_by("size", "has_hub").alias("main_size")
    ).filter("low < high")
    # A hot meeting is cut into slices, first those of the hub's component, then those of all others.
    # Any two slices share a task, except two of the hub's component, which have nothing to link.
    in_main = F.col("component") == F.col("main")
    main_slices = F.ceil(F.col("main_size") / SLICE)
    slices = main_slices + F.ceil((F.col("all") - F.col("main_size")) / SLICE)
    own_slice = F.when(in_main, F.pmod(F.xxhash64("id"), main_slices)).otherwise(
        main_slices + F.pmod(F.xxhash64("id"), slices - main_slices))
    others = F.filter(F.sequence(F.when(in_main, main_slices).otherwise(0), slices - 1), lambda s: s != F.col("slice"))
    own = (own.select("k", "m", "id", "component").join(mixed, ["k", "m"]).withColumn("slice", own_slice)
           .withColumn("part", F.explode(F.transform(others, lambda s: F.struct(
               F.least(s, "slice").alias("low"), F.greatest(s, "slice").alias("high")))))
           .join(sets.select(F.col("doc_id").alias("id"), "n", "bits"), "id")
           .select(F.xxhash64("k", "m", "part").alias("meeting"), "id", "component", "n", "bits"))

    def meet(ids, component, n, bits):
        order = np.lexsort((component, n))
        i, j, apart = Tree(bits[order], n[order]).near(threshold)
        i, j = order[i], order[j]
        split = component[i] != component[j]
        i, j, apart = i[split], j[split], apart[split]
        if closest_only and len(i):
            own, pair = np.concatenate([component[i], component[j]]), np.tile(np.arange(len(i)), 2)
            by_distance = np.lexsort((np.tile(apart, 2), own))
            first = np.r_[True, np.diff(own[by_distance]) != 0]
            chosen = np.unique(pair[by_distance[first]])
            i, j = i[chosen], j[chosen]
        return np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in _with_end(batches):
            if batch is not None:
                held.append(batch)
            rows = pa.Table.from_batches(held).combine_chunks() if held else None
            if rows is None or not rows.num_rows:
                continue
            meeting = rows["meeting"].to_numpy()
            cuts = np.flatnonzero(np.diff(meeting)) + 1
            # The last meeting may go on in the next batch.
            ends = [*cuts] if batch is not None else [*cuts, len(meeting)]
            done = ends[-1] if ends else 0
            ids, component, n = (rows[c].to_numpy() for c in ("id", "component", "n"))
            bits = np.frombuffer(b"".join(rows["bits"].slice(0, done).to_pylist()), np.uint64).reshape(-1, BITS // 64)
            pairs = [meet(ids[a:b], component[a:b], n[a:b], bits[a:b])
                     for a, b in zip([0, *ends[:-1]], ends, strict=False) if b - a > 1]
            if pairs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([p[0] for p in pairs])), pa.array(np.concatenate([p[1] for p in pairs]))],
                    ["a", "b"])
            held = rows.slice(done).to_batches()

    return (own.repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(run, "a long, b long").distinct())


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(documents: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest id among the documents it is linked to, directly or not.

    Words are split at ASCII white space with A-Z folded. A text of fewer than
    ``size`` words is one shingle; NULL and blank texts have none and are
    linked with nothing. Rows that repeat an id are one document each and
    share their component; other columns are ignored."""
    sets = materialise(profiles(documents, size))
    classes = sets.filter("n > 0").groupBy("key").agg(F.min("doc_id").alias("id"))
    first = materialise(sets.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
                        .filter("n > 0").dropDuplicates(["doc_id"]))
    bands = F.array(*[F.xxhash64(F.get("mins", F.lit(2 * k)), F.get("mins", F.lit(2 * k + 1))) for k in range(BANDS)])
    members = first.select(F.col("doc_id").alias("id"), F.posexplode(bands).alias("k", "m"))
    hubs = members.groupBy("k", "m").agg(
        F.min_by("id", F.xxhash64("id", "k")).alias("hub"), F.count("*").alias("together")).filter("together > 1")
    members = materialise(members.join(hubs, ["k", "m"]).drop("together"))

    found = components(linked(documents, hub_pairs(members, first), size, threshold))
    # Groups first grow by closest neighbours, twice, so few pairs are left for the exhaustive pass.
    for closest_only in (True, True, False):
        met = members.filter(f"k < {GROWTH_BANDS}") if closest_only else members
        new = linked(documents, remaining_pairs(met, first, found, threshold, closest_only), size, threshold)
        found = components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).unionAll(new))
    classes = classes.join(found, "id", "left").select("key", F.coalesce("component", "id").alias("component"))
    return sets.join(classes, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal documents: five words, similarity 0.8."""
    return near_duplicates(TableFolder(spark, folder)["documents"])
